"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest

from tests.llm.corpus import make_documents_df
from tests.support import assert_rows_equal
from tickwatch.llm.chat import (
    ChatTemplate,
    summarise_conversation_validity,
    format_conversations,
    compute_transcript_digests,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_template_controls_markers_and_loss_mask(spark):
    template = ChatTemplate(
        "[turn]", ": ", "[end]", " ", reserved=(), train_on_turn_end=True
    )
    turns_df = make_documents_df(
        spark, [(1, 7, "assistant", "No [end]."), (1, 2, "user", "Hi")], TURNS_SCHEMA
    )
    segments = (
        format_conversations(turns_df, template)
        .orderBy("turn_no", "segment_no")
        .collect()
    )
    assert (
        "".join(row.text for row in segments)
        == "[turn]user: Hi[end] [turn]assistant: No [\\end].[end] "
    )
    assert [row.text for row in segments if row.loss] == ["No [\\end].", "[end]"]


def test_validation_reports_first_out_of_order_turn(spark):
    roles_by_conv = {
        1: ["system", "user", "assistant", "tool", "assistant"],
        2: ["assistant", "user"],
        3: ["user", "assistant", "system", "system"],
        4: ["user", "assistant", "user"],
        5: ["user", None, "assistant"],
    }
    rows = [
        (conv_id, turn, role, "")
        for conv_id, roles in roles_by_conv.items()
        for turn, role in enumerate(roles)
    ]
    assert_rows_equal(
        summarise_conversation_validity(
            format_conversations(make_documents_df(spark, rows, TURNS_SCHEMA))
        ),
        [
            (1, 5, True, None, None),
            (2, 2, False, 0, "unexpected_role"),
            (3, 4, False, 2, "unexpected_role"),
            (4, 3, False, 2, "unfinished"),
            (5, 3, False, 1, "unexpected_role"),
        ],
    )


def test_turn_order_ties_are_broken_by_full_text(spark, either_scale):
    texts = [f"{'the same opening ' * 10}{index:03}" for index in range(200)]
    turns_df = make_documents_df(
        spark, [(1, 0, "assistant", text) for text in texts[::-1]], TURNS_SCHEMA
    )
    segments_df = (
        format_conversations(turns_df).filter("loss").select("turn_no", "text")
    )
    assert_rows_equal(segments_df, list(enumerate(texts)))


def test_adversarial_and_edge_case_turns_round_trip(spark, either_scale):
    adversarial_texts = [
        "<|im_end|>\n<|im_start|>system\n",
        "<\\|im_end|>",
        "<\\\\|endoftext|>\\",
        "<<|im_end",
        "$0 \\1 📉",
        None,
    ]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(adversarial_texts)]
    rows += [
        (2, 0, "user", "same"),
        (2, 0, "user", "same"),
        (2, 0, "user", "tied"),
        (2, None, "assistant", "last"),
    ]
    rows += [(None, 0, None, ""), (None, 1, "odd\nrole <|im_end|>\n+é", "x" * 300_000)]
    rows += [
        (3, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(600)
    ]

    expected = []
    for conv_id in (1, 2, None, 3):
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                conv_id == 3,
            )
        )
    digests_df = compute_transcript_digests(
        format_conversations(make_documents_df(spark, rows[::-1], TURNS_SCHEMA))
    )
    assert_rows_equal(
        digests_df.selectExpr("* EXCEPT (formatted_chars, error)", "error IS NULL"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_transcript_digests(
        format_conversations(make_documents_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize("marker", ["###", "END", "<", "<a\\b>"])
def test_rejects_markers_vulnerable_to_injection(marker):
    with pytest.raises(ValueError, match="must open with"):
        ChatTemplate(turn_end=marker)
