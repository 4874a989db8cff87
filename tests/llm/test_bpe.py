"""Tests that BPE encoding and decoding match the tokenizers library."""

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    make_documents_df,
    has_unchanged_extra_columns,
    edge_case_rows,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan
from tickwatch.llm import bpe
from tickwatch.llm.rows import stored
from tickwatch.llm.tokenizer import BARE_WORD_PATTERN, load_tokenizer

FRAGMENTS = st.sampled_from(
    [*" \n.,'!sa1Éİ\u0301 <|>", "<|endoftext|>", "'ll"]
) | st.characters(codec="utf-8")


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("file", "common_words"),
    [
        ("word_bpe_49k.json", 40),
        ("word_bpe_49k.json", 0),
        ("byte_bpe_50k.json", 1 << 19),
    ],
)
def test_encode_and_decode_match_library_on_edge_cases(spark, file, common_words):
    tokenizer = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    expected = [
        (doc_id, encode_text(tokenizer, text)) for doc_id, text in edge_case_rows()
    ]
    encoded_df = stored(
        bpe.encode(
            make_documents_df(spark, edge_case_rows()).selectExpr("*", "0 AS ids"),
            tokenizer,
            common_words,
        )
    )
    assert_rows_equal(encoded_df.select("doc_id", "ids"), expected)

    decoded_df = stored(bpe.decode(encoded_df, tokenizer))
    expected_texts = [
        (doc_id, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    ]
    assert_rows_equal(decoded_df.select("doc_id", "text"), expected_texts)
    assert has_unchanged_extra_columns(decoded_df)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(FRAGMENTS).map("".join))
def test_splitting_text_into_words_preserves_token_ids(tokenizer, text):
    per_word_ids = [
        token
        for word in re.findall(BARE_WORD_PATTERN, text)
        for token in encode_text(tokenizer, word)
    ]
    assert per_word_ids == encode_text(tokenizer, text)


def test_decode_skips_unknown_ids_and_spans_batches_without_shuffle(spark, tokenizer):
    rows = [(1, None), (2, [0] * 300_000), (3, [None, 1, -5, 10**6, 2]), (4, [])]
    decoded_df = bpe.decode(
        make_df(spark, "doc_id bigint, ids array<int>", rows).coalesce(1), tokenizer
    )
    assert_rows_equal(
        decoded_df, [(1, ""), (2, " ".join("!" * 300_000)), (3, '" #'), (4, "")]
    )
    assert "partitioning" not in get_physical_plan(decoded_df)


def test_primitive_columns_are_sent_to_python_without_structs(
    spark, tokenizer, monkeypatch
):
    docs_df = make_df(spark, "doc_id bigint, text string", [(1, "a few words")])
    input_dtypes = []
    map_in_arrow = type(docs_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        input_dtypes.extend(dtype for _, dtype in df.dtypes)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    assert_rows_equal(
        bpe.decode(bpe.encode(docs_df, tokenizer, 1), tokenizer),
        [(1, "a</w> few</w> words</w>")],
    )
    assert input_dtypes and not any("struct" in dtype for dtype in input_dtypes)


def test_decodes_input_with_only_ids_column(spark, tokenizer):
    assert_rows_equal(
        bpe.decode(make_df(spark, "ids array<int>", [([0, 1],), ([],)]), tokenizer),
        [('! "',), ("",)],
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), tokenizer), tokenizer
    ).isEmpty()


def test_rejects_tokenizer_that_merges_across_words(spark):
    cross_word_tokenizer = Tokenizer(
        models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])
    )
    with pytest.raises(ValueError, match="independently"):
        bpe.encode(make_documents_df(spark, []), cross_word_tokenizer)
