"""Chat formatting: validate role order with a finite-state machine and render turns as segments using a template.

The state is the previous turn's role, so each transition depends only on the preceding row. A conversation of any
length can therefore be formatted across multiple tasks without being collected into a single row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwatch.llm.batches import buffer_output
from tickwatch.scale.timeline import (
    Timeline,
    over_following_rows,
    last_before,
    sum_before,
)

_MAX_TURN = (1 << 63) - 1
_DIGESTS_PER_BATCH = 4096
_DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,"
    " error string"
)


def _default_role_transitions() -> dict[str, tuple[str, ...]]:
    return {
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Configuration for the turn format, the loss mask and the allowed role transitions.

    A turn is rendered as `turn_start`, role, `after_role`, text, `turn_end`, `after_turn`. Control tokens in the text
    are escaped with a backslash after their first character, and those that already look escaped get another.
    Roles are URL-encoded. `reserved` lists additional control tokens to escape.
    """

    turn_start: str = "<|im_start|>"
    after_role: str = "\n"
    turn_end: str = "<|im_end|>"
    after_turn: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False
    first_roles: tuple[str, ...] = ("system", "user")
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=_default_role_transitions
    )
    final_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        forbidden_start_chars = (
            "".join(token[1:] for token in self.controls)
            + self.after_role
            + self.after_turn
        )
        for token in self.controls:
            if (
                not re.fullmatch(r"[^\w.*%+\\-][^\\]+", token)
                or token[0] in forbidden_start_chars
            ):
                raise ValueError(
                    f"{token!r} must open with a sign that only opens control strings"
                )
        if not re.match(r"[^\w.*%+-]", self.after_role):
            raise ValueError(
                "after_role must open with a character that no encoded role has"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control tokens that must be escaped in a turn's text."""
        return self.turn_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control tokens by inserting a backslash after their first character."""
        return F.regexp_replace(text, self._openings(""), r"$0\\")

    def unescape(self, text: str) -> str:
        """Remove the backslashes inserted by `escape`."""
        return (
            re.sub(self._openings(r"\\"), lambda match: match[0][0], text)
            if "\\" in text
            else text
        )

    def _openings(self, escape_pattern: str) -> str:
        return "|".join(
            rf"{re.escape(token[0])}{escape_pattern}(?=\\*{re.escape(token[1:])})"
            for token in self.controls
        )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render (conv_id, turn, role, text) as segments: (conv_id, turn_no, segment_no, text, loss, error).

    The zero-based `turn_no` and `segment_no` define the segment order, and `loss` flags the segments to train on.
    `error` is `unexpected_role` for an invalid role transition, `unfinished` if the last turn's role cannot end a
    conversation, and null otherwise. Invalid turns are still rendered; `summarise_conversation_validity` aggregates
    their errors.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are separate turns.
    A null role or text is treated as empty, and null ids form one conversation. Other columns are ignored, and
    empty input produces empty output.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.col("role")
    state = F.col("state")
    cleaned_turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
    )
    timeline = Timeline(cleaned_turns, ["conversation"], ["turn", "role", "text"])
    turns_with_state = timeline.add(
        state=last_before(role),
        next_role=over_following_rows(last_before(role)),
        n_before=sum_before(F.lit(1)),
    ).rows

    is_allowed = F.when(state.isNull(), role.isin(*template.first_roles))
    for previous_role, next_roles in template.transitions.items():
        is_allowed = is_allowed.when(state == previous_role, role.isin(*next_roles))
    is_unfinished = F.isnull("next_role") & ~role.isin(*template.final_roles)
    error = F.when(~is_allowed.otherwise(False), "unexpected_role").when(
        is_unfinished, "unfinished"
    )

    is_trained_role = role.isin(*template.trained_roles)
    segments = [
        (
            F.concat(
                F.lit(template.turn_start),
                F.url_encode(role),
                F.lit(template.after_role),
            ),
            F.lit(False),
        ),
        (template.escape(F.col("text")), is_trained_role),
        (F.lit(template.turn_end), is_trained_role & template.train_on_turn_end),
        (F.lit(template.after_turn), F.lit(False)),
    ]
    rendered = F.array(
        *(
            F.struct(content.alias("text"), loss.alias("loss"))
            for content, loss in segments
        )
    )
    return turns_with_state.select(
        "conversation.conv_id",
        F.coalesce("n_before", F.lit(0)).alias("turn_no"),
        F.posexplode(rendered).alias("segment_no", "segment"),
        error.alias("error"),
    ).select("conv_id", "turn_no", "segment_no", "segment.*", "error")


def summarise_conversation_validity(segments: DataFrame) -> DataFrame:
    """Return (conv_id, n_turns, valid, error_turn_no, error) for each conversation, reporting its first error."""
    error_turn_no = F.when(F.isnotnull("error"), F.col("turn_no"))
    return segments.groupBy("conv_id").agg(
        (F.max("turn_no") + 1).alias("n_turns"),
        (F.count("error") == 0).alias("valid"),
        F.min(error_turn_no).alias("error_turn_no"),
        F.min_by("error", error_turn_no).alias("error"),
    )


def compute_transcript_digests(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Re-parse each formatted conversation using its control tokens and compute checksums for auditing.

    `turns_sha256` hashes role, newline, text, newline for each parsed turn. `loss_chars` and `loss_sha256` cover
    the unescaped text selected by the loss mask. `error` is the conversation's first error. SHA-256 is sequential,
    so each conversation is processed by a single task, which buffers only one turn at a time.
    """
    schema = StructType.fromDDL(_DIGESTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(conv_id, group, template)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn_no", "segment_no"
    )
    return sorted_segments.select("conv_id", "text", "loss", "error").mapInArrow(
        buffer_output(digest_partition), schema
    )


def _digest_conversation(
    conv_id: int | None, segments: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    buffer, error = "", None
    for segment in segments:
        formatted_chars += len(segment["text"])
        error = error or segment["error"]
        if segment["loss"]:
            loss_text = template.unescape(segment["text"])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
        *complete_turns, buffer = (buffer + segment["text"]).split(
            template.turn_end + template.after_turn
        )
        for turn in complete_turns:
            role, _, text = turn.removeprefix(template.turn_start).partition(
                template.after_role
            )
            turns_hash.update(
                f"{unquote_plus(role)}\n{template.unescape(text)}\n".encode()
            )
            n_turns += 1
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "error": error,
    }
