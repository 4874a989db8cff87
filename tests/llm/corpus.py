"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "value",
    "document",
    "key",
    "word",
    "position",
    "items",
    "head",
    "rank",
    "group",
    "lines",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "It's 12.5%, isn't it?  ÉTÉ İ. ΟΔΟΣ straße!",
    "e\u0301te\u0301 \u0301mark no\xa0break\u3000wide\x85next \x1cfile \0nul",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> x.<|endoftext|>'s",
    "漢字 и слова 📉📉 👩\u200d👩\u200d👧",
    "x" * 30_000,
    "la " * 70_000,
]


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnop", vocabulary: int = 3000
) -> str:
    """Generate a text of synthetic words with Zipf-like frequencies: a few are common and most are rare."""
    rng = random.Random(seed)
    ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(random.Random(rank).choices(alphabet, k=3 + rank % 6)) for rank in ranks
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with the edge-case texts, a long text, duplicate texts, a duplicate row, a duplicate id and null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        generate_text(1, 50),
        generate_text(1, 50),
    ]
    rows = [(10 * index - 30, text) for index, text in enumerate(texts)]
    return [
        *rows,
        rows[5],
        (rows[5][0], generate_text(2, 30)),
        (None, generate_text(3, 30)),
        (None, None),
        (2**63 - 1, "last"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame from `rows`, adding extra columns that are likely to cause name collisions."""
    return make_df(spark, schema, rows).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def has_unchanged_extra_columns(df: DataFrame) -> bool:
    """Return whether the extra columns are unchanged in the first row."""
    return df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).first() == (
        "extra",
    ) * len(CONFLICTING_COLUMNS)
