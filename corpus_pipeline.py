"""Corpus preprocessing pipeline: filter by language, strip boilerplate, deduplicate, mix sources and tokenize.

Every stage takes (spark, docs, sf_dir). All but the last preserve the columns of the `documents` table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm import bpe, language, line_templates, mixing, simhash
from tickwatch.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    read_corpus_table,
    plan_standard_mixture,
)
from tickwatch.llm.rows import pack_row, materialise_result, unpack_row
from tickwatch.llm.tokenizer import load_tokenizer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts that clearly match no known language."""
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def strip_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and update `n_chars`. Drop documents that contained only boilerplate."""
    stripped_df = line_templates.drop_template_lines(
        pack_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    is_unchanged = F.size("dropped_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return unpack_row(
        stripped_df.filter(is_unchanged | F.col("text").rlike(r"\S")),
        text=F.col("text"),
        n_chars=n_chars,
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the first document of each SimHash group."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their `doc_id`."""
    plan = plan_standard_mixture(mixing.count_words(docs))
    return unpack_row(
        mixing.sample_mixture(
            pack_row(docs, doc_id=F.col("doc_id"), source=F.col("source")), plan
        )
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and token count."""
    return bpe.encode(docs, load_tokenizer()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_template_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `<sf_dir>/documents.parquet`. Each is written as Parquet and read again by the next."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise_result(partial(stage, spark, docs, sf_dir))
    return docs
