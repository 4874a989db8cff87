"""Predefined queries that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm import (
    bpe,
    language,
    line_templates,
    mixing,
    neighbours,
    sharding,
    simhash,
    token_files,
)
from tickwatch.llm.tokenizer import load_tokenizer
from tickwatch.scale.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SHARDS = 16
END_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def plan_standard_mixture(word_counts: DataFrame) -> DataFrame:
    """Plan a mixture with source weights cycling 5, 2, 1 in name order, a 150% word budget and at most two repeats."""
    return mixing.plan_mixture(
        word_counts,
        mixing.cyclic_weights(word_counts, SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_REPEATS,
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mixture."""
    word_counts = mixing.count_words(read_corpus_table(spark, data_dir))
    return mixing.mixture_report(word_counts, plan_standard_mixture(word_counts))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex, and the smallest `doc_id` in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot under equal weights, and its shard if one more shard were added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = sharding.rendezvous_shard(F.col("doc_id"), [1] * (n_shards + 1))
    return sharding.assign_shards(records, [1] * n_shards).withColumn(
        "grown_shard", grown_shard
    )


def template_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with recurring template lines removed, and the removed line numbers."""
    return line_templates.drop_template_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return checksums of its token ids and decoded text."""
    tokenizer = load_tokenizer(tokenizer_file)
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        tokenizer,
        with_bytes=True,
    )
    summary_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2("id_bytes", 256),
    }
    decoded = bpe.decode(encoded.withColumns(summary_cols).drop("id_bytes"), tokenizer)
    return decoded.select(
        "doc_id", *summary_cols, F.sha2("text", 256).alias("decoded_sha256")
    )


def held_out_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% of documents marked `held_out`."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = read_corpus_table(spark, data_dir).withColumn("held_out", held_out)
    model = language.fit_language_model(documents.filter(~F.col("held_out")))
    return language.identify_language(
        documents.select("doc_id", "held_out", "text"), model
    ).drop("text")


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours by inner product for each embedding whose id is divisible by `query_every`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return neighbours.search(neighbours.build_graph(embeddings), queries, k)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token files, then read back each one's offset, token count and checksum."""
    output_path = output_path or new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir),
        output_path,
        load_tokenizer(tokenizer_file),
        END_ID,
    )
    written = token_files.read_token_documents(spark, output_path)
    return written.select(
        "doc_id", "start", "n_tokens", F.crc32("id_bytes").alias("ids_crc32")
    )
