"""Stores token ids in Re-Pair-compressed shards that support random access to any token range.

The output directory holds one Parquet file per shard, so Spark commits it safely on any file system. Each file has
a single row with the `Grammar` arrays as binary columns, plus the shard's document ids and sizes. Shards are ordered
by `part`, the writing task's partition id, and then by `part_start`, the shard's token offset in that partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tickwatch.llm.batches import (
    sizes_to_offsets,
    buffer_output,
    list_offsets,
    lookup_indices,
    iter_text_slices,
    take_lists,
)
from tickwatch.llm.grammar import Grammar, compress
from tickwatch.llm.rows import document_key
from tickwatch.llm.tokenizer import (
    BARE_WORD_PATTERN,
    split_into_words,
    encode_texts,
    encode_words,
    detect_word_pattern,
)

SHARD_SCHEMA = (
    "part int, part_start long, n_tokens long, doc_ids array<long>, doc_sizes array<long>,"
    " alphabet binary, rules binary, lengths binary, marks binary, sequence binary"
)

_MEMO_BYTES = 48 << 20
# Per-document overhead added to the text size, so that empty texts also count towards the shard size limit.
_DOCUMENT_BYTES = 16


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    shard_bytes: int = 8 << 20,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token ids to a new directory in ascending `doc_id` order.

    A shard holds whole documents and is closed once it reaches `shard_bytes` of text. A null or empty text yields
    only `end_id`. Null document ids sort last, rows with duplicate ids are all written in a deterministic order, and
    other columns are ignored. Empty input produces a directory with no shards.
    """
    schema = StructType.fromDDL(SHARD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    encode = (
        _encode_by_words
        if detect_word_pattern(tokenizer) == BARE_WORD_PATTERN
        else _encode_full_texts
    )
    # A worker process deserializes a broadcast only once, so the words it caches are reused by its later tasks.
    empty_words = pa.array([], pa.string())
    memo = documents.sparkSession.sparkContext.broadcast(
        SimpleNamespace(
            tokenizer=tokenizer, known=(empty_words, pa.array([], pa.list_(pa.int32())))
        )
    )

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_start = 0
        for batch in _rebatch_by_shard(batches, shard_bytes):
            ids, offsets = encode(memo.value, batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            shard_metadata = {
                "part": TaskContext.get().partitionId(),
                "part_start": part_start,
                "n_tokens": len(ids),
            }
            doc_metadata = {
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_sizes": np.diff(offsets) + 1,
            }
            yield pa.RecordBatch.from_pylist(
                [shard_metadata | doc_metadata | compress(ids).to_bytes()], arrow_schema
            )
            part_start += len(ids)

    texts = documents.select(
        document_key().alias("document"), F.coalesce("text", F.lit("")).alias("text")
    )
    # The source partition id is only a tiebreaker, so that duplicate rows can also be split across partitions.
    partitioned = texts.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        "document", "origin"
    )
    doc_id = F.col("document.doc_id").cast("long").alias("doc_id")
    shards = (
        partitioned.sortWithinPartitions("document")
        .select(doc_id, "text")
        .mapInArrow(buffer_output(build_shards), schema)
    )
    shards.write.options(
        maxRecordsPerFile=1, compression="none", **{"parquet.enable.dictionary": False}
    ).parquet(path)


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of token files as one (doc_id, start, n_tokens, id_bytes) row per document.

    `start` is the document's global token offset. `id_bytes` holds little-endian unsigned 32-bit integers.
    """

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            offsets = sizes_to_offsets(np.array(shard["doc_sizes"]))
            ids = grammar.decode_all()
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "id_bytes": [
                        ids[start:stop].tobytes() for start, stop in pairwise(offsets)
                    ],
                }
            )

    return _read_shards(spark, path).mapInArrow(
        buffer_output(decode_documents),
        "doc_id long, start long, n_tokens long, id_bytes binary",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at positions [`start`, `stop`) as one (start, id_bytes) row per overlapping shard."""

    def decode_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], shard["n_tokens"])
            ids = grammar.decode(local_start, local_stop)
            yield pa.record_batch(
                {"start": [shard["start"] + local_start], "id_bytes": [ids.tobytes()]}
            )

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    return (
        _read_shards(spark, path)
        .filter(overlaps)
        .mapInArrow(buffer_output(decode_range), "start long, id_bytes binary")
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards and add `start`, each shard's global token offset."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row per writer task, which bounds the size of both the unpartitioned window and the broadcast.
    part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    part_offsets = part_sizes.select(
        "part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before")
    )
    return shards.join(F.broadcast(part_offsets), "part").withColumn(
        "start", F.col("before") + F.col("part_start")
    )


def _iter_shard_grammars(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield shard, Grammar.from_bytes(*(shard[name] for name in Grammar._fields))


def _rebatch_by_shard(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input into one record batch per shard."""
    pending, remaining_bytes = [], shard_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _DOCUMENT_BYTES
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], shard_bytes
    if pending:
        yield pa.concat_batches(pending)


def _encode_full_texts(
    memo: SimpleNamespace, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    id_lists = pa.concat_arrays(
        [
            encode_texts(memo.tokenizer, texts[chunk])
            for chunk in iter_text_slices(texts)
        ]
    )
    return id_lists.flatten().to_numpy(), list_offsets(id_lists)


def _encode_by_words(
    memo: SimpleNamespace, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same token ids as `_encode_full_texts`, tokenizing only uncached words."""
    words, text_offsets = split_into_words(texts.cast(pa.string()))
    words = words.dictionary_encode()
    ids, offsets = take_lists(
        *_encode_words_cached(memo, words.dictionary), words.indices.to_numpy()
    )
    return ids, offsets[text_offsets]


def _encode_words_cached(
    memo: SimpleNamespace, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and offsets for distinct words. Cache misses are encoded and added to `memo`."""
    cached_words, cached_ids = memo.known
    # A shard has far fewer words than the cache, so build the hash table on the shard's words.
    word_indices = lookup_indices(cached_words, words)
    cache_indices = np.full(len(words), -1)
    cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
    miss_indices = np.flatnonzero(cache_indices < 0)
    cache_indices[miss_indices] = len(cached_words) + np.arange(len(miss_indices))
    new_words = words.take(miss_indices)
    cached_words = pa.concat_arrays([cached_words, new_words])
    cached_ids = pa.concat_arrays(
        [cached_ids, encode_words(memo.tokenizer, pc.ascii_ltrim_whitespace(new_words))]
    )

    # Frequent words tend to be cached first, so evict the newer half when the cache is full.
    n_retained = (
        len(cached_words) // 2
        if cached_words.nbytes + cached_ids.nbytes > _MEMO_BYTES
        else len(cached_words)
    )
    memo.known = cached_words[:n_retained], cached_ids[:n_retained]
    return take_lists(
        cached_ids.values.to_numpy(), cached_ids.offsets.to_numpy(), cache_indices
    )
