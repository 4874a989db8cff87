"""BPE encoding via a lookup table of distinct words, and decoding via a vocabulary lookup table.

Spark splits texts into words, each distinct word is encoded once, and the token ids are joined back by position.
Word frequencies are heavily skewed, so the lookup table is split in two. A bounded set of common words is broadcast,
so their occurrences are never shuffled. Only rare word occurrences are shuffled for the join and regrouped by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from tickwatch.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    buffer_output,
    list_offsets,
    expand_ranges,
)
from tickwatch.llm.rows import stored, materialise_result, unpack_row
from tickwatch.llm.tokenizer import encode_words, detect_word_pattern
from tickwatch.scale.fence import with_columns_no_pushdown
from tickwatch.scale.sizes import estimate_input_bytes

# Sample size for selecting common words. The selection affects a word's join strategy, never its token ids.
_SAMPLE_BYTES = 32 << 20
_MAX_COMMON_WORD_BYTES = 32

_DOCUMENT_KEY_COLUMNS = ["text_hash", "doc_id"]

# Placeholder (token id -1) for a word that is missing from the common word lookup table.
_RARE_WORD_SENTINEL = b"\xff" * 4

# Passing a value to Python costs far more than a lookup, so each row merges the lookup results for this many items.
# A row's joins compile to one Java method; twelve string joins make it too large for the JVM's C1 compiler.
_WORDS_PER_ROW = 6
_IDS_PER_ROW = 12
_ROWS_PER_BATCH = 1 << 14

# Takes a row's items and their lookup values (null if unmatched); returns one merged value for the row.
Merger = Callable[[list[Column], list[Column]], Column]

# Takes each document's first row, all row values in order, and per-document offsets; returns the output columns.
Assembler = Callable[[pa.RecordBatch, pa.Array, np.ndarray], list[pa.Array]]


def encode(
    documents: DataFrame,
    tokenizer: Tokenizer,
    max_common_words: int = 1 << 19,
    with_bytes: bool = False,
) -> DataFrame:
    """Replace `text` with token `ids`, matching `tokenizer.encode(text, add_special_tokens=False)`.

    All input rows and their other columns are preserved, including duplicates and rows with a null `doc_id`. Null
    or blank texts produce no ids, long texts are never truncated, and an existing `ids` column is overwritten.
    `max_common_words` limits the size of the broadcast lookup table and does not affect the result. `with_bytes`
    adds `id_bytes`: the same ids as little-endian unsigned 32-bit integers.
    """
    pattern = detect_word_pattern(tokenizer)
    if pattern is None:
        raise ValueError(
            "this tokenizer does not encode words independently of each other"
        )
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(pattern), 0)
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    common_lookup = F.broadcast(
        stored(
            _build_word_lookup(
                _most_frequent_words(documents, words, max_common_words), tokenizer_bc
            ).drop("ids")
        )
    )
    rare_ids_df = materialise_result(
        lambda: _encode_rare_words(documents, words, common_lookup, tokenizer_bc)
    )

    packed_df = documents.select(
        _pack_row_without(documents, "text"), *_document_join_keys(), "text"
    )
    packed_df = packed_df.join(rare_ids_df, _DOCUMENT_KEY_COLUMNS, "left")
    chunks = _broadcast_lookup(
        packed_df,
        words,
        common_lookup,
        _WORDS_PER_ROW,
        _ids_with_sentinels,
        "rare_ids",
        "rare_sizes",
    )

    def assemble_ids(
        first_rows: pa.RecordBatch, id_chunks: pa.Array, offsets: np.ndarray
    ) -> list[pa.Array]:
        ids = _fill_in_rare_words(first_rows, id_chunks, offsets)
        return [ids, _to_binary_array(ids)] if with_bytes else [ids]

    output_ddl = "ids array<int>, id_bytes binary" if with_bytes else "ids array<int>"
    return _reassemble_documents(
        chunks, packed_df.schema["row"], assemble_ids, output_ddl
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace token `ids` with `text`, matching `tokenizer.decode(ids, skip_special_tokens=False)`.

    All input rows and their other columns are preserved, but an existing `text` column is overwritten. Null and
    out-of-vocabulary ids are skipped, and a null list decodes to an empty string. The vocabulary lookup table,
    which is about as large as the tokenizer, is broadcast.
    """
    vocabulary = tokenizer.get_vocab()
    decoder = tokenizer.decoder
    vocab_table = pa.table(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )
    vocab_chars = set("".join(vocabulary))
    separator = (
        " "
        if decoder is None
        else next(char for char in map(chr, count()) if char not in vocab_chars)
    )

    def concat_pieces(_: list[Column], pieces: list[Column]) -> Column:
        return F.when(F.coalesce(*pieces).isNotNull(), F.concat_ws(separator, *pieces))

    def assemble_text(
        _: pa.RecordBatch, text_chunks: pa.Array, offsets: np.ndarray
    ) -> list[pa.Array]:
        is_valid = text_chunks.is_valid().to_numpy(zero_copy_only=False)
        texts = pc.binary_join(
            to_list_array(text_chunks.drop_null(), sizes_to_offsets(is_valid)[offsets]),
            separator,
        )
        if decoder is None:
            return [texts]
        piece_lists = (
            text.split(separator) if text else [] for text in texts.to_pylist()
        )
        return [pa.array(map(decoder.decode, piece_lists), pa.string())]

    vocab_lookup = F.broadcast(
        stored(encoded.sparkSession.createDataFrame(vocab_table))
    )
    packed_df = encoded.select(_pack_row_without(encoded, "ids"), "ids")
    chunks = _broadcast_lookup(
        packed_df, F.col("ids"), vocab_lookup, _IDS_PER_ROW, concat_pieces
    )
    return _reassemble_documents(
        chunks, packed_df.schema["row"], assemble_text, "text string"
    )


def _document_join_keys() -> list[Column]:
    """Return join keys that tolerate null or duplicate ids. They are compact because every rare word row has them."""
    return [
        F.xxhash64("text").alias("text_hash"),
        F.zeroifnull("doc_id").alias("doc_id"),
    ]


def _pack_row_without(df: DataFrame, excluded_column: str) -> Column:
    return F.struct(
        *(F.struct("*")[name].alias(name) for name in df.drop(excluded_column).columns)
    ).alias("row")


def _most_frequent_words(documents: DataFrame, words: Column, limit: int) -> DataFrame:
    sample = documents.sample(
        min(1.0, _SAMPLE_BYTES / max(1, estimate_input_bytes(documents))), seed=0
    )
    short_words = sample.select(F.explode(words).alias("word")).filter(
        F.octet_length("word") <= _MAX_COMMON_WORD_BYTES
    )
    top_words = (
        short_words.groupBy("word")
        .count()
        .orderBy(F.desc("count"), F.octet_length("word"), "word")
        .limit(limit)
    )
    return top_words.repartition(documents.sparkSession.sparkContext.defaultParallelism)


def _build_word_lookup(words: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    def add_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encode_words(tokenizer_bc.value, batch["word"])
            yield batch.append_column("ids", ids).append_column(
                "id_bytes", _to_binary_array(ids)
            )

    return words.select("word").mapInArrow(
        buffer_output(add_ids), "word string, ids array<int>, id_bytes binary"
    )


def _encode_rare_words(
    documents: DataFrame,
    words: Column,
    common_lookup: DataFrame,
    tokenizer_bc: Broadcast,
) -> DataFrame:
    """Return, per document key, the rare words' token ids in order (`rare_ids`) and token counts (`rare_sizes`)."""
    occurrences = documents.select(*_document_join_keys(), "text").select(
        *_DOCUMENT_KEY_COLUMNS, F.posexplode(words).alias("position", "word")
    )
    occurrences = stored(occurrences.join(common_lookup, "word", "left_anti"))
    rare_lookup = stored(
        _build_word_lookup(occurrences.select("word").distinct(), tokenizer_bc).drop(
            "id_bytes"
        )
    )
    by_document = occurrences.join(rare_lookup, "word").groupBy(*_DOCUMENT_KEY_COLUMNS)
    ordered_ids = by_document.agg(
        F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias("words")
    )
    sizes = F.transform("words", F.size).alias("rare_sizes")
    return ordered_ids.select(
        *_DOCUMENT_KEY_COLUMNS, F.flatten("words").alias("rare_ids"), sizes
    )


def _ids_with_sentinels(words: list[Column], id_bytes: list[Column]) -> Column:
    """Concatenate a row's token ids, using `_RARE_WORD_SENTINEL` for each rare word. Unused slots are skipped."""
    fallbacks = (
        F.when(word.isNull(), F.lit(b"")).otherwise(F.lit(_RARE_WORD_SENTINEL))
        for word in words
    )
    return F.concat(*map(F.coalesce, id_bytes, fallbacks))


def _fill_in_rare_words(
    first_rows: pa.RecordBatch, id_chunks: pa.BinaryArray, offsets: np.ndarray
) -> pa.Array:
    """Replace each sentinel with its rare word's token ids. `rare_ids` is in the same order as the sentinels."""
    raw_ids = np.frombuffer(
        pc.binary_join(to_list_array(id_chunks, np.array([0, len(id_chunks)])), b"")[
            0
        ].as_buffer(),
        "<i4",
    )
    sentinel_indices = np.flatnonzero(raw_ids < 0)
    n_extra_ids = first_rows["rare_sizes"].flatten().to_numpy() - 1
    insert_indices = np.repeat(
        sentinel_indices - np.arange(len(sentinel_indices)), n_extra_ids + 1
    )
    ids = np.insert(
        raw_ids[raw_ids >= 0],
        insert_indices,
        first_rows["rare_ids"].flatten().to_numpy(),
    )
    raw_offsets = sizes_to_offsets(
        pc.binary_length(id_chunks).to_numpy() // raw_ids.itemsize
    )[offsets]
    return to_list_array(
        ids,
        raw_offsets
        + sizes_to_offsets(n_extra_ids)[np.searchsorted(sentinel_indices, raw_offsets)],
    )


def _to_binary_array(ids: pa.ListArray) -> pa.Array:
    buffers = (4 * list_offsets(ids)).astype(np.int32), ids.flatten().to_numpy().astype(
        "<u4"
    )
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )


def _broadcast_lookup(
    df: DataFrame,
    items: Column,
    lookup: DataFrame,
    items_per_row: int,
    merge: Merger,
    *passthrough_columns: str,
) -> DataFrame:
    """Join each document's items to a broadcast (key, value) lookup table, returning (position, found, ...) rows.

    Each row holds the lookup values of up to `items_per_row` consecutive items, combined by `merge`. The fields of
    `row` and the `passthrough_columns` are set only on a document's first row, whose position is the negated row
    count instead of 0. They are top-level columns because Spark measures the Arrow batch size after appending
    each row, which is slow for structs.
    """
    df = with_columns_no_pushdown(df, {"items": F.coalesce(items, F.array())})
    position = F.col("position")
    n_items = F.size("items")
    last_position = F.floor(F.greatest(n_items - 1, F.lit(0)) / items_per_row).cast(
        "int"
    )
    chunks = df.select(
        "row",
        *passthrough_columns,
        "items",
        F.explode(F.sequence(F.lit(0), last_position)).alias("position"),
    )
    slot_items = [
        F.get("items", position * items_per_row + slot) for slot in range(items_per_row)
    ]
    for slot, item in enumerate(slot_items):
        chunks = chunks.join(
            lookup.toDF(f"key_{slot}", f"value_{slot}"),
            item == F.col(f"key_{slot}"),
            "left",
        )
    first_row_columns = {
        f"field_{i}": F.col("row")[name]
        for i, name in enumerate(df.schema["row"].dataType.names)
    }
    first_row_columns |= {name: F.col(name) for name in passthrough_columns}
    return chunks.select(
        F.when(position == 0, -1 - last_position).otherwise(position).alias("position"),
        merge(
            slot_items, [F.col(f"value_{slot}") for slot in range(items_per_row)]
        ).alias("found"),
        *(
            F.when(position == 0, value).alias(name)
            for name, value in first_row_columns.items()
        ),
    )


def _reassemble_documents(
    chunks: DataFrame, row_field: StructField, assemble: Assembler, output_ddl: str
) -> DataFrame:
    """Combine `_broadcast_lookup` output into one row per document: the `row` fields plus the `assemble` results.

    Broadcast joins keep a document's rows contiguous, which avoids shuffling every item. Positions are validated
    so that a query plan that reorders the rows fails instead of silently corrupting a document.
    """

    def reassemble_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_document(batches):
            positions = batch["position"].to_numpy()
            starts = np.flatnonzero(positions < 0)
            first_rows, n_rows = batch.take(starts), -positions[starts]
            if not np.array_equal(
                np.maximum(positions, 0), expand_ranges(np.zeros_like(starts), n_rows)
            ):
                raise RuntimeError("the items of a document did not arrive in order")
            results = assemble(first_rows, batch["found"], sizes_to_offsets(n_rows))
            fields = [first_rows[f"field_{i}"] for i in range(row_type.num_fields)]
            rows = (
                pa.StructArray.from_arrays(fields, type=row_type)
                if fields
                else pa.repeat({}, len(first_rows))
            )
            yield pa.record_batch([rows, *results], ["row", *output_names])

    output_schema = StructType.fromDDL(output_ddl)
    output_names = output_schema.names
    row_type = to_arrow_type(row_field.dataType)
    reassembled = chunks.mapInArrow(
        buffer_output(reassemble_batches), StructType([row_field, *output_schema])
    )
    return unpack_row(reassembled, **{name: F.col(name) for name in output_names})


def _rebatch_by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine batches into larger ones aligned to document boundaries."""
    pending, n_pending = [], 0
    for batch in batches:
        start = (
            pc.index(pc.less(batch["position"], 0), True).as_py()
            if n_pending >= _ROWS_PER_BATCH
            else -1
        )
        if start >= 0:
            yield pa.concat_batches([*pending, batch[:start]])
            pending, n_pending, batch = [], 0, batch[start:]
        pending.append(batch)
        n_pending += len(batch)
    if pending:
        yield pa.concat_batches(pending)
