"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002) and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs in at most
one bit. Each segment is indexed unchanged and with each bit in turn as a wildcard; an equi-join on these signatures
finds every candidate pair, and a bit count verifies its distance. Segments are twice as long as exact matching
would allow, which keeps random collisions rare among billions of documents.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.batches import (
    sizes_to_offsets,
    parent_indices,
    map_text_batches,
    expand_ranges,
    split_words,
)
from tickwatch.llm.rows import (
    document_key,
    pack_row,
    stored,
    materialise_result,
    unpack_row,
)
from tickwatch.scale.components import connected_components
from tickwatch.scale.joins import skew_safe_join
from tickwatch.scale.sizes import get_shuffle_partitions

_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the text's SimHash fingerprint as a signed long.

    ASCII letters are lower-cased, and each shingle of `shingle_words` space-joined words is hashed with XXH64. A bit
    is 1 if it is set in more than half of the hashes, including duplicates. A shorter text is a single shingle, and
    null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return map_text_batches(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicate documents, returning (doc_id, fingerprint, component_id) for each input row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and `component_id` is the
    smallest `doc_id` in the connected component. Null and blank texts are duplicates of each other. Null ids are
    included, but `component_id` is null only if all ids in the group are. Other columns are ignored, and empty
    input gives empty output.
    """
    members = _assign_duplicate_groups(documents, shingle_words, max_distance)
    component_id = F.coalesce("first", "document")["doc_id"]
    return members.select(
        "document.doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one full row, with the smallest `doc_id`, per group from `find_near_duplicate_groups`."""
    members = _assign_duplicate_groups(documents, shingle_words, max_distance).dropna(
        subset="first"
    )
    keep_flags = members.select(
        "document", (F.col("document") == F.col("first")).alias("stays")
    ).distinct()
    flagged = skew_safe_join(
        pack_row(documents, document=document_key()),
        stored(keep_flags),
        "document",
        "left",
    )
    singletons = flagged.filter(F.isnull("stays"))
    representatives = flagged.filter("stays").dropDuplicates(["document"])
    return unpack_row(singletons.unionByName(representatives))


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 128
) -> DataFrame:
    """Return all pairs (low, high) of distinct `fingerprint` values within Hamming distance `max_distance`.

    A bucket is joined only if one of its sides has at most `max_bucket_size` rows, so comparisons are linear in the
    row count. Larger buckets are split without losing pairs: the remaining bits are divided into max_distance + 1
    parts, a near-duplicate pair matches on at least one of them, and each part forms a smaller bucket.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    n_segments = max_distance // 2 + 1
    n_parts = max_distance + 1
    distinct = stored(fingerprints.select("fingerprint").dropna().distinct())
    repartitioned = distinct.repartition(
        get_shuffle_partitions(distinct.sparkSession), "fingerprint"
    )
    entries = _build_index_entries(repartitioned, n_segments)
    remaining_bits = _BITS - _BITS // n_segments
    pair_dfs = []
    while remaining_bits >= n_parts:
        bucket_sizes = entries.groupBy("bucket").agg(
            F.least(F.count_if("on_left"), F.count_if("on_right")).alias("n")
        )
        oversized = stored(
            bucket_sizes.filter(F.col("n") > max_bucket_size).select("bucket")
        )
        if oversized.isEmpty():
            break
        pair_dfs.append(
            _verify_candidate_pairs(
                skew_safe_join(entries, oversized, "bucket", "left_anti"), max_distance
            )
        )
        entries = stored(
            _split_buckets(
                skew_safe_join(entries, oversized, "bucket", "left_semi"),
                n_parts,
                remaining_bits // n_parts,
            )
        )
        remaining_bits -= remaining_bits // n_parts
    return reduce(
        DataFrame.unionByName, pair_dfs, _verify_candidate_pairs(entries, max_distance)
    ).distinct()


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (document, fingerprint, first), where `first` is the group's smallest key, or null for a singleton."""
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = stored(
        documents.select(document_key().alias("document"), fingerprint)
    )
    components = materialise_result(
        lambda: connected_components(
            find_near_duplicate_pairs(fingerprints, max_distance)
        )
    )
    members = skew_safe_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(
        F.min("document").alias("first"), F.count("*").alias("n")
    )
    return skew_safe_join(
        members, stored(groups.filter(F.col("n") > 1).drop("n")), "root", "left"
    ).drop("root")


def _build_index_entries(fingerprints: DataFrame, n_segments: int) -> DataFrame:
    """Build entries (fingerprint, bucket, on_left, on_right, rest), where `rest` holds the bits outside the segment.

    A wildcard variant joins fingerprints with a 0 at the wildcard bit to those with a 1. Identical segments then
    match only once, on the variant without a wildcard, instead of on every variant.
    """
    width = _BITS // n_segments
    segments = fingerprints.select(
        "fingerprint", _explode_bit_segments(F.col("fingerprint"), n_segments, width)
    )
    wildcards = F.array(
        F.lit(0).cast("long"),
        *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(width)),
    )
    part, wildcard = F.col("part"), F.col("wildcard")
    return segments.select("*", F.explode(wildcards).alias("wildcard")).select(
        "fingerprint",
        F.xxhash64("part_no", wildcard, part.bitwiseOR(wildcard)).alias("bucket"),
        (part.bitwiseAND(wildcard) == 0).alias("on_left"),
        (part.bitwiseAND(wildcard) == wildcard).alias("on_right"),
        "rest",
    )


def _split_buckets(entries: DataFrame, n_parts: int, width: int) -> DataFrame:
    segments = entries.select(
        "fingerprint",
        "bucket",
        "on_left",
        "on_right",
        _explode_bit_segments(F.col("rest"), n_parts, width),
    )
    return segments.withColumn("bucket", F.xxhash64("bucket", "part_no", "part")).drop(
        "part_no", "part"
    )


def _explode_bit_segments(bits: Column, n_parts: int, width: int) -> Column:
    """Explode into one row (part_no, part, rest) per `width`-bit segment; `rest` concatenates the remaining bits."""

    def keep_low_bits(value: Column, n_bits: int) -> Column:
        return (
            value
            if n_bits == _BITS
            else value.bitwiseAND(F.lit((1 << n_bits) - 1).cast("long"))
        )

    def extract_segment(part_no: int) -> Column:
        start = part_no * width
        stop = (part_no + 1) * width
        high_bits = keep_low_bits(F.shiftrightunsigned(bits, stop), _BITS - stop)
        return F.struct(
            F.lit(part_no).alias("part_no"),
            keep_low_bits(F.shiftrightunsigned(bits, start), width).alias("part"),
            F.shiftleft(high_bits, start)
            .bitwiseOR(keep_low_bits(bits, start))
            .alias("rest"),
        )

    return F.inline(F.array(*map(extract_segment, range(n_parts))))


def _verify_candidate_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    left = entries.filter("on_left").select(
        "bucket", F.col("fingerprint").alias("a"), F.col("on_right").alias("both")
    )
    right = entries.filter("on_right").select("bucket", F.col("fingerprint").alias("b"))
    a, b = F.col("a"), F.col("b")
    is_match = (F.bit_count(a.bitwiseXOR(b)) <= max_distance) & F.when(
        F.col("both"), a < b
    ).otherwise(a != b)
    # Force a sort-merge join: Spark's size estimate ignores the explode into signatures, so it might broadcast a side.
    pairs = left.join(right.hint("merge"), "bucket").filter(is_match)
    return pairs.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, counts = _hash_shingles(texts, shingle_words)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    bin_offsets = parent_indices(sizes_to_offsets(counts)) * 256
    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte in range(8):
        histograms = np.bincount(
            bin_offsets + hash_bytes[:, byte], minlength=256 * len(texts)
        ).reshape(-1, 256)
        fingerprints[:, byte] = np.packbits(
            2 * (histograms @ byte_bits) > counts[:, None]
        )
    return pa.array(fingerprints.view(np.int64).ravel())


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count per text."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    words, n_words = words.cast(pa.binary()), np.diff(word_offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = expand_ranges(word_offsets[:-1], counts)
    text_ends = np.repeat(word_offsets[1:], counts)
    hashes = np.empty(len(shingle_starts), np.uint64)
    for start in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        batch = slice(start, start + _SHINGLES_PER_BATCH)
        word_indices = (
            shingle_starts[batch] + offset for offset in range(shingle_words)
        )
        columns = [
            words.take(pa.array(idx, mask=idx >= text_ends[batch]))
            for idx in word_indices
        ]
        shingles = pc.binary_join_element_wise(
            *columns, b" ", null_handling="skip"
        ).to_numpy(zero_copy_only=False)
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
    return hashes, counts
