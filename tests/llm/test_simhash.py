"""Tests for SimHash fingerprints, near-duplicate pairs and groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    make_documents_df,
    has_unchanged_extra_columns,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, make_df
from tickwatch.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def test_groups_match_brute_force_on_edge_cases_and_transitive_near_duplicates(spark):
    words = generate_text(9, 1500).split()
    rows = edge_case_rows() + [
        (1000 - step, " ".join(words[4 * step :])) for step in range(30)
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3:
            merged = groups[a] | groups[b]
            groups = [
                merged if index in merged else group
                for index, group in enumerate(groups)
            ]
    assert any(
        hamming_distance(fingerprints[a], fingerprints[b]) > 3
        for group in groups
        for a, b in combinations(group, 2)
    )

    min_doc_ids = [
        min(
            (rows[index][0] for index in group if rows[index][0] is not None),
            default=None,
        )
        for group in groups
    ]
    expected = zip(
        (doc_id for doc_id, _ in rows), fingerprints, min_doc_ids, strict=True
    )
    assert_rows_equal(
        find_near_duplicate_groups(make_documents_df(spark, rows)), expected
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(3, 128), (3, 12), (1, 1), (4, 30)]
)
def test_finds_all_near_duplicate_pairs_despite_oversized_buckets(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_bucket)
    fingerprints = set()
    for base_hash, flippable_bits in [
        (rng.getrandbits(64), range(64)),
        (2**64 - 1, range(32, 64)),
        (0, range(0, 64, 7)),
    ]:
        for _ in range(150):
            fingerprints.add(
                to_signed_int64(
                    base_hash
                    ^ sum(
                        1 << bit
                        for bit in rng.sample(flippable_bits, rng.randint(0, 4))
                    )
                )
            )
    expected = [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if hamming_distance(a, b) <= max_distance
    ]
    fingerprints_df = make_df(
        spark,
        "fingerprint bigint",
        [(value,) for value in [*fingerprints, *fingerprints, None]],
    )
    assert_rows_equal(
        find_near_duplicate_pairs(fingerprints_df, max_distance, max_bucket), expected
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 80)
    rows = [
        (None, text),
        (7, text.upper()),
        (5, text + " more"),
        (5, text + " more"),
        (9, other_text),
        (3, None),
        (4, " "),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(5, text + " more"), (9, other_text), (3, None)],
    )
    assert has_unchanged_extra_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
