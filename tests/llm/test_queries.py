"""Tests for the predefined queries on a realistic corpus, against a pure-Python reference."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal
from tickwatch.llm import queries


@pytest.fixture(scope="module")
def corpus(market):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{market}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    }


@pytest.fixture(scope="module")
def token_ids(corpus, tokenizer):
    return {
        doc_id: tokenizer.encode(row["text"], add_special_tokens=False).ids
        for doc_id, row in corpus.items()
    }


def test_token_checksums_match_tokenizers_library(spark, market, token_ids, tokenizer):
    def compute_checksums(ids):
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    assert_rows_equal(
        queries.token_round_trip(spark, market),
        [(doc_id, *compute_checksums(ids)) for doc_id, ids in token_ids.items()],
    )


def test_token_file_index_has_correct_offset_for_every_document(
    spark, market, token_ids
):
    expected, offset = [], 0
    for doc_id, ids in token_ids.items():
        expected.append(
            (
                doc_id,
                offset,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 2], "<u4").tobytes()),
            )
        )
        offset += len(ids) + 1
    assert_rows_equal(queries.token_file_index(spark, market), expected)


def test_predicts_language_of_held_out_documents(spark, market, corpus):
    held_out = [
        row
        for row in queries.held_out_languages(spark, market).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in corpus if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        row.lang_pred == corpus[row.doc_id]["lang"] for row in held_out
    ) >= 0.98 * len(held_out)


def test_standard_mixture_meets_source_targets(spark, market, corpus):
    rows = queries.source_mixture(spark, market).collect()
    sampled_word_counts = Counter()
    for row in rows:
        assert (
            row.size == len(corpus[row.doc_id]["text"].encode().split())
            and row.taken <= 2 * row.size
        )
        sampled_word_counts[row.source, row.target] += row.taken
    assert len(rows) == len(corpus)
    assert sum(target for _, target in sampled_word_counts) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    assert all(
        n_words == pytest.approx(target, rel=0.05)
        for (_, target), n_words in sampled_word_counts.items()
    )


def test_shard_metadata_matches_documents(spark, market, corpus):
    shards_df = queries.document_shards(spark, market)
    payloads = {doc_id: row["text"].encode() for doc_id, row in corpus.items()}
    assert_rows_equal(
        shards_df.selectExpr(
            "doc_id",
            "size",
            "text_crc32",
            "shard BETWEEN 0 AND 15 AND grown_shard IN (shard, 16)",
        ),
        [
            (doc_id, len(payload) + 1, zlib.crc32(payload), True)
            for doc_id, payload in payloads.items()
        ],
    )
