"""Tests for grammar compression and lossless round trips through token files."""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows_equal
from tickwatch.llm import token_files
from tickwatch.llm.grammar import Grammar, compress
from tickwatch.llm.token_files import (
    read_token_documents,
    read_token_range,
    write_token_files,
)
from tickwatch.llm.tokenizer import split_into_words, encode_words
from tickwatch.session import settings as spark_settings

PHRASES = st.lists(
    st.tuples(st.lists(st.integers(0, 4), max_size=4), st.integers(1, 150)), max_size=12
)
FRAGMENTS = st.sampled_from(
    [*" \n\x0b\x1c.,'!sa1Éÿ×İ\u0301\u00a0", "<|endoftext|>"]
) | st.characters(codec="utf-8")


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=200, deadline=None, database=None)
@given(PHRASES, st.data())
def test_grammar_round_trips_any_range(phrases, data):
    ids = np.array(
        [token for phrase, repeats in phrases for token in phrase * repeats], np.int32
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert (
        Grammar.from_bytes(**compress(ids).to_bytes()).decode(start, stop).tolist()
        == ids[start:stop].tolist()
    )


@pytest.mark.parametrize("n_ids", [50, 200_000])
def test_large_shards_support_random_access_with_16_and_32_bit_symbols(n_ids):
    rng = np.random.default_rng(2)
    ids = np.concatenate(
        [rng.integers(0, n_ids, 100_000), np.tile(rng.integers(0, n_ids, 500), 200)]
    )
    grammar = Grammar.from_bytes(**compress(ids).to_bytes())
    assert (
        grammar.sequence.itemsize == (2 if n_ids == 50 else 4)
        and len(grammar.sequence) < 101_000
    )
    for start, stop in [(0, len(ids)), *np.sort(rng.integers(0, len(ids), (20, 2)))]:
        assert np.array_equal(grammar.decode(start, stop), ids[start:stop])


@settings(max_examples=100, deadline=None, database=None)
@given(PHRASES)
def test_decode_all_round_trips_full_shard(phrases):
    ids = [token for phrase, repeats in phrases for token in phrase * repeats]
    assert (
        Grammar.from_bytes(**compress(np.array(ids, np.int32)).to_bytes())
        .decode_all()
        .tolist()
        == ids
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS).map("".join), max_size=4))
def test_split_into_words_is_zero_copy_and_preserves_token_ids(tokenizer, texts):
    batch = pa.array(["skipped", *texts])[1:]
    words, offsets = split_into_words(batch)
    assert not len(words) or words.buffers()[2].address == batch.buffers()[
        2
    ].address + len("skipped")
    for text, (start, stop) in zip(texts, pairwise(offsets), strict=True):
        ids = encode_words(
            tokenizer, pc.ascii_ltrim_whitespace(words[start:stop])
        ).flatten()
        assert ids.to_pylist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_compress_replaces_most_frequent_pair_first_and_nests_rules():
    grammar = compress(np.array([7, 8, 9] * 1000 + [7, 8]))
    assert grammar.alphabet[grammar.rules[0]].tolist() == [7, 8]
    assert (
        len(grammar.sequence) < 30 and grammar.lengths[grammar.sequence].sum() == 3002
    )


def test_token_files_round_trip_edge_case_rows_in_doc_id_order(
    spark, tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "_MEMO_BYTES", 2000)
    rows = edge_case_rows() + [
        (doc_id, generate_text(doc_id, 200)) for doc_id in range(400, 200, -1)
    ]
    path = str(tmp_path / "tokens")
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_documents_df(spark, rows),
            path,
            tokenizer,
            end_id=2,
            shard_bytes=10_000,
        )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    written_df = read_token_documents(spark, path)
    assert_rows_equal(
        written_df.drop("start"),
        [(doc_id, len(ids), ids_to_bytes(ids)) for doc_id, ids in encoded],
    )

    sorted_rows = sorted(written_df.collect(), key=lambda row: row.start)
    doc_ids = [row.doc_id for row in sorted_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in sorted_rows] == list(
        accumulate((row.n_tokens for row in sorted_rows[:-1]), initial=0)
    )
    shards = [
        shard
        for file in sorted(tmp_path.glob("tokens/part-*"))
        for shard in pq.read_table(file).to_pylist()
    ]
    assert (
        len(shards) > 16
        and [doc_id for shard in shards for doc_id in shard["doc_ids"]] == doc_ids
    )

    stream = b"".join(row.id_bytes for row in sorted_rows)
    start = sorted_rows[30].start + 7
    chunks = sorted(read_token_range(spark, path, start, start + 20_000).collect())
    assert (
        len(chunks) > 1
        and b"".join(row.id_bytes for row in chunks)
        == stream[4 * start : 4 * (start + 20_000)]
    )


def test_encodes_full_text_when_tokenizer_merges_across_words(spark, tmp_path):
    cross_word_tokenizer = Tokenizer(
        models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])
    )
    path = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, [(1, "s s")]), path, cross_word_tokenizer, end_id=9
    )
    assert_rows_equal(
        read_token_documents(spark, path), [(1, 0, 3, ids_to_bytes([2, 0, 9]))]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_write_handles_empty_input_and_null_text(spark, tokenizer, tmp_path, rows):
    write_token_files(
        make_documents_df(spark, rows), str(tmp_path / "tokens"), tokenizer, end_id=2
    )
    assert_rows_equal(
        read_token_documents(spark, str(tmp_path / "tokens")),
        [(1, 0, 1, ids_to_bytes([2]))] * len(rows),
    )
