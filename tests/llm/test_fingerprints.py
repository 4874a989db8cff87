"""Tests for I-Match fingerprints."""

import math
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    has_unchanged_extra_columns,
    edge_case_rows,
    generate_text,
)
from tests.support import make_df
from tickwatch.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fit_lexicon,
    fingerprint_similarity,
)

TEXTS = [f"everywhere {generate_text(seed, 300)}" for seed in range(120)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(make_documents_df(spark, enumerate(TEXTS)), max_idf=math.log(35))


def compute_similarities(spark, lexicon, pairs):
    pairs_df = make_df(spark, "a string, b string", pairs).coalesce(1)
    fingerprints_df = pairs_df.select(
        *(fingerprint(F.col(name), lexicon).alias(name) for name in pairs_df.columns)
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]


def test_first_hash_covers_sorted_terms_within_idf_range(spark, lexicon):
    doc_frequencies = Counter(term for text in TEXTS for term in set(text.split()))
    lexicon_terms = {
        term for term, n in doc_frequencies.items() if 2 <= len(TEXTS) / n <= 35
    }
    assert len(lexicon.term_hashes.value) == len(lexicon_terms)
    for row in fingerprint_documents(
        make_documents_df(spark, enumerate(TEXTS[:5])), lexicon
    ).collect():
        hashes = sorted(
            xxhash.xxh64_intdigest(term.encode())
            for term in lexicon_terms & set(row.text.split())
        )
        packed_hashes = b"".join(value.to_bytes(8, "little") for value in hashes)
        assert row.fingerprint.split(":")[0] == xxhash.xxh64_hexdigest(packed_hashes)


def test_fingerprint_ignores_word_order_case_stop_words_and_typos(spark, lexicon):
    perturbed_text = ", ".join(reversed(TEXTS[0].upper().split()[1:])) + " tpyo"
    assert compute_similarities(spark, lexicon, [(TEXTS[0], perturbed_text)]) == [1]


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    def replace_last_words(seed, n_words):
        return " ".join(
            TEXTS[seed].split()[:-n_words] + TEXTS[seed + 1].split()[-n_words:]
        )

    pairs = [
        (TEXTS[seed], replace_last_words(seed, n_words))
        for n_words in (3, 30, 150, 300)
        for seed in range(40)
    ]
    similarities = compute_similarities(spark, lexicon, pairs)
    mean_1pct, mean_10pct, mean_50pct, mean_100pct = (
        sum(similarities[start : start + 40]) / 40 for start in range(0, 160, 40)
    )
    assert (
        1 > mean_1pct > mean_10pct > mean_50pct > mean_100pct
        and mean_1pct > 0.6
        and mean_100pct < 0.05
    )


def test_distinguishes_texts_without_lexicon_terms(spark, lexicon):
    pairs = [("xx yy", "zz ww"), ("xx yy", "YY xx"), (None, ""), (None, "xx")]
    assert compute_similarities(spark, lexicon, pairs) == [0, 1, 1, 0]


def test_edge_case_rows_are_preserved_and_duplicate_texts_share_a_fingerprint(spark):
    result_df = fingerprint_documents(
        make_documents_df(spark, edge_case_rows()).withColumn("fingerprint", F.lit(0))
    )
    rows = result_df.select("text", "fingerprint").collect()
    assert len(rows) == len(edge_case_rows()) and all(
        row.fingerprint.count(":") == 35 for row in rows
    )
    assert len(set(rows)) == len(
        {text for _, text in edge_case_rows()}
    ) and has_unchanged_extra_columns(result_df)


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()


def test_rejects_lexicon_exceeding_max_terms(spark):
    with pytest.raises(ValueError, match="more than 10 terms"):
        fit_lexicon(make_documents_df(spark, enumerate(TEXTS)), max_terms=10)
