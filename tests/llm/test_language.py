"""Tests for language identification, using synthetic languages."""

import math

import pytest

from tests.llm.corpus import (
    make_documents_df,
    has_unchanged_extra_columns,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, make_df
from tickwatch.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)

LABELLED_SCHEMA = "lang string, text string"
ALPHABETS = {"aa": "aeiklmnst", "bb": "aeoubdgrst", "cc": "éèaioulmrç"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 80, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(90)
    ]
    labelled_df = make_documents_df(
        spark,
        [*rows, rows[0], (None, "unlabelled"), ("dd", None), ("ee", "123")],
        LABELLED_SCHEMA,
    )
    return fit_language_model(labelled_df, texts_per_language=60)


def predict_languages(spark, model, texts):
    rows = identify_language(
        make_documents_df(spark, enumerate(texts)), model
    ).collect()
    return [(row.lang_pred, row.score) for row in sorted(rows)]


def test_identifies_held_out_texts_with_out_of_vocabulary_words(spark, model):
    held_out = [
        (lang, generate_text(seed, 12, ALPHABETS[lang], 10**9))
        for lang in ALPHABETS
        for seed in range(500, 600)
    ]
    predictions = predict_languages(spark, model, [text for _, text in held_out])
    assert model.languages == list(ALPHABETS)
    assert (
        sum(
            lang == lang_pred
            for (lang, _), (lang_pred, _) in zip(held_out, predictions, strict=True)
        )
        >= 297
    )


def test_backs_off_to_shorter_ngrams_only_when_needed(spark):
    model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [("p", "ab ab ab cd"), ("q", "ab xy")]),
        longest_ngram=2,
    )
    by_word, by_bigram, by_unigram, unknown = predict_languages(
        spark, model, ["AB", "xz", "zcz", "zzz"]
    )
    assert by_word[0] == "p" and math.isclose(by_word[1], (3 / 4) / (3 / 4 + 1 / 2))
    assert by_bigram[0] == "q" and math.isclose(by_bigram[1], (1 / 6) / (1 / 6 + 1e-7))
    assert by_unigram[0] == "p" and math.isclose(
        by_unigram[1], (1 / 8) / (1 / 8 + 1e-7)
    )
    assert unknown == ("p", 0.5)


def test_duplicates_do_not_shrink_per_language_training_sample(spark):
    texts = [generate_text(seed, 3, ALPHABETS["aa"], 10**9) for seed in range(30)]
    rows = [("aa", text) for text in texts] + [
        ("bb", generate_text(1, 80, ALPHABETS["bb"]))
    ]
    baseline_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, rows), texts_per_language=30
    )
    skewed_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, rows + rows[:1] * 3000), texts_per_language=30
    )
    assert sorted(skewed_model.tables.value[0].keys.to_pylist()) == sorted(
        baseline_model.tables.value[0].keys.to_pylist()
    )


def test_scores_long_text_without_truncation(spark, model):
    [(lang, score)] = predict_languages(
        spark,
        model,
        [
            f"{generate_text(1, 9000, ALPHABETS['aa'])} {generate_text(2, 21_000, ALPHABETS['cc'])}"
        ],
    )
    assert lang == "cc" and 0.6 < score < 0.8


def test_edge_case_rows_are_preserved_and_only_texts_without_letters_are_undetermined(
    spark, model
):
    rows = [*edge_case_rows(), (1, "12 + 3 \u0301")]
    result_df = identify_language(
        make_documents_df(spark, rows).selectExpr("*", "'old' AS score", "0 AS guess"),
        model,
    )
    assert_rows_equal(
        result_df.selectExpr(
            "doc_id", "lang_pred = 'und' AND score = 0", "score BETWEEN 0 AND 1"
        ),
        [
            (doc_id, not any(map(str.isalpha, text or "")), True)
            for doc_id, text in rows
        ],
    )
    assert has_unchanged_extra_columns(result_df)


def test_filtering_keeps_clean_texts_unchanged(spark, model):
    docs_df = make_documents_df(
        spark,
        enumerate(
            [generate_text(700, 40, ALPHABETS["bb"]), "слова без языка", "404", None]
        ),
    )
    assert_rows_equal(
        filter_by_language_score(docs_df, model), docs_df.filter("doc_id = 0")
    )


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert (
        predict_languages(spark, empty_model, ["word"]) == [("und", 0.0)]
        and predict_languages(spark, empty_model, []) == []
    )
    assert_rows_equal(
        filter_by_language_score(
            make_documents_df(spark, [(1, "word"), (2, "404")]), empty_model
        ).select("doc_id"),
        [(1,)],
    )
