"""Language identification by word-first backoff, based on the HeLI method (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word
backs off to the mean log frequency of its longest character n-grams found in the model. A text's score is the mean
over its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickwatch.llm.batches import (
    sizes_to_offsets,
    buffer_output,
    parent_indices,
    map_text_batches,
    lookup_indices,
    iter_text_slices,
    expand_ranges,
    split_terms,
)
from tickwatch.llm.rows import pack_row, stored, uniform, unpack_row
from tickwatch.scale.fence import with_columns_no_pushdown

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
_WORD_FEATURE_LENGTH = 0
# Penalty for a feature not seen in a language. Scores are stored as gains over this baseline.
_UNSEEN_LOG_FREQUENCY = math.log(1e-7)


@dataclass(frozen=True)
class LanguageModel:
    """The languages learned, and a broadcast table of feature gains for words and for each n-gram length."""

    languages: list[str]
    tables: Broadcast


def fit_language_model(
    labelled: DataFrame,
    texts_per_language: int = 5000,
    max_features: int = 1_000_000,
    longest_ngram: int = 4,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, dropping duplicates and rows where either is null.

    Training uses a hash-based sample of about `texts_per_language` texts per language, or all texts if there are
    fewer. The model keeps the most frequent features per language and feature length, at most `max_features` in
    total, which bounds the data collected to the driver and broadcast.
    """
    labelled = labelled.select("lang", "text").dropna()
    text_counts = (
        labelled.groupBy("lang")
        .agg(F.count_distinct(F.xxhash64("text")))
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    rates = F.create_map(
        *(
            F.lit(value)
            for lang, count in text_counts
            for value in (lang, texts_per_language / count)
        )
    )
    sample = labelled.filter(
        uniform(F.col("text")) < rates.cast("map<string,double>")[F.col("lang")]
    ).distinct()

    word_counts = sample.mapInArrow(
        buffer_output(_count_words), "lang string, word string, n long"
    )
    features = _count_features(
        stored(word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))),
        longest_ngram,
    )
    window = W.partitionBy("lang", "length")
    ranked = features.select(
        "lang",
        "length",
        "feature",
        F.greatest(
            F.log(F.col("n") / F.sum("n").over(window)) - _UNSEEN_LOG_FREQUENCY,
            F.lit(0.0),
        ).alias("gain"),
        F.row_number().over(window.orderBy(F.desc("n"), "feature")).alias("rank"),
    )
    top_features = ranked.filter(
        F.col("rank") * len(text_counts) * (longest_ngram + 1) <= max_features
    ).toArrow()

    languages = sorted(top_features["lang"].unique().to_pylist())
    tables = [
        _build_gain_table(top_features.filter(pc.field("length") == n), n, languages)
        for n in range(longest_ngram + 1)
    ]
    return LanguageModel(
        languages, labelled.sparkSession.sparkContext.broadcast(tables)
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score`, computed only from the full `text`.

    The score, from 0 to 1, is the mean per-word probability of the predicted language. Mixed-language texts and
    gibberish score low. Ties go to the first language in code point order. A text that is null or has no letters
    gets `und` and 0, as do all texts if the model has no languages. All input rows are preserved.
    """
    languages, tables = model.languages, model.tables
    prediction = map_text_batches(
        F.col("text"),
        lambda texts: _predict_languages(texts, languages, tables.value),
        "struct<lang:string,score:double>",
    )
    packed = with_columns_no_pushdown(
        pack_row(documents, guess=prediction), {"guess": F.col("guess")}
    )
    return unpack_row(packed, lang_pred=F.col("guess.lang"), score=F.col("guess.score"))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, for which `identify_language` detects a language scoring at least `min_score`.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    scored = identify_language(pack_row(documents, text=F.col("text")), model)
    return unpack_row(
        scored.filter(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        )
    )


def _split_letter_runs(words: pa.Array) -> pa.ListArray:
    return pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM]+")


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for text_slice in iter_text_slices(texts):
                words, word_indices, _ = split_terms(
                    texts[text_slice], _split_letter_runs
                )
                counts = np.bincount(word_indices, minlength=len(words))
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(words)), "word": words, "n": counts}
                )


def _count_features(words: DataFrame, longest_ngram: int) -> DataFrame:
    """Return (lang, length, feature, n) counts for whole words and for the n-grams of each space-padded word."""

    def explode_range(end: Column, name: str) -> Column:
        return F.explode(F.sequence(F.lit(1), end)).alias(name)

    padded = words.select(
        "lang",
        "n",
        F.split(F.concat(F.lit(" "), "word", F.lit(" ")), "").alias("letters"),
    )
    lengths = padded.select(
        "*", explode_range(F.least(F.size("letters"), F.lit(longest_ngram)), "length")
    )
    starts = lengths.select(
        "*", explode_range(F.size("letters") - F.col("length") + 1, "start")
    )
    ngram = F.array_join(F.slice("letters", F.col("start"), F.col("length")), "")
    ngrams = starts.select("lang", "length", ngram.alias("feature"), "n").filter(
        F.col("feature") != " "
    )
    whole_words = words.select(
        "lang",
        F.lit(_WORD_FEATURE_LENGTH).alias("length"),
        F.col("word").alias("feature"),
        "n",
    )
    return (
        whole_words.unionByName(ngrams)
        .groupBy("lang", "length", "feature")
        .agg(F.sum("n").alias("n"))
    )


def _build_gain_table(
    entries: pa.Table, length: int, languages: list[str]
) -> SimpleNamespace:
    """Build a sparse lookup table from each distinct feature to its languages and their gains."""
    features = entries["feature"].combine_chunks().dictionary_encode()
    codes = features.indices.to_numpy()
    keys = features.dictionary
    if length != _WORD_FEATURE_LENGTH:
        keys = _ngram_keys(
            _code_points("".join(keys.to_pylist())),
            length * np.arange(len(keys)),
            length,
        )
    order = np.argsort(codes)
    return SimpleNamespace(
        keys=keys,
        bounds=sizes_to_offsets(np.bincount(codes)),
        languages=lookup_indices(
            entries["lang"].combine_chunks(), pa.array(languages, pa.string())
        )[order],
        gains=entries["gain"].to_numpy()[order],
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _ngram_keys(code_points: np.ndarray, starts: np.ndarray, length: int) -> pa.Array:
    ngrams = code_points[starts[:, None] + np.arange(length)]
    return pa.Array.from_buffers(
        pa.binary(4 * length), len(starts), [None, pa.py_buffer(ngrams.tobytes())]
    )


def _predict_languages(
    texts: pa.Array, languages: list[str], tables: list[SimpleNamespace]
) -> pa.Array:
    predictions = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages:
        words, word_indices, offsets = split_terms(texts, _split_letter_runs)
        gains = _word_gains(words, len(languages), tables)
        text_indices = parent_indices(offsets)
        best_langs = np.argmax(
            [
                np.bincount(text_indices, gain[word_indices], len(texts))
                for gain in gains.T
            ],
            axis=0,
        )
        likelihoods = np.exp(gains)
        word_probs = (likelihoods / likelihoods.sum(axis=1, keepdims=True))[
            word_indices, best_langs[text_indices]
        ]
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions[has_letter] = best_langs[has_letter]
        scores[has_letter] = (
            np.bincount(text_indices, word_probs, len(texts))
            / np.maximum(np.diff(offsets), 1)
        )[has_letter]
    labels = pa.array([*languages, UNDETERMINED]).take(predictions)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores.clip(0, 1))], ["lang", "score"]
    )


def _word_gains(
    words: pa.Array, n_languages: int, tables: list[SimpleNamespace]
) -> np.ndarray:
    """Return a word-by-language gain matrix, backing off from the word to ever shorter n-grams until one matches."""
    totals = np.zeros((len(words), n_languages))
    n_matches = np.zeros(len(words))

    def accumulate_gains(
        table: SimpleNamespace, keys: pa.Array, word_indices: np.ndarray
    ) -> None:
        key_indices = lookup_indices(keys, table.keys)
        word_indices = word_indices[key_indices >= 0]
        key_indices = key_indices[key_indices >= 0]
        sizes = np.diff(table.bounds)[key_indices]
        entries = expand_ranges(table.bounds[key_indices], sizes)
        flat_indices = (
            np.repeat(word_indices, sizes) * n_languages + table.languages[entries]
        )
        np.add.at(totals.ravel(), flat_indices, table.gains[entries])
        np.add.at(n_matches, word_indices, 1.0)

    accumulate_gains(tables[_WORD_FEATURE_LENGTH], words, np.arange(len(words)))
    oov_indices = np.flatnonzero(n_matches == 0)
    oov_words = words.take(oov_indices)
    chars = _code_points(f" {'  '.join(oov_words.to_numpy(zero_copy_only=False))} ")
    offsets = sizes_to_offsets(pc.utf8_length(oov_words).to_numpy() + 2)
    for length in range(len(tables) - 1, 0, -1):
        counts = np.maximum(np.diff(offsets) - length + 1, 0) * (
            n_matches[oov_indices] == 0
        )
        accumulate_gains(
            tables[length],
            _ngram_keys(chars, expand_ranges(offsets[:-1], counts), length),
            np.repeat(oov_indices, counts),
        )
    return totals / np.maximum(n_matches, 1)[:, None]
