"""I-Match document fingerprints (Chowdhury et al., 2002) with lexicon randomisation (Kołcz et al., 2004).

The lexicon contains terms with mid-range inverse document frequency (IDF), which excludes stop words and typos.
A text's distinct lexicon terms are sorted and hashed, once for the whole lexicon and once for each of several
random subsets of it. An edit changes only the hashes whose subset contains an edited term. The subsets decrease
in size, so the fraction of matching hashes falls gradually as texts become less similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.batches import (
    buffer_output,
    parent_indices,
    map_text_batches,
    lookup_indices,
    iter_text_slices,
    split_terms,
)
from tickwatch.llm.rows import stored

_SEPARATOR = ":"
_SUBSETS_PER_HALVING = 3

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


@dataclass(frozen=True)
class Lexicon:
    """Broadcast 64-bit hashes of the terms within the IDF range."""

    term_hashes: Broadcast


def fit_lexicon(
    documents: DataFrame,
    min_idf: float = math.log(2),
    max_idf: float = math.log(2000),
    max_terms: int = 1 << 23,
) -> Lexicon:
    """Build a lexicon of the `text` terms that occur in at least two rows and have an IDF in [min_idf, max_idf].

    Terms are lowercased sequences of letters, marks and digits. IDF is ln(total rows / rows containing the term),
    counting null and duplicate rows. The lexicon does not grow with the corpus: its size is at most exp(max_idf)
    times the mean number of distinct terms per text. Raises ValueError instead of truncating above `max_terms`.
    """
    n_rows = documents.count()
    partial_counts = documents.select("text").mapInArrow(
        buffer_output(_count_document_frequencies), "term long, n long"
    )
    frequencies = partial_counts.groupBy("term").agg(F.sum("n").alias("n"))
    lexicon_df = stored(
        frequencies.filter(
            (F.col("n") > 1) & F.log(n_rows / F.col("n")).between(min_idf, max_idf)
        )
    )
    if lexicon_df.count() > max_terms:
        raise ValueError(f"the band holds more than {max_terms} terms; lower max_idf")
    term_hashes = lexicon_df.select("term").toArrow()["term"].combine_chunks()
    return Lexicon(documents.sparkSession.sparkContext.broadcast(term_hashes))


def fingerprint(
    text: Column, lexicon: Lexicon, subsets: int = 36, min_terms: int = 5
) -> Column:
    """Return one hex hash per subset, joined by colons. A subset with none of the text's terms has an empty slot.

    Term order and repetition are ignored. A text with fewer than `min_terms` lexicon terms uses all of its terms
    to avoid false matches between short texts. Null texts and texts with no terms have only empty slots.
    """
    if subsets < 1:
        raise ValueError("subsets must be positive")
    term_hashes = lexicon.term_hashes
    return map_text_batches(
        text,
        lambda texts: _compute_fingerprints(
            texts, term_hashes.value, subsets, min_terms
        ),
        "string",
    )


def fingerprint_documents(
    documents: DataFrame, lexicon: Lexicon | None = None
) -> DataFrame:
    """Add or replace `fingerprint`, computed from the full `text`. Fits a lexicon on `documents` if none is given."""
    return documents.withColumn(
        "fingerprint", fingerprint(F.col("text"), lexicon or fit_lexicon(documents))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes among slots non-empty in either fingerprint, or 1 if all are empty."""
    matches = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda a, b: F.when((a != "") | (b != ""), a == b),
    )
    comparisons = F.array_compact(matches)
    return F.when(left == right, 1.0).otherwise(
        F.try_divide(F.size(F.array_remove(comparisons, False)), F.size(comparisons))
    )


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted term hashes, and the sorted, distinct (text index, term index) pairs as two arrays."""
    terms, occurrences, offsets = split_terms(
        texts,
        lambda words: pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+"),
    )
    term_bytes = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes, hash_indices = np.unique(
        np.fromiter(map(xxhash.xxh64_intdigest, term_bytes), np.uint64),
        return_inverse=True,
    )
    pairs = np.sort(parent_indices(offsets) << 32 | hash_indices[occurrences])
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return hashes, pairs >> 32, pairs & 0xFFFFFFFF


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            hashes, _, term_indices = _distinct_terms(batch["text"][text_slice])
            yield pa.record_batch(
                {
                    "term": hashes.view(np.int64),
                    "n": np.bincount(term_indices, minlength=len(hashes)),
                }
            )


def _compute_fingerprints(
    texts: pa.Array, lexicon: pa.Array, subsets: int, min_terms: int
) -> pa.Array:
    hashes, text_indices, term_indices = _distinct_terms(texts)
    in_lexicon = (lookup_indices(pa.array(hashes.view(np.int64)), lexicon) >= 0)[
        term_indices
    ]
    keep_mask = (
        in_lexicon
        | (np.bincount(text_indices[in_lexicon], minlength=len(texts)) < min_terms)[
            text_indices
        ]
    )
    text_indices, term_indices = text_indices[keep_mask], term_indices[keep_mask]

    def hash_subset(subset_index: int) -> list[str]:
        selected = np.flatnonzero(_in_subset(hashes, subset_index)[term_indices])
        hash_bytes = hashes[term_indices[selected]].astype("<u8").tobytes()
        offsets = (
            8 * np.searchsorted(text_indices[selected], np.arange(len(texts) + 1))
        ).tolist()
        return [
            xxhash.xxh64_hexdigest(hash_bytes[start:stop]) if stop > start else ""
            for start, stop in pairwise(offsets)
        ]

    return pa.array(
        map(_SEPARATOR.join, zip(*map(hash_subset, range(subsets)))), pa.string()
    )


def _in_subset(hashes: np.ndarray, subset_index: int) -> np.ndarray:
    """Return a subset's membership mask. Subset 0 is the whole lexicon; the others are sampled independently."""
    mixed = hashes + np.uint64(_GOLDEN_GAMMA * subset_index % (1 << 64))
    mixed = (mixed ^ mixed >> 30) * np.uint64(_MIX_FIRST)
    mixed = (mixed ^ mixed >> 27) * np.uint64(_MIX_SECOND)
    return mixed >> 32 < int(2 ** (32 - subset_index / _SUBSETS_PER_HALVING))
