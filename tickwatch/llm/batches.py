"""Array helpers for processing Arrow batches in Spark tasks.

Variable-length lists are stored as flat `values` and `offsets`: list i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are many times larger than the input text, so process batches in slices of about this size.
_SLICE_BYTES = 2 << 20
_MAX_BUFFER_BYTES = 128 << 20

BatchMap = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def take_lists(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the lists at `indices`, in that order."""
    sizes = offsets[1:].take(indices)
    value_chunks = [values[:0]]
    for chunk in iter_chunks(len(indices)):
        starts = offsets.take(indices[chunk])
        sizes[chunk] -= starts
        value_chunks.append(values.take(expand_ranges(starts, sizes[chunk])))
    return np.concatenate(value_chunks), sizes_to_offsets(sizes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into `lists.flatten()`. Null lists are treated as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def drop_empty_strings(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Drop the empty strings left by splitting, and return the remaining values and their offsets."""
    values = lists.flatten()
    is_non_empty = pc.binary_length(values).to_numpy() > 0
    if is_non_empty.all():
        return values, list_offsets(lists)
    return (
        values.filter(is_non_empty),
        sizes_to_offsets(is_non_empty)[list_offsets(lists)],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words and per-text offsets. Null texts have no words."""
    return drop_empty_strings(pc.ascii_split_whitespace(texts))


def split_terms(
    texts: pa.Array, split_fn: Callable[[pa.Array], pa.ListArray]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words, then into terms by applying `split_fn` to the distinct words only.

    Returns the distinct terms, the term index of each occurrence, and per-text offsets into those indices.
    """
    words, word_offsets = split_words(texts)
    words = words.dictionary_encode()
    terms, term_offsets = drop_empty_strings(split_fn(words.dictionary))
    terms = terms.dictionary_encode()
    term_indices, offsets = take_lists(
        terms.indices.to_numpy(), term_offsets, words.indices.to_numpy()
    )
    return terms.dictionary, term_indices, offsets[word_offsets]


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def iter_chunks(n_values: int, chunk_size: int = 1 << 15) -> Iterator[slice]:
    """Yield array slices small enough for their intermediate arrays to fit in the CPU cache."""
    return (
        slice(start, start + chunk_size) for start in range(0, n_values, chunk_size)
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into one or more slices of about `max_bytes` each. Longer texts are never split."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_text_batches(
    text: Column, map_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `map_fn` to a text column as an Arrow UDF, processing each batch in slices."""

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [map_fn(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(map_slices, result_type)(text)


def buffer_output(map_fn: BatchMap, max_bytes: int = _MAX_BUFFER_BYTES) -> BatchMap:
    """Wrap a `mapInArrow` function to buffer its output until the input ends or the buffer reaches `max_bytes`.

    Spark reads a worker's output only when it cannot send more input. Yielding after every batch therefore
    keeps the socket full in both directions, and a packet dropped in that state can hang the task indefinitely.
    """

    def map_buffered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = deque(), 0
        for result in map_fn(batches):
            buffer.append(result)
            buffered_bytes += result.get_total_buffer_size()
            if buffered_bytes >= max_bytes:
                yield from _drain_queue(buffer)
                buffered_bytes = 0
        yield from _drain_queue(buffer)

    return map_buffered


def _drain_queue(queue: deque[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while queue:
        yield queue.popleft()
