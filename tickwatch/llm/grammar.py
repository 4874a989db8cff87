"""Re-Pair grammar compression (Larsson and Moffat, 1999) of one shard's token ids.

Each pass replaces a batch of the most frequent symbol pairs with new symbols. When two pairs overlap, the more
frequent one takes priority, as it would if they were replaced sequentially.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickwatch.llm.batches import sizes_to_offsets, iter_chunks, take_lists

SYMBOLS_PER_INDEX_ENTRY = 256

_FIRST_PASS_RULES = 2048
_NO_RANK = 0xFFFF
_ALL_POSITIONS = slice(None)
_SLOT_BITS = 19
# 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Grammar(NamedTuple):
    """A grammar-compressed sequence of token ids with random access.

    Symbol s is the token id `alphabet[s]` if `s < len(alphabet)`, and the pair `rules[s - len(alphabet)]` otherwise.
    `lengths` holds the expanded length of each symbol. `marks` is a sparse index holding the token offset of every
    `SYMBOLS_PER_INDEX_ENTRY`-th symbol of `sequence`.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    marks: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in `[start, stop)` within the shard, expanding only the symbols that cover that range."""
        if start == stop:
            return np.empty(0, "<u4")
        start_block = np.searchsorted(self.marks, start, "right") - 1
        stop_block = np.searchsorted(self.marks, stop)
        symbols = self.sequence[
            start_block * SYMBOLS_PER_INDEX_ENTRY : stop_block * SYMBOLS_PER_INDEX_ENTRY
        ]
        return self._expand(symbols, start - self.marks[start_block], stop - start)

    def decode_all(self) -> np.ndarray:
        """Decode the whole shard, expanding each distinct symbol only once."""
        is_used = np.zeros(len(self.lengths), bool)
        is_used[self.sequence] = True
        offsets = sizes_to_offsets(self.lengths * is_used)
        return take_lists(
            self._expand(np.flatnonzero(is_used), 0, offsets[-1]),
            offsets,
            self.sequence,
        )[0]

    def _expand(self, symbols: np.ndarray, offset: int, n_ids: int) -> np.ndarray:
        ids = np.empty(n_ids, "<u4")
        positions = sizes_to_offsets(self.lengths[symbols])[:-1] - offset
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + self.lengths[symbols] > 0)
            is_rule = symbols >= len(self.alphabet)
            leaves = np.flatnonzero(in_range & ~is_rule)
            pairs = np.flatnonzero(in_range & is_rule)
            ids[positions[leaves]] = self.alphabet[symbols[leaves]]
            (left, right), positions = (
                self.rules.take(symbols[pairs] - len(self.alphabet), axis=0).T,
                positions[pairs],
            )
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self.lengths[left]])
        return ids

    def to_bytes(self) -> dict[str, bytes]:
        """Serialise each array as little-endian integers."""
        return {name: array.tobytes() for name, array in self._asdict().items()}

    @classmethod
    def from_bytes(
        cls,
        alphabet: bytes,
        rules: bytes,
        lengths: bytes,
        marks: bytes,
        sequence: bytes,
    ) -> Grammar:
        """Deserialise a grammar from the output of `to_bytes`."""
        dtype = _symbol_dtype(len(alphabet) // 4)
        return cls(
            np.frombuffer(alphabet, "<u4"),
            np.frombuffer(rules, dtype).reshape(-1, 2),
            np.frombuffer(lengths, "<u4"),
            np.frombuffer(marks, "<i8"),
            np.frombuffer(sequence, dtype),
        )


def compress(ids: np.ndarray, min_uses: int = 5) -> Grammar:
    """Replace pairs until none occurs `min_uses` times (a rule's break-even point) or the symbol space runs out."""
    is_present = np.zeros(ids.max(initial=0) + 1, bool)
    is_present[ids] = True
    alphabet = np.flatnonzero(is_present).astype("<u4")
    dtype = _symbol_dtype(len(alphabet))
    sequence = (np.cumsum(is_present) - 1).astype(dtype)[ids]
    max_symbols = min(np.iinfo(dtype).max + 1, len(alphabet) + _NO_RANK)

    rules = np.empty((0, 2), dtype)
    lengths = np.ones(len(alphabet), "<u4")
    max_rules = _FIRST_PASS_RULES
    candidates = _ALL_POSITIONS
    while (n_free := max_symbols - len(lengths)) >= _FIRST_PASS_RULES:
        sequence, candidates, new_rules = _replace_pairs(
            sequence, candidates, len(lengths), min(max_rules, n_free), min_uses
        )
        if not len(new_rules):
            break
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=lengths.dtype)]
        )
        max_rules *= 2
    block_sizes = np.add.reduceat(
        lengths[sequence],
        np.arange(0, len(sequence), SYMBOLS_PER_INDEX_ENTRY),
        dtype=lengths.dtype,
    )
    block_offsets = sizes_to_offsets(block_sizes)[:-1].astype("<i8")
    return Grammar(alphabet, rules, lengths, block_offsets, sequence)


def _symbol_dtype(alphabet_size: int) -> np.dtype:
    """Return uint16 if that leaves at least half of the symbol space for rules, otherwise uint32."""
    return np.dtype("<u2" if alphabet_size <= 1 << 15 else "<u4")


def _replace_pairs(
    sequence: np.ndarray,
    candidates: np.ndarray | slice,
    next_symbol: int,
    max_rules: int,
    min_uses: int,
) -> tuple[np.ndarray, np.ndarray | slice, np.ndarray]:
    """Run one replacement pass and return the shortened sequence, its candidate positions and the new rules.

    A pair of existing symbols never becomes more frequent. So once `max_rules` covers all frequent pairs, the next
    pass only needs to count the positions that held one and those adjacent to a new symbol. The input `sequence`
    is modified in place and must not be reused.
    """
    # An overlapping view at twice the symbol width reads each adjacent pair as a single integer key.
    keys = np.ndarray(
        max(len(sequence) - 1, 0),
        f"<u{2 * sequence.itemsize}",
        sequence,
        strides=sequence.strides,
    )
    keys = np.ascontiguousarray(keys[candidates])
    frequent_pairs = _find_frequent_keys(keys, min_uses)
    pairs = frequent_pairs[:max_rules]
    ranks, is_candidate = _lookup_pair_ranks(keys, pairs)
    positions, ranks = _select_non_overlapping_pairs(ranks, candidates)
    meets_min_uses = np.bincount(ranks, minlength=len(pairs)) >= min_uses
    replace_mask = meets_min_uses.take(ranks)
    positions = positions[replace_mask]
    ranks = ranks[replace_mask]

    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][positions] = False
    sequence[positions] = (
        (next_symbol + np.cumsum(meets_min_uses) - 1).astype(sequence.dtype).take(ranks)
    )
    if len(frequent_pairs) <= max_rules:
        candidate_mask = np.zeros(len(sequence), bool)
        candidate_mask[:-1][candidates], candidate_mask[positions - 1] = (
            is_candidate,
            True,
        )
        candidates = np.flatnonzero(
            _filter_by_mask(candidate_mask.view(np.uint8), keep_mask).view(bool)[:-1]
        )
    else:
        candidates = _ALL_POSITIONS
    return (
        _filter_by_mask(sequence, keep_mask),
        candidates,
        pairs[meets_min_uses].view(sequence.dtype).reshape(-1, 2),
    )


def _find_frequent_keys(keys: np.ndarray, min_uses: int) -> np.ndarray:
    """Return the keys that occur at least `min_uses` times, most frequent first."""
    keys = np.sort(keys)
    shifted_keys = keys[min_uses - 1 :]
    base_keys = keys[: len(shifted_keys)]
    is_run_start = base_keys == shifted_keys
    is_run_start[1:] &= base_keys[1:] != base_keys[:-1]
    run_starts = np.flatnonzero(is_run_start)
    counts = np.searchsorted(keys, keys[run_starts], "right") - run_starts
    return keys[run_starts[np.argsort(-counts, kind="stable")]]


def _select_non_overlapping_pairs(
    ranks: np.ndarray, candidates: np.ndarray | slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of the candidate pairs that outrank both overlapping neighbours."""
    positions = np.flatnonzero(ranks != _NO_RANK)
    ranks = ranks.take(positions)
    if not isinstance(candidates, slice):
        positions = candidates.take(positions)
    is_disjoint = np.diff(positions) > 1
    # In a run of one repeated symbol a pair overlaps itself, so only every other occurrence can be replaced.
    self_overlaps = np.flatnonzero((ranks[1:] == ranks[:-1]) & ~is_disjoint)
    ranks[self_overlaps + 1 - positions[self_overlaps] % 2] = _NO_RANK
    is_selected = ranks != _NO_RANK
    is_selected[1:] &= is_disjoint | (ranks[1:] < ranks[:-1])
    is_selected[:-1] &= is_disjoint | (ranks[:-1] < ranks[1:])
    selected_indices = np.flatnonzero(is_selected)
    return positions.take(selected_indices), ranks.take(selected_indices)


def _filter_by_mask(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return `values[mask]` using Arrow, which is faster than NumPy for an irregular mask."""
    bitmap = pa.Array.from_buffers(
        pa.bool_(),
        len(mask),
        [None, pa.py_buffer(np.packbits(mask, bitorder="little"))],
    )
    return pa.array(values).filter(bitmap).to_numpy().copy()


def _lookup_pair_ranks(
    keys: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index in `pairs` via a hash table, and whether its slot is occupied.

    On a hash collision, the lower-priority pair is deferred to a later pass.
    """
    key_bits = 8 * keys.itemsize

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (
            values * keys.dtype.type(_HASH_MULTIPLIER >> 64 - key_bits)
            >> key_bits - _SLOT_BITS
        )

    slot_ranks = np.full(1 << _SLOT_BITS, _NO_RANK, np.uint16)
    keys_by_rank = np.zeros(_NO_RANK + 1, keys.dtype)
    np.minimum.at(
        slot_ranks, hash_to_slots(pairs), np.arange(len(pairs), dtype=np.uint16)
    )
    keys_by_rank[: len(pairs)] = pairs
    ranks = np.empty(len(keys), np.uint16)
    is_occupied = np.empty(len(keys), bool)
    for chunk in iter_chunks(len(keys)):
        chunk_ranks = slot_ranks.take(hash_to_slots(keys[chunk]))
        is_occupied[chunk] = chunk_ranks != _NO_RANK
        ranks[chunk] = chunk_ranks | (
            keys_by_rank.take(chunk_ranks) != keys[chunk]
        ) * np.uint16(_NO_RANK)
    return ranks, is_occupied
