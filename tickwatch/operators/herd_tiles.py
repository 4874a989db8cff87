"""Executor-side NumPy routines that compare two tiles of cohorts for `comovement`."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

_FIELDS = ("herd_no", "herd_size", "n_slots")


def link_tiles(
    words: Iterable[pa.RecordBatch], tile_size: int, min_shared: int, one_in: int
) -> pa.RecordBatch:
    """Count shared slots for every pair of cohorts across two tiles, one bitmap word at a time.

    Instead of individual links, return a (herd_no, partners, root_no) row for each linked cohort. `partners` is
    its count of linked stocks within this tile pair, and `root_no` identifies its local connected component.
    """
    n_shared = np.zeros((tile_size, tile_size), np.int64)
    left, right = np.zeros((2, len(_FIELDS), tile_size), np.int64)
    for batch in words:
        for cohorts, other_cohorts in zip(
            batch["herds"], batch["other_herds"], strict=True
        ):
            (rows, bits), (columns, other_bits) = _register_cohorts(
                cohorts.values, left
            ), _register_cohorts(other_cohorts.values, right)
            n_shared[np.ix_(rows, columns)] += np.bitwise_count(
                bits[:, None] & other_bits
            )

    (ids, sizes, n_slots), (other_ids, other_sizes, other_n_slots) = left, right
    adjacency = (n_shared >= max(min_shared, 1)) & (
        n_shared * one_in >= n_slots[:, None] + other_n_slots - n_shared
    )
    roots, other_roots = _propagate_min_labels(adjacency, ids, other_ids)
    # Comparing a tile with itself yields each link twice, so count one direction only. Exclude stock self-links.
    forward_links = adjacency & (ids[:, None] < other_ids)
    intra_cohort_counts = (adjacency & (ids[:, None] == other_ids)).any(axis=1) * (
        sizes - 1
    )
    result = {
        "herd_no": np.concatenate([ids, other_ids]),
        "partners": np.concatenate(
            [forward_links @ other_sizes + intra_cohort_counts, sizes @ forward_links]
        ),
        "root_no": np.concatenate([roots, other_roots]),
    }
    return pa.record_batch(result).filter(
        np.concatenate([adjacency.any(axis=1), adjacency.any(axis=0)])
    )


def _register_cohorts(
    cohorts: pa.StructArray, tile: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Write one bitmap word's cohort metadata into `tile` in place, and return the cohorts' tile indices and bits."""
    fields = [cohorts.field(name).to_numpy() for name in _FIELDS]
    indices = fields[0] % tile.shape[1]
    tile[:, indices] = fields
    return indices, cohorts.field("bits").to_numpy().view(np.uint64)


def _propagate_min_labels(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label connected components by propagating the minimum row and column labels along links until convergence."""
    while True:
        columns = (
            np.where(adjacency, rows[:, None], columns).min(axis=0).clip(max=columns)
        )
        updated_rows = (
            np.where(adjacency, columns, rows[:, None]).min(axis=1).clip(max=rows)
        )
        if np.array_equal(updated_rows, rows):
            return rows, columns
        rows = updated_rows
