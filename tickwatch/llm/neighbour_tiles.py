"""NumPy kernels that build and search one segment of the neighbour graph within a single task.

Nodes are indexed within their segment, and the index after the last one is the padding sentinel. A link is packed into
one integer with the bit fields (owner, node, new flag, cost), so that plain sorts group, rank and deduplicate links.
It is new until its node's own neighbours have been explored. Traversal uses float32; all returned scores are float64.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tickwatch.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    list_offsets,
    lookup_indices,
)

_NODE_BITS = 18
_COST_BITS = 26
_NODE_SHIFT = _COST_BITS + 1
_OWNER_SHIFT = _NODE_SHIFT + _NODE_BITS
_NEW_FLAG = 1 << _COST_BITS

_RANDOM_GROUPINGS = 2
_RANDOM_CANDIDATES_PER_LINK = 16
# Batch sizes that bound the memory used by intermediate arrays.
_PAIRS_PER_BATCH = 1 << 17
_CANDIDATES_PER_BATCH = 1 << 21
_QUERIES_PER_BATCH = 64


def run_nn_descent(segment: pa.Table, degree: int, tolerance: float) -> pa.Table:
    """Return (id, vector, links), iterating until at most a `tolerance` fraction of the links changes."""
    if len(segment) >> _NODE_BITS:
        raise ValueError("the segment has too many nodes")
    segment = segment.sort_by("id")
    vectors = _to_scaled_float32(_vectors_to_matrix(segment["vector"]))
    links = _top_k_links(list(_initialise_links(vectors[:-1], degree)), degree)
    # A link is only ever replaced by a better one, so the loop terminates.
    while np.count_nonzero(links & _NEW_FLAG) > tolerance * len(segment) * degree:
        links = _refine_links(links, vectors, degree)
    owners, members = _unpack_endpoints(_build_neighbourhoods(links, degree))
    adjacency = to_list_array(
        segment["id"].to_numpy()[members],
        sizes_to_offsets(np.bincount(owners, minlength=len(segment))),
    )
    return pa.table(
        {"id": segment["id"], "vector": segment["vector"], "links": adjacency}
    )


def walk(
    queries: pa.Table, segment: pa.Table, wanted: int, beam: int, stride: int
) -> pa.Table:
    """Return each query's top `wanted` (query_id, id, score) by beam search from entry points and its `own` node."""
    segment = segment.sort_by("id")
    ids = segment["id"].combine_chunks()
    adjacency = segment["links"].combine_chunks()
    n_nodes = len(segment)
    links = _pad_lists(
        lookup_indices(adjacency.flatten(), ids),
        np.append(np.diff(list_offsets(adjacency)), 0),
        n_nodes,
    )
    entry_points = np.random.default_rng(0).permutation(n_nodes)[
        : 4 * math.isqrt(n_nodes)
    ]
    own_nodes = lookup_indices(queries["own"].combine_chunks(), ids) % (n_nodes + 1)
    query_vectors, vectors = _align_dimensions(queries, segment)
    scaled_vectors = _to_scaled_float32(vectors)

    def iter_candidates() -> Iterator[np.ndarray]:
        for batch in _iter_slices(len(query_vectors), _QUERIES_PER_BATCH):
            starts = np.column_stack(
                [own_nodes[batch], np.tile(entry_points, (len(own_nodes[batch]), 1))]
            )
            scaled_queries = (
                query_vectors[batch] / _max_abs(query_vectors[batch], axis=1)
            ).astype(np.float32)
            yield from (
                nodes[nodes < n_nodes]
                for nodes in _beam_search(
                    scaled_queries, starts, scaled_vectors, links, beam, stride
                )
            )

    return _rerank_candidates(
        queries["id"].to_numpy(),
        query_vectors,
        ids.to_numpy(),
        vectors,
        iter_candidates(),
        wanted,
    )


def compare_all(queries: pa.Table, nodes: pa.Table, wanted: int) -> pa.Table:
    """Return each query's top `wanted` (query_id, id, score) by brute force, with the same scoring as `walk`."""
    query_vectors, vectors = _align_dimensions(queries, nodes)
    # Matrix multiplication may sum in a different order, so keep all candidates within rounding error of the cutoff.
    error_bound = 4 * vectors.shape[1] * np.finfo(float).eps * _max_abs(vectors).item()

    def iter_candidates() -> Iterator[np.ndarray]:
        for batch in _iter_slices(len(query_vectors), _QUERIES_PER_BATCH):
            for query, scores in zip(
                query_vectors[batch], query_vectors[batch] @ vectors.T
            ):
                cutoff = (
                    np.partition(scores, -wanted)[-wanted]
                    if len(scores) > wanted
                    else -np.inf
                )
                yield np.flatnonzero(
                    ~(scores < cutoff - error_bound * np.abs(query).sum())
                )

    return _rerank_candidates(
        queries["id"].to_numpy(),
        query_vectors,
        nodes["id"].to_numpy(),
        vectors,
        iter_candidates(),
        wanted,
    )


def _initialise_links(vectors: np.ndarray, degree: int) -> Iterator[np.ndarray]:
    """Yield initial links from each node to its nearest neighbours within random groups."""
    rng = np.random.default_rng(0)
    n_groups = max(1, len(vectors) // (_RANDOM_CANDIDATES_PER_LINK * degree))
    for _ in range(_RANDOM_GROUPINGS):
        for group in np.array_split(rng.permutation(len(vectors)), n_groups):
            scores = vectors[group] @ vectors[group].T
            kth = max(len(group) - degree - 1, 0)
            nearest = np.argpartition(scores, kth, axis=1)[:, kth:]
            links = _pack_links(
                group[:, None],
                group[nearest],
                np.take_along_axis(scores, nearest, axis=1),
            )
            yield links[group[:, None] != group[nearest]]


def _refine_links(links: np.ndarray, vectors: np.ndarray, degree: int) -> np.ndarray:
    """Run one NN-descent local join per neighbourhood. Old-old pairs are skipped, as they were already compared."""
    n_nodes = len(vectors) - 1
    neighbourhoods = _build_neighbourhoods(links, degree)
    sizes = np.bincount(neighbourhoods >> _OWNER_SHIFT, minlength=n_nodes)
    new_mask = _pad_lists(neighbourhoods & _NEW_FLAG > 0, sizes, False)
    active = new_mask.any(axis=1)
    members = _pad_lists(
        _unpack_endpoints(neighbourhoods)[1].astype(np.int32), sizes, n_nodes
    )[active]
    new_mask = new_mask[active]
    del neighbourhoods

    links, thresholds, width = (
        links & ~_NEW_FLAG,
        _score_thresholds(links, n_nodes, degree),
        members.shape[1],
    )
    candidates, n_candidates = [], 0
    for batch in _iter_slices(len(members), max(1, _PAIRS_PER_BATCH // width**2)):
        nodes = members[batch].ravel()
        is_new = new_mask[batch].ravel()
        batch_vectors = vectors.take(members[batch], axis=0)
        scores = (batch_vectors @ batch_vectors.transpose(0, 2, 1).copy()).reshape(
            -1, width
        )
        pair_idx = np.flatnonzero(scores > thresholds[nodes, None])
        src_idx = pair_idx // width
        dst_idx = src_idx // width * width + pair_idx - src_idx * width
        valid = np.flatnonzero(
            (is_new[src_idx] | is_new[dst_idx])
            & (src_idx != dst_idx)
            & (nodes[dst_idx] < n_nodes)
        )
        candidates.append(
            _pack_links(
                nodes[src_idx[valid]],
                nodes[dst_idx[valid]],
                scores.take(pair_idx[valid]),
            )
        )
        if (n_candidates := n_candidates + len(valid)) >= _CANDIDATES_PER_BATCH:
            links = _top_k_links([links, *candidates], degree)
            candidates = []
            n_candidates = 0
            thresholds = _score_thresholds(links, n_nodes, degree)
    return _top_k_links([links, *candidates], degree)


def _build_neighbourhoods(links: np.ndarray, degree: int) -> np.ndarray:
    """Combine each node's outgoing links with links to its nearest `degree` reverse neighbours."""
    owners, nodes = _unpack_endpoints(links)
    reverse_links = _top_k_links(
        [nodes << _OWNER_SHIFT | owners << _NODE_SHIFT | _low_bits(links, _NODE_SHIFT)],
        degree,
    )
    return _deduplicate_links([links, reverse_links])


def _score_thresholds(links: np.ndarray, n_nodes: int, degree: int) -> np.ndarray:
    """Return the score that a candidate must exceed to enter each node's neighbour list."""
    offsets = np.searchsorted(links >> _OWNER_SHIFT, np.arange(n_nodes + 1))
    full_nodes = np.flatnonzero(np.diff(offsets) == degree)
    costs = _low_bits(links[offsets[full_nodes + 1] - 1], _COST_BITS).astype(np.uint32)
    thresholds = np.full(n_nodes + 1, -np.inf, np.float32)
    thresholds[full_nodes], thresholds[-1] = (
        _descending_sort_key(costs << 32 - _COST_BITS).view(np.float32),
        np.inf,
    )
    return thresholds


def _beam_search(
    query_vectors: np.ndarray,
    candidates: np.ndarray,
    vectors: np.ndarray,
    links: np.ndarray,
    beam: int,
    stride: int,
) -> np.ndarray:
    """Return each query's top `beam` nodes, expanding the best `stride` unexpanded ones per step until none remain."""
    padding = len(vectors) - 1
    active = np.arange(len(query_vectors))
    unvisited = np.ones((len(query_vectors), len(vectors)), bool)
    unvisited[:, padding] = False
    # A beam entry packs the bit fields (cost, node, unexpanded flag).
    empty_entry = 1 << 62 | padding << 1
    beams = np.full((len(query_vectors), beam), empty_entry)
    while len(active):
        candidates = np.sort(candidates, axis=1)
        flat_idx = candidates + active[:, None] * len(vectors)
        is_new = unvisited.take(flat_idx)
        is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        unvisited.ravel()[flat_idx] = False
        nodes = candidates[is_new]
        sizes = is_new.sum(axis=1)
        per_query = zip(np.split(nodes, np.cumsum(sizes)), query_vectors[active])
        scores = np.concatenate(
            [vectors.take(node_idx, axis=0) @ query for node_idx, query in per_query]
        )
        entries = _descending_sort_key(scores.view(np.uint32)).astype(
            np.int64
        ) << _NODE_BITS + 1 | (nodes << 1 | 1)
        best = np.sort(
            np.hstack([beams[active], _pad_lists(entries, sizes, empty_entry)]), axis=1
        )[:, :beam]
        to_expand = (best & 1 > 0) & (np.cumsum(best & 1, axis=1) <= stride)
        beams[active], sizes = best - to_expand, to_expand.sum(axis=1)
        frontier = _pad_lists(
            _low_bits(best[to_expand] >> 1, _NODE_BITS), sizes, padding
        )
        active = active[sizes > 0]
        candidates = links.take(frontier, axis=0).reshape(len(sizes), -1)[sizes > 0]
    return _low_bits(beams >> 1, _NODE_BITS)


def _rerank_candidates(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    candidates: Iterator[np.ndarray],
    wanted: int,
) -> pa.Table:
    """Return each query's top `wanted` candidates by exact score, breaking ties by ascending id."""
    top_ids = [np.empty(0, np.int64)]
    top_scores = [np.empty(0)]
    sizes = np.zeros(len(query_vectors), np.int64)
    for row, nodes in enumerate(candidates):
        scores = np.einsum("ij,j->i", vectors.take(nodes, axis=0), query_vectors[row])
        top_idx = np.lexsort((ids[nodes], -scores))[:wanted]
        top_ids.append(ids[nodes[top_idx]])
        top_scores.append(scores[top_idx])
        sizes[row] = len(top_idx)
    return pa.table(
        {
            "query_id": query_ids.repeat(sizes),
            "id": np.concatenate(top_ids),
            "score": np.concatenate(top_scores),
        }
    )


def _pack_links(
    owners: np.ndarray, nodes: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    costs = _descending_sort_key(scores.view(np.uint32)) >> 32 - _COST_BITS
    return (
        owners.astype(np.int64) << _OWNER_SHIFT
        | nodes.astype(np.int64) << _NODE_SHIFT
        | (costs | _NEW_FLAG)
    )


def _unpack_endpoints(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return links >> _OWNER_SHIFT, _low_bits(links >> _NODE_SHIFT, _NODE_BITS)


def _deduplicate_links(chunks: list[np.ndarray]) -> np.ndarray:
    """Keep one link per (owner, node), preferring an old link to a new one."""
    links = np.concatenate(chunks)
    links.sort()
    return _limit_per_group(links, _NODE_SHIFT, 1)


def _top_k_links(chunks: list[np.ndarray], degree: int) -> np.ndarray:
    """Return each owner's top `degree` distinct links, best first."""
    by_cost = _rotate_bits(_deduplicate_links(chunks), _COST_BITS)
    by_cost.sort()
    return _rotate_bits(
        _limit_per_group(by_cost, _OWNER_SHIFT, degree), _OWNER_SHIFT - _COST_BITS
    )


def _limit_per_group(links: np.ndarray, shift: int, limit: int) -> np.ndarray:
    """Keep the first `limit` links of each group with the same `link >> shift`. The input must be sorted."""
    keep_mask = np.ones(len(links), bool)
    keep_mask[limit:] = links[limit:] ^ links[:-limit] >= 1 << shift
    return links.compress(keep_mask)


def _rotate_bits(links: np.ndarray, n_bits: int) -> np.ndarray:
    """Rotate the bits below the owner field right by `n_bits`, in place."""
    for batch in _iter_slices(len(links), _PAIRS_PER_BATCH // 8):
        payload = _low_bits(links[batch], _OWNER_SHIFT)
        links[batch] ^= payload ^ (
            _low_bits(payload, n_bits) << _OWNER_SHIFT - n_bits | payload >> n_bits
        )
    return links


def _low_bits(values: np.ndarray, n_bits: int) -> np.ndarray:
    return values & (1 << n_bits) - 1


def _descending_sort_key(bits: np.ndarray) -> np.ndarray:
    """Map float bit patterns to integers that sort the largest float first. The mapping is its own inverse."""
    return bits ^ ((bits >> 31) - 1) >> 1


def _iter_slices(n_items: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n_items, size))


def _max_abs(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    return np.abs(vectors).max(axis=axis, keepdims=True, initial=np.finfo(float).tiny)


def _to_scaled_float32(vectors: np.ndarray) -> np.ndarray:
    """Convert vectors to float32, scaled so that no product overflows, and append a zero vector for padding."""
    return np.pad((vectors / _max_abs(vectors)).astype(np.float32), ((0, 1), (0, 0)))


def _align_dimensions(
    queries: pa.Table, nodes: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Truncate query and node vectors to their common dimension; extra components would only multiply zero padding."""
    query_vectors = _vectors_to_matrix(queries["vector"])
    vectors = _vectors_to_matrix(nodes["vector"])
    n_dims = min(query_vectors.shape[1], vectors.shape[1])
    return np.ascontiguousarray(query_vectors[:, :n_dims]), np.ascontiguousarray(
        vectors[:, :n_dims]
    )


def _vectors_to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padding shorter vectors."""
    vectors = vectors.combine_chunks()
    return _pad_lists(
        vectors.flatten().to_numpy(), np.diff(list_offsets(vectors)), 0
    ).astype(float)


def _pad_lists(values: np.ndarray, sizes: np.ndarray, padding: int) -> np.ndarray:
    """Convert flattened lists of the given sizes to a padded matrix with one row per list."""
    matrix = np.full((len(sizes), sizes.max(initial=0)), padding, values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix
