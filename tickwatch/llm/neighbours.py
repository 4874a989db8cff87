"""Approximate nearest neighbours by inner product: an NN-descent graph (Dong et al., 2011) and greedy search on it.

NN-descent assumes that a neighbour's neighbours are likely neighbours too. Cross-partition links would shuffle a vector
per link in every iteration and search step, so nodes are hash-partitioned into segments of bounded size, and links stay
within a segment. A vector is then shuffled once to build the graph, and once for each block of queries. Every query
runs a beam search on every segment, and Spark ranks the combined results.
Each search measures recall against brute force on a sample of its queries, and widens until it meets the target.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickwatch.llm.neighbour_tiles import compare_all, run_nn_descent, walk
from tickwatch.llm.rows import stored, materialise_result

# Approximate maximum numbers of nodes and queries per task.
_NODES_PER_SEGMENT = 1 << 16
_SEARCH_QUERIES_PER_BLOCK = 1 << 16
# Smaller tables still get this many segments for parallelism, provided each is large enough to justify a task.
_MIN_SEGMENTS = 6
_MIN_NODES_PER_SEGMENT = 1 << 12
_RECALL_QUERIES = 512
_STRIDE_PER_DEGREE = 8
_QUERIES_PER_BLOCK = 1 << 10
_VECTORS_PER_BLOCK = 1 << 13

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour graph, hash-partitioned by node id into `segments` segments with no links between them.

    `nodes` (id, vector, links) keys each distinct vector by its smallest id; `members` (id, vec_id) maps rows to nodes.
    """

    nodes: DataFrame
    members: DataFrame
    n_nodes: int
    degree: int
    settled: float
    segments: int


def build_graph(
    embeddings: DataFrame, degree: int = 32, settled: float = 0.05
) -> NeighbourGraph:
    """Index (vec_id, embedding), linking each vector to `degree` neighbours and up to `degree` reverse neighbours.

    Stops once an iteration changes at most a `settled` fraction of the links. Rows are dropped if their id is
    null, or their vector is null, all zero or has a null or non-finite component. Duplicate ids keep only their
    smallest vector. Short vectors are treated as zero-padded, and other columns are ignored. Identical vectors
    share a node, so that duplicates cannot fill each other's neighbour lists.
    """
    if degree < 1 or settled < 0:
        raise ValueError("degree must be positive, and settled must not be negative")
    cleaned = stored(_clean_embeddings(embeddings))
    distinct = stored(cleaned.groupBy("vector").agg(F.min("id").alias("id")))
    members = (
        cleaned.withColumnRenamed("id", "vec_id")
        .join(distinct, "vector")
        .select("id", "vec_id")
    )
    return _link_nodes(distinct, members, distinct.count(), degree, settled)


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = 256,
    stride: int = 64,
    min_recall: float = 0.9,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the `k` approximate nearest neighbours of each (vec_id, embedding).

    A query starts at each segment's entry points and at the node matching its vector, if there is one. It keeps the
    top `beam` nodes, expands `stride` of them per step, and stops once every node in the beam has been expanded.
    `beam` and `stride` are divided evenly across segments, but each segment keeps more than `k` nodes.
    Scores are inner products in double precision, ties are broken by ascending `vec_id`, and the row with the
    query's own id is excluded. Queries that `build_graph` would drop return no rows.

    `beam` and `stride` are initial values. They double until the mean recall@k on a sample of the queries, minus
    two standard errors, reaches `min_recall`. When they become too large for the graph, it is rebuilt with twice
    the degree. Once a widened step could visit every vector, all queries fall back to brute force.
    """
    if not 0 < k < beam or stride < 1:
        raise ValueError(
            "k must be positive and below beam, and stride must be positive"
        )
    if not 0 <= min_recall <= 1:
        raise ValueError("min_recall must be between 0 and 1")
    prepared_queries = _clean_embeddings(queries).join(
        graph.nodes.select("vector", F.col("id").alias("own")), "vector", "left"
    )
    return materialise_result(
        lambda: _search_until_recall(
            graph, stored(prepared_queries), k, beam, stride, min_recall
        )
    )


def _link_nodes(
    vectors: DataFrame, members: DataFrame, n_nodes: int, degree: int, settled: float
) -> NeighbourGraph:
    min_segments = min(_MIN_SEGMENTS, n_nodes // _MIN_NODES_PER_SEGMENT)
    n_segments = max(1, min_segments, math.ceil(n_nodes / _NODES_PER_SEGMENT))
    schema = vectors.select(
        "id", "vector", F.lit(None).cast("array<long>").alias("links")
    ).schema
    grouped = _group_by_tile(
        vectors.select("id", "vector", _tile_id("id", n_segments)), n_segments
    )
    nodes = stored(
        grouped.applyInArrow(
            lambda segment: run_nn_descent(segment, degree, settled), schema
        )
    )
    return NeighbourGraph(nodes, members, n_nodes, degree, settled, n_segments)


def _search_until_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int,
    stride: int,
    min_recall: float,
) -> DataFrame:
    # A query needs at most k + 1 duplicates of a vector: k results plus its own row.
    members = stored(
        _top_n_per_group(
            graph.members, W.partitionBy("id").orderBy("vec_id"), k + 1
        ).drop("rank")
    )
    # Deduplicate queries so that a repeated one cannot dominate the sample.
    distinct_queries = queries.groupBy("vector", "own").agg(F.min("id").alias("id"))
    sample = stored(distinct_queries.orderBy(F.hash("id"), "id").limit(_RECALL_QUERIES))
    ground_truth = stored(
        _expand_to_nearest_rows(_scan(graph, sample, k + 1), members, k)
    )

    # Tune the search width on the sample before running all queries, unless they fit within the sample size.
    active_queries = queries if queries.count() <= _RECALL_QUERIES else sample
    while True:
        nearest = materialise_result(
            lambda: _expand_to_nearest_rows(
                _traverse_graph(graph, active_queries, k + 1, beam, stride), members, k
            )
        )
        recall, std_error = _estimate_recall(nearest, ground_truth)
        _log.info(
            "recall %.3f +- %.3f at degree %d, beam %d, stride %d",
            recall,
            std_error,
            graph.degree,
            beam,
            stride,
        )
        if recall - 2 * std_error >= min_recall:
            if active_queries is queries:
                return nearest
            active_queries = queries
            continue
        active_queries, beam, stride = sample, 2 * beam, 2 * stride
        degree = (
            graph.degree
            if stride <= _STRIDE_PER_DEGREE * graph.degree * graph.segments
            else 2 * graph.degree
        )
        if stride * 2 * degree >= graph.n_nodes:
            _log.info("comparing every query with all %d vectors", graph.n_nodes)
            return _expand_to_nearest_rows(_scan(graph, queries, k + 1), members, k)
        if degree > graph.degree:
            graph = _link_nodes(
                graph.nodes.select("id", "vector"),
                graph.members,
                graph.n_nodes,
                degree,
                graph.settled,
            )


def _estimate_recall(
    nearest: DataFrame, ground_truth: DataFrame
) -> tuple[float, float]:
    """Return the mean per-query recall against `ground_truth`, and its standard error."""
    hits = ground_truth.join(
        nearest.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    recalls = hits.groupBy("query_id").agg(
        (F.count("hit") / F.count("*")).alias("share")
    )
    mean, stddev, n_queries = recalls.agg(
        F.avg("share"), F.stddev_pop("share"), F.count("*")
    ).first()
    return (mean, stddev / math.sqrt(n_queries)) if n_queries else (1.0, 0.0)


def _scan(graph: NeighbourGraph, queries: DataFrame, top_n: int) -> DataFrame:
    """Run the exact search that `_traverse_graph` approximates, comparing every query block with every node block."""
    n_query_blocks = max(1, math.ceil(queries.count() / _QUERIES_PER_BLOCK))
    n_node_blocks = max(1, math.ceil(graph.n_nodes / _VECTORS_PER_BLOCK))
    return _search_block_pairs(
        queries,
        n_query_blocks,
        graph.nodes.drop("links"),
        n_node_blocks,
        compare_all,
        top_n,
    )


def _traverse_graph(
    graph: NeighbourGraph, queries: DataFrame, top_n: int, beam: int, stride: int
) -> DataFrame:
    """Run beam search on every segment and return (query_id, id, score) for each query's `top_n` nodes."""
    n_queries = queries.count()
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    min_query_blocks = min(n_cores // graph.segments, n_queries // _QUERIES_PER_BLOCK)
    n_query_blocks = max(
        1, min_query_blocks, math.ceil(n_queries / _SEARCH_QUERIES_PER_BLOCK)
    )
    segment_params = {
        "beam": max(top_n, math.ceil(beam / graph.segments)),
        "stride": math.ceil(stride / graph.segments),
    }
    return _search_block_pairs(
        queries,
        n_query_blocks,
        graph.nodes,
        graph.segments,
        partial(walk, **segment_params),
        top_n,
    )


def _search_block_pairs(
    queries: DataFrame,
    n_query_blocks: int,
    nodes: DataFrame,
    n_node_blocks: int,
    search_fn: Callable,
    top_n: int,
) -> DataFrame:
    """Apply `search_fn` to every (query block, node block) pair, and keep each query's overall `top_n` results."""
    n_tiles = n_query_blocks * n_node_blocks

    def replicate_to_tiles(
        df: DataFrame, first_tile: Column, n_copies: int, step: int
    ) -> GroupedData:
        tile = F.explode(
            F.sequence(first_tile, first_tile + (n_copies - 1) * step, F.lit(step))
        )
        return _group_by_tile(df.withColumn("tile", tile), n_tiles)

    query_tiles = replicate_to_tiles(
        queries, _tile_id("id", n_query_blocks) * n_node_blocks, n_node_blocks, 1
    )
    cogrouped = query_tiles.cogroup(
        replicate_to_tiles(
            nodes, _tile_id("id", n_node_blocks), n_query_blocks, n_node_blocks
        )
    )
    candidates = cogrouped.applyInArrow(
        lambda left, right: search_fn(left, right, top_n),
        "query_id long, id long, score double",
    )
    return _top_n_per_group(
        candidates, W.partitionBy("query_id").orderBy(F.desc("score"), "id"), top_n
    ).drop("rank")


def _expand_to_nearest_rows(
    nearest_nodes: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    candidates = nearest_nodes.join(members, "id").filter(
        F.col("vec_id") != F.col("query_id")
    )
    nearest = _top_n_per_group(
        candidates, W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"), k
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = embeddings.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.min("embedding").alias("vector")
    )


def _top_n_per_group(df: DataFrame, window: W, limit: int) -> DataFrame:
    """Keep the first `limit` rows per group. Spark also applies the limit before the shuffle, which reduces skew."""
    return df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= limit
    )


def _tile_id(key: str, n_tiles: int) -> Column:
    return F.pmod(F.hash(key), F.lit(n_tiles)).alias("tile")


def _group_by_tile(df: DataFrame, n_tiles: int) -> GroupedData:
    return df.repartitionById(n_tiles, "tile").groupBy("tile")
