"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math
from dataclasses import replace

import numpy as np

from tests.llm.corpus import make_documents_df
from tests.support import assert_rows_equal, make_df
from tickwatch.llm.neighbours import build_graph, search

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def test_recall_with_varying_norms_duplicate_vectors_and_unindexed_queries(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 3000, 100)}
    queries |= {
        -vec_id: rng.normal(size=16).astype(np.float32) for vec_id in range(1, 31)
    }
    graph = build_graph(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())), degree=12
    )
    rows = search(
        graph,
        make_df(spark, EMBEDDINGS_SCHEMA, queries.items()),
        k=10,
        beam=64,
        stride=24,
    ).collect()

    hits = 0
    for query_id, vector in queries.items():
        scores = (vectors.astype(float) * vector).sum(axis=1)
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        neighbours = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.vec_id for row in neighbours] == sorted(
            (row.vec_id for row in neighbours), key=exact_ranking.index
        )
        assert all(
            math.isclose(row.score, scores[row.vec_id], rel_tol=1e-12)
            for row in neighbours
        )
        hits += len({row.vec_id for row in neighbours} & set(exact_ranking[:10]))
    assert hits / (10 * len(queries)) >= 0.9


def compute_recall(rows, vectors, queries, k):
    ground_truth = {
        (query_id, vec_id)
        for query_id, query in queries
        for vec_id in np.argsort(-(vectors @ query))[:k]
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )


def test_narrow_beam_widens_until_recall_target_is_met(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 16)).astype(np.float32)
    queries = list(
        enumerate(rng.normal(size=(700, 16)).astype(np.float32).tolist(), start=10_000)
    )
    graph = build_graph(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())), degree=3
    )
    rows = search(
        graph, make_df(spark, EMBEDDINGS_SCHEMA, queries), k=10, beam=20, stride=20
    ).collect()
    assert compute_recall(rows, vectors, queries, 10) >= 0.9


def test_falls_back_to_brute_force_for_unreachable_nodes(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(9000, 8)).astype(np.float32)
    queries = list(
        enumerate(rng.normal(size=(1100, 8)).astype(np.float32).tolist(), start=10_000)
    )
    graph = build_graph(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
        degree=40,
        settled=1,
    )
    edgeless_graph = replace(
        graph,
        nodes=graph.nodes.selectExpr("id", "vector", "slice(links, 1, 0) AS links"),
    )
    assert (
        compute_recall(
            search(
                edgeless_graph, make_df(spark, EMBEDDINGS_SCHEMA, queries), k=5
            ).collect(),
            vectors,
            queries,
            5,
        )
        == 1
    )


def test_extra_nn_descent_iterations_add_no_spark_jobs(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 16)).astype(np.float32)
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    sc = spark.sparkContext

    def count_jobs(convergence_threshold):
        sc.setLocalProperty("spark.jobGroup.id", f"descent-{convergence_threshold}")
        try:
            build_graph(embeddings_df, degree=8, settled=convergence_threshold)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(
            sc.statusTracker().getJobIdsForGroup(f"descent-{convergence_threshold}")
        )

    assert count_jobs(0.01) == count_jobs(1)


def test_graph_traversal_finds_neighbours_in_every_segment_without_fallback(spark):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(40, 16))
    vectors = (
        centroids[rng.integers(0, 40, 13_000)] + 0.3 * rng.normal(size=(13_000, 16))
    ).astype(np.float32)
    queries = list(enumerate(vectors[::100].tolist(), start=20_000))
    graph = build_graph(make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())))
    assert graph.segments == 3 and graph.nodes.filter(
        "size(links) >= 32"
    ).count() == len(vectors)
    rows = search(
        graph, make_df(spark, EMBEDDINGS_SCHEMA, queries), k=20, min_recall=0
    ).collect()
    assert compute_recall(rows, vectors, queries, 20) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (3, [2.0]),
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (5, [-1.0, 0.0, 7.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    embeddings_df = make_documents_df(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])],
        EMBEDDINGS_SCHEMA,
    )
    neighbours_df = search(
        build_graph(embeddings_df),
        embeddings_df.filter("vec_id = 1 OR vec_id >= 10"),
        k=20,
    )
    assert_rows_equal(
        neighbours_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 1.0), (1, 4, 5, -1.0)]
    )


def test_empty_graph_or_self_match_returns_no_neighbours(spark):
    single_vector_df = make_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0])])
    assert search(
        build_graph(make_df(spark, EMBEDDINGS_SCHEMA, [])), single_vector_df, k=3
    ).isEmpty()
    assert search(build_graph(single_vector_df), single_vector_df, k=3).isEmpty()
