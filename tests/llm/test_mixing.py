"""Tests for mixing sources to target weights."""

import math
import random
from collections import Counter

from tests.llm.corpus import make_documents_df, has_unchanged_extra_columns
from tests.support import assert_rows_equal, make_df, collect_sorted_rows
from tickwatch.llm.mixing import (
    cyclic_weights,
    sample_mixture,
    mixture_report,
    plan_mixture,
    count_words,
)

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources_df = make_df(
        spark, "source string", [("a",), (None,), ("📉",), ("\uffee",), ("Z",), ("a",)]
    )
    assert_rows_equal(
        cyclic_weights(sources_df, [5, 2, 1]),
        [("Z", 5.0), ("a", 2.0), ("\uffee", 1.0), ("📉", 5.0), (None, 2.0)],
    )


def test_redistributes_excess_budget_until_no_source_exceeds_max_rate(spark):
    sizes_df = make_df(
        spark,
        SIZES_SCHEMA,
        [
            (1, "a", 10),
            (2, "b", 400),
            (3, None, 590),
            (4, "empty", None),
            (5, "unlisted", 0),
        ],
    )
    weights_df = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [
            ("a", 5.0),
            ("b", 2.0),
            ("b", 1.0),
            (None, 1.0),
            ("empty", 9.0),
            ("absent", 9.0),
        ],
    )
    assert_rows_equal(
        plan_mixture(sizes_df, weights_df, budget=1.5, max_rate=2).select(
            "source", "target", "rate"
        ),
        [
            ("a", 20.0, 2.0),
            ("b", 800.0, 2.0),
            (None, 680.0, 680 / 590),
            ("empty", 0.0, 0.0),
            ("unlisted", 0.0, 0.0),
        ],
    )


def test_sampling_follows_source_rates_and_approximates_targets(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice("aaaabbc"), rng.randint(1, 900)) for doc_id in range(3000)
    ]
    sizes_df = make_documents_df(spark, rows, SIZES_SCHEMA)
    plan = plan_mixture(
        sizes_df, make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 2.0), ("c", 2.0)])
    )
    mixed_df = sample_mixture(sizes_df, plan)
    sampled_rows = collect_sorted_rows(mixed_df.select("doc_id", "copy_no"))
    assert has_unchanged_extra_columns(mixed_df) and len(set(sampled_rows)) == len(
        sampled_rows
    )
    assert sampled_rows == collect_sorted_rows(
        sample_mixture(sizes_df.repartition(3), plan).select("doc_id", "copy_no")
    )

    copy_counts = Counter(doc_id for doc_id, _ in sampled_rows)
    for source_plan in plan.collect():
        counts_and_sizes = [
            (copy_counts[doc_id], size)
            for doc_id, source, size in rows
            if source == source_plan.source
        ]
        assert {n for n, _ in counts_and_sizes} == {
            math.floor(source_plan.rate),
            math.ceil(source_plan.rate),
        }
        assert math.isclose(
            sum(n * size for n, size in counts_and_sizes),
            source_plan.target,
            rel_tol=0.01,
        )


def test_word_counts_and_report_handle_edge_case_rows(spark, either_scale):
    rows = [
        (1, None, None),
        (2, "a", ""),
        (3, "a", " x\xa0y\x0bz\n"),
        (None, "a", "la " * 70_000),
    ]
    sizes_df = count_words(
        make_documents_df(
            spark, [*rows, rows[2]], "doc_id bigint, source string, text string"
        )
    )
    plan = plan_mixture(
        sizes_df,
        make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), (None, math.nan)]),
        budget=9,
        max_rate=2,
        seeds=[0],
    )
    assert_rows_equal(
        mixture_report(sizes_df, plan).select("doc_id", "size", "source_size", "taken"),
        [
            (1, 0, 0, 0),
            (2, 0, 70_004, 0),
            (3, 2, 70_004, 8),
            (None, 70_000, 70_004, 140_000),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    sizes_df = make_df(spark, SIZES_SCHEMA, [])
    assert mixture_report(
        sizes_df, plan_mixture(sizes_df, cyclic_weights(sizes_df, [1]))
    ).isEmpty()
