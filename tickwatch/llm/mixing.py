"""Resample sources to match target mixture weights.

A source's sampling rate is its target size divided by its actual size. Each of its documents is emitted
floor(rate) times, and once more if a hash of its id falls below the fractional part of the rate. The source table
is never collected to the driver, so any number of sources is supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.rows import (
    WORD_PATTERN,
    numbered,
    pack_row,
    stored,
    uniform,
    unpack_row,
)
from tickwatch.scale.joins import skew_safe_join


def count_words(documents: DataFrame) -> DataFrame:
    """Return materialised (doc_id, source, size) rows, where `size` is the word count, or 0 for a null text."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return stored(documents.select("doc_id", "source", word_count.alias("size")))


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight), cycling `pattern` over the sources in code point order, nulls last."""
    ranked = numbered(
        documents.select("source").distinct(),
        "rank",
        [F.isnull("source"), F.col("source")],
    )
    weight = F.get(
        F.lit([float(weight) for weight in pattern]),
        (F.col("rank") % len(pattern)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seeds: Sequence[int] = range(32),
) -> DataFrame:
    """Compute the sampling plan for each source: (source, source_size, weight, target, rate, seed).

    `sizes` has (doc_id, source, size) in any unit. `budget` times the total size is allocated to sources by weight.
    Each target is capped at `max_rate` times its source's size; the excess is redistributed to the other sources by
    weight, or left unused if all are capped. Each source uses the seed from `seeds` whose sample size is closest to
    its target, which limits sampling error for small sources.

    A null source is treated like any other, and a null size counts as 0. A source without a positive weight gets
    target 0; one listed more than once uses its maximum weight. Empty input gives an empty plan.
    """
    if budget < 0 or max_rate <= 0 or not seeds:
        raise ValueError(
            "budget must not be negative, max_rate must be positive, and a seed is needed"
        )
    documents = sizes.select(
        _source_key().alias("key"), "doc_id", F.coalesce("size", F.lit(0)).alias("size")
    )
    source_sizes = documents.groupBy("key").agg(F.sum("size").alias("source_size"))
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max(weight).alias("weight")
    )
    sources = stored(
        source_sizes.join(source_weights, "key", "left").fillna({"weight": 0.0})
    )

    targets = sources.withColumn(
        "target", _solve_target_size(sources, budget, max_rate)
    )
    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_rate)),
    )
    rates = targets.withColumn("rate", rate)

    def compute_seed_error(seed: int) -> Column:
        sample_size = F.sum(
            F.col("size") * _copy_count(F.col("doc_id"), F.lit(seed).cast("long"))
        )
        return F.struct(
            F.abs(sample_size - F.col("target")).alias("miss"),
            F.lit(seed).cast("long").alias("seed"),
        )

    by_source = skew_safe_join(documents, rates, "key").groupBy(*rates.columns)
    plan = by_source.agg(
        F.array_min(F.array(*map(compute_seed_error, seeds)))["seed"].alias("seed")
    )
    return stored(
        plan.select("key.source", "source_size", "weight", "target", "rate", "seed")
    )


def sample_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit the planned number of copies of each document, adding or replacing a 0-based `copy_no`.

    Sampling depends only on `doc_id` and `source`, so it is deterministic regardless of partitioning or text content.
    Rows with the same source and id, including null ids, each get the same number of copies. Sources missing from
    the plan are dropped.
    """
    n_copies = _copy_count(F.col("row.doc_id"), F.col("seed"))
    copy_numbers = F.when(
        n_copies > 0, F.sequence(F.lit(0), (n_copies - 1).cast("int"))
    )
    sampled = _join_plan(documents, plan).select(
        "row", F.explode(copy_numbers).alias("copy_no")
    )
    return unpack_row(sampled, copy_no=F.col("copy_no"))


def mixture_report(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Report what `sample_mixture` emits per document: (doc_id, size, source_size, target, taken, source, copies).

    Unsampled documents have 0 copies. Rows that are identical in all three input columns are aggregated into one.
    """
    sizes = sizes.select("doc_id", "source", F.coalesce("size", F.lit(0)).alias("size"))
    combined = sample_mixture(sizes, plan).unionByName(sizes, allowMissingColumns=True)
    copy_counts = combined.groupBy(*sizes.columns).agg(
        F.count("copy_no").alias("copies")
    )
    sample_size = (F.col("row.size") * F.col("row.copies")).alias("taken")
    return _join_plan(copy_counts, plan).select(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        sample_size,
        "row.source",
        "row.copies",
    )


def _source_key() -> Column:
    """Return a null-safe join key for `source`. Structs compare equal even when their fields are null."""
    return F.struct("source")


def _join_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    return skew_safe_join(
        pack_row(documents, key=_source_key()),
        plan.withColumn("key", _source_key()),
        "key",
    )


def _copy_count(doc_id: Column, seed: Column) -> Column:
    base_copies = F.floor("rate")
    return base_copies + (
        uniform(seed, doc_id.cast("string")) < F.col("rate") - base_copies
    ).cast("long")


def _solve_target_size(sources: DataFrame, budget: float, max_rate: float) -> Column:
    """Solve for target sizes by water-filling: raise the size per unit weight until no more sources hit their cap.

    Each iteration runs one small aggregation.
    """
    weight = F.col("weight")
    max_size = F.col("source_size") * float(max_rate)
    level = 0.0
    while True:
        is_capped = weight * level >= max_size
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, max_size).otherwise(0.0)
        )
        next_level = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return F.least(weight * level, max_size)
        level = next_level
