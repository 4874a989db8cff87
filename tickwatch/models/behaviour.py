"""Clusters stocks by price behaviour so that detection sensitivity can be tuned per cluster."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.defaults import BAND_FACTOR, MIN_SAMPLES
from tickwatch.operators.diagnostics import describe_changes
from tickwatch.scale.scratch import materialize

FEATURE_COLUMNS = ("log_stdev", "share_outside", "share_still")

# K-means initialization depends on partitioning, so the partition count is fixed rather than taken from the session.
_NUM_PARTITIONS = 8
_SEEDS = range(10)


def compute_behaviour_features(
    prices: DataFrame, factor: float = BAND_FACTOR, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Compute volatility, tail weight and the share of unchanged ticks for each code with non-zero stdev."""
    return (
        describe_changes(prices, factor, min_samples)
        .filter(F.col("stdev") > 0)
        .select(
            "code",
            F.ln("stdev").alias("log_stdev"),
            (F.col("n_outside") / F.col("n")).alias("share_outside"),
            (F.col("n_still") / F.col("n")).alias("share_still"),
        )
    )


def cluster_by_behaviour(features: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add cluster_no from k-means on the standardized features. Clusters are numbered by ascending volatility."""
    features = materialize(features)
    feature_vector, n_distinct = _standardize_features(features)
    if min(n_clusters, n_distinct) < 2:
        return features.withColumn("cluster_no", F.lit(1))

    training = (
        features.repartition(_NUM_PARTITIONS, "code")
        .sortWithinPartitions("code")
        .withColumn("features", feature_vector)
    )
    # An initialization can leave a cluster empty; if so, retry with the next seed.
    for seed in _SEEDS:
        model = KMeans(
            k=min(n_clusters, n_distinct), seed=seed, initSteps=3, maxIter=100, tol=0.01
        ).fit(training)
        clustered = model.transform(features.withColumn("features", feature_vector))
        volatilities = (
            clustered.groupBy("prediction")
            .agg(F.avg("log_stdev").alias("volatility"))
            .collect()
        )
        if len(volatilities) == min(n_clusters, n_distinct):
            break
    else:
        raise RuntimeError(f"no seeding filled {min(n_clusters, n_distinct)} clusters")
    clusters_by_volatility = [
        row.prediction
        for row in sorted(
            volatilities, key=lambda row: (row.volatility, row.prediction)
        )
    ]
    cluster_no = F.array_position(
        F.lit(clusters_by_volatility), F.col("prediction")
    ).cast("int")
    return clustered.select(*features.columns, cluster_no.alias("cluster_no"))


def _standardize_features(features: DataFrame) -> tuple[Column, int]:
    """Return a vector of the features scaled to zero mean and unit variance, and the number of distinct vectors."""
    stat_exprs = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURE_COLUMNS
    ]
    n_distinct, *statistics = features.agg(
        F.count_distinct(*FEATURE_COLUMNS), *stat_exprs
    ).first()
    scaled = [
        (F.col(name) - mean) / stdev if has_variance else F.lit(0.0)
        for name, (mean, stdev, has_variance) in zip(
            FEATURE_COLUMNS, statistics, strict=True
        )
    ]
    return array_to_vector(F.array(*scaled)), n_distinct
