"""Predicts whether an anomaly is immediately followed by another in the same direction, to rank initial alerts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.defaults import BAND_FACTOR, BURST_GAP_MS, HOUR_MS
from tickwatch.functions.bands import anomaly_direction, intensity
from tickwatch.operators.changes import filter_finite_changes
from tickwatch.operators.detection import with_baselines
from tickwatch.scale.scratch import materialize_if_large
from tickwatch.scale.timeline import Timeline, over_following_rows, last_before

# Changes above this intensity are nearly all bad quotes, so they are capped and the model treats them alike.
_MAX_INTENSITY = 50.0
_RIDGE_PENALTY = 0.01


def build_continuation_examples(
    prices: DataFrame,
    baselines: DataFrame,
    gap_ms: int = BURST_GAP_MS,
    factor: float = BAND_FACTOR,
) -> DataFrame:
    """Build one row per anomaly with code, time, percent_change, the `continued` label and the `signals` features.

    Ticks are deduplicated by (code, time), keeping the maximum change. To avoid look-ahead bias, the features use
    only the baseline, the anomaly and the previous tick.
    """
    deduplicated = (
        filter_finite_changes(prices)
        .groupBy("code", "time")
        .agg(F.max("percent_change").alias("percent_change"))
    )
    ticks = with_baselines(deduplicated, baselines, "inner").select(
        *deduplicated.columns,
        anomaly_direction(factor).alias("direction"),
        F.least(intensity(), F.lit(_MAX_INTENSITY)).alias("strength"),
    )
    tick = F.struct(
        "time",
        "direction",
        (F.signum("percent_change") * F.col("strength")).alias("push"),
    )
    timeline = Timeline(materialize_if_large(ticks), ["code"], ["time"])
    anomalies = timeline.add(
        last=last_before(tick), next=over_following_rows(last_before(tick))
    ).rows.filter("direction != 0")

    time = F.col("time")
    direction = F.col("direction")
    log_strength = F.log1p(F.abs("strength"))
    elapsed_ms = F.least(time - F.col("last.time"), F.lit(HOUR_MS))
    direction_agreement = F.when(
        elapsed_ms <= gap_ms, F.col("last.direction") * direction
    ).otherwise(0)
    momentum = F.when(elapsed_ms <= gap_ms, F.col("last.push") * direction).otherwise(
        0.0
    )
    features = [
        log_strength,
        log_strength * log_strength,
        direction_agreement > 0,
        direction_agreement < 0,
        F.asinh(momentum),
        elapsed_ms <= gap_ms,
        F.log1p(elapsed_ms),
    ]
    continued = (F.col("next.direction") == direction) & (
        F.col("next.time") - time <= gap_ms
    )
    return anomalies.select(
        *deduplicated.columns,
        continued.eqNullSafe(True).alias("continued"),
        F.array(*(feature.cast("double") for feature in features)).alias("signals"),
    )


def train_continuation(examples: DataFrame, model_path: str) -> bool:
    """Fit a logistic regression and save it to a new directory. Return False without saving if `examples` is empty."""
    if examples.isEmpty():
        return False
    labelled = _with_features(examples).withColumn(
        "label", F.col("continued").cast("double")
    )
    LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, maxIter=50, tol=1e-4
    ).fit(labelled).save(model_path)
    return True


def score_continuation(examples: DataFrame, model_path: str | None) -> DataFrame:
    """Add the `probability` that each anomaly continues using a saved model, or 0.5 if `model_path` is None."""
    if model_path is None:
        return examples.withColumn("probability", F.lit(0.5))
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_features(examples)
    )
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("signals"))
