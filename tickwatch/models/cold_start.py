"""Estimates a fallback standard deviation from price level and spread for stocks with too few samples for a baseline."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.defaults import MIN_SAMPLES
from tickwatch.functions.moments import aggregate_moments, moments_to_statistics
from tickwatch.functions.numbers import is_finite
from tickwatch.operators.changes import filter_finite_changes
from tickwatch.scale.scratch import materialize

# Just enough ridge penalty to keep the fit well defined when price level and spread are collinear.
_RIDGE_PENALTY = 1e-6


def compute_quote_profiles(
    prices: DataFrame, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Aggregate each code's valid quotes into n, log_price, log_spread and observed_stdev (null if not measurable)."""
    bid, ask = F.col("bid_price"), F.col("ask_price")
    valid_quotes = filter_finite_changes(prices).filter(
        (bid > 0) & (bid < ask) & is_finite(ask)
    )
    profiles = valid_quotes.groupBy("code").agg(
        F.avg(F.ln(ask)).alias("log_price"),
        F.avg(F.ln((ask - bid) / ask)).alias("log_spread"),
        *moments_to_statistics(aggregate_moments("percent_change")),
    )
    observed = F.when(
        (F.col("n") >= min_samples) & (F.col("stdev") > 0), F.col("stdev")
    )
    return profiles.select(
        "code", "n", "log_price", "log_spread", observed.alias("observed_stdev")
    )


def predict_stdev(profiles: DataFrame) -> DataFrame:
    """Add predicted_stdev from a log-linear regression on codes with an observed_stdev; null if there are none.

    Predictions are clamped to the training range, so an outlier quote cannot produce an extreme band.
    """
    profiles = materialize(profiles)
    examples = profiles.withColumns(
        {
            "features": array_to_vector(F.array("log_price", "log_spread")),
            "label": F.ln("observed_stdev"),
        }
    )
    training = examples.filter(F.isnotnull("observed_stdev"))
    min_stdev, max_stdev = training.agg(
        F.min("observed_stdev"), F.max("observed_stdev")
    ).first()
    if min_stdev == max_stdev:
        return profiles.withColumn("predicted_stdev", F.lit(min_stdev).cast("double"))

    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(training)
    predicted = F.least(
        F.greatest(F.exp("prediction"), F.lit(min_stdev)), F.lit(max_stdev)
    )
    return model.transform(examples).select(
        *profiles.columns, predicted.alias("predicted_stdev")
    )
