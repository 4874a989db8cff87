"""Rebuild a feed's prices, baselines and anomalies from its raw messages in one batch run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickwatch import schemas
from tickwatch.defaults import BAND_FACTOR, MIN_SAMPLES
from tickwatch.feeds import Feed
from tickwatch.operators.baselines import fit_baselines
from tickwatch.operators.changes import compute_percent_changes, with_batch_end
from tickwatch.operators.detection import detect_anomalies
from tickwatch.operators.messages import filter_valid_quotes, decode_messages
from tickwatch.scale.scratch import materialize, temporary_results
from tickwatch.sources.tables import SnapshotTable

_BASELINES_SCHEMA = "code string not null, n bigint not null, mean double, stdev double"
_INTAKE_SCHEMA = "n_messages bigint not null, n_rejected bigint not null"


@dataclass(frozen=True)
class RebuildResult:
    """Output tables of a rebuild. `intake` has a single row with the total and rejected message counts."""

    intake: SnapshotTable
    prices: SnapshotTable
    baselines: SnapshotTable
    anomalies: SnapshotTable


def rebuild(
    messages: DataFrame,
    feed: Feed,
    output_dir: str,
    band_factor: float = BAND_FACTOR,
    min_samples: int = MIN_SAMPLES,
) -> RebuildResult:
    """Compute percent changes over the full history, then fit baselines and detect anomalies on those changes.

    Rerunning with the same `output_dir` overwrites every table.
    """
    spark = messages.sparkSession
    tables = RebuildResult(
        SnapshotTable(spark, f"{output_dir}/intake", _INTAKE_SCHEMA),
        SnapshotTable(spark, f"{output_dir}/prices", feed.price_schema),
        SnapshotTable(spark, f"{output_dir}/baselines", _BASELINES_SCHEMA),
        SnapshotTable(spark, f"{output_dir}/anomalies", schemas.LIVE_ANOMALIES),
    )
    counts = Observation()
    decoded = decode_messages(messages, feed.message_format).observe(
        counts, F.count("*").alias("n_messages"), F.count("reason").alias("n_rejected")
    )
    with temporary_results():
        quotes = materialize(filter_valid_quotes(decoded))
        tables.prices.replace(
            feed.price_rows(with_batch_end(compute_percent_changes(quotes)))
        )
    tables.intake.replace(
        spark.range(1, numPartitions=1).withColumns(
            {k: F.lit(n) for k, n in counts.get.items()}
        )
    )
    tables.baselines.replace(
        fit_baselines(tables.prices.read(), min_samples).filter(F.col("stdev") > 0)
    )
    tables.anomalies.replace(
        detect_anomalies(tables.prices.read(), tables.baselines.read(), band_factor)
    )
    return tables
