"""Plans that run the streaming jobs by replaying stored tables in at least `pieces` micro-batches.

Rerunning a plan with the same `output` resumes it, and writes no new rows if it had already completed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.defaults import LISTING_SKIP, LISTING_TAKE
from tickwatch.feeds import FOREX, STOCK, Feed, union_feeds
from tickwatch.plans.inputs import stock_quotes
from tickwatch.plans.listings import stock_subscription_list
from tickwatch.scale.scratch import new_scratch_path
from tickwatch.sources.database import Database
from tickwatch.sources.dataset import InputTable, read_table
from tickwatch.sources.topics import FolderTopic
from tickwatch.streaming.bursts import BurstJob
from tickwatch.streaming.continuous import ContinuousChangesJob, RunWarningsJob
from tickwatch.streaming.daily_cycle import DailyCycleJob
from tickwatch.streaming.dashboards import LiveBubblesJob, SlidingPressureJob
from tickwatch.streaming.feed import FeedJob
from tickwatch.streaming.online import OnlineAnomaliesJob
from tickwatch.streaming.publisher import PublisherJob
from tickwatch.streaming.recovery import simulate_failure_and_recovery
from tickwatch.streaming.redeliveries import MessageDeduplicationJob
from tickwatch.streaming.replay import DEFAULT_CHUNKS, Replay, run_replay
from tickwatch.streaming.totals import RunningTotalsJob
from tickwatch.system import System


def stream_stock_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
) -> DataFrame:
    """Consume stock messages, compute price changes within each arrival batch, and return the price table."""
    job, replay = _create_feed_job(
        spark, data_dir, STOCK, _folder(spark, output), pieces, baselines=None
    )
    run_replay({job: replay})
    return job.prices.read().drop("arrived_at")


def stream_forex_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
) -> DataFrame:
    """Consume forex messages, add price changes and processing time per arrival batch, and return the price table."""
    job, replay = _create_feed_job(
        spark, data_dir, FOREX, _folder(spark, output), pieces, baselines=None
    )
    run_replay({job: replay})
    return job.prices.read().drop("arrived_at")


def stream_stock_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
) -> DataFrame:
    """Run the stock streaming job end to end, and return the anomaly table."""
    job, replay = _create_feed_job(
        spark,
        data_dir,
        STOCK,
        _folder(spark, output),
        pieces,
        _get_baseline_table(spark, data_dir, STOCK),
    )
    run_replay({job: replay})
    return job.anomalies.read().drop("arrived_at")


def stream_forex_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
) -> DataFrame:
    """Run the forex streaming job end to end, and return the forex anomaly table."""
    job, replay = _create_feed_job(
        spark,
        data_dir,
        FOREX,
        _folder(spark, output),
        pieces,
        _get_baseline_table(spark, data_dir, FOREX),
    )
    run_replay({job: replay})
    return job.anomalies.read().drop("arrived_at")


def stream_both_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Run a `System`'s stock and forex jobs concurrently, and reconcile message counts by arrival date.

    `System.consume` runs the same two jobs on live topics, with a 10-second trigger interval.
    """
    system = System(spark, _folder(spark, output), database)
    messages_by_feed = {
        feed: read_table(spark, data_dir, f"{feed.name}_messages")
        for feed in (STOCK, FOREX)
    }
    for feed in messages_by_feed:
        system.import_baselines(feed, _get_baseline_table(spark, data_dir, feed).read())
    return union_feeds(
        *(job.ledger() for job in system.backfill(messages_by_feed, pieces))
    )


def publish_and_consume(
    spark: SparkSession,
    data_dir: str,
    *,
    skip: int = LISTING_SKIP,
    take: int | None = LISTING_TAKE,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
) -> DataFrame:
    """Publish the vendor's stock quotes to a topic, consume them with the feed job, and return the anomalies."""
    folder = _folder(spark, output)
    quotes = read_table(spark, data_dir, "stock_quotes")
    tickers = stock_subscription_list(spark, data_dir, skip=skip, take=take)

    topic = FolderTopic(spark, folder, STOCK.topic)
    publisher = PublisherJob(spark, f"{folder}/publisher", STOCK, tickers, topic)
    baselines = _get_baseline_table(spark, data_dir, STOCK)
    consumer = FeedJob(spark, f"{folder}/consumer", STOCK, baselines, Replay.intervals)
    run_replay(
        {publisher: _create_replay(quotes, folder, pieces)},
        downstream={consumer: topic.read_stream()},
    )
    return consumer.anomalies.read().drop("arrived_at")


def stream_restart_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = 3,
    stop_at_batch: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Stop the stock job between its two writes, restart it, and return its price and anomaly tables."""
    folder = _folder(spark, output)
    replay = _create_replay(
        read_table(spark, data_dir, "stock_messages"), folder, max(pieces, 2)
    )
    job = simulate_failure_and_recovery(
        spark,
        folder,
        STOCK,
        _get_baseline_table(spark, data_dir, STOCK),
        replay,
        stop_at_batch,
    )
    common_cols = ("seq", "time", "code", "percent_change")
    prices = job.prices.read().select(F.lit("prices").alias("table_name"), *common_cols)
    anomalies = job.anomalies.read().select(
        F.lit("anomalies").alias("table_name"), *common_cols, "num_of_std_away"
    )
    return prices.unionByName(anomalies, allowMissingColumns=True)


def stream_anomaly_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
) -> DataFrame:
    """Sessionize streaming stock anomalies into same-direction bursts, and return the burst table."""
    folder = _folder(spark, output)
    replay = _create_replay(
        read_table(spark, data_dir, "stock_messages"), folder, pieces
    )
    job = BurstJob(
        spark,
        folder,
        STOCK,
        _get_baseline_table(spark, data_dir, STOCK),
        replay.intervals,
    )
    run_replay({job: replay})
    return job.bursts()


def stream_daily_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
) -> DataFrame:
    """Process stock quotes from a cold start, refitting baselines nightly, and return the anomalies."""
    folder = _folder(spark, output)
    replay = _create_replay(stock_quotes(spark, data_dir), folder, pieces)
    job = DailyCycleJob(spark, folder, replay.intervals)
    run_replay({job: replay})
    return job.anomalies.read()


def stream_continuous_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
) -> DataFrame:
    """Compute price changes across batch boundaries as stock quotes arrive, and return the change table."""
    job = ContinuousChangesJob(spark, _folder(spark, output))
    run_replay({job: _create_replay(stock_quotes(spark, data_dir), job.folder, pieces)})
    return job.changes.read()


def stream_run_warnings(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
) -> DataFrame:
    """Emit a warning on a stock's second consecutive anomaly in the same direction, and return the warnings."""
    job = RunWarningsJob(
        spark, _folder(spark, output), _get_baseline_table(spark, data_dir, STOCK)
    )
    run_replay({job: _create_replay(stock_quotes(spark, data_dir), job.folder, pieces)})
    return job.warnings.read()


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
) -> DataFrame:
    """Drop redelivered stock messages, and return the deduplicated messages."""
    job = MessageDeduplicationJob(spark, _folder(spark, output))
    run_replay(
        {
            job: _create_replay(
                read_table(spark, data_dir, "stock_messages"), job.folder, pieces
            )
        }
    )
    return job.kept.read()


def stream_online_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
) -> DataFrame:
    """Score stored forex price changes against incrementally updated baselines, and return the anomalies."""
    job = OnlineAnomaliesJob(spark, _folder(spark, output))
    run_replay(
        {
            job: _create_replay(
                read_table(spark, data_dir, "forex_prices"),
                job.folder,
                pieces,
                "processing_time",
            )
        }
    )
    return job.anomalies.read()


def stream_running_baselines(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
) -> DataFrame:
    """Update each stock's baseline incrementally, reading each price row once, and return the baselines."""
    prices = read_table(spark, data_dir, "stock_prices").select(
        "time", "code", "percent_change"
    )
    job = RunningTotalsJob(spark, _folder(spark, output))
    run_replay({job: _create_replay(prices, job.folder, pieces, "time")})
    return job.fits()


def stream_live_bubbles(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
) -> DataFrame:
    """Update the daily bubbles as stored anomalies are replayed, and return the bubble table."""
    job = LiveBubblesJob(
        spark, _folder(spark, output), InputTable(spark, data_dir, "companies")
    )
    run_replay(
        {
            job: _create_replay(
                read_table(spark, data_dir, "stock_anomalies"),
                job.folder,
                pieces,
                "time",
            )
        }
    )
    return job.bubbles.read()


def stream_sliding_pressure(
    spark: SparkSession,
    data_dir: str,
    *,
    pieces: int = DEFAULT_CHUNKS,
    output: str | None = None,
) -> DataFrame:
    """Return each stock's five-minute sliding windows, finalized or open, with an up/down anomaly imbalance."""
    job = SlidingPressureJob(spark, _folder(spark, output))
    run_replay(
        {
            job: _create_replay(
                read_table(spark, data_dir, "stock_anomalies"),
                job.folder,
                pieces,
                "time",
            )
        }
    )
    return job.finished.read().unionByName(job.unfinished())


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "stream")


def _create_replay(
    df: DataFrame, folder: str, pieces: int, time: str = "arrived_at"
) -> Replay:
    return Replay(df, f"{folder}/replay", pieces, time)


def _get_baseline_table(spark: SparkSession, data_dir: str, feed: Feed) -> InputTable:
    return InputTable(spark, data_dir, f"{feed.name}_distributions")


def _create_feed_job(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    folder: str,
    pieces: int,
    baselines: InputTable | None,
) -> tuple[FeedJob, Replay]:
    replay = _create_replay(
        read_table(spark, data_dir, f"{feed.name}_messages"), folder, pieces
    )
    return FeedJob(spark, folder, feed, baselines, replay.intervals), replay
