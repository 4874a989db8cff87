"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import datetime as dt
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    from_epoch_ms,
    make_df,
    make_message,
    get_physical_plan,
)
from tickwatch import schemas
from tickwatch.feeds import STOCK
from tickwatch.plans import streams, streams_sql
from tickwatch.plans.inputs import stock_quotes
from tickwatch.session import settings
from tickwatch.sources.dataset import InputTable, read_table
from tickwatch.streaming.bursts import BurstJob
from tickwatch.streaming.daily_cycle import DailyCycleJob
from tickwatch.streaming.dashboards import LiveBubblesJob, SlidingPressureJob
from tickwatch.streaming.intervals import MAX_TIMESTAMP_MS, Intervals
from tickwatch.streaming.online import OnlineAnomaliesJob
from tickwatch.streaming.recovery import FailingSink, simulate_failure_and_recovery
from tickwatch.streaming.redeliveries import MessageDeduplicationJob
from tickwatch.streaming.replay import CHUNK_BYTES_PER_CORE, Replay
from tickwatch.streaming.runtime import Pace, run_jobs, running


class MicroBatchSource:
    """A file streaming source to which a test writes one Parquet file per micro-batch."""

    def __init__(self, spark, base_dir: Path, schema):
        self._folder = base_dir / "inbox"
        self._schema = schema
        self._count = 0
        self._folder.mkdir(parents=True)
        self.stream = spark.readStream.schema(schema).parquet(str(self._folder))

    def drop(self, rows):
        table = make_arrow_table(rows, self._schema) if isinstance(rows, list) else rows
        self._count += 1
        pq.write_table(table, self._folder / "_writing")
        (self._folder / "_writing").rename(self._folder / f"{self._count}.parquet")


def run_with_restarts_and_replay(df, order_by, base_dir, make_job):
    """Stream rows in uneven batches that split ties, restarting the job for each and replaying the second.

    The replay is forced by a crash after all of that batch's writes but before Spark commits it. The clock
    is fixed at the arrival time of the last row sent, and advances to the maximum timestamp for the final batch.
    """
    table = df.orderBy(*order_by).toArrow()
    source = MicroBatchSource(df.sparkSession, base_dir, df.schema)
    boundaries = [
        int(fraction * table.num_rows) for fraction in (0, 0.39, 0.41, 0.83, 1)
    ]
    for batch_index, (start, end) in enumerate(
        zip(boundaries, boundaries[1:], strict=False)
    ):
        source.drop(table.slice(start, end - start))
        use_arrival_time = end < table.num_rows and "arrived_at" in df.columns
        intervals = make_fixed_clock_intervals(
            table["arrived_at"][end - 1].value // 1000
            if use_arrival_time
            else MAX_TIMESTAMP_MS
        )
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="crash"):
                run_jobs(
                    {inject_crash(make_job(str(base_dir), intervals)): source.stream},
                    Pace.BACKLOG,
                )
        else:
            run_jobs({make_job(str(base_dir), intervals): source.stream}, Pace.BACKLOG)
    return make_job(str(base_dir), intervals)


def inject_crash(job):
    original_process = job.process

    def process_and_crash(batch, batch_id):
        original_process(batch, batch_id)
        raise RuntimeError("crash")

    job.process = process_and_crash
    return job


def make_fixed_clock_intervals(epoch_ms, **options):
    return Intervals(clock=lambda: epoch_ms, **options)


ARRIVAL_ORDER = ("arrived_at", "seq")


@pytest.fixture
def baselines(spark, odd_market):
    return InputTable(spark, odd_market, "stock_distributions")


def test_prices_anomalies_and_bursts_are_correct_after_restarts_and_replay(
    spark, odd_market, baselines, tmp_path
):
    messages = read_table(spark, odd_market, "stock_messages")
    job = run_with_restarts_and_replay(
        messages,
        ARRIVAL_ORDER,
        tmp_path,
        lambda path, intervals: BurstJob(spark, path, STOCK, baselines, intervals),
    )
    anomalies = job.anomalies.read()
    assert_matches_sql(
        job.prices.read().drop("arrived_at"), odd_market, streams_sql.LIVE_STOCK_PRICES
    )
    assert_matches_sql(
        anomalies.drop("arrived_at"), odd_market, streams_sql.LIVE_STOCK_ANOMALIES
    )
    assert_matches_sql(job.bursts(), odd_market, streams_sql.LIVE_BURSTS_SQL)
    assert job.ledger().agg(F.sum("n_messages")).first()[0] == messages.count()
    n_too_late = anomalies.filter(
        "percent_change != 0 AND unix_micros(arrived_at) - 1000 * time > 600000000"
    ).count()
    assert job.too_late.read().agg(F.sum("n_too_late")).first()[0] == n_too_late > 0


def test_daily_cycle_is_correct_after_restarts_and_replay(spark, odd_market, tmp_path):
    quotes = stock_quotes(spark, odd_market)
    job = run_with_restarts_and_replay(
        quotes,
        ARRIVAL_ORDER,
        tmp_path,
        lambda path, intervals: DailyCycleJob(spark, path, intervals),
    )
    assert_matches_sql(
        job.anomalies.read(), odd_market, streams_sql.DAILY_CYCLE_ANOMALIES_SQL
    )


def test_deduplication_stores_each_batch_once_and_evicts_expired_state(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, schemas.MESSAGES)
    job = MessageDeduplicationJob(spark, tmp_path)
    first_batch = [(seq, from_epoch_ms(0), None, str(seq)) for seq in range(100)]
    with running({job: source.stream}, Pace.EAGER) as [query]:
        for batch, expected_state_sizes in [
            (first_batch, [100]),
            ([(100, from_epoch_ms(600_000), None, "7")], [100, 1]),
            (
                [
                    (101, from_epoch_ms(600_001), None, "7"),
                    (102, from_epoch_ms(600_001), None, "8"),
                ],
                [1, 2],
            ),
        ]:
            source.drop(batch)
            query.processAllAvailable()
            assert [
                job.seen.read_loads([load_id]).count() for load_id in job.seen.loads()
            ] == expected_state_sizes
    assert_rows_equal(
        job.kept.read().select("seq"), [(seq,) for seq in (*range(100), 102)]
    )


def test_online_baselines_are_correct_after_restarts_and_replay(
    spark, odd_market, tmp_path
):
    prices = read_table(spark, odd_market, "forex_prices")
    job = run_with_restarts_and_replay(
        prices,
        ["processing_time"],
        tmp_path,
        lambda path, _: OnlineAnomaliesJob(spark, path),
    )
    assert_matches_sql(
        job.anomalies.read(), odd_market, streams_sql.ONLINE_ANOMALIES_SQL
    )


def test_live_bubbles_are_correct_after_restarts_and_replay_with_unordered_input(
    spark, odd_market, tmp_path
):
    anomalies = read_table(spark, odd_market, "stock_anomalies")
    companies = InputTable(spark, odd_market, "companies")
    arbitrary_order = ["percent_change"]
    job = run_with_restarts_and_replay(
        anomalies,
        arbitrary_order,
        tmp_path,
        lambda path, _: LiveBubblesJob(spark, path, companies),
    )
    assert_matches_sql(job.bubbles.read(), odd_market, streams_sql.DAILY_BUBBLES_SQL)


def test_sliding_windows_are_correct_after_restarts_and_replay(
    spark, odd_market, tmp_path
):
    anomalies = read_table(spark, odd_market, "stock_anomalies")
    job = run_with_restarts_and_replay(
        anomalies, ["time"], tmp_path, lambda path, _: SlidingPressureJob(spark, path)
    )
    assert not job.finished.read().isEmpty() and not job.unfinished().isEmpty()
    assert_matches_sql(
        job.finished.read().unionByName(job.unfinished()),
        odd_market,
        streams_sql.SLIDING_PRESSURE_SQL,
    )


def test_simulated_failure_leaves_pending_input_when_most_arrival_times_tie(
    spark, baselines, tmp_path, monkeypatch
):
    rows = [
        make_message(seq, 1000 * seq if seq < 20 else 60_000, 100 + seq)
        for seq in range(100)
    ]
    replay = Replay(make_df(spark, schemas.MESSAGES, rows), f"{tmp_path}/replay", 3)
    pending_counts = []
    original_append = FailingSink.append

    def spy_append(sink, anomalies, load):
        try:
            original_append(sink, anomalies, load)
        except ConnectionError:
            pending_counts.append(len(replay.waiting()))
            raise

    monkeypatch.setattr(FailingSink, "append", spy_append)
    job = simulate_failure_and_recovery(
        spark, str(tmp_path), STOCK, baselines, replay, stop_at_batch=9
    )
    assert pending_counts == [1] and job.prices.read().count() == 97


def test_daily_refit_scans_only_partitions_since_last_refit(
    spark, tmp_path, monkeypatch
):
    source = MicroBatchSource(spark, tmp_path, schemas.QUOTES)
    job = DailyCycleJob(spark, tmp_path, zone="UTC")
    scans = []
    source.drop(
        [
            (2 * day + n, from_epoch_ms(day * 86_400_000), n, "A", 1.0, 1.0)
            for day in range(3)
            for n in range(2)
        ]
    )
    original_read = job.prices.read
    monkeypatch.setattr(
        job.prices,
        "read",
        lambda *args, **kwargs: scans.append(original_read(*args, **kwargs))
        or scans[-1],
    )
    run_jobs({job: source.stream}, Pace.BACKLOG)
    assert {Path(file).parts[-3] for file in scans[-1].inputFiles()} == {
        "arrival_date=1970-01-02"
    }
    assert "PartitionFilters: [isnotnull(arrival_date" in get_physical_plan(scans[-1])


def test_rerunning_completed_plan_is_idempotent(spark, odd_market, tmp_path):
    for _ in range(2):
        anomalies = streams.stream_forex_anomalies(
            spark, odd_market, pieces=4, output=str(tmp_path)
        )
        assert_matches_sql(anomalies, odd_market, streams_sql.LIVE_FOREX_ANOMALIES)
        assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 4 + 1


def test_replay_batch_count_scales_with_table_size(spark, odd_market, tmp_path):
    chunk_bytes = Path(odd_market, "stock_messages.parquet").stat().st_size // 4
    with settings(
        spark,
        {
            CHUNK_BYTES_PER_CORE.key: str(
                chunk_bytes // spark.sparkContext.defaultParallelism
            )
        },
    ):
        deduplicated = streams.stream_drop_redeliveries(
            spark, odd_market, output=str(tmp_path)
        )
    assert_matches_sql(deduplicated, odd_market, streams_sql.DEDUPLICATED_MESSAGES_SQL)
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 5
