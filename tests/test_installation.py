"""Tests for date-partitioned tables and the plans and commands that run against an installation."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.support import assert_rows_equal, from_epoch_ms, make_df, get_physical_plan
from tickwatch import schemas
from tickwatch.defaults import DAY_MS
from tickwatch.functions.clock import midnight_ms
from tickwatch.sources.dated import DatePartitionedTable, read_rows_after
from tickwatch.sources.folders import Folder

MONDAY = dt.date(2024, 4, 1)
TUESDAY = dt.date(2024, 4, 2)
START = midnight_ms(MONDAY)


def make_batch(batch_id):
    return [
        (START + day * DAY_MS + 9 - batch_id, code, 1.0, 4.0)
        for day in range(2)
        for code in "BA"
    ]


@pytest.fixture
def table(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), schemas.ANOMALIES)
    for batch_id in range(3):
        table.append(make_df(spark, schemas.ANOMALIES, make_batch(batch_id)), batch_id)
    return table


def test_compaction_writes_one_sorted_file_and_keeps_retried_and_late_rows_exactly_once(
    spark, table, tmp_path
):
    before_compaction = table.read()
    for _ in range(2):
        table.compact(before=TUESDAY)
    [file] = table.read(before=TUESDAY).inputFiles()
    keys = [
        (row["code"], row["time"]) for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(keys) == 6 and keys == sorted(keys)
    assert_rows_equal(table.read(), before_compaction)

    expected = [row for batch_id in range(4) for row in make_batch(batch_id)]
    for batch_id in (2, 3):
        table.append(make_df(spark, schemas.ANOMALIES, make_batch(batch_id)), batch_id)
    assert_rows_equal(table.read(), expected)
    table.compact(before=TUESDAY)
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(table.compactions(), [(MONDAY, 2), (TUESDAY, 0)])
    assert spark.read.parquet(str(tmp_path)).count() == len(expected)


def test_failed_compaction_leaves_table_unchanged(table, monkeypatch):
    original_rename = Folder.rename

    def fail_on_commit(folder, name, new_name):
        if "version=" in new_name:
            raise ConnectionError
        original_rename(folder, name, new_name)

    monkeypatch.setattr(Folder, "rename", fail_on_commit)
    with pytest.raises(ConnectionError):
        table.compact(before=TUESDAY)
    assert_rows_equal(
        table.read(), [row for batch_id in range(3) for row in make_batch(batch_id)]
    )


def test_read_rows_after_prunes_earlier_partitions(table):
    recent = read_rows_after(table, midnight_ms(TUESDAY))
    assert {Path(file).parts[-3] for file in recent.inputFiles()} == {
        "trade_date=2024-04-02"
    }
    assert (
        "PartitionFilters: [isnotnull(trade_date" in get_physical_plan(recent)
        and recent.count() == 6
    )


def test_stores_timestamps_outside_supported_date_range(spark, tmp_path):
    rows = [(-(2**63), "A", 1.0, 4.0), (2**63 - 1, "A", 1.0, 4.0)]
    table = DatePartitionedTable(spark, str(tmp_path), schemas.ANOMALIES)
    table.append(make_df(spark, schemas.ANOMALIES, rows))
    table.compact(before=MONDAY)
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(read_rows_after(table, START), rows[1:])
