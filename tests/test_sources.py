"""Tests for tables, the price archive, text files and the database."""

import csv
import io
import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, from_epoch_ms, make_df, collect_sorted_rows
from tickwatch import schemas
from tickwatch.operators.companies import extract_listing_records
from tickwatch.session import settings
from tickwatch.sources.archive import PriceArchive
from tickwatch.sources.dataset import InputTable, read_table
from tickwatch.sources.tables import AppendTable, KeyedTable, SnapshotTable
from tickwatch.sources.text import read_numbered_lines, read_tsv, write_tsv

KEY_VALUE_SCHEMA = "key bigint not null, value string"


def make_key_value_df(spark, *rows):
    return make_df(spark, "key bigint, value string", rows)


def test_missing_tables_read_as_empty(spark, tmp_path):
    missing_path = str(tmp_path / "missing")
    assert AppendTable(spark, missing_path, KEY_VALUE_SCHEMA).read().isEmpty()
    assert SnapshotTable(spark, missing_path, KEY_VALUE_SCHEMA).read().isEmpty()
    assert KeyedTable(spark, missing_path, KEY_VALUE_SCHEMA, ["key"]).read().isEmpty()
    assert InputTable(spark, missing_path, "stock_distributions").read().isEmpty()


def test_create_on_existing_table_preserves_rows_and_validates_schema(spark, tmp_path):
    AppendTable(spark, tmp_path, KEY_VALUE_SCHEMA).append(
        make_key_value_df(spark, (1, "a")).select("value", "key")
    )
    assert_rows_equal(
        AppendTable(spark, tmp_path, KEY_VALUE_SCHEMA).create().read(), [(1, "a")]
    )
    with pytest.raises(ValueError, match="another schema"):
        AppendTable(spark, tmp_path, "key string").create()


def test_append_is_idempotent_per_load_id_and_skips_empty_loads(spark, tmp_path):
    table = AppendTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    for load_id, rows in [
        (0, [(1, "a")]),
        (0, [(1, "again")]),
        (1, []),
        (10, [(2, "b")]),
    ]:
        table.append(make_key_value_df(spark, *rows), load_id)
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])
    assert_rows_equal(table.read(through=9), [(1, "a")])
    assert sorted(path.name for path in tmp_path.iterdir() if path.is_dir()) == [
        "load=0",
        "load=10",
    ]


def test_not_null_violation_leaves_table_unchanged(spark, tmp_path):
    append_table = AppendTable(spark, tmp_path / "a", KEY_VALUE_SCHEMA)
    snapshot_table = SnapshotTable(spark, tmp_path / "r", KEY_VALUE_SCHEMA)
    for table, write in [
        (append_table, append_table.append),
        (snapshot_table, snapshot_table.replace),
    ]:
        write(make_key_value_df(spark, (1, "old")))
        with pytest.raises(PySparkException, match="key must not be null"):
            write(make_key_value_df(spark, (2, "fine"), (None, "bad")))
        assert_rows_equal(table.read(), [(1, "old")])


def test_previous_snapshot_remains_readable_after_replace(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    table.replace(make_key_value_df(spark, (1, "old")))
    previous_snapshot = table.read()
    table.replace(make_key_value_df(spark))
    assert_rows_equal(previous_snapshot, [(1, "old")])
    assert table.read().isEmpty()


def test_writer_prunes_only_its_own_versions(spark, tmp_path):
    SnapshotTable(spark, tmp_path, KEY_VALUE_SCHEMA).replace(
        make_key_value_df(spark, (0, "earlier run"))
    )
    table = SnapshotTable(spark, tmp_path, KEY_VALUE_SCHEMA, keep=2)
    for version in range(5):
        table.replace(make_key_value_df(spark, (version, "this run")), version)
    assert table.versions() == [0, 3, 4]
    assert_rows_equal(table.read(before=3), [(0, "earlier run")])


def test_keyed_table_upserts_and_deletes_match_dict_across_compactions(spark, tmp_path):
    rng, expected = random.Random(6), {}
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_patches=2)
    for version in range(6):
        patch = {
            key: rng.choice([None, "x", "y", "z"]) for key in rng.sample(range(8), 4)
        }
        table.merge(
            make_key_value_df(spark, *patch.items()),
            delete_if=F.isnull("value"),
            version=version,
        )
        table.merge(make_key_value_df(spark, (0, "repeated batch")), version=version)
        expected = {
            key: value for key, value in (expected | patch).items() if value is not None
        }
        assert_rows_equal(table.read(), expected.items())


def test_incremental_archive_appends_match_single_append(spark, odd_market, tmp_path):
    prices = read_table(spark, odd_market, "stock_prices")
    bulk_archive = PriceArchive(spark, tmp_path / "once")
    incremental_archive = PriceArchive(spark, tmp_path / "twice")
    bulk_archive.append(prices)
    incremental_archive.append(prices.filter("code = 'ZQVX'"))
    incremental_archive.append(prices.filter("code != 'ZQVX'"))
    assert_rows_equal(incremental_archive.manifest(), bulk_archive.manifest())
    assert_rows_equal(incremental_archive.read().drop("trade_date"), prices)
    assert (tmp_path / "twice" / "trade_date=2024-03-10").is_dir()


def test_tsv_round_trip_is_lossless(spark, tmp_path):
    codes = [
        "",
        " a ",
        "NULL",
        "\\N",
        "\\t",
        "\\134",
        "a\tb\r\nc\0",
        '"q"',
        "#",
        "﻿Ñ📉",
        "\\",
    ]
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, 2e-3, 1e23, None]
    rows = [(n, code, value, None) for n, code in enumerate(codes) for value in values]
    write_tsv(make_df(spark, schemas.ANOMALIES, rows), str(tmp_path / "t"))
    restored = read_tsv(spark, str(tmp_path / "t"), schemas.ANOMALIES)
    assert collect_sorted_rows(restored) == collect_sorted_rows(
        make_df(spark, schemas.ANOMALIES, rows)
    )


def test_tsv_has_no_header_and_writes_null_as_empty_field(spark, tmp_path):
    write_tsv(
        make_df(spark, schemas.ANOMALIES, [(1, "A\tB", math.nan, 2.5)]),
        str(tmp_path / "t"),
    )
    assert (
        "".join(file.read_text() for file in tmp_path.glob("t/part-*"))
        == "1\tA\\tB\t\t2.5\n"
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_listing_csv_round_trip(spark, tmp_path, quoting):
    rng = random.Random(7)
    records = [
        ["".join(rng.choices('ab ,"\\#é', k=rng.randint(0, 5))) for _ in range(4)]
        for _ in range(600)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(
        [["Symbol", "Name", "Sector", "Industry"], *records]
    )
    (tmp_path / "listing.csv").write_bytes(buffer.getvalue().encode())
    expected = [
        (line_no, *(field or None for field in record))
        for line_no, record in enumerate(records, start=2)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_numbered_lines(spark, str(tmp_path / "listing.csv"))
        assert_rows_equal(
            extract_listing_records(lines), [record for record in expected if record[1]]
        )


DATABASE_ROWS = [
    (seq, from_epoch_ms(seq), seq, code, 1.5, None)
    for seq, code in enumerate(["a", "A ", "", "Ñ📉", "'"] * 4)
]
