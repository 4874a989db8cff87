"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwatch.scale.sizes import BROADCAST_BYTES, MIN_SLICE_ROWS, SMALL_BYTES
from tickwatch.sources.dataset import TABLE_SCHEMAS

# Treat every input as large and every frequent key as skewed, so small datasets exercise the large-scale plans.
LARGE_INPUT_CONF = {
    SMALL_BYTES.key: "-1",
    BROADCAST_BYTES.key: "-1",
    MIN_SLICE_ROWS.key: "4",
}


def from_epoch_ms(millis: int) -> dt.datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.UTC) + dt.timedelta(milliseconds=millis)


def make_message(seq: int, arrival_ms: int, mid: float) -> tuple:
    """Build a synthetic message for stock A whose quote time equals its arrival time."""
    quote = {
        "ticker": "A.NB",
        "quote_time": arrival_ms,
        "bid_price_4d": mid * 1e4,
        "ask_price_4d": mid * 1e4,
    }
    return seq, from_epoch_ms(arrival_ms), "A.NB", json.dumps(quote)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from row tuples."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from row tuples, with size statistics available to Spark."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order. Timestamps are timezone-aware."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that two results contain the same rows, in any order, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(actual)
    is_table = isinstance(expected, DataFrame | pa.Table)
    expected_rows = (
        collect_sorted_rows(expected)
        if is_table
        else sorted(map(tuple, expected), key=_sort_key)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    actual_table = actual.toArrow()
    expected_table = run_sql(data_dir, sql)
    assert _get_column_types(actual_table) == _get_column_types(expected_table), (
        _get_column_types(actual_table),
        _get_column_types(expected_table),
    )
    assert_rows_equal(actual_table, expected_table)


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_json_lines(directory: Path) -> list:
    """Read JSON Lines records from a directory's part files, in file order."""
    return [
        json.loads(line)
        for file in sorted(directory.glob("part-*"))
        for line in file.read_bytes().splitlines()
    ]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors rarely affect the order."""
    exact_keys = [
        _value_sort_key(value) for value in row if not isinstance(value, float)
    ]
    return exact_keys, [
        (math.isnan(v), 0.0 if math.isnan(v) else round(v, 7))
        for v in row
        if isinstance(v, float)
    ]


def _value_sort_key(value: object) -> tuple:
    return (type(value).__name__, 0 if value is None else value)
