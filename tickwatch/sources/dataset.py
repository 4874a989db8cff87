"""Read tables from a data directory: either one Parquet file or directory per table, or an installation root."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickwatch import schemas
from tickwatch.sources.dated import DatePartitionedTable, read_rows_after
from tickwatch.sources.folders import Folder
from tickwatch.sources.tables import AppendTable, SnapshotTable, create_empty_df

TABLE_SCHEMAS = {
    "stock_quotes": schemas.STOCK_QUOTES,
    "forex_quotes": schemas.FOREX_QUOTES,
    "stock_messages": schemas.MESSAGES,
    "forex_messages": schemas.MESSAGES,
    "stock_prices": schemas.STOCK_PRICES,
    "forex_prices": schemas.FOREX_PRICES,
    "stock_anomalies": schemas.ANOMALIES,
    "stock_distributions": schemas.STOCK_BASELINES,
    "forex_distributions": schemas.FOREX_BASELINES,
    "companies": schemas.COMPANIES,
    "listing_lines": schemas.LISTING_LINES,
    "forex_channels": schemas.FOREX_CHANNELS,
}

_INSTALLED_TABLES = {
    "stock_prices": (DatePartitionedTable, schemas.LIVE_STOCK_PRICES),
    "forex_prices": (DatePartitionedTable, schemas.LIVE_FOREX_PRICES),
    "stock_anomalies": (DatePartitionedTable, schemas.LIVE_ANOMALIES),
    "forex_anomalies": (DatePartitionedTable, schemas.LIVE_ANOMALIES),
    "stock_distributions": (AppendTable, schemas.STOCK_BASELINES),
    "forex_distributions": (SnapshotTable, schemas.FOREX_BASELINES),
    "companies": (SnapshotTable, schemas.CURRENT_COMPANIES),
}


def get_installed_table(
    spark: SparkSession, root: str, name: str
) -> DatePartitionedTable | AppendTable | SnapshotTable:
    """Return a handle to a table of the installation at `root`. The table does not have to exist yet."""
    table_class, schema = _INSTALLED_TABLES[name]
    return table_class(spark, f"{root}/{name}", schema)


def read_table(
    spark: SparkSession, data_dir: str, name: str, after_ms: int | None = None
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, or the installed table of that name, with the declared columns.

    `after_ms` keeps only rows with a later `time`, and prunes an installed table's earlier date partitions.
    """
    if _is_installed(spark, data_dir, name):
        return read_rows_after(
            get_installed_table(spark, data_dir, name), after_ms
        ).select(*TABLE_SCHEMAS[name].names)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df if after_ms is None else df.filter(df["time"] > after_ms)


def derive_load_name(data_dir: str) -> str:
    """Derive a load name from the directory path, so retries are idempotent and other directories load separately."""
    return f"from-{hashlib.sha256(str(data_dir).rstrip('/').encode()).hexdigest()[:16]}"


def _is_installed(spark: SparkSession, data_dir: str, name: str) -> bool:
    if name not in _INSTALLED_TABLES or Folder(spark, data_dir).has(f"{name}.parquet"):
        return False
    return any(
        get_installed_table(spark, data_dir, table_name).exists()
        for table_name in _INSTALLED_TABLES
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


@dataclass(frozen=True)
class InputTable:
    """An input table that a job polls for new data."""

    spark: SparkSession
    data_dir: str
    name: str

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table does not exist."""
        source_args = self.spark, self.data_dir
        if Folder(*source_args).has(f"{self.name}.parquet") or _is_installed(
            *source_args, self.name
        ):
            return read_table(*source_args, self.name)
        return create_empty_df(self.spark, TABLE_SCHEMAS[self.name])
