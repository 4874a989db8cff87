"""An append-only, date-partitioned table whose past partitions can be compacted into a few sorted files."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickwatch.defaults import MARKET_ZONE, SECOND_MS
from tickwatch.functions.clock import arrival_date, market_date, midnight_ms
from tickwatch.sources.folders import generate_staging_name
from tickwatch.sources.tables import (
    AppendOnlyFileTable,
    Source,
    conform_to_schema,
    load_folder,
    create_empty_df,
)

_COMPACTED_DIR = "_compacted"
_LOADS_FILE = "_loads.txt"

# A feed can send any number as a time. Out-of-range times are clamped to these bounds to derive the partition date.
_FIRST_MS = midnight_ms("0001-01-03", "UTC")
_LAST_MS = midnight_ms("9999-12-30", "UTC")


class DatePartitionedTable(AppendOnlyFileTable):
    """A table partitioned by the market date of `time`. Each append writes `trade_date=<day>/load=<name>` per day.

    Compaction writes a new version of a partition under `_compacted`, with a manifest of the loads it covers, and
    commits it with an atomic rename. Readers combine the latest version with any loads not in its manifest.
    Existing files are never moved or deleted, so concurrent reads and appends are unaffected.
    """

    day_column = "trade_date"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        zone: str = MARKET_ZONE,
    ) -> None:
        super().__init__(spark, path, schema)
        self.zone = zone

    def day_of_row(self) -> Column:
        """Return the expression for a row's partition date."""
        return market_date(
            F.least(F.greatest("time", F.lit(_FIRST_MS)), F.lit(_LAST_MS)), self.zone
        )

    def append(
        self, df: DataFrame, load: int | str | None = None, in_order: bool = False
    ) -> None:
        """Append rows, committing each partition atomically. A named load skips partitions that already contain it.

        Use `in_order` for a large load that spans many days: it writes few files, each sorted by code and time.
        """
        self.create()
        load_dir = load_folder(load)
        staging_dir = generate_staging_name()
        dated_df = conform_to_schema(df, self.schema).withColumn(
            self.day_column, self.day_of_row()
        )
        if in_order:
            # Rebalancing splits a large date partition across many tasks and coalesces a small one into one file.
            dated_df = dated_df.hint("rebalance", self.day_column).sortWithinPartitions(
                self.day_column, "code", "time"
            )
        dated_df.write.partitionBy(self.day_column).parquet(
            self.folder.child(staging_dir)
        )
        for partition in self.folder.within(staging_dir).names(f"{self.day_column}="):
            if not self.folder.has(f"{partition}/{load_dir}"):
                self.folder.make(partition)
                self.folder.rename(
                    f"{staging_dir}/{partition}", f"{partition}/{load_dir}"
                )
        self.folder.remove(staging_dir)

    def read(
        self, since: dt.date | None = None, before: dt.date | None = None
    ) -> DataFrame:
        """Read the current rows, optionally for dates in [since, before). Files in other partitions are not listed."""
        return self.read_dated(since, before).drop(self.day_column)

    def read_dated(
        self, since: dt.date | None = None, before: dt.date | None = None
    ) -> DataFrame:
        """Read the same rows as `read`, including the date partition column."""
        uncompacted_partitions = []
        compacted_dirs = []
        load_dirs = []
        for partition in self._days(since, before):
            compacted_dir = self._newest_copy(partition)
            if compacted_dir is None:
                uncompacted_partitions.append(partition)
            else:
                compacted_dirs.append(compacted_dir)
                load_dirs += [
                    f"{partition}/{load}"
                    for load in self._loads(partition) - self._loads_in(compacted_dir)
                ]
        df = (
            self._scan_dated(uncompacted_partitions)
            .union(self._scan_dated(load_dirs))
            .union(self._scan_dated(compacted_dirs, _COMPACTED_DIR))
        )
        if since is not None:
            df = df.filter(F.col(self.day_column) >= since)
        return df if before is None else df.filter(F.col(self.day_column) < before)

    def compact(self, before: dt.date) -> None:
        """Compact every partition earlier than `before` that has new loads.

        The output is sorted by (code, time), and the number of files scales with the partition size.
        """
        for partition in self._days(None, before):
            compacted_dir, loads = self._newest_copy(partition), self._loads(partition)
            new_load_dirs = [
                f"{partition}/{load}" for load in loads - self._loads_in(compacted_dir)
            ]
            if not new_load_dirs:
                continue
            df = self._scan_dated(new_load_dirs).union(
                self._scan_dated(
                    [compacted_dir] if compacted_dir else [], _COMPACTED_DIR
                )
            )
            # The source partition ID is only a tiebreaker, so that duplicate rows can also be split across tasks.
            repartitioned_df = df.withColumn(
                "origin", F.spark_partition_id()
            ).repartitionByRange("code", "time", "origin")
            sorted_df = repartitioned_df.select(
                *self.schema.names
            ).sortWithinPartitions("code", "time")
            staging_dir = generate_staging_name()
            sorted_df.write.parquet(self.folder.child(staging_dir))
            self.folder.within(staging_dir).write_once(
                _LOADS_FILE, "\n".join(sorted(loads))
            )
            self.folder.make(f"{_COMPACTED_DIR}/{partition}")
            self.folder.rename(
                staging_dir,
                f"{_COMPACTED_DIR}/{partition}/version={self._n_compactions(partition) + 1}",
            )

    def compactions(self) -> DataFrame:
        """Return the date and compaction count (`n_compactions`) of every non-empty partition."""
        partitions = self._days(None, None)
        dates = pa.array(map(_parse_partition_date, partitions), pa.date32())
        counts = pa.array(map(self._n_compactions, partitions), pa.int32())
        return self.spark.createDataFrame(
            pa.table({self.day_column: dates, "n_compactions": counts})
        )

    def _days(self, since: dt.date | None, before: dt.date | None) -> list[str]:
        partitions = self.folder.names(f"{self.day_column}=")
        return [
            partition
            for partition in partitions
            if (since or dt.date.min)
            <= _parse_partition_date(partition)
            < (before or dt.date.max)
        ]

    def _loads(self, partition: str) -> set[str]:
        return set(self.folder.within(partition).names("load="))

    def _n_compactions(self, partition: str) -> int:
        return max(
            self.folder.within(f"{_COMPACTED_DIR}/{partition}").numbers("version"),
            default=0,
        )

    def _newest_copy(self, partition: str) -> str | None:
        version = self._n_compactions(partition)
        return f"{_COMPACTED_DIR}/{partition}/version={version}" if version else None

    def _loads_in(self, compacted_dir: str | None) -> set[str]:
        return (
            set(self.folder.read_text(f"{compacted_dir}/{_LOADS_FILE}").split("\n"))
            if compacted_dir
            else set()
        )

    def _scan_dated(self, relative_paths: list[str], base_dir: str = "") -> DataFrame:
        schema = StructType([*self.schema, StructField(self.day_column, DateType())])
        if not relative_paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.child(base_dir)
        )
        return reader.parquet(*map(self.folder.child, sorted(relative_paths))).select(
            *schema.names
        )


class ArrivalDatePartitionedTable(DatePartitionedTable):
    """A table partitioned by the market date on which each row arrived."""

    day_column = "arrival_date"

    def day_of_row(self) -> Column:
        return arrival_date(self.zone)


def read_rows_after(table: Source, after_ms: int | None) -> DataFrame:
    """Read rows with `time` after `after_ms`, or all rows if it is None. Prune earlier partitions where possible."""
    if after_ms is None:
        return table.read()
    if type(table) is not DatePartitionedTable or not _FIRST_MS < after_ms < _LAST_MS:
        return table.read().filter(F.col("time") > after_ms)
    start_date = dt.datetime.fromtimestamp(
        after_ms // SECOND_MS, ZoneInfo(table.zone)
    ).date()
    return table.read(since=start_date).filter(F.col("time") > after_ms)


def _parse_partition_date(day_folder: str) -> dt.date:
    return dt.date.fromisoformat(day_folder.partition("=")[2])
