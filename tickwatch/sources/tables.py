"""Parquet tables with atomic, idempotent writes.

Executors write to a hidden staging directory, which is then renamed into place. Readers never see a partial
write, a failed job changes nothing, and no existing file is overwritten. Like Spark's streaming
checkpoints, this requires a file system with atomic directory renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tickwatch.sources.folders import Folder, generate_staging_name

_SCHEMA_FILE = "_schema.json"


class Source(Protocol):
    """A table that can be re-read to get its current contents."""

    def read(self) -> DataFrame:
        """Return the current rows."""


class Sink(Source, Protocol):
    """A table that supports appends."""

    def create(self) -> Self:
        """Create the table if it does not exist."""

    def append(self, df: DataFrame, load: int | str | None = None) -> None:
        """Append rows. The write is idempotent when a `load` ID is given."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by name. A null in a non-nullable column fails the job."""

    def conform_column(field: StructField) -> Column:
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            value = F.coalesce(
                value, F.raise_error(f"column {field.name} must not be null")
            )
        return value.alias(field.name)

    return df.select(*map(conform_column, schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


class ParquetTable:
    """A directory of Parquet files with an explicit schema, given as a StructType or a DDL string."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def create(self) -> Self:
        """Create the table if it does not exist. An existing table keeps its rows and must match the schema."""
        self.folder.write_once(_SCHEMA_FILE, self.schema.json())
        if self.stored_schema() != self.schema:
            raise ValueError(f"{self.folder.path} was created with another schema")
        return self

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.folder.has(_SCHEMA_FILE)

    def stored_schema(self) -> StructType:
        """Return the schema the table was created with. A Parquet round trip does not preserve nullability."""
        return StructType.fromJson(json.loads(self.folder.read_text(_SCHEMA_FILE)))

    def _scan(self, name: str = "") -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder.child(name))
            .select(*self.schema.names)
        )


def load_folder(load: int | str | None) -> str:
    """Return the directory name for a load ID, generating a unique ID if `load` is None."""
    return f"load={f'run-{uuid.uuid4().hex}' if load is None else load}"


class AppendOnlyFileTable(ParquetTable):
    """An append-only table that can be used as a streaming file source."""

    def read_stream(self) -> DataFrame:
        """Return a stream of the existing rows and all future loads."""
        self.create()
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.folder.path)


class AppendTable(AppendOnlyFileTable):
    """A table that writes each append to its own `load=<id>` partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path, schema)
        self._written: set[str] = set()

    def append(self, df: DataFrame, load: int | str | None = None) -> None:
        """Append rows atomically. Nothing is added if `df` is empty or the `load` ID already exists."""
        load_dir = load_folder(load)
        if self.folder.has(load_dir):
            return
        self.create()
        staging_dir = generate_staging_name()
        observation = Observation()
        observed_df = conform_to_schema(df, self.schema).observe(
            observation, F.count("*").alias("rows")
        )
        observed_df.write.parquet(self.folder.child(staging_dir))
        if observation.get["rows"]:
            self.folder.rename(staging_dir, load_dir)
            self._written.add(load_dir)
        else:
            self.folder.remove(staging_dir)

    def read(self, through: int | None = None) -> DataFrame:
        """Read all loads, or those with a numeric ID <= `through`. A missing table reads as empty."""
        if not self.folder.has(""):
            return create_empty_df(self.spark, self.schema)
        schema_with_load = StructType([*self.schema, StructField("load", StringType())])
        df = self.spark.read.schema(schema_with_load).parquet(self.folder.path)
        if through is not None:
            df = df.filter(F.col("load").try_cast("bigint") <= through)
        return df.drop("load")

    def loads(self) -> list[str]:
        """List the IDs of the stored loads."""
        return [load_dir.partition("=")[2] for load_dir in self.folder.names("load=")]

    def read_loads(self, load_ids: Sequence[str]) -> DataFrame:
        """Read the rows of the given loads."""
        if not load_ids:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(self.folder.child(load_folder(load)) for load in load_ids)
        )

    def discard(self, load_ids: Iterable[str]) -> None:
        """Delete the given loads, skipping any that this instance did not write."""
        for load_dir in self._written.intersection(map(load_folder, load_ids)):
            self.folder.remove(load_dir)
            self._written.remove(load_dir)


class SnapshotTable(ParquetTable):
    """A table that writes each full snapshot to its own `version=<number>` directory.

    Older versions are retained so that in-flight reads can finish. Writers that replace the table every
    few seconds should set `keep`, which limits how many of the versions written by this instance are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keep: int | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._keep = keep
        self._written: list[str] = []

    def versions(self) -> list[int]:
        """List the stored versions, oldest first."""
        return self.folder.numbers("version")

    def newest_version(self, before: int | None = None) -> int | None:
        """Return the latest stored version, or the latest below `before` if given."""
        return max(
            (
                version
                for version in self.versions()
                if before is None or version < before
            ),
            default=None,
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write a snapshot as `version` (by default the next one), unless that version already exists."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        version_dir = f"version={version}"
        if self.folder.has(version_dir):
            return
        self.create()
        staging_dir = generate_staging_name()
        conform_to_schema(df, self.schema).write.parquet(self.folder.child(staging_dir))
        self.folder.rename(staging_dir, version_dir)
        self._written.append(version_dir)
        if self._keep is not None and len(self._written) > self._keep:
            self.folder.remove(self._written.pop(0))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest below `before`. The result is empty if there is none."""
        return self.read_version(self.newest_version(before))

    def read_version(self, version: int | None) -> DataFrame:
        """Read the given version, or return an empty DataFrame if `version` is None."""
        return (
            create_empty_df(self.spark, self.schema)
            if version is None
            else self._scan(f"version={version}")
        )


class KeyedTable:
    """A merge-on-read table with one row per key, suited to updates that affect a small fraction of rows.

    A merge writes only the changed rows as a patch, and reads apply the patches to the latest full
    snapshot. Once `max_patches` patches accumulate, the next merge compacts them into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_patches: int = 8,
    ) -> None:
        self._keys = list(keys)
        self._max_patches = max_patches
        self._full = SnapshotTable(spark, f"{path}/full", schema, keep=3)
        self.schema = self._full.schema
        patch_schema = StructType([*self.schema, StructField("deleted", BooleanType())])
        self._patches = SnapshotTable(
            spark, f"{path}/patches", patch_schema, keep=3 * max_patches
        )

    def _versions(self) -> tuple[int | None, list[int]]:
        base_version = self._full.newest_version()
        return base_version, [
            v
            for v in self._patches.versions()
            if base_version is not None and v > base_version
        ]

    def merge(
        self, df: DataFrame, delete_if: Column | None = None, version: int | None = None
    ) -> None:
        """Atomically upsert rows by key, deleting those that match `delete_if`.

        `df` must have one row per key. A merge whose `version` has already been applied is skipped.
        """
        base_version, patch_versions = self._versions()
        latest_version = max(
            patch_versions, default=-1 if base_version is None else base_version
        )
        if version is None:
            version = latest_version + 1
        if version <= latest_version:
            return
        is_deleted = F.lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        patch_df = df.select(*self.schema.names, is_deleted.alias("deleted"))
        if base_version is None or len(patch_versions) >= self._max_patches:
            self._full.replace(self._patched(self.read(), patch_df), version)
        else:
            self._patches.replace(patch_df, version)

    def read(self) -> DataFrame:
        """Return the current rows. A missing table reads as empty."""
        base_version, patch_versions = self._versions()
        df = self._full.read_version(base_version)
        for version in patch_versions:
            df = self._patched(df, self._patches.read_version(version))
        return df

    def _patched(self, df: DataFrame, patch_df: DataFrame) -> DataFrame:
        unchanged_df = df.join(patch_df.select(*self._keys), self._keys, "left_anti")
        return (
            patch_df.filter(~F.col("deleted")).drop("deleted").unionByName(unchanged_df)
        )
