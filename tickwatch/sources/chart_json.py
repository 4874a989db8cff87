"""Read and write JSON files for a charting front end."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwatch.defaults import MARKET_ZONE
from tickwatch.functions.clock import market_date
from tickwatch.scale.fence import with_columns_no_pushdown
from tickwatch.scale.joins import skew_safe_join
from tickwatch.scale.scratch import materialize, temporary_results
from tickwatch.scale.timeline import Timeline, sum_before
from tickwatch.sources.folders import Folder
from tickwatch.sources.tables import create_empty_df

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
# Spark sorts fastest when the first sort key has high cardinality.
_DOCUMENT_KEYS = ["code", "trade_date", "kind"]
_FILE_KEYS = ["kind", "trade_date", "file_no"]
_FILE_KEY_SCHEMA = "kind string, trade_date date, file_no bigint"
_INDEX_SCHEMA = f"{_FILE_KEY_SCHEMA}, code string, first_line int, n_lines int, opens boolean, closes boolean"


def write_json_objects(df: DataFrame, path: str) -> None:
    """Write JSON Lines, including null fields. Sort order is preserved across the numbered part files."""
    df.write.options(**_KEEP_NULLS_OPTIONS).json(path)


def write_json_series(series_df: DataFrame, path: str) -> None:
    """Write one `[time, price]` pair per line, ordered by `point_no` across the numbered part files."""
    series_df.orderBy("point_no").select(_format_json_pair("time", "price")).write.text(
        path
    )


def write_chart_documents(
    points_df: DataFrame,
    flags_df: DataFrame,
    path: str,
    file_lines: int = 250_000,
    zone: str = MARKET_ZONE,
) -> None:
    """Write one JSON array per kind (`series` or `flags`), code and day, sorted by time and value.

    Each item is written as one line with its own comma or brackets, so no task has to hold a whole array. A day's
    arrays are concatenated in code order under `documents/kind=<kind>/trade_date=<day>`, in numbered files of
    `file_lines` lines. The Parquet table `index` maps each array to its files and line ranges.
    """
    series_items_df = points_df.select(
        F.lit("series").alias("kind"), "code", "time", F.col("price").alias("value")
    )
    flag_items_df = flags_df.select(
        F.lit("flags").alias("kind"),
        "code",
        F.col("x").alias("time"),
        F.col("text").alias("value"),
        "title",
    )
    items_df = series_items_df.unionByName(
        flag_items_df, allowMissingColumns=True
    ).withColumn("trade_date", market_date("time", zone))

    flag_json = F.to_json(
        F.struct(F.col("time").alias("x"), "title", F.col("value").alias("text")),
        _KEEP_NULLS_OPTIONS,
    )
    item_json = F.when(
        F.col("kind") == "series", _format_json_pair("time", "value")
    ).otherwise(flag_json)
    item_no = F.col("item_no")
    prefix = F.when(item_no == 1, "[").otherwise("")
    suffix = F.when(item_no == F.col("n"), "]").otherwise(",")
    line_no = F.col("start") + item_no - 1

    with temporary_results():
        counts_df = materialize(
            items_df.groupBy(*_DOCUMENT_KEYS).agg(F.count("*").alias("n"))
        )
        offsets_df = (
            Timeline(counts_df, ["trade_date", "kind"], ["code"])
            .add(start=sum_before("n"))
            .rows.fillna(0)
        )
        _build_index(offsets_df, file_lines).write.parquet(f"{path}/index")

        numbered_df = Timeline(
            items_df, _DOCUMENT_KEYS, ["time", "value", "title"]
        ).numbered("item_no")
        position_cols = {"line_no": line_no, "file_no": F.floor(line_no / file_lines)}
        lines_df = skew_safe_join(numbered_df, offsets_df, _DOCUMENT_KEYS).withColumns(
            position_cols
        )
        sorted_df = lines_df.repartition(*_FILE_KEYS).sortWithinPartitions(
            *_FILE_KEYS, "line_no"
        )
        sorted_df.select(
            *_FILE_KEYS, F.concat(prefix, item_json, suffix)
        ).write.partitionBy(*_FILE_KEYS).text(f"{path}/documents")


def read_chart_document(
    spark: SparkSession, path: str, kind: str, code: str, trade_date: dt.date
) -> DataFrame:
    """Read one JSON array as a (file_no, text) row for each file it spans. Other files are not opened."""
    partition_filter = (F.col("kind") == kind) & (F.col("trade_date") == trade_date)
    index_df = _read_index(spark, path).filter(
        partition_filter & (F.col("code") == code)
    )
    min_file_no, max_file_no = index_df.agg(F.min("file_no"), F.max("file_no")).first()
    files_df = _read_files(spark, path).filter(
        partition_filter & F.col("file_no").between(min_file_no, max_file_no)
    )
    return (
        _extract_document_chunks(index_df, files_df)
        .select("file_no", "text")
        .orderBy("file_no")
    )


def describe_chart_documents(spark: SparkSession, path: str) -> DataFrame:
    """Parse the written documents and return the item count and the first and last item of each."""

    def parse_item(index: int) -> Column:
        item_json = F.element_at("items", index)
        pair = F.from_json(item_json, "array<string>")
        flag = F.from_json(item_json, "x bigint, text double")
        is_series = F.col("kind") == "series"
        time = F.when(is_series, pair[0].cast("bigint")).otherwise(flag["x"])
        value = F.when(is_series, pair[1].cast("double")).otherwise(flag["text"])
        return F.struct("file_no", time.alias("time"), value.alias("value"))

    # Arrays that span several files are parsed one chunk at a time, so add each chunk's missing brackets.
    prefixed_text = F.when(F.col("opens"), F.col("text")).otherwise(
        F.concat(F.lit("["), "text")
    )
    array_json = F.when(F.col("closes"), prefixed_text).otherwise(
        F.regexp_replace(prefixed_text, r",\z", "]")
    )
    items = F.from_json(array_json, "array<string>", {"mode": "FAILFAST"})
    chunks_df = with_columns_no_pushdown(
        _extract_document_chunks(_read_index(spark, path), _read_files(spark, path)),
        {"items": items},
    )
    chunk_stats_df = chunks_df.select(
        *_DOCUMENT_KEYS,
        F.size("items").alias("n"),
        parse_item(1).alias("head"),
        parse_item(-1).alias("tail"),
    )
    return chunk_stats_df.groupBy("kind", "code", "trade_date").agg(
        F.sum("n").alias("n_items"),
        F.min("head")["time"].alias("first_time"),
        F.min("head")["value"].alias("first_item_value"),
        F.max("tail")["time"].alias("last_time"),
        F.max("tail")["value"].alias("last_item_value"),
    )


def _build_index(offsets_df: DataFrame, file_lines: int) -> DataFrame:
    """Split each document's line range at file boundaries, producing one index row per document and file."""
    doc_start = F.col("start")
    doc_end = F.col("start") + F.col("n")
    file_start = F.col("file_no") * file_lines
    chunk_start = F.greatest(doc_start, file_start)
    chunk_end = F.least(doc_end, file_start + file_lines)
    file_nos = F.sequence(
        F.floor(doc_start / file_lines), F.floor((doc_end - 1) / file_lines)
    )
    return offsets_df.withColumn("file_no", F.explode(file_nos)).select(
        *_FILE_KEYS,
        "code",
        (chunk_start - file_start + 1).cast("int").alias("first_line"),
        (chunk_end - chunk_start).cast("int").alias("n_lines"),
        (chunk_start == doc_start).alias("opens"),
        (chunk_end == doc_end).alias("closes"),
    )


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _read_files(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType.fromDDL(f"value string, {_FILE_KEY_SCHEMA}")
    folder = Folder(spark, f"{path}/documents")
    if not folder.names("kind="):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).text(folder.path, wholetext=True)


def _extract_document_chunks(index_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add the `text` of each index row's line range. The number of index rows per file is bounded by its line count."""
    entries_df = index_df.groupBy(*_FILE_KEYS).agg(
        F.collect_list(F.struct(*index_df.drop(*_FILE_KEYS).columns)).alias("entries")
    )
    lines_df = with_columns_no_pushdown(
        files_df.join(entries_df, _FILE_KEYS), {"lines": F.split("value", "\n")}
    )
    chunk_text = F.array_join(
        F.slice("lines", F.col("first_line"), F.col("n_lines")), "\n"
    )
    return (
        lines_df.select(*_FILE_KEYS, "lines", F.inline("entries"))
        .withColumn("text", chunk_text)
        .drop("lines")
    )


def _format_json_pair(time_col: str, price_col: str) -> Column:
    price_text = F.coalesce(F.col(price_col).cast("string"), F.lit("null"))
    return F.concat(
        F.lit("["), F.col(time_col).cast("string"), F.lit(","), price_text, F.lit("]")
    )
