"""Text I/O for the exchange's listing file and the database's bulk-load format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickwatch.functions.numbers import finite_or_null
from tickwatch.scale.scratch import materialize_if_large
from tickwatch.scale.timeline import Timeline

# Escape sequences for PostgreSQL's COPY text format. Backslash is encoded in octal, so every backslash in a file
# starts an escape and simple replacement is enough to unescape. Each record is one line, so files are splittable.
_ESCAPES = (
    ("\\", "\\134"),
    ("\t", "\\t"),
    ("\n", "\\n"),
    ("\r", "\\r"),
    ("\0", "\\000"),
)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single text file as (line_no, line) rows, numbered from 1."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    numbered_lines = Timeline(
        materialize_if_large(lines), ["file"], ["block", "row"]
    ).numbered("line_no")
    return numbered_lines.select("line_no", "line")


def write_tsv(df: DataFrame, path: str) -> None:
    """Write tab-separated UTF-8 files without a header. Null, NaN and infinite values become empty fields."""

    def encode_field(field: StructField) -> Column:
        value = (
            finite_or_null(field.name)
            if field.dataType == DoubleType()
            else F.col(field.name)
        )
        if field.dataType == StringType():
            for character, escape in _ESCAPES:
                value = F.replace(value, F.lit(character), F.lit(escape))
        return F.coalesce(value.cast("string"), F.lit(""))

    df.select(F.concat_ws("\t", *map(encode_field, df.schema))).write.text(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_tsv`. Empty fields become null, except in non-nullable string columns."""

    def decode_field(field: StructField) -> Column:
        value = F.col(field.name)
        if field.dataType != StringType():
            return value
        for character, escape in reversed(_ESCAPES):
            value = F.replace(value, F.lit(escape), F.lit(character))
        return (value if field.nullable else F.coalesce(value, F.lit(""))).alias(
            field.name
        )

    return spark.read.csv(path, schema, sep="\t", quote="", mode="FAILFAST").select(
        *map(decode_field, schema)
    )
