"""Parses the exchange listing and maintains the company table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickwatch import schemas
from tickwatch.functions.labels import industry_color
from tickwatch.scale.fence import with_columns_no_pushdown
from tickwatch.scale.joins import skew_safe_join

_ATTRIBUTE_COLUMNS = ("company_name", "sector", "industry")


def parse_listing(lines: DataFrame) -> DataFrame:
    """Parse the numbered lines of a listing CSV into company rows, skipping the header line.

    Every line after the header is returned. Invalid lines get a `reason`: `blank`,
    `wrong_field_count` or `no_symbol`. Empty fields become null, and values are not trimmed.
    """
    schema = StructType([*schemas.COMPANIES, StructField("misfit", StringType())])
    options = {"escape": '"', "columnNameOfCorruptRecord": "misfit"}
    header_line_no = lines.agg(F.min("line_no")).scalar()
    fields = F.from_csv("line", schema.simpleString(), options)
    parsed = with_columns_no_pushdown(
        lines.filter(F.col("line_no") > header_line_no), {"fields": fields}
    )
    reason = (
        F.when(F.trim("line") == "", "blank")
        .when(F.isnotnull("misfit"), "wrong_field_count")
        .when(F.isnull("symbol"), "no_symbol")
    )
    return (
        parsed.select("line_no", "line", "fields.*")
        .withColumn("reason", reason)
        .drop("misfit")
    )


def extract_listing_records(lines: DataFrame) -> DataFrame:
    """Return the valid listing records with their line numbers, without deduplicating symbols."""
    return (
        parse_listing(lines)
        .filter(F.isnull("reason"))
        .select(*schemas.LISTING_RECORDS.names)
    )


def deduplicate_companies(companies: DataFrame) -> DataFrame:
    """Deduplicate by symbol, keeping the maximum (name, sector, industry) so the result is independent of row order."""
    by_symbol = companies.filter(F.isnotnull("symbol")).groupBy("symbol")
    return by_symbol.agg(F.max(F.struct(*_ATTRIBUTE_COLUMNS)).alias("company")).select(
        "symbol", "company.*"
    )


def with_company(
    df: DataFrame, companies: DataFrame, join_key: str = "code"
) -> DataFrame:
    """Add company_name, sector and industry for the symbol in `join_key`. Unmatched rows get nulls."""
    return skew_safe_join(
        df,
        deduplicate_companies(companies).withColumnRenamed("symbol", join_key),
        join_key,
        "left",
    )


def merge_listing(companies: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert listing records into a table with one row per symbol, using each symbol's last record by line number.

    `outcome` is inserted, updated, unchanged, or unlisted for a company that is no longer in the listing.
    """
    attributes = F.struct(*_ATTRIBUTE_COLUMNS)
    existing = F.col("stored")
    incoming = F.col("listed")
    latest_records = records.groupBy("symbol").agg(
        F.max_by(attributes, "line_no").alias("listed")
    )
    joined = companies.select("symbol", attributes.alias("stored")).join(
        latest_records, "symbol", "full"
    )
    outcome = (
        F.when(incoming.isNull(), "unlisted")
        .when(existing.isNull(), "inserted")
        .when(incoming == existing, "unchanged")
        .otherwise("updated")
    )
    merged = joined.withColumn("merged", F.coalesce(incoming, existing))
    return merged.select("symbol", "merged.*", outcome.alias("outcome"))


def build_industry_palette(companies: DataFrame) -> DataFrame:
    """Return the distinct symbol count and chart color for each industry."""
    by_industry = companies.filter(F.isnotnull("industry")).groupBy("industry")
    return by_industry.agg(
        F.count_distinct("symbol").alias("n_symbols"),
        industry_color("industry").alias("color"),
    )
