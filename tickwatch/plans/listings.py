"""Plans for company listings and feed subscriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch import schemas
from tickwatch.defaults import LISTING_SKIP, LISTING_TAKE
from tickwatch.feeds import union_feeds
from tickwatch.jobs import listing
from tickwatch.operators import companies, subscriptions
from tickwatch.scale.scratch import new_scratch_path
from tickwatch.sources.dataset import derive_load_name, read_table, read_tables
from tickwatch.sources.tables import AppendTable, SnapshotTable


def load_company_listing(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the exchange listing into a company table, quarantine invalid lines and return the company table."""
    output_dir = output or new_scratch_path(spark, "listing")
    records_table = AppendTable(
        spark, f"{output_dir}/companies", schemas.LISTING_RECORDS
    )
    rejected_table = AppendTable(
        spark, f"{output_dir}/rejected_lines", listing.REJECTED_LINES_SCHEMA
    )
    listing.load_listing(
        read_table(spark, data_dir, "listing_lines"),
        records_table,
        rejected_table,
        derive_load_name(data_dir),
    )
    return records_table.read()


def merge_company_listing(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the listing into a copy of the company table and return it with one row per symbol."""
    companies_df, lines_df = read_tables(spark, data_dir, "companies", "listing_lines")
    table = SnapshotTable(
        spark, output or new_scratch_path(spark, "companies"), schemas.CURRENT_COMPANIES
    )
    table.replace(
        companies.deduplicate_companies(companies_df).withColumn(
            "outcome", F.lit(None)
        ),
        version=0,
    )
    listing.upsert_listing(lines_df, table)
    return table.read()


def stock_subscription_list(
    spark: SparkSession,
    data_dir: str,
    *,
    skip: int = LISTING_SKIP,
    take: int | None = LISTING_TAKE,
) -> DataFrame:
    """Return the stock channels to subscribe to, in listing order."""
    records_df = companies.extract_listing_records(
        read_table(spark, data_dir, "listing_lines")
    )
    return subscriptions.build_stock_subscriptions(records_df, skip, take)


def forex_pair_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct currency pairs in the subscribed channel list."""
    return subscriptions.extract_forex_pairs(
        read_table(spark, data_dir, "forex_channels")
    )


def subscription_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    skip: int = LISTING_SKIP,
    take: int | None = LISTING_TAKE,
) -> DataFrame:
    """Reconcile both feeds with their subscriptions to find instruments with no quotes or no subscription."""
    stock_quotes_df, forex_quotes_df = read_tables(
        spark, data_dir, "stock_quotes", "forex_quotes"
    )
    tickers_df = stock_subscription_list(spark, data_dir, skip=skip, take=take)
    return union_feeds(
        subscriptions.compute_subscription_coverage(
            stock_quotes_df, tickers_df, "ticker"
        ),
        subscriptions.compute_subscription_coverage(
            forex_quotes_df, forex_pair_universe(spark, data_dir), "code"
        ),
    )


def industry_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic chart colour to each industry."""
    return companies.build_industry_palette(read_table(spark, data_dir, "companies"))
