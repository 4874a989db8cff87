"""Sync the company table with the exchange listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.companies import (
    extract_listing_records,
    merge_listing,
    parse_listing,
)
from tickwatch.sources.tables import Sink, SnapshotTable

REJECTED_LINES_SCHEMA = (
    "line_no bigint not null, line string not null, reason string not null"
)


def load_listing(
    lines: DataFrame, records_sink: Sink, rejected_sink: Sink, load_id: str
) -> None:
    """Store valid listing records, and write rejected lines separately with their line number and reason."""
    records_sink.append(extract_listing_records(lines), load_id)
    rejected_sink.append(parse_listing(lines).filter(F.isnotnull("reason")), load_id)


def upsert_listing(lines: DataFrame, companies: SnapshotTable) -> None:
    """Atomically upsert companies from a newer listing. Existing companies are never deleted."""
    companies.replace(merge_listing(companies.read(), extract_listing_records(lines)))
