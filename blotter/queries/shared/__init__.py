"""Shared constants and helpers for the predefined queries."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.payload import Payload, with_payload
from blotter.scratch import new_temp_path
from blotter.sources.tables import to_sql_literal

# End of the reporting quarter for the predefined queries.
AS_OF = datetime(2024, 4, 1, tzinfo=UTC)


def create_run_database(spark: SparkSession) -> str:
    """Create an isolated database for one run so that it never overwrites shared tables."""
    database = f"blotter_{uuid4().hex[:12]}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {to_sql_literal(new_temp_path(spark, 'database'))}"
    )
    return database


def select_enriched_envelopes(receipts: DataFrame) -> DataFrame:
    """Select the envelopes published by an enricher, with their main payload fields."""
    published = receipts.filter(F.col("error").isNull())
    trade = Payload()
    metadata = Payload()["instrument_metadata"]
    return with_payload(published.select("batch_id", "record_no", "envelope.*")).select(
        "batch_id",
        "record_no",
        "event_id",
        "source",
        "detail_type",
        trade["trade_id"].string.alias("trade_id"),
        trade["instrument"].string.alias("instrument"),
        trade["exchange"].string.alias("trade_exchange"),
        metadata["sector"].text.alias("sector"),
        metadata["currency"].text.alias("currency"),
        metadata["exchange"].text.alias("listing_exchange"),
        metadata["market_cap"].decimal("decimal(24,2)").alias("market_cap"),
        metadata["industry"].text.alias("industry"),
        "detail",
    )
