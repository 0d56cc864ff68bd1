"""Queries that enrich trades and maintain instrument reference data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import enrichment
from blotter.operators.enrichment import metadata_columns
from blotter.operators.instruments import reference_gaps as find_gaps
from blotter.plans.instruments import load_instruments, write_instrument_history
from blotter.plans.lake import backfill_instrument_data
from blotter.plans.publishing import enrich_queue
from blotter.queries.shared import select_enriched_envelopes
from blotter.scratch import new_temp_path
from blotter.sources.tables import load_table


def enrich_queued_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and publish the queued trades, and return the published envelopes."""
    result = enrich_queue(
        load_table(spark, data_dir, "queue_batches"),
        load_table(spark, data_dir, "instruments"),
        new_temp_path(spark, "enrich-queue"),
    )
    return select_enriched_envelopes(result.receipts).drop("event_id")


def enrichment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the queue messages that cannot be enriched, with the rejection reason."""
    messages = enrichment.read_queue_batches(
        load_table(spark, data_dir, "queue_batches")
    )
    return enrichment.get_rejected_messages(messages).select(
        "batch_id", "record_no", "message_id", "reason", "trade_id", "body"
    )


def enrichment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enriched, failed and defaulted messages per queue batch."""
    return enrichment.enrichment_counts(
        load_table(spark, data_dir, "queue_batches"),
        load_table(spark, data_dir, "instruments"),
    )


def enrich_lake_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all trades in the lake with current instrument metadata."""
    enriched = backfill_instrument_data(
        load_table(spark, data_dir, "raw_trades"),
        load_table(spark, data_dir, "instruments"),
        new_temp_path(spark, "backfill"),
    )
    return enriched.select(
        "trade_id",
        "instrument",
        "quantity",
        "price",
        "landed_at",
        F.col("exchange").alias("trade_exchange"),
        "matched",
        *metadata_columns(
            "sector", "currency", "listing_exchange", "market_cap", "industry"
        ),
    )


def enrich_as_of_trade_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trade with instrument metadata as of its execution time."""
    enriched = enrichment.enrich_as_of_trade_time(
        load_table(spark, data_dir, "raw_trades").select(
            "trade_id", "instrument", "timestamp"
        ),
        load_table(spark, data_dir, "instruments"),
        load_table(spark, data_dir, "instrument_updates"),
    )
    return enriched.select(
        "trade_id",
        "instrument",
        "event_time",
        "update_id",
        *metadata_columns("sector", "currency", "listing_exchange", "market_cap"),
    )


def load_instrument_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates into the instrument table and return the outcome per instrument code."""
    return load_instruments(
        load_table(spark, data_dir, "instrument_updates"),
        new_temp_path(spark, "instruments"),
        initial=load_table(spark, data_dir, "instruments"),
    )


def instrument_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each instrument's sector, currency and exchange."""
    return write_instrument_history(
        load_table(spark, data_dir, "instruments"),
        load_table(spark, data_dir, "instrument_updates"),
        new_temp_path(spark, "instrument-history"),
    )


def reference_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown instruments and traders in the lake, with suggested corrections."""
    table_names = ["raw_trades", "instruments", "traders"]
    return find_gaps(*[load_table(spark, data_dir, name) for name in table_names])
