"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.enrichment import metadata_columns
from blotter.operators.serving import flatten_change_columns
from blotter.plans.processing import read_landed_trades
from blotter.queries.shared import select_enriched_envelopes
from blotter.scratch import new_temp_path
from blotter.sources.event_log import event_log_path
from blotter.sources.tables import table_path
from blotter.streaming import (
    change_feed,
    dashboards,
    dead_letters,
    deduplication,
    enricher,
    profiles,
    trades,
)


def stream_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, route, enrich and land trades from the bus, and return the landed trades."""
    events_path = table_path(data_dir, "bus_events")
    instruments_path = table_path(data_dir, "instruments")
    target = new_temp_path(spark, "stream-trades")
    trades.stream_trades(
        spark, events_path, instruments_path, target
    ).awaitTermination()
    return read_landed_trades(spark, target).select(
        "event_id",
        "route",
        "trade_id",
        "instrument",
        "quantity",
        "price",
        "trade_date",
        *metadata_columns("sector", "currency", "listing_exchange"),
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bus events so that each is emitted exactly once."""
    events_path = table_path(data_dir, "bus_events")
    target = new_temp_path(spark, "first-deliveries")
    deduplication.stream_first_deliveries(spark, events_path, target).awaitTermination()
    return deduplication.read_first_deliveries(spark, target).select(
        "event_id", "source", "detail_type", "detail", "published_at"
    )


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each high-value trade event."""
    events_path = table_path(data_dir, "bus_events")
    traders_path = table_path(data_dir, "traders")
    target = new_temp_path(spark, "alerts")
    trades.stream_high_value_alerts(
        spark, events_path, traders_path, target
    ).awaitTermination()
    return trades.read_trader_alerts(spark, target)


def stream_enrichment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trade's execution and enrichment events, and report late or missing enrichments."""
    events_path = table_path(data_dir, "bus_events")
    target = new_temp_path(spark, "enrichment-lag")
    trades.stream_enrichment_lag(spark, events_path, target).awaitTermination()
    return trades.enrichment_lag_table(spark, target).read()


def stream_live_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate volume per instrument in 15-minute windows."""
    trades_path = table_path(data_dir, "raw_trades")
    target = new_temp_path(spark, "live-volume")
    dashboards.stream_live_volume(spark, trades_path, target).awaitTermination()
    return dashboards.live_volume_table(spark, target).read()


def stream_trader_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each trader's daily totals, distinct instruments and limit breaches."""
    trades_path = table_path(data_dir, "raw_trades")
    traders_path = table_path(data_dir, "traders")
    target = new_temp_path(spark, "trader-metrics")
    dashboards.stream_trader_metrics(
        spark, trades_path, traders_path, target
    ).awaitTermination()
    return dashboards.read_trader_metrics(spark, target)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dead-letter list from delivery attempts."""
    attempts_path = table_path(data_dir, "delivery_attempts")
    target = new_temp_path(spark, "dead-letters")
    dead_letters.stream_dead_letters(spark, attempts_path, target).awaitTermination()
    return dead_letters.read_dead_letter_list(spark, target)


def stream_serving_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert writes to the processed trades into a change feed of inserts, updates and deletes."""
    writes_path = table_path(data_dir, "serving_writes")
    target = new_temp_path(spark, "change-feed")
    change_feed.stream_change_feed(spark, writes_path, target).awaitTermination()
    return change_feed.read_change_feed(spark, target).select(
        "seq_no",
        "instrument",
        "epoch_ms",
        "change_type",
        *flatten_change_columns("trade_id", "price", "status"),
    )


def stream_queue_enricher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich queued trades as they arrive and return the envelopes published back to the bus."""
    queue_path = table_path(data_dir, "queue_batches")
    instruments_path = table_path(data_dir, "instruments")
    target = new_temp_path(spark, "queue-enricher")
    log_path = event_log_path(target)
    enricher.stream_queue_enricher(
        spark, queue_path, instruments_path, log_path, target
    ).awaitTermination()
    return select_enriched_envelopes(enricher.read_enricher_receipts(spark, target))


def stream_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial updates from the bus into one current profile per customer."""
    events_path = table_path(data_dir, "bus_events")
    target = new_temp_path(spark, "profiles")
    profiles.stream_customer_profiles(spark, events_path, target).awaitTermination()
    return profiles.customer_profile_table(spark, target).read()
