"""Queries that publish trades and credit decisions to the event log."""

from pyspark.sql import Column, DataFrame, SparkSession

from blotter.functions.payload import Payload, with_parsed_json
from blotter.operators.archive import summarize_event_log
from blotter.plans import processing, publishing
from blotter.scratch import new_temp_path
from blotter.sources.event_log import event_log_path, read_event_log
from blotter.sources.tables import load_table

_HEADER_COLUMNS = [
    "error",
    "envelope.event_id",
    "envelope.source",
    "envelope.detail_type",
]


def _payload_field(key: str, alias: str | None = None) -> Column:
    return Payload()[key].string.alias(alias or key)


def publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish individually submitted trades and return the error or envelope for each."""
    submissions = load_table(spark, data_dir, "trade_submissions")
    receipts = publishing.publish_trades(
        submissions, new_temp_path(spark, "publish-trades")
    )
    return with_parsed_json(receipts, "envelope.detail").select(
        "call_id",
        "item_no",
        *_HEADER_COLUMNS,
        _payload_field("trade_id"),
        _payload_field("timestamp", "trade_timestamp"),
        _payload_field("correlation_id"),
        "envelope.resources",
    )


def publish_trade_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish batch submissions in chunks of ten, each with its own correlation ID."""
    submissions = load_table(spark, data_dir, "trade_submissions")
    receipts = publishing.publish_trade_batches(
        submissions, new_temp_path(spark, "publish-batches")
    )
    return with_parsed_json(receipts, "envelope.detail").select(
        "call_id",
        "item_no",
        "chunk_offset",
        receipts["error"].isNull().alias("published"),
        "envelope.event_id",
        _payload_field("trade_id"),
        _payload_field("correlation_id"),
    )


def publish_credit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish credit decisions and return the error or envelope for each."""
    decisions = load_table(spark, data_dir, "credit_decisions")
    receipts = publishing.publish_credit_decisions(
        decisions, new_temp_path(spark, "publish-credit")
    )
    return with_parsed_json(receipts, "envelope.detail").select(
        *decisions.drop("timestamp", "correlation_id", "submitted_at").columns,
        *_HEADER_COLUMNS,
        _payload_field("timestamp", "decision_timestamp"),
        _payload_field("correlation_id"),
    )


def merge_event_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three producers' events to one log and count them by producer and day."""
    table_names = [
        "trade_submissions",
        "credit_decisions",
        "queue_batches",
        "instruments",
    ]
    target = new_temp_path(spark, "publish-all")
    publishing.publish_all(
        *[load_table(spark, data_dir, name) for name in table_names], target
    )
    return summarize_event_log(read_event_log(spark, event_log_path(target)))


def submissions_to_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process trade submissions end to end and return a daily summary of standard trades."""
    return processing.submissions_to_summary(
        load_table(spark, data_dir, "trade_submissions"),
        load_table(spark, data_dir, "instruments"),
        new_temp_path(spark, "submissions-to-summary"),
    )
