"""Event archive operations: replay, sampling, indexing and throughput metrics.

The archive has one row per delivery. Rows with the same event id are exact duplicates.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import policy
from blotter.functions.patterns import Pattern
from blotter.functions.payload import Payload, with_payload
from blotter.functions.times import SECOND, as_utc, period_start, utc_date
from blotter.operators.keyed import latest_per_key
from blotter.operators.ordering import add_row_numbers
from blotter.operators.routing import match_events
from blotter.operators.trades import with_trade_date
from blotter.operators.validation import filter_valid_trade_events
from blotter.schemas import TRADE_SCHEMA
from blotter.scratch import materialize

EVENT_ORDER = ["published_at", "event_id"]

_HASH_BITS = 53


def filter_by_publish_time(
    archive: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return events published in ``[start, end)``, pruning ``event_date`` partitions if present."""
    has_event_date = "event_date" in archive.columns
    if start is not None:
        archive = archive.filter(F.col("published_at") >= as_utc(start))
        archive = (
            archive.filter(F.col("event_date") >= as_utc(start).date())
            if has_event_date
            else archive
        )
    if end is not None:
        archive = archive.filter(F.col("published_at") < as_utc(end))
        archive = (
            archive.filter(F.col("event_date") <= as_utc(end).date())
            if has_event_date
            else archive
        )
    return archive


def replay_events(
    archive: DataFrame, start: datetime, end: datetime, pattern: Pattern | None = None
) -> DataFrame:
    """Return distinct matching events in the time range, with a chronological ``replay_no``."""
    matched = match_events(filter_by_publish_time(archive, start, end), pattern or {})
    return add_row_numbers(
        materialize(matched.distinct()), [], EVENT_ORDER, "replay_no"
    )


def restore_trades(archive: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest valid version of each trade published before ``as_of``."""
    valid_events = filter_valid_trade_events(filter_by_publish_time(archive, end=as_of))
    versions = valid_events.select(*Payload().decode(TRADE_SCHEMA), *EVENT_ORDER)
    return with_trade_date(latest_per_key(versions, ["trade_id"], EVENT_ORDER))


def sample_events(
    archive: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample distinct events deterministically, keeping all or none of each trade's events.

    Sampling hashes the trade id, falling back to the event id, so an event's inclusion does not
    depend on the rest of the archive.
    """
    trade_id = Payload()["trade_id"].identifier
    key_hash = F.xxhash64(
        F.lit(seed), trade_id.isNull(), F.coalesce(trade_id, "event_id")
    )
    normalized_hash = F.shiftrightunsigned(key_hash, 64 - _HASH_BITS) / 2**_HASH_BITS
    return (
        with_payload(archive)
        .filter(normalized_hash < fraction)
        .select(*archive.columns)
        .distinct()
    )


def resource_index(archive: DataFrame) -> DataFrame:
    """Build an index of distinct (resource tag, event) pairs."""
    return (
        archive.select(F.explode("resources").alias("resource"), *EVENT_ORDER)
        .filter(F.col("resource").isNotNull())
        .distinct()
        .withColumn("event_date", utc_date("published_at"))
    )


def summarize_daily_resource_events(index: DataFrame) -> DataFrame:
    """Summarize a ``resource_index``: event count and first and last event per resource and day."""
    sort_key = F.struct(*EVENT_ORDER)
    return index.groupBy("resource", "event_date").agg(
        F.count("*").alias("event_count"),
        F.min(sort_key)["event_id"].alias("first_event_id"),
        F.max(sort_key)["event_id"].alias("last_event_id"),
    )


def bus_throughput(archive: DataFrame) -> DataFrame:
    """Compute daily event count, redeliveries, payload size and peak rate per producer."""
    size = F.coalesce(F.octet_length("detail"), F.lit(0)).cast("long").alias("size")
    second = period_start("published_at", SECOND).alias("second")
    events = archive.groupBy("event_id", "source", second, size).count()
    per_second = events.groupBy("source", "second").agg(
        F.count("*").alias("events"),
        F.sum("count").alias("deliveries"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
    )
    peak = F.min(F.struct((-F.col("events")).alias("calm"), "second"))
    return per_second.groupBy("source", utc_date("second").alias("event_date")).agg(
        F.sum("events").alias("event_count"),
        (F.sum("deliveries") - F.sum("events")).alias("redeliveries"),
        F.sum("size").alias("payload_bytes"),
        F.max("largest").alias("largest_payload"),
        F.max("events").alias("peak_per_second"),
        peak["second"].alias("peak_at"),
    )


def summarize_event_log(envelopes: DataFrame) -> DataFrame:
    """Count envelopes and distinct record ids per producer, event type and day."""
    is_credit = F.col("detail_type") == policy.CREDIT_DECISION_MADE
    record_id = F.when(is_credit, Payload()["application_id"].string).otherwise(
        Payload()["trade_id"].string
    )
    return (
        with_payload(envelopes)
        .groupBy("source", "detail_type", utc_date("published_at").alias("event_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct(record_id).alias("record_count"),
        )
    )
