"""Queries that replay, index and audit the event archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.folders import ManagedDirectory
from blotter.functions.times import utc_date
from blotter.operators import audit
from blotter.operators.archive import summarize_daily_resource_events
from blotter.operators.retention import ARCHIVE_POLICY, assign_retention_tiers
from blotter.plans import recovery, retention
from blotter.policy import CREDIT_SOURCE, TRADING_SOURCE
from blotter.queries.shared import AS_OF
from blotter.scratch import new_temp_path
from blotter.sources.tables import load_table

_CONTENT_COLUMNS = ["source", "detail_type", "detail", "published_at"]


def replay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay February 2024's trading and credit events in order."""
    replayed = recovery.replay_archive(
        load_table(spark, data_dir, "bus_events"),
        new_temp_path(spark, "replay"),
        start=datetime(2024, 2, 1, tzinfo=UTC),
        end=datetime(2024, 3, 1, tzinfo=UTC),
        pattern={"source": [TRADING_SOURCE, CREDIT_SOURCE]},
    )
    return replayed.select("event_id", "replay_no", *_CONTENT_COLUMNS)


def rebuild_summary_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily summary as of 15 March 2024 using only the archive."""
    return recovery.rebuild_from_archive(
        load_table(spark, data_dir, "bus_events"),
        new_temp_path(spark, "rebuild"),
        as_of=datetime(2024, 3, 15, tzinfo=UTC),
    )


def staging_event_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of the archive, keeping each trade's events together."""
    events = load_table(spark, data_dir, "bus_events")
    sample = recovery.write_staging_sample(events, new_temp_path(spark, "staging"))
    return sample.select("event_id", *_CONTENT_COLUMNS)


def resource_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the archive by resource tag and summarize the index by day."""
    events = load_table(spark, data_dir, "bus_events")
    return summarize_daily_resource_events(
        recovery.write_resource_index(events, new_temp_path(spark, "resource-index"))
    )


def archive_retention_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived event a retention tier: hot, warm, cold or expired."""
    events = load_table(spark, data_dir, "bus_events")
    event_dates = events.select(
        "event_id", utc_date("published_at").alias("event_date")
    ).distinct()
    return assign_retention_tiers(
        event_dates, "event_date", AS_OF.date(), ARCHIVE_POLICY
    ).drop("next_move")


def trade_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's event sequence and flag irregular steps."""
    return audit.trade_audit_trail(load_table(spark, data_dir, "bus_events"))


def stale_enrichments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enriched events whose instrument metadata was stale at publish time."""
    table_names = ["bus_events", "instruments", "instrument_updates"]
    return audit.stale_enrichments(
        *[load_table(spark, data_dir, name) for name in table_names]
    )


def reconcile_bus_with_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every trade on the bus reached the lake with matching values."""
    return audit.reconcile_with_lake(
        load_table(spark, data_dir, "bus_events"),
        load_table(spark, data_dir, "raw_trades"),
    )


def report_status_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each bank's daily reports: pending, current or stale."""
    table_names = ["raw_trades", "traders", "bus_events"]
    return audit.get_report_status(
        *[load_table(spark, data_dir, name) for name in table_names]
    )


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events into connected components linked by shared IDs."""
    return audit.correlation_groups(load_table(spark, data_dir, "bus_events"))


def purge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive bus events, apply retention with one instrument on legal hold, and return a report."""
    directory = ManagedDirectory(spark, new_temp_path(spark, "retention"))
    as_of_date = AS_OF.date()
    retention.archive_events(load_table(spark, data_dir, "bus_events"), directory.path)
    legal_holds = [{"detail": {"instrument": ["ZQ0HX"]}}]
    retention.apply_retention(
        spark, directory.path, as_of_date, legal_holds, directory.discard
    )
    return retention.build_retention_report(spark, directory.path, as_of_date)
