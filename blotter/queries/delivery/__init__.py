"""Queries that monitor the event bus and message delivery."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import archive, delivery
from blotter.plans import recovery
from blotter.scratch import new_temp_path
from blotter.sources.tables import load_table


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's delivery state and record the dead-lettered messages."""
    attempts = load_table(spark, data_dir, "delivery_attempts")
    return recovery.record_dead_letters(attempts, new_temp_path(spark, "dead-letters"))


def redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish dead-lettered messages from the archive and report any missing from it."""
    redriven = recovery.redrive_dead_letters(
        load_table(spark, data_dir, "delivery_attempts"),
        load_table(spark, data_dir, "bus_events"),
        new_temp_path(spark, "redrive"),
    )
    return redriven.select(
        "event_id",
        "failures",
        "dead_at",
        "action",
        "source",
        "detail_type",
        "detail",
        "published_at",
    )


def dead_letter_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily depth of the dead-letter queue."""
    return delivery.dead_letter_depth(load_table(spark, data_dir, "delivery_attempts"))


def delivery_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly delivery metrics and alarms for dead letters, errors, latency and throttling."""
    alarms = delivery.evaluate_pipeline_alarms(
        load_table(spark, data_dir, "delivery_attempts")
    )
    return alarms.withColumnRenamed("period_start", "hour_start")


def delivery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify archived events as delivered, awaiting retry, dead-lettered or never attempted."""
    return delivery.delivery_coverage(
        load_table(spark, data_dir, "delivery_attempts"),
        load_table(spark, data_dir, "bus_events"),
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each producer's daily delivery latency percentiles."""
    return delivery.compute_latency_percentiles(
        load_table(spark, data_dir, "delivery_attempts"),
        load_table(spark, data_dir, "bus_events"),
    )


def bus_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily event bus throughput per producer."""
    return archive.bus_throughput(load_table(spark, data_dir, "bus_events"))
