"""Validation, rule matching and routing queries for bus events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import policy
from blotter.operators import drift, routing, validation
from blotter.operators.enrichment import metadata_columns
from blotter.plans import alarms, processing
from blotter.scratch import new_temp_path
from blotter.sources.tables import load_table


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingest contract violations for each distinct trade event."""
    events = load_table(spark, data_dir, "bus_events")
    trade_events = events.filter(F.col("detail_type") == policy.TRADE_EXECUTED)
    payload = F.coalesce("detail", F.lit("{}"))
    validated_df = validation.add_contract_violations(
        trade_events, payload, policy.INGEST_CONTRACT
    )
    return validated_df.select("event_id", "is_valid", "violations").distinct()


def enforce_published_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each trade event based on the contract published to consumers."""
    events = load_table(spark, data_dir, "bus_events")
    validated_df = processing.quarantine_events(
        events, new_temp_path(spark, "quarantine")
    )
    return validated_df.select("event_id", "detail_type", "accepted", "bad_keys")


def contract_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submitted trades on which the three trade contracts agree and disagree."""
    return validation.compare_contracts(
        load_table(spark, data_dir, "trade_submissions")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types that producers send and flag deviations from the contract."""
    return drift.schema_drift(load_table(spark, data_dir, "bus_events"))


def schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign version numbers to each event type's payload schemas and flag breaking changes."""
    return drift.schema_versions(load_table(spark, data_dir, "bus_events"))


def match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct events that match each configured watch rule."""
    matches = routing.match_rules(
        load_table(spark, data_dir, "bus_events"), policy.WATCH_RULES
    )
    return matches.select("event_id", "rule_name", "published_at").distinct()


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each event to its targets and return the deliveries."""
    events = load_table(spark, data_dir, "bus_events")
    routed_df = processing.deliver_to_targets(events, new_temp_path(spark, "route"))
    return routed_df.select("event_id", "target")


def filter_reshape_group_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send trades worth more than 10,000 to batch processing in groups of 100."""
    feed_df = processing.feed_batch_processing(
        load_table(spark, data_dir, "bus_events"),
        load_table(spark, data_dir, "instruments"),
        new_temp_path(spark, "batch-feed"),
    )
    return feed_df.select(
        "event_id",
        "event_date",
        "group_no",
        "trade_id",
        "instrument",
        *metadata_columns(
            "sector", "currency", "listing_exchange", struct="enriched_data"
        ),
        "timestamp_iso",
    )


def validation_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter invalid trade events and report hourly queue depth and alarms."""
    events = load_table(spark, data_dir, "bus_events")
    target = new_temp_path(spark, "alarms")
    alarms.dead_letter_invalid_events(events, target)
    return alarms.raise_validation_alarms(events, target)
