"""Audits that reconcile events with each other, the data lake and the regulatory reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import (
    compute_once,
    first_matching_label,
    holds,
    distinct_non_null,
)
from blotter.functions.payload import Payload, with_payload
from blotter.functions.text import is_non_empty, normalize_code
from blotter.functions.times import to_micros, micros_between
from blotter.operators.archive import EVENT_ORDER
from blotter.operators.enrichment import enrich_as_of_trade_time, with_trader_details
from blotter.operators.graph import connected_components
from blotter.operators.instruments import instrument_history
from blotter.operators.keyed import latest_per_key, lookup_join
from blotter.operators.ordering import add_preceding_aggregates
from blotter.operators.trades import filter_valid_trade_dates
from blotter.policy import (
    LATENCY_SLO,
    METADATA_DEFAULTS,
    REPORT_DOWNLOADED,
    TRADE_ENRICHED,
    TRADE_EXECUTED,
)
from blotter.scratch import materialize

# Correlation id of a batch chunk: the batch call's id followed by the chunk offset.
_CHUNK_ID = r"(?s)^(.{36})-[0-9]+\z"


def _filter_trade_events(envelopes: DataFrame, *detail_types: str) -> DataFrame:
    """Return events of the given types with a parsed payload and a non-null ``trade_id``."""
    parsed = with_payload(envelopes.filter(F.col("detail_type").isin(*detail_types)))
    events = compute_once(parsed, "trade_id", Payload()["trade_id"].identifier)
    return events.filter(F.col("trade_id").isNotNull())


def trade_audit_trail(envelopes: DataFrame) -> DataFrame:
    """Number each trade's events, adding the time since the previous event and a ``finding``."""
    is_enrichment = F.col("is_enrichment")
    events = (
        _filter_trade_events(envelopes, TRADE_EXECUTED, TRADE_ENRICHED)
        .select("event_id", "trade_id", "detail_type", "published_at")
        .distinct()
        .withColumn("is_enrichment", F.col("detail_type") == TRADE_ENRICHED)
    )
    steps = add_preceding_aggregates(
        materialize(events),
        ["trade_id"],
        ["published_at", "is_enrichment", "event_id"],
        totals={
            "executions": (~is_enrichment).cast("int"),
            "enrichments": is_enrichment.cast("int"),
        },
        latest={"previous_at": F.col("published_at")},
    )
    executions = F.col("executions")
    enrichments = F.col("enrichments")
    finding_rules = {
        "REPEATED": F.when(is_enrichment, enrichments).otherwise(executions) > 0,
        "NO_PRIOR_EXECUTION": is_enrichment & (executions == 0),
    }
    return steps.select(
        "event_id",
        "trade_id",
        (executions + enrichments + 1).cast("int").alias("step_no"),
        "detail_type",
        "published_at",
        micros_between("previous_at", "published_at").alias("gap_micros"),
        first_matching_label(finding_rules, otherwise="OK").alias("finding"),
    )


def enrichment_lag(envelopes: DataFrame, slo: timedelta = LATENCY_SLO) -> DataFrame:
    """Compute each trade's execution-to-enrichment latency, for batch or streaming input."""

    def first_published_at(detail_type: str) -> Column:
        return F.min(F.when(F.col("detail_type") == detail_type, F.col("published_at")))

    status_rules = {
        "NOT_ENRICHED": F.col("enriched_at").isNull(),
        "NO_EXECUTION": F.col("executed_at").isNull(),
        "LATE": F.col("lag_micros") >= to_micros(slo),
    }
    return (
        _filter_trade_events(envelopes, TRADE_EXECUTED, TRADE_ENRICHED)
        .groupBy("trade_id")
        .agg(
            first_published_at(TRADE_EXECUTED).alias("executed_at"),
            first_published_at(TRADE_ENRICHED).alias("enriched_at"),
        )
        .withColumn("lag_micros", micros_between("executed_at", "enriched_at"))
        .withColumn("status", first_matching_label(status_rules, otherwise="ON_TIME"))
    )


def _find_enrichment_mismatches(
    envelopes: DataFrame, instruments: DataFrame, updates: DataFrame
) -> DataFrame:
    """Find enriched fields that differ from the as-of reference data, ignoring case and padding."""
    trade, fields = Payload(), list(METADATA_DEFAULTS)
    published_metadata = F.struct(
        *[trade["instrument_metadata"][name].string.alias(name) for name in fields]
    )
    events = with_payload(
        envelopes.filter(F.col("detail_type") == TRADE_ENRICHED)
    ).select(
        "event_id",
        F.col("published_at").alias("event_time"),
        trade["instrument"].string.alias("instrument"),
        published_metadata.alias("carried"),
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("field"),
            F.col("carried")[name].alias("published_value"),
            F.col("instrument_metadata")[name].alias("expected_value"),
        )
        for name in fields
    ]
    events = materialize(events.distinct())
    enriched = enrich_as_of_trade_time(events, instruments, updates).unionByName(
        events.filter(~is_non_empty("instrument")), allowMissingColumns=True
    )
    return (
        enriched.withColumnRenamed("event_time", "published_at")
        .select(
            "event_id", "published_at", "instrument", F.inline(F.array(*comparisons))
        )
        .filter(
            ~holds(
                normalize_code("published_value") == normalize_code("expected_value")
            )
        )
    )


def _build_validity_periods(instruments: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``instrument, field, value, valid_to``; new codes use defaults until first updated."""
    join_key = "instrument_code"
    new_codes = (
        updates.select(join_key).distinct().join(instruments, join_key, "left_anti")
    )
    all_instruments = instruments.unionByName(new_codes, allowMissingColumns=True)
    field_values = [
        F.struct(F.lit(name), normalize_code(F.coalesce(name, F.lit(default))))
        for name, default in METADATA_DEFAULTS.items()
    ]
    periods = instrument_history(all_instruments, updates)
    return periods.select(join_key, F.inline(F.array(*field_values)), "valid_to").toDF(
        "instrument", "field", "value", "valid_to"
    )


def stale_enrichments(
    envelopes: DataFrame, instruments: DataFrame, updates: DataFrame
) -> DataFrame:
    """Find sector, currency and exchange values in enriched events that were wrong at publish time.

    ``expected_value`` comes from the instrument data as of that time; case and surrounding spaces
    are ignored. The ``finding`` is STALE if the published value was valid until ``superseded_at``,
    NOT_YET_VALID if it only became valid later, NEVER_HELD if it was never valid, and MISSING if
    the event lacks the value or the instrument.
    """
    keys = ["instrument", "field", "value"]
    mismatches = _find_enrichment_mismatches(envelopes, instruments, updates)
    periods = materialize(_build_validity_periods(instruments, updates))
    period_ends = periods.dropna(subset="valid_to").withColumn(
        "published_at", F.col("valid_to")
    )
    normalized = mismatches.withColumn("value", normalize_code("published_value"))
    timeline = add_preceding_aggregates(
        normalized.unionByName(period_ends, allowMissingColumns=True),
        keys,
        ["published_at", "event_id"],
        latest={"superseded_at": F.col("valid_to")},
    )
    known_values = periods.select(*keys, F.lit(True).alias("held")).distinct()
    finding_rules = {
        "MISSING": F.col("published_value").isNull() | ~is_non_empty("instrument"),
        "STALE": F.col("superseded_at").isNotNull(),
        "NOT_YET_VALID": F.col("held"),
    }
    return lookup_join(timeline.dropna(subset="event_id"), known_values, keys).select(
        *mismatches.columns,
        first_matching_label(finding_rules, "NEVER_HELD").alias("finding"),
        "superseded_at",
    )


def reconcile_with_lake(envelopes: DataFrame, trades: DataFrame) -> DataFrame:
    """Check that each published trade is in the lake exactly once, with its latest values."""
    trade = Payload()
    term_cols = {
        "instrument": trade["instrument"].string,
        "direction": trade["direction"].string,
        "quantity": trade["quantity"].decimal(),
        "price": trade["price"].decimal(),
    }
    terms = F.struct(*[value.alias(name) for name, value in term_cols.items()]).alias(
        "terms"
    )
    events = _filter_trade_events(envelopes, TRADE_EXECUTED).select(
        "trade_id", *EVENT_ORDER, terms
    )
    published = latest_per_key(
        events.distinct(), ["trade_id"], EVENT_ORDER, bus_count=F.count("*")
    )
    # Pre-aggregate the lake so each join matches at most one row per key.
    lake_counts = trades.groupBy("trade_id").agg(F.count("*").alias("lake_count"))
    versions = trades.groupBy("trade_id", F.struct(*term_cols).alias("terms"))
    version_counts = versions.agg(F.count("*").alias("agreeing_count"))
    lake_count = F.col("lake_count")
    status_rules = {
        "MISSING": lake_count == 0,
        "DIFFERENT": F.col("agreeing_count") < lake_count,
        "DUPLICATED": lake_count > 1,
    }
    return (
        published.join(lake_counts, "trade_id", "left")
        .join(version_counts, ["trade_id", "terms"], "left")
        .select("trade_id", "event_id", "bus_count", "lake_count", "agreeing_count")
        .fillna(0)
        .withColumn("status", first_matching_label(status_rules, otherwise="MATCHED"))
    )


def get_report_status(
    trades: DataFrame, traders: DataFrame, envelopes: DataFrame
) -> DataFrame:
    """Classify each bank's daily report as PENDING download, CURRENT, or STALE (late trades)."""
    reports = (
        with_trader_details(
            filter_valid_trade_dates(trades), traders.select("trader_id", "bank")
        )
        .filter(is_non_empty("bank"))
        .groupBy("bank", "trade_date")
        .agg(F.count("*").alias("trade_count"), F.max("landed_at").alias("last_landed"))
    )
    downloads = (
        with_payload(envelopes.filter(F.col("detail_type") == REPORT_DOWNLOADED))
        .groupBy(*[Payload()[key].string.alias(key) for key in ("bank", "report_date")])
        .agg(
            F.count_distinct("event_id").alias("download_count"),
            F.max("published_at").alias("last_download"),
        )
    )
    last_download = F.col("last_download")
    status_rules = {
        "PENDING": last_download.isNull(),
        "STALE": F.col("last_landed") > last_download,
    }
    return (
        reports.withColumn("report_date", F.col("trade_date").cast("string"))
        .join(downloads, ["bank", "report_date"], "left")
        .select(
            *reports.columns,
            F.coalesce("download_count", F.lit(0)).alias("download_count"),
            "last_download",
            first_matching_label(status_rules, otherwise="CURRENT").alias("status"),
        )
    )


def _with_bundle_ids(envelopes: DataFrame) -> DataFrame:
    """Return distinct events with their record ids (``records``) and a grouping key (``bundle``).

    The key is the first available of the correlation, trade, application and event ids.
    """

    def prefix_id(prefix: str, identifier: Column) -> Column:
        return F.concat(F.lit(f"{prefix}:"), identifier)

    payload = Payload()
    call_id = prefix_id(
        "call", F.regexp_replace(payload["correlation_id"].identifier, _CHUNK_ID, "$1")
    )
    record_ids = distinct_non_null(
        prefix_id(entity, payload[f"{entity}_id"].identifier)
        for entity in ("trade", "application")
    )
    bundle_id = F.coalesce(
        "call", F.get("records", 0), prefix_id("event", F.col("event_id"))
    )
    return (
        with_payload(envelopes)
        .select(*EVENT_ORDER, call_id.alias("call"), record_ids.alias("records"))
        .distinct()
        .select(*EVENT_ORDER, bundle_id.alias("bundle"), "records")
    )


def correlation_groups(envelopes: DataFrame) -> DataFrame:
    """Assign each event to a business flow using its correlation, trade and application ids.

    Events are first grouped by ``bundle``. Edges are only created between bundles that share a
    trade or an application, which is rare, so the connected components graph stays small.
    """
    events = materialize(_with_bundle_ids(envelopes))
    record_refs = events.select(
        F.explode("records").alias("id"), F.col("bundle").alias("a")
    )
    shared_records = (
        record_refs.groupBy("id")
        .agg(F.min("a").alias("b"), (F.min("a") != F.max("a")).alias("is_shared"))
        .filter("is_shared")
    )
    edges = lookup_join(record_refs, shared_records, ["id"], "inner").select("a", "b")
    components = connected_components(edges).toDF("bundle", "flow")
    members = materialize(
        lookup_join(events, components, ["bundle"]).select(
            *EVENT_ORDER, F.coalesce("flow", "bundle").alias("flow")
        )
    )
    groups = members.groupBy("flow").agg(
        F.min("event_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.min("published_at").alias("started_at"),
    )
    return lookup_join(members, groups, ["flow"]).select(
        "event_id", *groups.drop("flow").columns
    )
