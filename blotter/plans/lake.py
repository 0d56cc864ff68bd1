"""Data lake ingestion and maintenance jobs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import folders
from blotter.functions.columns import holds
from blotter.functions.text import is_non_empty
from blotter.functions.times import utc_date
from blotter.operators.enrichment import enrich_trades
from blotter.operators.profiling import (
    build_daily_activity_sketches,
    merge_activity_sketches,
)
from blotter.operators.quality import flag_price_outliers
from blotter.operators.trades import deduplicate_trades
from blotter.policy import CREDIT_DECISION_MADE, TRADE_EXECUTED
from blotter.schemas import TIMESTAMP, STRING, record
from blotter.sources.loads import append_once, new_run_id, read_loads
from blotter.sources.tables import (
    append_table,
    build_date_filter,
    read_table,
    register_table,
    overwrite_table,
    write_table,
)

DOMAINS = {"trades": TRADE_EXECUTED, "credit": CREDIT_DECISION_MADE}
OTHER_DOMAIN = "other"

_DATE_PARTITION_COLUMNS = ["year", "month", "day"]
_RAW_EVENT_SCHEMA = record(
    event_id=STRING,
    detail_type=STRING,
    detail=STRING,
    published_at=TIMESTAMP,
    **dict.fromkeys(_DATE_PARTITION_COLUMNS, STRING),
)


def raw_path(target: str, domain: str) -> str:
    """Return the path where ``land_raw_events`` writes a domain's payloads."""
    return f"{target}/raw/{domain}"


def _land_domain(envelopes: DataFrame, path: str) -> None:
    spark = envelopes.sparkSession
    date_parts = F.split(utc_date("published_at").cast("string"), "-")
    partition_values = {
        name: date_parts[index] for index, name in enumerate(_DATE_PARTITION_COLUMNS)
    }
    events = envelopes.withColumns(partition_values).select(*_RAW_EVENT_SCHEMA.names)
    if folders.exists(spark, path):
        partition_key = {"folder": F.concat(*_DATE_PARTITION_COLUMNS)}
        partition_filter = build_date_filter(
            events.withColumns(partition_key), "folder"
        )
        existing_events = (
            read_table(spark, path, _RAW_EVENT_SCHEMA)
            .withColumns(partition_key)
            .filter(partition_filter)
        )
        events = events.exceptAll(existing_events.drop("folder"))
    append_table(events, path, _DATE_PARTITION_COLUMNS)


def land_raw_events(envelopes: DataFrame, target: str, database: str) -> DataFrame:
    """Land every payload under ``raw/<domain>/year=/month=/day=``, and return all stored events.

    Only rows missing from their date partition are appended, so reruns and overlapping input are
    safe. Each domain is registered as the table ``raw_<domain>``.
    """
    detail_type = F.col("detail_type")
    domain_filters = {
        domain: detail_type == event_type for domain, event_type in DOMAINS.items()
    }
    domain_filters[OTHER_DOMAIN] = ~holds(detail_type.isin(list(DOMAINS.values())))
    tables = []
    for domain, domain_filter in domain_filters.items():
        path = raw_path(target, domain)
        _land_domain(envelopes.filter(domain_filter), path)
        table = register_table(
            envelopes.sparkSession,
            path,
            _RAW_EVENT_SCHEMA,
            _DATE_PARTITION_COLUMNS,
            database,
            f"raw_{domain}",
        )
        tables.append(table.withColumn("domain", F.lit(domain)))
    return reduce(DataFrame.unionByName, tables)


def backfill_instrument_data(
    trades: DataFrame, instruments: DataFrame, target: str
) -> DataFrame:
    """Write trades enriched with ``instrument_metadata``, rejecting those without an instrument."""
    write_table(
        trades.filter(~is_non_empty("instrument")),
        f"{target}/rejects/without-instrument",
    )
    enriched = enrich_trades(trades.filter(is_non_empty("instrument")), instruments)
    return overwrite_table(enriched, f"{target}/processed/enriched-trades")


def send_outliers_to_review(trades: DataFrame, target: str) -> DataFrame:
    """Write price outliers for review, and return all trades with a ``needs_review`` flag."""
    flagged = flag_price_outliers(trades)
    write_table(flagged.filter("needs_review"), f"{target}/review/price-outliers")
    return flagged


def write_deduplicated_trades(trades: DataFrame, target: str) -> DataFrame:
    """Write trades deduplicated by trade ID, sending rows without an ID to the rejects table."""
    write_table(
        trades.filter(~is_non_empty("trade_id")), f"{target}/rejects/without-trade-id"
    )
    return overwrite_table(
        deduplicate_trades(trades), f"{target}/processed/deduplicated-trades"
    )


def store_activity_sketches(
    trades: DataFrame, target: str, run_id: str | None = None
) -> DataFrame:
    """Append daily distinct-count sketches of ``trades``, and return them merged across all runs.

    Sketches are mergeable, so a day's data may span multiple runs. A repeated ``run_id`` appends
    nothing.
    """
    path = f"{target}/processed/activity-sketches"
    sketches = build_daily_activity_sketches(trades)
    append_once(sketches, path, run_id or new_run_id(), sort_by=["landing_date"])
    return merge_activity_sketches(
        read_loads(trades.sparkSession, path, sketches.schema)
    )
