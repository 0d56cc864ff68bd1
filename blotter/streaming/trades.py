"""Streaming queries over trade events from the event bus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from blotter.concurrency import run_concurrently
from blotter.functions.payload import Payload
from blotter.operators.audit import enrichment_lag
from blotter.operators.enrichment import enrich_with_traders
from blotter.operators.routing import match_events
from blotter.operators.validation import filter_valid_trade_events
from blotter.plans.instruments import read_instruments
from blotter.plans.processing import process_events
from blotter.policy import HIGH_VALUE_TRADES
from blotter.schemas import (
    AMOUNT,
    ENVELOPE_SCHEMA,
    TIMESTAMP,
    LONG,
    STRING,
    TRADER,
    record,
)
from blotter.sources.event_log import append_events
from blotter.sources.keyed import KeyedTable
from blotter.sources.loads import append_once, read_loads
from blotter.sources.tables import read_table
from blotter.streaming.deduplication import drop_redeliveries
from blotter.streaming.runner import (
    Pace,
    start_stateful_stream,
    start_stream,
    read_table_stream,
)

_ARCHIVE_FOLDER = "archive"
_ALERT_FOLDER = "trader-alerts"
_LAG_FOLDER = "live/enrichment-lag"

_ALERTED_TRADE_SCHEMA = record(
    trade_id=STRING, instrument=STRING, trader_id=STRING, quantity=AMOUNT, price=AMOUNT
)
_ALERT_SCHEMA = record(
    record(event_id=STRING, published_at=TIMESTAMP),
    _ALERTED_TRADE_SCHEMA,
    team=STRING,
    bank=STRING,
    over_limit=BooleanType(),
)
_LAG_SCHEMA = record(
    trade_id=STRING,
    executed_at=TIMESTAMP,
    enriched_at=TIMESTAMP,
    lag_micros=LONG,
    status=STRING,
)


def stream_trades(
    spark: SparkSession, source: str, instruments: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Archive every event in ``source``, and validate, route, enrich and land its trades.

    The instrument table is reloaded for every micro-batch, so changes to it take effect immediately.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: process_events(
                batch_df, read_instruments(spark, instruments), target, batch_id
            ),
            lambda: append_events(batch_df, f"{target}/{_ARCHIVE_FOLDER}", batch_id),
        )

    events = read_table_stream(spark, source, ENVELOPE_SCHEMA, pace)
    return start_stream(events, process_batch, target, _ARCHIVE_FOLDER, pace)


def read_trader_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read the alerts written by ``stream_high_value_alerts``."""
    return read_loads(spark, f"{target}/{_ALERT_FOLDER}", _ALERT_SCHEMA)


def stream_high_value_alerts(
    spark: SparkSession, source: str, traders: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Emit one alert for each valid high-value trade event, enriched with trader details."""

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts = enrich_with_traders(batch_df, read_table(spark, traders, TRADER))
        append_once(
            alerts.select(*_ALERT_SCHEMA.names), f"{target}/{_ALERT_FOLDER}", batch_id
        )

    # High-value events are rare, so filter for them before running full contract validation.
    candidates = match_events(
        read_table_stream(spark, source, ENVELOPE_SCHEMA, pace), HIGH_VALUE_TRADES
    )
    trades = filter_valid_trade_events(candidates).select(
        "event_id", "published_at", *Payload().decode(_ALERTED_TRADE_SCHEMA)
    )
    deduplicated_trades = drop_redeliveries(trades)
    return start_stateful_stream(
        deduplicated_trades, write_alerts, target, _ALERT_FOLDER, pace
    )


def enrichment_lag_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the output table of ``stream_enrichment_lag``."""
    return KeyedTable(spark, f"{target}/{_LAG_FOLDER}", _LAG_SCHEMA, ["trade_id"])


def stream_enrichment_lag(
    spark: SparkSession, source: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Track the lag between each trade's execution and enrichment, regardless of arrival order."""
    lags = enrichment_lag(read_table_stream(spark, source, ENVELOPE_SCHEMA, pace))
    table = enrichment_lag_table(spark, target)
    return start_stateful_stream(lags, table.upsert, target, _LAG_FOLDER, pace)
