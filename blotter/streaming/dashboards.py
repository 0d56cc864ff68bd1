"""Streaming queries that update the dashboard tables as trades land in the data lake.

Each micro-batch writes only the rows that it changes.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DecimalType

from blotter.functions.columns import holds
from blotter.functions.money import notional
from blotter.functions.times import period_start
from blotter.operators.enrichment import enrich_with_traders
from blotter.operators.keyed import lookup_join
from blotter.operators.summaries import DASHBOARD_WINDOW, live_volume
from blotter.operators.trades import filter_valid_trade_dates, filter_valid_event_times
from blotter.schemas import (
    AMOUNT,
    DATE,
    TIMESTAMP,
    LAKE_TRADE_SCHEMA,
    LONG,
    STRING,
    TRADER,
    VOLUME,
    record,
)
from blotter.sources.keyed import KeyedTable
from blotter.sources.loads import append_once
from blotter.sources.tables import read_table
from blotter.streaming.runner import (
    Pace,
    start_stateful_stream,
    start_stream,
    start_stream_with_input,
    read_table_stream,
)

_VOLUME_FOLDER = "live/volume"
_METRICS_FOLDER = "live/trader-metrics"

_WINDOW_VOLUME_SCHEMA = record(
    instrument=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    trade_count=LONG,
    total_volume=VOLUME,
)
_TRADE_INPUT_SCHEMA = record(
    trader_id=STRING, instrument=STRING, quantity=AMOUNT, price=AMOUNT, timestamp=STRING
)
_PARTIAL_AGG_KEYS = ("trade_date", "trader_id", "instrument")
_PARTIAL_AGG_SCHEMA = record(
    record(trade_date=DATE, trader_id=STRING, instrument=STRING),
    trades_count=LONG,
    total_value=DecimalType(38, 8),
    limit_breaches=LONG,
    overflows=BooleanType(),
)


def live_volume_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the output table of ``stream_live_volume``."""
    keys = ["window_start", "instrument"]
    return KeyedTable(spark, f"{target}/{_VOLUME_FOLDER}", _WINDOW_VOLUME_SCHEMA, keys)


def stream_live_volume(
    spark: SparkSession,
    source: str,
    target: str,
    window: timedelta = DASHBOARD_WINDOW,
    delay: timedelta | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a stream that upserts the trade volume per instrument and window.

    ``delay`` is the watermark delay (see ``live_volume``). Trades dropped by the watermark are
    written to ``late/live-volume``.
    """
    trades = read_table_stream(spark, source, LAKE_TRADE_SCHEMA, pace)
    table = live_volume_table(spark, target)
    volumes = live_volume(trades, window, delay)
    if delay is None:
        return start_stateful_stream(
            volumes, table.upsert, target, _VOLUME_FOLDER, pace
        )

    def process_batch(
        batch_df: DataFrame, updated_volumes: DataFrame, batch_id: int
    ) -> None:
        windowed_trades = filter_valid_event_times(batch_df).withColumn(
            "window_start", period_start("event_time", window)
        )
        late_trades = lookup_join(
            windowed_trades, updated_volumes, table.keys, "left_anti"
        )
        append_once(
            late_trades.select(*LAKE_TRADE_SCHEMA.names),
            f"{target}/late/live-volume",
            batch_id,
        )
        table.upsert(updated_volumes, batch_id)

    return start_stream_with_input(
        trades, volumes, process_batch, target, _VOLUME_FOLDER, pace
    )


def _merge_partial_aggregates(
    tallies: DataFrame, keys: Sequence[str] = _PARTIAL_AGG_KEYS, *more: Column
) -> DataFrame:
    """Merge partial aggregates by ``keys``, adding any aggregate expressions in ``more``.

    ``overflows`` marks a ``total_value`` that is null because of overflow rather than missing data.
    """
    total_value = F.try_sum("total_value")
    overflows = F.bool_or("overflows") | (
        total_value.isNull() & (F.count("total_value") > 0)
    )
    return tallies.groupBy(*keys).agg(
        F.sum("trades_count").alias("trades_count"),
        F.when(~overflows, total_value).alias("total_value"),
        *more,
        F.sum("limit_breaches").alias("limit_breaches"),
        overflows.alias("overflows"),
    )


def _partial_aggregates_table(spark: SparkSession, target: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{target}/{_METRICS_FOLDER}",
        _PARTIAL_AGG_SCHEMA,
        _PARTIAL_AGG_KEYS,
        merge=_merge_partial_aggregates,
    )


def preaggregate_trader_days(trades: DataFrame, traders: DataFrame) -> DataFrame:
    """Compute partial aggregates per trader, day and instrument.

    Unlike distinct counts, these are additive across micro-batches.
    """
    valid_trades = filter_valid_trade_dates(
        trades.filter(F.col("trader_id").isNotNull())
    )
    per_trade_metrics = enrich_with_traders(valid_trades, traders).select(
        *_PARTIAL_AGG_KEYS,
        F.lit(1).alias("trades_count"),
        notional().alias("total_value"),
        holds(F.col("over_limit")).cast("int").alias("limit_breaches"),
        F.lit(False).alias("overflows"),
    )
    return _merge_partial_aggregates(per_trade_metrics)


def read_trader_metrics(spark: SparkSession, target: str) -> DataFrame:
    """Return each trader's current daily totals, distinct instrument count and limit breaches."""
    instrument_count = F.count("instrument").alias("instruments_traded")
    daily_metrics = _merge_partial_aggregates(
        _partial_aggregates_table(spark, target).read(),
        ["trader_id", "trade_date"],
        instrument_count,
    )
    return daily_metrics.drop("overflows")


def stream_trader_metrics(
    spark: SparkSession, source: str, traders: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that upserts daily trader metrics. Late trades count toward their trade date.

    Each micro-batch is aggregated independently, using the trader limits at processing time, so the
    stream is stateless and adaptive query execution (AQE) can split skewed trader partitions.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        trader_limits = read_table(batch_df.sparkSession, traders, TRADER)
        _partial_aggregates_table(spark, target).upsert(
            preaggregate_trader_days(batch_df, trader_limits), batch_id
        )

    trades = read_table_stream(spark, source, _TRADE_INPUT_SCHEMA, pace)
    return start_stream(trades, process_batch, target, _METRICS_FOLDER, pace)
