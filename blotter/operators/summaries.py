"""Daily, hourly and monthly summaries of trades.

The two daily summaries are built from mergeable partial aggregates. A job can pre-aggregate its
input once and derive both, or merge the aggregates of several runs without rereading trades.
"""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label
from blotter.functions.money import notional, has_positive_amounts, ratio
from blotter.functions.payload import Number
from blotter.functions.text import is_non_empty, null_if_empty
from blotter.functions.times import HOUR, period_start, add_duration, utc_date
from blotter.operators.enrichment import (
    enrich_trades,
    metadata_columns,
    with_trader_details,
)
from blotter.operators.trades import (
    filter_valid_trade_dates,
    filter_valid_event_times,
    with_trade_date,
    filter_by_date_range,
)
from blotter.policy import BUY, SELL, UNKNOWN
from blotter.schemas import VOLUME

DASHBOARD_WINDOW = timedelta(minutes=15)

_PARTIAL_AGG_KEYS = ["trade_date", "instrument", "trader_id"]


def _to_partial_aggregates(trades: DataFrame) -> DataFrame:
    """Convert each trade to a single-trade partial aggregate."""

    def volume_for(direction: str) -> Column:
        return F.when(F.col("direction") == direction, F.col("quantity")).otherwise(0)

    price = F.col("price")
    return with_trade_date(trades).withColumns(
        {
            "trade_count": F.lit(1),
            "total_volume": F.col("quantity"),
            "buy_volume": volume_for(BUY),
            "sell_volume": volume_for(SELL),
            "total_value": notional(),
            "price_count": price.isNotNull().cast("int"),
            "price_sum": price,
            "high_price": price,
            "low_price": price,
        }
    )


def _merge_measure(name: str) -> Column:
    """Build the expression that merges one measure across partial aggregates."""
    if name.endswith("_volume"):
        return F.sum(name).cast(VOLUME).alias(name)
    agg_func = {"high_price": F.max, "low_price": F.min, "total_value": F.try_sum}.get(
        name, F.sum
    )
    return agg_func(name).alias(name)


def preaggregate_trades(trades: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate trades by day, instrument, trader and any ``also_by`` columns."""
    measures = [
        "trade_count",
        "total_volume",
        "buy_volume",
        "sell_volume",
        "total_value",
        "price_count",
        "price_sum",
        "high_price",
        "low_price",
    ]
    return (
        _to_partial_aggregates(trades)
        .groupBy(*_PARTIAL_AGG_KEYS, *also_by)
        .agg(*map(_merge_measure, measures))
    )


def rollup_instrument_summary(partial_aggs: DataFrame) -> DataFrame:
    """Roll up partial aggregates into the daily instrument summary."""
    return partial_aggs.groupBy("instrument", "trade_date").agg(
        _merge_measure("total_volume"),
        ratio(F.sum("price_sum"), F.sum("price_count")).alias("avg_price"),
        *map(
            _merge_measure,
            ["high_price", "low_price", "trade_count", "buy_volume", "sell_volume"],
        ),
    )


def rollup_activity(partial_aggs: DataFrame, party: str = "trader_id") -> DataFrame:
    """Roll up partial aggregates into daily activity per ``party`` (the trader by default)."""
    return partial_aggs.groupBy(party, "trade_date").agg(
        _merge_measure("trade_count").alias("trades_count"),
        _merge_measure("total_volume").alias("total_quantity"),
        _merge_measure("total_value"),
        F.count_distinct("instrument").alias("instruments_traded"),
    )


def add_processing_time(summary: DataFrame, now: Column | None = None) -> DataFrame:
    """Add the run's processing time as ``processed_timestamp`` and ``processing_date``."""
    now = F.current_timestamp() if now is None else now
    return summary.withColumns(
        {"processed_timestamp": now, "processing_date": utc_date(now)}
    )


def daily_instrument_summary(trades: DataFrame) -> DataFrame:
    """Compute volume, unweighted mean price, price range and buy/sell split per instrument and day.

    No rows are filtered: null keys form their own groups, and directions other than buy and sell
    count towards the totals only.
    """
    return rollup_instrument_summary(_to_partial_aggregates(trades))


def daily_trader_metrics(trades: DataFrame) -> DataFrame:
    """Compute daily trade count, quantity, gross value and exact instrument count per trader."""
    return rollup_activity(_to_partial_aggregates(trades))


def regulatory_report(trades: DataFrame, traders: DataFrame) -> DataFrame:
    """Aggregate daily trading activity by bank, excluding trades without a valid date."""
    enriched = with_trader_details(
        filter_valid_trade_dates(trades), traders.select("trader_id", "bank")
    )
    bank = F.coalesce(null_if_empty("bank"), F.lit(UNKNOWN))
    return rollup_activity(
        _to_partial_aggregates(enriched.withColumn("bank", bank)), party="bank"
    )


def daily_volumes(trades: DataFrame) -> DataFrame:
    """Compute volume, unweighted mean price and trade count per instrument and day."""
    return (
        with_trade_date(trades)
        .groupBy("instrument", "trade_date")
        .agg(
            F.sum("quantity").alias("total_volume"),
            ratio(F.sum("price"), F.count("price")).alias("avg_price"),
            F.count("*").alias("trade_count"),
        )
    )


def top_volume_days(
    trades: DataFrame, year: int, month: int, min_price: Number = 100, k: int = 100
) -> DataFrame:
    """Return a month's top ``k`` instrument-days by volume of trades priced above ``min_price``."""
    first_day = date(year, month, 1)
    last_day = date(year, month, monthrange(year, month)[1])
    high_priced = filter_by_date_range(
        trades.filter(F.col("price") > min_price), first_day, last_day
    )
    daily_totals = daily_volumes(filter_valid_trade_dates(high_priced))
    order_by = [
        F.desc_nulls_last("total_volume"),
        F.asc_nulls_last("instrument"),
        F.asc("trade_date"),
    ]
    top_days = daily_totals.drop("trade_count").orderBy(*order_by).limit(k)
    rank_window = Window.partitionBy(F.trunc("trade_date", "month")).orderBy(*order_by)
    return top_days.withColumn("volume_rank", F.row_number().over(rank_window))


def live_volume(
    trades: DataFrame,
    window: timedelta = DASHBOARD_WINDOW,
    watermark_delay: timedelta | None = None,
) -> DataFrame:
    """Compute trade count and volume per instrument and event-time window, in batch or streaming.

    By default, a trade updates its window however late it arrives. With ``watermark_delay``, a
    stream evicts state for windows that far behind its latest event time and drops their late data.
    """
    valid = filter_valid_event_times(trades)
    start = period_start("event_time", window)
    window_key = start.alias("window")
    window_start = F.col("window")
    if watermark_delay is not None:
        valid = valid.withWatermark(
            "event_time", f"{watermark_delay.total_seconds()} seconds"
        )
        window_key = F.window("event_time", f"{window.total_seconds()} seconds")
        window_start = F.col("window.start")
    return (
        valid.groupBy("instrument", window_key)
        .agg(F.count("*").alias("trade_count"), F.sum("quantity").alias("total_volume"))
        .select(
            "instrument",
            window_start.alias("window_start"),
            add_duration(window_start, window).alias("window_end"),
            "trade_count",
            "total_volume",
        )
    )


def price_bars(trades: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Compute OHLCV bars and the volume-weighted average price per instrument and interval."""
    valid = filter_valid_event_times(
        trades.filter(F.col("instrument").isNotNull() & has_positive_amounts())
    )
    tick = F.struct("event_time", "trade_id", "price")
    return valid.groupBy(
        "instrument", period_start("event_time", interval).alias("bar_start")
    ).agg(
        F.min(tick)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(tick)["price"].alias("close_price"),
        F.sum("quantity").alias("volume"),
        F.count("*").alias("trade_count"),
        ratio(F.try_sum(notional()), F.sum("quantity")).alias("vwap"),
    )


def sector_rollup(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Aggregate monthly trading by currency, with sector and industry subtotals.

    Trades are pre-aggregated by month, instrument and trader so that the lookup join and the three
    grouping sets process fewer rows.
    """
    monthly = (
        filter_valid_trade_dates(trades.filter(is_non_empty("instrument")))
        .groupBy(
            F.trunc("trade_date", "month").alias("trade_month"),
            "instrument",
            "trader_id",
        )
        .agg(
            F.count("*").alias("trade_count"),
            F.sum("quantity").alias("total_volume"),
            F.try_sum(notional()).alias("total_value"),
        )
    )
    enriched = enrich_trades(monthly, instruments).select(
        *monthly.columns, *metadata_columns("currency", "sector", "industry")
    )
    dimensions = ["trade_month", "currency", "sector", "industry"]
    measures = ["trade_count", "total_volume", "total_value"]
    levels = {
        "CURRENCY": F.grouping("sector") == 1,
        "SECTOR": F.grouping("industry") == 1,
    }
    return (
        enriched.groupingSets([dimensions[:2], dimensions[:3], dimensions], *dimensions)
        .agg(
            first_matching_label(levels, otherwise="INDUSTRY").alias("rollup_level"),
            *map(_merge_measure, measures),
            F.count_distinct("trader_id").alias("active_traders"),
        )
        .select(
            *dimensions[:2],
            "rollup_level",
            *dimensions[2:],
            *measures,
            "active_traders",
        )
    )
