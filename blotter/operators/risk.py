"""Risk monitoring: limit breaches, net positions and volume anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import holds
from blotter.functions.money import notional, is_price_in_range, ratio, sum_where
from blotter.operators.enrichment import (
    enrich_with_traders,
    enrich_trades,
    metadata_columns,
)
from blotter.operators.trades import filter_valid_trade_dates, with_trade_date
from blotter.policy import BUY, SELL


def risk_heatmap(
    trades: DataFrame, instruments: DataFrame, traders: DataFrame
) -> DataFrame:
    """Aggregate price outliers and trader limit breaches by sector and day."""
    is_outlier = ~is_price_in_range()
    is_over_limit = holds(F.col("over_limit"))
    enriched = enrich_with_traders(
        enrich_trades(with_trade_date(trades), instruments), traders
    )
    return enriched.groupBy(*metadata_columns("sector"), "trade_date").agg(
        F.count("*").alias("trade_count"),
        F.count_if(is_outlier).alias("outlier_count"),
        F.count_if(is_over_limit).alias("over_limit_count"),
        F.count_if(is_outlier | is_over_limit).alias("risky_count"),
        sum_where(is_outlier | is_over_limit, notional()).alias("risky_notional"),
    )


def compute_net_positions(trades: DataFrame) -> DataFrame:
    """Compute the daily running and peak net position per trader and instrument.

    Redelivered trades are deduplicated. The window runs over daily totals, not individual trades.
    """
    id_columns = ["trade_id", "trader_id", "instrument"]
    direction = F.col("direction")
    valid = trades.dropna(subset=id_columns).filter(
        (F.col("quantity") > 0) & direction.isin(BUY, SELL)
    )
    daily_totals = (
        filter_valid_trade_dates(
            valid.select(*id_columns, "timestamp", "quantity", "direction").distinct()
        )
        .groupBy("trader_id", "instrument", "trade_date")
        .agg(
            sum_where(direction == BUY, "quantity").alias("bought"),
            sum_where(direction == SELL, "quantity").alias("sold"),
        )
    )
    running_window = Window.partitionBy("trader_id", "instrument").orderBy("trade_date")
    net_position = F.sum(F.col("bought") - F.col("sold")).over(running_window)
    return daily_totals.withColumn("net_position", net_position).withColumn(
        "peak_position", F.max(F.abs("net_position")).over(running_window)
    )


def compute_traded_volumes(trades: DataFrame) -> DataFrame:
    """Sum volume per instrument and day for trades with a valid date and a positive quantity."""
    valid = filter_valid_trade_dates(
        trades.filter(F.col("instrument").isNotNull() & (F.col("quantity") > 0))
    )
    return valid.groupBy("instrument", "trade_date").agg(
        F.sum("quantity").alias("total_volume")
    )


def volume_anomalies(
    trades: DataFrame, window_days: int = 28, min_days: int = 10, threshold: float = 3
) -> DataFrame:
    """Return the days on which an instrument's volume has a z-score above ``threshold``.

    The baseline is the instrument's trading days in the preceding ``window_days`` calendar days.
    """
    volume = F.col("total_volume")
    instrument_window = Window.partitionBy("instrument").orderBy(
        F.unix_date("trade_date")
    )
    baseline_window = instrument_window.rangeBetween(-window_days, -1)
    baseline_days = F.count(volume).over(baseline_window)
    return (
        compute_traded_volumes(trades)
        .withColumns(
            {
                "baseline_days": baseline_days.cast("int"),
                "baseline_mean": ratio(
                    F.sum(volume).over(baseline_window), baseline_days
                ),
                "baseline_stddev": F.stddev_samp(volume).over(baseline_window),
            }
        )
        .withColumn(
            "z_score", ratio(volume - F.col("baseline_mean"), "baseline_stddev")
        )
        .filter((F.col("baseline_days") >= min_days) & (F.col("z_score") > threshold))
    )
