"""Risk monitoring and fraud review."""

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.money import notional
from blotter.operators import risk, surveillance
from blotter.operators.enrichment import enrich_with_traders
from blotter.sources.tables import load_table


def trader_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trades with trader details and flag those that exceed the trader's limit."""
    enriched = enrich_with_traders(
        load_table(spark, data_dir, "raw_trades"),
        load_table(spark, data_dir, "traders"),
    )
    return enriched.select(
        "trade_id",
        "trader_id",
        "landed_at",
        notional().alias("notional"),
        "trader_name",
        "team",
        "authorization_level",
        "max_trade_limit",
        "over_limit",
    )


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and value of risky trades per sector and day."""
    table_names = ["raw_trades", "instruments", "traders"]
    return risk.risk_heatmap(
        *[load_table(spark, data_dir, name) for name in table_names]
    )


def trader_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running net position per trader and instrument."""
    return risk.compute_net_positions(load_table(spark, data_dir, "raw_trades"))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily volume spikes relative to each instrument's recent baseline."""
    return risk.volume_anomalies(load_table(spark, data_dir, "raw_trades"))


def matched_opposite_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buys and sells with matching terms within ten seconds of each other."""
    return surveillance.matched_opposite_trades(
        load_table(spark, data_dir, "raw_trades")
    )


def trading_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of three or more traders who trade an instrument among themselves."""
    return surveillance.trading_rings(load_table(spark, data_dir, "raw_trades"))
