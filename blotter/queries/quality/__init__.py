"""Data quality, profiling and standardization queries."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import profiling, quality, standardize
from blotter.plans import lake
from blotter.schemas import TRADE_SCHEMA
from blotter.scratch import new_temp_path
from blotter.sources.tables import load_table


def flag_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades with implausible prices and route them to manual review."""
    trades = load_table(spark, data_dir, "raw_trades")
    flagged = lake.send_outliers_to_review(trades, new_temp_path(spark, "price-review"))
    return flagged.select(
        "trade_id", "instrument", "price", "landed_at", "needs_review", "reason"
    )


def price_deviation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose price deviates more than 5% from the instrument's daily median."""
    return quality.price_deviation_outliers(
        load_table(spark, data_dir, "raw_trades")
    ).select(
        "trade_id",
        "instrument",
        "trade_date",
        "price",
        "median_price",
        "day_trades",
        "price_ratio",
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the six data quality rules per landing date."""
    return quality.quality_scorecard(load_table(spark, data_dir, "raw_trades"))


def profile_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of the trade columns: nulls, cardinality, ranges and duplicate IDs."""
    trades = load_table(spark, data_dir, "raw_trades")
    return profiling.profile_table(trades, TRADE_SCHEMA.names, key="trade_id")


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distributions of quantity, price and notional per exchange."""
    return profiling.value_distributions(load_table(spark, data_dir, "raw_trades"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the instruments, traders, exchanges and IDs that occur in over 1% of the lake's rows."""
    columns = ["trade_id", "instrument", "trader_id", "exchange", "correlation_id"]
    return profiling.find_frequent_values(
        load_table(spark, data_dir, "raw_trades"), columns
    )


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each exchange's distinct trade and pair counts by day, by month and overall."""
    trades = load_table(spark, data_dir, "raw_trades")
    sketches = lake.store_activity_sketches(
        trades, new_temp_path(spark, "activity-sketches")
    )
    return profiling.estimate_activity_by_period(sketches)


def standardize_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the currencies in instrument updates to three-letter uppercase codes."""
    standardized = standardize.standardize_currencies(
        load_table(spark, data_dir, "instrument_updates")
    )
    return standardized.withColumnRenamed("currency", "raw_currency").select(
        "update_id", "instrument_code", "raw_currency", "currency_code", "status"
    )


def standardize_customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the phone numbers and addresses in customer events."""
    return standardize.standardize_contacts(load_table(spark, data_dir, "bus_events"))
