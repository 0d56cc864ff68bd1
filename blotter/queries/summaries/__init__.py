"""Summary and report queries over the trades in the data lake."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import summaries
from blotter.plans import reports
from blotter.queries.shared import create_run_database
from blotter.scratch import new_temp_path
from blotter.sources.tables import load_table


def daily_instrument_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume, price range and buy/sell split for each instrument."""
    return summaries.daily_instrument_summary(load_table(spark, data_dir, "raw_trades"))


def daily_trader_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trade count, quantity, gross value and instrument count for each trader."""
    return summaries.daily_trader_metrics(load_table(spark, data_dir, "raw_trades"))


def top_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 instrument-days of February 2024 by volume, for trades priced above 100."""
    return summaries.top_volume_days(
        load_table(spark, data_dir, "raw_trades"), year=2024, month=2
    )


def intraday_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly price bars for each instrument."""
    return summaries.price_bars(load_table(spark, data_dir, "raw_trades"))


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly trading activity by industry, sector and currency."""
    return summaries.sector_rollup(
        load_table(spark, data_dir, "raw_trades"),
        load_table(spark, data_dir, "instruments"),
    )


def regulatory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each partner bank's daily regulatory report."""
    return reports.write_regulatory_reports(
        load_table(spark, data_dir, "raw_trades"),
        load_table(spark, data_dir, "traders"),
        new_temp_path(spark, "regulatory-reports"),
        create_run_database(spark),
    )


def quality_gated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release daily reports for days that pass the price quality check and withhold the rest."""
    trades = load_table(spark, data_dir, "raw_trades")
    return reports.release_daily_reports(trades, new_temp_path(spark, "daily-reports"))
