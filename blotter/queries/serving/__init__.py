"""Queries that look up recent trades and maintain the serving tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import serving, trades
from blotter.operators.ordering import add_row_numbers
from blotter.plans import serving as jobs
from blotter.queries.shared import AS_OF
from blotter.schemas import SERVING_KEY_SCHEMA
from blotter.scratch import new_temp_path
from blotter.sources.tables import load_table


def latest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the newest ten trades of every instrument."""
    return serving.get_latest_trades(load_table(spark, data_dir, "raw_trades"))


def trader_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trader's latest twenty trades from the last 30 days."""
    return serving.get_trader_activity(load_table(spark, data_dir, "raw_trades"), AS_OF)


def high_value_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trades whose unit price or notional exceeds one million."""
    return trades.filter_high_value_trades(
        load_table(spark, data_dir, "raw_trades")
    ).select(
        "trade_id",
        "instrument",
        "trader_id",
        "quantity",
        "price",
        "notional",
        "basis",
        "landed_at",
    )


def load_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table for the last 30 days of trades, keyed by instrument and epoch time."""
    raw_trades = load_table(spark, data_dir, "raw_trades")
    return jobs.load_serving_table(
        raw_trades, new_temp_path(spark, "serving"), AS_OF
    ).drop("item_date")


def _merge_in_three_loads(spark: SparkSession, data_dir: str) -> str:
    writes = load_table(spark, data_dir, "serving_writes")
    logged_at = F.col("logged_at")
    cutoff_1 = datetime(2024, 3, 10, tzinfo=UTC)
    cutoff_2 = datetime(2024, 3, 20, tzinfo=UTC)
    batch_filters = [
        logged_at < cutoff_1,
        (logged_at >= cutoff_1) & (logged_at < cutoff_2),
        logged_at >= cutoff_2,
    ]
    target = new_temp_path(spark, "serving")
    for batch_filter in batch_filters:
        jobs.merge_serving_writes(writes.filter(batch_filter), target)
    jobs.expire_serving_items(spark, target, AS_OF)
    return target


def merge_serving_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge puts and deletes in three batches, drop expired items, and return the remaining items."""
    return jobs.read_serving_items(spark, _merge_in_three_loads(spark, data_dir))


def maintain_trader_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the trader index over three batches and rank each trader's items by recency."""
    index = jobs.read_trader_index(spark, _merge_in_three_loads(spark, data_dir))
    with_sort_key = index.withColumn("age", -F.col("epoch_ms"))
    ranked = add_row_numbers(
        with_sort_key, ["trader_id"], ["age", "instrument"], "recency"
    )
    return ranked.select(*index.columns[:3], "recency", *index.columns[3:])


def serving_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the processed trades snapshots of 15 February and 15 March 2024."""
    writes = load_table(spark, data_dir, "serving_writes")
    before = serving.build_serving_snapshot(writes, datetime(2024, 2, 15, tzinfo=UTC))
    after = serving.build_serving_snapshot(writes, datetime(2024, 3, 15, tzinfo=UTC))
    return serving.diff_snapshots(before, after, SERVING_KEY_SCHEMA.names).select(
        *SERVING_KEY_SCHEMA.names,
        "change_type",
        *serving.flatten_change_columns(
            "trade_id", "quantity", "price", "trader_id", "status"
        ),
    )
