"""Jobs that maintain the serving tables for recent trades."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import null_if_empty
from blotter.functions.times import as_utc, utc_date
from blotter.operators.keyed import latest_per_key
from blotter.operators.serving import get_latest_writes, get_unexpired_trades
from blotter.policy import SERVING_TTL
from blotter.schemas import (
    SERVING_KEY_SCHEMA,
    SERVING_VALUES_SCHEMA,
    SERVING_WRITE_SCHEMA,
)
from blotter.scratch import materialize, scratch_scope
from blotter.sources.keyed import KeyedTable
from blotter.sources.tables import overwrite_table


def load_serving_table(
    trades: DataFrame,
    target: str,
    as_of: datetime,
    time_to_live: timedelta = SERVING_TTL,
) -> DataFrame:
    """Overwrite the serving table with the trades unexpired at ``as_of`` and return it.

    Files are partitioned by date and sorted by key so that lookups scan few row groups.
    """
    items = get_unexpired_trades(trades, as_of, time_to_live)
    dated_items = items.withColumn(
        "item_date", utc_date(F.timestamp_millis("epoch_ms"))
    )
    return overwrite_table(
        dated_items,
        f"{target}/serving/recent-trades",
        ["item_date"],
        SERVING_KEY_SCHEMA.names,
    )


def _to_epoch_millis(timestamp: datetime) -> Column:
    return F.unix_millis(F.lit(as_utc(timestamp)))


def _items_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of latest writes per key. Tombstones stop older puts from restoring items."""
    path = f"{target}/serving/processed-trades"
    return KeyedTable(
        spark,
        path,
        SERVING_WRITE_SCHEMA,
        SERVING_KEY_SCHEMA.names,
        newest_by=["seq_no"],
    )


def _trader_index_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the secondary index by trader. Tombstones mark deleted or reassigned items."""
    path = f"{target}/serving/trades-by-trader"
    key_columns = ["trader_id", "epoch_ms", "instrument"]
    return KeyedTable(
        spark, path, SERVING_WRITE_SCHEMA, key_columns, newest_by=["seq_no"]
    )


def _build_index_entries(updates: DataFrame, items_table: KeyedTable) -> DataFrame:
    """Index each updated key's latest write by trader, with a tombstone for any superseded trader."""
    keys, (min_ms, max_ms) = (
        SERVING_KEY_SCHEMA.names,
        updates.agg(F.min("epoch_ms"), F.max("epoch_ms")).first(),
    )
    in_range = F.col("epoch_ms").between(min_ms, max_ms)
    existing = items_table.read(
        lambda df: df.filter(in_range).join(updates.select(*keys), keys, "left_semi")
    )
    latest_writes = latest_per_key(
        updates.unionByName(existing),
        keys,
        ["seq_no"],
        traders=F.collect_set(null_if_empty("trader_id")),
    )
    is_tombstone = F.col("is_delete") | ~F.col("trader_id").eqNullSafe(F.col("trader"))
    entries = latest_writes.withColumn("trader", F.explode("traders"))
    return entries.withColumns(
        {"is_delete": is_tombstone, "trader_id": F.col("trader")}
    )


@scratch_scope()
def merge_serving_writes(writes: DataFrame, target: str) -> None:
    """Upsert a batch of puts and deletes into the processed trades table and its index.

    The highest ``seq_no`` per key wins across batches, so late or replayed batches are safe.
    The index is written first, so a retry before the table is updated derives the same entries.
    """
    items_table = _items_table(writes.sparkSession, target)
    updates = materialize(get_latest_writes(writes))
    _trader_index_table(writes.sparkSession, target).upsert(
        _build_index_entries(updates, items_table)
    )
    items_table.upsert(updates)


def expire_serving_items(
    spark: SparkSession,
    target: str,
    as_of: datetime,
    time_to_live: timedelta = SERVING_TTL,
) -> None:
    """Rewrite the processed trades table and its index, dropping items expired at ``as_of``.

    Run this after the daily loads: a late write to an expired key stays visible until the next run.
    """
    is_unexpired = F.col("epoch_ms") > _to_epoch_millis(as_utc(as_of) - time_to_live)
    for table in (_trader_index_table(spark, target), _items_table(spark, target)):
        table.replace(table.read().filter(is_unexpired))


def read_serving_items(spark: SparkSession, target: str) -> DataFrame:
    """Read the non-deleted processed trades, each with the ``seq_no`` of its latest write."""
    puts = _items_table(spark, target).read().filter(~F.col("is_delete"))
    return puts.select(
        *SERVING_KEY_SCHEMA.names, "seq_no", *SERVING_VALUES_SCHEMA.names
    )


def read_trader_index(spark: SparkSession, target: str) -> DataFrame:
    """Read the items that have a trader from the index, which is stored sorted by trader and time."""
    entries = _trader_index_table(spark, target).read().filter(~F.col("is_delete"))
    value_columns = [
        name for name in SERVING_VALUES_SCHEMA.names if name != "trader_id"
    ]
    return entries.select(
        "trader_id", "epoch_ms", "instrument", "seq_no", *value_columns
    )


def read_trader_items(
    spark: SparkSession, target: str, trader_id: str, start: datetime, end: datetime
) -> DataFrame:
    """Read one trader's items in ``[start, end)``. Predicate pushdown skips other row groups."""
    in_range = (F.col("epoch_ms") >= _to_epoch_millis(start)) & (
        F.col("epoch_ms") < _to_epoch_millis(end)
    )
    return read_trader_index(spark, target).filter(
        (F.col("trader_id") == trader_id) & in_range
    )
