"""Wash trade detection: buys and sells of the same instrument, quantity and price seconds apart."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.money import has_positive_amounts
from blotter.functions.times import (
    DAY,
    SECOND,
    to_micros,
    micros_between,
    period_number,
    add_duration,
    utc_date,
)
from blotter.operators.graph import connected_components
from blotter.operators.keyed import lookup_join
from blotter.operators.trades import filter_valid_event_times
from blotter.policy import BUY, SELL
from blotter.scratch import materialize
from blotter.sizing import estimate_task_count

MATCH_WINDOW = timedelta(seconds=10)

_MATCH_KEYS = ["instrument", "quantity", "price"]
_MATCH_GROUP_KEYS = [*_MATCH_KEYS, "cell", "step"]

_BLOCK_SIZE = 500
_BLOCKS_PER_TASK = 40
_BYTES_PER_TASK = 32 << 20


def _find_match_candidates(trades: DataFrame, window: timedelta) -> DataFrame:
    """Return distinct trades that share their match keys and a ``slot`` with an opposite trade.

    A slot is a time bucket two windows long. Each buy is assigned to its own slot and each sell to
    both slots within its range, so every matching pair shares exactly one. Few trades have a match,
    so a first pass over a hash of the match keys and slot finds them without shuffling the rest.
    """
    if window < SECOND or window % SECOND:
        raise ValueError("the window must be a whole number of seconds")

    def slots_at(*offsets: timedelta) -> Column:
        return F.array(
            *[
                period_number(add_duration("event_time", offset), 2 * window)
                for offset in offsets
            ]
        )

    is_buy = F.col("direction") == BUY
    non_null = trades.dropna(subset=["trader_id", "instrument"])
    valid = filter_valid_event_times(
        non_null.filter(has_positive_amounts() & F.col("direction").isin(BUY, SELL))
    )
    candidate_slots = F.when(is_buy, slots_at(timedelta(0))).otherwise(
        slots_at(-window, window)
    )
    bucketed = (
        valid.select(
            *_MATCH_KEYS,
            "direction",
            "trade_id",
            "trader_id",
            "timestamp",
            "event_time",
        )
        .withColumn("slot", F.explode(candidate_slots))
        .withColumn("place", F.xxhash64(*_MATCH_KEYS, "slot"))
    )
    side_flags = bucketed.groupBy("place").agg(
        (F.bool_or(is_buy) & F.bool_or(~is_buy)).alias("both")
    )
    two_sided = materialize(side_flags.filter("both"))
    return materialize(
        bucketed.join(two_sided, "place", "left_semi").drop("place").distinct()
    )


def _assign_match_groups(candidates: DataFrame, window: timedelta) -> DataFrame:
    """Return one row per trade and match group (``_MATCH_GROUP_KEYS``) in which it has a match.

    A ``cell`` is a time bucket one window long. A match group contains the buys of one cell and the
    sells of the same or an adjacent cell. Within a group, the opposite side's earliest and latest
    event times determine exactly whether a trade has a match.
    """
    is_buy = F.col("is_buy")
    event_micros = F.unix_micros("event_time")
    time_bucket = period_number("event_time", window)
    bucketed = (
        candidates.drop("slot")
        .distinct()
        .withColumn("is_buy", F.col("direction") == BUY)
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .withColumn(
            "cell", F.when(is_buy, time_bucket).otherwise(time_bucket - F.col("step"))
        )
    )
    opposite_bounds = bucketed.groupBy(
        *_MATCH_GROUP_KEYS, (~is_buy).alias("is_buy")
    ).agg(
        (F.min(event_micros) - to_micros(window)).alias("since"),
        (F.max(event_micros) + to_micros(window)).alias("until"),
    )
    joined = lookup_join(
        bucketed, opposite_bounds, [*_MATCH_GROUP_KEYS, "is_buy"], "inner"
    )
    return materialize(
        joined.filter(event_micros.between(F.col("since"), F.col("until")))
    )


def _in_blocks(trades: DataFrame) -> tuple[DataFrame, int]:
    """Salt each match group with a ``block`` key and return the salted trades and task count.

    Blocks form a grid. Each buy is replicated across one row and each sell across one column, so
    every pair shares exactly one block.
    """
    is_buy = F.col("is_buy")
    num_rows = F.col("rows")
    num_cols = F.col("columns")
    buy_count = F.count_if(is_buy)
    sell_count = F.count_if(~is_buy)
    grid_sizes = trades.groupBy(*_MATCH_GROUP_KEYS).agg(
        F.ceil(buy_count / _BLOCK_SIZE).alias("rows"),
        F.ceil(sell_count / _BLOCK_SIZE).alias("columns"),
        (buy_count / _BLOCK_SIZE * sell_count / _BLOCK_SIZE).alias("blocks"),
    )
    total_blocks = grid_sizes.agg(F.sum("blocks")).first()[0] or 0
    salt = F.pmod(
        F.xxhash64("trade_id", "timestamp"),
        F.when(is_buy, num_rows).otherwise(num_cols),
    )
    num_replicas = F.when(is_buy, num_cols).otherwise(num_rows)
    replica = F.col("other")
    salted = (
        lookup_join(trades, grid_sizes, _MATCH_GROUP_KEYS, "inner")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .withColumn(
            "block",
            F.when(is_buy, salt * num_cols + replica).otherwise(
                replica * num_cols + salt
            ),
        )
    )
    return salted, max(
        estimate_task_count(trades, _BYTES_PER_TASK),
        int(total_blocks) // _BLOCKS_PER_TASK,
    )


def matched_opposite_trades(
    trades: DataFrame, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Return all buy/sell pairs with the same instrument, quantity and price within ``window``.

    Only trades that have a match are joined, and only within the same or adjacent time buckets. To
    limit skew, bursts are split across tasks by pair count. Redelivered trades are deduplicated.
    """
    candidates = _find_match_candidates(trades.dropna(subset=["trade_id"]), window)
    salted, num_partitions = _in_blocks(_assign_match_groups(candidates, window))
    join_keys = [*_MATCH_GROUP_KEYS, "block"]

    def select_side(direction: str, *aliases: str) -> DataFrame:
        side_trades = salted.filter(F.col("direction") == direction)
        projected = side_trades.select(
            *join_keys, "trade_id", "trader_id", "event_time"
        )
        return projected.toDF(*join_keys, *aliases).repartition(
            num_partitions, *join_keys
        )

    gap = micros_between("bought_at", "sold_at")
    return (
        select_side(BUY, "buy_trade_id", "buyer", "bought_at")
        .join(select_side(SELL, "sell_trade_id", "seller", "sold_at"), join_keys)
        .filter(
            (F.abs(gap) <= to_micros(window))
            & (F.col("buy_trade_id") != F.col("sell_trade_id"))
        )
        .select(
            "buy_trade_id",
            "sell_trade_id",
            *_MATCH_KEYS,
            "buyer",
            "seller",
            gap.alias("gap_micros"),
            (F.col("buyer") == F.col("seller")).alias("same_trader"),
        )
    )


def _find_spanning_matches(trades: DataFrame, window: timedelta) -> DataFrame:
    """Return at most three matches per trade, preserving the connectivity of the trader graph.

    A ``cell`` is a time bucket one window long, so a trade's matches lie in its own cell or the two
    adjacent ones. A trade with any match in the previous cell matches that cell's last opposite
    trade, and likewise the first in the next cell. In its own cell it matches all opposite trades.
    Every matching pair is therefore connected through these boundary trades, which also match.
    """
    is_buy = F.col("direction") == BUY
    bucketed = _find_match_candidates(trades, window).select(
        *_MATCH_KEYS,
        is_buy.alias("is_buy"),
        period_number("event_time", window).alias("cell"),
        F.struct("event_time", "trader_id").alias("own"),
    )
    boundaries = bucketed.groupBy(*_MATCH_KEYS, "is_buy", "cell").agg(
        F.min("own").alias("first"), F.max("own").alias("last")
    )
    boundary_by_offset = {-1: "first", 0: "first", 1: "last"}
    boundary_structs = [
        F.struct((F.col("cell") + offset).alias("cell"), F.col(boundary).alias("other"))
        for offset, boundary in boundary_by_offset.items()
    ]
    counterparts = boundaries.select(
        *_MATCH_KEYS,
        (~F.col("is_buy")).alias("is_buy"),
        F.inline(F.array(*boundary_structs)),
    )
    gap = micros_between("own.event_time", "other.event_time")
    return bucketed.join(counterparts, [*_MATCH_KEYS, "is_buy", "cell"]).filter(
        F.abs(gap) <= to_micros(window)
    )


def trading_rings(
    trades: DataFrame, window: timedelta = MATCH_WINDOW, min_size: int = 3
) -> DataFrame:
    """Find groups of traders connected by matching opposite trades, per instrument and day.

    Each match is assigned to the UTC date of its buy. ``ring_id`` is the ring's smallest trader ID.
    """
    if not window or DAY % window:
        raise ValueError("the window must divide a day")
    buy_trade = F.when(F.col("is_buy"), F.col("own")).otherwise(F.col("other"))
    ring_date = utc_date(buy_trade["event_time"]).alias("ring_date")
    src, dst = (
        F.struct("instrument", ring_date, f"{side}.trader_id")
        for side in ("own", "other")
    )
    edges = _find_spanning_matches(trades, window).select(
        src.alias("a"), dst.alias("b")
    )
    members = materialize(connected_components(edges))
    rings = members.groupBy("component").agg(
        F.min("node.trader_id").alias("ring_id"), F.count("*").alias("ring_size")
    )
    large_rings = rings.filter(F.col("ring_size") >= min_size)
    return lookup_join(members, large_rings, ["component"], "inner").select(
        "node.*", "ring_id", "ring_size"
    )
