"""Parse, normalize, deduplicate and filter trades."""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import compute_once, first_matching_label
from blotter.functions.money import notional, parse_amount
from blotter.functions.payload import Number, Payload, with_parsed_json
from blotter.functions.text import is_blank, is_non_empty
from blotter.functions.times import (
    DAY,
    format_iso_timestamp,
    parse_timestamp,
    utc_date,
    parse_local_date,
)
from blotter.policy import HIGH_VALUE
from blotter.schemas import AMOUNT, STRING, TRADE_SCHEMA

TRADE_LINE = "trade"
BLANK_LINE = "blank"
MALFORMED_LINE = "malformed"

# Columns that can differ between deliveries of the same trade, in tie-breaking order.
_TRADE_CONTENT_COLUMNS = [
    "instrument",
    "quantity",
    "price",
    "trader_id",
    "timestamp",
    "direction",
]


def with_trade_date(trades: DataFrame) -> DataFrame:
    """Add ``trade_date``, the local date in ``timestamp``, unless the column already exists."""
    if "trade_date" in trades.columns:
        return trades
    return compute_once(trades, "trade_date", parse_local_date("timestamp"))


def with_event_time(trades: DataFrame) -> DataFrame:
    """Add ``event_time``, parsed from ``timestamp``, unless the column already exists."""
    if "event_time" in trades.columns:
        return trades
    return compute_once(trades, "event_time", parse_timestamp("timestamp"))


def filter_valid_trade_dates(trades: DataFrame) -> DataFrame:
    """Return trades with a parseable timestamp, adding ``trade_date`` if needed."""
    return with_trade_date(trades).filter(F.col("trade_date").isNotNull())


def filter_valid_event_times(trades: DataFrame) -> DataFrame:
    """Return trades with a parseable timestamp, adding ``event_time`` if needed."""
    return with_event_time(trades).filter(F.col("event_time").isNotNull())


def filter_by_date_range(
    trades: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter trades to an inclusive range of local dates, allowing predicate pushdown.

    Tables with ``trade_date`` use partition pruning. Otherwise the raw timestamp string, which
    sorts by date, is compared lexicographically, so unparseable timestamps may pass.
    """
    if "trade_date" in trades.columns:
        return trades.filter(F.col("trade_date").between(start_date, end_date))
    timestamp = F.col("timestamp")
    return trades.filter(
        (timestamp >= start_date.isoformat())
        & (timestamp < (end_date + DAY).isoformat())
    )


def parse_trade_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding ``line_kind`` and the fields of ``TRADE_SCHEMA``.

    A line counts as a trade if it is a single JSON object, whatever its keys. Nothing is validated.
    """
    payload = Payload()
    kind_conditions = {
        TRADE_LINE: payload.is_a("object"),
        BLANK_LINE: is_blank("line_text"),
    }
    line_kind = first_matching_label(kind_conditions, otherwise=MALFORMED_LINE).alias(
        "line_kind"
    )
    fields = payload.decode(TRADE_SCHEMA, source=F.col("line_text"))
    return with_parsed_json(lines, "line_text").select(
        *lines.columns, line_kind, *fields
    )


def normalize_trades(
    trades: DataFrame, date_basis: Literal["written", "utc"] = "written"
) -> DataFrame:
    """Cast amounts to decimal; add ``event_time``, ``timestamp_iso``, ``trade_date`` and ``error``.

    ``error`` names the first missing or invalid field among quantity, price and timestamp. Existing
    errors are preserved, and no rows are dropped.
    """

    def cast_amount(name: str) -> Column:
        is_string = trades.schema[name].dataType == STRING
        return parse_amount(name) if is_string else F.col(name).try_cast(AMOUNT)

    trade_date = {
        "written": parse_local_date("timestamp"),
        "utc": utc_date("event_time"),
    }[date_basis]
    required = {"quantity": "quantity", "price": "price", "timestamp": "event_time"}
    error = first_matching_label(
        {label: F.col(name).isNull() for label, name in required.items()}
    )
    converted = trades.withColumns(
        {
            "quantity": cast_amount("quantity"),
            "price": cast_amount("price"),
            "event_time": parse_timestamp("timestamp"),
        }
    )
    return converted.withColumns(
        {
            "timestamp_iso": format_iso_timestamp("event_time"),
            "trade_date": trade_date,
            "error": F.coalesce("error", error) if "error" in trades.columns else error,
        }
    )


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each trade ID, with counts of its ``copies`` and ``versions``.

    More than one version indicates conflicting deliveries. Rows without a trade ID are dropped.
    """
    extra_columns = [
        name
        for name in trades.columns
        if name not in ("trade_id", *_TRADE_CONTENT_COLUMNS)
    ]
    extra_columns.remove("landed_at")
    delivery = F.struct("landed_at", *_TRADE_CONTENT_COLUMNS, *extra_columns)
    return (
        trades.filter(is_non_empty("trade_id"))
        .groupBy("trade_id", *_TRADE_CONTENT_COLUMNS)
        .agg(
            F.min(F.struct("landed_at", *extra_columns)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("trade_id", *_TRADE_CONTENT_COLUMNS, "first.*", "copies")
        .groupBy("trade_id")
        .agg(
            F.min(delivery).alias("first"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
        )
        .select("trade_id", "first.*", "copies", "versions")
        .select(*trades.columns, "copies", "versions")
    )


def filter_by_value(
    trades: DataFrame,
    threshold: Number,
    measure: Literal["price", "notional", "either"] = "notional",
) -> DataFrame:
    """Return trades whose ``measure`` (unit price, notional or either) exceeds ``threshold``."""
    by_price = F.col("price") > threshold
    by_notional = notional() > threshold
    predicates = {
        "price": by_price,
        "notional": by_notional,
        "either": by_price | by_notional,
    }
    return trades.filter(predicates[measure])


def filter_high_value_trades(
    trades: DataFrame, threshold: Number = HIGH_VALUE
) -> DataFrame:
    """Return trades whose price or notional exceeds ``threshold``.

    Adds ``notional`` and a ``basis`` column naming the measure that exceeded the threshold.
    """
    basis = first_matching_label(
        {"PRICE": F.col("price") > threshold}, otherwise="NOTIONAL"
    )
    return filter_by_value(trades, threshold, "either").withColumns(
        {"notional": notional(), "basis": basis}
    )
