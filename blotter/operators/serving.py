"""Serving layer: recent trades for fast lookups, snapshots and change data capture."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import is_non_empty
from blotter.functions.times import DAY, as_utc
from blotter.operators.keyed import latest_per_key
from blotter.operators.ordering import add_preceding_aggregates, top_n_per_key
from blotter.operators.trades import filter_valid_event_times, filter_by_date_range
from blotter.policy import SERVING_TTL
from blotter.schemas import SERVING_KEY_SCHEMA, SERVING_VALUES_SCHEMA
from blotter.scratch import materialize


def _filter_recent_trades(
    trades: DataFrame, as_of: datetime, period: timedelta
) -> DataFrame:
    """Return trades with an event time in ``(as_of - period, as_of]``."""
    end = as_utc(as_of)
    event_time = F.col("event_time")
    start = end - period
    # Pad the range because the local date can differ from the UTC date by up to one day.
    candidates = filter_by_date_range(trades, start.date() - DAY, end.date() + DAY)
    return filter_valid_event_times(candidates).filter(
        (event_time > start) & (event_time <= end)
    )


def _isin_or_not_null(column: str, values: Sequence[str] | None) -> Column:
    return (
        F.col(column).isNotNull()
        if values is None
        else F.col(column).isin(list(values))
    )


def get_latest_trades(
    trades: DataFrame, n: int = 10, instruments: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest ``n`` trades per instrument, ranked by ``recency``.

    If ``instruments`` is given, only those instruments are included.
    """
    order_by = ["event_time", "trade_id", "quantity", "price", "trader_id"]
    valid = filter_valid_event_times(
        trades.filter(_isin_or_not_null("instrument", instruments))
    )
    return top_n_per_key(valid, "instrument", order_by, n).select(
        "instrument", "recency", *order_by
    )


def get_trader_activity(
    trades: DataFrame,
    as_of: datetime,
    n: int = 20,
    period: timedelta = SERVING_TTL,
    traders: Sequence[str] | None = None,
) -> DataFrame:
    """Return each trader's latest ``n`` trades in the ``period`` ending at ``as_of``."""
    order_by = [
        "event_time",
        "trade_id",
        "instrument",
        "direction",
        "quantity",
        "price",
    ]
    recent = _filter_recent_trades(
        trades.filter(_isin_or_not_null("trader_id", traders)), as_of, period
    )
    return top_n_per_key(recent, "trader_id", order_by, n).select(
        "trader_id", "recency", *order_by
    )


def get_unexpired_trades(
    trades: DataFrame, as_of: datetime, time_to_live: timedelta = SERVING_TTL
) -> DataFrame:
    """Return one item per instrument and ``epoch_ms`` for trades within their TTL at ``as_of``.

    On a key collision, the latest trade by ``landed_at`` is kept; ``overwritten`` counts the rest.
    """
    value_columns = ["trade_id", "quantity", "price", "trader_id"]
    unexpired = _filter_recent_trades(
        trades.filter(is_non_empty("instrument")), as_of, time_to_live
    )
    items = unexpired.select(
        "instrument",
        F.unix_millis("event_time").alias("epoch_ms"),
        "landed_at",
        *value_columns,
    )
    return latest_per_key(
        items,
        SERVING_KEY_SCHEMA.names,
        ["landed_at", *value_columns],
        overwritten=F.count("*") - 1,
    ).drop("landed_at")


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the write with the highest ``seq_no`` for each key, including deletes."""
    return latest_per_key(writes, SERVING_KEY_SCHEMA.names, ["seq_no"])


def build_serving_snapshot(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Build a point-in-time snapshot from the writes logged before ``as_of``."""
    latest = get_latest_writes(
        writes.filter(F.col("logged_at") < as_utc(as_of)).drop("logged_at")
    )
    return latest.filter(~F.col("is_delete")).select(
        *SERVING_KEY_SCHEMA.names, *SERVING_VALUES_SCHEMA.names
    )


def _change_type() -> Column:
    old, new = F.col("old"), F.col("new")
    return (
        F.when(old.eqNullSafe(new), None)
        .when(old.isNull(), "INSERT")
        .when(new.isNull(), "REMOVE")
        .otherwise("MODIFY")
        .alias("change_type")
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the keys that changed between snapshots, with ``change_type``, ``old`` and ``new``."""
    values = F.struct(*[name for name in before.columns if name not in key_columns])
    return (
        before.select(*key_columns, values.alias("old"))
        .join(
            after.select(*key_columns, values.alias("new")), list(key_columns), "full"
        )
        .select(*key_columns, _change_type(), "old", "new")
        .filter(F.col("change_type").isNotNull())
    )


def compute_change_records(writes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each distinct write with its before and after images and the columns in ``keep``.

    ``change_type`` is null for no-op writes.
    """
    new_image = F.when(~F.col("is_delete"), F.struct(*SERVING_VALUES_SCHEMA.names))
    deduplicated = writes.select(
        "seq_no", *SERVING_KEY_SCHEMA.names, *keep, new_image.alias("new")
    ).distinct()
    # Wrap the image in a struct so that a delete (null image) also counts as the previous state.
    with_previous = add_preceding_aggregates(
        materialize(deduplicated),
        SERVING_KEY_SCHEMA.names,
        ["seq_no"],
        latest={"previous": F.struct("new")},
    )
    return with_previous.withColumn("old", F.col("previous.new")).select(
        "seq_no", *SERVING_KEY_SCHEMA.names, _change_type(), "old", "new", *keep
    )


def flatten_change_columns(*names: str) -> list[Column]:
    """Flatten the named fields of ``old``, then of ``new``, into columns such as ``old_price``."""
    fields = {name: "processing_status" if name == "status" else name for name in names}
    return [
        F.col(image)[field].alias(f"{image}_{name}")
        for image in ("old", "new")
        for name, field in fields.items()
    ]
