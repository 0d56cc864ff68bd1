"""Tests for the instrument and serving tables across multiple loads."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blotter.plans import serving
from blotter.plans.instruments import load_instruments, read_instruments
from tests.builders import NOON, at, instrument, lake_trade, table, values, write


def test_instrument_loads_upsert_full_rows_and_are_idempotent(spark, target):
    initial = table(
        spark, "instruments", [instrument(last_updated=at(days=9)), instrument("ELM")]
    )
    updates = table(
        spark,
        "instrument_updates",
        [
            instrument(update_id=1, sector="Paper", last_updated=NOON),
            instrument(update_id=2, sector=None, last_updated=NOON),
            instrument(update_id=3, sector="Pulp"),
            instrument("FIR", update_id=4),
        ],
    )
    loaded_df = load_instruments(updates, target, initial)
    assert values(loaded_df, "instrument_code", "action") == [
        ("ELM", "KEPT"),
        ("FIR", "INSERTED"),
        ("OAK", "REPLACED"),
    ]
    expected = [("ELM", "Timber"), ("FIR", "Timber"), ("OAK", None)]

    with pytest.raises(PySparkException):
        load_instruments(
            updates.withColumn("sector", F.raise_error("lost").cast("string")), target
        )
    assert (
        values(read_instruments(spark, target), "instrument_code", "sector") == expected
    )
    assert (
        values(load_instruments(updates, target), "instrument_code", "sector")
        == expected
    )


def test_instrument_load_refuses_to_overwrite_plain_parquet_table(spark, target):
    table(spark, "instruments", [instrument()]).write.parquet(target)
    with pytest.raises(ValueError, match="plain table"):
        load_instruments(table(spark, "instrument_updates", []), target)
    assert values(read_instruments(spark, target), "instrument_code") == ["OAK"]


def test_later_serving_load_removes_expired_trades(spark, target):
    rows = [
        lake_trade(trade_id=f"T{n}", timestamp=at(days=-n).isoformat())
        for n in range(3)
    ]
    trades = table(spark, "raw_trades", rows)
    ttl = timedelta(days=2)
    today_df = serving.load_serving_table(trades, target, NOON, ttl)
    assert values(today_df, "trade_id") == ["T0", "T1"]
    tomorrow_df = serving.load_serving_table(trades, target, at(days=1), ttl)
    assert values(tomorrow_df, "trade_id") == ["T0"]


def test_stale_writes_do_not_overwrite_items_or_undo_deletes(spark, target):
    def merge(*writes):
        serving.merge_serving_writes(
            table(spark, "serving_writes", list(writes)), target
        )
        return values(serving.read_serving_items(spark, target), "instrument", "price")

    initial_writes = [write(5, price=50), write(6, instrument="ELM")]
    assert merge(*initial_writes) == [("OAK", 50)]
    serving.expire_serving_items(spark, target, at(days=29))
    assert merge(write(1, price=10), write(2, price=20, instrument="ELM")) == [
        ("OAK", 50)
    ]
    assert merge(write(7), write(8, price=80, instrument="ELM")) == [("ELM", 80)]
    assert merge(*initial_writes) == [("ELM", 80)]
    serving.expire_serving_items(spark, target, at(days=30))
    assert merge() == []
