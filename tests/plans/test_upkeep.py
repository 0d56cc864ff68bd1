"""Tests for the end-to-end data lake pipeline, alarms, the trader index, and retention."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from blotter.folders import ManagedDirectory
from blotter.operators.archive import replay_events
from blotter.plans import alarms, daily, lake, processing, reports, retention, serving
from blotter.streaming import refresh
from tests.builders import (
    NOON,
    at,
    list_data_files,
    write_text_file,
    envelope,
    lake_trade,
    stop,
    table,
    trade_json,
    values,
    write,
)

FEBRUARY = "2024-02-10T09:00:00Z"


def test_landed_trades_feed_batch_job_transformer_and_sql(
    spark, target, database, capsys
):
    february_trades = [
        trade_json(price=price, timestamp=FEBRUARY) for price in (100, 101, 103)
    ]
    details = [*february_trades, trade_json(price=500), "[]", " ", None]
    events = table(
        spark, "bus_events", [envelope(f"e{n}", text) for n, text in enumerate(details)]
    )
    for _ in range(2):
        summary = daily.bus_to_lake_reports(events, target, database, 2024, 2)
    ranked = values(
        summary, "trade_count", "volume_rank", "ranked_volume", "ranked_avg_price"
    )
    assert ranked == [(1, None, None, None), (3, 1, 80, 102.0)]
    assert values(spark.read.parquet(f"{target}/rejects/trade-lines"), "line_text") == [
        "[]"
    ]

    february_volume_df = spark.sql(
        f"SELECT sum(quantity) FROM {database}.processed_trades WHERE year = 2024 AND month = 2 "
        "GROUP BY instrument, date_trunc('day', timestamp)"
    )
    february_volume_df.explain()
    assert "PartitionFilters: [isnotnull(year" in capsys.readouterr().out
    assert february_volume_df.first()[0] == 120

    refresh.refresh_summaries(
        spark, lake.raw_path(target, "trades"), f"{target}/refreshed"
    )
    refreshed = refresh.read_refreshed_summary(spark, f"{target}/refreshed")
    assert values(refreshed, "trade_count") == [1, 3]


def test_transformer_and_refresh_accept_json_files(spark, tmp_path, target, database):
    for name, timestamp in [
        ("a.json", FEBRUARY),
        ("b.json", "never"),
        ("c.json", FEBRUARY),
    ]:
        source = write_text_file(
            tmp_path / "source", name, trade_json(timestamp=timestamp)
        )
        refresh.refresh_summaries(spark, source, target, database=database)
        daily_counts = values(
            spark.table(f"{database}.trade_aggregations"), "trade_date", "trade_count"
        )
    assert daily_counts == [(None, 1), (date(2024, 2, 10), 2)]
    processed = daily.build_processed_trades(spark, source, target, database)
    assert values(processed, "month") == [None, 2, 2]


def test_same_day_sketches_merge_across_runs(spark, target):
    for trade_ids in ("ab", "bcd"):
        trades = table(
            spark, "raw_trades", [lake_trade(trade_id=tid) for tid in trade_ids]
        )
        sketches = lake.store_activity_sketches(trades, target)
    assert values(sketches, "row_count", F.hll_sketch_estimate("trades")) == [(5, 4)]


def test_overlong_bank_partition_names_do_not_block_other_reports(
    spark, target, database, stored
):
    banks = ["b" * 250, "c" * 251, "/" * 90]
    traders = table(
        spark, "traders", [{"trader_id": bank, "bank": bank} for bank in banks]
    )
    trades = table(spark, "raw_trades", [lake_trade(trader_id=bank) for bank in banks])
    reports_df = reports.write_regulatory_reports(trades, traders, target, database)
    assert values(reports_df, "bank") == banks[:1]
    assert values(stored("rejects/unfiled-reports"), "bank") == sorted(banks[1:])


def test_alarms_read_both_dead_letter_tables_and_notify_once(spark, target, stored):
    rows = [envelope("cut", "{"), envelope("empty", "{}"), envelope("streamed", "{}")]
    processing.process_events(
        table(spark, "bus_events", rows[1:]), table(spark, "instruments", []), target, 0
    )
    for _ in range(2):
        alarms.dead_letter_invalid_events(
            table(spark, "bus_events", rows[:2] * 2), target
        )
        hourly_metrics = alarms.raise_validation_alarms(
            table(spark, "bus_events", rows), target
        )
    assert values(hourly_metrics, "checked", "dead_letters", "errors") == [(3, 3, 1)]
    assert values(stored("dead-letters/validation"), "validation") == [
        "ERROR",
        "FAILED",
    ]
    notified_alarms = values(stored("notifications/validation"), "alarm")
    assert notified_alarms == ["dead_letter_alarm", "error_alarm"]


def test_item_is_indexed_only_under_current_trader(spark, target):
    def merge(*writes):
        serving.merge_serving_writes(
            table(spark, "serving_writes", list(writes)), target
        )
        return values(serving.read_trader_index(spark, target), "trader_id", "seq_no")

    assert merge(write(2, 5, trader_id="A")) == [("A", 2)]
    assert (
        merge(write(4, 5, trader_id="B"))
        == merge(write(4, 5, trader_id="B"))
        == [("B", 4)]
    )
    assert merge(write(3, 5, trader_id="A")) == [("B", 4)]
    assert values(
        serving.read_trader_items(spark, target, "B", NOON, at(1)), "seq_no"
    ) == [4]
    assert serving.read_trader_items(spark, target, "B", at(-1), NOON).count() == 0
    assert merge(write(6)) == merge(write(5, 5, trader_id="C")) == []
    assert merge(write(7, 5, trader_id="A")) == [("A", 7)]
    for _ in range(3):
        serving.expire_serving_items(spark, target, at(days=30))
    files = [f"{target}/{name}" for name in list_data_files(target)]
    assert serving.read_trader_index(spark, target).count() == 0
    assert spark.read.parquet(*files).count() == 0


def test_retention_recovers_from_failures_and_purges_after_hold_release(spark, target):
    directory = ManagedDirectory(spark, target)
    today = NOON.date()
    hold = {"detail": {"instrument": ["OAK"]}}
    ages = {
        "active": 90,
        "moved": 91,
        "last day": 2557,
        "held": 2558,
        "also held": 2558,
    }
    events = [envelope(name, published_at=at(days=-age)) for name, age in ages.items()]
    events.append(envelope("expired", None, published_at=at(days=-2558)))
    retention.archive_events(table(spark, "bus_events", 2 * events), target)

    def fail_and_retry(*holds):
        with pytest.raises(RuntimeError):
            retention.apply_retention(spark, target, today, holds, discard=stop)
        retention.apply_retention(spark, target, today, holds, directory.discard)
        columns = [
            "event_date",
            "active_rows",
            "compliance_rows",
            "held_rows",
            "deleted_rows",
        ]
        return [
            row[1:]
            for row in values(
                retention.build_retention_report(spark, target, today), *columns
            )
        ]

    assert fail_and_retry(hold) == [
        (0, 4, 4, 2),
        (0, 2, 0, 0),
        (0, 2, 0, 0),
        (2, 0, 0, 0),
    ]
    unaffected_files = {
        name for name in list_data_files(target) if "2017-03-11" not in name
    }
    assert fail_and_retry({"event_id": ["held"]}) == [
        (0, 2, 2, 4),
        (0, 2, 0, 0),
        (0, 2, 0, 0),
        (2, 0, 0, 0),
    ]
    assert unaffected_files <= list_data_files(target)
    archive_df = spark.read.parquet(f"{target}/archive", recursiveFileLookup=True)
    assert set(values(archive_df, "event_id")) == {
        "active",
        "moved",
        "last day",
        "held",
    }
    compliance_df = retention.read_archive(spark, target, retention.COMPLIANCE)
    assert values(replay_events(compliance_df, at(days=-100), NOON), "event_id") == [
        "moved"
    ]


def test_managed_directory_refuses_to_delete_paths_outside_root(
    spark, tmp_path, target
):
    directory = ManagedDirectory(spark, target)
    for path in (str(tmp_path), f"{target}/../other", f"{target}-other"):
        with pytest.raises(ValueError, match="not within"):
            directory.discard(path)
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))
