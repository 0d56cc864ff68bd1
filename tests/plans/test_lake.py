from datetime import date
from pathlib import Path

import pytest

from blotter.plans import daily, lake, reports
from tests.builders import (
    NOON,
    at,
    write_text_file,
    envelope,
    instrument,
    lake_trade,
    stop,
    table,
    trade_json,
    values,
)

DAY = date(2024, 3, 12)
NEXT_DAY = date(2024, 3, 13)
TOMORROW = "2024-03-13T09:00:00Z"


def test_daily_batch_aggregates_files_into_sql_table(
    spark, tmp_path, target, database, stored
):
    # The malformed lines are synthetic test data.
    malformed_lines = ['{"trade_id": "TRD', '{"trade_id": "TRD', f"[{trade_json()}]"]
    trade_lines = [
        trade_json(),
        trade_json(quantity="10", price=2, direction="SELL"),
        "{}",
    ]
    source = write_text_file(
        tmp_path / "monday", "a.json", *trade_lines, " ", *malformed_lines
    )
    daily.run_daily_batch(spark, source, target, database)

    summary_df = spark.sql(f"SELECT * FROM {database}.trade_aggregations")
    assert values(
        summary_df, "trade_date", "trade_count", "avg_price", "sell_volume"
    ) == [
        (None, 1, None, 0),
        (DAY, 2, 7.25, 10),
    ]
    ((processed_at, processing_date),) = set(
        values(summary_df, "processed_timestamp", "processing_date")
    )
    assert processed_at.date() == processing_date
    metrics_df = stored("processed/trader-metrics/trade_date=2024-03-12")
    assert values(metrics_df, "trader_id", "total_value", "instruments_traded") == [
        ("TRD007", 520, 1)
    ]
    assert values(stored("rejects/trade-lines"), "line_text") == sorted(malformed_lines)

    source = write_text_file(
        tmp_path / "tuesday", "b.json", trade_json(timestamp=TOMORROW)
    )
    summary_df = daily.run_daily_batch(spark, source, target, database)
    assert values(summary_df, "trade_date") == [NEXT_DAY]
    assert values(stored("processed/trader-metrics"), "trade_date") == [NEXT_DAY]
    assert stored("rejects/trade-lines").count() == 0


def test_store_processed_trades_is_idempotent(spark, target, database, stored):
    lines = [
        {
            "file_name": "a.json",
            "line_no": line_no,
            "landed_at": NOON,
            "line_text": text,
        }
        for line_no, text in enumerate([trade_json(price="n/a"), "", "17"], start=1)
    ]
    for _ in range(2):
        daily.store_processed_trades(
            table(spark, "trade_lines", lines), target, database
        )
    processed_df = spark.sql(
        f"SELECT * FROM {database}.processed_trades WHERE trade_date = '{DAY}'"
    )
    assert values(processed_df, "line_no", "error") == [(1, "price")]
    assert values(stored("rejects/processed-trades"), "line_no", "line_text") == [
        (3, "17")
    ]


def test_land_raw_events_appends_only_new_events(spark, target, database):
    def land_events(*events):
        landed_df = lake.land_raw_events(
            table(spark, "bus_events", list(events)), target, database
        )
        return values(landed_df, "domain", "day", "event_id")

    first_batch = [envelope("a"), envelope("a"), envelope("x", None, detail_type=None)]
    expected = [("other", "12", "x"), ("trades", "12", "a"), ("trades", "12", "a")]
    assert land_events(*first_batch) == expected
    assert land_events(*first_batch) == expected
    second_batch = [
        envelope("a"),
        envelope("b"),
        envelope("c", published_at=at(days=1)),
    ]
    assert land_events(*second_batch) == [
        *expected,
        ("trades", "12", "b"),
        ("trades", "13", "c"),
    ]
    assert Path(target, "raw/trades/year=2024/month=03/day=13").is_dir()
    new_partition_df = spark.sql(
        f"SELECT * FROM {database}.raw_trades WHERE day = '13'"
    )
    assert values(new_partition_df, "detail") == [trade_json()]


def test_jobs_quarantine_invalid_rows(spark, target, stored):
    rows = [
        lake_trade(),
        lake_trade(trade_id="", price=0),
        lake_trade(instrument=None, quantity=2),
    ]
    trades_df = table(spark, "raw_trades", rows)

    instruments_df = table(spark, "instruments", [instrument()])
    enriched_df = lake.backfill_instrument_data(trades_df, instruments_df, target)
    assert enriched_df.columns == [*trades_df.columns, "instrument_metadata", "matched"]
    assert values(enriched_df, "instrument_metadata.exchange") == ["SOUTH", "SOUTH"]
    assert values(stored("rejects/without-instrument"), "quantity") == [2]

    assert values(
        lake.write_deduplicated_trades(trades_df, target), "copies", "versions"
    ) == [(2, 2)]
    assert values(stored("rejects/without-trade-id"), "price") == [0]

    assert lake.send_outliers_to_review(trades_df, target).count() == 3
    assert values(stored("review/price-outliers"), "reason") == ["TOO_LOW"]


def test_store_activity_sketches_preserves_earlier_dates(spark, target):
    for day in (0, 1, 1):
        trades_df = table(spark, "raw_trades", [lake_trade(landed_at=at(days=day))])
        sketches_df = lake.store_activity_sketches(
            trades_df, target, run_id=f"day-{day}"
        )
    assert values(sketches_df, "landing_date", "row_count") == [(DAY, 1), (NEXT_DAY, 1)]


def test_rerun_overwrites_regulatory_reports(spark, target, database, stored):
    traders_df = table(spark, "traders", [{"trader_id": "TRD007", "bank": "Ash & Co"}])
    rows = [lake_trade(), lake_trade(trader_id="TRD999"), lake_trade(timestamp="soon")]
    for batch in ([lake_trade(timestamp=TOMORROW)], rows):
        reports.write_regulatory_reports(
            table(spark, "raw_trades", batch), traders_df, target, database
        )
    report_df = spark.table(f"{database}.regulatory_reports")
    assert values(report_df, "bank", "trade_date") == [
        ("Ash & Co", DAY),
        ("UNKNOWN", DAY),
    ]
    assert Path(
        target, f"processed/regulatory-reports/bank=Ash & Co/trade_date={DAY}"
    ).is_dir()
    assert values(stored("rejects/undated-trades"), "timestamp") == ["soon"]


def test_releases_only_days_passing_quality_check_and_notifies_once(
    spark, target, stored, monkeypatch
):
    at_threshold = [lake_trade()] * 19 + [lake_trade(price=0)]
    above_threshold = [lake_trade(timestamp=TOMORROW)] * 18 + [
        lake_trade(timestamp=TOMORROW, price=None)
    ]
    trades_df = table(
        spark,
        "raw_trades",
        [*at_threshold, *above_threshold, lake_trade(timestamp=None)],
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(reports, "write_reports", stop)
        reports.release_daily_reports(trades_df, target)
    assert not Path(target, "notifications").exists()

    for _ in range(2):
        reports.release_daily_reports(trades_df, target)
    assert values(stored("processed/daily-report"), "trade_date", "total_volume") == [
        (DAY, 760)
    ]
    notifications = values(stored("notifications/daily-report"), "trade_date", "status")
    assert notifications == [(DAY, "RELEASED"), (NEXT_DAY, "HELD")]
    assert values(stored("review/daily-report"), "reason") == [
        "BAD_PRICE",
        "BAD_PRICE",
        "UNDATED",
    ]
