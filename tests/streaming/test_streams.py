"""Tests for each stream's output tables across successive micro-batches."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from blotter.plans import processing, publishing
from blotter.plans.instruments import load_instruments
from blotter.schemas import ENVELOPE_SCHEMA
from blotter.sources.event_log import event_log_path
from blotter.streaming import (
    change_feed,
    dashboards,
    dead_letters,
    refresh,
    runner,
    trades,
)
from blotter.streaming.deduplication import drop_redeliveries
from tests.builders import (
    at,
    attempt,
    list_data_files,
    write_parquet_file,
    write_text_file,
    envelope,
    instrument,
    lake_trade,
    plain,
    stop,
    submission,
    table,
    trade_json,
    values,
    write,
)


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source"


def test_trade_stream_recovers_from_partial_batch_and_uses_updated_instruments(
    spark, tmp_path, source, target, stored, monkeypatch
):
    instruments = str(tmp_path / "instruments")

    def run_stream(sector, *events):
        update = instrument(update_id=1, sector=sector)
        load_instruments(table(spark, "instrument_updates", [update]), instruments)
        write_parquet_file(source, "bus_events", list(events))
        trades.stream_trades(spark, str(source), instruments, target).awaitTermination()

    run_stream("Timber", envelope("early"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(processing, "enrich_trades", stop)
        run_stream(
            "Paper", envelope("large", trade_json(price=2e6)), envelope("bad", "[]")
        )
    run_stream("Paper", envelope("credit", detail_type="CreditDecisionMade"))

    landed = processing.read_landed_trades(spark, target)
    assert values(landed, "event_id", "route", "instrument_metadata.sector") == [
        ("early", "STANDARD", "Timber"),
        ("large", "HIGH_VALUE", "Paper"),
    ]
    assert values(stored("archive"), "event_id") == ["bad", "credit", "early", "large"]
    assert values(stored("dead-letters/events"), "event_id", "detail") == [
        ("bad", "[]")
    ]
    for name in ("fraud_review", "alerts"):
        assert values(stored(f"high-value/{name}"), "detail") == [trade_json(price=2e6)]


def test_running_stream_consumes_new_event_log_entries(spark, tmp_path, target):
    def publish(quantity):
        rows = [submission(1, trade_json(quantity=quantity))]
        publishing.publish_trades(table(spark, "trade_submissions", rows), target)

    def list_scratch_dirs():
        return set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("blotter/scratch-*")
        )

    publish(1)
    scratch_dirs_before = list_scratch_dirs()
    instruments = write_parquet_file(
        tmp_path / "instruments", "instruments", [instrument()]
    )
    trigger = runner.Pace(every=timedelta(seconds=1))
    stream = trades.stream_trades(
        spark, event_log_path(target), instruments, target, trigger
    )
    try:
        stream.processAllAvailable()
        publish(2)
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert values(processing.read_landed_trades(spark, target), "quantity") == [1, 2]
    assert list_scratch_dirs() == scratch_dirs_before


def test_stream_rejects_existing_output_without_checkpoint(spark, source, target):
    write_parquet_file(source, "bus_events", [envelope("new")])
    write_parquet_file(
        Path(target, "archive", "load=0"), "bus_events", [envelope("old")]
    )
    with pytest.raises(RuntimeError, match="checkpoints/archive is missing"):
        trades.stream_trades(spark, str(source), "unused", target)


def test_refresh_overwrites_only_affected_date_partitions(
    spark, source, target, database, stored, lose_last_commit
):
    def make_trade(day, **overrides):
        return trade_json(timestamp=f"2024-03-{day}T09:00:00Z", **overrides)

    def run_refresh(run_no):
        refresh.refresh_summaries(spark, str(source), target, run_no, database)
        summary = refresh.read_refreshed_summary(spark, target)
        return values(
            summary, "trade_date", "instrument", "trade_count", "avg_price", "last_run"
        )

    # The non-trade lines are synthetic inputs for this test.
    write_text_file(
        source,
        "a.json",
        make_trade(11, price=1),
        make_trade(11, price=2),
        make_trade(12),
        "not JSON",
    )
    run_refresh(1)
    unaffected_partition = (
        f"{target}/processed/trade-aggregations/trade_date=2024-03-12"
    )
    files_before = list_data_files(unaffected_partition)

    write_text_file(
        source,
        "b.json",
        make_trade(11, price=6),
        make_trade(11, instrument="ELM"),
        "{}",
        "[]",
    )
    expected = [
        (None, None, 1, None, 2),
        (date(2024, 3, 11), "ELM", 1, 12.5, 2),
        (date(2024, 3, 11), "OAK", 3, 3.0, 2),
        (date(2024, 3, 12), "OAK", 1, 12.5, 1),
    ]
    assert run_refresh(2) == expected
    assert list_data_files(unaffected_partition) == files_before
    assert values(spark.table(f"{database}.trade_aggregations"), "trade_count") == [
        1,
        1,
        1,
        3,
    ]

    lose_last_commit()
    assert run_refresh(2) == expected
    metrics = values(
        stored("processed/trader-metrics"), "trades_count", "instruments_traded"
    )
    assert metrics == [(1, 0), (1, 1), (4, 2)]
    assert values(stored("rejects/new-trade-lines"), "line_text") == ["[]", "not JSON"]

    files_before = list_data_files(target)
    assert run_refresh(3) == expected
    assert list_data_files(target) == files_before


def test_late_attempts_update_and_retract_dead_letters(spark, source, target):
    def run_stream(*attempts):
        write_parquet_file(source, "delivery_attempts", list(attempts))
        dead_letters.stream_dead_letters(spark, str(source), target).awaitTermination()
        entries = dead_letters.read_dead_letter_list(spark, target)
        return values(entries, "dead_at", "failures", "status")

    assert run_stream(attempt("e", -200_000), attempt("e", 20), attempt("e", 20)) == []
    assert run_stream(attempt("e", 30)) == [(plain(at(30)), 3, "DEAD")]
    late_attempts = [attempt("e", 10), attempt("e", 25, succeeded=True)]
    assert run_stream(*late_attempts) == [(plain(at(20)), 4, "RECOVERED")]
    assert run_stream(attempt("e", 20, succeeded=True)) == []


def test_late_write_corrects_change_feed(spark, source, target):
    def run_stream(*writes):
        write_parquet_file(source, "serving_writes", list(writes))
        change_feed.stream_change_feed(spark, str(source), target).awaitTermination()
        feed = change_feed.read_change_feed(spark, target)
        return values(feed, "seq_no", "change_type", "old.price", "new.price")

    assert run_stream(write(1), write(3, price=7), write(4)) == [
        (3, "INSERT", None, 7),
        (4, "REMOVE", 7, None),
    ]
    assert run_stream(write(2, price=7)) == [
        (2, "INSERT", None, 7),
        (4, "REMOVE", 7, None),
    ]


def test_live_volume_with_watermark_quarantines_late_trades(
    spark, source, target, stored
):
    for days in (0, 2, 3, 0, 3):
        write_parquet_file(
            source, "raw_trades", [lake_trade(timestamp=at(days=days).isoformat())]
        )
        stream = dashboards.stream_live_volume(
            spark, str(source), target, delay=timedelta(days=1)
        )
        stream.awaitTermination()
    volumes = dashboards.live_volume_table(spark, target).read()
    assert values(volumes, "window_end", "trade_count") == [
        (plain(at(900, days)), count) for days, count in [(0, 1), (2, 1), (3, 2)]
    ]
    assert values(stored("late/live-volume"), "timestamp") == [at().isoformat()]


def test_drop_redeliveries_deduplicates_batch_and_watermarked_stream(
    spark, source, target
):
    events = [envelope("a"), envelope("b"), envelope("a")]
    assert values(
        drop_redeliveries(table(spark, "bus_events", events)), "event_id"
    ) == ["a", "b"]

    for event in events:
        write_parquet_file(source, "bus_events", [event])
    trigger = runner.Pace(max_files=1)
    emitted_ids = []
    stream_df = runner.read_table_stream(spark, str(source), ENVELOPE_SCHEMA, trigger)
    runner.start_stateful_stream(
        drop_redeliveries(stream_df, delay=timedelta(hours=1)),
        lambda batch_df, batch_id: emitted_ids.extend(values(batch_df, "event_id")),
        target,
        "bounded",
        trigger,
    ).awaitTermination()
    assert sorted(emitted_ids) == ["a", "b"]
