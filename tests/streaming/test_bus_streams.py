"""Tests for streams that read or write the event log, and for rows scanned per micro-batch."""

import json
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from blotter.plans.instruments import load_instruments
from blotter.plans.publishing import enrich_queue
from blotter.queries.shared import select_enriched_envelopes
from blotter.sources import journal, loads
from blotter.sources.event_log import append_events, read_event_log
from blotter.sources.tables import load_table, table_path
from blotter.streaming import (
    change_feed,
    dashboards,
    dead_letters,
    deduplication,
    enricher,
    trades,
)
from blotter.streaming.runner import Pace
from tests.builders import (
    at,
    attempt,
    write_parquet_file,
    envelope,
    instrument,
    lake_trade,
    queue_batch,
    stop,
    table,
    trade_json,
    values,
    write,
)
from tests.comparison import assert_same_rows, records

EVENTS = [
    envelope("standard"),
    envelope("dear", trade_json(price=2_000_000), published_at=at(days=1)),
    envelope("broken", "{", published_at=at(days=2)),
]


def stop_before_the_move(events, log, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(loads, "_publish", stop)
        append_events(events, str(log), "run")


def stop_during_the_move(events, log, monkeypatch):
    stop_before_the_move(events, log, monkeypatch)
    partition = "load=run/event_date=2024-03-12"
    shutil.copytree(log / "_staging" / partition, log / partition)


def leave_without_a_marker(events, log, monkeypatch):
    writer = events.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(str(log / "load=run"))


@pytest.mark.parametrize(
    "fail", [stop_before_the_move, stop_during_the_move, leave_without_a_marker]
)
def test_retried_publish_reaches_every_sink_exactly_once(
    spark, tmp_path, target, stored, monkeypatch, fail
):
    log = tmp_path / "log"
    events = table(spark, "bus_events", EVENTS)
    instruments = write_parquet_file(
        tmp_path / "instruments", "instruments", [instrument()]
    )
    fail(events, log, monkeypatch)
    assert read_event_log(spark, str(log)).count() == 0
    trades.stream_trades(spark, str(log), instruments, target).awaitTermination()
    append_events(events, str(log), "run")
    trades.stream_trades(spark, str(log), instruments, target).awaitTermination()
    expected = {
        "archive": ["broken", "dear", "standard"],
        "dead-letters/events": ["broken"],
        "processed/landed-trades": ["dear", "standard"],
    }
    expected |= {
        f"high-value/{path.name}": ["dear"]
        for path in Path(target, "high-value").iterdir()
    }
    assert {name: values(stored(name), "event_id") for name in expected} == expected
    assert len(expected) == 5 and read_event_log(spark, str(log)).count() == 3


def test_streaming_enricher_matches_batch_enricher(
    spark, awkward_data, tmp_path, target, lose_last_commit
):
    queue = load_table(spark, awkward_data, "queue_batches")
    log = str(tmp_path / "log")
    instruments = table_path(awkward_data, "instruments")
    for batch in (records(queue)[::2], records(queue)[1::2]):
        source = write_parquet_file(tmp_path / "source", "queue_batches", batch)
        enricher.stream_queue_enricher(
            spark, source, instruments, log, target
        ).awaitTermination()
        lose_last_commit()

    batch_run = enrich_queue(
        queue, load_table(spark, awkward_data, "instruments"), str(tmp_path / "batch")
    )
    streamed_df = select_enriched_envelopes(
        enricher.read_enricher_receipts(spark, target)
    )
    normalized_detail = F.regexp_replace("detail", '"enrichment_timestamp".*', "")
    batch_df = select_enriched_envelopes(batch_run.receipts)
    normalized_dfs = (
        df.withColumn("detail", normalized_detail) for df in (streamed_df, batch_df)
    )
    assert_same_rows(*(df.drop("event_id") for df in normalized_dfs))
    assert values(read_event_log(spark, log), "event_id") == values(
        streamed_df, "event_id"
    )
    counts = enricher.read_enricher_counts(spark, target)
    totals = values(counts, F.count("*"), F.sum("enriched"), F.sum("failed"))
    assert totals == [(queue.count(), batch_run.enriched, batch_run.failed)]


def test_later_batches_use_updated_instrument_data(spark, tmp_path, target):
    instruments = str(tmp_path / "instruments")
    log = str(tmp_path / "log")
    for index, sector in enumerate(["Old", "New"]):
        updates = table(
            spark, "instrument_updates", [instrument(update_id=index, sector=sector)]
        )
        load_instruments(updates, instruments)
        source = write_parquet_file(
            tmp_path / "source", "queue_batches", [queue_batch(index, trade_json())]
        )
        enricher.stream_queue_enricher(
            spark, source, instruments, log, target
        ).awaitTermination()
    details = [
        json.loads(text) for text in values(read_event_log(spark, log), "detail")
    ]
    assert sorted(detail["instrument_metadata"]["sector"] for detail in details) == [
        "New",
        "Old",
    ]
    assert "None" not in details[0]["enrichment_run_id"]


@pytest.fixture
def journal_reads(monkeypatch):
    """Record the number of rows in the journal files that each micro-batch reads."""
    row_counts = []

    def read_loads_spy(*args, **kwargs):
        df = loads.read_loads(*args, **kwargs)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(journal, "read_loads", read_loads_spy)
    return row_counts


def test_change_feed_reads_only_affected_partitions(
    spark, tmp_path, target, journal_reads
):
    for index in range(20):
        rows = [
            write(10 + 2 * index + n, 5, instrument=f"{n}-{index}") for n in range(2)
        ]
        write_parquet_file(tmp_path / "source", "serving_writes", rows)
    source = write_parquet_file(
        tmp_path / "source", "serving_writes", [write(1, 4, instrument="0-0")]
    )
    change_feed.stream_change_feed(
        spark, source, target, Pace(max_files=1)
    ).awaitTermination()
    assert sum(journal_reads) <= 2 * 20 + 3
    feed = change_feed.read_change_feed(spark, target).filter("instrument = '0-0'")
    assert values(feed, "seq_no", "change_type") == [(1, "INSERT"), (10, "MODIFY")]


def test_dead_letter_stream_reads_only_affected_partitions(
    spark, tmp_path, target, journal_reads
):
    for event_id in [*"abcde", None]:
        rows = (
            [attempt(event_id, n) for n in range(3)]
            if event_id
            else [attempt("a", 1.5, succeeded=True)]
        )
        source = write_parquet_file(tmp_path / "source", "delivery_attempts", rows)
        dead_letters.stream_dead_letters(spark, source, target).awaitTermination()
    assert journal_reads == [3] * 6
    assert values(
        dead_letters.read_dead_letter_list(spark, target), "event_id"
    ) == list("bcde")


def test_trader_metrics_stream_scans_once_and_is_stateless(
    spark, configure, tmp_path, target
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source = write_parquet_file(tmp_path / "source", "raw_trades", [lake_trade()] * 50)
    traders = write_parquet_file(
        tmp_path / "traders", "traders", [{"trader_id": "TRD007", "max_trade_limit": 1}]
    )
    stream = dashboards.stream_trader_metrics(spark, source, traders, target)
    stream.awaitTermination()
    assert (stream.lastProgress.numInputRows, stream.lastProgress.stateOperators) == (
        50,
        [],
    )
    assert values(dashboards.read_trader_metrics(spark, target), "limit_breaches") == [
        50
    ]


def test_late_events_are_quarantined_and_redeliveries_dropped(spark, tmp_path, target):
    for days, event_ids in [(0, "a"), (5, "bb"), (6, "c"), (0, "ad")]:
        events = [
            envelope(event_id, published_at=at(days=days)) for event_id in event_ids
        ]
        source = write_parquet_file(tmp_path / "source", "bus_events", events)
        stream = deduplication.stream_first_deliveries(
            spark, source, target, timedelta(days=1)
        )
        stream.awaitTermination()
    assert values(
        deduplication.read_first_deliveries(spark, target), "event_id"
    ) == list("abc")
    assert values(
        read_event_log(spark, f"{target}/late/first-deliveries"), "event_id"
    ) == ["d"]
