from datetime import date
from pathlib import Path

from blotter.plans import recovery
from blotter.sources.event_log import event_log_path, read_event_log
from tests.builders import at, attempt, envelope, table, trade_json, values


def read_logged_event_ids(spark, target):
    return values(read_event_log(spark, event_log_path(target)), "event_id")


def test_overlapping_and_restarted_replays_do_not_duplicate_events(spark, target):
    events = [
        envelope(f"e{n}", trade_json(quantity=n), published_at=at(days=n))
        for n in range(5)
    ]
    archive_df = table(spark, "bus_events", events * 2)
    replayed_df = recovery.replay_archive(archive_df, target, at(days=1), at(days=3))
    assert values(replayed_df, "replay_no", "event_id") == [(1, "e1"), (2, "e2")]

    pattern = {"detail": {"quantity": [2, 4]}}
    recovery.replay_archive(archive_df, target, at(), at(days=9), pattern)
    Path(event_log_path(target), "load=replay-2", "_SUCCESS").unlink()
    assert read_logged_event_ids(spark, target) == ["e1", "e2"]
    for _ in range(2):
        recovery.replay_archive(archive_df, target, at(), at(days=9), pattern)
    assert values(spark.read.parquet(event_log_path(target)), "event_id") == [
        "e1",
        "e2",
        "e4",
    ]


def test_dead_letters_are_recorded_and_redriven_once(spark, target, stored):
    rows = [
        attempt(event_id, second)
        for event_id in ("dead", "lost", "revived")
        for second in range(3)
    ]
    rows += [
        attempt("revived", 9, succeeded=True),
        *[attempt("retry", 0), attempt("retry", 1)] * 2,
    ]
    attempts_df = table(spark, "delivery_attempts", rows)
    archive_df = table(
        spark,
        "bus_events",
        [envelope(event_id) for event_id in ("dead", "dead", "revived")],
    )

    statuses = dict(
        values(recovery.record_dead_letters(attempts_df, target), "event_id", "status")
    )
    assert statuses == {
        "dead": "DEAD",
        "lost": "DEAD",
        "retry": "RETRY",
        "revived": "DELIVERED",
    }
    assert values(stored("dead-letters/deliveries"), "event_id") == ["dead", "lost"]

    for _ in range(2):
        recovery.redrive_dead_letters(attempts_df, archive_df, target)
    assert read_logged_event_ids(spark, target) == ["dead"]
    assert values(stored("review/not-archived"), "event_id", "failures") == [
        ("lost", 3)
    ]


def test_rebuild_uses_only_events_published_before_cutoff(spark, target, stored):
    versions = [
        envelope(f"e{n}", trade_json(quantity=n), published_at=at(n)) for n in (1, 2, 3)
    ]
    summary_df = recovery.rebuild_from_archive(
        table(spark, "bus_events", versions), target, at(3)
    )
    assert values(summary_df, "trade_date", "total_volume") == [(date(2024, 3, 12), 2)]
    assert values(stored("restored/trades"), "event_id") == ["e2"]


def test_staging_sample_can_be_replayed(spark, tmp_path, target):
    archive_df = table(
        spark, "bus_events", [envelope(f"e{n}", None) for n in range(100)]
    )
    for _ in range(2):
        sample_df = recovery.write_staging_sample(
            archive_df, str(tmp_path / "staging"), fraction=0.5
        )
    recovery.replay_archive(sample_df, target, at(), at(1))
    assert read_logged_event_ids(spark, target) == values(sample_df, "event_id")
    assert 35 <= sample_df.count() <= 65
