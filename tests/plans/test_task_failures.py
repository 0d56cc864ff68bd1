"""Tests that jobs produce correct output when Spark tasks fail and are retried."""

import json

from pyspark import TaskContext

from blotter.plans import publishing, recovery
from blotter.sources.event_log import event_log_path, read_event_log
from tests.builders import at, envelope, submission, table, trade_json, values


def inject_task_failures(df):
    """Return the same rows, making each task fail at the end of its first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed by the test")

    return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)


def test_event_log_matches_receipts_after_task_retries(spark, target):
    rows = [
        submission(n % 2, trade_json(quantity=n + 1), item_no=n, is_batch=n % 2 == 0)
        for n in range(60)
    ]
    submissions = inject_task_failures(table(spark, "trade_submissions", rows))
    receipts = publishing.publish_events(
        publishing.build_submission_receipts(submissions), target
    )
    logged = values(read_event_log(spark, event_log_path(target)), "event_id", "detail")
    assert logged == values(
        publishing.get_published_envelopes(receipts), "event_id", "detail"
    )
    assert sorted(json.loads(detail)["quantity"] for _, detail in logged) == list(
        range(1, 61)
    )


def test_replay_sequence_has_no_gaps_after_task_retries(spark, target):
    events = [envelope(f"e{n:03d}", published_at=at(n // 7)) for n in range(1, 101)]
    archive = inject_task_failures(table(spark, "bus_events", events * 2))
    replayed = recovery.replay_archive(archive, target, at(), at(days=1))
    assert values(replayed, "replay_no", "event_id") == [
        (n, f"e{n:03d}") for n in range(1, 101)
    ]
