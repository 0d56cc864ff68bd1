"""Jobs that read the event archive: replays, redrives, rebuilds, samples and indexes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.patterns import Pattern
from blotter.operators.archive import (
    replay_events,
    resource_index,
    restore_trades,
    sample_events,
)
from blotter.operators.delivery import DEAD, dead_letters, find_redrive_candidates
from blotter.operators.summaries import daily_volumes
from blotter.scratch import materialize
from blotter.sources.event_log import (
    append_missing_events,
    event_log_path,
    read_event_log,
)
from blotter.sources.tables import overwrite_table, write_table


def replay_archive(
    archive: DataFrame,
    target: str,
    start: datetime,
    end: datetime,
    pattern: Pattern | None = None,
) -> DataFrame:
    """Replay a time range into the event log under ``target``, and return the events in order.

    Event IDs are preserved, and events already in the log are not appended again.
    """
    replayed = replay_events(archive, start, end, pattern)
    append_missing_events(replayed, event_log_path(target), "replay")
    return replayed


def record_dead_letters(attempts: DataFrame, target: str) -> DataFrame:
    """Write and return every message's delivery state, and write dead letters to a separate table."""
    states = overwrite_table(dead_letters(attempts), f"{target}/delivery-states")
    write_table(
        states.filter(F.col("status") == DEAD), f"{target}/dead-letters/deliveries"
    )
    return states


def redrive_dead_letters(
    attempts: DataFrame, archive: DataFrame, target: str
) -> DataFrame:
    """Republish dead-lettered messages to the event log under ``target``, each at most once.

    Returns all candidates with the ``action`` taken. Those missing from the archive are written to
    ``review/not-archived``.
    """
    candidates = materialize(find_redrive_candidates(attempts, archive))
    is_archived = F.col("archived")
    append_missing_events(
        candidates.filter(is_archived), event_log_path(target), "redrive"
    )
    missing_events = candidates.filter(~is_archived).select(
        "event_id", "failures", "dead_at"
    )
    write_table(missing_events, f"{target}/review/not-archived")
    action = F.when(is_archived, "REPLAYED").otherwise("NOT_ARCHIVED")
    return candidates.withColumn("action", action).drop("archived")


def rebuild_from_archive(archive: DataFrame, target: str, as_of: datetime) -> DataFrame:
    """Restore a point-in-time snapshot of trades at ``as_of``, and return its daily summary."""
    restored = restore_trades(archive, as_of)
    trades = overwrite_table(restored, f"{target}/restored/trades", ["trade_date"])
    return overwrite_table(
        daily_volumes(trades), f"{target}/restored/daily-summary", ["trade_date"]
    )


def write_staging_sample(
    archive: DataFrame, target: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Append a deterministic archive sample to the event log under ``target``; return the log."""
    log_path = event_log_path(target)
    append_missing_events(sample_events(archive, fraction, seed), log_path, "sample")
    return read_event_log(archive.sparkSession, log_path)


def write_resource_index(archive: DataFrame, target: str) -> DataFrame:
    """Write and return the index of events by resource tag: partitioned by day, sorted by tag."""
    index = resource_index(archive)
    return overwrite_table(
        index, f"{target}/indexes/resources", ["event_date"], ["resource"]
    )
