"""Deduplicate events from a queue with at-least-once delivery."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.times import utc_date
from blotter.operators.keyed import lookup_join
from blotter.schemas import ENVELOPE_SCHEMA
from blotter.sources.event_log import append_events, read_event_log
from blotter.sources.tables import build_date_filter
from blotter.streaming.runner import (
    Pace,
    start_stateful_stream,
    start_stream_with_input,
    read_table_stream,
)

_FIRST_DELIVERIES_DIR = "first-deliveries"


def _pre_deduplicate(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate rows by ``keys`` within each Arrow record batch.

    Streaming deduplication has no map-side step before its shuffle, so without this all duplicates
    of a hot key would go to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {**{key: batch[key] for key in keys}, "_": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_", "min")]
            )
            yield batch.take(first_indices["__min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def drop_redeliveries(
    df: DataFrame,
    keys: Sequence[str] = ("event_id",),
    delay: timedelta | None = None,
    event_time_col: str = "published_at",
) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, keeping the first row for each key.

    By default a stream keeps every key in state, so the result is exact however late a row arrives.
    Setting ``delay`` bounds the state with a watermark on ``event_time_col``, but drops rows older
    than the watermark; ``stream_first_deliveries`` writes those to a separate table.
    """
    keys = list(keys)
    if not df.isStreaming:
        return df.dropDuplicates(keys)
    if delay is None:
        return _pre_deduplicate(df, keys).dropDuplicates(keys)
    watermarked = _pre_deduplicate(df, keys).withWatermark(
        event_time_col, f"{delay.total_seconds()} seconds"
    )
    return watermarked.dropDuplicatesWithinWatermark(keys)


def read_first_deliveries(spark: SparkSession, target: str) -> DataFrame:
    """Read the deduplicated events written by ``stream_first_deliveries``."""
    return read_event_log(spark, f"{target}/{_FIRST_DELIVERIES_DIR}")


def stream_first_deliveries(
    spark: SparkSession,
    source: str,
    target: str,
    delay: timedelta | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append the first delivery of every event in ``source`` to an event log.

    ``delay`` is the watermark delay (see ``drop_redeliveries``). Events dropped by the watermark
    are written to ``late/first-deliveries`` unless they are already in the log.
    """
    events = read_table_stream(spark, source, ENVELOPE_SCHEMA, pace)
    first_deliveries = drop_redeliveries(events, delay=delay)

    def write_batch(deduplicated_df: DataFrame, batch_id: int) -> None:
        append_events(deduplicated_df, f"{target}/{_FIRST_DELIVERIES_DIR}", batch_id)

    def write_batch_and_late_events(
        batch_df: DataFrame, deduplicated_df: DataFrame, batch_id: int
    ) -> None:
        write_batch(deduplicated_df, batch_id)
        dropped_events = lookup_join(
            batch_df, deduplicated_df, ["event_id"], "left_anti"
        ).distinct()
        event_dates = dropped_events.select(
            utc_date("published_at").alias("event_date")
        )
        logged_events = read_first_deliveries(spark, target).filter(
            build_date_filter(event_dates, "event_date")
        )
        late_events = lookup_join(
            dropped_events, logged_events.select("event_id"), ["event_id"], "left_anti"
        )
        append_events(late_events, f"{target}/late/{_FIRST_DELIVERIES_DIR}", batch_id)

    if delay is None:
        return start_stateful_stream(
            first_deliveries, write_batch, target, _FIRST_DELIVERIES_DIR, pace
        )
    return start_stream_with_input(
        events,
        first_deliveries,
        write_batch_and_late_events,
        target,
        _FIRST_DELIVERIES_DIR,
        pace,
    )
