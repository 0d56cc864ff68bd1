"""Change data capture (CDC) feed for the processed trades table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.keyed import lookup_join
from blotter.operators.serving import compute_change_records
from blotter.schemas import (
    LONG,
    SERVING_KEY_SCHEMA,
    SERVING_VALUES_SCHEMA,
    SERVING_WRITE_SCHEMA,
    STRING,
    record,
)
from blotter.sources.journal import KeyJournal, arrival
from blotter.sources.keyed import KeyedTable
from blotter.streaming.runner import Pace, start_stream_with_input, read_table_stream

_CHANGE_FEED_DIR = "live/change-feed"

_CHANGE_RECORD_SCHEMA = record(
    record(seq_no=LONG),
    SERVING_KEY_SCHEMA,
    change_type=STRING,
    old=SERVING_VALUES_SCHEMA,
    new=SERVING_VALUES_SCHEMA,
)


def _change_records_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of change records, with one row per write.

    No-ops are stored too, because a late-arriving write can turn an existing record into a no-op.
    """
    return KeyedTable(
        spark, f"{target}/{_CHANGE_FEED_DIR}", _CHANGE_RECORD_SCHEMA, ["seq_no"]
    )


def read_change_feed(spark: SparkSession, target: str) -> DataFrame:
    """Read the change records with their full ``old`` and ``new`` row images, excluding no-ops."""
    return (
        _change_records_table(spark, target)
        .read()
        .filter(F.col("change_type").isNotNull())
    )


def stream_change_feed(
    spark: SparkSession, source: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Stream the puts and deletes in ``source`` into a CDC feed of inserts, updates and deletes.

    Each micro-batch loads the write history for its keys, reading only the batches that contain
    them, and recomputes the feed from each key's earliest new write onwards.
    """
    keys = ["epoch_ms", "instrument"]
    journal = KeyJournal(
        spark, f"{target}/journals/serving-writes", SERVING_WRITE_SCHEMA, keys
    )
    feed_table = _change_records_table(spark, target)

    def process_batch(batch_df: DataFrame, state_df: DataFrame, batch_id: int) -> None:
        journal.record(batch_df)
        affected_keys_df = batch_df.groupBy(*keys).agg(
            F.min("seq_no").alias("restate_from")
        )
        history_df = journal.history(lookup_join(state_df, affected_keys_df, keys))
        changes_df = compute_change_records(history_df, keep=["restate_from"])
        feed_table.upsert(
            changes_df.filter(F.col("seq_no") >= F.col("restate_from")), batch_id
        )

    writes_df = read_table_stream(spark, source, SERVING_WRITE_SCHEMA, pace).withColumn(
        "arrival", arrival()
    )
    arrivals_df = writes_df.groupBy(*keys).agg(
        F.collect_set("arrival").alias("arrivals")
    )
    return start_stream_with_input(
        writes_df, arrivals_df, process_batch, target, _CHANGE_FEED_DIR, pace
    )
