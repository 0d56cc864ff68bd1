"""Streaming enrichment: read trades from the queue and publish them back to the event bus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from blotter.concurrency import run_concurrently
from blotter.operators.publishing import accepted_envelopes, filter_rejected_records
from blotter.plans.instruments import read_instruments
from blotter.plans.publishing import build_queue_receipts
from blotter.policy import DEFAULT_BUS
from blotter.schemas import (
    ENVELOPE_SCHEMA,
    TIMESTAMP,
    LONG,
    QUEUE_BATCH_SCHEMA,
    STRING,
    record,
)
from blotter.sources.event_log import append_events
from blotter.sources.loads import append_once, read_loads
from blotter.streaming.runner import Pace, start_stream, read_table_stream

_RECEIPTS_DIR = "receipts/queue-stream"
_REJECTS_DIR = "rejects/queue-stream"
_COUNTS_DIR = "reports/queue-stream"

_RECEIPT_SCHEMA = record(
    batch_id=LONG,
    record_no=IntegerType(),
    received_at=TIMESTAMP,
    message_id=STRING,
    body=STRING,
    error=STRING,
    envelope=ENVELOPE_SCHEMA,
)
_COUNTS_SCHEMA = record(batch_id=LONG, enriched=LONG, failed=LONG)


def read_enricher_receipts(spark: SparkSession, target: str) -> DataFrame:
    """Read each processed message's receipt, with its published ``envelope`` or its ``error``."""
    return read_loads(spark, f"{target}/{_RECEIPTS_DIR}", _RECEIPT_SCHEMA)


def read_enricher_counts(spark: SparkSession, target: str) -> DataFrame:
    """Read the enriched and failed message counts for each processed queue batch."""
    return read_loads(spark, f"{target}/{_COUNTS_DIR}", _COUNTS_SCHEMA)


def _count_batch_outcomes(queue_batches: DataFrame, receipts: DataFrame) -> DataFrame:
    outcomes = receipts.select("batch_id", "envelope.event_id", "error")
    with_empty_batches = outcomes.unionByName(
        queue_batches.select("batch_id"), allowMissingColumns=True
    )
    return with_empty_batches.groupBy("batch_id").agg(
        F.count("event_id").alias("enriched"), F.count("error").alias("failed")
    )


def stream_queue_enricher(
    spark: SparkSession,
    source: str,
    instruments: str,
    event_log: str,
    target: str,
    bus: str = DEFAULT_BUS,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Enrich the trades from the queue batches in ``source`` and append them to ``event_log``.

    The instrument table is reloaded for every micro-batch. Receipts are written first and all other
    outputs are derived from them, so a micro-batch replayed after a restart keeps its event IDs.
    """

    def process_batch(queue_batches: DataFrame, micro_batch_id: int) -> None:
        # The query ID is stable for the checkpoint's lifetime and avoids collisions with other log writers.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        run_id = f"enricher-{query_id}-{micro_batch_id}"
        receipts_path = f"{target}/{_RECEIPTS_DIR}"
        instruments_df = read_instruments(spark, instruments)
        append_once(
            build_queue_receipts(queue_batches, instruments_df, bus, run_id),
            receipts_path,
            micro_batch_id,
        )
        receipts = read_loads(
            spark, receipts_path, _RECEIPT_SCHEMA, only=[micro_batch_id]
        )
        run_concurrently(
            spark,
            lambda: append_events(accepted_envelopes(receipts), event_log, run_id),
            lambda: append_once(
                filter_rejected_records(receipts),
                f"{target}/{_REJECTS_DIR}",
                micro_batch_id,
            ),
            lambda: append_once(
                _count_batch_outcomes(queue_batches, receipts),
                f"{target}/{_COUNTS_DIR}",
                micro_batch_id,
            ),
        )

    queue_stream = read_table_stream(spark, source, QUEUE_BATCH_SCHEMA, pace)
    return start_stream(queue_stream, process_batch, target, _RECEIPTS_DIR, pace)
