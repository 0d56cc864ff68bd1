"""Maintain the dead-letter table from the stream of delivery attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.delivery import find_dead_letters, failed, first_success_time
from blotter.policy import MAX_ATTEMPTS
from blotter.schemas import DELIVERY_ATTEMPT_SCHEMA, TIMESTAMP, LONG, STRING, record
from blotter.sources.journal import KeyJournal, arrival
from blotter.sources.keyed import KeyedTable
from blotter.streaming.runner import Pace, start_stream_with_input, read_table_stream

_DEAD_LETTERS_DIR = "live/dead-letters"

_DEAD_LETTER_SCHEMA = record(
    event_id=STRING,
    dead_at=TIMESTAMP,
    failures=LONG,
    recovered_at=TIMESTAMP,
    status=STRING,
)


def _dead_letters_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the dead-letter table. Rows with a null status were retracted or never qualified."""
    return KeyedTable(
        spark, f"{target}/{_DEAD_LETTERS_DIR}", _DEAD_LETTER_SCHEMA, ["event_id"]
    )


def read_dead_letter_list(spark: SparkSession, target: str) -> DataFrame:
    """Read the messages that ``stream_dead_letters`` has marked as dead-lettered or recovered."""
    return _dead_letters_table(spark, target).read().filter(F.col("status").isNotNull())


def _find_dead_letter_candidates(attempts: DataFrame, max_attempts: int) -> DataFrame:
    """Return messages with at least ``max_attempts`` failed attempts before deduplication."""
    return (
        attempts.groupBy("event_id")
        .agg(
            first_success_time(),
            F.count_if(failed()).alias("failed_rows"),
            F.collect_set(F.when(failed(), F.col("arrival"))).alias("arrivals"),
        )
        .filter(F.col("failed_rows") >= max_attempts)
    )


def stream_dead_letters(
    spark: SparkSession,
    source: str,
    target: str,
    max_attempts: int = MAX_ATTEMPTS,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a stream that upserts dead letters. A late attempt may update or retract an entry.

    Most attempts succeed, and for those the state store holds one timestamp per message. Failures
    are written to a journal. A message is re-evaluated only when it appears in a micro-batch and
    has reached the failure threshold. Its failures are then read back from only the batches that
    contained them.
    """
    journal = KeyJournal(
        spark,
        f"{target}/journals/failed-attempts",
        DELIVERY_ATTEMPT_SCHEMA,
        ["event_id"],
    )
    table = _dead_letters_table(spark, target)

    def process_batch(
        failures: DataFrame, candidates: DataFrame, batch_id: int
    ) -> None:
        journal.record(failures)
        history = journal.history(candidates.select("event_id", "arrivals"))
        dead_letters = find_dead_letters(
            history, max_attempts, candidates.select("event_id", "recovered_at")
        )
        table.upsert(
            dead_letters.join(candidates.select("event_id"), "event_id", "right"),
            batch_id,
        )

    attempts = read_table_stream(
        spark, source, DELIVERY_ATTEMPT_SCHEMA, pace
    ).withColumn("arrival", arrival())
    candidate_stream = _find_dead_letter_candidates(attempts, max_attempts)
    return start_stream_with_input(
        attempts.filter(failed()),
        candidate_stream,
        process_batch,
        target,
        _DEAD_LETTERS_DIR,
        pace,
    )
