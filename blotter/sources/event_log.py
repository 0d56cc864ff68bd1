"""The event log: an append-only table of event envelopes, partitioned by publication date."""

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.times import utc_date
from blotter.schemas import DATE, ENVELOPE_SCHEMA, record
from blotter.sources.loads import LoadId, append_once, list_committed_loads, read_loads
from blotter.sources.tables import build_date_filter

_EVENT_LOG_SCHEMA = record(ENVELOPE_SCHEMA, event_date=DATE)


def _with_event_date(envelopes: DataFrame) -> DataFrame:
    return envelopes.select(
        *ENVELOPE_SCHEMA.names, utc_date("published_at").alias("event_date")
    )


def event_log_path(target: str) -> str:
    """Return the event log path for jobs that share the ``target`` directory."""
    return f"{target}/event-log"


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all logged envelopes, including ``event_date`` for partition pruning."""
    return read_loads(spark, path, _EVENT_LOG_SCHEMA)


def append_events(envelopes: DataFrame, path: str, load_id: LoadId) -> None:
    """Append the envelopes without deduplicating them, unless this load is already committed."""
    append_once(
        _with_event_date(envelopes),
        path,
        load_id,
        ["event_date"],
        ["published_at", "event_id"],
    )


def append_missing_events(envelopes: DataFrame, path: str, load_prefix: str) -> None:
    """Append the envelopes whose ``event_id`` is not already in the log.

    A resent event keeps its timestamp, so only the date partitions in ``envelopes`` are scanned.
    """
    spark = envelopes.sparkSession
    committed_loads = list_committed_loads(spark, path)
    if committed_loads:
        existing_df = read_event_log(spark, path).filter(
            build_date_filter(_with_event_date(envelopes), "event_date")
        )
        envelopes = envelopes.join(
            existing_df.select("event_id").distinct(), "event_id", "left_anti"
        )
    suffixes = [load_id.removeprefix(f"{load_prefix}-") for load_id in committed_loads]
    next_number = 1 + max(
        (int(suffix) for suffix in suffixes if suffix.isdigit()), default=0
    )
    append_events(envelopes, path, f"{load_prefix}-{next_number}")
