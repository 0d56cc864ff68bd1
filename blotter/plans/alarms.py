"""Jobs that dead-letter invalid events, raise validation alarms and write notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import distinct_non_null
from blotter.operators import validation
from blotter.operators.delivery import validation_alarms
from blotter.plans.processing import STREAM_DEAD_LETTERS, VALIDATOR_DEAD_LETTERS
from blotter.policy import INGEST_CONTRACTS
from blotter.schemas import ENVELOPE_SCHEMA, TIMESTAMP, STRING, record
from blotter.sources.loads import read_loads
from blotter.sources.tables import append_missing, read_if_exists, overwrite_table

_DEAD_LETTER_SCHEMA = record(event_id=STRING, published_at=TIMESTAMP, validation=STRING)


def _filter_events_to_validate(envelopes: DataFrame) -> DataFrame:
    has_contract = F.col("detail_type").isin(list(INGEST_CONTRACTS))
    return envelopes.filter(has_contract).select(*ENVELOPE_SCHEMA.names)


def dead_letter_invalid_events(envelopes: DataFrame, target: str) -> None:
    """Idempotently append invalid events and their validation results to the dead-letter table."""
    invalid_events = validation.validate_events(
        _filter_events_to_validate(envelopes)
    ).filter(validation.is_invalid())
    append_missing(
        invalid_events.distinct(), f"{target}/{VALIDATOR_DEAD_LETTERS}", ["event_id"]
    )


def read_invalid_events(spark: SparkSession, target: str) -> DataFrame:
    """Read the ID, publish time and status of dead letters from the validator and streaming job."""
    validator_dead_letters = read_if_exists(
        spark, f"{target}/{VALIDATOR_DEAD_LETTERS}", _DEAD_LETTER_SCHEMA
    )
    return validator_dead_letters.unionByName(
        read_loads(spark, f"{target}/{STREAM_DEAD_LETTERS}", _DEAD_LETTER_SCHEMA)
    )


def raise_validation_alarms(envelopes: DataFrame, target: str) -> DataFrame:
    """Compute hourly alarms from the events and stored dead letters, and notify once per alarm."""
    dead_letters = read_invalid_events(envelopes.sparkSession, target)
    hourly_alarms = validation_alarms(
        _filter_events_to_validate(envelopes), dead_letters
    )
    stored_alarms = overwrite_table(
        hourly_alarms, f"{target}/reports/validation-alarms"
    )
    triggered_alarms = distinct_non_null(
        F.when(F.col(name), name) for name in ("dead_letter_alarm", "error_alarm")
    )
    notifications = stored_alarms.select(
        "hour_start",
        F.explode(triggered_alarms).alias("alarm"),
        "checked",
        "errors",
        "depth",
    )
    append_missing(
        notifications, f"{target}/notifications/validation", ["hour_start", "alarm"]
    )
    return stored_alarms
