"""Payload validation against data contracts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import policy
from blotter.functions.columns import (
    ColumnOrName,
    compute_once,
    first_matching_label,
    holds,
)
from blotter.functions.contracts import Contract, check_by_event_type, check_contract
from blotter.functions.payload import Payload, with_parsed_json, with_payload
from blotter.functions.times import utc_date
from blotter.operators.publishing import producer_error

SUCCESS = "SUCCESS"
SKIPPED = "SKIPPED"
FAILED = "FAILED"
ERROR = "ERROR"
STATUS_CODES = {SUCCESS: 200, SKIPPED: 200, FAILED: 400, ERROR: 500}
VERDICT_COLUMNS = ["status_code", "validation", "record_id", "error_path", "message"]


def has_contract(contracts: Mapping[str, Contract]) -> Column:
    """Return whether a contract is defined for the envelope's event type."""
    return holds(F.col("detail_type").isin(list(contracts)))


def is_invalid() -> Column:
    """Return whether an event should be dead-lettered, given its ``validate_events`` result."""
    return F.col("validation").isin(FAILED, ERROR)


def validate_events(
    envelopes: DataFrame,
    contracts: Mapping[str, Contract] = policy.INGEST_CONTRACTS,
    check_formats: bool = False,
    id_key: str = "trade_id",
) -> DataFrame:
    """Validate each envelope against the contract for its event type and add the result columns.

    The status is SKIPPED for types without a contract, ERROR for invalid JSON and FAILED for a
    contract violation. A missing payload is treated as an empty object. ``error_path`` and
    ``message`` describe the first violation, and ``record_id`` is the payload's ``id_key`` value.
    """
    should_validate = has_contract(contracts)
    violation = F.col("violation")
    validation = F.col("validation")
    payload = Payload()
    check = check_by_event_type(payload, contracts, check_formats)
    status_conditions = {
        SKIPPED: ~should_validate,
        ERROR: ~payload.present,
        FAILED: violation.isNotNull(),
    }
    status_code = F.coalesce(
        *[F.when(validation == status, code) for status, code in STATUS_CODES.items()]
    )
    record_id = F.coalesce(payload[id_key].string, F.lit(policy.UNKNOWN))
    message = F.when(validation == SKIPPED, "No schema defined").otherwise(
        violation["message"]
    )
    return (
        with_payload(envelopes, only=should_validate)
        .transform(compute_once, "violation", check.first_violation)
        .withColumn(
            "validation", first_matching_label(status_conditions, otherwise=SUCCESS)
        )
        .select(
            *envelopes.columns,
            status_code.alias("status_code"),
            "validation",
            F.when(validation.isin(SUCCESS, FAILED), record_id).alias("record_id"),
            F.when(validation == FAILED, violation["path"]).alias("error_path"),
            message.alias("message"),
        )
    )


def filter_valid_trade_events(envelopes: DataFrame) -> DataFrame:
    """Return executed trades that satisfy the ingest contract, with their payloads parsed."""
    trade_events = with_payload(
        envelopes.filter(F.col("detail_type") == policy.TRADE_EXECUTED)
    )
    is_valid = check_contract(Payload(), policy.INGEST_CONTRACT).passed
    return (
        compute_once(trade_events, "_valid", is_valid).filter("_valid").drop("_valid")
    )


def add_contract_violations(
    df: DataFrame,
    payload_col: ColumnOrName,
    contract: Contract,
    check_formats: bool = False,
) -> DataFrame:
    """Add ``is_valid`` and ``violations``, which lists every violation ordered by path."""
    violations = check_contract(Payload(), contract, check_formats).violations
    return (
        with_parsed_json(df, payload_col)
        .transform(compute_once, "violations", violations)
        .select(
            *df.columns, (F.col("violations") == "").alias("is_valid"), "violations"
        )
    )


def enforce_published_contract(
    envelopes: DataFrame,
    contracts: Mapping[str, Contract] = policy.PUBLISHED_CONTRACTS,
    check_formats: bool = False,
) -> DataFrame:
    """Return envelopes that have a published contract, adding ``accepted`` and ``bad_keys``."""
    check = check_by_event_type(Payload(), contracts, check_formats)
    return (
        with_parsed_json(
            envelopes.filter(F.col("detail_type").isin(list(contracts))), "detail"
        )
        .transform(compute_once, "bad_keys", check.bad_keys)
        .select(
            *envelopes.columns, (F.size("bad_keys") == 0).alias("accepted"), "bad_keys"
        )
    )


def compare_contracts(submissions: DataFrame) -> DataFrame:
    """Count submitted trades by date and by their results under the three trade contracts."""
    trade = Payload()
    results = with_parsed_json(submissions, "payload").select(
        utc_date("submitted_at").alias("submission_date"),
        producer_error(trade).isNull().alias("producer_ok"),
        check_contract(trade, policy.INGEST_CONTRACT).passed.alias("ingest_ok"),
        check_contract(trade, policy.PUBLISHED_CONTRACT).passed.alias("published_ok"),
    )
    return results.groupBy(*results.columns).agg(F.count("*").alias("trade_count"))
