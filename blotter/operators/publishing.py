"""Event producers: fill defaults, validate records, and wrap valid records in envelopes.

Each producer returns receipts: its input rows with an ``error`` and an ``envelope`` column, of
which exactly one is null. IDs are generated non-deterministically at evaluation time, so
materialize receipts before reusing them, as ``blotter.plans.publishing.publish_events`` does.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import policy
from blotter.functions.columns import (
    ColumnOrName,
    compute_once,
    first_matching_label,
    holds,
)
from blotter.functions.contracts import check_contract
from blotter.functions.payload import (
    Json,
    Payload,
    merge_json_objects,
    json_object,
    with_parsed_json,
    upsert_json_fields,
)
from blotter.functions.text import null_if_empty, uuid_per_key
from blotter.functions.times import format_iso_timestamp
from blotter.operators.ordering import add_row_numbers
from blotter.schemas import CREDIT_DECISION_SCHEMA, ENVELOPE_SCHEMA, SUBMISSION_SCHEMA

CHUNK_SIZE = 10


def _build_envelope(
    source: str,
    detail_type: str,
    detail: Column,
    bus: str,
    published_at_column: str,
    resources: Column | None = None,
) -> Column:
    """Build the event envelope struct, which is null for rows with an error."""
    fields = {
        "event_id": F.uuid(),
        "source": F.lit(source),
        "detail_type": F.lit(detail_type),
        "detail": detail,
        "event_bus": F.lit(bus),
        "resources": (
            F.array().cast("array<string>") if resources is None else resources
        ),
        "published_at": F.col(published_at_column),
    }
    envelope = F.struct(*[fields[name].alias(name) for name in ENVELOPE_SCHEMA.names])
    return F.when(F.col("error").isNull(), envelope).alias("envelope")


def fill_event_defaults(
    records: DataFrame,
    correlation_id: Column | None = None,
    now: ColumnOrName = "submitted_at",
) -> DataFrame:
    """Fill a missing ``timestamp`` from ``now``, and default a null or empty ``correlation_id``.

    The default is the ``correlation_id`` argument if given, otherwise a new UUID per record.
    """
    fallback_id = F.uuid() if correlation_id is None else correlation_id
    return records.withColumns(
        {
            "timestamp": F.coalesce(
                "timestamp", format_iso_timestamp(now, zone_suffix="")
            ),
            "correlation_id": F.coalesce(null_if_empty("correlation_id"), fallback_id),
        }
    )


def _build_receipts(
    validated: DataFrame, input_columns: list[str], envelope: Column
) -> DataFrame:
    """Build receipts, applying defaults only to the envelope and preserving ``input_columns``."""
    with_defaults = fill_event_defaults(
        validated.withColumn("_given", F.struct(*input_columns))
    )
    return with_defaults.select("_given.*", "error", envelope)


def _payload_if_rejected(payload_column: str) -> Column:
    """Keep the raw JSON only for rejected records; accepted ones have it in the envelope."""
    return F.when(F.col("error").isNotNull(), F.col(payload_column)).alias(
        payload_column
    )


def to_submissions(trades: DataFrame) -> DataFrame:
    """Convert a typed trades table to submissions with JSON payloads.

    Submission columns, such as ``call_id`` and ``correlation_id``, pass through unchanged, and the
    rest are serialized into the payload. A null timestamp is omitted so the publisher fills it.
    """
    payload_columns = [
        name for name in trades.columns if name not in SUBMISSION_SCHEMA.names
    ]
    payload = json_object(*[name for name in payload_columns if name != "timestamp"])
    if "timestamp" in payload_columns:
        payload = F.when(F.col("timestamp").isNull(), payload).otherwise(
            json_object(*payload_columns)
        )
    defaults = {
        "is_batch": F.lit("item_no" in trades.columns),
        "submitted_at": F.current_timestamp(),
        "correlation_id": F.lit(None).cast("string"),
    }
    new_columns = {
        name: value for name, value in defaults.items() if name not in trades.columns
    }
    return trades.withColumns({**new_columns, "payload": payload}).drop(
        *payload_columns
    )


def producer_error(trade: Json) -> Column:
    """Return the error for the first producer check a parsed trade fails, or null if all pass."""
    checks = policy.PRODUCER_CHECKS.items()
    return first_matching_label(
        {error: ~check_contract(trade, rule).passed for error, rule in checks}
    )


def validate_trades(submissions: DataFrame) -> DataFrame:
    """Parse each ``payload``, run the producer checks and add an ``error`` column."""
    return compute_once(
        with_parsed_json(submissions, "payload"), "error", producer_error(Payload())
    )


def _resource_tag(prefix: str, key: str) -> Column:
    return F.concat(F.lit(prefix), F.coalesce(Payload()[key].text, F.lit("null")))


def _build_trade_receipts(
    submissions: DataFrame, source: str, bus: str, resources: Column | None = None
) -> DataFrame:
    """Build trade receipts, adding the correlation ID and any missing timestamp to each payload."""
    timestamp = Payload()["timestamp"]
    id_only = json_object("correlation_id")
    id_and_timestamp = json_object("timestamp", "correlation_id")
    detail = merge_json_objects(
        F.col("payload"), F.when(timestamp.present, id_only).otherwise(id_and_timestamp)
    )
    envelope = _build_envelope(
        source, policy.TRADE_EXECUTED, detail, bus, "submitted_at", resources
    )
    validated = validate_trades(submissions).withColumn("timestamp", timestamp.string)
    receipts = _build_receipts(validated, submissions.columns, envelope)
    return receipts.withColumn("payload", _payload_if_rejected("payload"))


def build_single_trade_receipts(
    submissions: DataFrame,
    source: str = policy.TRADING_SOURCE,
    bus: str = policy.DEFAULT_BUS,
    tag_prefix: str = "trading",
) -> DataFrame:
    """Build receipts for single-trade submissions, tagging envelopes by instrument and trader."""
    tags = F.array(
        _resource_tag(f"{tag_prefix}:instrument:", "instrument"),
        _resource_tag(f"{tag_prefix}:trader:", "trader_id"),
    )
    return _build_trade_receipts(submissions, source, bus, tags)


def build_batch_trade_receipts(
    submissions: DataFrame,
    source: str = policy.TRADING_SOURCE,
    bus: str = policy.DEFAULT_BUS,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Build receipts for batch calls, split into chunks of ``chunk_size`` in ``item_no`` order.

    Each chunk uses its call's correlation ID suffixed with ``chunk_offset``. Rejected trades keep
    their position, so an invalid trade does not shift the others into a different chunk.
    """
    row_index = F.col("chunk_offset")
    call_correlation_id = F.coalesce(
        null_if_empty("correlation_id"), uuid_per_key("call_id")
    )
    chunked = (
        add_row_numbers(submissions, ["call_id"], ["item_no"], "chunk_offset", start=0)
        .withColumn("chunk_offset", row_index - row_index % chunk_size)
        .withColumn(
            "correlation_id",
            F.concat_ws("-", call_correlation_id, row_index.cast("string")),
        )
    )
    return _build_trade_receipts(chunked, source, bus)


def validate_credit_decisions(decisions: DataFrame) -> DataFrame:
    """Add ``error`` for an unknown decision or, failing that, an invalid score; null if valid."""
    approved = policy.APPROVED
    rejected = policy.REJECTED
    review = policy.REVIEW_REQUIRED
    min_score = policy.LOWEST_SCORE
    max_score = policy.HIGHEST_SCORE
    is_valid_decision = F.col("decision").isin(approved, rejected, review)
    is_valid_score = F.col("credit_score").between(min_score, max_score)
    errors = {
        f"decision must be {approved}, {rejected}, or {review}": ~holds(
            is_valid_decision
        ),
        f"credit_score must be between {min_score} and {max_score}": ~holds(
            is_valid_score
        ),
    }
    return decisions.withColumn("error", first_matching_label(errors))


def build_credit_receipts(
    decisions: DataFrame,
    source: str = policy.CREDIT_SOURCE,
    bus: str = policy.DEFAULT_BUS,
) -> DataFrame:
    """Build receipts for credit decisions. A missing limit is serialized as an explicit null."""
    detail = json_object(*CREDIT_DECISION_SCHEMA.names)
    envelope = _build_envelope(
        source, policy.CREDIT_DECISION_MADE, detail, bus, "submitted_at"
    )
    return _build_receipts(
        validate_credit_decisions(decisions), decisions.columns, envelope
    )


def build_enriched_receipts(
    enriched: DataFrame, bus: str = policy.DEFAULT_BUS
) -> DataFrame:
    """Build receipts for queue messages processed by ``enrich_trades`` with a run ID.

    The payload keeps every key of the message body and adds the instrument metadata, enrichment
    timestamp and run ID.
    """
    enrichment_fields = {
        "instrument_metadata": F.col("instrument_metadata"),
        "enrichment_timestamp": format_iso_timestamp("enrichment_timestamp"),
        "enrichment_run_id": F.col("enrichment_run_id"),
    }
    detail = upsert_json_fields(F.col("body"), Payload(), enrichment_fields)
    envelope = _build_envelope(
        policy.ENRICHMENT_SOURCE, policy.TRADE_ENRICHED, detail, bus, "received_at"
    )
    return enriched.withColumnRenamed("reason", "error").select(
        "batch_id",
        "record_no",
        "received_at",
        "message_id",
        _payload_if_rejected("body"),
        "error",
        envelope,
    )


def accepted_envelopes(receipts: DataFrame) -> DataFrame:
    """Return the envelopes of accepted records, flattened into columns."""
    return receipts.filter(F.col("error").isNull()).select("envelope.*")


def filter_rejected_records(receipts: DataFrame) -> DataFrame:
    """Return the receipts of records that failed validation."""
    return receipts.filter(F.col("error").isNotNull()).drop("envelope")


def merge_event_streams(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union envelope tables or streams from multiple producers without deduplicating."""
    for envelopes in others:
        first = first.unionByName(envelopes, allowMissingColumns=True)
    return first
