"""Explicit schemas for the platform's records and tables. Schemas are never inferred from input."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(18, 4)
VOLUME = DecimalType(28, 4)


def record(*parents: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``parents`` followed by ``fields``."""
    inherited = [field for parent in parents for field in parent]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


TRADE_SCHEMA = record(
    trade_id=STRING,
    instrument=STRING,
    quantity=AMOUNT,
    price=AMOUNT,
    trader_id=STRING,
    timestamp=STRING,
    direction=STRING,
    exchange=STRING,
    correlation_id=STRING,
)

LAKE_TRADE_SCHEMA = record(TRADE_SCHEMA, landed_at=TIMESTAMP)

TRADE_LINE_SCHEMA = record(
    file_name=STRING, line_no=LONG, landed_at=TIMESTAMP, line_text=STRING
)

SUBMISSION_SCHEMA = record(
    call_id=LONG,
    item_no=LONG,
    is_batch=BooleanType(),
    submitted_at=TIMESTAMP,
    correlation_id=STRING,
    payload=STRING,
)

CREDIT_DECISION_SCHEMA = record(
    application_id=STRING,
    customer_id=STRING,
    credit_score=IntegerType(),
    decision=STRING,
    credit_limit=DecimalType(18, 2),
    timestamp=STRING,
    risk_category=STRING,
    correlation_id=STRING,
)

ENVELOPE_SCHEMA = record(
    event_id=STRING,
    source=STRING,
    detail_type=STRING,
    detail=STRING,
    event_bus=STRING,
    resources=ArrayType(STRING),
    published_at=TIMESTAMP,
)

QUEUE_BATCH_SCHEMA = record(
    batch_id=LONG,
    received_at=TIMESTAMP,
    records=ArrayType(record(message_id=STRING, body=STRING)),
)

DELIVERY_ATTEMPT_SCHEMA = record(
    event_id=STRING,
    attempted_at=TIMESTAMP,
    succeeded=BooleanType(),
    latency_ms=DoubleType(),
    error_code=STRING,
)

SERVING_KEY_SCHEMA = record(instrument=STRING, epoch_ms=LONG)

SERVING_VALUES_SCHEMA = record(
    trade_id=STRING,
    quantity=AMOUNT,
    price=AMOUNT,
    trader_id=STRING,
    processing_status=STRING,
)

SERVING_WRITE_SCHEMA = record(
    record(seq_no=LONG, logged_at=TIMESTAMP, is_delete=BooleanType()),
    SERVING_KEY_SCHEMA,
    SERVING_VALUES_SCHEMA,
)

INSTRUMENT = record(
    instrument_code=STRING,
    sector=STRING,
    currency=STRING,
    exchange=STRING,
    industry=STRING,
    market_cap=DecimalType(24, 2),
    last_updated=TIMESTAMP,
)

TRADER = record(
    trader_id=STRING,
    name=STRING,
    team=STRING,
    authorization_level=IntegerType(),
    max_trade_limit=DecimalType(18, 2),
    bank=STRING,
)

FRAUD_REVIEW_SCHEMA = record(
    review_id=LONG, trade_id=STRING, reviewed_at=TIMESTAMP, is_fraud=BooleanType()
)

TABLE_SCHEMAS = {
    "raw_trades": LAKE_TRADE_SCHEMA,
    "trade_lines": TRADE_LINE_SCHEMA,
    "trade_submissions": SUBMISSION_SCHEMA,
    "credit_decisions": record(CREDIT_DECISION_SCHEMA, submitted_at=TIMESTAMP),
    "bus_events": ENVELOPE_SCHEMA,
    "queue_batches": QUEUE_BATCH_SCHEMA,
    "delivery_attempts": DELIVERY_ATTEMPT_SCHEMA,
    "serving_writes": SERVING_WRITE_SCHEMA,
    "instruments": INSTRUMENT,
    "instrument_updates": record(record(update_id=LONG), INSTRUMENT),
    "traders": TRADER,
    "fraud_reviews": FRAUD_REVIEW_SCHEMA,
}
