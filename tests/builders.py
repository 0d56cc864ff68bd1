"""Test data builders. All trades, people and numbers are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from blotter.schemas import TABLE_SCHEMAS
from tests.comparison import records

ABSENT = object()
NOON = datetime(2024, 3, 12, 12, tzinfo=UTC)


def at(seconds: float = 0, days: int = 0) -> datetime:
    """Return a timestamp offset from noon UTC on 12 March 2024."""
    return NOON + timedelta(days=days, seconds=seconds)


def plain(timestamp: datetime) -> datetime:
    """Drop the time zone to match the naive timestamps returned by ``records``."""
    return timestamp.replace(tzinfo=None)


def trade(**overrides) -> dict:
    """Build a trade whose defaults satisfy all contracts. Pass ABSENT to omit a field."""
    defaults = {
        "trade_id": "TRD0000000042",
        "instrument": "OAK",
        "quantity": 40,
        "price": 12.5,
        "trader_id": "TRD007",
        "timestamp": "2024-03-12T12:00:00Z",
        "direction": "BUY",
        "exchange": "NORTH",
    }
    return {
        key: value
        for key, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def trade_json(**overrides) -> str:
    return json.dumps(trade(**overrides))


def lake_trade(**overrides) -> dict:
    return trade(**{"landed_at": NOON} | overrides)


def envelope(event_id: str, detail=ABSENT, **overrides) -> dict:
    return {
        "event_id": event_id,
        "source": "investment.trading",
        "detail_type": "TradeExecuted",
        "detail": trade_json() if detail is ABSENT else detail,
        "event_bus": "main-bus",
        "resources": [],
        "published_at": NOON,
    } | overrides


def submission(call_id: int, payload: str | None, **overrides) -> dict:
    row = {"call_id": call_id, "item_no": 0, "is_batch": False, "submitted_at": NOON}
    return row | {"payload": payload} | overrides


def decision(**overrides) -> dict:
    return {
        "application_id": "APP1",
        "customer_id": "CUST1",
        "credit_score": 700,
        "decision": "APPROVED",
        "credit_limit": 5000,
        "risk_category": "LOW",
        "submitted_at": NOON,
    } | overrides


def attempt(
    event_id: str, seconds: float, succeeded: bool = False, **overrides
) -> dict:
    return {
        "event_id": event_id,
        "attempted_at": at(seconds),
        "succeeded": succeeded,
    } | overrides


def write(seq_no: int, price=None, **overrides) -> dict:
    """Build a put record with the given price, or a delete record if the price is None."""
    key = {"instrument": "OAK", "epoch_ms": int(NOON.timestamp() * 1000)}
    row = {
        "seq_no": seq_no,
        "logged_at": NOON,
        "is_delete": price is None,
        "price": price,
    }
    return row | key | overrides


def instrument(code: str = "OAK", **overrides) -> dict:
    row = {
        "instrument_code": code,
        "sector": "Timber",
        "currency": "EUR",
        "exchange": "SOUTH",
    }
    return row | overrides


def queue_batch(batch_id: int, *bodies: str | None) -> dict:
    messages = [{"message_id": f"m{n}", "body": body} for n, body in enumerate(bodies)]
    return {"batch_id": batch_id, "received_at": NOON, "records": messages}


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }

    def coerce(name, value):
        return (
            Decimal(str(value))
            if name in decimal_columns and value is not None
            else value
        )

    typed_rows = [
        {name: coerce(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Missing fields are null."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS[name], rows), TABLE_SCHEMAS[name]
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(make_arrow_table(schema, row_dicts), schema)


def write_parquet_file(directory: Path, name: str, rows: list[dict]) -> str:
    """Write the rows to a new Parquet part file and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    index = len(list(directory.iterdir()))
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[name], rows), directory / f"part-{index}.parquet"
    )
    return str(directory)


def write_text_file(directory: Path, filename: str, *lines: str) -> str:
    """Write the lines to a text file and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / filename).write_text("".join(f"{line}\n" for line in lines))
    return str(directory)


def list_data_files(directory: str) -> set[str]:
    """Return the relative paths of all Parquet files. Rewritten files get new names."""
    return {
        str(file.relative_to(directory)) for file in Path(directory).rglob("*.parquet")
    }


def stop(*arguments, **options):
    """Raise an error. Patch this over a job step to simulate a failure at that step."""
    raise RuntimeError("stopped by the test")


def values(df: DataFrame, *columns) -> list:
    """Collect one column as scalars or several as tuples, sorted with nulls first."""
    selected_df = df.select(*columns).toDF(*[f"c{n}" for n in range(len(columns))])
    rows = [tuple(row.values()) for row in records(selected_df)]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_column(df: DataFrame, column) -> list:
    """Collect one column in row order. Assumes the DataFrame has not been shuffled."""
    return [row["value"] for row in records(df.select(column).toDF("value"))]
