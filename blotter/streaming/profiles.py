"""Maintain each customer's current profile from partial updates on the event bus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from blotter.functions.payload import Payload, with_payload
from blotter.operators.archive import EVENT_ORDER
from blotter.policy import CUSTOMER_UPDATED
from blotter.schemas import ENVELOPE_SCHEMA, TIMESTAMP, LONG, STRING, record
from blotter.sources.keyed import KeyedTable
from blotter.streaming.deduplication import drop_redeliveries
from blotter.streaming.runner import Pace, start_stateful_stream, read_table_stream

_PROFILES_DIR = "live/customer-profiles"

_PROFILE_SCHEMA = record(
    **dict.fromkeys(
        ["customer_id", "channel", "phone", "street", "town", "address_text"], STRING
    ),
    consent=BooleanType(),
    update_count=LONG,
    updated_at=TIMESTAMP,
)


def build_customer_profiles(envelopes: DataFrame) -> DataFrame:
    """Build each customer's profile from batch or streaming events, which may be out of order.

    Each field takes its value from the latest update that contains it; a null or a value of the
    wrong type clears it. An address is either an object with street and town or a string, and
    setting one form replaces the other.
    """
    payload, address = Payload(), Payload()["address"]
    columns_by_key = {
        "channel": {"channel": payload["channel"].string},
        "phone": {"phone": payload["phone"].string},
        "address": {
            "street": address["street"].string,
            "town": address["town"].string,
            "address_text": address.string,
        },
        "consent": {"consent": payload["consent"].boolean},
    }
    field_updates = [
        F.when(
            payload[key].present,
            F.struct(
                *EVENT_ORDER, *[value.alias(name) for name, value in columns.items()]
            ),
        ).alias(key)
        for key, columns in columns_by_key.items()
    ]
    events = with_payload(
        envelopes.filter(F.col("detail_type") == CUSTOMER_UPDATED)
    ).select(
        payload["customer_id"].identifier.alias("customer_id"),
        *EVENT_ORDER,
        *field_updates,
    )
    latest_updates = (
        drop_redeliveries(events.dropna(subset="customer_id"))
        .groupBy("customer_id")
        .agg(
            *[F.max(key).alias(key) for key in columns_by_key],
            F.count("*").alias("update_count"),
            F.max("published_at").alias("updated_at"),
        )
    )
    profile_columns = [
        f"{key}.{name}" for key, columns in columns_by_key.items() for name in columns
    ]
    return latest_updates.select(
        "customer_id", *profile_columns, "update_count", "updated_at"
    )


def customer_profile_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the output table of ``stream_customer_profiles``."""
    return KeyedTable(
        spark, f"{target}/{_PROFILES_DIR}", _PROFILE_SCHEMA, ["customer_id"]
    )


def stream_customer_profiles(
    spark: SparkSession, source: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that upserts customer profiles, handling late and duplicate updates."""
    profiles = build_customer_profiles(
        read_table_stream(spark, source, ENVELOPE_SCHEMA, pace)
    )
    table = customer_profile_table(spark, target)
    return start_stateful_stream(profiles, table.upsert, target, _PROFILES_DIR, pace)
