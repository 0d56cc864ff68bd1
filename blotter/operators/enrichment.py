"""Parse queue batches and enrich trades with instrument and trader reference data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label
from blotter.functions.money import notional
from blotter.functions.payload import PARSED, Payload, with_parsed_json
from blotter.functions.text import is_non_empty
from blotter.operators.keyed import lookup_join
from blotter.operators.ordering import add_preceding_aggregates
from blotter.operators.trades import filter_valid_event_times
from blotter.policy import METADATA_DEFAULTS

METADATA_FIELDS = ["sector", "currency", "exchange", "market_cap", "industry"]


def _parse_messages(batches: DataFrame, exploded_records: Column) -> DataFrame:
    body = Payload()
    rejection_reasons = {
        "UNPARSABLE": ~body.present,
        "NOT_OBJECT": ~body.is_a("object"),
        "NO_INSTRUMENT": body["instrument"].identifier.isNull(),
    }
    records = batches.select(
        "batch_id", "received_at", exploded_records.alias("record_no", "record")
    )
    messages = records.select("*", "record.message_id", "record.body").drop("record")
    return with_parsed_json(messages, "body").withColumns(
        {
            "trade_id": body["trade_id"].string,
            "instrument": body["instrument"].identifier,
            "reason": first_matching_label(rejection_reasons),
        }
    )


def read_queue_batches(batches: DataFrame) -> DataFrame:
    """Explode queue batches into one row per message and parse each JSON body.

    ``reason`` holds the rejection reason, or null if the message can be enriched. An instrument
    missing from the reference data does not cause a rejection.
    """
    return _parse_messages(batches, F.posexplode("records"))


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages from ``read_queue_batches`` that cannot be enriched."""
    return messages.filter(F.col("reason").isNotNull()).drop(PARSED, "instrument")


def enrichment_counts(batches: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count received, enriched, failed and defaulted (unknown instrument) messages per batch."""
    messages = enrich_trades(
        _parse_messages(batches, F.posexplode_outer("records")), instruments
    )
    received_count = F.count("record_no")
    enriched_count = F.count("instrument")
    return messages.groupBy("batch_id").agg(
        received_count.alias("received"),
        enriched_count.alias("enriched"),
        (received_count - enriched_count).alias("failed"),
        F.count_if(F.col("instrument").isNotNull() & ~F.col("matched")).alias(
            "defaulted"
        ),
    )


def _join_instruments(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    instrument_lookup = instruments.filter(F.col("instrument_code").isNotNull()).select(
        F.col("instrument_code").alias("instrument"),
        F.struct(*METADATA_FIELDS).alias("_item"),
    )
    return lookup_join(trades, instrument_lookup, ["instrument"])


def _metadata(raw_metadata: Column) -> Column:
    defaults = {name: F.lit(METADATA_DEFAULTS.get(name)) for name in METADATA_FIELDS}
    return F.struct(
        *[
            F.coalesce(raw_metadata[name], defaults[name]).alias(name)
            for name in defaults
        ]
    )


def metadata_columns(*names: str, struct: str = "instrument_metadata") -> list[Column]:
    """Flatten metadata fields into columns; ``listing_exchange`` reads the ``exchange`` field."""
    return [F.col(struct)[name.removeprefix("listing_")].alias(name) for name in names]


def enrich_trades(
    trades: DataFrame,
    instruments: DataFrame,
    run_id: str | None = None,
    now: Column | None = None,
) -> DataFrame:
    """Add or overwrite ``instrument_metadata`` and flag known instruments as ``matched``.

    Sector, currency and exchange have defaults, so an unknown instrument does not block a trade.
    If ``run_id`` is given, also add ``enrichment_run_id`` and ``enrichment_timestamp``.
    """
    raw_metadata = F.col("_item")
    new_columns = {
        "instrument_metadata": _metadata(raw_metadata),
        "matched": raw_metadata.isNotNull(),
    }
    if run_id is not None:
        new_columns["enrichment_timestamp"] = (
            F.current_timestamp() if now is None else now
        )
        new_columns["enrichment_run_id"] = F.lit(run_id)
    return _join_instruments(trades, instruments).withColumns(new_columns).drop("_item")


def enrich_as_of_trade_time(
    trades: DataFrame, instruments: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add ``instrument_metadata`` and its ``update_id`` as of each trade's event time.

    Trades before an instrument's first update fall back to its row in ``instruments``. The as-of
    join unions trades with updates and forward-fills the latest update, which avoids joining each
    trade to every update of its instrument. Trades without an instrument or a parsable timestamp
    are dropped.
    """
    valid_trades = filter_valid_event_times(trades.filter(is_non_empty("instrument")))
    update_events = updates.filter(F.col("last_updated").isNotNull()).select(
        F.col("instrument_code").alias("instrument"),
        F.col("last_updated").alias("event_time"),
        F.lit(False).alias("_is_trade"),
        F.col("update_id").alias("_update_id"),
        F.struct("update_id", F.struct(*METADATA_FIELDS).alias("item")).alias(
            "_update"
        ),
    )
    timeline = add_preceding_aggregates(
        valid_trades.withColumn("_is_trade", F.lit(True)).unionByName(
            update_events, allowMissingColumns=True
        ),
        ["instrument"],
        ["event_time", "_is_trade", "_update_id"],
        latest={"_in_force": F.col("_update")},
    )
    metadata = _metadata(F.coalesce("_in_force.item", "_item")).alias(
        "instrument_metadata"
    )
    return _join_instruments(timeline.filter("_is_trade"), instruments).select(
        *valid_trades.columns, "_in_force.update_id", metadata
    )


def enrich_with_traders(trades: DataFrame, traders: DataFrame) -> DataFrame:
    """Add trader details and ``over_limit``, which is null if the notional or limit is unknown."""
    return with_trader_details(trades, traders).withColumn(
        "over_limit", notional() > F.col("max_trade_limit")
    )


def with_trader_details(df: DataFrame, traders: DataFrame) -> DataFrame:
    """Left join trader details on ``trader_id``, leaving them null for unknown traders."""
    trader_lookup = traders.filter(F.col("trader_id").isNotNull()).withColumnRenamed(
        "name", "trader_name"
    )
    return lookup_join(df, trader_lookup, ["trader_id"])
