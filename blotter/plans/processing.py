"""Jobs that validate, route and enrich published events."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import folders, policy
from blotter.concurrency import run_concurrently
from blotter.functions.columns import compute_once, first_matching_label
from blotter.functions.payload import Payload, with_payload
from blotter.functions.times import format_iso_timestamp, parse_timestamp, utc_date
from blotter.operators import routing, validation
from blotter.operators.enrichment import (
    METADATA_FIELDS,
    enrich_trades,
    metadata_columns,
)
from blotter.operators.summaries import daily_volumes
from blotter.operators.trades import with_trade_date
from blotter.plans.publishing import (
    publish_events,
    get_published_envelopes,
    build_submission_receipts,
)
from blotter.schemas import (
    DATE,
    ENVELOPE_SCHEMA,
    TIMESTAMP,
    INSTRUMENT,
    STRING,
    TRADE_SCHEMA,
    record,
)
from blotter.scratch import materialize, scratch_scope
from blotter.sources.json_files import read_events
from blotter.sources.loads import LoadId, append_once, new_run_id, read_loads
from blotter.sources.tables import (
    build_date_filter,
    read_table,
    overwrite_table,
    write_summary,
    write_table,
)

HIGH_VALUE_ROUTE = "HIGH_VALUE"
STANDARD_ROUTE = "STANDARD"

BATCH_FEED_TEMPLATE = {"trade_id": "$.trade_id", "instrument": "$.instrument"}

VALIDATOR_DEAD_LETTERS = "dead-letters/validation"
STREAM_DEAD_LETTERS = "dead-letters/events"

_SIDE_OUTPUTS = {
    policy.DEAD_LETTER: (
        STREAM_DEAD_LETTERS,
        [*ENVELOPE_SCHEMA.names, *validation.VERDICT_COLUMNS],
    ),
    policy.FRAUD_REVIEW: (f"high-value/{policy.FRAUD_REVIEW}", ENVELOPE_SCHEMA.names),
    policy.ALERTS: (f"high-value/{policy.ALERTS}", ENVELOPE_SCHEMA.names),
}

_LANDED_TRADE_SCHEMA = record(
    record(event_id=STRING, published_at=TIMESTAMP, route=STRING),
    TRADE_SCHEMA,
    instrument_metadata=record(
        **{name: INSTRUMENT[name].dataType for name in METADATA_FIELDS}
    ),
    trade_date=DATE,
)


def validate_event_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Validate every envelope in a directory of JSON files, and return the stored results.

    Invalid events are written to ``dead-letters/validation`` with their validation results. Lines
    that cannot be parsed as envelopes are written to ``rejects/envelope-lines``.
    """
    is_envelope = F.col("corrupt_line").isNull()
    # Only invalid payloads are needed downstream, so null out the rest to keep the output small.
    validated = validation.validate_events(read_events(spark, source)).withColumn(
        "detail", F.when(validation.is_invalid(), F.col("detail"))
    )
    stored = overwrite_table(validated, f"{target}/verdicts")
    results = stored.filter(is_envelope).drop("corrupt_line")
    write_table(
        results.filter(validation.is_invalid()), f"{target}/{VALIDATOR_DEAD_LETTERS}"
    )
    corrupt_lines = stored.filter(~is_envelope).select("corrupt_line")
    write_table(corrupt_lines, f"{target}/rejects/envelope-lines")
    return results.select("event_id", *validation.VERDICT_COLUMNS)


def quarantine_events(envelopes: DataFrame, target: str) -> DataFrame:
    """Validate distinct trade events against the published contract, and return them all.

    Events are written to ``published/verdict=accepted`` or ``published/verdict=quarantine``.
    """
    validated = validation.enforce_published_contract(
        envelopes.select(*ENVELOPE_SCHEMA.names).distinct()
    )
    status = F.when(F.col("accepted"), "accepted").otherwise("quarantine")
    writer = validated.withColumn("verdict", status).write.partitionBy("verdict")
    writer.option("partitionOverwriteMode", "static").parquet(
        f"{target}/published", "overwrite"
    )
    return read_table(envelopes.sparkSession, f"{target}/published", validated.schema)


def deliver_to_targets(envelopes: DataFrame, target: str) -> DataFrame:
    """Write each routing target's envelopes to ``routed/target=<name>``, and return them all."""
    routed = routing.route_events(envelopes)
    path = f"{target}/routed"
    # There are few targets, so each task can write to every partition and no shuffle is needed.
    writer = routed.write.partitionBy("target").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite")
    return read_table(envelopes.sparkSession, path, routed.schema)


@scratch_scope()
def feed_batch_processing(
    envelopes: DataFrame,
    instruments: DataFrame,
    target: str,
    minimum: int = 10_000,
    group_size: int = 100,
    template: Mapping[str, str] = BATCH_FEED_TEMPLATE,
) -> DataFrame:
    """Reshape, enrich and write trades with a notional above ``minimum`` in numbered groups."""
    trade = Payload()
    eligible_trades = (
        with_payload(envelopes.filter(F.col("detail_type") == policy.TRADE_EXECUTED))
        .transform(compute_once, "valuable", routing.notional_exceeds(trade, minimum))
        .filter("valuable")
    )
    records = routing.reshape_events(eligible_trades, template).select(
        "event_id",
        "published_at",
        utc_date("published_at").alias("event_date"),
        trade["instrument"].string.alias("instrument"),
        trade["timestamp"].string.alias("timestamp"),
        F.struct(*template).alias("record"),
    )
    grouped = routing.group_events(materialize(records.distinct()), group_size)
    feed = (
        enrich_trades(grouped, instruments)
        .withColumn("event_time", parse_timestamp("timestamp"))
        .select(
            "event_id",
            "event_date",
            "group_no",
            "published_at",
            "record.*",
            F.col("instrument_metadata").alias("enriched_data"),
            format_iso_timestamp("event_time").alias("timestamp_iso"),
        )
    )
    return overwrite_table(
        feed, f"{target}/batch-feed", ["event_date"], ["published_at", "event_id"]
    )


def _landed_trades_path(target: str) -> str:
    return f"{target}/processed/landed-trades"


def read_landed_trades(spark: SparkSession, target: str) -> DataFrame:
    """Read the enriched trades written by ``process_events`` under ``target``."""
    return read_loads(spark, _landed_trades_path(target), _LANDED_TRADE_SCHEMA)


@scratch_scope()
def process_events(
    envelopes: DataFrame, instruments: DataFrame, target: str, load: LoadId
) -> None:
    """Validate, route, enrich and land one load of events.

    Writes are idempotent per load. Side outputs that already exist skip empty loads.
    """

    def is_routed_to(target_name: str) -> Column:
        return F.array_contains("targets", target_name)

    trade_events = with_payload(
        envelopes.filter(F.col("detail_type") == policy.TRADE_EXECUTED)
    )
    routes = {
        HIGH_VALUE_ROUTE: is_routed_to(policy.FRAUD_REVIEW),
        STANDARD_ROUTE: is_routed_to(policy.BATCH),
    }
    # Standard trades are stored as typed columns, so their raw payload is not needed.
    decoded = (
        routing.with_targets(trade_events)
        .withColumn("detail", F.when(~is_routed_to(policy.BATCH), F.col("detail")))
        .select(
            *ENVELOPE_SCHEMA.names,
            *validation.VERDICT_COLUMNS,
            "targets",
            first_matching_label(routes).alias("route"),
            *Payload().decode(TRADE_SCHEMA),
        )
    )
    spark = envelopes.sparkSession
    routed = materialize(decoded)

    def write_trades() -> None:
        trades = with_trade_date(routed.filter(F.col("route").isNotNull()))
        enriched = enrich_trades(trades, instruments).select(
            *_LANDED_TRADE_SCHEMA.names
        )
        append_once(enriched, _landed_trades_path(target), load, ["trade_date"])

    def write_side_output(target_name: str) -> None:
        folder, columns = _SIDE_OUTPUTS[target_name]
        events = routed.filter(is_routed_to(target_name)).select(*columns)
        path = f"{target}/{folder}"
        if not (folders.exists(spark, path) and events.isEmpty()):
            append_once(events, path, load)

    run_concurrently(
        spark,
        write_trades,
        *(partial(write_side_output, name) for name in _SIDE_OUTPUTS),
    )


@scratch_scope()
def submissions_to_summary(
    submissions: DataFrame,
    instruments: DataFrame,
    target: str,
    run_id: str | None = None,
) -> DataFrame:
    """Publish, validate, route and enrich submitted trades, and summarize the standard ones.

    Every submission is rejected, dead-lettered, routed as high-value or included in the summary.
    Date partitions affected by this run are recomputed, including trades from earlier runs.
    """
    spark = submissions.sparkSession
    run_id = run_id or new_run_id()
    receipts = publish_events(build_submission_receipts(submissions), target, run_id)
    process_events(get_published_envelopes(receipts), instruments, target, run_id)

    new_trades = read_loads(
        spark, _landed_trades_path(target), _LANDED_TRADE_SCHEMA, only=[run_id]
    )
    standard_trades = read_landed_trades(spark, target).filter(
        F.col("route") == STANDARD_ROUTE
    )
    volumes = daily_volumes(
        standard_trades.filter(build_date_filter(new_trades, "trade_date"))
    )
    group_keys = ["instrument", "trade_date"]
    summary = enrich_trades(volumes, instruments).select(
        *group_keys,
        *metadata_columns("sector", "currency"),
        *volumes.drop(*group_keys).columns,
    )
    path = write_summary(summary, target, "standard-trade-summary", scope="partitions")
    return read_table(spark, path, summary.schema)
