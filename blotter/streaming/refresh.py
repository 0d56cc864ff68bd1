"""Incremental version of the daily batch job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from blotter import folders
from blotter.operators.summaries import (
    rollup_activity,
    rollup_instrument_summary,
    add_processing_time,
)
from blotter.operators.trades import parse_trade_lines
from blotter.plans.daily import (
    INSTRUMENT_SUMMARY,
    TRADER_METRICS,
    register_summary,
    preaggregate_lines,
)
from blotter.schemas import AMOUNT, DATE, LONG, STRING, VOLUME, record
from blotter.sources.journal import DayJournal
from blotter.sources.json_files import scan_trade_lines
from blotter.sources.loads import append_once
from blotter.sources.tables import (
    create_empty_df,
    read_table,
    summary_path,
    write_summary,
)
from blotter.streaming.runner import Pace, file_stream_reader, start_stream

_JOURNAL_DIR = "journals/tallies"

_REFRESHED_SUMMARY_SCHEMA = record(
    instrument=STRING,
    trade_date=DATE,
    total_volume=VOLUME,
    avg_price=DoubleType(),
    high_price=AMOUNT,
    low_price=AMOUNT,
    trade_count=LONG,
    buy_volume=VOLUME,
    sell_volume=VOLUME,
    last_run=IntegerType(),
)


def read_refreshed_summary(spark: SparkSession, target: str) -> DataFrame:
    """Read the daily instrument summary maintained by ``refresh_summaries``."""
    path = summary_path(target, INSTRUMENT_SUMMARY)
    if not folders.exists(spark, path):
        return create_empty_df(spark, _REFRESHED_SUMMARY_SCHEMA)
    return read_table(spark, path, _REFRESHED_SUMMARY_SCHEMA)


def refresh_summaries(
    spark: SparkSession,
    source: str,
    target: str,
    run_no: int | None = None,
    database: str | None = None,
    pace: Pace = Pace(),
) -> None:
    """Process new trade files in ``source`` and recompute the affected date partitions.

    ``source`` contains JSON files, or is the trade directory written by ``land_raw_events``.
    Each micro-batch is pre-aggregated once and the result is persisted. Affected dates are then
    recomputed from all their partial aggregates, so late trades update past dates and no file is
    read twice. Recomputed rows get ``run_no`` as their ``last_run``, defaulting to the 1-based
    batch number. If ``database`` is set, the instrument summary is kept registered there as
    ``trade_aggregations``.
    """

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        partial_aggs, rejects = preaggregate_lines(parse_trade_lines(lines))
        append_once(rejects, f"{target}/rejects/new-trade-lines", batch_id)
        journal = DayJournal(
            spark, f"{target}/{_JOURNAL_DIR}", partial_aggs.schema, "trade_date"
        )
        journal.record(partial_aggs, batch_id)
        affected_date_aggs = journal.days_of(partial_aggs)
        last_run = F.lit(batch_id + 1 if run_no is None else run_no).cast("int")
        metrics = rollup_activity(affected_date_aggs).withColumn("last_run", last_run)
        write_summary(metrics, target, TRADER_METRICS, scope="partitions")
        summary = rollup_instrument_summary(affected_date_aggs).withColumn(
            "last_run", last_run
        )
        timestamped_summary = add_processing_time(summary)
        write_summary(
            timestamped_summary, target, INSTRUMENT_SUMMARY, scope="partitions"
        )
        if database is not None:
            register_summary(
                spark,
                target,
                timestamped_summary.schema,
                database,
                partial_aggs if batch_id else None,
            )

    new_lines = scan_trade_lines(spark, file_stream_reader(spark, pace), source)
    start_stream(
        new_lines, process_batch, target, _JOURNAL_DIR, pace
    ).awaitTermination()
