"""Daily batch jobs over raw trades from JSON files or landed payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.concurrency import run_concurrently
from blotter.operators import summaries
from blotter.operators.keyed import lookup_join
from blotter.operators.trades import (
    BLANK_LINE,
    MALFORMED_LINE,
    TRADE_LINE,
    normalize_trades,
    parse_trade_lines,
)
from blotter.plans.lake import land_raw_events, raw_path
from blotter.scratch import materialize, scratch_scope
from blotter.sources.json_files import read_raw_trades, read_trade_lines
from blotter.sources.tables import (
    register_date_partitions,
    register_table,
    summary_path,
    write_summary,
    write_table,
)

INSTRUMENT_SUMMARY = "trade-aggregations"
TRADER_METRICS = "trader-metrics"

TOP_DAYS_OF_MONTH_SQL = """
WITH top_days AS (
    SELECT instrument, trade_date, month, sum(quantity) AS ranked_volume,
        CAST(sum(price) AS DOUBLE) / count(price) AS ranked_avg_price
    FROM IDENTIFIER(:trades)
    WHERE year = :year AND month = :month AND price > 100
    GROUP BY instrument, trade_date, month
    ORDER BY ranked_volume DESC NULLS LAST, instrument NULLS LAST, trade_date
    LIMIT 100
)
SELECT instrument, trade_date, row_number() OVER ranking AS volume_rank,
    ranked_volume, ranked_avg_price
FROM top_days
WINDOW ranking AS (
    PARTITION BY month ORDER BY ranked_volume DESC NULLS LAST, instrument NULLS LAST, trade_date
)
"""


def preaggregate_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into partial trade aggregates and malformed lines.

    Each malformed line passes through the aggregation as its own group, so the input is read and
    parsed once and only the small result is materialized for downstream outputs.
    """
    line_kind = F.col("line_kind")
    reject = F.col("reject")
    line_struct = F.struct(
        "file_name", "line_text", F.monotonically_increasing_id().alias("position")
    )
    flagged_lines = lines.withColumns(
        {
            "reject": F.when(line_kind == MALFORMED_LINE, line_struct),
            "is_blank": line_kind == BLANK_LINE,
        }
    )
    aggregates = materialize(
        summaries.preaggregate_trades(flagged_lines, also_by=["reject", "is_blank"])
    )
    trade_aggregates = aggregates.filter(reject.isNull() & ~F.col("is_blank")).drop(
        "reject", "is_blank"
    )
    return trade_aggregates, aggregates.filter(reject.isNotNull()).select(
        "reject.file_name", "reject.line_text"
    )


def register_summary(
    spark: SparkSession,
    target: str,
    schema: StructType,
    database: str,
    changed_dates: DataFrame | None = None,
) -> DataFrame:
    """Make the stored instrument summary queryable as ``trade_aggregations``.

    If it is registered already, and only the dates in ``changed`` are new, just those are added.
    """
    table_name = "trade_aggregations"
    qualified_name = f"`{database}`.trade_aggregations"
    if changed_dates is None or not spark.catalog.tableExists(qualified_name):
        path = summary_path(target, INSTRUMENT_SUMMARY)
        return register_table(spark, path, schema, ["trade_date"], database, table_name)
    register_date_partitions(changed_dates, "trade_date", database, table_name)
    spark.catalog.refreshTable(qualified_name)
    return spark.table(qualified_name)


@scratch_scope()
def run_daily_batch(
    spark: SparkSession, source: str, target: str, database: str
) -> DataFrame:
    """Aggregate all trades in ``source`` by instrument and by trader, overwriting earlier output.

    ``source`` is a directory of JSON files or the trade directory written by ``land_raw_events``.
    Returns the instrument summary, which is registered as ``trade_aggregations``.
    """
    trade_aggregates, rejects = preaggregate_lines(read_raw_trades(spark, source))
    summary = summaries.add_processing_time(
        summaries.rollup_instrument_summary(trade_aggregates)
    )
    run_concurrently(
        spark,
        lambda: write_summary(summary, target, INSTRUMENT_SUMMARY),
        lambda: write_summary(
            summaries.rollup_activity(trade_aggregates), target, TRADER_METRICS
        ),
        lambda: write_table(rejects, f"{target}/rejects/trade-lines"),
    )
    return register_summary(spark, target, summary.schema, database)


def store_processed_trades(lines: DataFrame, target: str, database: str) -> DataFrame:
    """Parse JSON lines into typed trades, then write, register and return ``processed_trades``.

    ``timestamp`` is the parsed trade time and ``timestamp_text`` is the original string. The
    table is partitioned by the ``year`` and ``month`` of ``trade_date``, then by ``trade_date``.
    """
    # Parsing the lines twice is cheaper than materializing them between the two writes.
    parsed = parse_trade_lines(lines)
    line_kind = F.col("line_kind")
    rejects = parsed.filter(line_kind == MALFORMED_LINE).select(*lines.columns)
    write_table(rejects, f"{target}/rejects/processed-trades")
    normalized = normalize_trades(
        parsed.filter(line_kind == TRADE_LINE).drop("line_text", "line_kind")
    )
    trades = normalized.withColumnRenamed("timestamp", "timestamp_text").withColumns(
        {
            "timestamp": F.col("event_time"),
            "year": F.year("trade_date"),
            "month": F.month("trade_date"),
        }
    )
    path = summary_path(target, "trades")
    partition_cols = ["year", "month", "trade_date"]
    write_table(trades, path, partition_cols)
    return register_table(
        lines.sparkSession,
        path,
        trades.schema,
        partition_cols,
        database,
        "processed_trades",
    )


def build_processed_trades(
    spark: SparkSession, source: str, target: str, database: str
) -> DataFrame:
    """Build the ``processed_trades`` table from the JSON files or landed payloads in ``source``."""
    return store_processed_trades(read_trade_lines(spark, source), target, database)


def top_days_of_month(
    spark: SparkSession, database: str, year: int, month: int
) -> DataFrame:
    """Rank the month's top 100 (instrument, date) pairs by volume of trades priced above 100.

    This is the analysts' monthly query on ``processed_trades``. It scans only that month's
    partitions.
    """
    query_params = {
        "trades": f"`{database}`.processed_trades",
        "year": year,
        "month": month,
    }
    return spark.sql(TOP_DAYS_OF_MONTH_SQL, query_params)


def bus_to_lake_reports(
    envelopes: DataFrame, target: str, database: str, year: int, month: int
) -> DataFrame:
    """Land the events, summarize and transform the landed trades, and rank one month's days.

    Returns the stored instrument summary, joined with the ranks of the month's top days.
    """
    spark = envelopes.sparkSession
    raw_trades_path = raw_path(target, "trades")
    land_raw_events(envelopes, target, database)
    summary = run_daily_batch(spark, raw_trades_path, target, database)
    build_processed_trades(spark, raw_trades_path, target, database)
    top_days = top_days_of_month(spark, database, year, month)
    return lookup_join(summary, top_days, ["instrument", "trade_date"])
