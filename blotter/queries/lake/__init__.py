"""Data lake ingestion and audit queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import utc_date
from blotter.operators import quality
from blotter.operators.retention import LAKE_POLICY, assign_retention_tiers
from blotter.plans import daily, lake
from blotter.queries.shared import AS_OF, create_run_database
from blotter.scratch import new_temp_path
from blotter.sources.tables import load_table


def land_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw payloads partitioned by domain and date, and return per-partition statistics."""
    events = load_table(spark, data_dir, "bus_events")
    landed = lake.land_raw_events(
        events, new_temp_path(spark, "raw-lake"), create_run_database(spark)
    )
    return landed.groupBy("domain", "year", "month", "day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("event_count"),
        F.coalesce(F.sum(F.octet_length("detail")), F.lit(0)).alias("payload_bytes"),
    )


def build_processed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw trade lines into the typed processed trades table."""
    lines = load_table(spark, data_dir, "trade_lines")
    processed = daily.store_processed_trades(
        lines, new_temp_path(spark, "processed"), create_run_database(spark)
    )
    return processed.select(
        "file_name",
        "line_no",
        "trade_id",
        "instrument",
        "trader_id",
        "direction",
        "quantity",
        "price",
        "event_time",
        "timestamp_iso",
        "trade_date",
        "error",
    )


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every line of the raw trade files to detect corruption and redeliveries."""
    return quality.audit_trade_files(load_table(spark, data_dir, "trade_lines"))


def deduplicate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lake to one row per trade and report conflicting versions."""
    trades = load_table(spark, data_dir, "raw_trades")
    return lake.write_deduplicated_trades(
        trades, new_temp_path(spark, "deduplicate")
    ).select(
        "trade_id",
        "instrument",
        "quantity",
        "price",
        "trader_id",
        F.col("timestamp").alias("trade_timestamp"),
        "direction",
        "landed_at",
        "copies",
        "versions",
    )


def landing_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trade ingestion latency against the 30-second SLO."""
    return quality.compute_ingestion_latency(load_table(spark, data_dir, "raw_trades"))


def lake_lifecycle_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage class and next transition date for each landing date's trades."""
    trades = load_table(spark, data_dir, "raw_trades")
    trades_by_date = trades.groupBy(utc_date("landed_at").alias("landing_date"))
    daily_counts = trades_by_date.agg(F.count("*").alias("row_count"))
    tiers = assign_retention_tiers(
        daily_counts, "landing_date", AS_OF.date(), LAKE_POLICY
    )
    return tiers.withColumnRenamed("tier", "storage_class")


def bus_to_lake_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land bus events, summarize and transform the trades, and rank February 2024's days in SQL."""
    events = load_table(spark, data_dir, "bus_events")
    target = new_temp_path(spark, "lake")
    return daily.bus_to_lake_reports(
        events, target, create_run_database(spark), 2024, 2
    ).select(
        "instrument",
        "trade_date",
        "trade_count",
        "total_volume",
        "avg_price",
        "volume_rank",
        "ranked_volume",
        "ranked_avg_price",
    )
