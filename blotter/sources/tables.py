"""Parquet table helpers for explicit-schema reads, partitioned writes and catalog registration."""

import logging
import secrets
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter import folders
from blotter.schemas import TABLE_SCHEMAS

OverwriteScope = Literal["all", "partitions"]

_MAX_FILE_NAME_BYTES = 255
_OVERWRITE_MODES = {"all": "static", "partitions": "dynamic"}

logger = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table by its name in ``schemas.TABLE_SCHEMAS``."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the schema's types and column order, including partition columns."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).filter(F.lit(False))


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if the path does not exist."""
    if not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    return read_table(spark, path, schema)


def table_writer(
    df: DataFrame, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a Parquet writer that produces a few well-sized files per partition.

    Rebalancing colocates each partition's rows so that not every task writes to every directory.
    It also splits skewed partitions so that a high-volume day is not written by a single task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    return df.write.format("parquet").partitionBy(*partition_by)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    scope: OverwriteScope = "all",
) -> None:
    """Overwrite the whole table or only the partitions in ``df``, depending on ``scope``."""
    writer = table_writer(df, partition_by, sort_by).mode("overwrite")
    writer.option("partitionOverwriteMode", _OVERWRITE_MODES[scope]).save(path)
    logger.info("wrote %s", path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the table.

    The attempt ID is randomized because the default would also commit files left by a killed job.
    """
    writer = table_writer(df, partition_by).mode("append")
    writer.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    ).save(path)
    logger.info("appended to %s", path)


def append_missing(
    df: DataFrame, path: str, keys: Sequence[str], date_column: str | None = None
) -> None:
    """Append the rows whose keys are not already in the table.

    If ``date_column`` is given, only the date partitions present in ``df`` are scanned.
    """
    existing_df = read_if_exists(df.sparkSession, path, df.schema)
    if date_column:
        existing_df = existing_df.filter(build_date_filter(df, date_column))
    missing_df = df.join(existing_df.select(*keys), list(keys), "left_anti").select(
        *df.columns
    )
    append_table(missing_df, path, [date_column] if date_column else [])


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table with ``df`` and read it back."""
    write_table(df, path, partition_by, sort_by)
    return read_table(df.sparkSession, path, df.schema)


def is_valid_partition_value(column: str) -> Column:
    """Check that the value fits in a partition directory name; escaped characters take 3 bytes."""
    escape_count = F.regexp_count(column, F.lit(r"""[\p{Cntrl}"#%'*/:=?\\{\[\]^]"""))
    return F.zeroifnull(
        F.octet_length(column) + 2 * escape_count
    ) < _MAX_FILE_NAME_BYTES - len(column)


def write_reports(reports: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite a table that has one row per partition.

    The file count dominates the cost, so the write is parallelized even though the data is small.
    """
    num_tasks = reports.sparkSession.sparkContext.defaultParallelism
    writer = reports.repartition(num_tasks, *partition_by).write.partitionBy(
        *partition_by
    )
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")
    logger.info("wrote %s", path)


def summary_path(target: str, name: str) -> str:
    """Return the path of the named summary under a job's target directory."""
    return f"{target}/processed/{name}"


def write_summary(
    summary: DataFrame, target: str, name: str, scope: OverwriteScope = "all"
) -> str:
    """Write ``processed/<name>`` partitioned by ``trade_date``, and return its path."""
    path = summary_path(target, name)
    write_table(summary, path, ["trade_date"], scope=scope)
    return path


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def register_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    database: str,
    table: str,
) -> DataFrame:
    """Register the files at ``path`` as ``database.table`` and recover all partitions.

    The table is external, so re-registering it only updates the catalog, never the data files.
    """
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; replacing it would delete its data"
            )
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION {to_sql_literal(path)}"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*schema.names)


def register_date_partitions(
    df: DataFrame, column: str, database: str, table: str
) -> None:
    """Add the date partitions in ``df`` to the catalog without listing other partitions."""
    spark = df.sparkSession
    name = f"`{database}`.`{table}`"
    dates = [
        row[0] for row in df.select(F.col(column).cast("string")).distinct().collect()
    ]
    if dates:
        values = ("NULL" if date is None else to_sql_literal(date) for date in dates)
        partitions = " ".join(f"PARTITION ({column} = {value})" for value in values)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")


def build_date_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate matching the dates present in ``df``, including null.

    The dates are inlined as literals to enable static partition pruning.
    Calendar dates have low cardinality, so they are safe to collect.
    """
    dates = {row[0] for row in df.select(column).distinct().collect()}
    predicate = F.col(column).isin(sorted(dates - {None}))
    return predicate | F.col(column).isNull() if None in dates else predicate
