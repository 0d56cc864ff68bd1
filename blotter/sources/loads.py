"""Append-only tables that commit each load exactly once.

A load is one job run or one streaming micro-batch. It is written to a staging directory and moved
to its own ``load=<id>`` directory once Spark has written the success marker. On retry, a load is
rewritten only if it was never visible to readers; otherwise the interrupted move is completed. As a
result, neither batch readers nor file streams see rows from a failed attempt.
"""

import logging
import re
from collections.abc import Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter import folders
from blotter.schemas import STRING, record
from blotter.sources.tables import create_empty_df, table_writer

LoadId = str | int

_SUCCESS_MARKER = "_SUCCESS"
# Spark readers ignore directories whose names start with an underscore.
_STAGING_DIR = "_staging"
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

logger = logging.getLogger(__name__)


def new_run_id() -> str:
    """Generate a unique load ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def get_load_dir(path: str, load: LoadId) -> str:
    """Validate the load ID and return its partition directory."""
    if not re.fullmatch(r"[\w.-]+", str(load)):
        raise ValueError(
            f"a load id holds only letters, digits, dots and dashes, got {load!r}"
        )
    return f"{path}/load={load}"


def list_committed_loads(spark: SparkSession, path: str) -> list[str]:
    """Return the IDs of the table's committed loads."""
    names = folders.list_parent_names(spark, f"{path}/load=*/{_SUCCESS_MARKER}")
    return [name.partition("=")[2] for name in names]


def append_once(
    rows: DataFrame,
    path: str,
    load: LoadId,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Append ``rows`` idempotently, skipping the write if this load is already committed."""
    spark = rows.sparkSession
    folder = get_load_dir(path, load)
    staged = get_load_dir(f"{path}/{_STAGING_DIR}", load)
    if not folders.exists(spark, f"{staged}/{_SUCCESS_MARKER}"):
        if folders.exists(spark, f"{folder}/{_SUCCESS_MARKER}"):
            logger.info("kept %s, which is complete", folder)
            return
        writer = table_writer(rows, partition_by, sort_by).options(**_WRITE_OPTIONS)
        if folders.exists(spark, folder):
            logger.warning(
                "replacing %s, which some other writer left unfinished", folder
            )
            writer.save(folder, mode="overwrite")
            return
        writer.save(staged, mode="overwrite")
    _publish(spark, staged, folder)
    logger.info("wrote %s", folder)


def _publish(spark: SparkSession, staged: str, folder: str) -> None:
    """Move a staged load to its final directory, resuming a partial move if needed.

    Directory moves are not atomic on object stores, so a failure can leave some files unmoved.
    """
    if not folders.exists(spark, folder):
        folders.move(spark, staged, folder)
        return
    for name in sorted(
        folders.list_files_recursive(spark, staged), key=_SUCCESS_MARKER.__eq__
    ):
        if not folders.exists(spark, f"{folder}/{name}"):
            folders.move(spark, f"{staged}/{name}", f"{folder}/{name}")


def _list_uncommitted_loads(spark: SparkSession, path: str) -> set[str]:
    load_ids = {
        name.removeprefix("load=")
        for name in folders.list_child_names(spark, path, "load=")
    }
    return (
        load_ids.difference(list_committed_loads(spark, path)) if load_ids else load_ids
    )


def list_orphaned_files(spark: SparkSession, path: str) -> list[str]:
    """Return the names of files in loads that bypassed staging and were never committed."""
    staged_loads = list_committed_loads(spark, f"{path}/{_STAGING_DIR}")
    orphaned_dirs = (
        get_load_dir(path, load)
        for load in _list_uncommitted_loads(spark, path) - set(staged_loads)
    )
    files = (
        file
        for folder in orphaned_dirs
        for file in folders.list_files_recursive(spark, folder)
    )
    return [file.rpartition("/")[2] for file in files]


def read_loads(
    spark: SparkSession,
    path: str,
    schema: StructType,
    only: Sequence[LoadId] | None = None,
) -> DataFrame:
    """Read all committed loads, or those in ``only``. The result is empty if there are none."""
    if only:
        reader = spark.read.schema(schema).option("basePath", path)
        return reader.parquet(*[get_load_dir(path, load) for load in only]).select(
            *schema.names
        )
    if only is not None or not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    # Reading from the table root lets Spark list loads in parallel and apply partition pruning.
    uncommitted_loads = sorted(_list_uncommitted_loads(spark, path))
    df = spark.read.schema(record(schema, load=STRING)).parquet(path)
    return df.filter(~F.col("load").isin(uncommitted_loads)).select(*schema.names)
