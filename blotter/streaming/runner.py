"""Start file-source streams with bounded micro-batches and a checkpoint alongside the output."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from blotter import folders
from blotter.scratch import materialize, scratch_scope
from blotter.sources.loads import list_orphaned_files

BatchHandler = Callable[[DataFrame, int], None]

# Arbitrarily late rows must still be counted, so state is never evicted and must be stored on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and trigger interval for a stream.

    A micro-batch is limited to ``max_files`` files if set, otherwise to roughly ``max_bytes``.
    ``every`` is the processing-time trigger interval; without it, the stream processes all
    available data and stops.
    """

    max_bytes: int = 64 * 2**30
    max_files: int | None = None
    every: timedelta | None = None


def file_stream_reader(spark: SparkSession, trigger: Pace) -> DataStreamReader:
    """Return a stream reader that discovers new files recursively under a directory."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    # By default Spark ignores files more than a week older than the newest file seen.
    reader = reader.option("maxFileAge", "36500d")
    if trigger.max_files:
        return reader.option("maxFilesPerTrigger", trigger.max_files)
    return reader.option("maxBytesPerTrigger", trigger.max_bytes)


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, trigger: Pace
) -> DataFrame:
    """Read a Parquet table, or the completed loads of an event log, as a stream."""
    df = file_stream_reader(spark, trigger).schema(schema).parquet(path)
    if orphaned_files := list_orphaned_files(spark, path):
        return df.filter(~F.col("_metadata.file_name").isin(orphaned_files))
    return df


@contextmanager
def _configure_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset state store configs to streams started in this context."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    df: DataFrame, handler: BatchHandler, target: str, output_dir: str, trigger: Pace
) -> StreamingQuery:
    """Start a stream that calls ``handler`` with each micro-batch of new or updated rows and its ID.

    After a restart the last micro-batch may be replayed with the same ID, so ``handler`` must be
    idempotent per batch ID. ``output_dir`` is the subdirectory of ``target`` that it writes to.
    """
    spark = df.sparkSession
    checkpoint = f"{target}/checkpoints/{output_dir.replace('/', '-')}"
    if folders.exists(spark, f"{target}/{output_dir}") and not folders.exists(
        spark, checkpoint
    ):
        raise RuntimeError(
            f"{checkpoint} is missing, so new batches would be taken for old ones"
        )
    writer = df.writeStream.outputMode("update").foreachBatch(scratch_scope()(handler))
    if trigger.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger.every.total_seconds()} seconds"
        )
    return writer.option("checkpointLocation", checkpoint).start()


def start_stateful_stream(
    df: DataFrame, handler: BatchHandler, target: str, output_dir: str, trigger: Pace
) -> StreamingQuery:
    """Start a stream with a stateful aggregation or deduplication. See ``start_stream``.

    Each micro-batch is materialized before ``handler`` runs, even if its output already exists,
    because Spark commits state only once the batch is fully computed. It is read back in the
    caller's session because a stateful stream's own session disables adaptive query execution
    (AQE), including skew handling.
    """
    spark = df.sparkSession

    def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        handler(materialize(batch_df, read_with=spark), batch_id)

    with _configure_state_store(spark):
        return start_stream(df, materialize_and_handle, target, output_dir, trigger)


def start_stream_with_input(
    input_df: DataFrame,
    result_df: DataFrame,
    handler: Callable[[DataFrame, DataFrame, int], None],
    target: str,
    output_dir: str,
    trigger: Pace,
) -> StreamingQuery:
    """Like ``start_stateful_stream``, but pass ``handler`` both the input and the result rows."""

    def split_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        split_dfs = (
            batch_df.dropna(subset=name).select(f"{name}.*")
            for name in ("input", "result")
        )
        handler(*split_dfs, batch_id)

    # A streaming query has a single sink, so union the input and result rows into one stream.
    combined_df = input_df.select(F.struct("*").alias("input")).unionByName(
        result_df.select(F.struct("*").alias("result")), allowMissingColumns=True
    )
    return start_stateful_stream(
        combined_df, split_and_handle, target, output_dir, trigger
    )
