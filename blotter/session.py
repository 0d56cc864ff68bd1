"""SparkSession setup for the CLI and tests."""

import tempfile
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import SparkSession

from blotter import folders

# These settings affect performance and file layout, not results.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.executor.defaultJavaOptions": "-Dfile.encoding=UTF-8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing a Python call site for every expression slows down building contract query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch uses more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def _local_settings(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # Listing local files on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }


def build_session(
    app_name: str = "blotter",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session in local mode if ``local_cores`` is set, else on the spark-submit master."""
    local_conf = _local_settings(local_cores) if local_cores else {}
    conf = {**_SETTINGS, **local_conf, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A session that runs in a single process and names none gets one that ends with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = f"file://{tempfile.gettempdir()}/blotter-{uuid4().hex}"
    sc.setCheckpointDir(folders.ManagedDirectory(spark, temp_dir).path)
    return sc.getCheckpointDir()
