"""Task count estimation based on input size."""

from pyspark.sql import DataFrame

# Spark reports a source of unknown size as 8 EiB.
_UNKNOWN_SIZE_BYTES = 1 << 62


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the sources of ``df``, ignoring any of unknown size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return a task count that uses all cores and caps input per task at ``bytes_per_task``."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, estimate_source_bytes(df) // bytes_per_task + 1)
