"""Journals that persist a stream's input so that any date or key can be reprocessed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter import folders
from blotter.operators.keyed import lookup_join
from blotter.sources.loads import append_once, read_loads
from blotter.sources.tables import create_empty_df, write_table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DayJournal:
    """A journal partitioned by the date column named by ``day``, then by micro-batch.

    Reading a date lists only that partition's files, so the cost does not grow with the journal.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day: str

    def record(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. A replayed batch overwrites its own partitions."""
        batch_df = rows.select(*self.schema.names, F.lit(batch_id).alias("batch"))
        write_table(batch_df, self.path, [self.day, "batch"], scope="partitions")

    def days_of(self, rows: DataFrame) -> DataFrame:
        """Read all journaled rows for the dates in ``rows``, which are few enough to collect."""
        days = rows.select(F.col(self.day).cast("string")).distinct().collect()
        requested_dirs = {f"{self.day}={day or _NULL_PARTITION}" for (day,) in days}
        existing_dirs = sorted(
            requested_dirs.intersection(folders.list_child_names(self.spark, self.path))
        )
        if not existing_dirs:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *[f"{self.path}/{name}" for name in existing_dirs]
        ).select(*self.schema.names)


def arrival() -> Column:
    """Return the micro-batch timestamp in epoch milliseconds, an ID that is stable on replay."""
    return F.unix_millis(F.current_timestamp())


@dataclass(frozen=True)
class KeyJournal:
    """A journal partitioned by ``arrival`` (the micro-batch timestamp) and sorted by ``keys``.

    The streaming state tracks which batches contain each key. A history lookup reads only those
    batches, filtered to the requested key range, so a new key requires no older batches.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def record(self, rows: DataFrame) -> None:
        """Append one micro-batch, unless it is already committed."""
        if first_row := rows.select("arrival").first():
            append_once(
                rows.select(*self.schema.names),
                self.path,
                first_row.arrival,
                sort_by=self.keys,
            )

    def history(self, keys_df: DataFrame) -> DataFrame:
        """Return all journaled rows for the keys in ``keys_df``.

        ``keys_df`` must include each key's ``arrivals``. Any extra columns are passed through.
        """
        leading_key = F.col(self.keys[0])
        key_arrivals_df = keys_df.select(
            leading_key, F.explode("arrivals").alias("arrival")
        )
        bounds_df = key_arrivals_df.agg(
            F.collect_set("arrival"), F.min(leading_key), F.max(leading_key)
        )
        arrivals, min_key, max_key = bounds_df.first()
        journal_df = read_loads(self.spark, self.path, self.schema, only=arrivals)
        in_range_df = journal_df.filter(leading_key.between(min_key, max_key))
        return lookup_join(in_range_df, keys_df.drop("arrivals"), self.keys, "inner")
