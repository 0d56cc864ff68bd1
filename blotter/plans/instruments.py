"""Jobs that maintain the instrument reference tables."""

from pyspark.sql import DataFrame, SparkSession

from blotter import folders
from blotter.operators.instruments import instrument_history, upsert_reference
from blotter.schemas import INSTRUMENT, STRING, record
from blotter.scratch import scratch_scope
from blotter.sources.keyed import KeyedTable
from blotter.sources.tables import read_table, overwrite_table


def instrument_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table maintained by ``load_instruments``."""
    return KeyedTable(
        spark, path, record(INSTRUMENT, action=STRING), ["instrument_code"]
    )


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    """Read instruments from a table maintained by ``load_instruments`` or from plain Parquet."""
    table = instrument_table(spark, path)
    return (
        table.read().drop("action")
        if table.exists()
        else read_table(spark, path, INSTRUMENT)
    )


def load_instruments(
    updates: DataFrame, path: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert the updates into the instrument table at ``path``, and return the table.

    Each load writes a new version, so readers see the previous one until the write completes. If
    the table does not exist yet, it is seeded from ``initial``.
    """
    spark = updates.sparkSession
    if any(name.endswith(".parquet") for name in folders.list_child_names(spark, path)):
        raise ValueError(
            f"{path} is a plain table; pass it as `initial` and name a new path"
        )
    table = instrument_table(spark, path)
    current = table.read() if initial is None or table.exists() else initial
    table.replace(upsert_reference(current.select(*INSTRUMENT.names), updates))
    return table.read()


@scratch_scope()
def write_instrument_history(
    instruments: DataFrame, updates: DataFrame, target: str
) -> DataFrame:
    """Write and return each instrument's versions with their validity periods (SCD Type 2)."""
    history = instrument_history(instruments, updates)
    path = f"{target}/reference/instrument-history"
    return overwrite_table(history, path, sort_by=["instrument_code", "version"])
