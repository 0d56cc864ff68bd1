"""Readers and writers for JSON Lines directories of raw trades and delivered event envelopes."""

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from blotter import folders
from blotter.functions.times import format_iso_timestamp, parse_timestamp
from blotter.operators.trades import parse_trade_lines
from blotter.schemas import ENVELOPE_SCHEMA, STRING, record

# Maps envelope columns to the JSON field names that bus consumers receive.
_JSON_FIELD_ALIASES = {
    "event_id": "id",
    "detail_type": "detail-type",
    "published_at": "time",
}


def scan_trade_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read ``file_name`` and ``line_text`` from JSON files or trade payloads landed as Parquet."""
    files = (
        folders.list_files_recursive(spark, path) if folders.exists(spark, path) else ()
    )
    first_file = next((name for name in files if not re.search("(^|/)[_.]", name)), "")
    if (sample_path := f"{path}/{first_file}".rstrip("/")).endswith(".parquet"):
        source_columns = spark.read.parquet(sample_path).columns
        column = "line_text" if "line_text" in source_columns else "detail"
        if column not in source_columns:
            raise ValueError(f"{path} holds neither lines of JSON nor landed payloads")
        df = reader.schema(record(**{column: STRING})).parquet(path)
    else:
        df, column = reader.text(path), "value"
    text = F.coalesce(column, F.lit(""))
    return df.select(
        F.col("_metadata.file_path").alias("file_name"), text.alias("line_text")
    )


def read_trade_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` recursively; see ``scan_trade_lines``.

    JSON files are read as text because Spark's JSON reader would expand a top-level array into
    one trade per element and would accept trailing content after a line's first object.
    """
    return scan_trade_lines(spark, spark.read.option("recursiveFileLookup", True), path)


def read_raw_trades(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``path`` and parse them with the trade schema."""
    return parse_trade_lines(read_trade_lines(spark, path))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read envelopes from the JSON files under ``path``, preserving the raw payload text.

    ``detail`` may be a JSON string (producer format) or a nested object (consumer format).
    Malformed lines are returned in ``corrupt_line``, which is null for all other rows.
    """
    fields = {field.name: field.dataType for field in ENVELOPE_SCHEMA}
    string_fields = ["published_at", *_JSON_FIELD_ALIASES.values(), "corrupt_line"]
    raw_df = spark.read.json(
        path,
        schema=record(**fields | dict.fromkeys(string_fields, STRING)),
        columnNameOfCorruptRecord="corrupt_line",
        allowSingleQuotes=False,
        recursiveFileLookup=True,
    )
    coalesced_columns = {
        name: F.coalesce(name, alias) for name, alias in _JSON_FIELD_ALIASES.items()
    }
    parsed_df = raw_df.withColumns(coalesced_columns).withColumn(
        "published_at", parse_timestamp("published_at")
    )
    return parsed_df.select(*ENVELOPE_SCHEMA.names, "corrupt_line")


def write_events(envelopes: DataFrame, path: str) -> None:
    """Write envelopes to a new directory as JSON Lines readable by ``read_events``."""
    output_df = envelopes.select(*ENVELOPE_SCHEMA.names).withColumn(
        "published_at", format_iso_timestamp("published_at")
    )
    output_df.write.json(path)
