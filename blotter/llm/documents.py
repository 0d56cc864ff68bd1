"""Helpers for loading corpus tables and joining results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.arrays import SLICE_BYTES
from blotter.operators.keyed import lookup_join
from blotter.sources.tables import table_path

# Composite join key that distinguishes documents even when ids are null or duplicated.
DOC_KEY_COLUMNS = ["doc_id", "digest"]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BITMAP_WORDS = 1 << 20


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def digest() -> Column:
    """Return the first 128 bits of the text's SHA-256, used as a join key in place of the text."""
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16).alias("digest")


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Set the session's Arrow batch limit to ``SLICE_BYTES`` if unset, and return ``docs`` as is.

    Spark's 64 MB default suits narrow rows. With text, several copies of each batch are held
    off-heap, in both the JVM and the Python worker. The setting does not affect results.
    """
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, str(SLICE_BYTES))
    return docs


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` so other columns cannot conflict with an operator's."""
    return limit_arrow_batch_size(docs).select(doc_id(), text_or_empty())


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key may be in ``keys_df``, to reduce the shuffle in a later join.

    Keys are hashed into a fixed-size bitmap, which is broadcast. There are no false negatives, but
    the false positive rate grows with the number of keys.
    """
    bit_index = F.pmod(F.xxhash64(key), F.lit(64 * _BITMAP_WORDS))
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.getbit("_bits", bit_offset) == 1)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


def join_doc_results(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack each document into a ``row`` struct and join its one result on ``DOC_KEY_COLUMNS``."""
    packed_df = docs.select(doc_id(), digest(), F.struct("*").alias("row"))
    return lookup_join(packed_df, results_df, DOC_KEY_COLUMNS, how)


def replace_text(docs: DataFrame, row: Column, text: Column) -> Column:
    """Replace ``text`` in a row struct of ``docs``, and recompute ``n_chars`` if present."""
    row = row.withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    return row
