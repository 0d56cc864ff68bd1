"""Detect and remove documents that contain exact or near-duplicate copies of benchmark items.

The benchmark is split into blocks of bounded size. Each block's ``ItemIndex`` is broadcast and all
documents are scanned against it, which avoids shuffling their text.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import slices
from blotter.llm.documents import (
    DOC_KEY_COLUMNS,
    digest,
    doc_id,
    limit_arrow_batch_size,
    select_texts,
    text_or_empty,
)
from blotter.llm.item_index import ItemIndex, Tolerance
from blotter.operators.keyed import lookup_join
from blotter.operators.ordering import add_preceding_aggregates
from blotter.scratch import materialize

# An index uses about 100 times as much memory as its items' text.
BLOCK_BYTES = 1 << 20

_LEAKS_TYPE = "array<struct<item_id:long,n_words:long,distance:long>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({n: pa.int64() for n in ("item_id", "n_words", "distance")})
)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield deduplicated items in blocks that exceed ``block_bytes`` by less than one item."""
    items = benchmark.select(F.col("item_id").cast("long"), text_or_empty()).distinct()
    item_bytes = F.octet_length("text") + 16
    sort_columns = ["item_id", "text"]
    items = materialize(items.withColumn("before", F.lit(0)))
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes > block_bytes:
        items = materialize(
            add_preceding_aggregates(
                items.drop("before"), [], sort_columns, totals={"before": item_bytes}
            )
        )
    for start in range(0, total_bytes, block_bytes):
        block = items.filter(
            F.col("before").between(start, start + block_bytes - 1)
        ).toArrow()
        if block.num_rows:
            yield block.sort_by([(name, "ascending") for name in sort_columns])


def _leaks_column(items: pa.Table, tolerance: Tolerance) -> Column:
    """Return the block's items found in ``text``. Spark broadcasts the index in the UDF closure."""
    index = ItemIndex(items["text"].combine_chunks(), tolerance)
    item_ids = items["item_id"].to_pylist()

    @F.arrow_udf(_LEAKS_TYPE)
    def detect_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            leaks = [[] for _ in range(len(texts))]
            for row_slice in slices(texts):
                for (row, item), distance in index.matches(texts[row_slice]).items():
                    leaks[row_slice.start + row].append(
                        (item_ids[item], index.lengths[item], distance)
                    )
            yield pa.array(leaks, _LEAKS_ARROW_TYPE)

    return detect_leaks(text_or_empty())


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance, block_bytes: int
) -> DataFrame:
    """Return ``row, leaks``, using one pass per block so a task holds one index at a time.

    The last pass runs in the caller's query; earlier results are materialized and joined back.
    """
    empty_leaks = F.array().cast(_LEAKS_TYPE)
    earlier_dfs, block_leaks = [], None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        if block_leaks is not None:
            leaks_df = docs.select(
                doc_id(), digest(), F.explode(block_leaks).alias("leak")
            )
            earlier_dfs.append(materialize(leaks_df))
        block_leaks = _leaks_column(items, tolerance)
    leaks = empty_leaks if block_leaks is None else block_leaks
    df = docs.select(
        doc_id(), digest(), F.struct("*").alias("row"), leaks.alias("leaks")
    )
    if earlier_dfs:
        grouped = reduce(DataFrame.unionByName, earlier_dfs).groupBy(*DOC_KEY_COLUMNS)
        df = lookup_join(
            df, grouped.agg(F.collect_set("leak").alias("earlier")), DOC_KEY_COLUMNS
        )
        df = df.withColumn(
            "leaks", F.concat("leaks", F.coalesce("earlier", empty_leaks))
        )
    return df.select("row", F.sort_array("leaks").alias("leaks"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, leaks`` per row, where each leak is ``item_id, n_words, distance``.

    A document leaks an item if it contains a span whose word-level edit distance from the item is
    at most ``edit_rate * n_words``. Every reported leak is verified, and exact copies are always
    found. Null and empty texts have no leaks, and items without words are ignored.
    """
    leaks_df = _with_leaks(select_texts(docs), benchmark, tolerance, block_bytes)
    return leaks_df.select("row.doc_id", "leaks")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents for which ``find_leaks`` reports any leak."""
    leaks_df = _with_leaks(
        limit_arrow_batch_size(docs), benchmark, tolerance, block_bytes
    )
    return leaks_df.filter(F.size("leaks") == 0).select("row.*")
