"""Remove passages duplicated from earlier documents using sharded Aho-Corasick automata.

1. Split all documents into spans (``stretches``). Keep only those whose anchor occurs in at least
   two documents, since no others can contain a duplicate.
2. Confirm duplicate passages: windows that occur in multiple documents, and always together, are
   merged into one passage, owned by the smallest ``doc_id`` that contains it.
3. Shard the passages by anchor and compile each shard into an automaton. Stream each span through
   the automaton for its anchor to locate every exact match.
4. Remove the words covered by any match outside the owning document.

Partitioning by anchor keeps the work linear: text is scanned only by automata that could match it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import lengths_to_offsets, concat_ranges, slice_batches
from blotter.llm.documents import (
    DOC_KEY_COLUMNS,
    join_doc_results,
    digest,
    select_texts,
    replace_text,
)
from blotter.llm.stretches import MAX_WINDOWS, Windows
from blotter.llm.words import split_words
from blotter.operators.keyed import lookup_join
from blotter.scratch import keeping_only_result, materialize
from blotter.sizing import estimate_task_count

WINDOW_WORDS = 50

_BYTES_PER_TASK = 16 << 20
# The low bits of a span id are reserved for a word's position within the span.
_POSITION_BITS = 16
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class AutomatonLimits:
    """Target passage characters per automaton and spans scanned per automaton replica.

    An automaton uses about 50 bytes per character. Neither setting affects the results.
    """

    characters: int = 100_000
    stretches: int = 2_000


def _emit_anchors(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        windows = Windows.of(split_words(batch["text"]), size)
        first_windows, _, anchors = windows.stretches()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(windows.text[first_windows]),
                "anchor": anchors,
            }
        )


@keeping_only_result
def _find_shared_anchors(texts: DataFrame, size: int) -> DataFrame:
    """Return ``doc_id, anchors``, listing the anchors that also occur in another document."""
    anchors = materialize(
        texts.mapInArrow(partial(_emit_anchors, size), "doc_id long, anchor long")
    )
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("shared")
    shared_anchors = anchors.groupBy("anchor").agg(is_shared).filter("shared")
    doc_anchors = lookup_join(anchors, shared_anchors, ["anchor"], "left_semi")
    return doc_anchors.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))


def _extract_spans(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        windows = Windows.of(words, size)
        first_windows, window_counts, anchors = windows.stretches()
        is_shared = np.isin(anchors, batch["anchors"].flatten().to_numpy())
        row_indices, starts = (
            windows.text[first_windows[is_shared]],
            windows.start[first_windows[is_shared]],
        )
        lengths = window_counts[is_shared] + size - 1
        span_texts = words.joined(
            concat_ranges(words.bounds[row_indices] + starts, lengths), lengths
        )
        doc_keys = {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS}
        yield pa.record_batch(
            {
                **doc_keys,
                "start": starts,
                "anchor": anchors[is_shared],
                "text": span_texts,
            }
        )


@keeping_only_result
def shared_stretches(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id, digest, start, anchor, text, stretch`` for spans that may contain duplicates."""
    texts = select_texts(docs).dropna(subset="doc_id")
    schema = "doc_id long, digest binary, start long, anchor long, text string"
    return (
        lookup_join(texts, _find_shared_anchors(texts, size), ["doc_id"], "inner")
        .withColumn("digest", digest())
        .mapInArrow(partial(_extract_spans, size), schema)
        .withColumn(
            "stretch",
            F.shiftleft(F.xxhash64(F.monotonically_increasing_id()), _POSITION_BITS),
        )
    )


def _emit_windows(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        windows = Windows.of(words, size)
        anchor_offsets = windows.leads()
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(windows.text)
                    for name in ("doc_id", "latest", "anchor")
                },
                "window": words.ngrams(size)[0].view(np.int64),
                "lead": anchor_offsets,
                "site": batch["stretch"].to_numpy()[windows.text]
                + windows.start
                + anchor_offsets,
            }
        )


@keeping_only_result
def recurring_passages(stretches: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id, anchor, text`` for passages that together cover every duplicate window.

    A ``site`` is one occurrence of an anchor. Windows that occur at exactly the same sites overlap
    at the anchor, so their union is a passage that occurs at all of those sites.
    """
    distinct_spans = materialize(
        stretches.groupBy("anchor", "text").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("doc_id").alias("latest"),
            F.min_by("stretch", "doc_id").alias("stretch"),
        )
    )
    schema = "doc_id long, latest long, anchor long, window long, lead long, site long"
    duplicate_windows = (
        distinct_spans.mapInArrow(partial(_emit_windows, size), schema)
        .groupBy("anchor", "window", "lead")
        .agg(
            F.min("doc_id").alias("owner"),
            F.max("latest").alias("latest"),
            F.min_by("site", "doc_id").alias("site"),
            F.bit_xor(F.xxhash64("doc_id", "site")).alias("sites"),
        )
        .filter(F.col("owner") < F.col("latest"))
    )
    site = F.col("site")
    anchor_position = F.col("site").bitwiseAND((1 << _POSITION_BITS) - 1)
    passage_ranges = (
        duplicate_windows.groupBy("owner", "sites")
        .agg(
            F.min(site).alias("site"),
            F.max("lead").alias("first"),
            F.min("lead").alias("last"),
        )
        .select(
            F.col("owner").alias("doc_id"),
            (site - anchor_position).alias("stretch"),
            (anchor_position - F.col("first") + 1).cast("int").alias("from_word"),
            (F.col("first") - F.col("last") + size).cast("int").alias("n_words"),
        )
    )
    words = F.slice(F.split("text", " "), "from_word", "n_words")
    spans_with_ranges = distinct_spans.join(
        materialize(passage_ranges), ["doc_id", "stretch"]
    )
    return spans_with_ranges.select(
        "doc_id", "anchor", F.concat_ws(" ", words).alias("text")
    )


def _assign_shards(
    rows: DataFrame, skewed_anchors: DataFrame, size: int, num_shards: int
) -> DataFrame:
    """Assign a ``shard`` to each passage and span.

    The passages of a skewed anchor would not fit in one automaton, so its passages and spans are
    split into individual windows, each sharded by a hash of its own text.
    """
    shard_key = F.col("anchor")
    if not skewed_anchors.isEmpty():
        words = F.when(F.col("crowded"), F.split("text", " "))
        offset = F.col("offset")
        window_text = F.concat_ws(" ", F.slice("words", offset + 1, size))
        rows = (
            lookup_join(rows, skewed_anchors, ["anchor"])
            .withColumn("words", words)
            .withColumn(
                "offset",
                F.explode_outer(F.sequence(F.lit(0), F.array_size("words") - size)),
            )
            .withColumn(
                "text", F.when(F.col("crowded"), window_text).otherwise(F.col("text"))
            )
            .withColumn("start", F.col("start") + F.zeroifnull(offset))
        )
        shard_key = F.when(F.col("crowded"), F.xxhash64("text")).otherwise(shard_key)
    return rows.select(
        F.pmod(shard_key, F.lit(num_shards)).alias("shard"),
        *DOC_KEY_COLUMNS,
        "start",
        "text",
    )


def _salt_skewed_shards(sharded: DataFrame, spans_per_salt: int) -> DataFrame:
    """Add ``salt`` to spread out a skewed shard's spans, replicating its passages to every salt."""
    is_span = F.col("start").isNotNull()
    salt_count = F.ceil(F.count("*") / spans_per_salt).alias("salts")
    skewed_shards = materialize(
        sharded.filter(is_span).groupBy("shard").agg(salt_count).filter("salts > 1")
    )
    num_salts = F.coalesce("salts", F.lit(1))
    span_salt = F.array(F.pmod(F.xxhash64("doc_id", "start"), num_salts))
    salts = F.when(is_span, span_salt).otherwise(F.sequence(F.lit(0), num_salts - 1))
    return lookup_join(sharded, skewed_shards, ["shard"]).select(
        F.explode(salts).alias("salt"), *sharded.columns
    )


def _find_duplicate_ranges(
    automaton: ahocorasick.Automaton, text: str, doc_id: int
) -> list[list[int]]:
    """Return word ranges matching earlier documents' passages, merging adjacent or overlapping ones."""
    padded, ranges = f" {text} ", []
    for end_char, (owner_id, length) in automaton.iter(padded):
        if owner_id < doc_id:
            end = padded.count(" ", 0, end_char)
            if ranges and end - length <= ranges[-1][1]:
                ranges[-1] = [min(ranges[-1][0], end - length), end]
            else:
                ranges.append([end - length, end])
    return ranges


def _scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each shard's spans against its passages and yield the duplicate word ranges.

    Rows must be grouped by shard and salt, passages first. Passages are padded with spaces so that
    they match only on word boundaries.
    """
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "digest": pa.binary(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, shard_rows in groupby(rows, itemgetter(0, 1)):
        automaton, matches = ahocorasick.Automaton(), []
        for _, _, doc_id, text_digest, start, text in shard_rows:
            if start is None:
                passage = (doc_id, text.count(" ") + 1)
                automaton.add_word(
                    f" {text} ", min(passage, automaton.get(f" {text} ", passage))
                )
            elif len(automaton):
                if automaton.kind != ahocorasick.AHOCORASICK:
                    automaton.make_automaton()
                for match_start, match_end in _find_duplicate_ranges(
                    automaton, text, doc_id
                ):
                    matches.append(
                        (doc_id, text_digest, start + match_start, start + match_end)
                    )
        if matches:
            yield pa.record_batch(list(map(list, zip(*matches))), schema)


@keeping_only_result
def find_repeats(
    docs: DataFrame,
    size: int = WINDOW_WORDS,
    automata: AutomatonLimits = AutomatonLimits(),
) -> DataFrame:
    """Find documents that share at least ``size`` consecutive words with an earlier document.

    Returns ``doc_id, digest, repeats``. Each entry in ``repeats`` is a ``start, end`` word range
    with an exclusive end. Ranges may overlap.
    """
    if not 0 < size < (1 << _POSITION_BITS) - MAX_WINDOWS:
        raise ValueError(f"a window cannot have {size} words")
    spans = shared_stretches(docs, size)
    passages = recurring_passages(spans, size)
    total_chars = F.sum(F.length("text")).alias("volume")
    num_shards = (passages.agg(total_chars).first()[0] or 0) // automata.characters + 1
    oversized = (
        passages.groupBy("anchor")
        .agg(total_chars)
        .filter(F.col("volume") > 10 * automata.characters)
    )
    skewed_anchors = materialize(
        oversized.select("anchor", F.lit(True).alias("crowded"))
    )
    spans_and_passages = spans.unionByName(passages, allowMissingColumns=True)
    return (
        _salt_skewed_shards(
            _assign_shards(spans_and_passages, skewed_anchors, size, num_shards),
            automata.stretches,
        )
        .repartition(
            estimate_task_count(spans_and_passages, _BYTES_PER_TASK), "shard", "salt"
        )
        .sortWithinPartitions("shard", "salt", F.col("start").isNotNull())
        .mapInArrow(_scan_shards, "doc_id long, digest binary, start long, end long")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    )


def _remove_word_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, ranges = split_words(batch["text"]), batch["repeats"]
        offsets = np.repeat(
            words.bounds[:-1], pc.list_value_length(ranges).fill_null(0)
        )
        start_counts, end_counts = (
            np.bincount(offsets + positions.to_numpy(), minlength=len(words.values) + 1)
            for positions in ranges.flatten().flatten()
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        kept_counts = np.diff(lengths_to_offsets(keep_mask)[words.bounds])
        counts = {"n_words": words.counts, "n_removed": words.counts - kept_counts}
        text = words.joined(np.flatnonzero(keep_mask), kept_counts)
        yield pa.record_batch({"doc_id": batch["doc_id"], **counts, "text": text})


def remove_duplicate_passages(
    docs: DataFrame,
    size: int = WINDOW_WORDS,
    automata: AutomatonLimits = AutomatonLimits(),
) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, text``, with the remaining words joined by single spaces.

    A word is removed if it falls within ``size`` consecutive words that also occur in a document
    with a smaller id. Duplicates within a document, or between rows with the same id, are therefore
    kept. Rows with a null id are excluded from matching. A null text has zero words and becomes an
    empty string.
    """
    duplicate_ranges = find_repeats(docs, size, automata)
    texts_with_ranges = lookup_join(
        select_texts(docs).withColumn("digest", digest()),
        duplicate_ranges,
        DOC_KEY_COLUMNS,
    )
    return texts_with_ranges.drop("digest").mapInArrow(
        _remove_word_ranges, "doc_id long, n_words long, n_removed long, text string"
    )


def _remove_ranges_from_text(text: str, ranges: list[dict[str, int]]) -> str:
    word_offsets = [*(word.start() for word in _WORD.finditer(text)), len(text)]
    parts, cursor = [], 0
    for start, end in sorted(map(itemgetter("start", "end"), ranges)):
        parts.append(text[cursor : word_offsets[start]])
        cursor = max(cursor, word_offsets[end])
    return "".join(parts) + text[cursor:]


def trim_documents(
    docs: DataFrame,
    size: int = WINDOW_WORDS,
    automata: AutomatonLimits = AutomatonLimits(),
) -> DataFrame:
    """Remove the same words as ``remove_duplicate_passages``, preserving all rows and columns.

    Each word is removed with its trailing whitespace. All other whitespace is preserved, including
    line and paragraph breaks. Documents without duplicates, including null texts, are unchanged.
    """

    @F.arrow_udf("string")
    def trim_texts(texts: pa.Array, duplicate_ranges: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), duplicate_ranges.to_pylist())
        return pa.array(
            [text and _remove_ranges_from_text(text, ranges) for text, ranges in rows],
            pa.string(),
        )

    row = F.col("row")
    duplicate_ranges = F.col("repeats")
    trimmed_text = trim_texts(
        F.when(duplicate_ranges.isNotNull(), row.text), duplicate_ranges
    )
    output_row = F.when(duplicate_ranges.isNull(), row).otherwise(
        replace_text(docs, row, trimmed_text)
    )
    return join_doc_results(docs, find_repeats(docs, size, automata)).select(
        F.inline(F.array(output_row))
    )
