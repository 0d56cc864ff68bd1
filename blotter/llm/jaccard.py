"""Exact Jaccard self-join on word shingles using vertical partitioning, and near-duplicate grouping.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins" (ICDE 2017). The global
shingle ordering is partitioned into fragments, which split each document into segments. The overlap
of two documents is computed per fragment, and the partial counts are summed for each pair.

Candidate pairs are pruned by filters that introduce no false negatives:

- exact deduplication: identical texts collapse into one node;
- prefix filter: a text cannot match if too few of its prefix shingles occur in other prefixes;
- positional filter: similar texts share a rare shingle early enough to reach the required overlap;
- parity filter: each fine-grained fragment whose sizes differ in parity implies a differing shingle;
- connectivity filter: texts already in the same component need no further edge.

The connectivity filter joins a large group of near duplicates through a few hubs instead of
comparing all pairs. ``similar_pairs`` and ``count_links`` skip it, so they find every similar pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import all_of
from blotter.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from blotter.llm.documents import (
    DOC_KEY_COLUMNS,
    digest,
    doc_id,
    bloom_prefilter,
    select_texts,
)
from blotter.llm.shingles import assign_segments, shingle_sets
from blotter.operators.graph import connected_components
from blotter.operators.keyed import lookup_join
from blotter.scratch import keeping_only_result, materialize

# Probes per bucket in the first iteration. The number quadruples in each later iteration.
_INITIAL_PROBES = 64
_PARITY_WORDS = 32
# Approximate number of bucket members per block when enumerating all similar pairs.
_BLOCK_MEMBERS = 256
# A prefix is extended by one shingle per this many shingles in the set, plus one.
_PREFIX_EXTENSION = 14


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``words``-word shingles have at least ``percent``% Jaccard similarity."""

    words: int = 5
    percent: int = 80
    fragments: int = 8

    def __post_init__(self):
        if self.words < 1 or self.fragments < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"not a usable similarity: {self}")

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with these sizes and this overlap meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def is_reachable(self, overlap: Column, size: Column) -> Column:
        """Return whether a set of this size can possibly meet the threshold with this overlap."""
        return self.suffices(overlap, size, overlap)

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of the other set for which this overlap meets the threshold."""
        return F.floor(100 * overlap / self.percent) + overlap - size


def _emit_prefixes(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's prefix (``head``): as many shingles as a match may lack, plus an extension.

    For two matching sets, both prefixes contain every shared shingle up to where the earlier prefix
    ends. The number of such shingles is at least the extension length of the smaller set.
    """
    for batch in slice_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], rule.words)
        sizes = np.diff(offsets)
        lengths = np.minimum(
            sizes * (100 - rule.percent) // 100 + sizes // _PREFIX_EXTENSION + 1, sizes
        )
        prefixes = to_list_array(
            shingles[concat_ranges(offsets[:-1], lengths)].view(np.int64),
            lengths_to_offsets(lengths),
        )
        doc_keys = {name: batch[name] for name in DOC_KEY_COLUMNS}
        yield pa.record_batch(
            {**doc_keys, "size": sizes, "head_size": lengths, "head": prefixes}
        )


@keeping_only_result
def _apply_prefix_filter(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return ``doc_id, digest, size`` per row; ``may_link`` flags each candidate text's first row."""
    schema = "doc_id long, digest binary, size long, head_size long, head array<long>"
    prefixes = materialize(texts.mapInArrow(partial(_emit_prefixes, rule), schema))
    keyed = prefixes.withColumn("holder", F.xxhash64("digest"))
    unshared_counts = (
        keyed.select("holder", F.explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("last"))
        .filter(F.col("holder") == F.col("last"))
        .groupBy("holder")
        .agg(F.count("*").alias("unshared"))
    )
    min_match_size = F.ceil(F.col("size") * rule.percent / 100)
    is_candidate = F.col("head_size") - F.zeroifnull("unshared") > F.floor(
        min_match_size / _PREFIX_EXTENSION
    )
    by_text = keyed.groupBy("holder", "digest", "size", "head_size")
    distinct_texts = by_text.agg(F.min("doc_id").alias("doc_id"))
    candidates = lookup_join(distinct_texts, unshared_counts, ["holder"]).filter(
        is_candidate
    )
    candidate_flags = candidates.select(*DOC_KEY_COLUMNS, F.lit(True).alias("may_link"))
    return lookup_join(
        prefixes.drop("head", "head_size"), candidate_flags, DOC_KEY_COLUMNS
    )


def _segment_shingle_sets(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's ``segments``, one per fragment, and a ``parity`` bitmap of finer fragments."""
    for batch in slice_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], rule.words)
        row_offsets = np.arange(len(batch) + 1)
        parity = np.zeros(len(batch) * _PARITY_WORDS, np.int64)
        segment_ids = assign_segments(shingles, offsets, rule.fragments)
        segment_offsets = segment_ids.searchsorted(
            np.arange(len(batch) * rule.fragments + 1)
        )
        segments = to_list_array(shingles.view(np.int64), segment_offsets)
        bit_indices = assign_segments(shingles, offsets, 64 * _PARITY_WORDS)
        np.bitwise_xor.at(parity, bit_indices >> 6, 1 << (bit_indices & 63))
        yield pa.record_batch(
            {
                "node": batch["node"],
                "segments": to_list_array(segments, row_offsets * rule.fragments),
                "parity": to_list_array(parity, row_offsets * _PARITY_WORDS),
            }
        )


def _explode_segments(sets: DataFrame) -> DataFrame:
    exploded = sets.select(
        "node", F.posexplode("segments").alias("fragment", "shingles")
    )
    return exploded.filter(F.size("shingles") > 0)


@keeping_only_result
def _build_buckets(
    nodes: DataFrame, segments: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``bucket, node, size, room`` such that any two matching nodes share a bucket.

    Shingles that occur in the same set of nodes form one bucket, and buckets are ordered rarest
    first. ``room`` is the number of a node's shingles in this and later buckets: an upper bound on
    its overlap with any node for which this is the first shared bucket.
    """
    postings = segments.select("node", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("bucket")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    return (
        lookup_join(
            postings,
            materialize(shingle_stats.filter(F.col("holders") > 1)),
            ["shingle"],
            "inner",
        )
        .groupBy("node", "holders", "bucket")
        .count()
        .select("bucket", "node", F.sum("count").over(frequency_window).alias("room"))
        .join(nodes.select("node", "size"), "node")
        .filter(rule.is_reachable(F.col("room"), F.col("size")))
    )


def _generate_candidate_pairs(
    members: DataFrame, probes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs of a member ``a`` and a same-bucket probe ``b`` in another component.

    Only the probe side can be heavily skewed. It is joined last, once the rows carry the member's
    shingles, so that adaptive query execution sees the true partition sizes and splits them.
    """
    probe_structs = probes.select("bucket", F.struct("*").alias("probe"))
    probe = F.col("probe")
    endpoints = F.col("ends")
    size = F.col("size")
    overlap_bounds = [F.least("room", probe.room)]
    if "parity" in probes.columns:
        parity_diffs = (
            F.col("parity")[i].bitwiseXOR(probe.parity[i]) for i in range(_PARITY_WORDS)
        )
        overlap_bounds.append(
            (size + probe["size"] - sum(map(F.bit_count, parity_diffs))) / 2
        )
    return (
        lookup_join(members, probe_structs, ["bucket"], "inner")
        .filter(F.col("component") != probe.component)
        .filter(
            all_of(
                rule.suffices(bound, size, probe["size"]) for bound in overlap_bounds
            )
        )
        .groupBy(F.sort_array(F.array("node", probe.node)).alias("ends"))
        .agg(F.min("node").alias("a"), F.min(size + probe["size"]).alias("sizes"))
        .select("a", F.array_remove(endpoints, F.col("a"))[0].alias("b"), "sizes")
    )


def overlaps(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``overlap`` to each pair ``a, b`` by summing the per-fragment intersection sizes."""
    a_segments = segments.select(
        F.col("node").alias("a"), "fragment", F.col("shingles").alias("of_a")
    )
    b_segments = segments.select(
        F.col("node").alias("b"), "fragment", F.col("shingles").alias("of_b")
    )
    joined = lookup_join(
        lookup_join(pairs, a_segments, ["a"], "inner"),
        b_segments,
        ["b", "fragment"],
        "inner",
    )
    partial_overlap = F.size(F.array_intersect("of_a", "of_b"))
    return joined.groupBy(*pairs.columns).agg(F.sum(partial_overlap).alias("overlap"))


def _select_bucket_centers(members: DataFrame) -> DataFrame:
    """Select the member of each bucket most likely to match the rest, by highest ``room / size``."""
    rank = F.struct(F.col("room") / F.col("size"), "node")
    center = F.max_by(F.struct("node", "component", "size", "room"), rank)
    return members.groupBy("bucket").agg(center.alias("hub")).select("bucket", "hub.*")


def _with_probes(
    members: DataFrame, num_probes: int, rule: SimilarityConfig
) -> DataFrame:
    """Keep buckets that span multiple components, flagging about ``num_probes`` ``probes`` in each.

    Every unresolved pair has a member outside its bucket's largest component, so members of that
    component are never needed as probes. Members too large or small to match any other are dropped.
    """
    size = F.col("size")
    max_match_size = rule.largest_partner(F.col("room"), F.col("size"))
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .agg(
            F.count("*").alias("count"),
            F.min(size).alias("size"),
            F.max(max_match_size).alias("reach"),
        )
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).component.alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.min(size).alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        .filter(F.col("outsiders") > 0)
    )
    passes_size_filter = (max_match_size >= F.col("least_size")) & (
        size <= F.col("most_reach")
    )
    is_sampled = (
        F.pmod(F.xxhash64("node", F.lit(num_probes)), F.col("outsiders")) < num_probes
    )
    is_probe = is_sampled & (F.col("component") != F.col("largest"))
    unresolved_members = lookup_join(
        members, unresolved_buckets, ["bucket"], "inner"
    ).filter(passes_size_filter)
    return unresolved_members.select(*members.columns, is_probe.alias("probes"))


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup_join(rows.drop("component"), components, ["node"])
    return labelled.withColumn("component", F.coalesce("component", "node"))


class _CandidateTexts:
    """Distinct candidate texts, materialized as numbered ``nodes`` and their shingle sets."""

    def __init__(self, texts: DataFrame, screened: DataFrame, rule: SimilarityConfig):
        candidates = (
            screened.filter("may_link").select(*DOC_KEY_COLUMNS, "size").distinct()
        )
        self.nodes = materialize(
            candidates.withColumn("node", F.monotonically_increasing_id())
        )
        schema = "node long, segments array<array<long>>, parity array<long>"
        self._rule = rule
        self._sets = materialize(
            lookup_join(
                bloom_prefilter(texts, self.nodes, "doc_id"),
                self.nodes,
                DOC_KEY_COLUMNS,
                "inner",
            )
            .select("node", "text")
            .distinct()
            .mapInArrow(partial(_segment_shingle_sets, rule), schema)
        )

    def members(self) -> DataFrame:
        """Return bucket memberships, with each node initialized as its own component."""
        buckets = _build_buckets(self.nodes, _explode_segments(self._sets), self._rule)
        return buckets.withColumn("component", F.col("node"))

    def with_parity(self, members: DataFrame) -> DataFrame:
        return members.join(self._sets.select("node", "parity"), "node")

    def links_between(self, members: DataFrame, probes: DataFrame) -> DataFrame:
        """Return ``a, b, sizes, overlap`` for matches between members and same-bucket probes."""
        pairs = materialize(_generate_candidate_pairs(members, probes, self._rule))
        paired_nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
        pair_overlaps = overlaps(
            pairs, _explode_segments(bloom_prefilter(self._sets, paired_nodes, "node"))
        )
        is_match = self._rule.suffices(F.col("overlap"), F.col("sizes"), F.lit(0))
        return materialize(pair_overlaps.filter(is_match))


@keeping_only_result
def _find_text_components(
    texts: DataFrame, screened: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``digest, component`` for each candidate text."""
    candidates = _CandidateTexts(texts, screened, rule)
    members = candidates.members()
    edges = candidates.links_between(members, _select_bucket_centers(members))
    components = connected_components(edges)
    num_probes = _INITIAL_PROBES
    while True:
        members = materialize(
            _with_probes(_with_components(members, components), num_probes, rule)
        )
        if members.isEmpty():
            return _with_components(candidates.nodes, components).select(
                "digest", "component"
            )
        members_with_parity = candidates.with_parity(members)
        new_edges = candidates.links_between(
            members_with_parity, members_with_parity.filter("probes")
        )
        if not new_edges.isEmpty():
            edges = edges.unionByName(new_edges)
            components = connected_components(edges)
        members = members.filter(~F.col("probes")).drop("probes")
        num_probes = 4 * num_probes


def _build_block_pairs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a self-join, rebucketed by pair of blocks to keep every bucket small."""
    own_block = F.col("own")
    other_block = F.col("other")
    num_blocks = F.col("blocks")
    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / _BLOCK_MEMBERS).alias("blocks")
    )
    assigned = lookup_join(members, block_counts, ["bucket"]).withColumn(
        "own", F.pmod(F.xxhash64("node"), num_blocks)
    )
    join_key = F.array(
        "bucket", F.least(own_block, other_block), F.greatest(own_block, other_block)
    )

    def replicate_to_blocks(first_block: Column, last_block: Column) -> DataFrame:
        replicated = assigned.withColumn(
            "other", F.explode(F.sequence(first_block, last_block))
        )
        return replicated.withColumn("bucket", join_key).select(*members.columns)

    return replicate_to_blocks(own_block, num_blocks - 1), replicate_to_blocks(
        F.lit(0), own_block
    )


@keeping_only_result
def _find_similar_pairs(
    texts: DataFrame, screened: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``a, b, sizes, overlap`` for each similar pair, with texts keyed by ``DOC_KEY_COLUMNS``."""
    candidates = _CandidateTexts(texts, screened, rule)
    edges = candidates.links_between(
        *_build_block_pairs(candidates.with_parity(candidates.members()))
    )
    for side in "ab":
        doc_keys = candidates.nodes.select(
            F.col("node").alias(side), F.struct(*DOC_KEY_COLUMNS).alias("name")
        )
        edges = (
            lookup_join(edges, doc_keys, [side], "inner")
            .withColumn(side, F.col("name"))
            .drop("name")
        )
    return edges


@keeping_only_result
def similar_pairs(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, other_id, overlap, jaccard`` once for each similar pair of distinct texts.

    Exact duplicates are represented by their smallest id, and each pair lists the smaller id first.
    Texts without words never match. The output grows with the number of pairs, so for
    deduplication use ``near_duplicate_groups``, which needs only a small subset of them.
    """
    texts = select_texts(docs).withColumn("digest", digest())
    overlap = F.col("overlap")
    sorted_ids = F.sort_array(F.array("a.doc_id", "b.doc_id"))
    return _find_similar_pairs(texts, _apply_prefix_filter(texts, rule), rule).select(
        sorted_ids[0].alias("doc_id"),
        sorted_ids[1].alias("other_id"),
        overlap,
        (overlap / (F.col("sizes") - overlap)).alias("jaccard"),
    )


@keeping_only_result
def count_links(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, text_id, n_links`` per row, where ``n_links`` counts other matching rows.

    Exact duplicates are counted without generating their pairs. ``text_id`` is the id that
    represents the row's text in ``similar_pairs``.
    """
    texts = select_texts(docs).withColumn("digest", digest())
    screened = _apply_prefix_filter(texts, rule)
    exact_groups = materialize(
        screened.groupBy("digest").agg(
            F.min("doc_id").alias("text_id"), F.count("*").alias("rows")
        )
    )
    both_directions = F.stack(F.lit(2), "a.digest", "b.digest", "b.digest", "a.digest")
    directed_edges = _find_similar_pairs(texts, screened, rule).select(
        both_directions.alias("digest", "partner")
    )
    neighbor_counts = (
        lookup_join(directed_edges, exact_groups, ["digest"], "inner")
        .groupBy(F.col("partner").alias("digest"))
        .agg(F.sum("rows").alias("reached"))
    )
    n_links = F.when(
        F.col("size") > 0, F.col("rows") - 1 + F.zeroifnull("reached")
    ).otherwise(0)
    with_counts = lookup_join(
        screened, lookup_join(exact_groups, neighbor_counts, ["digest"]), ["digest"]
    )
    return with_counts.select("doc_id", "text_id", n_links.alias("n_links"))


@keeping_only_result
def near_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, digest, n_shingles, component_id, group_size, leads`` for every row.

    ``component_id`` is the smallest id in the row's connected component, ``group_size`` is the
    component's row count, and ``leads`` flags its representative text. Texts without words never
    match. Null ids are included, but ``component_id`` is null only if all ids in the group are null.
    """
    texts = select_texts(docs).withColumn("digest", digest())
    screened = _apply_prefix_filter(texts, rule)
    # Group by component, falling back to the digest. Each document without words is its own group.
    fallback_digest = F.when(F.col("component").isNull(), F.col("digest"))
    empty_doc_id = F.when(F.col("size") == 0, F.col("doc_id"))
    group_keys = ["component", "alone", "wordless"]
    rows = materialize(
        lookup_join(
            screened, _find_text_components(texts, screened, rule), ["digest"]
        ).withColumns({"alone": fallback_digest, "wordless": empty_doc_id})
    )
    rank = F.struct(F.col("doc_id").isNull().alias("nameless"), *DOC_KEY_COLUMNS)
    groups = rows.groupBy(*group_keys).agg(
        F.min(rank).alias("first"), F.count("*").alias("group_size")
    )
    return lookup_join(rows, groups, group_keys).select(
        *DOC_KEY_COLUMNS,
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        rank.eqNullSafe(F.col("first")).alias("leads"),
    )


def keep_one_per_group(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    Ties between rows with the same id and text are broken by the smallest hash of their columns.
    """
    representatives = near_duplicate_groups(docs, rule).filter("leads")
    representative_keys = representatives.select(
        F.struct(*DOC_KEY_COLUMNS).alias("identity")
    ).distinct()
    rows = docs.select(
        F.struct(doc_id(), digest()).alias("identity"), F.struct("*").alias("row")
    )
    min_hash_row = F.min_by(
        "row", F.xxhash64(F.to_json(F.col("row").withField("text", F.lit(""))))
    )
    # Group and join on the same key so the text is shuffled only once.
    deduplicated = rows.groupBy("identity").agg(min_hash_row.alias("row"))
    return deduplicated.join(representative_keys, "identity", "left_semi").select(
        "row.*"
    )
