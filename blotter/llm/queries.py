"""Run each operator on a data directory with production settings and report output digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    bpe,
    decontamination,
    jaccard,
    passages,
    personal_data,
    quality_rules,
    sharding,
    token_files,
    toxicity,
    weak_labels,
)
from blotter.llm.documents import load
from blotter.scratch import scratch_dir

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def tokenizer_path(name: str) -> str:
    """Return a vocabulary file's path under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_holdout() -> Column:
    """Return whether ``doc_id`` is in the 20% of ids held out from training for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return load(spark, data_dir, "labels").filter(~is_holdout())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched items and minimum edit distance."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.array_min("leaks.distance").alias("edit_distance"),
    )


def token_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token plane files, read them back and summarize each document."""
    path = scratch_dir(spark, "tokens")
    tokenizer = tokenizer_path(TOKENIZER_FILE)
    docs = load(spark, data_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer, END_OF_DOCUMENT)
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that occur in earlier documents and summarize the remaining text."""
    deduped = passages.remove_duplicate_passages(load(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the training labels and score every document."""
    docs = load(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, training_labels(spark, data_dir))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", is_holdout().alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data per document: counts by kind, a digest of seed spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return personal_data.find_personal_data(load(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, personal_data.SEED_ENTITY_NAMES),
        F.sha2(format_spans(filter_spans(*personal_data.SEED_ENTITY_NAMES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(personal_data.DISCOVERED),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    groups = jaccard.near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def jump_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, and its assignment if one more shard were added."""
    return sharding.plan_shards(load(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (F.col("text_bytes") + ROW_OVERHEAD_BYTES).alias("size"),
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.assign_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by replaying BPE merges, then decode it."""
    vocabulary = bpe.Vocabulary.read(tokenizer_path(RANK_FILE))
    docs = load(spark, data_dir, "documents")
    return bpe.encode_documents(docs, vocabulary, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and apply cutoffs calibrated per language."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    return quality_rules.evaluate_quality(docs, labels, stratum=F.col("lang")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def weak_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on heuristic labels only and score every document."""
    docs = load(spark, data_dir, "documents")
    return weak_labels.score_quality(docs, weak_labels.train_quality(docs))
