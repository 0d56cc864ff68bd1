"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (ACL 2012), with a logistic loss. N-grams are
extracted from lowercased, space-padded words, so stems, inflections and spelling variants share
features, and each distinct word in a batch is processed only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_starts,
    slice_batches,
)
from blotter.llm.documents import limit_arrow_batch_size, select_texts, text_or_empty
from blotter.llm.linear import LinearScorer, fit_scorer, sample_training_examples
from blotter.llm.logistic import SparseRows
from blotter.llm.words import MULTIPLIER, split_words
from blotter.scratch import materialize, scratch_scope
from blotter.sizing import estimate_task_count

THRESHOLD = 0.5

_NGRAM_SIZES = range(3, 8)
_BUCKET_BITS = 22
_SENTENCE_WORDS = 20


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and hash buckets of the character n-grams of each size."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(words), "", " ")
    data, _ = get_bytes_and_offsets(padded)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    word_indices = offsets_to_row_indices(
        lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    )
    hashes = np.ones(len(code_points) + 1, np.uint64)
    for size in range(1, _NGRAM_SIZES.stop):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * MULTIPLIER
        if size in _NGRAM_SIZES:
            within_word = np.flatnonzero(
                word_indices[: len(hashes)] == word_indices[size - 1 :]
            )
            yield word_indices[within_word], (
                hashes[within_word] >> np.uint64(64 - _BUCKET_BITS)
            ).view(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per bucket in toxic and clean texts, deduplicating words within each text."""
    toxic, clean = np.zeros((2, 1 << _BUCKET_BITS))
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        vocab, vocab_indices = words.vocabulary()
        doc_word_keys = np.sort(
            offsets_to_row_indices(words.bounds) << 32 | vocab_indices
        )
        doc_word_keys = doc_word_keys[run_starts(doc_word_keys)]
        targets = batch["target"].to_numpy()[doc_word_keys >> 32]
        word_ids = doc_word_keys.astype(np.int32)
        toxic_doc_freq = np.bincount(word_ids, targets)
        clean_doc_freq = np.bincount(word_ids, 1 - targets)
        for word_indices, buckets in _hash_ngrams(vocab):
            np.add.at(toxic, buckets, toxic_doc_freq[word_indices])
            np.add.at(clean, buckets, clean_doc_freq[word_indices])
    nonzero = np.flatnonzero(toxic + clean)
    yield pa.record_batch(
        {"bucket": nonzero, "toxic": toxic[nonzero], "clean": clean[nonzero]}
    )


def _log_count_ratios(
    examples: DataFrame, max_features: int, smoothing: float
) -> pa.Table:
    """Return ``bucket, ratio`` for the buckets whose counts differ most significantly by class."""
    toxic, clean = F.col("toxic"), F.col("clean")
    # Each task emits most of the buckets to the shuffle, so coalesce to avoid tiny tasks.
    counts = materialize(
        examples.coalesce(estimate_task_count(examples, 32 << 20))
        .mapInArrow(_count_ngrams, "bucket long, toxic double, clean double")
        .groupBy("bucket")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
    )
    toxic_rate = (
        counts.agg((F.sum(toxic) + 1) / (F.sum(toxic + clean) + 2)).first()[0] or 0.5
    )
    # Smoothing is proportional to the class totals, so rare n-grams are not biased to either class.
    ratio = F.log(
        (toxic / toxic_rate + smoothing) / (clean / (1 - toxic_rate) + smoothing)
    )
    significance = F.abs(toxic - toxic_rate * (toxic + clean)) / F.sqrt(
        toxic + clean + smoothing
    )
    top_buckets = counts.orderBy(significance.desc(), "bucket").limit(max_features)
    return top_buckets.select("bucket", ratio.alias("ratio")).toArrow()


@dataclass(frozen=True)
class _ScaledNgramFeaturizer:
    """Computes the square root of each n-gram's rate, multiplied by its log-count ratio.

    Rates are length-normalized so that text length alone does not drive the score.
    """

    buckets: np.ndarray
    ratios: np.ndarray

    def __call__(self, texts: pa.Array) -> SparseRows:
        bucket_to_column = np.full(1 << _BUCKET_BITS, -1, np.int32)
        bucket_to_column[self.buckets] = np.arange(len(self.buckets))
        words = split_words(texts)
        vocab, vocab_indices = words.vocabulary()
        word_column_keys = np.concatenate(
            [
                word_indices << 32 | bucket_to_column[buckets]
                for word_indices, buckets in _hash_ngrams(vocab)
            ]
        )
        word_column_keys = np.sort(word_column_keys[word_column_keys >= 0])
        offsets = (word_column_keys >> 32).searchsorted(np.arange(len(vocab) + 1))
        term_counts = SparseRows.summed(
            len(texts), offsets_to_row_indices(words.bounds), vocab_indices
        )
        ngrams_per_word = np.diff(offsets)[term_counts.columns]
        columns = word_column_keys.astype(np.int32)[
            concat_ranges(offsets[term_counts.columns], ngrams_per_word)
        ]
        counts = SparseRows.summed(
            len(texts),
            np.repeat(term_counts.rows, ngrams_per_word),
            columns,
            np.repeat(term_counts.values, ngrams_per_word),
        )
        rates = counts.values / (1 + words.counts[counts.rows] / _SENTENCE_WORDS)
        values = np.sqrt(rates) * self.ratios[counts.columns]
        return SparseRows(len(texts), counts.rows, counts.columns, values)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 2_000,
    smoothing: float = 1.0,
    l2: float = 0.1,
) -> LinearScorer:
    """Train a ``labels.toxic`` classifier on the full text of up to ``max_examples`` documents.

    Null labels, null ids and labels with no matching document are ignored; conflicting labels are
    averaged. If there are no usable labels, every text scores 1/3, which is below the threshold.
    """
    targets = labels.select("doc_id", F.col("toxic").cast("double").alias("target"))
    with scratch_scope():
        examples = sample_training_examples(docs, targets, max_examples)
        ratios = _log_count_ratios(examples, max_features, smoothing)
        featurizer = _ScaledNgramFeaturizer(
            ratios["bucket"].to_numpy(), ratios["ratio"].to_numpy()
        )
        if examples.isEmpty():
            return LinearScorer(featurizer, np.zeros(0), -math.log(2))
        return fit_scorer(examples, featurizer, len(ratios), l2)


def score_toxicity(docs: DataFrame, model: LinearScorer) -> DataFrame:
    """Return ``doc_id, score, predicted``. Texts with no known n-grams use only the intercept."""
    scored = select_texts(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: LinearScorer) -> DataFrame:
    """Return the documents that score below the toxicity threshold."""
    return limit_arrow_batch_size(docs).filter(model.score(text_or_empty()) < THRESHOLD)
