"""Linear text models: training data sampling, distributed fitting and scoring."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import slice_batches, slices
from blotter.llm.documents import doc_id, select_texts
from blotter.llm.logistic import SparseRows, fit_logistic, sigmoid
from blotter.scratch import materialize

# The sampled ids are broadcast with their targets, at 16 bytes per example.
MAX_EXAMPLES = 1_000_000

_TEXT_BYTES_PER_SHARD = 16 << 20

Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class LinearScorer:
    """A logistic regression text model. It holds no Spark objects and can be pickled for reuse."""

    features: Featurizer
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text."""
        margins = [
            self.features(texts[row_slice]).times(self.weights)
            for row_slice in slices(texts)
        ]
        return sigmoid(np.concatenate([np.empty(0), *margins]) + self.intercept)

    def score(self, text: Column) -> Column:
        """Return the positive-class probability of ``text`` as a Spark column."""

        @F.arrow_udf("double")
        def linear_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(self.probabilities(texts))

        return linear_score(text)


def sample_training_examples(
    docs: DataFrame, targets: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text, target`` for at most ``max_examples`` documents that have a ``target``.

    Sampling is deterministic, based on a hash of the id. Identical texts are deduplicated and their
    targets averaged, so that a heavily duplicated text does not outweigh the others.
    """
    if not 0 < max_examples <= MAX_EXAMPLES:
        raise ValueError(f"max_examples must be between 1 and {MAX_EXAMPLES}")
    doc_targets = materialize(
        targets.filter(F.col("target").isNotNull())
        .groupBy(doc_id())
        .agg(F.avg("target").alias("target"))
        .join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
    )
    # Filter first: with only a limit, every task would send max_examples rows to a single task.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_targets.count(), 1)))
    sampled = (
        doc_targets.filter(sample_key < 2 * max_examples + 100)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    examples = select_texts(docs).join(F.broadcast(materialize(sampled)), "doc_id")
    return materialize(examples.groupBy("text").agg(F.avg("target").alias("target")))


def fit_scorer(
    examples: DataFrame, featurizer: Featurizer, num_features: int, l2: float
) -> LinearScorer:
    """Fit a logistic regression for ``target`` by averaging models trained on random shards.

    This takes one pass with no gradient exchange and, given thousands of examples per shard, is as
    accurate as a single fit (Zhang, Duchi and Wainwright, 2013). If either class is missing, the
    model predicts the smoothed positive rate for every text.
    """
    sums = (
        F.zeroifnull(F.sum(value))
        for value in (F.lit(1), "target", F.octet_length("text"))
    )
    num_examples, num_positives, text_bytes = examples.agg(*sums).first()
    if not (0 < num_positives < num_examples and num_features):
        odds = (num_positives + 1) / (num_examples - num_positives + 1)
        return LinearScorer(featurizer, np.zeros(num_features), math.log(odds))

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = [
            (featurizer(batch["text"]), np.array(batch["target"]))
            for batch in slice_batches(batches)
        ]
        if shard:
            weights = fit_logistic(*zip(*shard), num_features, l2)
            yield pa.record_batch(
                {"column": np.arange(num_features + 1), "weight": weights}
            )

    num_shards = text_bytes // _TEXT_BYTES_PER_SHARD + 1
    mean_weights = (
        examples.repartitionById(num_shards, F.pmod(F.hash("text"), F.lit(num_shards)))
        .sortWithinPartitions(F.xxhash64("text"))
        .mapInArrow(fit_shard, "column long, weight double")
        .groupBy("column")
        .agg(F.avg("weight").alias("weight"))
    )
    weights = mean_weights.toArrow().sort_by("column")["weight"].to_numpy()
    return LinearScorer(featurizer, weights[:-1], weights[-1])
