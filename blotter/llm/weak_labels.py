"""A quality classifier trained with weak supervision, without manual labels.

Heuristic labeling functions vote on each document or abstain. Their accuracies are estimated from
their agreement across the corpus, using the expectation-maximisation (EM) algorithm of Dawid and
Skene (1979). The posteriors serve as soft labels for a linear model on hashed features, which also
generalizes to documents on which the labeling functions abstain or conflict.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    offsets_to_row_indices,
    run_starts,
    slice_batches,
)
from blotter.llm.documents import limit_arrow_batch_size, select_texts, text_or_empty
from blotter.llm.linear import LinearScorer, fit_scorer, sample_training_examples
from blotter.llm.logistic import SparseRows, sigmoid
from blotter.llm.words import TokenizedTexts, hash_strings, mix64, split_words
from blotter.scratch import materialize, scratch_scope

THRESHOLD = 0.5
BAD, ABSTAIN, GOOD = range(3)

# Counts per vote pattern are collected to the driver, so cap them at 3**12 rows.
_MAX_LABELING_FUNCTIONS = 12
# Word fractions are unreliable for texts with fewer words than this.
_MIN_WORDS = 10
_NUM_FEATURES = 1 << 15
_NUM_SIGNAL_BINS = 10


@dataclass(frozen=True)
class LabelingFunction:
    """Votes on whether a signal is in the good or bad range, and abstains outside both."""

    signal: str
    good: tuple[float, float]
    bad: tuple[float, float]

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        value = F.when(F.col("n_words") >= _MIN_WORDS, F.col(self.signal))
        label = F.when(value.between(*self.good), GOOD).when(
            value.between(*self.bad), BAD
        )
        return label.otherwise(ABSTAIN)


LABELING_FUNCTIONS = (
    LabelingFunction("plain_words", good=(0.7, 1.0), bad=(0.0, 0.5)),
    LabelingFunction("symbol_words", good=(0.0, 0.05), bad=(0.25, 1.0)),
    LabelingFunction("capital_words", good=(0.0, 0.1), bad=(0.5, 1.0)),
    LabelingFunction("short_words", good=(0.15, 0.7), bad=(0.0, 0.07)),
    LabelingFunction("sentence_ends", good=(0.02, 0.25), bad=(0.0, 0.005)),
    LabelingFunction("commonest_word", good=(0.0, 0.12), bad=(0.25, 1.0)),
    LabelingFunction("repeated_words", good=(0.0, 0.45), bad=(0.75, 1.0)),
    LabelingFunction("repeated_trigrams", good=(0.0, 0.15), bad=(0.5, 1.0)),
)


def _classify_words(words: pa.Array) -> dict[str, pa.BooleanArray]:
    trimmed = pc.utf8_trim(words, ".,;:?()\"'")
    is_alpha = pc.utf8_is_alpha(trimmed)
    return {
        "plain_words": is_alpha,
        "symbol_words": _contains_any(words, b"#*$%&|<>{}[]\\^~=_"),
        "capital_words": pc.and_(
            pc.utf8_is_upper(words), pc.greater(pc.utf8_length(trimmed), 1)
        ),
        "short_words": pc.and_(is_alpha, pc.less_equal(pc.utf8_length(trimmed), 3)),
        "sentence_ends": pc.or_(pc.ends_with(words, "."), pc.ends_with(words, "?")),
    }


def _contains_any(words: pa.Array, characters: bytes) -> pa.BooleanArray:
    data, offsets = get_bytes_and_offsets(words)
    return pa.array(
        np.diff(lengths_to_offsets(np.isin(data, list(characters)))[offsets]) > 0
    )


def _count_duplicates(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the duplicates in each row, in total and for the most frequent value.

    The first occurrence of a value is not counted.
    """
    num_rows = len(offsets) - 1
    row_bits = np.uint64(max(num_rows.bit_length(), 1))
    row_indices = offsets_to_row_indices(offsets)
    keys = np.sort(
        row_indices.view(np.uint64) << (np.uint64(64) - row_bits) | values >> row_bits
    )
    starts = np.flatnonzero(run_starts(keys))
    duplicates = np.diff(starts, append=len(keys)) - 1
    max_duplicates = np.zeros(num_rows, np.int64)
    np.maximum.at(max_duplicates, row_indices[starts], duplicates)
    return np.bincount(row_indices[starts], duplicates, num_rows), max_duplicates


def compute_signals(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute each text's quality signals as fractions of its word count, or 0 if it has none."""
    vocab, vocab_indices = words.vocabulary()
    counts = {
        name: np.diff(
            lengths_to_offsets(mask.to_numpy(zero_copy_only=False)[vocab_indices])[
                words.bounds
            ]
        )
        for name, mask in _classify_words(vocab).items()
    }
    counts["repeated_words"], counts["commonest_word"] = _count_duplicates(
        mix64(vocab_indices.astype(np.uint64)), words.bounds
    )
    counts["repeated_trigrams"], _ = _count_duplicates(*words.ngrams(3))
    return {name: count / np.maximum(words.counts, 1) for name, count in counts.items()}


def measure_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_words`` and one column per signal from ``compute_signals``."""

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            base_columns = {"doc_id": batch["doc_id"], "n_words": words.counts}
            yield pa.record_batch(base_columns | compute_signals(words))

    names = compute_signals(split_words(pa.array([], pa.string())))
    schema = ", ".join(
        ["doc_id long", "n_words long", *(f"{name} double" for name in names)]
    )
    return select_texts(docs).mapInArrow(measure_batches, schema)


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene label model.

    ``likelihoods`` is indexed by ``[labeling function, true class, vote]``, where class 0 is bad.
    ``prior`` is the fraction of good texts.
    """

    likelihoods: np.ndarray
    prior: float

    @classmethod
    def estimate(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iter: int = 200
    ) -> "LabelModel":
        """Fit the model to vote patterns and their counts using EM.

        At initialization, any two ``BAD`` votes outweigh all ``GOOD`` votes. This only determines
        which latent class is the good one and which local optimum is reached.
        """
        one_hot_votes = np.eye(3)[patterns]
        p_good = np.clip(1 - 0.45 * (patterns == BAD).sum(axis=1), 0.05, 0.95)
        for _ in range(max_iter):
            weights = np.stack([1 - p_good, p_good]) * counts
            vote_counts = np.einsum("tp,plv->ltv", weights, one_hot_votes) + 1
            prior = (weights[1].sum() + 2) / (counts.sum() + 3)
            model = cls(
                vote_counts / vote_counts.sum(axis=2, keepdims=True), float(prior)
            )
            prev_p_good = p_good
            p_good = model.posteriors(patterns)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeling function, excluding abstentions."""
        bad = (1 - self.prior) * self.likelihoods[:, 0]
        good = self.prior * self.likelihoods[:, 1]
        correct = bad[:, BAD] + good[:, GOOD]
        return correct / (correct + bad[:, GOOD] + good[:, BAD])

    def _log_odds(self) -> tuple[float, np.ndarray]:
        """Return the good class's prior log-odds and the log-likelihood ratio of each vote.

        Abstentions contribute 0.
        """
        log_ratios = np.log(self.likelihoods[:, 1] / self.likelihoods[:, 0])
        log_ratios[:, ABSTAIN] = 0
        return float(np.log(self.prior / (1 - self.prior))), log_ratios

    def posteriors(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each vote pattern."""
        prior_log_odds, log_ratios = self._log_odds()
        return sigmoid(
            prior_log_odds
            + log_ratios[np.arange(len(log_ratios)), patterns].sum(axis=1)
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability of the good class for an array column of votes."""
        prior_log_odds, log_ratios = self._log_odds()
        terms = (F.lit(row.tolist())[votes[i]] for i, row in enumerate(log_ratios))
        return 0.5 + 0.5 * F.tanh(sum(terms, F.lit(prior_log_odds)) / 2)


def _hashed_features(texts: pa.Array) -> SparseRows:
    """Build hashed features from word, first-character and suffix rates, plus binned signals."""
    words = split_words(texts)
    vocab, vocab_indices = words.vocabulary()
    term_counts = SparseRows.summed(
        len(texts), offsets_to_row_indices(words.bounds), vocab_indices
    )
    term_freqs = (
        term_counts.values / np.maximum(words.counts, _MIN_WORDS)[term_counts.rows]
    )
    word_features = [
        vocab,
        pc.utf8_slice_codeunits(vocab, 0, 1),
        pc.utf8_slice_codeunits(vocab, -2),
    ]
    feature_groups = [
        (term_counts.rows, hash_strings(feature)[term_counts.columns], term_freqs)
        for feature in word_features
    ]
    eligible_rows = np.flatnonzero(words.counts >= _MIN_WORDS)
    for values in compute_signals(words).values():
        feature_groups.append(
            (
                eligible_rows,
                (values[eligible_rows] * _NUM_SIGNAL_BINS).astype(np.uint64),
                np.ones(len(eligible_rows)),
            )
        )
    rows, hashes, values = zip(*feature_groups)
    columns = [
        mix64(mix64(group_hashes) + np.uint64(i)) % _NUM_FEATURES
        for i, group_hashes in enumerate(hashes)
    ]
    rows, columns, values = map(np.concatenate, (rows, columns, values))
    return SparseRows.summed(len(texts), rows, columns.view(np.int64), values)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted label model and the linear scorer trained on its soft labels."""

    label_model: LabelModel
    scorer: LinearScorer

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good, or 0 if it has no words."""
        return F.when(
            text.rlike(r"[^\x20\x09-\x0D]"), self.scorer.score(text)
        ).otherwise(0.0)


def train_quality(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_examples: int = 20_000,
    l2: float = 1.0,
) -> QualityClassifier:
    """Fit the label model on all documents and the scorer on at most ``max_examples``.

    Both steps deduplicate texts. All labeling functions abstain on texts with fewer than ten words,
    so their soft label is the corpus prior. Documents with a null id are not training examples.
    """
    if not 0 < len(labeling_functions) <= _MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"between 1 and {_MAX_LABELING_FUNCTIONS} labellers are supported"
        )
    votes = F.array(*[lf.vote() for lf in labeling_functions]).alias("votes")
    with scratch_scope():
        signals = materialize(measure_signals(docs))
        # Texts with identical signals are treated as duplicates when counting votes.
        pattern_counts = (
            signals.drop("doc_id").distinct().groupBy(votes).count().toArrow()
        )
        patterns = (
            pc.list_flatten(pattern_counts["votes"])
            .to_numpy()
            .reshape(-1, len(labeling_functions))
        )
        label_model = LabelModel.estimate(patterns, pattern_counts["count"].to_numpy())
        target = F.round(label_model.posterior(F.col("votes")), 3).alias("target")
        targets = signals.select("doc_id", votes).select("doc_id", target)
        examples = sample_training_examples(docs, targets, max_examples)
        return QualityClassifier(
            label_model, fit_scorer(examples, _hashed_features, _NUM_FEATURES, l2)
        )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return ``doc_id, score, kept``. Null, empty and blank texts score 0."""
    scored = select_texts(docs).select(
        "doc_id", classifier.score(F.col("text")).alias("score")
    )
    return scored.withColumn("kept", F.col("score") >= THRESHOLD)


def drop_low_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return the documents that ``score_quality`` keeps, dropping null, empty and blank texts."""
    return limit_arrow_batch_size(docs).filter(
        classifier.score(text_or_empty()) >= THRESHOLD
    )
