"""Tests for the toxicity classifier and the weakly supervised quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import toxicity, weak_labels
from blotter.llm.linear import sample_training_examples
from blotter.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel
from blotter.llm.words import split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    random_text,
    random_words,
    random_toxic_text,
    table,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (
            doc_id,
            random_toxic_text(doc_id) if doc_id % 5 == 0 else random_text(doc_id, 60),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (5, 1),
        (9001, 0),
        (9005, 0),
        (9006, 0),
        (77777, 1),
    ]
    return toxicity.train_toxicity(
        table(spark, docs + EDGE_CASE_ROWS),
        create_labels_df(spark, labels + edge_case_labels),
    )


def test_toxicity_model_generalizes_to_unseen_texts(spark, model):
    toxic = [
        (doc_id, random_toxic_text(doc_id).upper()) for doc_id in range(1000, 1100)
    ]
    clean = [
        (doc_id, random_text(doc_id, doc_id % 300)) for doc_id in range(2000, 2300)
    ]
    scored_rows = toxicity.score_toxicity(table(spark, toxic + clean), model).collect()
    assert {row.doc_id for row in scored_rows if row.predicted} == dict(toxic).keys()
    assert sum(0 <= row.score <= 1 for row in scored_rows) == 400


def test_detects_most_unseen_inflections_of_toxic_stems(model):
    inflected = pa.array(
        [random_toxic_text(seed, "ing!") for seed in range(1000, 1100)]
    )
    assert (model.probabilities(inflected) >= toxicity.THRESHOLD).mean() > 0.9


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    filtered_df = toxicity.drop_toxic(
        table(
            spark,
            [(None, random_toxic_text(7)), (1, random_toxic_text(8)), *EDGE_CASE_ROWS],
        ),
        model,
    )
    assert to_multiset(filtered_df) == to_multiset(table(spark, EDGE_CASE_ROWS))
    assert toxicity.drop_toxic(table(spark, []), model).count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 4)])
def test_toxicity_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = table(spark, [(1, random_text(1)), (2, random_text(2)), (3, None)])
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.train_toxicity(docs_df, create_labels_df(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 3)


def test_training_sample_is_capped_and_deduplicated(spark):
    docs_df = table(
        spark, [(doc_id, random_text(max(doc_id, 50))) for doc_id in range(100)]
    )
    targets_df = spark.createDataFrame(
        [(doc_id, 1.0) for doc_id in range(999)], "doc_id long, target double"
    )
    assert sample_training_examples(docs_df, targets_df, 100).count() == 50
    assert 0 < sample_training_examples(docs_df, targets_df, 10).count() <= 10


def test_expectation_maximization_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.5])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((50_000, 6)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx(0.7, abs=0.02)
    majority = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert ((model.posteriors(votes) > 0.5) == is_good[:, 0]).mean() > (
        majority == is_good[:, 0]
    ).mean()


def test_quality_signals_match_hand_computed_values():
    signals = weak_labels.compute_signals(
        split_words(pa.array(["to be or to be or NOT #1.", None]))
    )
    assert {name: (8 * values).tolist() for name, values in signals.items()} == {
        "plain_words": [7, 0],
        "symbol_words": [1, 0],
        "capital_words": [1, 0],
        "short_words": [7, 0],
        "sentence_ends": [1, 0],
        "repeated_words": [3, 0],
        "commonest_word": [1, 0],
        "repeated_trigrams": [1, 0],
    }


def low_quality_text(seed):
    words = random_words(seed, 80)
    variants = [
        [f"{word}$$$" for word in words],
        words[:2] * 40,
        [f"{w.upper()}!!" for w in words],
    ]
    return " ".join(variants[seed % 3])


def test_quality_classifier_learns_without_labels(spark):
    def build_corpus(doc_ids):
        return [
            (
                doc_id,
                low_quality_text(doc_id) if doc_id % 5 == 0 else random_text(doc_id),
            )
            for doc_id in doc_ids
        ]

    classifier = weak_labels.train_quality(
        table(spark, build_corpus(range(500)) + EDGE_CASE_ROWS)
    )
    held_out_df = weak_labels.score_quality(
        table(spark, build_corpus(range(1000, 1200))), classifier
    )
    assert to_multiset(held_out_df, "doc_id", "kept") == to_multiset(
        [(doc_id, doc_id % 5 > 0) for doc_id in range(1000, 1200)]
    )
    edge_cases = weak_labels.score_quality(
        table(spark, EDGE_CASE_ROWS), classifier
    ).collect()
    assert len(edge_cases) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in edge_cases
    )
    assert {row.score for row in edge_cases if row.doc_id in (9001, 9002, 9003)} == {0}
    mixed_df = table(spark, build_corpus(range(1000, 1010)) + EDGE_CASE_ROWS[:3])
    expected_df = table(
        spark, build_corpus(doc_id for doc_id in range(1000, 1010) if doc_id % 5)
    )
    assert to_multiset(
        weak_labels.drop_low_quality(mixed_df, classifier)
    ) == to_multiset(expected_df)


def test_quality_classifier_handles_empty_input(spark):
    docs_df = table(spark, [])
    assert (
        weak_labels.score_quality(docs_df, weak_labels.train_quality(docs_df)).count()
        == 0
    )
