"""Tests for passage-level deduplication."""

import random

import pytest

from blotter.llm.passages import (
    AutomatonLimits,
    remove_duplicate_passages,
    trim_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, to_multiset, random_text, table


def test_removes_only_duplicate_passages_of_at_least_fifty_words(spark):
    passage = random_text(1, 50)
    other_passage = random_text(2, 50)
    rows = [
        (1, f"{passage} and {other_passage} and {passage}"),
        (2, f"before\t{passage.replace(' ', chr(10))}  after"),
        (3, f"only {other_passage.rpartition(' ')[0]}"),
        (4, passage.upper()),
        (9900, f"{random_text(901)} {random_text(902)} {random_text(903)}"),
        (9901, f"start {LONG_TEXT} end"),
        (9902, "echo " * 700),
        (9903, "echo " * 600 + "fades"),
        (None, passage),
        *EDGE_CASE_ROWS,
    ]
    actual = to_multiset(remove_duplicate_passages(table(spark, rows)))
    assert actual == to_multiset(brute_force.remove_repeated_spans(rows, 50))
    assert {row[0]: row[3] for row in actual if row[2]} == {
        2: "before after",
        9900: random_text(903),
        9901: "start end",
        9903: "fades",
    }


@pytest.mark.parametrize(
    ("size", "automata"),
    [(7, AutomatonLimits()), (12, AutomatonLimits(characters=40, stretches=15))],
    ids=["one shard", "crowded and salted shards"],
)
def test_overlapping_duplicate_removal_matches_brute_force(spark, size, automata):
    rng = random.Random(size)
    phrases = [rng.choices(["a", "b", "ab"], k=rng.randint(1, 25)) for _ in range(12)]
    rows = [
        (
            doc_id,
            " ".join(
                word
                for phrase in rng.choices(phrases, k=6)
                for word in phrase[doc_id % 3 :]
            ),
        )
        for doc_id in rng.sample(range(1000), 150)
    ]
    deduplicated_df = remove_duplicate_passages(table(spark, rows), size, automata)
    assert to_multiset(deduplicated_df) == to_multiset(
        brute_force.remove_repeated_spans(rows, size)
    )


def test_trim_documents_preserves_whitespace_and_columns(spark):
    passage = random_text(1, 120)
    cases = {
        f"  Títle\n\n{passage}\nfirst\tline\n": "  Títle\n\nfirst\tline\n",
        f"{passage} between\r\n{passage}": "between\r\n",
        passage.replace(" ", "\n"): "",
    }
    input_rows, expected_rows = (
        list(enumerate(texts, 2)) * 2 for texts in (cases, cases.values())
    )
    unchanged_rows = [(1, f"{passage}\n\n"), *EDGE_CASE_ROWS]
    trimmed_df = trim_documents(table(spark, input_rows + unchanged_rows))
    assert to_multiset(trimmed_df) == to_multiset(
        table(spark, expected_rows + unchanged_rows)
    )
    assert trimmed_df.columns == table(spark, []).columns


def test_remove_duplicate_passages_handles_empty_input(spark):
    assert remove_duplicate_passages(table(spark, [])).count() == 0
