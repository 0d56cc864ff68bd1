"""Tests for grouping near-duplicate documents by Jaccard similarity."""

import math
import random
from collections import Counter

import pytest

from blotter.llm import jaccard
from blotter.llm.jaccard import (
    SimilarityConfig,
    keep_one_per_group,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    random_text,
    random_words,
    table,
)

COLUMNS = ["doc_id", "n_shingles", "component_id"]


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    rows = [
        *[
            (1, numbered_words(0, 104)),
            (2, numbered_words(0, 84)),
            (3, numbered_words(0, 68)),
        ],
        *[(4, numbered_words(500, 604)), (5, numbered_words(500, 583))],
        *[(6, "Three Short words"), (7, "three\nshort  WORDS"), (8, "three short")],
        *[
            (9, "É a"),
            (10, "é a"),
            (11, None),
            (12, f"{LONG_TEXT} more"),
            (13, random_text(903)),
        ],
        *EDGE_CASE_ROWS,
    ]
    groups = to_multiset(near_duplicate_groups(table(spark, rows)), *COLUMNS)
    assert groups == to_multiset(brute_force.jaccard_components(rows))
    duplicates = {
        doc_id: component_id
        for doc_id, _, component_id in groups
        if doc_id != component_id
    }
    assert duplicates == {2: 1, 3: 1, 7: 6, 9005: 12, None: 13}


def test_small_sets_match_smallest_subset_meeting_threshold(spark):
    rows = []
    for doc_id in range(0, 4000, 2):
        size, start = 1 + doc_id // 2 % 50, 100 * doc_id
        subset_size = math.ceil(size * 4 / 5)
        rows += [
            (doc_id + i, numbered_words(start, start + 4 + n_shingles))
            for i, n_shingles in enumerate([size, subset_size])
        ]
    assert to_multiset(near_duplicate_groups(table(spark, rows)), "group_size") == {
        (2,): 4000
    }


@pytest.mark.parametrize(
    "rule", [SimilarityConfig(), SimilarityConfig(words=2, percent=60, fragments=3)]
)
def test_groups_near_threshold_match_brute_force(spark, rule):
    rng = random.Random(3)
    texts = [random_words(seed, 40 + 9 * seed) for seed in range(8)]
    while len(texts) < 400:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 20 // rule.words)):
            words[rng.randrange(len(words))] = rng.choice(
                ["one", "two", str(rng.random())]
            )
        texts.append(words)
    rows = list(zip(rng.sample(range(10_000), 400), map(" ".join, texts)))
    expected = brute_force.jaccard_components(rows, rule.words, rule.percent)
    assert 8 < len({component_id for _, _, component_id in expected}) < 300
    assert to_multiset(
        near_duplicate_groups(table(spark, rows), rule), *COLUMNS
    ) == to_multiset(expected)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each `jaccard.overlaps` call."""
    pair_counts = []
    original_overlaps = jaccard.overlaps

    def overlaps_spy(pairs, segments):
        pair_counts.append(pairs.count())
        return original_overlaps(pairs, segments)

    monkeypatch.setattr(jaccard, "overlaps", overlaps_spy)
    return pair_counts


def test_large_matching_and_non_matching_groups_need_few_comparisons(spark, compared):
    def generate_edited_text(doc_id):
        words = random_words(4, 120)
        for pos in random.Random(doc_id).sample(range(5, 115, 5), 3):
            words[pos] = f"edit{doc_id}"
        return " ".join(words)

    near_duplicates = [
        (doc_id, f"{random_text(1, 150)} ending{doc_id}") for doc_id in range(1500)
    ]
    templated = [
        (doc_id, f"{random_text(2, 170)} {random_text(doc_id, 30)}")
        for doc_id in range(1500, 3000)
    ]
    exact_duplicates = [(doc_id, random_text(3)) for doc_id in range(3000, 4500)]
    borderline = [
        (doc_id, f"{random_text(5, 30)} {generate_edited_text(doc_id)}")
        for doc_id in range(4500, 4800)
    ]
    groups_df = near_duplicate_groups(
        table(spark, near_duplicates + templated + exact_duplicates + borderline)
    )
    assert to_multiset(groups_df.filter("doc_id < 4500"), "group_size") == {
        (1500,): 3000,
        (1,): 1500,
    }
    assert to_multiset(groups_df.filter("doc_id >= 4500"), *COLUMNS) == to_multiset(
        brute_force.jaccard_components(borderline)
    )
    assert sum(compared) < 10_000 and sum(compared[1:]) < 1000


def test_links_match_brute_force_when_buckets_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_MEMBERS", 4)
    rows = [
        (doc_id, numbered_words(doc_id % 40, 104 + doc_id % 50))
        for doc_id in range(230)
    ]
    rows += [
        (300, f"{random_text(901)} more"),
        (301, "SOLITARY"),
        (302, ""),
        *EDGE_CASE_ROWS,
    ]
    edges = brute_force.jaccard_edges(rows)
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    expected_pairs = {
        (
            *sorted([first_id_by_text[rows[a][1]], first_id_by_text[rows[b][1]]]),
            overlap,
            overlap / union,
        )
        for a, b, overlap, union in edges
        if rows[a][1] != rows[b][1]
    }
    assert to_multiset(jaccard.similar_pairs(table(spark, rows))) == to_multiset(
        list(expected_pairs)
    )
    degrees = Counter(node for edge in edges for node in edge[:2])
    link_counts = to_multiset(
        jaccard.count_links(table(spark, rows)), "doc_id", "n_links"
    )
    assert link_counts == to_multiset(
        [(doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows)]
    )


def test_count_links_handles_empty_input(spark):
    assert jaccard.count_links(table(spark, [])).count() == 0


def test_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (2, random_text(1)),
        (1, f"{random_text(1)} too"),
        (3, random_text(1)),
        (4, ""),
        *EDGE_CASE_ROWS,
    ]
    expected = [(1, f"{random_text(1)} too"), (4, ""), *dict.fromkeys(EDGE_CASE_ROWS)]
    assert to_multiset(keep_one_per_group(table(spark, rows))) == to_multiset(
        table(spark, expected)
    )
