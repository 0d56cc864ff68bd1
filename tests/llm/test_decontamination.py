"""Tests for detecting benchmark contamination in documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.cgk import BOUNDARY, PHASES, Walk
from blotter.llm.decontamination import drop_contaminated, find_leaks
from blotter.llm.item_index import ItemIndex, Tolerance, substring_edit_distance
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    random_text,
    random_words,
    table,
)

SYMBOLS = st.lists(st.integers(1, 4), min_size=1, max_size=70)


def create_items_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_words = random_words(rng.random(), 1)
        words[pos : pos + 1] = rng.choice([[], new_words, [*new_words, words[pos]]])
    return words


@settings(deadline=None)
@given(SYMBOLS, SYMBOLS)
def test_bit_parallel_edit_distance_matches_brute_force(item, text):
    assert substring_edit_distance(item, text) == brute_force.distance_within(
        item, text
    )


@settings(deadline=None)
@given(SYMBOLS, st.integers(0, PHASES - 1), st.integers(0, 99))
def test_vectorized_walk_matches_iterative_walk(symbols, phase, seed):
    walk = Walk.draw(np.random.default_rng(seed), alphabet=5, span=4, bits=2)
    expected, step = [0] * len(symbols), phase
    for pos, symbol in enumerate(symbols):
        advances = False
        while not advances:
            advances = (walk.coins[symbol] + 1) >> step % PHASES & 1
            expected[pos], step = expected[pos] + 1, step + 1
    assert walk.stays(np.array([3, BOUNDARY, *symbols]), phase)[2:].tolist() == expected


@pytest.mark.parametrize("edit_rate", [0.15, 0.25])
def test_meets_target_recall_at_edit_limit_with_exact_distances(edit_rate):
    rng = random.Random(1)
    items = [random_words(seed, rng.randint(8, 60)) for seed in range(100)]
    contaminated_docs = [
        random_words(seed, 9)
        + apply_random_edits(item, int(edit_rate * len(item)), rng)
        + ["end"]
        for seed, item in enumerate(items * 6, 1000)
    ]
    index = ItemIndex(pa.array(map(" ".join, items)), Tolerance(edit_rate, recall=0.99))
    matches = index.matches(pa.array(map(" ".join, contaminated_docs)))
    assert sum((row, row % 100) in matches for row in range(600)) >= 0.99 * 600
    for (row, item), distance in matches.items():
        assert distance == brute_force.distance_within(
            items[item], contaminated_docs[row]
        )


def test_finds_exact_matches_of_any_length():
    items = [
        f"q{size} " + " ".join(random_words(size, size - 1)) for size in range(1, 40)
    ]
    texts = [
        f"{random_text(seed, seed % 7)} {item} tail"
        for seed, item in enumerate(items * 5)
    ]
    expected = {(row, row % len(items)): 0 for row in range(len(texts))}
    assert ItemIndex(pa.array(items)).matches(pa.array(texts)) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_reports_leaks_only_within_edit_limit(spark, block_bytes):
    words = random_words(1, 20)
    item = " ".join(words)
    unicode_item = "Die Straße, sagt 東京, ist lang und breit."
    benchmark_df = create_items_df(
        spark, [(1, item), (1, item), (None, unicode_item), (3, None), (4, "?!")]
    )

    def substitute_words(count):
        return " ".join(
            "zzz" if i % 5 == 2 and i < 5 * count else word
            for i, word in enumerate(words)
        )

    cases = {
        1: (f"{random_text(2)} {substitute_words(3)}", [(1, 20, 3)]),
        2: (substitute_words(4), []),
        3: (f"{LONG_TEXT}\n{item.upper().replace(' ', '!! ')}", [(1, 20, 0)]),
        4: (" ".join(words[:10]), []),
        5: (" ".join(words[10:]), []),
        6: (
            f"{unicode_item.upper()} {substitute_words(1)} {item}",
            [(None, 9, 0), (1, 20, 0)],
        ),
    }
    docs_df = table(
        spark, [(doc_id, text) for doc_id, (text, _) in cases.items()] + EDGE_CASE_ROWS
    )
    actual = find_leaks(docs_df, benchmark_df, block_bytes=block_bytes).collect()
    expected = [(doc_id, tuple(leaks)) for doc_id, (_, leaks) in cases.items()]
    expected += [(doc_id, ()) for doc_id, _ in EDGE_CASE_ROWS]
    assert to_multiset(
        [(doc_id, tuple(map(tuple, leaks))) for doc_id, leaks in actual]
    ) == to_multiset(expected)


def test_drop_contaminated_preserves_clean_rows(spark):
    benchmark_df = create_items_df(spark, [(1, random_text(1, 30))])
    docs_df = table(
        spark, [(1, f"{random_text(2)} {random_text(1, 30)}"), *EDGE_CASE_ROWS]
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        table(spark, EDGE_CASE_ROWS)
    )
    assert to_multiset(
        drop_contaminated(docs_df, create_items_df(spark, []))
    ) == to_multiset(docs_df)
    assert to_multiset(
        drop_contaminated(docs_df, create_items_df(spark, [(1, None)]))
    ) == to_multiset(docs_df)
    assert find_leaks(table(spark, []), benchmark_df).count() == 0


def test_distinguishes_items_with_shared_template():
    template = random_text(0, 20)
    items = [f"{template} {random_text(seed, 15)}" for seed in range(1, 500)]
    texts = [f"{template} {random_text(seed)}" for seed in range(1000, 1040)] + [
        items[77]
    ]
    assert ItemIndex(pa.array(items)).matches(pa.array(texts)) == {(40, 77): 0}
