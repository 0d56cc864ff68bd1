"""Tests for PII detection, quality rules and sharding, which run without Python on the executors.

All addresses, numbers and identifiers are synthetic test data.
"""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.llm import personal_data, quality_rules, sharding
from blotter.llm.personal_data import BootstrapConfig, find_personal_data, redact
from blotter.llm.quality_rules import (
    Rule,
    calibrate,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, random_text, table

BASE_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def generate_random_docs(fragments, num_docs, length_limit):
    rng = random.Random(0)
    return [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(length_limit))))
        for doc_id in range(num_docs)
    ]


def test_seed_spans_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "(",
        "1",
        "25",
        "007",
        "256",
        "1.2.3.4",
        "é🙂",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-9999", "\n", "word"]
    long_texts = [
        "1" * 60_000,
        "a@" + "b." * 30_000,
        "1 " * 30_000,
        "x@example.org é " * 8_000,
    ]
    rows = (
        generate_random_docs(fragments, 1500, 25)
        + list(enumerate(long_texts, 5000))
        + EDGE_CASE_ROWS
    )
    actual = find_personal_data(table(spark, rows)).collect()

    def get_seed_spans(row):
        return tuple(
            tuple(span) for span in row.spans if span.kind != personal_data.DISCOVERED
        )

    expected = [
        (doc_id, tuple(brute_force.find_seed_spans(text))) for doc_id, text in rows
    ]
    assert to_multiset(
        [(row.doc_id, get_seed_spans(row)) for row in actual]
    ) == to_multiset(expected)


def generate_contact_notes():
    texts = [f"please contact me at user{n}@example.org today" for n in range(100)]
    texts += [f"please contact me at handle_{n} today" for n in range(20)]
    texts += [f"signed in as handle_{n} twice" for n in range(21)]
    texts += [f"the product code SKU-{n}000 ships" for n in range(30)]
    texts += ["the product code help@example.org ships"] * 200 + ["then handle_20 left"]
    return list(enumerate(texts))


@pytest.mark.parametrize(("iterations", "reached"), [(1, 20), (3, 21)])
def test_bootstrapping_iteratively_discovers_identifiers_from_seeds(
    spark, iterations, reached
):
    rows = generate_contact_notes()
    pii_df = find_personal_data(
        table(spark, rows), settings=BootstrapConfig(iterations=iterations)
    )
    spans = (
        pii_df.select("doc_id", F.inline("spans"))
        .filter("kind = 'identifier'")
        .collect()
    )
    identifier_counts = Counter(
        rows[span.doc_id][1][span.start : span.end] for span in spans
    )
    assert identifier_counts == {f"handle_{n}": 2 for n in range(reached)}


def extract_identifiers(spark, texts, config=BootstrapConfig()):
    pii_df = find_personal_data(table(spark, list(enumerate(texts))), settings=config)
    spans = (
        pii_df.select("doc_id", F.inline("spans"))
        .filter("kind = 'identifier'")
        .collect()
    )
    return {texts[span.doc_id][span.start : span.end] for span in spans}


def test_named_fields_are_seeds_and_patterns_match_across_punctuation(spark):
    texts = [
        f'API_KEY = "madeup{n}" is sent as bearer : "madeup{n}"' for n in range(20)
    ]
    texts += [
        'sent as bearer : "unseen77"',
        'colour = "shade500"',
        "a token madeup99 of thanks",
    ]
    assert extract_identifiers(spark, texts) == {
        "unseen77",
        *(f"madeup{n}" for n in range(20)),
    }


def test_detects_access_keys_without_context(spark):
    key = "AKIA" + "MADEUP00" * 2
    assert extract_identifiers(spark, [key, f"part {key}0", "part AKIA500"]) == {key}


def test_rejects_low_yield_patterns_despite_many_seed_matches(spark):
    texts = [
        f"{'the cat ' * 200}{random_text(n, 1)} the user{n}@example.org"
        for n in range(30)
    ]
    texts += [f"ring the 10.0.0.{n}" for n in range(30)] + [
        "buy the model500",
        "ring the desk4711",
    ]
    assert extract_identifiers(spark, texts, BootstrapConfig(least_yield=0.05)) == {
        "desk4711"
    }
    assert extract_identifiers(spark, texts, BootstrapConfig(least_yield=0)) == {
        "desk4711",
        "model500",
    }


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        "﻿🙂 a@b.org﻿, 10.0.0.1!": "﻿🙂 [EMAIL]﻿, [IP]!",
        "x@10.0.0.1 paid 4111-1111-1111-1111": "[EMAIL] paid [CARD]",
        "call +1 (555) 010-9999 about badge-0042": "call [PHONE] about [IDENTIFIER]",
        "1.2.3.256 and 4111-1111-1111-1112": "1.2.3.256 and 4111-1111-1111-1112",
    }
    seeds_df = spark.createDataFrame([("badge-0042",), (None,)], "value string")
    input_rows, expected_rows = (
        [(1, text) for text in texts] * 2 for texts in (cases, cases.values())
    )
    redacted_df = redact(table(spark, input_rows + EDGE_CASE_ROWS), seeds_df)
    assert to_multiset(redacted_df) == to_multiset(
        table(spark, expected_rows + EDGE_CASE_ROWS)
    )
    assert redacted_df.columns == table(spark, []).columns


def test_base_metrics_match_brute_force(spark):
    fragments = ["a ", "b ", "c\t", "\n", " \n", "#", "<é>", "\r\n", " "]
    phrase = " ".join(f"w{n}" for n in range(15)) + " "
    boundary_texts = [
        random_text(1, 49),
        random_text(1, 50),
        phrase * 2 + random_text(2, 30),
        phrase * 2 + random_text(2, 29),
    ]
    rows = (
        generate_random_docs(fragments, 400, 200)
        + list(enumerate(boundary_texts, 500))
        + EDGE_CASE_ROWS
    )
    metrics_df = compute_text_metrics(table(spark, rows), F.col("lang"))
    expected = [
        (doc_id, *brute_force.compute_base_metrics(text)) for doc_id, text in rows
    ]
    assert to_multiset(metrics_df, "doc_id", *BASE_COLUMNS) == to_multiset(expected)
    assert [row[-1] for row in expected[400:404]] == [True, False, False, True]


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(n):
        total = 0
        for k in range(n + 1):
            total += math.comb(n, k) * 19 ** (n - k)
            if 100 * total > 20**n:
                return k - 1

    trials_df = spark.createDataFrame(
        [(n,) for n in (0, 1, 89, 90, 500, 16_000)], "n long"
    )
    bound = quality_rules.max_allowed_rejections(F.col("n"), 0.05, F.lit(0.01))
    actual = dict(trials_df.select("n", bound).collect())
    assert actual == {n: compute_exact_bound(n) for n in actual} and (
        actual[89],
        actual[90],
    ) == (-1, 0)


def test_calibration_bounds_false_rejections_per_stratum_and_requires_enough_labels(
    spark,
):
    rng = random.Random(2)
    widths = {"narrow": 200, None: 800, "scarce": 800}
    strata = ["narrow"] * 3000 + [None] * 3000 + ["scarce"] * 20
    rows = [
        (doc_id, stratum, doc_id, rng.randrange(widths[stratum]), 1000, False)
        for doc_id, stratum in enumerate(strata)
    ]
    rows += [(doc_id, "scarce", -1, 0, 1000, False) for doc_id in range(7000, 9000)]
    columns = ["doc_id", "stratum", "text_hash", "part", "whole", "base_failed"]
    labels_df = spark.createDataFrame(
        [(row[0], 1) for row in rows], "doc_id long, quality int"
    )
    rules = [Rule("share", "part", "whole", strictest=0.0)]
    cutoffs_df = calibrate(
        spark.createDataFrame(rows, columns), labels_df, rules, false_rejection=0.1
    )
    rejection_rates = {
        row.stratum: 1 - 1000 * row.cutoff / widths[row.stratum]
        for row in cutoffs_df.collect()
    }
    assert rejection_rates.keys() == {"narrow", None}
    assert all(0.05 < rate <= 0.1 for rate in rejection_rates.values())


def test_evaluate_quality_keeps_prose_and_rejects_low_quality_text(spark):
    clean_rows = [(doc_id, random_text(doc_id)) for doc_id in range(600)]
    noisy_rows = [
        (700, random_text(700).replace(" ", "### ")),
        (701, random_text(701).upper()),
    ]
    label_rows = [(doc_id, 1) for doc_id in range(500)] + [
        (700, 0),
        (None, 1),
        (1, None),
        (2, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    results = evaluate_quality(
        table(spark, clean_rows + noisy_rows + EDGE_CASE_ROWS), labels_df, F.col("lang")
    ).collect()
    rejected = {
        row.doc_id: row.failed_rules
        for row in results
        if not (row.kept or row.base_failed)
    }
    assert rejected == {700: ["symbols"], 701: ["capitals"]}
    assert len(results) == 602 + len(EDGE_CASE_ROWS) and not any(
        r.kept and r.base_failed for r in results
    )
    assert evaluate_quality(table(spark, []), labels_df, F.col("lang")).count() == 0


def test_drops_rejected_documents_that_share_an_id_with_valid_ones(spark):
    valid_rows = [(1, random_text(1)), (1, random_text(1)), (None, random_text(2))]
    docs_df = table(
        spark, [*valid_rows, (1, "too short"), (None, None), (3, "echo " * 60)]
    )
    quality_df = evaluate_quality(
        docs_df, spark.createDataFrame([], "doc_id long, quality int"), docs_df.lang
    )
    assert to_multiset(
        quality_rules.drop_rejected(docs_df, quality_df, docs_df.lang)
    ) == to_multiset(table(spark, valid_rows))


@pytest.mark.parametrize("shards", [1, 40, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    actual = dict(
        keys_df.select("key", sharding.jump_hash(F.col("key"), shards)).collect()
    )
    assert actual == {key: brute_force.jump_hash(key % 2**64, shards) for key in keys}


def test_adding_shard_rebalances_evenly_and_moves_documents_only_to_new_shard(spark):
    docs_df = spark.range(22_000).toDF("doc_id")
    transitions = to_multiset(
        docs_df.select(*(sharding.assign_shard(F.col("doc_id"), n) for n in (10, 11)))
    )
    assert all(new in (old, 10) for old, new in transitions)
    num_moved = sum(count for (_, new), count in transitions.items() if new == 10)
    assert (
        num_moved
        == sharding.find_reassigned_docs(docs_df, 10, 11).count()
        == pytest.approx(2000, rel=0.1)
    )
    assert all(
        transitions[shard, shard] == pytest.approx(2000, rel=0.1) for shard in range(10)
    )


def test_slots_are_contiguous_and_written_shards_match_plan(spark, target):
    rows = (
        [(doc_id, "é" * doc_id) for doc_id in range(300)]
        + [(5, "copy")] * 200
        + EDGE_CASE_ROWS
    )
    plan_df = sharding.plan_shards(table(spark, rows), 4)
    sizes = to_multiset(plan_df, "shard")
    assert to_multiset(plan_df, "shard", "slot") == to_multiset(
        [(*shard, slot) for shard in sizes for slot in range(sizes[shard])]
    )
    assert to_multiset(plan_df, "doc_id", "text_bytes") == to_multiset(
        [(doc_id, len((text or "").encode())) for doc_id, text in rows]
    )
    sharding.write_shards(table(spark, rows), target, 4)
    assert to_multiset(spark.read.parquet(target), "doc_id", "shard") == to_multiset(
        plan_df, "doc_id", "shard"
    )
    assert sharding.plan_shards(table(spark, []), 4).count() == 0
