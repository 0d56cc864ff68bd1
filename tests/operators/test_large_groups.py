"""Tests for operators on arbitrarily large groups, checked against brute-force results."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from blotter.operators.graph import connected_components
from blotter.operators.keyed import latest_per_key, lookup_join
from blotter.operators.ordering import add_preceding_aggregates, add_row_numbers
from blotter.operators.quantiles import exact_quantiles
from tests.builders import make_df, values


@pytest.mark.parametrize("slices", [1, 11])
def test_preceding_aggregates_are_independent_of_partition_count(
    spark, configure, slices
):
    configure({"spark.sql.shuffle.partitions": slices})
    rng = random.Random(slices)
    keys = [None, "hot", "hot", "hot", "warm", *map(str, range(3))]
    rows = [
        (rng.choice(keys), n, rng.choice([None] * 40 + [-1, 2, 5])) for n in range(400)
    ]

    expected, amounts_by_key = [], defaultdict(list)
    for key, position, amount in rows:
        preceding = amounts_by_key[key]
        expected.append(
            (position, sum(preceding), preceding[-1] if preceding else None)
        )
        preceding.extend([] if amount is None else [amount])

    unordered_df = make_df(
        spark, "key string, position int, amount int", rng.sample(rows, len(rows))
    )
    amount = F.col("amount")
    result_df = add_preceding_aggregates(
        unordered_df, ["key"], ["position"], {"total": amount}, {"last": amount}
    )
    assert values(result_df, "position", "total", "last") == expected


def test_duplicates_get_consecutive_row_numbers(spark):
    duplicates_df = spark.range(0, 500, numPartitions=5).select(
        F.lit("same").alias("value")
    )
    assert values(
        add_row_numbers(duplicates_df, [], ["value"], "number"), "number"
    ) == list(range(1, 501))


def test_row_numbering_balances_duplicates_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": 8})
    duplicates_df = spark.range(0, 64_000, numPartitions=64).select(
        F.lit("hot").alias("key"), F.lit(0)
    )
    numbered_df = add_row_numbers(
        duplicates_df.toDF("key", "position"), ["key"], ["position"], "number"
    )
    partition_sizes = [
        spark.read.parquet(file).count() for file in numbered_df.inputFiles()
    ]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) <= 12_000


def test_exact_quantiles(spark, configure):
    configure({"spark.sql.shuffle.partitions": 5})
    rng = random.Random(1)
    groups = {
        None: [rng.uniform(-1e9, 1e9) for _ in range(100)],
        "close": [5 + rng.random() * 1e-9 for _ in range(300)],
        "tied": [float(rng.randrange(3)) for _ in range(200)],
        "extreme": [-1e308, 0.0, 1e-300, 1e308],
        "single": [7.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    probabilities = {"p07": 0.07, "p50": 0.5, "p100": 1}
    result_df = exact_quantiles(
        make_df(spark, "key string, x double", rows), ["key"], "x", probabilities
    )

    def compute_quantile(group, probability):
        return sorted(group)[math.ceil(len(group) * Fraction(str(probability))) - 1]

    assert set(values(result_df, "key", "value_count", *probabilities)) == {
        (key, len(group), *[compute_quantile(group, p) for p in probabilities.values()])
        for key, group in groups.items()
    }


def test_connected_components_handles_chain_star_pair_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges = [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)]
    components_df = connected_components(make_df(spark, "a int, b int", edges))
    members = defaultdict(list)
    for node, component in values(components_df, "node", "component"):
        members[component].append(node)
    assert sorted(members.values()) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(make_df(spark, "a int, b int", [(1, 1)])).count() == 0


def test_latest_per_key_takes_all_columns_from_latest_row(spark):
    rows = [
        ("a", None, "oldest"),
        ("a", 2, None),
        ("a", 1, "older"),
        (None, None, "only"),
    ]
    df = make_df(spark, "key string, version int, note string", rows)
    latest_df = latest_per_key(df, ["key"], ["version"], rows=F.count("*"))
    assert values(latest_df, "key", "note", "rows") == [
        (None, "only", 1),
        ("a", None, 3),
    ]


def test_lookup_join_splits_skewed_partition_without_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    join_key = F.when(F.col("id") % 3 != 0, F.col("id")).alias("key")
    df = spark.range(0, 60_000, numPartitions=8).select(
        join_key, F.xxhash64("id").alias("load")
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert sum(row["count"] == 20_000 for row in joined_df.collect()) == 20_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
