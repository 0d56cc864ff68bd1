"""Connected components by randomized contraction.

Implements the algorithm of Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). It needs a logarithmic number of iterations even for long chains, shrinks the graph in
every iteration, and never collects a node's adjacency list in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.keyed import lookup_join
from blotter.scratch import keeping_only_result, materialize

# Reusing a random order for two iterations fully contracts a star graph, whereas a new order would
# only halve it.
_PASSES_PER_ORDER = 2


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    a, b = (
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("first")
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )


def _replace_with_leaders(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    mapping = representatives.select(
        F.col("node").alias(column), F.col("component").alias("_leader")
    )
    joined = lookup_join(df, mapping, [column])
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


@keeping_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list ``(a, b)`` with its ``component`` label.

    The label is one of the component's own nodes. Nodes with only self-loops are omitted.
    """
    edges = materialize(_simplify_edges(edges))
    contractions = []
    while not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, seed=len(contractions) // _PASSES_PER_ORDER)
        )
        edges = materialize(
            _simplify_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", representatives),
                    "b",
                    representatives,
                )
            )
        )
        contractions.append(representatives)

    if not contractions:
        return edges.toDF("node", "component")
    labels = contractions.pop()
    while contractions:
        labels = _replace_with_leaders(contractions.pop(), "component", labels)
    return labels
