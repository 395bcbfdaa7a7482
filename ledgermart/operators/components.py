"""Connected components that scale to long chains and high-degree nodes.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). In each iteration, every node merges into the neighbour with the lowest hash.
The graph shrinks by a constant factor each time, so a chain of n nodes takes about log n iterations
and fully contracted components need no further work. Each node ordering is used for two iterations,
enough to contract a star of any size. The first ordering is by node ID, which contracts a star
centred on its smallest node in a single iteration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from ledgermart.operators.joins import lookup, star_join
from ledgermart.sources.scratch import Scratch


def star_edges(df: DataFrame, node_col: str, match_cols: Sequence[str]) -> DataFrame:
    """Build edges (``a``, ``b``) connecting nodes with equal values in ``match_cols``.

    Each node links to the smallest node in its group, so n nodes produce n - 1 edges, not n².
    """
    groups = df.groupBy(*match_cols).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("largest")
    )
    hubs = groups.filter(col("b") < col("largest")).drop("largest")
    return (
        lookup(df, hubs, match_cols, "inner")
        .select(col(node_col).alias("a"), "b")
        .filter("a <> b")
    )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a ``component`` label for every ``node`` linked to another node by an edge (``a``, ``b``)."""
    contractions = []
    while True:
        edges = scratch.freeze(
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
        representatives = scratch.freeze(
            _select_representatives(edges, seed=len(contractions) // 2)
        )
        contractions.append(representatives)
        mapped_edges = star_join(
            edges,
            {end: representatives.toDF(end, f"new_{end}") for end in ("a", "b")},
            "inner",
        )
        edges = mapped_edges.selectExpr("new_a AS a", "new_b AS b")

    # Propagate labels back through the contractions, from the smallest graph to the original.
    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for representatives in reversed(contractions):
        joined_df = lookup(
            representatives, labels.toDF("component", "final"), "component"
        )
        labels = scratch.freeze(
            joined_df.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours, using the ordering set by ``seed``."""

    def rank_node(node_col: str) -> Column:
        rank = xxhash64(node_col, lit(seed)) if seed else col(node_col)
        return struct(rank.alias("rank"), col(node_col).alias("node"))

    min_endpoint = least(rank_node("a"), rank_node("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer.node", "offer.rank").alias("component")
    )
