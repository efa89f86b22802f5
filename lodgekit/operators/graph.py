"""Connected components in few rounds, by alternating stars.

Every edge is kept as (larger id, smaller id). A large-star step links each
node's larger neighbours to the smallest id the node knows; a small-star step
links its smaller neighbours and the node itself to that id. Paths halve in
length with every pair of steps, so long chains take a logarithmic number of
rounds, and the loop ends only when a round changes nothing: there is no
limit on rounds. Each step is one map-side-combined `min` and one join that
adaptive execution can split, so no node's edges are gathered in one place.
Every round is written to the shared folder, which cuts the lineage there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgekit.operators.materialize import materialize


def _linked_to_smallest(edges: DataFrame, hub: str, other: str, members: DataFrame) -> DataFrame:
    """Link every row of `members` (hub, other) to the smallest id its hub knows."""
    smallest = edges.groupBy(hub).agg(F.min(other).alias("m")).select(F.col(hub).alias("h"), F.least("h", "m").alias("m"))
    return members.join(smallest, members[hub] == smallest["h"]).select(F.col(other).alias("u"), F.col("m").alias("v"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = _linked_to_smallest(both, "u", "v", both.where("v > u"))
    return linked.where("u <> v").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """`edges` hold u > v, so every neighbour listed under u is a smaller one."""
    linked = _linked_to_smallest(edges, "u", "v", edges)
    own = edges.groupBy("u").agg(F.min("v").alias("v"))
    return linked.where("u <> v").union(own).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component_id) for every node with an edge to another node.

    `component_id` is the smallest node id of the component. Edges with a null
    end or equal ends are ignored; repeated edges count once.
    """
    state = materialize(
        edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    seen = None
    while True:
        summary = state.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if tuple(summary) == seen:
            break
        seen = tuple(summary)
        state = materialize(_small_star(_large_star(state)))
    roots = state.select("v").distinct()
    return state.select(F.col("u").alias("node"), F.col("v").alias("component_id")).union(
        roots.select(F.col("v").alias("node"), F.col("v").alias("component_id"))
    )


def bipartite_components(edges: DataFrame, item: str, connector: str) -> DataFrame:
    """(item, component_id, component_size) for every item with at least one edge.

    Items (for example listings) are in one component when a chain of shared
    connectors (for example reviewers) joins them; `component_id` is the
    smallest item id. Each connector's items are linked to its smallest item,
    which keeps them connected with one edge per (item, connector) row.
    """
    e = materialize(
        edges.select(F.col(item).alias("i"), F.col(connector).alias("c")).where("i IS NOT NULL AND c IS NOT NULL").distinct()
    )
    first = e.groupBy("c").agg(F.min("i").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    components = connected_components(e.join(first, "c").select("i", "first"), "i", "first")
    labels = materialize(
        e.select("i").distinct().join(components, F.col("i") == F.col("node"), "left")
        .select("i", F.coalesce("component_id", "i").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("i").alias(item), F.col("label").alias("component_id"), "component_size"
    )
