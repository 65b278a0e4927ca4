"""Connected components by alternating star contraction.

Each round rewires the edge table twice. The *large star* step points every
greater neighbour of a node at the least node the pair can see, and the *small
star* step does the same for the lesser neighbours. Both keep the components
and shorten every path by about half, so a chain of several hundred nodes needs
about ten rounds and the number of rounds needs no limit. At the end each
component is a star around its least node.

A round is a grouped minimum, which combines on the map side, and a join back
to the edges, which adaptive execution splits when one hub holds many of them;
no node's neighbours are ever gathered in one row. ``checkpoint()`` cuts the
lineage every round, so a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.session import checkpoint_root


def component_labels(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``edges`` (``a``, ``b``) with their least node.

    Returns ``node`` and ``label``, one row for each node that has an edge to
    another node and is not itself its component's least node. Self-loops and
    edges with a NULL end are ignored; a node left out labels itself.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("label"))
        before = state


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's greater neighbours to the least node around it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("seen"))
    return (
        links.select(F.col("low").alias("hub"), F.col("high").alias("other"))
        .join(least.withColumnRenamed("high", "hub"), "hub")
        .select(F.col("other").alias("high"), F.least("hub", "seen").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lesser neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("seen"))
    moved = (
        links.join(least, "high")
        .where(F.col("low") != F.col("seen"))
        .select(F.col("low").alias("high"), F.col("seen").alias("low"))
    )
    return moved.unionByName(least.withColumnRenamed("seen", "low")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each left node (``node``) with the least left node of its component.

    ``nodes`` has a ``node`` column; ``edges`` is bipartite, with ``left`` (a
    node) and ``right``. Nodes without edges keep their own label.
    """
    # A leading 0 or 1 keeps the two sides apart and every left node below every right one.
    labels = component_labels(
        edges.select(
            F.concat(F.lit("0"), F.col("left").cast("string")).alias("a"),
            F.concat(F.lit("1"), F.col("right").cast("string")).alias("b"),
        )
    )
    left = labels.where(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("node"), F.expr("substring(label, 2)").alias("label")
    )
    kind = nodes.schema["node"].dataType
    left = left.select(F.col("node").cast(kind), F.col("label").cast(kind))
    return (
        nodes.select("node").distinct().join(left, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    )
