"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.tables import materialize


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the smallest node near it."""
    if large:
        near = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    centre = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = near.join(centre, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select("a", F.col("root").alias("b")).union(moved.select(F.col("b").alias("a"), F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected links (a, b).

    The component is named after its smallest node.  Each round groups and
    joins links by node, so no task or driver ever holds a whole component;
    the rounds grow with the logarithm of a component's diameter.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct())
    state = None
    while True:
        links = materialize(_stars(_stars(links, large=True), large=False))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()
