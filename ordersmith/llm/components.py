"""Connected components by alternating large-star and small-star steps.

Both steps replace the links of every node by links to the smallest node it
sees, so each component shrinks to a star around its smallest member in a
few passes.  The smallest neighbour is found by an aggregate that combines
before its shuffle and is joined back, so a node with very many links is
never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.sources.snapshot import materialized


def _step(links: DataFrame, large: bool) -> DataFrame:
    """One star step over links (a, b) with a > b."""
    if large:
        near = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        near = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    least = near.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    moved = near.join(least, "u")
    if large:
        out = moved.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.filter("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node with a link.

    ``links`` has two long columns; direction, repeats, self-links and nulls
    do not matter.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = materialized(links.filter(a != b).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        # Equal count and hash sum mean that a whole round changed nothing.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        stars = materialized(_step(_step(stars, large=True), large=False))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
