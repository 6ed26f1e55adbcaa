"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.columns import staged


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at its smallest neighbour.

    With `larger_only`, each node redirects its larger neighbours; otherwise
    it redirects itself and its smaller ones.  Minima are pre-aggregated
    before the shuffle and joined back, so a node with a large share of all
    links is never gathered in one task.
    """
    if larger_only:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            least.select("a", F.col("m").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) per linked node; root is the smallest node reachable.

    `links` has two long columns a and b.  Alternating large-star and small-star
    steps halve the depth of every component each time until all nodes point at
    their root; each pass is written out, so a restart resumes from a table.
    Links from a node to itself and repeated links change nothing; an empty
    table gives an empty result.
    """
    current = staged(links.select("a", "b").filter("a <> b").distinct(), "links")
    before = None
    while True:
        current = staged(_stars(_stars(current, True), False), "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                current.select("b", "b").distinct())
        before = state
