"""Stored summaries of sets, from which the size of any overlap can be estimated.

A theta sketch keeps the smallest hash values of a set.  It takes the same few
kilobytes for any number of rows, two of them can be united or intersected, and
rows that are loaded later are added without reading the earlier ones again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the hash values kept.  With 2**14, the standard error of an overlap is at most 0.4 % of the union.
SKETCH_SIZE = 14


def store_summary(df: DataFrame, column: str, name: str, path: str) -> None:
    """Add the set of values of a column to the summaries at `path`; further loads of a table use its name again."""
    df.agg(F.theta_sketch_agg(column, SKETCH_SIZE).alias("sketch")).select(F.lit(name).alias("name"), "sketch").write.mode(
        "append").parquet(path)


def shared_values(summaries: DataFrame, names: Sequence[str]) -> DataFrame:
    """(name_a, name_b, n_shared): about how many values each pair of sets has in common, in the order of `names`."""
    whole = summaries.agg(*[F.theta_union_agg(F.when(F.col("name") == n, F.col("sketch")), SKETCH_SIZE).alias(f"set{i}")
                            for i, n in enumerate(names)])
    pairs = [F.struct(F.lit(names[a]).alias("name_a"), F.lit(names[b]).alias("name_b"),
                      F.theta_sketch_estimate(F.theta_intersection(f"set{a}", f"set{b}")).cast("bigint").alias("n_shared"))
             for a, b in combinations(range(len(names)), 2)]
    return whole.select(F.inline(F.array(*pairs)))
