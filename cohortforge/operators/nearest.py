"""The closest existing name for each name that doesn't exist, without comparing all pairs.

Two names with edit distance d, the longer of n letters, share n - 1 - 2d pairs
of neighbouring letters or more.  Names are thus compared only where they share
a pair; if the best of these could still be beaten by a name that shares none,
names that share a letter are compared as well.  A name without any common
letter is as far away as the longer of the two is long, so the shortest names
stand for all of that kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parts(text: Column, size: int) -> Column:
    """The distinct runs of `size` neighbouring characters."""
    last = F.char_length(text) - size + 1
    return F.array_distinct(F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(text, i, F.lit(size))))
                            .otherwise(F.array().cast("array<string>")))


def _closest(pairs: DataFrame) -> DataFrame:
    """The candidate with the smallest distance for each missing name; ties go to the name that sorts first."""
    distance = F.levenshtein(F.lower("missing"), F.lower("name"))
    return pairs.distinct().groupBy("kind", "missing").agg(F.min(F.struct(distance.alias("distance"), "name")).alias("best"))


def nearest_names(missing: DataFrame, existing: DataFrame) -> DataFrame:
    """(kind, missing, suggestion, distance) for the rows (kind, missing), from the names (kind, name) of the same kind.

    distance counts inserted, deleted and replaced characters, regardless of
    case.  Without names of its kind, suggestion and distance are NULL.  Both
    inputs need distinct rows without NULL.
    """
    def sharing(wanted: DataFrame, size: int) -> DataFrame:
        part = lambda df, c: df.select("kind", c, F.explode(_parts(F.lower(c), size)).alias("part"))
        return part(wanted, "missing").join(part(existing, "name"), ["kind", "part"]).select("kind", "missing", "name")

    near = missing.join(_closest(sharing(missing, 2)), ["kind", "missing"], "left")
    certain = F.coalesce(2 * F.col("best.distance") < F.char_length("missing") - 1, F.lit(False))
    doubtful = near.filter(~certain).select("kind", "missing")
    # One name for each length: an array as long as the longest name at most.
    by_length = existing.groupBy("kind", F.char_length("name").alias("length")).agg(F.min("name").alias("name")).groupBy("kind").agg(
        F.collect_list(F.struct("length", "name")).alias("names"))
    size = F.char_length("missing")
    shortest = doubtful.join(by_length, "kind").select("kind", "missing", F.array_min(F.transform("names", lambda n: F.struct(
        F.greatest(n["length"], size).alias("length"), n["name"].alias("name"))))["name"].alias("name"))
    rest = doubtful.join(_closest(sharing(doubtful, 1).unionByName(shortest)), ["kind", "missing"], "left")
    return near.filter(certain).unionByName(rest).select(
        "kind", "missing", F.col("best.name").alias("suggestion"), F.col("best.distance").alias("distance"))
