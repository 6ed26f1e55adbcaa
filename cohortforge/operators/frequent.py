"""The most frequent values of a column, in memory that doesn't follow the number of different values.

Every task keeps a fixed number of counters (Misra-Gries).  When there are too
many, all of them are lowered by the same amount and those at zero are dropped.
Counts are therefore too low by at most the sum of these amounts, a known part
of all rows.  Counters of different tasks simply add up, and so do their errors.
"""

from __future__ import annotations

import sys
from collections import Counter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.session import new_run_dir

# The counting runs in Python workers, which receive this module's code with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lower_counters(counters: Counter, limit: int) -> int:
    """Leave at most `limit` counters; returns how much was taken from each."""
    if len(counters) <= limit:
        return 0
    taken = sorted(counters.values(), reverse=True)[limit]
    kept = {value: n - taken for value, n in counters.items() if n > taken}
    counters.clear()
    counters.update(kept)
    return taken


def frequent_values(df: DataFrame, column: str, one_in: int = 10_000) -> DataFrame:
    """(value, count_low, count_high) of the text values that one in `one_in` rows or more hold.

    All of these are found, and none that fewer than half as many rows hold.  The
    true count always lies within the bounds, which are at most one in
    2 * `one_in` rows apart; tables with fewer rows than that are counted
    exactly.  NULL and blank text aren't counted, nor are they part of all rows.
    """
    limit = 2 * one_in
    values = df.filter(F.col(column) != "").select(F.col(column).alias("value"), F.unhex(F.sha2(column, 256)).alias("digest"))

    def count(batches):
        counters, rows, taken = Counter(), 0, 0
        for batch in batches:
            counters.update(batch.column(0).to_pylist())
            rows += batch.num_rows
            if len(counters) > 2 * limit:
                taken += lower_counters(counters, limit)
        taken += lower_counters(counters, limit)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *counters], pa.binary()), pa.array([rows, *counters.values()], pa.int64()),
             pa.array([taken] + [0] * len(counters), pa.int64())], names=["digest", "n", "taken"])

    path = new_run_dir(df.sparkSession, "counters")
    values.select("digest").mapInArrow(count, "digest binary, n bigint, taken bigint").write.parquet(path)
    counters = df.sparkSession.read.parquet(path)
    total = counters.filter("digest is null").agg(F.sum("n").alias("rows"), F.sum("taken").alias("taken")).first()
    rows, taken = total.rows or 0, total.taken or 0
    frequent = counters.filter("digest is not null").groupBy("digest").agg(F.sum("n").alias("count_low")).withColumn(
        "count_high", F.col("count_low") + taken).filter(F.col("count_high") * one_in >= rows)
    # Counters hold digests; the texts are fetched for the values that are left, at most 2 * one_in.
    return values.join(frequent, "digest").groupBy("digest", "count_low", "count_high").agg(
        F.first("value").alias("value")).select("value", "count_low", "count_high")
