"""Comparing two releases of a keyed table: added and removed keys and
changed cells.

Only keys with a row loaded after the cutoff can differ between two snapshots
of one table, so these are found first, by a filter that reaches the scan.
Both snapshots of them come out of one aggregation keyed by the table key:
`max_by` picks the latest row of the key among all rows (the new table) and
among the rows loaded by the cutoff (the old table).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cell_differs(old: Column, new: Column, dtype: T.DataType, tol: float) -> Column:
    """Null-safe difference; doubles within a relative tolerance are equal and
    NaN equals only NaN.  An infinite value differs from any other."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        one_null = old.isNull() != new.isNull()
        both = old.isNotNull() & new.isNotNull()
        nan_old, nan_new = F.isnan(old), F.isnan(new)
        largest = F.greatest(F.abs(old), F.abs(new))
        numeric = both & ~nan_old & ~nan_new & (old != new) & (
            (largest == float("inf")) | (F.abs(old - new) > F.lit(tol) * largest))
        return one_null | (both & (nan_old != nan_new)) | numeric
    return ~old.eqNullSafe(new)


def _changes(g: DataFrame, keys: Sequence[str], fields, tol: float) -> DataFrame:
    """Change rows of keyed (old, new) row pairs: 'added', 'removed' or one
    'changed' row per differing column."""
    text = T.StringType()
    changes = [F.struct(F.lit("changed").alias("change"), F.lit(f.name).alias("column"),
                        F.col(f"old.`{f.name}`").cast(text).alias("old_value"),
                        F.col(f"new.`{f.name}`").cast(text).alias("new_value"),
                        cell_differs(F.col(f"old.`{f.name}`"), F.col(f"new.`{f.name}`"), f.dataType, tol)
                        .alias("differs"))
               for f in fields]

    def whole_key(change):
        return F.array(F.struct(F.lit(change).alias("change"), F.lit(None).cast(text).alias("column"),
                                F.lit(None).cast(text).alias("old_value"), F.lit(None).cast(text).alias("new_value"),
                                F.lit(True).alias("differs")))

    per_key = (F.when(F.col("has_old").isNull(), whole_key("added"))
               .when(F.col("has_new").isNull(), whole_key("removed"))
               .otherwise(F.array(*changes)))
    return g.select(*keys, F.inline(per_key)).filter("differs").drop("differs")


def compare_snapshots(df: DataFrame, keys: Sequence[str], loaded_col: str, order_col: str,
                      cutoff: Column, tol: float = 0.0, ignore: Sequence[str] = ()) -> DataFrame:
    """Compare the table as loaded up to `cutoff` with the table as loaded now.

    Per key (NULL equal to NULL) a snapshot holds the row with the latest
    `loaded_col`, ties to the larger `order_col`.  Output rows: (keys...,
    change, column, old_value, new_value) with change 'added', 'removed' or
    'changed' (one row per differing column).  A row without a load time is
    in the new snapshot only.
    """
    keys = list(keys)
    ignore = set(ignore) | {loaded_col, order_col}
    fields = [f for f in df.schema.fields if f.name not in keys and f.name not in ignore]
    row = F.struct(*[F.col(f"`{f.name}`") for f in fields])
    order = F.struct(F.col(loaded_col), F.col(order_col))
    in_old = F.col(loaded_col) <= cutoff
    late = df.filter((F.col(loaded_col) > cutoff) | F.col(loaded_col).isNull()).select(
        *[F.col(k).alias(f"late_{k}") for k in keys]).distinct()
    same_key = reduce(and_, [df[k].eqNullSafe(late[f"late_{k}"]) for k in keys])
    g = df.join(late, same_key, "left_semi").groupBy(*keys).agg(
        F.max_by(row, order).alias("new"),
        F.max_by(row, F.when(in_old, order)).alias("old"),
        F.max(F.when(in_old, F.lit(True))).alias("has_old"),
        F.lit(True).alias("has_new"),
    )
    return _changes(g, keys, fields, tol)


def compare_tables(old: DataFrame, new: DataFrame, keys: Sequence[str], tol: float = 0.0,
                   ignore: Sequence[str] = ()) -> DataFrame:
    """Compare two releases of a table that are each unique on `keys`.

    The two releases are stacked with a side marker and grouped by key once,
    so there is no join: each group holds at most one old and one new row.
    """
    keys = list(keys)
    ignore = set(ignore)
    fields = [f for f in new.schema.fields if f.name not in keys and f.name not in ignore]
    cols = keys + [f.name for f in fields]
    side = "__side"
    both = old.select(*cols).withColumn(side, F.lit(0)).unionByName(new.select(*cols).withColumn(side, F.lit(1)))
    row = F.struct(*[F.col(f"`{f.name}`") for f in fields])
    g = both.groupBy(*keys).agg(
        F.max_by(row, F.when(F.col(side) == 0, F.lit(1))).alias("old"),
        F.max_by(row, F.when(F.col(side) == 1, F.lit(1))).alias("new"),
        F.max(F.when(F.col(side) == 0, F.lit(True))).alias("has_old"),
        F.max(F.when(F.col(side) == 1, F.lit(True))).alias("has_new"),
    )
    return _changes(g, keys, fields, tol)


def unequal_counts(source: DataFrame, other: DataFrame, names: Sequence[str] = ("n_source", "n_other")) -> DataFrame:
    """The rows that two tables without a key hold a different number of times, with both counts.

    Rows are equal if all columns are: NULL equals NULL and NaN equals NaN.
    Both tables need the same columns.  Copies are counted before they are
    shuffled, so a row that fills much of a table costs no more than others.
    """
    columns = [f"`{c}`" for c in source.columns]
    side = lambda df, i: df.select(*columns, *[F.lit(int(i == j)).cast("bigint").alias(n) for j, n in enumerate(names)])
    counts = side(source, 0).unionByName(side(other, 1)).groupBy(*columns).agg(*[F.sum(n).alias(n) for n in names])
    return counts.filter(F.col(names[0]) != F.col(names[1]))
