"""Deduplication: the first row per key in file order, the latest per key in time.

Both keep whole rows and treat NULL keys as equal, as grouping does.  They
are expressed as a ranked window with a filter on rank 1, which Spark plans as
a partial `WindowGroupLimit` before the shuffle and a final one after it:
each input partition forwards at most one row per key, so a key that holds a
large share of all rows does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANK = "__rank"


KEY_PREFIX = "__nsk"


def key_columns(keys: Iterable[str]) -> list[str]:
    """Names of the materialized null-safe key columns of `keys`."""
    return [f"{KEY_PREFIX}{i}" for i in range(2 * len(list(keys)))]


def with_null_safe_key(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Add the key as plain columns under NULL-equals-NULL matching.

    Each key becomes (coalesce(k, default), isnull(k)): plain equality of
    these columns is null-safe equality of the key, and partitioning by them
    groups rows as the key does.  A table partitioned by these columns (by
    `first_per_key(..., keep_key=True)`) joins another one on them without
    being shuffled again.  Existing key columns are kept.
    """
    keys = list(keys)
    names = key_columns(keys)
    if all(n in df.columns for n in names):
        return df
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = []
    for i, k in enumerate(keys):
        dt = types[k]
        if isinstance(dt, (T.StringType,)):
            default = F.lit("")
        elif isinstance(dt, (T.BooleanType,)):
            default = F.lit(False)
        else:
            default = F.lit(0).cast(dt)
        cols += [F.coalesce(F.col(k), default).alias(names[2 * i]), F.isnull(F.col(k)).alias(names[2 * i + 1])]
    return df.select("*", *cols)


def drop_key(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(KEY_PREFIX)])


def first_per_key(df: DataFrame, keys: Iterable[str], order_by: Sequence[Column | str],
                  keep_key: bool = False) -> DataFrame:
    """Keep, per key (NULL equal to NULL), the row that sorts first by `order_by`.

    `order_by` must order the rows of a key completely (ties only between
    exact copies); pass explicit tie-breakers otherwise.  `dropDuplicates` is
    not used because it keeps an arbitrary row.  With `keep_key` the result
    keeps the null-safe key columns it is partitioned by, for a join that
    follows.
    """
    keys = list(keys)
    order = [F.col(c).asc() if isinstance(c, str) else c for c in order_by]
    keyed = with_null_safe_key(df, keys)
    w = Window.partitionBy(*key_columns(keys)).orderBy(*order)
    out = keyed.withColumn(RANK, F.row_number().over(w)).filter(F.col(RANK) == 1).drop(RANK)
    return out if keep_key else drop_key(out)


def dedupe_first(df: DataFrame, keys: Iterable[str] = ("subject_id", "visit_no"),
                 order_col: str = "row_ord", keep_key: bool = False) -> DataFrame:
    """The first row per key in input order (smallest file position)."""
    return first_per_key(df, keys, [F.col(order_col).asc_nulls_last()], keep_key=keep_key)


def latest_per_key(df: DataFrame, keys: Iterable[str], time_col: str,
                   tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """The row with the latest `time_col` per key, ties broken by `tie_breakers`."""
    return first_per_key(df, keys, [F.col(time_col).desc_nulls_last(), *tie_breakers])
