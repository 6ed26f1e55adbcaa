"""Joins of the release: enrichment, column lookup, overlay merge and anti-join.

Keys match null-safely by default (`<=>`), as a grouping would: a visit with
a missing visit number still finds its drugs row with the same missing
number.  Join strategy is left to Catalyst and adaptive execution, which
broadcast a side whose measured size is below the broadcast threshold and
fall back to a shuffled sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.operators.dedupe import KEY_PREFIX, key_columns, with_null_safe_key

LEFT, RIGHT = "__l", "__r"
MATCHED = "__matched"


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  null_safe: bool = True) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def left_enrich(left: DataFrame, right: DataFrame, keys: Sequence[str],
                suffixes: tuple[str, str] = ("_x", "_y"), null_safe: bool = True,
                keep_key: bool = False, right_unique: bool = True) -> DataFrame:
    """Left join adding every non-key column of `right`.

    Non-key names present on both sides get suffixes.  Repeated right keys
    repeat the left row, as a relational left join does.  Null-safe keys are
    matched through their materialized key columns, so sides already
    partitioned by them (deduplicated with `keep_key=True`) are not shuffled
    again.  With `keep_key` the result keeps the left key columns, so a
    further join on the same key reuses the partitioning as well.

    When right keys may repeat (`right_unique=False`), one key may hold a
    large share of the right rows, and adaptive execution cannot split the
    non-preserved side of an outer join.  The join is then an inner join,
    whose hot partitions adaptive execution splits on either side, plus the
    left rows with no match, found by an anti-join against the distinct right
    keys (a hot key collapses map-side before that shuffle).
    """
    keys = list(keys)
    lcols = [c for c in left.columns if not c.startswith(KEY_PREFIX)]
    rcols = [c for c in right.columns if not c.startswith(KEY_PREFIX)]
    shared = (set(lcols) & set(rcols)) - set(keys)
    if null_safe:
        left, right = with_null_safe_key(left, keys), with_null_safe_key(right, keys)
        pairs = key_columns(keys)
    else:
        pairs = keys
    l, r = left.alias(LEFT), right.alias(RIGHT)
    cond = None
    for k in pairs:
        c = F.col(f"{LEFT}.{k}") == F.col(f"{RIGHT}.{k}")
        cond = c if cond is None else cond & c
    out = [F.col(f"{LEFT}.`{c}`").alias(c + suffixes[0] if c in shared else c) for c in lcols]
    out += [F.col(f"{RIGHT}.`{c}`").alias(c + suffixes[1] if c in shared else c)
            for c in rcols if c not in keys]
    if keep_key and null_safe:
        out += [F.col(f"{LEFT}.{k}") for k in pairs]
    if right_unique:
        return l.join(r, cond, "left").select(out)
    matched = l.join(r, cond, "inner").select(out)
    right_keys = right.select(*pairs).distinct().alias(RIGHT)
    missing = [F.lit(None).cast(right.schema[c].dataType).alias(c + suffixes[1] if c in shared else c)
               for c in rcols if c not in keys]
    lonely = [F.col(f"{LEFT}.`{c}`").alias(c + suffixes[0] if c in shared else c) for c in lcols] + missing
    if keep_key and null_safe:
        lonely += [F.col(f"{LEFT}.{k}") for k in pairs]
    unmatched = l.join(right_keys, cond, "left_anti").select(lonely)
    return matched.unionByName(unmatched)


def lookup_columns(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   columns: Iterable[str], null_safe: bool = True) -> DataFrame:
    """Attach only `columns` of `right` to every `left` row; unmatched rows stay.

    `right` must be unique on `keys`, so the left row count is kept.
    """
    slim = right.select(*keys, *columns, *[c for c in right.columns if c.startswith(KEY_PREFIX)])
    return left_enrich(left, slim, keys, null_safe=null_safe)


def overlay_merge(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge of tables unique on `keys` that keeps the left rows.

    On a match, a column on both sides takes the right value, even a NULL one,
    so this is not a `coalesce`; right-only columns are added.
    """
    keys = list(keys)
    r = right.withColumn(MATCHED, F.lit(True))
    l, rr = left.alias(LEFT), r.alias(RIGHT)
    cond = None
    for k in keys:
        c = F.col(f"{LEFT}.{k}").eqNullSafe(F.col(f"{RIGHT}.{k}"))
        cond = c if cond is None else cond & c
    matched = F.col(f"{RIGHT}.{MATCHED}").isNotNull()
    out = []
    for c in left.columns:
        if c in right.columns and c not in keys:
            out.append(F.when(matched, F.col(f"{RIGHT}.`{c}`")).otherwise(F.col(f"{LEFT}.`{c}`")).alias(c))
        else:
            out.append(F.col(f"{LEFT}.`{c}`"))
    out += [F.col(f"{RIGHT}.`{c}`") for c in right.columns if c not in left.columns]
    return l.join(rr, cond, "left").select(out)


def anti_join_null_safe(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of `left` equal to no row of `right` on `columns`, NULL matching NULL.

    A plain `=` never matches NULL, so an anti-join on columns that are all
    NULL would drop nothing.
    """
    columns = list(columns or [c for c in left.columns if c in right.columns])
    l, r = left.alias(LEFT), right.select(*columns).alias(RIGHT)
    cond = None
    for c in columns:
        e = F.col(f"{LEFT}.`{c}`").eqNullSafe(F.col(f"{RIGHT}.`{c}`"))
        cond = e if cond is None else cond & e
    return l.join(r, cond, "left_anti").select([F.col(f"{LEFT}.`{c}`") for c in left.columns])
