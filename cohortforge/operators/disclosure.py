"""Tables of counts with all subtotals, from which no small group can be worked out.

Hiding small counts is not enough: a hidden count can often be computed from the
totals around it.  Each count is a sum over the finest groups, so a small group
can be computed from the shown ones exactly if it is a linear combination of
them.  Starting from an empty table, counts are shown one after the other, the
most general first, unless one would give a small group away.  What is still
hidden at the end therefore has to be.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL, MISSING = "all", "missing"


def _without(row: dict, pivot, by: dict) -> dict:
    """`row` minus the multiple of `by` that clears its entry at `pivot`."""
    factor = row.get(pivot, 0)
    if not factor:
        return row
    out = {k: row.get(k, 0) - factor * by.get(k, 0) for k in row.keys() | by.keys()}
    return {k: v for k, v in out.items() if v}


def shown_groups(counts: dict[tuple, int], smallest: int = 5) -> set[tuple]:
    """The groups of a table with all subtotals whose counts can be published.

    `counts` holds every group with at least one member; a column that it isn't
    grouped by is `ALL`.
    """
    finest = [g for g in counts if ALL not in g]
    covers = lambda group, part: all(a in (ALL, b) for a, b in zip(group, part))
    parts: dict[tuple, list[tuple]] = {}       # (group, column): the groups it is split into
    for g in counts:
        for i, label in enumerate(g):
            if label != ALL:
                parts.setdefault((g[:i] + (ALL,) + g[i + 1:], i), []).append(g)
    splits_of = {g: [p for (whole, _), p in parts.items() if whole == g] for g in counts}
    wholes_of = {g: [g[:i] + (ALL,) + g[i + 1:] for i, label in enumerate(g) if label != ALL] for g in counts}

    shown: set[tuple] = set()

    def enough_hidden(whole: tuple, candidate: tuple) -> bool:
        for split in splits_of[whole]:
            hidden = [counts[p] for p in split if p not in shown and p != candidate]
            if hidden and sum(hidden) < smallest:
                return False
        return True

    # What is left of each small group once everything shown has been subtracted.
    secret = [{p: Fraction(1) for p in finest if covers(g, p)} for g, n in counts.items() if n < smallest]
    basis: list[tuple[tuple, dict]] = []
    for group in sorted((g for g, n in counts.items() if n >= smallest), key=lambda g: (-g.count(ALL), -counts[g], g)):
        row = {p: Fraction(1) for p in finest if covers(group, p)}
        for pivot, known in basis:
            row = _without(row, pivot, known)
        left = secret
        if row:
            pivot = min(row)
            row = {k: v / row[pivot] for k, v in row.items()}
            left = [_without(s, pivot, row) for s in secret]
        if all(left) and all(enough_hidden(g, group) for g in [group, *(w for w in wholes_of[group] if w in shown)]):
            shown.add(group)
            secret = left
            if row:
                basis.append((pivot, row))
    return shown


def protected_counts(df: DataFrame, columns: Sequence[str], smallest: int = 5) -> DataFrame:
    """Rows of `df` by the columns and all smaller sets of them, n being NULL where it has to stay hidden.

    Columns hold labels from short lists: the counts, one for each combination
    that occurs, are brought to the driver.  NULL labels are called missing.
    """
    labels = [F.when(F.grouping(c) == 1, ALL).otherwise(F.coalesce(c, F.lit(MISSING))).alias(c) for c in columns]
    cells = df.cube(*columns).agg(F.count("*").alias("n"), *[x.alias(f"__{c}") for x, c in zip(labels, columns)])
    counts = {tuple(r[f"__{c}"] for c in columns): r["n"] for r in cells.collect() if r["n"]}
    shown = shown_groups(counts, smallest)
    return df.sparkSession.createDataFrame(
        [(*group, n if group in shown else None) for group, n in sorted(counts.items())],
        ", ".join(f"`{c}` string" for c in columns) + ", n bigint")
