"""Medication classes: drug flags grouped by effect into class flags.

The result has a row for every visit and class, so each class becomes one
expression over the drug columns and classifying a visit is a projection with
no shuffle.  Only map entries that name a drug column are brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def class_members(drug_classes: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Class -> drug columns (matched without case).  Entries naming no column
    are ignored; every class listed keeps an entry, even with no matching column."""
    by_lower = {c.lower(): c for c in columns}
    known = F.when(F.lower("drug").isin(*by_lower), F.lower("drug"))
    rows = drug_classes.filter(F.col("class").isNotNull()).groupBy("class").agg(F.collect_set(known).alias("drugs")).collect()
    return {r["class"]: [by_lower[d] for d in sorted(r["drugs"])] for r in sorted(rows, key=lambda r: r["class"])}


def class_flag(cols: Sequence[str]) -> Column:
    """1 if any flag is 1, else 0 if every flag is known, else NULL."""
    if not cols:
        return F.lit(0)
    flags = [F.col(c) for c in cols]
    any_taken = F.greatest(*[(f == 1) for f in flags]) if len(flags) > 1 else (flags[0] == 1)
    all_known = None
    for f in flags:
        all_known = f.isNotNull() if all_known is None else all_known & f.isNotNull()
    return F.when(any_taken, F.lit(1)).when(all_known, F.lit(0)).cast("int")


def medication_classes(drugs: DataFrame, drug_classes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per drugs row and class: (keys..., class, flag)."""
    members = class_members(drug_classes, [c for c in drugs.columns if c not in keys])
    rows = [F.struct(F.lit(cls).alias("class"), class_flag(cols).alias("flag")) for cls, cols in members.items()]
    none = F.array().cast("array<struct<class:string,flag:int>>")
    return drugs.select(*keys, F.inline(F.array(*rows) if rows else none))


def class_prevalence(flags: DataFrame) -> DataFrame:
    """Per class: visits taking it, visits with a known flag and their percent."""
    g = flags.groupBy("class").agg(F.count_if(F.col("flag") == 1).alias("n_taking"),
                                   F.count("flag").alias("n_known"))
    return g.select("class", "n_taking", "n_known",
                    F.try_divide(F.lit(100.0) * F.col("n_taking"), F.col("n_known").cast("double")).alias("pct"))
