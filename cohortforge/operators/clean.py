"""Projections, renames and cleaning steps applied to whole tables.

Each operator is a single `select`, so a wide visit row passes through one
projection per step instead of a chain of `withColumn` calls.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.functions.scalars import null_if_blank, null_if_nan

NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping order; a case-only clash is an error."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} both become {low!r}")
        seen[low] = original
    return df.toDF(*lowered)


def blank_to_null(df: DataFrame) -> DataFrame:
    """'' becomes NULL in every string column; nothing is trimmed."""
    return df.select([
        null_if_blank(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f"`{f.name}`") for f in df.schema.fields
    ])


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every double and float column."""
    return df.select([
        null_if_nan(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def clean_missing(df: DataFrame) -> DataFrame:
    """Blank strings and NaN become NULL, in one projection."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = null_if_blank(c).alias(f.name)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = null_if_nan(c).alias(f.name)
        out.append(c)
    return df.select(out)


def number_from_text(c: Column) -> Column:
    """Text that reads as a decimal number, after trimming spaces, as a double."""
    t = F.trim(c)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def coerce_types(df: DataFrame, columns: Iterable[str], to: str = "double") -> DataFrame:
    """Free-text number columns become numbers; text that is not a number is NULL."""
    columns = set(columns)
    return df.select([
        number_from_text(F.col(c)).cast(to).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ])


def strip_labels(df: DataFrame) -> DataFrame:
    """Drop column metadata (labels carried over from the source); values unchanged."""
    return df.select([F.col(f"`{c}`").alias(c, metadata={}) for c in df.columns])


def transform_matching(df: DataFrame, pattern: str, fn: Callable[[Column], Column]) -> DataFrame:
    """Apply `fn` to every column whose name matches the regex `pattern`."""
    rx = re.compile(pattern)
    return df.select([fn(F.col(c)).alias(c) if rx.search(c) else F.col(c) for c in df.columns])


def project(df: DataFrame, keep: Iterable[str] | None = None, drop: Iterable[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Ordered keep-list, then drop-list, then renames, as one projection."""
    names = list(keep) if keep is not None else list(df.columns)
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    drop = set(drop)
    rename = dict(rename or {})
    return df.select([F.col(c).alias(rename.get(c, c)) for c in names if c not in drop])


def insert_constant(df: DataFrame, name: str, value, after: str | None = None,
                    dtype: str | None = None) -> DataFrame:
    """Add a literal column right after `after` (first when None)."""
    lit = F.lit(value)
    if dtype:
        lit = lit.cast(dtype)
    lit = lit.alias(name)
    cols = [F.col(c) for c in df.columns if c != name]
    names = [c for c in df.columns if c != name]
    pos = 0 if after is None else names.index(after) + 1
    return df.select(cols[:pos] + [lit] + cols[pos:])


def alias_measures(df: DataFrame, mapping: Iterable[tuple[str, str]], keep: Iterable[str] = ()) -> DataFrame:
    """Copy source columns to output names: `keep` columns, then each mapping pair."""
    return df.select([F.col(c) for c in keep] + [F.col(src).alias(dst) for src, dst in mapping])


def select_by_manifest(df: DataFrame, keys: Iterable[str], names: Iterable[str]) -> DataFrame:
    """Keep the keys plus the named columns, matched without case, in manifest
    order, with lower-case names.  A name that matches no column is an error;
    a name listed twice is kept once."""
    by_lower = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    keys = list(keys)
    chosen: list[str] = []
    for name in names:
        low = name.lower()
        if low not in by_lower:
            raise ValueError(f"manifest names {name!r}, which is no column")
        if low not in chosen and low not in {k.lower() for k in keys}:
            chosen.append(low)
    return df.select([F.col(by_lower[k.lower()]).alias(k.lower()) for k in keys]
                     + [F.col(by_lower[low]).alias(low) for low in chosen])


def manifest_names(manifest: DataFrame, columns: Iterable[str], column: str = "id") -> list[str]:
    """The columns that a manifest table names (without case), in table order.

    A name that matches no column is an error.  Each column is brought to the
    driver once, however long the manifest is.
    """
    names = manifest.select(F.lower(column).alias("name"), F.monotonically_increasing_id().alias("at")).filter(
        "name is not null")
    known = F.col("name").isin(*{c.lower() for c in columns})
    if stray := names.filter(~known).first():
        raise ValueError(f"manifest names {stray['name']!r}, which is no column")
    return [r["name"] for r in names.groupBy("name").agg(F.min("at").alias("at")).orderBy("at").collect()]
