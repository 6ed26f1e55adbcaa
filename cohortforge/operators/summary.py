"""Quality summaries: numeric statistics, frequencies, column profiles and
approximate quantiles and distinct counts.

All of them aggregate with map-side partial aggregation, so only small
partial results cross the network, and reshape the one aggregated row (or
the few aggregated groups) into one row per variable afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.functions.scalars import null_if_nan


def summarize_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-NULL count, mean, sample standard deviation (NULL below
    two values), minimum and maximum.  NaN counts as missing."""
    aggs = []
    for i, c in enumerate(columns):
        v = null_if_nan(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("variable"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
                     F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
            for i, c in enumerate(columns)]
    return one.select(F.inline(F.array(*rows)))


def frequency_table(df: DataFrame, columns: Sequence[str], numeric_order: Sequence[str] = ()) -> DataFrame:
    """One-way frequencies: per (variable, value as text, NULL included) the row
    count; for non-NULL values the percent of non-NULL rows and running totals
    over values in ascending order (numerically for `numeric_order` columns,
    else by text).  The NULL row carries only its count."""
    numeric_order = set(numeric_order)
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("value"),
                               (F.col(c).cast("double") if c in numeric_order else F.lit(None).cast("double"))
                               .alias("num")) for c in columns])
    counts = (df.select(F.inline(pairs)).groupBy("variable", "value", "num").agg(F.count("*").alias("n")))
    order = Window.partitionBy("variable").orderBy(F.col("num").asc_nulls_last(), F.col("value").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.col("value").isNotNull()
    nn = F.sum(F.when(known, F.col("n"))).over(Window.partitionBy("variable"))
    cum = F.sum(F.when(known, F.col("n"))).over(running)
    return counts.select(
        "variable", "value", "n",
        F.when(known, F.lit(100.0) * F.col("n") / nn).alias("percent"),
        F.when(known, cum).cast("bigint").alias("cum_n"),
        F.when(known, F.lit(100.0) * cum / nn).alias("cum_percent"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: position, Spark SQL type, row count, NULLs, NaNs (doubles
    only; a NaN is not a NULL) and blank strings."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        is_float = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        is_text = isinstance(f.dataType, T.StringType)
        aggs += [F.count_if(c.isNull()).alias(f"null{i}"),
                 (F.count_if(F.isnan(c)) if is_float else F.lit(0).cast("bigint")).alias(f"nan{i}"),
                 (F.count_if(c == "") if is_text else F.lit(0).cast("bigint")).alias(f"blank{i}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("type"), F.col("n_rows").alias("n_rows"),
                     F.col(f"null{i}").alias("n_null"), F.col(f"nan{i}").alias("n_nan"),
                     F.col(f"blank{i}").alias("n_blank"))
            for i, f in enumerate(df.schema.fields)]
    return one.select(F.inline(F.array(*rows)))


def approx_quantiles(df: DataFrame, group: str, measures: Sequence[str],
                     probabilities: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95),
                     accuracy: int = 10000) -> DataFrame:
    """Per group and measure: exact non-NULL count and approximate quantiles.

    `percentile_approx` keeps a mergeable sketch per group, so a group holding
    a large share of the rows is summarized map-side; the rank error is at
    most 1/accuracy of the count.
    """
    names = [f"p{int(round(p * 100)):02d}" for p in probabilities]
    aggs = []
    for i, m in enumerate(measures):
        v = null_if_nan(F.col(m).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"),
                 F.percentile_approx(v, list(probabilities), accuracy).alias(f"q{i}")]
    g = df.groupBy(group).agg(*aggs)
    rows = [F.struct(F.lit(m).alias("measure"), F.col(f"n{i}").alias("n"),
                     *[F.col(f"q{i}")[j].alias(nm) for j, nm in enumerate(names)])
            for i, m in enumerate(measures)]
    return g.select(group, F.inline(F.array(*rows)))


def approx_distinct(df: DataFrame, column: str, label: str, rsd: float = 0.005) -> DataFrame:
    """Approximate number of distinct non-NULL values (HyperLogLog++)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias("n")).select(
        F.lit(label).alias("table_name"), F.col("n").alias("n_participants"))


def statistics_and_frequencies(df: DataFrame, measures: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """A quality listing in one aggregation: numeric statistics of `measures`
    (section 'means') and one-way frequencies of `categories` (section 'freq').

    One `GROUPING SETS` aggregate computes the overall statistics (the empty
    set) and the counts per value of each category (one set per category)
    in a single pass with map-side partial aggregation; each aggregated row
    then becomes its listing rows, and the running totals are windows over
    the few frequency rows.
    """
    sets = [[]] + [[c] for c in categories]
    aggs = [F.count(F.lit(1)).alias("__n"), F.grouping_id().alias("__gid")]
    for i, m in enumerate(measures):
        v = null_if_nan(F.col(m).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    g = df.groupingSets(sets, *categories).agg(*aggs)
    k = len(categories)
    overall = (1 << k) - 1
    text = T.StringType()
    none_d = F.lit(None).cast("double")
    means = [F.struct(F.lit("means").alias("section"), F.lit(m).alias("variable"), F.lit(None).cast(text).alias("value"),
                      F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
                      F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
             for i, m in enumerate(measures)]
    variable = F.lit(None).cast(text)
    value = F.lit(None).cast(text)
    for j, c in enumerate(categories):
        gid = overall - (1 << (k - 1 - j))
        variable = F.when(F.col("__gid") == gid, F.lit(c)).otherwise(variable)
        value = F.when(F.col("__gid") == gid, F.col(c).cast(text)).otherwise(value)
    freq = F.struct(F.lit("freq").alias("section"), variable.alias("variable"), value.alias("value"),
                    F.col("__n").alias("n"), none_d.alias("mean"), none_d.alias("std"), none_d.alias("min"),
                    none_d.alias("max"))
    listing = g.select(F.inline(F.when(F.col("__gid") == overall, F.array(*means)).otherwise(F.array(freq))))
    is_freq = (F.col("section") == "freq") & F.col("value").isNotNull()
    whole = Window.partitionBy("section", "variable")
    running = whole.orderBy(F.col("value").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nn = F.sum(F.when(is_freq, F.col("n"))).over(whole)
    cum = F.sum(F.when(is_freq, F.col("n"))).over(running)
    return listing.select(
        "section", "variable", "value", "n", "mean", "std", "min", "max",
        F.when(is_freq, F.lit(100.0) * F.col("n") / nn).alias("percent"),
        F.when(is_freq, cum).cast("bigint").alias("cum_n"),
        F.when(is_freq, F.lit(100.0) * cum / nn).alias("cum_percent"),
    )
