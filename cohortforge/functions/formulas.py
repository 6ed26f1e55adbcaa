"""Derived measures of the data dictionary, as Column expressions.

Each function implements one documented formula or prose definition.  Missing
values follow one of three rules, named in each docstring: *skip* (a sum that
ignores NULL terms and is NULL only when all are NULL), *propagate* (any NULL
input gives NULL) or an explicit rule.  Divisions use `try_divide`, so a zero
denominator gives NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortforge.functions.scalars import col, first_match


def skip_missing_sum(*cols) -> Column:
    """Sum that skips NULL terms; NULL only when every term is NULL."""
    cs = [col(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cs), F.lit(0.0))
    return F.when(F.coalesce(*cs).isNotNull(), total)


def caffeine(coffee="cups_coffee", cola="cans_cola") -> Column:
    """Caffeine drinks per day: coffee cups plus cola cans (skip rule)."""
    return skip_missing_sum(coffee, cola)


def alcohol_week(beer="beer_week", hard="hard_week", wine="wine_week", nondrinker="nondrinker") -> Column:
    """Alcoholic drinks per week: 0 for a non-drinker ('Y'), else the skip-rule sum."""
    return F.when(col(nondrinker) == "Y", F.lit(0.0)).otherwise(skip_missing_sum(beer, hard, wine))


def smoker_status(smoke="smoke", smoke_curr="smoke_curr") -> Column:
    """Smoking history 0 never, 1 past, 2 current, from two exact Y/N answers."""
    return first_match([(col(smoke) == "N", 0), (col(smoke_curr) == "N", 1),
                        (col(smoke_curr) == "Y", 2)]).cast("int")


def pack_years(smoker="smoker", packs_week="packs_week", years="smoke_years") -> Column:
    """0 for never-smokers, else packs per week times years (propagate rule).

    Kept as documented: the weekly pack count is not divided by 7.
    """
    return F.when(col(smoker) == 0, F.lit(0.0)).otherwise(col(packs_week) * col(years))


def zung_index(score="zung_score") -> Column:
    """Depression index: the raw scale score as a percent of its maximum, 80."""
    return F.lit(100.0) * col(score) / F.lit(80.0)


def avlt_learning(trials=("avlt1", "avlt2", "avlt3", "avlt4", "avlt5")) -> Column:
    """Sum of recall trials 1 to 5 (propagate rule)."""
    total = col(trials[0])
    for t in trials[1:]:
        total = total + col(t)
    return total.cast("double")


def avlt_retention(delayed="avlt8", trials=("avlt1", "avlt2", "avlt3", "avlt4", "avlt5")) -> Column:
    """100 x delayed recall over the best trial; `greatest` skips NULL trials."""
    best = F.greatest(*[col(t) for t in trials])
    return F.try_divide(F.lit(100.0) * col(delayed), best)


def replicate_mean(*cols) -> Column:
    """Mean of the non-NULL replicate readings; NULL when there is none."""
    readings = F.array_compact(F.array(*[col(c).cast("double") for c in cols]))
    total = F.aggregate(readings, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(readings).cast("double"))


def closest_pair_mean(*cols) -> Column:
    """Blood pressure: one reading gives itself, two their mean, three the mean
    of the pair with the smallest absolute difference (ties: the lower pair).

    After sorting the non-NULL readings, the closest pair is always adjacent,
    and the first adjacent pair with the smallest gap is the lower one.
    """
    r = F.array_sort(F.array_compact(F.array(*[col(c).cast("double") for c in cols])))
    n = F.size(r)
    # Gap of each adjacent pair with its mean, as (gap, mean) structs ordered
    # by gap then mean: the minimum is the closest, lower pair.
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.struct(
            (F.try_element_at(r, i + 1) - F.try_element_at(r, i)).alias("gap"),
            ((F.try_element_at(r, i + 1) + F.try_element_at(r, i)) / 2).alias("mean"),
        ),
    )
    return (F.when(n == 0, F.lit(None).cast("double"))
            .when(n == 1, F.try_element_at(r, F.lit(1)))
            .otherwise(F.array_min(pairs)["mean"]))


def bmi_metric(weight_kg="weightkg", height_cm="heightcm") -> Column:
    """Weight / (height in metres)^2; NULL when height is missing or not positive."""
    h = col(height_cm)
    return F.when(h > 0, F.try_divide(col(weight_kg), F.pow(h / 100.0, 2)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    return F.try_divide(numerator, denominator)


def peg_sum(dominant="pegdomscore", non_dominant="pegnonscore") -> Column:
    """Grooved pegboard total of both hands (propagate rule)."""
    return col(dominant) + col(non_dominant)


def menopausal_status(regular="period_regular", irregular="period_irregular",
                      none="period_none", surgery="reproductive_surg") -> Column:
    """0 regular periods, 1 irregular, 4 none after reproductive surgery, 2 none
    without it; NULL otherwise.  Exact Y/N codes."""
    return first_match([
        (col(regular) == "Y", 0),
        (col(irregular) == "Y", 1),
        ((col(none) == "Y") & (col(surgery) == "Y"), 4),
        ((col(none) == "Y") & (col(surgery) == "N"), 2),
    ]).cast("int")


def years_between(start="last_period_date", end="psg_date", days_per_year: float = 365.25) -> Column:
    """Years from `start` to `end` as days / 365.25; negative when start is later."""
    return F.datediff(col(end), col(start)) / F.lit(days_per_year)


def diagnosis_year(answered="diabetes_ynd", year="diabetes_year", years_ago="diabetes_years_ago",
                   visit_year="vst_year") -> Column:
    """Year of diagnosis, only when the answer is 'Y': the year given, else the
    visit year minus the years ago, rounded half away from zero."""
    derived = F.round(col(visit_year) - col(years_ago), 0).cast("int")
    return F.when(col(answered) == "Y", F.coalesce(col(year).cast("int"), derived))


def imperial_bmi(feet, inches, pounds) -> Column:
    """703 x pounds / (12 x feet + inches)^2; NULL when any input is NULL or the
    height is 0 (propagate rule)."""
    height = F.lit(12.0) * col(feet) + col(inches)
    return F.try_divide(F.lit(703.0) * col(pounds), height * height)
