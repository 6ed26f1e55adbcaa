"""Analyses of the visits: outcomes, models, contradictions and publishable counts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortforge import study
from cohortforge.functions.scalars import null_if_nan
from cohortforge.operators.dedupe import first_per_key
from cohortforge.operators.disclosure import protected_counts
from cohortforge.plans.followup_jobs import diabetes_spans
from cohortforge.plans.visits import clean_visits, harmonize_visit_rows, harmonize_visits
from cohortforge.sources.tables import read_table

BASELINE_LABELS = ("harm_sex", "harm_race", "harm_current_smoker")
NOT_REPORTED = "not reported"


def _baseline(visits: DataFrame) -> DataFrame:
    """Each participant's harmonized row with the smallest visit number."""
    return first_per_key(visits, ["harm_id"], [F.col("visit_no").asc_nulls_last()])


def protected_baseline_counts(spark: SparkSession, root: str) -> DataFrame:
    """Participants by sex, race and smoking with all subtotals, fit for publication."""
    return protected_counts(_baseline(harmonize_visits(read_table(spark, root, "visits"))), BASELINE_LABELS)


def diabetes_free_survival(spark: SparkSession, root: str, threshold: float = 15.0) -> DataFrame:
    """Share of participants still free of diabetes over time, by apnea at their first visit (Kaplan-Meier)."""
    spans = diabetes_spans(read_table(spark, root, "visits")).select(
        (null_if_nan(F.col("first.ahi")) >= threshold).alias("high_ahi"), F.col("onset").isNotNull().alias("incident"),
        F.datediff("end.psg_date", "first.psg_date").alias("days")).filter("days >= 0")
    # One row for each group and day, so the windows are as small as the study is short.
    days = spans.groupBy("high_ahi", "days").agg(F.count("*").alias("leaving"), F.count_if("incident").alias("n_events"))
    group = Window.partitionBy("high_ahi")
    days = days.withColumn("at_risk", F.sum("leaving").over(group.orderBy(F.desc("days")))).filter("n_events > 0")
    return days.select("high_ahi", "days", "at_risk", "n_events",
                       F.product(1.0 - F.col("n_events") / F.col("at_risk")).over(group.orderBy("days")).alias("free_share"))


def participant_contradictions(spark: SparkSession, root: str) -> DataFrame:
    """Visits that contradict what the participant reported earlier, with the latest such visit of each rule."""
    rows = harmonize_visit_rows(clean_visits(read_table(spark, root, "visits")), keep=("diabetes_ynd",)).filter(
        "visit_no is not null").select("harm_id", "visit_no", F.nullif("harm_sex", F.lit(NOT_REPORTED)).alias("sex"),
                                       F.nullif("harm_race", F.lit(NOT_REPORTED)).alias("race"), F.col("harm_age").alias("age"),
                                       F.col("harm_ever_smoker").alias("smoker"), F.col("diabetes_ynd").alias("diabetes"))
    answers = F.struct("visit_no", "sex", "race", "age", "smoker", "diabetes")
    # A participant has as many rows as visits, so the earlier ones fit in an array.
    before = Window.partitionBy("harm_id").orderBy("visit_no").rowsBetween(Window.unboundedPreceding, -1)
    rules: dict[str, Callable[[Column], Column]] = {
        "sex": lambda e: e["sex"] != F.col("sex"), "race": lambda e: e["race"] != F.col("race"),
        "age": lambda e: e["age"] > F.col("age"),
        "ever_smoker": lambda e: (F.col("smoker") == "no") & (e["smoker"] == "yes"),
        "diabetes": lambda e: (F.col("diabetes") == "N") & (e["diabetes"] == "Y")}
    found = [F.struct(F.lit(rule).alias("rule"), F.array_max(F.transform(
        F.filter("earlier", contradicts), lambda e: e["visit_no"])).alias("earlier_visit_no")) for rule, contradicts in rules.items()]
    return rows.withColumn("earlier", F.collect_list(answers).over(before)).select(
        F.col("harm_id").alias("subject_id"), "visit_no", F.inline(F.array(*found))).filter("earlier_visit_no is not null")


def least_squares(sums, predictors: int) -> tuple[list[float | None], list[float | None]]:
    """Coefficients (constant first) and their standard errors from count, means and covariances."""
    none = [None] * (predictors + 1)
    if sums["n"] <= predictors:
        return none, none
    cov = np.array([[sums[f"c{min(i, j)}_{max(i, j)}"] for j in range(predictors + 1)] for i in range(predictors + 1)])
    means = np.array([sums[f"m{i}"] for i in range(predictors + 1)])
    spread = np.sqrt(np.diag(cov))[1:]
    # Judged on correlations, as the units of the predictors differ widely.
    if not spread.all() or np.linalg.matrix_rank(cov[1:, 1:] / np.outer(spread, spread), tol=1e-9) < predictors:
        return none, none
    inverse = np.linalg.inv(cov[1:, 1:] / np.outer(spread, spread)) / np.outer(spread, spread)
    slopes = inverse @ cov[1:, 0]
    coefficients = [float(means[0] - slopes @ means[1:]), *map(float, slopes)]
    free = sums["n"] - predictors - 1
    if not free:
        return coefficients, none
    residual = max(0.0, sums["n"] * float(cov[0, 0] - slopes @ cov[1:, 0])) / free
    diagonal = [1 + means[1:] @ inverse @ means[1:], *np.diag(inverse)]
    return coefficients, [float(np.sqrt(residual * d / sums["n"])) for d in diagonal]


def apnea_blood_pressure_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares model of systolic blood pressure on apnea, age, body mass index and sex, at the first complete visit."""
    visits = harmonize_visits(read_table(spark, root, "visits")).filter(F.col("harm_sex").isin("male", "female"))
    terms = {"ahi": F.col("harm_ahi_hp4u_aasm15"), "age": F.col("harm_age"), "bmi": F.col("harm_bmi"),
             "male": (F.col("harm_sex") == "male").cast("double")}
    values = [F.col("harm_bp_systolic"), *terms.values()]
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    complete = visits.select("harm_id", "visit_no", *[v.alias(f"x{i}") for i, v in enumerate(values)])
    for i in range(len(values)):
        complete = complete.filter(finite(F.col(f"x{i}")))
    x = range(len(values))
    # Covariances are merged around running means, which keeps their precision for any number of rows.
    sums = _baseline(complete).agg(F.count("*").alias("n"), *[F.avg(f"x{i}").alias(f"m{i}") for i in x],
                                   *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i in x for j in x if i <= j]).first()
    rows = [(term, *pair, sums["n"]) for term, *pair in zip(["constant", *terms], *least_squares(sums, len(terms)))]
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, n bigint")
