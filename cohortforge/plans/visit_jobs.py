"""Per-visit jobs: recodes, derived measures and summaries of the visit extract.

Each job takes a session and a study folder and returns a DataFrame.  Jobs
keyed by `row_ord` keep one row per extract row; the others work on the
deduplicated visits (first row per visit key in file order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortforge import study
from cohortforge.functions import formulas as C
from cohortforge.functions import scalars as S
from cohortforge.operators.clean import alias_measures, clean_missing, coerce_types
from cohortforge.operators.summary import (
    approx_quantiles, frequency_table, profile_columns, statistics_and_frequencies, summarize_numeric,
)
from cohortforge.plans.visits import clean_visits, harmonize_visits
from cohortforge.sources.tables import read_table


def _visits(spark: SparkSession, root: str) -> DataFrame:
    """Visit extract rows with blank strings and NaN as NULL."""
    return clean_missing(read_table(spark, root, "visits"))


def _per_row(spark: SparkSession, root: str, **cols) -> DataFrame:
    v = _visits(spark, root)
    return v.select("row_ord", *[expr.alias(name) for name, expr in cols.items()])


def visit_measure_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Visit measures under their harmonized names, one row per extract row."""
    v = _visits(spark, root)
    return alias_measures(v, [("subject_id", "harm_id")] + list(study.MEASURE_ALIASES), keep=["row_ord", "visit_no"])


def top_coded_age(spark: SparkSession, root: str) -> DataFrame:
    """Age above 89 top-coded to 90, per extract row."""
    v = _visits(spark, root)
    return v.select("row_ord", "age", S.top_code("age").alias("harm_age"))


def age_over_89_flag(spark: SparkSession, root: str, missing_label: str | None = None) -> DataFrame:
    """'yes' / 'no' flag of ages above 89; `missing_label` for a missing age."""
    v = _visits(spark, root)
    return v.select("row_ord", "age", S.threshold_flag("age", missing=missing_label).alias("harm_age_gt89"))


def recoded_labels(spark: SparkSession, root: str) -> DataFrame:
    """Sex, race and ever-smoker codes mapped to harmonized labels."""
    return _per_row(spark, root,
                    harm_sex=S.recode("sex", study.VISIT_SEX_LABELS),
                    harm_race=S.recode("race", study.RACE_LABELS),
                    harm_ever_smoker=S.recode("smoke", study.EVER_SMOKER_LABELS))


def current_smoker_labels(spark: SparkSession, root: str) -> DataFrame:
    """Current-smoker label from the ordered rules over the two answers."""
    v = _visits(spark, root)
    return v.select("row_ord", "smoke", "smoke_curr", S.current_smoker().alias("harm_current_smoker"))


def recording_file_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Recording file prefix of each extract row."""
    v = _visits(spark, root)
    return v.select("row_ord", "subject_id", "visit_no",
                    S.file_prefix("visit_no", "subject_id").alias("harm_file_prefix"))


def coerced_years(spark: SparkSession, root: str) -> DataFrame:
    """Free-text year answers as numbers; text that is not a number is NULL."""
    v = read_table(spark, root, "visits").select("row_ord", "subject_id", "visit_no", *study.FREE_TEXT_YEARS)
    return coerce_types(v, study.FREE_TEXT_YEARS)


def formatted_measures(spark: SparkSession, root: str) -> DataFrame:
    """Visit measures rounded to their exported decimals (half away from zero)."""
    v = _visits(spark, root)
    cols = [F.round("age", 2).alias("age"), F.round("bmi", study.BMI_DECIMALS).alias("bmi")]
    cols += [F.round(c, 2).alias(c) for c in study.TWO_DECIMAL_MEASURES if c != "age"]
    return v.select("row_ord", *cols)


def caffeine_per_day(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, caffeine=C.caffeine())


def alcohol_per_week(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, alcohol_wk=C.alcohol_week())


def smoking_history(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, smoker_status=C.smoker_status())


def smoking_pack_years(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, pack_years=C.pack_years())


def depression_index(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, zung_index=C.zung_index())


def verbal_learning(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, avltlearning=C.avlt_learning())


def verbal_retention(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, avltretention=C.avlt_retention())


def girth_means(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root,
                    hipgirthm=C.replicate_mean("hip_girth1", "hip_girth2"),
                    neckgirthm=C.replicate_mean("neck_girth1", "neck_girth2"),
                    waistgirthm=C.replicate_mean("waist_girth1", "waist_girth2"))


def seated_blood_pressure(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, sbp_mean2=C.closest_pair_mean("sbp1", "sbp2", "sbp3"),
                    dbp_mean2=C.closest_pair_mean("dbp1", "dbp2", "dbp3"))


def body_measures(spark: SparkSession, root: str) -> DataFrame:
    waist = C.replicate_mean("waist_girth1", "waist_girth2")
    hip = C.replicate_mean("hip_girth1", "hip_girth2")
    return _per_row(spark, root, bmi_metric=C.bmi_metric(), waisthip=C.ratio(waist, hip), pegsum=C.peg_sum())


def menopause_codes(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, menopausal_status=C.menopausal_status())


def years_since_period(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, time_since_last_period=C.years_between())


def diabetes_diagnosis_year(spark: SparkSession, root: str) -> DataFrame:
    return _per_row(spark, root, diabetes_year2=C.diagnosis_year())


def all_visit_formulas(spark: SparkSession, root: str) -> DataFrame:
    """Every documented per-visit formula in one projection of the extract."""
    v = _visits(spark, root)
    waist = C.replicate_mean("waist_girth1", "waist_girth2")
    hip = C.replicate_mean("hip_girth1", "hip_girth2")
    return v.select(
        "row_ord", "subject_id", "visit_no",
        C.caffeine().alias("caffeine"), C.alcohol_week().alias("alcohol_wk"),
        C.smoker_status().alias("smoker_status"), C.pack_years().alias("pack_years"),
        C.zung_index().alias("zung_index"), C.avlt_learning().alias("avltlearning"),
        C.avlt_retention().alias("avltretention"), hip.alias("hipgirthm"),
        C.replicate_mean("neck_girth1", "neck_girth2").alias("neckgirthm"), waist.alias("waistgirthm"),
        C.closest_pair_mean("sbp1", "sbp2", "sbp3").alias("sbp_mean2"),
        C.closest_pair_mean("dbp1", "dbp2", "dbp3").alias("dbp_mean2"),
        C.bmi_metric().alias("bmi_metric"), C.ratio(waist, hip).alias("waisthip"), C.peg_sum().alias("pegsum"),
        C.menopausal_status().alias("menopausal_status"),
        C.years_between().alias("time_since_last_period"), C.diagnosis_year().alias("diabetes_year2"),
    )


def pregnancies_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Pregnancies per kept visit: first report plus later additions.

    The window is per participant, which holds at most one row per visit
    number after deduplication.
    """
    v = clean_visits(read_table(spark, root, "visits"))
    known = F.col("visit_no").isNotNull()
    w = (Window.partitionBy("subject_id").orderBy(F.col("visit_no").asc_nulls_first())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum(F.when(known, F.col("num_preg_report"))).over(w)
    return v.select("subject_id", "visit_no", F.when(known, total).alias("num_pregnancies"))


def cohort_summary_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Per harmonized sex label: visits, mean top-coded age, mean apnea index."""
    h = harmonize_visits(read_table(spark, root, "visits"))
    return h.groupBy("harm_sex").agg(F.count(F.lit(1)).alias("n_visits"), F.avg("harm_age").alias("mean_age"),
                                     F.avg("harm_ahi_hp4u_aasm15").alias("mean_ahi"))


def measure_quantiles_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and tails of apnea index and BMI per sex label."""
    h = harmonize_visits(read_table(spark, root, "visits"))
    return approx_quantiles(h, "harm_sex", ["harm_ahi_hp4u_aasm15", "harm_bmi"])


def visit_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every visit extract column, as loaded."""
    return profile_columns(read_table(spark, root, "visits"))


def sleep_study_summary(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of the fifteen sleep study measures of the deduplicated visits."""
    v = clean_visits(read_table(spark, root, "visits"))
    return summarize_numeric(v, study.SLEEP_STUDY_MEASURES)


def visit_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of five categorical columns of the deduplicated visits."""
    v = clean_visits(read_table(spark, root, "visits"))
    return frequency_table(v, study.VISIT_CATEGORIES, numeric_order=["race"])


def release_qc_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality listing of harmonized visits: statistics of fifteen measures
    (section 'means') and frequencies of five categories (section 'freq')."""
    h = harmonize_visits(read_table(spark, root, "visits"))
    return statistics_and_frequencies(h, study.QC_MEASURES, study.QC_CATEGORIES)
