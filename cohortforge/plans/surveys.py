"""Mailed-survey datasets: the cleaned survey release and its harmonized waves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge import study
from cohortforge.functions import scalars as S
from cohortforge.functions.formulas import imperial_bmi
from cohortforge.functions.scalars import null_if_nan
from cohortforge.operators.clean import insert_constant, lowercase_columns, nan_to_null
from cohortforge.operators.reshape import all_missing, wave_rows


def survey_dataset(survey: DataFrame) -> DataFrame:
    """Every survey row, names lower-cased, visit 0 after `agency` and season
    answers of the month question turned into months."""
    s = lowercase_columns(nan_to_null(survey))
    s = insert_constant(s, "visit_no", 0, after="agency", dtype="int")
    q = study.SURVEY_MONTH_QUESTION
    return s.select([S.patch_values(q, study.SEASON_TO_MONTH).alias(q) if c == q else F.col(c)
                     for c in s.columns])


def one_row_per_participant(survey: DataFrame, id_col: str = "subject_id",
                            questions: Sequence[str] = study.SURVEY_WAVE_QUESTIONS) -> DataFrame:
    """The wave answers of each participant, put together from all their survey rows.

    Equal answers count once and an answer counts over a missing one; two
    different answers to one question fail the job.  Other columns are not read.
    """
    answers = {q: null_if_nan(F.col(q)) for q in questions}
    grouped = survey.groupBy(id_col).agg(
        *[F.min(a).alias(q) for q, a in answers.items()], *[F.max(a).alias(f"{q}__max") for q, a in answers.items()])
    return grouped.select(id_col, *[
        F.when(F.col(q) != F.col(f"{q}__max"), F.raise_error(F.concat(
            F.lit(f"different answers to {q} from participant "), F.coalesce(F.col(id_col).cast("string"), F.lit("null")))))
        .otherwise(F.col(q)).cast("double").alias(q) for q in questions])


def harmonize_wave_rows(waves: DataFrame) -> DataFrame:
    """Harmonized rows of (subject_id, harm_visit, six measures) wave rows."""
    cols = {
        "harm_id": F.col("subject_id"),
        "harm_visit": F.col("harm_visit"),
        "visit_no": F.lit(0),
        "harm_age": F.col("harm_age"),
        "harm_age_gt89": S.threshold_flag("harm_age", missing=study.NOT_REPORTED),
        "harm_sex": S.recode("harm_sex", study.SURVEY_SEX_LABELS, missing=study.NOT_REPORTED),
        "harm_race": F.lit(study.NOT_REPORTED),
        "harm_bmi": imperial_bmi("height_feet", "height_inches", "weight_lbs"),
        "harm_current_smoker": S.recode("harm_current_smoker", study.SURVEY_SMOKER_LABELS,
                                        missing=study.NOT_REPORTED),
    }
    return waves.select([
        (cols[f.name] if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in study.HARMONIZED_SCHEMA.fields
    ])


def harmonize_surveys(survey: DataFrame) -> DataFrame:
    """One harmonized row per participant and answered wave.

    A wave whose six measures are all missing is dropped; that filter is the
    anti-join against all-missing wave rows, applied as a predicate.
    """
    waves = wave_rows(one_row_per_participant(survey)).filter(~all_missing(list(study.SURVEY_MEASURES)))
    return harmonize_wave_rows(waves)
