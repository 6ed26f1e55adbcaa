"""Visit-level datasets: the cleaned visit table, its harmonized form and the
nap-test dataset that borrows sex and race from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge import study
from cohortforge.functions import scalars as S
from cohortforge.operators.clean import (
    clean_missing, coerce_types, lowercase_columns, select_by_manifest, strip_labels,
    transform_matching,
)
from cohortforge.operators.dedupe import dedupe_first
from cohortforge.operators.link import left_enrich, lookup_columns


def clean_visits(visits: DataFrame, keep_key: bool = False) -> DataFrame:
    """Blank strings and NaN as NULL, lower-case names, first row per visit key.

    `keep_key` keeps the null-safe visit key columns the result is
    partitioned by, for a join that follows.
    """
    return dedupe_first(lowercase_columns(clean_missing(visits)), study.VISIT_KEYS, study.FILE_ORDER,
                        keep_key=keep_key)


def visit_dataset(visits: DataFrame, drugs: DataFrame, covariates: DataFrame,
                  covariate_names: list[str], clean: DataFrame | None = None) -> DataFrame:
    """The main visit release: deduplicated visits, their medication flags, the
    free-text year columns as numbers and the late covariates of the manifest.

    Drugs are deduplicated like visits; covariates are not, so a repeated
    covariate key repeats its visit, as in the release this reproduces.
    `clean` is an already deduplicated visit table to reuse.
    """
    v = clean if clean is not None else clean_visits(visits, keep_key=True)
    d = dedupe_first(lowercase_columns(clean_missing(drugs)), study.VISIT_KEYS, study.FILE_ORDER, keep_key=True)
    linked = coerce_types(left_enrich(v, d, study.VISIT_KEYS, keep_key=True), study.FREE_TEXT_YEARS)
    linked = strip_labels(linked)
    cov = select_by_manifest(clean_missing(covariates), study.VISIT_KEYS, covariate_names)
    return left_enrich(linked, cov, study.VISIT_KEYS, right_unique=False)


def harmonize_visit_rows(v: DataFrame, study_name: str = study.STUDY, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map cleaned, deduplicated visits to the 28 harmonized columns, followed by `keep` as they are.

    One projection, no shuffle: every column is a recode, a top-code or a
    copy of the visit row.
    """
    aliases = dict((dst, src) for src, dst in study.MEASURE_ALIASES)
    cols = {
        "harm_id": F.col("subject_id").cast("bigint"),
        "harm_visit": S.integer_text("visit_no"),
        "visit_no": F.col("visit_no").cast("int"),
        "harm_age": S.top_code("age"),
        "harm_age_gt89": S.threshold_flag("age"),
        "harm_sex": S.recode("sex", study.VISIT_SEX_LABELS),
        "harm_race": S.recode("race", study.RACE_LABELS),
        "harm_current_smoker": S.current_smoker("smoke", "smoke_curr"),
        "harm_ever_smoker": S.recode("smoke", study.EVER_SMOKER_LABELS),
        "harm_file_prefix": S.file_prefix("visit_no", "subject_id", study_name),
    }
    out = []
    for f in study.HARMONIZED_SCHEMA.fields:
        expr = cols.get(f.name)
        if expr is None:
            expr = F.col(aliases[f.name])
        out.append(expr.cast(f.dataType).alias(f.name))
    return v.select(*out, *keep)


def harmonize_visits(visits: DataFrame, study_name: str = study.STUDY,
                     clean: DataFrame | None = None) -> DataFrame:
    """Harmonized rows of the deduplicated visits (`clean` reuses a deduplicated table)."""
    return harmonize_visit_rows(clean if clean is not None else clean_visits(visits), study_name)


def mslt_dataset(mslt: DataFrame, clean_visit_table: DataFrame,
                 clock_pattern: str = study.DIARY_CLOCK_PATTERN) -> DataFrame:
    """Nap test and diary release: first row per visit key, diary clock times as
    seconds since midnight, and sex and race of the matching visit.

    `clean_visit_table` is the output of `clean_visits`, shared with the
    visit release.  Only names matching `clock_pattern` are clock times; nap
    durations in minutes are left alone.
    """
    m = dedupe_first(lowercase_columns(clean_missing(mslt)), study.VISIT_KEYS, study.FILE_ORDER, keep_key=True)
    m = transform_matching(m, clock_pattern, S.parse_clock)
    return strip_labels(lookup_columns(m, clean_visit_table, study.VISIT_KEYS, ["sex", "race"]))
