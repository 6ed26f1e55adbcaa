"""Jobs over the covariate and nap-test tables: cleaning steps, clock text and
the versioned CSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge import study
from cohortforge.functions import scalars as S
from cohortforge.operators.clean import (
    blank_to_null, lowercase_columns, manifest_names, select_by_manifest, transform_matching,
)
from cohortforge.operators.compare import unequal_counts
from cohortforge.operators.link import lookup_columns
from cohortforge.plans.visits import clean_visits
from cohortforge.session import new_run_dir
from cohortforge.sources.release import read_release, write_release
from cohortforge.sources.tables import read_table

CLOCK_PREFIXES = ("bedtime", "waketime")


def covariates_lowercased(spark: SparkSession, root: str) -> DataFrame:
    return lowercase_columns(read_table(spark, root, "covariates"))


def covariates_blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    return blank_to_null(read_table(spark, root, "covariates"))


def covariates_by_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Keys plus the covariates named in the manifest, matched without case."""
    names = manifest_names(read_table(spark, root, "covariate_manifest"),
                           read_table(spark, root, "covariates").columns)
    return select_by_manifest(read_table(spark, root, "covariates"), study.VISIT_KEYS, names)


def covariates_release_round_trip(spark: SparkSession, root: str, name: str = "covariates",
                                  version: str = study.RELEASE_VERSION, release_root: str | None = None) -> DataFrame:
    """Write covariates as a versioned release CSV and read the file back."""
    release_root = release_root or new_run_dir(spark, "release")
    cov = blank_to_null(read_table(spark, root, "covariates"))
    path = write_release(cov, release_root, name, version)
    return read_release(spark, path, cov.schema)


def unequal_release_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the covariates and their release file hold a different number of times.

    The file has NULL for blank text, so exactly such rows appear if it is sound.
    """
    return unequal_counts(read_table(spark, root, "covariates"), covariates_release_round_trip(spark, root), ("n_source", "n_release"))


def diary_clock_text(spark: SparkSession, root: str, pattern: str = study.DIARY_CLOCK_PATTERN) -> DataFrame:
    """HHMM diary clock columns rendered as HH:MM text, other columns unchanged."""
    return transform_matching(read_table(spark, root, "mslt"), pattern, S.hhmm_to_text)


def _clock_values(spark: SparkSession, root: str) -> DataFrame:
    m = read_table(spark, root, "mslt")
    cols = [c for c in m.columns if c.startswith(CLOCK_PREFIXES)]
    return m.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("value")).distinct()


def clock_value_text(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct diary clock value with its HH:MM text."""
    return _clock_values(spark, root).select("value", S.hhmm_to_text("value").alias("text"))


def clock_value_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct diary clock value with its seconds since midnight."""
    return _clock_values(spark, root).select("value", S.parse_clock("value").alias("seconds"))


def nap_test_sex_race(spark: SparkSession, root: str) -> DataFrame:
    """Sex and race of the matching deduplicated visit on every nap-test row."""
    m = read_table(spark, root, "mslt").select("row_ord", "subject_id", "visit_no")
    v = clean_visits(read_table(spark, root, "visits"), keep_key=True)
    return lookup_columns(m, v, study.VISIT_KEYS, ["sex", "race"])
