"""Release jobs: each takes a session and a study folder and returns a DataFrame.

Jobs that publish a file write it under a new folder of the session's shared
scratch root and return the file read back, so the result is what a user of
the release would load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge import study
from cohortforge.operators.clean import manifest_names
from cohortforge.plans.harmonized import harmonized_dataset, release_order
from cohortforge.plans.surveys import harmonize_surveys, survey_dataset
from cohortforge.plans.visits import clean_visits, harmonize_visits, mslt_dataset, visit_dataset
from cohortforge.session import new_run_dir
from cohortforge.sources.release import (
    archive_snapshot, read_release, release_file, write_release,
)
from cohortforge.sources.tables import read_table


def _file_order(df: DataFrame) -> DataFrame:
    """Attach the position of each row in its source file, for input-order ties."""
    return df.select("*", F.col("_metadata.file_path").alias("__file"),
                     F.col("_metadata.row_index").alias("__row"))


def harmonized_visits_table(spark: SparkSession, root: str) -> DataFrame:
    """Harmonized 28-column rows of the deduplicated visits."""
    return harmonize_visits(read_table(spark, root, "visits"))


def harmonized_surveys_table(spark: SparkSession, root: str) -> DataFrame:
    """Harmonized rows of the answered survey waves."""
    return harmonize_surveys(read_table(spark, root, "mailed_survey"))


def harmonized_release(spark: SparkSession, root: str, version: str = study.RELEASE_VERSION,
                       release_root: str | None = None) -> DataFrame:
    """Write the flagship harmonized release in order and return its files as read back.

    Part files are read in any order; apply `release_order` where the rows are needed in order.
    """
    release_root = release_root or new_run_dir(spark, "release")
    df = harmonized_dataset(read_table(spark, root, "visits"), read_table(spark, root, "mailed_survey"))
    path = write_release(df, release_root, f"{study.STUDY}-harmonized-dataset", version)
    return read_release(spark, path, study.HARMONIZED_SCHEMA)


def survey_release(spark: SparkSession, root: str, version: str = study.RELEASE_VERSION,
                   release_root: str | None = None) -> DataFrame:
    """Write the mailed-survey release sorted by participant (ties in file order)."""
    release_root = release_root or new_run_dir(spark, "release")
    raw = _file_order(read_table(spark, root, "mailed_survey"))
    ds = survey_dataset(raw)
    ordered = ds.orderBy(F.col("subject_id").asc_nulls_last(), "__file", "__row").drop("__file", "__row")
    path = write_release(ordered, release_root, f"{study.STUDY}-mailed-survey-dataset", version)
    return read_release(spark, path, ordered.schema)


def mslt_release(spark: SparkSession, root: str, version: str = study.RELEASE_VERSION,
                 release_root: str | None = None) -> DataFrame:
    """Write the nap-test and diary release and return it as read back."""
    release_root = release_root or new_run_dir(spark, "release")
    ds = mslt_dataset(read_table(spark, root, "mslt"), clean_visits(read_table(spark, root, "visits"), keep_key=True))
    path = write_release(ds, release_root, f"{study.STUDY}-mslt-dataset", version)
    return read_release(spark, path, ds.schema)


def build_release(spark: SparkSession, root: str, release_root: str,
                  version: str = study.RELEASE_VERSION) -> list[tuple[str, str, int]]:
    """Build and write the four release datasets of one version.

    The deduplicated visit table feeds the visit, nap-test and harmonized
    files; it is written once as a Parquet table in the scratch folder and
    read back, which cuts its lineage so that a lost executor recomputes
    from that table rather than from the raw extract.  A rerun of the same
    version replaces the four files.  Returns (dataset, path, row count).
    """
    visits = read_table(spark, root, "visits")
    staged = new_run_dir(spark, "clean-visits")
    clean_visits(visits).write.parquet(staged)
    shared = spark.read.parquet(staged)

    names = manifest_names(read_table(spark, root, "covariate_manifest"),
                           read_table(spark, root, "covariates").columns)
    survey_raw = _file_order(read_table(spark, root, "mailed_survey"))
    datasets = {
        "dataset": visit_dataset(visits, read_table(spark, root, "visit_drugs"),
                                 read_table(spark, root, "covariates"), names, clean=shared),
        "mslt-dataset": mslt_dataset(read_table(spark, root, "mslt"), shared),
        "mailed-survey-dataset": survey_dataset(survey_raw)
        .orderBy(F.col("subject_id").asc_nulls_last(), "__file", "__row").drop("__file", "__row"),
        "harmonized-dataset": release_order(
            harmonize_visits(visits, clean=shared).unionByName(
                harmonize_surveys(read_table(spark, root, "mailed_survey")))),
    }
    written = []
    for label in study.RELEASE_DATASETS:
        df = datasets[label]
        rows = Observation()        # counts the rows as they are written
        write_release(df.observe(rows, F.count(F.lit(1)).alias("n")), release_root, f"{study.STUDY}-{label}", version)
        written.append((label, release_file(f"{study.STUDY}-{label}", version), rows.get["n"]))
    return written


RELEASE_REPORT_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def release_build_report(spark: SparkSession, root: str, version: str = study.RELEASE_VERSION) -> DataFrame:
    """Run the whole release into a new folder and report each written file."""
    written = build_release(spark, root, new_run_dir(spark, "release"), version)
    return spark.createDataFrame(written, RELEASE_REPORT_SCHEMA)


def visit_release(spark: SparkSession, root: str, version: str = study.RELEASE_VERSION,
                  release_root: str | None = None) -> DataFrame:
    """Write the main visit release (visits, drug flags, manifest covariates)
    and return it as read back."""
    release_root = release_root or new_run_dir(spark, "release")
    names = manifest_names(read_table(spark, root, "covariate_manifest"),
                           read_table(spark, root, "covariates").columns)
    ds = visit_dataset(read_table(spark, root, "visits"), read_table(spark, root, "visit_drugs"),
                       read_table(spark, root, "covariates"), names)
    path = write_release(ds, release_root, f"{study.STUDY}-dataset", version)
    return read_release(spark, path, ds.schema)


def harmonized_snapshot(spark: SparkSession, root: str, archive_root: str | None = None) -> DataFrame:
    """Archive the harmonized release as a current copy and a dated snapshot.

    The snapshot date is the last visit load date (YYYYMMDD), so a rerun on
    the same data replaces the same snapshot; reading one date back prunes
    the archive to that partition.
    """
    archive_root = archive_root or new_run_dir(spark, "archive")
    visits = read_table(spark, root, "visits")
    day = visits.agg(F.date_format(F.max("loaded_at"), "yyyy-MM-dd").alias("d")).first()["d"]
    df = harmonized_dataset(visits, read_table(spark, root, "mailed_survey"))
    archive_snapshot(df, f"{archive_root}/current", f"{archive_root}/archive", day)
    stamp = day.replace("-", "")
    return spark.read.parquet(f"{archive_root}/archive").filter(F.col("snapshot_date") == stamp)
