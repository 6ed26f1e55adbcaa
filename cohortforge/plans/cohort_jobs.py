"""Cross-table jobs: medication classes, participant counts and release comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge import study
from cohortforge.operators.compare import compare_snapshots
from cohortforge.operators.dedupe import dedupe_first
from cohortforge.operators.medication import class_prevalence, medication_classes
from cohortforge.operators.frequent import frequent_values
from cohortforge.operators.sketches import shared_values, store_summary
from cohortforge.operators.summary import approx_distinct
from cohortforge.session import new_run_dir
from cohortforge.sources.tables import read_table

PARTICIPANT_TABLES = ("visits", "visit_drugs", "covariates", "mslt", "mailed_survey", "recordings")


def visit_medication_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class flags per deduplicated drugs visit and class of the drug-to-class map."""
    drugs = dedupe_first(read_table(spark, root, "visit_drugs"), study.VISIT_KEYS, study.FILE_ORDER).drop(
        study.FILE_ORDER)
    return medication_classes(drugs, read_table(spark, root, "drug_classes"), list(study.VISIT_KEYS))


def medication_class_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Share of visits taking each medication class."""
    return class_prevalence(visit_medication_classes(spark, root))


def participants_per_table(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct participants of each cohort table (HyperLogLog++)."""
    parts = [approx_distinct(read_table(spark, root, t), "subject_id", t) for t in PARTICIPANT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def participants_in_common(spark: SparkSession, root: str, summaries: str | None = None) -> DataFrame:
    """About how many participants each pair of cohort tables shares, from one stored summary a table."""
    summaries = summaries or new_run_dir(spark, "participants")
    for table in PARTICIPANT_TABLES:
        store_summary(read_table(spark, root, table), "subject_id", table, summaries)
    return shared_values(spark.read.parquet(summaries), PARTICIPANT_TABLES).withColumnsRenamed(
        {"name_a": "table_a", "name_b": "table_b"})


def frequent_notes(spark: SparkSession, root: str) -> DataFrame:
    """Notes that one in 10,000 rows or more repeat word for word, with bounds of their number."""
    return frequent_values(read_table(spark, root, "covariates"), "Notes").withColumnRenamed("value", "notes")


def visit_load_cutoff(visits: DataFrame) -> int:
    """A default cutoff between an initial load and later corrections: the
    midpoint of the first and last load times, in microseconds since the
    epoch (one small aggregate action; no time zone is involved)."""
    r = visits.agg(((F.min(F.unix_micros("loaded_at")) + F.max(F.unix_micros("loaded_at"))) / 2)
                   .cast("bigint").alias("c")).first()
    return r["c"]


def visit_release_changes(spark: SparkSession, root: str, cutoff_micros: int | None = None,
                          tol: float = 0.0) -> DataFrame:
    """Visit table as loaded up to a cutoff compared with the table as loaded now."""
    visits = read_table(spark, root, "visits")
    if cutoff_micros is None:
        cutoff_micros = visit_load_cutoff(visits)
    cutoff = F.timestamp_micros(F.lit(cutoff_micros))
    return compare_snapshots(visits, list(study.VISIT_KEYS), "loaded_at", study.FILE_ORDER, cutoff, tol)
