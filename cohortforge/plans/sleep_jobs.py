"""Recording jobs: resolved epoch scorings, per-recording measures and their
reconciliation with the values reported in the visit extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge import study
from cohortforge.functions.scalars import normalized_stage
from cohortforge.operators import bouts
from cohortforge.operators import sleep as SL
from cohortforge.operators.asof import latest_before
from cohortforge.operators.event_burden import event_burden
from cohortforge.operators.link import lookup_columns
from cohortforge.plans.visits import clean_visits
from cohortforge.sources.tables import read_table


def current_epoch_scorings(spark: SparkSession, root: str) -> DataFrame:
    return SL.latest_epoch_scoring(read_table(spark, root, "sleep_epochs"))


def recording_architecture(spark: SparkSession, root: str) -> DataFrame:
    return SL.sleep_architecture(read_table(spark, root, "sleep_epochs"))


def recording_oxygen(spark: SparkSession, root: str) -> DataFrame:
    return SL.oxygen_summary(read_table(spark, root, "sleep_epochs"))


def recording_respiratory_index(spark: SparkSession, root: str) -> DataFrame:
    return SL.respiratory_index(read_table(spark, root, "sleep_epochs"), read_table(spark, root, "resp_events"))


def recording_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per scored recording: its visit, architecture, oxygen and indices.

    The epoch aggregates are computed once and feed both the architecture and
    the respiratory index.
    """
    measures = SL.recording_measures(read_table(spark, root, "sleep_epochs"))
    resp = SL.respiratory_index(None, read_table(spark, root, "resp_events"), measures=measures)
    recs = read_table(spark, root, "recordings").select("recording_id", "subject_id", "visit_no")
    j = measures.join(resp, "recording_id").join(recs, "recording_id", "left")
    return j.select("recording_id", "subject_id", "visit_no", "tst_min", "sleep_latency_min", "waso_min",
                    "efficiency_pct", "avg_spo2_sleep", "min_spo2_sleep", "pct_sleep_below90", "ahi_3",
                    "ahi_4", "avg_event_dur_s")


RECONCILED = (("tst", "tst_min"), ("sleep_latency", "sleep_latency_min"), ("waso", "waso_min"),
              ("se", "efficiency_pct"), ("pcttstrem", "pct_rem"))


def sleep_metric_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per recording and measure: reported (visit extract) vs derived (epochs)."""
    arch = SL.sleep_architecture(read_table(spark, root, "sleep_epochs"))
    recs = read_table(spark, root, "recordings").select("recording_id", "subject_id", "visit_no")
    visits = clean_visits(read_table(spark, root, "visits"), keep_key=True)
    linked = lookup_columns(recs, visits.withColumn("__visit", F.lit(True)), study.VISIT_KEYS,
                            ["__visit", *[r for r, _ in RECONCILED]])
    j = arch.join(linked.filter(F.col("__visit")), "recording_id")
    rows = F.array(*[F.struct(F.lit(rep).alias("measure"), F.col(rep).cast("double").alias("reported"),
                              F.col(der).alias("derived")) for rep, der in RECONCILED])
    out = j.select("recording_id", "subject_id", "visit_no", F.inline(rows))
    return out.select("recording_id", "measure", "subject_id", "visit_no", "reported", "derived",
                      (F.col("derived") - F.col("reported")).alias("diff"))


def _current_stages(spark: SparkSession, root: str) -> DataFrame:
    """The stage that counts for each epoch."""
    return SL.current_scorings(read_table(spark, root, "sleep_epochs")).select(
        *SL.EPOCH_KEYS, normalized_stage("stage").alias("stage"))


def sleep_continuity(spark: SparkSession, root: str) -> DataFrame:
    """How broken the night was: awakenings and unbroken runs of sleep per recording."""
    return bouts.sleep_continuity(_current_stages(spark, root))


def breathing_event_burden(spark: SparkSession, root: str) -> DataFrame:
    """Share of each sleep stage that is spent in apneas and hypopneas (3 % desaturation)."""
    return event_burden(_current_stages(spark, root), SL.scored_events(read_table(spark, root, "resp_events")))


def visit_as_scored(spark: SparkSession, root: str) -> DataFrame:
    """Each recording with its visit's data as they stood at its last scoring, and whether they changed since."""
    visits = read_table(spark, root, "visits")
    scored = read_table(spark, root, "sleep_epochs").groupBy("recording_id").agg(F.max("scored_at").alias("last_scored_at"))
    recordings = read_table(spark, root, "recordings").select("recording_id", *study.VISIT_KEYS).join(scored, "recording_id", "left")
    found = latest_before(recordings, "recording_id", "last_scored_at", visits, study.FILE_ORDER, "loaded_at", study.VISIT_KEYS)
    # Wide rows are fetched only for the one or two rows that each recording needs.
    wanted = found.select("recording_id", "as_of", "newest", F.explode(
        F.array_distinct(F.array_compact(F.array("as_of", "newest")))).alias(study.FILE_ORDER))
    row = F.struct(*[c for c in visits.columns if c not in (study.FILE_ORDER, "loaded_at")])
    rows = wanted.join(visits.select(study.FILE_ORDER, "loaded_at", row.alias("row")), study.FILE_ORDER)
    then, now = F.col(study.FILE_ORDER) == F.col("as_of"), F.col(study.FILE_ORDER) == F.col("newest")
    one = lambda when, what: F.first(F.when(when, F.col(what)), ignorenulls=True)
    pairs = rows.groupBy("recording_id").agg(
        F.first("as_of").alias("visit_row_ord"), one(then, "loaded_at").alias("visit_loaded_at"),
        one(then, "row").alias("then"), one(now, "row").alias("now"))
    return recordings.join(pairs, "recording_id", "left").select(
        "recording_id", *study.VISIT_KEYS, "last_scored_at", "visit_row_ord", "visit_loaded_at", "then.age", "then.bmi", "then.ahi",
        F.when(F.col("visit_row_ord").isNotNull(), ~F.col("then").eqNullSafe(F.col("now"))).alias("changed_since"))


def scoring_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the first and the last scoring of rescored epochs, per scorer: percent and Cohen's kappa."""
    epochs = read_table(spark, root, "sleep_epochs").select(*SL.EPOCH_KEYS, "stage", "scored_at", "spo2")
    # Per epoch both ends come from one aggregation, with one row an epoch from every input partition.
    first = F.min_by("stage", F.struct("scored_at", F.col("stage").isNull(), "stage"))
    last = F.min_by("stage", F.struct(-F.unix_micros("scored_at"), F.col("stage").isNull(), "stage"))
    ends = epochs.groupBy(*SL.EPOCH_KEYS).agg(
        normalized_stage(first).alias("first"), normalized_stage(last).alias("last"),
        (F.min("scored_at") < F.max("scored_at")).alias("again")).filter("again and first is not null and last is not null")
    scorers = read_table(spark, root, "recordings").select("recording_id", "scorer")
    pairs = ends.groupBy("recording_id", "first", "last").agg(F.count("*").alias("n")).join(scorers, "recording_id", "left")
    share = lambda side, stage: F.sum(F.when(F.col(side) == stage, F.col("n")).otherwise(0)) / F.sum("n")
    equal = F.sum(F.when(F.col("first") == F.col("last"), F.col("n")).otherwise(0))
    chance = sum((share("first", s) * share("last", s) for s in study.SCORED_STAGES), F.lit(0.0))
    sums = pairs.groupBy("scorer").agg(F.sum("n").alias("n_epochs"), equal.alias("equal"), chance.alias("chance"))
    agreed = F.col("equal") / F.col("n_epochs")
    one_stage = F.col("chance") >= 1 - 1e-12
    return sums.select("scorer", "n_epochs", (100.0 * F.col("equal") / F.col("n_epochs")).alias("agreement_pct"),
                       F.when(~one_stage, (agreed - F.col("chance")) / (1 - F.col("chance"))).alias("kappa"))
