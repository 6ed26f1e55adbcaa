"""Jobs that follow participants and releases over time.

The previous release is loaded from its file, refreshed with current values and
compared with the current one; visits are turned into changes and outcomes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge import study
from cohortforge.functions.scalars import null_if_nan
from cohortforge.operators import sleep as SL
from cohortforge.operators.compare import cell_differs
from cohortforge.operators.dedupe import dedupe_first
from cohortforge.operators.link import overlay_merge
from cohortforge.plans.visits import clean_visits, mslt_dataset
from cohortforge.session import new_run_dir
from cohortforge.sources.delimited import load_lines
from cohortforge.sources.release import read_release, write_release
from cohortforge.sources.tables import read_table

#: Fields of the visit file of release 0.7.0, in order.
PRIOR_FIELDS = (
    "subject_id bigint, visit_no int, sex string, race int, smoke string, smoke_curr string, age double, bmi double, "
    "sbp_mean double, dbp_mean double, ahi double, tst double, se double, sleep_latency double, rem_latency double, "
    "waso double, pcttstrem double, avgo2sattst double, minsao2tst double, vital_status string")
PRIOR_VERSION = "0.7.0"
DAYS_PER_YEAR = 365.25
FOLLOWED_MEASURES = ("bmi", "sbp_mean", "dbp_mean", "ahi", "tst", "se", "waso")


def load_prior_release(spark: SparkSession, root: str) -> DataFrame:
    """The previous release's visit file; lines that do not fit carry their problem.

    Their text is written apart, as the table `rejected` of (line_no, line,
    problem) in a new folder, for whoever mends the file.
    """
    lines = load_lines(read_table(spark, root, "prior_release"), T.StructType.fromDDL(PRIOR_FIELDS), ["line_no", "line"])
    lines.filter("problem is not null").select("line_no", "line", "problem").write.parquet(
        f"{new_run_dir(spark, 'prior-release')}/rejected")
    return lines.drop("line")


def _first_visits(df: DataFrame, order: str) -> DataFrame:
    """The first row per visit key, with empty text and NaN as NULL."""
    clean = {f.name: F.nullif(F.col(f.name), F.lit("")) if isinstance(f.dataType, T.StringType) else null_if_nan(F.col(f.name))
             for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.DoubleType))}
    return dedupe_first(df.withColumns(clean), study.VISIT_KEYS, order)


def _prior_visits(spark: SparkSession, root: str) -> DataFrame:
    rows = load_prior_release(spark, root).filter("problem is null").drop("problem")
    return _first_visits(rows, "line_no").drop("line_no")


def _current_visits(spark: SparkSession, root: str) -> DataFrame:
    return _first_visits(read_table(spark, root, "visits"), "row_ord").drop("row_ord", "loaded_at")


def refresh_prior_release(spark: SparkSession, root: str) -> DataFrame:
    """The previous release's visits with current values where the extract still has the visit.

    A current NULL replaces an old value, too; ahi3 is new since that release.
    """
    prior = _prior_visits(spark, root)
    current = _current_visits(spark, root)
    return overlay_merge(prior, current.select(*[c for c in prior.columns if c in current.columns], "ahi3"), study.VISIT_KEYS)


def compare_release_files(spark: SparkSession, root: str, tolerance: float = 1.5e-8) -> DataFrame:
    """Added and removed visits and columns, and changed values, between two written releases."""
    folder = new_run_dir(spark, "compare")
    files = []
    for df, version in ((_prior_visits(spark, root), PRIOR_VERSION), (_current_visits(spark, root), study.RELEASE_VERSION)):
        files.append(read_release(spark, write_release(df, folder, f"{study.STUDY}-dataset", version), df.schema))
    old, new = files
    keys = list(study.VISIT_KEYS)
    shared = [f for f in new.schema.fields if f.name in old.columns and f.name not in keys]
    # Each side has one row per visit at most, so a group holds two rows.
    side = lambda df, name: df.select(*keys, F.struct(*[f.name for f in shared]).alias("row"), F.lit(name).alias("side"))
    pick = lambda name: F.first(F.when(F.col("side") == name, F.col("row")), ignorenulls=True).alias(name)
    visits = side(old, "old").unionByName(side(new, "new")).groupBy(*keys).agg(pick("old"), pick("new"))

    def entry(change: str, column: str | None = None, number: bool | None = None) -> Column:
        value = lambda s, wanted, kind: (F.col(f"{s}.{column}") if number is wanted else F.lit(None)).cast(kind)
        return F.struct(F.lit(change).alias("change"), F.lit(column).cast("string").alias("column"),
                        value("old", True, "double").alias("old_number"), value("new", True, "double").alias("new_number"),
                        value("old", False, "string").alias("old_text"), value("new", False, "string").alias("new_text"))

    changed = [entry("changed", f.name, isinstance(f.dataType, T.NumericType)) for f in shared]
    # The cells become rows first, so that one comparison serves all columns and the generated code stays small.
    rows = visits.select(*keys, F.inline(
        F.when(F.col("old").isNull(), F.array(entry("added"))).when(F.col("new").isNull(), F.array(entry("removed")))
        .otherwise(F.array(*changed)))).filter(
        (F.col("change") != "changed") | cell_differs(F.col("old_number"), F.col("new_number"), T.DoubleType(), tolerance)
        | cell_differs(F.col("old_text"), F.col("new_text"), T.StringType(), tolerance))
    columns = [("column_added", c) for c in new.columns if c not in old.columns] + [
        ("column_removed", c) for c in old.columns if c not in new.columns]
    return rows.unionByName(spark.createDataFrame(columns, "change string, column string"), allowMissingColumns=True)


def _years(start: Column, end: Column) -> Column:
    return F.datediff(end, start) / DAYS_PER_YEAR


def diabetes_spans(visits: DataFrame) -> DataFrame:
    """Follow-up of participants free of diabetes at first: their first, last, onset and end visits as structs.

    end is the visit at which they first reported diabetes (onset) or else the last one.
    """
    kept = dedupe_first(visits.select(*study.VISIT_KEYS, "row_ord", "diabetes_ynd", "psg_date", "ahi"))
    told = kept.filter("visit_no is not null and diabetes_ynd in ('Y', 'N')")
    visit = F.struct("visit_no", "diabetes_ynd", "psg_date", "ahi")
    spans = told.groupBy("subject_id").agg(
        F.min(visit).alias("first"), F.max(visit).alias("last"),
        F.min(F.when(F.col("diabetes_ynd") == "Y", visit)).alias("onset"))
    return spans.filter("first.diabetes_ynd = 'N' and last.visit_no > first.visit_no").withColumn(
        "end", F.coalesce("onset", "last"))


def incident_diabetes(spark: SparkSession, root: str) -> DataFrame:
    """Participants free of diabetes at first: whether they reported it later, and after how many years."""
    return diabetes_spans(read_table(spark, root, "visits")).select(
        "subject_id", F.col("first.visit_no").alias("first_visit_no"), F.col("end.visit_no").alias("end_visit_no"),
        F.col("onset").isNotNull().alias("incident"), _years(F.col("first.psg_date"), F.col("end.psg_date")).alias("followup_years"))


def visit_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of weight, blood pressure and sleep measures from each visit to the next."""
    visits = _first_visits(read_table(spark, root, "visits").select(
        *study.VISIT_KEYS, "row_ord", "psg_date", *FOLLOWED_MEASURES), "row_ord").filter("visit_no is not null")
    before = lambda c: F.lag(c).over(Window.partitionBy("subject_id").orderBy("visit_no"))
    return visits.select(
        *study.VISIT_KEYS, before("visit_no").alias("prev_visit_no"), _years(before("psg_date"), F.col("psg_date")).alias("years_between"),
        *[(F.col(m) - before(m)).alias(f"{m}_change") for m in FOLLOWED_MEASURES]).filter("prev_visit_no is not null")


def _mean(values: list[Column]) -> tuple[Column, Column]:
    """How many of the values are given, and their mean (NULL without any)."""
    given = F.array_compact(F.array(*values))
    total = F.aggregate(given, F.lit(0.0), lambda a, x: a + x)
    return F.size(given), F.when(F.size(given) > 0, total / F.size(given))


def nap_test_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean time to fall asleep over the naps, and the diary's sleep of the nights before."""
    naps = mslt_dataset(read_table(spark, root, "mslt"), clean_visits(read_table(spark, root, "visits"), keep_key=True))
    n_naps, latency = _mean([F.col(f"mslt_lat{i}") for i in range(1, 6)])
    # From bedtime forward to the next time the clock shows waketime.
    n_nights, in_bed = _mean([F.pmod(F.col(f"waketime{i}") - F.col(f"bedtime{i}"), F.lit(86400)) / 60.0 for i in range(1, 7)])
    _, nap = _mean([F.col(f"naptime{i}") for i in range(1, 8)])
    return naps.select(*study.VISIT_KEYS, n_naps.alias("n_naps"), latency.alias("mean_latency_min"), n_nights.alias("n_nights"),
                       in_bed.alias("mean_in_bed_min"), nap.alias("mean_nap_min"))


def sleep_state_event_index(spark: SparkSession, root: str) -> DataFrame:
    """Apneas and hypopneas (3 % desaturation) per hour of REM and of non-REM sleep."""
    state = F.when(F.col("stage") == "R", "rem").when(F.col("stage").isin("N1", "N2", "N3"), "nrem")
    epochs = SL.latest_epoch_scoring(read_table(spark, root, "sleep_epochs")).select("recording_id", "epoch", state.alias("sleep_state"))
    raw = read_table(spark, root, "resp_events").select("event_id", "recording_id", "onset_s", "kind", "desat_pct").distinct()
    kind = F.lower(F.trim("kind"))
    counted = raw.filter((kind == "apnea") | ((kind == "hypopnea") & (null_if_nan(F.col("desat_pct")) >= 3)))
    events = counted.groupBy("recording_id", F.floor(F.col("onset_s") / 30).alias("epoch")).agg(F.count("*").alias("events"))
    per_state = epochs.join(events, ["recording_id", "epoch"], "left").groupBy("recording_id").agg(*[
        f(F.when(F.col("sleep_state") == s, c)).alias(f"{s}_{n}") for s in ("rem", "nrem")
        for f, c, n in ((F.count, F.lit(1), "epochs"), (F.sum, F.col("events"), "events"))])
    rows = per_state.select("recording_id", F.inline(F.array(*[F.struct(
        F.lit(s).alias("sleep_state"), (F.col(f"{s}_epochs") * study.EPOCH_MINUTES).cast("double").alias("sleep_min"),
        F.coalesce(f"{s}_events", F.lit(0)).cast("bigint").alias("n_events")) for s in ("rem", "nrem")])))
    return rows.withColumn("event_index", F.try_divide(F.col("n_events").cast("double"), F.col("sleep_min") / 60.0))
