"""Overnight recording summaries from scored 30-second epochs and breathing events.

Scoring is resolved first: an epoch scored several times counts with its
latest scoring.  That step ranks the scorings of each (recording, epoch)
and keeps the first, with the ranking limited to one row per epoch in every
input partition before the shuffle, so no epoch, however often it was
scored, lands whole in one task, and one very long recording spreads over
every task.

The resolved epochs are then summarized per (recording, segment), where a
segment is a fixed run of 1024 epochs: a group never holds more than 1024
rows, so a window ordered by epoch within it stays small.  A segment summary carries stage counts, its first epochs, its
wake epochs after its own first sleep epoch and oxygen sums.  Recording
measures combine a recording's segment summaries; wake after sleep onset
counts all wake epochs of the segments after the one holding the first sleep
epoch plus that segment's own count.  The epoch table is shuffled twice
(once by epoch, once by segment) and never joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge import study
from cohortforge.functions.scalars import normalized_stage, null_if_nan
from cohortforge.session import new_run_dir

EPOCH_KEYS = ("recording_id", "epoch")
SEGMENT_EPOCHS = 1024


def _scorings(epochs: DataFrame) -> DataFrame:
    return epochs.select("recording_id", "epoch", "stage", null_if_nan(F.col("spo2")).alias("spo2"), "scored_at")


def current_scorings(epochs: DataFrame, with_counts: bool = False) -> DataFrame:
    """(recording_id, epoch, stage as stored, spo2, scored_at): the current
    scoring of each epoch, the latest one, ties to the smallest stage text
    (NULL last), then the smallest saturation (NULL last).

    A ranked window keeps rank 1; Spark limits every input partition to one
    row per epoch before the shuffle, so an epoch scored very often does not
    land whole in one task.  `with_counts` adds n_scorings, the rows of each
    epoch, from a hash aggregate on the same keys whose partitioning the join
    reuses.
    """
    s = _scorings(epochs)
    w = Window.partitionBy(*EPOCH_KEYS).orderBy(F.col("scored_at").desc_nulls_last(),
                                                F.col("stage").asc_nulls_last(), F.col("spo2").asc_nulls_last())
    rank = "__rank"
    cur = s.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)
    if not with_counts:
        return cur
    counts = epochs.groupBy(*EPOCH_KEYS).agg(F.count(F.lit(1)).alias("n_scorings"))
    return cur.join(counts, list(EPOCH_KEYS))


def latest_epoch_scoring(epochs: DataFrame) -> DataFrame:
    """One current scoring per (recording, epoch) with the stage normalized."""
    c = current_scorings(epochs, with_counts=True)
    return c.select(*EPOCH_KEYS, normalized_stage(F.col("stage")).alias("stage"), "spo2", "scored_at",
                    "n_scorings")


def _minutes(c: Column) -> Column:
    return c.cast("double") * F.lit(study.EPOCH_MINUTES)


def segment_summaries(current: DataFrame) -> DataFrame:
    """Per (recording, segment) summary of resolved epochs.

    Columns: recording_id, segment, n_epochs, n_w, n_n1, n_n2, n_n3, n_r,
    min_epoch, min_sleep, min_rem, w_after_first_sleep, n_spo2, spo2_sum,
    spo2_min, n_below90.  A window over each segment (at most 1024 rows, in
    epoch order) marks the epochs that follow a sleep epoch of the segment;
    the aggregation then reuses the window's partitioning.
    """
    st = normalized_stage(F.col("stage"))
    rows = current.select("recording_id", F.floor(F.col("epoch") / SEGMENT_EPOCHS).cast("int").alias("segment"),
                          "epoch", st.alias("st"), "spo2")
    sleep = F.col("st").isin(*study.SLEEP_STAGES)
    before = (Window.partitionBy("recording_id", "segment").orderBy("epoch")
              .rowsBetween(Window.unboundedPreceding, -1))
    marked = rows.withColumn("after_sleep", F.coalesce(F.max(sleep).over(before), F.lit(False)))
    spo2 = F.col("spo2")
    valid = sleep & spo2.isNotNull() & (spo2 > 0) & (spo2 <= 100)
    wake = F.col("st") == "W"
    return marked.groupBy("recording_id", "segment").agg(
        F.count(F.lit(1)).alias("n_epochs"),
        F.count_if(wake).alias("n_w"),
        F.count_if(F.col("st") == "N1").alias("n_n1"),
        F.count_if(F.col("st") == "N2").alias("n_n2"),
        F.count_if(F.col("st") == "N3").alias("n_n3"),
        F.count_if(F.col("st") == "R").alias("n_r"),
        F.min("epoch").alias("min_epoch"),
        F.min(F.when(sleep, F.col("epoch"))).alias("min_sleep"),
        F.min(F.when(F.col("st") == "R", F.col("epoch"))).alias("min_rem"),
        F.count_if(wake & F.col("after_sleep")).alias("w_after_first_sleep"),
        F.count_if(valid).alias("n_spo2"),
        F.sum(F.when(valid, spo2)).alias("spo2_sum"),
        F.min(F.when(valid, spo2)).alias("spo2_min"),
        F.count_if(valid & (spo2 < 90)).alias("n_below90"),
    )


def combine_segments(segments: DataFrame) -> DataFrame:
    """Per-recording counts and first epochs from segment summaries, with the
    wake epochs after the recording's first sleep epoch (n_waso)."""
    per_rec = segments.groupBy("recording_id").agg(
        *[F.sum(c).alias(c) for c in ("n_epochs", "n_w", "n_n1", "n_n2", "n_n3", "n_r", "n_spo2", "n_below90")],
        F.min("min_epoch").alias("first_epoch"), F.min("min_sleep").alias("first_sleep"),
        F.min("min_rem").alias("first_rem"),
        F.try_divide(F.sum("spo2_sum"), F.sum("n_spo2").cast("double")).alias("avg_spo2_sleep"),
        F.min("spo2_min").alias("min_spo2_sleep"),
    )
    onset_segment = F.floor(F.col("first_sleep") / SEGMENT_EPOCHS)
    waso = (segments.join(per_rec.select("recording_id", "first_sleep"), "recording_id")
            .groupBy("recording_id").agg(F.sum(
                F.when(F.col("first_sleep").isNull(), F.lit(0))
                .when(F.col("segment") > onset_segment, F.col("n_w"))
                .when(F.col("segment") == onset_segment, F.col("w_after_first_sleep"))
                .otherwise(F.lit(0))).alias("n_waso")))
    return per_rec.join(waso, "recording_id", "left")


def architecture_columns(s: DataFrame) -> DataFrame:
    """Sleep architecture and oxygen measures from combined segment counts."""
    tst = F.col("n_n1") + F.col("n_n2") + F.col("n_n3") + F.col("n_r")
    tst_min = _minutes(tst)

    def pct(c):
        return F.try_divide(F.lit(100.0) * _minutes(F.col(c)), tst_min)

    return s.select(
        "recording_id",
        _minutes(F.col("n_epochs")).alias("time_in_bed_min"),
        tst_min.alias("tst_min"),
        _minutes(F.col("n_r")).alias("rem_min"),
        _minutes(F.col("n_n1") + F.col("n_n2") + F.col("n_n3")).alias("nrem_min"),
        pct("n_n1").alias("pct_n1"), pct("n_n2").alias("pct_n2"), pct("n_n3").alias("pct_n3"),
        pct("n_r").alias("pct_rem"),
        _minutes(F.col("first_sleep") - F.col("first_epoch")).alias("sleep_latency_min"),
        _minutes(F.col("first_rem") - F.col("first_sleep")).alias("rem_latency_min"),
        F.when(F.col("first_sleep").isNotNull(), _minutes(F.coalesce(F.col("n_waso"), F.lit(0))))
        .otherwise(F.lit(0.0)).alias("waso_min"),
        F.try_divide(F.lit(100.0) * tst_min, _minutes(F.col("n_epochs"))).alias("efficiency_pct"),
        "avg_spo2_sleep", "min_spo2_sleep",
        F.try_divide(F.lit(100.0) * F.col("n_below90"), F.col("n_spo2").cast("double")).alias("pct_sleep_below90"),
    )


def recording_measures(epochs: DataFrame) -> DataFrame:
    """Sleep architecture and oxygen summary of every recording with epochs.

    The segment summaries (one row per 1024 epochs) are written once as a
    Parquet table in a new folder under the session's shared scratch root and
    read back: the epoch table is then read and shuffled once, although the
    combination uses the summaries twice, and a lost executor recomputes from
    that table, not from the epochs.
    """
    spark = epochs.sparkSession
    path = new_run_dir(spark, "segments")
    segment_summaries(current_scorings(epochs)).write.parquet(path)
    return architecture_columns(combine_segments(spark.read.parquet(path)))


ARCHITECTURE = ("recording_id", "time_in_bed_min", "tst_min", "rem_min", "nrem_min", "pct_n1", "pct_n2",
                "pct_n3", "pct_rem", "sleep_latency_min", "rem_latency_min", "waso_min", "efficiency_pct")
OXYGEN = ("recording_id", "avg_spo2_sleep", "min_spo2_sleep", "pct_sleep_below90")


def sleep_architecture(epochs: DataFrame) -> DataFrame:
    return recording_measures(epochs).select(*ARCHITECTURE)


def oxygen_summary(epochs: DataFrame) -> DataFrame:
    """Mean and minimum saturation during sleep and the percent of it below 90%."""
    return recording_measures(epochs).select(*OXYGEN)


def normalized_events(events: DataFrame, streaming: bool = False) -> DataFrame:
    """Breathing events counted once each, kind trimmed and lower-cased, only
    apneas and hypopneas kept.  Rows sharing an event id are exact copies.

    In batch the copies collapse in a hash aggregate over the few columns
    used; a stream keeps the seen event ids as state instead.
    """
    cols = ["event_id", "recording_id", "kind", "desat_pct", "duration_s"]
    e = events.dropDuplicates(["event_id"]) if streaming else events.select(*cols).distinct()
    kind = F.lower(F.trim(F.col("kind")))
    return e.select("event_id", "recording_id", kind.alias("kind"),
                    null_if_nan(F.col("desat_pct")).alias("desat_pct"),
                    null_if_nan(F.col("duration_s")).alias("duration_s")).filter(
        F.col("kind").isin("apnea", "hypopnea"))


def scored_events(events: DataFrame, min_desaturation: float = 3) -> DataFrame:
    """Apneas, and hypopneas with that much desaturation, one row each with onset_s and duration_s."""
    raw = events.select("event_id", "recording_id", "onset_s", "duration_s", "kind", "desat_pct").distinct()
    kind = F.lower(F.trim("kind"))
    return raw.filter((kind == "apnea") | ((kind == "hypopnea") & (null_if_nan(F.col("desat_pct")) >= min_desaturation)))


def event_counts(events: DataFrame) -> DataFrame:
    """Per recording: events scored at 3% and 4% desaturation and the duration
    sum and count over the 4% events with a known duration (partial aggregates
    that add up across batches)."""
    apnea = F.col("kind") == "apnea"
    hyp = F.col("kind") == "hypopnea"
    at3 = apnea | (hyp & (F.col("desat_pct") >= 3))
    at4 = apnea | (hyp & (F.col("desat_pct") >= 4))
    dur = F.when(at4, F.col("duration_s"))
    return events.groupBy("recording_id").agg(
        F.count_if(at3).alias("n_events_3"), F.count_if(at4).alias("n_events_4"),
        F.sum(dur).alias("dur_sum"), F.count(dur).alias("dur_n"))


def respiratory_columns(tst: DataFrame, counts: DataFrame) -> DataFrame:
    """Indices per hour of sleep from per-recording tst and event counts."""
    j = tst.join(counts, "recording_id", "left")
    hours = F.col("tst_min") / 60.0
    n3 = F.coalesce(F.col("n_events_3"), F.lit(0)).cast("bigint")
    n4 = F.coalesce(F.col("n_events_4"), F.lit(0)).cast("bigint")
    return j.select(
        "recording_id", n3.alias("n_events_3"), n4.alias("n_events_4"),
        F.try_divide(n3.cast("double"), hours).alias("ahi_3"),
        F.try_divide(n4.cast("double"), hours).alias("ahi_4"),
        F.try_divide(F.col("dur_sum"), F.col("dur_n").cast("double")).alias("avg_event_dur_s"),
    )


def respiratory_index(epochs: DataFrame, events: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """Apneas plus hypopneas with >= 3% or >= 4% desaturation per hour of sleep.

    Events of recordings without epochs are ignored; no events gives 0.
    """
    if measures is None:
        measures = recording_measures(epochs)
    return respiratory_columns(measures.select("recording_id", "tst_min"), event_counts(normalized_events(events)))
