"""How much of each sleep stage lies within breathing events.

An event is cut where epochs begin and end, and every piece finds its epoch by
an equality join.  A long event would give many pieces, so whole segments of
epochs that it covers are one piece each and are looked up among the stage
counts of segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.session import new_run_dir

EPOCH_SECONDS = 30
SEGMENT_EPOCHS = 128


def _numbers(first: Column, last: Column) -> Column:
    """The whole numbers from first to last; none if last is smaller."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def event_pieces(events: DataFrame, bounds: DataFrame, segment_epochs: int = SEGMENT_EPOCHS) -> DataFrame:
    """(event_id, recording_id, whole, place, start_s, end_s): events cut at the borders of epochs.

    `events` has onset_s and duration_s, `bounds` the first_epoch and last_epoch
    of each recording, outside of which nothing is cut.  place is a segment if
    `whole`, else an epoch.
    """
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))
    timed = events.filter(finite("onset_s") & finite("duration_s") & (F.col("duration_s") > 0))
    cut = timed.join(bounds, "recording_id").select(
        "event_id", "recording_id",
        F.greatest(F.col("onset_s"), F.col("first_epoch") * float(EPOCH_SECONDS)).alias("start_s"),
        F.least(F.col("onset_s") + F.col("duration_s"), (F.col("last_epoch") + 1) * float(EPOCH_SECONDS)).alias("end_s"),
    ).filter("start_s < end_s")
    start, end = F.col("start_s") / EPOCH_SECONDS, F.col("end_s") / EPOCH_SECONDS
    first, last = F.floor(start), F.ceil(end) - 1
    first_whole, last_whole = F.ceil(F.ceil(start) / segment_epochs), F.floor(F.floor(end) / segment_epochs) - 1
    has_whole = first_whole <= last_whole
    epochs = F.when(has_whole, F.concat(_numbers(first, first_whole * segment_epochs - 1),
                                        _numbers((last_whole + 1) * segment_epochs, last))).otherwise(_numbers(first, last))
    place = lambda whole: lambda n: F.struct(F.lit(whole).alias("whole"), n.alias("place"))
    pieces = F.concat(F.transform(epochs, place(False)), F.transform(_numbers(first_whole, last_whole), place(True)))
    seconds = F.when(F.col("whole"), F.lit(EPOCH_SECONDS * segment_epochs)).otherwise(EPOCH_SECONDS)
    return cut.select("*", F.inline(pieces)).select(
        "event_id", "recording_id", "whole", "place", F.greatest("start_s", F.col("place") * seconds).alias("start_s"),
        F.least("end_s", (F.col("place") + 1) * seconds).alias("end_s"))


def _covered_seconds(pieces: DataFrame) -> DataFrame:
    """(recording_id, place, stage, seconds): time of each epoch within one event or more, counted once."""
    spans = pieces.groupBy("recording_id", "place", "stage", "start_s").agg(F.max("end_s").alias("end_s"))
    before = Window.partitionBy("recording_id", "place").orderBy("start_s").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end_s") - F.greatest("start_s", F.coalesce(F.max("end_s").over(before), F.col("start_s")))
    return spans.withColumn("seconds", F.greatest(new, F.lit(0.0))).groupBy("recording_id", "place", "stage").agg(
        F.sum("seconds").alias("seconds"))


def event_burden(epochs: DataFrame, events: DataFrame, segment_epochs: int = SEGMENT_EPOCHS,
                 out_dir: str | None = None) -> DataFrame:
    """Per recording and stage: stage_s, event_s and event_pct, the time within events.

    `epochs` has one row per recording and epoch with its stage, `events` one row
    per event.  The table `event_stages` in a new folder keeps how many seconds
    of each stage every single event lasts.
    """
    spark = epochs.sparkSession
    folder = out_dir or new_run_dir(spark, "event-burden")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    segment = F.floor(F.col("epoch") / segment_epochs)
    scored = kept(epochs.select("recording_id", F.col("epoch").cast("bigint").alias("place"), segment.alias("segment"), "stage"), "epochs")
    segments = kept(scored.groupBy("recording_id", "segment", "stage").agg(
        F.count("*").alias("n"), F.min("place").alias("first_epoch"), F.max("place").alias("last_epoch")), "segments")
    bounds = segments.groupBy("recording_id").agg(F.min("first_epoch").alias("first_epoch"), F.max("last_epoch").alias("last_epoch"))
    segments = segments.filter("stage is not null").select(
        "recording_id", F.col("segment").alias("place"), "stage", (F.col("n") * float(EPOCH_SECONDS)).alias("seconds"))
    pieces = kept(event_pieces(events, bounds, segment_epochs), "pieces")
    in_epochs = pieces.filter("not whole").join(scored.filter("stage is not null"), ["recording_id", "place"])
    in_segments = pieces.filter("whole").join(segments, ["recording_id", "place"])
    in_epochs.withColumn("seconds", F.col("end_s") - F.col("start_s")).select("event_id", "recording_id", "stage", "seconds").unionByName(
        in_segments.select("event_id", "recording_id", "stage", "seconds")).groupBy("event_id", "recording_id", "stage").agg(
        F.sum("seconds").alias("seconds")).write.parquet(f"{folder}/event_stages")
    # An epoch of a segment that one event covers as a whole counts with that segment alone.
    covered = pieces.filter("whole").select("recording_id", F.col("place").alias("segment")).distinct()
    edges = _covered_seconds(in_epochs).withColumn("segment", F.floor(F.col("place") / segment_epochs)).join(
        covered, ["recording_id", "segment"], "left_anti").select("recording_id", "stage", "seconds")
    whole = segments.join(covered.withColumnRenamed("segment", "place"), ["recording_id", "place"], "left_semi").select(
        "recording_id", "stage", "seconds")
    in_events = edges.unionByName(whole).groupBy("recording_id", "stage").agg(F.sum("seconds").alias("event_s"))
    stages = segments.groupBy("recording_id", "stage").agg(F.sum("seconds").alias("stage_s"))
    event_s = F.round(F.coalesce("event_s", F.lit(0.0)), 3)
    return stages.join(in_events, ["recording_id", "stage"], "left").select(
        "recording_id", "stage", "stage_s", event_s.alias("event_s"), (100.0 * event_s / F.col("stage_s")).alias("event_pct"))
