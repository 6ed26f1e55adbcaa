"""Unbroken runs of sleep, put together from segments of a recording.

A window over a whole night would put a very long recording into one task.  Runs
are therefore found within segments of 1024 epochs; only those that touch the
border of a segment, two of each at most, are joined with their neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge import study
from cohortforge.operators.sleep import SEGMENT_EPOCHS
from cohortforge.session import new_run_dir


def segment_runs(epochs: DataFrame, segment_epochs: int = SEGMENT_EPOCHS) -> DataFrame:
    """(recording_id, segment, first_epoch, last_epoch, awakenings): the runs of sleep within each segment.

    `epochs` has one row per recording and epoch with its stage.  awakenings is 1
    if the next epoch is wake.  A segment without sleep has one row of NULLs.
    """
    sleep = F.coalesce(F.col("stage").isin(*study.SLEEP_STAGES), F.lit(False))
    segment = F.floor(F.col("epoch") / segment_epochs).cast("int")
    # The first epoch of a segment is also shown to the segment before, which asks how its last run ends.
    places = F.when(F.col("epoch") % segment_epochs == 0, F.array(segment, segment - 1)).otherwise(F.array(segment))
    rows = epochs.select("recording_id", "epoch", sleep.alias("sleep"), (F.col("stage") == "W").alias("wake"),
                         segment.alias("home"), F.explode(places).alias("segment"))
    order = Window.partitionBy("recording_id", "segment").orderBy("epoch")
    follows = F.coalesce((F.lag("epoch").over(order) == F.col("epoch") - 1) & F.lag("sleep").over(order), F.lit(False))
    woken = F.coalesce((F.lead("epoch").over(order) == F.col("epoch") + 1) & F.lead("wake").over(order), F.lit(False))
    marked = rows.withColumns({"begins": (F.col("sleep") & ~follows).cast("int"), "woken": woken})
    runs = marked.withColumn("run", F.when(F.col("sleep"), F.sum("begins").over(order))).filter("home = segment")
    return runs.groupBy("recording_id", "segment", "run").agg(
        F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch"),
        F.count_if(F.col("woken") & F.col("sleep")).alias("awakenings")).select(
        "recording_id", "segment", *[F.when(F.col("run").isNotNull(), F.col(c)).alias(c)
                                     for c in ("first_epoch", "last_epoch", "awakenings")])


def joined_runs(runs: DataFrame, segment_epochs: int = SEGMENT_EPOCHS) -> DataFrame:
    """(recording_id, epochs): the length of every run, with those that go on in the next segment joined."""
    runs = runs.filter("first_epoch is not null")
    at_border = (F.col("first_epoch") % segment_epochs == 0) | ((F.col("last_epoch") + 1) % segment_epochs == 0)
    length = F.col("last_epoch") - F.col("first_epoch") + 1
    order = Window.partitionBy("recording_id").orderBy("first_epoch")
    begins = F.coalesce(F.lag("last_epoch").over(order) != F.col("first_epoch") - 1, F.lit(True)).cast("int")
    border = runs.filter(at_border).withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    joined = border.groupBy("recording_id", "run").agg(F.sum(length).alias("epochs"))
    return runs.filter(~at_border).select("recording_id", length.cast("bigint").alias("epochs")).unionByName(joined.drop("run"))


def sleep_continuity(epochs: DataFrame, segment_epochs: int = SEGMENT_EPOCHS) -> DataFrame:
    """Number and length of unbroken runs of sleep, and awakenings, for every recording."""
    path = new_run_dir(epochs.sparkSession, "sleep-runs")
    segment_runs(epochs, segment_epochs).write.parquet(path)        # few rows, read twice
    runs = epochs.sparkSession.read.parquet(path)
    lengths = joined_runs(runs, segment_epochs).groupBy("recording_id").agg(
        F.count("*").alias("n_bouts"), F.max("epochs").alias("longest"), F.sum("epochs").alias("sleep"))
    awakenings = runs.groupBy("recording_id").agg(F.coalesce(F.sum("awakenings"), F.lit(0)).cast("bigint").alias("awakenings"))
    minutes = lambda c: F.col(c) * F.lit(study.EPOCH_MINUTES)
    return awakenings.join(lengths, "recording_id", "left").select(
        "recording_id", F.coalesce("n_bouts", F.lit(0)).cast("bigint").alias("n_bouts"),
        minutes("longest").alias("longest_bout_min"), (minutes("sleep") / F.col("n_bouts")).alias("mean_bout_min"),
        "awakenings", (F.col("awakenings") / (minutes("sleep") / 60.0)).alias("awakenings_per_hour"))
