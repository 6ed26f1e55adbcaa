"""Streaming jobs: results equal the batch jobs, and a restart from the
checkpoint after a stop loses and repeats nothing."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from cohortforge.operators import sleep as SL
from cohortforge.sources.tables import read_table
from cohortforge.streaming import sleep_stream as ST
from frames import assert_same_rows, spark_rows


def split_table(spark, root, name, parts, out_root):
    """Copy a table as `parts` files named in arrival order."""
    df = read_table(spark, root, name).withColumn("__p", F.abs(F.xxhash64(*read_table(spark, root, name).columns))
                                                   % parts)
    folder = os.path.join(out_root, f"{name}.parquet")
    for i in range(parts):
        df.filter(F.col("__p") == i).drop("__p").coalesce(1).write.parquet(os.path.join(out_root, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(out_root, f"part{i}")) if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.rename(os.path.join(out_root, f"part{i}", src), os.path.join(folder, f"batch-{i:03d}.parquet"))
    return folder


def test_stream_architecture_equals_batch(spark, sf001):
    got = ST.streaming_sleep_architecture(spark, sf001)
    want = SL.sleep_architecture(read_table(spark, sf001, "sleep_epochs"))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_stream_oxygen_equals_batch(spark, sf001):
    got = ST.streaming_oxygen_summary(spark, sf001)
    want = SL.oxygen_summary(read_table(spark, sf001, "sleep_epochs"))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_stream_event_index_equals_batch(spark, sf001):
    got = ST.streaming_event_index(spark, sf001)
    want = SL.respiratory_index(read_table(spark, sf001, "sleep_epochs"), read_table(spark, sf001, "resp_events"))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_restart_after_stop_gives_the_same_result(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-")
    staged = os.path.join(work, "tables")
    os.makedirs(staged)
    epochs_dir = split_table(spark, sf0001, "sleep_epochs", 4, os.path.join(work, "e"))
    events_dir = split_table(spark, sf0001, "resp_events", 3, os.path.join(work, "v"))
    # Arrival: the first files land, the stream runs and stops, then the rest land.
    for name, folder in (("sleep_epochs", epochs_dir), ("resp_events", events_dir)):
        os.makedirs(os.path.join(staged, f"{name}.parquet"))
    def land(name, folder, which):
        for f in sorted(os.listdir(folder))[which]:
            os.rename(os.path.join(folder, f), os.path.join(staged, f"{name}.parquet", f))
    land("sleep_epochs", epochs_dir, slice(0, 2))
    land("resp_events", events_dir, slice(0, 1))
    out = os.path.join(work, "out")
    ST.epoch_stream_summaries(spark, staged, out, max_files_per_trigger=1)
    ST.event_stream_counts(spark, staged, out, max_files_per_trigger=1)
    land("sleep_epochs", epochs_dir, slice(0, None))
    land("resp_events", events_dir, slice(0, None))
    ST.epoch_stream_summaries(spark, staged, out, max_files_per_trigger=1)
    ST.event_stream_counts(spark, staged, out, max_files_per_trigger=1)
    # A third run with nothing new must not change anything.
    ST.epoch_stream_summaries(spark, staged, out)
    ST.event_stream_counts(spark, staged, out)
    got = ST.event_index_from_outputs(spark, out)
    want = SL.respiratory_index(read_table(spark, sf0001, "sleep_epochs"), read_table(spark, sf0001, "resp_events"))
    assert_same_rows(spark_rows(got), spark_rows(want))
    arch = ST.measures_from_segments(spark.read.parquet(os.path.join(out, "segments"))).select(*SL.ARCHITECTURE)
    assert_same_rows(spark_rows(arch), spark_rows(SL.sleep_architecture(read_table(spark, sf0001, "sleep_epochs"))))


def test_late_rescoring_replaces_earlier_score(spark):
    work = tempfile.mkdtemp(prefix="run-")
    folder = os.path.join(work, "sleep_epochs.parquet")
    base = "2024-01-01 00:00:00"
    first = [(1, e, s, 95.0, base) for e, s in enumerate(["W", "W", "N1", "N2", "W", "R", "R", "W"])]
    schema = "recording_id bigint, epoch int, stage string, spo2 double, scored_at string"
    def write(rows_, name):
        df = spark.createDataFrame(rows_, schema).withColumn("scored_at", F.to_timestamp("scored_at"))
        df.coalesce(1).write.parquet(os.path.join(work, name))
        src = [f for f in os.listdir(os.path.join(work, name)) if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.rename(os.path.join(work, name, src), os.path.join(folder, f"{name}.parquet"))
    write(first, "a")
    out = os.path.join(work, "out")
    ST.epoch_stream_summaries(spark, work, out)
    r = ST.measures_from_segments(spark.read.parquet(os.path.join(out, "segments"))).first()
    assert (r.tst_min, r.sleep_latency_min, r.rem_latency_min, r.waso_min, r.efficiency_pct) == (2.0, 1.0, 1.5, 1.0, 50.0)
    # a later scoring turns epoch 4 from wake into N2 (made-up rescoring)
    write([(1, 4, "N2", 95.0, "2024-01-02 00:00:00")], "b")
    ST.epoch_stream_summaries(spark, work, out)
    r = ST.measures_from_segments(spark.read.parquet(os.path.join(out, "segments"))).first()
    assert (r.tst_min, r.waso_min) == (2.5, 0.5)


def test_a_segment_scored_again_in_many_batches_equals_the_batch_job(spark):
    # made-up history: each epoch of one recording is scored again and again, some at the same time
    rows = [(1, e, ["W", "N1", "N2", "R", None][(e * n + n) % 5], 85.0 + (e + n) % 14, n // 2)
            for n in range(12) for e in range(50)]
    frame = pd.DataFrame(rows, columns=["recording_id", "epoch", "stage", "spo2", "scored"])
    held = SimpleNamespace(exists=False, get=None)

    def update(values):
        held.exists, held.get = True, values

    held.update = update
    shuffled = frame.sample(frac=1, random_state=0)
    for start in (0, 300):      # two micro-batches of several Arrow batches each
        batches = [shuffled[at:at + 60] for at in range(start, start + 300, 60)]
        summary = next(ST.update_segment((1, 0), iter(batches), held))
    got = ST.measures_from_segments(spark.createDataFrame(summary, ST.SUMMARY_SCHEMA)).select(*SL.ARCHITECTURE)
    epochs = spark.createDataFrame(rows, "recording_id bigint, epoch int, stage string, spo2 double, scored bigint")
    want = SL.sleep_architecture(epochs.withColumn("scored_at", F.timestamp_seconds("scored")))
    assert_same_rows(spark_rows(got), spark_rows(want))
    assert len(held.get[0]) == 50
