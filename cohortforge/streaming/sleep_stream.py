"""Recording measures maintained from streams of epoch scorings and breathing events.

Epoch scorings arrive out of order and an epoch may be scored again later;
the later scoring replaces the earlier one.  Plain streaming aggregates
cannot retract a replaced score, so the epoch stream is keyed by
(recording, segment), where a segment is a fixed run of 1024 epochs.  Each
segment keeps the current scoring of its epochs as Spark-managed,
checkpointed state (`applyInPandasWithState`), and emits a versioned summary
of itself whenever it changes: stage counts, first epochs, wake epochs after
its own first sleep epoch and oxygen sums.  State per key is bounded by the
segment length, and one very long recording spreads over many keys.  The
summaries go to a Parquet file sink, which with the checkpoint gives
exactly-once output across restarts; a recording's measures are then a small
batch combination of its latest segment summaries.

The event stream is deduplicated on event id across batches and counted per
recording by a streaming aggregate in update mode; each batch's updated
counts are appended with their batch id, and the latest batch per recording
holds its current counts.  A replayed batch rewrites identical rows, so a
restart neither loses nor double counts events.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortforge import study
from cohortforge.functions.scalars import null_if_nan
from cohortforge.operators import sleep as SL
from cohortforge.session import new_run_dir, path_exists
from cohortforge.sources.tables import table_stream

SEGMENT_EPOCHS = SL.SEGMENT_EPOCHS

EPOCH_SCHEMA = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("stage", T.StringType()),
    T.StructField("spo2", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("recording_id", T.LongType()),
    T.StructField("onset_s", T.DoubleType()),
    T.StructField("kind", T.StringType()),
    T.StructField("desat_pct", T.DoubleType()),
    T.StructField("duration_s", T.DoubleType()),
])

STATE_SCHEMA = "epochs array<int>, scored array<bigint>, stages array<string>, spo2 array<double>, version bigint"
SUMMARY_FIELDS = ("n_epochs", "n_w", "n_n1", "n_n2", "n_n3", "n_r", "min_epoch", "min_sleep", "min_rem",
                  "w_after_first_sleep", "n_spo2", "spo2_sum", "spo2_min", "n_below90")
SUMMARY_SCHEMA = (
    "recording_id bigint, segment int, version bigint, n_epochs bigint, n_w bigint, n_n1 bigint, "
    "n_n2 bigint, n_n3 bigint, n_r bigint, min_epoch int, min_sleep int, min_rem int, "
    "w_after_first_sleep bigint, n_spo2 bigint, spo2_sum double, spo2_min double, n_below90 bigint"
)
SLEEP = set(study.SLEEP_STAGES)
SCORED = set(study.SCORED_STAGES)

# The state function runs in Python workers; ship this module's code with it
# so that workers need not have the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _current_scorings(scorings: pd.DataFrame) -> pd.DataFrame:
    """The current scoring of each epoch: latest first, then the smallest stage
    text (missing last), then the smallest saturation (missing last).  Stage
    text is ranked through its sorted distinct values, so the comparison is the
    plain text order."""
    stage, epoch = scorings["stage"].to_numpy(dtype=object), scorings["epoch"].to_numpy()
    texts = {t: i for i, t in enumerate(sorted({t for t in stage if isinstance(t, str)}))}
    rank = np.array([texts.get(t, len(texts)) if isinstance(t, str) else len(texts) for t in stage], dtype=np.int64)
    order = np.lexsort((scorings["spo2"].to_numpy(), rank, -scorings["scored"].to_numpy(), epoch))
    first = np.ones(len(order), dtype=bool)
    first[1:] = np.diff(epoch[order]) != 0
    return scorings.iloc[order[first]]


def _segment_summary(epoch: np.ndarray, stage_class: np.ndarray, spo2: np.ndarray) -> dict:
    """Counts, first epochs and oxygen sums of the current scorings of a segment."""
    sleep = np.isin(stage_class, list(SLEEP))
    wake = stage_class == "W"
    rem = stage_class == "R"
    valid = sleep & ~np.isnan(spo2) & (spo2 > 0) & (spo2 <= 100)
    min_sleep = int(epoch[sleep].min()) if sleep.any() else None
    return {
        "n_epochs": int(len(epoch)), "n_w": int(wake.sum()), "n_n1": int((stage_class == "N1").sum()),
        "n_n2": int((stage_class == "N2").sum()), "n_n3": int((stage_class == "N3").sum()), "n_r": int(rem.sum()),
        "min_epoch": int(epoch.min()), "min_sleep": min_sleep,
        "min_rem": int(epoch[rem].min()) if rem.any() else None,
        "w_after_first_sleep": int((wake & (epoch > min_sleep)).sum()) if min_sleep is not None else 0,
        "n_spo2": int(valid.sum()), "spo2_sum": float(spo2[valid].sum()) if valid.any() else None,
        "spo2_min": float(spo2[valid].min()) if valid.any() else None,
        "n_below90": int((valid & (spo2 < 90)).sum()),
    }


def _normalized(text: str | None) -> str:
    t = text.strip(" ").upper() if isinstance(text, str) else ""
    return t if t in SCORED else ""


def update_segment(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge new scorings of one segment into its state and emit its summary.

    The scorings are folded in batch by batch, so however often a segment was
    scored again, no more than one batch and its current scorings are held.
    """
    kept, version = {"epoch": [], "scored": [], "stage": [], "spo2": []}, 0
    if state.exists:
        *columns, version = state.get
        kept = dict(zip(kept, columns))
    types = {"epoch": np.int64, "scored": np.int64, "stage": object, "spo2": np.float64}
    current = pd.DataFrame({name: np.array(values, dtype=types[name]) for name, values in kept.items()})
    for batch in batches:
        new = pd.DataFrame({name: batch[name].to_numpy(dtype=t) for name, t in types.items()})
        current = _current_scorings(pd.concat([current, new], ignore_index=True) if len(current) else new)
    version += 1
    epoch, spo2 = current["epoch"].to_numpy(), current["spo2"].to_numpy()
    stages = [t if isinstance(t, str) else None for t in current["stage"]]
    state.update((epoch.tolist(), current["scored"].tolist(), stages,
                  [None if np.isnan(v) else v for v in spo2.tolist()], version))
    names = {t: _normalized(t) for t in set(stages)}
    row = {"recording_id": int(key[0]), "segment": int(key[1]), "version": version,
           **_segment_summary(epoch, np.array([names[t] for t in stages], dtype=object), spo2)}
    yield pd.DataFrame([row])


def epoch_stream_summaries(spark: SparkSession, root: str, out_dir: str,
                           max_files_per_trigger: int | None = None, until_done: bool = True):
    """Run the epoch stream into versioned segment summaries under `out_dir`.

    With `until_done` the query processes every file available now and
    stops; otherwise the started query is returned.
    """
    e = table_stream(spark, root, "sleep_epochs", EPOCH_SCHEMA, max_files_per_trigger)
    keyed = e.select("recording_id", F.floor(F.col("epoch") / SEGMENT_EPOCHS).cast("int").alias("segment"),
                     "epoch", F.unix_micros("scored_at").alias("scored"), "stage",
                     null_if_nan(F.col("spo2")).alias("spo2"))
    out = keyed.groupBy("recording_id", "segment").applyInPandasWithState(
        update_segment, SUMMARY_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    writer = (out.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/epoch-checkpoint")
              .option("path", f"{out_dir}/segments"))
    if until_done:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return None
    return writer.start()


def event_stream_counts(spark: SparkSession, root: str, out_dir: str,
                        max_files_per_trigger: int | None = None, until_done: bool = True):
    """Run the event stream into per-batch recording counts under `out_dir`."""
    ev = table_stream(spark, root, "resp_events", EVENT_SCHEMA, max_files_per_trigger)
    counts = SL.event_counts(SL.normalized_events(ev, streaming=True))
    target = f"{out_dir}/event-counts"

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(target)

    writer = (counts.writeStream.outputMode("update").foreachBatch(append_batch)
              .option("checkpointLocation", f"{out_dir}/event-checkpoint"))
    if until_done:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return None
    return writer.start()


def measures_from_segments(segments: DataFrame) -> DataFrame:
    """Recording measures from the latest summary of each segment."""
    latest = (segments.groupBy("recording_id", "segment")
              .agg(F.max_by(F.struct(*SUMMARY_FIELDS), "version").alias("s"))
              .select("recording_id", "segment", "s.*"))
    return SL.architecture_columns(SL.combine_segments(latest))


def counts_from_batches(batches: DataFrame) -> DataFrame:
    """Current event counts per recording: those of its latest batch."""
    cols = ("n_events_3", "n_events_4", "dur_sum", "dur_n")
    return (batches.groupBy("recording_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("c"))
            .select("recording_id", "c.*"))


def streaming_sleep_architecture(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Sleep architecture per recording, maintained from the epoch scoring stream."""
    out_dir = out_dir or new_run_dir(spark, "sleep-stream")
    epoch_stream_summaries(spark, root, out_dir)
    return measures_from_segments(spark.read.parquet(f"{out_dir}/segments")).select(*SL.ARCHITECTURE)


def streaming_oxygen_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Oxygen saturation during sleep per recording, maintained from the epoch stream."""
    out_dir = out_dir or new_run_dir(spark, "oxygen-stream")
    epoch_stream_summaries(spark, root, out_dir)
    return measures_from_segments(spark.read.parquet(f"{out_dir}/segments")).select(*SL.OXYGEN)


def streaming_event_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Breathing event indices per recording, maintained from both streams."""
    out_dir = out_dir or new_run_dir(spark, "event-stream")
    epoch_stream_summaries(spark, root, out_dir)
    event_stream_counts(spark, root, out_dir)
    return event_index_from_outputs(spark, out_dir)


def event_index_from_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Respiratory indices from the outputs of the two streams under `out_dir`."""
    measures = measures_from_segments(spark.read.parquet(f"{out_dir}/segments"))
    counts_path = f"{out_dir}/event-counts"
    if path_exists(spark, counts_path):
        counts = counts_from_batches(spark.read.parquet(counts_path))
    else:
        counts = spark.createDataFrame([], "recording_id bigint, n_events_3 bigint, n_events_4 bigint, "
                                           "dur_sum double, dur_n bigint")
    return SL.respiratory_columns(measures.select("recording_id", "tst_min"), counts)
