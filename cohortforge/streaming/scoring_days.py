"""Scorings per day and scorer, followed from the stream of epoch scorings.

Spark's watermark closes a day once scorings much later than its end have been
seen.  Built-in streaming aggregates drop what arrives for a closed day; here
such rows are kept apart as a table and counted as late.  Counts are handed on
with every delivery and add up, so no day needs working state.  The file sink
commits each delivery once, which makes a restart neither lose nor repeat rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortforge.session import new_run_dir
from cohortforge.sources.tables import read_table, table_stream
from cohortforge.streaming.sleep_stream import EPOCH_SCHEMA

#: A scorer's day is counted in this many parts, so a busy one is no single task.
DAY_PARTS = 16
DAY_MS = 86_400_000
ROW_COLUMNS = ("recording_id", "epoch", "stage", "spo2", "scored_at")

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_delivery(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One count for scorings of an open day; the rows themselves, marked late, for a closed one."""
    day, scorer, _ = key
    late = state.getCurrentWatermarkMs() >= (pd.Timestamp(day) - pd.Timestamp(0)).value // 1_000_000 + DAY_MS
    n = 0
    for batch in batches:
        n += len(batch)
        if late:
            yield batch[list(ROW_COLUMNS)].assign(day=day, scorer=scorer, n=1, late=True)
    if n and not late:
        yield pd.DataFrame([dict.fromkeys(ROW_COLUMNS) | {"day": day, "scorer": scorer, "n": n, "late": False}])


def scoring_stream_counts(spark: SparkSession, root: str, out_dir: str, closes_after: str = "2 days",
                          max_files_per_trigger: int | None = None, until_done: bool = True):
    """Run the epoch stream into counts under `out_dir`; late rows have the folder late=true to themselves.

    A day is closed when a scoring `closes_after` its end has been processed.
    With `until_done` the query processes every file available now and stops;
    otherwise the started query is returned.
    """
    scorings = table_stream(spark, root, "sleep_epochs", EPOCH_SCHEMA, max_files_per_trigger).withWatermark("scored_at", closes_after)
    scorers = read_table(spark, root, "recordings").select("recording_id", "scorer")
    rows = scorings.join(scorers, "recording_id", "left").select(
        *ROW_COLUMNS, F.to_date("scored_at").alias("day"), "scorer",
        F.pmod(F.xxhash64("recording_id", "epoch"), F.lit(DAY_PARTS)).alias("part"))
    schema = "recording_id bigint, epoch int, stage string, spo2 double, scored_at timestamp, day date, scorer string, n int, late boolean"
    counts = rows.groupBy("day", "scorer", "part").applyInPandasWithState(
        count_delivery, schema, "unused int", "append", GroupStateTimeout.NoTimeout)
    # The partitioned sink needs rows from a projection; it can't take them from Python as they are.
    counts = counts.withColumn("n", F.col("n").cast("bigint"))
    writer = (counts.writeStream.format("parquet").partitionBy("late").option("checkpointLocation", f"{out_dir}/checkpoint")
              .option("path", f"{out_dir}/counts"))
    if until_done:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()


def scoring_days(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Scorings per day and scorer, and how many of them came after their day was closed."""
    out_dir = out_dir or new_run_dir(spark, "scoring-days")
    scoring_stream_counts(spark, root, out_dir)
    return spark.read.parquet(f"{out_dir}/counts").groupBy("day", "scorer").agg(
        F.sum("n").alias("n_scorings"), F.coalesce(F.sum(F.when(F.col("late").cast("boolean"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_late"))
