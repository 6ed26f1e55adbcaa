"""Release files: exact CSV round trips, replacement rules and the full build."""

from __future__ import annotations

import os
import tempfile

import pytest

from cohortforge.plans import release_jobs
from cohortforge.sources.release import read_release, release_path, write_release
from frames import assert_same_rows, spark_rows


def test_csv_round_trip_keeps_text_exactly(spark):
    # made-up free text with the characters a CSV writer tends to damage
    texts = ["  leading", "trailing  ", "tab\there", "line\nbreak", 'quote " inside', "comma, here",
             "ünïcødé ✓", "\r\nwindows", None, " "]
    df = spark.createDataFrame([(i, t, float(i) / 3) for i, t in enumerate(texts)], "k bigint, s string, x double")
    root = tempfile.mkdtemp(prefix="run-")
    path = write_release(df, root, "notes", "1.0.0")
    back = read_release(spark, path, df.schema)
    assert_same_rows(spark_rows(back, digits=17), spark_rows(df, digits=17))


def test_release_replaces_only_its_own_writes(spark):
    root = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([(1,)], "k int")
    write_release(df, root, "t", "1.0.0")
    write_release(spark.createDataFrame([(2,), (3,)], "k int"), root, "t", "1.0.0")
    assert read_release(spark, release_path(root, "t", "1.0.0"), df.schema).count() == 2
    foreign = release_path(root, "u", "1.0.0")
    os.makedirs(foreign)
    with pytest.raises(FileExistsError):
        write_release(df, root, "u", "1.0.0")


def test_release_build_writes_four_files_and_reruns(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    first = release_jobs.build_release(spark, sf0001, root)
    again = release_jobs.build_release(spark, sf0001, root)
    assert [d for d, _, _ in first] == ["dataset", "mslt-dataset", "mailed-survey-dataset", "harmonized-dataset"]
    assert first == again
    harmonized = release_jobs.harmonized_release(spark, sf0001, release_root=tempfile.mkdtemp(prefix="run-"))
    assert dict((d, n) for d, _, n in first)["harmonized-dataset"] == harmonized.count()
    assert all(os.path.isdir(os.path.join(root, p)) for _, p, _ in first)


def test_harmonized_release_is_sorted(spark, sf0001):
    df = release_jobs.harmonized_release(spark, sf0001, release_root=tempfile.mkdtemp(prefix="run-"))
    got = [(r.harm_id, r.harm_visit) for r in df.collect()]
    def key(r):
        hid, visit = r
        wave = visit is not None and visit.startswith("S")
        return (hid, wave, (visit is None, int(visit)) if not wave and visit is not None else (True, 0), visit or "")
    assert got == sorted(got, key=key)


def test_snapshot_rerun_replaces_only_its_date(spark, sf0001):
    from pyspark.sql import functions as F
    from cohortforge.sources.release import archive_snapshot
    root = tempfile.mkdtemp(prefix="run-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    archive_snapshot(first, f"{root}/current", f"{root}/archive", "2024-01-31")
    archive_snapshot(first.filter("k = 1"), f"{root}/current", f"{root}/archive", "2024-02-29")
    archive_snapshot(first.filter("k = 2"), f"{root}/current", f"{root}/archive", "2024-02-29")
    archive = spark.read.parquet(f"{root}/archive")
    counts = {str(r.snapshot_date): r["count"] for r in archive.groupBy("snapshot_date").count().collect()}
    assert counts == {"20240131": 2, "20240229": 1}
    assert archive.filter(F.col("snapshot_date") == 20240229).first().k == 2
    assert [r.k for r in spark.read.parquet(f"{root}/current").collect()] == [2]
    snap = release_jobs.harmonized_snapshot(spark, sf0001, archive_root=tempfile.mkdtemp(prefix="run-"))
    assert "PartitionFilters: [isnotnull(snapshot_date" in snap._jdf.queryExecution().executedPlan().toString()
