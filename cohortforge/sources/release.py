"""Release files: versioned CSV datasets, dated snapshots and codebook tables.

A release dataset is written as `<root>/<version>/<name>-<version>.csv`: a
CSV folder of part files written in parallel, each with a header row, NULL as
an empty field and no row names.  Strings are written exactly as they are:
the writer's default trimming is switched off and quotes are doubled, so
leading spaces, tabs, newlines, quotes, commas and Unicode survive a round
trip.  Timestamps keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.session import list_names, path_exists
from cohortforge.sources.tables import load_extract

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def release_file(name: str, version: str) -> str:
    """Path of a release dataset relative to the release root."""
    return f"{version}/{name}-{version}.csv"


def release_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{release_file(name, version)}"


def check_replaceable(spark: SparkSession, path: str, replace: bool = True) -> None:
    """Allow writing over `path` only when it is absent or holds a finished
    Spark write (its `_SUCCESS` marker), so a path holding anything else is
    never removed."""
    if path_exists(spark, path):
        if not replace:
            raise FileExistsError(path)
        if not path_exists(spark, f"{path}/_SUCCESS"):
            raise FileExistsError(f"{path} exists and is not a finished Spark write")


def write_csv(df: DataFrame, path: str, replace: bool = True) -> str:
    """Write a CSV folder; replace only an earlier complete write at `path`."""
    check_replaceable(df.sparkSession, path, replace)
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def write_release(df: DataFrame, root: str, name: str, version: str, replace: bool = True) -> str:
    """Write `df` as release dataset `name` of `version`; returns its path."""
    return write_csv(df, release_path(root, name, version), replace=replace)


def read_release(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a release CSV back with a declared schema."""
    return load_extract(spark, path, "csv", schema, mode="FAILFAST", **CSV_OPTIONS)


def archive_snapshot(df: DataFrame, current_path: str, archive_path: str, snapshot_date: str) -> None:
    """Write a current copy and a copy stamped with its date (YYYYMMDD).

    The archive is one Parquet table partitioned by `snapshot_date`; dynamic
    partition overwrite replaces only the partition of the same date, so
    earlier snapshots are kept and partition pruning reads one date.  The
    stamped copy is made from the written current copy, so `df` is computed
    once.
    """
    spark = df.sparkSession
    check_replaceable(spark, current_path)
    existing = list_names(spark, archive_path)
    if existing and not any(n.startswith("snapshot_date=") for n in existing):
        raise FileExistsError(f"{archive_path} exists and is not a snapshot archive")
    df.write.mode("overwrite").parquet(current_path)
    current = spark.read.parquet(current_path)
    stamped = current.withColumn("snapshot_date", F.date_format(F.to_date(F.lit(snapshot_date)), "yyyyMMdd"))
    (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(archive_path))
