"""Loading the cohort's source tables.

A study folder holds one Parquet table per source (``visits.parquet``,
``mslt.parquet`` ...).  Reads are lazy: Catalyst prunes the columns an operator
does not use and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortforge.session import is_file


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table of a study folder."""
    return spark.read.parquet(table_path(root, name))


def load_extract(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema: T.StructType | str | None = None, **options) -> DataFrame:
    """Load a source extract of any file format Spark reads.

    A declared schema avoids a schema-inference pass over the files; CSV
    extracts are read with multi-line quoted fields and no trimming so that
    free text survives as typed.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        defaults = {"header": "true", "multiLine": "true", "escape": '"',
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        defaults.update(options)
        options = defaults
    return reader.options(**options).load(path)


def table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a stream of its files, with a declared schema.

    The table may be one Parquet file or a folder of them; new files that land
    in the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if is_file(spark, path):
        # A file source streams a folder: watch the study folder for this name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
