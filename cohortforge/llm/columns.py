"""Running a Python function over the texts of a table, and staging tables.

The function sees whole texts as UTF-8 bytes, one Arrow batch at a time, so a
task holds one batch whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.session import new_run_dir

#: Texts handled per call; bounds the memory a task needs besides its Arrow batch.
SLICE_ROWS = 512

#: Spark's setting for dropping shuffle files once a query has ended.
DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_text_columns(docs: DataFrame, make: Callable[[], Callable[[list[bytes]], Sequence]],
                      schema: str, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns `keep` of `docs` plus the columns computed from its texts.

    `make` runs once per task and returns a function from a list of texts to
    one sequence per column of `schema`.  A null text is handed over as empty.
    A kept column whose name is also in `schema` is replaced by the new one.
    """
    new = T.StructType.fromDDL(schema)
    kept = [c for c in keep if c not in new.names]
    source = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("\u0001text"))
    out = T.StructType([source.schema[c] for c in kept] + new.fields)

    def run(batches):
        apply = make()
        types = None
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                values = apply(batch.column(len(kept)).to_pylist())
                types = types or to_arrow_types(new)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i) for i in range(len(kept))]
                    + [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types)],
                    names=out.names)

    return source.mapInArrow(run, out)


def to_arrow_types(schema: T.StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type
    return [to_arrow_type(f.dataType) for f in schema.fields]


def staged(df: DataFrame, label: str) -> DataFrame:
    """`df` written as a table in the shared scratch folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    The table replaces the shuffle files of the write, so they are dropped at its end.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(DROP_SHUFFLE_FILES, "false")
    spark.conf.set(DROP_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)
