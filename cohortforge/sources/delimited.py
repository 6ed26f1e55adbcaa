"""Comma-separated lines loaded under a declared schema.

Lines that do not fit are kept with their problem instead of failing the load
or turning into wrong values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE_NUMBER = r"^-?[0-9]+\z"
DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def _number(field: Column, dtype: T.DataType) -> Column:
    """The field as a number; NULL if it is none or too large for its type."""
    text = F.trim(field)
    fits = text.rlike(DECIMAL_NUMBER if isinstance(dtype, T.DoubleType) else WHOLE_NUMBER)
    value = text.try_cast(dtype)
    if isinstance(dtype, T.DoubleType):
        fits = fits & (F.abs(value) != float("inf"))
    return F.when(fits, value)


def load_lines(lines: DataFrame, schema: T.StructType, keep: list[str], line: str = "line") -> DataFrame:
    """`keep` columns, problem and the fields of `schema` for every data line.

    Lines are split at every comma; an empty field and NA are NULL.  Header
    lines (the schema's names) and empty lines give no row.  problem is
    field_count for a line of another length, bad_value for one with a number
    that does not read as its type, else NULL; with a problem all fields are
    NULL.
    """
    names = schema.names
    fields = F.split(F.col(line), ",", -1)
    rows = lines.filter((F.col(line) != "") & (F.col(line) != ",".join(names))).select(*keep, fields.alias("__fields"))
    values, bad = [], F.lit(False)
    for i, f in enumerate(schema.fields):
        text = F.get("__fields", F.lit(i))
        text = F.when((text != "") & (text != "NA"), text)
        value = text if isinstance(f.dataType, T.StringType) else _number(text, f.dataType)
        bad = bad | (text.isNotNull() & value.isNull())
        values.append(value.alias(f.name))
    problem = F.when(F.size("__fields") != len(names), "field_count").when(bad, "bad_value")
    # A generator computes the fields once; as a plain projection they would be repeated for every column.
    parsed = rows.select(*keep, F.inline(F.array(F.struct(problem.alias("problem"), *values))))
    return parsed.select(*keep, "problem", *[F.when(F.col("problem").isNull(), F.col(n)).alias(n) for n in names])
