"""Scalar recodes and text functions of the harmonization.

Every function returns a Column built from built-in functions, so all of
them compile into whole-stage generated code; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortforge import study


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: str | Column) -> Column:
    """NaN becomes NULL; in Spark NaN sorts above every number, so `NaN > 89`
    is true and would otherwise pass every threshold."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def null_if_blank(c: str | Column) -> Column:
    """The empty string becomes NULL; other text, a single space included, stays."""
    return F.nullif(col(c), F.lit(""))


def top_code(c: str | Column, above: float = study.AGE_TOP_CODE_ABOVE,
             value: float = study.AGE_TOP_CODE_VALUE) -> Column:
    """Values above `above` become `value`; NULL stays NULL (unlike `least`)."""
    c = col(c)
    return F.when(c > above, F.lit(value).cast("double")).otherwise(c)


def threshold_flag(c: str | Column, above: float = study.AGE_TOP_CODE_ABOVE,
                   missing: str | None = None) -> Column:
    """'yes' above the threshold, 'no' at or below it, `missing` for NULL."""
    c = col(c)
    return (F.when(c > above, F.lit("yes")).when(c <= above, F.lit("no"))
            .otherwise(F.lit(missing).cast("string")))


def recode(c: str | Column, mapping: Mapping, missing: str | None = None) -> Column:
    """Map listed codes to labels; unlisted codes give NULL, NULL gives `missing`."""
    c = col(c)
    expr = F.when(c.isNull(), F.lit(missing).cast("string"))
    for code, label in mapping.items():
        expr = expr.when(c == F.lit(code), F.lit(label))
    return expr


def patch_values(c: str | Column, mapping: Mapping) -> Column:
    """Replace listed codes and keep every other value, NULL included."""
    c = col(c)
    expr = None
    for code, replacement in mapping.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(replacement)) if expr is None else expr.when(cond, F.lit(replacement))
    return c if expr is None else expr.otherwise(c)


def first_match(rules, default: Column | None = None) -> Column:
    """Ordered (condition, value) rules; the first true condition gives the value.

    Conditions use SQL three-valued logic: an unknown condition is not true.
    """
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(default) if default is not None else expr


def current_smoker(smoke: str | Column = "smoke", smoke_curr: str | Column = "smoke_curr") -> Column:
    """'no' if either answer is N, else 'yes' if the current answer is Y, else NULL."""
    smoke, smoke_curr = col(smoke), col(smoke_curr)
    return first_match([((smoke_curr == "N") | (smoke == "N"), "no"), (smoke_curr == "Y", "yes")])


def wave_label(c: str | Column) -> Column:
    """'S' followed by the digits directly after '_s' in a question name, or NULL."""
    digits = F.nullif(F.regexp_extract(col(c), r"_s([0-9]+)", 1), F.lit(""))
    return F.concat(F.lit("S"), digits)


def file_prefix(visit: str | Column, subject: str | Column, study_name: str = study.STUDY) -> Column:
    """'<study>-visit<visit>-<subject>', NULL when either part is NULL."""
    return F.concat(F.lit(f"{study_name}-visit"), col(visit).cast("bigint").cast("string"),
                    F.lit("-"), col(subject).cast("bigint").cast("string"))


def integer_text(c: str | Column) -> Column:
    """A whole number as its digits."""
    return col(c).cast("bigint").cast("string")


def _padded_clock(c: str | Column) -> Column:
    c = null_if_blank(c)
    return F.when(F.length(c) < 4, F.lpad(c, 4, "0")).otherwise(c)


def hhmm_to_text(c: str | Column) -> Column:
    """HHMM digits as 'HH:MM': zero-padded to 4 characters, a colon after two.

    Longer text is kept whole ('12:30' gives '12::30'); there is no validity
    check.  Blank and NULL give NULL.
    """
    padded = _padded_clock(c)
    return F.concat(F.substring(padded, 1, 2), F.lit(":"), F.substring(padded, 3, 1 << 30))


def parse_clock(c: str | Column) -> Column:
    """HHMM clock text as seconds since midnight; anything invalid gives NULL.

    After zero-padding to 4 characters the text must be exactly four digits
    with hours 00-23 and minutes 00-59; '2400' is midnight at the end of the
    day, 86400.
    """
    padded = _padded_clock(c)
    hours = padded.substr(1, 2).cast("int")
    minutes = padded.substr(3, 2).cast("int")
    valid = padded.rlike(r"^[0-9]{4}\z") & (hours <= 23) & (minutes <= 59)
    return (F.when(padded == "2400", F.lit(86400))
            .when(valid, hours * 3600 + minutes * 60))


def clock_text(seconds: str | Column) -> Column:
    """Seconds since midnight printed as 'HH:mm:ss'."""
    s = col(seconds)
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), s % 60)


def normalized_stage(c: str | Column, allowed=study.SCORED_STAGES) -> Column:
    """Stage text trimmed and upper-cased; NULL unless it is a scored stage."""
    s = F.upper(F.trim(col(c)))
    return F.when(s.isin(*allowed), s)
