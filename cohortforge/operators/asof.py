"""As-of join: the row of a history that was the latest at a given time.

History rows and the questions asked of them are stacked and put in order of
time per key, so that each question finds its answer just before itself.  This
needs one sort, and no pairs of questions and history rows are made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.operators.dedupe import key_columns, with_null_safe_key


def latest_before(questions: DataFrame, question: str, asked_at: str, history: DataFrame, row: str, known_at: str,
                  keys: Sequence[str]) -> DataFrame:
    """(question, as_of, newest): rows of `history`, by their id `row`, for every row of `questions`.

    as_of is the row with the latest `known_at` at or before `asked_at` among
    those with the same key (NULL equal to NULL), newest the latest of them all;
    ties go to the larger `row`.  Both are NULL without such a row, and as_of is
    also NULL if `asked_at` is.  A history row without `known_at` is never found.
    """
    key = key_columns(keys)
    known = with_null_safe_key(history.filter(F.col(known_at).isNotNull()), keys).select(
        *key, F.col(known_at).alias("__at"), F.col(row).alias("__row"), F.lit(None).alias("__question"))
    asked = with_null_safe_key(questions, keys).select(
        *key, F.col(asked_at).alias("__at"), F.lit(None).alias("__row"), F.col(question).alias("__question"))
    # A question comes after the rows that became known at its own time.
    order = Window.partitionBy(*key).orderBy(F.col("__at").asc_nulls_first(), F.col("__question").isNotNull(), "__row")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return known.unionByName(asked).select(
        F.col("__question").alias(question), F.last("__row", ignorenulls=True).over(before).alias("as_of"),
        F.last("__row", ignorenulls=True).over(whole).alias("newest"), F.col("__question").isNotNull().alias("__asked")
    ).filter("__asked").drop("__asked")
