"""Each job against its DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from cohortforge.plans import (
     release_jobs, visit_jobs,
)
from cohortforge.plans.reference_sql import HARMONIZED_RELEASE_SQL, reference_sql
from frames import assert_same_rows, duckdb_result, rows, spark_rows


def test_harmonized_release_matches_reference_sql(spark, sf001):
    got = release_jobs.harmonized_release(spark, sf001)
    want = duckdb_result(sf001, HARMONIZED_RELEASE_SQL)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(spark_rows(got), rows(want))


def test_profile_matches_reference_sql(spark, sf001):
    got = visit_jobs.visit_column_profile(spark, sf001)
    want = duckdb_result(sf001, reference_sql("visit_column_profile"))
    assert_same_rows(spark_rows(got), rows(want))
