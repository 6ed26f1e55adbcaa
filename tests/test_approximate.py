"""Approximate queries against exact answers computed from the same rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortforge.plans import cohort_jobs, release_jobs, visit_jobs
from cohortforge.sources.tables import read_table


def test_distinct_participants_within_two_percent(spark, sf001):
    got = {r.table_name: r.n_participants for r in cohort_jobs.participants_per_table(spark, sf001).collect()}
    for table in cohort_jobs.PARTICIPANT_TABLES:
        exact = read_table(spark, sf001, table).select("subject_id").dropna().distinct().count()
        assert abs(got[table] - exact) <= 0.02 * exact, (table, got[table], exact)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    h = release_jobs.harmonized_visits_table(spark, sf001)
    got = visit_jobs.measure_quantiles_by_sex(spark, sf001).collect()
    for r in got:
        vals = sorted(x[0] for x in h.filter(F.col("harm_sex").eqNullSafe(F.lit(r.harm_sex)))
                      .select(r.measure).dropna().collect())
        assert r.n == len(vals)
        for p, q in ((0.05, r.p05), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            if not vals:
                assert q is None
                continue
            lo = sum(1 for v in vals if v < q)
            hi = sum(1 for v in vals if v <= q)
            target = p * len(vals)
            slack = 0.01 * len(vals) + 1
            assert lo - slack <= target <= hi + slack, (r.harm_sex, r.measure, p, q)


def test_dedupe_and_recording_measures_with_a_hot_key(spark):
    from cohortforge.operators.dedupe import dedupe_first
    from cohortforge.operators.sleep import sleep_architecture
    # made-up extract: one visit key holds a third of all rows
    hot = [(1, 1, i, float(i)) for i in range(3000, 6000)]
    other = [(k, 1, k, float(k)) for k in range(2, 6002)]
    df = spark.createDataFrame(hot + other, "subject_id bigint, visit_no int, row_ord bigint, x double") \
        .repartition(16)
    kept = dedupe_first(df)
    assert kept.count() == 6001
    assert kept.filter("subject_id = 1").first().row_ord == 3000
    # made-up scoring: one epoch scored 3000 times, the latest scoring is N2
    epochs = [(7, 0, "W", 95.0, f"2024-01-01 00:{i // 60:02d}:{i % 60:02d}") for i in range(3000)]
    epochs += [(7, 0, "N2", 95.0, "2024-01-02 00:00:00"), (7, 1, "W", 95.0, "2024-01-01 00:00:00")]
    e = spark.createDataFrame(epochs, "recording_id bigint, epoch int, stage string, spo2 double, s string") \
        .withColumn("scored_at", F.to_timestamp("s")).drop("s").repartition(16)
    r = sleep_architecture(e).first()
    assert (r.time_in_bed_min, r.tst_min, r.sleep_latency_min, r.waso_min) == (1.0, 0.5, 0.0, 0.5)
    assert math.isclose(r.efficiency_pct, 50.0)
