"""Physical plans: no Python UDF in batch jobs, pruned scans, few shuffles."""

from __future__ import annotations

import pytest

from cohortforge.plans import cohort_jobs, dictionary_jobs, release_jobs, sleep_jobs, visit_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    release_jobs.harmonized_visits_table, release_jobs.harmonized_surveys_table, visit_jobs.all_visit_formulas,
    sleep_jobs.recording_report, cohort_jobs.visit_medication_classes, cohort_jobs.visit_release_changes,
    dictionary_jobs.visits_against_dictionary, visit_jobs.release_qc_report,
])
def test_no_python_udf(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_harmonize_visits_shuffles_once_and_prunes_columns(spark, sf001):
    df = release_jobs.harmonized_visits_table(spark, sf001)
    p = plan(df)
    assert p.count("Exchange") == 1
    assert "ReadSchema: struct<subject_id:bigint,visit_no:int,row_ord:bigint" in p
    assert "cups_coffee" not in p


def test_per_row_formulas_do_not_shuffle(spark, sf001):
    assert "Exchange" not in plan(visit_jobs.all_visit_formulas(spark, sf001))


def test_dedupe_limits_rows_before_the_shuffle(spark, sf001):
    p = plan(release_jobs.harmonized_visits_table(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_visit_release_shuffles_each_input_once(spark, sf001):
    from cohortforge.operators.clean import manifest_names
    from cohortforge.plans.visits import visit_dataset
    from cohortforge.sources.tables import read_table
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        names = manifest_names(read_table(spark, sf001, "covariate_manifest"),
                           read_table(spark, sf001, "covariates").columns)
        df = visit_dataset(read_table(spark, sf001, "visits"), read_table(spark, sf001, "visit_drugs"),
                           read_table(spark, sf001, "covariates"), names)
        p = plan(df)
        exchanges = [line for line in p.split("\n") if line.strip(" :+-").startswith("Exchange hashpartitioning")]
        # visits, drugs and covariates each cross the network once and the joins reuse
        # that; the fourth exchange carries the distinct covariate keys that find visits
        # without covariates
        assert len(exchanges) == 4
        assert "ReusedExchange" in p
        assert "__nsk" not in ",".join(df.columns)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_recording_report_reads_epochs_once(spark, sf001):
    df = sleep_jobs.recording_report(spark, sf001)
    p = plan(df)
    # the epoch table was read once to write the segment summaries; the report
    # combines that small table and never scans the epochs again
    assert "sleep_epochs" not in p
    assert "Window" not in p
