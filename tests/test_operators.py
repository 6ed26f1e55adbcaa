"""Operators on small tables built by the tests, including repeated keys,
NULL keys and exact copies, and the laws that tie operators together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortforge import study
from cohortforge.operators.clean import (
    blank_to_null, coerce_types, insert_constant, lowercase_columns, select_by_manifest,
)
from cohortforge.operators.dedupe import dedupe_first
from cohortforge.operators.link import left_enrich, overlay_merge
from cohortforge.operators.summary import frequency_table, summarize_numeric
from cohortforge.plans.surveys import harmonize_surveys
from cohortforge.sources.tables import read_table
from frames import rows


def test_dedupe_keeps_first_row_even_with_missing_values(spark):
    df = spark.createDataFrame([(1, 1, 2, 30.0), (1, 1, 1, None), (1, None, 5, 1.0), (1, None, 4, 2.0)],
                               "subject_id bigint, visit_no int, row_ord bigint, bmi double")
    out = {r.visit_no: (r.row_ord, r.bmi) for r in dedupe_first(df).collect()}
    assert out == {1: (1, None), None: (4, 2.0)}


def test_dedupe_is_idempotent_and_independent_of_partitioning(spark, sf001):
    v = read_table(spark, sf001, "visits")
    once = dedupe_first(v)
    assert rows(dedupe_first(once).toPandas()) == rows(once.toPandas())
    assert rows(dedupe_first(v.repartition(13, "row_ord")).toPandas()) == rows(once.toPandas())


def test_left_enrich_keeps_left_rows_when_right_keys_unique(spark, sf001):
    v = dedupe_first(read_table(spark, sf001, "visits"))
    d = dedupe_first(read_table(spark, sf001, "visit_drugs"))
    j = left_enrich(v, d, study.VISIT_KEYS)
    assert j.count() == v.count()
    assert "row_ord_x" in j.columns and "row_ord_y" in j.columns


def test_left_enrich_matches_null_keys(spark):
    left = spark.createDataFrame([(1, None, "a")], "k bigint, v int, x string")
    right = spark.createDataFrame([(1, None, "b")], "k bigint, v int, y string")
    assert left_enrich(left, right, ["k", "v"]).first()["y"] == "b"


def test_overlay_merge_takes_right_value_even_null(spark):
    left = spark.createDataFrame([(1, 1.0), (2, 2.0)], "k bigint, x double")
    right = spark.createDataFrame([(1, None)], "k bigint, x double")
    out = dict((r.k, r.x) for r in overlay_merge(left, right, ["k"]).collect())
    assert out == {1: None, 2: 2.0}


def test_harmonize_surveys_hand_case(spark):
    # made-up survey row: wave 1 has only an age of 92, waves 2 and 3 are empty
    cols = ["subject_id", "agency"] + list(study.SURVEY_WAVE_QUESTIONS)
    vals = [7, "x"] + [None] * 18
    vals[cols.index("q23_s1")] = 92.0
    df = spark.createDataFrame([tuple(vals), tuple(vals)],
                               "subject_id bigint, agency string, " + ", ".join(f"{q} double" for q in
                                                                                 study.SURVEY_WAVE_QUESTIONS))
    out = harmonize_surveys(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.harm_visit, r.harm_age, r.harm_age_gt89, r.harm_bmi, r.harm_sex, r.harm_race,
            r.harm_current_smoker) == ("S1", 92.0, "yes", None, "not reported", "not reported", "not reported")


def survey_rows(spark, *rows):
    """Made-up survey rows: (subject_id, agency, answers by question)."""
    schema = "subject_id bigint, agency string, " + ", ".join(f"{q} double" for q in study.SURVEY_WAVE_QUESTIONS)
    return spark.createDataFrame([(i, agency, *[answers.get(q) for q in study.SURVEY_WAVE_QUESTIONS])
                                  for i, agency, answers in rows], schema)


def test_survey_rows_of_one_participant_complete_each_other(spark):
    df = survey_rows(spark, (7, "x", {"q23_s1": 40.0, "q23a_s1": float("nan")}),
                     (7, "y", {"q23_s1": 40.0, "q23a_s1": 2.0}), (8, "x", {}))
    out = harmonize_surveys(df).collect()
    assert [(r.harm_id, r.harm_visit, r.harm_age, r.harm_sex) for r in out] == [(7, "S1", 40.0, "female")]


def test_harmonize_surveys_fails_on_different_answers(spark):
    df = survey_rows(spark, (7, "x", {"q23_s1": 40.0}), (7, "x", {"q23_s1": 41.0}))
    with pytest.raises(Exception, match="different answers to q23_s1 from participant 7"):
        harmonize_surveys(df).collect()


def test_frequency_table_hand_case(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    out = {r.value: (r.n, r.percent, r.cum_n, r.cum_percent) for r in frequency_table(df, ["x"]).collect()}
    assert out["a"][0] == 2 and out["a"][1] == pytest.approx(66.6667, abs=1e-3) and out["a"][2] == 2
    assert out["b"] == (1, pytest.approx(33.3333, abs=1e-3), 3, pytest.approx(100.0))
    assert out[None] == (1, None, None, None)


def test_summarize_numeric_single_value_has_no_std(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    r = summarize_numeric(df, ["x"]).first()
    assert (r.n, r.mean, r.std, r.min, r.max) == (1, 1.0, None, 1.0, 1.0)


def test_lowercase_columns_rejects_case_clash(spark):
    df = spark.createDataFrame([(1, 2)], "A int, a int")
    with pytest.raises(ValueError):
        lowercase_columns(df)


def test_select_by_manifest(spark):
    df = spark.createDataFrame([(1, 1, 2.0, "y", 3)], "subject_id bigint, visit_no int, ESS_Total double, "
                                                       "CPAP_Use string, Other int")
    out = select_by_manifest(df, study.VISIT_KEYS, ["cpap_USE", "ess_total", "CPAP_use"])
    assert out.columns == ["subject_id", "visit_no", "cpap_use", "ess_total"]
    with pytest.raises(ValueError):
        select_by_manifest(df, study.VISIT_KEYS, ["missing"])


def test_coerce_and_blank(spark):
    df = spark.createDataFrame([("1998",), ("1998.0",), (" 2003",), ("unknown",), ("",), ("NaN",)], "y string")
    assert [r[0] for r in coerce_types(df, ["y"]).collect()] == [1998.0, 1998.0, 2003.0, None, None, None]
    assert [r[0] for r in blank_to_null(df).collect()][4] is None


def test_insert_constant_position(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "subject_id bigint, agency string, q double")
    assert insert_constant(df, "visit_no", 0, after="agency", dtype="int").columns == [
        "subject_id", "agency", "visit_no", "q"]


def test_compare_tables_reports_added_removed_and_changed_cells(spark):
    from cohortforge.operators.compare import compare_tables
    schema = "k bigint, v int, x double, s string"
    old = spark.createDataFrame([(1, 1, 1.0, "a"), (2, None, float("nan"), "b"), (3, 1, 100.0, None)], schema)
    new = spark.createDataFrame([(1, 1, 1.0, "a"), (2, None, float("nan"), "c"), (3, 1, 100.5, None),
                                 (4, 2, None, None)], schema)
    out = {(r.k, r.change, r.column): (r.old_value, r.new_value) for r in compare_tables(old, new, ["k", "v"]).collect()}
    assert out == {(2, "changed", "s"): ("b", "c"), (3, "changed", "x"): ("100.0", "100.5"),
                   (4, "added", None): (None, None)}
    loose = compare_tables(old, new, ["k", "v"], tol=0.01).collect()
    assert {(r.k, r.change) for r in loose} == {(2, "changed"), (4, "added")}
    gone = compare_tables(new, old, ["k", "v"]).filter("change = 'removed'").collect()
    assert [(r.k, r.column) for r in gone] == [(4, None)]


def test_compare_snapshots_sees_late_corrections(spark):
    from cohortforge.operators.compare import compare_snapshots
    # made-up load history: key 1 corrected after the cutoff, key 2 loaded after it
    rows_ = [(1, 1, 10, "2024-01-01 00:00:00", 20.0), (1, 1, 11, "2024-03-01 00:00:00", 21.0),
             (2, 1, 12, "2024-03-02 00:00:00", 5.0), (3, None, 13, "2024-01-02 00:00:00", 7.0)]
    df = spark.createDataFrame(rows_, "subject_id bigint, visit_no int, row_ord bigint, t string, bmi double") \
        .withColumn("loaded_at", F.to_timestamp("t")).drop("t")
    out = compare_snapshots(df, ["subject_id", "visit_no"], "loaded_at", "row_ord",
                            F.to_timestamp(F.lit("2024-02-01 00:00:00"))).collect()
    assert {(r.subject_id, r.change, r.column, r.old_value, r.new_value) for r in out} == {
        (1, "changed", "bmi", "20.0", "21.0"), (2, "added", None, None, None)}


def test_cells_with_infinite_and_missing_numbers(spark):
    from pyspark.sql import types as T
    from cohortforge.operators.compare import cell_differs
    inf, nan = float("inf"), float("nan")
    cases = [(inf, inf, False), (inf, 1.0, True), (inf, -inf, True), (nan, nan, False), (nan, inf, True), (None, nan, True),
             (None, None, False), (1.0, 1.0 + 1e-12, None)]
    df = spark.createDataFrame(cases, "a double, b double, differs boolean")
    for tol in (0.0, 1e-8):
        for r in df.withColumn("got", cell_differs(F.col("a"), F.col("b"), T.DoubleType(), tol)).collect():
            assert r.got == (tol == 0.0 if r.differs is None else r.differs), (r, tol)


def test_left_enrich_with_repeated_right_keys_equals_left_join(spark, sf001):
    from cohortforge.operators.dedupe import dedupe_first as first
    v = first(read_table(spark, sf001, "visits")).select("subject_id", "visit_no", "row_ord", "age")
    c = read_table(spark, sf001, "covariates").select("subject_id", "visit_no", "HbA1c", "Notes")
    split = left_enrich(v, c, study.VISIT_KEYS, right_unique=False)
    plain = left_enrich(v, c, study.VISIT_KEYS)
    assert rows(split.toPandas()) == rows(plain.toPandas())
    assert split.count() >= v.count()


def test_left_enrich_with_a_hot_right_key(spark):
    # made-up covariates: one visit key holds a third of all rows
    left = spark.createDataFrame([(k, 1, float(k)) for k in range(1, 301)] + [(999, None, 0.0)],
                                 "subject_id bigint, visit_no int, x double")
    right = spark.createDataFrame([(1, 1, "hot")] * 150 + [(k, 1, "c") for k in range(2, 302)] + [(999, None, "n")],
                                  "subject_id bigint, visit_no int, y string").repartition(7)
    out = left_enrich(left, right, ["subject_id", "visit_no"], right_unique=False)
    assert out.count() == 150 + 299 + 1
    assert out.filter("subject_id = 999").first().y == "n"


def test_strip_labels_and_project(spark):
    from cohortforge.operators.clean import project, strip_labels
    df = spark.createDataFrame([(1, 2.0, "x")], "a int, b double, c string")
    labelled = df.select(F.col("a").alias("a", metadata={"label": "Participant"}), "b", "c")
    assert labelled.schema["a"].metadata == {"label": "Participant"}
    assert strip_labels(labelled).schema["a"].metadata == {}
    out = project(df, keep=["c", "a", "b"], drop=["b"], rename={"a": "id"})
    assert out.columns == ["c", "id"]
    with pytest.raises(ValueError):
        project(df, keep=["nope"])
