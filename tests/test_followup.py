"""Follow-up jobs and edge cases of the loaders, on hand-worked tables made up for the tests."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from cohortforge.functions.scalars import parse_clock
from cohortforge.operators.clean import coerce_types, manifest_names
from cohortforge.operators.medication import medication_classes
from cohortforge.plans import dictionary_jobs, followup_jobs
from cohortforge.plans import reference_sql as R
from cohortforge.session import is_file, list_names, path_exists
from cohortforge.sources import dictionary as D
from frames import assert_same_rows, duckdb_result, rows as plain_rows, spark_rows

REFERENCE = {
    followup_jobs.load_prior_release: R.reference_sql("prior_release_lines"),
    followup_jobs.refresh_prior_release: R.REFRESHED_RELEASE_SQL,
    followup_jobs.compare_release_files: R.RELEASE_FILE_CHANGES_SQL,
    followup_jobs.incident_diabetes: R.reference_sql("incident_diabetes"),
    followup_jobs.visit_change: R.reference_sql("visit_change"),
    followup_jobs.nap_test_summary: R.NAP_TEST_SUMMARY_SQL,
    followup_jobs.sleep_state_event_index: R.reference_sql("sleep_state_event_index"),
}

NAMES = [f.split()[0] for f in followup_jobs.PRIOR_FIELDS.split(", ")]


def line(**values) -> str:
    return ",".join(str(values.get(n, "")) for n in NAMES)


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    """Seven visits of four participants, and a previous release file."""
    root = str(tmp_path_factory.mktemp("followup"))
    day = datetime.date
    rows = [(1, 1, 10, "N", day(2000, 1, 1), 20.0, "F"), (1, 1, 11, "Y", day(2000, 1, 1), 99.0, "M"),
            (1, 3, 12, "Y", day(2004, 1, 1), 22.5, "F"), (1, 4, 13, "N", day(2006, 1, 1), None, "F"),
            (2, 1, 14, "N", None, 30.0, ""), (2, 2, 15, "N", day(2001, 1, 1), 31.0, "M"), (3, 1, 16, "Y", None, 1.0, "M"),
            (4, None, 17, "N", None, float("nan"), "M")]
    small = spark.createDataFrame(rows, "subject_id bigint, visit_no int, row_ord bigint, diabetes_ynd string, psg_date date, bmi double, sex string")
    schema = spark.read.parquet(f"{sf0001}/visits.parquet").schema
    small.select(*[F.col(f.name) if f.name in small.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in schema]).write.parquet(f"{root}/visits.parquet")
    lines = [",".join(NAMES), "", line(subject_id=1, visit_no=1, bmi=20, sex="F", vital_status="alive"),
             line(subject_id=1, visit_no=1, bmi=5), line(subject_id=2, visit_no=1, bmi=" 29.5 ", sex="M"),
             line(subject_id=9, visit_no=1, sex="NA"), "1,2", line(subject_id=7, bmi="1e3"), line(subject_id="99999999999999999999"),
             line(subject_id=4, visit_no="", bmi=3)]
    spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string").write.parquet(f"{root}/prior_release.parquet")
    return root


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", REFERENCE, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, job, tables):
    root = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    got, want = job(spark, root), duckdb_result(root, REFERENCE[job])
    assert list(got.columns) == list(want.columns)
    assert_same_rows(spark_rows(got), plain_rows(want))


def test_lines_are_loaded_or_set_aside(spark, folder):
    rows = {r.line_no: r for r in followup_jobs.load_prior_release(spark, folder).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6, 7, 8, 9]
    assert {n: r.problem for n, r in rows.items() if r.problem} == {6: "field_count", 7: "bad_value", 8: "bad_value"}
    assert (rows[4].bmi, rows[4].sex, rows[5].sex, rows[7].subject_id) == (29.5, "M", None, None)


def test_refresh_takes_current_values_even_null(spark, folder):
    rows = {(r.subject_id, r.visit_no): r for r in followup_jobs.refresh_prior_release(spark, folder).collect()}
    assert sorted(rows, key=str) == [(1, 1), (2, 1), (4, None), (9, 1)]
    assert (rows[1, 1].bmi, rows[1, 1].vital_status, rows[2, 1].bmi, rows[2, 1].sex, rows[4, None].bmi) == (20, "alive", 30, None, None)


def test_release_files_compared(spark, folder):
    rows = followup_jobs.compare_release_files(spark, folder).collect()
    visits = {(r.subject_id, r.visit_no, r.change, r.column, r.old_number, r.new_number, r.old_text, r.new_text)
              for r in rows if r.subject_id}
    assert visits == {(1, 3, "added", *[None] * 5), (1, 4, "added", *[None] * 5), (2, 2, "added", *[None] * 5),
                      (3, 1, "added", *[None] * 5), (9, 1, "removed", *[None] * 5),
                      (2, 1, "changed", "bmi", 29.5, 30, None, None), (2, 1, "changed", "sex", None, None, "M", None),
                      (4, None, "changed", "bmi", 3, None, None, None), (4, None, "changed", "sex", None, None, None, "M")}
    assert [r.column for r in rows if r.change == "column_removed"] == ["vital_status"]


def test_outcomes_and_changes(spark, folder):
    got = sorted(map(tuple, followup_jobs.incident_diabetes(spark, folder).collect()))
    assert got == [(1, 1, 3, True, 1461 / 365.25), (2, 1, 2, False, None)]
    got = {(r.subject_id, r.visit_no): (r.prev_visit_no, r.years_between, r.bmi_change)
           for r in followup_jobs.visit_change(spark, folder).collect()}
    assert got == {(1, 3): (1, 4.0, 2.5), (1, 4): (3, 731 / 365.25, None), (2, 2): (1, None, 1.0)}


def test_sleep_states_add_up(spark, sf0001):
    from cohortforge.plans.sleep_jobs import recording_architecture
    total = followup_jobs.sleep_state_event_index(spark, sf0001).groupBy("recording_id").agg(F.sum("sleep_min").alias("m"))
    both = total.join(recording_architecture(spark, sf0001), "recording_id")
    assert both.count() == total.count() > 0 and both.filter("m <> tst_min").count() == 0


def test_a_line_feed_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("1230\n", "1998\n"), ("1230", " 1998 ")], "clock string, year string")
    got = coerce_types(df, ["year"]).select(parse_clock("clock").alias("clock"), "year").collect()
    assert [tuple(r) for r in got] == [(None, None), (45000, 1998)]


def test_dictionary_edge_cases(spark, tmp_path):
    files = [("domains/YN.json", "[broken"), ("domains/yn.json", '[{"value": 1.50, "display_name": "a"}, {"value": 1.0}, {"value": "x"}]'),
             ("variables/v/a.json", '{"id": "a", "id": "a", "type": "choices", "domain": "Yn"}')]
    spark.createDataFrame(files, "path string, body string").write.parquet(str(tmp_path / "dict_files.parquet"))
    assert [r.path for r in dictionary_jobs.json_problems(spark, str(tmp_path)).filter("rule = 'json'").collect()] == ["domains/YN.json"]
    assert [r.value for r in dictionary_jobs.dictionary_options(spark, str(tmp_path)).orderBy("position").collect()] == ["1.50", "1.0", "x"]
    assert [r.n_options for r in dictionary_jobs.codebook_tables(spark, str(tmp_path)).collect()] == [3]
    assert D.domain_files(D.parse(spark.createDataFrame(files, "path string, body string"))).count() == 1


def test_medication_classes_without_a_drug_column(spark):
    drugs = spark.createDataFrame([(1, 1, None), (2, 0, None), (3, 0, 0)], "k int, aspirin int, Statin int")
    classes = spark.createDataFrame([("ASPIRIN", "A"), ("statin", "A"), ("none", "B"), (None, "C"), ("statin", None)]
                                    + [(f"d{i}", "B") for i in range(25_000)], "drug string, class string")
    got = {(r.k, r["class"]): r.flag for r in medication_classes(drugs, classes, ["k"]).collect()}
    assert got == {(1, "A"): 1, (2, "A"): None, (3, "A"): 0, **{(k, c): 0 for k in (1, 2, 3) for c in "BC"}}


def test_manifest_names(spark):
    manifest = spark.createDataFrame([("B",), ("a",), (None,), ("b",)], "id string")
    assert manifest_names(manifest, ["A", "b", "c"]) == ["b", "a"]
    with pytest.raises(ValueError, match="'a'"):
        manifest_names(manifest, ["b"])


def test_paths_are_on_the_default_file_system(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "file").write_text("x")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.cluster.link./shared", f"file://{tmp_path}/in")
    conf.set("fs.defaultFS", "viewfs://cluster/")
    try:
        assert path_exists(spark, "/shared/file") and is_file(spark, "/shared/file") and list_names(spark, "/shared") == ["file"]
        assert not path_exists(spark, str(tmp_path))
    finally:
        conf.set("fs.defaultFS", before)
