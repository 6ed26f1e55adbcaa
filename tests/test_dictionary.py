"""Dictionary loading and lint checks on a small made-up dictionary with every
kind of defect the checks look for."""

from __future__ import annotations

import pytest

from cohortforge.operators import checks as Q
from cohortforge.plans import dictionary_jobs
from cohortforge.sources import dictionary as D

# made-up dictionary files, each with one defect (or none)
FILES = [
    ("variables/Body/bmi.json", '{"id": "bmi", "display_name": "BMI", "type": "numeric", "labels": ["a", "b"]}'),
    ("variables/Body/Waist.json", '{"id": "Waist", "display_name": "W", "type": "numeric"}'),
    ("variables/Body/hip.json", '{"id": "hips", "display_name": "Hip \\u00e9", "type": "integer", "labels": ["x"]}'),
    ("variables/Body/noid.json", '{"display_name": "No id", "type": "text"}'),
    ("variables/Body/numid.json", '{"id": 12, "display_name": "N", "type": "text"}'),
    ("variables/Mood/sex.json", '{"id": "sex", "display_name": "Sex", "type": "choices", "domain": "Gender"}'),
    ("variables/Mood/nodom.json", '{"id": "nodom", "display_name": "X", "type": "choices", "domain": ""}'),
    ("variables/Mood/odd.json", '{"id": "odd", "display_name": "' + "é" * 300 + '", "type": "weird"}'),
    ("variables/Mood/broken.json", '{"id": "broken", "type": }'),
    ("domains/gender.json", '[{"value": "M", "display_name": "male"}, {"value": "F", "display_name": "female"}]'),
    ("domains/numbers.json", '[{"value": 1, "display_name": "one"}]'),
    ("domains/Bad Name.json", '[{"value": "x", "display_name": "X"}]'),
    ("domains/trailing.json", '[{"value": "0", "display_name": "Never"}, ]'),
    ("forms/intake.json", '{"id": "intake", "display_name": "Intake", "code_book": "a.pdf"}'),
    ("forms/other.json", '{"id": "Other-Form"}'),
]


@pytest.fixture(scope="module")
def parsed(spark):
    return D.parse(spark.createDataFrame(FILES, "path string, body string"))


def by_path(df, col):
    return {r.path: r[col] for r in df.collect()}


def test_json_and_shape_problems(parsed):
    got = by_path(Q.check_json(parsed), "rule")
    assert got == {
        "variables/Body/noid.json": "shape",
        "variables/Body/numid.json": "shape",
        "variables/Mood/broken.json": "json",
        "domains/numbers.json": "shape",
        "domains/trailing.json": "json",
    }


def test_variables_keep_folder_order_and_unicode(parsed):
    v = {r.path: r for r in D.variables(parsed).collect()}
    assert "variables/Mood/broken.json" not in v
    assert v["variables/Body/bmi.json"].folder == "Body"
    assert v["variables/Body/bmi.json"].labels == ["a", "b"]
    assert v["variables/Body/hip.json"].display_name == "Hip é"
    assert v["variables/Body/numid.json"].id == "12"


def test_options_keep_order_and_number_text(parsed):
    opts = [(r.domain, r.position, r.value) for r in D.domain_options(parsed).orderBy("domain", "position").collect()]
    assert opts == [("Bad Name", 1, "x"), ("gender", 1, "M"), ("gender", 2, "F"), ("numbers", 1, "1")]


def test_pattern_name_and_required_checks(parsed):
    v, f = D.variables(parsed), D.forms(parsed)
    pattern = {(r.path, r.rule, r.value) for r in Q.check_pattern(v, f, parsed).collect()}
    assert pattern == {("variables/Body/Waist.json", "variable_name_format", "Waist"),
                       ("variables/Body/numid.json", "variable_name_format", "12"),
                       ("forms/other.json", "form_name_format", "Other-Form"),
                       ("domains/Bad Name.json", "domain_name_format", "Bad Name")}
    names = {(r.path, r.rule) for r in Q.check_key_matches_path(v, f).collect()}
    assert names == {("variables/Body/hip.json", "variable_name_match"),
                     ("variables/Body/noid.json", "variable_name_match"),
                     ("variables/Body/numid.json", "variable_name_match"),
                     ("forms/other.json", "form_name_match")}
    from pyspark.sql import functions as F
    required = {r.path for r in Q.check_required_if(v, F.col("type") == "choices", "domain", "domain_specified",
                                                    ["path", "id"]).collect()}
    assert required == {"variables/Mood/nodom.json"}
    allowed = by_path(Q.check_allowed_values(v, "type", ["numeric", "integer", "choices", "text"], ["path", "id"]),
                      "value")
    assert allowed == {"variables/Mood/odd.json": "weird"}


def test_size_counts_characters_not_bytes(parsed):
    got = {(r.path, r.rule): r.size for r in Q.check_size(D.variables(parsed)).collect()}
    assert got == {("variables/Mood/odd.json", "display_length"): 300,
                   ("variables/Body/Waist.json", "label_count"): 0,
                   ("variables/Body/hip.json", "label_count"): 1}


def test_domain_files_match_without_case(parsed):
    files = {r.domain_key: r.n_options for r in D.domain_files(parsed).collect()}
    assert files == {"gender": 2, "numbers": 1, "bad name": 1, "trailing": None}


@pytest.fixture(scope="module")
def odd_dictionary(spark, sf0001, tmp_path_factory):
    """Visits with a dictionary made up for the test: an empty domain, and text after the end of JSON bodies."""
    root = str(tmp_path_factory.mktemp("dictionary"))
    files = [("variables/v/sex.json", '{"id": "sex", "display_name": "Sex", "type": "choices", "domain": "None"}'),
             ("variables/v/smoke.json", '{"id": "smoke", "display_name": "Smoke", "type": "choices", "domain": "absent"}'),
             ("domains/none.json", " []\n"), ("variables/v/more.json", '{"id": "more", "type": "text", "display_name": "M"}}'),
             ("domains/tail.json", '[{"value": "1", "display_name": "one"}] trailing'), ("forms/two.json", '{"id": "two"}, {"id": "x"}'),
             ("forms/null.json", "null"), ("forms/empty.json", ""), ("forms/fine.json", '{"id": "fine"}')]
    spark.createDataFrame(files, "path string, body string").write.parquet(f"{root}/dict_files.parquet")
    spark.read.parquet(f"{sf0001}/visits.parquet").write.parquet(f"{root}/visits.parquet")
    return root


def test_text_after_a_value_makes_a_body_invalid(spark, odd_dictionary):
    problems = {r.path: r.rule for r in dictionary_jobs.json_problems(spark, odd_dictionary).collect()}
    assert problems == {"variables/v/more.json": "json", "domains/tail.json": "json", "forms/two.json": "json",
                        "forms/empty.json": "json", "forms/null.json": "shape"}
    assert dictionary_jobs.dictionary_options(spark, odd_dictionary).count() == 0


def test_an_empty_domain_has_no_codes(spark, odd_dictionary):
    sexes = spark.read.parquet(f"{odd_dictionary}/visits.parquet").groupBy("sex").count().filter("sex is not null").collect()
    found = dictionary_jobs.visits_against_dictionary(spark, odd_dictionary).filter("rule = 'out_of_domain'").collect()
    assert {(r["column"], r["value"], r.n) for r in found} == {("sex", r.sex, r["count"]) for r in sexes}
    labels = dictionary_jobs.decoded_visit_labels(spark, odd_dictionary)
    assert {(r["column"], r.label) for r in labels.collect()} == {("sex", None)}
    assert labels.count() == spark.read.parquet(f"{odd_dictionary}/visits.parquet").count()
