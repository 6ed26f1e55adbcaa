"""Hand-worked cases of the scalar functions and formulas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortforge import study
from cohortforge.functions import formulas as C
from cohortforge.functions import scalars as S


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_blank_to_null_keeps_spaces(spark):
    assert one_col(spark, ["", " ", "Y"], "string", S.null_if_blank) == [None, " ", "Y"]


def test_top_code(spark):
    assert one_col(spark, [89.0, 89.5, 97.0, None], "double", S.top_code) == [89.0, 90.0, 90.0, None]


def test_top_code_never_exceeds_90(spark):
    vals = [float(x) / 3 for x in range(0, 400)] + [None, float("nan")]
    out = one_col(spark, vals, "double", lambda c: S.top_code(S.null_if_nan(c)))
    assert all(v is None or v <= 90 for v in out)


def test_threshold_flag(spark):
    assert one_col(spark, [89.0, 90.0, None], "double", S.threshold_flag) == ["no", "yes", None]
    assert one_col(spark, [None], "double", lambda c: S.threshold_flag(c, missing="not reported")) == ["not reported"]


def test_recode_sex_and_race(spark):
    sex = one_col(spark, ["M", ".", None, "m", "F "], "string", lambda c: S.recode(c, study.VISIT_SEX_LABELS))
    assert sex == ["male", "not reported", None, None, None]
    assert one_col(spark, [4, 5], "int", lambda c: S.recode(c, study.RACE_LABELS)) == [None, "white"]


def test_patch_values(spark):
    out = one_col(spark, [21.0, 22.0, 23.0, 12.0, None], "double", lambda c: S.patch_values(c, study.SEASON_TO_MONTH))
    assert out == [4.0, 7.0, 10.0, 12.0, None]


def test_current_smoker_rules(spark):
    df = spark.createDataFrame([("N", "Y"), ("N", None), (None, "Y"), ("Y", None)], "smoke string, smoke_curr string")
    assert [r[0] for r in df.select(S.current_smoker()).collect()] == ["no", "no", "yes", None]


def test_clock_parsing(spark):
    vals = ["630", "5", "2315", "", "0090", "2400", "2561", "12:30", "7.5", " 715", None]
    assert one_col(spark, vals, "string", S.parse_clock) == [
        23400, 300, 83700, None, None, 86400, None, None, None, None, None]


def test_clock_text(spark):
    vals = ["630", "5", "2315", "0090", "12:30", "", None]
    assert one_col(spark, vals, "string", S.hhmm_to_text) == ["06:30", "00:05", "23:15", "00:90", "12::30",
                                                              None, None]


def test_wave_label(spark):
    assert one_col(spark, ["q25a_s2", "q17b_s1", "agency", "q18_s3"], "string", S.wave_label) == [
        "S2", "S1", None, "S3"]


def test_file_prefix(spark):
    df = spark.createDataFrame([(2, 10001), (None, 10001)], "v int, s bigint")
    assert [r[0] for r in df.select(S.file_prefix("v", "s")).collect()] == ["cohort-visit2-10001", None]


def test_imperial_bmi(spark):
    df = spark.createDataFrame([(5.0, 10.0, 180.0), (6.0, None, 180.0), (0.0, 0.0, 150.0)], "f double, i double, p double")
    out = [r[0] for r in df.select(C.imperial_bmi("f", "i", "p")).collect()]
    assert out[0] == pytest.approx(25.8245, abs=1e-4) and out[1] is None and out[2] is None


def test_skip_and_propagate_rules(spark):
    df = spark.createDataFrame([(2.0, None), (None, None)], "cups_coffee double, cans_cola double")
    assert [r[0] for r in df.select(C.caffeine()).collect()] == [2.0, None]
    df = spark.createDataFrame([(1, 7.0, 10.0), (0, None, None), (None, 2.0, 3.0)],
                               "smoker int, packs_week double, smoke_years double")
    assert [r[0] for r in df.select(C.pack_years()).collect()] == [70.0, 0.0, 6.0]


def test_zung_and_avlt(spark):
    df = spark.createDataFrame([(40.0, 5.0, 7.0, 9.0, 10.0, 12.0, 9.0)],
                               "zung_score double, avlt1 double, avlt2 double, avlt3 double, avlt4 double, "
                               "avlt5 double, avlt8 double")
    r = df.select(C.zung_index(), C.avlt_learning(), C.avlt_retention()).first()
    assert tuple(r) == (50.0, 43.0, 75.0)


def test_closest_pair_mean(spark):
    df = spark.createDataFrame([(120.0, 140.0, 124.0), (120.0, 130.0, 140.0), (120.0, None, None),
                                (None, None, None), (118.0, 122.0, None)], "a double, b double, c double")
    out = [r[0] for r in df.select(C.closest_pair_mean("a", "b", "c")).collect()]
    assert out == [122.0, 125.0, 120.0, None, 120.0]


def test_replicate_mean_and_ratio(spark):
    df = spark.createDataFrame([(100.0, None, 80.0, 84.0), (None, None, 80.0, None)],
                               "h1 double, h2 double, w1 double, w2 double")
    r = df.select(C.replicate_mean("h1", "h2").alias("h"), C.replicate_mean("w1", "w2").alias("w")).collect()
    assert [(x.h, x.w) for x in r] == [(100.0, 82.0), (None, 80.0)]


def test_menopause_and_diagnosis(spark):
    df = spark.createDataFrame([("Y", None, None, None), (None, "Y", None, None), (None, None, "Y", "Y"),
                                (None, None, "Y", "N"), (None, None, None, None)],
                               "period_regular string, period_irregular string, period_none string, "
                               "reproductive_surg string")
    assert [r[0] for r in df.select(C.menopausal_status()).collect()] == [0, 1, 4, 2, None]
    df = spark.createDataFrame([("Y", None, 2.5, 2000), ("Y", 1990, 3.0, 2000), ("N", 1990, None, 2000)],
                               "diabetes_ynd string, diabetes_year int, diabetes_years_ago double, vst_year int")
    assert [r[0] for r in df.select(C.diagnosis_year()).collect()] == [1998, 1990, None]
