"""Joins by time, runs, sketches, counters and disclosure control, against plain versions on small tables made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortforge.operators.asof import latest_before
from cohortforge.operators.bouts import sleep_continuity
from cohortforge.operators.compare import unequal_counts
from cohortforge.operators.disclosure import ALL, protected_counts, shown_groups
from cohortforge.operators.event_burden import event_burden
from cohortforge.operators.frequent import frequent_values, lower_counters
from cohortforge.operators.nearest import nearest_names
from cohortforge.operators.sketches import shared_values, store_summary
from cohortforge.plans import analysis_jobs, cohort_jobs, dictionary_jobs, sleep_jobs, table_jobs
from cohortforge.plans import reference_sql as R
from cohortforge.session import new_run_dir
from cohortforge.streaming import scoring_days
from frames import assert_same_rows, duckdb_result, rows as plain_rows, spark_rows

REFERENCE = {
    table_jobs.unequal_release_rows: R.reference_sql("unequal_release_rows"),
    sleep_jobs.breathing_event_burden: R.reference_sql("breathing_event_burden"),
    sleep_jobs.visit_as_scored: R.reference_sql("visit_as_scored"),
    sleep_jobs.sleep_continuity: R.reference_sql("sleep_continuity"),
    sleep_jobs.scoring_agreement: R.reference_sql("scoring_agreement"),
    dictionary_jobs.suggested_references: R.SUGGESTED_REFERENCES_SQL,
    analysis_jobs.diabetes_free_survival: R.reference_sql("diabetes_free_survival"),
    analysis_jobs.participant_contradictions: R.PARTICIPANT_CONTRADICTIONS_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", REFERENCE, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, job, tables):
    root = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    got, want = job(spark, root), duckdb_result(root, REFERENCE[job])
    assert list(got.columns) == list(want.columns)
    assert_same_rows(spark_rows(got), plain_rows(want))


def test_rows_without_a_key_are_counted_on_both_sides(spark):
    nan = float("nan")
    left = [(1, nan, "a"), (1, nan, "a"), (1, 0.0, "a"), (None, None, None), (2, 1.0, "é "), (3, 1.0, "")]
    right = [(1, nan, "a"), (1, -0.0, "a"), (None, None, None), (2, 1.0, "é"), (3, 1.0, None)]
    schema = "k int, x double, t string"
    got = unequal_counts(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ("a", "b")).collect()
    assert sorted((r.k, str(r.x), str(r.t), r.a, r.b) for r in got) == [
        (1, "nan", "a", 2, 1), (2, "1.0", "é", 0, 1), (2, "1.0", "é ", 1, 0), (3, "1.0", "", 1, 0), (3, "1.0", "None", 0, 1)]
    assert unequal_counts(spark.createDataFrame([], schema), spark.createDataFrame([], schema)).count() == 0


def test_latest_before(spark):
    r = random.Random(2)
    history = [(i, r.choice([1, 2, None]), r.randint(0, 9) if i % 7 else None) for i in range(40)]
    questions = [(100 + i, r.choice([1, 2, 3, None]), r.randint(-1, 10) if i % 5 else None) for i in range(30)]
    got = latest_before(spark.createDataFrame(questions, "q int, k int, asked int"), "q", "asked",
                        spark.createDataFrame(history, "h int, k int, at int"), "h", "at", ["k"]).collect()
    best = lambda rows: max(((at, h) for h, _, at in rows), default=(None, None))[1]
    want = {q: (best([x for x in history if x[1] == k and None not in (x[2], asked) and x[2] <= asked]),
                best([x for x in history if x[1] == k and x[2] is not None])) for q, k, asked in questions}
    assert {x.q: (x.as_of, x.newest) for x in got} == want and len(got) == len(questions)


def nights(seed: int) -> list[tuple]:
    """Recordings with gaps, unscored epochs, negative numbers, and one without sleep."""
    r = random.Random(seed)
    rows = [(rec, e, r.choice(["W", "N1", "N2", "N2", "N2", "R", None])) for rec in (1, 2) for e in range(-5, 60) if r.random() > .1]
    return rows + [(3, e, "W") for e in range(5)] + [(4, e, "N3") for e in range(3, 30)]


@pytest.mark.parametrize("segment", [1, 4, 7, 1024])
def test_runs_of_sleep_go_on_across_segments(spark, segment):
    rows = nights(segment)
    got = {r.recording_id: tuple(r)[1:5] for r in sleep_continuity(
        spark.createDataFrame(rows, "recording_id bigint, epoch int, stage string"), segment).collect()}
    for rec in (1, 2, 3, 4):
        stage = {e: s for i, e, s in rows if i == rec}
        asleep = lambda e: stage.get(e) not in (None, "W")
        runs = [next(n for n in range(1, 99) if not asleep(e + n)) for e in stage if asleep(e) and not asleep(e - 1)]
        woken = sum(s == "W" and asleep(e - 1) for e, s in stage.items())
        assert got[rec] == (len(runs), max(runs) / 2 if runs else None, pytest.approx(sum(runs) / len(runs) / 2) if runs else None, woken)


@pytest.mark.parametrize("segment", [2, 8, 128])
def test_time_within_events(spark, segment):
    r, rows = random.Random(segment), nights(5)
    events = [(i, r.choice([1, 2, 4, 9]), r.uniform(-300, 1900), r.choice([10.0, 45.0, 200.0, 700.0])) for i in range(25)]
    events += [(90, 1, 0.0, 1e15), (91, 2, None, 5.0), (92, 2, float("nan"), 5.0), (93, 2, 10.0, float("inf")), (94, 2, 10.0, 0.0), (95, 3, 30.0, 30.0)]
    folder = new_run_dir(spark, "burden")
    got = event_burden(spark.createDataFrame(rows, "recording_id bigint, epoch int, stage string"),
                       spark.createDataFrame(events, "event_id bigint, recording_id bigint, onset_s double, duration_s double"), segment, folder)
    total, inside, single = Counter(), Counter(), Counter()
    usable = [e for e in events if e[2] is not None and e[2] == e[2] and 0 < e[3] < float("inf")]
    for rec, epoch, stage in rows:
        if stage:
            total[rec, stage] += 30
            spans = [(i, max(s, 30 * epoch), min(s + d, 30 * epoch + 30)) for i, k, s, d in usable if k == rec]
            reached = -1e9
            for i, s, e in sorted(spans, key=lambda x: x[1]):
                single[i, stage] += max(0, e - s)
                inside[rec, stage] += max(0, e - max(s, reached)) if e > s else 0
                reached = max(reached, e) if e > s else reached
    assert {(x.recording_id, x.stage): (x.stage_s, x.event_s) for x in got.collect()} == {
        k: (n, pytest.approx(inside[k], abs=2e-3)) for k, n in total.items()}
    kept = {(x.event_id, x.stage): x.seconds for x in spark.read.parquet(f"{folder}/event_stages").collect()}
    assert kept == {k: pytest.approx(v) for k, v in single.items() if v > 1e-9}


def test_summaries_of_sets_take_later_loads(spark):
    path = new_run_dir(spark, "sets")
    numbers = lambda a, b: spark.range(a, b).withColumnRenamed("id", "k")
    store_summary(numbers(0, 60_000), "k", "a", path)
    store_summary(numbers(30_000, 100_000), "k", "b", path)
    store_summary(numbers(50_000, 90_000), "k", "a", path)      # a second load of the first table
    store_summary(numbers(0, 0), "k", "none", path)
    got = {(r.name_a, r.name_b): r.n_shared for r in shared_values(spark.read.parquet(path), ["b", "a", "none"]).collect()}
    assert abs(got["b", "a"] - 60_000) < 2_000 and got["b", "none"] == got["a", "none"] == 0


def test_shared_participants(spark, sf001):
    ids = {t: {r[0] for r in spark.read.parquet(f"{sf001}/{t}.parquet").select("subject_id").collect()} for t in cohort_jobs.PARTICIPANT_TABLES}
    got = cohort_jobs.participants_in_common(spark, sf001).collect()
    assert len(got) == 15
    assert all(abs(r.n_shared - len(ids[r.table_a] & ids[r.table_b])) <= .02 * len(ids[r.table_a] | ids[r.table_b]) for r in got)


@pytest.mark.parametrize("one_in", [5, 20, 10_000])
def test_frequent_values_have_true_bounds(spark, one_in):
    r = random.Random(one_in)
    values = [f"text {int(r.paretovariate(.7))}" for _ in range(3000)] + ["", None] * 40 + ["long " * 2000] * 700
    r.shuffle(values)
    table = spark.createDataFrame([(v,) for v in values], "t string").repartition(6)
    true = Counter(v for v in values if v)
    got = {x.value: (x.count_low, x.count_high) for x in frequent_values(table, "t", one_in).collect()}
    n = true.total()
    assert all(low <= true[v] <= high and high - low <= n / (2 * one_in) and true[v] >= n / (2 * one_in) for v, (low, high) in got.items())
    assert {v for v, c in true.items() if c >= n / one_in} <= set(got)
    assert frequent_values(table.filter("t is null"), "t").count() == 0


def test_lowered_counters():
    counters = Counter(a=5, b=3, c=3, d=1)
    assert lower_counters(counters, 4) == 0 and lower_counters(counters, 2) == 3 and counters == {"a": 2}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names(spark):
    r = random.Random(4)
    word = lambda low, high: "".join(r.choices("abcDE xyé", k=r.randint(low, high)))
    existing = {("a", word(0, 9)) for _ in range(60)} | {("b", "zz"), ("b", "ZZ"), ("b", "qqqqqq")}
    missing = {("a", word(0, 12)) for _ in range(80)} | {("b", "Zz"), ("b", "k"), ("b", "kkkkkkkk"), ("c", "none")}
    got = nearest_names(spark.createDataFrame(sorted(missing), "kind string, missing string"),
                        spark.createDataFrame(sorted(existing), "kind string, name string")).collect()
    want = {(k, m): min(((distance(m.lower(), n.lower()), n) for kind, n in existing if kind == k), default=(None, None)) for k, m in missing}
    assert {(x.kind, x.missing): (x.distance, x.suggestion) for x in got} == want and len(got) == len(missing)


def subtotals(base: dict[tuple, int]) -> dict[tuple, int]:
    counts = Counter()
    for group, n in base.items():
        for general in product(*[(ALL, label) for label in group]):
            counts[general] += n
    return dict(counts)


def reveals(counts: dict, shown: set) -> bool:
    """Whether a small count follows from the shown ones, or too few members share the hidden parts of a group."""
    finest = [g for g in counts if ALL not in g]
    vector = lambda g: [float(all(a in (ALL, b) for a, b in zip(g, p))) for p in finest]
    matrix = np.array([vector(g) for g in shown]).reshape(-1, len(finest))
    rank = np.linalg.matrix_rank(matrix) if len(matrix) else 0
    if any(n < 5 and np.linalg.matrix_rank(np.vstack([matrix, vector(g)])) == rank for g, n in counts.items()):
        return True
    for whole in shown:
        for i in (i for i, label in enumerate(whole) if label == ALL):
            hidden = [n for g, n in counts.items() if g[i] != ALL and g[:i] + (ALL,) + g[i + 1:] == whole and g not in shown]
            if hidden and sum(hidden) < 5:
                return True
    return False


@pytest.mark.parametrize("seed", range(12))
def test_no_small_group_can_be_worked_out(seed):
    r = random.Random(seed)
    base = {g: r.choice([1, 2, 4, 5, 8, 30]) for g in product("ab", "cde", "fg") if r.random() < .8}
    counts = subtotals(base)
    shown = shown_groups(counts)
    assert not reveals(counts, shown)
    assert all(reveals(counts, shown | {g}) for g in counts.keys() - shown)        # each hidden count is needed


def test_protected_counts(spark, sf001):
    table = spark.createDataFrame([("m", None)] * 9 + [("m", "x")] * 2 + [("f", "x")] * 8, "sex string, race string")
    got = {(r.sex, r.race): r.n for r in protected_counts(table, ["sex", "race"]).collect()}
    assert got == {("all", "all"): 19, ("f", "all"): 8, ("m", "all"): 11, ("f", "x"): 8, ("m", "x"): None, ("m", "missing"): None,
                   ("all", "x"): None, ("all", "missing"): None}
    assert protected_counts(table.limit(0), ["sex", "race"]).count() == 0
    rows = analysis_jobs.protected_baseline_counts(spark, sf001).collect()
    assert len(rows) == len({tuple(r)[:3] for r in rows}) and all(r.n is None or r.n >= 5 for r in rows)


def test_blood_pressure_model(spark, sf001):
    visits = duckdb_result(sf001, f"""
        SELECT * FROM ({R.reference_sql('harmonized_visits').split(chr(10), 1)[1]}) WHERE harm_sex IN ('male', 'female')
        AND isfinite(harm_bp_systolic) AND isfinite(harm_ahi_hp4u_aasm15) AND isfinite(harm_age) AND isfinite(harm_bmi)
        QUALIFY row_number() OVER (PARTITION BY harm_id ORDER BY visit_no) = 1""")
    x = np.column_stack([np.ones(len(visits)), visits[["harm_ahi_hp4u_aasm15", "harm_age", "harm_bmi"]], visits.harm_sex == "male"]).astype(float)
    y = visits.harm_bp_systolic.to_numpy()
    beta, (rss,), *_ = np.linalg.lstsq(x, y)
    error = np.sqrt(rss / (len(y) - 5) * np.diag(np.linalg.inv(x.T @ x)))
    got = analysis_jobs.apnea_blood_pressure_model(spark, sf001).collect()
    assert [r.term for r in got] == ["constant", "ahi", "age", "bmi", "male"] and {r.n for r in got} == {len(y)}
    assert [r.coefficient for r in got] == pytest.approx(beta) and [r.std_error for r in got] == pytest.approx(error)


def test_models_that_the_rows_do_not_determine():
    sums = {"n": 3, "m0": 1.0, "m1": 2.0, "m2": 4.0, "c0_0": 1.0, "c0_1": 1.0, "c0_2": 2.0, "c1_1": 1.0, "c1_2": 2.0, "c2_2": 4.0}
    assert analysis_jobs.least_squares(sums, 2) == ([None] * 3, [None] * 3)
    assert analysis_jobs.least_squares(sums | {"c2_2": 0.0}, 2)[0] == [None] * 3
    coefficients, errors = analysis_jobs.least_squares(sums | {"c1_2": 0.0}, 2)
    assert None not in coefficients and errors == [None] * 3


def test_scoring_days_keep_late_rows(spark, tmp_path):
    start = datetime(2020, 1, 1, 12, tzinfo=timezone.utc)
    deliveries = [[(1, e, "W", None, start + timedelta(days=d)) for e, d in enumerate(days)] for days in ([0, 0, 1], [9], [0, 8, 9, 9], [1, 1])]
    schema = "recording_id bigint, epoch int, stage string, spo2 double, scored_at timestamp"
    root, out = str(tmp_path), str(tmp_path / "out")
    spark.createDataFrame([(1, "ann")], "recording_id bigint, scorer string").write.parquet(f"{root}/recordings.parquet")
    for delivery in deliveries:      # each run is a restart
        spark.createDataFrame(delivery + [(7, 0, None, 1.0, start + timedelta(days=9))], schema).coalesce(1).write.mode("append").parquet(
            f"{root}/sleep_epochs.parquet")
        scoring_days.scoring_stream_counts(spark, root, out)
    got = {((r.day - start.date()).days, r.scorer): (r.n_scorings, r.n_late) for r in scoring_days.scoring_days(spark, root, out).collect()}
    assert got == {(0, "ann"): (3, 1), (1, "ann"): (3, 2), (8, "ann"): (1, 0), (9, "ann"): (3, 0), (9, None): (4, 0)}
    late = spark.read.parquet(f"{out}/counts").filter("late = 'true'").select("recording_id", "epoch", "stage").collect()
    assert sorted(map(tuple, late)) == [(1, 0, "W"), (1, 0, "W"), (1, 1, "W")]


def test_scoring_days_cover_every_row(spark, sf001):
    total = scoring_days.scoring_days(spark, sf001).agg(F.sum("n_scorings")).first()[0]
    assert total == spark.read.parquet(f"{sf001}/sleep_epochs.parquet").count()
