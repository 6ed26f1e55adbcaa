"""DuckDB reference SQL of the jobs, used to test them against an independent engine.

Each file in `sql/` is named after the job it states and reads the source
tables as views of the same names.  They restate what a job returns, not how
the job computes it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job `name`."""
    return resources.files("cohortforge.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("cohortforge.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def _body(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.startswith("--"))


# The flagship release: harmonized visit rows and survey-wave rows stacked.
HARMONIZED_RELEASE_SQL = (
    "-- Harmonized visits and answered survey waves in one table.\n"
    f"SELECT * FROM ({_body(reference_sql('harmonized_visits'))})\nUNION ALL\n"
    f"SELECT * FROM ({_body(reference_sql('harmonized_surveys'))})\n"
)


def _lists(pattern: str, numbers: range) -> str:
    return "[" + ", ".join(pattern.format(i) for i in numbers) + "]"


# Means over the naps of a test and over the nights of its diary; a night's length wraps at midnight.
NAP_TEST_SUMMARY_SQL = f"""
WITH release AS ({_body(reference_sql('mslt_release'))}), lists AS (
    SELECT subject_id, visit_no, {_lists('mslt_lat{0}', range(1, 6))} AS latencies, {_lists('naptime{0}', range(1, 8))} AS naps,
           {_lists('((waketime{0} - bedtime{0} + 86400) % 86400) / 60', range(1, 7))} AS nights
    FROM release
)
SELECT subject_id, visit_no, list_count(latencies)::INTEGER AS n_naps, list_avg(latencies) AS mean_latency_min,
       list_count(nights)::INTEGER AS n_nights, list_avg(nights) AS mean_in_bed_min, list_avg(naps) AS mean_nap_min
FROM lists
"""

_NUMBERS = ("race", "age", "bmi", "sbp_mean", "dbp_mean", "ahi", "tst", "se", "sleep_latency", "rem_latency", "waso",
            "pcttstrem", "avgo2sattst", "minsao2tst")
_TEXTS = ("sex", "smoke", "smoke_curr")
_BOTH_RELEASES = f"""
WITH old AS (
    SELECT * FROM ({_body(reference_sql('prior_release_lines'))}) WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY line_no) = 1
), new AS (
    SELECT subject_id, visit_no, row_ord, {', '.join(f"nullif({c}, '') AS {c}" for c in _TEXTS)},
           {', '.join(f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS {c}" for c in (*_NUMBERS, 'ahi3'))}
    FROM visits QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
), pairs AS (
    SELECT old, new, coalesce(old.subject_id, new.subject_id) AS subject_id, coalesce(old.visit_no, new.visit_no) AS visit_no
    FROM old FULL JOIN new ON old.subject_id IS NOT DISTINCT FROM new.subject_id AND old.visit_no IS NOT DISTINCT FROM new.visit_no
)"""


def _current(column: str, dtype: str = "DOUBLE") -> str:
    return f"(CASE WHEN new.row_ord IS NULL THEN old.{column} ELSE new.{column} END)::{dtype} AS {column}"


# Visits of the previous release with the current values of those that the extract still has.
REFRESHED_RELEASE_SQL = f"""{_BOTH_RELEASES}
SELECT subject_id, visit_no, {_current('sex', 'VARCHAR')}, {_current('race', 'INTEGER')}, {_current('smoke', 'VARCHAR')},
       {_current('smoke_curr', 'VARCHAR')}, {', '.join(_current(c) for c in _NUMBERS[1:])},
       old.vital_status AS vital_status, new.ahi3 AS ahi3
FROM pairs WHERE old.line_no IS NOT NULL
"""


def _changed(column: str, number: bool) -> str:
    old, new = f"old.{column}", f"new.{column}"
    differ = f"({old} IS NULL) <> ({new} IS NULL) OR " + (
        f"abs({old} - {new}) > 1.5e-8 * greatest(abs({old}), abs({new}))" if number else f"{old} <> {new}")
    values = f"{old}, {new}, NULL, NULL" if number else f"NULL, NULL, {old}, {new}"
    return (f"SELECT subject_id, visit_no, 'changed', '{column}', {values} FROM pairs "
            f"WHERE old.line_no IS NOT NULL AND new.row_ord IS NOT NULL AND ({differ})")


# Added and removed visits and columns, and every changed value, between the previous and the current visit file.
RELEASE_FILE_CHANGES_SQL = f"""{_BOTH_RELEASES}
SELECT subject_id, visit_no, CASE WHEN old.line_no IS NULL THEN 'added' ELSE 'removed' END AS change, NULL::VARCHAR AS "column",
       NULL::DOUBLE AS old_number, NULL::DOUBLE AS new_number, NULL::VARCHAR AS old_text, NULL::VARCHAR AS new_text
FROM pairs WHERE old.line_no IS NULL OR new.row_ord IS NULL
UNION ALL SELECT NULL, NULL, 'column_removed', 'vital_status', NULL, NULL, NULL, NULL
UNION ALL SELECT NULL, NULL, 'column_added', column_name, NULL, NULL, NULL, NULL FROM (DESCRIBE visits)
    WHERE column_name NOT IN ('subject_id', 'visit_no', 'row_ord', 'loaded_at', {', '.join(f"'{c}'" for c in _TEXTS + _NUMBERS)})
""" + "".join(f"UNION ALL {_changed(c, c in _NUMBERS)}\n" for c in _TEXTS + _NUMBERS)

# The existing domain or form closest to each missing one.
SUGGESTED_REFERENCES_SQL = rf"""
WITH orphans AS (
    SELECT rule, value, n FROM ({_body(reference_sql('orphan_references'))}) WHERE rule IN ('domain_exists', 'form_exists')
), names AS (
    SELECT DISTINCT CASE split_part(path, '/', 1) WHEN 'domains' THEN 'domain_exists' ELSE 'form_exists' END AS rule,
           regexp_replace(split_part(path, '/', -1), '\.json$', '') AS name
    FROM dict_files WHERE split_part(path, '/', 1) IN ('domains', 'forms')
)
SELECT rule, value, n, name AS suggestion, levenshtein(lower(value), lower(name))::INTEGER AS distance
FROM orphans LEFT JOIN names USING (rule)
QUALIFY row_number() OVER (PARTITION BY rule, value ORDER BY levenshtein(lower(value), lower(name)), name) = 1
"""

# Visits that contradict an earlier visit of the same participant.
PARTICIPANT_CONTRADICTIONS_SQL = f"""
WITH told AS (
    SELECT harm_id, h.visit_no, nullif(harm_sex, 'not reported') AS sex, nullif(harm_race, 'not reported') AS race,
           harm_age AS age, harm_ever_smoker AS smoker, diabetes_ynd AS diabetes
    FROM ({_body(reference_sql('harmonized_visits'))}) h JOIN (
        SELECT subject_id, visit_no, diabetes_ynd FROM visits
        QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
    ) v ON v.subject_id = harm_id AND v.visit_no = h.visit_no
), pairs AS (
    SELECT b.harm_id, b.visit_no, a.visit_no AS earlier, unnest([
        {{'rule': 'sex', 'bad': a.sex <> b.sex}}, {{'rule': 'race', 'bad': a.race <> b.race}}, {{'rule': 'age', 'bad': a.age > b.age}},
        {{'rule': 'ever_smoker', 'bad': a.smoker = 'yes' AND b.smoker = 'no'}},
        {{'rule': 'diabetes', 'bad': a.diabetes = 'Y' AND b.diabetes = 'N'}}], recursive := true)
    FROM told a JOIN told b ON a.harm_id = b.harm_id AND a.visit_no < b.visit_no
)
SELECT harm_id AS subject_id, visit_no, rule, max(earlier) AS earlier_visit_no FROM pairs WHERE bad GROUP BY ALL
"""
