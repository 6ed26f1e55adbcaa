"""Jobs whose kept columns come from the manifest table, checked against SQL
that the test builds from the manifest rows."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from cohortforge.plans import release_jobs, table_jobs
from frames import assert_same_rows, duckdb_result, rows, spark_rows


def manifest_columns(root: str) -> list[tuple[str, str]]:
    """(source column, output name) of the manifest covariates, in manifest order."""
    names = [r[0] for r in duckdb.sql(f"SELECT id FROM read_parquet('{root}/covariate_manifest.parquet')").fetchall()]
    cols = pq.ParquetFile(f"{root}/covariates.parquet").schema_arrow.names
    by_lower = {c.lower(): c for c in cols}
    out = []
    for n in names:
        if n.lower() not in [o for _, o in out]:
            out.append((by_lower[n.lower()], n.lower()))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_select_by_manifest(spark, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    cols = ", ".join(f'"{src}" AS {dst}' for src, dst in manifest_columns(root))
    want = duckdb_result(root, f"SELECT subject_id, visit_no, {cols} FROM covariates")
    got = table_jobs.covariates_by_manifest(spark, root)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(spark_rows(got), rows(want))


def test_visit_dataset(spark, sf001):
    drugs = [c for c in pq.ParquetFile(f"{sf001}/visit_drugs.parquet").schema_arrow.names
             if c not in ("subject_id", "visit_no", "row_ord")]
    visit_cols = pq.ParquetFile(f"{sf001}/visits.parquet").schema_arrow
    years = ("apnea_year", "apnea_treatment_year", "reproductive_surg_year")

    def clean(name, typ):
        if name in years:
            t = f"trim({name})"
            return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
                    f"THEN CAST({t} AS DOUBLE) END AS {name}")
        if str(typ) == "string":
            return f"nullif({name}, '') AS {name}"
        if str(typ) == "double":
            return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
        return name

    vsel = ", ".join(clean(f.name, f.type) if f.name != "row_ord" else "v.row_ord AS row_ord_x"
                     for f in visit_cols)
    vsel = vsel.replace("subject_id,", "v.subject_id,", 1).replace("visit_no,", "v.visit_no,", 1)
    cov_types = {f.name: str(f.type) for f in pq.ParquetFile(f"{sf001}/covariates.parquet").schema_arrow}

    def cov_col(src, dst):
        if cov_types[src] == "string":
            return f"nullif(c.\"{src}\", '') AS {dst}"
        if cov_types[src] == "double":
            return f"CASE WHEN isnan(c.\"{src}\") THEN NULL ELSE c.\"{src}\" END AS {dst}"
        return f'c."{src}" AS {dst}'

    cov = ", ".join(cov_col(src, dst) for src, dst in manifest_columns(sf001))
    sql = f"""
    WITH v AS (SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1),
    d AS (SELECT * FROM visit_drugs QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1),
    c AS (SELECT * FROM covariates)
    SELECT {vsel}, d.row_ord AS row_ord_y, {", ".join("d." + x for x in drugs)}, {cov}
    FROM v LEFT JOIN d ON v.subject_id IS NOT DISTINCT FROM d.subject_id AND v.visit_no IS NOT DISTINCT FROM d.visit_no
    LEFT JOIN c ON v.subject_id IS NOT DISTINCT FROM c.subject_id AND v.visit_no IS NOT DISTINCT FROM c.visit_no
    """
    want = duckdb_result(sf001, sql)
    got = release_jobs.visit_release(spark, sf001)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(spark_rows(got.drop("loaded_at")), rows(want.drop(columns=["loaded_at"])))
