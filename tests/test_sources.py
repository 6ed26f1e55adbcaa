"""Sources: extracts in other formats and the dictionary read from a folder of files."""

from __future__ import annotations

import os
import tempfile

from cohortforge.sources import dictionary as D
from cohortforge.sources.tables import load_extract, read_table
from frames import assert_same_rows, spark_rows


def test_dictionary_folder_reads_like_the_table(spark, sf001):
    table = read_table(spark, sf001, "dict_files")
    folder = tempfile.mkdtemp(prefix="run-")
    for r in table.collect():
        target = os.path.join(folder, r.path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write(r.body)
    files = D.read_dictionary_files(spark, folder)
    assert_same_rows(spark_rows(files.select("path", "body")), spark_rows(table.select("path", "body")))
    assert_same_rows(spark_rows(D.variables(D.parse(files))), spark_rows(D.variables(D.parse(table))))


def test_csv_extract_loads_with_declared_schema(spark, sf001):
    cov = read_table(spark, sf001, "covariates").fillna("", subset=["Notes"])
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "covariates.csv")
    (cov.write.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("emptyValue", "").csv(folder))
    back = load_extract(spark, folder, "csv", cov.schema)
    assert back.count() == cov.count()
    assert sorted(r.Notes or "" for r in back.collect()) == sorted(r.Notes or "" for r in cov.collect())
