"""Corpus jobs and pipeline stages on a small corpus made up for the tests: missing and repeated values, clashing names, no rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortforge.llm import jobs

#: Names that operators use inside or for their results.
CLASHING = ["epoch", "epochs", "limit", "kept", "kept_id", "kept_content", "content", "root", "row", "removed", "score", "simhash",
            "component_id", "tokens", "start", "host", "bucket", "n", "digest", "place", "range"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_text(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghé", k=r.randint(2, 7))) + r.choice(["", "", "", ".", "\n"]) for _ in range(words))


def corpus() -> list[tuple]:
    texts = [made_up_text(i, 60 + i) for i in range(40)]
    texts += [texts[0], texts[1] + " more", made_up_text(90, 30) + texts[2] + made_up_text(91, 30), "", None, " " * 5000, "\n" * 5000 + "x"]
    rows = [(i, t, [None, "en", "fr", "de"][i % 4], f"s{i % 3}" if i % 5 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, made_up_text(95, 80), "en", "s1", 1), (None, None, None, None, None)]


def folder(spark, path, rows) -> str:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    docs.select("*", *[F.lit("mine").alias(c) for c in CLASHING]).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(20)] + [(None, 1), (7, None)] if rows else [], "doc_id bigint, toxic int").write.parquet(
        f"{path}/labels.parquet")
    pages = [(i, u, h) for i, (u, h) in enumerate([("http://a.net/x", "p" * 2000), ("http://B.example.net/en/", "p" * 2000), (None, None), ("x", "")])]
    spark.createDataFrame(pages + pages[:1] if rows else [], "page_id bigint, url string, html string").withColumn("kept", F.lit("mine")).write.parquet(
        f"{path}/pages.parquet")
    spark.createDataFrame([("one two",), (None,)] if rows else [], "text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def full(spark, tmp_path_factory):
    return folder(spark, str(tmp_path_factory.mktemp("corpus")), corpus())


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    return folder(spark, str(tmp_path_factory.mktemp("nothing")), [])


PER_DOCUMENT = [jobs.toxicity_scores, jobs.near_duplicates, jobs.document_token_counts, jobs.quality_verdicts, jobs.repeated_passages,
                jobs.infilling_texts, jobs.document_languages, jobs.benchmark_like_documents]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_jobs_give_every_document_a_row(spark, full, nothing, job):
    ids = sorted((r[0] for r in corpus()), key=str)
    assert sorted((r.doc_id for r in job(spark, full).collect()), key=str) == ids
    assert job(spark, nothing).count() == 0


@pytest.mark.parametrize("job", [jobs.page_verdicts, jobs.page_archive_index], ids=lambda job: job.__name__)
def test_jobs_give_every_page_a_row(spark, full, nothing, job):
    assert sorted(r.page_id for r in job(spark, full).collect()) == [0, 0, 1, 2, 3]
    assert job(spark, nothing).count() == 0


def test_packing_and_mixture_jobs(spark, full, nothing):
    pieces = jobs.packed_sequences(spark, full).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in pieces} == {r[0] for r in corpus()}
    assert all(r.n == r.all * (2 if r.doc_id == 3 else 1) for r in pieces if r.doc_id is not None)
    assert jobs.document_mixture(spark, full).count() > 0
    assert jobs.packed_sequences(spark, nothing).count() == jobs.document_mixture(spark, nothing).count() == 0


def test_stages_keep_the_columns_of_documents(spark, full, nothing):
    docs = spark.read.parquet(f"{full}/documents.parquet")
    texts = {r[1] for r in corpus()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, full)
        assert result.columns == docs.columns, name
        rows = result.collect()
        assert rows and all(r[c] == "mine" for r in rows for c in CLASHING), name
        assert name == "repeated passages" or {r.text for r in rows} <= texts, name
        empty = stage(spark, spark.read.parquet(f"{nothing}/documents.parquet"), nothing)
        assert empty.columns == docs.columns and empty.count() == 0, name


def test_near_copies_and_repeats_go(spark, full):
    docs = spark.read.parquet(f"{full}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, full).collect()}
    assert {0, 1, 2} <= kept and 40 not in kept and 46 in kept
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, full).collect()}
    assert cut[2] == corpus()[2][1] and cut[40] == "" and corpus()[2][1][5:-5] not in cut[42]


def test_whole_pipeline(spark, full, nothing):
    sequences = corpus_pipeline.run(spark, full)
    assert sequences.filter("length & (length - 1) <> 0").count() == 0 and sequences.count() > 20
    assert corpus_pipeline.run(spark, nothing).count() == 0
