"""Filling in the middle, languages and resampling, against plain versions on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortforge.llm import infilling, jobs, languages, resampling

SCHEMA = "doc_id bigint, text string, lang string, n bigint, score string, form string"
TEXTS = ["", None, " ", "a", " a", "a ", "one two  three\n", "été 漢字　x y \t", "<P> is taken", "x <", "S> y", "tail <S", " " * 3000,
         "w " * 5000, "x" * 20000, "\x1c\x1f a\x00b", "ſ K É é 5½"]


def corpus() -> list[tuple]:
    r = random.Random(1)
    texts = TEXTS + ["".join(r.choices("abÉ漢 \n\x0b9-", k=r.randint(1, 400))) for _ in range(150)]
    rows = [(i, t, "xx" if i % 3 else None, 7, "mine", "mine") for i, t in enumerate(texts)]
    return rows + rows[6:9] + [(None, "no id here", None, None, None, None)] * 2


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_infilling(doc_id, text, infilling_percent, suffix_first_percent):
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n = len(tokens)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= infilling_percent:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < suffix_first_percent:
        return doc_id, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("shares", [(50, 80), (100, 50), (0, 0)])
def test_texts_are_cut_between_words_and_rebuilt(docs, nothing, shares):
    texts = infilling.fill_in_middle(docs, infilling_percent=shares[0], suffix_first_percent=shares[1], keep=("doc_id", "lang", "form"))
    assert texts.columns == ["doc_id", "lang", "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = texts.withColumn("text", infilling.restored(F.col("output"), F.col("form"))).collect()
    want = Counter(plain_infilling(i, t, *shares) for i, t, *_ in corpus())
    assert Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows) == want
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((i, t or "") for i, t, *_ in corpus())
    assert infilling.fill_in_middle(nothing).count() == 0


def test_skip_list_finds_every_rank():
    for size in (0, 1, 15, 16, 17, 255, 256, 257, 5000):
        text = " ".join("é" * (i % 7 + 1) for i in range(size))
        words = infilling.WordSkipList(text.encode())
        ends = [0] + [m.end() for m in re.finditer(r"\s*\S+", text)]
        assert words.words == size and [words.code_points_before(r) for r in range(size + 1)] == ends


def runs_of(text: str | None, max_words: int) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("max_words, chunk", [(1, 1 << 17), (3, 1 << 17), (3, 1), (2, 7)])
def test_documents_are_drawn_by_weight_and_noise(spark, docs, monkeypatch, max_words, chunk):
    monkeypatch.setattr(resampling, "CHUNK_WORDS", chunk)
    target = spark.createDataFrame([("one two three 漢",), (None,), ("ab ab AB",)], "text string")
    got = resampling.resample(docs, target, percent=40, max_words=max_words, buckets=50, min_words=3, keep=("doc_id", "score", "lang"))
    assert got.columns == ["doc_id", "lang", "n_features", "weight", "score", "rank"]
    bucket = lambda f: zlib.crc32(f.encode()) % 50
    corpus_counts = Counter(bucket(f) for _, t, *_ in corpus() for f in runs_of(t, max_words))
    target_counts = Counter(bucket(f) for r in target.collect() for f in runs_of(r.text, max_words))
    total, target_total = corpus_counts.total(), target_counts.total()
    gain = [math.floor(1000 * math.log((target_counts[b] + 1) * (total + 50) / ((corpus_counts[b] + 1) * (target_total + 50)))) for b in range(50)]
    rows = []
    for i, t, *_ in corpus():
        runs = runs_of(t, max_words)
        weight = sum(gain[bucket(f)] for f in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2**32))), len(runs_of(t, 1)) >= 3))
    drawn = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = drawn[:len(drawn) * 40 // 100]
    result = got.collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in result) == Counter(r[:4] for r in rows)
    assert [r.doc_id for r in sorted((r for r in result if r["rank"]), key=lambda r: r["rank"])] == [r[0] for r in drawn]
    assert sorted(r["rank"] for r in result if r["rank"]) == list(range(1, len(drawn) + 1))


def test_resampling_without_rows(spark, docs, nothing):
    assert resampling.resample(nothing, docs).count() == 0
    assert resampling.resample(docs, nothing, min_words=0, percent=0).filter("rank is not null").count() == 0
    assert resampling.resample(docs, nothing, min_words=0, percent=100).filter("rank is null").count() == 0


VOCABULARY = {"a": "abcdefgh", "b": "efghijkl", "c": "mnopqrst"}


def sentence(r: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(r.choices(VOCABULARY[lang], k=r.randint(2, 8))) for _ in range(words))


def test_languages_and_their_shares(spark):
    r = random.Random(3)
    known = [(i, sentence(r, lang, 80), lang) for i, lang in enumerate("abc" * 40)] + [(None, None, "a"), (1, "mnop", None)]
    model = languages.fit_languages(spark.createDataFrame(known, "doc_id bigint, text string, lang string").repartition(4))
    assert model.languages == ("a", "b", "c") and model.probabilities.sum(axis=0) == pytest.approx(1)
    new = [(lang, sentence(r, lang, 12)) for lang in "abc" * 30]
    mixed = [(x + y, sentence(r, x, 90) + " " + sentence(r, y, 30)) for x, y in ("ab", "bc", "ca", "ac") * 5]
    odd = [("und", t) for t in (None, "", " 12 ½ ² -_", "\x00")]
    table = spark.createDataFrame([(*row, 1.0) for row in new + mixed + odd], "want string, text string, score double")
    rows = languages.identify_languages(table, model, keep=("want", "score")).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    found = ["".join(x.lang for x in row.languages) or row.lang_pred for row in rows]
    assert sum(f == row.want for f, row in zip(found, rows)) >= 0.95 * len(rows)
    assert all(row.lang_pred == row.want and row.score == 0 for row in rows if row.want == "und")
    assert all(abs(row.languages[0].share - .75) < .1 for row, f in zip(rows, found) if len(f) == 2 and f == row.want)


def test_a_model_without_languages(docs, nothing):
    model = languages.fit_languages(nothing)
    assert {(r.lang_pred, r.score) for r in languages.identify_languages(docs, model).collect()} == {("und", 0.0)}
    assert languages.identify_languages(nothing, model).count() == 0


def test_held_out_languages_are_found(spark, sf0001):
    rows = jobs.document_languages(spark, sf0001).join(
        spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert len(rows) > 20 and sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows)


def test_jobs_return_every_document(spark, sf0001):
    n = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    texts = jobs.infilling_texts(spark, sf0001).collect()
    assert len(texts) == n and {r.form for r in texts} == {"plain", "psm", "spm"}
    drawn = jobs.benchmark_like_documents(spark, sf0001).collect()
    assert len(drawn) == n and 0 < sum(r["rank"] is not None for r in drawn) <= n // 10
