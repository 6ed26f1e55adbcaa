"""Operators that look at one text at a time, against plain Python on small odd tables.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortforge.llm import divergence, minhash, packing, token_counts, toxicity, url_rules

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, kept string"


def made_up_text(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(["river", "stone", "über", "wind", "a", "the", "Glass", "x1"]) + r.choice(["", "", ".", ",\n"])
                    for _ in range(words))


TEXTS = ["", None, " \t\n", "one", "<|endoftext|> special", "tab\tand\x0bvertical  double", made_up_text(1, 9000),
         made_up_text(2, 300), made_up_text(2, 300), "same line\nsame line\n\n\nsame line", "#*$%&|<> 漢字 😀",
         "one two three four five six seven eight " * 3]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, blank and long texts, repeated rows and ids, and columns named like results."""
    rows = [(i, t, "en" if i % 2 else None, "s", 1, "mine", "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[7:8] + [(None, "no id", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pack = lambda d: packing.pack(d, f"{folder}/byte_bpe_50k.tiktoken", {"<|endoftext|>": 50256}, 1, ["doc_id", "text"])
    rows = pack(docs.dropDuplicates(["doc_id"])).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    found = {}
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.length & (r.length - 1) == 0 and r.length <= 2048 and r.offset == 0
        assert r.start == len(found.setdefault((r.doc_id, r.text), []))
        found[r.doc_id, r.text] += ids
        assert r.start + r.length <= r.doc_tokens
    for (_, text), ids in found.items():
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
    assert len(found) == len(TEXTS) + 1
    assert pack(nothing).count() == 0


def test_very_long_white_space_is_encoded():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        encode = packing.load_encoder(file.read(), {"<|endoftext|>": 50256})
    million, long = 1_000_000, 5_000
    for text in (" " * million, "\n" * million, "a" + " \n\x85" * long + "<|endoftext|>" + " " * long + "b" + "\u3000 " * long + "\x1c.",
                 " " * long + "\n" + "é", "\t" * long + " 's", "x" + " " * 4095 + "y" + " " * 4096 + "z" + " " * 4097):
        assert encode(text.encode()).tolist() == library.encode(text, add_special_tokens=False).ids


def test_buckets_hold_one_length(docs, spark, tmp_path):
    sequences = packing.pack(docs, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken", {}, 1, ["doc_id"])
    packing.write_buckets(sequences, str(tmp_path / "buckets"))
    assert spark.read.parquet(str(tmp_path / "buckets" / "length=1")).agg(F.max(F.octet_length("ids"))).first()[0] == 4


def test_token_counts_use_the_cache(docs, nothing, spark, tmp_path):
    import sentencepiece
    path, cache = os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model", str(tmp_path / "cache")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    want = sorted((r.doc_id or -1, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in docs.collect())
    for _ in range(2):      # the second time nothing is missing
        rows = token_counts.count_tokens(docs, path, cache, max_tokens=500).collect()
        assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in rows) == want
        assert all(r.over_limit == (r.n_tokens > 500) for r in rows)
        assert spark.read.parquet(cache).count() == len({r.text or "" for r in docs.collect()})
    assert token_counts.count_tokens(nothing, path, cache).count() == 0


def plain_quality(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in data.split(b"\n") if x.split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_quality_statistics(docs, nothing):
    short = docs.filter("coalesce(length(text), 0) < 5000")
    rows = divergence.judge_quality(short, keep=("doc_id", "text", "kept")).collect()
    assert len(rows) == short.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_quality(r.text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept in (True, False) and not (r.base_failed and r.kept)
    assert divergence.judge_quality(nothing).count() == 0


def test_unlike_texts_are_rejected(spark):
    rows = [(i, made_up_text(i, 200), "en") for i in range(40)] + [(99, "!! ZZ ## " * 5 + made_up_text(7, 3).upper() * 30, "en")]
    rows += [(100, " ".join(f"w{i}" for i in range(300)), "en")]
    kept = {r.doc_id: r.kept for r in divergence.judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert all(kept[i] for i in range(40)) and not kept[99] and not kept[100]


def test_distance_bounds():
    p = np.array([1.0, 0.0])
    assert divergence.jensen_shannon(p, p) == 0
    assert divergence.jensen_shannon(np.array([0, 5]), p) == 1
    assert divergence.jensen_shannon(np.zeros(2), p) == 0


def test_toxicity_learns_sentences_from_documents(spark, nothing):
    def text(i):
        lines = [made_up_text(100 * i + k, 8).replace(".", "").replace("\n", " ") for k in range(5)]
        if i % 3 == 0:
            lines[i % 5] += " vileword"     # stands for an insult
        return ". ".join(lines)
    docs = spark.createDataFrame([(i, text(i)) for i in range(300)] + [(900, None), (901, ""), (901, "")], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id int, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs, model, ["doc_id", "text"]).collect()
    held_out = [r for r in rows if 200 <= r.doc_id < 300]
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in held_out)
    for r in held_out:
        assert all("vileword" in r.text.encode()[s.start:s.start + s.length].decode() for s in r.offending)
    assert [r.score for r in rows if r.doc_id >= 900] == [0, 0, 0]
    # The score is the noisy-or that was fitted: sentences of the same words, weighed one by one.
    weight = lambda word: sum(model.weights[i] for i in set(toxicity._features(word)))
    for r in held_out:
        clean = 1.0
        for sentence in r.text.lower().split("."):
            evidence = sum(weight(w.encode()) for w in set(sentence.split()))
            if evidence > 0:
                clean *= (1 + np.exp(model.bias)) / (1 + np.exp(model.bias + evidence))
        assert r.score == pytest.approx(1 - clean, abs=1e-6)
    long = spark.createDataFrame([(". ".join(r.text for r in held_out if r.doc_id % 3) * 50,)], "text string")
    assert toxicity.score_toxicity(long, model, []).first().score < 0.5
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, unlabelled, ["doc_id"]).collect())
    assert toxicity.score_toxicity(nothing, model, ["doc_id"]).count() == 0


def test_url_rules_against_plain_matching(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de", "block"), ("a.b.c", "/", "allow")]
    urls = [None, "", "no scheme/en/", "http://", "http://net", "http://net/", "HTTP://WWW.Example.NET/en/x?y#z", "x://example.net/EN/",
            "https://badexample.net/en/1", "https://example.com/de?x", "https://example.com/deep", "https://m.example.com/d",
            "http://q.a.b.c/", "http://b.c/", "http://example.net?/en/", "http://u://example.net/", "http://example.net/en/\nq"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("rule", F.lit("mine"))
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), ["page_id", "rule"]).collect()
    assert len(got) == len(urls)
    for r in got:
        rest = (urls[r.page_id] or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        want = max(fits)[1:] if fits else (None, "allow")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *want)
    assert url_rules.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"), ["page_id"]).filter(
        "verdict = 'allow'").count() == len(urls)


def test_minhash_estimates_similarity(docs, spark):
    words = [f"w{i}" for i in range(1200)]
    rows = [(k, " ".join(words[:1000]), " ".join(words[k:1000 + k])) for k in (0, 50, 200)] + [(-1, "", None), (-2, "a b", "a b"), (-3, "a", "b")]
    table = minhash.with_minhash(minhash.with_minhash(spark.createDataFrame(rows, "k int, a string, b string"), "a", "x"), "b", "y")
    near = {r.k: r.near for r in table.select("k", minhash.likeness("x", "y").alias("near")).collect()}
    assert near[0] == near[-1] == near[-2] == 1 and near[-3] < 0.2
    for k in (50, 200):
        assert abs(near[k] - (996 - k) / (996 + k)) < 0.12
    marked = minhash.with_minhash(docs, "text", "score").select(minhash.as_text("score").alias("f"), "text").collect()
    assert len(marked) == docs.count() and all(len(r.f) == 256 for r in marked)
    assert len({r.f for r in marked if not (r.text or "").split()}) == 1
