"""Operators that compare documents with each other, against brute force on small made-up tables."""

from __future__ import annotations

import gzip
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortforge.llm import components, jobs, mixing, repeats, simhash, warc

SCHEMA = "doc_id bigint, text string, component_id string, removed string"


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdeéß漢", k=r.randint(1, 7))) for _ in range(n)]


def corpus() -> list[tuple]:
    """Copies, near copies, shared passages, runs of one character, blank and missing texts and ids."""
    base = [words(i, 120) for i in range(12)]
    texts = [" ".join(w) for w in base] + [" ".join(base[0]), " ".join(base[1]).upper()]
    for i in range(6):
        near = list(base[2])
        near[10 * i] = "changed"
        texts.append(" ".join(near))
    texts += [" ".join(words(50 + i, 30) + base[3][20:60] + words(70 + i, 30)) for i in range(5)]
    texts += ["ab" * 400, "x" * 99, "x" * 100, "x" * 101, "x" * 102, "", None, " \n", "One two", "one TWO", "été " * 60]
    rows = [(i, t, "mine", "mine") for i, t in enumerate(texts)]
    random.Random(5).shuffle(rows)
    return rows + rows[:2] + [(None, texts[3], None, None), (4, "another text of document four", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_simhash(text: str | None) -> int:
    found = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i:i + 3]), 42) for i in range(max(1, len(found) - 2))] if found else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, nothing):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = [(r.doc_id, r.simhash % (1 << 64)) for r in rows]
    assert Counter(prints) == Counter((i, plain_simhash(t)) for i, t, *_ in corpus())
    group = {f: f for _, f in prints}
    for _ in prints:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    least = {}
    for i, f in prints:
        if i is not None:
            least[group[f]] = min(least.get(group[f], i), i)
    assert all(r.component_id == least.get(group[r.simhash % (1 << 64)]) for r in rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(plain_simhash(r.text) for r in kept.collect()).total() == len(set(group.values()))
    assert simhash.near_duplicate_groups(nothing).count() == simhash.drop_near_duplicates(nothing).count() == 0


def test_all_close_fingerprints_are_linked(spark):
    r = random.Random(3)
    values = {r.getrandbits(64) for _ in range(60)}
    values |= {v ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 4))) for v in list(values) for _ in range(4)}
    signed = lambda v: int(np.uint64(v).astype(np.int64))
    got = simhash.fingerprint_links(spark.createDataFrame([(signed(v),) for v in values], "simhash bigint"), 3).collect()
    want = {(signed(a), signed(b)) for a in values for b in values if (a ^ b).bit_count() <= 3 and signed(a) < signed(b)}
    assert sorted(map(tuple, got)) == sorted(want)


def test_fingerprint_links_are_joined_by_shuffle(spark):
    # A table small enough to be broadcast, before each of its fingerprints becomes twenty keys.
    links = simhash.fingerprint_links(spark.range(1000).withColumnRenamed("id", "simhash"), 3)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_groups_stay_out_of_the_driver(spark, docs):
    # Tables of one row for each document or fingerprint grow with the corpus, however small their files are.
    plan = simhash.near_duplicate_groups(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (95, 100), (7, 7)] + [(200, 200 + i) for i in range(50)]
    roots = {r.node: r.root for r in components.connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90, **{200 + i: 200 for i in range(50)}}


def plain_repeats(rows: list[tuple[int, str]], length: int = 100) -> dict:
    seen, out = set(), {}
    for i, text in sorted(rows):
        data, gone = text.encode(), set()
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone.update(range(p, p + length))
            seen.add(data[p:p + length])
        out[i] = bytes(c for k, c in enumerate(data) if k not in gone)
    return out


def test_passages_in_very_many_contexts(spark, monkeypatch):
    r = random.Random(5)
    short, long = ("".join(r.choices("abcdefgh ", k=k)) for k in (37, 90))
    around = lambda: "".join(r.choices("xy", k=r.choice([0, 1, 2, 3, 60])))     # few enough for some to be equal
    rows = [(i, around() + short + around() + long + around()) for i in range(60)] + [
        (60, "ab" * 60), (61, "c" + "ab" * 30), (62, long[:40]), (63, short), (64, long[:40])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    cut_up = []
    context_rows = repeats._context_rows
    monkeypatch.setattr(repeats, "_context_rows", lambda length, common: cut_up.append(len(common)) or context_rows(length, common))
    spans = {s.doc: repeats.merged(s.spans) for s in repeats.repeated_spans(docs, 40, task_contexts=50, common_from=50).collect()}
    assert cut_up[0] >= 2
    want = plain_repeats(rows, 40)
    for i, text in rows:
        gone = {k for start, end in spans.get(i, []) for k in range(start, end)}
        assert bytes(c for k, c in enumerate(text.encode()) if k not in gone) == want[i], i


def test_repeated_passages(spark, docs, nothing):
    rows = {i: t or "" for i, t, *_ in corpus()[:-4]}
    unique = spark.createDataFrame(list(rows.items()), "doc_id bigint, text string").repartition(4)
    got = repeats.without_repeats(unique, 100).collect()
    want = plain_repeats(list(rows.items()))
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    for r in got:
        assert sum(s.end - s.start for s in r.removed) + len(r.kept) == len(rows[r.doc_id].encode())
    text = {r.doc_id: r.kept for r in repeats.without_repeats(unique, 100, as_text=True).collect()}
    assert all(t == want[i].decode(errors="ignore") for i, t in text.items())
    odd = repeats.without_repeats(docs, 100, keep=["doc_id", "component_id", "removed"])     # repeated and missing ids
    assert odd.count() == docs.count()
    assert repeats.without_repeats(nothing, 100).count() == 0


@pytest.mark.parametrize("partitions", [1, 4])
def test_repeated_rows_lose_nothing_to_each_other(spark, partitions):
    a, b, c, d = (" ".join(words(200 + i, 60)) for i in range(4))
    rows = [(7, a)] * 6 + [(None, b)] * 6 + [(8, c + a)] * 3 + [(None, d + c + d)] * 3 + [(9, d), (9, d)]
    docs = spark.createDataFrame([(i, t, t) for i, t in rows], "doc_id bigint, text string, whole string").repartition(partitions)
    distinct = sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0))
    want = dict(zip(distinct, plain_repeats([(k, t) for k, (_, t) in enumerate(distinct)]).values()))
    got = [((r.doc_id, r.whole), bytes(r.kept)) for r in repeats.without_repeats(docs, 100).collect()]
    assert Counter(got) == Counter((r, want[r]) for r in rows)
    short = spark.createDataFrame([(1, a[:45])] * 6 + [(2, a[:45])], "doc_id bigint, text string").repartition(partitions)
    assert {s.doc for s in repeats.repeated_spans(short, 40, task_contexts=5, common_from=5).collect()} == {2}      # contexts cut up


@pytest.mark.parametrize("length", [100, 143, 144, 300])
def test_long_strings_are_compared_whole(length):
    row = np.random.default_rng(1).integers(97, 123, 2 * length - repeats.GRAM, np.uint8)
    marks = repeats.repeated_starts(np.stack([row, row]), length, np.arange(2))
    assert not marks[0].any() and marks[1].all()


def test_long_passages_in_several_partitions(spark):
    shared = " ".join(words(300, 200))
    rows = [(i, " ".join(words(310 + i, 20)) + shared) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    assert {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(docs, 200).collect()} == plain_repeats(rows, 200)


def test_mixture_follows_weights(spark):
    r = random.Random(1)
    sizes = {("a", "x"): 900, ("a", "y"): 300, ("b", "x"): 300, ("b", None): 20}
    rows = [(i, " ".join(["w"] * r.randint(50, 150)), d, s, "mine") for i, (d, s) in enumerate(k for k, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows + [(None, None, None, None, None)], "doc_id int, text string, d string, s string, epoch string")
    count = lambda t, keep: t.select(*keep, F.coalesce(F.size(F.split("text", " ")), F.lit(0)).alias("tokens"))
    draw = lambda seed: mixing.mix(docs, {"d": F.col("d"), "s": F.col("s")}, {"d": {"a": 1.0, "b": 1.0, "": 0.0}}, 0.6, count, 2.0, seed)
    drawn = draw(1).cache()
    tokens = {(x.d, x.s): x.n for x in count(drawn, ["d", "s"]).groupBy("d", "s").agg(F.sum("tokens").alias("n")).collect()}
    total = sum(len(x[1].split()) for x in rows)
    capacity = 2 * sum(len(x[1].split()) for x in rows if x[2:4] == ("b", None))
    # The small source is used twice as a whole and its sibling, not the other domain, makes up for it.
    half = 0.6 * total / 2
    assert tokens["b", None] == capacity
    assert abs(tokens["b", "x"] - (half - capacity)) < 200
    assert abs(tokens["a", "x"] - half / 2) < 200 and abs(tokens["a", "y"] - half / 2) < 200
    ids = lambda t: sorted((x.doc_id, x.epoch) for x in t.collect())
    assert ids(drawn) == ids(draw(1)) != ids(draw(2))
    assert max(Counter(ids(drawn)).values()) == 1
    assert mixing.mix(docs.limit(0), {"d": F.col("d")}, {}, 0.5, count).count() == 0


def test_mixture_is_as_large_as_its_input(spark, monkeypatch):
    monkeypatch.setattr(jobs, "token_counts_for_packing", lambda t, keep: t.select(*keep, F.lit(10).alias("tokens")))
    rows = [(i, f"text {i}", lang, f"{lang}{i % 2}") for i, lang in enumerate(["en", "fr", "de", "es"] * 100)]
    drawn = jobs.mixed_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    leaves = 8      # each may fall short by a part of a document
    assert len(rows) - leaves <= drawn.count() <= len(rows)


def test_archive_round_trip(spark, tmp_path):
    html = ["", None, "short", "short", "ü" * 600, "ü" * 600, "ü" * 600, "a\r\n\r\nWARC/1.1\r\n" * 90, "z" * 999, "z" * 999]
    urls = ["http://a.b/ü x", None, "line\r\nbreak: 1"] + ["http://c.d/"] * 7
    rows = [(i, f"urn:page:{i}", u, (h or "").encode() if h is not None else None) for i, (u, h) in enumerate(zip(urls, html))]
    pages = spark.createDataFrame(rows + rows[6:7], "page_id int, record_id string, target_uri string, payload binary").repartition(3)
    for folder, options in (("gz", {}), ("plain", {"suffix": ".warc"})):
        path = str(tmp_path / folder)
        records = warc.with_revisits(pages, "page_id", 1000)
        warc.write_archive(records.drop("page_id"), path, **options)
        got = {r.record_id: r for r in warc.read_archive(spark, path).collect()}
        for i, h in enumerate(html):
            r, data = got[f"urn:page:{i}"], (h or "").encode()
            revisit = i in (4, 5)
            assert (r.record_type, r.refers_to) == (("revisit", "urn:page:6") if revisit else ("response", None))
            assert r.payload_bytes == len(data) and r.payload_digest == hashlib.sha1(data).hexdigest()
            assert bytes(r.payload) == (b"" if revisit else data)
        revisits = warc.read_archive(spark, path, payload=False).filter("record_type = 'revisit' and record_id like 'urn:page:%'")
        assert revisits.columns == [c for c in got["urn:page:0"].asDict() if c != "payload"] and revisits.count() == 2
        assert warc.read_archive(spark, path).filter("target_uri is null").count() == 1
    warc.write_archive(records.drop("page_id").limit(0), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_skipped_payloads_are_not_inflated(spark, tmp_path):
    payload = np.random.default_rng(1).bytes(300_000)
    rows = [("urn:a", "response", payload), ("urn:b", "revisit", b""), ("urn:c", "response", b"short")]
    records = spark.createDataFrame(rows, "record_id string, record_type string, payload binary").coalesce(1)
    for column in ("target_uri", "refers_to", "payload_digest"):
        records = records.withColumn(column, F.lit(None).cast("string"))
    warc.write_archive(records.withColumn("payload_bytes", F.octet_length("payload").cast("bigint")), str(tmp_path / "a"))
    file, = (f for f in (tmp_path / "a").glob("*.warc.gz") if f.stat().st_size > 300_000)
    data = file.read_bytes()
    # Other tools' files have no lengths; each record is a plain gzip member.
    plain = tmp_path / "plain.warc.gz"
    plain.write_bytes(b"".join(gzip.compress(b"WARC/1.1\r\n" + r) for r in gzip.decompress(data).split(b"WARC/1.1\r\n")[1:]))
    for path in (file, plain):
        assert [(r.record_id, bytes(r.payload)) for r in warc.read_archive(spark, str(path)).collect()] == [(i, p) for i, _, p in rows]
    # Made up for the test: a payload damaged on purpose, which shows whether it is inflated.
    file.write_bytes(data[:100_000] + bytes(100_000) + data[200_000:])
    assert [r.record_id for r in warc.read_archive(spark, str(file), payload=False).collect()] == ["urn:a", "urn:b", "urn:c"]
    assert [r.record_id for r in warc.read_archive(spark, str(file)).filter("record_type = 'revisit'").collect()] == ["urn:b"]
    with pytest.raises(Exception, match="zlib|check|inva"):
        warc.read_archive(spark, str(file)).collect()
