"""Toxic documents found by multiple-instance learning over their sentences.

Only documents are labelled, yet usually a sentence or two make a text toxic.
A sentence gets a score from its words, a document the noisy-or of its
sentences: 1 - (1 - p1)(1 - p2)...  Fitting that to the document labels teaches
the model which sentences are to blame, so it can point at them.

A sentence counts by how much likelier its words make it than a sentence without
evidence is, or a long text would look toxic by its length alone.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.columns import with_text_columns

FEATURES = 1 << 18
STEM_BYTES = 5
#: Weaker evidence is dropped: summed over long sentences it would be noise.
MIN_WEIGHT = 0.5

#: Chance that a document is labelled toxic for another reason than its sentences; keeps fitting steady.
UNEXPLAINED = 0.01

# Lower-cases A-Z; sentence ends become line feeds, other ASCII marks spaces.
_CLEAN = bytes(
    10 if chr(c) in ".!?\n\r" else
    c if c >= 128 or chr(c).isalnum() or c == 39 else 32
    for c in bytes(range(256)).lower())


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray     # float32, one per hashed word
    bias: float


def _features(word: bytes) -> tuple[int, int]:
    """A word counts as itself and by its stem, so that rare forms are known too."""
    return zlib.crc32(word) % FEATURES, zlib.crc32(word[:STEM_BYTES] + b"*") % FEATURES


class _WordScores(dict):
    """Word to weight, filled as words turn up; emptied before it grows large."""

    def __init__(self, weights: np.ndarray, limit: int = 500_000):
        super().__init__()
        self.weights, self.limit = weights, limit

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = float(self.weights[list(set(_features(word)))].sum())
        return value


def _sentence_features() -> callable:
    def apply(texts: list[bytes]):
        words, sizes = [], []
        for text in texts:
            ids, lengths = [], []
            for sentence in text.translate(_CLEAN).split(b"\n"):
                found = {f for w in set(sentence.split()) for f in _features(w)}
                if found:
                    ids.extend(sorted(found))
                    lengths.append(len(found))
            words.append(np.array(ids, "<i4").tobytes())
            sizes.append(np.array(lengths, "<i4").tobytes())
        return words, sizes
    return apply


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def sentence_excess(evidence: np.ndarray, bias: float) -> np.ndarray:
    """-log(1 - p) of each sentence's probability beyond that of one without evidence; evidence against counts as none."""
    rise = lambda z: np.log1p(np.exp(np.clip(z, -30, 30)))
    return rise(np.maximum(evidence, 0) + bias) - rise(bias)


def training_sample(docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int) -> DataFrame:
    """At most `max_documents` labelled documents, half of each label if there are enough.

    They are the first in the order of a hash of doc_id, so a rerun takes the
    same ones.  Texts of more than `max_bytes` are left out of training only.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    parts = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents // 2)
             for label in (0, 1)]
    chosen = parts[0].unionAll(parts[1])
    # The sample is bounded by max_documents rows, so it can be broadcast.
    return docs.filter(F.octet_length("text") <= max_bytes).join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 4_000, max_bytes: int = 50_000,
                 epochs: int = 150, rate: float = 0.1, decay: float = 2e-4) -> ToxicityModel:
    """Fit the word weights to document labels.

    `labels` has doc_id and toxic (0 or 1).  The model is fitted to a bounded
    sample (see `training_sample`), whose features come to the driver: at most
    max_documents * max_bytes bytes of text, 200 MB by default.  Without any
    labelled document the model scores every text near 0.
    """
    sample = training_sample(docs, labels, max_documents, max_bytes)
    rows = with_text_columns(sample, _sentence_features, "words binary, sizes binary", ["toxic"]).collect()
    rows = [r for r in rows if r.sizes]
    weights, bias = np.zeros(FEATURES), -5.0
    if not rows:
        return ToxicityModel(weights.astype(np.float32), bias)
    used, words = np.unique(np.concatenate([np.frombuffer(r.words, "<i4") for r in rows]), return_inverse=True)
    sizes = [np.frombuffer(r.sizes, "<i4") for r in rows]
    sentence = np.repeat(np.arange(sum(map(len, sizes))), np.concatenate(sizes))
    doc = np.repeat(np.arange(len(rows)), [len(s) for s in sizes])
    toxic = np.array([r.toxic for r in rows]) == 1
    # Both labels weigh the same however many documents carry them.
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    w, m, v = np.zeros(len(used)), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, epochs + 1):
        evidence = np.bincount(sentence, w[words], len(doc))
        clean = (1 - UNEXPLAINED) * np.exp(-np.bincount(doc, sentence_excess(evidence, bias), len(rows)))
        slope = np.where(toxic, -clean / (1 - clean), 1.0) * share
        rise = np.where(evidence >= 0, slope[doc], 0)
        g = rise * sigmoid(evidence + bias)
        gradient = np.append(np.bincount(words, g[sentence], len(used)) + decay * np.sign(w), (g - rise * sigmoid(bias)).sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        change = rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-4)
        w, bias = w - change[:-1], bias - change[-1]
    weights[used] = np.where(np.abs(w) < MIN_WEIGHT, 0, w)
    return ToxicityModel(weights.astype(np.float32), float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """`keep` columns plus score and offending for every row of `docs`.

    score (0 to 1) is the noisy-or of the sentence scores; null, empty and
    wordless texts score 0.  offending lists the sentences scored 0.5 or more
    as (start, length, score), in UTF-8 bytes of the text.  Repeated rows are
    scored alike; input columns named score or offending are replaced.
    """
    weights, bias = model.weights, model.bias

    def make():
        known = _WordScores(weights)

        def apply(texts):
            scores, spans = [], []
            for text in texts:
                evidence, at, where = [], 0, []
                for part in text.translate(_CLEAN).split(b"\n"):
                    if (found := sum(map(known.__getitem__, set(part.split())))) > 0:
                        evidence.append(found)
                        where.append((at, len(part)))
                    at += len(part) + 1
                evidence = np.array(evidence, float)
                scores.append(float(-np.expm1(-sentence_excess(evidence, bias).sum())))
                spans.append([{"start": where[i][0], "length": where[i][1], "score": float(sigmoid(evidence[i] + bias))}
                              for i in np.flatnonzero(evidence + bias >= 0)])
            return scores, spans
        return apply

    return with_text_columns(
        docs, make, "score double, offending array<struct<start:bigint,length:bigint,score:double>>", keep)
