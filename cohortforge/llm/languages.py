"""Which languages a text is written in, and how much of it in each.

Counts of short letter sequences in labelled texts give every language its own
distribution.  A text is taken as a mixture of languages whose shares are found
by expectation-maximisation.  More languages always fit better, so one is added
only if it raises the log-likelihood by more than a penalty that grows with the
logarithm of the text's length.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.columns import SLICE_ROWS, with_text_columns

UNKNOWN = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")
BUCKETS = 1 << 15
SEQUENCE_BYTES = 3
#: Languages whose counts a task holds before it hands them on.
HELD_LANGUAGES = 64


def letters_of(text: bytes) -> str:
    """The text in lower case, with a space for all that lies between letters."""
    return NO_LETTERS.sub(" ", f" {text.decode()} ".lower())


def sequence_counts(letters: str) -> np.ndarray:
    """How often each bucket of `SEQUENCE_BYTES` neighbouring UTF-8 bytes occurs."""
    data = np.frombuffer(letters.encode(), np.uint8).astype(np.uint32)
    count = max(0, len(data) - SEQUENCE_BYTES + 1)
    code = np.zeros(count, np.uint32)
    for i in range(SEQUENCE_BYTES):
        code = code << np.uint32(8) | data[i:i + count]
    return np.bincount((code * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order of their names, and the probability of each bucket in each (buckets x languages)."""
    languages: tuple[str, ...]
    probabilities: np.ndarray


def fit_languages(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from the text and lang of every row that has both.

    The model holds BUCKETS numbers a language, however many rows there are.
    """
    def tally(batches):
        held: dict[str, np.ndarray] = {}

        def flush():
            used = {lang: np.flatnonzero(n) for lang, n in held.items()}
            columns = ([lang for lang, at in used.items() for _ in at], [b for at in used.values() for b in at.tolist()],
                       [n for lang, at in used.items() for n in held[lang][at].tolist()])
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))],
                                              names=["lang", "bucket", "n"])
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    if lang not in held and len(held) == HELD_LANGUAGES:
                        yield flush()
                    counts = sequence_counts(letters_of(text))
                    held[lang] = held[lang] + counts if lang in held else counts
        yield flush()

    texts = labelled.filter("lang is not null and text is not null").select("lang", F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(tally, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toArrow()
    languages = tuple(sorted(set(found["lang"].to_pylist())))
    counts = np.full((BUCKETS, len(languages)), smoothing)
    column = {lang: i for i, lang in enumerate(languages)}
    counts[found["bucket"].to_numpy(), np.array([column[lang] for lang in found["lang"].to_pylist()], np.int64)] += found["n"].to_numpy()
    return LanguageModel(languages, counts / counts.sum(axis=0))


def mixture_shares(counts: np.ndarray, probabilities: np.ndarray, rounds: int = 100, tolerance: float = 1e-4) -> np.ndarray:
    """Shares of the columns of `probabilities` that make `counts` most likely, by expectation-maximisation."""
    shares = np.full(probabilities.shape[1], 1 / probabilities.shape[1])
    for _ in range(rounds):
        expected = probabilities * shares
        new = (counts / expected.sum(axis=1)) @ expected / counts.sum()
        if np.abs(new - shares).max() < tolerance:
            return new
        shares = new
    return shares


def languages_in(counts: np.ndarray, probabilities: np.ndarray, penalty: float) -> tuple[list[int], np.ndarray]:
    """The columns of `probabilities` that the text is written in, and their shares.

    Starts with the single most likely language.  The log-likelihood is concave
    in the shares, so its slope towards another language bounds what that one
    could add; only languages whose bound exceeds the price are tried.
    """
    price = penalty * np.log(counts.sum())
    alone = counts @ np.log(probabilities)
    chosen, shares, likelihood = [int(alone.argmax())], np.ones(1), alone.max()
    while len(chosen) < probabilities.shape[1]:
        mixed = probabilities[:, chosen] @ shares
        slope = (counts / mixed) @ probabilities - counts.sum()
        best = None
        for candidate in np.flatnonzero(slope > price).tolist():
            if candidate in chosen:
                continue
            columns = probabilities[:, chosen + [candidate]]
            new = mixture_shares(counts, columns)
            gain = counts @ np.log(columns @ new) - likelihood
            if gain > price and (best is None or gain > best[0]):
                best = gain, candidate, new
        if best is None:
            break
        likelihood += best[0]
        chosen, shares = chosen + [best[1]], best[2]
    return chosen, shares


def identify(text: bytes, model: LanguageModel, penalty: float, overlap: float = SEQUENCE_BYTES) -> tuple[str, float, Sequence[dict]]:
    """(lang_pred, score, languages) of one text."""
    letters = letters_of(text)
    if not model.languages or not any(map(str.isalpha, letters)):
        return UNKNOWN, 0.0, []
    counts = sequence_counts(letters)
    used = np.flatnonzero(counts)
    # Neighbouring sequences share bytes, so they count as fewer independent observations.
    weights, probabilities = counts[used] / overlap, model.probabilities[used]
    chosen, shares = languages_in(weights, probabilities, penalty)
    order = sorted(range(len(chosen)), key=lambda i: (-shares[i], model.languages[chosen[i]]))
    main = chosen[order[0]]
    score = float(shares[order[0]])
    if len(chosen) == 1:
        alone = weights @ np.log(probabilities)
        score = float(1 / np.exp(np.minimum(alone - alone[main], 0)).sum())
    return model.languages[main], score, [{"lang": model.languages[chosen[i]], "share": float(shares[i])} for i in order]


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 3.0, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """`keep` columns plus lang_pred, score and languages for every row of `docs`.

    languages lists the languages found with their shares, largest first, and
    lang_pred is the first of them.  score is its share in a text of several
    languages, and its probability against the other languages in a text of one.
    A text that is null or has no letter is `und` with score 0, as is every text
    if the model knows no language.  Equal shares go to the name that sorts
    first.  Kept columns with the names of results are replaced.
    """
    def make():
        return lambda texts: [list(column) for column in zip(*(identify(t, model, penalty) for t in texts))]

    return with_text_columns(docs, make, "lang_pred string, score double, languages array<struct<lang:string,share:double>>", keep)
