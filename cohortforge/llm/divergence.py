"""Quality rules that compare a text's statistics with those of its language.

Every language gets two reference distributions over the whole corpus: classes
of characters and the most common words.  A text that is long enough to judge
is rejected if its own distribution is far from the reference by the
Jensen-Shannon distance (0 for equal, 1 for disjoint distributions).
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.columns import staged, with_text_columns

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8

#: Character classes: lower case, upper case, digits, white space, sentence marks, other marks, beyond ASCII.
_CLASS_OF = np.array([6 if c >= 128 else 0 if 97 <= c <= 122 else 1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else
                      3 if c in SPACES else 4 if chr(c) in ".,;:!?'\"()-" else 5 for c in range(256)])
CLASSES = 7


@dataclass(frozen=True)
class Limits:
    """When a text is rejected; lengths guard against judging on too few counts."""
    min_words: int = 20
    max_repeat_percent: int = 30
    min_chars_for_classes: int = 200
    max_class_distance: float = 0.31
    min_words_for_common: int = 40
    max_common_distance: float = 0.3
    #: Chance alone moves a short text's word counts; this much over the root of its words is allowed for it.
    common_distance_noise: float = 1.3


def _class_counts(text: bytes) -> np.ndarray:
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return np.bincount(_CLASS_OF, seen, CLASSES)


def language_references(docs: DataFrame, common_words: int = 100) -> dict[str, tuple[np.ndarray, dict[bytes, int], np.ndarray]]:
    """For every lang: character-class shares, its most common words, and their shares.

    All texts count.  The last share of the words is that of all other words.
    A missing lang counts as "".  The result has common_words entries a language.
    """
    def tally(batches):
        # Counts are handed on whenever they grow large, so memory doesn't follow the number of words.
        counts: dict[str, Counter] = {}

        def flush():
            rows = [(lang, w, n) for lang, c in counts.items() for w, n in c.items()]
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary()),
                 pa.array([r[2] for r in rows], pa.int64())], names=["lang", "word", "n"])
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                own = counts.setdefault(lang, Counter())
                own.update(text.lower().split())
                for i, n in enumerate(_class_counts(text)):
                    own[b" %d" % i] += int(n)     # no word begins with a space
            if sum(map(len, counts.values())) > 500_000:
                yield flush()
        yield flush()

    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = staged(texts.mapInArrow(tally, "lang string, word binary, n bigint").groupBy("lang", "word").agg(
        F.sum("n").alias("n")), "word-counts")
    is_class = F.substring("word", 1, 1) == F.lit(b" ")
    rank = F.row_number().over(Window.partitionBy("lang", is_class).orderBy(F.desc("n"), "word"))
    total = counts.filter(~is_class).groupBy("lang").agg(F.sum("n").alias("words"))
    # A plain limit on the rank is applied before the shuffle, so a large language doesn't fill one task.
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= max(CLASSES, common_words))
    found: dict[str, list] = {}
    for r in top.join(total, "lang", "left").orderBy("lang", "rank").collect():
        found.setdefault(r.lang, []).append(r)
    references = {}
    for lang, rows in found.items():
        classes = np.zeros(CLASSES)
        for r in rows:
            if r.word[:1] == b" ":
                classes[int(r.word)] = r.n
        words = [r for r in rows if r.word[:1] != b" "]
        shares = np.array([r.n for r in words] + [(rows[0].words or 0) - sum(r.n for r in words)], float)
        references[lang] = (classes / max(1, classes.sum()), {bytes(r.word): i for i, r in enumerate(words)},
                            shares / max(1, shares.sum()))
    return references


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> float:
    """Distance (0 to 1) of the distribution of `counts` from `reference`; 0 without counts."""
    if not counts.sum():
        return 0.0
    p, q = counts / counts.sum(), reference
    middle = (p + q) / 2
    part = lambda x: float((x[x > 0] * np.log2(x[x > 0] / middle[x > 0])).sum())
    return max(0.0, (part(p) + part(q)) / 2) ** 0.5


def repeated_window_words(texts: list[list[bytes]], size: int = WINDOW_WORDS) -> list[int]:
    """For each text, how many of its words lie in a window of `size` words that it has twice or more."""
    starts = np.cumsum([0] + [len(t) for t in texts])
    words = np.fromiter((hash(w) for t in texts for w in t), np.int64, starts[-1]).view(np.uint64)
    covered = np.zeros(len(words) + 1, np.int64)
    count = len(words) - size + 1
    if count > 0:
        windows = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts))[:count]
        for i in range(size):
            windows = (windows ^ words[i:count + i]) * np.uint64(0x9E3779B97F4A7C15)
            windows ^= windows >> np.uint64(29)
        whole = np.ones(count, bool)
        for end in starts[1:-1]:        # windows over the end of a text
            whole[max(0, end - size + 1):end] = False
        at = np.flatnonzero(whole)
        order = at[np.argsort(windows[at], kind="stable")]
        same = windows[order][1:] == windows[order][:-1]
        twice = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + size, -1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return [int(n) for n in np.diff(inside[starts])]


def judge_quality(docs: DataFrame, limits: Limits = Limits(), keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """`keep` columns plus word statistics and verdicts for every row of `docs`.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words in 8-word
    windows found twice) describe the text; base_failed is the verdict on them,
    class_distance and word_distance compare it with its language (null where
    the text is too short to judge), and kept is the final verdict.  Words are
    runs of anything but ASCII white space.  A null text has no words and fails.
    """
    references = language_references(docs)

    def measure(rows):
        texts = [text for _, text in rows]
        split = [t.split() for t in texts]
        columns = [[] for _ in range(9)]
        for (lang, text), words, repeats in zip(rows, split, repeated_window_words(split)):
            lines = [x for x in text.split(b"\n") if x.strip()]
            classes, index, shares = references[lang]
            failed = len(words) < limits.min_words or 100 * repeats > limits.max_repeat_percent * len(words)
            class_distance = word_distance = None
            if len(text) >= limits.min_chars_for_classes:
                class_distance = jensen_shannon(_class_counts(text), classes)
            if len(words) >= limits.min_words_for_common:
                other = len(index)
                found = np.bincount([index.get(w, other) for w in text.lower().split()], minlength=other + 1)
                word_distance = jensen_shannon(found, shares)
            kept = not (failed or (class_distance or 0) > limits.max_class_distance
                        or (word_distance or 0) > limits.max_common_distance
                        + limits.common_distance_noise / max(1, len(words)) ** 0.5)
            for column, value in zip(columns, (
                    len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, SYMBOLS)),
                    len(lines) - len(set(lines)), repeats, failed, class_distance, word_distance, kept)):
                column.append(value)
        return columns

    # The language travels in front of the text, ended by a zero byte.
    tagged = docs.withColumn("\u0001tagged", F.concat(
        F.translate(F.coalesce("lang", F.lit("")), "\0", " "), F.lit("\0"), F.coalesce("text", F.lit(""))))

    def make():
        def apply(values):
            rows = []
            for value in values:
                lang, _, text = value.partition(b"\0")
                rows.append((lang.decode(), text))
            return measure(rows)
        return apply

    return with_text_columns(
        tagged, make, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, class_distance double, word_distance double, kept boolean", keep, text="\u0001tagged")
