"""Drawing the documents that look most like a target collection.

Words and short runs of words are hashed into buckets.  A bucket that is more
common in the target than in the corpus raises the weight of the documents that
use it, and Gumbel noise turns the highest weights into a random draw without
replacement.

The texts of a batch are joined by a separator that no word contains, so that
one pass of a pattern finds all their words; the position of each word tells its
document, and runs that would cross from one document into the next are left out.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.columns import SLICE_ROWS, staged, with_text_columns

#: A word in a lower-cased text: digits, ASCII letters and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEPARATOR = b"\n"
#: Words handled at a time; bounds memory for very long texts.
CHUNK_WORDS = 1 << 17


def bucketed_runs(texts: list[bytes], max_words: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For all runs of 1 to max_words words: the index of the text, the words of the run, and its bucket."""
    starts = np.cumsum([0] + [len(t) + len(SEPARATOR) for t in texts])
    found = WORD.finditer(SEPARATOR.join(texts).lower())
    words, places = [], np.empty(0, np.int64)
    while chunk := [(m.start(), m[0]) for m in islice(found, CHUNK_WORDS)]:
        # The last words of the chunk before begin the runs that end in this one.
        known = min(len(words), max_words - 1)
        words = words[len(words) - known:] + [w for _, w in chunk]
        places = np.append(places[len(places) - known:], np.searchsorted(starts, [s for s, _ in chunk], "right") - 1)
        for size in range(1, max_words + 1):
            first = max(0, known - size + 1)
            runs = words[first:] if size == 1 else [b" ".join(words[i:i + size]) for i in range(first, len(words) - size + 1)]
            if runs:
                owner = places[first:first + len(runs)]
                inside = owner == places[first + size - 1:first + size - 1 + len(runs)]
                hashed = np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets
                yield owner[inside], np.full(int(inside.sum()), size), hashed[inside]


def bucket_totals(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts of a table (null: empty)."""
    def tally(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                for _, _, hashed in bucketed_runs(batch.column(0).slice(start, SLICE_ROWS).to_pylist(), max_words, buckets):
                    total += np.bincount(hashed, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    parts = texts.select(F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(tally, "bucket bigint, n bigint")
    total = np.zeros(buckets, np.int64)
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():     # one row a bucket at most
        total[r.bucket] = r.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    buckets = len(corpus)
    size, target_size = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (size + buckets) / ((s + 1) * (target_size + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 1, buckets: int = 10_000,
             seed: int = 2024, min_words: int = 20, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """`keep` columns plus n_features, weight, score and rank for every row of `docs`.

    weight is the mean gain of the document's features, score adds noise drawn
    from seed and doc_id.  Of the documents with min_words words or more,
    `percent` percent with the highest scores get a rank from 1 on, ties going
    to the smaller doc_id; the others have none.  A null or empty text has no
    features and weight 0.  Rows that repeat an id share their noise.  `docs`
    and `target` need a text column; kept columns with the names of results are
    replaced.
    """
    gains = bucket_gains(bucket_totals(docs, max_words, buckets), bucket_totals(target, max_words, buckets))

    def make():
        def apply(texts):
            n, n_words, gain = (np.zeros(len(texts), np.int64) for _ in range(3))
            for owner, size, hashed in bucketed_runs(texts, max_words, buckets):
                n += np.bincount(owner, minlength=len(texts))
                n_words += np.bincount(owner[size == 1], minlength=len(texts))
                np.add.at(gain, owner, gains[hashed])
            return n, gain // np.maximum(n, 1), n_words
        return apply

    names = ["n_features", "weight", "score", "rank"]
    kept = [c for c in keep if c not in names]
    number = F.conv(F.substring(F.sha2(F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))
    source = docs.select(*kept, F.col("text").alias("\u0001own"), F.col("doc_id").alias("\u0001id"), noise.alias("\u0001noise"))
    scored = with_text_columns(source, make, "n_features bigint, weight bigint, `\u0001words` bigint",
                               [*kept, "\u0001id", "\u0001noise"], text="\u0001own")
    scored = staged(scored.withColumn("score", F.col("weight") + F.col("\u0001noise")), "importance")
    return _ranked(scored, F.col("\u0001words") >= min_words, percent).select(*kept, *names)


def _ranked(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """`scored` with the rank of the eligible rows that are drawn.

    Scores are whole numbers from a range that doesn't grow with the table, so
    counting the rows of each gives the ranks at which it begins.
    """
    sizes = scored.filter(eligible).groupBy("score").agg(F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    places = sum(r.n for r in sizes) * percent // 100
    begins, taken = [], 0
    for r in sizes:
        if taken >= places:
            break
        begins.append((r.score, taken))
        taken += r.n
    least = begins[-1][0] if begins else None
    in_reach = F.coalesce(eligible & (F.col("score") >= F.lit(least).cast("bigint")), F.lit(False))
    before = scored.sparkSession.createDataFrame(begins, "score bigint, `\u0001before` bigint")
    place = F.col("\u0001before") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("\u0001id").asc_nulls_last()))
    drawn = scored.filter(in_reach).join(before, "score").withColumn("rank", place.cast("bigint")).withColumn(
        "rank", F.when(F.col("rank") <= places, F.col("rank")))
    return drawn.unionByName(scored.filter(~in_reach).withColumn("rank", F.lit(None).cast("bigint")), allowMissingColumns=True)
