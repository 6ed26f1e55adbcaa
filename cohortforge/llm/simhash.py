"""Near-duplicate documents by SimHash, searched with pivot distance tables.

Every text becomes a 64-bit fingerprint; texts whose fingerprints differ in few
bits are near duplicates.  Distinct fingerprints that agree on enough bit
blocks are candidate pairs.  Each fingerprint also carries its precomputed
Hamming distances to reference fingerprints (pivots): two fingerprints k bits
apart differ by at most k in every such distance, so a larger difference in any
of them rules a pair out before the exact comparison.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.columns import staged, with_text_columns
from cohortforge.llm.components import connected_components

BITS = 64
PIVOTS_PER_LONG = 9     # distances of 0 to 64 take 7 bits each


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased, words are runs of anything but ASCII white space.  Each
    shingle, repeats included, votes on every bit with its XXH64 (seed 42); a
    bit is set if more than half the votes are.  A text of fewer words is one
    shingle, a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(size))) if size > 1 else ((w,) for w in words)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):    # a very long text is counted piece by piece
        piece = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(piece, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, keep: list[str]) -> DataFrame:
    """`keep` columns plus simhash (long) for every row; null texts count as empty."""
    return with_text_columns(
        docs, lambda: lambda texts: ([fingerprint(t, shingle_words) for t in texts],), "simhash bigint", keep)


def _pivot_distances(value: Column, first: int) -> Column:
    """Distances to PIVOTS_PER_LONG pivots, packed into one long."""
    packed = F.lit(0).cast("bigint")
    for i in range(PIVOTS_PER_LONG):
        pivot = xxhash.xxh64_intdigest(b"pivot %d" % (first + i))
        distance = F.bit_count(value.bitwiseXOR(F.lit(int(np.uint64(pivot).astype(np.int64)))))
        packed = packed.bitwiseOR(F.shiftleft(distance.cast("bigint"), 7 * i))
    return packed


def _pivots_allow(a: str, b: str, max_distance: int) -> Column:
    """Whether no pivot distance differs by more than max_distance."""
    apart = [F.abs(F.shiftright(F.col(a), 7 * i).bitwiseAND(F.lit(127))
                   - F.shiftright(F.col(b), 7 * i).bitwiseAND(F.lit(127))) for i in range(PIVOTS_PER_LONG)]
    return F.greatest(*apart) <= max_distance


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints at most max_distance bits apart.

    `fingerprints` has the distinct values in column simhash.  The bits are cut
    into max_distance + 3 blocks: a pair within the distance agrees on at least
    three of them, so joining on every choice of three blocks misses no pair.
    """
    count = max_distance + 3
    edges = [BITS * i // count for i in range(count + 1)]
    masks = []
    for n, chosen in enumerate(combinations(range(count), 3)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        tag = xxhash.xxh64_intdigest(b"blocks %d" % n) & ~mask & ((1 << BITS) - 1)
        masks.append([F.lit(int(np.uint64(v).astype(np.int64))) for v in (mask, tag)])
    keyed = fingerprints.select(
        "simhash", _pivot_distances(F.col("simhash"), 0).alias("near"),
        _pivot_distances(F.col("simhash"), PIVOTS_PER_LONG).alias("far"),
        # The bits outside the blocks tell which choice of blocks the key is for.
        F.explode(F.array(*[F.col("simhash").bitwiseAND(m).bitwiseOR(t) for m, t in masks])).alias("key"))
    # Spark estimates the size of `keyed` without the rows that explode adds, and would broadcast far too much of it.
    a, b = keyed.alias("a"), keyed.alias("b").hint("merge")
    return a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.simhash") < F.col("b.simhash"))
                  & _pivots_allow("a.near", "b.near", max_distance) & _pivots_allow("a.far", "b.far", max_distance)
                  & (F.bit_count(F.col("a.simhash").bitwiseXOR(F.col("b.simhash"))) <= max_distance)
                  ).select(F.col("a.simhash").alias("a"), F.col("b.simhash").alias("b")).distinct()


def _grouped(rows: DataFrame, max_distance: int) -> DataFrame:
    """`rows` (with doc_id and simhash) plus component_id and root, which tells groups apart."""
    # Copies collapse here, before anything is compared.
    distinct = staged(rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(fingerprint_links(distinct.select("simhash"), max_distance))
    # These tables grow with the corpus. Their files are far smaller than their rows in memory, so Spark, going by
    # the size of files, would broadcast them through the driver.
    linked = distinct.join(roots.hint("merge"), distinct.simhash == roots.node, "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    groups = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("component_id")).hint("merge"), "root")
    return rows.join(groups.select("simhash", "root", "component_id").hint("merge"), "simhash")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row (doc_id, simhash, component_id) per row of `docs`.

    component_id is the smallest doc_id that can be reached over links of at
    most max_distance bits, the document's own included.  Equal texts share a
    fingerprint and so a group, as do all texts without words.  A null doc_id
    stays null and names a group only if the group has no other id.
    """
    rows = staged(with_fingerprints(docs, shingle_words, ["doc_id"]), "fingerprints")
    return _grouped(rows, max_distance).select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """`docs` with one row of each near-duplicate group, that of the smallest doc_id.

    Rows that repeat this doc_id within the group count as copies of each other
    and one of them stays.  A group without any doc_id keeps one row, too.
    """
    content = F.xxhash64(F.coalesce("text", F.lit("")))
    rows = staged(with_fingerprints(docs.select("doc_id", "text", content.alias("content")), shingle_words,
                                    ["doc_id", "content"]), "fingerprints")
    # One doc_id may stand for several groups, if its rows have different texts.
    stays = _grouped(rows, max_distance).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(
        F.first("doc_id").alias("\u0001id"), F.min("content").alias("\u0001content")).drop("root")
    kept = docs.join(stays, F.col("doc_id").eqNullSafe(F.col("\u0001id")) & (content == F.col("\u0001content")), "left_semi")
    row = F.row_number().over(Window.partitionBy("doc_id", content).orderBy(F.lit(1)))
    return kept.select("*", row.alias("\u0001row")).filter("`\u0001row` = 1").select(*docs.columns)
