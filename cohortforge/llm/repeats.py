"""Removing passages that occur earlier in the corpus, by sorting the text around repeated anchors.

A byte goes if it lies in a string of `length` bytes that also starts earlier:
in a document of a smaller doc_id, or before in the same one.

A suffix array of a whole corpus fits no machine, and most suffixes repeat
nothing.  So anchors are chosen first: in every string of `length` bytes the
32-byte gram with the smallest hash.  Equal strings have equal anchors, and an
anchor that occurs once rules out all strings it stands for.  The texts around
repeated anchors, the contexts, are dealt out by their anchor.

Within a task the contexts are aligned at the anchor and their suffixes kept in
sorted order.  One pass per byte moves all suffixes one byte to the left, and
distributing them stably by that byte puts the longer suffixes in order.  No
suffix is ever compared or sorted again, and no Burrows-Wheeler transform is
built or merged.  Common prefixes of neighbours follow from those of the pass before, and
a run of neighbours that share `length` bytes is an interval of repeats.

An anchor that stands in very many different contexts would fill a task.  Its
contexts are cut into their single strings of `length` bytes, each dealt out by
its own content, and a task hands on each distinct string once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.columns import staged

GRAM = 32
BLOCK = 1 << 19             # bytes whose grams are hashed at a time
PAD = 0xFF                  # no byte of UTF-8
TASK_CONTEXTS = 100_000     # contexts interleaved in one task, on average
COMMON = 20_000             # an anchor that occurs more often is cut up


def _sliding(values: np.ndarray, size: int, best) -> np.ndarray:
    """best (minimum or maximum) of every `size` neighbours."""
    span = 1
    while 2 * span <= size:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:len(values) - size + span], values[size - span:]) if size > span else values


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes (uint64) of every GRAM neighbours along the last axis."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    span = 1
    while span < GRAM:
        left = hashes[..., :-span] * np.uint64(0xD6E8FEB86659FD93)
        left ^= left >> np.uint64(32)
        hashes = left + hashes[..., span:]
        span *= 2
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    return hashes


def find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are smallest in some string of `length` bytes."""
    positions, grams = [], []
    for start in range(0, max(0, len(data) - length + 1), BLOCK):
        hashes = gram_hashes(data[start:start + BLOCK + length - 1])
        size = length - GRAM + 1
        least = _sliding(hashes, size, np.minimum)
        # A gram is chosen if it equals the largest of the minima of the strings it lies in.
        edge = np.zeros(size - 1, np.uint64)
        chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), size, np.maximum) == hashes)
        positions.append(chosen + start)
        grams.append(hashes[chosen])
    if not positions:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    found, first = np.unique(np.concatenate(positions), return_index=True)      # blocks overlap
    return found, np.concatenate(grams)[first]


def repeated_starts(contexts: np.ndarray, length: int, places: np.ndarray) -> np.ndarray:
    """For rows of aligned text, oldest first: which columns start a string that an older row has there, too.

    `contexts` is a (rows, width) array of bytes, and `places` numbers the rows
    in ascending order; rows of one number show the same place of a text and
    repeat nothing of each other.  The result has a column for every start that
    leaves `length` bytes.
    """
    rows, width = contexts.shape
    columns = np.ascontiguousarray(contexts.T)
    repeated = np.zeros((width - length + 1, rows), bool)
    order = np.arange(rows)
    common = np.zeros(rows, np.min_scalar_type(width))      # bytes that a suffix shares with the one before it
    for column in range(width - 1, -1, -1):
        before = columns[column][order]     # the byte that each suffix grows by
        moved = np.argsort(before, kind="stable")
        # Suffixes that become neighbours share the least that any two between them did, and the new byte.
        minima = [common]
        gap = np.diff(moved)
        same = before[moved[1:]] == before[moved[:-1]]
        gap = np.where(same, gap, 1)
        level = np.frexp(gap)[1] - 1
        for i in range(int(level.max(initial=0))):
            minima.append(np.minimum(minima[-1][:-(1 << i)], minima[-1][1 << i:]))
        shared = np.zeros_like(common)
        for i, table in enumerate(minima):
            at = np.flatnonzero(same & (level == i))
            end = moved[at + 1]
            shared[at + 1] = np.minimum(table[moved[at] + 1], table[end - (1 << i) + 1]) + 1
        order, common = order[moved], shared
        if column <= width - length:
            runs = np.flatnonzero(common < length)
            place = places[order]
            oldest = np.repeat(np.minimum.reduceat(place, runs), np.diff(np.append(runs, rows)))
            repeated[column, order] = place != oldest
    return repeated.T


def _anchor_rows(length: int):
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            docs, ties = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            found = [find_anchors(np.frombuffer(text.as_py(), np.uint8), length) for text in batch.column(2)]
            row = np.repeat(np.arange(len(found)), [len(positions) for positions, _ in found])
            at = np.concatenate([positions for positions, _ in found])
            gram = np.concatenate([grams for _, grams in found]).view(np.int64)
            # Two rows show that a gram repeats.  The others of this batch are known to and dealt out
            # by their place, so a gram that is in a third of all documents doesn't fill one task.
            # `times` adds up to the number of times that a gram occurs; it is 0 for these others.
            order = np.argsort(gram, kind="stable")
            times = np.ones(len(gram), np.int64)
            times[order[2:]] = gram[order[2:]] != gram[order[:-2]]
            first = np.flatnonzero(np.diff(gram[order], prepend=~gram[order[:1]]))
            times[order[first]] += np.maximum(np.diff(first, append=len(gram)) - 2, 0)
            gram = np.where(times == 0, docs[row] * 1_000_003 + at * 8_191, gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram), pa.array(times), pa.array(docs[row]), pa.array(ties[row]), pa.array(at.astype(np.int32))],
                names=["gram", "times", "doc", "tie", "at"])
    return run


def _context_rows(length: int, common: np.ndarray):
    """Text around repeated anchors, `reach` bytes before and `length` bytes from the anchor on.

    Contexts of the `common` anchors (gram hashes) come as their single strings.
    A string that holds several such anchors comes once, and `at` is its start.
    """
    reach = length - GRAM
    pad = bytes([PAD])

    def is_common(text: bytes, positions: list[int]) -> np.ndarray:
        if not len(common):
            return np.zeros(len(positions), bool)
        grams = np.frombuffer(b"".join(text[at:at + GRAM] for at in positions), np.uint8).reshape(-1, GRAM)
        return np.isin(gram_hashes(grams)[:, 0], common)

    def run(batches):
        # Documents come in order, so of equal contexts the first is the oldest of this task and
        # the rest are repeats.  However common a passage is, each task hands it on once.
        seen: set[bytes] = set()
        last = None
        for batch in batches:
            rows = []
            for doc, tie, text, positions in zip(*(c.to_pylist() for c in batch.columns)):
                if (doc, tie) == last:      # the same document again, which repeats nothing of itself
                    continue
                last = doc, tie
                padded = pad * reach + text + pad * length
                positions, known, fresh = sorted(positions), [], 0      # strings from `fresh` on were not cut out yet
                for at, cut in zip(positions, is_common(text, positions)):
                    context = padded[at:at + reach + length]
                    if context in seen:
                        known.append({"start": max(0, at - reach), "end": min(len(text), at + length)})
                    elif not cut:
                        rows.append((doc, tie, at, None, context, False))
                    else:
                        end = min(at, len(text) - length) + 1
                        for start in range(max(fresh, at - reach), end):
                            single = text[start:start + length]
                            if single in seen:
                                known.append({"start": start, "end": start + length})
                            else:
                                seen.add(single)
                                rows.append((doc, tie, start, None, single, True))
                        fresh = max(fresh, end)
                    seen.add(context)
                rows.extend((doc, tie, start, end, None, False) for start, end in merged(known))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()))],
                names=["doc", "tie", "at", "end", "context", "single"])
    return run


def _span_rows(length: int):
    reach = length - GRAM

    def places(table: pa.Table) -> np.ndarray:
        # Rows of one document may come from several tasks, each with the same places.
        key = np.stack([table[c].to_numpy() for c in ("doc", "tie", "at")])
        return np.cumsum((np.diff(key, prepend=key[:, :1]) != 0).any(axis=0))

    def run(batches):
        filled = [batch for batch in batches if batch.num_rows]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        known = table.filter(pa.compute.is_valid(table["end"])).select(["doc", "tie", "at", "end"])
        yield from known.rename_columns(["doc", "tie", "start", "end"]).to_batches()
        table = table.filter(pa.compute.is_null(table["end"])).sort_by(
            [("doc", "ascending"), ("tie", "ascending"), ("at", "ascending")])
        # Equal single strings are in one task, the oldest first.
        singles = table.filter(table["single"])
        if singles.num_rows:
            text = singles["context"].combine_chunks().dictionary_encode().indices.to_numpy()
            place = places(singles)
            first = np.unique(text, return_index=True)[1]
            again = singles.filter(pa.array(place != place[first][text]))
            yield pa.RecordBatch.from_arrays(
                [again[c].combine_chunks() for c in ("doc", "tie", "at")]
                + [pa.array(again["at"].to_numpy() + np.int32(length))], names=["doc", "tie", "start", "end"])
        table = table.filter(pa.compute.invert(table["single"]))
        if not table.num_rows:
            return
        contexts = np.frombuffer(b"".join(table["context"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
        marks = repeated_starts(contexts, length, places(table))
        starts = marks.shape[1]
        marks &= (contexts[:, :starts] != PAD) & (contexts[:, length - 1:] != PAD)
        edges = np.diff(np.pad(marks, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1]
        base = table["at"].to_numpy()[row] - reach
        yield pa.RecordBatch.from_arrays(
            [pa.array(table["doc"].to_numpy()[row]), pa.array(table["tie"].to_numpy()[row]),
             pa.array((base + first).astype(np.int32)), pa.array((base + last - 1 + length).astype(np.int32))],
            names=["doc", "tie", "start", "end"])
    return run


def _keyed(docs: DataFrame) -> DataFrame:
    """`docs` with doc and tie, which tell texts apart and order them; a missing doc_id comes last."""
    return docs.withColumns({
        "\u0001doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)),
        "\u0001tie": F.xxhash64(F.coalesce("text", F.lit("")))})


def repeated_spans(docs: DataFrame, length: int = 100, task_contexts: int = TASK_CONTEXTS,
                   common_from: int = COMMON) -> DataFrame:
    """One row (doc, tie, spans) per text with repeats; spans are (start, end) in bytes and may overlap.

    About task_contexts contexts are compared in one task.  Anchors that occur
    more than common_from times are cut up, all of them.  The program that
    runs the job holds their hashes: 8 bytes for every common_from anchors of the
    corpus at most.
    """
    texts = _keyed(docs).filter(F.octet_length("text") >= length).select(
        F.col("\u0001doc").alias("doc"), F.col("\u0001tie").alias("tie"), F.col("text").cast("binary").alias("text"))
    anchors = texts.mapInArrow(_anchor_rows(length), "gram bigint, times bigint, doc bigint, tie bigint, at int")
    found = anchors.withColumn("n", F.sum("times").over(Window.partitionBy("gram"))).filter("times = 0 or n > 1")
    positions = staged(found.groupBy("doc", "tie").agg(
        F.collect_set("at").alias("positions"),
        F.collect_set(F.when(F.col("n") > common_from, F.struct("gram", "n"))).alias("common")), "anchors")
    count = positions.agg(F.sum(F.size("positions"))).first()[0] or 0
    common = positions.select(F.inline("common")).distinct().toArrow()
    around = texts.join(positions, ["doc", "tie"]).select("doc", "tie", "text", "positions").sortWithinPartitions(
        "doc", "tie").mapInArrow(_context_rows(length, common["gram"].to_numpy().view(np.uint64)),
                                 "doc bigint, tie bigint, at int, end int, context binary, single boolean")
    # Spans that are known already go along with any of the tasks.
    key = F.when(F.col("context").isNull(), F.xxhash64("doc", "at")).when(F.col("single"), F.xxhash64("context")).otherwise(
        F.xxhash64(F.substring("context", length - GRAM + 1, GRAM)))
    strings = (length - GRAM + 1) * int(common["n"].to_numpy().sum())
    spans = around.repartition((count + strings) // task_contexts + 1, key).mapInArrow(
        _span_rows(length), "doc bigint, tie bigint, start int, end int")
    return staged(spans.groupBy("doc", "tie").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans")


def merged(spans: list[dict]) -> list[list[int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def without_repeats(docs: DataFrame, length: int = 100, keep: list[str] | None = None,
                    as_text: bool = False) -> DataFrame:
    """`keep` columns (all but text by default) plus removed, the cut spans, and kept, the bytes left.

    A null text counts as empty; texts shorter than `length` bytes are kept
    whole.  Rows that repeat both doc_id and text are one document and share a
    result, as do equal texts without a doc_id; different texts of one doc_id are
    ordered by a hash.  A cut may begin or end within a character; as_text makes
    kept a string, without the characters that were cut in part.  Columns named
    removed or kept are replaced.
    """
    kept = [c for c in (keep or docs.columns) if c not in ("text", "removed", "kept")]
    spans = repeated_spans(docs, length)
    keyed = _keyed(docs)
    joined = keyed.join(spans, (keyed["\u0001doc"] == spans.doc) & (keyed["\u0001tie"] == spans.tie), "left").select(
        *[keyed[c] for c in kept], F.coalesce("text", F.lit("")).cast("binary").alias("\u0001text"), "spans")

    def cut(batches):
        for batch in batches:
            removed, left = [], []
            for text, found in zip(batch.column(len(kept)).to_pylist(), batch.column(len(kept) + 1).to_pylist()):
                gone, pieces, at = merged(found), [], 0
                for start, end in gone:
                    pieces.append(text[at:start])
                    at = end
                removed.append([{"start": s, "end": e} for s, e in gone])
                rest = b"".join(pieces) + text[at:]
                left.append(rest.decode(errors="ignore") if as_text else rest)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(kept))]
                + [pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                   pa.array(left)], names=[*kept, "removed", "kept"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in joined.select(*kept).schema)
    return joined.mapInArrow(cut, f"{fields}removed array<struct<start:int,end:int>>, kept {'string' if as_text else 'binary'}")
