"""Fill-in-the-middle training texts: a document cut in three, with its middle moved to the end.

The cuts fall between words, at random ranks.  A skip list over the words finds
them: every lane joins `FANOUT` nodes of the lane below and carries how many
words and how many code points they span, so going down the lanes by
accumulated widths reaches the code point of a word rank in a few steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.columns import with_text_columns

FANOUT = 16
DIGEST_DIGITS = 64


@dataclass(frozen=True)
class Markers:
    """Strings that announce the three parts of a rearranged text."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


class WordSkipList:
    """The words of a UTF-8 text by rank, each with the white space before it.

    White space at the end of a text is a word of its own.
    """

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1 if len(data) else np.empty(0, np.int64)
        if len(data) and space[-1]:
            ends = np.append(ends, len(data))
        self.words = len(ends)
        self.lanes = []
        if self.words:
            first_bytes = ((data & 0xC0) != 0x80).view(np.uint8)
            points = np.add.reduceat(first_bytes, np.append(0, ends[:-1]), dtype=np.int64)
            self.lanes.append((np.ones(self.words, np.int64), points))
            while len(self.lanes[-1][0]) > FANOUT:
                joined = np.arange(0, len(self.lanes[-1][0]), FANOUT)
                self.lanes.append(tuple(np.add.reduceat(widths, joined) for widths in self.lanes[-1]))

    def code_points_before(self, rank: int) -> int:
        """Code points of the first `rank` words."""
        node = words = points = 0
        for word_widths, point_widths in reversed(self.lanes):
            node *= FANOUT
            while node < len(word_widths) and words + word_widths[node] <= rank:
                words += int(word_widths[node])
                points += int(point_widths[node])
                node += 1
        return points


def rearranged(text: bytes, digest: bytes, infilling_percent: int, suffix_first_percent: int, markers: Markers) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one text.

    The hexadecimal `digest` gives four numbers of eight digits: the two ranks
    to cut at, whether to cut at all, and the order of the parts.
    """
    cut_a, cut_b, choice, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    words, whole = WordSkipList(text), text.decode()
    n = words.words
    if not whole or any(m in whole for m in markers.all()) or choice % 100 >= infilling_percent:
        return n, "plain", None, None, whole
    start, end = (words.code_points_before(r) for r in sorted((cut_a % (n + 1), cut_b % (n + 1))))
    prefix, middle, suffix = markers.prefix + whole[:start], markers.middle + whole[start:end], markers.suffix + whole[end:]
    if order % 100 < suffix_first_percent:
        return n, "spm", start, end - start, suffix + prefix + middle
    return n, "psm", start, end - start, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, seed: int = 42, infilling_percent: int = 50, suffix_first_percent: int = 80,
                   markers: Markers = Markers(), keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """`keep` columns plus n (words), form, prefix_chars, middle_chars and output for every row of `docs`.

    form is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain
    for a text that stays as it is: the share that isn't drawn, empty and null
    texts, and texts that hold a marker, which could not be rebuilt.  The draw
    depends on seed and doc_id alone, so rows that repeat an id (or have none)
    are drawn alike.  Kept columns with the names of results are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    source = docs.withColumn("\u0001drawn", F.concat(digest, F.coalesce("text", F.lit(""))))

    def make():
        return lambda values: list(zip(*(
            rearranged(v[DIGEST_DIGITS:], v[:DIGEST_DIGITS], infilling_percent, suffix_first_percent, markers) for v in values)))

    return with_text_columns(source, make, "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string",
                             keep, text="\u0001drawn")


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join(f"\\Q{m}\\E" for m in markers.all()), -1)
    in_order = lambda *places: F.concat(*[F.get(parts, F.lit(i)) for i in places])
    return F.when(form == "psm", in_order(1, 3, 2)).when(form == "spm", in_order(2, 3, 1)).otherwise(output)
