"""Document fingerprints by one-permutation MinHash, in DataFrame expressions only.

Every shingle is hashed once.  The top bits of the hash name a bin, and each
bin keeps its smallest hash.  Empty bins borrow from bins chosen by a universal
hash of their own (optimal densification).  Of each bin only the low bits are
stored; the share of equal bins, corrected for chance, estimates the Jaccard
similarity of two texts' shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_BITS = 8
BINS = 1 << BIN_BITS
STORED_BITS = 4
PER_LONG = 64 // STORED_BITS
_VALUE_MASK = (1 << (64 - BIN_BITS)) - 1


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def with_minhash(docs: DataFrame, text: str, name: str, shingle_words: int = 5) -> DataFrame:
    """`docs` plus the column `name`: the fingerprint of the column `text` as 16 longs.

    Words are runs of anything but ASCII white space.  A text of fewer words
    than a shingle is one shingle; null, empty and blank texts have no shingle
    and share one fingerprint.  A column called `name` is replaced.
    """
    columns = [c for c in docs.columns if c != name]
    words, hashes, bins = "\u0001words", "\u0001hashes", "\u0001bins"
    word_list = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    step = docs.select(*columns, F.transform(word_list, lambda w: F.xxhash64(w)).alias(words))

    shingle = lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(shingle_words)])
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
    # One largest value for every bin stands for "empty", so that each bin has an entry once sorted.
    empty = F.array(*[F.lit(_signed((b << (64 - BIN_BITS)) | _VALUE_MASK)) for b in range(BINS)])
    step = step.select(*columns, F.sort_array(F.concat(F.when(
        F.size(words) > 0, F.transform(starts, shingle)).otherwise(F.array().cast("array<bigint>")), empty)).alias(hashes))

    bin_of = lambda h: F.shiftrightunsigned(h, 64 - BIN_BITS)
    step = step.select(*columns, F.filter(hashes, lambda h, i: (i == 0) | (
        bin_of(h) != bin_of(F.get(F.col(hashes), i - 1)))).alias(bins))

    filled = lambda h: F.when(h.bitwiseAND(F.lit(_VALUE_MASK)) != _VALUE_MASK, h)

    def borrowed(i: Column, tries: int) -> Column:
        # start + t * stride with an odd stride visits every bin, in an order of bin i's own.
        own = F.xxhash64(i)
        start, stride = own.bitwiseAND(F.lit(BINS - 1)), F.shiftrightunsigned(own, 32).bitwiseOR(F.lit(1))
        at = lambda t: (start + (stride.bitwiseAND(F.lit(BINS - 1))) * t).bitwiseAND(F.lit(BINS - 1)).cast("int")
        return F.aggregate(F.sequence(F.lit(0), F.lit(tries - 1)), F.lit(None).cast("bigint"),
                           lambda found, t: F.coalesce(found, filled(F.get(F.col(bins), at(t)))))

    # A borrowed hash is hashed anew with the bin, or texts of few shingles would agree in all bins or in none.
    step = step.select(*columns, F.transform(bins, lambda h, i: F.coalesce(
        filled(h), F.xxhash64(F.coalesce(borrowed(i, 8), borrowed(i, BINS), h), i))).alias(hashes))
    low = lambda i: F.get(F.col(hashes), i).bitwiseAND(F.lit((1 << STORED_BITS) - 1))
    packed = []
    for group in range(BINS // PER_LONG):
        value = low(F.lit(group * PER_LONG))
        for k in range(1, PER_LONG):
            value = value.bitwiseOR(F.shiftleft(low(F.lit(group * PER_LONG + k)), STORED_BITS * k))
        packed.append(value)
    return step.select(*columns, F.array(*packed).alias(name))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity (0 to 1) of two fingerprint columns.

    Different hashes agree in their stored bits by chance once in 2^STORED_BITS
    times; the estimate is corrected for that.
    """
    differing = F.lit(0)
    for i in range(BINS // PER_LONG):
        x = F.get(F.col(a), F.lit(i)).bitwiseXOR(F.get(F.col(b), F.lit(i)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))
        differing = differing + F.bit_count(x)
    chance = 2.0 ** -STORED_BITS
    return F.greatest(F.lit(0.0), (1 - differing / BINS - chance) / (1 - chance))


def as_text(fingerprint: str) -> Column:
    """A fingerprint column in hexadecimal."""
    return F.lower(F.concat(*[F.lpad(F.hex(F.get(F.col(fingerprint), F.lit(i))), 16, "0") for i in range(BINS // PER_LONG)]))
