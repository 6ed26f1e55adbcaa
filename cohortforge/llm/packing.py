"""Packing documents into training sequences by powers of two.

A document's token ids are cut into full sequences and then into pieces whose
lengths are the binary digits of the rest: 2900 ids become 2048 + 512 + 256 +
64 + 16 + 4.  Every piece is a sequence of its own.  Batches are drawn from one
bucket, that is from sequences of one length, so nothing is padded and no
sequence holds parts of two documents.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.columns import with_text_columns

#: How byte-level BPE cuts a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Runs of Unicode white space that are encoded apart, as the pattern can't look past a million of them.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


def load_encoder(ranks: bytes, special: dict[str, int]):
    """A function from a text to its ids (uint32), from a file of base64 tokens and ranks.

    Special tokens are recognised where their strings occur in a text.
    """
    import tiktoken
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    texts = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=special)
    spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={})
    known = set(special)

    def encode(text: bytes) -> np.ndarray:
        text, start, parts = text.decode(), 0, []
        for run in LONG_SPACE.finditer(text):
            # The last space of a run belongs to what follows, unless that is a special token or nothing.
            alone = run.end() == len(text) or text.startswith(tuple(known), run.end())
            end = run.end() if alone else run.end() - 1
            parts += [texts.encode_to_numpy(text[start:run.start()], allowed_special=known), spaces.encode_to_numpy(text[run.start():end])]
            start = end
        return np.concatenate([*parts, texts.encode_to_numpy(text[start:], allowed_special=known)])

    return encode


def piece_lengths(tokens: int, sequence_length: int) -> list[int]:
    """Full sequences, then the powers of two that add up to the rest."""
    full, rest = divmod(tokens, sequence_length)
    return [sequence_length] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, ranks_path: str, special: dict[str, int], end_id: int, keep: list[str],
         sequence_length: int = 2048) -> DataFrame:
    """One row per sequence: `keep` columns, start, length, ids, doc_tokens, sequence_id, offset.

    A document's ids are those of its text followed by end_id, so null and
    empty texts give one sequence of one id.  start is the number of the
    document's ids before the piece, ids are little-endian unsigned 32-bit
    numbers, doc_tokens counts all ids of the document.  offset is 0, as each
    piece begins its own sequence.  sequence_length must be a power of two.
    Repeated rows are packed as often as they occur; kept columns with the
    names of results are replaced.
    """
    if sequence_length & (sequence_length - 1):
        raise ValueError("sequence_length must be a power of two")
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def make():
        encode = load_encoder(ranks, special)

        def apply(texts):
            pieces = []
            for text in texts:
                ids = np.append(encode(text), end_id).astype("<u4")
                data, start, out = ids.tobytes(), 0, []
                for length in piece_lengths(len(ids), sequence_length):
                    out.append({"start": start, "ids": data[4 * start:4 * (start + length)]})
                    start += length
                pieces.append(out)
            return pa.array(pieces, pa.list_(pa.struct([("start", pa.int64()), ("ids", pa.binary())]))),
        return apply

    results = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kept = [c for c in keep if c not in results]
    length = (F.octet_length("piece.ids") / 4).cast("bigint")
    pieces = with_text_columns(docs, make, "`\u0001pieces` array<struct<start:bigint,ids:binary>>", kept)
    last = F.element_at("\u0001pieces", -1)
    total = last["start"] + (F.octet_length(last["ids"]) / 4).cast("bigint")
    return pieces.select(*kept, total.alias("doc_tokens"), F.explode("\u0001pieces").alias("piece")).select(
        *kept, "piece.start", length.alias("length"), "piece.ids", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with one folder per length, from which batches are drawn."""
    sequences.write.partitionBy("length").parquet(path)
