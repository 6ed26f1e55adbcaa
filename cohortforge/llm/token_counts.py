"""Token counts with a cache keyed by content and tokenizer digests.

Counting tokens is expensive and corpora repeat themselves, within one release
and between releases.  The cache is a table of (tokenizer, digest, n_tokens); a
text is only encoded if its digest is not yet stored for this very tokenizer
file, and then once however often it occurs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.llm.columns import staged, with_text_columns

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def load_counter(model: bytes, kind: str):
    """A function from a list of UTF-8 texts to their token counts.

    kind is the file's suffix: "model" for sentencepiece, "json" for
    tokenizers.  No begin, end or other special tokens are added.
    """
    if kind == "model":
        import sentencepiece
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(encoder.encode(t.decode())) for t in texts]
    if kind == "json":
        from tokenizers import Tokenizer
        encoder = Tokenizer.from_buffer(model)
        encoder.no_truncation()
        encoder.no_padding()
        return lambda texts: [len(encoder.encode(t.decode(), add_special_tokens=False).ids) for t in texts]
    raise ValueError(f"no tokenizer library for *.{kind}")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, max_tokens: int = 4096) -> DataFrame:
    """One row (doc_id, n_bytes, n_tokens, over_limit) per row of `docs`.

    New counts are appended to the Parquet table at `cache_path`, which is
    created if absent; run one job at a time on a cache.  The normalised
    content is the text itself with null read as empty, for the tokenizers keep
    case and white space.  Repeated rows give repeated results, a null doc_id
    stays null.  over_limit tells whether a text exceeds max_tokens.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        model = file.read()
    kind, version = tokenizer_path.rpartition(".")[2], hashlib.sha256(model).hexdigest()
    # Appending nothing creates the table if it is absent.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).filter(F.col("tokenizer") == version)

    content = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    rows = staged(docs.select("doc_id", F.octet_length(content).cast("bigint").alias("n_bytes"), digest), "digests")
    # Each missing text is fetched by one of its documents, so only ids and digests are compared.
    misses = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).join(cache, "digest", "left_anti")
    texts = docs.select("doc_id", content.alias("text"), digest).join(
        misses.select(F.col("doc_id").alias("of"), F.col("digest").alias("missing")).hint("shuffle_hash"),
        F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("missing")), "left_semi")
    counted = with_text_columns(
        texts, lambda: (lambda count: lambda batch: (count(batch),))(load_counter(model, kind)),
        "n_tokens bigint", ["digest"])
    counted.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens")).select(
        F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)

    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).filter(F.col("tokenizer") == version)
    # A run that was cut off and repeated may have stored a digest twice.
    known = stored.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return rows.join(known, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))
