"""Jobs over a corpus folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm import (
    divergence, infilling, languages, mixing, packing, repeats, resampling, simhash, token_counts, toxicity, url_rules, warc,
)
from cohortforge.llm.columns import with_text_columns
from cohortforge.session import new_run_dir
from cohortforge.sources.tables import read_table

#: Rules of the URL list: host, start of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 1

#: Weights of the training mixture; sources and domains weigh the same.
MIXTURE_WEIGHTS = {"lang": {"en": 6.0, "fr": 1.5, "de": 1.5, "es": 1.0}}


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Whether a document is kept out of training: its id has a CRC32 divisible by 5."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model trained on four fifths of the labels.

    Documents whose id has a CRC32 divisible by 5 are held out of training, so
    their rows show the accuracy on unseen texts.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = is_held_out()
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, through a cache that starts empty."""
    return token_counts.count_tokens(
        read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), new_run_dir(spark, "token-cache"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL list on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules, ["page_id"])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and quality verdict of every document."""
    return divergence.judge_quality(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                          SPECIAL_TOKENS, END_OF_DOCUMENT, ["doc_id"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_counts_for_packing(docs: DataFrame, keep: list[str]) -> DataFrame:
    """`keep` columns plus tokens, the number of ids that packing makes of each text."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()

    def make():
        encode = packing.load_encoder(ranks, SPECIAL_TOKENS)
        return lambda texts: ([len(encode(t)) + 1 for t in texts],)

    return with_text_columns(docs, make, "tokens bigint", keep)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """`docs` drawn to the target weights, as many tokens as they have.

    The tables name no domains, so a hash deals sources to three.
    """
    levels = {"domain": F.concat(F.lit("domain"), F.crc32("source") % 3), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(docs, levels, MIXTURE_WEIGHTS, share=1.0, count_tokens=token_counts_for_packing)


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for the target mixture, one row for each draw."""
    return mixed_documents(read_table(spark, folder, "documents")).select("doc_id", "epoch", "lang", "source")


def page_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as a WARC archive that stores equal payloads once, and the index read back from it.

    Payloads of 1000 bytes or more that several pages share are stored with the
    page of the largest id; the others are revisit records that refer to it.
    Digests of stored payloads are computed from the bytes read.
    """
    path = new_run_dir(spark, "archive")
    pages = read_table(spark, folder, "pages").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("target_uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"), "page_id")
    warc.write_archive(warc.with_revisits(pages, order_by="page_id", min_bytes=1000).drop("page_id"), path)
    page_id = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1)
    number = lambda c: F.when(page_id(c) != "", page_id(c).cast("bigint"))
    stored = warc.read_archive(spark, path).filter("record_type = 'response'")
    revisits = warc.read_archive(spark, path, payload=False).filter("record_type = 'revisit'")
    return stored.select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", F.lit(None).cast("bigint").alias("refers_to")
    ).unionAll(revisits.select(number("record_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes or more that occur earlier are cut."""
    cut = repeats.without_repeats(read_table(spark, folder, "documents"), length=100, keep=["doc_id"])
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents rearranged for filling in the middle, with digests of the new and the rebuilt text."""
    texts = infilling.fill_in_middle(read_table(spark, folder, "documents"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of every document, learnt from four fifths of those whose language is known."""
    docs = read_table(spark, folder, "documents")
    found = languages.identify_languages(docs, languages.fit_languages(docs.filter(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "languages")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
