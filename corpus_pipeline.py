"""From raw documents to training sequences: the stages of a corpus release.

Every stage is a function of (spark, docs, sf_dir).  Its result is written as a
Parquet table in the shared scratch folder and read again as the next stage's
`docs`, so a failed stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm import jobs, packing, repeats, simhash, toxicity
from cohortforge.llm.columns import staged
from cohortforge.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below 0.5, unchanged."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    # Whole rows travel in one column, so no name can clash with the score's.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return toxicity.score_toxicity(rows, model, ["row"]).filter("score < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are at most 3 bits apart."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 100 bytes or more that occur earlier.

    A document that repeats others altogether stays as an empty text.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    cut = repeats.without_repeats(rows, length=100, keep=["row"], as_text=True)
    new = {"text": F.when(F.col("row.text").isNotNull(), F.col("kept")),
           "n_chars": F.when(F.size("removed") > 0, F.char_length("kept").cast("bigint")).otherwise(F.col("row.n_chars"))}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the target weights; one that is drawn twice has two rows."""
    # The mixture numbers its draws in a column epoch; one that the documents have themselves is kept aside.
    mixed = jobs.mixed_documents(docs.withColumnRenamed("epoch", "own epoch"))
    return mixed.drop("epoch").withColumnRenamed("own epoch", "epoch").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, each from one document."""
    return packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"), jobs.SPECIAL_TOKENS, jobs.END_OF_DOCUMENT,
                        ["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
