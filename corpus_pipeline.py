"""Turns a folder's raw documents into tokens of clean ones.

Each stage takes (spark, docs, folder) and returns a DataFrame; it is written to the
shared work folder, and the next stage reads what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.llm import decontaminate, secret_scan, simhash, toxicity
from teebox.llm.queries import token_digests
from teebox.sources.tables import read_table
from teebox.staging import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the tagger trained on the folder's labels doesn't find toxic."""
    field = toxicity.train_tagger(docs, read_table(spark, folder, "labels"))
    return toxicity.add_toxicity(docs, field, out="_toxicity").where("_toxicity.score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each SimHash group: three-word shingles, two bits at most."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = decontaminate.passage_matches(read_table(spark, folder, "benchmark"), F.col("text"))
    return docs.where(F.size(found) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets that look live masked and their lengths counted anew."""
    masked = secret_scan.mask_live_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of the documents that are left."""
    return token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
