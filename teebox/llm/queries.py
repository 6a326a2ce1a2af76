"""Jobs of (spark, folder) over the corpus tables of a folder, one Parquet table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.llm import (byte_bpe, cap_filters, decontaminate, html_text, lexical, secret_scan, simhash, substrings, token_files, toxicity,
                        warc)
from teebox.sources.tables import read_table
from teebox.staging import new_folder


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; each document is a repository and its source the owner."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and tell what each page's record holds."""
    path = new_folder(spark, "archives")
    warc.write_archive(read_table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")
    records = warc.read_archive(spark, f"{path}/part-*", with_payload=False).where("fault IS NULL")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, laid out as plain text."""
    return html_text.add_visible_text(read_table(spark, folder, "pages")).select("page_id", "url", "text")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: cosine of 0.93 or more within one label."""
    return cap_filters.vector_groups(read_table(spark, folder, "embeddings"), similarity=0.93)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that passages of 35 words or more repeat, and a digest of the words that are left."""
    cut = substrings.drop_repeated_passages(read_table(spark, folder, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = simhash.simhash_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it holds, with the place and the edits."""
    docs, benchmark = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    found = docs.select("doc_id", decontaminate.passage_matches(benchmark, F.col("text")).alias("found"))
    return found.select("doc_id", F.inline("found"))


def in_fold(id_col: str, fold: int = 0, folds: int = 5):
    """Whether the checksum of the id's decimal text falls in one of ``folds`` parts."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending spans of every document; labels of one fifth of the ids are held out."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    field = toxicity.train_tagger(docs, labels.where(~in_fold("doc_id")))
    scored = toxicity.add_toxicity(docs.select("doc_id", "text"), field)
    return scored.select("doc_id", in_fold("doc_id").alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("toxicity.starts").alias("starts"), F.col("toxicity.ends").alias("ends"))


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the token ids, and digest of what they decode to, for every document."""
    ranks = byte_bpe.rank_file(tokenizer_dir)
    coded = byte_bpe.encode_texts(docs.select("doc_id", "text"), ranks, decoded="decoded")
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of every document as counts and digests, decoded again."""
    return token_digests(read_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files, look all documents up again, and tell where each stands and what it holds."""
    docs, path = read_table(spark, folder, "documents"), new_folder(spark, "token-files")
    token_files.write_token_files(docs, path, token_files.tokenizer_file(), end_id=2)
    copies = docs.groupBy("doc_id").count().select("doc_id", F.explode(F.expr("sequence(0L, count - 1)")).alias("copy"))
    return token_files.read_documents(spark, path, copies).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that share most with each benchmark item by their words."""
    return lexical.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=10)
