"""Ranks documents for stated queries by the words they share, without an index of the documents.

All terms of the queries go into one Aho-Corasick automaton, each between two boundary
signs, so that it matches whole words only. One scan of the documents with it counts how
often each holds each term; term numbers then lead to the queries that ask for them.

Terms are runs of ASCII letters, digits and characters beyond ASCII; only A to Z are
lower-cased. A term's weight falls with the documents that hold it, and its part of a
score levels off with its count and shrinks in long documents. All of it is counted in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teebox.llm.batches import bound_batches
from teebox.staging import staged

#: Terms of queries, with repeats, that one scan looks for; more queries take more scans.
BLOCK_TERMS = 20_000
#: Cells of the table of terms and documents that is scored at once.
SCORED_CELLS = 5_000_000
#: Each byte of UTF-8 as it stands in a term, or a space where no term has it.
_FOLDED = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8; null has none."""
    return (text or "").encode().translate(_FOLDED).split()


class QueryBlock:
    """The queries of one scan: their numbers, and the numbers of all their terms one after the other."""

    def __init__(self, queries: list[tuple[int, list[bytes]]]):
        self.queries = np.array([number for number, _ in queries])
        self.terms = {term: k for k, term in enumerate(dict.fromkeys(t for _, found in queries for t in found))}
        self.asked = np.array([self.terms[t] for _, found in queries for t in found])
        self.starts = np.cumsum([0] + [len(found) for _, found in queries])[:-1]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, k in self.terms.items():
            found.add_word(f" {term.decode('latin-1')} ", k)  # one character for each byte
        found.make_automaton()
        return found


def query_blocks(texts: list[str | None]) -> Iterator[QueryBlock]:
    """Queries that have terms, in blocks of about ``BLOCK_TERMS`` terms."""
    block, size = [], 0
    for number, text in enumerate(texts):
        if found := terms(text):
            block.append((number, found))
            size += len(found)
        if size >= BLOCK_TERMS:
            yield QueryBlock(block)
            block, size = [], 0
    if block:
        yield QueryBlock(block)


def term_counts(docs: DataFrame, block: QueryBlock) -> DataFrame:
    """For each document (``id``, ``text``) the number of its terms, and those of the block with their counts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, number = block.automaton(), itemgetter(1)
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"].to_pylist():
                folded = (text or "").encode().translate(_FOLDED)
                sizes.append(len(folded.split()))
                found.append(Counter(map(number, automaton.iter(f" {folded.decode('latin-1')} "))))
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array([v for c in found for v in part(c)], pa.int32()))
                     for part in (Counter.keys, Counter.values)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), *lists], ["id", "n_terms", "terms", "counts"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(scan, f"id {kind}, n_terms bigint, terms array<int>, counts array<int>")


def _best_of_block(docs: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    """The ``k`` best documents of each part of the table for each query of the block."""
    counted = staged(term_counts(docs, block), "term-counts")
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    weights = np.zeros(len(block.terms), np.int64)
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
    step = max(1, SCORED_CELLS // len(block.asked))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(block.queries), k), np.int64)
        ids, kind = np.full(best.shape, None), None
        for batch in (part.slice(at, step) for part in batches for at in range(0, part.num_rows, step)):
            kind = batch["id"].type
            doc = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
            term, count = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            length = np.array([25 + 75 * n * n_docs // n_terms for n in batch["n_terms"].to_pylist()])
            parts = np.zeros((len(weights), batch.num_rows), np.int64)
            parts[term, doc] = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[doc]))
            scores = np.add.reduceat(parts[block.asked], block.starts, axis=0)
            # documents come in the order of their ids, so an equal score never displaces an earlier one
            better = np.flatnonzero(scores.max(axis=1) > best[:, -1])
            both = np.concatenate([best[better], scores[better]], axis=1)
            new = np.empty(batch.num_rows, object)
            new[:] = batch["id"].to_pylist()
            held = np.concatenate([ids[better], np.broadcast_to(new, (len(better), len(new)))], axis=1)
            first = np.argsort(-both, axis=1, kind="stable")[:, :k]
            best[better], ids[better] = np.take_along_axis(both, first, 1), np.take_along_axis(held, first, 1)
        query, place = np.nonzero(best)
        if len(query):
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.queries[query], pa.int32()), pa.array(ids[query, place].tolist(), kind), pa.array(best[query, place])],
                ["query", "id", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    in_order = counted.where("size(terms) > 0").sortWithinPartitions(F.col("id").asc_nulls_last())
    return in_order.mapInArrow(score, f"query int, id {kind}, score bigint")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: query id, rank from 1, document id and score.

    Equal scores stand in ascending order of document ids, null ids last. Each row of
    ``queries`` is a query of its own, also where ids repeat; those without terms find
    nothing. The queries pass through the driver, as the stated set that the documents are held against.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).toArrow()
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = [_best_of_block(rows, block, k) for block in query_blocks(asked["text"].to_pylist())]
    best = reduce(DataFrame.unionByName, found, spark.createDataFrame([], f"query int, id {kind}, score bigint"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame(asked.select(["id"]).append_column("query", pa.array(range(asked.num_rows), pa.int32())))
    names = names.withColumnRenamed("id", "_name")
    return top.join(names, "query").select(F.col("_name").alias(query_id), "rank", F.col("id").alias(id_col), "score")
