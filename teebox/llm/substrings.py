"""Passages that occur more than once in a corpus, found level by level at doubling lengths.

A window of words can only repeat if every shorter window inside it repeats. So
short windows are counted first; windows around those that repeat are looked at with
about twice the length, and so on up to the length asked for. At each shorter length
a window is represented by the one inside it with the smallest hash: equal windows
choose alike, and one word in ten or so is enough to stand for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teebox.llm.batches import bound_batches
from teebox.llm.words import run_hashes, window_hashes, word_bounds, word_hashes
from teebox.staging import staged

#: The search starts at a length of at most so many words.
SHORTEST = 20


def level_lengths(window: int) -> list[int]:
    """Window lengths from the shortest to ``window``, each at most twice the one before."""
    lengths = [window]
    while lengths[0] > SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _pack(text: str | None) -> bytes:
    return zstandard.compress((text or "").encode(), 1)


def _hashes_of(data: bytes) -> np.ndarray:
    data = np.frombuffer(data, np.uint8)
    return word_hashes(data, *word_bounds(data))


def _standing_for(words: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of ``length`` words, and which of them stands for each window of ``window`` words."""
    short = window_hashes(words, length)
    if len(words) < window:
        return short, np.zeros(0, np.int64)
    inside = sliding_window_view(short, window - length + 1)
    return short, np.arange(len(inside)) + inside.argmin(axis=1)


def _representatives(length: int, window: int, before: int | None):
    """Emit the windows of ``length`` words that stand for those of ``window`` words.

    After a first level, only windows count whose representative of ``before`` words repeats.
    """

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, places, hashes = [], [], []
            for k, packed in enumerate(batch["packed"]):
                repeated = batch["repeated"].iloc[k] if before else ()
                if repeated is None:
                    continue
                words = _hashes_of(zstandard.decompress(packed))
                short, standing = _standing_for(words, length, window)
                if before:
                    standing = standing[np.isin(_standing_for(words, before, window)[1], repeated)]
                chosen = np.unique(standing)
                rows.append(np.full(len(chosen), k))
                places.append(chosen)
                hashes.append(short[chosen].view(np.int64))
            if rows:
                yield pd.DataFrame({"id": batch["id"].to_numpy()[np.concatenate(rows)],
                                    "place": np.concatenate(places).astype(np.int32), "hash": np.concatenate(hashes)})

    return emit


def _runs(length: int, window: int):
    """Emit the windows that are left, neighbours with one representative as one run.

    Equal windows have equal representatives, so they meet under its hash; ``content``
    is a hash of all words of the run.
    """

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owners, columns = [], []
            for id_, packed, repeated in zip(batch["id"], batch["packed"], batch["repeated"]):
                if repeated is None:
                    continue
                words = _hashes_of(zstandard.decompress(packed))
                short, standing = _standing_for(words, length, window)
                held = np.zeros(len(short), bool)
                held[repeated[repeated < len(short)]] = True  # rows that share an id share places
                left = held[standing]
                new = left & np.concatenate([[True], (np.diff(standing) != 0) | ~left[:-1]])[:len(left)]
                first = np.flatnonzero(new)
                if not len(first):
                    continue
                last = np.flatnonzero(left & np.concatenate([new[1:] | ~left[1:], [True]]))
                whole = window_hashes(words, window).view(np.int64)
                owners.append(np.full(len(first), id_))
                columns.append((first, last - first + 1, short[standing[first]], run_hashes(words, first, last + window),
                                [whole[a:b] for a, b in zip(first.tolist(), (last + 1).tolist())]))
            if owners:
                place, n, hash_, content, windows = zip(*columns)
                joined = lambda x, kind: np.concatenate(x).view(np.int64).astype(kind)
                yield pd.DataFrame({"id": np.concatenate(owners), "place": joined(place, np.int32), "n": joined(n, np.int32),
                                    "hash": joined(hash_, np.int64), "content": joined(content, np.int64),
                                    "windows": list(chain.from_iterable(windows))})

    return emit


def _repeated_runs(packed: DataFrame, window: int) -> DataFrame:
    """(id, runs) for the texts that hold a repeated window; a run (place, n) is n windows from word ``place`` on."""
    kind = packed.schema["id"].dataType.simpleString()
    lengths = level_lengths(window)
    before, marked = None, packed
    for length in lengths[:-1] or lengths:
        found = staged(marked.mapInPandas(_representatives(length, window, before), f"id {kind}, place int, hash bigint"),
                       "windows")
        # a table of its own, so that the join can split the rows of a very common window
        twice = staged(found.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeated-hashes")
        places = staged(found.join(twice, "hash", "left_semi").groupBy("id").agg(
            F.collect_list("place").alias("repeated")), "repeated")
        marked, before = packed.join(places, "id", "left"), length
    runs = marked.mapInPandas(_runs(before, window), f"id {kind}, place int, n int, hash bigint, content bigint, "
                                                     "windows array<bigint>")
    # copies have equal runs; only where runs under one hash differ are they compared window by window
    kinds = staged(runs.groupBy("hash", "content").agg(F.count(F.lit(1)).alias("copies"),
                                                       F.first("windows").alias("windows")), "run-kinds")
    mixed = kinds.groupBy("hash").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("hash")
    single = kinds.join(mixed, "hash", "left_semi").select("hash", "content", "copies", F.posexplode("windows").alias("k", "one"))
    shared = single.groupBy("hash", "one").agg(F.sum("copies").alias("n")).where("n > 1").select("hash", "one")
    partly = (single.where("copies = 1").join(shared, ["hash", "one"], "left_semi")
              .groupBy("hash", "content").agg(F.collect_list("k").alias("steps")))
    entire = kinds.where("copies > 1").select("hash", "content", F.lit(None).cast("array<int>").alias("steps"))
    known = staged(entire.unionByName(partly), "repeated-runs")
    pieces = F.when(F.col("steps").isNull(), F.array(F.struct("place", "n"))).otherwise(
        F.transform("steps", lambda k: F.struct((F.col("place") + k).alias("place"), F.lit(1).alias("n"))))
    return runs.select("id", "place", "n", "hash", "content").join(known, ["hash", "content"]).select(
        "id", F.explode(pieces).alias("run")).groupBy("id").agg(F.collect_list("run").alias("runs"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """(id, n_words, n_removed, kept): each text without the words that a repeated window of ``window`` words covers.

    Words are runs of characters other than ASCII white space; ``kept`` joins those
    left with one space. Repeats are judged on the input, within a text as well as
    between texts. Null texts have no words. Texts without an id are kept whole and
    don't count as repeats. Ids should be distinct: rows that share one also share the
    places at which words are removed.
    """
    bound_batches(docs.sparkSession)
    pack = F.pandas_udf(lambda texts: pd.Series([_pack(t) for t in texts]), "binary")
    # texts travel compressed
    packed = docs.select(F.col(id_col).alias("id"), pack(F.col(text_col)).alias("packed"))
    runs = _repeated_runs(packed.where(F.col("id").isNotNull()), window)

    @F.pandas_udf("n_words bigint, n_removed bigint, kept string")
    def cut(texts: pd.Series, places: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = []
        for data, starts, n in zip(texts, places, counts):
            words = zstandard.decompress(data).split()
            total = len(words)
            if starts is not None:
                edge = np.zeros(total + 1, np.int64)
                np.add.at(edge, np.minimum(starts, total), 1)
                np.add.at(edge, np.minimum(starts + n + (window - 1), total), -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            rows.append((total, total - len(words), b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return packed.join(runs, "id", "left").select(
        F.col("id").alias(id_col), cut("packed", "runs.place", "runs.n").alias("cut")).select(id_col, "cut.*")
