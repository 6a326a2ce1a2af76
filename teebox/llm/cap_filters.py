"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it when their inner product reaches a
threshold, that is, when the vector lies in the cap around it. Similar vectors pass
many of the same filters, others hardly any. Directions come from a product code: each
is a pair of random directions, one for each half of the coordinates, so all filters
that a vector passes are listed from two short score lists. Vectors are rotated at random
first, which spreads their length over both halves. They meet under their common filters
and are verified there in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import erfc, exp, pi, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teebox.llm.links import spanning_labels
from teebox.operators.graph import edge_components
from teebox.staging import staged

#: Independent codes, and the filters of each that two vectors at the least similarity share on average.
#: How many a pair shares in one code varies widely; that it shares none in all of them is very rare.
CODES, SHARED_FILTERS = 5, 4
#: Vectors that are compared with as many others at once.
BLOCK_ROWS = 512
#: Vectors whose filters are listed at once.
DECODED_ROWS = 1024
#: Vectors of fewer dimensions are turned into this many, which changes no cosine.
LEAST_DIMENSIONS = 32


def code_size(vectors: int) -> int:
    """Directions for each half, so that the number of filters grows with that of the vectors."""
    return 1 << max(6, (max(vectors, 1).bit_length() - 1) // 2)


def cap_threshold(directions: int, similarity: float, shared: float = SHARED_FILTERS) -> float:
    """The threshold at which two vectors of this similarity share so many of ``directions ** 2`` filters on average."""
    spread = sqrt(max(1 - similarity**2, 1e-12))

    def both_pass(t: float) -> float:  # inner products with a filter are normal, and correlate by the similarity
        steps = [t + 0.02 * (k + 0.5) for k in range(300)]
        return sum(0.02 * exp(-x * x / 2) / sqrt(2 * pi) * erfc((t - similarity * x) / spread / sqrt(2)) / 2 for x in steps)

    low, high = 0.0, 8.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if directions**2 * both_pass(middle) > shared else (low, middle)
    return low


@cache
def _code(dimensions: int, directions: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([number, dimensions])
    half = dimensions // 2
    return rng.standard_normal((half, directions)), rng.standard_normal((dimensions - half, directions))


@cache
def _spread(size: int) -> np.ndarray:
    """A random rotation of vectors into at least ``LEAST_DIMENSIONS`` dimensions, the same in every process."""
    dimensions = max(size, LEAST_DIMENSIONS)
    return np.linalg.qr(np.random.default_rng([CODES, dimensions]).standard_normal((dimensions, dimensions)))[0][:size]


def passed_filters(vectors: np.ndarray, directions: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The filters that each of some unit vectors passes: rows of vectors and numbers of filters, both in order."""
    rows, filters = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(vectors), DECODED_ROWS):
        turned = vectors[at:at + DECODED_ROWS] @ _spread(vectors.shape[1])
        for number in range(CODES):
            first, second = _code(turned.shape[1], directions, number)
            a, b = turned[:, :len(first)] @ first, turned[:, len(first):] @ second
            # a vector always passes the filter nearest to it, so that equal directions never miss each other
            least = np.minimum(a.max(axis=1) + b.max(axis=1), threshold)
            row, i = np.nonzero(a + b.max(axis=1)[:, None] >= least[:, None])  # of the first half, those that some second half can lift
            pair, j = np.nonzero(a[row, i][:, None] + b[row] >= least[row][:, None])
            rows.append(at + row[pair])
            filters.append((number * directions + i[pair]) * directions + j)
    row, passed = np.concatenate(rows), np.concatenate(filters)
    order = np.argsort(row, kind="stable")
    return row[order], passed[order]


def unit(vector: object) -> np.ndarray | None:
    """The vector at length one in double precision; None if it is null, zero or not finite throughout."""
    if vector is None:
        return None
    vector = np.asarray(vector, np.float64)
    if not len(vector) or not np.isfinite(vector).all():
        return None
    top = np.abs(vector).max()
    return None if top == 0 else (v := vector / top) / np.linalg.norm(v)


def _decode(directions: int, threshold: float):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["direction"] = [unit(vector) for vector in batch["vector"]]
            batch = batch[batch["direction"].notna()]
            # the size is part of the place, since only vectors of one size compare
            for size, rows in batch.groupby(batch["vector"].map(len)):
                row, filters = passed_filters(np.stack(rows["direction"]), directions, threshold)
                yield pd.DataFrame({
                    "id": rows["id"], "label": rows["label"], "copies": rows["copies"], "size": size,
                    "vector": [np.asarray(vector).tobytes() for vector in rows["vector"]],
                    "filters": np.split(filters, np.searchsorted(row, np.arange(1, len(rows))))})

    return decode


def _members(blocks: pa.ListArray, size: int) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Where the vectors of each block end, and all blocks' ids, numbers of copies and unit vectors."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(blocks), 0).to_numpy())
    ids, copies, vectors = blocks.flatten().flatten()
    raw = b"".join(vectors.to_pylist())
    rows = np.frombuffer(raw, np.float32 if len(raw) == 4 * size * len(ids) else np.float64).reshape(len(ids), size).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, initial=0, keepdims=True)
    return [0, *ends.tolist()], ids.to_numpy(), copies.to_numpy(), rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _first_shared(row: np.ndarray, filters: np.ndarray, left: np.ndarray, right: np.ndarray, here: int) -> np.ndarray:
    """Whether ``here`` is the first filter that the vectors of each pair share; a pair counts only there."""
    earlier = filters < here
    _, at, held = np.unique(filters[earlier], return_inverse=True, return_counts=True)
    shared = held[at] > 1
    if not shared.any():
        return np.ones(len(left), bool)
    number = np.cumsum(held > 1) - 1
    passes = np.zeros((max(left.max(), right.max()) + 1, number[-1] + 1), np.float32)
    passes[row[earlier][shared], number[at[shared]]] = 1
    return (passes @ passes.T)[left, right] == 0


def _verify(similarity: float, directions: int, threshold: float):
    """Compare the vectors of two blocks under one filter; emit each one's links and how it hangs together with others."""

    def links(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each block with links its filter, and ids, copies, vectors and pairs of the linked ones."""
        ends, ids, copies, vectors = _members(batch["a"], size)
        ends_b, ids_b, copies_b, vectors_b = _members(batch["b"], size)
        for k, here in enumerate(batch["filter"].to_pylist()):
            one, other = slice(ends[k], ends[k + 1]), slice(ends_b[k], ends_b[k + 1])
            if other.start == other.stop:
                left, right = np.nonzero(vectors[one] @ vectors[one].T >= similarity)
                left, right = left[left < right], right[left < right]
                if len(left):
                    linked, pairs = np.unique(np.stack([left, right]), return_inverse=True)
                    linked += one.start
                    yield here, ids[linked], copies[linked], vectors[linked], *pairs.reshape(2, -1)
                continue
            left, right = np.nonzero(vectors[one] @ vectors_b[other].T >= similarity)
            if len(left):
                (of_a, left), (of_b, right) = (np.unique(side, return_inverse=True) for side in (left, right))
                of_a, of_b = of_a + one.start, of_b + other.start
                yield (here, *(np.concatenate([x[of_a], y[of_b]]) for x, y in ((ids, ids_b), (copies, copies_b), (vectors, vectors_b))),
                       left, right + len(of_a))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in pc.unique(batch["size"]).to_pylist():
                blocks = list(links(batch.filter(pc.equal(batch["size"], size)), size))
                if not blocks:
                    continue
                # the filters of all linked vectors are listed together
                row, filters = passed_filters(np.concatenate([block[3] for block in blocks]), directions, threshold)
                ends = np.cumsum([0, *(len(block[1]) for block in blocks)])
                bounds = np.searchsorted(row, ends).tolist()
                out = []
                for k, (here, ids, copies, _, left, right) in enumerate(blocks):
                    own = slice(bounds[k], bounds[k + 1])
                    new = _first_shared(row[own] - ends[k], filters[own], left, right, here)
                    n = np.bincount(left[new], copies[right[new]], len(ids)) + np.bincount(right[new], copies[left[new]], len(ids))
                    out.append((ids, ids[spanning_labels(left, right, len(ids))], n.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*out)], ["u", "v", "n"])

    return verify


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                  similarity: float = 0.93, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id, n_links, component_id, kept): vectors of one label linked at a cosine of ``similarity`` or more.

    ``n_links`` counts the other vectors linked directly, copies included;
    ``component_id`` is the smallest id that links reach. Vectors that are null, zero
    or not finite, and those without a label or an id, link with nothing. Ids should
    be distinct. Filters find nearly all pairs; a pair below the similarity is never linked.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    comparable = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    # equal vectors are compared once
    kinds = comparable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    kinds = staged(kinds, "vectors")
    directions = code_size(kinds.count())
    threshold = cap_threshold(directions, similarity)
    label_type = rows.schema["label"].dataType.simpleString()
    coded = staged(kinds.mapInPandas(_decode(directions, threshold),
                                     f"id bigint, label {label_type}, copies bigint, size int, vector binary, filters array<bigint>"),
                   "coded-vectors")
    place = ["label", "size", "filter"]
    passed = coded.select("label", "size", F.explode("filters").alias("filter"))
    # filters that many vectors pass are cut into blocks, and the blocks compared pair by pair
    crowded = staged(passed.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks")).where("blocks > 1"),
                     "crowded-filters")
    met = coded.select("id", "copies", "vector", "label", "size", F.explode("filters").alias("filter")).join(crowded, place, "left")
    blocks = met.groupBy(*place, "blocks", F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))).alias("block")).agg(
        F.collect_list(F.struct("id", "copies", "vector")).alias("a"))
    alone = blocks.where(F.size("a") > 1).select("filter", "size", "a", F.lit(None).cast(blocks.schema["a"].dataType).alias("b"))
    cut = blocks.where("blocks > 1")
    other = cut.select(*place, F.col("block").alias("next"), F.col("a").alias("b"))
    crossed = cut.join(other, place).where("block < next").select("filter", "size", "a", "b")
    links = staged(alone.unionByName(crossed).mapInArrow(_verify(similarity, directions, threshold),
                                                          "u bigint, v bigint, n bigint"), "vector-links")
    counts = links.groupBy(F.col("u").alias("id")).agg(F.sum("n").alias("n"))
    components = edge_components(links.select("u", "v")).toDF("id", "component")
    valid = coded.select("id", F.lit(True).alias("valid"))
    told = (kinds.join(valid, "id").join(counts, "id", "left").join(components, "id", "left")
            .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))
    found = comparable.join(told, ["label", "vector"]).select("id", "n_links", "component_id")
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"))
