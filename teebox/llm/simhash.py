"""Near-duplicate documents by SimHash, compared exactly tile by tile.

Each text gets a 64-bit fingerprint of its word shingles. Distinct fingerprints
are laid out in tiles by the population counts of their four 16-bit parts. Two
fingerprints differ in at least as many bits as these counts differ in sum, so
only tile pairs within the radius are compared, each by exclusive-or and bit
counts over whole arrays. The rest is skipped without a loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teebox.llm.batches import bound_batches
from teebox.llm.links import spanning_labels
from teebox.operators.graph import edge_components
from teebox.staging import staged

#: Fingerprints in one tile at about most; larger tiles are cut into blocks.
BLOCK_ROWS = 2048
_STRIDE = 32  # of one part's count in a tile number; counts are 0 to 16
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of the text's word shingles as an unsigned integer.

    A-Z are lower-cased; words are split at ASCII white space. A bit is 1 if it is
    set in over half of the shingles' XXH64. A text with fewer words is one
    shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        cut = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts[cut], ends[cut])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(starts), bitorder="little")
    return int(bits.view("<u8")[0])


def add_fingerprint(docs: DataFrame, text_col: str, shingle_words: int, out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text_col`` as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    bound_batches(docs.sparkSession)
    return docs.withColumn(out, of(F.col(text_col)))


def _close_rows(max_bits: int):
    """Compare pairs of blocks; yield links that connect all rows within ``max_bits``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for a, b in zip(batch["a"], batch["b"]):
                a, b = np.asarray(a, np.int64), np.asarray(b, np.int64)
                i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= max_bits)
                if len(i) > len(a) + len(b):
                    both = np.concatenate([a, b])
                    label = spanning_labels(i, j + len(a), len(both))
                    found.append((both, both[label]))
                elif len(i):
                    found.append((a[i], b[j]))
            if found:
                u, v = (np.concatenate(x) for x in zip(*found))
                yield pd.DataFrame({"u": u[u != v], "v": v[u != v]})

    return compare


def fingerprint_links(fingerprints: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (u, v) that connect all distinct ``fingerprint`` values within ``max_bits`` bits."""
    part = lambda k: F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(0xFFFF)).cast("int")
    tile = sum((part(k) * _STRIDE**k for k in range(1, 4)), part(0))
    tiled = fingerprints.select("fingerprint").distinct().withColumn("tile", tile)
    # 17 ** 4 tiles exist at most, so their sizes can go to every task
    sizes = F.broadcast(tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks")))
    blocks = staged(tiled.join(sizes, "tile")
                    .groupBy("tile", F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block"))
                    .agg(F.collect_list("fingerprint").alias("rows")), "tiles")
    # each tile meets itself and, of the tiles within the radius, those with a larger number
    near = [sum(d * _STRIDE**k for k, d in enumerate(step))
            for step in product(range(-max_bits, max_bits + 1), repeat=4) if sum(map(abs, step)) <= max_bits]
    left = blocks.select(F.explode(F.array(*[F.col("tile") + d for d in near if d >= 0])).alias("other"),
                         "tile", F.col("block").alias("left_block"), F.col("rows").alias("a"))
    right = blocks.select(F.col("tile").alias("other"), "block", F.col("rows").alias("b"))
    pairs = left.join(right, "other").where((F.col("tile") != F.col("other")) | (F.col("left_block") <= F.col("block")))
    return pairs.select("a", "b").mapInPandas(_close_rows(max_bits), "u bigint, v bigint")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                   max_bits: int = 2) -> DataFrame:
    """(id, fingerprint, component_id): documents whose fingerprints are linked by steps of ``max_bits`` bits at most.

    ``component_id`` is the smallest id of the group. Null and empty texts have
    fingerprint 0 and are grouped like others; a null id never names a group that
    has another id. One row per input row.
    """
    marked = staged(add_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text")),
                                    "_text", shingle_words).drop("_text"), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = distinct.join(edge_components(fingerprint_links(distinct, max_bits)).toDF("fingerprint", "group"),
                           "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    groups = staged(groups, "fingerprint-groups")
    first = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    named = groups.join(first, "group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                       max_bits: int = 2) -> DataFrame:
    """The documents without those whose SimHash group has a smaller id.

    A document without an id stays. Rows that repeat an id stay if any of them would.
    """
    groups = simhash_groups(docs, id_col, text_col, shingle_words, max_bits)
    lost = staged(groups.groupBy(id_col).agg(F.max(F.col(id_col) == F.col("component_id")).alias("stays"))
                  .where(~F.col("stays")).select(id_col), "repeats")
    return docs.join(lost, id_col, "left_anti")
