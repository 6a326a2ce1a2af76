"""Token ids of documents in raw binary files, and an index that finds a document in them by its id.

``write_token_files`` makes below one folder

- ``ids/``: files of little-endian token ids and nothing else, 2 bytes each where the
  vocabulary allows, else 4. Documents stand in ascending order of their ids, each
  followed by the end id, so that training code can map the files into memory;
- ``files``: for each file its number in that order, its name and the ids before it;
- ``index``: minimal perfect hashes, each over the documents of one bucket. A document's
  number in its bucket leads to its file, start and length, and to a fingerprint that
  tells documents which were never written from those that were.

Looking a document up takes one hash and one read, however many documents there are.

A document without text has the end id alone. Documents may share an id or have none:
they stand next to each other in the order of a hash of their texts, and ``copy`` numbers
them from 0. Tasks write files under new names; a file left by a lost task is in no table.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from teebox.llm import perfect_hash
from teebox.llm.batches import bound_batches
from teebox.llm.words import word_hashes

#: Documents in one bucket of the index, on average.
BUCKET_DOCS = 50_000
#: Different words whose ids a worker keeps.
KNOWN_WORDS = 3_000_000
#: Ids that one reading task takes from a file in a row.
READ_IDS = 1 << 24
_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
_ASCII = np.arange(256) < 128
_PLAIN_WORD = re.compile(" ?[A-Za-z]+")
_WHITE = np.array([b < 128 and chr(b).isspace() for b in range(256)])


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def word_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where UTF-8 texts, which begin at the offsets ``texts``, can be cut without changing their byte-level tokens.

    That is where a run of letters ends, and before a space that follows something else than white space.
    """
    before = np.concatenate([np.zeros(3, np.uint8), data])
    first, second, third = before[:-3], before[1:-2], before[2:-1]
    cut = _LETTER[third] & _ASCII[data] & ~_LETTER[data]
    spaces = np.flatnonzero((data == 32) & ~cut)
    first, second, third = first[spaces], second[spaces], third[spaces]
    # U+0085 and U+00A0; all of U+2000 to U+207F, which has the other spaces; U+3000; U+1680
    white = (_WHITE[third] | ((second == 0xC2) & ((third == 0x85) | (third == 0xA0))) | ((first == 0xE2) & (second <= 0x81))
             | ((first == 0xE3) & (second == 0x80) & (third == 0x80)) | ((first == 0xE1) & (second == 0x9A)))
    cut[spaces[~white]] = True
    cut[texts[texts < len(data)]] = True
    return np.flatnonzero(cut)


class WordTokenizer:
    """Encodes texts with a tokenizer of the tokenizers library, each different word once.

    Byte-level tokenizers never join a word with what follows it, so a text's ids are those
    of its words. Words are told apart by 64-bit hashes. Other tokenizers get whole texts.
    """

    def __init__(self, spec: str):
        told = json.loads(spec)
        self.by_word = told["normalizer"] is None and (told["pre_tokenizer"] or {}).get("type") == "ByteLevel" \
            and told["pre_tokenizer"]["use_regex"] and not told["pre_tokenizer"]["add_prefix_space"]
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        """Known words by ascending hash, and where in ``ids`` the ids of each begin and how many they are."""
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros((2, 0), np.int64)
        self.ids = np.zeros(0, self.kind)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), self.kind), np.fromiter(map(len, found), np.int64, len(found))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        plain = np.array([_PLAIN_WORD.fullmatch(word) is not None for word in words])
        order = np.argsort(~plain, kind="stable")
        hashes, words = hashes[order], [words[k] for k in order.tolist()]
        n = int(plain.sum())
        # a plain word is one piece, which the merges take as it is, with this sign for its space
        merged = [[token.id for token in self.tokenizer.model.tokenize(word.replace(" ", "\u0120"))] for word in words[:n]]
        ids, sizes = self._encoded(words[n:])
        ids = np.concatenate([np.fromiter(chain.from_iterable(merged), self.kind), ids])
        sizes = np.concatenate([np.fromiter(map(len, merged), np.int64, n), sizes])
        places = np.stack([len(self.ids) + np.cumsum(sizes) - sizes, sizes])
        order = np.argsort(hashes)
        hashes, places = hashes[order], places[:, order]
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.places = np.insert(self.hashes, at, hashes), np.insert(self.places, at, places, axis=1)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The raw ids of each text."""
        coded = [text.encode() for text in texts]
        begins = np.cumsum([0, *map(len, coded)])
        if not self.by_word or not begins[-1]:
            ids, sizes = self._encoded(texts)
            ends = np.cumsum(sizes)
            return [ids[end - size:end].tobytes() for end, size in zip(ends.tolist(), sizes.tolist())]
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        whole = b"".join(coded)
        data = np.frombuffer(whole, np.uint8)
        starts = word_starts(data, begins[:-1])
        ends = np.append(starts[1:], len(data))
        hashes, example, word = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes if len(self.hashes) else np.ones(len(hashes), bool)
        new |= at == len(self.hashes)
        if new.any():
            self._learn(hashes[new], [whole[a:b].decode() for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())])
            at = np.searchsorted(self.hashes, hashes)
        begin, size = self.places[:, at[word]]
        reached = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(begin - reached[:-1], size) + np.arange(reached[-1])]
        bounds = reached[np.searchsorted(starts, begins)].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def _tokenizer(spec: str) -> WordTokenizer:
    return WordTokenizer(spec)


def _folder(uri: str) -> tuple[FileSystem, str]:
    """The file system and the path of a folder that Spark names by ``uri``."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", uri)))


def _ids_written(docs: DataFrame, path: str, spec: str, end_id: int) -> DataFrame:
    """Write the files of ids; one row per document with its file, start and length."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, out, at, last, copy = _tokenizer(spec), None, 0, None, -1
        part, name = TaskContext.get().partitionId(), f"{uuid4().hex}.bin"
        system, folder = _folder(f"{path}/ids")
        end = np.array([end_id], tokenizer.kind).tobytes()
        for batch in batches:
            if out is None:
                system.create_dir(folder, recursive=True)
                out = system.open_output_stream(f"{folder}/{name}")
            starts, copies = [], []
            for doc, ids in zip(batch["id"].to_pylist(), tokenizer.encode([t or "" for t in batch["text"].to_pylist()])):
                copy = copy + 1 if doc == last and copy >= 0 else 0
                last = doc
                starts.append(at)
                copies.append(copy)
                out.write(ids + end)
                at += len(ids) // tokenizer.kind.itemsize + 1
            n = len(starts)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(copies, pa.int64()), pa.array([part] * n, pa.int32()), pa.array([name] * n),
                 pa.array(starts, pa.int64()), pa.array(np.diff(starts, append=at), pa.int64())],
                ["id", "copy", "part", "file", "start", "n_tokens"])
        if out is not None:
            out.close()

    kind = docs.schema["id"].dataType.simpleString()
    order = F.col("id").asc_nulls_first(), F.xxhash64("text")
    return docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, f"id {kind}, copy bigint, part int, file string, start bigint, n_tokens bigint")


def _copies_numbered(written: DataFrame) -> DataFrame:
    """Go on counting the copies of an id where they reach into the next file."""
    earlier = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = written.groupBy("id", "part").count().withColumn("before", F.sum("count").over(earlier)).where("before > 0")
    before = before.select(F.col("id").alias("_id"), F.col("part").alias("_part"), "before")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("part") == F.col("_part"))
    return written.join(before, same, "left").withColumn("copy", F.col("copy") + F.coalesce("before", F.lit(0)))


def _key(n_buckets: int) -> list[Column]:
    """Bucket, key within the bucket, and fingerprint of a document's id and copy."""
    first, second = F.xxhash64("id", "copy"), F.xxhash64("copy", F.lit("key"), "id")
    return [F.pmod(first, F.lit(n_buckets)).cast("int").alias("bucket"), second.alias("key"),
            F.shiftrightunsigned(first, 32).alias("print")]


_VALUES = {"print": "<u4", "part": "<i4", "start": "<i8", "n_tokens": "<i8"}


def _bucket_index(rows: pa.Table) -> pa.Table:
    """The perfect hash of one bucket's keys, and the values in the order of their numbers."""
    keys = rows["key"].to_numpy().view(np.uint64)
    sizes, bits = perfect_hash.build(keys)
    order = np.argsort(perfect_hash.numbers(sizes, bits, keys))
    values = [rows[name].to_numpy()[order].astype(kind).tobytes() for name, kind in _VALUES.items()]
    return pa.table([pa.array([rows["bucket"][0].as_py()], pa.int32()), pa.array([sizes], pa.list_(pa.int32())), pa.array([bits]),
                     *[pa.array([v]) for v in values]], ["bucket", "sizes", "bits", *_VALUES])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them with their index below ``path``, which must not exist.

    ``tokenizer`` is the content of a tokenizer file (``tokenizer_file``). The folder
    must be one that all executors reach, through a file system that Arrow knows.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    _ids_written(rows, path, tokenizer, end_id).write.parquet(f"{path}/documents")
    written = spark.read.parquet(f"{path}/documents")
    files = written.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"), F.count("*").alias("n_docs"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    width = WordTokenizer(tokenizer).kind.itemsize
    files.select("part", "file", "n_docs", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ids_before"),
                 F.lit(width).alias("width")).write.parquet(f"{path}/files")
    n_buckets = max(1, -(-written.count() // BUCKET_DOCS))
    keyed = _copies_numbered(written).select(*_key(n_buckets), "part", "start", "n_tokens")
    index = keyed.groupBy("bucket").applyInArrow(
        _bucket_index, "bucket int, sizes array<int>, bits binary, print binary, part binary, start binary, n_tokens binary")
    index.withColumn("n_buckets", F.lit(n_buckets)).write.parquet(f"{path}/index")


def find_documents(spark: SparkSession, path: str, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """File, place and length of each document asked for that is there: one row per different key.

    ``keys`` has the id column and, to ask for documents with a shared id, ``copy``.
    """
    index = spark.read.parquet(f"{path}/index")
    n_buckets = (index.select("n_buckets").first() or [1])[0]
    asked = keys.select(F.col(id_col).alias("id"), (F.col("copy") if "copy" in keys.columns else F.lit(0)).cast("bigint").alias("copy"))
    asked = asked.distinct().select("id", "copy", *_key(n_buckets))

    def find(rows: pa.Table, buckets: pa.Table) -> pa.Table:
        found = np.zeros(0, np.int64)
        values = {name: np.zeros(0, kind) for name, kind in _VALUES.items()}
        if rows.num_rows and buckets.num_rows:
            bucket = buckets.to_pylist()[0]
            at = perfect_hash.numbers(bucket["sizes"], bucket["bits"], rows["key"].to_numpy().view(np.uint64))
            values = {name: np.frombuffer(bucket[name], kind)[at] for name, kind in _VALUES.items()}
            found = np.flatnonzero((at >= 0) & (values["print"] == rows["print"].to_numpy()))
        return pa.table([rows["id"].take(found), rows["copy"].take(found), *[pa.array(values[c][found]) for c in ("part", "start", "n_tokens")]],
                        ["id", "copy", "part", "start", "n_tokens"])

    kind = asked.schema["id"].dataType.simpleString()
    return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(
        find, f"id {kind}, copy bigint, part int, start bigint, n_tokens bigint").withColumnRenamed("id", id_col)


def read_documents(spark: SparkSession, path: str, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The ids of each document asked for, found through the index and read from the files.

    Adds ``start``, the number of ids in all files before the document, and ``ids``, its
    ids with the end id as little-endian 4-byte integers (``numpy.frombuffer(ids, '<u4')``).
    """
    files = spark.read.parquet(f"{path}/files")
    found = find_documents(spark, path, keys, id_col).join(files, "part")
    in_order = found.repartition("part", F.floor(F.col("start") / READ_IDS)).sortWithinPartitions("part", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _folder(f"{path}/ids")
        name, file = None, None
        for batch in batches:
            ids = []
            for wanted, start, n, width in zip(*[batch[c].to_pylist() for c in ("file", "start", "n_tokens", "width")]):
                if wanted != name:
                    if file:
                        file.close()
                    name, file = wanted, system.open_input_file(f"{folder}/{wanted}")
                ids.append(np.frombuffer(file.read_at(n * width, start * width), f"<u{width}").astype("<u4").tobytes())
            start = pa.array(batch["start"].to_numpy() + batch["ids_before"].to_numpy(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch[id_col], batch["copy"], start, batch["n_tokens"], pa.array(ids, pa.binary())],
                                             [id_col, "copy", "start", "n_tokens", "ids"])
        if file:
            file.close()

    bound_batches(spark)
    kind = found.schema[id_col].dataType.simpleString()
    return in_order.mapInArrow(read, f"{id_col} {kind}, copy bigint, start bigint, n_tokens bigint, ids binary")
