"""Token files against the tokenizers library, and the index against the rows written."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from teebox.llm import perfect_hash, token_files
from teebox.llm.token_files import WordTokenizer, find_documents, read_documents, tokenizer_file, write_token_files

# made-up texts
TEXTS = ["", " ", "   ", "a", " a", "word word, word. word; Word", "  two  spaces\n and \n\n lines \t x", "don't we'll 's ' s", "é. ü! 漢字 。",
         "<|endoftext|> #", "　 x  y", "a" * 3000, "x .", "1. 2, three3."]


@pytest.fixture(scope="module")
def spec():
    return tokenizer_file()


@pytest.fixture(scope="module")
def library(spec):
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_by_word_equal_those_of_whole_texts(spec, library):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("ab sS'tre.,! \n\t19é漢  ") for _ in range(rng.randrange(200))) for _ in range(500)]
    for text, ids in zip(texts, WordTokenizer(spec).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == library(text), repr(text)


def test_other_tokenizers_get_whole_texts():
    spec = tokenizer_file(name="word_bpe_49k.json")
    assert not WordTokenizer(spec).by_word
    ids = WordTokenizer(spec).encode(["Two  words"])[0]
    assert np.frombuffer(ids, "<u2").tolist() == Tokenizer.from_str(spec).encode("Two  words", add_special_tokens=False).ids


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000, 30_000):
        keys = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
        sizes, bits = perfect_hash.build(keys)
        assert sorted(perfect_hash.numbers(sizes, bits, keys).tolist()) == list(range(len(keys)))
        assert len(bits) <= n + 8
    with pytest.raises(ValueError):
        perfect_hash.build(np.array([7, 7], np.uint64))


def test_every_document_comes_back_in_its_place(spark, scratch, spec, library, monkeypatch):
    monkeypatch.setattr(token_files, "BUCKET_DOCS", 7)
    rows = [(i * 3 - 9, t) for i, t in enumerate(TEXTS)] + [(2**60 + 1, None), (None, "no id"), (None, "no id either")]
    rows += [(4, "shared id")] * 3 + [(4, f"shared {i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").selectExpr("*", "'kept' AS file", "1 AS copy").repartition(5)
    path = f"{scratch}/tokens"
    write_token_files(docs, path, spec, end_id=2)
    counts = docs.groupBy("doc_id").count().selectExpr("doc_id", "explode(sequence(0, count - 1)) AS copy")
    got = sorted(read_documents(spark, path, counts).collect(), key=lambda r: r.start)
    assert len(got) == len(rows)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    assert [r.n_tokens for r in got] == list(map(len, ids))
    assert [r.start for r in got] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    keys = [(r.doc_id is not None, r.doc_id or 0, r.copy) for r in got]
    assert keys == sorted(keys)
    assert sorted((str(r.doc_id), x) for r, x in zip(got, ids)) == sorted((str(d), library(t) + [2]) for d, t in rows)
    # the files hold the ids and nothing else
    parts = spark.read.parquet(f"{path}/files").orderBy("part").collect()
    raw = b"".join(open(os.path.join(path, "ids", p.file), "rb").read() for p in parts)
    assert np.frombuffer(raw, "<u2").tolist() == [i for x in ids for i in x]


def test_unknown_documents_are_not_found(spark, scratch, spec):
    write_token_files(spark.range(50).selectExpr("id AS doc_id", "'x' AS text"), f"{scratch}/few", spec, end_id=2)
    asked = spark.range(-500, 500).selectExpr("id AS doc_id")
    assert sorted(r.doc_id for r in find_documents(spark, f"{scratch}/few", asked).collect()) == list(range(50))


def test_empty_table(spark, scratch, spec):
    docs = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    write_token_files(docs, f"{scratch}/none", spec, end_id=2)
    assert read_documents(spark, f"{scratch}/none", docs).collect() == []
