"""Each stage of the corpus pipeline on a small table with known survivors. All texts and credentials are made up for the test."""

import hashlib
import random

import pytest
import tiktoken

import corpus_pipeline as P
from teebox.llm.byte_bpe import rank_file, read_ranks
from tests.llm.test_byte_bpe import PATTERN
from tests.llm.test_toxicity import make_docs

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
RNG = random.Random(12)
PASSAGE = " ".join("".join(RNG.choice("klmnopqrst") for _ in range(6)) for _ in range(16))


def documents(spark, texts):
    rows = [(i, t, "en", f"site{i}", None if t is None else len(t)) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents and one benchmark item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    made = make_docs(random.Random(3), 900)
    extra = [(2000, f"before {PASSAGE} after"), (2001, "my password: hunter2hunter2 is new"), (2002, None), (2003, ""),
             (2004, made[0][1]), (2005, made[0][1])]
    documents(spark, [r[:2] for r in made] + extra).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, t) for i, _, t in made if i % 3], "doc_id BIGINT, toxic INT").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id BIGINT, text STRING").write.parquet(f"{path}/benchmark.parquet")
    return path, made


def kept(stage, spark, docs, path):
    out = stage(spark, docs, path)
    assert out.columns == docs.columns
    return sorted(out.collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))


def test_toxic_documents_go(spark, folder):
    path, made = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    left = {r.doc_id for r in kept(P.drop_toxic, spark, docs, path)}
    assert {2000, 2001, 2002, 2003} <= left
    right = [(i in left) != bool(t) for i, _, t in made if i % 3 == 0]
    assert sum(right) > 0.98 * len(right)


def test_one_of_each_group_of_near_duplicates_stays(spark, folder):
    docs = documents(spark, [(5, PASSAGE), (3, PASSAGE), (3, PASSAGE), (4, PASSAGE.upper()), (7, "a b c d"), (8, None), (9, " "), (None, "x y z")])
    # rows that share an id stay or go together
    assert [r.doc_id for r in kept(P.drop_near_duplicates, spark, docs, folder[0])] == [3, 3, 7, 8, None]


def test_documents_with_benchmark_passages_go(spark, folder):
    docs = documents(spark, [(1, f"so: {PASSAGE.upper()}!"), (2, "clean text"), (2, "clean text"), (3, None), (4, ""), (5, "x " * 20_000 + PASSAGE)])
    assert [r.doc_id for r in kept(P.drop_benchmark_leaks, spark, docs, folder[0])] == [2, 2, 3, 4]


def test_live_secrets_are_masked(spark, folder):
    docs = documents(spark, [(1, "password: hunter2hunter2 ok"), (2, None), (3, ""), (4, "none")])
    got = [(r.text, r.n_chars) for r in kept(P.mask_secrets, spark, docs, folder[0])]
    assert got == [("[secret] ok", 11), (None, None), ("", 0), ("none", 4)]


def test_tokens_equal_the_library(spark, folder):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(rank_file()), special_tokens={})
    texts = [(1, "Some words, 42 of them."), (2, None), (3, ""), (3, "é" * 5000)]
    got = sorted(map(tuple, P.encode_tokens(spark, documents(spark, texts), folder[0]).collect()))
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for i, text in texts:
        ids = library.encode_ordinary(text or "")
        want.append((i, len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode())))
    assert got == sorted(want)


@pytest.mark.parametrize("name,stage", P.STAGES[1:])
def test_empty_table_stays_empty(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder[0]).collect() == []


def test_all_stages_in_order(spark, folder):
    path, made = folder
    left = {r.doc_id for r in P.run(spark, path).collect()}
    toxic = {i for i, _, t in made if t}
    assert 2000 not in left and 2001 in left and len({2002, 2003} & left) == 1 and not {2004, 2005} & left
    assert len(left & toxic) < 0.02 * len(toxic) and len(left) > 0.9 * (len(made) - len(toxic))
