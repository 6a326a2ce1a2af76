"""Ranked documents against the same ranking in SQL, and on odd rows."""

import os
from pathlib import Path

import duckdb
import pytest

from teebox.llm import lexical
from teebox.llm.lexical import ranked_documents, terms

SQL = (Path(lexical.__file__).parent / "sql" / "ranked_documents.sql").read_text()
# made-up texts
DOCS = [(1, "Red fox, red FOX; a fox-hole"), (2, "red"), (3, None), (4, ""), (5, "... --- !!"), (6, "Élan élan ÉLAN 42 漢字"), (7, "redfox fo x"),
        (8, "red"), (9, "the the the the"), (10, "a\x00b\x7fc_d`e"), (2**60 + 1, "fox " * 3000)] + [(100 + i, "the tie") for i in range(15)]
ITEMS = [(1, "red fox fox"), (2, "ÉLAN elan 漢字 42"), (3, ""), (4, None), (5, "tie"), (6, "nowhere"), (7, "a b c d e"), (8, "the")]


def in_sql(documents, benchmark):
    with duckdb.connect() as db:
        db.register("documents", documents)
        db.register("benchmark", benchmark)
        return sorted(db.sql(SQL).fetchall())


@pytest.mark.parametrize("block_terms,cells", [(20_000, 5_000_000), (3, 10)])
def test_ranks_equal_those_in_sql(spark, monkeypatch, block_terms, cells):
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical, "SCORED_CELLS", cells)
    docs = spark.createDataFrame(DOCS, "doc_id BIGINT, text STRING")
    items = spark.createDataFrame(ITEMS, "item_id BIGINT, text STRING")
    wanted = in_sql(docs.toArrow(), items.toArrow())
    clashing = docs.selectExpr("*", "1 AS id", "2 AS query", "3 AS terms").repartition(4)
    assert sorted(map(tuple, ranked_documents(clashing, items).collect())) == wanted
    assert {item for item, *_ in wanted} == {1, 2, 5, 7, 8}


def test_given_tables_equal_sql(spark, data_dir):
    docs, items = (spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{t}.parquet")) for t in ("documents", "benchmark"))
    assert sorted(map(tuple, ranked_documents(docs, items).collect())) == in_sql(docs.toArrow(), items.toArrow())


def test_terms():
    assert terms("Don't x_y 1.5É") == [b"don", b"t", b"x", b"y", b"1", "5É".encode()]
    assert terms(None) == terms("  ,") == []


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "red"), (3, "red"), (3, "red"), (1, "blue"), (2, "green")], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([(9, "red"), (9, "red"), (None, "blue")], "item_id BIGINT, text STRING")
    got = [(r.item_id, r["rank"], r.doc_id) for r in ranked_documents(docs, items).collect()]
    assert sorted(got, key=str) == sorted([(9, 1, 3), (9, 2, 3), (9, 3, None)] * 2 + [(None, 1, 1)], key=str)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id BIGINT, text STRING"), spark.createDataFrame([], "item_id BIGINT, text STRING")
    one = spark.createDataFrame([(1, "x")], "item_id BIGINT, text STRING")
    assert ranked_documents(docs, one).collect() == ranked_documents(one.toDF("doc_id", "text"), items).collect() == []
