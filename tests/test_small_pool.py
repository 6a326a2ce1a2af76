"""Jobs over a small made-up pool whose results were worked out by hand.

Final scores of tournament 1: A -13 (sole leader), B and C -8, U 0, V 2, Zed 3;
W (cut), X and O (withdrawn) 5, the last survivor's 3 plus 2. An entry's worst score is dropped.
"""

import tempfile

import pytest

from teebox.operators.intake import one_entry_per_person
from teebox.plans import queries as Q
from tests.small_pool import ENTERED, LETTERS, at, write_tables

PICKS = ["Pat A", "Pat B", "Pat C", "Pat U", "Pat V", "Pat W"]
BO_PICKS = ["Pat A", "Pat B", "Pat D", "Pat U", "Pat V", "Pat X"]
NOT_ON_BOARD = [f"pat{c.lower()}" for c in LETTERS if c not in "ABCOUVWX"]


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def rows_of(df, columns):
    return sorted((tuple(r) for r in df.select(*columns.split()).collect()), key=repr)


def close(row):
    return tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)


def test_picks_show_after_the_tournament_goes_live(spark, folder):
    before = Q.visible_picks(spark, folder, ENTERED)
    assert rows_of(before, "entry_id visible picks") == [(i, False, None) for i in (101, 102, 103, 201)]
    after = Q.visible_picks(spark, folder, at(9, 0)).where("tournament_id = 1")
    assert rows_of(after, "entry_id visible picks") == [(101, True, PICKS), (102, True, BO_PICKS), (103, True, PICKS)]


def test_each_person_keeps_the_earliest_entry(spark):
    rows = [(1, 1, at(9, 0), "Ann Ash", "ann@x.test"), (1, 2, at(8, 0), " ann ash", "ANN@x.test "), (1, 4, at(8, 0), "Ann Ash", "ann@x.test"),
            (1, 5, at(7, 0), "Ann Ash", None), (1, 6, at(6, 0), "Ann Ash", "other@x.test"), (2, 7, at(9, 0), "Ann Ash", "ann@x.test"),
            (1, 8, at(9, 0), "Ann Ash", None)]
    entries = spark.createDataFrame(rows, "tournament_id BIGINT, entry_id BIGINT, submitted_at TIMESTAMP, name STRING, email STRING")
    got = rows_of(one_entry_per_person(entries), "entry_id kept first_entry_id")
    assert got == [(1, False, 2), (2, True, 2), (4, False, 2), (5, True, 5), (6, True, 6), (7, True, 7), (8, False, 5)]
