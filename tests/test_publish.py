"""Stored pool tables: a run replaces only the tournaments it is about, and running twice changes nothing."""

import os

import pytest

from teebox.plans import queries as Q
from teebox.plans.publish import Store
from tests.small_pool import ENTERED, at, write_tables


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture()
def folder(spark, scratch):
    return write_tables(spark, os.path.join(scratch, "landed"))


def files_below(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_publish_twice_then_update_paid_flags(spark, folder, scratch):
    root = os.path.join(scratch, "pool")
    held = [rows_of(Q.publish_pools(spark, folder, root), "tournament_id", "table_name", "rows", "source") for _ in range(2)]
    assert held[0] == held[1] and len(held[0]) == 11
    store = Store(spark, root)
    columns = ("tournament_id", "entry_id", "total", "position")
    assert rows_of(store.read("standings"), *columns) == [(1, 101, -27, 1), (1, 102, -14, 3), (1, 103, -27, 1), (2, 201, -7, 1)]
    assert rows_of(store.read("rejected"), "entry_id", "reason") == [
        (104, "closed"), (105, "duplicate"), (301, "not_in_field")]

    before = files_below(os.path.join(root, "entries", "data"))
    folder = write_tables(spark, os.path.join(scratch, "later"), payments=[(1, "Bo Birch", None, "cash")])
    paid = Q.mark_paid(spark, folder, root)
    assert rows_of(paid, "entry_id", "paid") == [(101, False), (102, True), (103, False), (201, False)]
    written = files_below(os.path.join(root, "entries", "data")) - before
    assert written and all("tournament_id=1" in f for f in written)


def test_set_up_empties_only_the_chosen_tournaments(spark, folder, scratch):
    root = os.path.join(scratch, "pool")
    Q.publish_pools(spark, folder, root)
    chosen = spark.createDataFrame([(2,)], "tournament_id BIGINT")
    columns = ("tournament_id", "table_name", "rows_after")
    first = rows_of(Q.set_up_tournaments(spark, folder, chosen, root), *columns)
    store = Store(spark, root)
    assert rows_of(store.read("standings"), "entry_id") == [(101,), (102,), (103,)]
    assert {r.tournament_id for r in store.read("field").collect()} == {2}
    assert (2, "field", 24) in first and (1, "submissions", 6) in first and (2, "submissions", 0) in first
    second = rows_of(Q.set_up_tournaments(spark, folder, chosen, root), *columns)
    assert [r for r in first if r[2]] == [r for r in second if r[2]]


def test_replaced_folders_go_and_the_state_before_a_replayed_batch_stays(spark, scratch):
    from teebox.streaming.tables import TournamentTable

    table = TournamentTable(spark, os.path.join(scratch, "t"))
    for batch in range(4):
        df = spark.createDataFrame([(1, batch)], "tournament_id BIGINT, n INT")
        table.write(df, batch, df)
    assert rows_of(table.read(), "n") == [(3,)]
    assert rows_of(table.read(before_batch=3), "n") == [(2,)]
    assert sorted(os.listdir(os.path.join(scratch, "t", "data", "batch=0"))) == []
    table.clear(df, 4)
    assert table.read().count() == 0


def test_stored_paid_flags_and_other_tournaments_stay(spark, folder, scratch):
    root = os.path.join(scratch, "pool")
    Q.entry_report(spark, folder, root)
    paid = rows_of(Store(spark, root).read("entries"), "entry_id", "paid")
    assert paid == [(101, True), (102, False), (103, False), (201, False)]
    later = write_tables(spark, os.path.join(scratch, "later"), submissions=[
        (900, 2, ENTERED, "New One", "n@x.test", *[f"Pat {c}" for c in "ABCUVW"], "9")])
    Q.entry_intake(spark, later, root)
    assert rows_of(Store(spark, root).read("entries"), "entry_id", "paid") == [*paid, (900, False)]


def test_versions_never_fall_and_manifest_is_merged(spark, scratch, monkeypatch):
    from teebox.streaming.tables import Manifest

    monkeypatch.setattr(Manifest, "MERGE_FILES", 3)
    root = os.path.join(scratch, "pool")
    for n in range(8):
        store = Store(spark, root)  # a run of its own
        store.replace("t", spark.createDataFrame([(n % 2, n)], "tournament_id BIGINT, n INT"))
        assert store.table("t").last_batch() == n + 1
    assert rows_of(Store(spark, root).read("t"), "n") == [(6,), (7,)]
    assert rows_of(Store(spark, root).table("t").read(before_batch=8), "n") == [(5,), (6,)]
    folders = sorted(os.listdir(os.path.join(root, "t", "manifest")))
    assert len(folders) > 1 and len([f for f in files_below(os.path.join(root, "t", "manifest", folders[-1]))]) <= 3


def test_many_tournaments_share_files_and_one_can_be_replaced_or_emptied(spark, scratch):
    from teebox.streaming.tables import TournamentTable

    table = TournamentTable(spark, os.path.join(scratch, "t"))
    many = spark.range(200).selectExpr("id AS tournament_id", "0 AS n")
    table.write(many, 0, many)
    assert len(files_below(scratch)) < 50
    one = spark.createDataFrame([(7, 1)], "tournament_id BIGINT, n INT")
    table.write(one, 1, one)
    table.clear(many.where("tournament_id = 8"), 2)
    rows = rows_of(table.read(), "tournament_id", "n")
    assert len(rows) == 199 and (7, 1) in rows and (8, 0) not in rows
