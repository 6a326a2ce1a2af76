"""Streams over landed files equal the batch jobs, across micro-batches and a restart."""

import os

from pyspark.sql import functions as F
from teebox.operators import field as FL
from teebox.operators import intake as I
from teebox.operators import reports as RP
from teebox.sources.payloads import read_feed_payloads
from teebox.sources.tables import read_table
from teebox.streaming import jobs as ST


def land(df, folder, parts):
    """Write ``df`` as ``parts`` separate files (one micro-batch each when read one file per trigger)."""
    for i, chunk in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        chunk.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"part{i}"))


def land_in_order(df, folder, parts, key):
    """Write ``df`` as ``parts`` files holding consecutive ranges of ``key``, oldest first."""
    values = sorted(r[0] for r in df.select(key).distinct().collect())
    step = max(1, -(-len(values) // parts))
    for i in range(0, len(values), step):
        lo, hi = values[i], values[min(i + step, len(values)) - 1]
        chunk = df.where((F.col(key) >= lo) & (F.col(key) <= hi))
        chunk.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"part{i:05d}"))


def rows_of(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_intake_and_ownership_streams_equal_batch(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    subs = read_table(spark, base, "submissions")
    landing = os.path.join(scratch, "subs")
    land(subs, landing, 3)
    field = FL.field_lookup(FL.load_field_files(read_table(spark, base, "field_files")))
    tours = read_table(spark, base, "tournaments")
    streamed = ST.streaming_entry_intake(spark, landing, field, tours, max_files=1)
    batch = I.entry_intake(subs, field, tours)
    assert rows_of(streamed.select(*batch.columns), ["entry_id"]) == rows_of(batch, ["entry_id"])
    own = ST.streaming_ownership(spark, landing, field, tours, max_files=1)
    expected = RP.player_ownership(I.accepted_entries(batch))
    order = ["tournament_id", "player"]
    assert rows_of(own.select(*expected.columns), order) == rows_of(expected, order)
    # state of one de-duplication and one aggregation: submissions pass once for entries and picks
    state = os.path.join(ST.job_root(spark, "ownership_counts", landing), "checkpoint", "state")
    assert sorted(os.listdir(state)) == ["0", "1"]


def test_live_standings_equal_batch_after_restart(spark, data_dir, scratch):
    from teebox.plans.pool import Pool

    base = os.path.join(data_dir, "sf0.001")
    pool = Pool(spark, base)
    snaps = pool.tables.feed_snapshots
    ids = sorted(r[0] for r in snaps.select("snapshot_id").distinct().collect())
    landing = os.path.join(scratch, "feed")
    land_in_order(snaps.where(F.col("snapshot_id") < ids[len(ids) // 2]), os.path.join(landing, "a"), 2, "snapshot_id")
    args = (pool.stage(pool.entries), pool.tables.overrides, pool.tables.aliases)
    ST.live_standings_stream(spark, landing, *args, max_files=1)
    land_in_order(snaps.where(F.col("snapshot_id") >= ids[len(ids) // 2]), os.path.join(landing, "b"), 2, "snapshot_id")
    streamed = ST.live_standings_stream(spark, landing, *args, max_files=1)
    expected = pool.standings
    assert streamed.count() == expected.count()
    assert streamed.select(*expected.columns).exceptAll(expected).count() == 0


def test_live_standings_follow_changed_entries_overrides_and_aliases(spark, scratch):
    from teebox.plans.pool import Pool
    from tests.small_pool import at, tables, write_tables

    columns = ["tournament_id", "entry_id", "picks", "total", "position"]
    landed = tables()
    later = {
        "submissions": [s for s in landed["submissions"] if s[0] != 101],
        "overrides": [*landed["overrides"], (1, None, None, "Pat N", "WD", "WD", at(10, 4))],
        "aliases": [("Pat Zed", "Pat D")],
    }
    feed = write_tables(spark, os.path.join(scratch, "feed")) + "/feed_snapshots.parquet"
    for name, changed in (("first", {}), ("second", later)):
        pool = Pool(spark, write_tables(spark, os.path.join(scratch, name), **changed))
        live = ST.live_standings_stream(spark, feed, pool.stage(pool.entries), pool.tables.overrides, pool.tables.aliases)
        assert rows_of(live.select(columns), ["entry_id"]) == rows_of(pool.standings.select(columns), ["entry_id"])
    # Pat D now scores Zed's 3 instead of a withdrawal's 5, so Bo Birch improves from -14
    assert {r.entry_id: r.total for r in live.collect()} == {102: -16, 103: -27}
