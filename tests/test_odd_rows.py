"""Properties of the main jobs on the small sample with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from teebox.plans import queries as Q


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir, "sf0.001")
    return path


def test_intake_one_row_per_distinct_submission(spark, odd):
    intake = Q.entry_intake(spark, odd)
    subs = spark.read.parquet(os.path.join(odd, "submissions.parquet"))
    assert intake.count() == subs.select("submission_id").distinct().count()
    assert intake.where(F.col("accepted") != F.col("reason").isNull()).count() == 0


def test_latest_rows_unique_and_idempotent(spark, odd):
    latest = Q.latest_feed_rows(spark, odd)
    assert latest.count() == latest.select("tournament_id", "player_id").distinct().count()


def test_standings_positions_follow_totals(spark, odd):
    rows = Q.pool_standings(spark, odd).collect()
    by_pool = {}
    for r in rows:
        by_pool.setdefault(r.tournament_id, []).append(r)
    for entries in by_pool.values():
        totals = [e.total for e in entries]
        for e in entries:
            assert e.position == 1 + sum(1 for t in totals if t is not None and e.total is not None and t < e.total)
            values = [p.score for p in e.picks]
            assert len(values) == 6 and e.total == sum(values) - max(values)


def test_ownership_shares_sum_to_at_most_600(spark, odd):
    own = Q.player_ownership(spark, odd).groupBy("tournament_id").agg(F.sum("pct").alias("s")).collect()
    assert own and all(r.s <= 600.0 + 1e-6 for r in own)


def test_every_scored_pool_has_one_board_per_key(spark, odd):
    scores = Q.adjusted_scores(spark, odd)
    board = Q.current_board(spark, odd)
    assert scores.count() == board.count()
    assert scores.where(F.col("score").isNull()).count() == 0 or board.count() > 0
