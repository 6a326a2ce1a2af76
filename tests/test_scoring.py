"""Scoring rules on small hand-built boards (all names are made up)."""

from pyspark.sql import functions as F

from teebox.operators import board as B
from teebox.operators import scoring as S
from teebox.operators.common import place_by_counts
from teebox.plans import queries as Q
from teebox.plans.pool import Pool
from teebox.rules import FEED_RULES, PAGE_RULES
from tests.small_pool import write_tables

BOARD_SCHEMA = "tournament_id BIGINT, row_ord INT, player_id BIGINT, pos STRING, player STRING, to_par STRING, thru STRING"


def board(spark, rows, tid=1):
    return spark.createDataFrame([(tid, i + 1, None, *r) for i, r in enumerate(rows)], BOARD_SCHEMA)


def aliases(spark, pairs=()):
    return spark.createDataFrame(list(pairs), "alias STRING, canonical STRING")


def scores_of(spark, rows, rules=FEED_RULES, survivor_rule="token", pairs=()):
    b = board(spark, rows)
    out = B.adjusted_scores(b, aliases(spark, pairs), rules, survivor_rule=survivor_rule)
    return [r["score"] for r in out.orderBy("row_ord").collect()]


WORKED = [
    ("1", "Ann Ash", "-10", "18"), ("2", "Bo Birch", "-8", "18"), ("2", "Cy Cedar (a)", "-8", "18"),
    ("4", "Dée Dale", "E", "18"), ("5", "Ed Elm", "+2", "18"), ("6", "Flo Fir", "4", "18"),
    ("7", "Gus Gum", "CUT", "F"), ("8", "Hal Haw", "WD", "WD"),
]


def entries(spark, rows, tid=1):
    return spark.createDataFrame([(tid, eid, name, picks, birdies) for eid, name, picks, birdies in rows],
                                 "tournament_id BIGINT, entry_id BIGINT, name STRING, picks ARRAY<STRING>, birdies INT")


def test_worked_example(spark):
    b = board(spark, WORKED)
    al = aliases(spark, [("Dée Dale", "Dee Dale")])
    cut = B.cut_line(b)
    assert [tuple(r) for r in cut.select("has_cut", "survivors", "last_survivor_row", "penalty").collect()] == [(True, 6, 6, 6)]
    scores = B.adjusted_scores(b, al, cut=cut)
    got = {r["player"]: (r["key"], r["state"], r["score"]) for r in scores.collect()}
    assert got["Ann Ash"] == ("annash", "OK", -13)
    assert got["Dée Dale"] == ("deedale", "OK", 0)
    assert got["Cy Cedar (a)"] == ("cycedar", "OK", -8)
    assert got["Gus Gum"][1:] == ("CUT", 6) and got["Hal Haw"][1:] == ("WD", 6)
    ents = entries(spark, [
        (1, "E1", ["Ann Ash", "Bo Birch", "Cy Cedar", "Ed Elm", "Flo Fir", "Gus Gum"], 18),
        (2, "E2", ["Ann Ash", "Bo Birch", "Cy Cedar", "Ed Elm", "Flo Fir", "Hal Haw"], 21),
        (3, "E3", ["Ann Ash", "Bo Birch", "Dee Dale", "Ed Elm", "Gus Gum", "Hal Haw"], 20),
        (4, "E4", ["Bo Birch", "Cy Cedar", "Dee Dale", "Ed Elm", "Flo Fir", "Gus Gum"], 17),
    ])
    standings = S.pool_standings(ents, B.score_lookup(scores, cut))
    res = {r["entry_id"]: (r["total"], r["position"]) for r in standings.collect()}
    assert res == {1: (-23, 1), 2: (-23, 1), 3: (-13, 3), 4: (-10, 4)}
    tours = spark.createDataFrame([(1, 20)], "tournament_id BIGINT, winner_birdies INT")
    tb = {r["entry_id"]: (r["six_total"], r["guess_error"], r["place"]) for r in S.standings_with_tiebreaks(standings, tours).collect()}
    assert tb == {1: (-17, 2, 2), 2: (-17, 1, 1), 3: (-7, 0, 3), 4: (-4, 3, 4)}


def test_best_five_is_sum_minus_max(spark):
    b = board(spark, WORKED)
    cut = B.cut_line(b)
    scores = B.adjusted_scores(b, aliases(spark), cut=cut)
    ents = entries(spark, [(i, f"E{i}", [WORKED[(i + k) % 8][1] for k in range(6)], 10) for i in range(8)])
    for r in S.pool_standings(ents, B.score_lookup(scores, cut)).collect():
        values = [p["score"] for p in r["picks"]]
        assert r["total"] == sum(values) - max(values)


def test_penalty_uses_last_survivor_not_worst(spark):
    assert scores_of(spark, [("1", "A", "+5", "F"), ("2", "B", "+3", "F"), ("3", "C", "CUT", "F")])[2] == 5


def test_dq_after_cut_is_not_a_survivor(spark):
    got = scores_of(spark, [("1", "A", "-2", "F"), ("2", "B", "+1", "F"), ("-", "C", "CUT", "F"), ("3", "D", "DQ", "F")])
    assert got[2] == 3 and got[3] == 3


def test_withdrawal_without_cut_scores_zero(spark):
    assert scores_of(spark, [("1", "A", "-2", "9"), ("2", "B", "-1", "9"), ("-", "C", "WD", "WD")])[2] == 0


def test_shared_lead_gets_no_bonus(spark):
    assert scores_of(spark, [("1", "A", "-4", "F"), ("1", "B", "-4", "F"), ("3", "C", "-1", "F")])[0] == -4


def test_same_score_different_position_bonus_only_in_position_mode(spark):
    rows = [("1", "A", "-4", "F"), ("2", "B", "-4", "F")]
    assert scores_of(spark, rows)[0] == -4
    assert scores_of(spark, rows, PAGE_RULES, "position")[0] == -7


def test_lone_player_gets_bonus_and_unreadable_score_takes_worst(spark):
    assert scores_of(spark, [("1", "A", "-4", "F")]) == [-7]
    assert scores_of(spark, [("1", "A", "-4", "F"), ("2", "B", "??", "F"), ("3", "C", "+2", "F")]) == [-7, 2, 2]


def test_absent_pick_scores_as_withdrawal_and_ties_share_place(spark):
    b = board(spark, [("1", "A", "-5", "F"), ("2", "B", "-1", "F"), ("-", "C", "CUT", "F")])
    cut = B.cut_line(b)
    scores = B.adjusted_scores(b, aliases(spark), cut=cut)
    ents = entries(spark, [(1, "x", ["A", "B", "Nobody", "A", "B", "A"], 1),
                           (2, "y", ["A", "B", "Nobody", "A", "B", "A"], 1),
                           (3, "z", ["b", "B", "Nobody", "A", "B", "B"], 1)])
    rows = {r["entry_id"]: r for r in S.pool_standings(ents, B.score_lookup(scores, cut)).collect()}
    assert rows[1]["picks"][2]["matched"] is False and rows[1]["picks"][2]["score"] == 1
    assert [rows[i]["position"] for i in (1, 2, 3)] == [1, 1, 3]


def test_results_do_not_depend_on_partitioning(spark):
    b = board(spark, WORKED)
    s1 = B.adjusted_scores(b, aliases(spark)).orderBy("row_ord").collect()
    s2 = B.adjusted_scores(b.repartition(3, "row_ord"), aliases(spark)).orderBy("row_ord").collect()
    assert s1 == s2


def test_search_keeps_all_on_empty_text(spark):
    df = spark.createDataFrame([("Ann (3)",), ("bo (4)",)], "label STRING")
    assert S.search_text(df, "label", "").count() == 2
    assert [r[0] for r in S.search_text(df, "label", "AN").collect()] == ["Ann (3)"]
    assert df.where(F.lit(True)).count() == 2


def test_jobs_that_read_standings_once_write_no_table_of_them(spark, scratch, monkeypatch):
    write_tables(spark, scratch)
    written = []
    stage = Pool.stage
    monkeypatch.setattr(Pool, "stage", lambda self, df: written.append(df.columns) or stage(self, df))
    assert Q.total_histogram(spark, scratch).count() > 0
    assert written and not any("position" in columns and "total" in columns for columns in written)


def test_places_are_stored_once_for_each_total(spark):
    rows = spark.createDataFrame([(1, 10, -5), (1, 11, -5), (1, 12, -3), (2, 13, None)], "tournament_id BIGINT, entry_id BIGINT, total BIGINT")
    stored = []
    placed = place_by_counts(rows, ["tournament_id"], [F.col("total")], stage=lambda df: stored.append(df) or df)
    assert {r.entry_id: r.position for r in placed.collect()} == {10: 1, 11: 1, 12: 3, 13: 1}
    assert [df.count() for df in stored] == [3]
