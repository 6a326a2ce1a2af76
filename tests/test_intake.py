"""Entry intake rules on made-up submissions and a made-up field."""

from datetime import datetime

from teebox.operators import field as FL
from teebox.operators import intake as I
from teebox.rules import Rules
from tests.helpers import SUBMISSIONS_SCHEMA

RULES = Rules(tier_size=3)
GO_LIVE = datetime(2024, 4, 4, 5, 0, 0)
FIELD_CSV = "PLAYER,RANK\r\nAnn Ash,1\r\nBo Birch,2\r\nJo-Ann Cy,3\r\nDee Dale,4\r\nWITHDRAWN - Ed Elm,5\r\nFlo Fir,\r\nGus Gum,7"
TOP = ["Bo Birch", "Ann Ash", "Jo-Ann Cy"]
REST = ["Gus Gum", "Dee Dale", "Flo Fir"]


def field_files(spark):
    return spark.createDataFrame([(1, 7, "f.csv", datetime(2024, 4, 1), FIELD_CSV)],
                                 "file_id BIGINT, tournament_id BIGINT, file_name STRING, landed_at TIMESTAMP, body STRING")


def tournaments(spark):
    return spark.createDataFrame([(7, GO_LIVE)], "tournament_id BIGINT, go_live TIMESTAMP")


def run(spark, rows):
    subs = spark.createDataFrame(rows, SUBMISSIONS_SCHEMA)
    field = FL.load_field_files(field_files(spark))
    out = I.entry_intake(subs, FL.field_lookup(field, RULES), tournaments(spark), RULES)
    return {r["entry_id"]: r for r in out.collect()}


def sub(sid, picks, name="jo o'neil", email="jo@example.test", birdies=" 18 ", at=datetime(2024, 4, 1)):
    return (sid, 7, at, name, email, *picks, birdies)


def test_field_csv_rows(spark):
    rows = FL.load_field_files(field_files(spark)).orderBy("line_no").collect()
    assert [(r.line_no, r.player, r.rank) for r in rows][4:6] == [(5, "WITHDRAWN - Ed Elm", 5), (6, "Flo Fir", None)]


def test_reasons_in_order(spark):
    got = run(spark, [
        sub(1, TOP + REST),
        sub(2, ["", "", "Ann Ash"] + REST),
        sub(3, TOP + ["Gus Gum", None, "Flo Fir"]),
        sub(4, TOP + REST, name=""),
        sub(5, TOP + REST, email=None),
        sub(6, TOP + REST, birdies=""),
        sub(7, ["Nobody", "Ann Ash", "Bo Birch"] + REST),
        sub(8, ["Ann Ash", "Bo Birch", "Gus Gum"] + ["Jo-Ann Cy", "Dee Dale", "Flo Fir"]),
        sub(9, TOP + REST, birdies="18.5"),
        sub(10, TOP + REST, at=GO_LIVE),
        sub(11, ["ann ash", "BO  BIRCH", "JoAnn Cy"] + ["gus-gum", "Dee Dale", "WITHDRAWN - Flo Fir"]),
    ])
    reasons = {k: v["reason"] for k, v in got.items()}
    assert reasons == {1: None, 2: "duplicate", 3: "blank_pick", 4: "blank_name", 5: "blank_email", 6: "blank_birdies",
                       7: "not_in_field", 8: "wrong_tier", 9: "bad_birdies", 10: "closed", 11: None}


def test_accepted_rows_are_normalised(spark):
    got = run(spark, [sub(1, TOP + REST), sub(2, TOP + REST, at=GO_LIVE)])
    ok = got[1]
    assert ok["accepted"] and ok["name"] == "Jo O'Neil" and ok["birdies"] == 18 and ok["paid"] is False
    # re-slotted by field rank, unranked (Flo Fir) last
    assert ok["picks"] == ["Ann Ash", "Bo Birch", "Jo-Ann Cy", "Dee Dale", "Gus Gum", "Flo Fir"]
    bad = got[2]
    assert bad["name"] == "jo o'neil" and bad["picks"] is None and bad["birdies"] is None and bad["paid"] is None


def test_relanded_copies_count_once(spark):
    rows = [sub(1, TOP + REST), sub(1, TOP + REST)]
    subs = spark.createDataFrame(rows, SUBMISSIONS_SCHEMA)
    assert I.validate_submissions(subs, FL.field_lookup(FL.load_field_files(field_files(spark)), RULES)).count() == 1
    dup = I.duplicate_submissions(subs).collect()
    assert [(r.submission_id, r.copies, r.identical) for r in dup] == [(1, 2, True)]


def test_pick_set_check(spark):
    subs = spark.createDataFrame([sub(1, TOP + REST), sub(2, TOP + ["Ann Ash", "", None]), sub(3, TOP[:2] + ["", ""] + REST[:2])],
                                 SUBMISSIONS_SCHEMA)
    got = {r.submission_id: r.reason for r in I.validate_pick_sets(subs).collect()}
    assert got == {1: None, 2: "duplicate_pick", 3: "wrong_count"}


def test_only_repeated_submissions_are_gathered(spark):
    def row(sid, name):
        return (sid, 7, datetime(2024, 4, 3), name, "a@example.com", *TOP, *REST, "12")

    rows = [row(1, "Ann"), row(2, "Bo"), row(2, "Bo"), row(2, "Bo"), row(3, None), row(None, "Cy"), row(None, "Cy")]
    kept = I.distinct_submissions(spark.createDataFrame(rows, SUBMISSIONS_SCHEMA))
    assert sorted((r.submission_id or 0, r.name or "") for r in kept.collect()) == [(0, "Cy"), (1, "Ann"), (2, "Bo"), (3, "")]
    once = kept._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "LeftAnti" in once and "Aggregate" not in once
