"""Feed payload parsing, upserts and the refresh throttle on made-up payloads."""

import random
from datetime import datetime

import pytest

from teebox.operators import board as B
from teebox.sources.payloads import payloads_of_latest_rows, read_feed_payloads, unusable_feed_counts
from tests.helpers import FEED_SCHEMA, element, payload

T0 = datetime(2024, 4, 7, 10, 0, 0)


def snapshots(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_parse_usable_payloads_only(spark):
    good = payload([element(1, "Ann", "Ash", 1, "active", "-5"), {"player_id": 2, "total_to_par": -3, "position": "x"}])
    snaps = snapshots(spark, [(10, 1, T0, good), (10, 1, T0, good), (11, 1, T0, '{"results": {"leaderboard": [{"pos'),
                              (12, 1, T0, ""), (13, 1, T0, "{}"), (14, 1, T0, '{"message": "rate limited"}')])
    rows = read_feed_payloads(snaps).orderBy("snapshot_id", "item_ord").collect()
    assert [(r.snapshot_id, r.item_ord, r.player_id, r.total_to_par, r.position) for r in rows] == [
        (10, 1, 1, "-5", 1), (10, 2, 2, "-3", None)]
    assert rows[0].updated == datetime(2024, 4, 7, 10, 0, 0)
    assert {r.tournament_id: r.unusable for r in unusable_feed_counts(snaps).collect()} == {1: 4}


def test_only_payloads_with_a_latest_row_are_needed(spark):
    ann, bo = element(1, "Ann", "Ash", 1, "active", "-5"), element(2, "Bo", "Birch", 2, "active", "-4")
    snaps = snapshots(spark, [(1, 9, T0, payload([ann, bo])), (2, 9, T0, payload([ann, bo])), (3, 9, T0, payload([ann])),
                              (3, 9, T0, payload([ann])), (4, 9, T0, "{}")])
    needed = payloads_of_latest_rows(snaps)
    assert sorted(r.snapshot_id for r in needed.collect()) == [2, 3]
    whole = B.latest_feed_rows(read_feed_payloads(snaps)).orderBy("player_id").collect()
    assert B.latest_feed_rows(read_feed_payloads(snaps.join(needed, "snapshot_id", "left_semi"))).orderBy("player_id").collect() == whole


def test_bodies_are_not_gathered_to_find_the_needed_payloads(spark):
    snaps = snapshots(spark, [(1, 9, T0, payload([element(1, "Ann", "Ash", 1, "active", "-5")]))] * 2)
    plan = payloads_of_latest_rows(snaps)._jdf.queryExecution().optimizedPlan().toString()
    assert "first(body" not in plan


def test_chosen_fields_equal_those_of_whole_rows(spark):
    # made-up faults: a name that is a number, an element that is no object, an id that is text, a field of the wrong type
    odd = payload([{"player_id": 1, "first_name": 7, "last_name": "Ash"}, 5, {"player_id": "x", "first_name": "Bo"},
                   {"player_id": 4, "position": "first", "last_name": None}, {"player_id": 5, "first_name": "Cy", "strokes": [1]}])
    snaps = snapshots(spark, [(1, 9, T0, odd), (2, 9, T0, odd[:-1]), (3, 9, T0, odd.replace('":', '" :'))])
    for columns in (["player_id"], ["player_id", "first_name", "last_name"]):
        order = ["snapshot_id", "item_ord"]
        whole = read_feed_payloads(snaps).select(*order, *columns).orderBy(*order).collect()
        assert len(whole) == 10
        assert read_feed_payloads(snaps, columns).select(*order, *columns).orderBy(*order).collect() == whole


def test_board_tokens_and_overrides(spark):
    snap = payload([element(1, "Ann", "Ash", None, "withdrawn", "+1"), element(2, "Bo", "Birch", 2, "cut", "+6"),
                    element(3, "Cy", "Cedar", 1, "CUT", "-2"), element(4, "Dee", None, 3, "active", "E")])
    latest = B.latest_feed_rows(read_feed_payloads(snapshots(spark, [(1, 5, T0, snap)])))
    overrides = spark.createDataFrame([(5, None, None, "Ed Elm ", "WD", "WD", T0)],
                                      "tournament_id BIGINT, player_id BIGINT, pos STRING, player STRING, to_par STRING, "
                                      "thru STRING, entered_at TIMESTAMP")
    rows = B.current_board(latest, overrides).orderBy("row_ord").collect()
    assert [(r.row_ord, r.pos, r.player, r.to_par) for r in rows] == [
        (1, "1", "Cy Cedar", "-2"), (2, "2", "Bo Birch", "CUT"), (3, "3", None, "E"), (4, None, "Ann Ash", "WD"),
        (5, None, "Ed Elm ", "WD")]


def test_only_whole_valid_payloads_count_and_odd_elements_lose_only_themselves(spark):
    # deliberately odd payloads, made up for the test
    whole = ('{"results": {"leaderboard": [7, null, {"player_id": 3, "first_name": 7, "last_name": {"x": 1}, "status": "active", '
             '"total_to_par": true}, {"player_id": 4, "first_name": "7", "position": "1", "total_to_par": -5}]}}')
    quoted = "{'results': {'leaderboard': [{'player_id': 1}]}}"
    snaps = snapshots(spark, [(1, 1, T0, whole), (2, 1, T0, quoted), (3, 1, T0, payload([]) + " and more"),
                              (4, 1, T0, " " + payload([]) + "\n"), (5, 1, T0, payload(None))])
    rows = read_feed_payloads(snaps).orderBy("item_ord").collect()
    assert [(r.item_ord, r.player_id, r.first_name, r.last_name, r.status, r.position, r.total_to_par) for r in rows] == [
        (1, None, None, None, None, None, None), (2, None, None, None, None, None, None),
        (3, 3, None, None, "active", None, None), (4, 4, "7", None, None, None, "-5")]
    assert unusable_feed_counts(snaps).first().unusable == 3


def test_each_payload_is_parsed_once(spark):
    plan = read_feed_payloads(snapshots(spark, [(1, 1, T0, payload([]))]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('{"payload":') == 1


def test_text_fields_that_hold_something_else_are_null(spark):
    odd = {"player_id": 1, "first_name": 5, "last_name": ["x"], "country": None, "status": True, "total_to_par": 2}
    rows = read_feed_payloads(snapshots(spark, [(1, 1, T0, payload([odd]))])).collect()
    assert [(r.first_name, r.last_name, r.country, r.status, r.total_to_par) for r in rows] == [(None, None, None, None, "2")]


def test_usual_payloads_are_read_in_one_pass(spark):
    plan = read_feed_payloads(snapshots(spark, [(1, 1, T0, payload([]))]))._jdf.queryExecution().analyzed().toString()
    assert "leaderboard,ArrayType(StructType(" in plan
