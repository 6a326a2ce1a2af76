"""Builders of small pool tables for tests; every name and value is made up."""

from __future__ import annotations

import json

FEED_SCHEMA = "snapshot_id BIGINT, tournament_id BIGINT, fetched_at TIMESTAMP, body STRING"


def element(pid, first, last, position, status, to_par, updated="2024-04-07T10:00:00Z", holes=18):
    return {"position": position, "player_id": pid, "first_name": first, "last_name": last, "country": "ENG",
            "holes_played": holes, "current_round": 4, "status": status, "strokes": 280, "updated": updated,
            "prize_money": "0", "ranking_points": "0.00", "total_to_par": to_par}


def payload(elements):
    return json.dumps({"meta": {"title": "Leaderboard"}, "results": {"tournament": {"id": 1}, "leaderboard": elements}})


def submissions_row(sid, tid, at, name, email, picks, birdies):
    return (sid, tid, at, name, email, *picks, birdies)


SUBMISSIONS_SCHEMA = ("submission_id BIGINT, tournament_id BIGINT, submitted_at TIMESTAMP, name STRING, email STRING, "
                      "golfer1 STRING, golfer2 STRING, golfer3 STRING, golfer4 STRING, golfer5 STRING, golfer6 STRING, "
                      "birdies STRING")
