"""The history of feed rows gives back the board after any payload; all payloads are made up."""

import random
from datetime import datetime, timedelta

from teebox.operators.board import latest_feed_rows
from teebox.operators.feed_history import VALUES, board_history
from teebox.plans import queries as Q
from teebox.sources.payloads import read_feed_payloads
from tests.helpers import FEED_SCHEMA, element, payload
from tests.small_pool import write_tables


def made_payloads():
    rng = random.Random(9)
    rows = []
    for snapshot in range(1, 31):
        listed = [element(p, "Pat", "AB"[(p or 0) % 2], rng.choice([1, 2, None]), "active", rng.choice(["E", "-1", None]))
                  for p in rng.choices([1, 2, 3, None], k=rng.randrange(0, 5))]
        rows.append((snapshot, 1 + snapshot % 2, datetime(2024, 4, 5) + timedelta(minutes=snapshot), payload(listed)))
    return rows


def test_history_holds_every_past_board(spark):
    landed = made_payloads()
    feed = lambda rows: read_feed_payloads(spark.createDataFrame(rows, FEED_SCHEMA))
    history = sorted(board_history(feed(landed + landed[:9])).collect())
    for upto in (1, 7, 16, 30):
        board = {(r.tournament_id, r.player_id): tuple(r[c] for c in VALUES) for r in latest_feed_rows(feed(landed[:upto])).collect()}
        held = {(r.tournament_id, r.player_id): tuple(r[c] for c in VALUES) for r in history
                if r.from_snapshot <= upto and (r.to_snapshot is None or r.to_snapshot > upto)}
        assert held == board
    for one, two in zip(history, history[1:]):
        if one[:2] == two[:2]:
            assert two.version == one.version + 1 and one.to_snapshot == two.from_snapshot and tuple(one[6:]) != tuple(two[6:])
        else:
            assert two.version == 1 and one.to_snapshot is None


def test_stored_history_grows_by_new_payloads_alone(spark, scratch):
    landed = made_payloads()
    for part, rows in enumerate((landed[:11], landed[11:20], landed[15:])):
        grown = Q.board_history(spark, write_tables(spark, f"{scratch}/{part}", feed_snapshots=rows), f"{scratch}/store")
    whole = Q.board_history(spark, write_tables(spark, f"{scratch}/whole", feed_snapshots=landed))
    assert sorted(map(repr, grown.collect())) == sorted(map(repr, whole.collect()))
