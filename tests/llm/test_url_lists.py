"""Captures against dated list entries, by hand and against a direct search."""

import random
from datetime import datetime, timedelta

from teebox.llm.url_lists import entry_intervals, listed_captures

DAY = datetime(2024, 1, 1)
CHANGES = "list_name STRING, entry STRING, action STRING, dated TIMESTAMP"
CAPTURES = "page_id BIGINT, url STRING, fetched_at TIMESTAMP"


def at(day):
    return DAY + timedelta(days=day)


def test_by_hand(spark):
    changes = spark.createDataFrame([
        ("spam", "Bad.example", "add", at(5)), ("spam", "bad.example", "add", at(7)), ("spam", "bad.example", "remove", at(10)),
        ("spam", "bad.example", "add", at(20)), ("x", "ok.example/one?q=1", "add", at(0)), ("x", None, "add", at(0)),
        ("x", "ok.example", "remove", at(3)), ("x", "ok.example", None, at(3)), ("y", "same.example", "add", at(1)),
        ("y", "same.example", "remove", at(1)), ("y", "", "add", at(0))], CHANGES)
    urls = [("http://a.bad.example/x", 4), ("http://a.bad.example/x", 5), ("https://user@BAD.example:80/", 9), ("http://bad.example", 10),
            ("http://bad.example.", 21), ("http://notbad.example/", 21), ("http://ok.example/one?q=1#top", 1), ("http://ok.example/one", 1),
            (None, 1), ("http://bad.example/", None), ("", 1), ("no url", 1), ("http://" + "a." * 5000 + "bad.example/", 21),
            ("http://same.example/", 2)]
    captures = spark.createDataFrame([(i, u, None if d is None else at(d)) for i, (u, d) in enumerate(urls)], CAPTURES)
    got = {r.page_id: r.matches for r in listed_captures(captures, changes).collect()}
    bad = ["spam:bad.example"]
    assert got == {0: [], 1: bad, 2: bad, 3: [], 4: bad, 5: [], 6: ["x:ok.example/one?q=1"], 7: [], 8: [], 9: [], 10: [], 11: [],
                   12: [], 13: ["y:same.example"]}


def test_against_a_direct_search(spark):
    rng = random.Random(9)
    hosts = [f"{a}.{b}.example" for a in "abc" for b in "xyz"] + ["x.example", "y.example", "example"]
    changes = [("l" + str(rng.randrange(2)), rng.choice(hosts), rng.choice(["add", "remove"]), at(k)) for k in rng.sample(range(400), 150)]
    captures = [(i, f"http://{rng.choice(hosts)}/p", at(rng.randrange(400))) for i in range(300)]
    want = {}
    for i, url, when in captures:
        host, state = url[7:-2], {}
        for name, entry, action, dated in sorted(changes, key=lambda c: c[3]):
            if dated <= when and (host == entry or host.endswith("." + entry)):
                state[f"{name}:{entry}"] = action == "add"
        want[i] = sorted(k for k, on in state.items() if on)
    got = listed_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(changes, CHANGES)).collect()
    assert {r.page_id: r.matches for r in got} == want and all(r.listed == bool(r.matches) for r in got)


def test_empty_tables(spark):
    none, captures = spark.createDataFrame([], CHANGES), spark.createDataFrame([(1, "http://a/", DAY)], CAPTURES)
    assert entry_intervals(none).collect() == []
    assert [r.listed for r in listed_captures(captures, none).collect()] == [False]
    assert listed_captures(captures.limit(0), none).collect() == []
