"""A folder of landed tables small enough to score by hand; every name and value is made up.

Tournament 1 is live on the feed, 2 has only a scraped page, 3 is an old one.
Fields hold 'Pat A' to 'Pat X', ranked in that order, so U to X are the lower tier.
"""

from __future__ import annotations

from datetime import date, datetime

from teebox.sources.tables import SCHEMAS, table_path
from tests.helpers import element, payload

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWX"
ENTERED = datetime(2024, 4, 3, 8)
LIVE = datetime(2024, 4, 4, 12)


def at(hour, minute, second=0):
    return datetime(2024, 4, 5, hour, minute, second)


def player(letter, position, to_par, status="active"):
    return element(LETTERS.index(letter) + 1, "Pat", letter, position, status, to_par)


def field_csv(letters, *others):
    names = [f"Pat {c}" for c in letters] + list(others)
    return "PLAYER,RANK\n" + "".join(f"{name},{i}\n" for i, name in enumerate(names, 1))


def page(rows, thru):
    head = "".join(f"<th>{h}</th>" for h in ["POS", "PLAYER", "SCORE"] + ["THRU"] * thru)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<html><body><table><tr>{head}</tr>{body}</table></body></html>"


def submission(entry_id, tournament_id, when, name, email, letters, birdies):
    return (entry_id, tournament_id, when, name, email, *[f"Pat {c}" for c in letters], birdies)


def tables():
    opening = [player("A", 1, "-5"), player("B", 2, "-4")]
    second = [player("A", 1, "-6"), player("B", 2, "-4")]
    final = [player("A", 1, "-10"), player("B", 2, "-8"), player("C", 2, "-8"), player("U", 4, "E"), player("V", 5, "+2"),
             element(99, "Pat", "Zed", 6, "active", "+3"), player("W", None, "+9", "cut"), player("X", None, "+4", "withdrawn")]
    last_payload = (12, 1, at(10, 2), payload(final))
    ann = submission(101, 1, ENTERED, "ann ash", "ann@x.test", "ABCUVW", "18")
    roster = '{"results": {"tournament": {"name": "Spring Cup"}, "entry_list": [%s]}}'
    listed = ", ".join('{"player_id": %d, "first_name": "Pat", "last_name": "%s"}' % p for p in [(1, "A"), (2, "B"), (50, "Nobody")])
    return {
        "tournaments": [
            (1, 1, 2024, "Spring Cup", "c", "ENG", date(2024, 4, 4), date(2024, 4, 7), "UTC", LIVE, "100", "USD", 20),
            (2, 1, 2024, "Lake Open", "c", "ENG", date(2024, 4, 4), date(2024, 4, 7), "UTC", LIVE, "100", "USD", 20),
            (3, 1, 2019, "Old Cup", "c", "ENG", date(2019, 4, 4), date(2019, 4, 7), "UTC", datetime(2019, 4, 4), "9", "USD", 20)],
        "tours": [(1, 10, 2024, "Main", 1)],
        "aliases": [("Pat Bee", "Pat B")],
        "field_files": [
            (1, 1, "old.csv", datetime(2024, 4, 1), field_csv(LETTERS[:-1], "Pat Gone")),
            (2, 1, "new.csv", datetime(2024, 4, 2), field_csv(LETTERS)),
            (3, 2, "lake.csv", datetime(2024, 4, 2), field_csv(LETTERS))],
        "feed_snapshots": [
            (9, 1, at(9, 50), payload([])), (10, 1, at(10, 0), payload(opening)), (11, 1, at(10, 0, 30), payload(second)),
            last_payload, last_payload, (13, 1, at(10, 5), "{}")],
        "board_pages": [
            (301, 1, "live", at(10, 3), "u", page([(1, "Pat A", "-10", "F"), (2, "Pat B", "-7", "F"), (3, "Pat Q", "+1", "F")], 1)),
            (302, 2, "final", at(10, 3), "u", page([(1, "Pat A", "-3"), (2, "Pat B", "-1")], 0))],
        "entry_lists": [(501, 1, datetime(2024, 4, 1), roster % listed), (502, 1, datetime(2024, 4, 2), roster % "")],
        "submissions": [
            ann, ann,
            submission(102, 1, ENTERED, "bo birch", "bo@x.test", "ABDXVU", "21"),
            submission(103, 1, ENTERED, "cy cedar", "cy@x.test", "ABCUVW", "21"),
            submission(104, 1, at(9, 0), "ann ash", " ANN@x.test ", "ABCUVW", "18"),
            submission(105, 1, ENTERED, "dee dale", "dee@x.test", "AACUVW", "18"),
            submission(201, 2, datetime(2024, 4, 3, 9), "ann ash", "ann@x.test", "ABCUVW", "10"),
            submission(301, 3, datetime(2019, 4, 1), "old name", "old@x.test", "ABCUVW", "10")],
        "payments": [(1, "Ann Ash", ENTERED, "cash"), (1, "bo birch", ENTERED, "cash"), (1, "bo birch", ENTERED, "card"),
                     (3, "Old Name", datetime(2019, 4, 1), "cash")],
        "overrides": [(1, None, None, "Pat O", "WD", "WD", at(10, 1)),
                      (3, None, "1", "Pat A", "-1", "F", datetime(2019, 4, 5))],
    }


def write_tables(spark, folder, **changed):
    """Write the tables below ``folder``, with the rows of ``changed`` in place of their own."""
    for name, rows in {**tables(), **changed}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(folder, name))
    return folder
