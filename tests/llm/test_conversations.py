"""Conversation repair against a search of all edits; all conversations are made up."""

import hashlib
import itertools
import random
import re

import pytest

from teebox.llm import conversations
from teebox.llm.conversations import START, cheapest_edits, repair_report, repaired_turns

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    return out


def every_repair(rows):
    """(cost, audit, turns) of every way to edit a few rows, with at most one insertion at each place."""
    insertions = [[], [(5, "I", ("user", ""))], [(5, "I", ("assistant", ""))]]
    choices = [insertions]
    for (role, text), fault in zip(rows, faults(rows)):
        more = 5 * (fault == "truncated")
        kept = [] if fault in ("blank", "duplicate") else [
            [(more, "K", (role, text))], [(1 + more, "R", ("user", text))], [(1 + more, "R", ("assistant", text))]]
        choices += [kept + [[(2, "D", None)]], insertions]
    for chosen in itertools.product(*choices):
        edits = [e for part in chosen for e in part]
        turns = [turn for *_, turn in edits if turn]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in turns)):
            yield sum(c for c, *_ in edits), "".join(a for _, a, _ in edits), turns


def brute_report(rows):
    """The report's columns for [(turn, role, text)]."""
    rows = sorted(((t, *[" " if v is None else v for v in (r, x)]) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    spoken = [(r, x) for _, r, x in rows]
    turns = [t for t, *_ in rows if t is not None]
    cost, audit, repaired = min(every_repair(spoken))
    pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(spoken, spoken[1:])]
    told = faults(spoken)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[told.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest())


def random_conversations(n, longest=4):
    rng = random.Random(8)
    role = lambda: rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None, ""])
    text = lambda: rng.choice(["Yes.", "No!", "Why?", "and then", "so \n", " ", "", None, "Well. \t", "é"])
    turn = lambda k: rng.choice([k, k, k, k + 3, None])
    return {c: [(turn(k), role(), text()) for k in range(rng.randrange(1, longest + 1))] for c in range(n)}


@pytest.mark.parametrize("bits", [8, 1])
def test_report_equals_search_of_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)  # blocks of two turns have to be chained
    given = random_conversations(120)
    given[None] = [(0, "user", "Hi."), (1, "assistant", "Hi.")]
    rows = [(c, *turn) for c, turns in given.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS seq", "2 AS conv", "3 AS fault").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in repair_report(turns).collect()}
    assert got == {c: brute_report(turns) for c, turns in given.items()}


def test_search_from_both_ends_equals_search_of_all_edits():
    codes = {"user": "u", "assistant": "a", "system": "s"}
    for turns in random_conversations(150).values():
        spoken = [(r or " ", x or " ") for _, r, x in turns]
        numbers = [conversations.FAULTS.index(f) for f in faults(spoken)]
        told = "".join(codes.get(role, "-") + str(k) for (role, _), k in zip(spoken, numbers))
        ways = [way for goal in conversations.ENDS if (way := cheapest_edits(told, START, goal))]
        assert min(ways) == min(every_repair(spoken))[:2]


def test_repaired_turns_alternate(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 3, "assistant", "Yes."), (2, 0, "user", "")]
    got = sorted(map(tuple, repaired_turns(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == [(1, 0, "K", "system", "Be kind."), (1, 1, "R", "user", "Hello."), (1, 2, "K", "assistant", "Yes.")]


def test_long_conversation_is_repaired_in_blocks(spark):
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(3000)]
    rows[1500] = (1, 1500, "assistant", "Turn 1500.")
    row = repair_report(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert (row.cost, row.audit, row.illegal, row.gaps) == (1, "K" * 1500 + "R" + "K" * 1499, 2, 0)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none).collect() == repaired_turns(none).collect() == []
