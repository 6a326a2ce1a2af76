"""Repairs conversations by the cheapest edits that make the speakers take turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Turns may be kept (K, cost 0), given to the other speaker (R, 1)
or deleted (D, 2), and empty turns inserted (I, 5). Blank and repeated turns must go;
one that ends without a full stop, exclamation or question mark costs 5 more if it stays.
Of the cheapest ways, the one whose audit, the initials of its edits in order, comes
first in ASCII is taken.

The edits are a way through a lattice of (turns done, last speaker), found from both ends
at once. Long conversations are cut into blocks of turns: each block is solved for every
speaker that it may begin and end with, in parallel, and the solutions are chained. So a
task holds a few bytes for each turn of a conversation, and texts only pass by.

Turns stand in ascending order, null turns first, equal ones in the order of role and text. Null
roles and texts count as one space. Turns without a conversation id make up one conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from teebox.llm.batches import BATCH_ROWS, bound_batches
from teebox.staging import staged

#: 2 to this power is the most turns in one block.
BLOCK_BITS = 8
START, SYSTEM, USER, ASSISTANT = range(4)
#: The last speaker after a turn whose role has this initial, by the last speaker before it.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ENDS = (START, ASSISTANT)
#: Who may speak next, whoever else may.
SPEAKER = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
FAULTS = ("", "truncated", "blank", "duplicate")
_WHITE = " \t\n\x0b\f\r"


def _steps(turn: str) -> list[tuple[int, int, str, int]]:
    """(speaker before, speaker after, edit, cost) for a turn given as its role's initial and its fault's number."""
    initial, fault = turn[0], int(turn[1])
    steps = [(state, state, "D", 2) for state in NEXT]
    if fault < 2:
        steps += [(state, after[initial], "K", 5 * fault) for state, after in NEXT.items() if initial in after]
        steps += [(state, NEXT[state][SPEAKER[state][0]], "R", 1 + 5 * fault) for state in NEXT]
    return steps


_STEPS = {initial + fault: _steps(initial + fault) for initial in "sua-" for fault in "0123"}
_INSERTS = [(state, NEXT[state][SPEAKER[state][0]], "I", 5) for state in NEXT]


def cheapest_edits(turns: str, start: int, goal: int) -> tuple[int, str] | None:
    """Cost and audit of the best way from one last speaker to another over all turns (two characters each).

    Dijkstra's search runs from both ends. Wherever an edge joins what they have settled, a
    way is complete. They stop when no way as cheap as the best can be left. At equal cost
    each search settles the nodes nearer its own end first, so a node's first audit is its least.
    """
    n = len(turns) // 2
    best = (0, "") if n == 0 and start == goal else None
    heaps = [(0, 0, "", start)], [(0, 0, "", goal)]
    settled: tuple[dict, dict] = {}, {}
    while all(heaps) and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        back = heaps[1][0][0] < heaps[0][0][0]
        cost, done, audit, state = heapq.heappop(heaps[back])
        if (done, state) in settled[back]:
            continue
        settled[back][done, state] = cost, audit
        steps = [(0, step) for step in _INSERTS]
        if done < n:
            at = n - 1 - done if back else done
            steps += [(1, step) for step in _STEPS[turns[2 * at:2 * at + 2]]]
        for moved, (before, after, edit, price) in steps:
            here, there = (after, before) if back else (before, after)
            if here != state:
                continue
            way = edit + audit if back else audit + edit
            if (met := settled[not back].get((n - done - moved, there))) is not None:
                whole = cost + price + met[0], met[1] + way if back else way + met[1]
                best = whole if best is None else min(best, whole)
            heapq.heappush(heaps[back], (cost + price, done + moved, way, there))
    return best


@lru_cache(maxsize=50_000)
def block_ways(turns: str, first: bool, last: bool) -> list[dict]:
    """The best ways over a block, for each last speaker that it can begin and end with."""
    found = [(start, goal, cheapest_edits(turns, start, goal)) for start in ([START] if first else NEXT)
             for goal in (ENDS if last else NEXT)]
    return [{"start": start, "goal": goal, "cost": way[0], "audit": way[1]} for start, goal, way in found if way]


def chained(blocks: list[list[dict]]) -> tuple[int, list[dict]]:
    """The cost of the best way over all blocks, and its part in each block."""
    best: dict[int, tuple[int, str, list[dict]]] = {START: (0, "", [])}
    agreed: list[dict] = []
    for ways in blocks:
        reached: dict[int, tuple[int, str, list[dict]]] = {}
        for way in ways:
            if way["start"] in best:
                cost, audit, parts = best[way["start"]]
                new = cost + way["cost"], audit + way["audit"], [*parts, way]
                if way["goal"] not in reached or new[:2] < reached[way["goal"]][:2]:
                    reached[way["goal"]] = new
        best = reached
        # what all ways have in common is settled, and need not be compared again
        while len({id(parts[0]) if parts else None for *_, parts in best.values()}) == 1 and next(iter(best.values()))[2]:
            common = next(iter(best.values()))[2][0]
            agreed.append(common)
            best = {goal: (cost, audit[len(common["audit"]):], parts[1:]) for goal, (cost, audit, parts) in best.items()}
    cost, _, parts = min((best[goal] for goal in ENDS if goal in best), key=lambda way: way[:2])
    return cost, agreed + parts


def _ways(turns: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    found = [block_ways(*row) for row in zip(*[column.to_pylist() for column in (turns, first, last)])]
    return pa.array(found, pa.list_(pa.struct({"start": pa.int32(), "goal": pa.int32(), "cost": pa.int64(), "audit": pa.string()})))


def _chain(blocks: pa.Array) -> pa.Array:
    found = [dict(zip(("cost", "parts"), chained(ways))) for ways in blocks.to_pylist()]
    return pa.array(found, pa.struct({"cost": pa.int64(), "parts": pa.list_(pa.struct({"start": pa.int32(), "audit": pa.string()}))}))


def faulty_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """All turns with their first ``fault`` and with ``seq``, which ascends in the order of each conversation.

    ``turns`` has the id column, ``turn``, ``role`` and ``text``. The fault is blank,
    duplicate (role and text stood earlier in the conversation), truncated or empty.
    """
    spaced = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col(id_col).alias("conv"), F.col("turn").cast("bigint").alias("turn"), *spaced)
    # ranges, not hashes: a conversation of any length is spread over tasks
    rows = rows.repartitionByRange("conv", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions("conv", "turn", "role", "text")
    rows = staged(rows.withColumn("seq", F.monotonically_increasing_id()), "turns")
    same = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    first = rows.groupBy("conv", same.alias("same")).agg(F.min("seq").alias("first"), F.count("*").alias("n")).where("n > 1")
    first = first.select(F.col("conv").alias("_conv"), "same", "first")
    end = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("seq") > F.col("first"), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated").otherwise(""))
    return rows.join(first, F.col("conv").eqNullSafe(F.col("_conv")) & (same == F.col("same")), "left").select(
        "conv", "turn", "role", "text", "seq", fault.alias("fault"))


def _with_edits(rows: DataFrame) -> DataFrame:
    """All turns in order, each with the best way over its block and the cost of the whole conversation."""
    best_ways = F.arrow_udf(_ways, "array<struct<start: int, goal: int, cost: bigint, audit: string>>")
    chain = F.arrow_udf(_chain, "struct<cost: bigint, parts: array<struct<start: int, audit: string>>>")
    rows = rows.withColumn("block", F.shiftright("seq", BLOCK_BITS))
    initial = F.left("role", F.lit(1))
    number = F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")) - 1
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), number.cast("string"))
    in_order = lambda *of: F.array_sort(F.collect_list(F.struct(*of)))
    blocks = rows.groupBy("conv", "block").agg(F.array_join(in_order("seq", code.alias("code"))["code"], "").alias("turns"))
    blocks = blocks.groupBy("conv").agg(in_order("block", "turns").alias("blocks"))
    parts = blocks.select("conv", F.size("blocks").alias("n"), F.posexplode("blocks").alias("at", "part")).repartition("conv", "at")
    ways = parts.select("conv", "at", "part.block", best_ways("part.turns", F.col("at") == 0, F.col("at") == F.col("n") - 1).alias("ways"))
    whole = ways.groupBy("conv").agg(in_order("at", "block", "ways").alias("ways"))
    whole = whole.select("conv", F.col("ways.block").alias("block"), chain("ways.ways").alias("way"))
    edits = whole.select(F.col("conv").alias("_conv"), F.col("way.cost").alias("cost"),
                         F.explode(F.arrays_zip("block", F.col("way.parts").alias("part"))).alias("edit"))
    edits = edits.select("_conv", "cost", F.col("edit.block").alias("_block"), "edit.part.start", "edit.part.audit")
    same = F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block"))
    return rows.join(edits, same).drop("_conv", "_block").repartition("conv").sortWithinPartitions("conv", "seq")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[tuple[str, str, str]]]]:
    """Each turn with (edit, role, text) of what comes of it and of what is inserted before it or after its block."""
    key, left, state = None, "", START
    for row in (row for batch in batches for row in batch.to_pylist()):
        if key != (row["conv"], row["block"]):
            key, left, state = (row["conv"], row["block"]), row["audit"], row["start"]
        own = len(left) - len(left.lstrip("I")) + 1
        if not left[own:].strip("I"):
            own = len(left)
        made = []
        for edit in left[:own]:
            role = row["role"] if edit == "K" else SPEAKER[state]
            made.append((edit, role, "" if edit == "I" else row["text"]))
            state = state if edit == "D" else NEXT[state][role[0]]
        left = left[own:]
        yield row, made


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple[dict, list[tuple[str, str, str]]]]]]:
    return groupby(_edited(batches), key=lambda turn: turn[0]["conv"])


def _in_batches(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*part), kinds)], names)


def repaired_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of all repaired conversations: id, ``place`` from 0, ``edit``, ``role``, ``text``.

    ``turns`` has the id column, ``turn``, ``role`` and ``text``; other columns are dropped.
    """
    bound_batches(turns.sparkSession)
    rows = _with_edits(faulty_turns(turns, id_col))
    kind = to_arrow_type(rows.schema["conv"].dataType)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = ((conv, place, *turn) for conv, edited in _conversations(batches)
                for place, turn in enumerate(turn for _, made in edited for turn in made if turn[0] != "D"))
        return _in_batches(kept, [id_col, "place", "edit", "role", "text"], [kind, pa.int64(), *[pa.string()] * 3])

    return rows.mapInArrow(repair, f"{id_col} {rows.schema['conv'].dataType.simpleString()}, place bigint, edit string, role string, text string")


def _summary(conv: object, edited: Iterator[tuple[dict, list[tuple[str, str, str]]]]) -> tuple:
    faults, audit, digest = Counter(), [], hashlib.sha256()
    lowest = last = None
    distinct = illegal = cost = 0
    before, joint = None, b""
    for row, made in edited:
        faults[row["fault"]] += 1
        cost = row["cost"]
        if row["turn"] is not None:
            lowest = row["turn"] if lowest is None else lowest
            distinct += row["turn"] != last
            last = row["turn"]
        initial = row["role"][:1]
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        for edit, role, text in made:
            audit.append(edit)
            if edit != "D":
                digest.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
    gaps = 0 if lowest is None else last - lowest + 1 - distinct
    return conv, gaps, *[faults[fault] for fault in ("blank", "duplicate", "truncated")], illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: what was wrong with it, and what its repair costs and gives.

    ``gaps`` counts turn numbers that are missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` the turns by their first fault; ``illegal`` neighbours
    who may not follow each other. ``repaired_sha256`` is a digest of the repaired turns as
    lines of role:text. A conversation's texts pass through one task in order, one at a time.
    """
    bound_batches(turns.sparkSession)
    rows = _with_edits(faulty_turns(turns, id_col))
    kind = to_arrow_type(rows.schema["conv"].dataType)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (_summary(*conversation) for conversation in _conversations(batches))
        return _in_batches(found, [id_col, *counts, "audit", "repaired_sha256"], [kind, *[pa.int64()] * 6, pa.string(), pa.string()])

    return rows.mapInArrow(report, f"{id_col} {rows.schema['conv'].dataType.simpleString()}, " + "".join(f"{c} bigint, " for c in counts)
                           + "audit string, repaired_sha256 string")
