"""Benchmark passages in documents, exact or with edits, by the q-gram lemma.

A passage of m characters that differs from a stretch of text by k edits at most
shares at least m - q + 1 - k*q character q-grams with it, and all of them lie on
k + 1 neighbouring diagonals. So shared q-grams are counted in overlapping bands of
diagonals; bands that reach the bound are verified by banded alignment, and nothing
else is looked at. Long benchmark texts are searched in overlapping segments, so a
document that holds a part of one is found too: always from 50 characters on if the part
is verbatim, and from 109 on if it has edits. A verbatim part shares q-grams on one diagonal.
Texts too short for the lemma count where they stand verbatim between word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teebox.llm.batches import bound_batches

#: Characters in a q-gram; from 8 to 16.
Q = 10
#: Characters of a segment, and how far apart segments start.
SEGMENT, STEP = 100, 10
#: Characters of the shortest verbatim part that counts; each lies within a segment, as segments overlap by more.
QUOTE = 50
_TABLE_BITS = 20
_BLANKS = np.array([9, 10, 11, 12, 13, 32, 160], np.uint32)


def normal_form(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case with each run of white space as one space, and their offsets in the text."""
    # the dotted capital I is the only letter that grows in lower case
    points = np.frombuffer((text or "").replace("\u0130", "i").lower().encode("utf-32-le"), "<u4")
    blank = (points <= 32) | (points == 160)
    kept = ~blank
    kept[1:] |= ~blank[:-1]
    kept[:1] = ~blank[:1]
    offsets = np.flatnonzero(kept)
    return np.where(blank, np.uint32(32), points)[offsets], offsets


def gram_hashes(points: np.ndarray, q: int = Q) -> np.ndarray:
    """A 64-bit hash of the q-gram that starts at each place; characters count by their lowest 8 bits."""
    n = len(points) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    low = points.astype(np.uint8)
    eight = np.ndarray(len(low) - 7, "<u8", low, strides=(1,))
    x = (eight[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[q - 8:q - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F))
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Passages:
    """The segments of a bounded block of benchmark texts, with the q-grams of the texts in a hash table.

    All segments of a text have one length; the first of them stands for the text.
    """

    items: list
    segments: list[tuple[int, np.ndarray]]  # item number, code points
    starts: np.ndarray  # of the segments in their texts
    places: np.ndarray  # the same, counted through all texts
    bases: np.ndarray  # where the text of each segment starts in that count
    longest: int
    budgets: np.ndarray
    needed: np.ndarray
    present: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    segment: np.ndarray
    offset: np.ndarray


def _trimmed(text: str | None) -> np.ndarray:
    """The normal form without spaces at its ends."""
    points = normal_form(text)[0]
    points = points[1:] if len(points) and points[0] == 32 else points
    return points[:-1] if len(points) and points[-1] == 32 else points


def short_passages(items: list[tuple[object, str | None]], min_chars: int) -> ahocorasick.Automaton | None:
    """An automaton that finds the texts under ``min_chars`` characters; None if there are none."""
    numbers: dict[str, list[int]] = {}
    for number, (_, text) in enumerate(items):
        points = _trimmed(text)
        if 0 < len(points) < max(min_chars, Q):
            numbers.setdefault(points.tobytes().decode("utf-32-le"), []).append(number)
    if not numbers:
        return None
    found = ahocorasick.Automaton()
    for passage, of in numbers.items():
        found.add_word(passage, (len(passage), of))
    found.make_automaton()
    return found


def find_short(passages: ahocorasick.Automaton, text: str | None) -> list[tuple[int, int, int, int]]:
    """(item number, start, end, 0) for the first place of each short text that stands between word boundaries."""
    points, offsets = normal_form(text)
    line = points.tobytes().decode("utf-32-le")
    found: dict[int, tuple[int, int, int]] = {}
    for last, (length, numbers) in passages.iter(line):
        start = last + 1 - length
        if not (line[start - 1:start].isalnum() and line[start].isalnum() or line[last].isalnum() and line[last + 1:last + 2].isalnum()):
            for number in numbers:
                found.setdefault(number, (int(offsets[start]), int(offsets[last]) + 1, 0))
    return [(item, *where) for item, where in found.items()]


def index_passages(items: list[tuple[object, str | None]], edit_rate: float, min_chars: int) -> Passages:
    """Cut texts of ``min_chars`` characters or more into segments and index their q-grams."""
    segments, starts, firsts, texts = [], [], [], []
    for number, (_, text) in enumerate(items):
        points = _trimmed(text)
        if len(points) < max(min_chars, Q):
            continue
        last = max(0, len(points) - SEGMENT)
        firsts.append(len(segments))
        texts.append(points)
        starts += [*range(0, last, STEP), last]
        segments += [(number, points[at:at + SEGMENT]) for at in starts[len(segments):]]
    lengths = np.array([len(p) for _, p in segments], np.int64)
    # never more edits than leave a q-gram to be found
    budgets = np.minimum((lengths * edit_rate).astype(np.int64), np.maximum(lengths - Q, 0) // Q)
    grams = [gram_hashes(p) for p in texts]
    sizes = np.array([len(p) for p in texts], np.int64)
    bases = np.repeat(np.cumsum(sizes) - sizes, np.diff([*firsts, len(segments)]))
    starts = np.array(starts, np.int64)
    hashes = np.concatenate([np.zeros(0, np.uint64), *grams])
    segment = np.repeat(np.array(firsts, np.int64), [len(g) for g in grams])
    offset = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]]).astype(np.int64)
    slot = (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
    order = np.argsort(slot, kind="stable")
    first = np.searchsorted(slot[order], np.arange((1 << _TABLE_BITS) + 1))
    needed = np.minimum(lengths - Q + 1 - budgets * Q, QUOTE - Q + 1)
    return Passages([i for i, _ in items], segments, starts, bases + starts, bases, int(sizes.max(initial=0)), budgets, needed,
                    np.diff(first) > 0, first, hashes[order], segment[order], offset[order])


def edits_in(passage: np.ndarray, text: np.ndarray, budget: int) -> int:
    """Fewest edits between the passage and a stretch of the text; over ``budget`` is ``budget + 1``.

    The text is longer than the passage by the number of diagonals in the band; each
    row of the alignment holds one passage character against these diagonals.
    """
    width = len(text) - len(passage)
    steps = np.arange(width)
    row = np.zeros(width, np.int64)  # the stretch may start anywhere
    for k, char in enumerate(passage):
        # place j of row k is text offset k + j; a skipped passage character comes from place j + 1
        row = np.minimum(row + (text[k:k + width] != char), np.append(row[1:], budget) + 1)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > budget:
            return budget + 1
    return int(row.min())


def quote_in(passage: np.ndarray, text: np.ndarray) -> tuple[int, int] | None:
    """Start and end in the text of the longest verbatim part of the passage; None if it is shorter than ``QUOTE``."""
    same = np.lib.stride_tricks.sliding_window_view(text, len(passage)) == passage
    ends = np.flatnonzero(~np.pad(same, ((0, 0), (1, 1))))  # of runs, with the diagonals one after the other
    runs = np.diff(ends) - 1
    if not len(runs) or runs.max() < QUOTE:
        return None
    diagonal, at = divmod(int(ends[runs.argmax()]), len(passage) + 2)
    return diagonal + at, diagonal + at + int(runs.max())


def _stretch(points: np.ndarray, start: int, length: int) -> np.ndarray:
    """``length`` code points from ``start``, with a value that no text has where the text has none."""
    out = np.full(length, 0xFFFFFFFF, np.uint32)
    a, b = max(0, start), min(len(points), start + length)
    if a < b:
        out[a - start:b - start] = points[a:b]
    return out


def _full_bands(keys: np.ndarray, needed: np.ndarray, bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bands that share enough q-grams with the next one, how many, and which of ``keys`` lie in such a pair."""
    keys, at, shared = np.unique(keys, return_inverse=True, return_counts=True)
    next_to = np.append(keys[1:] == keys[:-1] + 1, False)[:len(keys)]
    total = shared + np.where(next_to, np.append(shared[1:], 0)[:len(keys)], 0)
    full = total >= needed[keys // bands]
    paired = full.copy()
    paired[1:] |= (full & next_to)[:-1]
    return keys[full], total[full], paired[at]


def find_passages(index: Passages, text: str | None) -> list[tuple[int, int, int, int]]:
    """(item number, start, end, edits) of each benchmark text found, with the covered stretch of the text."""
    points, offsets = normal_form(text)
    grams = gram_hashes(points)
    slot = (grams >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
    at = np.flatnonzero(index.present[slot])
    if not len(at):
        return []
    slot = slot[at]
    begin, count = index.first[slot], index.first[slot + 1] - index.first[slot]
    place = np.repeat(at, count)
    entry = np.arange(len(place)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin, count)
    same = index.hashes[entry] == grams[place]
    place, entry = place[same], entry[same]
    segment, offset = index.segment[entry], index.offset[entry]
    # band b holds the diagonals of b and b + 1, so neighbouring bands overlap by half
    band = (place - offset + index.longest) // (index.budgets[segment] + 1)  # not negative
    bands = len(points) + index.longest + 2
    near = _full_bands(segment * bands + band, index.needed, bands)[2]
    if not near.any():
        return []
    # what a whole text shares in a band, its segments may share: count again for each segment that holds the q-gram
    segment, offset, band = segment[near], offset[near], band[near]
    base = index.bases[segment]
    low = np.searchsorted(index.places, base + np.maximum(offset - SEGMENT + Q, 0))
    count = np.searchsorted(index.places, base + offset, "right") - low
    segment = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
    keys, total, _ = _full_bands(segment * bands + np.repeat(band, count), index.needed, bands)
    found: dict[int, tuple[int, int, int]] = {}
    done: set[tuple[int, int]] = set()
    order = np.argsort(-total, kind="stable")
    for key, shared in zip(keys[order].tolist(), total[order].tolist()):
        number, band = divmod(key, bands)
        if (number, band - 1) in done or (number, band + 1) in done:
            continue
        item, passage = index.segments[number]
        budget = int(index.budgets[number])
        start = band * (budget + 1) - index.longest + int(index.starts[number]) - budget
        stop = start + 4 * budget + 2 + len(passage)
        region = _stretch(points, start, stop - start)
        edits = 0 if region.tobytes().find(passage.tobytes()) % 4 == 0 else edits_in(passage, region, budget)
        if edits > budget:
            quote = quote_in(passage, region) if shared > QUOTE - Q else None
            if quote is None:
                continue
            start, stop, edits = start + quote[0], start + quote[1], 0
        done.add((number, band))
        a, b = int(offsets[max(0, start)]), int(offsets[min(stop, len(offsets)) - 1]) + 1
        old = found.get(item, (a, b, 0))
        found[item] = (min(a, old[0]), max(b, old[1]), max(edits, old[2]))
    return [(item, *where) for item, where in sorted(found.items())]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for item, text in benchmark.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def passage_matches(benchmark: DataFrame, text: Column, id_col: str = "item_id", text_col: str = "text",
                    edit_rate: float = 0.08, min_chars: int = 40, block_chars: int = 2_000_000) -> Column:
    """An array of (item_id, start, end, edits) for each text: the benchmark items it holds, in whole or in part.

    A verbatim part counts from 50 characters on, and one with edits from 109 on at the latest.
    The benchmark is the query set: it is read in blocks of about ``block_chars``
    characters, and each block goes to every task. Items shorter than ``min_chars``
    must stand in a text verbatim, as whole words; null and blank texts match nothing. ``start`` and ``end`` are code points and may
    reach a few characters past the passage.
    """
    spark = benchmark.sparkSession
    bound_batches(spark)
    kind = benchmark.schema[id_col].dataType.simpleString()

    def searcher(block: list[tuple[object, str]]) -> Column:
        shared = spark.sparkContext.broadcast(block)

        @F.pandas_udf(f"item_id array<{kind}>, start array<int>, end array<int>, edits array<int>")
        def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            index, short = index_passages(shared.value, edit_rate, min_chars), short_passages(shared.value, min_chars)
            for texts in batches:
                rows = [find_passages(index, t) for t in texts]
                if short:
                    rows = [sorted(row + find_short(short, t)) for row, t in zip(rows, texts)]
                yield pd.DataFrame({
                    "item_id": [[index.items[r[0]] for r in row] for row in rows],
                    **{name: [[r[k] for r in row] for row in rows] for k, name in ((1, "start"), (2, "end"), (3, "edits"))}})

        found = search(text)
        return F.arrays_zip(*[found[c].alias(c) for c in ("item_id", "start", "end", "edits")])

    matches = [searcher(block) for block in _blocks(benchmark, id_col, text_col, block_chars)]
    if not matches:
        return F.array().cast(f"array<struct<item_id:{kind},start:int,end:int,edits:int>>")
    return F.concat(*matches) if len(matches) > 1 else matches[0]
