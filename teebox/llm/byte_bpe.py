"""Byte-level BPE encoding and decoding with a given vocabulary of byte ranks.

A text is cut into pieces without a regular expression. Each character becomes a
symbol (letter, digit, space before a word, ...) through a code point table; each
symbol is a function on the states of a small automaton; and since functions
compose associatively, a doubling scan gives the state after every character.
Pieces start where state and symbol say so. They are the pieces of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each distinct piece is merged once per task and then taken from a cache. The byte
offset at which every token ends is kept, so that any span can be decoded alone.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teebox.llm.batches import bound_batches

LETTER, DIGIT, OTHER, SPACE, BLANK = range(5)
#: Code points of the Unicode property White_Space.
WHITE_SPACE = [9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]

# Symbols: what a character is to the automaton, given the characters after it.
# A white space character is the last of its run (LAST) or not (RUN); only a last
# plain space (JOIN) goes with the word after it. QUOTE1 and QUOTE2 are apostrophes
# before a one-letter or a two-letter ending such as 's and 'll. BREAK stands between texts.
SYM_LETTER, SYM_DIGIT, SYM_OTHER, SYM_JOIN, SYM_LAST, SYM_RUN, SYM_QUOTE1, SYM_QUOTE2, SYM_BREAK = range(9)
# States: what the open piece is after a character.
IN_LETTERS, IN_DIGITS, IN_OTHERS, IN_BLANKS, JOINING, ENDED, ONE_MORE, TWO_MORE = range(8)

#: Pieces that one task keeps merged, and characters of many texts that are cut at once.
CACHE_PIECES, CHUNK_CHARS = 1 << 18, 1 << 19
#: Pieces of so many characters are merged alone and not kept.
LONG_PIECE = 100
_NONE = 1 << 40  # the rank of a pair that is no token


def _next_state(state: int, symbol: int) -> int:
    if symbol == SYM_BREAK:
        return ENDED
    if state == TWO_MORE:
        return ONE_MORE
    if state == ONE_MORE:
        return ENDED
    if symbol in (SYM_QUOTE1, SYM_QUOTE2):
        inside = state in (IN_OTHERS, JOINING)
        return IN_OTHERS if inside else ONE_MORE if symbol == SYM_QUOTE1 else TWO_MORE
    return {SYM_LETTER: IN_LETTERS, SYM_DIGIT: IN_DIGITS, SYM_OTHER: IN_OTHERS, SYM_JOIN: JOINING,
            SYM_LAST: ENDED, SYM_RUN: IN_BLANKS}[symbol]


def _starts_piece(before: int, symbol: int) -> bool:
    if symbol == SYM_BREAK:
        return True
    if before in (ONE_MORE, TWO_MORE, JOINING):
        return False
    goes_on = {SYM_LETTER: IN_LETTERS, SYM_DIGIT: IN_DIGITS, SYM_OTHER: IN_OTHERS, SYM_RUN: IN_BLANKS,
               SYM_QUOTE1: IN_OTHERS, SYM_QUOTE2: IN_OTHERS}
    return goes_on.get(symbol) != before


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(function number of each symbol, composition table, state after each function from the start, piece starts)."""
    functions = [tuple(_next_state(s, symbol) for s in range(8)) for symbol in range(9)]
    numbers = {f: k for k, f in enumerate(dict.fromkeys(functions))}
    while True:  # until every function that some text composes has a number
        made = {tuple(g[x] for x in f) for f in numbers for g in numbers} - set(numbers)
        if not made:
            break
        for f in made:
            numbers[f] = len(numbers)
    known = list(numbers)
    compose = np.array([[numbers[tuple(g[x] for x in f)] for g in known] for f in known], np.uint16)
    starts = np.array([[_starts_piece(s, symbol) for symbol in range(9)] for s in range(8)])
    return (np.array([numbers[f] for f in functions], np.uint16), compose,
            np.array([f[ENDED] for f in known], np.uint8), starts)


def _scan(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """For each place, the composition of all functions up to and with it.

    Equal lanes of the array advance together: once for what each lane composes to,
    then, with the scan of these totals as a start, for every place.
    """
    n = len(functions)
    steps = max(1, int(n**0.5 / 4))
    if steps == 1:
        out = functions.copy()
        for k in range(1, n):
            out[k] = compose[out[k - 1], out[k]]
        return out
    lanes = -(-n // steps)
    grid = np.zeros(lanes * steps, functions.dtype)
    grid[:n] = functions
    grid = grid.reshape(lanes, steps).T.copy()
    total = grid[0]
    for t in range(1, steps):
        total = compose[total, grid[t]]
    before = _scan(total[:-1], compose)
    grid[0, 1:] = compose[before, grid[0, 1:]]
    for t in range(1, steps):
        grid[t] = compose[grid[t - 1], grid[t]]
    return grid.T.reshape(-1)[:n]


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    major = np.frombuffer("".join(unicodedata.category(chr(c))[0] for c in range(0x110000)).encode(), np.uint8)
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[major == ord("L")] = LETTER
    classes[major == ord("N")] = DIGIT
    classes[WHITE_SPACE] = BLANK
    classes[32] = SPACE
    return classes


def _symbols(points: np.ndarray) -> np.ndarray:
    kind = _classes()[points]
    symbols = np.array([SYM_LETTER, SYM_DIGIT, SYM_OTHER, SYM_JOIN, SYM_LAST], np.uint8)[kind]
    blank = kind >= SPACE
    symbols[:-1][blank[:-1] & blank[1:]] = SYM_RUN
    if blank[-1]:
        symbols[-1] = SYM_RUN
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        after = np.concatenate([points, [0, 0]])
        one, two = after[quotes + 1], after[quotes + 2]
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SYM_QUOTE1
        longer = np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        symbols[quotes[longer]] = SYM_QUOTE2
    return symbols


def piece_starts(text: str, breaks: np.ndarray | None = None) -> np.ndarray:
    """The character offsets at which pieces start. ``breaks`` are offsets of line feeds that part separate texts."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if not len(points):
        return np.zeros(0, np.int64)
    of_symbol, compose, state_after, starts = _automaton()
    symbols = _symbols(points)
    if breaks is not None:
        symbols[breaks] = SYM_BREAK
    states = state_after[_scan(of_symbol[symbols], compose)]
    return np.flatnonzero(starts[np.concatenate([[ENDED], states[:-1]]), symbols])


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece: the adjacent pair of lowest rank, leftmost first, is merged until none has a rank."""
    if piece in ranks:
        return (ranks[piece],)
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at each byte
    pair_end = lambda at: end[end[at]] if end[at] < n else n + 1
    waiting = [(ranks[piece[at:at + 2]], at, at + 2) for at in range(n - 1) if piece[at:at + 2] in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, at, stop = heapq.heappop(waiting)
        if end[at] < 0 or end[at] == stop or pair_end(at) != stop:
            continue  # one of the two parts has changed since
        end[end[at]], end[at] = -1, stop
        if stop < n:
            before[stop] = at
        for left in (before[at], at):
            if left >= 0 and end[left] < n:
                stop = pair_end(left)
                if (rank := ranks.get(piece[left:stop])) is not None:
                    heapq.heappush(waiting, (rank, left, stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return tuple(ids)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """{token bytes: id} of a rank file: on each line the token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class PairTable:
    """The rank of the token that two adjacent tokens make, looked up for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        pairs = [(left * self.size + right, rank) for token, rank in ranks.items() for k in range(1, len(token))
                 if (left := ranks.get(token[:k])) is not None and (right := ranks.get(token[k:])) is not None]
        keys, values = np.array(pairs, np.int64).reshape(-1, 2).T
        self.levels = []  # hash tables without collisions; what collides in one goes to the next
        while len(keys):
            table = np.full(1 << 20, -1, np.int64)
            slots = self._slots(keys, len(self.levels))
            table[slots] = np.arange(len(keys))
            placed = table[slots] == np.arange(len(keys))
            self.levels.append((np.where(table < 0, -1, keys[table]), np.where(table < 0, 0, values[table])))
            keys, values = keys[~placed], values[~placed]

    @staticmethod
    def _slots(keys: np.ndarray, level: int) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * level * 0x632BE59BD9B4E019 & (1 << 64) - 1)
                >> np.uint64(44)).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        out = np.full(len(keys), _NONE)
        for level, (known, values) in enumerate(self.levels):
            slots = self._slots(keys, level)
            hit = np.flatnonzero(known[slots] == keys)
            out[hit] = values[slots[hit]]
        return out


class Encoder:
    """Encodes texts with one vocabulary; keeps the pieces it has merged."""

    def __init__(self, rank_file: bytes):
        self.ranks = read_ranks(rank_file)
        self.lengths = np.zeros(max(self.ranks.values()) + 1, np.int32)
        for token, rank in self.ranks.items():
            self.lengths[rank] = len(token)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = PairTable(self.ranks)
        self.merged: dict[str, tuple[int, ...]] = {}

    def _merge_new(self, pieces: list[str]) -> None:
        """Merge many short pieces side by side, one pair of each at a time, and keep the results."""
        data = [p.encode() for p in pieces]
        tokens = self.of_byte[np.frombuffer(b"".join(data), np.uint8)]
        piece = np.repeat(np.arange(len(data)), [len(d) for d in data])
        while len(tokens):
            ranks = np.append(self.pairs.ranks(tokens[:-1], tokens[1:]), _NONE)
            ranks[:-1][piece[1:] != piece[:-1]] = _NONE
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(piece)))
            done = best == _NONE
            if done.any():
                ids, ends = tokens[done].tolist(), np.flatnonzero(np.diff(piece[done], append=-1)) + 1
                for k, a, b in zip(piece[done][ends - 1].tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                    self.merged[pieces[k]] = tuple(ids[a:b])
            lowest = np.flatnonzero((ranks == best) & ~done)
            lowest = lowest[np.diff(piece[lowest], prepend=-1) != 0]  # the leftmost of each piece
            tokens[lowest] = ranks[lowest]
            left = ~done
            left[lowest + 1] = False
            tokens, piece = tokens[left], piece[left]

    def _encode_chunk(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.merged) > CACHE_PIECES:
            self.merged.clear()
        line = "\n".join([*texts, ""])
        breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(line, breaks)
        ends = starts.tolist()[1:] + [len(line)]
        pieces = [line[a:b] for a, b in zip(starts.tolist(), ends)]
        new = {p for p in pieces if p not in self.merged}
        self._merge_new([p for p in new if len(p) < LONG_PIECE])
        long = {p: merge_piece(p.encode(), self.ranks) for p in new if len(p) >= LONG_PIECE}
        found = [self.merged.get(p) or long[p] for p in pieces] if long else list(map(self.merged.__getitem__, pieces))
        tokens = np.fromiter(chain.from_iterable(found), np.int32)
        reached = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        at_break = np.searchsorted(starts, breaks)
        first = np.concatenate([[0], reached[at_break[:-1] + 1]])
        return [tokens[a:b] for a, b in zip(first.tolist(), reached[at_break].tolist())]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        chunk, size = [], 0
        for text in texts:
            chunk.append(text)
            size += len(text)
            if size >= CHUNK_CHARS:
                yield from self._encode_chunk(chunk)
                chunk, size = [], 0
        if chunk:
            yield from self._encode_chunk(chunk)


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The content of a rank file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(ranks).items()}


def _decode(tokens: dict[int, bytes], ids: np.ndarray | None) -> bytes:
    return b"".join(map(tokens.__getitem__, () if ids is None else ids.tolist()))


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text", ids: str = "ids", ends: str = "ends",
                 decoded: str | None = None) -> DataFrame:
    """Add the token ids of each text and, for each token, the byte offset at which it ends.

    With ``decoded`` the ids are decoded again in the same pass, to that column. Null
    texts count as empty ones, which have no tokens. No special tokens are added, and
    their names in a text are ordinary text.
    """

    @F.pandas_udf("ids array<int>, ends array<int>" + ", decoded binary" * bool(decoded))
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, tokens = Encoder(ranks), _token_bytes(ranks) if decoded else {}
        for texts in batches:
            found = list(encoder.encode([t or "" for t in texts]))
            columns = {"ids": found, "ends": [np.cumsum(encoder.lengths[x], dtype=np.int32) for x in found]}
            yield pd.DataFrame(columns | ({"decoded": [_decode(tokens, x) for x in found]} if decoded else {}))

    bound_batches(docs.sparkSession)
    names = {ids: "ids", ends: "ends"} | ({decoded: "decoded"} if decoded else {})
    return docs.withColumn("_encoded", encoded(F.col(text_col))).withColumns(
        {name: F.col(f"_encoded.{field}") for name, field in names.items()}).drop("_encoded")


def decode_ids(docs: DataFrame, ranks: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null ids give no bytes."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = _token_bytes(ranks)
        for rows in batches:
            yield pd.Series([_decode(tokens, x) for x in rows])

    bound_batches(docs.sparkSession)
    return docs.withColumn(out, decoded(F.col(ids)))
