"""Byte-level BPE against the tiktoken library, and as a round trip."""

import os
import random

import numpy as np
import pytest
import tiktoken

from teebox.llm.byte_bpe import Encoder, decode_ids, encode_texts, merge_piece, piece_starts, rank_file, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# made-up texts
TEXTS = ["", " ", "  ", "a", " a", "  a", "\n a", " \na\n", "don't we'll they've I'm 'sad 'tis ''s !'s '", "x'llama y're 're 'r",
         "12 345abc  6\t7", "é à ü 　 漢字かな １２ ½", "🙂🙂 👩‍👩‍👧 ok", "<|endoftext|> ###$$$ x", "a" * 3000, " " * 500 + "b" + " " * 70,
         "'" * 130, "\r\n\r\n  \x1c\x85 end  "]


@pytest.fixture(scope="module")
def ranks():
    return rank_file()


@pytest.fixture(scope="module")
def theirs(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})


def test_ids_equal_the_library_on_odd_and_random_texts(ranks, theirs):
    ours, rng = Encoder(ranks), random.Random(5)
    alphabet = "ab sS'trevlmd \n\t19é漢!.   "
    texts = TEXTS + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(300))) for _ in range(600)]
    for text, ids in zip(texts, ours.encode(texts), strict=True):
        assert ids.tolist() == theirs.encode_ordinary(text), repr(text)


def test_long_piece_merges_like_the_library(ranks, theirs):
    rng = random.Random(2)
    piece = "".join(rng.choice("abcdefgh") for _ in range(20_000))
    assert list(merge_piece(piece.encode(), read_ranks(ranks))) == theirs.encode_ordinary(piece)


def test_pieces_cover_the_text():
    for text in TEXTS:
        starts = piece_starts(text)
        assert (starts[:1] == 0).all() and (np.diff(starts) > 0).all()


def test_round_trip_and_offsets(spark, ranks):
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, encoded STRING").repartition(3)
    got = decode_ids(encode_texts(docs, ranks, decoded="same_pass"), ranks).collect()
    assert len(got) == len(rows)
    for r in got:
        whole = (r.text or "").encode()
        assert bytes(r.decoded) == bytes(r.same_pass) == whole and r.encoded == "kept" and len(r.ids) == len(r.ends)
        assert (r.ends[-1] if r.ends else 0) == len(whole)


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "text STRING")
    assert encode_texts(docs, ranks).collect() == []
