"""Removal of repeated passages against a brute-force search of all windows."""

import random
from collections import Counter

import pytest

from teebox.llm.substrings import drop_repeated_passages, level_lengths


def brute(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return out


@pytest.mark.parametrize("window", [5, 35, 50])
def test_equals_brute_force(spark, window):
    rng = random.Random(window)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyzé") + str(rng.randrange(30))
    passages = [[word() for _ in range(rng.randrange(window - 3, 3 * window))] for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [[word() for _ in range(rng.randrange(0, 2 * window))]]
        for _ in range(rng.randrange(3)):
            p = list(rng.choice(passages))
            a = rng.randrange(0, max(1, len(p) // 3))
            if rng.random() < 0.5:
                p[rng.randrange(len(p))] = word()
            parts += [p[a:], [word() for _ in range(rng.randrange(0, 9))]]
        texts.append(rng.choice([" ", "\n", "\t "]).join(w for part in parts for w in part))
    texts += [texts[3], texts[3], None, "", "   ", "a " * (3 * window), "b " * window, "x y " * (window + 1)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, n INT").repartition(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_passages(docs, window=window).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, window)


def test_null_and_repeated_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (1, text), (2, "short"), (2, "short"), (2, text + " tail")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = drop_repeated_passages(docs).collect()
    assert len(got) == 5 and {r.n_removed for r in got if r.doc_id is None} == {0}
    assert {r.kept for r in got if r.doc_id == 1} == {""}
    assert drop_repeated_passages(docs.limit(0)).collect() == []


def test_lengths_double():
    assert level_lengths(35) == [18, 35] and level_lengths(100) == [13, 25, 50, 100] and level_lengths(5) == [5]
