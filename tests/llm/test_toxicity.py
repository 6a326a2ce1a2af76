"""Tagging toxic spans: forward-backward against enumeration, and held-out accuracy on made-up documents."""

import random
from itertools import product

import numpy as np
import pytest

from teebox.llm.toxicity import FEATURE_BITS, Field, add_toxicity, marginals, train_tagger

BAD = ["grobble", "snarfed", "vexmoid"]  # made-up insults


def make_docs(rng, n):
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 80))]
        toxic = rng.random() < 0.25
        for _ in range(rng.randrange(1, 4) * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(BAD).title() + rng.choice(["", ",", "!"]))
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_marginals_equal_enumeration_of_all_taggings():
    rng = np.random.default_rng(2)
    field = Field(rng.normal(0, 2, 1 << FEATURE_BITS), 0.3, np.log([0.7, 0.3]), np.log([[0.9, 0.1], [0.4, 0.6]]))
    features = rng.integers(0, 1 << FEATURE_BITS, (23, 3))
    opens = np.zeros(23, bool)
    opens[[0, 9, 10]] = True
    got = marginals(field, features, opens)[0]
    score = field.bias + field.weights[features].sum(1)
    for a, b in ((0, 9), (9, 10), (10, 23)):
        mass, total = np.zeros(b - a), 0.0
        for tags in product((0, 1), repeat=b - a):
            w = field.first[tags[0]] + sum(field.moves[x, y] for x, y in zip(tags, tags[1:])) + np.dot(tags, score[a:b])
            total += np.exp(w)
            mass += np.exp(w) * np.array(tags)
        assert np.allclose(got[a:b], mass / total)


def test_held_out_accuracy_and_spans(spark):
    rows = make_docs(random.Random(8), 900)
    docs = spark.createDataFrame([r[:2] + (0.5,) for r in rows] + [(-1, None, 0.5), (-2, "", 0.5), (None, "ÉÉ 漢 vexmoid ok", 0.5)],
                                 "doc_id BIGINT, text STRING, score DOUBLE")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 3] + [(None, 1), (5, None)], "doc_id BIGINT, toxic INT")
    got = {r.doc_id: r for r in add_toxicity(docs, train_tagger(docs, labels)).collect()}
    held = [(got[i].toxicity.score >= 0.5, t == 1) for i, _, t in rows if i % 3 == 0]
    assert np.mean([a == b for a, b in held]) > 0.98
    assert got[-1].toxicity.score == got[-2].toxicity.score == 0 and got[-1].toxicity.starts == []
    odd = got[None]
    assert [odd.text[a:b] for a, b in zip(odd.toxicity.starts, odd.toxicity.ends)] == ["vexmoid"]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([], "doc_id BIGINT, toxic INT")
    assert add_toxicity(docs, train_tagger(docs, labels)).collect()[0].toxicity.score < 0.5
    assert add_toxicity(docs.limit(0), train_tagger(docs, labels)).collect() == []


def test_scores_do_not_depend_on_the_order_of_rows(spark):
    rows = make_docs(random.Random(5), 700)
    rows += [(i + 5000, t + " " + " ".join(["plain words"] * 4000), x) for i, t, x in rows[:3]]  # long texts count in full
    found = []
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame([r[:2] for r in order], "doc_id BIGINT, text STRING").repartition(3 if order is rows else 5)
        labels = spark.createDataFrame([(i, t) for i, _, t in order], "doc_id BIGINT, toxic INT")
        scored = add_toxicity(docs, train_tagger(docs, labels, toxic_docs=40, clean_docs=600, tokens=30_000))
        found.append({r.doc_id: r.toxicity.score for r in scored.collect()})
    assert found[0] == pytest.approx(found[1], abs=1e-9)
