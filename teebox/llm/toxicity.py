"""Toxic documents and spans by a linear-chain conditional random field.

Tokens carry one of two tags, clean or toxic. Training tokens get their tags from
document labels: the word forms and beginnings that best explain the toxic
documents, and hardly occur in clean ones, are toxic. The field learns a weight
for each hashed token feature and for each tag transition by maximum likelihood.
Forward-backward marginals then give the offending spans and, over the spans, the
document's score. All sums run over many documents at once as array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teebox.llm.batches import bound_batches
from teebox.llm.words import word_bounds, word_hashes
from teebox.staging import staged

FEATURE_BITS = 20
#: Bytes of a word that its features cover: all of it, and two beginnings.
PREFIXES = (None, 4, 6)
_BREAKS = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])
_CHUNK_BYTES = 1 << 20


def _lowered(text: str | None) -> bytes:
    """Lower case with as many characters as before, so that offsets hold."""
    text = text or ""
    low = text.lower()
    return low.encode() if len(low) == len(text) else text.encode().lower()


def token_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the tokens, and their hashed features, one row per token."""
    starts, ends = word_bounds(data, _BREAKS)
    columns = []
    for k, length in enumerate(PREFIXES):
        stops = ends if length is None else np.minimum(ends, starts + length)
        hashed = word_hashes(data, starts, stops) * np.uint64(2 * k + 1)
        columns.append((hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))
    return starts, ends, np.stack(columns, axis=1)


@dataclass
class Field:
    """Weights of the features, and the logarithms of the first tag's and the transitions' potentials."""

    weights: np.ndarray
    bias: float
    first: np.ndarray
    moves: np.ndarray


def marginals(field: Field, features: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """P(toxic) of each token by forward-backward, with the normalised forward and backward vectors.

    ``opens`` marks the first token of each document. Tokens are cut into equal lanes
    that advance together; what enters a lane comes from the products of the lanes
    before it, so the result is that of one pass over each document.
    """
    n = len(features)
    steps = max(1, int(np.sqrt(n) / 4))
    lanes = -(-n // steps)
    score = field.bias + sum(field.weights[features[:, k]] for k in range(features.shape[1]))
    toxic = np.full(lanes * steps, 0.5)
    toxic[:n] = 1 / (1 + np.exp(-np.clip(score, -40, 40)))
    open_ = np.ones(lanes * steps, bool)
    open_[:n] = opens
    toxic, open_ = toxic.reshape(lanes, steps).T.copy(), open_.reshape(lanes, steps).T.copy()
    move, first = np.exp(field.moves), np.exp(field.first)
    # matrix[i][j] at a token: from tag i before it to its own tag j; an opening token forgets what was before
    def entry(t: int, i: int, j: int) -> np.ndarray:
        return np.where(open_[t], first[j], move[i, j]) * (toxic[t] if j else 1 - toxic[t])

    product = [[np.ones(lanes), np.zeros(lanes)], [np.zeros(lanes), np.ones(lanes)]]
    for t in range(steps):
        m = [[entry(t, i, j) for j in (0, 1)] for i in (0, 1)]
        product = [[p[0] * m[0][j] + p[1] * m[1][j] for j in (0, 1)] for p in product]
        total = product[0][0] + product[0][1] + product[1][0] + product[1][1]
        product = [[x / total for x in p] for p in product]
    (p00, p01), (p10, p11) = [[x.tolist() for x in p] for p in product]
    enter, leave = np.empty((lanes, 2)), np.empty((lanes, 2))
    a, b = 0.5, 0.5
    for k in range(lanes):
        enter[k] = a, b
        a, b = a * p00[k] + b * p10[k], a * p01[k] + b * p11[k]
        a, b = a / (a + b), b / (a + b)
    a, b = 0.5, 0.5
    for k in range(lanes - 1, -1, -1):
        leave[k] = a, b
        a, b = p00[k] * a + p01[k] * b, p10[k] * a + p11[k] * b
        a, b = a / (a + b), b / (a + b)
    forward, backward = np.empty((2, steps, lanes)), np.empty((2, steps, lanes))
    a, b = enter.T
    for t in range(steps):
        a, b = a * entry(t, 0, 0) + b * entry(t, 1, 0), a * entry(t, 0, 1) + b * entry(t, 1, 1)
        total = a + b
        a, b = forward[0, t], forward[1, t] = a / total, b / total
    a, b = leave.T
    for t in range(steps - 1, -1, -1):
        backward[0, t], backward[1, t] = a, b
        a, b = entry(t, 0, 0) * a + entry(t, 0, 1) * b, entry(t, 1, 0) * a + entry(t, 1, 1) * b
        total = a + b
        a, b = a / total, b / total
    flat = lambda x: x.transpose(0, 2, 1).reshape(2, -1)[:, :n]
    forward, backward = flat(forward), flat(backward)
    both = forward * backward
    return both[1] / both.sum(0), forward, backward


def _toxic_features(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Features that occur in toxic documents far more often than chance allows, and hardly in clean ones.

    A feature counts once for each toxic document and once for each token before it,
    whichever is less, so that copies of one document don't vouch for its rare words.
    """
    size = 1 << FEATURE_BITS
    docs = np.repeat(np.arange(len(features)), [len(f) for f in features])
    before = np.concatenate([[0], *[f[:, 0] for f in features]])[:-1]
    bad = toxic[docs]
    clean, hits = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for k in range(features[0].shape[1]):
        flat = np.concatenate([f[:, k] for f in features])
        count = lambda other, rows: np.bincount(np.unique(other[rows] * np.int64(size) + flat[rows]) % size, minlength=size)
        clean += count(docs, ~bad)
        hits += np.minimum(count(docs, bad), count(before, bad))
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    rate = np.maximum(hits / np.maximum(hits + clean, 1), 1e-9)
    gain = hits * np.log(rate / share) + clean * np.log(np.maximum(1 - rate, 1e-9) / (1 - share))
    chance = np.log(max(np.count_nonzero(hits + clean >= 3), 2))  # what the best of so many gains by chance
    return (rate >= 0.9) & (gain > chance)


def tag_training_tokens(features: list[np.ndarray], toxic: np.ndarray) -> list[np.ndarray]:
    """A tag for each token of each document, from document labels. Tokens of clean documents are clean."""
    chosen = _toxic_features(features, toxic)
    return [chosen[f].any(axis=1) if t else np.zeros(len(f), bool) for f, t in zip(features, toxic)]


def fit_field(features: list[np.ndarray], tags: list[np.ndarray], rounds: int = 25, decay: float = 1e-7) -> Field:
    """Fit the field to tagged tokens by gradient ascent on the likelihood of the tags, with a step size per weight."""
    kept = [k for k, f in enumerate(features) if len(f)]
    field = Field(np.zeros(1 << FEATURE_BITS), -2.0, np.log([0.9, 0.1]), np.log([[0.9, 0.1], [0.5, 0.5]]))
    if not kept:
        return field
    flat, truth = np.concatenate([features[k] for k in kept]), np.concatenate([tags[k] for k in kept]).astype(float)
    opens = np.zeros(len(flat), bool)
    opens[np.cumsum([0] + [len(features[k]) for k in kept[:-1]])] = True
    inner = np.flatnonzero(~opens)
    tag = truth.astype(int)
    seen_first = np.bincount(tag[opens], minlength=2)
    seen_moves = np.bincount(2 * tag[inner - 1] + tag[inner], minlength=4).reshape(2, 2)
    squares = np.full(len(field.weights), 1e-6)
    bias_squares = 1e-6
    for _ in range(rounds):
        p, forward, backward = marginals(field, flat, opens)
        miss = truth - p
        slope = sum(np.bincount(flat[:, k], miss, len(field.weights)) for k in range(flat.shape[1]))
        slope -= decay * len(flat) * field.weights
        squares += slope**2
        field.weights = field.weights + slope / np.sqrt(squares)
        bias_squares += miss.sum() ** 2
        field.bias += 0.5 * miss.sum() / np.sqrt(bias_squares)
        # expected transitions; the token's own potential is in its forward vector up to a factor per tag
        score = field.bias + sum(field.weights[flat[inner, k]] for k in range(flat.shape[1]))
        own = 1 / (1 + np.exp(-np.clip(score, -40, 40)))
        move = np.exp(field.moves)
        joint = np.stack([forward[i, inner - 1] * move[i, j] * (own if j else 1 - own) * backward[j, inner]
                          for i in (0, 1) for j in (0, 1)])
        expected = (joint / joint.sum(0)).sum(1).reshape(2, 2)
        field.moves = np.log(np.exp(field.moves) * ((seen_moves + 0.5) / (expected + 0.5)) ** 0.3)
        field.moves -= np.log(np.exp(field.moves).sum(1, keepdims=True))
        expected = np.array([(1 - p[opens]).sum(), p[opens].sum()])
        field.first = np.log(np.exp(field.first) * ((seen_first + 0.5) / (expected + 0.5)) ** 0.3)
        field.first -= np.log(np.exp(field.first).sum())
    return field


def _training_rows(labelled: DataFrame, docs: DataFrame, id_col: str, text_col: str, label_col: str, toxic_docs: int,
                   clean_docs: int, tokens: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Token features and labels of a bounded sample of labelled documents, in the order of a hash of their ids."""
    mixed = F.xxhash64(F.col(id_col), F.lit("sample"))
    of_label = lambda value, n: labelled.where(F.col(label_col) == value).select(id_col, label_col).orderBy(
        mixed, id_col).limit(n)
    sample = F.broadcast(of_label(1, toxic_docs).unionByName(of_label(0, clean_docs)).distinct())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [token_features(np.frombuffer(_lowered(text), np.uint8))[2] for text in batch["text"]]
            yield pd.DataFrame({"mixed": batch["mixed"], "toxic": batch["toxic"], "tokens": list(map(len, found)),
                                "features": [f.astype("<i4").tobytes() for f in found]})

    rows = docs.select(id_col, F.col(text_col).alias("text")).join(sample, id_col).select(
        mixed.alias("mixed"), "text", F.col(label_col).cast("int").alias("toxic"))
    rows = staged(rows.mapInPandas(read, "mixed bigint, toxic int, tokens bigint, features binary"), "training-rows")
    # rows are taken in order while their tokens fit; each is taken whole
    sizes = rows.select("mixed", "toxic", "tokens").toPandas().sort_values(["mixed", "tokens"])
    by_label = sizes.groupby("toxic")
    fits = (by_label["tokens"].cumsum() <= tokens) | (by_label.cumcount() == 0)
    taken = F.lit(False)
    for label, last in sizes[fits].groupby("toxic")["mixed"].max().items():
        taken |= (F.col("toxic") == int(label)) & (F.col("mixed") <= int(last))
    rows = rows.where(taken).toPandas().sort_values(["mixed", "features"])
    features = [np.frombuffer(bytes(x), "<i4").reshape(-1, len(PREFIXES)) for x in rows["features"]]
    return features, rows["toxic"].to_numpy() == 1


def train_tagger(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", toxic_docs: int = 1000, clean_docs: int = 5000,
                 tokens: int = 4_000_000) -> Field:
    """Fit a field to at most ``toxic_docs`` and ``clean_docs`` labelled documents, with ``tokens`` tokens of each kind.

    Which documents these are depends on a hash of their ids alone, not on the order of
    rows. All of them tell which words are toxic; the toxic ones and as many clean ones,
    500 at least, then set the weights. Rows with a null id or label don't count. Without
    labelled documents every score is near zero.
    """
    features, toxic = _training_rows(labelled, docs, id_col, text_col, label_col, toxic_docs, clean_docs, tokens)
    tags = tag_training_tokens(features, toxic) if len(features) else []
    clean = np.flatnonzero(~toxic)[: max(500, int(toxic.sum()))]
    used = np.concatenate([np.flatnonzero(toxic), clean]).astype(int)
    return fit_field([features[k] for k in used], [tags[k] for k in used])


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    at = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > _CHUNK_BYTES:
            yield at, k
            at, size = k, 0
        size += len(text) + 1
    if texts:
        yield at, len(texts)


def score_texts(field: Field, texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Score, span starts and span ends (code points) of each text.

    A span is a run of tokens that are likelier toxic than not. The score is the
    probability that one of the spans is toxic, or the largest marginal without spans.
    """
    data = [_lowered(t) for t in texts]
    scores, starts_of, ends_of = np.zeros(len(data)), [np.zeros(0, np.int32)] * len(data), [np.zeros(0, np.int32)] * len(data)
    for a, b in _chunks(data):
        whole = np.frombuffer(b"\n".join(data[a:b]), np.uint8)
        lengths = np.array([len(x) + 1 for x in data[a:b]])
        doc_starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        starts, ends, features = token_features(whole)
        if not len(starts):
            continue
        doc = np.searchsorted(doc_starts, starts, side="right") - 1
        opens = np.concatenate([[True], doc[1:] != doc[:-1]])
        p = marginals(field, features, opens)[0]
        np.maximum.at(scores, a + doc, np.minimum(p, 0.499999))
        hot = np.flatnonzero(p >= 0.5)
        if not len(hot):
            continue
        new = np.concatenate([[True], (np.diff(hot) > 1) | (doc[hot[1:]] != doc[hot[:-1]])])
        run = np.cumsum(new) - 1
        best = np.zeros(run[-1] + 1)
        np.maximum.at(best, run, p[hot])
        first, last = hot[new], hot[np.concatenate([new[1:], [True]])]
        of = doc[first]
        none = np.ones(b - a)
        np.multiply.at(none, of, 1 - best)
        toxic = np.unique(of)
        scores[a + toxic] = 1 - none[toxic]
        for k in toxic.tolist():
            text = whole[doc_starts[k]:doc_starts[k] + lengths[k]]
            points = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
            mine = of == k
            starts_of[a + k] = points[starts[first[mine]] - doc_starts[k]].astype(np.int32)
            ends_of[a + k] = points[ends[last[mine]] - doc_starts[k]].astype(np.int32)
    return scores, starts_of, ends_of


def add_toxicity(docs: DataFrame, field: Field, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """Add a struct with ``score`` (0 to 1) and the offending spans' ``starts`` and ``ends`` in code points.

    Null and empty texts score 0 and have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("score double, starts array<int>, ends array<int>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            scores, starts, ends = score_texts(shared.value, texts.tolist())
            yield pd.DataFrame({"score": scores, "starts": starts, "ends": ends})

    bound_batches(docs.sparkSession)
    return docs.withColumn(out, scored(F.col(text_col)))
