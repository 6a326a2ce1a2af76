"""Vector links against all pairwise cosines."""

import numpy as np

from teebox.llm.cap_filters import cap_threshold, code_size, passed_filters, unit, vector_groups


def brute(rows, similarity):
    units = {i: unit(v) if label is not None else None for i, v, label in rows}
    links = {i: set() for i, *_ in rows}
    for i, v, label in rows:
        for j, w, other in rows:
            if i != j and label == other and units[i] is not None and units[j] is not None and len(v) == len(w):
                if units[i] @ units[j] >= similarity:
                    links[i].add(j)
    out = {}
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            for k in links[todo.pop()] - reached:
                reached.add(k)
                todo.append(k)
        out[i] = (len(links[i]), min(reached), min(reached) == i)
    return out


def meet(a, b, size, threshold):
    """Whether two unit vectors pass a common filter."""
    row, filters = passed_filters(np.stack([a, b]), size, threshold)
    return len(np.intersect1d(filters[row == 0], filters[row == 1])) > 0


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for group in range(60):
        centre = rng.standard_normal(32)
        for _ in range(rng.integers(1, 9) if group else 60):  # one large group
            rows.append((len(rows), (centre + rng.standard_normal(32) * 0.15).astype(np.float32).tolist(), int(group % 3)))
    rows += [(len(rows) + k, rows[5][1], rows[5][2]) for k in range(4)]  # copies
    odd = [None, [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [None] + [1.0] * 31, [], [1.0, 2.0], [2.0, 4.0]]
    rows += [(len(rows) + k, v, 0) for k, v in enumerate(odd)]
    rows += [(len(rows) + k, rows[5][1], None) for k in range(2)]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT").repartition(3)
    want = brute(rows, 0.93)
    for block_rows in (512, 16):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_groups(vectors, block_rows=block_rows).collect()}
        assert got == want


def test_recall_at_the_least_similarity():
    rng = np.random.default_rng(1)
    for vectors in (10_000, 1_000_000):
        size = code_size(vectors)
        threshold, met = cap_threshold(size, 0.93), 0
        for _ in range(400):
            a = unit(rng.standard_normal(64))
            b = rng.standard_normal(64)
            b = unit(b - (b @ a) * a)
            b = 0.93 * a + np.sqrt(1 - 0.93**2) * b
            met += meet(a, b, size, threshold)
        assert met >= 0.98 * 400


def test_recall_of_vectors_with_most_length_in_one_half():
    rng = np.random.default_rng(2)
    for first_half in (0.9, 0.1):
        spread = np.sqrt(np.repeat([first_half, 1 - first_half], 32))
        for vectors in (50_000, 1_000_000):
            size = code_size(vectors)
            threshold, met = cap_threshold(size, 0.93), 0
            for _ in range(400):
                a = unit(rng.standard_normal(64) * spread)
                b = rng.standard_normal(64) * spread
                b = 0.93 * a + np.sqrt(1 - 0.93**2) * unit(b - (b @ a) * a)
                met += meet(a, b, size, threshold)
            assert met >= 0.98 * 400


def test_few_dimensions_use_the_filters_too(spark):
    rng = np.random.default_rng(6)
    for size in (1, 2, 5, 15):
        centres = rng.standard_normal((40, size))
        rows = [(k, (centres[k % 40] + rng.standard_normal(size) * 0.05).tolist(), 0) for k in range(120)]
        got = vector_groups(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"), similarity=0.97).collect()
        want = brute(rows, 0.97)
        links = sum(n for n, *_ in want.values())
        assert 0.98 * links <= sum(r.n_links for r in got) <= links and all(r.n_links <= want[r.vec_id][0] for r in got)


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    assert vector_groups(vectors).collect() == []
