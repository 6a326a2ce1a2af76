"""One-to-one links between board and field names, against a search of all assignments; all names are made up."""

import itertools

import numpy as np

from teebox.operators.matching import cheapest_assignment, link_field_players


def test_assignment_equals_search_of_all():
    rng = np.random.default_rng(3)
    for _ in range(300):
        rows = int(rng.integers(1, 5))
        columns = int(rng.integers(rows, 6))
        costs = rng.integers(0, 7, (rows, columns)).astype(float)
        costs[rng.random(costs.shape) < 0.2] = np.inf
        costs[:, 0] = np.where(np.isinf(costs).all(axis=1), 1, costs[:, 0])
        every = [sum(costs[r, c] for r, c in enumerate(chosen)) for chosen in itertools.permutations(range(columns), rows)]
        if np.isinf(min(every)):
            continue
        given = cheapest_assignment(costs)
        assert len(set(given.tolist())) == rows and costs[np.arange(rows), given].sum() == min(every)


def test_no_field_name_is_given_twice(spark):
    names = spark.createDataFrame([(1, "Jon Hall"), (1, "Jan Hall"), (1, "Al Ray"), (1, "Nobody Else"), (1, None), (1, ""), (2, "Jo Hill"), (3, "Pat A")],
                                  "tournament_id BIGINT, clean STRING")
    field = spark.createDataFrame(
        [(1, 1, "John Hall", "1"), (1, 2, "WITHDRAWN - Joan Hall", "2"), (1, 3, "al-ray", "3"), (1, 4, "Al Ray", "4"), (1, 5, "Al Roy", "5"), (2, 1, "Jo Hall", "1")],
        "tournament_id BIGINT, line_no INT, player STRING, rank STRING").selectExpr("tournament_id", "line_no", "player", "CAST(rank AS INT) rank")
    got = sorted(map(tuple, link_field_players(names, field).collect()), key=str)
    assert got == sorted([
        (1, "alray", "alray", "al-ray", 3, 0), (1, "janhall", "joanhall", "Joan Hall", 2, 1), (1, "jonhall", "johnhall", "John Hall", 1, 1),
        (1, "nobodyelse", None, None, None, None), (2, "johill", "johall", "Jo Hall", 1, 1), (3, "pata", None, None, None, None)], key=str)


def test_links_have_the_smallest_sum_of_edits(spark):
    """Taking the nearest name first would link abcd to abce and leave the other two 5 apart."""
    names = spark.createDataFrame([(1, "abcd"), (1, "abcefghi")], "tournament_id BIGINT, clean STRING")
    field = spark.createDataFrame([(1, 1, "abce", 1), (1, 2, "abc", 2)], "tournament_id BIGINT, line_no INT, player STRING, rank INT")
    got = link_field_players(names, field).collect()
    assert {r.key: (r.field_key, r.distance) for r in got} == {"abcd": ("abc", 1), "abcefghi": ("abce", 4)}
