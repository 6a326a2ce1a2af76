"""Player ratings against a dense solution, and the ranks they give a roster; all results are made up."""

import random
from datetime import date

import numpy as np
import pytest

from teebox.operators.ratings import past_results, player_ratings, roster_odds_ranks
from teebox.operators.roster import roster_tiers


def dense_ratings(results):
    """The same least-squares problem as one matrix, with a row of its own for each player's pull towards 0."""
    players = sorted({p for _, p, *_ in results})
    events = sorted({t for t, *_ in results})
    matrix = np.zeros((len(results) + len(players), len(players) + len(events)))
    wanted = np.zeros(len(matrix))
    for i, (event, player, score, weight) in enumerate(results):
        matrix[i, players.index(player)] = matrix[i, len(players) + events.index(event)] = weight ** 0.5
        wanted[i] = score * weight ** 0.5
    matrix[len(results):, :len(players)] = np.eye(len(players))
    return dict(zip(players, np.linalg.lstsq(matrix, wanted, rcond=None)[0]))


@pytest.mark.parametrize("events,players", [(1, 3), (12, 40)])
def test_ratings_equal_dense_solution(spark, events, players):
    rng = random.Random(4)
    results = [(t, p, rng.gauss(p / 10 - t, 2), rng.choice([0.5, 1.0, 2.0, 4.0]))
               for t in range(events) for p in range(players) if events == 1 or rng.random() < 0.4]
    results += [(900, 9000, 3.0, 1.0)]  # met nobody else
    rows = spark.createDataFrame(results, "tournament_id BIGINT, player_id BIGINT, score DOUBLE, weight DOUBLE")
    got = {r.player_id: r.rating for r in player_ratings(rows).collect()}
    assert got == pytest.approx(dense_ratings(results), abs=1e-7)


def test_no_results_give_no_ratings(spark):
    none = spark.createDataFrame([], "tournament_id BIGINT, player_id BIGINT, score DOUBLE, weight DOUBLE")
    assert player_ratings(none).collect() == []


def test_what_counts_as_a_result(spark):
    latest = spark.createDataFrame([(1, 1, "E", 4, 18), (1, 2, "+9", 2, 18), (1, 3, "-3", 1, 9), (1, 4, "DQ", 2, 18), (1, 5, "-1", 1, 0),
                                    (1, 6, "-1", None, 18), (1, 7, "-", 4, 18), (1, 8, None, 4, 18), (2, 1, "-8", 4, 18)],
                                   "tournament_id BIGINT, player_id BIGINT, total_to_par STRING, current_round INT, holes_played INT")
    tournaments = spark.createDataFrame([(1, date(2024, 3, 31)), (2, date(2024, 4, 1))], "tournament_id BIGINT, end_date DATE")
    got = past_results(latest, tournaments, date(2024, 4, 1)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 0.0, 4.0), (1, 2, 4.5, 2.0), (1, 3, -6.0, 0.5)]


def test_ranks_share_ties_and_fill_the_top_tier(spark):
    roster = spark.createDataFrame([(1, p, "Pat", str(p)) for p in range(5)] + [(2, 3, "Pat", "3")],
                                   "tournament_id BIGINT, player_id BIGINT, first_name STRING, last_name STRING")
    ratings = spark.createDataFrame([(0, -1.234), (1, 0.125), (2, -1.231), (3, 2.0), (77, -9.0)], "player_id BIGINT, rating DOUBLE")
    ranked = roster_odds_ranks(roster, ratings)
    assert sorted(map(tuple, ranked.collect())) == [
        (1, 0, -1.23, 1), (1, 1, 0.13, 3), (1, 2, -1.23, 1), (1, 3, 2.0, 4), (1, 4, None, 21), (2, 3, 2.0, 1)]
    tiers = roster_tiers(roster.join(ranked, ["tournament_id", "player_id"])).where("tournament_id = 1").collect()
    assert sorted((r.player_id, r.tier) for r in tiers) == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 2)]
