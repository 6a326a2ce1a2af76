"""Player ratings from past results, and the odds ranks that they give upcoming rosters.

A result is a score per 18 holes, weighted by the rounds behind it. It is explained by the
player's rating plus the tournament's difficulty; ratings are drawn towards 0, so one good
round doesn't make a favourite, and the least-squares solution is unique.

For given difficulties each rating is a weighted mean. What is left is one linear equation
for each tournament, solved by conjugate gradients. A step sends the difficulties' current
direction to the results and back: two shuffles of results, however many players there are.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teebox.functions.scores import parse_signed_int
from teebox.operators.roster import DEFAULT_ODDS_RANK
from teebox.staging import staged

HOLES = 18
#: The part of the equations' first squared error at which the solution is good enough.
TOLERANCE = 1e-22


def past_results(latest: DataFrame, tournaments: DataFrame, day: date) -> DataFrame:
    """(tournament_id, player_id, score, weight) of tournaments that ended before ``day``.

    The score to par is that of 18 holes; the weight counts rounds. Rows without a
    readable score or without a hole played are no results.
    """
    ended = tournaments.where(F.col("end_date") < F.lit(day)).select("tournament_id")
    to_par = F.when(F.col("total_to_par") == "E", F.lit(0)).otherwise(parse_signed_int(F.col("total_to_par")))
    holes = HOLES * (F.col("current_round") - 1) + F.col("holes_played")
    rows = latest.join(ended, "tournament_id", "left_semi").select(
        "tournament_id", "player_id", to_par.alias("to_par"), holes.alias("holes"))
    return rows.where("to_par IS NOT NULL AND holes > 0").select(
        "tournament_id", "player_id", (F.lit(float(HOLES)) * F.col("to_par") / F.col("holes")).alias("score"),
        (F.col("holes") / F.lit(float(HOLES))).alias("weight"))


def _weighted(name: str) -> Column:
    return F.sum(F.col("weight") * F.col(name))


def player_ratings(results: DataFrame) -> DataFrame:
    """(player_id, rating): the ratings r that, with some difficulties d, minimise
    the sum of weight * (score - r - d)^2 over the results plus the sum of r^2 over the players."""
    mass = (F.sum("weight") + 1).alias("mass")
    means = results.groupBy("player_id").agg(mass, (_weighted("score") / (F.sum("weight") + 1)).alias("mean"))
    results = staged(results.join(means, "player_id"), "results")
    by_player = Window.partitionBy("player_id")

    def through_players(directions: DataFrame) -> DataFrame:
        """What moving the difficulties in a direction does to each tournament by way of its players' ratings."""
        moved = results.join(directions, "tournament_id").withColumn("moved", _weighted("direction").over(by_player) / F.col("mass"))
        return moved.groupBy("tournament_id").agg(_weighted("moved").alias("moved"))

    error = F.col("error") / F.col("total")
    steps = staged(results.groupBy("tournament_id").agg(
        F.sum("weight").alias("total"), F.sum(F.col("weight") * (F.col("score") - F.col("mean"))).alias("error"))
        .select("tournament_id", "total", F.lit(0.0).alias("difficulty"), "error", error.alias("direction")), "difficulties")
    squared_error = F.sum(F.col("error") * error)
    left = first = steps.agg(squared_error).first()[0] or 0.0
    while left > TOLERANCE * first:
        image = F.col("total") * F.col("direction") - F.col("moved")
        steps = staged(steps.join(through_players(steps.select("tournament_id", "direction")), "tournament_id")
                       .withColumn("image", image).drop("moved"), "difficulties")
        length = left / steps.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        steps = steps.select("tournament_id", "total", (F.col("difficulty") + length * F.col("direction")).alias("difficulty"),
                             (F.col("error") - length * F.col("image")).alias("error"), "direction")
        now = steps.agg(squared_error).first()[0]
        steps = steps.withColumn("direction", error + now / left * F.col("direction"))
        left = now
    solved = results.join(steps.select("tournament_id", "difficulty"), "tournament_id")
    return solved.groupBy("player_id").agg((F.first("mean") - _weighted("difficulty") / F.first("mass")).alias("rating"))


def roster_odds_ranks(roster: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each roster player's rating to two decimals and odds rank: 1 + players of the roster with a lower rating.

    Players without results have no rating and the rank of a freshly loaded roster.
    """
    rated = roster.select("tournament_id", "player_id").join(
        ratings.select("player_id", (F.round("rating", 2) + F.lit(0.0)).alias("rating")), "player_id", "left")
    lower = F.rank().over(Window.partitionBy("tournament_id").orderBy(F.col("rating").asc_nulls_last()))
    return rated.select("tournament_id", "player_id", "rating",
                        F.when(F.col("rating").isNull(), DEFAULT_ODDS_RANK).otherwise(lower).cast("int").alias("odds_rank"))
