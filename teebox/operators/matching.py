"""Links between the players on a board and those in its field, one to one, where spellings differ."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teebox.functions.names import match_key
from teebox.operators.roster import field_keys

#: The most edits between the keys of partners. Staying alone counts as one more.
MOST_EDITS = 5


def cheapest_assignment(costs: np.ndarray) -> np.ndarray:
    """The column given to each row so that no column is given twice and the costs have the smallest sum.

    There must be at least as many columns as rows. Rows join one after the other; each
    takes the cheapest chain of moves that ends at a free column, at prices that keep
    every earlier row content.
    """
    n_rows, n_columns = costs.shape
    row_price, column_price = np.zeros(n_rows), np.zeros(n_columns)
    holder = np.full(n_columns, -1)
    for new in range(n_rows):
        reach, came_from = np.full(n_columns, np.inf), np.full(n_columns, -1)
        done = np.zeros(n_columns, bool)
        row, column, paid = new, -1, 0.0
        while True:
            through = paid + costs[row] - row_price[row] - column_price
            closer = ~done & (through < reach)
            reach[closer], came_from[closer] = through[closer], column
            column = int(np.where(done, np.inf, reach).argmin())
            paid = reach[column]
            if holder[column] < 0:
                break
            done[column] = True
            row = holder[column]
        row_price[new] += paid
        row_price[holder[done]] += paid - reach[done]
        column_price[done] -= paid - reach[done]
        while column >= 0:  # everyone on the chain moves on by one
            before = came_from[column]
            holder[column] = holder[before] if before >= 0 else new
            column = before
    given = np.empty(n_rows, int)
    given[holder[holder >= 0]] = np.flatnonzero(holder >= 0)
    return given


def _partners(pairs: pd.DataFrame) -> pd.DataFrame:
    """The cheapest links of one tournament among its pairs of similar keys."""
    left, keys = pd.factorize(pairs["key"])
    right, field = pd.factorize(pairs["field_key"])
    # each board key has a column of its own for staying alone
    costs = np.full((len(keys), len(field) + len(keys)), np.inf)
    costs[np.arange(len(keys)), len(field) + np.arange(len(keys))] = MOST_EDITS + 1
    costs[left, right] = pairs["distance"]
    linked = cheapest_assignment(costs)[left] == right
    return pairs[linked]


def link_field_players(names: DataFrame, field: DataFrame) -> DataFrame:
    """One row per tournament and board key with the field player it is linked to, or nulls.

    Equal keys are partners. Of the rest, only keys of one tournament at most
    ``MOST_EDITS`` apart can be; no key gets two partners, and the edits have the
    smallest possible sum. A task holds the similar leftover names of one field.
    """
    board = names.select("tournament_id", match_key(F.col("clean")).alias("key")).where(F.col("key") != "").distinct()
    players = field_keys(field).where(F.col("key") != "").groupBy("tournament_id", F.col("key").alias("field_key")).agg(
        F.min(F.struct("line_no", F.col("spelling").alias("player"), "rank")).alias("first"))
    players = players.select("tournament_id", "field_key", "first.player", "first.rank")
    same = (board["tournament_id"] == players["tournament_id"]) & (F.col("key") == F.col("field_key"))
    left, right = board.join(players, same, "left_anti"), players.join(board, same, "left_anti")
    pairs = left.join(right.select("tournament_id", "field_key"), "tournament_id").withColumn(
        "distance", F.levenshtein("key", "field_key", MOST_EDITS)).where("distance >= 0")
    similar = pairs.groupBy("tournament_id").applyInPandas(_partners, "tournament_id BIGINT, key STRING, field_key STRING, distance INT")
    equal = board.join(players.select("tournament_id", "field_key"), same, "left_semi").select(
        "tournament_id", "key", F.col("key").alias("field_key"), F.lit(0).alias("distance"))
    links = equal.unionByName(similar).join(players, ["tournament_id", "field_key"])
    return board.join(links, ["tournament_id", "key"], "left").select(
        "tournament_id", "key", "field_key", "player", "rank", "distance")
