"""A history of each player's changes on the feed, from which any past board can be rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teebox.operators.common import latest_by

PLAYER = ["tournament_id", "player_id"]
#: What a version holds of a player's feed row.
VALUES = ["position", "first_name", "last_name", "country", "holes_played", "current_round", "status", "strokes", "prize_money",
          "ranking_points", "total_to_par"]


def board_history(feed_rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per player and version: a version lasts while a tournament's payloads bring the same values.

    It holds from ``from_snapshot`` to before ``to_snapshot``, which is null for the last one.
    A player who is missing from a payload keeps the version. With a ``stored`` history,
    ``feed_rows`` need only be those of payloads that landed since: each player's last
    version goes on. Payloads that the history has seen before change nothing.
    """
    rows = latest_by(feed_rows.where("player_id IS NOT NULL"), [*PLAYER, "snapshot_id"], ["item_ord"], ["fetched_at", *VALUES])
    rows = rows.select(*PLAYER, F.lit(0).alias("version"), F.col("snapshot_id").alias("from_snapshot"),
                       F.col("fetched_at").alias("valid_from"), *VALUES)
    closed = None
    if stored is not None:
        last = stored.where("to_snapshot IS NULL")
        closed = stored.where("to_snapshot IS NOT NULL")
        seen = last.select(*PLAYER, F.col("from_snapshot").alias("_seen"))
        rows = rows.join(seen, PLAYER, "left").where("_seen IS NULL OR from_snapshot > _seen").drop("_seen").unionByName(last.drop("to_snapshot"))
    in_order = Window.partitionBy(*PLAYER).orderBy("from_snapshot")
    values = F.struct(*VALUES)
    before = F.lag(values).over(in_order)
    # a stored version always begins one; it comes first, so later ones count on from its number
    changed = rows.withColumn("_new", before.isNull() | ~values.eqNullSafe(before)).where("_new")
    versions = changed.select(
        *PLAYER, (F.greatest(F.first("version").over(in_order), F.lit(1)) + F.row_number().over(in_order) - 1).cast("int").alias("version"),
        "from_snapshot", F.lead("from_snapshot").over(in_order).alias("to_snapshot"), "valid_from", *VALUES)
    return versions if closed is None else closed.unionByName(versions)
