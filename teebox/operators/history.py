"""Season and history reports: champions, entrants, players and tournament summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teebox.functions.names import email_key
from teebox.functions.scores import parse_signed_int
from teebox.operators.intake import GOLFERS, distinct_submissions
from teebox.operators.reports import pool_sizes
from teebox.operators.roster import field_keys


def champions(tiebreaks: DataFrame, standings: DataFrame, entries: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Every entry placed first after tiebreaks, with the pool's size."""
    winners = tiebreaks.where(F.col("place") == 1).select("tournament_id", "entry_id", "total")
    named = winners.join(standings.select("tournament_id", "entry_id", "name"), ["tournament_id", "entry_id"])
    sized = named.join(pool_sizes(entries), "tournament_id", "left")
    info = tournaments.select("tournament_id", F.col("name").alias("tournament_name"), "season")
    return sized.join(info, "tournament_id", "left").select(
        "tournament_id", "tournament_name", "season", "entry_id", "name", "total",
        F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"))


def entrant_history(tiebreaks: DataFrame, entries: DataFrame) -> DataFrame:
    """Per entrant (email trimmed, lower-cased): pools, entries, wins, best and average place."""
    joined = tiebreaks.select("tournament_id", "entry_id", "place").join(
        entries.select("entry_id", email_key(F.col("email")).alias("entrant")), "entry_id")
    return joined.where(F.col("entrant").isNotNull()).groupBy("entrant").agg(
        F.countDistinct("tournament_id").alias("pools"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("place") == 1).alias("wins"),
        F.min("place").alias("best_place"),
        F.avg("place").cast("double").alias("avg_place"),
    )


def entry_history_by_email(intake: DataFrame, submissions: DataFrame, paid: DataFrame, standings: DataFrame,
                           tournaments: DataFrame) -> DataFrame:
    """Every submission of each email (trimmed, lower-cased), numbered in time order, with what became of it.

    Rejected rows show the picks as they were entered and have no payment or place.
    """
    keyed = intake.withColumn("entrant", email_key(F.col("email"))).where(F.col("entrant").isNotNull())
    in_time = Window.partitionBy("entrant").orderBy("submitted_at", "entry_id")
    rows = keyed.withColumn("entry_no", F.row_number().over(in_time).cast("bigint")).drop("paid")
    entered = distinct_submissions(submissions).select(F.col("submission_id").alias("entry_id"),
                                                       F.array(*GOLFERS).alias("_entered"))
    info = tournaments.select("tournament_id", F.col("name").alias("tournament_name"), "season")
    return (rows.join(entered, "entry_id")
            .join(paid.select("entry_id", "paid"), "entry_id", "left")
            .join(standings.select("entry_id", "total", "position"), "entry_id", "left")
            .join(info, "tournament_id", "left")
            .select("entrant", "entry_no", "entry_id", "tournament_id", "tournament_name", "season", "submitted_at",
                    "accepted", "reason", "name", F.coalesce("picks", "_entered").alias("picks"), "paid", "total", "position"))


def player_season_summary(latest: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Each player's season from the latest feed rows."""
    joined = latest.join(tournaments.select("tournament_id", "season"), "tournament_id")
    to_par = F.when(F.col("total_to_par") == "E", F.lit(0)).otherwise(parse_signed_int(F.col("total_to_par")))
    return joined.groupBy("player_id", "season").agg(
        F.countDistinct("tournament_id").alias("events"),
        F.count_if(F.col("status") == "cut").alias("missed_cuts"),
        F.count_if(F.col("status") == "withdrawn").alias("withdrawals"),
        F.avg(to_par).cast("double").alias("avg_to_par"),
        F.min("position").cast("int").alias("best_position"),
    )


def tournament_summary(tournaments: DataFrame, field: DataFrame, intake: DataFrame, cut: DataFrame,
                       standings: DataFrame) -> DataFrame:
    """One line per tournament: field size, entries, cut, penalty and winning total."""
    sizes = field.groupBy("tournament_id").agg(F.count(F.lit(1)).alias("field_size"))
    counts = intake.groupBy("tournament_id").agg(F.count_if("accepted").alias("accepted"),
                                                 F.count_if(~F.col("accepted")).alias("rejected"))
    wins = standings.groupBy("tournament_id").agg(F.min("total").alias("winning_total"),
                                                  F.count_if(F.col("position") == 1).alias("leaders"))
    out = (tournaments.select("tournament_id")
           .join(sizes, "tournament_id", "left").join(counts, "tournament_id", "left")
           .join(cut.select("tournament_id", "has_cut", "penalty"), "tournament_id", "left")
           .join(wins, "tournament_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("tournament_id",
                      F.coalesce(F.col("field_size"), zero).alias("field_size"),
                      F.coalesce(F.col("accepted"), zero).alias("accepted"),
                      F.coalesce(F.col("rejected"), zero).alias("rejected"),
                      "has_cut", "penalty", "winning_total",
                      F.coalesce(F.col("leaders"), zero).alias("leaders"))


def field_rank_vs_finish(field: DataFrame, names: DataFrame, board: DataFrame, latest: DataFrame) -> DataFrame:
    """Field rows (marker removed) with the matched feed row's position and status, else nulls."""
    feed_counts = latest.groupBy("tournament_id").agg(F.count(F.lit(1)).alias("_n"))
    feed_part = (board.join(feed_counts, "tournament_id").where(F.col("row_ord") <= F.col("_n"))
                 .select("tournament_id", "row_ord", "player_id"))
    keyed = feed_part.join(names.select("tournament_id", "row_ord", "key"), ["tournament_id", "row_ord"]).where(
        F.col("key").isNotNull())
    per_key = keyed.groupBy("tournament_id", "key").agg(F.max(F.struct("row_ord", "player_id")).alias("_m"))
    status = latest.select("tournament_id", F.col("player_id").alias("_pid"), "position", "status")
    matched = per_key.join(status, (per_key["tournament_id"] == status["tournament_id"])
                           & (F.col("_m.player_id") == F.col("_pid"))).select(
        per_key["tournament_id"], "key", "position", "status")
    rows = field_keys(field)
    return rows.join(matched, ["tournament_id", "key"], "left").select(
        "tournament_id", "line_no", F.col("spelling").alias("player"), "rank",
        F.col("position").cast("int").alias("position"), "status")
