"""Reports over entries, payments and boards: ownership, scoreboard, payments and pots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teebox.functions.names import is_blank, match_key, person_key
from teebox.rules import FEED_RULES, Rules


def percent_label(pct: Column) -> Column:
    """Whole percent rounded half to even with a '%' sign; null is '0%'."""
    return F.concat(F.coalesce(F.bround(pct, 0).cast("bigint"), F.lit(0)).cast("string"), F.lit("%"))


def pool_sizes(entries: DataFrame) -> DataFrame:
    """(tournament_id, entries): accepted entries per pool, paid or not."""
    return entries.groupBy("tournament_id").agg(F.count(F.lit(1)).alias("entries"))


def pick_counts(entries: DataFrame, by_key: bool = False) -> DataFrame:
    """Non-blank picks per pool and exact pick text (or match key), counting repeats within an entry."""
    picks = entries.select("tournament_id", F.explode("picks").alias("player")).where(~is_blank(F.col("player")))
    col = match_key(F.col("player")).alias("key") if by_key else F.col("player")
    return picks.groupBy("tournament_id", col).agg(F.count(F.lit(1)).alias("picks"))


def player_ownership(entries: DataFrame) -> DataFrame:
    """How often each player was picked in each pool, as a count and a share of entries."""
    counts = pick_counts(entries).join(pool_sizes(entries), "tournament_id")
    pct = F.col("picks") / F.col("entries") * F.lit(100.0)
    return counts.select("tournament_id", "player", "picks", "entries", pct.alias("pct"), percent_label(pct).alias("pct_label"))


def scoreboard_report(board: DataFrame, entries: DataFrame) -> DataFrame:
    """The unadjusted board with each raw player name's ownership share."""
    counts = pick_counts(entries)
    sizes = pool_sizes(entries)
    joined = (board.join(counts, ["tournament_id", "player"], "left")
              .join(sizes, "tournament_id", "left"))
    pct = F.col("picks") / F.col("entries") * F.lit(100.0)
    return joined.select("tournament_id", "row_ord", "pos", "player", "to_par", "thru", percent_label(pct).alias("owned"))


def ownership_vs_result(scores: DataFrame, entries: DataFrame) -> DataFrame:
    """Each scored player's pick count and share beside the score delivered, matched by key."""
    per_key = (scores.where(F.col("key").isNotNull()).groupBy("tournament_id", "key")
               .agg(F.max(F.struct("row_ord", "player", "score")).alias("_s")))
    counts = pick_counts(entries, by_key=True)
    sizes = pool_sizes(entries)
    joined = per_key.join(counts, ["tournament_id", "key"], "left").join(sizes, "tournament_id", "left")
    picks = F.coalesce(F.col("picks"), F.lit(0)).cast("bigint")
    pct = F.when(F.coalesce(F.col("entries"), F.lit(0)) > 0, picks / F.col("entries") * F.lit(100.0)).otherwise(F.lit(0.0))
    return joined.select("tournament_id", "key", F.col("_s.player").alias("player"), F.col("_s.score").alias("score"),
                         picks.alias("picks"), pct.alias("pct"))


def mark_paid(entries: DataFrame, payments: DataFrame) -> DataFrame:
    """Entries with ``paid`` true when a payment of the pool carries exactly the entry's name."""
    paid_names = payments.select("tournament_id", "name").distinct().withColumn("_paid", F.lit(True))
    joined = entries.join(paid_names, ["tournament_id", "name"], "left")
    return joined.withColumn("paid", F.coalesce(F.col("_paid"), F.lit(False))).drop("_paid")


def entry_report(entries: DataFrame, payments: DataFrame) -> DataFrame:
    """Admin view: every entry with picks, birdies, paid flag and pool size."""
    marked = mark_paid(entries, payments).join(pool_sizes(entries).withColumnRenamed("entries", "pool_size"), "tournament_id")
    return marked.select("tournament_id", "entry_id", "name",
                         *[F.col("picks")[i].alias(f"golfer{i + 1}") for i in range(6)],
                         "birdies", "paid", "pool_size")


def pot_summary(marked: DataFrame, rules: Rules = FEED_RULES, buy_in: int | None = None) -> DataFrame:
    """Money per pool at a buy-in: entries, paid entries, collected and owed."""
    fee = rules.buy_in if buy_in is None else buy_in
    agg = marked.groupBy("tournament_id").agg(F.count(F.lit(1)).alias("entries"), F.count_if("paid").alias("paid_entries"))
    return agg.select("tournament_id", "entries", "paid_entries",
                      (F.col("paid_entries") * F.lit(fee)).cast("bigint").alias("collected"),
                      ((F.col("entries") - F.col("paid_entries")) * F.lit(fee)).cast("bigint").alias("owed"))


def payment_reconciliation(entries: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments that mark no entry, with a suggested entry name when only case or spacing differs."""
    names = entries.select("tournament_id", "name").where(F.col("name").isNotNull()).distinct()
    counted = payments.groupBy("tournament_id", "name").agg(F.count(F.lit(1)).alias("payments"))
    orphan = counted.join(names, ["tournament_id", "name"], "left_anti")
    suggestions = names.groupBy("tournament_id", person_key(F.col("name")).alias("_pk")).agg(F.min("name").alias("suggested"))
    joined = orphan.join(suggestions, (orphan["tournament_id"] == suggestions["tournament_id"])
                         & (person_key(orphan["name"]) == suggestions["_pk"]), "left")
    return joined.select(orphan["tournament_id"], orphan["name"], "payments", "suggested")


def visible_picks(entries: DataFrame, tournaments: DataFrame, as_of: datetime) -> DataFrame:
    """Names always; picks only when ``as_of`` is strictly after the tournament's go-live."""
    joined = entries.join(tournaments.select("tournament_id", "go_live"), "tournament_id", "left")
    visible = F.coalesce(F.lit(as_of).cast("timestamp") > F.col("go_live"), F.lit(False))
    return joined.select("tournament_id", "entry_id", "name", visible.alias("visible"),
                         F.when(visible, F.col("picks")).alias("picks"))


def identical_pick_sets(entries: DataFrame) -> DataFrame:
    """Groups of two or more entries in a pool with the same six pick match keys."""
    pick_set = F.array_join(F.array_sort(F.transform("picks", lambda p: F.coalesce(match_key(p), F.lit("")))), "|")
    keyed = entries.select("tournament_id", "entry_id", pick_set.alias("pick_set"))
    grouped = keyed.groupBy("tournament_id", "pick_set").agg(
        F.count(F.lit(1)).alias("entries"), F.array_sort(F.collect_list("entry_id")).alias("entry_ids"))
    return grouped.where("entries >= 2")


def season_picks(picks_long: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Non-blank long-form picks with the tournament's season."""
    return (picks_long.where(~is_blank(F.col("player")))
            .join(tournaments.select("tournament_id", "season"), "tournament_id"))


def pick_popularity_by_season(picks_long: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Picks, pools and share of all season picks per season and player key."""
    picks = season_picks(picks_long, tournaments)
    per_key = picks.groupBy("season", "key").agg(F.count(F.lit(1)).alias("picks"),
                                                 F.countDistinct("tournament_id").alias("pools"))
    totals = picks.groupBy("season").agg(F.count(F.lit(1)).alias("_all"))
    return per_key.join(totals, "season").select(
        "season", "key", "picks", "pools", (F.col("picks") / F.col("_all")).alias("share"))
