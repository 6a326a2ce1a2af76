"""Data-quality report over the feed and roster payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teebox.sources.payloads import distinct_payloads, parse_entry_lists, parse_feed


def _element_rules(rows: DataFrame, id_col: str, source: str, with_names: bool) -> DataFrame:
    """Null-id, repeated-id (one per extra element) and null-name counts per tournament."""
    per_payload = rows.where(F.col("player_id").isNotNull()).groupBy("tournament_id", id_col, "player_id").agg(
        F.count(F.lit(1)).alias("_n"))
    repeated = per_payload.groupBy("tournament_id").agg(F.sum(F.col("_n") - 1).alias("violations")).select(
        "tournament_id", F.lit(f"{source}_repeated_player").alias("rule"), "violations")
    nulls = rows.groupBy("tournament_id").agg(
        F.count_if(F.col("player_id").isNull()).alias("_null_id"),
        F.count_if(F.col("first_name").isNull() | F.col("last_name").isNull()).alias("_null_name"))
    parts = [nulls.select("tournament_id", F.lit(f"{source}_null_player_id").alias("rule"), F.col("_null_id").alias("violations")),
             repeated]
    if with_names:
        parts.append(nulls.select("tournament_id", F.lit(f"{source}_null_name").alias("rule"),
                                  F.col("_null_name").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("tournament_id", F.lit(source).alias("source"), "rule", "violations")


def check_constraints(snapshots: DataFrame, entry_lists: DataFrame) -> DataFrame:
    """Counts of key and not-null violations of feed and roster payloads, per tournament and rule."""
    feed = parse_feed(distinct_payloads(snapshots))
    feed_rows = feed.where("usable").select("tournament_id", "snapshot_id", F.explode("leaderboard").alias("e")).select(
        "tournament_id", "snapshot_id", "e.player_id", "e.first_name", "e.last_name")
    roster = parse_entry_lists(entry_lists.dropDuplicates(["payload_id"]))
    roster_rows = roster.where("usable").select("tournament_id", "payload_id", F.explode("entry_list").alias("e")).select(
        "tournament_id", "payload_id", "e.player_id", "e.first_name", "e.last_name")
    unusable = (feed.groupBy("tournament_id").agg(F.count_if(~F.col("usable")).alias("violations"))
                .select("tournament_id", F.lit("feed").alias("source"), F.lit("unusable_payload").alias("rule"), "violations")
                .unionByName(roster.groupBy("tournament_id").agg(F.count_if(~F.col("usable")).alias("violations"))
                             .select("tournament_id", F.lit("roster").alias("source"), F.lit("unusable_payload").alias("rule"),
                                     "violations")))
    out = (_element_rules(feed_rows, "snapshot_id", "feed", True)
           .unionByName(_element_rules(roster_rows, "payload_id", "roster", False))
           .unionByName(unusable))
    return out.where(F.col("violations") > 0).select("tournament_id", "source", "rule",
                                                      F.col("violations").cast("bigint").alias("violations"))
