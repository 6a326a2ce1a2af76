"""When a tournament's feed fell silent during play."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What is kept of each payload.
FETCHES = "tournament_id BIGINT, snapshot_id BIGINT, fetched_at TIMESTAMP, usable BOOLEAN"


def feed_outages(fetches: DataFrame, tournaments: DataFrame, gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """Times of play longer than ``gap`` without a usable payload, with the failed fetches in them.

    Play runs from go-live to the midnight that ends the last day. ``fetches`` has the
    columns of ``FETCHES``, in any order; repeated rows change nothing. A tournament
    without usable payloads has one outage, its whole play.
    """
    play = tournaments.select("tournament_id", F.col("go_live").alias("began"),
                              F.date_add("end_date", 1).cast("timestamp").alias("over")).where("began < over")
    during = fetches.join(play, "tournament_id").where("fetched_at > began AND fetched_at < over")
    moments = during.where("usable").select("tournament_id", F.col("fetched_at").alias("at")).union(
        play.select("tournament_id", F.explode(F.array("began", "over")).alias("at")))
    following = F.lead("at").over(Window.partitionBy("tournament_id").orderBy("at"))
    silent = moments.withColumn("until", following).where(F.col("until") - F.col("at") > F.lit(gap))
    silent = silent.select("tournament_id", F.col("at").alias("started_at"), F.col("until").alias("ended_at"))
    failed = during.where("NOT usable").select(F.col("tournament_id").alias("_of"), "snapshot_id", "fetched_at")
    inside = "tournament_id = _of AND fetched_at > started_at AND fetched_at < ended_at"
    return silent.join(failed, F.expr(inside), "left").groupBy("tournament_id", "started_at", "ended_at").agg(
        F.countDistinct("snapshot_id").alias("failed"))
