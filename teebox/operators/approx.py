"""Approximate dashboards: distinct entrants, total quantiles and most-picked players."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teebox.functions.names import email_key
from teebox.operators.intake import distinct_submissions
from teebox.operators.reports import season_picks

# Relative standard deviation of the HyperLogLog++ sketch; 1% keeps every
# season's estimate well inside a 5% error.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_entrants(submissions: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Estimated distinct entrants (trimmed, lower-cased emails) per season, with a mergeable sketch."""
    subs = distinct_submissions(submissions).select("tournament_id", email_key(F.col("email")).alias("entrant"))
    joined = subs.where(F.col("entrant").isNotNull()).join(tournaments.select("tournament_id", "season"), "tournament_id")
    return joined.groupBy("season").agg(F.approx_count_distinct("entrant", DISTINCT_RSD).cast("bigint").alias("estimate"))


def approx_total_quantiles(standings: DataFrame) -> DataFrame:
    """Quartiles and 90th percentile of each pool's totals; each value is a total that occurs."""
    q = F.percentile_approx("total", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    agg = standings.groupBy("tournament_id").agg(q.alias("_q"))
    return agg.select("tournament_id", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])])


def approx_top_picks(picks_long: DataFrame, tournaments: DataFrame, k: int = 20) -> DataFrame:
    """The k most-picked player keys per season.

    Pick counts per (season, key) are combined map-side, so each executor
    sends one partial count per key it saw; the distinct keys of a season are
    a few thousand players, so the counts are exact at no extra cost and the
    top k is taken over that small table.
    """
    counts = season_picks(picks_long, tournaments).groupBy("season", "key").agg(F.count(F.lit(1)).alias("picks"))
    w = Window.partitionBy("season").orderBy(F.col("picks").desc(), F.col("key"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("season", "rank", "key", "picks")
