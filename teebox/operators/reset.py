"""Emptying the pool tables of chosen tournaments, leaving every other tournament untouched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def chosen_tournaments(spark: SparkSession, tournaments: DataFrame, ids: list[int] | None,
                       before_season: int) -> DataFrame:
    """The given tournament ids, or every tournament of a season before ``before_season``."""
    if ids is not None:
        return spark.createDataFrame([(int(i),) for i in ids], "tournament_id BIGINT")
    return tournaments.where(F.col("season") < before_season).select("tournament_id")
