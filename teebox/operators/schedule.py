"""The tournament calendar with tour names and prize funds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prize_amount(text):
    """Prize fund text with thousands separators as a whole number; unparsable gives null."""
    digits = F.regexp_replace(F.trim(text), ",", "")
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))


def read_schedule(tournaments: DataFrame, tours: DataFrame) -> DataFrame:
    """One row per tournament with the tour's name for that season and the prize fund as a number."""
    names = tours.groupBy("tour_id", "season").agg(F.max("tour_name").alias("tour_name"))
    joined = tournaments.join(names, ["tour_id", "season"], "left")
    return joined.select("tournament_id", "name", "tour_id", "tour_name", "season", "start_date", "end_date",
                         "timezone", prize_amount(F.col("prize_fund")).alias("prize_fund_amount"), "fund_currency")


def prize_fund_by_tour(schedule: DataFrame) -> DataFrame:
    """Declared prize money per tour, season and currency."""
    return schedule.groupBy("tour_id", "season", "fund_currency").agg(
        F.max("tour_name").alias("tour_name"),
        F.count(F.lit(1)).alias("tournaments"),
        F.sum("prize_fund_amount").cast("bigint").alias("total_fund"),
        F.count_if(F.col("prize_fund_amount").isNull()).alias("unknown"),
    )
