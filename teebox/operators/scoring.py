"""Pool standings: scoring each entry's picks, best-k totals, places and tiebreaks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teebox.functions.lookups import has_key, value_of
from teebox.functions.names import is_blank, match_key
from teebox.operators.common import place_by_counts
from teebox.rules import FEED_RULES, Rules

TOURNAMENT = ["tournament_id"]

# Consecutive entry ids that are numbered together.
ID_BLOCK = 65536


def score_picks(picks: Column, keys: Column, score_by_key: Column, withdrawal_score: Column, count: int) -> Column:
    """array<struct<slot, player, score, matched>> for ``count`` picks, with their match keys, in slot order.

    A pick takes the score of the board row with its match key; a blank pick
    or one missing from the board scores as a withdrawal and is not matched.
    """
    def one(slot: int) -> Column:
        player, key = F.get(picks, F.lit(slot - 1)), F.get(keys, F.lit(slot - 1))
        found = value_of(score_by_key, key)
        # a board row can lack a score, so a key without one is looked for again
        matched = F.coalesce(~is_blank(player) & (found.isNotNull() | has_key(score_by_key, F.coalesce(key, F.lit("")))), F.lit(False))
        score = F.when(matched, found).otherwise(withdrawal_score)
        return F.struct(F.lit(slot).alias("slot"), player.alias("player"), score.cast("int").alias("score"), matched.alias("matched"))
    # written out for each pick: Spark compiles these expressions, but not functions over arrays
    return F.array(*[one(slot) for slot in range(1, count + 1)])


def _scores(scored: Column, picks: int) -> list[Column]:
    return [F.get(scored, F.lit(i))["score"].cast("bigint") for i in range(picks)]


def best_k_total(scored: Column, k: int, picks: int) -> Column:
    """Sum of the k lowest scores of ``picks`` picks, null scores last."""
    # descending order puts nulls last
    lowest = F.slice(F.sort_array(F.array(*[-score for score in _scores(scored, picks)]), asc=False), 1, k)
    return -reduce(add, [F.get(lowest, F.lit(i)) for i in range(k)])


def all_picks_total(scored: Column, picks: int) -> Column:
    return reduce(add, _scores(scored, picks))


def score_entries(entries: DataFrame, lookup: DataFrame, rules: Rules = FEED_RULES, keys: Sequence[str] = TOURNAMENT) -> DataFrame:
    """Accepted entries with their picks' scores and the total of the best ones.

    ``lookup`` comes from :func:`teebox.operators.board.score_lookup`: one row
    per board with a key-to-score map, so entries join it many-to-one and
    their picks are scored in place.
    """
    pick_keys = F.array(*[match_key(F.get("picks", F.lit(i))) for i in range(rules.picks)])
    joined = entries.select("tournament_id", "entry_id", "name", "picks", pick_keys.alias("_keys"), "birdies").join(lookup, "tournament_id")
    return joined.select(
        *keys, "entry_id", "name",
        score_picks(F.col("picks"), F.col("_keys"), F.col("score_by_key"), F.col("withdrawal_score"), rules.picks).alias("picks"),
        "birdies",
    ).withColumn("total", best_k_total(F.col("picks"), rules.best, rules.picks))


def pool_standings(entries: DataFrame, lookup: DataFrame, rules: Rules = FEED_RULES,
                   keys: Sequence[str] = TOURNAMENT, stage=None) -> DataFrame:
    """Score every accepted entry against its tournament's board.

    Places count entries of the same board with a smaller total, so ties share
    the lowest place (1, 1, 3). ``stage`` (optional) materializes the scored
    entries, which the place step reads twice, and the place of each total.
    """
    scored = score_entries(entries, lookup, rules, keys)
    if stage is not None:
        scored = stage(scored)
    placed = place_by_counts(scored, keys, [F.col("total")], "position", stage)
    return placed.select(*keys, "entry_id", "name", "picks", "birdies", "total", "position")


def standings_with_tiebreaks(standings: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Places after tiebreaks: best-five total, then all-six total, then closest birdie guess (null worst)."""
    joined = standings.join(tournaments.select("tournament_id", "winner_birdies"), "tournament_id", "left")
    staged = joined.select(
        "tournament_id", "entry_id", "total",
        all_picks_total(F.col("picks"), FEED_RULES.picks).alias("six_total"),
        F.abs(F.col("birdies") - F.col("winner_birdies")).cast("int").alias("guess_error"),
    )
    order = [F.col("total"), F.col("six_total"), F.col("guess_error").isNull(), F.col("guess_error")]
    return place_by_counts(staged, TOURNAMENT, order, "place")


def total_histogram(standings: DataFrame) -> DataFrame:
    """Entries per pool and total, with the place that total earns."""
    counts = standings.groupBy("tournament_id", "total").agg(F.count(F.lit(1)).alias("entries"))
    w = Window.partitionBy("tournament_id").orderBy(F.col("total").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    return counts.select("tournament_id", "total", "entries",
                         (F.lit(1) + F.coalesce(F.sum("entries").over(w), F.lit(0))).cast("bigint").alias("place"))


def standings_wide(standings: DataFrame) -> DataFrame:
    """Six player and score pairs per entry, with row_ord by total then entry_id.

    row_ord = (entries with a smaller total) + order of entry_id among equal
    totals. Entries with equal totals are numbered within blocks of ids, and the
    counts of earlier blocks are added, so one window holds one block at most.
    """
    block = ["tournament_id", "position", "_block"]
    blocked = standings.withColumn("_block", F.floor(F.col("entry_id") / ID_BLOCK))
    earlier = Window.partitionBy("tournament_id", "position").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = blocked.groupBy(*block).agg(F.count(F.lit(1)).alias("_n")).select(
        *block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    w = Window.partitionBy(*block).orderBy("entry_id")
    pairs = []
    for i in range(1, 7):
        pairs += [F.col("picks")[i - 1]["player"].alias(f"golfer{i}"), F.col("picks")[i - 1]["score"].alias(f"score{i}")]
    return blocked.join(counts, block).select(
        "tournament_id",
        (F.col("position") - 1 + F.col("_before") + F.row_number().over(w)).cast("int").alias("row_ord"),
        "entry_id", "name", *pairs, "birdies",
        F.col("total").alias("raw_total"), F.col("position").alias("pos"),
    )


def entry_labels(standings: DataFrame) -> DataFrame:
    """'Name (birdies)' and 'Player (score), ...' for the standings page."""
    label = F.concat(F.col("name"), F.lit(" ("), F.col("birdies").cast("string"), F.lit(")"))
    picks_label = F.array_join(F.transform(F.col("picks"), lambda x: F.concat(
        x["player"], F.lit(" ("), x["score"].cast("string"), F.lit(")"))), ", ")
    return standings.select("tournament_id", "entry_id", label.alias("label"), picks_label.alias("picks_label"),
                            "total", "position")


def search_text(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` contains ``text`` as a literal substring, ignoring case; '' keeps all."""
    if text == "":
        return df
    return df.where(F.upper(F.col(column)).contains(F.upper(F.lit(text))))


def unmatched_picks(standings: DataFrame) -> DataFrame:
    """Picks that matched no board player, per pool and pick text."""
    picks = standings.select("tournament_id", "entry_id", F.explode("picks").alias("p")).where(~F.col("p.matched"))
    pick = F.coalesce(F.col("p.player"), F.lit(""))
    return picks.groupBy("tournament_id", pick.alias("pick")).agg(
        F.countDistinct("entry_id").alias("entries"), F.count(F.lit(1)).alias("slots"),
    ).select("tournament_id", "pick", match_key(F.col("pick")).alias("key"), "entries", "slots")
