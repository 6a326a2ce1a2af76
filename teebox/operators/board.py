"""From feed rows to the pool's scores table.

The board is the ordered list of (position, player, score token, progress) of
one tournament. Every function takes ``keys``, the columns that identify one
board: ``["tournament_id"]`` for the current board, or with an extra as-of
column when boards are rebuilt at several points in time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teebox.functions.lookups import PARTS, collect_lookups
from teebox.functions.names import clean_board_name, full_name, match_key
from teebox.functions.scores import parse_position, parse_to_par, score_state
from teebox.operators.common import latest_by
from teebox.rules import FEED_RULES, Rules

TOURNAMENT = ["tournament_id"]

LATEST_COLUMNS = [
    "tournament_id", "player_id", "snapshot_id", "item_ord", "position", "first_name", "last_name",
    "country", "holes_played", "current_round", "status", "strokes", "updated", "prize_money",
    "ranking_points", "total_to_par",
]


def latest_feed_rows(feed_rows: DataFrame, keys: Sequence[str] = TOURNAMENT) -> DataFrame:
    """Latest row per board and player_id: largest snapshot_id, then item_ord.

    The last arrival wins even when its ``updated`` time is older; a player
    missing from later payloads keeps an earlier row. Re-landed payloads and
    replays change nothing because the reduction is a max.
    """
    rows = feed_rows.where(F.col("player_id").isNotNull())
    values = [c for c in LATEST_COLUMNS if c not in ("tournament_id", "player_id", "snapshot_id", "item_ord")]
    out = latest_by(rows, [*keys, "player_id"], ["snapshot_id", "item_ord"], values)
    return out.select(*keys, *[c for c in LATEST_COLUMNS if c not in keys])


def current_board(latest: DataFrame, overrides: DataFrame, keys: Sequence[str] = TOURNAMENT) -> DataFrame:
    """The board: feed rows by position (nulls last) then player_id, then overrides.

    Feed status 'cut' and 'withdrawn' (exact case) become the tokens 'CUT' and
    'WD'; overrides follow by entered_at then player; any row whose progress
    is 'WD' scores 'WD'. row_ord numbers rows from 1 per board.
    """
    status = F.col("status")
    feed = latest.select(
        *keys,
        F.lit(0).alias("_src"),
        F.col("position").isNull().alias("_o_null"),
        F.col("position").alias("_o_pos"),
        F.col("player_id").alias("_o_pid"),
        F.lit(None).cast("timestamp").alias("_o_time"),
        "player_id",
        F.col("position").cast("string").alias("pos"),
        full_name("first_name", "last_name").alias("player"),
        F.when(status == "cut", "CUT").when(status == "withdrawn", "WD").otherwise(F.col("total_to_par")).alias("to_par"),
        F.col("holes_played").cast("string").alias("thru"),
    )
    hand = overrides.select(
        *keys,
        F.lit(1).alias("_src"),
        F.lit(False).alias("_o_null"),
        F.lit(None).cast("int").alias("_o_pos"),
        F.lit(None).cast("bigint").alias("_o_pid"),
        F.col("entered_at").alias("_o_time"),
        "player_id", "pos", "player", "to_par", "thru",
    )
    order = ["_src", "_o_null", "_o_pos", "_o_pid", "_o_time", "player", "to_par", "thru", "pos", "player_id"]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    both = feed.unionByName(hand)
    return both.select(
        *keys,
        F.row_number().over(w).cast("int").alias("row_ord"),
        "player_id", "pos", "player",
        F.when(F.col("thru") == "WD", F.lit("WD")).otherwise(F.col("to_par")).alias("to_par"),
        "thru",
    )


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """(alias_key, canonical): one canonical spelling per alias match key (the larger if two differ)."""
    return aliases.groupBy(match_key(F.col("alias")).alias("alias_key")).agg(F.max("canonical").alias("canonical"))


def apply_aliases(df: DataFrame, aliases: DataFrame, text_col: str) -> DataFrame:
    """Add ``canonical`` (the alias target whose key equals the key of ``text_col``, else the text) and ``key``."""
    lookup = alias_lookup(aliases).withColumnRenamed("canonical", "_alias_canonical")
    joined = df.join(lookup, match_key(F.col(text_col)) == lookup["alias_key"], "left")
    canonical = F.coalesce(F.col("_alias_canonical"), F.col(text_col))
    return (joined.withColumn("canonical", canonical)
            .withColumn("key", match_key(F.col("canonical")))
            .drop("alias_key", "_alias_canonical"))


def clean_board_names(board: DataFrame, aliases: DataFrame, keys: Sequence[str] = TOURNAMENT) -> DataFrame:
    """Canonical spelling and match key of every board row."""
    cleaned = board.select(*keys, "row_ord", "player", clean_board_name(F.col("player")).alias("clean"))
    return apply_aliases(cleaned, aliases, "clean").select(*keys, "row_ord", "player", "clean", "canonical", "key")


def _survivor(survivor_rule: str):
    score = parse_to_par(F.col("to_par"))
    if survivor_rule == "position":
        alive = F.coalesce(F.col("pos") != "-", F.lit(True))
    else:
        alive = ~F.coalesce(F.col("to_par").isin("CUT", "WD", "DQ"), F.lit(False))
    return alive & score.isNotNull(), score


def cut_line(board: DataFrame, rules: Rules = FEED_RULES, keys: Sequence[str] = TOURNAMENT,
             survivor_rule: str = "token") -> DataFrame:
    """Per board: has_cut, survivors, last_survivor_row and penalty.

    The penalty is the score of the last survivor in board order (not the
    worst score) plus the cut margin; null when nobody survives.
    """
    survivor, score = _survivor(survivor_rule)
    last = F.max(F.when(survivor, F.struct(F.col("row_ord").alias("r"), score.alias("s"))))
    return board.groupBy(*keys).agg(
        F.coalesce(F.bool_or(F.col("to_par").contains("CUT")), F.lit(False)).alias("has_cut"),
        F.count_if(survivor).alias("survivors"),
        last.alias("_last"),
    ).select(
        *keys, "has_cut", "survivors",
        F.col("_last.r").alias("last_survivor_row"),
        (F.col("_last.s") + F.lit(rules.cut_margin)).cast("int").alias("penalty"),
    )


def adjusted_scores(board: DataFrame, aliases: DataFrame, rules: Rules = FEED_RULES,
                    keys: Sequence[str] = TOURNAMENT, survivor_rule: str = "token",
                    cut: DataFrame | None = None) -> DataFrame:
    """The scores table: penalties, then the sole-leader bonus, then null fill.

    With a cut, CUT, WD and DQ rows score the penalty; without one, WD and DQ
    score 0. Row 1 loses ``leader_bonus`` strokes when it differs from row 2 in
    position (two nulls are equal) and, in 'position_and_score' mode, in score;
    a board of one row gives it the bonus. A still-null score then becomes the
    largest score of the board.
    """
    cut = cut if cut is not None else cut_line(board, rules, keys, survivor_rule)
    names = clean_board_names(board, aliases, keys)
    rows = (board.select(*keys, "row_ord", "pos", "to_par")
            .join(names.select(*keys, "row_ord", "player", "key"), [*keys, "row_ord"])
            .join(cut.select(*keys, "has_cut", "penalty"), list(keys)))
    state = score_state(F.col("to_par"))
    base = parse_to_par(F.col("to_par"))
    penalized = (F.when(F.col("has_cut") & (state != "OK"), F.col("penalty"))
                 .when(~F.col("has_cut") & state.isin("WD", "DQ"), F.lit(0))
                 .otherwise(base))
    ordered = Window.partitionBy(*keys).orderBy("row_ord")
    whole = Window.partitionBy(*keys)
    if rules.bonus_mode == "position":
        pos_cmp = parse_position(F.col("pos"))
    else:
        pos_cmp = F.col("pos")
    step = rows.select(
        *keys, "row_ord", "player", "key", state.alias("state"), penalized.alias("_pen"),
        pos_cmp.alias("_pos"),
        F.lead(pos_cmp).over(ordered).alias("_next_pos"),
        F.lead(penalized).over(ordered).alias("_next_score"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.min("row_ord").over(whole).alias("_first"),
    )
    differs_pos = ~F.col("_pos").eqNullSafe(F.col("_next_pos"))
    differs_score = ~F.col("_pen").eqNullSafe(F.col("_next_score"))
    sole = differs_pos if rules.bonus_mode == "position" else (differs_pos & differs_score)
    gets_bonus = (F.col("row_ord") == F.col("_first")) & ((F.col("_n") == 1) | sole)
    bonused = step.withColumn("_bon", F.when(gets_bonus, F.col("_pen") - F.lit(rules.leader_bonus)).otherwise(F.col("_pen")))
    filled = F.coalesce(F.col("_bon"), F.max("_bon").over(whole))
    return bonused.select(*keys, "row_ord", "player", "key", "state", filled.cast("int").alias("score"))


def score_lookup(scores: DataFrame, cut: DataFrame, keys: Sequence[str] = TOURNAMENT) -> DataFrame:
    """One row per board: a lookup from match key to score, and the withdrawal score.

    A key that occurs on several rows takes the score of the largest row_ord.
    The withdrawal score (the penalty with a cut, else 0) is what an absent or
    blank pick scores. One lookup per tournament is small (a field's size), so
    entries join it many-to-one without regrouping picks.
    """
    per_key = (scores.where(F.col("key").isNotNull())
               .groupBy(*keys, "key")
               .agg(F.max(F.struct("row_ord", "score")).alias("_s")))
    maps = collect_lookups(per_key, keys, "key", F.col("_s.score"), "score_by_key")
    wd = cut.select(*keys, F.when(F.col("has_cut"), F.col("penalty")).otherwise(F.lit(0)).alias("withdrawal_score"))
    joined = wd.join(maps, list(keys), "left")
    empty = F.array_repeat(F.create_map().cast("map<string,int>"), PARTS)
    return joined.withColumn("score_by_key", F.coalesce(F.col("score_by_key"), empty))
