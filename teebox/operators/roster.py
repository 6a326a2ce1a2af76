"""Rosters from entry-list payloads, and comparisons of roster, field and feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teebox.functions.names import clean_board_name, full_name, match_key, strip_withdrawn
from teebox.operators.board import apply_aliases
from teebox.operators.common import latest_by
from teebox.sources.payloads import parse_entry_lists

# Odds rank given to every player of a freshly loaded roster.
DEFAULT_ODDS_RANK = 21


def load_entry_lists(entry_lists: DataFrame) -> DataFrame:
    """Each tournament's roster from its latest payload with a non-empty entry_list.

    An empty or broken later payload never replaces the roster. A player_id
    repeated within the payload keeps its later element.
    """
    parsed = parse_entry_lists(entry_lists.dropDuplicates(["payload_id"]))
    counting = parsed.where(F.col("usable") & (F.size("entry_list") > 0))
    chosen = latest_by(counting, ["tournament_id"], ["fetched_at", "payload_id"], ["entry_list"])
    exploded = chosen.select("tournament_id", F.posexplode("entry_list").alias("_pos", "_el"))
    rows = exploded.select("tournament_id", "_pos", "_el.*").where(F.col("player_id").isNotNull())
    latest = latest_by(rows, ["tournament_id", "player_id"], ["_pos"], ["first_name", "last_name", "country"])
    return latest.select("tournament_id", "player_id", "first_name", "last_name", "country",
                         F.lit(DEFAULT_ODDS_RANK).cast("int").alias("odds_rank"))


def roster_tiers(roster: DataFrame, limit: int = 20) -> DataFrame:
    """Tier 1 when odds_rank is at most ``limit``, else 2; the tier size can vary."""
    return roster.select("tournament_id", "player_id", full_name("first_name", "last_name").alias("player"),
                         "odds_rank", F.when(F.col("odds_rank") <= limit, 1).otherwise(2).cast("int").alias("tier"))


def feed_roster_gaps(latest: DataFrame, roster: DataFrame) -> DataFrame:
    """Feed players of rostered tournaments whose player_id is not on the roster."""
    rostered = roster.select("tournament_id").distinct()
    feed = latest.join(rostered, "tournament_id")
    missing = feed.join(roster.select("tournament_id", "player_id"), ["tournament_id", "player_id"], "left_anti")
    return missing.select("tournament_id", "player_id", full_name("first_name", "last_name").alias("player"))


def field_keys(field: DataFrame) -> DataFrame:
    """Field rows with the 'WITHDRAWN - ' marker removed and their match key."""
    return field.select("tournament_id", "line_no", "rank", strip_withdrawn(F.col("player")).alias("spelling")).withColumn(
        "key", match_key(F.col("spelling")))


def one_sided(left: DataFrame, right: DataFrame, left_side: str, right_side: str, extra: list[str] | None = None) -> DataFrame:
    """Keys of tournaments on both sides that occur on one side only, with the smallest spelling."""
    extra = extra or []
    lk = left.groupBy("tournament_id", "key").agg(F.min("spelling").alias("_ls"), *[F.min(c).alias(f"_l_{c}") for c in extra])
    rk = right.groupBy("tournament_id", "key").agg(F.min("spelling").alias("_rs"))
    both = lk.select("tournament_id").distinct().join(rk.select("tournament_id").distinct(), "tournament_id")
    joined = lk.join(rk, ["tournament_id", "key"], "full_outer").join(both, "tournament_id")
    only = joined.where(F.col("_ls").isNull() | F.col("_rs").isNull())
    side = F.when(F.col("_rs").isNull(), F.lit(left_side)).otherwise(F.lit(right_side))
    return only.select("tournament_id", "key", side.alias("side"),
                       *[F.when(F.col("_rs").isNull(), F.col(f"_l_{c}")).alias(c) for c in extra],
                       F.coalesce(F.col("_ls"), F.col("_rs")).alias("spelling"))


def roster_field_diff(roster: DataFrame, field: DataFrame, aliases: DataFrame) -> DataFrame:
    """Roster players missing from the field file and the reverse, by match key."""
    named = roster.select("tournament_id", "player_id", full_name("first_name", "last_name").alias("spelling"))
    cleaned = named.withColumn("_clean", clean_board_name(F.col("spelling")))
    keyed = apply_aliases(cleaned, aliases, "_clean").where(F.col("key").isNotNull())
    out = one_sided(keyed, field_keys(field).where(F.col("key").isNotNull()), "roster_only", "field_only", ["player_id"])
    return out.select("tournament_id", "key", "side", F.col("player_id").cast("bigint"), "spelling")


def reconcile_names(names: DataFrame, field: DataFrame) -> DataFrame:
    """Board keys without a field player and field keys without a board row."""
    board = names.where(F.col("key").isNotNull()).select("tournament_id", "key", F.col("player").alias("spelling"))
    return one_sided(board, field_keys(field).where(F.col("key").isNotNull()), "board_only", "field_only")


def suggest_aliases(names: DataFrame, field: DataFrame, aliases: DataFrame) -> DataFrame:
    """For each board spelling that its field lacks, the likeliest field spelling that the board lacks.

    Only names of the same tournament that match nothing there are compared,
    so the pairs stay few. Of a name's candidates the one with the fewest edits
    wins, then the one met in the most tournaments, then the smallest key.
    """
    board = names.select("tournament_id", match_key(F.col("clean")).alias("key"), F.col("clean").alias("spelling")).where(
        F.col("key") != "")
    unmatched = one_sided(board, field_keys(field).where(F.col("key") != ""), "board", "field")
    left = unmatched.where(F.col("side") == "board").drop("side")
    right = unmatched.where(F.col("side") == "field").select(
        "tournament_id", F.col("key").alias("field_key"), F.col("spelling").alias("field_spelling"))
    pairs = left.join(right, "tournament_id").groupBy("key", "field_key").agg(F.count(F.lit(1)).alias("tournaments"))
    best = pairs.groupBy("key").agg(F.min(F.struct(
        F.levenshtein("key", "field_key").alias("distance"), (-F.col("tournaments")).alias("_less"), "field_key")).alias("_b"))
    spellings = left.groupBy("key").agg(F.min("spelling").alias("alias"))
    targets = right.groupBy("field_key").agg(F.min("field_spelling").alias("canonical"))
    known = aliases.select(match_key(F.col("alias")).alias("key"), match_key(F.col("canonical")).alias("field_key"),
                           F.lit(True).alias("_known")).distinct()
    return (best.select("key", "_b.distance", (-F.col("_b._less")).alias("tournaments"), "_b.field_key")
            .join(spellings, "key").join(targets, "field_key").join(known, ["key", "field_key"], "left")
            .select("key", "alias", "canonical", "distance", "tournaments",
                    F.coalesce("_known", F.lit(False)).alias("known")))
