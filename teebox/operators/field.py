"""Tournament fields: loading field CSV files, tiers, menus and file changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teebox.functions.lookups import collect_lookups
from teebox.functions.names import match_key, strip_withdrawn
from teebox.functions.scores import parse_signed_int
from teebox.operators.common import latest_by
from teebox.rules import FEED_RULES, Rules


def current_field_files(field_files: DataFrame) -> DataFrame:
    """Per tournament the file with the latest landed_at, then the largest file_id."""
    return latest_by(field_files, ["tournament_id"], ["landed_at", "file_id"], ["file_name", "body"])


def parse_field_csv(files: DataFrame) -> DataFrame:
    """Rows of 'PLAYER,RANK' CSV bodies: (tournament_id, file_id, line_no, player, rank).

    CRLF or LF line ends; the header line is skipped and so are empty lines;
    line_no counts the remaining data lines from 1. The player is the text
    before the last comma, exactly as written; a blank or non-integer rank is null.
    """
    lines = F.split(F.col("body"), "\r?\n")
    data = F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda x: x != "")
    exploded = files.select("tournament_id", "file_id", F.posexplode(data).alias("_pos", "_line"))
    line = F.col("_line")
    has_comma = F.instr(line, ",") > 0
    player = F.when(has_comma, F.regexp_extract(line, r"^(.*),[^,]*$", 1)).otherwise(line)
    rank_text = F.when(has_comma, F.trim(F.regexp_extract(line, r",([^,]*)$", 1)))
    return exploded.select(
        "tournament_id", "file_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        player.alias("player"),
        parse_signed_int(rank_text).alias("rank"),
    )


def load_field_files(field_files: DataFrame) -> DataFrame:
    """The field table: each tournament's current file, one row per data line."""
    return parse_field_csv(current_field_files(field_files)).select("tournament_id", "line_no", "player", "rank")


def field_tiers(field: DataFrame, rules: Rules = FEED_RULES) -> DataFrame:
    """Field rows with ``ord`` (rank ascending, nulls last, then line_no) and ``tier`` (1 for the first tier_size)."""
    w = Window.partitionBy("tournament_id").orderBy(F.col("rank").asc_nulls_last(), "line_no")
    ordered = field.withColumn("ord", F.row_number().over(w))
    return ordered.withColumn("tier", F.when(F.col("ord") <= rules.tier_size, 1).otherwise(2))


def field_lookup(field: DataFrame, rules: Rules = FEED_RULES) -> DataFrame:
    """One row per tournament: a lookup from player match key to (rank, top).

    Keys ignore a 'WITHDRAWN - ' marker. rank is the smallest rank of the key;
    top is true if any row of the key is in the top tier.
    """
    tiers = field_tiers(field, rules)
    per_key = tiers.groupBy("tournament_id", match_key(strip_withdrawn(F.col("player"))).alias("key")).agg(
        F.min("rank").alias("rank"), F.bool_or(F.col("tier") == 1).alias("top"))
    return collect_lookups(per_key.where(F.col("key").isNotNull()), ["tournament_id"], "key", F.struct("rank", "top"), "field_by_key")


def pick_menus(field: DataFrame, rules: Rules = FEED_RULES) -> DataFrame:
    """The two menus: tier 1 in rank order, tier 2 by player text (code points), then line_no."""
    tiers = field_tiers(field, rules)
    w2 = Window.partitionBy("tournament_id", "tier").orderBy(
        F.when(F.col("tier") == 1, F.col("ord")), F.when(F.col("tier") == 2, F.col("player")).asc_nulls_last(), "line_no")
    return tiers.select(
        "tournament_id", F.col("tier").cast("int").alias("tier"),
        F.row_number().over(w2).cast("int").alias("menu_ord"), "player", "rank")


def field_changes(field_files: DataFrame) -> DataFrame:
    """Players added or removed between a tournament's previous and current field file."""
    files = field_files.dropDuplicates(["file_id"])
    w = Window.partitionBy("tournament_id").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    ranked = files.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 2)
    counts = files.groupBy("tournament_id").agg(F.countDistinct("file_id").alias("_files"))
    two = ranked.join(counts.where("_files >= 2"), "tournament_id")
    rows = parse_field_csv(two).join(two.select("file_id", "_n"), "file_id")
    sides = rows.groupBy("tournament_id", "player").agg(
        F.bool_or(F.col("_n") == 1).alias("_cur"), F.bool_or(F.col("_n") == 2).alias("_prev"))
    return sides.where(F.col("_cur") != F.col("_prev")).select(
        "tournament_id", "player", F.when(F.col("_cur"), "added").otherwise("removed").alias("change"))
