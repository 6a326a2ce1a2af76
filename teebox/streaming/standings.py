"""Stored standings that follow a live feed by scoring again only the entries whose picks changed.

An index leads from each picked player to the entries that picked them. When the feed
moves some scores, these entries are looked up in it, scored and added to a table of
changes; all others keep their totals. Places follow from the totals when the standings
are read. Once a pool's changes outnumber its entries, its whole pool is written anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.functions.lookups import has_key, value_of
from teebox.functions.names import match_key
from teebox.operators import board as B
from teebox.operators import scoring as S
from teebox.operators.common import latest_by, place_by_counts
from teebox.rules import Rules
from teebox.staging import staged
from teebox.streaming.tables import AppendTable, TournamentTable

TOURNAMENT = "tournament_id"
SCORED = ("tournament_id BIGINT, entry_id BIGINT, name STRING, picks ARRAY<STRUCT<slot: INT, player: STRING, score: INT, matched: BOOLEAN>>, "
          "birdies INT, total BIGINT")
SCORED_COLUMNS = ["tournament_id", "entry_id", "name", "picks", "birdies", "total"]


def row_digests(df: DataFrame, name: str) -> DataFrame:
    """One text per tournament that changes when its rows do, whatever their order."""
    hashes = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    return df.groupBy("tournament_id").agg(F.concat_ws("/", F.count(F.lit(1)), hashes).alias(name))


def input_digests(tournaments: DataFrame, entries: DataFrame, overrides: DataFrame, aliases: DataFrame) -> DataFrame:
    """(tournament_id, inputs): a digest of everything but the feed that a tournament's standings depend on.

    Covers ``tournaments`` and every tournament with entries or overrides.
    """
    spellings = aliases.agg(F.concat_ws("/", F.count(F.lit(1)), F.sum(
        F.xxhash64(*aliases.columns).cast("decimal(38,0)")))).first()[0]
    known = tournaments.select("tournament_id", F.lit(None).cast("string").alias("entries"),
                               F.lit(None).cast("string").alias("overrides"))
    parts = known.unionByName(row_digests(entries, "entries"), allowMissingColumns=True).unionByName(
        row_digests(overrides, "overrides"), allowMissingColumns=True)
    return parts.groupBy("tournament_id").agg(
        F.concat_ws(" ", F.lit(spellings), F.coalesce(F.max("entries"), F.lit("-")),
                    F.coalesce(F.max("overrides"), F.lit("-"))).alias("inputs"))


def _pick_result(side: str) -> Column:
    """What a pick of ``key`` gives by a tournament's score lookup: its score and whether it is on the board."""
    scores, missing = F.col(f"{side}.score_by_key"), F.col(f"{side}.withdrawal_score")
    on_board = has_key(scores, F.col("key"))
    return F.struct(F.when(on_board, value_of(scores, F.col("key"))).otherwise(missing).alias("score"), on_board.alias("on_board"))


class LiveStandings:
    """The stored scores and standings below one folder, for given entries, overrides and aliases."""

    def __init__(self, spark: SparkSession, root: str, entries: DataFrame, overrides: DataFrame, aliases: DataFrame, rules: Rules):
        self.spark, self.entries, self.overrides, self.aliases, self.rules = spark, entries, overrides, aliases, rules
        self.scores, self.lookups, self.index, self.whole, self.inputs = (
            TournamentTable(spark, f"{root}/{name}") for name in ("scores", "lookups", "pick-index", "standings", "inputs"))
        self.changes = AppendTable(spark, f"{root}/changed-entries")

    def _changed_entries(self, touched: DataFrame, lookup: DataFrame, batch_id: int) -> DataFrame | None:
        """(tournament_id, entry_id) of the entries that a touched tournament's new scores concern; None before the first scores."""
        index, before = self.index.read(before_batch=batch_id), self.lookups.read(before_batch=batch_id)
        if index is None or before is None:
            return None
        index = index.join(touched, TOURNAMENT, "left_semi")
        moved = index.select(TOURNAMENT, "key").distinct().join(lookup.alias("new"), TOURNAMENT).join(before.alias("old"), TOURNAMENT)
        moved = moved.where(_pick_result("new") != _pick_result("old")).select(TOURNAMENT, "key")
        return index.join(moved, [TOURNAMENT, "key"], "left_semi").select(TOURNAMENT, "entry_id").distinct()

    def _current(self, before_batch: int | None = None) -> DataFrame | None:
        """Each entry's latest scored row, with ``batch``, that of its scoring."""
        whole = self.whole.read(before_batch=before_batch)
        if whole is None:
            return None
        since = self.whole.current_writes(before_batch).select(TOURNAMENT, F.col("batch").alias("since"))
        changes = self.changes.read(f"{SCORED}, batch BIGINT", before_batch).join(since, TOURNAMENT).where("batch > since").drop("since")
        rows = whole.join(since.withColumnRenamed("since", "batch"), TOURNAMENT).unionByName(changes)
        return latest_by(rows, [TOURNAMENT, "entry_id"], ["batch"], [c for c in SCORED_COLUMNS if c not in (TOURNAMENT, "entry_id")])

    def refresh(self, feed: DataFrame, touched: DataFrame, batch_id: int, anew: bool = False) -> None:
        """Bring ``touched`` tournaments up to date with the feed; ``anew`` scores all their entries."""
        of_touched = lambda df: df.join(touched, TOURNAMENT, "left_semi")
        board = staged(B.current_board(of_touched(feed), of_touched(self.overrides)), "board")
        cut = B.cut_line(board, self.rules)
        scores = staged(B.adjusted_scores(board, self.aliases, self.rules, cut=cut), "scores")
        lookup = staged(B.score_lookup(scores, cut), "lookup")
        entries = of_touched(self.entries)
        concerned = None if anew else self._changed_entries(touched, lookup, batch_id)
        full = touched
        if concerned is not None:
            concerned = staged(concerned, "changed")
            pending = self.changes.read(f"{SCORED}, batch BIGINT", batch_id).join(
                self.whole.current_writes(batch_id).select(TOURNAMENT, F.col("batch").alias("since")), TOURNAMENT).where("batch > since")
            changed = concerned.select(TOURNAMENT).union(pending.select(TOURNAMENT)).groupBy(TOURNAMENT).agg(F.count("*").alias("changed"))
            stored = self.whole.read(before_batch=batch_id).join(touched, TOURNAMENT, "left_semi").groupBy(TOURNAMENT).agg(F.count("*").alias("n"))
            known = self.lookups.current_writes(batch_id).select(TOURNAMENT)
            few = stored.join(changed, TOURNAMENT, "left").where(F.coalesce("changed", F.lit(0)) <= F.col("n"))
            # a pool that was caught up under this batch's number hides the batch's changes
            few = few.join(self.whole.current_writes().where(F.col("batch") >= batch_id), TOURNAMENT, "left_anti")
            # pools without entries have no rows to count, and nothing to score again
            none = known.join(stored, TOURNAMENT, "left_anti").join(self.entries, TOURNAMENT, "left_anti")
            full = staged(touched.join(few.select(TOURNAMENT).union(none), TOURNAMENT, "left_anti"), "whole-pools")
            part = entries.join(full, TOURNAMENT, "left_anti").join(concerned, [TOURNAMENT, "entry_id"], "left_semi")
            self.changes.write(S.score_entries(part, lookup, self.rules).select(SCORED_COLUMNS), batch_id)
        if concerned is None or not full.isEmpty():
            pools = entries.join(full, TOURNAMENT, "left_semi")
            self.whole.write(S.score_entries(pools, lookup, self.rules).select(SCORED_COLUMNS), batch_id, full)
            keys = F.explode(F.array_distinct(F.transform("picks", lambda pick: F.coalesce(match_key(pick), F.lit("")))))
            self.index.write(pools.select(TOURNAMENT, "entry_id", keys.alias("key")).sort("key"), batch_id, full)
            self.inputs.write(input_digests(full, pools, self.overrides.join(full, TOURNAMENT, "left_semi"), self.aliases), batch_id, full)
        self.scores.write(scores, batch_id, touched)
        # last, so that an interrupted refresh is done again
        self.lookups.write(lookup, batch_id, touched)

    def catch_up(self, feed: DataFrame, only_known: bool) -> None:
        """Score the tournaments anew whose entries, overrides or aliases differ from those that they were scored with."""
        done = self.inputs.read(["tournament_id", "inputs"])
        if done is None and only_known:
            return
        done = done if done is not None else self.spark.createDataFrame([], "tournament_id BIGINT, inputs STRING")
        now = input_digests(done, self.entries, self.overrides, self.aliases)
        if only_known:
            now = now.join(done, TOURNAMENT, "left_semi")
        changed = staged(now.join(done, ["tournament_id", "inputs"], "left_anti").select("tournament_id"), "changed")
        if not changed.isEmpty():
            # numbered as the last batch: later than its writes, earlier than those of the next one
            self.refresh(feed, changed, self.lookups.last_batch(), anew=True)

    def read(self) -> DataFrame | None:
        """The current standings with their places, or None before the first refresh."""
        rows = self._current()
        return None if rows is None else place_by_counts(rows.drop("batch"), [TOURNAMENT], [F.col("total")], "position")
