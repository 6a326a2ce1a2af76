"""The chain of intermediate results shared by the pool jobs.

Nothing is collected or cached: results that several steps read are written once
to the shared work folder, everything else stays lazy.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.operators import board as B
from teebox.operators import field as FL
from teebox.operators import intake as I
from teebox.operators import scoring as S
from teebox.operators.common import null_safe_join
from teebox.rules import FEED_RULES, PAGE_RULES, Rules
from teebox.sources.pages import latest_page_board
from teebox.sources.payloads import feed_elements, payloads_of_latest_rows, read_feed_payloads
from teebox.sources.tables import Tables
from teebox.staging import staged


class Pool:
    """Lazy intermediate results of the pool jobs over one folder of landed tables.

    Results that several later steps read (the feed table, the board, the
    per-tournament score and field maps, the scored entries) are written once to
    the shared work folder and read back, so each is computed once, the lineage
    that a lost executor would replay stays short, and the planner knows each
    table's true size: entries meet a small score map without being shuffled.
    Set ``materialize=False`` to keep everything in one plan.
    """

    def __init__(self, spark: SparkSession, base_dir: str, rules: Rules = FEED_RULES, materialize: bool = True):
        self.spark = spark
        self.tables = Tables(spark, base_dir)
        self.rules = rules
        self.materialize = materialize

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the shared work folder and continue from what was written (when materializing)."""
        return staged(df, "pool") if self.materialize else df

    def as_of(self, moment: datetime) -> Pool:
        """Only what had arrived by ``moment``: payloads, overrides and submissions."""
        at = F.lit(moment).cast("timestamp")
        self.tables.feed_snapshots = self.tables.feed_snapshots.where(F.col("fetched_at") <= at)
        self.tables.overrides = self.tables.overrides.where(F.col("entered_at") <= at)
        self.tables.submissions = self.tables.submissions.where(F.col("submitted_at") <= at)
        return self

    def as_of_each(self, moments: DataFrame) -> Pool:
        """Only what had arrived by each tournament's own moment: (tournament_id, moment)."""
        for name, arrived in (("feed_snapshots", "fetched_at"), ("overrides", "entered_at"), ("submissions", "submitted_at")):
            rows = getattr(self.tables, name)
            setattr(self.tables, name, rows.join(moments, "tournament_id").where(F.col(arrived) <= F.col("moment")).select(rows.columns))
        return self

    # feed side
    @cached_property
    def feed_rows(self) -> DataFrame:
        return read_feed_payloads(self.tables.feed_snapshots)

    @cached_property
    def latest(self) -> DataFrame:
        # written first: a small table of ids is broadcast, and only the payloads that it names are parsed whole
        needed = self.stage(payloads_of_latest_rows(self.tables.feed_snapshots))
        payloads = null_safe_join(self.tables.feed_snapshots, needed, ["snapshot_id"], "left_semi")
        # copies of a payload have the same rows, of which the latest is one
        return self.stage(B.latest_feed_rows(feed_elements(payloads)))

    @cached_property
    def board(self) -> DataFrame:
        return self.stage(B.current_board(self.latest, self.tables.overrides))

    @cached_property
    def names(self) -> DataFrame:
        return B.clean_board_names(self.board, self.tables.aliases)

    @cached_property
    def cut(self) -> DataFrame:
        return self.stage(B.cut_line(self.board, self.rules))

    @cached_property
    def scores(self) -> DataFrame:
        return self.stage(B.adjusted_scores(self.board, self.tables.aliases, self.rules, cut=self.cut))

    @cached_property
    def lookup(self) -> DataFrame:
        return self.stage(B.score_lookup(self.scores, self.cut))

    # entry side
    @cached_property
    def field(self) -> DataFrame:
        return FL.load_field_files(self.tables.field_files)

    @cached_property
    def field_lookup(self) -> DataFrame:
        return self.stage(FL.field_lookup(self.field, self.rules))

    @cached_property
    def intake(self) -> DataFrame:
        # written even when read once: a filter on its result would be pushed down and check every submission again
        return self.stage(I.entry_intake(self.tables.submissions, self.field_lookup, self.tables.tournaments, self.rules))

    @cached_property
    def entries(self) -> DataFrame:
        return I.accepted_entries(self.intake)

    @cached_property
    def picks_long(self) -> DataFrame:
        return I.entry_picks_long(self.entries)

    # results
    @cached_property
    def placed(self) -> DataFrame:
        """The standings for a job that reads them once, which needs no table of them."""
        return S.pool_standings(self.entries, self.lookup, self.rules, stage=self.stage)

    @cached_property
    def standings(self) -> DataFrame:
        return self.stage(self.placed)

    @cached_property
    def tiebreaks(self) -> DataFrame:
        return S.standings_with_tiebreaks(self.standings, self.tables.tournaments)


class PagePool(Pool):
    """The same chain, with the board read from each tournament's latest header page.

    Survivors are rows whose position is not '-' and whose score parses, and
    the leader bonus needs only a different position.
    """

    def __init__(self, spark: SparkSession, base_dir: str, rules: Rules = PAGE_RULES, materialize: bool = True):
        super().__init__(spark, base_dir, rules, materialize)

    @cached_property
    def board(self) -> DataFrame:
        return self.stage(latest_page_board(self.tables.board_pages))

    @cached_property
    def cut(self) -> DataFrame:
        return self.stage(B.cut_line(self.board, self.rules, survivor_rule="position"))

    @cached_property
    def scores(self) -> DataFrame:
        return self.stage(B.adjusted_scores(self.board, self.tables.aliases, self.rules, survivor_rule="position",
                                            cut=self.cut))
