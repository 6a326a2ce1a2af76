"""Stored pool tables, partitioned by tournament, and the runs that bring them up to date.

A store is a folder of tables. A run replaces only the tournaments it is about:
each write lands in a new folder and is committed in the table's manifest, so
readers never see a half-written tournament and running twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.operators import reports as RP
from teebox.operators.roster import load_entry_lists
from teebox.plans.pool import PagePool, Pool
from teebox.sources.pages import build_field_from_pages
from teebox.staging import new_folder, staged
from teebox.streaming.standings import row_digests
from teebox.streaming.tables import TournamentTable

TOURNAMENT = "tournament_id"

# Tables that a pool's entrants and organisers fill, and those computed from them.
ENTERED_TABLES = ("submissions", "payments", "overrides")
COMPUTED_TABLES = ("feed", "scoreboard", "scores", "standings")
EVENT_TABLES = (*ENTERED_TABLES, "field", "roster")


class Store:
    """The stored tables below one folder; without a folder, tables that go when the application ends."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_folder(spark, "store")).rstrip("/")
        self._tables: dict[str, TournamentTable] = {}

    def table(self, name: str) -> TournamentTable:
        """The table of a name: one object for the whole run, which removes the folders that it replaces."""
        return self._tables.setdefault(name, TournamentTable(self.spark, f"{self.root}/{name}"))

    def read(self, name: str) -> DataFrame | None:
        """Current rows of a table, or None if it was never written."""
        return self.table(name).read()

    def replace(self, name: str, df: DataFrame, tournaments: DataFrame | None = None) -> None:
        """Replace the rows of ``tournaments`` (default: those in ``df``)."""
        df = staged(df, name) if tournaments is None else df
        self.table(name).write(df, self.table(name).last_batch() + 1, df if tournaments is None else tournaments)

    def update(self, name: str, df: DataFrame) -> None:
        """Bring the tournaments in ``df`` up to date; those whose rows are stored already are not written."""
        stored, changed = self.read(name), df.select(TOURNAMENT).distinct()
        if stored is not None:
            same = row_digests(df, "rows").join(row_digests(stored.select(df.columns), "rows"), [TOURNAMENT, "rows"])
            changed = changed.join(same, TOURNAMENT, "left_anti")
        changed = staged(changed, "changed")
        if not changed.isEmpty():
            self.replace(name, df.join(changed, TOURNAMENT, "left_semi"), changed)

    def add(self, name: str, df: DataFrame, key: str) -> None:
        """Add the rows of ``df`` whose ``key`` the table doesn't hold; stored rows stay as they are."""
        stored = self.read(name)
        if stored is None:
            self.replace(name, df, df)
            return
        new = staged(df.join(stored, [TOURNAMENT, key], "left_anti"), "new")
        if not new.isEmpty():
            self.replace(name, stored.join(new, TOURNAMENT, "left_semi").unionByName(new), new)

    def replace_all(self, name: str, df: DataFrame) -> None:
        """Make ``df``, which is read twice, the table's only rows, emptying stored tournaments that it doesn't hold."""
        stored = self.table(name).current_writes()
        tournaments = df.select(TOURNAMENT)
        self.replace(name, df, tournaments if stored is None else tournaments.union(stored.select(TOURNAMENT)))

    def clear(self, name: str, tournaments: DataFrame) -> None:
        """Empty the given tournaments of a table, if it was ever written."""
        self.table(name).clear(tournaments, self.table(name).last_batch() + 1)

    def seed(self, name: str, df: DataFrame) -> None:
        """Begin a table with ``df``, which is read twice; one that was written before stays as it is."""
        if self.table(name).current_writes() is None:
            self.replace(name, df, df)

    def row_counts(self, names: tuple[str, ...]) -> DataFrame:
        """(tournament_id, table_name, rows) for every table and tournament that has rows."""
        counts = self.spark.createDataFrame([], "tournament_id BIGINT, table_name STRING, rows BIGINT")
        for name in names:
            table = self.read(name)
            if table is not None:
                counts = counts.union(table.groupBy(TOURNAMENT).agg(F.count(F.lit(1)).alias("rows"))
                                      .select(TOURNAMENT, F.lit(name), "rows"))
        return counts


def rejected(intake: DataFrame) -> DataFrame:
    """Rejected submissions with their reason, as the rejected table holds them."""
    return intake.where(~F.col("accepted")).drop("accepted", "picks", "birdies", "paid")


def publish_pools(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Bring the stored tables of every pool up to date: entries, rejected, feed, scoreboard, scores, standings.

    Tournaments without feed rows are scored from their latest leaderboard page.
    Returns (tournament_id, table_name, rows, source) of what the tables hold
    after the run; source is 'feed' or 'pages' for scoreboard, scores and standings.
    """
    store = Store(spark, root)
    pool = Pool(spark, base_dir)
    entries = pool.stage(RP.mark_paid(pool.entries, pool.tables.payments))
    fed = pool.stage(pool.latest.select(TOURNAMENT).distinct())
    pages = PagePool(spark, base_dir)
    pages.board = pages.stage(pages.board.join(fed, TOURNAMENT, "left_anti"))
    pages.entries = entries

    store.replace_all("entries", entries)
    store.replace_all("rejected", rejected(pool.intake))
    store.replace_all("feed", pool.latest)
    from_feed = (pool.stage(RP.scoreboard_report(pool.board, entries)), pool.scores, pool.standings)
    from_pages = (pages.stage(RP.scoreboard_report(pages.board, entries)), pages.scores, pages.standings)
    for name, live, scraped in zip(COMPUTED_TABLES[1:], from_feed, from_pages):
        store.replace_all(name, live.join(fed, TOURNAMENT, "left_semi").unionByName(scraped))

    counts = store.row_counts(("entries", "rejected", *COMPUTED_TABLES)).join(
        fed.withColumn("_fed", F.lit(True)), TOURNAMENT, "left")
    source = F.when(F.col("table_name").isin(*COMPUTED_TABLES[1:]), F.when(F.col("_fed"), "feed").otherwise("pages"))
    return counts.select(TOURNAMENT, "table_name", "rows", source.alias("source"))


def update_paid_flags(store: Store, payments: DataFrame) -> DataFrame:
    """Set the paid flags of the stored entries from the payments list; rewrites only pools where one changes."""
    entries = store.read("entries")
    marked = staged(RP.mark_paid(entries.withColumnRenamed("paid", "_was"), payments), "paid")
    changed = staged(marked.where(F.col("paid") != F.col("_was")).select(TOURNAMENT).distinct(), "changed")
    if not changed.isEmpty():
        store.replace("entries", marked.join(changed, TOURNAMENT, "left_semi").select(*entries.columns), changed)
    return store.read("entries")


def reset_tournaments(store: Store, pool: Pool, chosen: DataFrame) -> None:
    """Empty the stored submissions, payments and overrides of the chosen tournaments, and all computed from them.

    Tables that were never stored begin as copies of the landed ones.
    """
    for name in ENTERED_TABLES:
        store.seed(name, pool.tables.read(name))
    for name in (*ENTERED_TABLES, "entries", "rejected", *COMPUTED_TABLES):
        store.clear(name, chosen)


def set_up_tournaments(spark: SparkSession, base_dir: str, chosen: DataFrame | None = None,
                       root: str | None = None) -> DataFrame:
    """Prepare the chosen tournaments (default: the latest season's) for a new event.

    Their submissions, payments, overrides and computed tables are emptied. Their
    field is loaded from the current field file, or from scraped pages where
    there is none, and their roster from the latest entry list; what has no new
    rows stays as it was. Returns the rows per tournament and table before and after.
    """
    store = Store(spark, root)
    pool = Pool(spark, base_dir)
    if chosen is None:
        tournaments = pool.tables.tournaments
        chosen = tournaments.join(tournaments.agg(F.max("season").alias("season")), "season", "left_semi")
    chosen = staged(chosen.select(TOURNAMENT).distinct(), "chosen")
    for name in ENTERED_TABLES:
        store.seed(name, pool.tables.read(name))
    before = staged(store.row_counts(EVENT_TABLES), "before")
    reset_tournaments(store, pool, chosen)

    files = staged(pool.field.join(chosen, TOURNAMENT, "left_semi"), "field")
    scraped = build_field_from_pages(pool.tables.board_pages.join(chosen, TOURNAMENT, "left_semi")).join(
        files, TOURNAMENT, "left_anti").withColumnRenamed("row_ord", "line_no")
    store.replace("field", files.unionByName(scraped))
    store.replace("roster", load_entry_lists(pool.tables.entry_lists.join(chosen, TOURNAMENT, "left_semi")))

    after = store.row_counts(EVENT_TABLES)
    both = before.withColumnRenamed("rows", "rows_before").join(
        after.withColumnRenamed("rows", "rows_after"), [TOURNAMENT, "table_name"], "full_outer")
    return both.join(chosen.withColumn("_chosen", F.lit(True)), TOURNAMENT, "left").select(
        TOURNAMENT, "table_name", F.coalesce("_chosen", F.lit(False)).alias("chosen"),
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"))
