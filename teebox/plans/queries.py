"""Named jobs over a folder of landed tables; each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.operators import approx as AP
from teebox.operators import board as B
from teebox.operators import feed_history as HI
from teebox.operators import field as FL
from teebox.operators import graph as G
from teebox.operators import history as H
from teebox.operators import intake as I
from teebox.operators import matching as M
from teebox.operators import quality as Q
from teebox.operators import ratings as RA
from teebox.operators import reports as RP
from teebox.operators import roster as RO
from teebox.operators import reset as RS
from teebox.operators import schedule as SC
from teebox.operators import scoring as S
from teebox.functions.names import full_name, match_key, remove_markers, strip_withdrawn
from teebox.plans import publish as PB
from teebox.plans.pool import PagePool, Pool
from teebox.sources.payloads import feed_elements
from teebox.sources.payloads import read_entry_list_payloads as _read_entry_lists
from teebox.sources.tables import table_path
from teebox.staging import staged
from teebox.streaming import jobs as ST

# Default moments of the time-dependent reports.
DEFAULT_REFRESH_AS_OF = datetime(2024, 4, 5, 12, 0, 0, tzinfo=timezone.utc)
DEFAULT_VISIBLE_AS_OF = datetime(2022, 6, 1, 0, 0, 0, tzinfo=timezone.utc)
DEFAULT_RESET_BEFORE_SEASON = 2020
DEFAULT_RANKED_FROM = date(2024, 4, 1)


# feed and board
def read_feed_payloads(spark: SparkSession, base: str) -> DataFrame:
    return Pool(spark, base).feed_rows


def latest_feed_rows(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The latest feed rows, written to the feed table below ``root``."""
    p = Pool(spark, base)
    PB.Store(spark, root).update("feed", p.latest)
    return p.latest


def board_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each player's changes on the feed; the history table below ``root`` is extended by the payloads of the folder."""
    store = PB.Store(spark, root)
    stored = store.read("history")
    history = staged(HI.board_history(Pool(spark, base).feed_rows, stored), "history")
    store.update("history", history)
    return history


def current_board(spark: SparkSession, base: str) -> DataFrame:
    return Pool(spark, base).board


def clean_board_names(spark: SparkSession, base: str) -> DataFrame:
    return Pool(spark, base).names


def cut_line(spark: SparkSession, base: str) -> DataFrame:
    return Pool(spark, base).cut


def adjusted_scores(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every board player's pool score, written to the scores table below ``root``."""
    p = Pool(spark, base)
    PB.Store(spark, root).update("scores", p.scores)
    return p.scores


# field and entries
def load_field_files(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The current field files' players, written to the field table below ``root``."""
    field = staged(Pool(spark, base).field, "field")
    PB.Store(spark, root).update("field", field)
    return field


def pick_menus(spark: SparkSession, base: str) -> DataFrame:
    return FL.pick_menus(Pool(spark, base).field)


def field_changes(spark: SparkSession, base: str) -> DataFrame:
    return FL.field_changes(Pool(spark, base).tables.field_files)


def validate_submissions(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return I.validate_submissions(p.tables.submissions, p.field_lookup)


def validate_pick_sets(spark: SparkSession, base: str) -> DataFrame:
    return I.validate_pick_sets(Pool(spark, base).tables.submissions)


def entry_intake(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every submission accepted or rejected; new ones are added to the entries and rejected tables below ``root``."""
    p, store = Pool(spark, base), PB.Store(spark, root)
    store.add("entries", p.entries, "entry_id")
    store.add("rejected", PB.rejected(p.intake), "entry_id")
    return p.intake


def entry_window(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return I.entry_window(p.tables.submissions, p.tables.tournaments)


def entry_picks_long(spark: SparkSession, base: str) -> DataFrame:
    return Pool(spark, base).picks_long


def one_entry_per_person(spark: SparkSession, base: str) -> DataFrame:
    return I.one_entry_per_person(Pool(spark, base).entries)


def duplicate_submissions(spark: SparkSession, base: str) -> DataFrame:
    return I.duplicate_submissions(Pool(spark, base).tables.submissions)


def visible_picks(spark: SparkSession, base: str, as_of: datetime = DEFAULT_VISIBLE_AS_OF) -> DataFrame:
    p = Pool(spark, base)
    return RP.visible_picks(p.entries, p.tables.tournaments, as_of)


def identical_pick_sets(spark: SparkSession, base: str) -> DataFrame:
    return RP.identical_pick_sets(Pool(spark, base).entries)


# standings
def _stored_standings(pool: Pool, root: str | None) -> DataFrame:
    store = PB.Store(pool.spark, root)
    store.update("scores", pool.scores)
    store.update("standings", pool.standings)
    return pool.standings


def pool_standings(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Standings from the live feed, written with their scores to the tables below ``root``."""
    return _stored_standings(Pool(spark, base), root)


def standings_with_tiebreaks(spark: SparkSession, base: str) -> DataFrame:
    return Pool(spark, base).tiebreaks


def total_histogram(spark: SparkSession, base: str) -> DataFrame:
    return S.total_histogram(Pool(spark, base).placed)


def standings_wide(spark: SparkSession, base: str) -> DataFrame:
    return S.standings_wide(Pool(spark, base).standings)


def entry_labels(spark: SparkSession, base: str) -> DataFrame:
    return S.entry_labels(Pool(spark, base).placed)


def entry_search(spark: SparkSession, base: str, text: str = "an") -> DataFrame:
    return S.search_text(S.entry_labels(Pool(spark, base).placed), "label", text)


def unmatched_picks(spark: SparkSession, base: str) -> DataFrame:
    return S.unmatched_picks(Pool(spark, base).placed)


def champions(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return H.champions(p.tiebreaks, p.standings, p.entries, p.tables.tournaments)


def entrant_history(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return H.entrant_history(p.tiebreaks, p.entries)


def entry_history_by_email(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return H.entry_history_by_email(p.intake, p.tables.submissions, RP.mark_paid(p.entries, p.tables.payments), p.standings,
                                    p.tables.tournaments)


def tournament_summary(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return H.tournament_summary(p.tables.tournaments, p.field, p.intake, p.cut, p.placed)


# ownership, payments and reports
def player_ownership(spark: SparkSession, base: str) -> DataFrame:
    return RP.player_ownership(Pool(spark, base).entries)


def scoreboard_report(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The unadjusted board with each player's ownership, written to the scoreboard table below ``root``."""
    p = Pool(spark, base)
    report = p.stage(RP.scoreboard_report(p.board, p.entries))
    PB.Store(spark, root).update("scoreboard", report)
    return report


def scoreboard_search(spark: SparkSession, base: str, text: str = "son") -> DataFrame:
    return S.search_text(scoreboard_report(spark, base), "player", text)


def ownership_vs_result(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return RP.ownership_vs_result(p.scores, p.entries)


def mark_paid(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stored entries below ``root`` with their paid flags brought up to date."""
    p = Pool(spark, base)
    store = PB.Store(spark, root)
    store.seed("entries", p.entries)
    return PB.update_paid_flags(store, p.tables.payments).select("tournament_id", "entry_id", "name", "paid")


def entry_report(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """All entries with the pool's size; their paid flags are brought up to date in the entries table below ``root``."""
    p, store = Pool(spark, base), PB.Store(spark, root)
    store.add("entries", p.entries, "entry_id")
    PB.update_paid_flags(store, p.tables.payments)
    return RP.entry_report(p.entries, p.tables.payments)


def unpaid_entries(spark: SparkSession, base: str) -> DataFrame:
    return mark_paid(spark, base).where(~F.col("paid")).select("tournament_id", "entry_id", "name")


def pot_summary(spark: SparkSession, base: str, buy_in: int = 25) -> DataFrame:
    return RP.pot_summary(mark_paid(spark, base), buy_in=buy_in)


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return RP.payment_reconciliation(p.entries, p.tables.payments)


def pick_popularity_by_season(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return RP.pick_popularity_by_season(p.picks_long, p.tables.tournaments)


# roster and names
def read_entry_list_payloads(spark: SparkSession, base: str) -> DataFrame:
    return _read_entry_lists(Pool(spark, base).tables.entry_lists)


def load_entry_lists(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Rosters from the latest entry lists, written to the roster table below ``root``."""
    roster = staged(RO.load_entry_lists(Pool(spark, base).tables.entry_lists), "roster")
    PB.Store(spark, root).update("roster", roster)
    return roster


def roster_tiers(spark: SparkSession, base: str, limit: int = 20) -> DataFrame:
    return RO.roster_tiers(RO.load_entry_lists(Pool(spark, base).tables.entry_lists), limit)


def roster_odds_ranks(spark: SparkSession, base: str, day: date = DEFAULT_RANKED_FROM) -> DataFrame:
    """Ratings and odds ranks of the rosters of tournaments that start on or after ``day``, from results before it."""
    p = Pool(spark, base)
    upcoming = p.tables.tournaments.where(F.col("start_date") >= F.lit(day)).select("tournament_id")
    roster = RO.load_entry_lists(p.tables.entry_lists.join(upcoming, "tournament_id", "left_semi"))
    return RA.roster_odds_ranks(roster, RA.player_ratings(RA.past_results(p.latest, p.tables.tournaments, day)))


def feed_roster_gaps(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return RO.feed_roster_gaps(p.latest, RO.load_entry_lists(p.tables.entry_lists))


def roster_field_diff(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return RO.roster_field_diff(RO.load_entry_lists(p.tables.entry_lists), p.field, p.tables.aliases)


def reconcile_names(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return RO.reconcile_names(p.names, p.field)


def field_rank_vs_finish(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return H.field_rank_vs_finish(p.field, p.names, p.board, p.latest)


def suggest_aliases(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return RO.suggest_aliases(p.names, p.field, p.tables.aliases)


def link_field_players(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return M.link_field_players(p.names, p.field)


def player_season_summary(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return H.player_season_summary(p.latest, p.tables.tournaments)


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return Q.check_constraints(p.tables.feed_snapshots, p.tables.entry_lists)


def name_clusters(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    named = ["player_id", "first_name", "last_name"]
    # copies of a payload hold the same names, so their bodies need not be brought together first
    listed = feed_elements(p.tables.feed_snapshots, named).select(named).distinct().unionByName(
        _read_entry_lists(p.tables.entry_lists).select("first_name", "last_name", "player_id")).distinct()
    listed = listed.select(match_key(remove_markers(full_name("first_name", "last_name"))).alias("key"), "player_id")
    files = FL.parse_field_csv(p.tables.field_files.dropDuplicates(["file_id"])).select(
        match_key(strip_withdrawn(F.col("player"))).alias("key"), F.lit(None).cast("bigint").alias("player_id"))
    pairs = p.tables.aliases.select(match_key(F.col("alias")).alias("alias_key"),
                                    match_key(F.col("canonical")).alias("canonical_key"))
    # read several times; the same names come with every payload
    return G.name_clusters(p.stage(listed.unionByName(files).distinct()), pairs)


def entrant_clusters(spark: SparkSession, base: str) -> DataFrame:
    return G.entrant_clusters(Pool(spark, base).tables.submissions)


# schedule
def read_schedule(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return SC.read_schedule(p.tables.tournaments, p.tables.tours)


def prize_fund_by_tour(spark: SparkSession, base: str) -> DataFrame:
    return SC.prize_fund_by_tour(read_schedule(spark, base)).select(
        "tour_id", "season", "fund_currency", "tour_name", "tournaments", "total_fund", "unknown")


# approximate dashboards
def approx_distinct_entrants(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return AP.approx_distinct_entrants(p.tables.submissions, p.tables.tournaments)


def approx_total_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return AP.approx_total_quantiles(Pool(spark, base).placed)


def approx_top_picks(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return AP.approx_top_picks(p.picks_long, p.tables.tournaments)


def standings_from_pages(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Standings from scraped leaderboard pages, written with their scores to the tables below ``root``."""
    return _stored_standings(PagePool(spark, base), root)


# streaming
def live_feed_upsert(spark: SparkSession, base: str) -> DataFrame:
    return ST.live_feed_upsert(spark, table_path(base, "feed_snapshots"))


def live_standings_stream(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return ST.live_standings_stream(spark, table_path(base, "feed_snapshots"), p.stage(p.entries),
                                    p.tables.overrides, p.tables.aliases, p.rules)


def streaming_entry_intake(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return ST.streaming_entry_intake(spark, table_path(base, "submissions"), p.field_lookup, p.tables.tournaments, p.rules)


def streaming_ownership(spark: SparkSession, base: str) -> DataFrame:
    p = Pool(spark, base)
    return ST.streaming_ownership(spark, table_path(base, "submissions"), p.field_lookup, p.tables.tournaments, p.rules)


def throttle_snapshots(spark: SparkSession, base: str, gap_seconds: int = 60) -> DataFrame:
    """The refresh throttle, run as a stream over the landed payloads so its clock survives restarts."""
    return ST.throttle_stream(spark, table_path(base, "feed_snapshots"), gap_seconds)


def feed_outages(spark: SparkSession, base: str, gap: timedelta = timedelta(hours=6)) -> DataFrame:
    return ST.feed_outage_stream(spark, table_path(base, "feed_snapshots"), Pool(spark, base).tables.tournaments, gap)


def refresh_alarms(spark: SparkSession, base: str, overdue: timedelta = timedelta(hours=1)) -> DataFrame:
    return ST.refresh_alarms(spark, table_path(base, "feed_snapshots"), Pool(spark, base).tables.tournaments, overdue)


# stored pool tables
publish_pools = PB.publish_pools
set_up_tournaments = PB.set_up_tournaments


def reset_tournaments(spark: SparkSession, base: str, tournament_ids: list[int] | None = None,
                      root: str | None = None) -> DataFrame:
    """Empty the chosen tournaments (default: seasons before 2020); returns the stored submissions that are left."""
    p = Pool(spark, base)
    store = PB.Store(spark, root)
    PB.reset_tournaments(store, p, RS.chosen_tournaments(spark, p.tables.tournaments, tournament_ids,
                                                         DEFAULT_RESET_BEFORE_SEASON))
    return store.read("submissions")
