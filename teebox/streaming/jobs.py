"""Streaming jobs: feed upsert, live standings, entry intake, ownership and the refresh throttle.

Each job reads landed rows with ``readStream`` and a declared schema, keeps
its progress in a checkpoint below the shared work folder, and updates its
result tables once per micro-batch through ``foreachBatch``. Runs use the
``availableNow`` trigger by default: consume what has landed, then stop; a
later run resumes from the checkpoint without loss or double counting.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from teebox.functions.names import is_blank
from teebox.operators import board as B
from teebox.operators import intake as I
from teebox.operators import outages as O
from teebox.operators.refresh import THROTTLE_SCHEMA, throttle_scanner
from teebox.operators.reports import percent_label
from teebox.rules import FEED_RULES, Rules
from teebox.session import work_dir
from teebox.staging import staged
from teebox.sources.payloads import feed_elements, parse_feed
from teebox.sources.tables import SCHEMAS
from teebox.streaming.standings import LiveStandings
from teebox.streaming.tables import AppendTable, TournamentTable, stream_path

FEED_TABLE_COLUMNS = B.LATEST_COLUMNS
FEED_TABLE_SCHEMA = (
    "tournament_id BIGINT, player_id BIGINT, snapshot_id BIGINT, item_ord INT, position INT, first_name STRING, "
    "last_name STRING, country STRING, holes_played INT, current_round INT, status STRING, strokes INT, "
    "updated TIMESTAMP, prize_money STRING, ranking_points STRING, total_to_par STRING")
INTAKE_SCHEMA = ("tournament_id BIGINT, entry_id BIGINT, submitted_at TIMESTAMP, accepted BOOLEAN, reason STRING, "
                 "name STRING, email STRING, picks ARRAY<STRING>, birdies INT, paid BOOLEAN")
STANDINGS_COLUMNS = ["tournament_id", "entry_id", "name", "picks", "birdies", "total", "position"]
STANDINGS_SCHEMA = ("tournament_id BIGINT, entry_id BIGINT, name STRING, "
                    "picks ARRAY<STRUCT<slot: INT, player: STRING, score: INT, matched: BOOLEAN>>, birdies INT, "
                    "total BIGINT, position BIGINT")


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """Work folder of one job over one source: its checkpoint and result tables live here."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return work_dir(spark, "streams", job, tag)


def read_landed_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream of landed rows of ``table`` with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(path))


def _run(stream_writer, checkpoint: str, trigger_once: bool = True) -> None:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    query.awaitTermination()


def upsert_feed(feed_table: TournamentTable, batch: DataFrame, batch_id: int) -> DataFrame:
    """Merge a micro-batch of payloads into the feed table; returns the touched tournaments."""
    rows = staged(feed_elements(batch), "feed-rows")
    touched = staged(rows.select("tournament_id").distinct(), "touched")
    previous = feed_table.read(FEED_TABLE_COLUMNS, before_batch=batch_id)
    fresh = B.latest_feed_rows(rows).select(*FEED_TABLE_COLUMNS)
    if previous is not None:
        prior = previous.join(touched, "tournament_id", "left_semi")
        fresh = B.latest_feed_rows(prior.unionByName(fresh)).select(*FEED_TABLE_COLUMNS)
    feed_table.write(fresh, batch_id, touched)
    return touched


def live_feed_upsert(spark: SparkSession, snapshots_path: str, max_files: int | None = None) -> DataFrame:
    """Stream landed feed payloads into a feed table holding the latest row per tournament and player."""
    root = job_root(spark, "live_feed_upsert", snapshots_path)
    feed_table = TournamentTable(spark, f"{root}/feed")

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_feed(feed_table, batch, batch_id)

    _run(read_landed_stream(spark, snapshots_path, "feed_snapshots", max_files).writeStream.foreachBatch(each),
         f"{root}/checkpoint")
    current = feed_table.read(FEED_TABLE_COLUMNS)
    return current if current is not None else spark.createDataFrame([], FEED_TABLE_SCHEMA)


def live_standings_stream(spark: SparkSession, snapshots_path: str, entries: DataFrame, overrides: DataFrame,
                          aliases: DataFrame, rules: Rules = FEED_RULES, max_files: int | None = None) -> DataFrame:
    """Keep the scores and standings tables current as feed payloads stream in.

    Each micro-batch upserts the feed table, rebuilds the board of only the
    tournaments it touched, and scores only the entries that hold a player whose
    score changed. Tournaments whose entries, overrides or aliases differ from
    those that their standings were computed from are scored anew.
    """
    root = job_root(spark, "live_standings_stream", snapshots_path)
    feed_table = TournamentTable(spark, f"{root}/feed")
    standings = LiveStandings(spark, root, entries, overrides, aliases, rules)

    def feed() -> DataFrame:
        rows = feed_table.read(FEED_TABLE_COLUMNS)
        return rows if rows is not None else spark.createDataFrame([], FEED_TABLE_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        touched = upsert_feed(feed_table, batch, batch_id)
        standings.refresh(feed(), touched, batch_id)

    standings.catch_up(feed(), only_known=True)
    _run(read_landed_stream(spark, snapshots_path, "feed_snapshots", max_files).writeStream.foreachBatch(each),
         f"{root}/checkpoint")
    standings.catch_up(feed(), only_known=False)
    current = standings.read()
    return current.select(STANDINGS_COLUMNS) if current is not None else spark.createDataFrame([], STANDINGS_SCHEMA)


def _intake_stream(spark: SparkSession, submissions_path: str, field_lookup: DataFrame, tournaments: DataFrame,
                   rules: Rules, max_files: int | None) -> DataFrame:
    """Submissions as a stream, de-duplicated by submission_id across batches, run through intake."""
    stream = read_landed_stream(spark, submissions_path, "submissions", max_files).dropDuplicates(["submission_id"])
    return I.entry_intake(stream, field_lookup, tournaments, rules, distinct=False)


def streaming_entry_intake(spark: SparkSession, submissions_path: str, field_lookup: DataFrame, tournaments: DataFrame,
                           rules: Rules = FEED_RULES, max_files: int | None = None) -> DataFrame:
    """Validate submissions as they stream in: accepted rows to the entries table, rejected to quarantine."""
    root = job_root(spark, "streaming_entry_intake", submissions_path)
    entries_table = AppendTable(spark, f"{root}/entries")
    quarantine_table = AppendTable(spark, f"{root}/quarantine")

    def each(batch: DataFrame, batch_id: int) -> None:
        landed = staged(batch, "intake")
        entries_table.write(landed.where("accepted"), batch_id)
        quarantine_table.write(landed.where(~F.col("accepted")), batch_id)

    _run(_intake_stream(spark, submissions_path, field_lookup, tournaments, rules, max_files)
         .writeStream.foreachBatch(each), f"{root}/checkpoint")
    return entries_table.read(INTAKE_SCHEMA).unionByName(quarantine_table.read(INTAKE_SCHEMA))


def streaming_ownership(spark: SparkSession, submissions_path: str, field_lookup: DataFrame, tournaments: DataFrame,
                        rules: Rules = FEED_RULES, max_files: int | None = None) -> DataFrame:
    """Running pick counts per pool and player over streaming accepted entries.

    Each accepted entry gives one row for itself and one for each pick, so submissions are
    read, de-duplicated and checked once for both counts.
    Counts live in the streaming aggregation's checkpointed state; each batch's
    updated counts (and the pool's entry count, kept under a marker row) replace
    the previous ones in the counts table.
    """
    root = job_root(spark, "ownership_counts", submissions_path)
    counts_table = TournamentTable(spark, f"{root}/counts")
    accepted = _intake_stream(spark, submissions_path, field_lookup, tournaments, rules, max_files).where("accepted")
    row = lambda kind, player: F.struct(F.lit(kind).alias("kind"), player.alias("player"))
    rows = F.array(row("entry", F.lit("")), *[row("pick", F.get("picks", F.lit(i))) for i in range(rules.picks)])
    counted = accepted.select("tournament_id", F.inline(rows)).where((F.col("kind") == "entry") | ~is_blank(F.col("player")))
    counts = counted.groupBy("tournament_id", "kind", "player").agg(F.count(F.lit(1)).alias("n"))

    def each(batch: DataFrame, batch_id: int) -> None:
        updated = staged(batch, "ownership")
        touched = updated.select("tournament_id").distinct()
        previous = counts_table.read(["tournament_id", "kind", "player", "n"], before_batch=batch_id)
        merged = updated
        if previous is not None:
            keep = previous.join(touched, "tournament_id", "left_semi")
            merged = keep.join(updated.select("tournament_id", "kind", "player"), ["tournament_id", "kind", "player"],
                               "left_anti").unionByName(updated)
        counts_table.write(merged, batch_id, touched)

    _run(counts.writeStream.outputMode("update").foreachBatch(each), f"{root}/checkpoint")
    table = counts_table.read(["tournament_id", "kind", "player", "n"])
    if table is None:
        table = spark.createDataFrame([], "tournament_id BIGINT, kind STRING, player STRING, n BIGINT")
    entries = table.where(F.col("kind") == "entry").select("tournament_id", F.col("n").alias("entries"))
    picks_n = table.where(F.col("kind") == "pick").select("tournament_id", "player", F.col("n").alias("picks"))
    joined = picks_n.join(entries, "tournament_id")
    pct = F.col("picks") / F.col("entries") * F.lit(100.0)
    return joined.select("tournament_id", "player", "picks", "entries", pct.alias("pct"), percent_label(pct).alias("pct_label"))


def throttle_stream(spark: SparkSession, snapshots_path: str, gap_seconds: int = 60, max_files: int | None = None) -> DataFrame:
    """The refresh throttle over a stream, carrying the last kept time per tournament in state."""
    root = job_root(spark, f"throttle_{gap_seconds}", snapshots_path)
    out_table = AppendTable(spark, f"{root}/kept")
    usable = parse_feed(read_landed_stream(spark, snapshots_path, "feed_snapshots", max_files)
                        .dropDuplicates(["snapshot_id"])).where("usable").select("tournament_id", "snapshot_id", "fetched_at")
    scan = throttle_scanner(gap_seconds)

    def per_tournament(key, frames, state):
        last = pd.Timestamp(state.get[0]) if state.exists else None
        parts = [f for f in frames if len(f)]
        if not parts:
            return
        batch = pd.concat(parts, ignore_index=True)
        out, last = scan(batch, last)
        if last is not None:
            state.update((last.to_pydatetime(),))
        yield out[["tournament_id", "snapshot_id", "fetched_at", "kept"]]

    flagged = usable.groupBy("tournament_id").applyInPandasWithState(
        per_tournament, THROTTLE_SCHEMA, "last_kept TIMESTAMP", "append", GroupStateTimeout.NoTimeout)

    def each(batch: DataFrame, batch_id: int) -> None:
        out_table.write(batch, batch_id)

    _run(flagged.writeStream.outputMode("append").foreachBatch(each), f"{root}/checkpoint")
    return out_table.read(THROTTLE_SCHEMA)


def feed_outage_stream(spark: SparkSession, snapshots_path: str, tournaments: DataFrame, gap: timedelta = timedelta(hours=6),
                       max_files: int | None = None) -> DataFrame:
    """When each tournament's feed fell silent during play, from all payloads that have streamed in.

    Each micro-batch adds its fetch times to a table; outages are worked out from the
    whole table, so a payload that comes late still ends the outage that it belongs to.
    """
    root = job_root(spark, "feed_outages", snapshots_path)
    fetches = AppendTable(spark, f"{root}/fetches")

    def each(batch: DataFrame, batch_id: int) -> None:
        fetches.write(parse_feed(batch).select("tournament_id", "snapshot_id", "fetched_at", "usable").distinct(), batch_id)

    _run(read_landed_stream(spark, snapshots_path, "feed_snapshots", max_files).writeStream.foreachBatch(each), f"{root}/checkpoint")
    return O.feed_outages(fetches.read(O.FETCHES), tournaments, gap)


ALARMS = "tournament_id BIGINT, last_fetched_at TIMESTAMP, due_at TIMESTAMP"


def refresh_alarms(spark: SparkSession, snapshots_path: str, tournaments: DataFrame, overdue: timedelta = timedelta(hours=1),
                   max_files: int | None = None) -> DataFrame:
    """One alarm for each time that a tournament in play went without a usable payload for longer than ``overdue``.

    A timer in each tournament's state is set anew by every payload. It fires once the
    stream's clock, the latest fetch of any tournament, has passed it; payloads that come
    later don't take an alarm back.
    """
    root = job_root(spark, f"refresh_alarms_{int(overdue.total_seconds())}", snapshots_path)
    alarms = AppendTable(spark, f"{root}/alarms")
    fetches = parse_feed(read_landed_stream(spark, snapshots_path, "feed_snapshots", max_files)).where("usable").select(
        "tournament_id", "fetched_at").withWatermark("fetched_at", "0 seconds")

    def per_tournament(key, frames, state):
        wait = pd.Timedelta(overdue)
        last = pd.Timestamp(state.get[0]) if state.exists else None
        if state.hasTimedOut:
            state.update((last.to_pydatetime(), True))
            yield pd.DataFrame({"tournament_id": [key[0]], "last_fetched_at": [last], "due_at": [last + wait]})
            return
        rung = state.get[1] if state.exists else False
        missed = []
        for at in sorted(at for frame in frames for at in frame["fetched_at"]):
            if last is None or at > last:
                if last is not None and at - last > wait and not rung:
                    missed.append(last)
                last, rung = at, False
        state.update((last.to_pydatetime(), rung))
        due = int((last + wait).timestamp() * 1000)
        if not rung:
            state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
        if missed:
            yield pd.DataFrame({"tournament_id": [key[0]] * len(missed), "last_fetched_at": missed, "due_at": [at + wait for at in missed]})

    rung = fetches.groupBy("tournament_id").applyInPandasWithState(
        per_tournament, ALARMS, "last TIMESTAMP, rung BOOLEAN", "append", GroupStateTimeout.EventTimeTimeout)
    _run(rung.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: alarms.write(batch, batch_id)), f"{root}/checkpoint")
    play = tournaments.select("tournament_id", "go_live", F.date_add("end_date", 1).cast("timestamp").alias("over"))
    return alarms.read(ALARMS).join(play, "tournament_id").where("due_at >= go_live AND due_at < over").drop("go_live", "over")
