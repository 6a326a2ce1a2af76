"""Declared schemas of the landed tables and a loader for a folder of them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from teebox.session import use_utc

# Landed pool tables, one Parquet file (or folder) per table.
SCHEMAS: dict[str, str] = {
    "tournaments": (
        "tournament_id BIGINT, tour_id INT, season INT, name STRING, course STRING, country STRING, "
        "start_date DATE, end_date DATE, timezone STRING, go_live TIMESTAMP, prize_fund STRING, "
        "fund_currency STRING, winner_birdies INT"
    ),
    "tours": "tour_id INT, season_id INT, season INT, tour_name STRING, active INT",
    "aliases": "alias STRING, canonical STRING",
    "field_files": "file_id BIGINT, tournament_id BIGINT, file_name STRING, landed_at TIMESTAMP, body STRING",
    "feed_snapshots": "snapshot_id BIGINT, tournament_id BIGINT, fetched_at TIMESTAMP, body STRING",
    "board_pages": (
        "page_id BIGINT, tournament_id BIGINT, kind STRING, fetched_at TIMESTAMP, url STRING, html STRING"
    ),
    "entry_lists": "payload_id BIGINT, tournament_id BIGINT, fetched_at TIMESTAMP, body STRING",
    "submissions": (
        "submission_id BIGINT, tournament_id BIGINT, submitted_at TIMESTAMP, name STRING, email STRING, "
        "golfer1 STRING, golfer2 STRING, golfer3 STRING, golfer4 STRING, golfer5 STRING, golfer6 STRING, "
        "birdies STRING"
    ),
    "payments": "tournament_id BIGINT, name STRING, recorded_at TIMESTAMP, method STRING",
    "overrides": (
        "tournament_id BIGINT, player_id BIGINT, pos STRING, player STRING, to_par STRING, thru STRING, "
        "entered_at TIMESTAMP"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazily loaded landed tables of one folder; each is read once per session plan."""

    def __init__(self, spark: SparkSession, base_dir: str):
        use_utc(spark)
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def tournaments(self) -> DataFrame:
        return self.read("tournaments")

    @cached_property
    def tours(self) -> DataFrame:
        return self.read("tours")

    @cached_property
    def aliases(self) -> DataFrame:
        return self.read("aliases")

    @cached_property
    def field_files(self) -> DataFrame:
        return self.read("field_files")

    @cached_property
    def feed_snapshots(self) -> DataFrame:
        return self.read("feed_snapshots")

    @cached_property
    def board_pages(self) -> DataFrame:
        return self.read("board_pages")

    @cached_property
    def entry_lists(self) -> DataFrame:
        return self.read("entry_lists")

    @cached_property
    def submissions(self) -> DataFrame:
        return self.read("submissions")

    @cached_property
    def payments(self) -> DataFrame:
        return self.read("payments")

    @cached_property
    def overrides(self) -> DataFrame:
        return self.read("overrides")
