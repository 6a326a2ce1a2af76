"""Times, entities and stored tables as landed data really has them; all rows are made up for the test."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from teebox.functions.times import parse_feed_time
from teebox.streaming.tables import TournamentTable


def test_iso_times_with_short_offsets_and_without_seconds(spark):
    noon = datetime(2024, 4, 5, 12)
    want = {"2024-04-05T12:00:00Z": noon, "2024-04-05T17:00:00+0500": noon, "2024-04-05T12:00": noon, "2024-04-05T12:00Z": noon,
            "2024-04-05 07:00-05:00": noon, "2024-04-05T07:00:00-05": noon, "2024-04-05T12:00:00.000000": noon,
            "2024-04-05": None, "noon": None, "": None}
    rows = spark.createDataFrame([(t,) for t in want], "t STRING")
    assert {r.t: r.at for r in rows.select("t", parse_feed_time(F.col("t")).cast("timestamp_ntz").alias("at")).collect()} == want


def test_unreadable_manifest_raises_and_keeps_rows(spark, scratch):
    table = TournamentTable(spark, f"{scratch}/feed")
    assert table.current_writes() is None
    os.makedirs(f"{table.manifest.path}/0")
    for name, content in (("part-0.parquet", "not a Parquet file"), ("_SUCCESS", "")):
        with open(f"{table.manifest.path}/0/{name}", "w") as file:
            file.write(content)
    with pytest.raises(Exception, match="(?i)parquet"):
        table.current_writes().collect()
