"""Result tables that streaming jobs update once per micro-batch, on plain Parquet.

There is no MERGE on plain Parquet, so every write goes to a fresh folder and
a small manifest table records which folder is current. A replayed
micro-batch writes a new attempt folder; nothing is overwritten while it may
be read, and readers only see folders whose manifest row was committed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from teebox.staging import staged


def stream_path(path: str) -> str:
    """A path the file stream source accepts for either a folder or a single file.

    The file source needs a folder or a glob; a one-character class on the last
    character turns a plain path into a glob matching just that path.
    """
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


class Manifest:
    """The committed writes of a table: one small file for each, merged into one file now and then.

    Layout: ``root/manifest/N/*.parquet``. Writes are appended to the latest N. Once it
    holds ``MERGE_FILES`` files, N+1 begins with the rows that still count; a reader
    takes the latest N whose first write is complete.
    """

    MERGE_FILES = 50

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]):
        self.spark, self.path, self.schema, self.keys = spark, f"{root}/manifest", schema, list(keys)

    def _list(self, path: str, ending: str = "") -> list[str]:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        system = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in system.listStatus(folder)] if system.exists(folder) else []
        return [name for name in names if name.endswith(ending)]

    def _latest(self) -> int | None:
        numbers = sorted((int(name) for name in self._list(self.path) if name.isdigit()), reverse=True)
        return next((n for n in numbers if "_SUCCESS" in self._list(f"{self.path}/{n}")), None)

    def read(self) -> DataFrame | None:
        """All committed writes that may still count, or None before the first."""
        latest = self._latest()
        return None if latest is None else self.spark.read.schema(self.schema).parquet(f"{self.path}/{latest}")

    def add(self, rows: DataFrame, keep_from: int) -> None:
        """Commit ``rows``. Earlier rows still count if they are their key's latest, or were before batch ``keep_from``."""
        latest = self._latest()
        if latest is not None and len(self._list(f"{self.path}/{latest}", ".parquet")) >= self.MERGE_FILES:
            before = self.read()
            newest = lambda part: part.groupBy(*self.keys).agg(F.max(F.struct("batch", "committed_at", "attempt")).alias("_w")).select(
                *self.keys, "_w.committed_at", "_w.attempt")
            kept = newest(before).union(newest(before.where(F.col("batch") < keep_from))).distinct()
            rows = before.join(kept, [*self.keys, "committed_at", "attempt"], "left_semi").select(rows.columns).union(rows)
            latest += 1
        rows.coalesce(1).write.mode("append").parquet(f"{self.path}/{latest or 0}")


class TournamentTable:
    """A table partitioned by tournament where each write replaces whole tournaments.

    Layout: ``root/data/batch=N/attempt=A/tournament_id=T/*.parquet`` plus a
    ``Manifest`` with one row per tournament and write. The tournaments of a write of
    more than ``OWN_FOLDERS`` share files in ``attempt=A``, since making and listing a
    folder for each would take longer than their rows.
    The current rows of a tournament are those of its latest committed write, and
    only folders that hold current rows are listed and read. Folders that this
    object wrote are removed once no batch that may still be replayed needs them.
    """

    OWN_FOLDERS = 50

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = Manifest(spark, self.root, "tournament_id BIGINT, batch BIGINT, attempt STRING, committed_at TIMESTAMP, schema STRING",
                                 ["tournament_id"])
        self._own_folders: set[tuple[int, str]] = set()

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    def current_writes(self, before_batch: int | None = None) -> DataFrame | None:
        """(tournament_id, batch, attempt, schema) of each tournament's latest committed write."""
        manifest = self.manifest.read()
        if manifest is None:
            return None
        if before_batch is not None:
            manifest = manifest.where(F.col("batch") < before_batch)
        latest = manifest.groupBy("tournament_id").agg(
            F.max(F.struct("batch", "committed_at", "attempt", "schema")).alias("_w"))
        return latest.select("tournament_id", "_w.batch", "_w.attempt", "_w.schema")

    def last_batch(self) -> int:
        """The largest batch number written so far, or 0."""
        writes = self.current_writes()
        return 0 if writes is None else writes.agg(F.max("batch")).first()[0] or 0

    def read(self, columns: Sequence[str] | None = None, before_batch: int | None = None) -> DataFrame | None:
        """Current rows (as of writes before ``before_batch``), or None when nothing was written."""
        writes = self.current_writes(before_batch)
        # one row per write, not per tournament or file
        folders = [] if writes is None else writes.select("batch", "attempt", "schema").distinct().collect()
        if not folders:
            return None
        schema = StructType.fromJson(json.loads(max(folders, key=lambda f: f.batch).schema))
        stored = StructType([f for f in schema if f.name != "tournament_id"]).add("batch", "long").add(
            "attempt", "string").add("tournament_id", "long")
        # folders of both layouts can't be listed together
        paths = [[self._folder(f.batch, f.attempt) for f in folders if f.attempt.startswith("shared") == shared] for shared in (False, True)]
        data = reduce(DataFrame.unionByName, [
            self.spark.read.schema(stored).option("basePath", self.data_path).parquet(*some) for some in paths if some])
        rows = data.join(writes, ["tournament_id", "batch", "attempt"], "left_semi")
        return rows.select(*(columns or schema.names))

    def write(self, df: DataFrame, batch: int, tournaments: DataFrame) -> None:
        """Replace the rows of ``tournaments`` with ``df`` (which may hold no rows for some of them)."""
        tournaments = staged(tournaments.select("tournament_id").distinct(), "written")
        if tournaments.count() > self.OWN_FOLDERS:
            attempt = "shared" + uuid.uuid4().hex
            df.write.mode("errorifexists").parquet(self._folder(batch, attempt))
        else:
            attempt = "a" + uuid.uuid4().hex
            # small tournaments share a task and get one file each; large ones are split over tasks
            df.hint("rebalance", "tournament_id").write.mode("errorifexists").partitionBy("tournament_id").parquet(self._folder(batch, attempt))
        committed = datetime.now(timezone.utc)
        self.manifest.add(tournaments.select(
            "tournament_id", F.lit(batch).cast("bigint").alias("batch"), F.lit(attempt).alias("attempt"),
            F.lit(committed).cast("timestamp").alias("committed_at"), F.lit(df.schema.json()).alias("schema")), keep_from=batch)
        self._own_folders.add((batch, attempt))
        self._remove_replaced(batch)

    def clear(self, tournaments: DataFrame, batch: int) -> None:
        """Empty the given tournaments; the files of all others stay as they are."""
        rows = self.read()
        if rows is not None:
            self.write(rows.limit(0), batch, tournaments)

    def _folder(self, batch: int, attempt: str) -> str:
        return f"{self.data_path}/batch={batch}/attempt={attempt}"

    def _remove_replaced(self, batch: int) -> None:
        """Remove own folders without current rows, now and for a replay of ``batch``."""
        old = {f for f in self._own_folders if f[0] < batch}
        if not old:
            return
        for writes in (self.current_writes(), self.current_writes(before_batch=batch)):
            old -= {tuple(f) for f in writes.select("batch", "attempt").distinct().collect()}
        for folder in old:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder(*folder))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._own_folders -= old


class AppendTable:
    """An append-only table written once per micro-batch; replays replace their batch.

    Layout: ``root/data/batch=N/attempt=A/*.parquet`` and a ``Manifest`` of
    committed (batch, attempt); readers take the latest attempt of each batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = Manifest(spark, self.root, "batch BIGINT, attempt STRING, committed_at TIMESTAMP", ["batch"])

    def write(self, df: DataFrame, batch: int) -> None:
        attempt = "a" + uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(f"{self.root}/data/batch={batch}/attempt={attempt}")
        committed = datetime.now(timezone.utc)
        self.manifest.add(self.spark.createDataFrame([(batch, attempt, committed)], self.manifest.schema), keep_from=batch)

    def read(self, schema: str, before_batch: int | None = None) -> DataFrame:
        manifest = self.manifest.read()
        if manifest is None:
            return self.spark.createDataFrame([], schema)
        if before_batch is not None:
            manifest = manifest.where(F.col("batch") < before_batch)
        writes = manifest.groupBy("batch").agg(F.max(F.struct("committed_at", "attempt")).alias("_w")).select(
            "batch", F.col("_w.attempt").alias("attempt"))
        data = self.spark.read.option("basePath", f"{self.root}/data").parquet(f"{self.root}/data")
        data = data.withColumn("batch", F.col("batch").cast("bigint")).withColumn("attempt", F.col("attempt").cast("string"))
        rows = data.join(writes, ["batch", "attempt"], "left_semi")
        return rows.select(*StructType.fromDDL(schema).names)

