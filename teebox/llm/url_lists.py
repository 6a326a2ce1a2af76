"""Which captures of web pages were on a list when they were fetched.

A list changes over time. Its dated entries become intervals in which an entry holds,
and a capture is held against the entries of its host, of the domains above it, and of
its address, as of the moment it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def entry_intervals(changes: DataFrame) -> DataFrame:
    """(list_name, entry, since, until) from dated changes (list_name, entry, action, dated).

    ``action`` is 'add' or 'remove'. An entry holds from ``since`` on and before
    ``until``, which is null while it holds. Repeated changes don't matter; of changes at
    one moment, removal comes first. Rows with a null value are ignored.
    """
    clean = changes.select("list_name", F.lower(F.trim("entry")).alias("entry"), (F.col("action") == "add").alias("on"), "dated").where(
        F.col("list_name").isNotNull() & (F.col("entry") != "") & F.col("on").isNotNull() & F.col("dated").isNotNull())
    order = Window.partitionBy("list_name", "entry").orderBy("dated", "on")
    turns = clean.withColumn("was", F.coalesce(F.lag("on").over(order), F.lit(False))).where(F.col("on") != F.col("was"))
    return turns.withColumn("until", F.lead("dated").over(order)).where("on").select(
        "list_name", "entry", F.col("dated").alias("since"), "until").where("until IS NULL OR since < until")


def url_keys(url: Column) -> Column:
    """What a list may name to cover a URL: its host, each domain above it, and its address without scheme and fragment.

    Hosts longer than the 253 characters that names can have get no domains.
    """
    address = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^#]+)", 1)
    host = F.regexp_extract(address, r"^([^/?:]+)", 1)
    labels = F.split(F.when(F.length(host) <= 253, F.rtrim(host, F.lit("."))).otherwise(""), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    return F.filter(F.array_distinct(F.concat(domains, F.array(address))), lambda key: key != "")


def listed_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """(id, listed, matches): for every capture, the entries active when it was fetched, as sorted 'list:entry' texts.

    A capture without a URL or a time is on no list. Rows that share an id share
    their matches.
    """
    keyed = captures.select(F.col(id_col).alias("id"), F.col(time_col).alias("at"), F.explode(url_keys(F.col(url_col))).alias("entry"))
    active = keyed.join(entry_intervals(changes), "entry").where((F.col("at") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("at") < F.col("until"))))
    matches = active.groupBy("id").agg(F.array_sort(F.collect_set(F.concat_ws(":", "list_name", "entry"))).alias("matches"))
    return captures.select(F.col(id_col).alias("id")).join(matches, "id", "left").select(
        F.col("id").alias(id_col), F.col("matches").isNotNull().alias("listed"),
        F.coalesce("matches", F.array().cast("array<string>")).alias("matches"))
