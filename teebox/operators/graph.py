"""Connected components by repeated contraction, as Spark joins and aggregations.

In each round every node adopts, from itself and its neighbours, the one with
the smallest random rank; edges are rewritten to the adopted nodes and loops
dropped. A constant share of the nodes vanishes in each round whatever the
shape of the graph, so long chains and large stars both end after a number of
rounds that grows with the logarithm of the node count. Once the edges that are
left fit a fixed bound, one task finishes them. Every round is written to the
shared work folder, which keeps plans short and lets lost work be redone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teebox.functions.names import email_key, person_key
from teebox.staging import staged

#: Edges that one task may finish; a few megabytes.
FINISH_EDGES = 50_000


def _finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Components of a bounded edge list by union-find."""
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for edges in batches:
        for a, b in zip(edges["u"].tolist(), edges["v"].tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    yield pd.DataFrame({"node": nodes, "rep": [root(x) for x in nodes]})


def edge_components(edges: DataFrame, finish_edges: int = FINISH_EDGES) -> DataFrame:
    """(node, component) for every node on an edge (u, v); component is the smallest node of its component.

    Both columns have one type, integer or string. Edges with a null end and
    loops are ignored, so a node that has no other edge gets no row.
    """
    kind = edges.schema["u"].dataType.simpleString()
    rest = staged(edges.where(F.col("u") != F.col("v")).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct(), "edges")
    adopted: list[DataFrame] = []
    while (left := rest.count()) > finish_edges:
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(adopted)), F.col(c)).alias("rank"), F.col(c).alias("rep"))
        both = rest.unionByName(rest.select(F.col("v").alias("u"), F.col("u").alias("v")))
        reps = staged(both.groupBy(F.col("u").alias("node")).agg(F.min(rank("v")).alias("best"))
                      .select("node", F.least(F.col("best"), rank("node"))["rep"].alias("rep")), "adopted")
        adopted.append(reps)
        rest = staged(rest.join(reps.toDF("u", "ru"), "u").join(reps.toDF("v", "rv"), "v")
                      .where(F.col("ru") != F.col("rv"))
                      .select(F.least("ru", "rv").alias("u"), F.greatest("ru", "rv").alias("v")).distinct(), "edges")
    if left:
        labels = rest.coalesce(1).mapInPandas(_finish, f"node {kind}, rep {kind}")
    else:
        labels = rest.toDF("node", "rep")
    if not adopted:
        return labels.withColumnRenamed("rep", "component")
    for reps in reversed(adopted):
        final = labels.toDF("rep", "final")
        labels = staged(reps.join(final, "rep", "left").select("node", F.coalesce("final", "rep").alias("rep")), "labels")
    smallest = labels.groupBy("rep").agg(F.min("node").alias("component"))
    return labels.join(smallest, "rep").select("node", "component")


def connected_components(nodes: DataFrame, memberships: DataFrame, finish_edges: int = FINISH_EDGES) -> DataFrame:
    """(node, component) where nodes that share an attribute are linked.

    ``nodes`` has one column ``node``; ``memberships`` has ``node`` and ``attr``.
    Nodes without memberships are their own component. Each attribute becomes a
    star around its smallest node, so a very popular attribute never gathers its
    nodes in one task.
    """
    held = memberships.where(F.col("attr").isNotNull() & F.col("node").isNotNull()).select("node", "attr")
    centres = held.groupBy("attr").agg(F.min("node").alias("u"))
    links = held.join(centres, "attr").select("u", F.col("node").alias("v"))
    found = edge_components(links, finish_edges)
    return nodes.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def entrant_clusters(submissions: DataFrame) -> DataFrame:
    """Persons across pools: submissions linked by a shared email, or a shared name within one pool."""
    subs = submissions.select("submission_id", "tournament_id", "name", "email").dropDuplicates(["submission_id"])
    nodes = subs.select(F.col("submission_id").alias("node"))
    em = email_key(F.col("email"))
    pk = person_key(F.col("name"))
    by_email = subs.where(em.isNotNull()).select(F.col("submission_id").alias("node"), F.concat(F.lit("e:"), em).alias("attr"))
    by_name = subs.where(pk.isNotNull() & (pk != "")).select(
        F.col("submission_id").alias("node"),
        F.concat(F.lit("n:"), F.col("tournament_id").cast("string"), F.lit(":"), pk).alias("attr"))
    comps = connected_components(nodes, by_email.unionByName(by_name))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("submission_id"),
                                                 F.col("component").alias("person"), "size")


def name_clusters(name_ids: DataFrame, alias_pairs: DataFrame) -> DataFrame:
    """One identity per group of spellings linked by a shared player_id or by an alias.

    ``name_ids`` has (key, player_id) with player_id possibly null;
    ``alias_pairs`` has (alias_key, canonical_key).
    """
    keys = (name_ids.select("key")
            .unionByName(alias_pairs.select(F.col("alias_key").alias("key")))
            .unionByName(alias_pairs.select(F.col("canonical_key").alias("key")))
            .where(F.col("key").isNotNull()).distinct())
    by_id = name_ids.where(F.col("player_id").isNotNull() & F.col("key").isNotNull()).select(
        F.col("key").alias("node"), F.concat(F.lit("p:"), F.col("player_id").cast("string")).alias("attr"))
    pairs = alias_pairs.where(F.col("alias_key").isNotNull() & F.col("canonical_key").isNotNull())
    by_alias = (pairs.select(F.col("alias_key").alias("node"), F.concat(F.lit("a:"), F.col("alias_key")).alias("attr"))
                .unionByName(pairs.select(F.col("canonical_key").alias("node"),
                                          F.concat(F.lit("a:"), F.col("alias_key")).alias("attr"))))
    comps = connected_components(keys.select(F.col("key").alias("node")), by_id.unionByName(by_alias))
    ids = (name_ids.where(F.col("player_id").isNotNull()).select(F.col("key").alias("node"), "player_id").distinct()
           .join(comps, "node").groupBy("component").agg(F.array_sort(F.collect_set("player_id")).alias("player_ids")))
    empty = F.array().cast("array<bigint>")
    return comps.join(ids, "component", "left").select(
        F.col("node").alias("key"), F.col("component").alias("cluster"),
        F.coalesce(F.col("player_ids"), empty).alias("player_ids"))
