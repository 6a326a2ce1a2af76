"""Connected components against a brute-force union-find, long chains included."""

import random

import pytest

from teebox.operators.graph import connected_components, edge_components, entrant_clusters, name_clusters


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def star_links(memberships):
    by_attr = {}
    for n, a in memberships:
        by_attr.setdefault(a, []).append(n)
    return [(m[0], x) for m in by_attr.values() for x in m[1:]]


@pytest.mark.parametrize("finish_edges", [0, 50_000])
def test_components_match_brute_force(spark, finish_edges):
    rng = random.Random(3)
    nodes = list(range(1, 120))
    memberships = [(rng.choice(nodes), f"a{rng.randrange(60)}") for _ in range(90)]
    nd = spark.createDataFrame([(n,) for n in nodes], "node BIGINT")
    mb = spark.createDataFrame(memberships, "node BIGINT, attr STRING")
    got = {r.node: r.component for r in connected_components(nd, mb, finish_edges).collect()}
    assert got == union_find(nodes, star_links(memberships))


def test_randomly_ordered_chain_of_5000_nodes_is_one_component(spark):
    order = list(range(5000))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "u BIGINT, v BIGINT")
    got = edge_components(edges, finish_edges=100).collect()
    assert len(got) == 5000 and {r.component for r in got} == {0}


def test_no_edges_loops_and_nulls(spark):
    edges = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "u BIGINT, v BIGINT")
    assert edge_components(edges).collect() == []


def test_entrants_link_by_email_anywhere_and_by_name_within_a_pool(spark):
    # made-up entrants
    rows = [(1, 10, "Ann Lee", "ann@x.org"), (2, 11, "A. Lee", " ANN@x.org"), (3, 10, "ann  lee", None),
            (4, 11, "Ann Lee", None), (5, 12, "", ""), (6, 12, None, None), (3, 10, "ann  lee", None)]
    subs = spark.createDataFrame(rows, "submission_id BIGINT, tournament_id BIGINT, name STRING, email STRING")
    got = {r.submission_id: (r.person, r.size) for r in entrant_clusters(subs).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_names_link_by_player_id_and_by_alias(spark):
    ids = spark.createDataFrame([("joe", 7), ("joseph", 7), ("max", 8), ("nobody", None)], "key STRING, player_id BIGINT")
    pairs = spark.createDataFrame([("joey", "joe"), ("zed", "zack")], "alias_key STRING, canonical_key STRING")
    got = {r.key: (r.cluster, list(r.player_ids)) for r in name_clusters(ids, pairs).collect()}
    assert got == {"joe": ("joe", [7]), "joseph": ("joe", [7]), "joey": ("joe", [7]), "max": ("max", [8]),
                   "nobody": ("nobody", []), "zed": ("zack", []), "zack": ("zack", [])}
