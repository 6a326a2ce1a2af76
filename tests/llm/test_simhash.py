"""SimHash groups against a brute-force comparison of all fingerprints."""

import random

import xxhash

from teebox.llm.simhash import add_fingerprint, fingerprint, fingerprint_links, keep_one_per_group, simhash_groups
from teebox.operators.graph import edge_components


def by_hand(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(values, radius):
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {frozenset(v for v in values if group[v] == g) for g in set(group.values())}


def test_fingerprint_by_hand():
    for text in ["", None, "One", "one TWO", "Éa b\tc\nd  e a b c", "x y z " * 50]:
        assert fingerprint(text, 3) == by_hand(text, 3)


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(4)
    values = {0, 1, 2**63 - 1}
    for _ in range(40):
        v = rng.getrandbits(63)
        values.add(v)
        for _ in range(rng.randrange(4)):
            v ^= 1 << rng.randrange(63)
            v ^= 1 << rng.randrange(63)
            values.add(v)
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint BIGINT")
    got = {frozenset([v]) for v in values}
    comps = {}
    for r in edge_components(fingerprint_links(rows, 2, block_rows=8)).collect():
        comps.setdefault(r.component, set()).add(r.node)
    linked = {frozenset(c) for c in comps.values()}
    got = linked | {frozenset([v]) for v in values if not any(v in c for c in linked)}
    assert got == brute_groups(sorted(values), 2)


def test_groups_and_survivors(spark):
    # made-up texts: copies, a copy in other case, empty ones and a null id
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base.upper()), (9, base + " tail"), (4, "something else entirely here"), (7, None), (6, ""), (None, "no id at all")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").selectExpr("*", "1 AS fingerprint", "'x' AS component_id")
    got = {r.doc_id: r.component_id for r in simhash_groups(docs).collect()}
    assert got[5] == got[3] == 3 and got[7] == got[6] == 6 and got[4] == 4 and got[None] is None
    assert (got[9] == 3) == ((fingerprint(base) ^ fingerprint(base + " tail")).bit_count() <= 2)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {3, 4, 6, None} <= ids and not {5, 7} & ids


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    assert simhash_groups(docs).collect() == [] and keep_one_per_group(docs).collect() == []
    assert add_fingerprint(docs, "text", 3).collect() == []
