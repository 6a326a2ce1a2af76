"""Benchmark passages against a full edit-distance search on small made-up texts."""

import random

from pyspark.sql import functions as F

from teebox.llm.decontaminate import (edits_in, find_passages, find_short, index_passages, normal_form, passage_matches,
                                       short_passages)

RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdefghijklmnoprstuvwé") for _ in range(RNG.randrange(2, 9))) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def fewest_edits(passage, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(text, n):
    chars = list(text)
    for at in RNG.sample(range(len(chars)), n):
        chars[at] = RNG.choice(["", "z", chars[at] + "y"])
    return "".join(chars)


def test_finds_exactly_what_a_full_search_finds():
    items = [(i, prose(18)[:100]) for i in range(6)]
    index = index_passages(items, 0.08, 40)
    for trial in range(60):
        item = RNG.randrange(6)
        text = f"{prose(12)} {edited(items[item][1], RNG.randrange(0, 16))} {prose(12)}"
        want = {i for i, passage in items if fewest_edits(passage, normal_text(text)) <= int(len(passage) * 0.08)}
        assert {index.items[m[0]] for m in find_passages(index, text)} == want


def normal_text(text):
    return "".join(map(chr, normal_form(text)[0]))


def test_alignment_in_a_band():
    points = lambda s: normal_form(s)[0]
    assert edits_in(points("abcdefgh"), points("xxabcdefghxxx"), 2) == 0
    assert edits_in(points("abcdefgh"), points("xxabdefghxxxx"), 2) == 1
    assert edits_in(points("abcdefgh"), points("zzzzzzzzzzzzz"), 2) == 3


def test_parts_case_spacing_and_odd_rows(spark):
    long_item, short = prose(80), prose(12)[:60]
    bench = spark.createDataFrame([(1, long_item), (2, short), (3, None), (4, "tiny"), (5, "")], "item_id BIGINT, text STRING")
    rows = [(1, long_item.upper().replace(" ", " \n")), (2, prose(300)), (3, None), (4, ""), (5, "tiny"),
            (6, prose(2000) + " " + long_item[len(long_item) // 2:]), (7, short + " " + short), (8, short[:30]), (9, "A  Tiny, one"), (10, "tinyish untiny")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").withColumn("item_id", F.lit("own"))
    for block_chars in (2_000_000, 10):
        got = {r.doc_id: [m.item_id for m in r.m]
               for r in docs.withColumn("m", passage_matches(bench, F.col("text"), block_chars=block_chars)).collect()}
        assert got == {1: [1], 2: [], 3: [], 4: [], 5: [4], 6: [1], 7: [2], 8: [], 9: [4], 10: []}


def test_short_items_count_as_whole_words():
    items = [(1, " Red  fox. "), (2, "red fox."), (3, "fox"), (4, prose(20)), (5, " ")]
    text = "A foxy \n RED\tfox.  Fox"
    found = sorted(find_short(short_passages(items, 40), text))
    assert [(n, text[a:b]) for n, a, b, _ in found] == [(0, "RED\tfox."), (1, "RED\tfox."), (2, "fox")]
    assert short_passages(items[3:], 40) is None


def test_parts_of_a_long_item_wherever_they_start():
    rng = random.Random(5)
    item = " ".join(rng.choice(WORDS) for _ in range(60))[:260].strip()
    index = index_passages([("long", item)], 0.08, 40)
    around = " ".join(rng.choice(WORDS) for _ in range(30))
    for start in range(1, len(item) - 130):
        for length in (52, 80, 100):  # up to two spaces at the ends may fall together with others
            assert find_passages(index, f"{around} {item[start:start + length]} {around}"), (start, length)
        part = item[start:start + 111]
        for at in range(10, 110, 20):
            part = part[:at] + "#" + part[at + 1:]
        assert find_passages(index, f"{around} {part} {around}"), start
        assert not find_passages(index, f"{around} {item[start:start + 40]} {around}")


def test_dotted_capital_i_keeps_the_rest_in_lower_case():
    item = prose(18)[:100]
    index = index_passages([(1, item)], 0.08, 40)
    assert find_passages(index, f"\u0130zmir {item.upper()} {prose(5)}")
    assert normal_text("A\u0130B") == "aib"


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id BIGINT, text STRING")
    docs = spark.createDataFrame([(1, "text")], "doc_id BIGINT, text STRING")
    assert docs.select(F.size(passage_matches(none, F.col("text"))).alias("n")).collect()[0].n == 0
    some = spark.createDataFrame([(1, prose(20))], "item_id BIGINT, text STRING")
    assert docs.limit(0).select(passage_matches(some, F.col("text"))).collect() == []
