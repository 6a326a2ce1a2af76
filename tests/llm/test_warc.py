"""Archives written and read back, and records saved from deliberately damaged ones (made up for the test)."""

import base64
import gzip
import hashlib
import os
import random
import time

from teebox.llm import warc
from teebox.llm.warc import read_archive, salvage, write_archive


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(name, payload, told=None):
    http = b"HTTP/1.1 200 OK\r\n\r\n"
    head = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{name}>\r\nWARC-Payload-Digest: sha1:{told or digest(payload)}\r\n"
            f"Content-Type: application/http\r\nContent-Length: {len(http) + len(payload)}\r\n\r\n").encode()
    return head + http + payload + b"\r\n\r\n"


def test_round_trip(spark, scratch):
    tricky = "WARC/1.1\r\nWARC-Type: response\r\n\r\n é🙂\r\n\r\n"
    rows = [(1, "http://a/", "<p>x</p>"), (2, "http://b/\r\nX: y", "<p>x</p>"), (3, None, None), (4, "http://c/", ""),
            (5, "http://d/", tricky), (None, "http://e/", "<p>x</p>"), (7, "http://f/", "y" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING").selectExpr("*", "1 AS digest", "2 AS refers_to")
    write_archive(pages.repartition(2), f"{scratch}/archive")
    got = {r.record_id: r for r in read_archive(spark, f"{scratch}/archive/part-*").collect()}
    assert len(got) == len(rows) and not any(r.fault for r in got.values())
    for page, url, html in rows:
        payload = (html or "").encode()
        r = got[f"<urn:page:{'' if page is None else page}>"]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), digest(payload))
        first = {2: 1, 4: 3}.get(page)
        assert r.record_type == ("revisit" if first else "response")
        assert r.refers_to == (f"<urn:page:{first}>" if first else None)
        assert bytes(r.payload) == (b"" if first else payload)


def test_small_payloads_may_stay_responses(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id BIGINT, url STRING, html STRING")
    write_archive(pages, f"{scratch}/small", least_bytes=3)
    assert {r.record_type for r in read_archive(spark, f"{scratch}/small/part-*").collect()} == {"response"}


def told(data):
    return [(fields.get("warc-record-id"), fault is not None) for _, _, fault, fields, _, _ in salvage(data)]


def test_salvage_goes_on_after_damage():
    a, b, c = record("a", b"one"), record("b", b"two" * 50), record("c", b"three")
    for pack in (bytes, gzip.compress):
        x, y, z = pack(a), pack(b), pack(c)
        assert told(x + y + z) == [("<a>", False), ("<b>", False), ("<c>", False)]
        broken = bytearray(y)
        broken[len(y) * 3 // 4] ^= 255  # within the payload
        assert told(x + bytes(broken) + z) == [("<a>", False), (None, True), ("<c>", False)]
        assert told(x + y[:-20] + z) == [("<a>", False), (None, True), ("<c>", False)]
        assert told(b"junk" + x + y[: len(y) // 2]) == [(None, True), ("<a>", False), (None, True)]
        parts = list(salvage(x + bytes(broken) + z))
        assert [(s, e) for s, e, *_ in parts] == [(0, len(x)), (len(x), len(x + y)), (len(x + y), len(x + y + z))]
    assert told(record("w", b"text", told="WRONG") + c) == [(None, True), ("<c>", False)]
    assert told(b"") == [] and told(b"\x1f\x8b") == [(None, True)]
    assert told(a + gzip.compress(b)) == [("<a>", False), ("<b>", False)]


def test_many_records_in_one_gzip_member():
    a, b, c = record("a", b"one"), record("b", b"two" * 50), record("c", b"three")
    whole = gzip.compress(a + b + c)
    assert told(whole + gzip.compress(b)) == [("<a>", False), ("<b>", False), ("<c>", False), ("<b>", False)]
    assert {(s, e) for s, e, *_ in salvage(whole)} == {(0, len(whole))}
    assert told(gzip.compress(a + b[:-30] + c)) == [("<a>", False), (None, True), ("<c>", False)]
    assert told(gzip.compress(b"no record") + a) == [(None, True), ("<a>", False)]


def test_compressed_archives_take_linear_time():
    member = gzip.compress(record("a", random.Random(1).randbytes(1000)))
    seconds = []
    for n in (4000, 16_000):
        start = time.process_time()
        assert sum(1 for _ in salvage(member * n)) == n
        seconds.append(time.process_time() - start)
    assert seconds[1] < 8 * seconds[0]  # 16 times as long if it grew with the square


def test_long_pages_make_smaller_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1000)
    pages = spark.createDataFrame([(k, "u", str(k) * 300) for k in range(9)], "page_id BIGINT, url STRING, html STRING").coalesce(1)
    write_archive(pages, f"{scratch}/long")
    assert len([f for f in os.listdir(f"{scratch}/long") if f.startswith("part-")]) >= 3
    assert read_archive(spark, f"{scratch}/long/part-*").where("fault IS NULL").count() == 9


def test_headers_of_any_length():
    a, b = record("a" * (3 << 20), b"one"), record("b", b"two")
    assert told(a + b) == [(f"<{'a' * (3 << 20)}>", False), ("<b>", False)]


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING")
    write_archive(pages, f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").where("record_id IS NOT NULL").collect() == []
