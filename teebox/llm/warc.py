"""Web archives: writing pages as WARC records, and reading archives that may be damaged.

The writer stores a payload once; later pages with the same payload become revisit
records. The reader checks every record. Where one fails, it searches for the next
gzip member or version line that starts a valid record, goes on from there, and
reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.staging import staged

#: Records and payload bytes in one archive file at most, if no single payload is larger; a reading task holds one file.
FILE_RECORDS, FILE_BYTES = 2000, 1 << 28
#: Compressed bytes that are taken at once from a gzip member.
_SLICE = 1 << 16
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_FIELD = re.compile(rb"^([^:\r\n]+):[ \t]*([^\r\n]*)\r?$", re.M)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a binary column: 20 bits of it at a time."""
    part = lambda k: F.lpad(F.conv(F.substring(F.sha1(payload), 5 * k + 1, 5), 16, 32), 4, "0")
    return F.translate(F.upper(F.concat(*[part(k) for k in range(8)])), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  least_bytes: int = 0) -> None:
    """Write one WARC record per page below ``path``, which must not exist.

    Among pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest id is a response and the others revisit it. Null payloads are empty.
    Pages without an id are responses of their own, with an empty name.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    digests = rows.where(F.col("id").isNotNull() & (F.octet_length("payload") >= least_bytes)).select(
        "id", F.sha1("payload").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("refers_to"))
    revisits = staged(digests.join(first, "digest").where("id != refers_to").select("id", "refers_to").distinct(), "revisits")
    marked = rows.join(revisits, "id", "left")
    longest = rows.agg(F.max(F.octet_length("payload"))).first()[0] or 1
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    is_revisit = F.col("refers_to").isNotNull()
    size = F.octet_length("payload")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    size.cast("string"), F.lit("\r\n\r\n"))
    # a URL has no line breaks; one in the data must not end its header line
    url = F.regexp_replace(F.coalesce("url", F.lit("")), "[\\x00-\\x20]+", "%20")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(is_revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("id"), F.lit("\r\nWARC-Target-URI: "), url,
        F.lit(f"\r\nWARC-Date: {written_at}\r\nWARC-Payload-Digest: sha1:"), base32_sha1(F.col("payload")),
        F.when(is_revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_REVISIT}\r\nWARC-Refers-To: "), name("refers_to"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(is_revisit, 0).otherwise(size)).cast("string"), F.lit("\r\n\r\n"), http)
    record = F.concat(head, F.when(is_revisit, "").otherwise(F.col("payload").cast("string")))
    # the blank lines that end a record are the text writer's line separator
    marked.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", max(1, min(FILE_RECORDS, FILE_BYTES // longest))).text(path)


class Damaged(ValueError):
    """A record that fails a check."""


def _fields(head: bytes) -> dict[str, str]:
    return {k.decode("latin-1").strip().lower(): v.decode("utf-8", "replace").strip() for k, v in _FIELD.findall(head)}


def _plain_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record at an offset."""
    start = _START.match(data, at)
    if not start or data[at] == 0x1F:
        raise Damaged("no version line")
    stop = data.find(b"\r\n\r\n", at)
    if stop < 0:
        raise Damaged("headers don't end")
    fields = _fields(data[start.end():stop])
    length = fields.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", length):
        raise Damaged("no length")
    end = stop + 4 + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("block doesn't end where its length says")
    return fields, data[stop + 4:end], end + 4


def _unpacked(data: bytes, at: int) -> tuple[bytes, int]:
    """What the gzip member at an offset holds, and where the member ends."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        piece = data[at:at + _SLICE]
        if not piece:
            raise Damaged("gzip member is cut off")
        try:
            parts.append(member.decompress(piece))
        except zlib.error as error:
            raise Damaged("gzip member is broken") from error
        at += len(piece)
    return b"".join(parts), at - len(member.unused_data)


def _record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int, bytes]:
    """Headers, payload, end and HTTP headers of the plain record at an offset; raises ``Damaged``."""
    fields, block, end = _plain_record(data, at)
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    told = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") != "revisit" and told.startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != told[5:]:
            raise Damaged("payload doesn't match its digest")
    return fields, payload, end, http


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes, bytes]]:
    """(start, end, fault, headers, payload, HTTP headers) of each record and, with a fault, of each gap.

    Records in a gzip member have the member's start and end; so have the gaps between
    them where the member holds others. A member without any record is part of a gap.
    """
    at, gap, fault = 0, None, ""
    while at < len(data):
        try:
            if data[at:at + 2] == b"\x1f\x8b":
                inside, end = _unpacked(data, at)
                found = [(at, end, *part[2:]) for part in salvage(inside)]
                if all(part[2] for part in found):
                    raise Damaged(found[0][2] if found else "gzip member holds no record")
            else:
                fields, payload, end, http = _record(data, at)
                found = [(at, end, None, fields, payload, http)]
        except Damaged as error:
            if gap is None:
                gap, fault = at, str(error)
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, fault, {}, b"", b""
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield gap, len(data), fault, {}, b"", b""


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record and per gap of the archive files in a folder or a glob.

    A gap has its reason in ``fault`` and no other values than file, start and end (in
    bytes). ``payload_bytes`` and ``payload_digest`` are those of the full payload, for
    revisits as their headers tell. Each task reads one file at a time as a whole.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for start, end, fault, fields, payload, http in salvage(bytes(content)):
                    size = len(payload)
                    if fields.get("warc-type") == "revisit":
                        told = _fields(http).get("content-length", "")
                        size = int(told) if told.isascii() and told.isdigit() else None
                    rows.append((file, start, end, fault, fields.get("warc-type"), fields.get("warc-record-id"),
                                 fields.get("warc-refers-to"), fields.get("warc-target-uri"), None if fault else size,
                                 fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 payload if with_payload and not fault else None))
                    held += len(payload) * with_payload
                    if held > 1 << 24 or len(rows) >= 10_000:
                        yield _frame(rows)
                        rows, held = [], 0
                yield _frame(rows)

    names = ("file string, start bigint, end bigint, fault string, record_type string, record_id string, refers_to string, "
             "url string, payload_bytes bigint, payload_digest string, payload binary")
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, names)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["file", "start", "end", "fault", "record_type", "record_id", "refers_to", "url",
                                        "payload_bytes", "payload_digest", "payload"])
    return frame.astype({"payload_bytes": "Int64"})
