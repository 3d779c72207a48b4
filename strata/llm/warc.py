"""Web archives: writing pages as WARC records and reading archives back,
damaged ones included.

An archive is a sequence of records, stored as they are or compressed, each as a
gzip member of its own or several in one.  The reader checks every record.  Where a check fails,
it searches for the next place that holds a valid member or version line, goes
on from there, and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import join_summary
from strata.session import fresh_folder
from strata.sources.tables import read_table

VERSION = b"WARC/1.1"
MEMBER = b"\x1f\x8b\x08"
#: Where a record can begin: a gzip member or a version line.
BEGINNING = re.compile(rb"\x1f\x8b\x08|WARC/1\.[0-9]\r\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A gzip member ends with its length in four bytes, the highest of which is 0
#: below this size.  Longer records are split into several members.
MEMBER_BYTES = (1 << 24) - 1
RECORDS_PER_ARCHIVE = 5000
ROWS_PER_BATCH = 256

RECORDS = ("path string, offset bigint, length bigint, problem string, record_type string, "
           "record_id string, refers_to string, target_uri string, payload binary, "
           "payload_digest string, payload_bytes bigint")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header_value(text: str) -> str:
    """Text without the characters that would end a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def record_bytes(record_id: str, uri: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """A response record, or a revisit without the payload that ``refers_to``
    names.  Both carry the payload's digest and length."""
    digest = sha1_base32(payload)
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
            + str(len(payload)).encode() + b"\r\n\r\n")
    block = http if refers_to else http + payload
    lines = [f"WARC-Type: {'revisit' if refers_to else 'response'}",
             f"WARC-Record-ID: <{_header_value(record_id)}>",
             f"WARC-Target-URI: {_header_value(uri)}",
             "WARC-Date: 1970-01-01T00:00:00Z",
             "Content-Type: application/http;msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest}",
             f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
             f"Content-Length: {len(block)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{_header_value(refers_to)}>",
                  f"WARC-Profile: {REVISIT_PROFILE}"]
    head = "\r\n".join(lines).encode()
    return VERSION + b"\r\n" + head + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_members(record: bytes) -> bytes:
    """The record as one gzip member, or as several if it is very long."""
    out = []
    for k in range(0, len(record), MEMBER_BYTES):
        z = zlib.compressobj(6, zlib.DEFLATED, 31)
        out.append(z.compress(record[k:k + MEMBER_BYTES]) + z.flush())
    return b"".join(out)


class Damaged(ValueError):
    """A record that fails a check."""


def _parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that begins at ``at``, and where it ends."""
    head_end = data.find(b"\r\n\r\n", at)
    if not re.match(rb"WARC/1\.[0-9]\r\n", data[at:at + 10]) or head_end < 0:
        raise Damaged("no header")
    fields = {}
    for line in data[at:head_end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise Damaged("malformed header line")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("no content length")
    start = head_end + 4
    end = start + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("block of another length")
    block = data[start:end]
    stated = fields.get("warc-block-digest", "")
    if stated.startswith("sha1:") and stated[5:] != sha1_base32(block):
        raise Damaged("block digest differs")
    kind = fields.get("warc-type")
    http, blank, payload = block.partition(b"\r\n\r\n")
    size = None
    if fields.get("content-type", "").startswith("application/http") and blank:
        found = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
        size = int(found[1]) if found else None
    else:
        payload = block
    stated = fields.get("warc-payload-digest", "")
    if kind == "revisit":
        payload = None
    elif stated.startswith("sha1:") and stated[5:] != sha1_base32(payload):
        raise Damaged("payload digest differs")
    bare = {k: fields[k].strip("<>") if k in fields else None
            for k in ("warc-record-id", "warc-refers-to", "warc-target-uri")}
    return {"record_type": kind, "record_id": bare["warc-record-id"],
            "refers_to": bare["warc-refers-to"], "target_uri": bare["warc-target-uri"],
            "payload": payload,
            "payload_digest": (stated.removeprefix("sha1:") if kind == "revisit"
                               else sha1_base32(payload)),
            "payload_bytes": size if kind == "revisit" else len(payload)}, end + 4


def _inflate(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, its checksum verified."""
    z = zlib.decompressobj(31)
    out = []
    pos = at
    while not z.eof:
        chunk = data[pos:pos + (1 << 16)]
        if not chunk:
            raise Damaged("member cut off")
        try:
            out.append(z.decompress(chunk))
        except zlib.error as e:
            raise Damaged("damaged member") from e
        pos += len(chunk)
    return b"".join(out), pos - len(z.unused_data)


def _read_at(data: bytes, at: int) -> tuple[list[dict], int]:
    """The records of the member or plain record at ``at``, and where it ends."""
    if data[at:at + 3] != MEMBER:
        record, end = _parse_record(data, at)
        return [record], end
    content, end = _inflate(memoryview(data), at)
    while True:
        try:
            record, used = _parse_record(content, 0)
        except Damaged as e:
            # a long record goes on in the next member, which has no version line
            if data[end:end + 3] == MEMBER and len(content) % MEMBER_BYTES == 0:
                more, end = _inflate(memoryview(data), end)
                content += more
                continue
            used, problem = 0, e
        if used == len(content):
            return [record], end
        # a member can hold several records, up to a whole archive
        if content[:3] == MEMBER:
            raise problem
        rows = [{k: v for k, v in row.items() if k not in ("offset", "length")}
                for row in salvage(content)]
        if all("problem" in row for row in rows):
            raise Damaged(rows[0]["problem"] if rows else "no header")
        return rows, end


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive, and a row for each gap.

    Rows have ``offset`` and ``length`` in the archive.  A gap has the first
    failed check as its ``problem``; a record has none.  Records and gaps within
    one gzip member all have the member's place.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            records, end = _read_at(data, at)
        except Damaged as e:
            if gap is None:
                gap, problem = at, str(e)
            found = BEGINNING.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for record in records:
            yield {"offset": at, "length": end - at, **record}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives in a folder, one row each.

    Archives are read in parallel, each by one task, which holds the archive
    (2 GB at most), a batch of its records and all of one gzip member in memory.  An empty archive
    gives no row.  See :func:`salvage`.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]
    schema = pa.schema([(n, {"string": pa.string(), "bigint": pa.int64(),
                             "binary": pa.binary()}[c.split()[1]])
                        for n, c in zip(names, RECORDS.split(", "), strict=True)])

    def parse(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows = []
                for record in salvage(content.as_py()):
                    rows.append({"path": path.as_py(), **record})
                    if len(rows) == ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(parse, RECORDS))


def write_archives(records: DataFrame, path: str,
                   records_per_archive: int = RECORDS_PER_ARCHIVE) -> None:
    """Write ``record_id, target_uri, payload, refers_to`` as gzip archives.

    Spark's text writer commits the files, so a lost executor leaves no partial
    archive.  It ends each row with a separator, for which the zero byte that
    ends each member serves.
    """
    def encode(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_PER_BATCH):
                rows = batch.slice(k, ROWS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array(
                    [gzip_members(record_bytes(r["record_id"], r["target_uri"], r["payload"],
                                               r["refers_to"]))[:-1] for r in rows],
                    pa.binary())], ["value"])

    (records.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_archive).text(path))


def first_with_payload(pages: DataFrame, payload: Column, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``first_id``: of the pages with an equal payload of at
    least ``least_bytes`` bytes, the smallest ``page_id``; else NULL."""
    digest = F.when(F.length(payload) >= least_bytes, F.sha1(payload))
    shared = (pages.select("page_id", digest.alias("digest")).where("digest IS NOT NULL")
              .groupBy("digest").agg(F.min("page_id").alias("first_id"),
                                     F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    return join_summary(pages.withColumn("digest", digest), shared, "digest").drop("digest")


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Archive ``page_id, url, html`` in the folder ``path``.

    Of equal payloads, the page with the smallest id is a response and the
    others are revisits that refer to it.  A NULL ``html`` is an empty payload,
    a NULL ``url`` gives the record's id as its address.  Rows that repeat the
    smallest id are all responses.  Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    named = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    rows = first_with_payload(pages.select("page_id", "url", payload.alias("payload")),
                              F.col("payload"), least_bytes)
    write_archives(rows.select(
        named("page_id").alias("record_id"), F.coalesce("url", named("page_id")).alias("target_uri"),
        "payload", F.when(F.col("first_id") != F.col("page_id"), named("first_id"))
        .alias("refers_to")), path)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the pages table and list the records read back."""
    path = fresh_folder(spark, "archives")
    archive_pages(read_table(spark, base_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "target_uri", "problem", "offset", "length")
