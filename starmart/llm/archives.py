"""Convert ARC web archives, the format before WARC, to WARC, and read WARC back.

An ARC file begins with a ``filedesc`` record that names its version; the version
decides which fields each record's header line has. The last field declares the
record's length. A WARC record needs more than ARC has: its identifier, type and
payload digest are made here, each from the record itself, so that converting an
archive again gives the same WARC. Records with equal payloads become one
``response`` and ``revisit`` records that refer to it.

An archive is one row in one task: ARC files are about 100 MB by convention, and
the WARC files written here hold what one partition holds.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line by ARC version; only the URL may hold spaces.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename",
        "length"),
}

#: Header lines by ARC version. The date tells where a URL with spaces ends.
_ARC_HEADERS = {version: re.compile(
    rb"^([A-Za-z][A-Za-z0-9+.-]*:[^\n]*?) (\S+) (\d{8,17}) ([^\n]*?)" + rb" \S+" * (len(fields) - 5)
    + rb" (\d+)[ \t\r]*\n", re.MULTILINE) for version, fields in ARC_FIELDS.items()}
_BLANK = re.compile(rb"\s*")

_LOG = logging.getLogger(__name__)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

#: Bytes of records handed from Python to Spark at once.
BATCH_BYTES = 8 << 20

ARC_SCHEMA = ("archive string, position long, url string, ip string, date string, content_type string, "
              "http_header binary, payload binary, payload_bytes long, payload_digest string")
WARC_SCHEMA = ("record_id string, record_type string, url string, date string, refers_to string, "
               "http_header binary, payload binary, payload_bytes long, payload_digest string")


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's header, with its blank line, and its payload; other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block[:end + 4], block[end + 4:]) if end >= 0 else (block, b"")


def parse_arc(content: bytes, name: str = "archive") -> Iterator[tuple]:
    """Records of an ARC file: position, url, ip, date, content_type, http_header, payload.

    Blank lines between records are skipped. If no header line follows a record, its
    declared length is wrong: reading goes on at the next line that fits the archive's
    version, even inside the declared length, and bytes that belong to no record are
    logged under ``name``. A record cut off by the end of the file has the bytes that
    are there.
    """
    def skipped(first: int, last: int) -> None:
        if size := len(content[first:last].rstrip()):
            _LOG.warning("%s: skipped %d bytes at %d that belong to no record", name, size, first)

    line = _ARC_HEADERS[1]
    found = line.search(content)
    skipped(_BLANK.match(content).end(), found.start() if found else len(content))
    while found:
        start, stop = found.end(), found.end() + int(found[5])
        if found[1].startswith(b"filedesc:"):
            version = content[start:start + 1]
            line = _ARC_HEADERS.get(int(version) if version.isdigit() else 1, _ARC_HEADERS[1])
        after = _BLANK.match(content, stop).end()
        following = line.match(content, after)
        if not following and (after < len(content) or stop > len(content)):
            following = line.search(content, start)
            if following:  # a line break ends the record before it
                stop = min(stop, max(start, following.start() - 1))
            skipped(_BLANK.match(content, stop).end(), following.start() if following else len(content))
        yield (found.start(), *(x.decode("utf-8", "replace") for x in found.groups()[:4]),
               *_split_http(content[start:stop]))
        found = following


def parse_warc(content: bytes) -> Iterator[tuple]:
    """Records of a WARC file: headers (names in lower case), http_header, payload."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.find(b"\r\n\r\n", at)
        if end < 0:
            return
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        size = int(headers.get("content-length", 0))
        yield (headers, *_split_http(content[end + 4:end + 4 + size]))
        at = end + 4 + size


def _read(spark: SparkSession, path: str, schema: str,
          rows_of: Callable[[str, bytes], Iterator[tuple]], columns: list[str] | None) -> DataFrame:
    """Parse whole archives, gzipped or not, into rows; only ``columns`` leave Python."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    whole = spark.createDataFrame([], schema).schema
    keep = [f for f in whole.fields if columns is None or f.name in columns]
    places = [whole.fieldNames().index(f.name) for f in keep]
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in keep])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in zip(places, arrow.types)], schema=arrow)

    def run(batches):
        for b in batches:
            for path_, content in zip(b.column(0), b.column(1)):
                data = content.as_py()
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                rows, held = [], 0
                for row in rows_of(path_.as_py(), data):
                    rows.append(row)
                    held += row[-2]
                    if held > BATCH_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    return files.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keep))


def read_arc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """One row per record of the ARC files at ``path``, the ``filedesc`` records left out."""
    def rows_of(name: str, content: bytes) -> Iterator[tuple]:
        for at, url, ip, date, kind, header, payload in parse_arc(content, name):
            if not url.startswith("filedesc:"):
                yield name, at, url, ip, date, kind, header, payload, len(payload), payload_digest(payload)
    return _read(spark, path, ARC_SCHEMA, rows_of, columns)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """One row per record of the WARC files at ``path``.

    A ``response`` has the size and digest of the payload that was read; a
    ``revisit`` has no payload, size 0 and the digest its header gives.
    """
    def rows_of(_: str, content: bytes) -> Iterator[tuple]:
        for h, header, payload in parse_warc(content):
            revisit = h.get("warc-type") == "revisit"
            digest = h.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload)
            yield (h.get("warc-record-id"), h.get("warc-type"), h.get("warc-target-uri"), h.get("warc-date"),
                   h.get("warc-refers-to"), header, payload, len(payload), digest)
    return _read(spark, path, WARC_SCHEMA, rows_of, columns)


def record_id(key: str) -> str:
    """A WARC identifier that depends on ``key`` alone."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, key)}>"


def warc_record(key: str, refers_to: str | None, url: str, ip: str, date: str, header: bytes,
                payload: bytes, digest: str) -> bytes:
    """A WARC record without its last line break; a revisit if ``refers_to`` is given."""
    date = date.ljust(14, "0")
    lines = ["WARC/1.0", f"WARC-Type: {'revisit' if refers_to else 'response'}",
             f"WARC-Record-ID: {record_id(key)}",
             f"WARC-Date: {date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
             f"WARC-Target-URI: {url}", f"WARC-IP-Address: {ip}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to:
        lines += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    block = header if refers_to else header + payload
    kind = "application/http; msgtype=response" if header else "application/octet-stream"
    lines += [f"Content-Type: {kind}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n"


def convert(spark: SparkSession, arc_path: str, warc_path: str, key: Column | None = None) -> None:
    """Write the records of the ARC files at ``arc_path`` as gzipped WARC files in ``warc_path``.

    ``key`` names a record and orders equal payloads: the largest one's record is the
    response, the others revisit it. It may use the columns of :func:`read_arc` but
    ``payload`` and must be unique; by default it is the record's place. Empty
    payloads are equal too. No records give an empty folder of archives.
    """
    place = ["archive", "position"]
    key = F.concat_ws("#", *place) if key is None else key
    thin = read_arc(spark, arc_path, [*place, "url", "date", "http_header", "payload_digest"]).select(
        *place, "payload_digest", key.alias("key"))
    firsts = thin.groupBy("payload_digest").agg(F.max("key").alias("first"))
    types = thin.join(firsts, "payload_digest").select(
        *place, F.col("key").cast("string").alias("key"),
        F.when(F.col("first") != F.col("key"), F.col("first").cast("string")).alias("refers_to"))
    whole = read_arc(spark, arc_path).join(types, place).select(
        "key", "refers_to", "url", "ip", "date", "http_header",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "payload_digest")

    def run(batches):
        for b in batches:
            for at in range(0, b.num_rows, 200):
                rows = zip(*(c.to_pylist() for c in b.slice(at, 200).columns))
                yield pa.RecordBatch.from_arrays([pa.array([warc_record(*r) for r in rows], pa.binary())], ["value"])

    # The writer ends each row with a line break; text from bytes keeps every byte.
    (whole.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(warc_path))
