"""Converting legacy ARC archives to WARC, and reading WARC back.

An ARC file opens with a version block whose field line says what the header line of
each record holds; records follow with a declared length. The converter reads both
field sets, keeps every record's HTTP header and payload, and adds what WARC asks for:
record ids, ISO timestamps, record types and payload digests. Among large equal
payloads the latest capture stays a response and the others become revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import logging
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm.storage import stored

log = logging.getLogger("buyerlens")

#: Header fields of ARC records by version, for archives whose version block has no field line.
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": [
        "URL",
        "IP-address",
        "Archive-date",
        "Content-type",
        "Result-code",
        "Checksum",
        "Location",
        "Offset",
        "Filename",
        "Archive-length",
    ],
}
#: What header fields may hold; others have no spaces. URLs, types and redirect targets often come unescaped.
FIELD_PATTERNS = {"URL": ".*", "Archive-date": r"\d{12,17}", "Content-type": ".*?", "Result-code": r"[-\d]*", "Location": ".*"}
#: Bytes of payloads that a task hands on at once.
BATCH_BYTES = 16 << 20

RECORD_SCHEMA = (
    "record_id string, uri string, ip string, date string, content_type string, "
    "http binary, payload binary, payload_bytes long, payload_sha1 string"
)


def _header_pattern(fields: list[str]) -> re.Pattern:
    """Header lines of records with these fields, the last of which is the length."""
    kinds = [FIELD_PATTERNS.get(name, r"\S*") for name in fields[:-1]] + [r"\d+"]
    return re.compile(" ".join(f"({kind})" for kind in kinds), re.ASCII)


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of an ARC file (plain or gzipped), without its version block.

    A URL may be empty or hold spaces. A record whose declared length passes the end of
    the file is cut there. Where no header line stands, as after a wrong length, reading
    goes on at the next one, and a warning names the bytes passed over.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    fields, at, lost = ARC_FIELDS["1"], 0, None
    pattern = _header_pattern(fields)
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):  # records are set apart by line ends
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip()
        size = line.rpartition(" ")[2]
        about = line.startswith("filedesc://")
        found = end >= 0 and size.isdecimal() and (about or pattern.fullmatch(line))
        if not found:
            lost = at if lost is None else lost
            at = end + 1 if end >= 0 else len(content)
            continue
        if lost is not None:
            log.warning("%s: no record header in bytes %d to %d", name, lost, at)
            lost = None
        if about:
            start = end + 1
            block = content[start : start + int(size)].decode("utf-8", "replace").splitlines()
            fields = block[1].split(" ") if len(block) > 1 and block[1] else ARC_FIELDS[block[0][:1]]
            pattern = _header_pattern(fields)
            at = start + int(size)
            continue
        header = dict(zip(fields, found.groups()))
        body = content[end + 1 : end + 1 + int(size)]
        http, payload = b"", body
        if body.startswith(b"HTTP/") and (split := body.find(b"\r\n\r\n")) >= 0:
            http, payload = body[: split + 4], body[split + 4 :]
        date = header["Archive-date"].ljust(14, "0")
        yield {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>",
            "uri": header["URL"],
            "ip": header["IP-address"],
            "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
            "content_type": header["Content-type"],
            "http": http,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_sha1": hashlib.sha1(payload).hexdigest(),
        }
        at = end + 1 + int(size)
    if lost is not None:
        log.warning("%s: no record header in bytes %d to %d", name, lost, len(content))


def warc_records(content: bytes) -> Iterator[dict]:
    """Header fields (lower-case names) and ``block`` of each record of a WARC file, plain or gzipped."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = content.find(b"WARC/")
    while 0 <= at < len(content):
        end = content.find(b"\r\n\r\n", at)
        if end < 0:
            return
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        record = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(record["content-length"])
        yield record | {"block": content[end + 4 : end + 4 + size]}
        at = end + 8 + size


def _batches(rows: Iterator[dict], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    waiting, held = [], 0
    for row in rows:
        waiting.append(row)
        held += size(row)
        if held >= BATCH_BYTES or len(waiting) == 10_000:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting, held = [], 0
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema)


def read_arc(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """One row per record of ``archives`` (path, content), as Spark's ``binaryFile`` source gives them.

    Record ids derive from the archive's path and the record's place, so reading again
    gives the same. Without ``with_content`` HTTP headers and payloads are null.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                    for r in arc_records(name, content.as_py() or b""):
                        yield r if with_content else r | {"http": None, "payload": None}

        kinds = {"http": pa.binary(), "payload": pa.binary(), "payload_bytes": pa.int64()}
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
        yield from _batches(rows(), schema, lambda r: len(r["payload"] or b"") + 500)

    return archives.select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def _warc_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole WARC records, less the line feed that Spark's writer adds."""
    for batch in batches:
        made = []
        for r in batch.to_pylist():
            block = r["http"] if r["refers_to"] else r["http"] + r["payload"]
            digest = base64.b32encode(bytes.fromhex(r["payload_sha1"])).decode()
            kind = "revisit" if r["refers_to"] else "response" if r["http"] else "resource"
            head = {
                "WARC-Type": kind,
                "WARC-Record-ID": r["record_id"],
                "WARC-Date": r["date"],
                "WARC-Target-URI": r["uri"],
                "WARC-IP-Address": r["ip"],
                "WARC-Payload-Digest": f"sha1:{digest}",
                "X-Payload-Length": r["payload_bytes"],
                "Content-Type": "application/http; msgtype=response" if r["http"] else r["content_type"],
                "Content-Length": len(block),
            }
            if r["refers_to"]:
                head |= {
                    "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
                    "WARC-Refers-To": r["refers_to"]["record_id"],
                    "WARC-Refers-To-Target-URI": r["refers_to"]["uri"],
                    "WARC-Refers-To-Date": r["refers_to"]["date"],
                }
            lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
            made.append(f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r")
        yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])


def convert_archives(archives: DataFrame, path: str, revisit_bytes: int = 1000, file_bytes: int = 256 << 20) -> None:
    """Write a WARC record for every record of the ARC ``archives`` (path, content) to the new folder ``path``.

    Records with equal payloads of at least ``revisit_bytes`` become revisits of the
    latest of them, the one with the largest id if several are as late. Empty payloads
    are written as such. An archive that is null or empty has no records. Files have as
    many records as make about ``file_bytes`` of average ones, since each is read back whole.
    """
    brief = stored(read_arc(archives, with_content=False).drop("http", "payload"), "archive-records")
    large = brief.where(F.col("payload_bytes") >= revisit_bytes)
    same = ["payload_sha1", "payload_bytes"]
    latest = large.groupBy(*same).agg(F.max(F.struct("date", "record_id", "uri")).alias("refers_to"), F.count(F.lit(1)).alias("n"))
    latest = stored(latest.where("n > 1").drop("n"), "archive-repeats")
    revisits = large.join(latest, same).where(F.col("record_id") != F.col("refers_to.record_id")).select("record_id", "refers_to")
    records = read_arc(archives).join(stored(revisits, "archive-revisits"), "record_id", "left")
    made = records.mapInArrow(_warc_text, "record binary")
    average = brief.agg(F.avg("payload_bytes")).first()[0] or 0
    records_per_file = max(1, int(file_bytes / (average + 1000)))
    made.select(F.col("record").cast("string")).write.option("lineSep", "\n").option("maxRecordsPerFile", records_per_file).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in ``path``, whose payloads are digested again.

    ``payload_sha1`` (hex) and ``payload_bytes`` describe the full payload: for revisits
    they come from the record's header, otherwise from its bytes. ``refers_to_date`` is
    the capture time of the response that a revisit repeats.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for content in batch.column(0):
                    for r in warc_records(content.as_py()):
                        block = r["block"]
                        payload = block[block.find(b"\r\n\r\n") + 4 :] if block.startswith(b"HTTP/") else block
                        sha1, size = hashlib.sha1(payload).hexdigest(), len(payload)
                        if r["warc-type"] == "revisit":
                            sha1 = base64.b32decode(r["warc-payload-digest"].removeprefix("sha1:")).hex()
                            size = int(r["x-payload-length"])
                        yield {
                            "record_id": r["warc-record-id"],
                            "record_type": r["warc-type"],
                            "uri": r.get("warc-target-uri"),
                            "date": r["warc-date"],
                            "payload_bytes": size,
                            "payload_sha1": sha1,
                            "refers_to": r.get("warc-refers-to"),
                            "refers_to_date": r.get("warc-refers-to-date"),
                        }

        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
        yield from _batches(rows(), schema, lambda r: 500)

    names = ["record_id", "record_type", "uri", "date", "payload_bytes", "payload_sha1", "refers_to", "refers_to_date"]
    kinds = ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'string'}" for n in names)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, kinds)
