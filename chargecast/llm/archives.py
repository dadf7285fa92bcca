"""Conversion of web archives in the older ARC format to WARC, and reading of WARC archives.

An ARC file opens with a version block, which names the fields of the header line in front of every
record. The last field is the record's length, so payloads may hold anything. ARC lacks what WARC
records carry beside their content: identifiers, types, ISO timestamps and digests are made from the
file's own facts, the same ones each time. Responses with equal payloads become one response, which
the others revisit.

Spark reads whole files, so an archive has to fit into a task's memory; those written here are split.
"""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO
from uuid import UUID

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .graph import stored

# Content of an archive before compression, on average.
ARCHIVE_BYTES = 64 << 20
_BATCH_BYTES = 4 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

RECORD = ("record_id string, type string, uri string, date string, ip string, content_type string, head string, "
          "payload binary, payload_digest string")
WARC_RECORD = RECORD + ", refers_to string, intact boolean"

_DATE = re.compile(r"\d{8,14}$")
_HEAD_END = re.compile(rb"\r?\n\r?\n")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers have it."""
    return b32encode(sha1(payload).digest()).decode()


def iso_date(digits: str) -> str | None:
    """``yyyyMMddHHmmss`` as an ISO timestamp; missing times are midnight."""
    if not _DATE.match(digits):
        return None
    d = digits.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def _split_response(block: bytes) -> tuple[str | None, bytes]:
    """HTTP head and payload; blocks of other protocols are all payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    end = _HEAD_END.search(block)
    if end is None:
        return block.decode("latin-1"), b""
    return block[:end.start()].decode("latin-1"), block[end.end():]


def arc_records(name: str, file: BinaryIO) -> Iterator[dict]:
    """The records of an ARC file, as WARC describes them.

    Version 1 has five fields in front of each record, version 2 has ten; the version block's last line
    names them. Addresses may contain spaces, so fields are counted from the right. Lines that are no
    header, as after a wrong length, are skipped up to the next one.
    """
    fields: list[str] = []
    opened = None
    while True:
        offset = file.tell()
        line = file.readline()
        if not line:
            return
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        first = text.startswith("filedesc://")
        parts = text.rsplit(" ", 4 if first or not fields else len(fields) - 1)
        if not parts[-1].isdigit() or not first and (not fields or len(parts) != len(fields)):
            continue
        block = file.read(int(parts[-1]))
        values = dict(zip(fields, parts))
        if first:
            version, _, names = block.decode("utf-8", "replace").partition("\n")
            fields = names.partition("\n")[0].lower().split()
            if "url" not in fields:
                continue
            values = dict(zip(fields, text.rsplit(" ", len(fields) - 1)))
            opened = iso_date(values.get("archive-date", ""))
        date = iso_date(values.get("archive-date", "")) or (None if first else opened)
        if date is None:
            continue
        head, payload = _split_response(block)
        kind, content_type = "resource", values.get("content-type")
        if first:
            kind, content_type = "warcinfo", "application/warc-fields"
            payload = f"description: converted from ARC version {version.split()[0]}\r\n".encode()
        elif head is not None:
            kind, content_type = "response", "application/http; msgtype=response"
        yield {"record_id": f"urn:uuid:{UUID(bytes=sha1(f'{name}:{offset}'.encode()).digest()[:16], version=5)}",
               "type": kind, "uri": values["url"], "date": date, "ip": values.get("ip-address"),
               "content_type": content_type, "head": head, "payload": payload, "payload_digest": payload_digest(payload)}


def warc_records(name: str, file: BinaryIO) -> Iterator[dict]:
    """The records of a WARC file; ``intact`` tells whether the payload has the digest that its header gives."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers: dict[str, str] = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            headers[key.strip().lower()] = value.strip()
        block = file.read(int(headers.get("content-length", 0)))
        head, payload = _split_response(block)
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        revisit = headers.get("warc-type") == "revisit"
        yield {"record_id": headers.get("warc-record-id", "").strip("<>"), "type": headers.get("warc-type"),
               "uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"), "ip": headers.get("warc-ip-address"),
               "content_type": headers.get("content-type"), "head": head, "payload": None if revisit else payload,
               "payload_digest": digest, "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
               "intact": None if revisit or digest is None else payload_digest(payload) == digest}


def _read(spark: SparkSession, path: str, parse: Callable[[str, BinaryIO], Iterator[dict]], schema: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    types = {"binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    arrow = pa.schema([(name, types[kind]) for name, kind in (column.split() for column in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                file: BinaryIO = BytesIO(content.as_buffer())
                if file.read(2) == b"\x1f\x8b":
                    file.seek(0)
                    file = gzip.GzipFile(fileobj=file)
                else:
                    file.seek(0)
                rows, size = [], 0
                for row in parse(name.as_py(), file):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return files.mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files under ``path``, compressed or not, as WARC describes them (RECORD)."""
    return _read(spark, path, arc_records, RECORD)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``, compressed or not (WARC_RECORD)."""
    return _read(spark, path, warc_records, WARC_RECORD)


def _line(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_warc(records: DataFrame, path: str, records_per_file: int = 0) -> None:
    """Write records as compressed WARC files; those with ``refers_to`` as revisits, without their payload."""
    revisit = F.col("refers_to").isNotNull()
    head = F.encode(F.coalesce(F.concat("head", F.lit("\r\n\r\n")), F.lit("")), "ISO-8859-1")
    block = F.when(revisit, head).otherwise(F.concat(head, "payload"))
    lines = F.concat(
        F.lit("WARC/1.0\r\n"), _line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        _line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), _line("WARC-Date", F.col("date")),
        _line("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("uri"))), _line("WARC-IP-Address", F.col("ip")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        _line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)), _line("Content-Type", F.col("content_type")),
        _line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # Spark ends every row with a line feed, the last of the four bytes behind a record.
    whole = F.concat(F.encode(lines, "UTF-8"), block, F.encode(F.lit("\r\n\r"), "UTF-8"))
    records.select(whole.cast("string").alias("value")).write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="gzip", lineSep="\n")


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, priority: Column | None = None,
                     min_bytes: int = 0) -> None:
    """Convert all ARC files under ``arc_path`` to WARC files in the new folder ``warc_path``.

    Of responses with equal payloads of at least ``min_bytes`` bytes, the one with the highest
    ``priority`` (an expression over RECORD's columns but the payload; by default the earliest) stays a
    response, and the others revisit it. Ties go to the greatest record id, and a null priority comes last.

    Empty folders give no records. Records without a usable date take their archive's.
    """
    earliest = -F.regexp_replace("date", "[^0-9]", "").cast("long")
    records = read_arc(spark, arc_path)
    facts = records.select("record_id", "type", "payload_digest", F.octet_length("payload").alias("n_bytes"),
                           (earliest if priority is None else priority).alias("priority"))
    facts = stored(facts, "archive_records")
    n, total = facts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_bytes"), F.lit(0))).first()
    # The marked digest makes Spark shuffle both sides of the join, so that it can split a very common payload.
    marked = F.concat(F.lit("sha1:"), "payload_digest").alias("digest")
    originals = facts.where((F.col("type") == "response") & (F.col("n_bytes") >= min_bytes)).groupBy("payload_digest").agg(
        F.max(F.struct("priority", "record_id"))["record_id"].alias("original")).select(marked, "original")
    revisits = (F.col("type") == "response") & (F.col("original") != F.col("record_id"))
    write_warc(records.withColumn("digest", marked).join(originals, "digest", "left").withColumn(
        "refers_to", F.when(revisits, F.col("original"))), warc_path, max(1, int(n * ARCHIVE_BYTES / max(total, 1))))


def payload_facts(records: DataFrame, carried: dict[str, Column]) -> DataFrame:
    """Size and digest of the full payload of every response and revisit, read from the response itself.

    ``records`` come from ``read_warc``. Returns record_id, type, payload_bytes, payload_digest, the columns
    of ``carried`` (expressions over the record) and ``original``, those of the response that it revisits.
    """
    names = list(carried)
    rows = records.where("type IN ('response', 'revisit')").select(
        "record_id", "type", "refers_to", "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
        *[value.alias(name) for name, value in carried.items()])
    responses = rows.where("type = 'response'")
    whole = responses.select("record_id", "type", "payload_bytes", "payload_digest", *names).withColumn(
        "original", F.lit(None).cast(responses.select(F.struct(*names).alias("s")).schema["s"].dataType))
    found = responses.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest",
                             F.struct(*names).alias("original"))
    return whole.unionByName(rows.where("type = 'revisit'").drop("payload_bytes", "payload_digest").join(
        found, "refers_to").select("record_id", "type", "payload_bytes", "payload_digest", *names, "original"))
