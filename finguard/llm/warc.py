"""Web archives: legacy ARC files become WARC files, which are read back by declared lengths.

An ARC file opens with a version block: its second line names the version, its third the fields
of every record's header line (five in version 1, ten in version 2). A record is such a line and
as many bytes as it declares. Each becomes a WARC record with an identifier derived from where
it stood, an ISO timestamp, a type and SHA-1 digests. Captures of equal payloads are stored once:
the others become ``revisit`` records, which keep their own HTTP header and name the stored one.

Files are ``.gz`` with one gzip member a record, as WARC readers expect. Spark's text writer
writes them: a member ends with the high byte of its length, which is zero below 16 MB, so that
byte is the writer's line separator. Longer records take several members.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finguard.session import materialize

#: Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 5000
_MEMBER = 1 << 23
_PIECE = 1 << 13
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Header fields of ARC versions 1 and 2, where a version block names none.
ARC_FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
CAPTURES = (
    "path string, offset long, record_id string, type string, uri string, ip string, date string, content_type string, "
    "http_header binary, payload binary, payload_bytes long, payload_digest string"
)
RECORDS = (
    "record_id string, type string, uri string, date string, content_type string, refers_to string, http_header binary, "
    "payload binary, payload_bytes long, payload_digest string"
)


def _inflated(content: bytes) -> bytes:
    """The content of a file that may consist of gzip members."""
    if content[:2] != b"\x1f\x8b":
        return content
    out, at, member = [], 0, zlib.decompressobj(31)
    while at < len(content):
        # In pieces, because what lies behind a member's end is copied.
        out.append(member.decompress(content[at : at + _PIECE]))
        at += min(_PIECE, len(content) - at) - len(member.unused_data)
        if member.eof:
            member = zlib.decompressobj(31)
    return b"".join(out)


def iso_date(stamp: str) -> str | None:
    """An ARC date (14 digits, or 12 without seconds) as a WARC date; null if it is neither."""
    if not re.fullmatch(r"\d{12}(\d\d)?", stamp):
        return None
    s = stamp.ljust(14, "0")
    return f"{s[:4]}-{s[4:6]}-{s[6:8]}T{s[8:10]}:{s[10:12]}:{s[12:]}Z"


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, block) of every record of an ARC file, its version block included.

    Lines that are no header (of the declared fields, with a length at the end) are skipped, so
    reading goes on behind damaged records. A last record that is cut short is what is left of it.
    """
    content = _inflated(content)
    fields, at = ARC_FIELDS[1], 0
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].decode("utf-8", "replace").rstrip("\r")
        opening = line.startswith("filedesc:")
        # Old addresses may hold spaces, so the line is read from its end.
        names = ARC_FIELDS[2] if opening and len(line.split(" ")) >= len(ARC_FIELDS[2]) else ARC_FIELDS[1] if opening else fields
        values = line.rsplit(" ", len(names) - 1)
        if len(values) < len(names) or not re.fullmatch(r"[0-9]+", values[-1]):
            at = end + 1
            continue
        block = content[end + 1 : end + 1 + int(values[-1])]
        if opening:
            lines = block.decode("utf-8", "replace").split("\n")
            version = 2 if lines[0].startswith("2") else 1
            named = lines[1].split() if len(lines) > 1 else []
            fields = named if named[-1:] == ["Archive-length"] else ARC_FIELDS[version]
        yield at, dict(zip(names, values, strict=True)), block
        at = end + 1 + int(values[-1])


def _capture(path: str, offset: int, fields: dict[str, str], block: bytes, opened: str | None) -> tuple:
    """The row of ``CAPTURES`` for one ARC record."""
    uri, head, kind = fields["URL"], b"", "resource"
    content_type = fields.get("Content-type", "application/octet-stream")
    if uri.startswith("filedesc:"):
        kind = "warcinfo"
    elif block.startswith(b"HTTP/"):
        kind, content_type = "response", "application/http; msgtype=response"
        found = _HEAD_END.search(block)
        head = block[: found.end()] if found else block
    payload = block[len(head) :]
    date = iso_date(fields.get("Archive-date", "")) or opened or "1970-01-01T00:00:00Z"
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{offset}")
    return (path, offset, f"<urn:uuid:{record_id}>", kind, uri, fields.get("IP-address"), date, content_type,
            head, payload, len(payload), hashlib.sha1(payload).hexdigest())


def _batches(rows: Iterator[tuple], schema: pa.Schema, payload: int, most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Rows as record batches that hold about ``most`` bytes of payload."""

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[payload] or b"") + 500
        if size >= most:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in ddl.split(", "))])


def read_arc(files: DataFrame) -> DataFrame:
    """The captures in ARC files: path and content, as Spark's ``binaryFile`` source reads them.

    A file may be gzipped, whole or by record. Empty and null contents hold no capture.
    """
    schema = _arrow(CAPTURES)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for path, content in zip(batch.column(0), batch.column(1), strict=True):
                    opened = None
                    for offset, fields, block in arc_records(content.as_py() or b""):
                        if fields["URL"].startswith("filedesc:"):
                            opened = iso_date(fields.get("Archive-date", ""))
                        yield _capture(path.as_py(), offset, fields, block, opened)

        yield from _batches(rows(), schema, schema.names.index("payload"))

    return files.select("path", "content").mapInArrow(parse, CAPTURES)


def repeats(captures: DataFrame, latest: Column, at_least: int = REVISIT_BYTES) -> DataFrame:
    """path and offset of the captures whose payload another one keeps, and that one's identity.

    Of responses with equal payloads that with the largest ``latest`` keeps it (ties: the last by
    path and offset). Only headers and digests are compared and shuffled, never payloads.
    """
    same = ["payload_digest", "payload_bytes"]
    large = materialize(captures.where((F.col("type") == "response") & (F.col("payload_bytes") >= at_least)).select(
        *same, F.struct(latest.alias("latest"), "path", "offset", "record_id", "uri", "date").alias("capture")))
    kept = large.groupBy(*same).agg(F.max("capture").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return large.join(kept, same).where("capture.record_id != kept.record_id").select(
        "capture.path", "capture.offset", F.struct("kept.record_id", "kept.uri", "kept.date").alias("kept"))


def _member(data: bytes) -> bytes:
    squeeze = zlib.compressobj(3, zlib.DEFLATED, 31)
    return squeeze.compress(data) + squeeze.flush()


def warc_record(row: dict) -> bytes:
    """One WARC record, gzipped, less its last byte (zero)."""
    kept, head, payload = row["kept"], row["http_header"] or b"", row["payload"] or b""
    kind = "revisit" if kept else row["type"]
    block = head if kept else head + payload
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"],
        "WARC-Target-URI": None if kind == "warcinfo" else row["uri"],
        "WARC-Filename": row["uri"].removeprefix("filedesc://") if kind == "warcinfo" else None,
        "WARC-IP-Address": row["ip"] if kind != "warcinfo" else None, "Content-Type": row["content_type"],
        "WARC-Payload-Digest": _labelled(row["payload_digest"]), "WARC-Block-Digest": _labelled(hashlib.sha1(block).hexdigest()),
        # No field of the standard says how long the payload was that a revisit leaves out.
        "X-Payload-Length": str(row["payload_bytes"]),
    }
    if kept:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": kept["record_id"],
                   "WARC-Refers-To-Target-URI": kept["uri"], "WARC-Refers-To-Date": kept["date"]}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    data = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    return b"".join(_member(data[i : i + _MEMBER]) for i in range(0, len(data), _MEMBER))[:-1]


def _labelled(digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def write_warc(captures: DataFrame, path: str, latest: Column, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write the captures as WARC files into the new folder ``path``, equal payloads once.

    ``latest`` says which of several equal captures keeps its payload (see ``repeats``).
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = ((warc_record(row),) for batch in batches for row in batch.to_pylist())
        yield from _batches(packed, pa.schema([("value", pa.binary())]), 0)

    members = captures.join(repeats(captures, latest), ["path", "offset"], "left").mapInArrow(pack, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of a WARC file."""
    content = _inflated(content)
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        found = _HEAD_END.search(content, at)
        if not found:
            return
        lines = content[at : found.start()].decode("utf-8", "replace").splitlines()[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = found.end() + int(fields["content-length"])
        yield fields, content[found.end() : at]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in a folder (or of one file), as ``RECORDS``.

    Digest and size are taken from the payload itself where the record holds one; a revisit's are
    those of the payload it refers to, and its own is null. Digests are in hexadecimal.
    """
    schema = _arrow(RECORDS)

    def row(fields: dict[str, str], block: bytes) -> tuple:
        kind, head = fields["warc-type"], b""
        if block.startswith(b"HTTP/") and (found := _HEAD_END.search(block)):
            head = block[: found.end()]
        payload, size = block[len(head) :], None
        digest = hashlib.sha1(payload).hexdigest()
        if kind == "revisit":
            digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
            payload, size = None, int(fields["x-payload-length"]) if "x-payload-length" in fields else None
        return (fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields["warc-date"], fields.get("content-type"),
                fields.get("warc-refers-to"), head, payload, len(payload) if payload is not None else size, digest)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row(*record) for batch in batches for content in batch.column(0) for record in warc_records(content.as_py()))
        yield from _batches(found, schema, schema.names.index("payload"))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)


def convert(files: DataFrame, path: str, latest: Column | None = None) -> DataFrame:
    """Convert ARC files (path, content) to WARC files in the new folder ``path``, and read those.

    ``latest`` ranks equal captures, by default by their dates. Repeated files are converted
    again only if their paths differ.
    """
    write_warc(read_arc(files), path, F.col("date") if latest is None else latest)
    return read_warc(files.sparkSession, path)
