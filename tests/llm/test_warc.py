"""Archives that the tests make up, converted and read back."""

import gzip
import hashlib

from pyspark.sql import functions as F

from finguard.llm import warc


def _archive(version, records, opening=b"filedesc://old.arc 0.0.0.0 20010203040506 text/plain"):
    fields = " ".join(warc.ARC_FIELDS[version]).encode()
    block = b"%d 0 Archive\n%s\n\n" % (version, fields)
    more = b" 200 - - 0 old.arc" if version == 2 else b""
    return b"".join(b"%s%s %d\n%s\n" % (head, more, len(body), body) for head, body in [(opening, block), *records])


def _page(body, head=b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"):
    return head + body


BODY = "ü <p>a page\n\nWARC/1.0\r\n\r\n</p>".encode() * 60
RECORDS = [
    (b"http://a.example/with space 192.0.2.1 19990102030405 text/html", _page(BODY)),
    (b"http://b.example/ 192.0.2.2 200001020304 text/html", _page(BODY, b"HTTP/1.1 200 OK\n\n")),
    (b"http://c.example/ 192.0.2.3 never text/html", _page(b"\x00\xff small")),
    (b"http://d.example/ 192.0.2.3 19990102030405 text/html", _page(b"\x00\xff small")),
    (b"http://e.example/ 192.0.2.3 19990102030405 text/html", b""),
    (b"dns:a.example 192.0.2.9 19990102030405 text/dns", b"a.example. 60 IN A 192.0.2.1"),
]


def _converted(spark, scratch, archives):
    files = spark.createDataFrame([(f"{i}.arc", a, 1) for i, a in enumerate(archives)], "path string, content binary, type int")
    return {r.uri: r for r in warc.convert(files, f"{scratch}/warc").where("type != 'warcinfo'").collect()}


def test_both_versions_keep_every_payload(spark, scratch):
    for version in (1, 2):
        found = _converted(spark, f"{scratch}/{version}", [_archive(version, RECORDS), None, b""])
        assert len(found) == len(RECORDS)
        kept, again = found["http://b.example/"], found["http://a.example/with space"]
        assert (kept.type, kept.payload, kept.date) == ("response", BODY, "2000-01-02T03:04:00Z")
        assert (again.type, again.payload, again.refers_to) == ("revisit", None, kept.record_id)
        assert (again.payload_bytes, again.payload_digest) == (len(BODY), hashlib.sha1(BODY).hexdigest())
        assert again.http_header == b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
        small = found["http://c.example/"]
        assert (small.type, small.payload, small.date) == ("response", b"\x00\xff small", "2001-02-03T04:05:06Z")
        assert found["http://d.example/"].type == "response" and found["http://e.example/"].payload == b""
        assert (found["dns:a.example"].type, found["dns:a.example"].content_type) == ("resource", "text/dns")


def test_damaged_and_gzipped_archives_are_read():
    whole = _archive(1, RECORDS[2:4])
    damaged = whole.replace(b"http://d.example", b"no header\n\nhttp://d.example")
    cut = _archive(2, [RECORDS[2]])[:-4]
    assert [f["URL"] for _, f, _ in warc.arc_records(damaged)][1:] == ["http://c.example/", "http://d.example/"]
    assert [f["URL"] for _, f, _ in warc.arc_records(gzip.compress(whole[:90]) + gzip.compress(whole[90:]))][1:] == ["http://c.example/", "http://d.example/"]
    assert [block for _, _, block in warc.arc_records(cut)][-1].endswith(b" sm")


def test_files_are_gzip_members_that_begin_with_records(spark, scratch):
    large = b"x" * (2 * warc._MEMBER + 5)
    _converted(spark, scratch, [_archive(1, [*RECORDS, (b"http://l.example/ - 19990102030405 text/html", _page(large))])])
    files = spark.read.format("binaryFile").load(f"{scratch}/warc").select("content").collect()
    records = [r for f in files for r in warc.warc_records(gzip.decompress(f.content))]
    assert len(records) == len(RECORDS) + 2
    assert any(block.endswith(large) for _, block in records)


def test_the_latest_capture_keeps_the_payload(spark, scratch):
    files = spark.createDataFrame([("1.arc", _archive(1, RECORDS))], "path string, content binary")
    found = {r.uri: r.type for r in warc.convert(files, f"{scratch}/warc", F.col("ip") == "192.0.2.1").collect()}
    assert (found["http://a.example/with space"], found["http://b.example/"]) == ("response", "revisit")
