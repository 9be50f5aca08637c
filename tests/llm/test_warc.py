"""Archives read back, whole and damaged on purpose."""

import gzip
import hashlib

from pyspark.sql import functions as F

from trialscope.llm import jobs, warc
from trialscope.sources.tables import new_run_dir, read_table

PAGES = "page_id long, url string, html string"


def record(name, payload):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{name}>\r\nWARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_round_trip_with_odd_rows(spark):
    long = "ä" * 600
    rows = [(1, "http://a", long), (9, "http://b\r\nX: y", long), (4, None, long), (2, "u", "short"), (3, "u", "short"), (5, "u", None), (6, "u", "WARC/1.1\r\n\r\n" * 200), (None, "u", long)]
    path = new_run_dir(spark, "warc-test")
    warc.write_warc(spark.createDataFrame(rows, PAGES), path)
    got = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    assert all(r.problem is None for r in got.values()) and len(got) == len(rows)
    for page_id, _, html in rows:
        r, payload = got[f"<urn:page:{'' if page_id is None else page_id}>"], (html or "").encode()
        revisit = html == long and page_id != 9
        assert (r.record_type, r.payload_bytes, r.payload_digest) == ("revisit" if revisit else "response", len(payload), hashlib.sha1(payload).hexdigest())
        assert r.refers_to == ("<urn:page:9>" if revisit else None)
        assert r.payload == (b"" if revisit else payload)


def test_salvage():
    a, b, c = record("a", b"first"), record("b", b"second" * 50), record("c", b"third")
    flipped = bytearray(b)
    flipped[-20] ^= 1
    cases = [
        (a + b + c, ["a", "b", "c"], []),
        (a + bytes(flipped) + c, ["a", "c"], ["wrong block digest"]),
        (a + b[:-100] + c, ["a", "c"], ["wrong length"]),
        (b"\0junk" + a + c[:40], ["a"], ["no version line", "header without end"]),
        (gzip.compress(a) + gzip.compress(b)[:-30] + gzip.compress(c), ["a", "c"], ["damaged gzip member"]),
        (gzip.compress(a) + gzip.compress(b) + c, ["a", "b", "c"], []),
        (b"", [], []),
    ]
    for data, names, problems in cases:
        found = list(warc.salvage(data))
        assert [f["record_id"].strip("<>") for f in found if not f["problem"]] == names
        assert [f["problem"] for f in found if f["problem"]] == problems
        assert sum(f["size"] for f in found) == len(data)


def test_salvage_inside_gzip_members():
    """Members damaged on purpose keep their whole records."""
    a, b, c, d = (record(n, hashlib.sha512(n.encode()).hexdigest().encode() * 40) for n in "abcd")
    flipped = bytearray(b)
    flipped[-20] ^= 1
    stored = bytearray(gzip.compress(a + b + c, 0))
    stored[stored.index(b"<c>") - 200] ^= 1
    noise = record("n", bytes(range(256)) * 1000)
    cases = [
        (gzip.compress(a + bytes(flipped) + c) + d, ["a", "c", "d"], ["wrong block digest"]),
        (gzip.compress(a + noise + b)[:-200], ["a", "n"], ["truncated gzip member"]),
        (bytes(stored) + gzip.compress(d), ["a", "c", "d"], ["damaged gzip member"]),
    ]
    for data, names, problems in cases:
        found = list(warc.salvage(data))
        assert [f["record_id"].strip("<>") for f in found if not f["problem"]] == names
        assert [f["problem"] for f in found if f["problem"]] == problems


def test_given_pages(spark, any_dir):
    pages = read_table(spark, any_dir, "pages").select("page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("d"))
    got = jobs.archived_pages(spark, any_dir)
    assert sorted(map(str, got.select("page_id", "payload_digest").collect())) == sorted(map(str, pages.withColumnRenamed("d", "payload_digest").collect()))


def test_empty_table(spark):
    path = new_run_dir(spark, "warc-test")
    warc.write_warc(spark.createDataFrame([], PAGES), path)
    assert warc.read_warc(spark, path).collect() == []


def test_negative_page_ids(spark, tmp_path):
    spark.createDataFrame([(-3, "u", "x" * 1000), (-7, "u", "x" * 1000)], PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.record_type, r.refers_to) for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {-3: ("response", None), -7: ("revisit", -3)}
