"""Web archives: writing with repeated payloads stored once, and reading with salvage of damaged files.

Records are text, so Spark's text writer puts them on any file system; its line
separator closes each record.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.storage import small, written

#: Bytes of an archive file aimed at; a file is read by one task.
FILE_BYTES = 16 << 20
#: Shorter payloads are always stored.
LEAST_SHARED = 1000
#: Bytes of a gzip member unpacked at a time.
UNPACKED_BYTES = 1 << 16

RECORD = "path string, at long, size long, problem string, record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_warc(pages: DataFrame, path: str) -> None:
    """Write a record for each page (page_id, url, html) to the new folder ``path``.

    Of pages with equal payloads of at least 1000 bytes the one with the largest
    id is a response and the others revisit it.  A null html is an empty payload;
    line breaks in an address are percent-encoded, and a null address is left out.
    Rows that share the largest id are all responses.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("bytes", F.octet_length("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    shared = rows.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    shared = small(written(shared.where("n > 1").drop("n"), "shared-payloads"))
    joined = rows.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.col("first").isNotNull())

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", record_name(F.col("page_id"))),
        F.coalesce(line("WARC-Target-URI", uri), F.lit("")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_name(F.col("first"))), line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1(block.cast("binary")))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
    )
    records = joined.select(F.concat(head, F.lit("\r\n"), block, F.lit("\r\n")).alias("record"))
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    each = max(1, int(FILE_BYTES / (mean + 700)))
    records.write.option("lineSep", "\r\n").option("maxRecordsPerFile", each).text(path)


_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_NEXT = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")


def _record(data: bytes, at: int) -> tuple[int, dict[str, str], bytes]:
    """The record at ``at`` as (end, headers, block); ValueError says which check failed."""
    version = _VERSION.match(data, at)
    if not version:
        raise ValueError("no version line")
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        raise ValueError("header without end")
    lines = data[version.end() : head_end].decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines) if colon}
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise ValueError("no length")
    begin, end = head_end + 4, head_end + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = data[begin:end]
    kind, _, digest = headers.get("warc-block-digest", "").partition(":")
    if kind == "sha1" and len(digest) == 40 and hashlib.sha1(block).hexdigest() != digest.lower():
        raise ValueError("wrong block digest")
    return end + 4, headers, block


def _member(data: bytes, at: int) -> tuple[int | None, bytes, str | None]:
    """(end, content, problem) of the gzip member at ``at``.

    A damaged or truncated member has no known end, and its content is what could be unpacked.
    """
    unpack, held, start = zlib.decompressobj(31), [], at
    step = UNPACKED_BYTES
    while start < len(data):
        before = unpack.copy()
        try:
            held.append(unpack.decompress(data[start : start + step]))
        except zlib.error:
            if step == 1:
                return None, b"".join(held), "damaged gzip member"
            # The same bytes once more, one by one, up to the damage.
            unpack, step = before, 1
            continue
        start += step
        if unpack.eof:
            return min(start, len(data)) - len(unpack.unused_data), b"".join(held), None
    return None, b"".join(held), "truncated gzip member"


def _fields(headers: dict[str, str], block: bytes) -> dict:
    kind = headers.get("warc-type")
    http, blank, payload = block.partition(b"\r\n\r\n") if headers.get("content-type", "").startswith("application/http") else (b"", b"", block)
    if not blank and http:
        payload = b""
    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    if kind == "revisit":
        told = re.search(rb"(?im)^content-length:[ \t]*(\d+)\r?$", http)
        size, digest = int(told[1]) if told else None, headers.get("warc-payload-digest", "").rpartition(":")[2].lower() or None
    return {
        "record_id": headers.get("warc-record-id"), "record_type": kind, "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"), "payload_bytes": size, "payload_digest": digest, "payload": payload,
    }


def salvage(data: bytes, packed: bool = True) -> Iterator[dict]:
    """Records and gaps of an archive, in order.

    Where a record or gzip member fails its checks, reading goes on at the next
    version line or member that passes; the bytes between are a gap, with the first
    check that failed as its problem.  The same holds inside a gzip member, whose
    records and gaps all have the member's place and size.  Whole records of a damaged
    member are kept; their size is null, as their bytes are part of a gap.  Without
    ``packed`` gzip members are not looked for.
    """
    at, gap, problem, saved = 0, None, None, []
    while at < len(data):
        if packed and data.startswith(b"\x1f\x8b", at):
            end, held, failed = _member(data, at)
            found = [{k: v for k, v in f.items() if k not in ("at", "size")} for f in salvage(held, packed=False)]
        else:
            try:
                end, headers, block = _record(data, at)
                found, failed = [{"problem": None} | _fields(headers, block)], None
            except ValueError as error:
                end, found, failed = None, [], str(error)
            if found and found[0] in saved:
                # A member may hold text as it is: this record has been unpacked already.
                at = end
                continue
        if failed:
            whole = [fields for fields in found if not fields["problem"]]
            yield from ({"at": at, "size": None} | fields for fields in whole)
            saved += whole
            if gap is None:
                gap, problem = at, failed
            later = (_NEXT if packed else _VERSION).search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap is not None:
            yield {"at": gap, "size": at - gap, "problem": problem}
            gap, saved = None, []
        yield from ({"at": at, "size": end - at} | fields for fields in found)
        at = end
    if gap is not None:
        yield {"at": gap, "size": len(data) - gap, "problem": problem}


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and damaged gaps of all archives under ``path``, plain or gzipped by record.

    A row with a ``problem`` is a gap of ``size`` bytes at ``at``; the others are
    records (see ``salvage``).  ``payload_bytes`` and ``payload_digest`` (SHA-1, hexadecimal) are taken
    from the payload read, and for revisits from their headers.  Without ``payloads``
    that column stays null.
    """
    names = [part.split()[0] for part in RECORD.split(", ")]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                held, size = [], 0
                for fields in salvage(batch["content"][row].as_py()):
                    if not payloads:
                        fields["payload"] = None
                    held.append({"path": batch["path"][row].as_py()} | fields)
                    size += len(fields.get("payload") or b"")
                    if size > FILE_BYTES or len(held) >= 5000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[part.split()[1]]) for n, part in zip(names, RECORD.split(", "), strict=True)])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return written(files.mapInArrow(parsed, RECORD), "warc-records", batch_rows=1)
