"""Allow and block rules for URLs, looked up in sorted arrays of digests.

A rule names a host and the start of a path, such as ``example.net/en/``.  It fits
its host and all subdomains where the URL's path starts with the rule's; of several
that fit, the longest decides.

Rules are hashed to 64 bits and sorted.  Each task maps the sorted arrays into
memory, so processes on one machine share one copy, and probes them with binary
search for a whole batch of URLs at once.  The rule's text is stored beside its
digest and compared in full, so that URLs whose digest is only equal by chance don't
count.  Each array holds at most ``RULES_PER_FILE`` rules, and only one at a time
passes through the driver: a longer list gives more files, not larger ones.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES_PER_FILE = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Host, then path: what follows the first "://" up to the query or fragment.
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for null and where there is no "://"."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty for null and where there is no "://"."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _digest(host: Column | str, path: Column | str) -> Column:
    return F.xxhash64(F.concat(host, path))


@lru_cache(maxsize=64)
def _opened(name: str) -> tuple[np.ndarray, pa.RecordBatch]:
    """Digests and rules of one file; both stay on disk until they are touched."""
    batch = pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
    return batch["digest"].to_numpy(), batch


def _candidates(digests: np.ndarray, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(probe, rule) for every pair of equal digests."""
    first = np.searchsorted(digests, probes, side="left")
    many = np.searchsorted(digests, probes, side="right") - first
    probe = np.repeat(np.arange(len(probes)), many)
    return probe, np.repeat(first - (np.cumsum(many) - many), many) + np.arange(len(probe))


class UrlFilter:
    """Verdicts on URLs; made by ``load``."""

    def __init__(self, files: list[str], shapes: list[tuple[int, int]], otherwise: str):
        self.files, self.shapes, self.otherwise = files, shapes, otherwise

    def judge(self, host: Column, path: Column) -> Column:
        """A struct: ``rule``, the longest rule that fits (null if none does), and its ``verdict``, else the default."""
        files, otherwise = self.files, self.otherwise

        @F.arrow_udf("rule string, verdict string")
        def judged(hosts: pa.Array, paths: pa.Array, probes: pa.Array) -> pa.Array:
            each = len(probes.flatten()) // len(probes) if len(probes) else 0
            wanted = probes.flatten().to_numpy()
            rules: list = [None] * len(hosts)
            verdicts = [otherwise] * len(hosts)
            best = [(0, 0)] * len(hosts)
            for name in files:
                digests, held = _opened(name)
                probe, at = _candidates(digests, wanted)
                rows, at = pa.array(probe // max(each, 1)), pa.array(at)
                columns = (hosts.take(rows), paths.take(rows), *(held[c].take(at) for c in ("host", "path", "verdict")))
                for row, on, under, host, path, verdict in zip(rows.to_pylist(), *(c.to_pylist() for c in columns), strict=True):
                    size = (len(host) + len(path), len(host))
                    if size > best[row] and under.startswith(path) and (on == host or on.endswith("." + host)):
                        rules[row], verdicts[row], best[row] = host + path, verdict, size
            return pa.StructArray.from_arrays([pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], ["rule", "verdict"])

        if not self.shapes:
            return F.struct(F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
        shapes = F.array(*[F.struct(F.lit(labels).alias("labels"), F.lit(length).alias("length")) for labels, length in self.shapes])
        # A rule that fits a URL is made of the host's last labels and the path's first characters.
        probes = F.transform(
            shapes, lambda s: _digest(F.call_function("substring_index", host, F.lit("."), -s["labels"]), F.substr(path, F.lit(1), s["length"]))
        )
        return judged(host, path, probes)


def load(rules: DataFrame, otherwise: str = "allow") -> UrlFilter:
    """Prepare ``rules`` (host, path, verdict) for the session's tasks.

    Hosts count with A-Z lower-cased; an empty or null path fits every path.  Rules with a
    null or empty host, or a null verdict, are left out.  Where equal rules disagree, the
    greatest verdict in alphabetical order counts: "block" before "allow".  URLs that no
    rule fits get the verdict ``otherwise``; so do null and empty ones.
    """
    host = F.translate("host", _UPPER, _LOWER)
    kept = rules.select(host.alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict").where("host != '' and verdict is not null")
    kept = kept.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    kept = kept.select(_digest("host", "path").alias("digest"), "host", "path", "verdict")
    labels = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit(""))) + 1
    shapes = kept.groupBy(labels.alias("labels"), F.length("path").alias("length")).count().collect()
    files = -(-sum(s["count"] for s in shapes) // RULES_PER_FILE)
    names: list[str] = []
    if files:
        # Equal digests may fall into different files; every file is probed.
        parts = kept.repartition(files, "digest").sortWithinPartitions("digest", "host", "path").mapInArrow(_packed, "file binary")
        for row in parts.toLocalIterator():
            names.append(_shared(rules.sparkSession, row.file))
    return UrlFilter(names, sorted((s.labels, s.length) for s in shapes), otherwise)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's rules as one Arrow file with a single batch, which can be read from mapped memory."""
    held = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if held is not None and held.num_rows:
        sink = pa.BufferOutputStream()
        batch = held.combine_chunks().to_batches()[0]
        with pa.ipc.new_file(sink, batch.schema) as out:
            out.write_batch(batch)
        yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["file"])


def _shared(spark, data: bytes) -> str:
    """Hand a file to every executor, later ones too; Spark removes it with the session."""
    name = f"url-rules-{uuid.uuid4().hex}.arrow"
    path = os.path.join(SparkFiles.getRootDirectory(), name)
    with open(path, "wb") as out:
        out.write(data)
    spark.sparkContext.addFile(path)
    return name
