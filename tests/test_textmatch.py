"""LIKE and substring matching through n-gram joins, against a brute-force check of every pair."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from trialscope.functions.text import like_contains
from trialscope.operators import textmatch

VALUES = [
    "breast cancer", "cancer of the breast", "the", "theme", "a", "", "heart failure", "100% effective",
    "under_score", "back\\slash", "ümlaut café", "the the the", "xyz",
]
INPUTS = ["cancer", "the", "a", "%", "_", "c_ncer", "100%", "t%e", "back\\slash", "é", "zz", "heart f", "e", "üm"]


def _like(value: str, text: str) -> bool:
    """Brute-force LIKE '%text%' with '%' and '_' as wildcards and no escape character."""
    body = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in text)
    return re.fullmatch(f"(?s).*{body}.*", value) is not None


def test_like_matches_every_pair(spark):
    pats = spark.createDataFrame([(i, t) for i, t in enumerate(INPUTS)], "pid int, t string").select(
        "pid", F.lower("t").alias("literal"), like_contains(F.col("t")).alias("pattern")
    )
    values = spark.createDataFrame([(v,) for v in VALUES], "value string")
    got = {(r.pid, r.value) for r in textmatch.like_matches(pats, values).collect()}
    want = {(i, v) for i, t in enumerate(INPUTS) for v in VALUES if _like(v, t.lower())}
    assert got == want


def test_like_matches_with_keys(spark):
    pats = spark.createDataFrame([(1, "a", "can"), (2, "b", "can")], "pid int, kind string, t string").select(
        "pid", "kind", F.col("t").alias("literal"), like_contains(F.col("t")).alias("pattern")
    )
    values = spark.createDataFrame([("a", "cancer"), ("b", "scan"), ("b", "dog")], "kind string, value string")
    got = {(r.pid, r.kind, r.value) for r in textmatch.like_matches(pats, values, keys=("kind",)).collect()}
    assert got == {(1, "a", "cancer"), (2, "b", "scan")}


def test_substring_matches_every_pair(spark):
    literals = [t for t in INPUTS if t]
    probes = spark.createDataFrame([(i, t.lower()) for i, t in enumerate(literals)], "pid int, literal string")
    values = spark.createDataFrame([(v,) for v in VALUES], "value string")
    got = {(r.pid, r.value) for r in textmatch.substring_matches(probes, values).collect()}
    want = {(i, v) for i, t in enumerate(literals) for v in VALUES if t.lower() in v}
    assert got == want
