"""Dyadic interval covers against a brute-force membership test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from trialscope.functions.intervals import DOMAIN_MAX, dyadic_cover, enclosing_blocks


def test_cover_meets_each_point_once(spark):
    rnd = random.Random(7)
    edges = [0, 1, 2, 3, 7, 8, 365, 6570, 47450, DOMAIN_MAX - 1, DOMAIN_MAX]
    intervals = [(rnd.choice(edges + [rnd.randint(0, DOMAIN_MAX)]), rnd.choice(edges + [rnd.randint(0, DOMAIN_MAX)])) for _ in range(60)]
    intervals += [(5, 4), (0, DOMAIN_MAX), (9, 9)]
    points = sorted(set(edges + [rnd.randint(0, DOMAIN_MAX) for _ in range(40)] + [4, 5, 9, 10]))
    iv = spark.createDataFrame([(i, lo, hi) for i, (lo, hi) in enumerate(intervals)], "iid int, lo long, hi long")
    pt = spark.createDataFrame([(p,) for p in points], "d long")
    cover = iv.select("iid", F.explode(dyadic_cover(F.col("lo"), F.col("hi"))).alias("b"))
    enc = pt.select("d", F.explode(enclosing_blocks(F.col("d"))).alias("b"))
    got = {}
    for r in cover.join(enc, "b").groupBy("iid", "d").count().collect():
        got[(r.iid, r.d)] = r["count"]
    want = {(i, d): 1 for i, (lo, hi) in enumerate(intervals) for d in points if lo <= d <= hi}
    assert got == want
