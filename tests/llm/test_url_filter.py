"""URL rules against trying every rule on every URL."""

import itertools

import pytest
from pyspark.sql import functions as F

from trialscope.llm import url_filter

RULES = "host string, path string, verdict string"


def judged(spark, urls, rules):
    judge = url_filter.load(spark.createDataFrame(rules, RULES)).judge
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string")
    parts = pages.select("url", url_filter.host_of(F.col("url")).alias("host"), url_filter.path_of(F.col("url")).alias("path"))
    return [tuple(r) for r in parts.select("url", "host", "path", judge(F.col("host"), F.col("path")).alias("j")).select("url", "host", "path", "j.*").collect()]


def split(url):
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    ends = min(i for i in [rest.find(c) % (len(rest) + 1) for c in "/?#"])
    path = rest[ends:].partition("#")[0].partition("?")[0]
    return rest[:ends].lower(), path


def tried(url, rules):
    host, path = split(url)
    fits = [(len(h) + len(p), len(h), v, h + p) for h, p, v in rules if h and v and ("." + host).endswith("." + h) and path.startswith(p or "")]
    best = max(fits, default=None)
    return (url, host, path, best and best[3], best[2] if best else "allow")


@pytest.mark.parametrize("per_file", [3, 1_000_000])
def test_same_verdicts_as_trying_every_rule(spark, monkeypatch, per_file):
    monkeypatch.setattr(url_filter, "RULES_PER_FILE", per_file)
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/e", "block"), ("b.a.net", "/", "allow"), ("org", "", "block"), ("x.org", "/fr/", "allow"), ("x.org", "/fr/", "block")]
    hosts = ["net", "a.net", "A.Net", "b.a.net", "c.b.a.net", "aa.net", "org", "x.org", "xorg", "com", "net.com", ""]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, ["", "/", "/en/1", "/e?x=/en/", "?/en/", "#/", "/fr/#a", "/fr", "/é/://b"])]
    urls += [None, "", "a.net/en/", "://a.net/", "http://", "x\n://a.net/en/\n", "http://" + "a." * 50_000 + "net/" + "y" * 50_000, urls[0]]
    assert judged(spark, urls, rules) == [tried(u, rules) for u in urls]


def test_rules_without_host_or_verdict_do_not_count(spark):
    rules = [(None, "/", "block"), ("", "/", "block"), ("a.net", "/", None), ("B.net", None, "block")]
    urls = ["http://a.net/", "http://b.net", "http:///"]
    assert [r[3:] for r in judged(spark, urls, rules)] == [(None, "allow"), ("b.net", "block"), (None, "allow")]
    assert [r[3:] for r in judged(spark, urls, [])] == [(None, "allow")] * 3


def test_equal_digests_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "_digest", lambda host, path: F.length(F.concat(host, path)).cast("long"))
    rules = [("a.net", "/", "block"), ("b.net", "/", "allow"), ("c.net", "/", "block")]
    urls = ["http://b.net/", "http://c.net/", "http://d.net/"]
    assert [r[3:] for r in judged(spark, urls, rules)] == [("b.net/", "allow"), ("c.net/", "block"), (None, "allow")]
