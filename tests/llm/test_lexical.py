"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import frame, prose
from trialscope.llm import lexical
from trialscope.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def exact(docs, items, k):
    held = [(i, terms(t)) for i, t in docs if i is not None]
    held = [(i, t, sum(t.values())) for i, t in held if t]
    n, words = len(held), sum(size for _, _, size in held)
    holders = Counter(w for _, t, _ in held for w in t)
    out = []
    for item, text in items:
        weights = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) for w in terms(text)}
        scored = []
        for i, t, size in held:
            norm = 100 - 50 + (50 * size * n) // words
            scored.append((-sum(weights[w] * ((10**9 * t[w]) // (1000 * t[w] + 20 * norm)) for w in weights), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scored if s[0] < 0)[:k], 1)]
    return sorted(out, key=repr)


def found(docs, items, k):
    return sorted(map(tuple, lexical.search(docs, items, k).collect()), key=repr)


def test_same_ranking_as_scoring_every_document(spark, sf_dir):
    docs, items = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    want = exact(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect(), 50)
    assert found(docs, items, 50) == want


@pytest.mark.parametrize("pairs", [3000, 200_000])
def test_odd_rows(spark, monkeypatch, pairs):
    monkeypatch.setattr(lexical, "PAIRS_PER_PASS", pairs)
    monkeypatch.setattr(lexical, "DOCS_PER_BLOCK", 3)
    texts = ["Alpha beta", "alpha BETA", None, "", "...", "alpha " * 70 + "gamma", prose(1, 9000) + " beta", "É é beta", *["gamma delta"] * 9, "alpha beta"]
    docs = frame(spark, texts, [3, 1, 2, 4, 5, 6, 7, 8, *range(20, 29), 1])
    items = [(1, "alpha gamma é"), (2, "beta, beta!"), (3, None), (4, ""), (5, "nowhere"), (None, "delta"), (7, prose(1, 9000)), (2, "alpha")]
    rows = spark.createDataFrame([(*i, 0) for i in [*items, items[0]]], "item_id long, text string, score int")
    assert found(docs, rows, 4) == exact([(r.doc_id, r.text) for r in docs.collect()], items, 4)


def test_empty_tables(spark):
    docs, items = frame(spark, ["alpha"]), spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    assert found(docs.limit(0), items, 5) == found(docs, items.limit(0), 5) == []
