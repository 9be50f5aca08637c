"""Benchmark hits against a search of every window in every document."""

import re

from pyspark.sql import functions as F

from tests.llm.corpus import frame, prose
from trialscope.llm import decontaminate as dc
from trialscope.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def expected(texts, items):
    windows = {}
    for item_id, text in items:
        found = words(text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[i : i + size]), set()).add(str(item_id))
    out = []
    for text in texts:
        found, hit, ids = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if got := windows.get(tuple(found[i : i + size])):
                    hit.update(range(i, i + size))
                    ids |= got
        out.append((len(found), len(hit), sorted(ids)))
    return out


def check(spark, docs, items):
    got = {(r.id, r.text_key): (r.n_words, r.n_hit, r["items"]) for r in dc.contamination(docs, items).collect()}
    rows = docs.select("doc_id", F.xxhash64("text").alias("k"), "text").collect()
    want = expected([r.text for r in rows], [(r.item_id, r.text) for r in items.collect()])
    assert got == {(r.doc_id, r.k): w for r, w in zip(rows, want, strict=True)}
    return want


def test_small_rows(spark):
    item = prose(1, 40).split()
    texts = [
        " ".join([prose(2, 30), *item[5:15], prose(3, 30)]),
        " ".join([prose(2, 30), *item[5:14], prose(3, 30)]),
        "X " + ", ".join(item[20:]).upper() + " y",
        " ".join(item[30:]),
        "short Item here", "short item", "one", None, "", "!?", " ".join(["same"] * 30), prose(9, 3000),
    ]
    items = [(1, " ".join(item)), (2, " ".join(item[:20])), (3, "Short item"), (4, "one"), (5, None), (6, ""), (7, "same " * 12), (1, " ".join(item))]
    want = check(spark, frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert want[0][1] == 10 and want[1][1] == 0


def test_given_tables(spark, any_dir):
    check(spark, read_table(spark, any_dir, "documents"), read_table(spark, any_dir, "benchmark"))


def test_empty_tables_and_clean_documents_stay(spark):
    items = spark.createDataFrame([(1, prose(1, 12))], "item_id long, text string")
    docs = frame(spark, [prose(1, 12), prose(2, 12), None], [None, 1, 2]).withColumn("at", F.lit(1))
    kept = dc.drop_contaminated(docs, items)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2] and kept.columns == docs.columns
    assert dc.contamination(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in dc.contamination(docs, items.limit(0)).collect()} == {0}
