"""Near-duplicate classes against comparison of all pairs, and signatures against true similarity."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import frame, prose
from trialscope.llm import near_duplicates as nd


def bag(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def overlap(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def edited(text, places, word="zzz"):
    words = text.split()
    for p in places:
        words[p] = word
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    base, other = prose(1, 200), prose(2, 120)
    copies = [edited(base, [i * 3 + 5], f"w{i}") for i in range(40)]
    return [base, *copies, other, other.upper() + "!", edited(other, [60]), prose(3, 90), "a b", "A, b.", "b a", "", None, "...", "...", "???", prose(4, 2000)]


def test_classes_match_all_pairs(spark, texts):
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    bags = [bag(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            same = (texts[i] or "") == (texts[j] or "") if not bags[i] or not bags[j] else overlap(bags[i], bags[j]) >= 0.8
            if same:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    got = {r.id: r.class_id for r in nd.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: root(i) for i in range(len(texts))}


def test_one_of_each_class_stays_with_repeated_and_null_ids(spark):
    text = prose(5, 60)
    docs = frame(spark, [text, text, text, prose(6, 60), prose(7, 60), None], [3, 3, 9, None, None, 3])
    docs = docs.withColumn("text_key", F.lit("kept")).withColumn("class_id", F.lit(1))
    kept = nd.drop_near_duplicates(docs).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["3", "3", "None", "None"]
    assert {r.text_key for r in kept} == {"kept"} and kept[0].__fields__ == docs.columns


def test_empty_table(spark):
    assert nd.near_duplicates(frame(spark, [])).collect() == []


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    shingle = rng.integers(0, 2**48, 60, dtype=np.uint64)
    a, b = rng.integers(1, 40, 60), rng.integers(1, 40, 60)
    size = 4000
    one = nd.signatures(np.zeros(60, np.int64), shingle, a, 1, size)
    two = nd.signatures(np.zeros(60, np.int64), shingle, b, 1, size)
    true = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((one == two).mean() - true) < 4 * np.sqrt(true * (1 - true) / size)
