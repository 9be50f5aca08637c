"""The byte model against a plain one that walks through its contexts for every symbol."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import frame, prose
from trialscope.llm import byte_model
from trialscope.llm.byte_model import END, ORDER, SYMBOLS, scores


def symbols(text):
    return [END] * ORDER + list((text or "").encode().lower()) + [END]


class Plain:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            run = symbols(text)
            for i in range(ORDER, len(run)):
                for size in range(ORDER + 1):
                    self.after[tuple(run[i - size : i])][run[i]] += 1

    def log10(self, context, symbol):
        out, gone = 0.0, set()
        for size in range(ORDER, -1, -1):
            after = {s: n for s, n in self.after.get(tuple(context[len(context) - size :]), {}).items() if s not in gone}
            if after:
                total = sum(after.values()) + len(after)
                if symbol in after:
                    return out + math.log10(after[symbol] / total)
                out += math.log10(len(after) / total)
                gone |= set(after)
        return out - math.log10(SYMBOLS - len(gone))

    def text(self, text):
        run = symbols(text)
        return sum(self.log10(run[i - ORDER : i], run[i]) for i in range(ORDER, len(run)))


@pytest.mark.parametrize("learning, common", [(0, 1000), (6, 1_000_000), (6, 100), (6, 0)])
def test_small_corpus(spark, monkeypatch, learning, common):
    monkeypatch.setattr(byte_model, "COMMON", common)
    monkeypatch.setattr(byte_model, "BLOCK_BYTES", 1000)
    texts = ["abracadabra", "ABRA cadabra\n abra", "banana bandana", prose(1, 60), "", None, "abrakadabra bananas", "žluťoučký kůň", prose(2, 900), "a a a", "abracadabra"]
    docs = frame(spark, texts).withColumn("learns", F.when(F.col("doc_id") < learning, True)).withColumn("block", F.lit("x"))
    plain = Plain(texts[:learning])
    words = [Counter((t or "").encode().lower().split()) + Counter({None: 1}) for t in texts]
    known = sum(words[:learning], Counter())
    for r in scores(docs).collect():
        assert r.score == pytest.approx(plain.text(texts[r.id]), rel=1e-9)
        own = words[r.id]
        assert (r.n_tokens, r.train_tokens) == (own.total(), known.total())
        assert r.n_known == sum(n for w, n in own.items() if known[w])
        assert r.base_score == pytest.approx(sum(n * math.log10((known[w] + 1) / (known.total() + len(known) + 1)) for w, n in own.items()), rel=1e-9)


def test_probabilities_of_all_next_symbols_add_up_to_one():
    plain = Plain(["abracadabra", "banana"])
    for context in ([END] * ORDER, list(b"abrac")[-ORDER:], list(b"zzzab")):
        assert sum(10 ** plain.log10(context, s) for s in range(SYMBOLS)) == pytest.approx(1)


def test_empty_table(spark):
    assert scores(frame(spark, []).withColumn("learns", F.lit(True))).collect() == []
