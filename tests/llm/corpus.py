"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented words from a fixed seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(words))


def frame(spark, texts, ids=None):
    """A documents table; ``texts`` may hold None."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "made-up", None) for i, t in zip(ids, texts, strict=True)], DOCS)
