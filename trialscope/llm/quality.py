"""Quality scores from compressed sizes.

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad.  A text is compressed with each, in blocks, so that only
the dictionary and not the text's own past explains it.  The normalised
difference of the two sizes and the sizes themselves go through a logistic
curve fitted on labelled rows that trained neither dictionary.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1000
#: Labelled rows to learn from: texts of each label, and as many empty ones.
PER_CLASS = 3000


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the logistic weights (intercept first); without dictionaries every text gets ``prior``.

    Empty texts get ``blank``.
    """

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    prior: float
    blank: float

    def sizes(self, texts: list[bytes]) -> np.ndarray:
        """Per text: normalised size difference, then bytes per byte with the good and with the bad dictionary."""
        packers = [_packer(self.good), _packer(self.bad)]
        out = np.zeros((len(texts), 3))
        for i, text in enumerate(texts):
            if text:
                good, bad = (sum(len(p.compress(text[k : k + BLOCK])) for k in range(0, len(text), BLOCK)) for p in packers)
                out[i] = (bad - good) / max(good, bad), good / len(text), bad / len(text)
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        filled = np.array([bool(t) for t in texts], bool)
        p = _logistic(self.sizes(texts) @ np.array(self.weights[1:]) + self.weights[0]) if self.good else self.prior
        return np.where(filled, p, self.blank)

    def scorer(self, text: Column) -> Column:
        """Score of each whole text, 0 to 1; null counts as empty."""

        @F.pandas_udf("double")
        def quality(column: pd.Series) -> pd.Series:
            return pd.Series(self.score([(t or "").encode() for t in column]))

        return quality(F.coalesce(text, F.lit("")))


def _packer(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(level=3, dict_data=held, write_content_size=False, write_dict_id=False)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _dictionary(texts: list[bytes], size: int) -> bytes:
    samples = [t[k : k + 2 * BLOCK] for t in texts for k in range(0, len(t), 2 * BLOCK)]
    try:
        return zstandard.train_dictionary(size, samples, level=3).as_bytes()
    except (zstandard.ZstdError, ValueError):
        # Too little text to train on: the text itself serves as a raw dictionary.
        return b"".join(samples)[-size:]


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Newton steps for logistic regression with an intercept."""
    x = np.c_[np.ones(len(x)), x]
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = _logistic(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def _spread(text: Column, chars: int) -> Column:
    """The whole text, or blocks from all over it where it is longer than ``chars``."""
    blocks = max(chars // BLOCK, 1)
    start = F.sequence(F.lit(0), F.lit(blocks - 1))
    parts = F.transform(start, lambda i: F.substr(text, (F.floor(i * F.length(text) / blocks) + 1).cast("int"), F.lit(BLOCK)))
    return F.when(F.length(text) <= chars, text).otherwise(F.array_join(parts, ""))


def _sampled(rows: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of each label, and as many with empty texts: those with the smallest hash of their id."""
    order = Window.partitionBy("label", "filled").orderBy(F.xxhash64("id"), "id")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_class).drop("place")


def fit(labelled: DataFrame, per_class: int = PER_CLASS, chars: int = 8000, dictionary_size: int = 112_640) -> QualityModel:
    """Fit on ``labelled`` (id, text, label 0 or 1).

    The model learns from at most ``per_class`` rows of each label, those with
    the smallest hash of their id, and from blocks spread over a text where it is longer than
    ``chars`` characters: this bounds what reaches the driver.  Scoring has no such bound.  Rows
    with a null label don't count; repeated ones count each.  Empty texts are scored by the labels
    of empty texts, and like all texts where none is labelled.  With texts of one label only, or none,
    the model returns the share of label 1 (0.5 without rows).
    """
    rows = labelled.where(F.col("label").isin(0, 1)).select("id", F.col("label").cast("int").alias("label"), F.coalesce("text", F.lit("")).alias("text"))
    rows = _sampled(rows.withColumn("filled", F.col("text") != ""), per_class)
    held = rows.select("id", "label", _spread(F.col("text"), chars).alias("text")).collect()
    held = sorted(((r.label, r.text.encode()) for r in held), key=lambda r: (zlib.crc32(r[1]), r))
    bad, good = ([text for label, text in held if text and label == wanted] for wanted in (0, 1))
    share = sum(label for label, _ in held) / len(held) if held else 0.5
    empty = [label for label, text in held if not text]
    blank = (sum(empty) + share) / (len(empty) + 1)
    if min(len(bad), len(good)) < 2:
        prior = 0.5 if not bad and not good else len(good) / (len(bad) + len(good))
        return QualityModel(b"", b"", (), prior, blank)
    first = QualityModel(_dictionary(good[::2], dictionary_size), _dictionary(bad[::2], dictionary_size), (), 0.5, blank)
    held = [*bad[1::2], *good[1::2]]
    y = np.repeat([0.0, 1.0], [len(bad[1::2]), len(good[1::2])])
    return QualityModel(first.good, first.bad, tuple(map(float, _fit_logistic(first.sizes(held), y))), 0.5, blank)


def labelled_texts(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """(id, text, label) of the documents to learn from, without the rows held out for evaluation.

    They are chosen by id before any text is moved; the few chosen ids go to the documents.  A document
    with several labels counts with each.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label")).distinct()
    filled = docs.select("doc_id", F.coalesce(F.col("text") != "", F.lit(False)).alias("filled")).distinct()
    chosen = _sampled(known.join(filled, "doc_id").withColumnRenamed("doc_id", "id"), per_class).select("id", "label").distinct()
    return docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id")


def held_out(doc_id: Column) -> Column:
    """Rows that no model learns from: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
