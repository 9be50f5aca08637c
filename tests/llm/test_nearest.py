"""Nearest vectors against comparison with every vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialscope.llm import nearest as nn
from trialscope.sources.tables import read_table


def exact(rows, k):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        score = (vectors * vectors[i]).sum(axis=1)
        out[ids[i]] = [(ids[j], score[j]) for j in np.lexsort((ids, -score)) if j != i][:k]
    return out


@pytest.mark.parametrize("block", [64, 8192])
def test_recall(spark, sf_dir, monkeypatch, block):
    monkeypatch.setattr(nn, "VECTORS_PER_BLOCK", block)
    monkeypatch.setattr(nn, "QUERIES_PER_BLOCK", block // 8)
    table = read_table(spark, sf_dir, "embeddings")
    want = exact([(r.vec_id, r.embedding) for r in table.collect()], 20)
    got = {}
    for r in nn.nearest(table, F.col("vec_id") % 20 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert got.keys() == want.keys()
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.98


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (5, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [0.5, 2.0]), (20, [0.0, 0.0]), (6, None), (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]), (10, []), (None, [1.0, 1.0]), (40, [1.0, 2.0, 3.0]), (5, [1.0, 0.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    got = [(r.query_id, r["rank"], r.id, r.score) for r in nn.nearest(table, F.col("vec_id") % 20 == 0, k=3).collect()]
    assert sorted(got) == [(0, 1, 3, 1.0), (0, 2, 5, 1.0), (0, 3, 4, 0.5)]
    assert nn.nearest(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_estimates_stay_within_their_bounds():
    rng = np.random.default_rng(1)
    vectors, query = rng.normal(size=(4000, 64)), rng.normal(size=64)
    bits, scale, error = nn.encode(vectors)
    (estimate,) = nn.estimates((query @ nn.rotation(64))[None], bits, scale)
    signs = np.unpackbits(bits, axis=1).astype(float) * 2 - 1
    assert np.abs(estimate - signs @ (query @ nn.rotation(64)) * scale).max() < 0.1 * np.linalg.norm(query) * scale.max() * 8
    miss = np.abs(estimate - vectors @ query)
    assert (miss <= nn.CONFIDENCE * np.linalg.norm(query) * error).mean() > 0.99


def test_copies_of_one_vector_tie_by_id(spark):
    """Half of the table is one vector, and the vectors don't fill whole 64-bit words."""
    rng = np.random.default_rng(2)
    same = rng.normal(size=70).tolist()
    rows = [(i, same if i % 2 else rng.normal(size=70).tolist()) for i in range(1, 1001)]
    got = {}
    for r in nn.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    for query, best in exact(rows, 20).items():
        assert [i for i, _ in got[query]] == [i for i, _ in best]
