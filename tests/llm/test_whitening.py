"""Whitening against a decomposition of the whole covariance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialscope.llm import whitening
from trialscope.sources.tables import read_table


def frame(spark, rows, parts=5):
    return spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "id long, vector array<double>").repartition(parts)


def test_rank_one_updates():
    rng = np.random.default_rng(3)
    steps = rng.normal(size=(40, 12)) * 10.0 ** rng.integers(-3, 4, 12)
    steps[::4] = steps[0]
    steps[1::8, 3:] = 0
    values, basis = np.zeros(12), np.eye(12)
    for i, step in enumerate(steps, 1):
        values, basis = whitening.add_direction(values, basis, step)
        whole = steps[:i].T @ steps[:i]
        assert np.abs(basis.T @ basis - np.eye(12)).max() < 1e-12
        assert np.abs(basis * values @ basis.T - whole).max() < 1e-12 * np.abs(whole).max()


@pytest.mark.parametrize("merged", [2, 32])
def test_same_as_the_covariance(spark, sf_dir, monkeypatch, merged):
    monkeypatch.setattr(whitening, "MERGED_AT_ONCE", merged)
    table = read_table(spark, sf_dir, "embeddings").where(whitening.usable(F.col("embedding")))
    rows = np.array([r.embedding for r in table.collect()], float) * 64 + 1e6
    model = whitening.fit(frame(spark, rows), components=16)
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:16], rtol=1e-9)
    assert np.allclose(model.explained, values[::-1][:16] / values.sum(), rtol=1e-9)
    assert np.allclose(np.abs((model.components * vectors[:, ::-1][:, :16]).sum(axis=0)), 1, atol=1e-9)
    got = frame(spark, rows).select("id", model.apply(F.col("vector")).alias("w")).orderBy("id").collect()
    want = (rows - rows.mean(axis=0)) @ model.components / np.sqrt(model.variances)
    assert np.allclose([r.w for r in got], want, atol=1e-7)
    assert model.identity_error(frame(spark, rows)) < 1e-9


def test_few_or_flat_vectors(spark):
    for rows in ([[1, 2]], [[1, 2]] * 7):
        model = whitening.fit(frame(spark, rows))
        assert model.components.shape == (2, 0)
        assert frame(spark, rows).select(model.apply(F.col("vector")).alias("w")).first().w == []
    assert whitening.fit(frame(spark, [[1, 2]]).limit(0)).variances.size == 0
    line = whitening.fit(frame(spark, [[i, 2 * i, 5] for i in range(9)]))
    assert np.allclose(line.explained, [1.0]) and np.allclose(np.abs(line.components[:, 0]), [5**-0.5, 2 * 5**-0.5, 0])


def test_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([([1.0],), (None,), ([None],), ([nan],), ([-inf, 1.0],), ([0.0, 2.0],)], "v array<float>")
    assert [r.v for r in rows.where(whitening.usable(F.col("v"))).collect()] == [[1.0], [0.0, 2.0]]
