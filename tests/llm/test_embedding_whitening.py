"""Whitened vectors against numpy's eigendecomposition of all rows; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from loanlake.llm import embedding_whitening as whitening


@pytest.mark.parametrize("kind", ["plain", "constant dimensions", "repeated vectors", "equal variances", "one vector"])
def test_spectrum_of_rank_one_updates(kind):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(120, 12)) * np.linspace(1, 9, 12) + 1e4
    if kind == "constant dimensions":
        x[:, :5] = 3
    if kind == "repeated vectors":
        x = np.repeat(x[:6], 20, axis=0)
    if kind == "equal variances":
        x = np.concatenate([np.eye(12), -np.eye(12)]) * 7
    if kind == "one vector":
        x = x[:1]
    own, other = whitening.empty_spectrum(12), whitening.empty_spectrum(12)
    for i, v in enumerate(x):
        (own if i % 3 else other).shift(v, 1)
    own.add(other)
    scatter = (x - x.mean(0)).T @ (x - x.mean(0))
    assert own.n == len(x)
    np.testing.assert_allclose(own.basis * own.values @ own.basis.T, scatter, atol=1e-8 * max(1, np.abs(scatter).max()))
    np.testing.assert_allclose(own.basis.T @ own.basis, np.eye(12), atol=1e-12)


def _frame(spark, vectors):
    rows = [(i, [float(c) for c in v], "kept", "old") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "id long, v array<double>, note string, Component string").repartition(40)


def test_whitened_coordinates(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 50
    x = np.concatenate([x, x[:1].repeat(100, axis=0)])  # one vector holds a quarter of the rows
    found = whitening.whiten(_frame(spark, x), "v", 4).toPandas()
    assert found.columns.tolist() == ["id", "note", "component", "whitened", "explained", "identity_error"]
    got = found.pivot(index="id", columns="component", values="whitened").to_numpy()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(0)) @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    np.testing.assert_allclose(got * np.sign((got * want).sum(0)), want, atol=1e-8)
    np.testing.assert_allclose(found.groupby("component")["explained"].first(), (values / values.sum())[::-1][:4], rtol=1e-9)
    assert found["identity_error"].max() < 1e-10


def test_tables_without_variance(spark):
    for vectors in ([], [[1, 2]], [[1, 2]] * 5):
        assert whitening.whiten(_frame(spark, vectors), "v").count() == 0


def test_report_drops_vectors_that_are_not_finite(spark, scratch):
    rows = [(1, [0.5, -0.26]), (2, [0.25, 1.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("-inf"), 1.0]), (8, []), (9, [1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = whitening.whitened_embeddings_report(spark, scratch).collect()
    x = np.array([[32, -17], [16, 64], [64, 0], [64, 0]]) + 1_000_000
    want = dict(zip((1, 2, 3, 3), ((4 * x - x.sum(0)) ** 2).sum(1)))
    assert len(found) == 8 and {r["n"] for r in found} == {4}
    assert {r["vec_id"]: r["deviation"] for r in found} == want
