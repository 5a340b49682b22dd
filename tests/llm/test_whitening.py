"""Embedding whitening against a library's decomposition, and its solver on difficult matrices."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.llm.bidiagonal import largest_singular
from sitepulse.llm.whitening import whiten, whitened_embeddings_job


def turned(rng, values):
    turn = lambda: np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    return turn() @ np.diag(values) @ turn()


@pytest.mark.parametrize("name", ["random", "repeated", "nearly_repeated", "graded", "low_rank", "diagonal", "zero"])
def test_solver(name):
    rng = np.random.default_rng(3)
    matrix = {
        "random": rng.normal(size=(40, 40)),
        "repeated": turned(rng, [5.0] * 10 + [2.0] * 20),
        "nearly_repeated": turned(rng, [3 + 1e-12 * i for i in range(12)] + [1.0] * 8),
        "graded": turned(rng, 10.0 ** -np.arange(25)),
        "low_rank": rng.normal(size=(30, 4)) @ rng.normal(size=(4, 30)),
        "diagonal": np.diag([1.0, 3.0, 3.0, 0.0]),
        "zero": np.zeros((3, 3)),
    }[name]
    values, vectors = largest_singular(matrix, len(matrix))
    scale = max(1.0, values[0])
    assert np.allclose(values, np.linalg.svd(matrix)[1], atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-10)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * values**2, atol=1e-12 * scale**2)


def check(rows, vectors):
    units = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(int) + 1_000_000
    n, sums = len(units), units.sum(0)
    centred = units - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    count = min(32, int((values > 1e-9 * values[0]).sum()))
    want = centred @ axes[:, :count] / np.sqrt(values[:count])
    got = np.array([r.whitened for r in rows])
    assert got.shape == want.shape
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-6)
    assert [r.deviation for r in rows] == [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in units]
    assert np.allclose(rows[0].explained, values[:count] / values.sum(), rtol=1e-9)
    assert all(r.n == n and r.identity_error < 1e-9 for r in rows)


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, units string")


def test_left_out_vectors_and_repeated_rows(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.4, 0]).tolist()
    good += good[:100]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0, None, 1.0], [nan] * 6, [inf] + [1.0] * 5, [1.0, 2.0]]
    check(whiten(frame(spark, good + odd)).orderBy("vec_id").collect(), good)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_tables_without_variance(spark, vectors):
    rows = whiten(frame(spark, vectors)).collect()
    assert [r.whitened for r in rows] == [[] for v in vectors if v]


def test_embeddings_table(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").orderBy("vec_id").collect()
    check(whiten(spark.createDataFrame(table)).orderBy("vec_id").collect(), [r.embedding for r in table])
    by_component = whitened_embeddings_job(spark, f"{data_dir}/sf0.001")
    assert by_component.count() == 32 * len(table)
    spread = by_component.groupBy("component").agg(F.mean(F.col("whitened") ** 2).alias("v")).collect()
    assert all(abs(r.v - 1) < 1e-9 for r in spread)
