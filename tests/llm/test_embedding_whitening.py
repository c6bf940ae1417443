"""Whitening against numpy, and the exact eigenvalue solver on awkward matrices."""

import numpy as np
import pytest

from basketry.llm.embedding_whitening import whitened_components
from basketry.llm.exact_spectrum import characteristic_polynomial, largest_eigenpairs

RANDOM = np.random.default_rng(5)


def _scatter(rows):
    rows = rows.astype(object)
    return len(rows) * (rows.T @ rows) - np.outer(rows.sum(0), rows.sum(0))


@pytest.mark.parametrize("rows", [
    RANDOM.integers(-40, 40, (200, 12)),
    RANDOM.integers(-40, 40, (5, 12)),                                   # rank 4
    np.vstack([np.eye(6, dtype=int), -np.eye(6, dtype=int)]),            # six equal eigenvalues
    np.diag([10 ** 9, 10 ** 9 - 1, 10 ** 9 - 2, 3]),                     # nearly equal ones
    RANDOM.integers(-3, 3, (50, 3)) @ np.array([[1, 0, 1, 2], [0, 1, 1, 0], [0, 0, 0, 5]]),
    np.array([[3, 4], [3, 4]]),                                          # no variance
], ids=["full", "few rows", "equal", "near", "dependent", "constant"])
def test_eigenpairs_satisfy_their_definition(rows):
    matrix = _scatter(rows)
    found = largest_eigenpairs(matrix, 32)
    plain = np.linalg.eigvalsh(matrix.astype(float))[::-1]
    rank = np.linalg.matrix_rank((rows - rows.mean(0)).astype(float))
    assert len(found.values) == rank
    assert np.allclose(found.values, plain[:rank], rtol=1e-9, atol=1e-12 * max(plain[0], 1))
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(rank), atol=1e-14)
    error = matrix.astype(float) @ found.vectors - found.vectors * found.values
    assert np.abs(error).max(initial=0) <= 1e-14 * max(plain[0], 1)


def test_polynomial_is_exact():
    # (x - 2)(x - 5)(x - 10 ** 12)
    got = characteristic_polynomial(np.diag([2, 5, 10 ** 12]).astype(object))
    assert got == [-10 ** 13, 10 + 7 * 10 ** 12, -(10 ** 12 + 7), 1]


def test_whitened_vectors_have_unit_covariance(spark):
    rows = [[float(x) for x in v] for v in RANDOM.normal(0.5, 0.2, (300, 7)) @ RANDOM.normal(size=(7, 7))]
    bad = [None, [], [1.0] * 6 + [None], [1.0] * 6 + [float("nan")], [float("inf")] * 7, [1.0, 2.0]]
    vectors = spark.createDataFrame(
        [(i, v, "clash") for i, v in enumerate(rows + rows[:20] + bad)],
        "vec_id long, embedding array<double>, whitened string").repartition(7)
    got = whitened_components(vectors, 5).toPandas()
    kept = np.floor(64 * np.array(rows + rows[:20])).astype(int) + 1_000_000
    assert set(got["vec_id"]) == set(range(320)) and set(got["n"]) == {320}
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.cov(table, rowvar=False, bias=True), np.eye(5), atol=1e-9)
    values, axes = np.linalg.eigh(np.cov(kept, rowvar=False, bias=True))
    plain = ((kept - kept.mean(0)) @ axes / np.sqrt(values))[:, ::-1][:, :5]
    assert np.allclose(np.abs(table), np.abs(plain), atol=1e-6)
    assert np.allclose(got.groupby("component")["explained"].first(),
                       (values / values.sum())[::-1][:5], rtol=1e-9)
    deviation = got.groupby("vec_id")["deviation"].first().to_numpy()
    assert (deviation == ((320 * kept - kept.sum(0)) ** 2).sum(1)).all()
    assert got["identity_error"].max() < 1e-9


def test_tables_without_usable_vectors_or_variance(spark):
    kind = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (1, [1.0, 2.0])]):
        assert whitened_components(spark.createDataFrame(rows, kind)).count() == 0
