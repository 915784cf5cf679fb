"""Whitening against exact arithmetic and plain matrix algebra, on vectors made up for the test."""

from fractions import Fraction

import numpy as np
import pytest

from mintwatch.llm.whitening import eigenpairs, fit, identity_error, whiten


def symmetric(values, seed=1):
    """A matrix with these eigenvalues, and its eigenvectors."""
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (turn * values) @ turn.T, turn


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(9, 1, 24),
        np.repeat([5.0, 2.0, 1.0], 6),
        np.concatenate((3 + 1e-7 * np.arange(8), 1 + 1e-10 * np.arange(8), [1e-6])),  # closer than float32 can tell
        np.array([4.0]),
        np.array([2.0, 0.0, 0.0]),
    ],
)
def test_eigenpairs_are_as_good_as_doubles_allow(values):
    matrix, turn = symmetric(values)
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenpairs(matrix)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=4e-15 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 5e-15 * max(values)


def test_separate_eigenvectors_are_found_to_the_last_digits():
    values = np.linspace(9, 1, 24)
    matrix, turn = symmetric(values)
    vectors = eigenpairs((matrix + matrix.T) / 2)[1]
    assert np.abs(np.abs((vectors * turn).sum(axis=0)) - 1).max() < 1e-14
    assert np.abs(vectors * np.sign((vectors * turn).sum(axis=0)) - turn).max() < 1e-13


def test_whitened_vectors_have_unit_covariance_next_to_a_large_mean(spark):
    rng = np.random.default_rng(2)
    whole = np.rint(rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) * 20).astype(int) + 1_000_000
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0]), (905, [])]
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(whole)] + odd
    table = spark.createDataFrame([(*row, "kept") for row in rows], "vec_id long, embedding array<double>, whitened string").repartition(5)
    learned = fit(table, components=4)
    assert learned.count == 500 and learned.sums.tolist() == whole.sum(axis=0).tolist()
    done = whiten(table, learned)
    assert identity_error(done, 4) < 1e-12
    got = {row["row"]["vec_id"]: row["whitened"] for row in done.collect()}
    assert sorted(got) == list(range(500))
    mean = [Fraction(int(s), 500) for s in whole.sum(axis=0)]
    centred = np.array([[float(int(x) - m) for x, m in zip(row, mean, strict=True)] for row in whole])
    values, vectors = np.linalg.eigh(centred.T @ centred / 500)
    plain = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    ours = np.array([got[i] for i in range(500)])
    assert np.abs(ours * np.sign((ours * plain).sum(axis=0)) - plain).max() < 1e-10
    assert np.allclose(learned.explained, values[::-1][:4] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (1, [2.0, 3.0])]])
def test_without_variance_there_are_no_components(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    learned = fit(table)
    assert learned.directions.shape[1] == 0
    assert all(row["whitened"] == [] for row in whiten(table, learned).collect())


def test_flat_directions_are_left_out(spark):
    table = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0]) for i in range(10)], "vec_id long, embedding array<double>")
    assert fit(table).directions.shape == (3, 1)
