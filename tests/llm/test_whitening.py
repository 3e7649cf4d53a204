import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm import queries, whitening
from rowtide.llm.jacobi_davidson import largest_eigenpairs, minres
from tests.llm.corpus import read_parquet_rows
from tests.support import frame

VECTOR_COLUMNS = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [-math.inf, 0.0, 0.0],
    [1.0] * 100_000,
]

SPECTRA = {
    "falling": 1 / np.arange(1, 401),
    "nearly flat": np.linspace(1, 0.9, 400),
    "repeated": np.repeat([9.0, 5.0, 1.0], [3, 30, 167]),
    "close": np.r_[1 + 1e-9 * np.arange(12), np.linspace(0.99, 0, 288)],
    "wide": np.r_[1e8, np.linspace(2, 1, 299)],
    "low rank": np.r_[3.0, 2.0, np.zeros(198)],
    "small": np.array([2.0, 1.0, 0.5]),
}


def make_matrix_with_spectrum(eigenvalues):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues),) * 2)
    ).Q
    return eigenvectors * eigenvalues @ eigenvectors.T


def reference_whitening(vectors, n_components):
    centred = vectors - vectors.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(vectors))
    leading = slice(None, -n_components - 1, -1)
    return (
        centred @ eigenvectors[:, leading] / np.sqrt(eigenvalues[leading]),
        eigenvalues[leading] / eigenvalues.sum(),
    )


def assert_equal_up_to_sign(actual, expected):
    assert actual == pytest.approx(
        expected * np.sign(np.sum(actual * expected, axis=0)), abs=1e-9
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision_with_small_block_size(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    block_sizes = []
    eigenvalues, eigenvectors, _ = largest_eigenpairs(
        lambda block: block_sizes.append(len(block.T)) or matrix @ block, len(matrix), 8
    )
    expected = np.sort(SPECTRA[name])[::-1][:8]
    assert eigenvalues == pytest.approx(expected, abs=1e-13 * expected[0])
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0).max()
        < 2e-13 * expected[0]
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(expected)), abs=1e-13
    )
    assert max(block_sizes) <= 16 and len(block_sizes) < 200


def test_minres_minimizes_residual_over_krylov_subspace():
    matrix = make_matrix_with_spectrum(np.linspace(-1, 2, 30))
    rhs = np.random.default_rng(2).standard_normal(30)
    krylov_basis = np.stack(
        [np.linalg.matrix_power(matrix, power) @ rhs for power in range(5)], axis=1
    )
    solution = minres(matrix.__matmul__, np.stack([rhs, np.zeros(30)], axis=1), 5)
    assert solution[:, 0] == pytest.approx(
        krylov_basis @ np.linalg.lstsq(matrix @ krylov_basis, rhs)[0]
    )
    assert not solution[:, 1].any()


def test_whitening_matches_reference_with_large_offset_duplicates_and_invalid_rows(
    spark,
):
    vectors = (
        np.random.default_rng(3).integers(-99, 99, (200, 3)) * [5.0, 2.0, 1.0] + 1e6
    )
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 100, axis=0)])
    df = frame(
        spark, enumerate([*vectors.tolist(), *INVALID_VECTORS]), VECTOR_COLUMNS
    ).repartition(3)
    df = df.withColumns(
        {name: F.lit(name) for name in ("whitened", "vector", "values", "a.b")}
    )
    model = whitening.fit(df, 2)
    whitened_df = whitening.whiten(df, model)
    actual = sorted(whitened_df.collect())

    expected, explained_variance_ratio = reference_whitening(vectors, 2)
    assert_equal_up_to_sign(np.array([row.whitened for row in actual[:300]]), expected)
    assert (model.count, model.explained) == (
        300,
        pytest.approx(explained_variance_ratio),
    )
    assert [row.whitened for row in actual[300:]] == [None] * len(INVALID_VECTORS)
    assert all((row.vector, row["a.b"]) == ("vector", "a.b") for row in actual)
    assert (
        whitening.identity_error(whitened_df)
        < 1e-12
        < whitening.identity_error(df, column="embedding")
    )


def test_tied_variances_yield_orthogonal_components(spark):
    df = frame(
        spark, enumerate(np.vstack([np.eye(4), -np.eye(4)]).tolist()), VECTOR_COLUMNS
    )
    model = whitening.fit(df, 3)
    assert model.variances == pytest.approx([0.25] * 3)
    assert whitening.identity_error(whitening.whiten(df, model)) < 1e-13


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, []], [None, None]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[0.0, 1.0, 5.0], [2.0, 2.0, 5.0]], [pytest.approx([-1]), pytest.approx([1])]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    df = frame(spark, enumerate(vectors), VECTOR_COLUMNS)
    assert [
        row.whitened
        for row in sorted(whitening.whiten(df, whitening.fit(df)).collect())
    ] == expected


def test_whitened_embeddings_match_dense_reference(spark, data_dir, tmp_path):
    valid_rows = sorted(
        read_parquet_rows(data_dir, "embeddings", ("vec_id", "embedding"))
    )
    invalid_rows = [
        (-1, None),
        *((-2, [value] * 64) for value in (None, math.nan, math.inf, 3e38)),
    ]
    embeddings_df = frame(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = sorted(queries.whitened_embeddings(spark, str(tmp_path)).collect())

    vectors = (
        np.floor(1024 * np.array([vector for _, vector in valid_rows])).astype(np.int64)
        + 100_000
    )
    deviations = (
        np.square(len(valid_rows) * vectors - vectors.sum(axis=0)).sum(axis=1).tolist()
    )
    assert [row[:4] for row in rows] == [
        (vec_id, component, len(valid_rows), deviation)
        for (vec_id, _), deviation in zip(valid_rows, deviations)
        for component in range(1, 9)
    ]
    expected, explained_variance_ratio = reference_whitening(vectors, 8)
    assert_equal_up_to_sign(
        np.reshape([row.whitened for row in rows], (-1, 8)), expected
    )
    assert [row.explained for row in rows] == pytest.approx(
        np.tile(explained_variance_ratio, len(valid_rows)), rel=1e-12
    )
    assert (
        len({row.identity_error for row in rows}) == 1
        and rows[0].identity_error < 1e-12
    )


def test_empty_embeddings_table_returns_no_rows(spark, tmp_path):
    frame(spark, [], VECTOR_COLUMNS).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert not queries.whitened_embeddings(spark, str(tmp_path)).collect()
