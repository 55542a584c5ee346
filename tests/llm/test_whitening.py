"""Test spectrum slicing against a dense eigensolver, and the whitening job against a NumPy reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jamhouse.llm import jobs, whitening
from jamhouse.llm.spectrum import EigenvalueCounter, compute_leading_eigenpairs
from tests.llm.texts import with_clashing_columns

# Covers equal, nearly equal, tiny and zero variances.
VARIANCE = st.sampled_from([0, 1e-9, 0.5, 1, 1 + 1e-14, 1 + 1e-11, 1 + 1e-6, 2, 1000])
VARIANCES = st.lists(VARIANCE, min_size=1, max_size=24)


def make_covariance_matrix(variances: list[float], seed: int) -> np.ndarray:
    """Build a randomly rotated covariance matrix with eigenvalues ``variances``. Seed 0 leaves it diagonal."""
    dim = len(variances)
    rotation = (
        np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))[0]
        if seed
        else np.eye(dim)
    )
    matrix = rotation * variances @ rotation.T
    return (matrix + matrix.T) / 2


@settings(deadline=None, max_examples=300)
@given(VARIANCES, st.integers(0, 20), st.sampled_from([1e-30, 1, 1e40]))
def test_eigenpairs_match_dense_solver(variances, seed, scale):
    matrix = make_covariance_matrix(variances, seed)
    eigenvalues, eigenvectors = compute_leading_eigenpairs(matrix * scale, 8)
    expected = np.linalg.eigvalsh(matrix)[::-1][: min(8, np.count_nonzero(variances))]
    tolerance = 1e-13 * sum(variances)
    assert eigenvalues / scale == pytest.approx(expected, abs=tolerance)
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.eye(len(expected)), abs=1e-13
    )
    assert eigenvectors @ matrix == pytest.approx(
        expected[:, None] * eigenvectors, abs=tolerance
    )


@given(VARIANCES, st.integers(0, 20), st.sampled_from([-1, 0.25, 0.75, 1.5, 999, 1001]))
def test_counts_eigenvalues_above_shift(variances, seed, shift):
    assert EigenvalueCounter(make_covariance_matrix(variances, seed)).above(
        shift
    ) == sum(variance > shift for variance in variances)


def test_eigenvalue_count_handles_zero_pivot():
    assert EigenvalueCounter(np.array([[2.0, 1.0], [1.0, 2.0]])).above(2.0) == 1


def run_job(spark, input_dir, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, input_dir / "embeddings.parquet")
    return jobs.whiten_embeddings(spark, str(input_dir)).toArrow().to_pylist()


def test_job_matches_reference_on_edge_case_rows(spark, tmp_path):
    rng = np.random.default_rng(1)
    valid_rows = [
        (
            i,
            (rng.standard_normal(12) * np.arange(1, 13) + 50)
            .astype(np.float32)
            .tolist(),
        )
        for i in range(60)
    ]
    valid_rows += [
        valid_rows[0],
        (None, valid_rows[1][1]),
        (70, [-1e-30, 2.5]),
        (71, []),
    ]
    invalid_rows = [
        (80, None),
        *(
            (81, [1.0] * 11 + [entry])
            for entry in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    result = run_job(spark, tmp_path, valid_rows + invalid_rows)

    x = np.array(
        [
            [math.floor(1024 * c) + 100_000 for c in (vector + [0] * 12)[:12]]
            for _, vector in valid_rows
        ],
        object,
    )
    n = len(x)
    centred = (x - x.sum(axis=0) / len(x)).astype(float)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(result) == 8 * n
    for component in range(1, 9):
        rows = [row for row in result if row["component"] == component]
        assert [row["vec_id"] for row in rows] == [vec_id for vec_id, _ in valid_rows]
        assert [row["deviation"] for row in rows] == ((n * x - x.sum(axis=0)) ** 2).sum(
            axis=1
        ).tolist()
        actual = [row["whitened"] for row in rows]
        expected = (
            centred @ eigenvectors[:, -component] / math.sqrt(variances[-component])
        )
        assert actual == pytest.approx(expected * np.sign(expected @ actual), abs=1e-10)
        assert rows[0]["explained"] == pytest.approx(
            variances[-component] / variances.sum(), rel=1e-12
        )
    assert {row["n"] for row in result} == {n} and max(
        row["identity_error"] for row in result
    ) < 1e-12


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([[], None], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[0, 0, 0], [1, 2, 0], [0, 1, 5]], 2),
        ([[3e38], [0]], 1),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, components):
    result = run_job(spark, tmp_path, list(enumerate(vectors)))
    assert len(result) == components * len(vectors) and all(
        row["identity_error"] < 1e-9 for row in result
    )


def test_covariance_is_accurate_with_large_mean_and_extra_columns_are_preserved(spark):
    base_vectors = np.random.default_rng(2).integers(-9, 9, (200, 5))
    df = with_clashing_columns(
        spark.createDataFrame(
            [(v,) for v in (base_vectors + 10**12).tolist()], "v array<long>"
        )
    )
    valid_df = whitening.filter_valid_vectors(df, "v")
    assert valid_df.columns == df.columns
    assert whitening.fit(valid_df, "v", 3).moments.covariance == pytest.approx(
        np.cov(base_vectors.T, bias=True), abs=1e-7
    )
