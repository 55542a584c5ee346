"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

Spark sums the vectors in one pass and the outer products of the centred vectors in a second, which keeps the covariance
numerically stable however far the mean is from 0. Each task emits one matrix. Only their sum, whose size depends only
on the dimension, is collected for :mod:`jamhouse.llm.spectrum`. Applying the transform takes one scan and no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    arrow_udf,
    col,
    concat,
    forall,
    lit,
    posexplode,
    size,
)

from jamhouse.llm.spectrum import EPSILON, compute_leading_eigenpairs

# The covariance matrix takes 128 MB at this dimension.
MAX_DIMENSIONS = 4096


class Moments(NamedTuple):
    """The sums and population covariance (normalized by ``count``) of ``count`` vectors."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


class Whitening(NamedTuple):
    """A fitted whitening transform, with the principal ``axes`` as rows and their ``variances`` in descending order."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(self, vector_col: Column | str) -> Column:
        """Whiten vectors, which must be valid (see :func:`filter_valid_vectors`) and have the fitted dimension."""
        mean = self.moments.mean
        projection = self.axes.T / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> pa.Array:
            whitened = (_to_matrix(vectors, len(mean)) - mean) @ projection
            return pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * whitened.shape[1], whitened.ravel()
            )

        return arrow_udf(project, "array<double>")(vector_col)


def filter_valid_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Keep rows whose ``vector_col`` is non-null and has only finite elements, and cast the elements to double.

    Shorter vectors, including empty ones, are zero-padded to the length of the longest. Other columns pass through.
    """
    vector = col(vector_col).cast("array<double>")
    valid_df = df.where(forall(vector, lambda x: F.abs(x) < float("inf")))
    n_dims = valid_df.agg(F.max(size(vector_col))).first()[0] or 0
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"A vector has {n_dims} dimensions, and at most {MAX_DIMENSIONS} can be whitened."
        )
    return valid_df.withColumn(
        vector_col, concat(vector, array_repeat(lit(0.0), n_dims - size(vector_col)))
    )


def fit(df: DataFrame, vector_col: str, n_components: int) -> Whitening:
    """Fit up to ``n_components`` principal components to the output of :func:`filter_valid_vectors`.

    Rows are not deduplicated. Zero-variance directions cannot be whitened and are dropped, so empty input, a single
    vector or identical vectors yield no components. Components with equal variance form an arbitrary orthogonal basis
    of their subspace.
    """
    moments = compute_moments(df, vector_col)
    roundoff_variance = (64 * EPSILON * np.linalg.norm(moments.mean)) ** 2
    return Whitening(
        moments,
        *compute_leading_eigenpairs(
            moments.covariance, n_components, floor=roundoff_variance
        ),
    )


def identity_error(df: DataFrame, vector_col: str) -> float:
    """Return the maximum absolute difference between the covariance and identity matrices (0 if perfectly whitened)."""
    covariance = compute_moments(df, vector_col).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_moments(df: DataFrame, vector_col: str) -> Moments:
    vectors = df.select(col(vector_col).alias("vector"))
    # Prepend a 1 so that the same aggregation also counts the vectors.
    elements = vectors.select(posexplode(array_prepend("vector", 1.0)))
    count, *sums = [
        total for _, total in sorted(elements.groupBy("pos").sum("col").collect())
    ] or [0]
    moments = Moments(int(count), np.array(sums), np.zeros((len(sums), len(sums))))
    mean = moments.mean

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _to_matrix(batch["vector"], len(mean)) - mean
            scatter += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(scatter))
        yield pa.record_batch(
            {"cell": flat_indices, "product": scatter.flat[flat_indices]}
        )

    total_scatter = (
        vectors.mapInArrow(compute_partial_scatter, "cell long, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    row, column = np.divmod(total_scatter[0].to_numpy(), len(mean))
    moments.covariance[row, column] = moments.covariance[column, row] = (
        total_scatter[1].to_numpy() / count
    )
    return moments


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), n_dims)
