"""PCA whitening of embeddings: project them onto their principal axes and scale each axis to unit variance.

The covariance matrix is never built. The vectors are materialised once as dense blocks. Whenever Jacobi-Davidson
needs the product of the covariance with a matrix B, each task computes C' (C B) for its centred blocks C, and Spark
sums the results. Each pass therefore shuffles (dimension x columns of B) values per task, regardless of the data,
and losing an executor only reruns its tasks for that pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import quoted
from rowtide.llm.arrays import flatten_lists, group_sums, list_sizes, group_offsets
from rowtide.llm.documents import arrow_schema, chunk_slices, record_batch
from rowtide.llm.jacobi_davidson import largest_eigenpairs, precision
from rowtide.plans.checkpoints import materialize

# Approximate block size, chosen so that a block stays in the CPU cache between its two matrix multiplications.
_VALUES_PER_BLOCK = 2**16
_BLOCKS_SCHEMA = "dimension int, size bigint, values binary"
_CELLS_SCHEMA = "cell int, value double"


@dataclass(frozen=True)
class Whitener:
    """A whitening model fitted on `count` vectors by `fit`.

    Attributes:
        axes: One unit-norm column per component, signed so that its largest-magnitude entry is positive.
        variances: The eigenvalues in descending order, as population variances (divided by `count`).
        residuals: The residual norm of each component, ||covariance @ axis - variance * axis||.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    residuals: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit(
    df: DataFrame, components: int = 8, *, column: str = "embedding", seed: int = 0
) -> Whitener:
    """Compute the top principal components of all valid vectors, to double precision.

    A vector is invalid if it is null or empty, contains a null or non-finite entry, or does not have the most
    common length among the remaining vectors (ties go to the longest). Rows are not deduplicated.
    Zero-variance directions cannot be whitened and are dropped, so too few or identical vectors yield fewer
    components, and empty input yields none. Repeated eigenvalues get an arbitrary orthogonal basis of their eigenspace.
    """
    if components < 1:
        raise ValueError("at least one component is needed")
    matrix = _CentredMatrix.of(df, column)
    dimension = len(matrix.mean)
    total_variance = matrix.total_variance()
    if total_variance == 0:
        return Whitener(
            matrix.count,
            matrix.mean,
            np.empty((dimension, 0)),
            np.empty(0),
            np.empty(0),
            0.0,
        )

    eigenvalues, axes, residuals = largest_eigenpairs(
        matrix.covariance_times, dimension, components, seed
    )
    axes = axes * np.sign(
        axes[np.abs(axes).argmax(axis=0), np.arange(len(eigenvalues))]
    )
    # Rounding errors in the matrix products and in the mean can leave this much variance in any direction.
    noise_floor = (
        precision(dimension) * eigenvalues[0]
        + (precision(dimension) * np.linalg.norm(matrix.mean)) ** 2
    )
    is_significant = eigenvalues > noise_floor
    return Whitener(
        matrix.count,
        matrix.mean,
        axes[:, is_significant],
        eigenvalues[is_significant],
        residuals[is_significant],
        total_variance,
    )


def whiten(df: DataFrame, model: Whitener, *, column: str = "embedding") -> DataFrame:
    """Add a `whitened` array column with one value per component. It is null for invalid vectors."""
    mean = model.mean
    scaled_axes = model.axes / np.sqrt(model.variances)

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            is_valid = _get_valid_vector_lengths(batch) == max(len(mean), 1)
            matrix = flatten_lists(batch.filter(is_valid)).reshape(
                is_valid.sum(), len(mean)
            )
            offsets = pa.array(
                group_offsets(is_valid * scaled_axes.shape[1]), pa.int32()
            )
            yield pa.ListArray.from_arrays(
                offsets,
                ((matrix - mean) @ scaled_axes).ravel(),
                mask=pa.array(~is_valid),
            )

    # Mark the UDF nondeterministic, or Spark would evaluate it a second time for a filter on its result.
    return df.withColumn(
        "whitened",
        F.arrow_udf(project, "array<double>").asNondeterministic()(
            _as_double_array(column)
        ),
    )


def identity_error(df: DataFrame, *, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance matrix and the identity.

    Intended for low-dimensional vectors. Returns 0 if there are no valid vectors.
    """
    matrix = _CentredMatrix.of(df, column)
    identity = np.eye(len(matrix.mean))
    return (
        float(np.abs(matrix.covariance_times(identity) - identity).max())
        if matrix.count
        else 0.0
    )


@dataclass(frozen=True)
class _CentredMatrix:
    """A matrix of `count` vectors stored as materialised blocks. `mean` is subtracted before any multiplication."""

    blocks: DataFrame
    count: int
    mean: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> _CentredMatrix:
        output_schema = arrow_schema(_BLOCKS_SCHEMA)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for vectors in (
                batch[0][chunk]
                for batch in batches
                for chunk in chunk_slices(batch[0], _VALUES_PER_BLOCK)
            ):
                lengths = _get_valid_vector_lengths(vectors)
                for length in np.unique(lengths[lengths > 0]):
                    block_vectors = vectors.filter(lengths == length)
                    yield record_batch(
                        [
                            [length],
                            [len(block_vectors)],
                            [flatten_lists(block_vectors).tobytes()],
                        ],
                        output_schema,
                    )

        blocks_df = materialize(
            df.select(_as_double_array(column).alias("vector")).mapInArrow(
                pack_blocks, _BLOCKS_SCHEMA
            )
        )
        dimension_counts_df = blocks_df.groupBy("dimension").agg(
            F.sum("size").alias("count")
        )
        dimension, count = dimension_counts_df.orderBy(
            F.desc("count"), F.desc("dimension")
        ).first() or (0, 0)
        uncentred = cls(
            blocks_df.where(F.col("dimension") == dimension).select("values"),
            count,
            np.zeros(dimension),
        )
        return cls(
            uncentred.blocks, count, uncentred._average(lambda block: block.sum(axis=0))
        )

    def total_variance(self) -> float:
        return float(self._average(lambda block: np.square(block).sum(axis=0)).sum())

    def covariance_times(self, vectors: np.ndarray) -> np.ndarray:
        return self._average(lambda block: block.T @ (block @ vectors)).reshape(
            vectors.shape
        )

    def _average(
        self, aggregate_block: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum `aggregate_block` over all centred blocks in one pass, and return the flattened sum divided by `count`."""
        mean = self.mean
        output_schema = arrow_schema(_CELLS_SCHEMA)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                np.frombuffer(values.as_buffer())
                for batch in batches
                for values in batch[0]
            )
            partial_sum = np.ravel(
                sum(
                    aggregate_block(block.reshape(-1, len(mean)) - mean)
                    for block in blocks
                )
            )
            yield record_batch(
                [np.arange(len(partial_sum)), partial_sum], output_schema
            )

        if not self.count:
            return np.empty(0)
        cell_sums = (
            self.blocks.mapInArrow(sum_partition, _CELLS_SCHEMA)
            .groupBy("cell")
            .sum("value")
            .collect()
        )
        return np.array([value for _, value in sorted(cell_sums)]) / self.count


def _as_double_array(column: str) -> Column:
    return F.col(quoted(column)).cast("array<double>")


def _get_valid_vector_lengths(vectors: pa.Array) -> np.ndarray:
    """Return the length of each vector, or 0 if it is null or contains a null or non-finite entry."""
    lengths = list_sizes(vectors)
    return np.where(
        group_sums(np.isfinite(flatten_lists(vectors)), lengths) == lengths, lengths, 0
    )
