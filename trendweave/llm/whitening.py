"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The covariance matrix is never materialized. Each pass multiplies it by a thin matrix Q, summing ``X'(XQ)``
over all rows with X centred first, so memory use and network traffic scale with dimensions times components.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.llm.chebyshev import (
    ROUNDING_TOLERANCE,
    SolverConfig,
    leading_eigenpairs,
)
from trendweave.llm.tasks import (
    Batches,
    flatten,
    map_batches,
    prepare_tasks,
    matrix_to_list_array,
)
from trendweave.runtime import cached
from trendweave.sources.files import FileSystemClient

# Larger values could overflow sums of squares.
_MAX_ABS_VALUE = 1e70
_VARIANCE_TOLERANCE = 10 * ROUNDING_TOLERANCE
_ENTRIES_PER_TASK = 2**24


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted on ``count`` vectors, whose element-wise sum is ``sums``.

    Attributes:
        components: Unit eigenvectors of the covariance, as columns, each with its largest-magnitude entry positive.
        variances: The corresponding eigenvalues, in descending order. The covariance is normalized by ``count``.
        total_variance: The trace of the covariance matrix.
        identity_error: The maximum absolute difference between the identity matrix and the covariance
            of the whitened vectors, measured over all of them.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        vector_column: str = "embedding",
        components: int = 8,
        solver_config: SolverConfig = SolverConfig(),
    ) -> Whitening:
        """Compute the leading principal ``components`` of all the vectors, to double precision.

        A vector is excluded if it is null, has a null or non-finite entry or one above 1e70 in magnitude,
        or does not have the most common length (ties go to the longer). Rows are not deduplicated.
        Zero-variance directions are dropped, so small or low-rank inputs yield fewer components and an
        empty input yields none. For repeated eigenvalues, the seed determines the eigenvectors.
        """
        if components < 1:
            raise ValueError("At least one component is needed")
        df = vectors.select(F.col(vector_column).alias("vector")).filter(
            _is_valid_vector("vector")
        )
        size_counts = df.groupBy(F.size("vector").alias("size")).count()
        most_common = size_counts.agg(F.max(F.struct("count", "size"))).first()[0]
        if most_common is None:
            return cls(0, np.empty(0), np.empty((0, 0)), np.empty(0))
        count, size = most_common
        num_tasks = max(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(count * size / _ENTRIES_PER_TASK),
        )
        with cached(
            map_batches(
                df.filter(F.size("vector") == size),
                _serialize_blocks,
                "block binary, kind string",
            )
        ) as blocks:
            sum_blocks = partial(_sum_over_blocks, blocks.coalesce(num_tasks), size)
            sums = sum_blocks(lambda block: block.sum(axis=0))
            mean = sums / count

            def apply_covariance(thin: np.ndarray) -> np.ndarray:
                return (
                    sum_blocks(
                        partial(_scatter_matrix_product, mean=mean, thin=thin)
                    ).reshape(thin.shape)
                    / count
                )

            eig = leading_eigenpairs(apply_covariance, size, components, solver_config)
            has_variance = eig.values > max(
                _VARIANCE_TOLERANCE * eig.values[0],
                ROUNDING_TOLERANCE**2 * (mean @ mean),
            )
            variances, eigvecs = eig.values[has_variance], eig.vectors[:, has_variance]
            eigvecs *= np.sign(
                eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(variances))]
            )
            moments = (
                sum_blocks(
                    partial(
                        _second_moments,
                        mean=mean,
                        projection=eigvecs / np.sqrt(variances),
                    )
                )
                / count
            )
        identity_error = np.abs(moments[1:] - np.eye(len(variances)).ravel()).max(
            initial=0
        )
        return cls(
            count, sums, eigvecs, variances, float(moments[0]), float(identity_error)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a model written by ``save``, with no loss of precision."""
        fields = json.loads(FileSystemClient(spark).read_text(path))
        sums, variances = (
            np.array(fields.pop(name), float) for name in ("sums", "variances")
        )
        components = np.reshape(fields.pop("components"), (len(sums), len(variances)))
        return cls(sums=sums, components=components, variances=variances, **fields)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file, so that future vectors and search queries get the same transform."""
        if (fs := FileSystemClient(spark)).exists(path):
            raise FileExistsError(path)
        fs.write_new_text(path, json.dumps(asdict(self), default=np.ndarray.tolist))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whiten(self, vector: Column | str) -> Column:
        """Return the whitened vector as an array, or null for a vector that ``fit`` would exclude."""
        prepare_tasks(SparkSession.active())
        vector = F.col(vector) if isinstance(vector, str) else vector
        valid_vector = F.when(
            _is_valid_vector(vector) & (F.size(vector) == len(self.sums)), vector
        )
        # Force one memory layout: it affects matrix product rounding and differs between loaded and fitted models.
        projection = np.asfortranarray(self.components / np.sqrt(self.variances))

        def whiten_batch(vectors: pa.Array) -> pa.Array:
            is_valid = np.asarray(pc.is_valid(vectors))
            centred = (
                flatten(vectors.drop_null())[0].reshape(is_valid.sum(), len(self.sums))
                - self.sums / self.count
            )
            coordinates = matrix_to_list_array(centred @ projection)
            return coordinates.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        return F.arrow_udf(whiten_batch, "array<double>")(valid_vector)


def _is_valid_vector(vector: Column | str) -> Column:
    # Spark orders NaN above all numbers, so this comparison also rejects NaN.
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: F.abs(x.cast("double")) <= _MAX_ABS_VALUE
    )


def _serialize_blocks(batches: Batches) -> Batches:
    """Serialize each batch to one binary value, so that each pass transfers it to Python with a plain copy."""
    for batch in batches:
        values = _downcast(flatten(batch["vector"])[0].astype(np.float64))
        yield pa.record_batch({"block": [values.tobytes()], "kind": [values.dtype.str]})


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast the values to the smallest lossless dtype, since every pass rereads them."""
    with np.errstate(over="ignore", invalid="ignore"):
        for dtype in (np.int8, np.int16, np.float32):
            if np.array_equal(converted := values.astype(dtype), values):
                return converted
    return values


def _sum_over_blocks(
    blocks: DataFrame, size: int, term: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``term`` over all blocks in one pass, merging per-task sums with a shuffle."""

    def sum_partition(batches: Batches) -> Batches:
        row_iters = (
            zip(batch["block"], batch["kind"].to_pylist()) for batch in batches
        )
        matrices = (
            np.frombuffer(block.as_buffer(), dtype).reshape(-1, size)
            for rows in row_iters
            for block, dtype in rows
        )
        values = np.ravel(
            sum((term(matrix.astype(np.float64)) for matrix in matrices), 0.0)
        )
        yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    sums = (
        map_batches(blocks, sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return sums.toArrow().sort_by("cell")["value"].to_numpy()


def _scatter_matrix_product(
    block: np.ndarray, mean: np.ndarray, thin: np.ndarray
) -> np.ndarray:
    centred = block - mean
    return centred.T @ (centred @ thin)


def _second_moments(
    block: np.ndarray, mean: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Return the centred block's sum of squares, followed by the flattened scatter matrix of the whitened block."""
    centred = block - mean
    whitened = centred @ projection
    return np.append(np.square(centred).sum(), whitened.T @ whitened)
