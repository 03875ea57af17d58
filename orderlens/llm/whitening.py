"""PCA whitening of embeddings, with the covariance computed exactly via the polarisation identity.

Entries are quantized to an integer grid and centred. After that, only sums of squares are
aggregated: for each dimension and for the sum of each pair of dimensions. Since
Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b), these variances determine all covariances. Integer
arithmetic avoids cancellation error, so the matrix does not depend on partitioning or on the
magnitude of the mean. Only this matrix is collected to the driver, for ``eigh``.

Rows are dropped if the vector is null or has a null or non-finite entry. All other rows are used,
including duplicates, and ``vec_id`` is passed through even if null. Shorter vectors are zero-padded
to the longest length. Extra columns are ignored. Overflow is never silent: a quantized value over
61 bits or a sum of squares over 38 digits raises an error.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Rows per block when squaring pairwise sums, sized to fit in the CPU cache.
BLOCK_ROWS = 1024

# Approximate number of entries a task reads per partial sum it emits, regardless of vector width.
ENTRIES_PER_PAIR = 128


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes an entry c to the integer ``floor(scale * c) + offset``."""

    scale: float = 2.0**16
    offset: int = 0

    def points(
        self, vectors: pa.Array, width: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a validity mask and the grid points (no offset), padded to at least ``width``."""
        valid_mask, matrix = _to_padded_matrix(vectors, width)
        points = np.floor(self.scale * matrix)
        if np.abs(points).max(initial=0) >= 2**61:
            raise ValueError(
                "An entry is too large for this grid; choose a smaller scale."
            )
        return valid_mask, points.astype(np.int64)


@dataclass(frozen=True)
class Centroid:
    """The exact mean of ``n`` grid points, stored as ``nearest + remainder / n`` per dimension."""

    grid: QuantizationGrid
    n: int
    nearest: np.ndarray
    remainder: np.ndarray

    @property
    def sums(self) -> list[int]:
        """The per-dimension sums, including the grid offset."""
        rounded_sums = (self.nearest.astype(object) + self.grid.offset) * self.n
        return (rounded_sums + self.remainder).tolist()

    def steps(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a validity mask and the grid points, centred on the rounded mean."""
        valid_mask, points = self.grid.points(vectors, len(self.nearest))
        points[:, : len(self.nearest)] -= self.nearest
        return valid_mask, points

    def deviations(self, centred_points: np.ndarray) -> np.ndarray:
        """Return each point's squared distance from the mean, scaled by n^2."""
        scaled = (
            _widen_if_overflow(centred_points, self.n, centred_points.shape[1]) * self.n
        )
        scaled[:, : len(self.remainder)] -= self.remainder
        return (scaled * scaled).sum(axis=1)

    @property
    def fraction(self) -> np.ndarray:
        """The fractional offset of the mean from its nearest grid point."""
        return self.remainder / max(self.n, 1)


@dataclass(frozen=True)
class WhiteningModel:
    """The population ``covariance``, its leading ``eigenvalues`` and unit-norm ``components``."""

    centre: Centroid
    covariance: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [
            float(eigenvalue / self.covariance.trace())
            for eigenvalue in self.eigenvalues
        ]

    def project(self, centred_points: np.ndarray) -> np.ndarray:
        mean_centred = centred_points[:, : len(self.components)] - self.centre.fraction
        return mean_centred @ (self.components / np.sqrt(self.eigenvalues))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly to a new Parquet directory for use on new vectors."""
        centroid = self.centre
        scalar_fields = {
            "scale": float(centroid.grid.scale),
            "offset": centroid.grid.offset,
            "n": centroid.n,
        }
        array_fields = {
            "nearest": centroid.nearest,
            "remainder": centroid.remainder,
            "covariance": self.covariance,
            "eigenvalues": self.eigenvalues,
            "components": self.components,
        }
        row = {name: [value] for name, value in scalar_fields.items()}
        row |= {
            name: _to_list_array(values.reshape(1, -1))
            for name, values in array_fields.items()
        }
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        row = spark.read.parquet(path).first()
        mean_parts = (
            np.array(values, np.int64) for values in (row.nearest, row.remainder)
        )
        width = len(row.nearest)
        num_components = len(row.eigenvalues)
        return cls(
            Centroid(QuantizationGrid(row.scale, row.offset), row.n, *mean_parts),
            np.reshape(row.covariance, (width, width)),
            np.array(row.eigenvalues),
            np.reshape(row.components, (width, num_components)),
        )


def fit_whitening(
    vectors: DataFrame,
    components: int = 32,
    grid: QuantizationGrid = QuantizationGrid(),
    min_variance_ratio: float = 1e-11,
) -> WhiteningModel:
    """Fit up to ``components`` principal components of ``embedding``, by descending variance.

    Components with less than ``min_variance_ratio`` of the largest variance are rounding noise and
    cannot be whitened. There are therefore at most n - 1 components, and none for an empty table or
    identical vectors. Signs are chosen so that each component's largest-magnitude entry is
    positive; tied eigenvalues keep the basis returned by ``eigh``.
    """
    centroid = _compute_centroid(vectors, grid)
    covariance = _compute_covariance(vectors, centroid)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(
        eigenvalues > min_variance_ratio * eigenvalues.max(initial=0)
    )[::-1][:components]
    eigenvectors = eigenvectors[:, top_indices]
    signs = [np.sign(column[np.abs(column).argmax()]) for column in eigenvectors.T]
    return WhiteningModel(
        centroid, covariance, eigenvalues[top_indices], eigenvectors * signs
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, the ``whitened`` vector and the ``deviation`` for each valid row.

    The deviation is an integer: n^2 times the squared distance from the mean on the grid. The
    vectors need not be the training data. Dimensions beyond the fitted width were implicitly zero
    during fitting, so they contribute to the deviation but not to any component.
    """
    centroid = model.centre

    def whiten_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_mask, centred_points = centroid.steps(batch["embedding"])
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"].filter(valid_mask),
                    "whitened": _to_list_array(model.project(centred_points)),
                    "deviation": _to_decimal_array(centroid.deviations(centred_points)),
                }
            )

    input_df = vectors.select(col("vec_id").cast("long"), "embedding")
    return input_df.mapInArrow(
        whiten_batches, "vec_id long, whitened array<double>, deviation decimal(38)"
    )


def unwhiten(whitened: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id`` and the ``embedding`` reconstructed from each ``whitened`` vector.

    With all components, this recovers the original rounded down to the grid. With fewer, it gives
    the projection onto their span. Missing components are treated as zero, extra ones are ignored,
    and invalid vectors are dropped.
    """
    centroid = model.centre
    num_components = len(model.eigenvalues)
    inverse_transform = (model.components * np.sqrt(model.eigenvalues)).T

    def unwhiten_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_mask, values = _to_padded_matrix(batch["whitened"], num_components)
            points = (
                values[:, :num_components] @ inverse_transform
                + centroid.fraction
                + centroid.nearest
            )
            columns = [
                batch["vec_id"].filter(valid_mask),
                _to_list_array(points / centroid.grid.scale),
            ]
            yield pa.record_batch(columns, ["vec_id", "embedding"])

    input_df = whitened.select(col("vec_id").cast("long"), "whitened")
    return input_df.mapInArrow(unwhiten_batches, "vec_id long, embedding array<double>")


def identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    The covariance is computed from ``vectors``, so on new data this measures drift. Returns 0 if
    there are no valid rows or no components.
    """
    gram_size = len(model.eigenvalues) + 1

    def compute_gram_matrix(embeddings: pa.Array) -> np.ndarray:
        projected = model.project(model.centre.steps(embeddings)[1])
        augmented = np.column_stack([np.ones(len(projected)), projected])
        return (augmented.T @ augmented).ravel()

    totals = _sum_batch_statistics(
        _resize_partitions(vectors, model.centre), compute_gram_matrix, exact=False
    )
    if gram_size == 1 or not any(totals):
        return 0.0
    moments = np.reshape(totals, (gram_size, gram_size)) / totals[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(gram_size - 1)).max())


def _compute_centroid(vectors: DataFrame, grid: QuantizationGrid) -> Centroid:
    def compute_count_and_sums(embeddings: pa.Array) -> np.ndarray:
        points = grid.points(embeddings)[1]
        return np.append(
            len(points), _widen_if_overflow(points, 1, len(points)).sum(axis=0)
        )

    n, *sums = _sum_batch_statistics(vectors, compute_count_and_sums) or [0]
    nearest = [(2 * total + n) // (2 * n) for total in sums]
    remainder = [total - n * point for total, point in zip(sums, nearest, strict=True)]
    return Centroid(grid, n, np.array(nearest, np.int64), np.array(remainder, np.int64))


def _compute_covariance(vectors: DataFrame, centroid: Centroid) -> np.ndarray:
    """Compute the covariance matrix from the variances of pairwise sums of dimensions.

    Pair (i, i) is dimension i doubled, so the upper triangle also gives per-dimension variances.
    """
    n, width = centroid.n, len(centroid.nearest)
    if not width:
        return np.zeros((0, 0))
    row_idx, col_idx = np.triu_indices(width)

    def sum_pair_squares(embeddings: pa.Array) -> np.ndarray:
        centred_points = centroid.steps(embeddings)[1]
        centred_points = _widen_if_overflow(centred_points, 2, len(centred_points))
        sums = np.zeros((width, width), centred_points.dtype)
        for start in range(0, len(centred_points), BLOCK_ROWS):
            block = np.ascontiguousarray(centred_points[start : start + BLOCK_ROWS].T)
            for dimension in range(width):
                pair_sums = block[dimension] + block[dimension:]
                sums[dimension, dimension:] += np.einsum(
                    "ij,ij->i", pair_sums, pair_sums
                )
        return sums[np.triu_indices(width)]

    # Variances are scaled by n^2. The remainder term corrects for centring on the rounded mean.
    totals = np.array(
        _sum_batch_statistics(_resize_partitions(vectors, centroid), sum_pair_squares),
        object,
    )
    remainder = centroid.remainder.astype(object)
    pair_variances = n * totals - (remainder[row_idx] + remainder[col_idx]) ** 2
    variances = pair_variances[row_idx == col_idx] // 4
    covariance = np.zeros((width, width))
    covariance[row_idx, col_idx] = (
        pair_variances - variances[row_idx] - variances[col_idx]
    ) / (2 * n * n)
    covariance[col_idx, row_idx] = covariance[row_idx, col_idx]
    return covariance


def _sum_batch_statistics(
    vectors: DataFrame,
    compute_stats: Callable[[pa.Array], np.ndarray],
    exact: bool = True,
) -> list:
    """Sum ``compute_stats`` element-wise over all batches, per partition and then globally."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, object if exact else float)
        for batch in batches:
            batch_stats = compute_stats(batch["embedding"]).astype(totals.dtype)
            shorter, totals = sorted([batch_stats, totals], key=len)
            totals[: len(shorter)] += shorter
        values = _to_decimal_array(totals) if exact else totals
        yield pa.record_batch({"place": np.arange(len(totals)), "total": values})

    schema = f"place long, total {'decimal(38)' if exact else 'double'}"
    totals_df = (
        vectors.select("embedding")
        .mapInArrow(sum_partition, schema)
        .groupBy("place")
        .sum("total")
    )
    totals = totals_df.toArrow().sort_by("place").column(1).to_pylist()
    return list(map(int, totals)) if exact else totals


def _resize_partitions(vectors: DataFrame, centroid: Centroid) -> DataFrame:
    """Coalesce partitions to limit shuffle size, as each task emits a sum per dimension pair."""
    rows_per_task = max(ENTRIES_PER_PAIR * len(centroid.nearest) // 2, BLOCK_ROWS)
    return vectors.coalesce(max(1, math.ceil(centroid.n / rows_per_task)))


def _to_padded_matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix of valid vectors, zero-padded to at least ``width``."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
    non_finite_indices = np.flatnonzero(~np.isfinite(entries))
    valid_mask[np.searchsorted(np.cumsum(lengths), non_finite_indices, "right")] = False
    entries = entries[np.repeat(valid_mask, lengths)]
    lengths = lengths[valid_mask]
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = entries
    return valid_mask, matrix


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _widen_if_overflow(values: np.ndarray, factor: int, num_terms: int) -> np.ndarray:
    """Cast to Python ints if summing ``num_terms`` squares of ``factor * value`` may overflow."""
    max_magnitude = factor * (int(np.abs(values).max(initial=0)) + 1)
    return values if max_magnitude**2 * num_terms < 2**63 else values.astype(object)


def _to_decimal_array(integers: np.ndarray) -> pa.Array:
    if integers.dtype == object:
        return pa.array(integers.tolist(), pa.decimal128(38))
    return pa.array(integers).cast(pa.decimal128(38))
