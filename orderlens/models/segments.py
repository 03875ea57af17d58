"""Cluster products into four segments by sales and margin using k-means."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    ln,
    stddev_pop,
    struct,
    when,
)

from orderlens.functions.money import ratio, total_profit, total_sales
from orderlens.scratch import Scratch

_NUM_SEGMENTS = 4
# Warm-start grid resolution in cells per standard deviation. The grid extends to eight deviations.
_GRID_STEPS = 16
_GRID_EDGE = 8 * _GRID_STEPS
_WARM_START_ITERATIONS = 1000


def cluster_products(
    lines: DataFrame, tolerance: float = 0.002, max_passes: int = 1000
) -> DataFrame:
    """Return ``log_sales``, ``margin`` and ``cluster_no`` for each product.

    Only products with positive sales and a non-null profit are included.

    Clusters are initialised from the quadrants of the two standardised features and only improve
    from there, so no random seed is needed. K-means first runs on a grid of at most 257 x 257
    weighted cells, which saves most passes over the data. It then runs on the products until the
    fraction that would change cluster is at most ``tolerance``. Raises ``ArithmeticError`` if it
    does not converge within ``max_passes``.
    """
    features = Scratch(lines.sparkSession).keep(_build_features(lines))
    points = _standardise_features(features)
    centroids = _run_kmeans(points, _init_centroids(points), tolerance, max_passes)
    cluster_no = (_assign_cluster(centroids) + 1).alias("cluster_no")
    return points.select("product_id", "log_sales", "margin", cluster_no)


def _build_features(lines: DataFrame) -> DataFrame:
    sales = col("total_sales")
    profit = col("total_profit")
    return (
        lines.groupBy("product_id")
        .agg(total_sales(), total_profit())
        .filter((sales > 0) & profit.isNotNull())
        .select(
            "product_id",
            ln(sales).alias("log_sales"),
            _clamp(ratio(profit, sales), 1.0).alias("margin"),
        )
    )


def _standardise_features(features: DataFrame) -> DataFrame:
    """Add the z-scores of the features as ``x`` and ``y``. A constant feature becomes 0."""

    def mean_and_stddev(feature: str) -> Column:
        has_variance = F.min(feature) < F.max(feature)
        return array(avg(feature), when(has_variance, stddev_pop(feature)))

    def z_score(feature: str, mean: float, stddev: float | None) -> Column:
        return (col(feature) - mean) / stddev if stddev else lit(0.0)

    x_stats, y_stats = features.agg(
        mean_and_stddev("log_sales"), mean_and_stddev("margin")
    ).first()
    return features.withColumns(
        {"x": z_score("log_sales", *x_stats), "y": z_score("margin", *y_stats)}
    )


def _init_centroids(points: DataFrame) -> np.ndarray:
    """Compute initial centroids with Lloyd's algorithm on the grid. No cell spans two quadrants."""
    cell_keys = [_clamp(ceil(col(axis) * _GRID_STEPS), _GRID_EDGE) for axis in "xy"]
    cells = _compute_group_means(points, cell_keys)
    if not len(cells):
        return np.zeros((1, 2))
    labels = 2 * (cells[:, 0] > 0) + (cells[:, 1] > 0)
    weights, means = cells[:, 2], cells[:, 3:]
    for _ in range(_WARM_START_ITERATIONS):
        centroids = _compute_centroids(labels, weights, means)
        new_labels = ((means[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return centroids


def _run_kmeans(
    points: DataFrame, centroids: np.ndarray, tolerance: float, max_passes: int
) -> np.ndarray:
    """Run Lloyd's algorithm on the products. Each pass also counts the reassigned products."""
    prev_centroids = None
    for _ in range(max_passes):
        prev_cluster = (
            lit(-1) if prev_centroids is None else _assign_cluster(prev_centroids)
        )
        groups = _compute_group_means(
            points, [prev_cluster, _assign_cluster(centroids)]
        )
        if not len(groups):
            return centroids
        prev_labels, labels, weights = groups[:, :3].T
        means = _compute_centroids(labels, weights, groups[:, 3:])
        if (
            len(means) < _NUM_SEGMENTS
            and (outlier := _find_farthest_point(points, centroids)) is not None
        ):
            prev_centroids = None
            centroids = np.vstack([centroids[np.unique(labels).astype(int)], outlier])
        elif weights[prev_labels != labels].sum() <= tolerance * weights.sum() and len(
            set(prev_labels)
        ) == len(means):
            return prev_centroids
        else:
            prev_centroids, centroids = centroids, means
    raise ArithmeticError(
        f"Product segments were still moving after {max_passes} passes."
    )


def _compute_group_means(points: DataFrame, keys: list[Column]) -> np.ndarray:
    """Collect the keys, count, mean x and mean y of each group. Keys must be low-cardinality."""
    aliased_keys = [key.alias(f"key_{i}") for i, key in enumerate(keys)]
    groups = points.groupBy(*aliased_keys).agg(count("*"), avg("x"), avg("y"))
    return np.array(sorted(groups.collect()), dtype=float)


def _compute_centroids(
    labels: np.ndarray, weights: np.ndarray, means: np.ndarray
) -> np.ndarray:
    masks = [labels == label for label in np.unique(labels)]
    return np.array(
        [np.average(means[mask], axis=0, weights=weights[mask]) for mask in masks]
    )


def _find_farthest_point(
    points: DataFrame, centroids: np.ndarray
) -> list[float] | None:
    """Return the point to seed an empty cluster with, or None if all points lie on a centroid."""
    distance = array_min(_squared_distances(centroids))
    farthest = points.agg(F.max(struct(distance.alias("distance"), "x", "y"))).first()[
        0
    ]
    return [farthest.x, farthest.y] if farthest.distance > 1e-24 else None


def _squared_distances(centroids: np.ndarray) -> Column:
    offsets = [(col("x") - x, col("y") - y) for x, y in centroids.tolist()]
    return array(*(dx * dx + dy * dy for dx, dy in offsets))


def _assign_cluster(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _clamp(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))
