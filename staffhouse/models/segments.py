"""Workforce segmentation with k-means.

Good clustering needs many restarts, each of which would take many scans. Instead, one scan aggregates the points into
a bounded grid, the restarts run on the grid cells, and only the best result is refined on the full dataset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.operators.rows import filter_without_pushdown
from staffhouse.sources.scratch import materialize
from staffhouse.warehouse.facts import extract_facts

_MEASURES = ("idade_anos", "tempo_empresa_anos", "salario", "percentual_ultimo_aumento")
_FEATURES = (
    "double(idade_anos)",
    "double(tempo_empresa_anos)",
    "ln(salario)",
    "double(percentual_ultimo_aumento)",
)

# Cells are half a standard deviation wide near the mean and wider in the tails, with at most 21 per axis.
_GRID_CELL_SQL = "least(greatest(round(2 * asinh({axis})), -10), 10)"


def segment_workforce(
    facts: DataFrame, num_segments: int = 5, num_restarts: int = 30, seed: int = 0
) -> DataFrame:
    """Assign each fact a `segment` by clustering on standardized age, tenure, log salary and raise.

    Only facts with a positive salary and non-null tenure and raise are included.
    """
    is_complete = F.expr(
        "salario > 0 AND tempo_empresa_anos IS NOT NULL AND percentual_ultimo_aumento IS NOT NULL"
    )
    df = materialize(
        filter_without_pushdown(facts.select("emp_id", *_MEASURES), is_complete)
    )
    stats = df.agg(
        *[
            F.expr(f"array(avg({feature}), stddev_pop({feature}))")
            for feature in _FEATURES
        ]
    ).first()
    if stats[0][0] is None:
        return df.withColumn("segment", F.lit(0))
    z_scores = {
        f"z{i}": F.expr(
            f"({feature} - {mean!r}D) / {stddev!r}D" if stddev > 1e-12 else "0D"
        )
        for i, (feature, (mean, stddev)) in enumerate(zip(_FEATURES, stats))
    }
    points = df.withColumns(z_scores)
    cells = points.groupBy(
        *[F.expr(_GRID_CELL_SQL.format(axis=col)) for col in z_scores]
    ).agg(F.count("*"), *map(F.avg, z_scores))
    cell_stats = np.array(sorted(cells.collect()))[:, len(z_scores) :]
    rng = np.random.default_rng(seed)
    runs = [
        _cluster_cells(cell_stats[:, 1:], cell_stats[:, 0], num_segments, rng)
        for _ in range(num_restarts)
    ]
    centroids = _refine_centroids(
        points,
        list(z_scores),
        min(runs, key=lambda run: run[0])[1].tolist(),
        num_segments,
    )
    return _assign_segments(points, list(z_scores), centroids).select(
        *df.columns, "segment"
    )


def _cluster_cells(
    cells: np.ndarray, weights: np.ndarray, num_segments: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialization and return the cost and centroids."""

    def compute_sq_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (cells[:, [axis]] - centroids[:, axis]) ** 2
            for axis in range(cells.shape[1])
        )

    centroids, sample_weights = cells[:0], weights
    while len(centroids) < num_segments and sample_weights.sum() > 0:
        centroids = np.vstack(
            [
                centroids,
                cells[rng.choice(len(cells), p=sample_weights / sample_weights.sum())],
            ]
        )
        sample_weights = weights * compute_sq_distances(centroids).min(axis=1)
    cost = np.inf
    while True:
        sq_distances = compute_sq_distances(centroids)
        prev_cost = cost
        cost = weights @ sq_distances.min(axis=1)
        if cost >= prev_cost * (1 - 1e-4):
            return cost, centroids
        labels = sq_distances.argmin(axis=1)
        centroids = np.array(
            [
                np.average(cells[labels == k], 0, weights[labels == k])
                for k in np.unique(labels)
            ]
        )


def _refine_centroids(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: list,
    num_segments: int,
    max_iter: int = 1000,
) -> list:
    """Run Lloyd's algorithm on all points until fewer than 0.5% of them would change segment.

    `centroids` are the means of the segments assigned by `prev_centroids`, so one scan both checks convergence and
    computes the next update. A missing segment is initialized at the point farthest from its nearest centroid.
    """
    prev_centroids = None
    for _ in range(max_iter):
        assigned = _assign_segments(points, feature_cols, centroids)
        moved = F.col("segment") != _nearest_centroid(
            _squared_distances(feature_cols, prev_centroids or centroids)
        )
        summary = assigned.groupBy("segment").agg(
            F.count("*").alias("size"),
            F.count_if(moved).alias("moved"),
            F.array(*map(F.avg, feature_cols)).alias("mean"),
        )
        stats = sorted(summary.collect())
        if prev_centroids and sum(row.moved for row in stats) < 0.005 * sum(
            row.size for row in stats
        ):
            return prev_centroids
        means = [row.mean for row in stats]
        prev_centroids = centroids if len(means) == len(centroids) else None
        if len(means) < num_segments:
            farthest = _assign_segments(points, feature_cols, means).agg(
                F.max(F.struct("distance", F.array(*feature_cols)))
            )
            distance, farthest_point = farthest.first()[0]
            if distance > 1e-20:
                prev_centroids = None
                means = [*means, farthest_point]
        centroids = means
    raise ArithmeticError(f"The segments did not settle in {max_iter} scans.")


def _squared_distances(feature_cols: Sequence[str], centroids: list) -> Column:
    def build_distance_sql(centroid: list) -> str:
        return " + ".join(
            f"({col} - {coord!r}D) * ({col} - {coord!r}D)"
            for col, coord in zip(feature_cols, centroid)
        )

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _assign_segments(
    points: DataFrame, feature_cols: Sequence[str], centroids: list
) -> DataFrame:
    distances = _squared_distances(feature_cols, centroids)
    return points.withColumns(
        {"segment": _nearest_centroid(distances), "distance": F.array_min(distances)}
    )


def workforce_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the current workforce into five segments by age, tenure, pay and last raise."""
    return segment_workforce(extract_facts(spark, folder))
