"""Market segments: k-means on houses' size, rooms, bathrooms and age."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    expr,
    get,
)

from rooftree.config import DEFAULT_SEED
from rooftree.functions.conditions import all_in_range
from rooftree.schema import DOMAINS, FEATURES
from rooftree.sources.scratch import checkpoint_rows

log = logging.getLogger(__name__)

# The fit has converged when every centre is within this distance of its cluster's mean.
CONVERGENCE_TOLERANCE = 0.002

# SQL expressions that min-max scale each feature's expected range to [0, 1].
_SCALED_FEATURE_EXPRS = [
    f"(`{name}` - {DOMAINS[name].low}) / {DOMAINS[name].high - DOMAINS[name].low}"
    for name in FEATURES
]


@dataclass(frozen=True)
class Segments:
    """Cluster centres in scaled feature space, one per row, with the iteration count and convergence status."""

    centres: np.ndarray
    n_iterations: int
    settled: bool

    def assign(self, houses: DataFrame) -> DataFrame:
        """Return the houses whose features are in range, with their nearest ``segment`` and its ``centre``."""
        centres_sql = ", ".join(
            f"array({', '.join(f'{x:.17e}' for x in centre)})"
            for centre in self.centres
        )
        centres = expr(f"array({centres_sql})").cast("array<array<double>>")
        assigned = _with_nearest_segment(
            houses.where(all_in_range(FEATURES)), self.centres
        )
        return assigned.select(
            *houses.columns, "segment", get(centres, "segment").alias("centre")
        )


def _scaled_features() -> Column:
    return expr(f"array({', '.join(_SCALED_FEATURE_EXPRS)})")


def _with_nearest_segment(houses: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest ``segment`` and the ``squared_distance`` to it. Ties go to the lowest index."""
    distance_exprs = (
        " + ".join(
            f"pow({feature} - {value:.17e}, 2)"
            for feature, value in zip(_SCALED_FEATURE_EXPRS, centre)
        )
        for centre in centres
    )
    return (
        houses.withColumn(
            "_squares",
            expr(f"array({', '.join(distance_exprs)})").cast("array<double>"),
        )
        .withColumn("squared_distance", array_min("_squares"))
        .withColumn(
            "segment",
            array_position("_squares", col("squared_distance")).cast("int") - 1,
        )
    )


def fit_segments(
    houses: DataFrame,
    n_segments: int = 8,
    seed: int = DEFAULT_SEED,
    max_iterations: int = 100,
) -> Segments:
    """Fit ``n_segments`` non-empty clusters, or fewer if there are not enough distinct points.

    The input is scanned once and aggregated into distinct points weighted by row count. The feature
    ranges bound the number of points, so the cost of an iteration does not grow with the table.
    """
    weighted = (
        houses.where(all_in_range(FEATURES))
        .groupBy(*FEATURES)
        .agg(count("*").alias("weight"))
    )
    points = checkpoint_rows(weighted.sortWithinPartitions(*FEATURES))
    if points.count() <= n_segments:
        centres = sorted(row[0] for row in points.select(_scaled_features()).collect())
        segments = Segments(np.array(centres), 0, settled=True)
    else:
        kmeans = KMeans(
            k=n_segments,
            weightCol="weight",
            maxIter=max_iterations,
            tol=CONVERGENCE_TOLERANCE,
            seed=seed,
        )
        model = kmeans.fit(
            points.withColumn("features", array_to_vector(_scaled_features()))
        )
        initial = Segments(
            np.array(model.clusterCenters()), model.summary.numIter, settled=False
        )
        segments = _ensure_convergence(points, initial, n_segments, max_iterations)
    log.info(
        "segments: %d iterations, settled: %s", segments.n_iterations, segments.settled
    )
    return segments


def _ensure_convergence(
    points: DataFrame, initial: Segments, n_segments: int, max_iterations: int
) -> Segments:
    """Check that the centres have converged and no cluster is empty, which MLlib does not guarantee.

    Otherwise keep iterating, reseeding each empty cluster at the point furthest from its assigned centre.
    """
    mean = array(
        *(
            expr(f"sum({feature} * weight) / sum(weight)")
            for feature in _SCALED_FEATURE_EXPRS
        )
    )
    centres = initial.centres
    n_iterations = initial.n_iterations
    while True:
        assigned = _with_nearest_segment(points, centres)
        means = np.array(
            [
                centre
                for _, centre in sorted(assigned.groupBy("segment").agg(mean).collect())
            ]
        )
        has_all_segments = len(means) == n_segments
        converged = (
            has_all_segments
            and np.linalg.norm(means - centres, axis=1).max() <= CONVERGENCE_TOLERANCE
        )
        if converged or n_iterations >= max_iterations:
            return Segments(centres, n_iterations, bool(converged))
        if not has_all_segments:
            furthest = (
                assigned.orderBy(desc("squared_distance"), *FEATURES)
                .select(_scaled_features())
                .first()
            )
            means = np.vstack([means, furthest[0]])
        centres, n_iterations = means, n_iterations + 1
