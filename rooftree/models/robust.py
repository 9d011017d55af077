"""A linear price model that is robust to outliers such as data entry errors."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, percentile_approx

from rooftree.models.features import filter_usable_rows
from rooftree.models.linear import LinearFit, named_weights
from rooftree.models.moments import (
    to_design_matrix,
    upper_triangle_indices,
    solve_symmetric,
    build_symmetric_matrix,
)
from rooftree.schema import LABEL
from rooftree.sources.scratch import cached

log = logging.getLogger(__name__)

# A fit has converged when the expected improvement is at most this fraction of its loss.
TOLERANCE = 1e-7


def fit_huber_regression(
    df: DataFrame,
    features: Sequence[str],
    threshold: float,
    label: str = LABEL,
    max_iterations: int = 200,
) -> LinearFit:
    """Minimise the mean Huber loss, which is quadratic up to ``threshold`` and linear beyond.

    MLlib's Huber regression also estimates a scale parameter, so its objective differs. This solver
    takes damped Newton steps. Each costs one aggregation, and a fit typically needs about six.
    """
    columns = [*features, label]
    with cached(filter_usable_rows(df, columns).select(*columns)) as usable:
        medians = (
            percentile_approx(col(name).cast("double"), 0.5, 100) for name in columns
        )
        n_rows, *offsets = usable.agg(count("*"), *medians).first()
        if not n_rows:
            return LinearFit(
                named_weights(features, None), 0, converged=False, n_iterations=0
            )
        # Centring on the medians keeps the sums well conditioned, even with extreme outliers.
        design = to_design_matrix(
            usable,
            [col(name) - offset for name, offset in zip(columns, offsets)],
            "double",
        )
        best, n_iterations = _minimise_huber_loss(
            design, n_rows, threshold, max_iterations
        )

    slopes = best.weights[1:]
    intercept = best.weights[0] + offsets[-1] - slopes @ offsets[:-1]
    converged = best.expected_gain() <= TOLERANCE * max(best.loss, TOLERANCE * n_rows)
    log.info("robust fit: %d iterations, converged: %s", n_iterations, converged)
    return LinearFit(
        named_weights(features, [intercept, *slopes]),
        n_rows,
        converged,
        n_iterations,
        best.loss / n_rows,
    )


@dataclass(frozen=True)
class _HuberState:
    """The Huber loss, negative gradient (``descent``) and Hessian at the given weights.

    ``near`` is the exact Hessian, which comes from the rows within the threshold. Adding the outlier term
    ``far`` gives the Hessian of iteratively reweighted least squares (IRLS), whose steps are small but stable.
    """

    weights: np.ndarray
    loss: float
    descent: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        return solve_symmetric(self.near + damping * self.far, self.descent)

    def expected_gain(self) -> float:
        """Estimate the loss reduction from a full Newton step."""
        return float(self.descent @ self.step(1e-6)) / 2


def _minimise_huber_loss(
    design: DataFrame, n_rows: int, threshold: float, max_iterations: int
) -> tuple[_HuberState, int]:
    """Minimise the loss starting from zero weights, and return the best state and the iteration count."""

    def has_converged(state: _HuberState) -> bool:
        # Clip the loss: one extreme price can inflate it until every improvement looks negligible.
        loss_scale = np.clip(
            state.loss, TOLERANCE * n_rows, threshold * threshold * float(n_rows)
        )
        return state.expected_gain() <= TOLERANCE * loss_scale

    best = _evaluate_huber_loss(design, np.zeros(len(design.columns) - 1), threshold)
    damping, n_iterations = 1.0, 1
    while not has_converged(best) and n_iterations < max_iterations:
        step = best.step(damping)
        candidate = _evaluate_huber_loss(design, best.weights + step, threshold)
        n_iterations += 1
        # By convexity, a negative slope at the end of the step means the loss decreased, even if rounding hides it.
        if candidate.loss < best.loss or candidate.descent @ step > 0:
            best, damping = candidate, damping / 2
        elif damping < 1:
            damping = min(1.0, damping * 4)
        else:
            break
    return best, n_iterations


def _evaluate_huber_loss(
    design: DataFrame, weights: np.ndarray, threshold: float
) -> _HuberState:
    """Compute the loss and its derivatives in one pass.

    ``trust`` is a row's IRLS weight: 1 within the threshold, decreasing beyond it.
    """
    n_weights = len(weights)
    prediction = " + ".join(f"{weight:.17e} * x{i}" for i, weight in enumerate(weights))
    residuals = design.selectExpr(
        "*", f"x{n_weights} - ({prediction}) as r"
    ).selectExpr("*", f"{threshold:.17e} / greatest(abs(r), {threshold:.17e}) as trust")
    descent_sql = ", ".join(f"sum(trust * r * x{i})" for i in range(n_weights))
    hessian_sql = ", ".join(
        f"sum(trust * x{i} * x{j})" for i, j in upper_triangle_indices(n_weights)
    )
    partial_sums = (
        residuals.groupBy((col("trust") < 1).alias("is_far"))
        .agg(
            expr("sum(trust * r * r * (1 - trust / 2)) as loss"),
            expr(f"array({descent_sql}) as descent"),
            expr(f"array({hessian_sql}) as curvature"),
        )
        .collect()
    )
    hessians = {
        row.is_far: build_symmetric_matrix(n_weights, row.curvature)
        for row in partial_sums
    }
    zero_matrix = np.zeros((n_weights, n_weights))
    return _HuberState(
        weights,
        loss=sum(row.loss for row in partial_sums),
        descent=np.sum([row.descent for row in partial_sums], axis=0),
        near=hessians.get(False, zero_matrix),
        far=hessians.get(True, zero_matrix),
    )
