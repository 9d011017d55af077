"""Linear price models and least-squares fitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from rooftree.models.features import filter_usable_rows
from rooftree.models.moments import (
    to_design_matrix,
    upper_triangle_indices,
    build_symmetric_matrix,
)
from rooftree.schema import LABEL


@dataclass(frozen=True)
class LinearFit:
    """The ``intercept`` and feature weights in the columns' original units; null if undetermined."""

    weights: dict[str, float | None]
    n_rows: int
    converged: bool
    n_iterations: int = 1
    mean_loss: float | None = None

    def prediction(self) -> Column:
        """Return an expression that predicts the price from the feature columns."""
        intercept, *coefficients = (
            (name, lit(weight).cast("double")) for name, weight in self.weights.items()
        )
        return sum((col(name) * weight for name, weight in coefficients), intercept[1])


def named_weights(
    features: Sequence[str], weights: Sequence[float] | None
) -> dict[str, float | None]:
    """Map the intercept and feature names to their weights, or all to null if ``weights`` is ``None``."""
    terms = ["intercept", *features]
    return (
        dict.fromkeys(terms)
        if weights is None
        else dict(zip(terms, map(float, weights)))
    )


def fit_least_squares(
    rows: DataFrame,
    features: Sequence[str],
    label: str = LABEL,
    unique_only: bool = True,
) -> LinearFit:
    """Fit ordinary least squares on integer columns in one pass, using exact arithmetic.

    The result is independent of row order and, unlike in MLlib, collinearity is always detected. The solution is
    then not unique: all weights are null if ``unique_only`` is set; otherwise one valid solution is returned.
    """
    columns = [*features, label]
    moments = _exact_moments(filter_usable_rows(rows, columns), columns)
    n_rows = int(moments[0, 0])
    weights, is_unique = _solve_exactly(moments)
    is_solved = is_unique if unique_only else n_rows > 0
    return LinearFit(
        named_weights(features, weights if is_solved else None),
        n_rows,
        converged=is_solved,
    )


def _solve_exactly(augmented: np.ndarray) -> tuple[np.ndarray, bool]:
    """Solve the normal equations by Gauss-Jordan elimination on fractions; return a solution and whether it is unique."""
    is_unique = True
    for i in range(len(augmented)):
        # In a Gram matrix a zero pivot implies a zero row: the column is redundant and gets weight 0.
        if augmented[i, i] == 0:
            is_unique = False
            continue
        pivot_row = augmented[i] / augmented[i, i]
        augmented = augmented - np.outer(augmented[:, i], pivot_row)
        augmented[i] = pivot_row
    return augmented[:, -1], is_unique


def _exact_moments(rows: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the Gram matrix of the intercept and the integer columns as fractions, omitting the last row.

    Doubles sum integers exactly up to 2**53 and are much faster than decimals. Rows are therefore
    summed in blocks as doubles first, falling back to decimals only if precision could be lost.
    """
    size = len(columns) + 1
    index_pairs = upper_triangle_indices(size)[:-1]
    blocked_df = rows.withColumn("block", shiftright(monotonically_increasing_id(), 16))
    for data_type in ("double", "decimal(19,0)"):
        design_matrix = to_design_matrix(
            blocked_df, [col(name) for name in columns], data_type, "block"
        )
        block_stats = design_matrix.groupBy("block").agg(
            *(expr(f"sum(x{i} * x{j}) as s{i}_{j}") for i, j in index_pairs),
            *(expr(f"double(max(abs(x{i}))) as top{i}") for i in range(size)),
        )
        upper_bound_expr = f"max(s0_0 * greatest({', '.join(f'top{i} * top{j}' for i, j in index_pairs)}))"
        integer_type = "bigint" if data_type == "double" else "decimal(38,0)"
        sum_exprs = (
            f"sum(try_cast(s{i}_{j} as {integer_type})::decimal(38,0))"
            for i, j in index_pairs
        )
        upper_bound, *sums = block_stats.selectExpr(
            upper_bound_expr, *sum_exprs
        ).first()
        if (upper_bound or 0) < 2**53:
            break
    return build_symmetric_matrix(
        size, [Fraction(total or 0) for total in [*sums, None]], object
    )[:-1]
