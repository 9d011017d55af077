"""Per-location price premiums, fitted jointly with the weights shared by all locations."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull

from rooftree.models.features import filter_usable_rows
from rooftree.models.linear import LinearFit, named_weights
from rooftree.models.moments import (
    to_design_matrix,
    upper_triangle_indices,
    solve_symmetric,
    build_symmetric_matrix,
)
from rooftree.operators.enrich import join_dimension
from rooftree.schema import LABEL
from rooftree.sources.scratch import materialize

log = logging.getLogger(__name__)


def fit_group_premiums(
    rows: DataFrame,
    group_col: str,
    features: Sequence[str],
    penalty: float,
    label: str = LABEL,
) -> tuple[LinearFit, DataFrame]:
    """Fit least squares with one additive premium per group, applying an L2 penalty to the premiums only.

    Given the shared weights, a group's premium is its sum of residuals divided by ``n_rows + penalty``.
    Substituting this leaves a small system in the shared weights alone, so one pass solves the
    problem directly for any number of groups, without collecting the premiums to the driver.

    Returns the shared fit and a DataFrame with ``n_rows`` and ``premium`` for each group.
    """
    columns = [*features, label]
    size = len(columns) + 1
    usable_df = filter_usable_rows(rows, columns).where(isnotnull(group_col))
    design_matrix = to_design_matrix(
        usable_df, [col(name) for name in columns], "double", group_col
    )
    sum_exprs = (
        expr(f"sum(x{i} * x{j}) as s{i}_{j}") for i, j in upper_triangle_indices(size)
    )
    group_sums = materialize(
        design_matrix.groupBy(group_col).agg(count("*").alias("n_rows"), *sum_exprs),
        "sums",
    ).rows
    group_sums = group_sums.withColumn("shrink", 1 / (col("n_rows") + float(penalty)))

    reduced_exprs = (
        f"sum(s{i}_{j} - s0_{i} * s0_{j} * shrink)"
        for i, j in upper_triangle_indices(size)
    )
    n_rows, *totals = group_sums.selectExpr("sum(n_rows)", *reduced_exprs).first()
    moments = build_symmetric_matrix(size, [total or 0 for total in totals])
    matrix, rhs = moments[:-1, :-1], moments[:-1, -1]
    weights = solve_symmetric(matrix, rhs)
    converged = bool(n_rows) and bool(np.allclose(matrix @ weights, rhs, rtol=1e-6))
    fit = LinearFit(
        named_weights(features, weights if n_rows else None), n_rows or 0, converged
    )
    log.info(
        "premiums by %s: shared weights %s, converged: %s",
        group_col,
        fit.weights,
        converged,
    )

    fitted_sum_expr = " + ".join(
        f"{weight:.17e} * s0_{i}" for i, weight in enumerate(weights)
    )
    premium = expr(f"(s0_{size - 1} - ({fitted_sum_expr})) * shrink")
    return fit, group_sums.select(group_col, "n_rows", premium.alias("premium"))


def with_premium_prediction(
    rows: DataFrame, fit: LinearFit, premiums: DataFrame, group_col: str
) -> DataFrame:
    """Add ``premium`` and ``prediction`` columns using a model from ``fit_group_premiums``.

    Null or unseen groups get a premium of 0, which is the mean premium across all groups.
    """
    joined_df = (
        join_dimension(rows, premiums.select(group_col, "premium"), [group_col])
        .drop("found")
        .fillna(0, ["premium"])
    )
    return joined_df.withColumn("prediction", fit.prediction() + col("premium"))
