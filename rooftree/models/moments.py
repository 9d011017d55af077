"""Helpers for Gram matrices (sums of column products), which all linear models here are fitted from.

Spark computes the sums with standard aggregations. Only those few dozen values are collected to solve on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


def to_design_matrix(
    rows: DataFrame, columns: Sequence[Column], data_type: str, *passthrough_cols: str
) -> DataFrame:
    """Build a design matrix with the constant 1 as ``x0`` and the given columns as ``x1``, ``x2`` and so on."""
    terms = (
        column.cast(data_type).alias(f"x{i}")
        for i, column in enumerate([lit(1), *columns])
    )
    return rows.select(*passthrough_cols, *terms)


def upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    """Return the indices of a square matrix's upper triangle in row-major order."""
    return list(combinations_with_replacement(range(size), 2))


def build_symmetric_matrix(
    size: int, upper_triangle: Sequence, dtype: type = float
) -> np.ndarray:
    """Build a symmetric matrix from values given in ``upper_triangle_indices`` order."""
    matrix = np.zeros((size, size), dtype)
    for (i, j), value in zip(upper_triangle_indices(size), upper_triangle, strict=True):
        matrix[i, j] = matrix[j, i] = value
    return matrix


def solve_symmetric(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a symmetric linear system that may be singular and whose columns differ in scale."""
    scale = np.sqrt(np.where(np.diag(matrix) > 0, np.diag(matrix), 1))
    return (
        np.linalg.lstsq(matrix / np.outer(scale, scale), rhs / scale, rcond=1e-14)[0]
        / scale
    )
