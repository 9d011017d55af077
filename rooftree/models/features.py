"""Validation, filtering and aggregation of model training data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    sqrt,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from rooftree.errors import RejectedRowsError
from rooftree.functions.conditions import all_in_range, all_of
from rooftree.functions.numbers import is_finite
from rooftree.schema import FEATURES, LABEL, require_columns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScreeningResult:
    """The usable ``rows``, with the input row count ``n_rows`` and the dropped row count ``n_dropped``."""

    rows: DataFrame
    n_rows: int
    n_dropped: int


def is_usable(rows: DataFrame, columns: Sequence[str] = (*FEATURES, LABEL)) -> Column:
    """Return a predicate that is true when all the given columns hold finite numbers."""
    require_columns(rows, columns, "the model's input")
    schema = rows.schema
    return all_of(
        (
            isnotnull(name)
            if isinstance(schema[name].dataType, IntegralType)
            else is_finite(col(name))
        )
        for name in columns
    )


def filter_usable_rows(
    rows: DataFrame, columns: Sequence[str] = (*FEATURES, LABEL)
) -> DataFrame:
    """Keep rows that have a finite number in each of the given columns."""
    return rows.where(is_usable(rows, columns))


def filter_plausible_rows(rows: DataFrame) -> DataFrame:
    """Keep rows with a positive price and all features within their expected ranges."""
    return rows.where(all_in_range(FEATURES) & (col(LABEL) > 0))


def report_dropped_rows(n_dropped: int, n_rows: int, strict: bool) -> None:
    """Log the number of unusable rows. With ``strict``, raise ``RejectedRowsError`` instead if there are any."""
    message = f"{n_dropped} of {n_rows} rows lack a feature or the label"
    if strict and n_dropped:
        raise RejectedRowsError(message)
    log.info("%s, and are dropped", message)


def screen(
    rows: DataFrame, columns: Sequence[str] = (*FEATURES, LABEL), strict: bool = False
) -> ScreeningResult:
    """Drop unusable rows and report how many were dropped."""
    usable = is_usable(rows, columns)
    n_rows, n_dropped = rows.agg(count("*"), count_if(~usable)).first()
    report_dropped_rows(n_dropped, n_rows, strict)
    return ScreeningResult(rows.where(usable), n_rows, n_dropped)


def with_feature_vector(
    rows: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Add an unscaled ``features`` array and a ``label`` column, with all values cast to double."""
    vector = array(*(col(name).cast("double") for name in features))
    return rows.withColumns({"features": vector, "label": col(label).cast("double")})


def label_summary(label: Column) -> Column:
    """Aggregate the non-null labels into a struct of ``n_rows``, mean ``label`` and ``variance``."""
    return struct(
        count(label).alias("n_rows"),
        avg(label).alias("label"),
        var_pop(label).alias("variance"),
    )


def aggregate_by_features(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Group the usable rows by feature values and compute each group's ``label_summary`` fields.

    A model predicts one value for all rows in a feature group, so its squared error over the rows is the
    weighted squared error over the groups plus a constant. Training and evaluation can therefore run
    on the groups. The expected feature ranges allow about a million groups, regardless of row count.
    """
    group_keys = list(dict.fromkeys([*by, *features]))
    grouped = filter_usable_rows(rows, [*features, label]).groupBy(*group_keys)
    return grouped.agg(label_summary(col(label)).alias("cell")).select(
        *group_keys, "cell.*"
    )


def merge_feature_groups(
    *dfs: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Merge groups with identical features, recomputing the ``n_rows`` and ``label`` needed for training."""
    feature_groups = reduce(
        DataFrame.unionByName, (df.select(*features, "n_rows", "label") for df in dfs)
    )
    return feature_groups.groupBy(*features).agg(
        count_rows().alias("n_rows"), row_weighted_mean(col("label")).alias("label")
    )


def count_rows() -> Column:
    """Return an aggregate expression for the total row count across feature groups."""
    return zeroifnull(F.sum("n_rows"))


def row_weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of a per-group value, weighted by row count."""
    return try_divide(F.sum(value * col("n_rows")), F.sum("n_rows"))


def row_weighted_rmse(prediction: Column) -> Column:
    """Return an aggregate expression for the row-level RMSE across feature groups."""
    bias = prediction - col("label")
    return sqrt(row_weighted_mean(bias * bias + col("variance")))


def with_mean_label(feature_groups: DataFrame, output_col: str) -> DataFrame:
    """Add the overall row-weighted mean label. Its RMSE as a prediction equals the label standard deviation."""
    return feature_groups.withColumn(
        output_col, feature_groups.agg(row_weighted_mean(col("label"))).scalar()
    )


def compute_label_stddev(feature_groups: DataFrame) -> float | None:
    """Compute the population standard deviation of the label over all rows in the feature groups."""
    return (
        with_mean_label(feature_groups, "mean")
        .agg(row_weighted_rmse(col("mean")))
        .first()[0]
    )
