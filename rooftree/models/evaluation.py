"""Evaluation of price models on held-out data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from itertools import pairwise
from statistics import fmean
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, when, zeroifnull

from rooftree.models.features import (
    ScreeningResult,
    report_dropped_rows,
    aggregate_by_features,
    count_rows,
    is_usable,
    compute_label_stddev,
    label_summary,
    row_weighted_mean,
    filter_plausible_rows,
    merge_feature_groups,
    row_weighted_rmse,
    screen,
    filter_usable_rows,
    with_mean_label,
)
from rooftree.models.linear import fit_least_squares
from rooftree.models.price_model import (
    ForestConfig,
    PriceModel,
    fit_forest,
    build_training_set,
)
from rooftree.operators.joins import join_many_to_one
from rooftree.operators.merge import (
    get_batch_numbers,
    get_distinct_keys,
    is_retained_after_batch,
    compute_row_validity_ranges,
)
from rooftree.operators.ordering import exact_quantile
from rooftree.operators.splits import (
    TRAIN_TEST_FRACTIONS,
    assign_fold_by_key,
    materialize_random_split,
    with_random_split,
)
from rooftree.schema import FEATURES, LABEL, LISTING_COLUMNS
from rooftree.sources.reports import create_report_df
from rooftree.sources.scratch import checkpoint_rows

# Each fit is a sequence of short Spark jobs, so run several concurrently to keep the cores busy.
PARALLEL_FITS = 4

INTERVAL_SPLITS = {"train": 0.6, "calibrate": 0.2, "test": 0.2}

Item = TypeVar("Item")
Result = TypeVar("Result")


def _run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class HoldoutEvaluation:
    """A forest trained on a random 60% of the usable rows, with its metrics on the remaining rows.

    ``tested`` has one actual test record per feature combination in the test split, with its
    ``prediction`` and the ``n_rows`` and ``mean_price`` of all test records with those features.
    """

    model: PriceModel
    tested: DataFrame
    n_dropped: int
    n_train: int
    n_test: int
    price_sd: float | None
    rmse: float | None


def train_and_test(
    rows: DataFrame, forest: ForestConfig = ForestConfig(), strict: bool = False
) -> HoldoutEvaluation:
    """Split the data, train a forest and evaluate it, using a single pass over the input.

    Unusable rows are dropped and counted; with ``strict`` they raise ``RejectedRowsError``.
    """
    usable = is_usable(rows)
    split_df = with_random_split(rows, seed=forest.seed).select(
        *(when(usable, col(name)).alias(name) for name in (*FEATURES, LABEL)), "side"
    )
    # The split is not a grouping key, so a row goes to the same task even if a retry changes its split,
    # and is counted exactly once.
    split_summaries = (
        label_summary(when(col("side") == split, col(LABEL))).alias(split)
        for split in TRAIN_TEST_FRACTIONS
    )
    test_price = F.max(when(col("side") == "test", col(LABEL))).alias(LABEL)
    grouped_df = split_df.groupBy(*FEATURES).agg(
        count("*").alias("n_read"), test_price, *split_summaries
    )
    feature_groups = checkpoint_rows(grouped_df)
    train_df, test_df = (
        feature_groups.select(*FEATURES, LABEL, f"{split}.*").where("n_rows > 0")
        for split in TRAIN_TEST_FRACTIONS
    )

    counts = (
        zeroifnull(F.sum(name)) for name in ("n_read", "train.n_rows", "test.n_rows")
    )
    n_read, n_train, n_test = feature_groups.agg(*counts).first()
    n_dropped = n_read - n_train - n_test
    report_dropped_rows(n_dropped, n_read, strict)

    model = build_training_set(train_df).fit(forest.estimator())
    scored_df = model.score(test_df)
    rmse = scored_df.agg(row_weighted_rmse(col("prediction"))).first()[0]
    predictions = scored_df.select(
        *FEATURES, LABEL, "prediction", "n_rows", col("label").alias("mean_price")
    )
    return HoldoutEvaluation(
        model,
        predictions,
        n_dropped,
        n_train,
        n_test,
        compute_label_stddev(train_df.union(test_df)),
        rmse,
    )


def holdout_predictions(
    rows: DataFrame, forest: ForestConfig = ForestConfig(), strict: bool = False
) -> ScreeningResult:
    """Return every usable row with its split (``side``) and the ``prediction`` of a forest fitted on the training split."""
    screened = screen(materialize_random_split(rows, seed=forest.seed), strict=strict)
    model = fit_forest(screened.rows.where(col("side") == "train"), forest)
    return replace(screened, rows=model.score(screened.rows))


def with_prediction_intervals(
    rows: DataFrame, forest: ForestConfig = ForestConfig(), coverage_percent: int = 90
) -> DataFrame:
    """Return the usable rows with a prediction and a ``margin`` that covers ``coverage_percent`` of actual prices.

    Uses split conformal prediction: the margin is an exact quantile of the absolute errors on a
    held-out calibration set. Test rows affect neither the model nor the margin.
    """
    split_df = materialize_random_split(
        filter_usable_rows(rows), INTERVAL_SPLITS, forest.seed
    )
    scored_df = fit_forest(split_df.where(col("side") == "train"), forest).score(
        split_df
    )
    abs_error = F.abs(col(LABEL) - col("prediction"))
    margin = exact_quantile(
        scored_df.where(col("side") == "calibrate"), abs_error, coverage_percent, 100
    )
    return scored_df.withColumn("margin", lit(margin).cast("double")).withColumn(
        "covered", abs_error <= col("margin")
    )


def evaluate_by_group(model: PriceModel, rows: DataFrame, group_col: str) -> DataFrame:
    """Compute the row count, mean price, mean prediction and ``rmse`` for each group of usable rows."""
    prediction = col("prediction")
    return (
        model.score(aggregate_by_features(rows, model.features, by=[group_col]))
        .groupBy(group_col)
        .agg(
            count_rows().alias("n_rows"),
            row_weighted_mean(col("label")).alias("mean_price"),
            row_weighted_mean(prediction).alias("mean_prediction"),
            row_weighted_rmse(prediction).alias("rmse"),
        )
    )


@dataclass(frozen=True)
class CrossValidation:
    """One row of ``scores`` per configuration, and the best configuration refitted on all rows."""

    scores: DataFrame
    model: PriceModel


def cross_validate(
    rows: DataFrame, param_grid: Sequence[ForestConfig], n_folds: int = 3
) -> CrossValidation:
    """Compare forest configurations by mean validation RMSE, using folds grouped by house ID.

    The input is aggregated once into per-fold feature groups, which every fit and evaluation reuses. Ties
    are broken by fewer trees, then lower depth. Folds without training or test rows are skipped.
    """
    spark = rows.sparkSession
    feature_groups = checkpoint_rows(
        aggregate_by_features(
            rows.withColumn("fold", assign_fold_by_key("id", n_folds)), by=["fold"]
        )
    )

    def evaluate_fold(fold: int) -> Sequence[float | None]:
        training_set = build_training_set(feature_groups.where(col("fold") != fold))
        models = _run_in_parallel(
            spark, training_set.fit, [forest.estimator() for forest in param_grid]
        )
        test_df = feature_groups.where(col("fold") == fold)
        for i, model in enumerate(models):
            test_df = model.score(test_df, f"model_{i}")
        return test_df.agg(
            *(row_weighted_rmse(col(f"model_{i}")) for i in range(len(param_grid)))
        ).first()

    mean_rmse = {}
    for forest, fold_rmses in zip(
        param_grid, zip(*_run_in_parallel(spark, evaluate_fold, range(n_folds)))
    ):
        valid_rmses = [rmse for rmse in fold_rmses if rmse is not None]
        mean_rmse[forest] = fmean(valid_rmses) if valid_rmses else None
    best_config = min(
        param_grid,
        key=lambda forest: (mean_rmse[forest] or 0, forest.n_trees, forest.max_depth),
    )
    full_training_set = build_training_set(feature_groups)
    price_sd = compute_label_stddev(feature_groups)
    scores = [
        (
            forest.n_trees,
            forest.max_depth,
            full_training_set.n_rows,
            price_sd,
            mean_rmse[forest],
            forest == best_config,
        )
        for forest in param_grid
    ]
    schema = "n_trees int, max_depth int, n_rows bigint, price_sd double, rmse double, best boolean"
    return CrossValidation(
        create_report_df(spark, scores, schema),
        full_training_set.fit(best_config.estimator()),
    )


def compare_models(
    history: DataFrame, feed: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Compare the RMSE of a mean baseline, a linear model, a forest and boosted trees on unseen houses.

    All models are trained on the plausible history rows. They are evaluated in one pass on the plausible
    feed rows whose ID does not appear in the history.
    """
    estimators = {
        "forest": forest.estimator(),
        "boosted": GBTRegressor(
            maxIter=forest.n_trees,
            maxDepth=forest.max_depth,
            maxBins=forest.max_bins,
            seed=forest.seed,
        ),
    }
    train_df = filter_plausible_rows(history)
    training_set = build_training_set(aggregate_by_features(train_df))
    models = _run_in_parallel(
        history.sparkSession, training_set.fit, estimators.values()
    )

    candidates = (
        filter_plausible_rows(feed)
        .where(isnotnull("id"))
        .select("id", *FEATURES, LABEL)
    )
    unseen_df = join_many_to_one(
        candidates, get_distinct_keys(history, "id"), ["id"], "left_anti"
    )
    baselines = {
        "mean": train_df.agg(avg(LABEL)).scalar(),
        "linear": fit_least_squares(train_df, FEATURES, unique_only=False).prediction(),
    }
    test_df = aggregate_by_features(unseen_df).withColumns(baselines)
    for name, model in zip(estimators, models):
        test_df = model.score(test_df, name)
    model_names = [*baselines, *estimators]
    metrics = test_df.agg(
        count_rows().alias("n_test"),
        *(row_weighted_rmse(col(name)).alias(name) for name in model_names),
    )
    return metrics.unpivot("n_test", model_names, "model", "rmse").select(
        "model",
        lit(training_set.n_rows).cast("bigint").alias("n_train"),
        "n_test",
        "rmse",
    )


def backtest(
    history: DataFrame, updates: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Compute each batch's RMSE using a forest trained on the table snapshot before that batch was merged.

    Instead of replaying the merges sequentially, one pass computes each row's validity range,
    and all forests are trained from that result.
    """
    spark = history.sparkSession
    batch_numbers = get_batch_numbers(updates)
    validity_ranges = compute_row_validity_ranges(
        history.select(*LISTING_COLUMNS), updates
    )
    retained_groups = checkpoint_rows(
        aggregate_by_features(validity_ranges, by=["born", "gone"])
    )
    update_groups = checkpoint_rows(aggregate_by_features(updates, by=["batch_no"]))

    def get_batch_groups(batch_no: int) -> DataFrame:
        return update_groups.where(col("batch_no") == batch_no)

    def evaluate_batch(batch_pair: tuple[int | None, int]) -> tuple[Any, ...]:
        prev_batch_no, batch_no = batch_pair
        if prev_batch_no is None:
            feature_groups = aggregate_by_features(history)
        else:
            feature_groups = merge_feature_groups(
                retained_groups.where(is_retained_after_batch(prev_batch_no)),
                get_batch_groups(prev_batch_no),
            )
        training_set = build_training_set(feature_groups)
        model = training_set.fit(forest.estimator())
        scored_df = with_mean_label(model.score(get_batch_groups(batch_no)), "mean")
        metrics = scored_df.agg(
            count_rows(),
            row_weighted_rmse(col("mean")),
            row_weighted_rmse(col("prediction")),
        )
        return batch_no, training_set.n_rows, *metrics.first()

    schema = "batch_no int, n_train bigint, n_test bigint, price_sd double, rmse double"
    return create_report_df(
        spark,
        _run_in_parallel(spark, evaluate_batch, pairwise([None, *batch_numbers])),
        schema,
    )
