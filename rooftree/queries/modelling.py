"""Queries that prepare training data, and fit and evaluate price models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from rooftree.config import JobConfig
from rooftree.functions.conditions import all_in_range
from rooftree.models.evaluation import (
    backtest,
    compare_models,
    cross_validate,
    evaluate_by_group,
    with_prediction_intervals,
)
from rooftree.models.features import aggregate_by_features, filter_plausible_rows
from rooftree.models.linear import LinearFit, fit_least_squares
from rooftree.models.premiums import fit_group_premiums, with_premium_prediction
from rooftree.models.price_model import ForestConfig, fit_forest, build_training_set
from rooftree.models.robust import fit_huber_regression
from rooftree.models.segments import fit_segments
from rooftree.operators.enrich import with_ratings
from rooftree.operators.merge import union_tables
from rooftree.operators.splits import assign_split_by_key, materialize_random_split
from rooftree.plans.refresh import run_refresh
from rooftree.plans.training import (
    build_features,
    predict_holdout,
    run_training,
    score_table,
)
from rooftree.queries.buckets import unpack_to_scratch_bucket
from rooftree.queries.sql_parts import USABLE_SQL
from rooftree.schema import (
    FEATURES,
    LABEL,
    LISTING_COLUMNS,
    MERGED_FILES,
    RATING_COLUMNS,
)
from rooftree.sources.reports import create_metrics_df, create_report_df
from rooftree.sources.scratch import make_scratch_folder, make_scratch_path
from rooftree.sources.tables import read_table, read_tables, table_path

RATED_FEATURES = (*FEATURES, *RATING_COLUMNS)

FOREST_GRID = tuple(
    ForestConfig(n_trees, max_depth) for n_trees in (2, 20) for max_depth in (2, 5, 8)
)

# Huber loss threshold: residuals larger than this have no additional influence on the fit.
OUTLIER_THRESHOLD = 50_000

# Regularization: shrink each location's premium as if it had this many extra houses with zero premium.
PREMIUM_PENALTY = 10


def _read_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_history").select("id", *FEATURES, LABEL)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the usable history rows to feature vectors and labels."""
    return build_features(spark, table_path(data_dir, "house_history")).rows


FEATURE_ROWS_SQL = f"""
    SELECT id, [size, rooms, bathrooms, year]::DOUBLE[] AS features, price::DOUBLE AS label
    FROM house_history WHERE {USABLE_SQL}
"""


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the history rows into 60% training and 40% test."""
    return materialize_random_split(
        read_table(spark, data_dir, "house_history").select(*LISTING_COLUMNS)
    )


def split_by_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign houses to a deterministic 60/40 train/test split that is consistent across history and feed."""
    ids_df = union_tables(
        read_tables(spark, data_dir, "house_history", "houses"), ["id"]
    )
    return (
        ids_df.groupBy("source", "id")
        .agg(count("*").alias("n_rows"))
        .withColumn("side", assign_split_by_key("id"))
    )


def train_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job on the raw merged folder and return its record counts and test error."""
    result = run_training(
        spark, unpack_to_scratch_bucket(spark, data_dir, house_files=[MERGED_FILES])
    )
    schema = "n_records bigint, n_dropped bigint, n_train bigint, n_test bigint, price_sd double, rmse double"
    return create_metrics_df(spark, result.figures, schema)


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL, update and training pipeline and return the metrics for each stage."""
    metrics = run_refresh(
        spark, JobConfig(make_scratch_folder(spark, "refresh"), tables=data_dir)
    ).figures
    schema = """
        n_feed bigint, n_history bigint, n_enriched bigint, n_kept bigint, n_merged bigint,
        n_usable bigint, price_sd double, rmse double
    """
    return create_metrics_df(
        spark, {**metrics, "n_usable": metrics["n_train"] + metrics["n_test"]}, schema
    )


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split and return each usable history row with its split and prediction."""
    return predict_holdout(spark, table_path(data_dir, "house_history")).rows


def score_with_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the history, save and reload it, and score the full feed."""
    output = make_scratch_folder(spark, "scoring")
    fit_forest(_read_training_data(spark, data_dir)).save(f"{output}/model")
    result = score_table(
        spark, f"{output}/model", table_path(data_dir, "houses"), f"{output}/scored"
    )
    return result.rows.select(*LISTING_COLUMNS, "prediction")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest feature importances, including those of the current location ratings."""
    rated_df = with_ratings(
        read_table(spark, data_dir, "house_history"),
        read_table(spark, data_dir, "locations"),
        "drop",
    )
    training_set = build_training_set(
        aggregate_by_features(rated_df, RATED_FEATURES), RATED_FEATURES
    )
    importances = training_set.fit(ForestConfig().estimator()).importances()
    rows = [
        (feature, importance, training_set.n_rows)
        for feature, importance in importances.items()
    ]
    return create_report_df(
        spark, rows, "feature string, importance double, n_rows bigint"
    )


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error of six forest configurations. The best is refitted on all rows and saved."""
    cv_result = cross_validate(_read_training_data(spark, data_dir), FOREST_GRID)
    cv_result.model.save(make_scratch_path(spark, "model"))
    return cv_result.scores


def forest_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's prediction error on the feed by neighbourhood salary. The model has no location features."""
    model = fit_forest(_read_training_data(spark, data_dir))
    feed_df = with_ratings(
        *read_tables(spark, data_dir, "houses", "locations").values()
    )
    return evaluate_by_group(model, feed_df, "salary")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest with mean, linear and boosted models on feed houses unseen in training."""
    return compare_models(
        read_table(spark, data_dir, "house_history"),
        read_table(spark, data_dir, "houses"),
    )


def retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the random forest by retraining after each merge and evaluating on the next batch."""
    return backtest(
        read_table(spark, data_dir, "house_history"),
        read_table(spark, data_dir, "house_updates"),
    )


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions for the history with 90% prediction intervals."""
    return with_prediction_intervals(_read_training_data(spark, data_dir))


def _create_weights_df(spark: SparkSession, fit: LinearFit) -> DataFrame:
    rows = [
        (term, weight, fit.n_rows, fit.mean_loss)
        for term, weight in fit.weights.items()
    ]
    return create_report_df(
        spark, rows, "term string, weight double, n_rows bigint, mean_loss double"
    )


def linear_price_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the list price formula's weights by least squares on the plausible history rows."""
    fit = fit_least_squares(
        filter_plausible_rows(read_table(spark, data_dir, "house_history")),
        RATED_FEATURES,
    )
    return _create_weights_df(spark, fit).drop("mean_loss")


def robust_price_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the list price formula's weights on the uncleaned history, using Huber loss to limit outlier influence."""
    history_df = read_table(spark, data_dir, "house_history")
    return _create_weights_df(
        spark, fit_huber_regression(history_df, RATED_FEATURES, OUTLIER_THRESHOLD)
    )


def _fit_premium_model(
    spark: SparkSession, data_dir: str
) -> tuple[LinearFit, DataFrame]:
    history_df = filter_plausible_rows(read_table(spark, data_dir, "house_history"))
    return fit_group_premiums(history_df, "loc", FEATURES, PREMIUM_PENALTY)


def location_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's price premium, controlling for size, rooms, bathrooms and age."""
    _, premiums_df = _fit_premium_model(spark, data_dir)
    return premiums_df


def location_aware_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each feed row's price including its location premium, which the random forest does not model.

    Linear models extrapolate poorly, so rows with out-of-range features get a null prediction.
    """
    feed_df = read_table(spark, data_dir, "houses").select(*LISTING_COLUMNS)
    predictions_df = with_premium_prediction(
        feed_df, *_fit_premium_model(spark, data_dir), "loc"
    )
    return predictions_df.withColumn(
        "prediction", when(all_in_range(FEATURES), col("prediction"))
    )


def house_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the houses in the history into eight market segments by size, rooms and age."""
    houses_df = read_table(spark, data_dir, "house_history").select("id", *FEATURES)
    return fit_segments(houses_df).assign(houses_df)
