"""Tests for tree models: accuracy on held-out data, and exact row counts and metrics."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, expr, monotonically_increasing_id, when

from rooftree.errors import RejectedRowsError
from rooftree.models.evaluation import (
    backtest,
    evaluate_by_group,
    holdout_predictions,
    train_and_test,
)
from rooftree.models.features import screen
from rooftree.models.price_model import ForestConfig, PriceModel, fit_forest, rmse
from rooftree.operators.samples import generate_houses
from rooftree.queries import modelling, streams
from rooftree.schema import FEATURES, LISTING_COLUMNS
from rooftree.sources.tables import read_table
from tests.helpers import (
    as_pandas,
    collect_multiset,
    reference_upsert,
    root_mean_square,
    stored,
    write_files,
)

FEATURE_COLUMNS = list(FEATURES)
VALID_ROW_FILTER = "50 <= size <= 990 and 1 <= rooms <= 11 and 1 <= bathrooms <= 11 and 0 <= year <= 99 and price > 0"
SMALL_FOREST = ForestConfig(n_trees=3, max_depth=3)


def drop_incomplete_rows(pdf):
    return pdf.dropna(subset=[*FEATURE_COLUMNS, "price"])


@pytest.fixture(scope="module")
def history(sample_dir):
    return drop_incomplete_rows(stored(sample_dir, "house_history"))


def assert_valid_predictions(scored_pdf, training_prices, max_rmse_ratio):
    assert (
        scored_pdf.prediction.isna() == scored_pdf[FEATURE_COLUMNS].isna().any(axis=1)
    ).all()
    assert scored_pdf.groupby(FEATURE_COLUMNS).prediction.nunique().max() == 1
    assert (
        scored_pdf.prediction.dropna()
        .between(training_prices.min(), training_prices.max())
        .all()
    )
    test_pdf = drop_incomplete_rows(scored_pdf)
    assert root_mean_square(
        test_pdf.price - test_pdf.prediction
    ) < max_rmse_ratio * test_pdf.price.std(ddof=0)


def test_holdout_predictions(spark, sample_dir, history):
    scored_pdf = as_pandas(modelling.forest_holdout_predictions(spark, sample_dir))
    is_train = scored_pdf.side == "train"
    assert sorted(scored_pdf.price) == sorted(history.price)
    assert abs(is_train.mean() - 0.6) < 3 / math.sqrt(len(scored_pdf))
    assert_valid_predictions(scored_pdf[~is_train], scored_pdf.price[is_train], 0.6)


def test_holdout_labels_do_not_leak_into_training(spark):
    houses = generate_houses(spark.range(400))
    baseline_df = holdout_predictions(houses, SMALL_FOREST).rows
    test_ids = [row.id for row in baseline_df.where("side = 'test'").collect()]
    corrupted_df = houses.withColumn(
        "price", when(col("id").isin(test_ids), -1).otherwise(col("price"))
    )
    actual_df = holdout_predictions(corrupted_df, SMALL_FOREST).rows
    assert collect_multiset(
        actual_df.select("id", "side", "prediction")
    ) == collect_multiset(baseline_df.select("id", "side", "prediction"))


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (modelling.score_with_saved_forest, "houses"),
        (streams.stream_score, "house_updates"),
    ],
)
def test_scoring_with_a_saved_forest(spark, sample_dir, history, query, table):
    scored_df = query(spark, sample_dir)
    assert collect_multiset(scored_df.drop("prediction")) == collect_multiset(
        read_table(spark, sample_dir, table).select(scored_df.columns[:-1])
    )
    assert_valid_predictions(as_pandas(scored_df), history.price, 0.65)


@pytest.mark.parametrize("n_rows", [20_000, 300_000])
def test_rmse_matches_row_level_mllib_with_rare_expensive_segment(spark, n_rows):
    is_rare = col("id") % 100 == 0
    houses = generate_houses(spark.range(-50_000, n_rows)).withColumns(
        {
            name: col(name) + when(is_rare, delta).otherwise(0)
            for name, delta in (("rooms", 20), ("price", 4_000_000))
        }
    )
    train_df = houses.where("id >= 0")
    test_df = houses.where("id < 0")
    stages = [
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
        ForestConfig().estimator().setLabelCol("price"),
    ]
    baseline_rmse = (
        Pipeline(stages=stages).fit(train_df).transform(test_df).agg(rmse()).first()[0]
    )
    assert (
        fit_forest(train_df).score(test_df).agg(rmse()).first()[0]
        < 1.05 * baseline_rmse
    )


def test_model_save_load_round_trip(spark, tmp_path):
    houses = generate_houses(spark.range(2000))
    edge_case_df = houses.withColumn(
        "size",
        expr("case id % 4 when 0 then size when 1 then -size when 2 then 1e15 end"),
    )
    for model in (fit_forest(houses, SMALL_FOREST), fit_forest(houses)):
        model.save(str(tmp_path))
        loaded = PriceModel.load(str(tmp_path))
        assert (loaded.features, loaded.score(edge_case_df).columns) == (
            FEATURE_COLUMNS,
            [*edge_case_df.columns, "prediction"],
        )
        assert collect_multiset(loaded.score(edge_case_df)) == collect_multiset(
            model.score(edge_case_df)
        )


def test_holdout_rows_are_subset_of_input(spark):
    duplicated_df = generate_houses(
        spark.range(600).select((col("id") % 20).alias("id"))
    )
    houses = duplicated_df.withColumn(
        "price", col("price") + monotonically_increasing_id() % 1000 * 301
    )
    test_rows = collect_multiset(
        train_and_test(houses, SMALL_FOREST).tested.select(*FEATURE_COLUMNS, "price")
    )
    assert len(test_rows) == 20 and test_rows <= collect_multiset(
        houses.select(*FEATURE_COLUMNS, "price")
    )


def test_preaggregated_rmse_matches_row_level_rmse(spark):
    duplicated_df = generate_houses(
        spark.range(3000).select((col("id") % 50).alias("id"))
    )
    houses = duplicated_df.withColumn(
        "price", col("price") + monotonically_increasing_id() % 1000 * 300
    )
    model = fit_forest(houses, SMALL_FOREST)
    expected = dict(model.score(houses).groupBy("rooms").agg(rmse()).collect())
    assert dict(
        evaluate_by_group(model, houses, "rooms").select("rooms", "rmse").collect()
    ) == pytest.approx(expected)


def test_feature_importance(spark, sample_dir, history):
    rows = modelling.forest_feature_importance(spark, sample_dir).collect()
    importances = {row.feature: row.importance for row in rows}
    latest_locations = (
        stored(sample_dir, "locations")
        .sort_values("revision")
        .drop_duplicates("loc", keep="last")
        .dropna()
    )
    assert {row.n_rows for row in rows} == {
        history["loc"].isin(latest_locations["loc"]).sum()
    }
    assert (
        len(importances) == 6
        and min(importances.values()) >= 0
        and sum(importances.values()) == pytest.approx(1)
    )
    assert (
        importances["size"] + importances["year"] > 0.5
        and min(importances["size"], importances["year"]) > importances["crime"]
    )


def test_cross_validation(spark, sample_dir, history):
    metrics = as_pandas(modelling.forest_cross_validation(spark, sample_dir)).set_index(
        ["n_trees", "max_depth"]
    )
    assert len(metrics) == 6 and set(metrics.n_rows) == {len(history)}
    assert np.allclose(metrics.price_sd, history.price.std(ddof=0))
    assert list(metrics.index[metrics.best]) == [metrics.rmse.idxmin()]
    assert (
        metrics.rmse[20, 8]
        < metrics.rmse[20, 5]
        < min(metrics.rmse[20, 2], 0.6 * history.price.std(ddof=0))
    )


def test_error_by_segment(spark, sample_dir):
    metrics = (
        as_pandas(modelling.forest_error_by_segment(spark, sample_dir))
        .fillna({"salary": -1})
        .set_index("salary")
    )
    latest_locations = (
        stored(sample_dir, "locations")
        .sort_values("revision")
        .drop_duplicates("loc", keep="last")
    )
    feed = drop_incomplete_rows(stored(sample_dir, "houses")).merge(
        latest_locations.dropna(subset="loc"), on="loc", how="left"
    )
    for salary, prices in feed.fillna({"salary": -1}).groupby("salary").price:
        assert (metrics.n_rows[salary], metrics.mean_price[salary]) == (
            len(prices),
            pytest.approx(prices.mean()),
        )
        assert len(prices) < 1000 or metrics.rmse[salary] < 0.85 * prices.std(ddof=0)
    bias = metrics.mean_price - metrics.mean_prediction
    assert bias[90] > bias[20] and (metrics.rmse >= bias.abs()).all()


def test_model_comparison(spark, sample_dir, history):
    metrics = as_pandas(modelling.model_comparison(spark, sample_dir)).set_index(
        "model"
    )
    train_pdf = history.query(VALID_ROW_FILTER)
    feed = stored(sample_dir, "houses").query(VALID_ROW_FILTER).dropna(subset="id")
    test_pdf = feed[~feed.id.isin(stored(sample_dir, "house_history").id)]
    weights = np.linalg.lstsq(
        train_pdf[FEATURE_COLUMNS].assign(one=1), train_pdf.price
    )[0]
    assert (set(metrics.n_train), set(metrics.n_test)) == (
        {len(train_pdf)},
        {len(test_pdf)},
    )
    assert metrics.rmse["mean"] == pytest.approx(
        root_mean_square(test_pdf.price - train_pdf.price.mean())
    )
    assert metrics.rmse["linear"] == pytest.approx(
        root_mean_square(
            test_pdf.price - test_pdf[FEATURE_COLUMNS].assign(one=1) @ weights
        )
    )
    assert (
        max(metrics.rmse["forest"], metrics.rmse["boosted"])
        < 0.65 * metrics.rmse["mean"]
    )


def test_backtest_trains_on_point_in_time_snapshot(spark, sample_dir):
    def get_complete_row_prices(rows):
        return [row[-1] for row in rows if None not in row[2:]]

    snapshot = (
        read_table(spark, sample_dir, "house_history")
        .select(*LISTING_COLUMNS)
        .collect()
    )
    updates = (
        read_table(spark, sample_dir, "house_updates")
        .select(*LISTING_COLUMNS, "batch_no")
        .collect()
    )
    results = sorted(modelling.retrain_backtest(spark, sample_dir).collect())
    assert [result.batch_no for result in results] == sorted(
        {row.batch_no for row in updates}
    )
    for result in results:
        batch = [row[:-1] for row in updates if row.batch_no == result.batch_no]
        assert (result.n_train, result.n_test) == (
            len(get_complete_row_prices(snapshot)),
            len(get_complete_row_prices(batch)),
        )
        assert result.price_sd == pytest.approx(np.std(get_complete_row_prices(batch)))
        assert result.rmse < 0.65 * result.price_sd
        snapshot = reference_upsert(snapshot, batch)


def test_backtest_does_not_leak_test_batch_into_training(frame):
    schema = "id bigint, loc bigint, size bigint, rooms int, bathrooms int, year int, price bigint, batch_no int"
    prices = {1: 100, 2: 400, 3: None}
    updates = frame(
        schema,
        [(1, 1, 50, 1, 1, 0, price, batch_no) for batch_no, price in prices.items()]
        * 30,
    )
    assert sorted(
        map(tuple, backtest(updates.limit(0), updates, SMALL_FOREST).collect())
    ) == [
        (1, 0, 30, 0, None),
        (2, 30, 30, 0, pytest.approx(300)),
        (3, 30, 0, None, None),
    ]


def test_price_intervals(spark, sample_dir, history):
    intervals = as_pandas(modelling.price_intervals(spark, sample_dir))
    errors = (intervals.price - intervals.prediction).abs()
    calibration_errors = sorted(errors[intervals.side == "calibrate"])
    covered = intervals.covered[intervals.side == "test"]
    assert len(intervals) == len(history)
    assert set(intervals.margin) == {
        calibration_errors[math.ceil(9 * len(calibration_errors) / 10) - 1]
    }
    assert (
        intervals.covered == (errors <= intervals.margin)
    ).all() and intervals.margin[0] < history.price.std(ddof=0)
    assert abs(covered.mean() - 0.9) < 2 / math.sqrt(len(covered))


def test_invalid_rows_are_dropped_and_counted_or_raise_in_strict_mode(frame):
    df = frame(
        "size double, rooms int, bathrooms int, year int, price double",
        [
            (50, 1, 1, 0, 9),
            (50, None, 1, 0, 9),
            (math.nan, 1, 1, 0, 9),
            (50, 1, 1, 0, math.inf),
            (50, 1, 1, 0, None),
        ],
    )
    validated = screen(df)
    assert (collect_multiset(validated.rows), validated.n_dropped) == (
        Counter([(50, 1, 1, 0, 9)]),
        4,
    )
    result = train_and_test(df, SMALL_FOREST)
    assert (
        result.n_dropped,
        result.n_train + result.n_test,
        result.price_sd,
        result.rmse,
    ) == (4, 1, 0, None)
    for step in (screen, train_and_test):
        with pytest.raises(RejectedRowsError):
            step(df, strict=True)


@pytest.mark.parametrize("n_rows", [1, 2, 3])
def test_forest_fit_on_few_rows_predicts_within_label_range(spark, n_rows):
    houses = generate_houses(spark.range(n_rows))
    scored_pdf = as_pandas(fit_forest(houses).score(houses))
    assert scored_pdf.prediction.between(
        scored_pdf.price.min(), scored_pdf.price.max()
    ).all()


def test_forest_fit_on_empty_input_predicts_null(spark):
    houses = generate_houses(spark.range(3))
    assert collect_multiset(
        fit_forest(houses.limit(0)).score(houses).select("prediction")
    ) == Counter({(None,): 3})


def test_model_save_does_not_overwrite_unrelated_files(spark, tmp_path):
    with pytest.raises(FileExistsError):
        fit_forest(generate_houses(spark.range(0))).save(
            write_files(tmp_path, {"notes.txt": "keep"})
        )
    assert (tmp_path / "notes.txt").read_text() == "keep"
