"""Tests for linear models and market segmentation against local NumPy reference computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from rooftree.models.linear import fit_least_squares
from rooftree.models.premiums import fit_group_premiums
from rooftree.models.robust import fit_huber_regression
from rooftree.models.segments import fit_segments
from rooftree.operators.samples import generate_houses
from rooftree.queries import modelling
from rooftree.schema import FEATURES
from tests.helpers import as_pandas, root_mean_square, stored

RATED_FEATURE_COLUMNS = list(modelling.RATED_FEATURES)
VALID_RANGE_FILTER = "50 <= size <= 990 and 1 <= rooms <= 11 and 1 <= bathrooms <= 11 and 0 <= year <= 99"
TRUE_COEFFICIENTS = dict(
    intercept=990_000,
    size=1000,
    rooms=1000,
    bathrooms=500,
    year=-10_000,
    crime=5000,
    salary=5000,
)


def build_design_matrix(pdf, columns):
    return np.column_stack([np.ones(len(pdf)), pdf[list(columns)]])


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 50_000,
        abs_residuals * abs_residuals / 2,
        50_000 * (abs_residuals - 25_000),
    ).mean()


def test_least_squares_matches_numpy_on_house_history(spark, sample_dir):
    history = (
        stored(sample_dir, "house_history")
        .query(f"{VALID_RANGE_FILTER} and price > 0")
        .dropna(subset=RATED_FEATURE_COLUMNS)
    )
    fit = as_pandas(modelling.linear_price_weights(spark, sample_dir))
    assert list(fit.term) == ["intercept", *RATED_FEATURE_COLUMNS] and set(
        fit.n_rows
    ) == {len(history)}
    assert np.allclose(
        fit.weight,
        np.linalg.lstsq(
            build_design_matrix(history, RATED_FEATURE_COLUMNS), history.price
        )[0],
        rtol=1e-8,
    )


@pytest.mark.parametrize("factor", [1, 10**12], ids=["in doubles", "in decimals"])
def test_least_squares_recovers_exact_coefficients(spark, factor):
    houses = generate_houses(spark.range(200)).withColumn(
        "price", col("price") * factor
    )
    assert fit_least_squares(houses, RATED_FEATURE_COLUMNS).weights == {
        term: float(weight * factor) for term, weight in TRUE_COEFFICIENTS.items()
    }


def test_collinear_columns_have_no_unique_weights_but_still_predict(spark):
    houses = generate_houses(spark.range(200)).withColumn("twin", expr("2 * rooms - 1"))
    columns = ["twin", *RATED_FEATURE_COLUMNS]
    assert set(fit_least_squares(houses, columns).weights.values()) == {None}
    prediction = fit_least_squares(houses, columns, unique_only=False).prediction()
    assert houses.agg(F.max(F.abs(col("price") - prediction))).first()[0] < 1e-6


def test_robust_weights_minimize_huber_loss(spark, sample_dir):
    history = stored(sample_dir, "house_history").dropna(
        subset=[*RATED_FEATURE_COLUMNS, "price"]
    )
    design_matrix = build_design_matrix(history, RATED_FEATURE_COLUMNS)
    prices = history.price.to_numpy()
    reference_coefs = np.zeros(len(RATED_FEATURE_COLUMNS) + 1)
    for _ in range(200):
        sqrt_weights = np.sqrt(
            50_000
            / np.maximum(np.abs(prices - design_matrix @ reference_coefs), 50_000)
        )
        reference_coefs = np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None], prices * sqrt_weights
        )[0]

    fit = as_pandas(modelling.robust_price_weights(spark, sample_dir))
    assert set(fit.n_rows) == {len(history)}
    assert fit.mean_loss[0] == pytest.approx(
        huber_loss(prices - design_matrix @ fit.weight.to_numpy()), rel=1e-9
    )
    assert fit.mean_loss[0] == pytest.approx(
        huber_loss(prices - design_matrix @ reference_coefs), rel=1e-6
    )


@pytest.mark.parametrize(
    "mistyped",
    ["if(id % 50 = 0, price * 20, price)", f"if(id = 0, {2**63 - 1}, price)"],
)
def test_huber_regression_is_robust_to_price_outliers(spark, mistyped):
    houses = generate_houses(spark.range(3000)).withColumn("price", expr(mistyped))
    fit = fit_huber_regression(houses, RATED_FEATURE_COLUMNS, 50_000)
    assert fit.converged and fit.n_iterations < 30
    assert (fit.weights["size"], fit.weights["year"]) == pytest.approx(
        (1000, -10_000), rel=0.01
    )


def test_empty_input_produces_null_weights(spark):
    empty_df = generate_houses(spark.range(0))
    global_fit, premiums = fit_group_premiums(empty_df, "loc", FEATURES, 10)
    assert premiums.isEmpty()
    for fit in (
        global_fit,
        fit_least_squares(empty_df, RATED_FEATURE_COLUMNS),
        fit_huber_regression(empty_df, RATED_FEATURE_COLUMNS, 1),
    ):
        assert (set(fit.weights.values()), fit.n_rows, fit.converged) == (
            {None},
            0,
            False,
        )


def test_premiums_match_ridge_regression_on_one_hot_locations(spark):
    houses = generate_houses(spark.range(600)).withColumn(
        "loc", expr("if(id % 3 = 0, 0, salary + crime)")
    )
    houses_pdf = as_pandas(houses)
    locations = np.unique(houses_pdf["loc"])
    design_matrix = np.column_stack(
        [
            build_design_matrix(houses_pdf, FEATURES),
            houses_pdf["loc"].to_numpy()[:, None] == locations,
        ]
    )
    solution = np.linalg.solve(
        design_matrix.T @ design_matrix + np.diag([0] * 5 + [10] * len(locations)),
        design_matrix.T @ houses_pdf.price,
    )

    fit, premiums = fit_group_premiums(houses, "loc", FEATURES, 10)
    assert fit.converged and np.allclose(list(fit.weights.values()), solution[:5])
    assert np.allclose(
        as_pandas(premiums).sort_values("loc").premium, solution[5:], atol=0.01
    )


def test_location_premiums_have_zero_loss_gradient(spark, sample_dir):
    history = (
        stored(sample_dir, "house_history")
        .query(f"{VALID_RANGE_FILTER} and price > 0")
        .dropna(subset="loc")
    )
    premiums = (
        as_pandas(modelling.location_premiums(spark, sample_dir))
        .set_index("loc")
        .sort_index()
    )
    design_matrix = build_design_matrix(history, FEATURES)
    base_prices = history.price - history["loc"].map(premiums.premium)
    residuals = (
        base_prices - design_matrix @ np.linalg.lstsq(design_matrix, base_prices)[0]
    ).groupby(history["loc"])
    assert list(premiums.n_rows) == list(residuals.size())
    assert np.allclose(residuals.sum(), 10 * premiums.premium, atol=0.1)


def test_premiums_reduce_rmse_on_unseen_houses(spark, sample_dir):
    valuations = as_pandas(modelling.location_aware_valuation(spark, sample_dir))
    assert len(valuations) == len(stored(sample_dir, "houses"))
    assert (valuations.prediction.notna() == valuations.eval(VALID_RANGE_FILTER)).all()
    assert set(valuations.premium[valuations["loc"].isna()]) == {0}

    holdout = valuations[
        ~valuations.id.isin(stored(sample_dir, "house_history").id)
    ].query(f"{VALID_RANGE_FILTER} and price > 0")
    errors = holdout.price - holdout.prediction
    assert root_mean_square(errors) < min(
        root_mean_square(errors + holdout.premium), 0.4 * holdout.price.std()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segments_converge_to_compact_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assignments = as_pandas(modelling.house_segments(spark, data_dir))
    assert len(assignments) == len(
        stored(data_dir, "house_history").query(VALID_RANGE_FILTER)
    )
    points = (assignments[list(FEATURES)].to_numpy() - [50, 1, 1, 0]) / [
        940,
        10,
        10,
        99,
    ]
    centroids = np.array(
        [
            assignments.centre[assignments.segment == segment_id].iloc[0]
            for segment_id in range(8)
        ]
    )
    means = np.array(
        [
            points[assignments.segment == segment_id].mean(axis=0)
            for segment_id in range(8)
        ]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.allclose(
        squared_distances[np.arange(len(assignments)), assignments.segment],
        squared_distances.min(axis=1),
    )
    assert np.linalg.norm(means - centroids, axis=1).max() < 0.02
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.3 * np.square(points - points.mean(axis=0)).sum()
    )


@pytest.mark.parametrize(("n_points", "n_segments"), [(0, 0), (3, 3), (9, 8)])
def test_no_segment_is_empty(spark, n_points, n_segments):
    ids = spark.range(500 if n_points else 0).select(
        least("id", lit(n_points - 1)).alias("id")
    )
    houses = generate_houses(ids)
    assert {
        row.segment for row in fit_segments(houses).assign(houses).collect()
    } == set(range(n_segments))
