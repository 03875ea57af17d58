"""Tests for the models, using optimality conditions and holdout data."""

import datetime
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.models import discounts, forecast, segments, ship_modes
from orderlens.queries import estimates as queries
from orderlens.queries.inputs import read_clean_order_lines
from tests.support import (
    assert_rows,
    make_clean_df,
    parametrize_data_dirs,
    make_line,
    select_from_lines,
    collect_tuples,
)


def test_regression_handles_constant_variables(spark):
    rows = [
        *(
            make_line(sub_category="fixed discount", list_price=price)
            for price in (10, 20)
        ),
        *(
            make_line(sub_category="fixed profit", list_price=0, discount_percent=p)
            for p in (1, 2, 7)
        ),
    ]
    assert_rows(
        discounts.fit_profit_regression(make_clean_df(spark, rows)),
        [("fixed discount", 2, None, None, None), ("fixed profit", 3, -6.0, 0.0, None)],
    )


def assert_fit_converged(fit, discount_percents, loss_labels):
    """Assert that a Newton step from the fit, computed on unaggregated lines, is negligible."""
    _, count, loss_count, intercept, slope, break_even = fit
    assert (count, loss_count) == (len(loss_labels), sum(loss_labels))
    weights = np.array([intercept, slope])
    features = np.array([[1.0, p] for p in discount_percents])
    p_loss, p_no_loss = (
        np.exp(-np.logaddexp(0, sign * features @ weights)) for sign in (-1, 1)
    )
    gradient = features.T @ np.where(loss_labels, -p_no_loss, p_loss) + weights
    hessian = (features.T * p_loss * p_no_loss) @ features + np.eye(2)
    assert np.all(
        np.abs(np.linalg.solve(hessian, gradient)) <= 1e-9 * np.abs(weights) + 1e-13
    )
    assert break_even == (pytest.approx(-intercept / slope) if slope > 0.001 else None)


@parametrize_data_dirs
def test_loss_risk_fit_minimises_regularised_log_loss(spark, data_dir):
    groups_sql = """SELECT sub_category, list(discount_percent), list(profit < 0)
                FROM lines WHERE profit NOTNULL GROUP BY ALL"""
    observed = {row[0]: row[1:] for row in select_from_lines(data_dir, groups_sql)}
    fits = collect_tuples(queries.loss_risk_by_discount(spark, data_dir))
    assert Counter(fit[0] for fit in fits) == Counter(observed.keys())
    for fit in fits:
        assert_fit_converged(fit, *observed[fit[0]])


def test_loss_risk_stays_finite_on_separable_and_extreme_data(spark):
    percents_by_group = {
        "never": [0, 1, 2] * 50,
        "always": [60, 100],
        "separable": [39, 41] * 400,
        "extreme": [0, 5, 50, 2**31 - 1, -(2**31)],
    }
    rows = [
        make_line(sub_category=name, discount_percent=p)
        for name, percents in percents_by_group.items()
        for p in percents
    ]
    for fit in collect_tuples(
        discounts.fit_loss_risk_model(make_clean_df(spark, rows))
    ):
        assert_fit_converged(
            fit,
            percents_by_group[fit[0]],
            [percent > 40 for percent in percents_by_group[fit[0]]],
        )


def assert_well_clustered(rows):
    features = np.array([row[1:3] for row in rows])
    labels = np.array([row[3] for row in rows])
    has_variance = features.min(axis=0) < features.max(axis=0)
    points = np.where(
        has_variance,
        (features - features.mean(axis=0))
        / np.where(has_variance, features.std(axis=0), 1),
        0,
    )

    def compute_squared_distances(assignments):
        cluster_ids, cluster_indices = np.unique(assignments, return_inverse=True)
        centroids = np.array(
            [
                points[assignments == cluster_id].mean(axis=0)
                for cluster_id in cluster_ids
            ]
        )
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return sq_distances[np.arange(len(points)), cluster_indices], sq_distances.min(
            axis=1
        )

    assigned_sq_dist, nearest_sq_dist = compute_squared_distances(labels)
    assert set(labels) == set(range(1, 1 + min(4, len(np.unique(features, axis=0)))))
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.998
    assert (
        assigned_sq_dist.sum()
        <= compute_squared_distances((points > 0) @ [2, 1])[0].sum() + 1e-9
    )


@parametrize_data_dirs
def test_product_segments(spark, data_dir):
    actual = collect_tuples(queries.product_segments(spark, data_dir))
    features_sql = """SELECT product_id, ln(sum(sale_price)::DOUBLE),
                         greatest(least(sum(profit)::DOUBLE / sum(sale_price)::DOUBLE, 1), -1)
                  FROM lines GROUP BY ALL HAVING sum(sale_price) > 0 AND sum(profit) NOTNULL"""
    assert_rows([row[:3] for row in actual], select_from_lines(data_dir, features_sql))
    if actual:
        assert_well_clustered(actual)


@pytest.mark.parametrize(
    "prices",
    [
        [10] * 3,
        [10, 10, 20],
        [10, 11, 12, 13],
        [1000, 1000.01, 1000.02, 1000.03, *[99999999] * 5],
    ],
    ids=["one point", "two points", "on a line", "within one grid cell"],
)
def test_cluster_count_is_limited_by_distinct_points(spark, prices):
    rows = [
        make_line(product_id=str(n), list_price=price, cost_price=0)
        for n, price in enumerate(prices)
    ]
    assert_well_clustered(
        collect_tuples(segments.cluster_products(make_clean_df(spark, rows)))
    )


@parametrize_data_dirs
def test_ship_modes_are_predicted_for_all_non_training_lines(spark, data_dir):
    training_filter = (
        "coalesce(ship_mode NOTNULL AND order_date < DATE '2023-10-01', false)"
    )
    non_training_sql = f"""SELECT order_id, order_date, segment, product_id, ship_mode
                 FROM lines WHERE NOT {training_filter}"""
    actual = collect_tuples(queries.ship_mode_imputation(spark, data_dir))
    assert_rows(
        [row[:5] for row in actual], select_from_lines(data_dir, non_training_sql)
    )
    training_modes = {
        row[0]
        for row in select_from_lines(
            data_dir, f"SELECT ship_mode FROM lines WHERE {training_filter}"
        )
    }
    assert {row[5] for row in actual} <= training_modes


def test_ship_mode_model_beats_segment_majority_baseline_on_holdout(spark, sample_dir):
    labelled_rows = select_from_lines(
        sample_dir,
        "SELECT segment, ship_mode, order_date FROM lines WHERE ship_mode NOTNULL",
    )
    mode_counts = defaultdict(Counter)
    holdout_rows = []
    for segment, mode, order_date in labelled_rows:
        if order_date and order_date < ship_modes.HOLDOUT_START:
            mode_counts[segment][mode] += 1
        else:
            holdout_rows.append((segment, mode))
    baseline_correct = sum(
        mode == max(mode_counts[s], key=mode_counts[s].get, default=None)
        for s, mode in holdout_rows
    )

    accuracy_df = queries.ship_mode_holdout_accuracy(spark, sample_dir)
    checked, correct = accuracy_df.agg(
        F.sum("checked_lines"), F.sum("correct_lines")
    ).first()
    assert checked == len(holdout_rows) and correct > baseline_correct + 0.05 * checked

    outcome_counts = defaultdict(Counter)
    for row in queries.ship_mode_imputation(spark, sample_dir).collect():
        outcome_counts[row.segment][
            row.ship_mode and row.ship_mode == row.predicted_mode
        ] += 1
    expected = [
        (
            segment,
            counts[None],
            labelled_count,
            counts[True],
            counts[True] / labelled_count if labelled_count else None,
        )
        for segment, counts in outcome_counts.items()
        for labelled_count in [counts[True] + counts[False]]
    ]
    assert_rows(accuracy_df, expected)


def test_ship_mode_imputation_follows_rules_without_holdout_leakage(spark):
    training_rows = [
        *[make_line(segment="Trade", state="A", ship_mode="Ground")] * 20,
        *[make_line(segment="Trade", state=None, ship_mode="Pickup")] * 9,
        make_line(segment="Trade", state="C", ship_mode="Express"),
        *(make_line(segment=None, ship_mode=mode) for mode in ("Pickup", "Express")),
    ]
    holdout_features = [
        ("Trade", "A"),
        ("Trade", None),
        ("Trade", "C"),
        (None, "A"),
        ("New", "A"),
    ]
    holdout_rows = [
        make_line(
            order_id=order_id,
            segment=segment,
            state=state,
            order_date="2023-10-01",
            ship_mode="Drone",
        )
        for order_id, (segment, state) in enumerate(holdout_features)
    ]
    predictions_df = ship_modes.impute_ship_modes(
        make_clean_df(spark, training_rows + holdout_rows * 50)
    )
    modes = collect_tuples(
        predictions_df.select("order_id", "predicted_mode").distinct()
    )
    assert sorted(modes) == list(
        enumerate(["Ground", "Pickup", "Ground", "Express", "Ground"])
    )
    assert (
        ship_modes.impute_ship_modes(make_clean_df(spark, holdout_rows))
        .first()
        .predicted_mode
        is None
    )


@parametrize_data_dirs
def test_forecast_includes_actual_and_prior_year_sales(spark, data_dir):
    actual = collect_tuples(queries.monthly_sales_forecast(spark, data_dir))
    expected_sql = """SELECT category, '2023-' || month,
                         coalesce(sum(sale_price) FILTER (order_year_month = '2023-' || month), 0),
                         coalesce(sum(sale_price) FILTER (order_year_month = '2022-' || month), 0)
                  FROM lines, range(10, 13) months(month) GROUP BY category, month
                  HAVING bool_or(order_date BETWEEN '2022-01-01' AND '2023-09-30')"""
    assert_rows([row[:4] for row in actual], select_from_lines(data_dir, expected_sql))
    assert all(np.isfinite(row[4]) for row in actual)


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(spark, sample_dir):
    lines = read_clean_order_lines(spark, sample_dir)
    forecasts = collect_tuples(forecast.forecast_sales(lines))
    model_error, baseline_error = (
        sum(abs(float(row[i]) - float(row[2])) for row in forecasts) for i in (4, 3)
    )
    assert model_error < baseline_error

    history_only_forecasts = collect_tuples(
        forecast.forecast_sales(lines.filter("order_date < '2023-10-01'"))
    )
    assert {row[:2]: row[4] for row in history_only_forecasts} == {
        row[:2]: row[4] for row in forecasts
    }


def test_forecast_extrapolates_steady_growth_and_ignores_noise_and_outliers(spark):
    factors_by_category = {
        "steady": [15] * 12,
        "freak": [15] * 12,
        "noisy": [5, 30] * 6,
    }
    rows = [
        make_line(
            category=category,
            order_date=datetime.date(year, month, 3),
            list_price=month * factor,
        )
        for category, factors_2023 in factors_by_category.items()
        for month in range(1, 13)
        for year, factor in ((2022, 10), (2023, factors_2023[month - 1]))
    ]
    rows.append(make_line(category="freak", order_date="2022-03-09", list_price=10**6))
    lines = make_clean_df(spark, rows)
    assert_rows(
        forecast.forecast_sales(lines, months=1).select("category", "forecast_sales"),
        [("steady", 150.0), ("freak", 150.0), ("noisy", 100.0)],
    )
    with pytest.raises(ValueError, match="a year"):
        forecast.forecast_sales(lines, history_start=datetime.date(2023, 1, 1))


def test_growth_limits_are_configurable(spark):
    rows = [
        make_line(order_date=datetime.date(year, month, 3), list_price=price)
        for month in range(1, 13)
        for year, price in ((2022, 10), (2023, 30))
    ]
    for limits, expected in (
        ({}, 20),
        ({"growth_range": (1, 5)}, 30),
        ({"least_months": 10}, 10),
    ):
        forecast_df = forecast.forecast_sales(
            make_clean_df(spark, rows), months=1, **limits
        )
        assert forecast_df.first().forecast_sales == expected


def test_unconverged_fit_raises(spark, sample_dir):
    lines = read_clean_order_lines(spark, sample_dir)
    with pytest.raises(ArithmeticError, match="still moving"):
        segments.cluster_products(lines, max_passes=1)
    with pytest.raises(Exception, match="has not converged in 2 steps"):
        discounts.fit_loss_risk_model(lines, max_steps=2).collect()
