"""Models of the effect of discounts on order line profit, fitted per sub-category."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    sqrt,
    try_divide,
    var_pop,
    when,
)

# Below this slope, loss probability barely rises with the discount, so break-even is undefined.
_FLAT_SLOPE_THRESHOLD = 0.001


def fit_profit_regression(lines: DataFrame) -> DataFrame:
    """Fit ``profit = intercept + slope * discount_percent`` by least squares, with Pearson's r.

    Intercept, slope and correlation are null if the discount is constant. If only the profit is
    constant, the slope is 0 and the correlation is null.
    """
    x = col("discount_percent").cast("double")
    y = col("profit").cast("double")
    moments_df = (
        lines.where(col("profit").isNotNull())
        .groupBy("sub_category")
        .agg(
            count("*").alias("line_count"),
            avg(x).alias("mean_x"),
            avg(y).alias("mean_y"),
            when(F.min(x) < F.max(x), var_pop(x)).alias("var_x"),
            when(F.min(y) < F.max(y), var_pop(y)).alias("var_y"),
            when(F.min(y) < F.max(y), covar_pop(x, y))
            .otherwise(0.0)
            .alias("covariance"),
        )
    )
    slope = try_divide("covariance", "var_x")
    return moments_df.select(
        "sub_category",
        "line_count",
        (col("mean_y") - slope * col("mean_x")).alias("intercept"),
        slope.alias("slope"),
        try_divide("covariance", sqrt("var_x") * sqrt("var_y")).alias("correlation"),
    )


def fit_loss_risk_model(lines: DataFrame, max_steps: int = 200) -> DataFrame:
    """Fit a logistic regression for the probability that a line makes a loss at a given discount.

    ``intercept`` and ``slope`` minimise the negative log-likelihood plus an L2 penalty (half their
    squared norm), which keeps them finite when all or none of the lines make a loss.
    ``break_even_percent`` is the discount at which the loss probability reaches 50%. Spark
    pre-aggregates line and loss counts per integer discount percent, so each sub-category is fitted
    on a small histogram regardless of its row count. Raises if a fit has not converged after
    ``max_steps`` Newton steps.
    """

    def fit_group(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("discount_percent")
        discounts, line_counts, loss_counts = (
            histogram[name].to_numpy(float)
            for name in ("discount_percent", "count", "losses")
        )
        features = np.stack([np.ones_like(discounts), discounts], axis=1)

        def compute_gradient_and_hessian(
            weights: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            log_odds = features @ weights
            p_loss = np.exp(-np.logaddexp(0, -log_odds))
            p_no_loss = np.exp(-np.logaddexp(0, log_odds))
            gradient = (
                features.T
                @ ((line_counts - loss_counts) * p_loss - loss_counts * p_no_loss)
                + weights
            )
            return gradient, (
                features.T * (line_counts * p_loss * p_no_loss)
            ) @ features + np.eye(2)

        weights = np.zeros(2)
        for _ in range(max_steps):
            gradient, hessian = compute_gradient_and_hessian(weights)
            step = np.linalg.solve(hessian, gradient)
            # Backtracking line search: the objective is convex, so it has decreased as long as
            # the directional derivative has not changed sign.
            while compute_gradient_and_hessian(weights - step)[0] @ step < 0:
                step /= 2
            if np.allclose(weights - step, weights, rtol=1e-14, atol=0):
                break
            weights -= step
        else:
            # Rounding error can cause tiny steps indefinitely; anything larger is non-convergence.
            if not np.allclose(step, 0, atol=1e-9):
                raise ArithmeticError(
                    f"The loss model has not converged in {max_steps} steps."
                )
        return pd.DataFrame(
            {
                "sub_category": histogram["sub_category"].iloc[:1],
                "line_count": histogram["count"].sum(),
                "loss_lines": histogram["losses"].sum(),
                "intercept": weights[0],
                "slope": weights[1],
            }
        )

    schema = "sub_category STRING, line_count LONG, loss_lines LONG, intercept DOUBLE, slope DOUBLE"
    break_even = when(
        col("slope") > _FLAT_SLOPE_THRESHOLD, -col("intercept") / col("slope")
    )
    return (
        lines.where(col("profit").isNotNull())
        .groupBy("sub_category", "discount_percent")
        .agg(count("*").alias("count"), count_if(col("profit") < 0).alias("losses"))
        .groupBy("sub_category")
        .applyInPandas(fit_group, schema)
        .withColumn("break_even_percent", break_even)
    )
