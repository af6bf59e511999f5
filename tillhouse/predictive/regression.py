"""Linear regression of a product's units sold on its rating, price and review count."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import varies
from tillhouse.marts.inputs import Grain, MartInputs
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.lake import Lake

PREDICTORS = {
    "rating": "double(product_rating)",
    "log_price": "ln(product_price)",
    "log_reviews": "log1p(product_reviews)",
}
RESPONSE = "ln(total_items_sold)"

# Predictors count as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_LIMIT = 1e-11


def fit_units_sold(sold_products: DataFrame) -> DataFrame:
    """Fit log units sold by ordinary least squares and return one row per term.

    A single aggregation computes the means and covariances needed for the normal equations.
    Coefficients are null if the fit has no unique solution.
    """
    variables = [F.expr(variable) for variable in (*PREDICTORS.values(), RESPONSE)]
    observations = sold_products.filter(
        "total_items_sold > 0 AND product_price > 0 AND product_reviews >= 0"
    )
    count, *moments = observations.agg(
        F.count("*"),
        F.array(*map(varies, variables)),
        F.array(*map(F.avg, variables)),
        F.array(
            *(F.covar_pop(x, y) for x, y in combinations_with_replacement(variables, 2))
        ),
    ).first()

    coefficients, r_squared = _solve_least_squares(*moments)
    return create_literal_df(
        sold_products.sparkSession,
        (
            (*term, count, r_squared)
            for term in zip(("intercept", *PREDICTORS), coefficients)
        ),
        term="string",
        coefficient="double",
        products_count="bigint",
        r_squared="double",
    )


def units_sold_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log units sold on rating, log price and log reviews for products with sales."""
    inputs = MartInputs(Lake(spark, data_dir))
    return fit_units_sold(
        inputs.totals(Grain.PRODUCT).join(inputs.products, "product_id")
    )


def _solve_least_squares(
    has_variance: list[bool], means: list[float], upper_triangle: list[float]
) -> tuple[list[float | None], float | None]:
    """Return the coefficients (intercept first) and R-squared. Inputs list the response last."""
    size = len(means)
    no_solution = [None] * size, None
    if not all(has_variance[:-1]):
        return no_solution
    covariance = np.zeros((size, size))
    covariance[np.triu_indices(size)] = upper_triangle
    covariance += np.triu(covariance, 1).T
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    if np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0] < COLLINEARITY_LIMIT:
        return no_solution

    slopes = np.linalg.solve(cov_xx, cov_xy)
    intercept = means[-1] - slopes @ means[:-1]
    r_squared = (
        float(slopes @ cov_xy / covariance[-1, -1]) if has_variance[-1] else None
    )
    return [float(intercept), *slopes.tolist()], r_squared
