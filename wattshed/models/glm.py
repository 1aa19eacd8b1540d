"""Coefficient tables for generalised linear models. Tables are empty when there is no unique solution."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.errors import NotConvergedError
from wattshed.models.moments import (
    LinearFunction,
    compute_moments,
    build_symmetric_matrix,
)
from wattshed.runtime import cached, create_small_dataframe
from wattshed.schema import MODEL_FEATURES

_MAX_PASSES = 100

# Newton's method converges quadratically, so the error left after a step this small is negligible.
_CONVERGENCE_TOLERANCE = 1e-6

# Above this condition number the likelihood is flat in some direction and has no finite optimum.
_MAX_CONDITION_NUMBER = 1e13


class PoissonFit(NamedTuple):
    """A fitted Poisson model: the log-scale linear predictor, training row count and iteration count."""

    log_prediction: LinearFunction
    train_rows: int
    iterations: int


def gaussian_coefficients(
    train_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the coefficients and standard errors of a Gaussian GLM with identity link."""
    moments = compute_moments(train_df, features)
    rows = []
    if moments and moments.rows > len(features) + 1 and moments.has_unique_fit():
        terms = zip(
            moments.least_squares().terms().items(),
            moments.standard_errors(),
            strict=True,
        )
        rows = [
            (term, coefficient, std_error, moments.rows)
            for (term, coefficient), std_error in terms
        ]
    return create_small_dataframe(
        train_df.sparkSession,
        rows,
        "term string, coefficient double, std_error double, train_rows bigint",
    )


def poisson_coefficients(
    train_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the coefficients of a Poisson GLM with log link, whose predictions are never negative."""
    fit = fit_poisson(train_df, features)
    terms = fit.log_prediction.terms() if fit else {}
    rows = [
        (term, coefficient, fit.train_rows, fit.iterations)
        for term, coefficient in terms.items()
    ]
    return create_small_dataframe(
        train_df.sparkSession,
        rows,
        "term string, coefficient double, train_rows bigint, iterations int",
    )


def fit_poisson(
    train_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> PoissonFit | None:
    """Fit a Poisson GLM to non-negative labels, or return None if the likelihood has no unique finite maximum.

    MLlib's solver takes undamped steps, which can diverge on heavy-tailed features, and it does not report
    a missing optimum. This uses Newton's method with step halving instead, with one aggregation per step.
    """
    with cached(train_df.select(*features, "label")) as cached_df:
        moments = compute_moments(cached_df, features)
        if moments is None or moments.high[-1] <= 0 or not moments.has_unique_fit():
            return None
        means = moments.mean[:-1]
        stddevs = np.sqrt(moments.scatter.diagonal()[:-1] / moments.rows)
        standardised_df = cached_df.withColumns(
            {
                name: (F.col(name) - means[index]) / stddevs[index]
                for index, name in enumerate(features)
            }
        )
        optimum = _maximise_likelihood(
            standardised_df,
            features,
            np.array([np.log(moments.mean[-1]), *np.zeros_like(stddevs)]),
        )
    if optimum is None:
        return None
    weights, iterations = optimum
    slopes = weights[1:] / stddevs
    return PoissonFit(
        _to_linear_function([weights[0] - slopes @ means, *slopes], features),
        moments.rows,
        iterations,
    )


def _maximise_likelihood(
    df: DataFrame, features: Sequence[str], weights: np.ndarray
) -> tuple[np.ndarray, int] | None:
    best_log_likelihood = -np.inf
    step = np.zeros_like(weights)
    for iteration in range(1, _MAX_PASSES + 1):
        log_likelihood, gradient, neg_hessian = _compute_log_likelihood(
            df, features, weights + step
        )
        if not np.isfinite(
            log_likelihood
        ) or log_likelihood < best_log_likelihood - 1e-12 * abs(best_log_likelihood):
            step = step / 2
            continue
        if np.linalg.cond(neg_hessian) > _MAX_CONDITION_NUMBER:
            return None
        best_log_likelihood = log_likelihood
        weights = weights + step
        step = np.linalg.solve(neg_hessian, gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return weights + step, iteration
    raise NotConvergedError(
        f"The Poisson model did not converge in {_MAX_PASSES} passes."
    )


def _compute_log_likelihood(
    df: DataFrame, features: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood, its gradient and its negative Hessian at ``weights``."""
    inputs = ["1", *(f"`{name}`" for name in features)]
    pairs = zip(*np.triu_indices(len(inputs)), strict=True)
    gradient_sql = ", ".join(f"sum((label - fitted) * {expr})" for expr in inputs)
    neg_hessian_sql = ", ".join(
        f"sum(fitted * {inputs[i]} * {inputs[j]})" for i, j in pairs
    )
    sums = (
        df.withColumn("log_fitted", _to_linear_function(weights, features).column())
        .withColumn("fitted", F.exp("log_fitted"))
        .selectExpr(
            "sum(label * log_fitted - fitted)",
            f"array({gradient_sql})",
            f"array({neg_hessian_sql})",
        )
        .first()
    )
    return sums[0], np.array(sums[1]), build_symmetric_matrix(sums[2], len(inputs))


def _to_linear_function(
    weights: Sequence[float], features: Sequence[str]
) -> LinearFunction:
    intercept, *slopes = map(float, weights)
    return LinearFunction(intercept, dict(zip(features, slopes, strict=True)))
