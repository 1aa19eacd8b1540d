"""Ordinary least squares (OLS) from means and co-moments.

A single aggregation computes the moments of every group, and moments of disjoint groups can be merged.
The overlapping fits of a cross-validation or backtest therefore share a single pass over the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattshed.schema import MODEL_FEATURES

# A feature is collinear if the preceding features leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFunction:
    """An intercept and a coefficient for each named feature, in the feature's original units."""

    intercept: float
    coefficients: dict[str, float]

    def terms(self) -> dict[str, float]:
        """Return the intercept and coefficients, keyed by name."""
        return {"intercept": self.intercept, **self.coefficients}

    def sql(self) -> str:
        """Render the function as a SQL expression at full precision."""
        terms = (
            f"double('{weight!r}') * `{name}`"
            for name, weight in self.coefficients.items()
        )
        return " + ".join((f"double('{self.intercept!r}')", *terms))

    def column(self) -> Column:
        """Return a Column that evaluates the function for each row."""
        return F.expr(self.sql())


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for OLS. Arrays list the features first, then the label."""

    features: tuple[str, ...]
    rows: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __add__(self, other: Self) -> Self:
        """Merge the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
        row_count = self.rows + other.rows
        delta = other.mean - self.mean
        return type(self)(
            self.features,
            row_count,
            self.mean + delta * (other.rows / row_count),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.rows * other.rows / row_count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def independent_features(self) -> tuple[str, ...]:
        """Return the features that are neither constant nor collinear with preceding features."""
        return tuple(self.features[index] for index in self._independent())

    def least_squares(self) -> LinearFunction:
        """Return the OLS fit. Constant and collinear features get a coefficient of 0."""
        indices = self._independent()
        scale = np.sqrt(self.scatter.diagonal()[indices])
        weights = np.zeros(len(self.features))
        weights[indices] = (
            np.linalg.solve(
                self._correlations(indices), self.scatter[indices, -1] / scale
            )
            / scale
        )
        intercept = self.mean[-1] - weights @ self.mean[:-1]
        return LinearFunction(
            float(intercept), dict(zip(self.features, weights.tolist(), strict=True))
        )

    def has_unique_fit(self) -> bool:
        """Return True if no feature is constant or collinear."""
        return self.independent_features() == self.features

    def standard_errors(self) -> list[float]:
        """Return the classical standard errors, intercept first. Requires a unique fit and more rows than terms."""
        weights = np.array(list(self.least_squares().coefficients.values()))
        residual_sum_squares = max(
            self.scatter[-1, -1] - weights @ self.scatter[:-1, -1], 0.0
        )
        residual_variance = residual_sum_squares / (self.rows - len(self.features) - 1)
        scale = np.sqrt(self.scatter.diagonal()[:-1])
        inverse_scatter = np.linalg.inv(
            self._correlations(self._independent())
        ) / np.outer(scale, scale)
        intercept_factor = (
            1 / self.rows + self.mean[:-1] @ inverse_scatter @ self.mean[:-1]
        )
        return np.sqrt(
            residual_variance
            * np.array([intercept_factor, *inverse_scatter.diagonal()])
        ).tolist()

    def _independent(self) -> list[int]:
        indices: list[int] = []
        for index in range(len(self.features)):
            if (
                self.low[index] < self.high[index]
                and 0 < self.scatter[index, index] < np.inf
            ):
                corr = self._correlations([*indices, index])
                r_squared = corr[-1, :-1] @ np.linalg.solve(
                    corr[:-1, :-1], corr[:-1, -1]
                )
                if 1 - r_squared > _COLLINEARITY_TOLERANCE:
                    indices.append(index)
        return indices

    def _correlations(self, indices: list[int]) -> np.ndarray:
        """Return the correlation matrix, used for numerical stability because feature scales differ widely."""
        block = self.scatter[np.ix_(indices, indices)]
        scale = np.sqrt(block.diagonal())
        return block / np.outer(scale, scale)


def compute_moments(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> Moments | None:
    """Compute moments over all rows, or return None if the input is empty."""
    summary = df.agg(*_moment_aggregates(features)).first()
    return _unpack_moments(summary, features) if summary["rows"] else None


def compute_moments_by_group(
    df: DataFrame, group_col: str, features: Sequence[str] = MODEL_FEATURES
) -> dict[int, Moments]:
    """Compute moments per value of ``group_col``, which must have low cardinality (e.g. fold numbers)."""
    summaries = df.groupBy(group_col).agg(*_moment_aggregates(features)).collect()
    return {
        summary[group_col]: _unpack_moments(summary, features) for summary in summaries
    }


def _moment_aggregates(features: Sequence[str]) -> list[Column]:
    columns = [f"double(`{name}`)" for name in (*features, "label")]
    pairs = combinations_with_replacement(columns, 2)
    aggregates = {
        "total": (f"sum({column})" for column in columns),
        "covariance": (
            f"var_pop({a})" if a == b else f"covar_pop({a}, {b})" for a, b in pairs
        ),
        "low": (f"min({column})" for column in columns),
        "high": (f"max({column})" for column in columns),
    }
    return [
        F.count("*").alias("rows"),
        *(
            F.expr(f"array({', '.join(exprs)}) AS {name}")
            for name, exprs in aggregates.items()
        ),
    ]


def build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order including the diagonal."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _unpack_moments(summary: Row, features: Sequence[str]) -> Moments:
    row_count = summary["rows"]
    return Moments(
        tuple(features),
        row_count,
        np.array(summary["total"]) / row_count,
        build_symmetric_matrix(summary["covariance"], len(features) + 1) * row_count,
        np.array(summary["low"]),
        np.array(summary["high"]),
    )
