"""NumPy reference training set, built without Spark, for validating the models."""

import hashlib
from dataclasses import dataclass

import numpy as np

from tests import made_up
from tests.compare import collect_sql_rows
from wattshed.plans import layers_sql
from wattshed.schema import MODEL_FEATURES, TARGET


def stable_hash(key) -> int:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@dataclass
class Examples:
    """Gold-layer rows in ascending id order. The first column of ``inputs`` is the intercept (all ones)."""

    rows: list[dict]

    @classmethod
    def load(cls, data_dir: str) -> "Examples":
        return cls(
            collect_sql_rows(f"{layers_sql.GOLD_ROWS} ORDER BY reading_id", data_dir)
        )

    def __post_init__(self):
        self.ids, self.labels = self.column("reading_id"), self.column(TARGET)
        self.inputs = np.column_stack(
            [np.ones(len(self.rows)), *map(self.column, MODEL_FEATURES)]
        )
        self.draws = np.array([stable_hash(key) for key in self.ids])
        self.trains = self.draws < 3435973837

    def column(self, name: str) -> np.ndarray:
        return np.array([row[name] for row in self.rows])

    def least_squares(self, train_mask: np.ndarray) -> np.ndarray:
        scale = np.abs(self.inputs[train_mask]).max(axis=0).clip(1e-30)
        return (
            np.linalg.lstsq(
                self.inputs[train_mask] / scale, self.labels[train_mask], rcond=1e-12
            )[0]
            / scale
        )

    def linear_errors(
        self, train_mask: np.ndarray, test_mask: np.ndarray
    ) -> np.ndarray:
        return self.labels[test_mask] - self.inputs[test_mask] @ self.least_squares(
            train_mask
        )

    def linear_test_rmse(self) -> float:
        return rmse(self.linear_errors(self.trains, ~self.trains))


def random_readings(count: int, **overrides) -> list[dict]:
    """Generate synthetic readings with independent random values, except for fields set in ``overrides``."""
    rng = np.random.default_rng(count)

    def sample_values() -> dict:
        return {
            "year": int(rng.integers(1990, 2020)),
            **{name: rng.uniform(1, 9) for name in made_up.DEFAULT_MEASURES},
        }

    return [
        made_up.make_reading(reading_id, **{**sample_values(), **overrides})
        for reading_id in range(count)
    ]


def feature_vector(record: dict) -> np.ndarray:
    """Return the intercept term and the five features for a record whose measures may be null."""

    def safe_divide(numerator_col: str, denominator_col: str) -> float:
        value = (
            (record[numerator_col] or 0) / record[denominator_col]
            if record[denominator_col]
            else 0
        )
        return value if np.isfinite(value) else 0

    shares = (
        safe_divide(name, "electricity_generation")
        for name in ("renewables_electricity", "fossil_electricity")
    )
    return np.array(
        [
            1,
            record["year"],
            safe_divide("gdp", "population"),
            *shares,
            safe_divide("gdp", "energy_per_capita"),
        ]
    )
