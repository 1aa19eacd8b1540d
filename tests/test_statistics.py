"""Tests that compare statistics with NumPy and MLlib on edge-case inputs."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from tests.compare import assert_rows_equal, collect_rows, collect_sql_rows
from wattshed.operators.drift import population_stability
from wattshed.operators.refine import to_gold, to_silver
from wattshed.operators.residuals import metric_columns, prediction_grid, with_residuals
from wattshed.operators.statistics import describe
from wattshed.plans import analysis, analysis_sql, inputs, layers_sql
from wattshed.runtime import create_small_dataframe
from wattshed.schema import MODEL_COLUMNS
from wattshed.sources.dataset import load

RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "two values": np.array([1.0, 2.0]),
    "bell": RNG.normal(size=5000),
    "heavy tail": RNG.pareto(0.7, size=5000),
    "far from zero": 1e9 + RNG.random(2000),
    "spike between points": np.concatenate(
        [[0.0, 199.0], RNG.normal(100.5, 0.001, size=50_000)]
    ),
}


def make_values_df(spark, values):
    return create_small_dataframe(spark, zip(values), "v double")


def test_describe_returns_null_stddev_for_single_row(spark):
    assert_rows_equal(
        describe(make_values_df(spark, [2.0]), ["v"]), [("v", 1, 2.0, None, 2.0, 2.0)]
    )


def test_metrics_match_mllib_regression_evaluator(spark, small_dir):
    scored_df = with_residuals(load(spark, small_dir, "holdout_predictions"))
    actual = scored_df.agg(*metric_columns()).first()
    for metric in ("rmse", "mae", "r2"):
        assert actual[metric] == pytest.approx(
            RegressionEvaluator(metricName=metric).evaluate(scored_df)
        )


def test_prediction_grid_clamps_cells_to_int64_range(spark):
    schema = "model_name string, label double, prediction double"
    df = create_small_dataframe(
        spark, [("m", 1e300, -1e300), ("m", -0.1, 25.0)], schema
    )
    assert_rows_equal(
        prediction_grid(df, 25),
        [("m", 2**63 - 1, -(2**63), 1, -0.1, 1e300), ("m", -1, 1, 1, -0.1, 1e300)],
    )


def test_approx_density_is_close_to_exact_density(spark, data_dir):
    exact = {
        row["point"]: row
        for row in collect_sql_rows(analysis_sql.RATIO_DENSITY, data_dir)
    }
    actual = collect_rows(analysis.renewable_density_approx(spark, data_dir))
    peak = max((row["density"] for row in exact.values()), default=0)
    assert len(actual) == len(exact)
    for row in actual:
        assert row["x"] == exact[row["point"]]["x"]
        assert row["density"] == pytest.approx(
            exact[row["point"]]["density"], abs=0.001 * peak
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    gold_rows = collect_sql_rows(layers_sql.GOLD_ROWS, data_dir)
    sorted_values = {
        name: sorted(row[name] for row in gold_rows) for name in MODEL_COLUMNS
    }
    quantiles = collect_rows(analysis.feature_quantiles_approx(spark, data_dir))
    assert len(quantiles) == (6 * 31 if gold_rows else 0)
    for quantile in quantiles:
        values = sorted_values[quantile["column_name"]]
        tolerance = 0.001 * len(gold_rows) + 1
        min_rank = bisect_left(values, quantile["cut_value"]) + 1
        max_rank = bisect_right(values, quantile["cut_value"])
        assert quantile["row_count"] == len(gold_rows)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile["cut_no"] / 32 * len(gold_rows)
            <= max_rank + tolerance
        )


def test_approx_distinct_key_counts_are_close_to_exact_counts(spark, data_dir):
    exact = {
        row["month_start"]: row
        for row in collect_sql_rows(analysis_sql.EXACT_KEY_GROWTH, data_dir)
    }
    actual = collect_rows(analysis.distinct_keys_approx(spark, data_dir))
    assert len(actual) == len(exact)
    for row in actual:
        assert row["readings"] == exact[row["month_start"]]["readings"]
        for name in ("event_keys", "country_years"):
            assert row[name] == pytest.approx(exact[row["month_start"]][name], rel=0.03)


def test_feature_drift_bins_all_baseline_and_current_rows(spark, data_dir):
    tables = {
        "baseline_rows": collect_sql_rows(layers_sql.GOLD_ROWS, data_dir),
        "current_rows": collect_rows(
            to_gold(to_silver(inputs.bronze(spark, data_dir)))
        ),
    }
    drift_pdf = analysis.feature_drift(spark, data_dir).orderBy("bin_end").toPandas()
    assert set(drift_pdf["column_name"]) == (
        set(MODEL_COLUMNS) if tables["baseline_rows"] else set()
    )
    for name, bins in drift_pdf.groupby("column_name"):
        for count_col, rows in tables.items():
            sorted_values = sorted(row[name] for row in rows)
            assert list(bins[count_col].cumsum()) == [
                bisect_right(sorted_values, end) for end in bins["bin_end"]
            ]
            assert bins[count_col].sum() == len(rows)
        baseline, current = (
            (bins[count_col] + 0.5) / (bins[count_col] + 0.5).sum()
            for count_col in tables
        )
        np.testing.assert_allclose(
            bins["stability_index"],
            ((current - baseline) * np.log(current / baseline)).sum(),
        )


def test_psi_distinguishes_shift_from_sampling_noise_and_is_null_for_empty_input(spark):
    def compute_psi(baseline, current):
        psi_df = population_stability(
            make_values_df(spark, baseline), make_values_df(spark, current), ["v"]
        )
        return psi_df.first()["stability_index"]

    sample_a, sample_b = np.split(DISTRIBUTIONS["bell"], 2)
    assert compute_psi(sample_a, sample_b) < 0.02
    assert compute_psi(sample_a, sample_b + 1) > 0.25
    assert compute_psi(sample_a, []) is None and compute_psi([], sample_b) is None
