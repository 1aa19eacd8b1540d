"""Tests for the linear models against NumPy and MLlib reference results."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from tests import made_up
from tests.compare import assert_rows_equal, collect_rows, collect_sql_rows
from tests.learning import Examples, stable_hash, feature_vector, random_readings, rmse
from wattshed.errors import NotConvergedError
from wattshed.models.examples import get_train_rows
from wattshed.models.moments import compute_moments
from wattshed.models.regressors import fit_gaussian, fit_linear
from wattshed.models.validation import evaluate
from wattshed.plans import inputs, modelling, streams, topic_sql
from wattshed.schema import MODEL_FEATURES, TARGET

TERMS = ("intercept", *MODEL_FEATURES)


@pytest.fixture(scope="module")
def examples(sample_dir):
    return Examples.load(sample_dir)


def fit_with_mllib(train_df, **params):
    assembled_df = VectorAssembler(
        inputCols=MODEL_FEATURES, outputCol="features"
    ).transform(train_df)
    return GeneralizedLinearRegression(**params).fit(assembled_df)


def test_predictions_match_least_squares(spark, sample_dir, examples):
    test_mask = ~examples.trains
    predictions = examples.inputs[test_mask] @ examples.least_squares(examples.trains)
    expected = zip(
        examples.ids[test_mask].tolist(),
        examples.labels[test_mask],
        predictions,
        strict=True,
    )
    assert_rows_equal(
        modelling.linear_regression(spark, sample_dir), list(expected), tolerance=1e-7
    )


def test_gaussian_coefficients_and_standard_errors_match_mllib(
    spark, sample_dir, examples
):
    model = fit_with_mllib(get_train_rows(inputs.examples(spark, sample_dir)))
    *std_errors, intercept_std_error = model.summary.coefficientStandardErrors
    terms = zip(
        TERMS,
        [model.intercept, *model.coefficients],
        [intercept_std_error, *std_errors],
        strict=True,
    )
    expected = [(*term, int(examples.trains.sum())) for term in terms]
    assert_rows_equal(
        modelling.generalized_linear(spark, sample_dir), expected, tolerance=1e-8
    )


def test_poisson_coefficients_match_mllib(spark, sample_dir):
    train_df = get_train_rows(inputs.examples(spark, sample_dir)).filter(
        "year > 0 AND label >= 0"
    )
    model = fit_with_mllib(train_df, family="poisson", tol=1e-10, maxIter=100)
    row_count = train_df.count()
    expected = [
        (*term, row_count)
        for term in zip(TERMS, [model.intercept, *model.coefficients], strict=True)
    ]
    assert_rows_equal(
        modelling.poisson_glm(spark, sample_dir).drop("iterations"),
        expected,
        tolerance=1e-8,
    )


def test_poisson_fit_converges_despite_outlier(spark, tmp_path):
    readings = random_readings(200)
    outlier = next(row for row in readings if stable_hash(row["reading_id"]) < 2**31)
    outlier.update(gdp=1e4, carbon_intensity_elec=1e5)
    data_dir = made_up.write_tables(tmp_path, silver_readings=readings)
    coefs = {
        row["term"]: row["coefficient"]
        for row in collect_rows(modelling.poisson_glm(spark, data_dir))
    }
    examples = Examples.load(data_dir)
    features = examples.inputs[examples.trains]
    labels = examples.labels[examples.trains]
    np.testing.assert_allclose(
        np.exp(features @ [coefs[term] for term in TERMS]) @ features,
        labels @ features,
        rtol=1e-9,
    )


@pytest.mark.parametrize(
    "zero_before", [2019, 9999], ids=["separated by year", "all zero"]
)
def test_poisson_fit_without_finite_optimum_returns_no_coefficients(
    spark, tmp_path, zero_before
):
    readings = [
        {**row, TARGET: 0.0} if row["year"] < zero_before else row
        for row in random_readings(600)
    ]
    assert modelling.poisson_glm(
        spark, made_up.write_tables(tmp_path, silver_readings=readings)
    ).isEmpty()


DEGENERATE_DATASETS = {
    "constant feature": random_readings(
        60, renewables_electricity=0.1, electricity_generation=1.0
    ),
    "shares that sum to one": [
        {
            **row,
            "electricity_generation": row["renewables_electricity"]
            + row["fossil_electricity"],
        }
        for row in random_readings(60)
    ],
    "fewer rows than terms": random_readings(4),
    "all features constant": [
        made_up.make_reading(index, carbon_intensity_elec=float(index))
        for index in range(20)
    ],
}


@pytest.mark.parametrize("case", DEGENERATE_DATASETS)
def test_rank_deficient_fit_minimizes_rmse_but_reports_no_coefficients(
    spark, tmp_path, case
):
    data_dir = made_up.write_tables(tmp_path, silver_readings=DEGENERATE_DATASETS[case])
    examples = Examples.load(data_dir)
    train_df = get_train_rows(inputs.examples(spark, data_dir))
    min_rmse = rmse(examples.linear_errors(examples.trains, examples.trains))
    moments = compute_moments(train_df)
    for model in (fit_linear(moments), fit_gaussian(train_df, moments)):
        assert evaluate(model, train_df).rmse == pytest.approx(min_rmse, abs=1e-6)
    assert modelling.generalized_linear(spark, data_dir).isEmpty()
    assert modelling.poisson_glm(spark, data_dir).isEmpty()


def test_cross_validation_matches_per_fold_fits(spark, sample_dir, examples):
    folds = np.array([stable_hash(row["country"]) % 5 for row in examples.rows])
    expected = []
    for fold in range(5):
        errors = examples.linear_errors(folds != fold, folds == fold)
        r2 = 1 - rmse(errors) ** 2 / examples.labels[folds == fold].var()
        expected.append(
            (
                fold,
                len(folds) - len(errors),
                len(errors),
                rmse(errors),
                np.abs(errors).mean(),
                r2,
            )
        )
    assert_rows_equal(modelling.country_cross_validation(spark, sample_dir), expected)


def test_cross_validation_is_empty_for_single_country(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, silver_readings=random_readings(30))
    assert modelling.country_cross_validation(spark, data_dir).isEmpty()


def compute_expected_backtest(examples: Examples) -> list[tuple]:
    years, expected = examples.column("year"), []
    for year in np.unique(years)[1:][-10:].tolist():
        errors = examples.linear_errors(years < year, years == year)
        labels = examples.labels[years == year]
        means = (np.abs(errors).mean(), labels.mean(), (labels - errors).mean())
        expected.append(
            (year, int((years < year).sum()), len(errors), rmse(errors), *means)
        )
    return expected


def test_backtest_matches_per_year_fits(spark, sample_dir, examples):
    assert_rows_equal(
        modelling.yearly_backtest(spark, sample_dir),
        compute_expected_backtest(examples),
    )


def test_backtest_uses_earliest_year_only_for_training(spark, tmp_path):
    readings = [
        {**row, "year": (0, 1999, 2020)[row["reading_id"] % 3]}
        for row in random_readings(90)
    ]
    backtest = modelling.yearly_backtest(
        spark, made_up.write_tables(tmp_path, silver_readings=readings)
    )
    assert_rows_equal(
        backtest.select("test_year", "train_rows", "test_rows"),
        [(1999, 30, 30), (2020, 60, 30)],
    )


@pytest.fixture(scope="module")
def scoring_dir(tmp_path_factory):
    tables = {
        **made_up.make_edge_case_tables(),
        "silver_readings": random_readings(100),
    }
    return made_up.write_tables(tmp_path_factory.mktemp("scoring"), **tables)


def compute_expected_predictions(
    records_sql: str, data_dir: str
) -> list[tuple[dict, float]]:
    examples = Examples.load(data_dir)
    valid_rows = collect_sql_rows(
        f"FROM ({records_sql}) WHERE country IS NOT NULL AND year IS NOT NULL", data_dir
    )
    return [
        (row, feature_vector(row) @ examples.least_squares(examples.trains))
        for row in valid_rows
    ]


def test_saved_model_scores_panel(spark, scoring_dir):
    expected = [
        (
            row["country"],
            row["year"],
            row[TARGET] if np.isfinite(row[TARGET]) else None,
            prediction,
        )
        for row, prediction in compute_expected_predictions(
            "FROM energy_panel", scoring_dir
        )
    ]
    assert_rows_equal(modelling.saved_model_scoring(spark, scoring_dir), expected)


def test_saved_model_scores_stream(spark, scoring_dir):
    expected = [
        (row["message_id"], row["country"], row["year"], row[TARGET] or 0.0, prediction)
        for row, prediction in compute_expected_predictions(
            topic_sql.PAYLOADS, scoring_dir
        )
    ]
    assert_rows_equal(streams.stream_model_scoring(spark, scoring_dir), expected)


def test_poisson_fit_raises_when_not_converged_within_max_passes(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr("wattshed.models.glm._MAX_PASSES", 2)
    with pytest.raises(NotConvergedError, match="2 passes"):
        modelling.poisson_glm(spark, small_dir)
