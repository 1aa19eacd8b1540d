"""Property and held-out error tests for the tree models, plus the comparison of all five models."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_rows_equal, collect_rows
from tests.learning import Examples, stable_hash, random_readings, rmse
from wattshed.functions.hashing import bootstrap_weight
from wattshed.models.cells import NUM_BINS, compute_bin_edges, aggregate_cells
from wattshed.models.comparison import (
    GRADIENT_BOOSTED_TREES,
    RANDOM_FOREST,
    GAUSSIAN_GLM,
    LINEAR_REGRESSION,
    DECISION_TREE,
    Comparison,
    compare_models,
)
from wattshed.models.examples import get_test_rows, get_train_rows
from wattshed.models.forest import (
    ForestShape,
    feature_importances,
    fit_forest,
    fit_forests,
)
from wattshed.models.regressors import fit_boosted, fit_tree, predict
from wattshed.models.response import compute_partial_dependence
from wattshed.models.run_log import RunLog, sanitize_folder_name
from wattshed.models.validation import Scores, evaluate
from wattshed.plans import inputs, modelling, streams
from wattshed.schema import MODEL_FEATURES, TARGET
from wattshed.sources.dataset import load
from wattshed.sources.tables import Table


@pytest.fixture(scope="module")
def examples(sample_dir):
    return Examples.load(sample_dir)


def check_and_collect_predictions(query, spark, sample_dir, examples):
    """Assert the invariants common to all tree models and return the predictions ordered by reading ID."""
    predictions = query(spark, sample_dir).orderBy("reading_id").toPandas()
    np.testing.assert_array_equal(predictions["reading_id"], examples.ids)
    np.testing.assert_array_equal(predictions["is_train"], examples.trains)
    np.testing.assert_array_equal(predictions["label"], examples.labels)
    assert (
        predictions.groupby(list(examples.inputs.T))["prediction"].nunique().max() == 1
    )
    assert (
        rmse((predictions["label"] - predictions["prediction"])[~examples.trains])
        < examples.linear_test_rmse()
    )
    return predictions


def test_tree_leaves_predict_mean_training_label(spark, sample_dir, examples):
    predictions = check_and_collect_predictions(
        modelling.decision_tree, spark, sample_dir, examples
    )
    leaf_means = (
        predictions[predictions["is_train"]].groupby("prediction")["label"].mean()
    )
    assert 1 < predictions["prediction"].nunique() == len(leaf_means) <= 32
    np.testing.assert_allclose(leaf_means.index, leaf_means, atol=1e-9)


def test_split_leakage_groups_test_errors_by_key_overlap_with_training(
    spark, sample_dir, examples
):
    predictions = (
        modelling.decision_tree(spark, sample_dir).orderBy("reading_id").toPandas()
    )
    predictions["key"] = [(row["country"], row["year"]) for row in examples.rows]
    predictions["error"] = predictions["label"] - predictions["prediction"]
    predictions["is_familiar"] = predictions.groupby("key")["is_train"].transform("any")
    expected = [
        (
            seen_in_train,
            group["key"].nunique(),
            len(group),
            rmse(group["error"]),
            group["error"].abs().mean(),
        )
        for seen_in_train, group in predictions[~predictions["is_train"]].groupby(
            "is_familiar"
        )
    ]
    assert_rows_equal(modelling.split_leakage(spark, sample_dir), expected)


def test_forest_predictions_stay_within_training_label_range(
    spark, sample_dir, examples
):
    predictions = check_and_collect_predictions(
        modelling.random_forest, spark, sample_dir, examples
    )
    labels = examples.labels[examples.trains]
    assert predictions["prediction"].between(labels.min(), labels.max()).all()


def test_boosting_curve_decreases_to_final_model_rmse(spark, sample_dir, examples):
    predictions = check_and_collect_predictions(
        modelling.gradient_boosting, spark, sample_dir, examples
    )
    errors = predictions["label"] - predictions["prediction"]
    curve = (
        modelling.boosting_round_curve(spark, sample_dir).orderBy("round_no").toPandas()
    )
    assert list(curve["round_no"]) == list(range(1, 21))
    assert set(zip(curve["train_rows"], curve["test_rows"])) == {
        (examples.trains.sum(), (~examples.trains).sum())
    }
    assert curve["train_rmse"].is_monotonic_decreasing
    assert curve["train_rmse"].iloc[0] < examples.labels[examples.trains].std()
    assert curve["train_rmse"].iloc[-1] == pytest.approx(rmse(errors[examples.trains]))
    assert curve["test_rmse"].iloc[-1] == pytest.approx(rmse(errors[~examples.trains]))


def test_boosting_on_aggregated_cells_matches_boosting_on_binned_rows(
    spark, sample_dir
):
    train_df = get_train_rows(inputs.examples(spark, sample_dir))
    *feature_stages, cell_model = fit_boosted(
        aggregate_cells(train_df), rounds=3
    ).stages
    binned_df = (
        PipelineModel(feature_stages).transform(train_df).withMetadata("features", {})
    )
    row_model = GBTRegressor(
        maxIter=3, maxBins=2 * NUM_BINS, predictionCol="on_rows"
    ).fit(binned_df)
    abs_diff = F.abs(F.col("prediction") - F.col("on_rows"))
    assert (
        row_model.transform(cell_model.transform(binned_df))
        .agg(F.max(abs_diff))
        .first()[0]
        < 1e-8
    )


@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False) | st.just(0.0),
        min_size=31,
        max_size=31,
    )
)
def test_bin_edges_strictly_increase_with_at_most_32_finite_bins(quantiles):
    edges = compute_bin_edges(sorted(quantiles))
    assert edges == sorted(set(edges))
    assert 1 <= len(edges) - 2 <= NUM_BINS


def test_forest_is_independent_of_partitioning(spark, small_dir):
    train_df = get_train_rows(inputs.examples(spark, small_dir))
    first = fit_forest(train_df)
    second = fit_forest(train_df.repartition(3))
    assert_rows_equal(predict(first, train_df), predict(second, train_df).collect())


def test_bootstrap_counts_are_poisson_and_independent_between_trees(spark):
    counts = (
        spark.range(200_000)
        .select(*(bootstrap_weight("id", n).alias(str(n)) for n in range(3)))
        .toPandas()
    )
    frequencies = counts["0"].value_counts(normalize=True).sort_index()[:4]
    np.testing.assert_allclose(frequencies, np.exp(-1) / [1, 1, 2, 6], atol=0.005)
    np.testing.assert_allclose(counts.cov(), np.eye(3), atol=0.02)


def get_tree_debug_strings(forest):
    return [tree.toDebugString.partition("\n")[2] for tree in forest.stages[-1].trees]


def test_reloaded_forest_is_comparable_to_mllib_baseline(spark, sample_dir, tmp_path):
    examples_df = inputs.examples(spark, sample_dir)
    assembler = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features")
    row_model = Pipeline(stages=[assembler, RandomForestRegressor(seed=42)]).fit(
        get_train_rows(examples_df)
    )
    fit_forest(get_train_rows(examples_df)).save(str(tmp_path / "forest"))
    cell_model = PipelineModel.load(str(tmp_path / "forest"))
    errors = [
        evaluate(forest, get_test_rows(examples_df)).rmse
        for forest in (row_model, cell_model)
    ]
    importances = [
        feature_importances(spark, forest).toPandas()["importance"]
        for forest in (row_model, cell_model)
    ]
    assert len(set(get_tree_debug_strings(cell_model))) == 20
    assert errors[1] == pytest.approx(errors[0], rel=0.05)
    np.testing.assert_allclose(*importances, atol=0.15)


def test_smaller_forest_is_prefix_of_larger_forest(spark, small_dir):
    train_df = get_train_rows(inputs.examples(spark, small_dir))
    small_params = ForestShape(3, 10)
    standalone = fit_forests(train_df, [small_params])[small_params]
    small, large = fit_forests(train_df, [small_params, ForestShape(3, 20)]).values()
    assert (
        get_tree_debug_strings(standalone)
        == get_tree_debug_strings(small)
        == get_tree_debug_strings(large)[:10]
    )
    *feature_stages, forest = large.stages
    tree_models = [PipelineModel([*feature_stages, tree]) for tree in forest.trees[:10]]
    actual, *tree_predictions = (
        predict(model, train_df).toPandas()["prediction"]
        for model in (small, *tree_models)
    )
    np.testing.assert_allclose(actual, np.mean(tree_predictions, axis=0))


@pytest.mark.parametrize("rows", [2, 19])
def test_small_datasets_are_bootstrapped_without_empty_samples(spark, rows):
    constants = (f"1D AS {name}" for name in MODEL_FEATURES)
    train_df = spark.range(rows).selectExpr(
        "id AS draw", *constants, "id + 5D AS label"
    )
    means = [
        tree.predict(Vectors.dense([1.0] * 5))
        for tree in fit_forest(train_df).stages[-1].trees
    ]
    assert len(means) == 20 and len(set(means)) > 2
    assert all(5 <= mean <= rows + 4 for mean in means)


def test_held_out_rows_do_not_affect_training(spark, small_dir):
    df = inputs.examples(spark, small_dir)
    perturbed_df = df.withColumns(
        {name: F.expr(f"if(is_train, {name}, 9e9)") for name in ("label", "year")}
    )
    first, second = (
        fit_tree(aggregate_cells(get_train_rows(input_df)))
        for input_df in (df, perturbed_df)
    )
    assert_rows_equal(
        predict(first, df).select("prediction"),
        predict(second, df).select("prediction").collect(),
    )


def test_importance_is_high_for_predictive_feature_and_zero_for_constant(
    spark, tmp_path
):
    readings = random_readings(400, year=2000, electricity_generation=9.0)
    labelled = [{**row, TARGET: row["fossil_electricity"]} for row in readings]
    data_dir = made_up.write_tables(tmp_path, silver_readings=labelled)
    rows = collect_rows(
        modelling.forest_feature_importance(spark, data_dir).orderBy("position")
    )
    importance = {row["feature"]: row["importance"] for row in rows}
    assert tuple(importance) == MODEL_FEATURES
    assert sum(importance.values()) == pytest.approx(1)
    assert importance["fossil_ratio"] > 0.8 and importance["year"] == 0


def test_missing_intensities_are_imputed_from_reported_values(
    spark, sample_dir, examples
):
    has_generation = examples.column("electricity_generation") > 0
    is_reported = has_generation & (examples.labels != 0)
    result = (
        modelling.missing_intensity_estimates(spark, sample_dir)
        .orderBy("reading_id")
        .toPandas()
    )
    test_rows = result[result["role"] == "test"]
    imputed_rows = result[result["role"] == "estimated"]
    np.testing.assert_array_equal(
        test_rows["reading_id"], examples.ids[is_reported & ~examples.trains]
    )
    np.testing.assert_array_equal(
        imputed_rows["reading_id"], examples.ids[has_generation & ~is_reported]
    )
    assert imputed_rows["label"].isna().all() and (imputed_rows["prediction"] > 0).all()
    linear_errors = examples.linear_errors(
        is_reported & examples.trains, is_reported & ~examples.trains
    )
    assert rmse(test_rows["label"] - test_rows["prediction"]) < rmse(linear_errors)


def test_compare_models_does_not_cache_rows(spark, sample_dir, examples, monkeypatch):
    examples_df = inputs.examples(spark, sample_dir)
    monkeypatch.setattr(
        type(examples_df), "persist", lambda *args: pytest.fail("Rows were cached.")
    )
    comparison = compare_models(examples_df)
    assert comparison.scores[GAUSSIAN_GLM] == comparison.scores[LINEAR_REGRESSION]
    for name in (DECISION_TREE, RANDOM_FOREST, GRADIENT_BOOSTED_TREES):
        assert comparison.scores[name].rmse < examples.linear_test_rmse()
        assert comparison.scores[name] == pytest.approx(
            evaluate(comparison.models[name], get_test_rows(examples_df))
        )


def test_partial_dependence_matches_mean_predictions_on_modified_test_rows(
    spark, small_dir
):
    comparison = compare_models(inputs.examples(spark, small_dir))
    test_pdf = (
        get_test_rows(comparison.examples)
        .select(*MODEL_FEATURES)
        .toPandas()
        .astype(float)
    )
    grid_points = [
        (
            feature,
            decile,
            sorted(test_pdf[feature])[-(-decile * len(test_pdf) // 10) - 1],
        )
        for feature in MODEL_FEATURES
        for decile in range(1, 10)
    ]
    modified = [
        test_pdf.assign(**{feature: value}, point=i)
        for i, (feature, _, value) in enumerate(grid_points)
    ]
    grid_df = spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(modified), preserve_index=False)
    )
    expected = []
    for name, model in comparison.models.items():
        means = dict(
            predict(model, grid_df).groupBy("point").avg("prediction").collect()
        )
        expected += [
            (name, *point, len(test_pdf), means[i])
            for i, point in enumerate(grid_points)
        ]
    assert_rows_equal(compute_partial_dependence(comparison), expected)


def test_no_best_model_for_constant_label(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, silver_readings=random_readings(40, carbon_intensity_elec=0.1)
    )
    scores = modelling.train_compare_models(spark, data_dir)
    assert_rows_equal(
        scores.select("rmse", "r2", "is_best"), [(0.0, None, False)] * 5, tolerance=1e-5
    )


def test_best_model_breaks_ties_by_order_and_skips_undefined_scores():
    scores = {
        name: Scores(1, 1.0, 1.0, r2)
        for name, r2 in {"a": None, "b": -0.5, "c": -0.5}.items()
    }
    assert Comparison(examples=None, scores=scores).best == "b"


QUERIES_REQUIRING_TRAIN_AND_TEST = [
    modelling.train_compare_models,
    modelling.best_model_diagnostics,
    modelling.model_response_curves,
    modelling.forest_tuning,
    modelling.boosting_round_curve,
    modelling.linear_regression,
]
QUERIES_REQUIRING_TRAIN = [
    modelling.decision_tree,
    modelling.split_leakage,
    modelling.random_forest,
    modelling.gradient_boosting,
    modelling.generalized_linear,
    modelling.poisson_glm,
    modelling.missing_intensity_estimates,
    modelling.saved_model_scoring,
    streams.stream_model_scoring,
]


@pytest.mark.parametrize("side", ["training", "test"])
def test_empty_split_returns_no_rows(spark, tmp_path, side):
    readings = [
        row
        for row in random_readings(60)
        if (stable_hash(row["reading_id"]) < 3435973837) == (side == "test")
    ]
    data_dir = made_up.write_tables(
        tmp_path, **{**made_up.make_edge_case_tables(), "silver_readings": readings}
    )
    for query in QUERIES_REQUIRING_TRAIN_AND_TEST + (
        QUERIES_REQUIRING_TRAIN if side == "training" else []
    ):
        assert query(spark, data_dir).isEmpty(), query.__name__


def test_tree_and_forest_fit_on_single_training_row(spark, tmp_path):
    reading = next(
        row
        for row in random_readings(9, carbon_intensity_elec=5.0)
        if stable_hash(row["reading_id"]) < 2**31
    )
    data_dir = made_up.write_tables(tmp_path, silver_readings=[reading])
    for query in (modelling.decision_tree, modelling.random_forest):
        assert_rows_equal(query(spark, data_dir).select("prediction"), [(5.0,)])


def test_run_log_appends_only_new_runs(spark, awkward_dir, tmp_path):
    runs = load(spark, awkward_dir, "model_scores")
    run_log = RunLog(spark, str(tmp_path))
    for batch in (runs.where("comparison_id = 1"), runs, runs):
        run_log.record(batch)
    assert_rows_equal(
        run_log.runs().select("run_id"), runs.select("run_id").distinct().collect()
    )


@given(st.text(), st.text())
def test_sanitized_folder_names_are_unique_and_path_safe(first, second):
    assert (sanitize_folder_name(first) == sanitize_folder_name(second)) == (
        first == second
    )
    assert sanitize_folder_name(first) and not set(sanitize_folder_name(first)) & set(
        "/\\.:*?[]{}% "
    )
