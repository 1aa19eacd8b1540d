"""Queries that train carbon intensity models on the stored readings."""

from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.jobs import training
from wattshed.jobs.training import DEFAULT_EXPERIMENT
from wattshed.models import glm, regressors, validation
from wattshed.models.cells import aggregate_cells
from wattshed.models.comparison import RANDOM_FOREST, compare_models
from wattshed.models.examples import get_test_rows, get_train_rows
from wattshed.models.forest import ForestShape, feature_importances, fit_forest
from wattshed.models.moments import compute_moments
from wattshed.models.regressors import predict
from wattshed.models.response import compute_partial_dependence
from wattshed.models.run_log import RunLog
from wattshed.plans import inputs
from wattshed.schema import COUNTRY_YEAR, MODEL_FEATURES
from wattshed.sources.dataset import load
from wattshed.sources.scratch import create_scratch_folder, create_scratch_table


def training_set_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's five features, label and deterministic 80/20 train/test assignment."""
    features = F.array(*MODEL_FEATURES).alias("features")
    return inputs.examples(spark, data_dir).select(
        "reading_id", features, "label", "is_train"
    )


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear model and return its test set predictions."""
    examples = inputs.examples(spark, data_dir)
    model = regressors.fit_linear(compute_moments(get_train_rows(examples)))
    return predict(model, get_test_rows(examples)).select(
        "reading_id", "label", "prediction"
    )


def generalized_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian GLM and return its coefficients with their standard errors."""
    return glm.gaussian_coefficients(get_train_rows(inputs.examples(spark, data_dir)))


def poisson_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-link Poisson GLM coefficients, fitted on readings with a positive year and non-negative label."""
    valid_df = inputs.examples(spark, data_dir).filter(
        (F.col("year") > 0) & (F.col("label") >= 0)
    )
    return glm.poisson_coefficients(get_train_rows(valid_df))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression tree and return predictions for all readings."""
    examples = inputs.examples(spark, data_dir)
    return _score_all(
        regressors.fit_tree(aggregate_cells(get_train_rows(examples))), examples
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return predictions for all readings."""
    examples = inputs.examples(spark, data_dir)
    return _score_all(fit_forest(get_train_rows(examples)), examples)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and return predictions for all readings."""
    examples = inputs.examples(spark, data_dir)
    return _score_all(
        regressors.fit_boosted(aggregate_cells(get_train_rows(examples))), examples
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return its feature importances."""
    forest = fit_forest(get_train_rows(inputs.examples(spark, data_dir)))
    return feature_importances(spark, forest)


def train_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, log and save all five models, and return their test metrics with the best model flagged."""
    output_root = create_scratch_folder(spark, "training")
    return training.train_models(
        inputs.gold(spark, data_dir), DEFAULT_EXPERIMENT, output_root
    )["scores"]


def best_model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the best model's residual chart tables and return its test predictions with binned residuals."""
    predictions_df = compare_models(inputs.examples(spark, data_dir)).best_predictions(
        "reading_id"
    )
    training.write_residual_charts(
        predictions_df, create_scratch_folder(spark, "diagnostics")
    )
    return predictions_df


def model_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial dependence curves for all five models at each feature's deciles."""
    return compute_partial_dependence(compare_models(inputs.examples(spark, data_dir)))


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the linear model, then write and return its predictions for the source panel."""
    run_log = RunLog(spark, create_scratch_folder(spark, "runs"))
    model = training.train_baseline(
        inputs.gold(spark, data_dir), run_log, DEFAULT_EXPERIMENT
    )
    predictions_df = training.score_panel(load(spark, data_dir, "energy_panel"), model)
    return create_scratch_table(spark, "scored_panel").replace(predictions_df)


def country_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the linear model, grouped by country to prevent leakage from resends."""
    return validation.cross_validate(
        inputs.examples(spark, data_dir), "country", folds=5
    )


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the decision tree's test errors on country-years seen and unseen during training.

    The split is row-level, so most test rows have a near-duplicate in the training set. The gap between
    the two result rows shows how well the holdout metrics reflect performance on unseen country-years.
    """
    examples = inputs.examples(spark, data_dir)
    tree = regressors.fit_tree(aggregate_cells(get_train_rows(examples)))
    return validation.evaluate_by_key_overlap(
        examples, tree, COUNTRY_YEAR
    ).withColumnRenamed("keys", "country_years")


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model on each of the ten latest years, training on the preceding years."""
    return validation.backtest(inputs.examples(spark, data_dir), years=10).drop("r2")


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search three depths and two tree counts, then log and save the forest with the best validation score."""
    param_grid = [
        ForestShape(max_depth, num_trees)
        for max_depth, num_trees in product((3, 5, 8), (10, 20))
    ]
    tuning_result = validation.tune_forest(inputs.examples(spark, data_dir), param_grid)
    if tuning_result.model is not None:
        log_entry = RunLog(spark, create_scratch_folder(spark, "runs")).begin(
            DEFAULT_EXPERIMENT
        )
        log_entry.log_model(RANDOM_FOREST, tuning_result.model, tuning_result.scores)
    return tuning_result.table


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test error after each of the 20 boosting rounds."""
    return validation.compute_boosting_curve(inputs.examples(spark, data_dir))


def missing_intensity_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing carbon intensities and write them to a separate partition from the labelled test rows."""
    estimates = training.estimate_missing(inputs.gold(spark, data_dir))
    return (
        create_scratch_table(spark, "estimates")
        .replace(estimates, partition_by=["role"])
        .select(*estimates.columns)
    )


def _score_all(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    return predict(model, examples).select(
        "reading_id", "is_train", "label", "prediction"
    )
