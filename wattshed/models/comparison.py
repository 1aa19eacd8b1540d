"""Comparison of five regression models on the same train/test split."""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.models.cells import aggregate_cells
from wattshed.models.examples import get_test_rows, get_train_rows
from wattshed.models.forest import DEFAULT_FOREST_PARAMS, grow_forest
from wattshed.models.moments import compute_moments
from wattshed.models.regressors import (
    fit_boosted,
    fit_gaussian,
    fit_linear,
    fit_tree,
    predict,
)
from wattshed.models.validation import Scores, evaluate_all
from wattshed.operators.distributions import bin_number
from wattshed.operators.joins import with_totals
from wattshed.operators.residuals import RESIDUAL_BINS, with_residuals
from wattshed.runtime import run_concurrently, create_small_dataframe
from wattshed.sources.scratch import materialize

# Model names used when logging runs, in comparison order.
LINEAR_REGRESSION = "Linear_Regression"
DECISION_TREE = "Decision_Tree"
RANDOM_FOREST = "Random_Forest"
GRADIENT_BOOSTED_TREES = "Gradient_Boosted_Trees"
GAUSSIAN_GLM = "Generalized_Linear_Reg"


@dataclass(frozen=True)
class Comparison:
    """Fitted models and their test scores, keyed by name. Both are empty if the training or test set is empty."""

    examples: DataFrame
    train_rows: int = 0
    models: dict[str, PipelineModel] = field(default_factory=dict)
    scores: dict[str, Scores] = field(default_factory=dict)

    @property
    def best(self) -> str | None:
        """The name of the model with the highest R2, ignoring undefined values. Ties go to the earlier model."""
        eligible = [
            name
            for name, scores in self.scores.items()
            if scores.r2 is not None and math.isfinite(scores.r2)
        ]
        return max(eligible, key=lambda name: self.scores[name].r2, default=None)

    def table(self) -> DataFrame:
        """Return one row of scores per model."""
        rows = (
            (name, position, self.train_rows, *scores, name == self.best)
            for position, (name, scores) in enumerate(self.scores.items(), start=1)
        )
        schema = (
            "model_name string, position int, train_rows bigint, test_rows bigint, "
            "rmse double, mae double, r2 double, is_best boolean"
        )
        return create_small_dataframe(self.examples.sparkSession, rows, schema)

    def best_predictions(self, id_column: str) -> DataFrame:
        """Return the best model's prediction and binned residual for each test row, along with the label range."""
        predictions = predict(self.models.get(self.best), get_test_rows(self.examples))
        name = F.lit(self.best).cast("string").alias("model_name")
        scored = materialize(
            with_residuals(predictions.select(id_column, name, "label", "prediction")),
            "residuals",
        )
        ranges = scored.agg(
            F.min("label").alias("label_min"),
            F.max("label").alias("label_max"),
            F.min("residual").alias("low"),
            F.max("residual").alias("high"),
        )
        residual_bin = bin_number(
            F.col("residual"), F.col("low"), F.col("high"), RESIDUAL_BINS
        )
        return with_totals(scored, ranges).select(
            *scored.columns,
            residual_bin.alias("residual_bin"),
            "label_min",
            "label_max"
        )


def compare_models(
    examples: DataFrame,
    on_fitted: Callable[[str, PipelineModel], None] = lambda name, model: None,
) -> Comparison:
    """Fit the five models concurrently and evaluate them. ``on_fitted`` is called as each model finishes training.

    The models share table scans and no rows are cached. The table is scanned five times: once each for the
    moments, the bins, the cells used by all tree models, the Gaussian GLM and the evaluation.
    """
    train = get_train_rows(examples)
    test = get_test_rows(examples)
    moments = compute_moments(train)
    if moments is None or test.isEmpty():
        return Comparison(examples)
    cells = aggregate_cells(train, bootstraps=DEFAULT_FOREST_PARAMS.trees)
    trainers = {
        LINEAR_REGRESSION: partial(fit_linear, moments),
        DECISION_TREE: partial(fit_tree, cells),
        RANDOM_FOREST: partial(grow_forest, cells),
        GRADIENT_BOOSTED_TREES: partial(fit_boosted, cells),
        GAUSSIAN_GLM: partial(fit_gaussian, train, moments),
    }

    def fit_model(name: str) -> PipelineModel:
        model = trainers[name]()
        on_fitted(name, model)
        return model

    models = run_concurrently(
        examples.sparkSession, {name: partial(fit_model, name) for name in trainers}
    )
    scores = evaluate_all(models, test)
    # The two linear models are mathematically equivalent, so floating-point error must not break their tie.
    rmse_values = (scores[GAUSSIAN_GLM].rmse, scores[LINEAR_REGRESSION].rmse)
    if None not in rmse_values and math.isclose(*rmse_values):
        scores[GAUSSIAN_GLM] = scores[LINEAR_REGRESSION]
    return Comparison(examples, moments.rows, models, scores)
