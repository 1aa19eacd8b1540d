"""Out-of-sample model evaluation: cross-validation by country, backtesting and hyperparameter tuning."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import add, lt, ne
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.hashing import draw_limit, stable_hash
from wattshed.models.cells import aggregate_cells
from wattshed.models.examples import get_test_rows, get_train_rows
from wattshed.models.forest import ForestShape, fit_forests
from wattshed.models.moments import compute_moments_by_group
from wattshed.models.regressors import fit_boosted, predict
from wattshed.operators.residuals import metric_columns
from wattshed.runtime import Name, create_small_dataframe

# Tuning fits on this fraction of all rows and validates on the rest of the training split.
TUNING_TRAIN_FRACTION = 0.6


class Scores(NamedTuple):
    """Regression metrics for a model on one dataset. R2 is None if the label is constant."""

    rows: int
    rmse: float | None = None
    mae: float | None = None
    r2: float | None = None


class TuningResult(NamedTuple):
    """Grid search results, plus the best forest and its test scores if one was selected."""

    table: DataFrame
    model: PipelineModel | None = None
    scores: Scores | None = None


def evaluate(model: PipelineModel, df: DataFrame) -> Scores:
    """Compute all metrics for a single model."""
    return evaluate_all({"model": model}, df)["model"]


def evaluate_all(
    models: Mapping[Name, PipelineModel], df: DataFrame
) -> dict[Name, Scores]:
    """Compute metrics for all models in one pass. Preprocessing shared by consecutive models runs once."""
    prediction_cols = {name: f"prediction_{index}" for index, name in enumerate(models)}
    for preprocessing_stages, names in groupby(
        models, key=lambda name: models[name].stages[:-1]
    ):
        prepared_df = PipelineModel(preprocessing_stages).transform(df)
        output_cols = df.columns
        for name in names:
            regressor = PipelineModel(models[name].stages[-1:])
            prepared_df = predict(regressor, prepared_df).withColumnRenamed(
                "prediction", prediction_cols[name]
            )
            output_cols = [*output_cols, prediction_cols[name]]
        df = prepared_df.select(output_cols)
    predictions_df = df.unpivot(
        "label", list(prediction_cols.values()), "model", "prediction"
    )
    scores_by_col = {
        row["model"]: Scores(row["scored_rows"], row["rmse"], row["mae"], row["r2"])
        for row in predictions_df.groupBy("model").agg(*metric_columns()).collect()
    }
    return {
        name: scores_by_col.get(col_name, Scores(rows=0))
        for name, col_name in prediction_cols.items()
    }


def cross_validate(df: DataFrame, group_col: str, folds: int) -> DataFrame:
    """Return OLS metrics per ``fold`` from grouped k-fold cross-validation. A group never spans folds."""
    folds_df = df.withColumn("fold", (stable_hash(group_col) % folds).cast("int"))
    return _evaluate_folds(folds_df, "fold", trains_on=ne)


def backtest(df: DataFrame, years: int) -> DataFrame:
    """Return OLS metrics for each of the latest ``years``, training on all earlier years (expanding window)."""
    test_years_df = df.select("year").distinct().orderBy(F.desc("year")).limit(years)
    first_test_year = test_years_df.agg(F.zeroifnull(F.min("year"))).first()[0]
    # All years before the first test year form a single fold that is only used for training.
    folds_df = df.withColumn(
        "test_year", F.greatest("year", F.lit(first_test_year - 1))
    )
    means = (
        F.avg("label").alias("mean_label"),
        F.avg("prediction").alias("mean_prediction"),
    )
    return _evaluate_folds(folds_df, "test_year", lt, *means).withColumn(
        "test_year", F.col("test_year").cast("int")
    )


def _evaluate_folds(
    df: DataFrame,
    fold_col: str,
    trains_on: Callable[[int, int], bool],
    *extra_aggs: Column,
) -> DataFrame:
    """Evaluate each test fold with an OLS fit on every ``fold`` for which ``trains_on(fold, test_fold)`` is true.

    One pass computes the moments for all fits, and a second computes all metrics.
    """
    moments = compute_moments_by_group(df, fold_col)
    prediction = F.lit(None).cast("double")
    train_count = F.lit(None).cast("bigint")
    for test_fold in moments:
        train_fold_moments = [
            moments[fold] for fold in sorted(moments) if trains_on(fold, test_fold)
        ]
        if train_fold_moments:
            train_moments = reduce(add, train_fold_moments)
            is_test_fold = F.col(fold_col) == test_fold
            prediction = F.when(
                is_test_fold, train_moments.least_squares().column()
            ).otherwise(prediction)
            train_count = F.when(is_test_fold, train_moments.rows).otherwise(
                train_count
            )
    return (
        df.withColumns({"prediction": prediction, "train_rows": train_count})
        .filter(F.isnotnull("train_rows"))
        .groupBy(fold_col, "train_rows")
        .agg(F.count("*").alias("test_rows"), *metric_columns(), *extra_aggs)
        .drop("scored_rows", "skipped_rows")
    )


def tune_forest(df: DataFrame, param_grid: Sequence[ForestShape]) -> TuningResult:
    """Select the forest with the lowest validation RMSE, breaking ties in favour of the simpler model.

    Only the selected forest is evaluated on the test set.
    """
    spark = df.sparkSession
    schema = (
        "max_depth int, trees int, fit_rows bigint, validation_rows bigint, test_rows bigint, "
        "validation_rmse double, is_chosen boolean, test_rmse double"
    )
    is_fit = F.col("draw") < draw_limit(TUNING_TRAIN_FRACTION)
    is_validation = F.col("is_train") & ~is_fit
    is_test = ~F.col("is_train")
    split_sizes = df.agg(*map(F.count_if, (is_fit, is_validation, is_test))).first()
    if not all(split_sizes):
        return TuningResult(create_small_dataframe(spark, [], schema))
    forests = fit_forests(get_train_rows(df.filter(is_fit)), param_grid)
    val_scores = evaluate_all(forests, df.filter(is_validation))
    best_params = min(param_grid, key=lambda params: (val_scores[params].rmse, params))
    test_scores = evaluate(forests[best_params], df.filter(is_test))
    rows = (
        (
            *params,
            *split_sizes,
            val_scores[params].rmse,
            params == best_params,
            test_scores.rmse if params == best_params else None,
        )
        for params in param_grid
    )
    return TuningResult(
        create_small_dataframe(spark, rows, schema), forests[best_params], test_scores
    )


def compute_boosting_curve(df: DataFrame) -> DataFrame:
    """Compute training and test RMSE after each boosting round, from one fit and one pass over the test set."""
    spark = df.sparkSession
    schema = "round_no int, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double"
    test_df = get_test_rows(df)
    cells = aggregate_cells(get_train_rows(df))
    test_count = test_df.count()
    if cells is None or test_count == 0:
        return create_small_dataframe(spark, [], schema)
    gbt_model = fit_boosted(cells).stages[-1]

    def compute_rmse_per_round(
        weighted_df: DataFrame, unexplained_variance: float = 0.0
    ) -> list[float]:
        losses = gbt_model.evaluateEachIteration(
            cells.assembler.transform(weighted_df), "squared"
        )
        return [math.sqrt(loss + unexplained_variance) for loss in losses]

    train_rmse = compute_rmse_per_round(cells.cells, cells.unexplained_variance())
    test_rmse = compute_rmse_per_round(
        cells.binning.transform(test_df).withColumn("weight", F.lit(1))
    )
    points = enumerate(zip(train_rmse, test_rmse, strict=True), start=1)
    return create_small_dataframe(
        spark,
        (
            (round_no, cells.rows, test_count, *rmse_pair)
            for round_no, rmse_pair in points
        ),
        schema,
    )


def evaluate_by_key_overlap(
    df: DataFrame, model: PipelineModel | None, keys: Sequence[str]
) -> DataFrame:
    """Compute test metrics separately for keys seen in training (``is_familiar``) and for unseen keys."""
    test_residual = F.when(~F.col("is_train"), F.col("label") - F.col("prediction"))
    per_key_df = (
        predict(model, df)
        .groupBy(*keys)
        .agg(
            F.bool_or("is_train").alias("is_familiar"),
            F.count(test_residual).alias("rows"),
            F.sum(test_residual * test_residual).alias("squares"),
            F.sum(F.abs(test_residual)).alias("distances"),
        )
    )
    return (
        per_key_df.filter("rows > 0")
        .groupBy("is_familiar")
        .agg(
            F.count("*").alias("keys"),
            F.sum("rows").alias("test_rows"),
            F.sqrt(F.sum("squares") / F.sum("rows")).alias("rmse"),
            (F.sum("distances") / F.sum("rows")).alias("mae"),
        )
    )
