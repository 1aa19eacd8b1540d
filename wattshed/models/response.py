"""Partial dependence of each model on each feature, evaluated at the test set deciles."""

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.models.comparison import DECISION_TREE, Comparison
from wattshed.models.examples import get_test_rows
from wattshed.models.regressors import predict
from wattshed.operators.ranking import number_rows
from wattshed.runtime import create_small_dataframe
from wattshed.schema import MODEL_FEATURES

_SCHEMA = "model_name string, feature string, decile int, feature_value double, test_rows bigint, mean_prediction double"


def compute_partial_dependence(comparison: Comparison) -> DataFrame:
    """Compute each model's mean test prediction with one feature at a time fixed at each of its nine deciles.

    Tree models are constant within a cell of feature bins and the other models are linear, so each cell can be
    represented by its feature means. Only those means are scored, regardless of the test set size.
    """
    spark = comparison.examples.sparkSession
    test_df = get_test_rows(comparison.examples)
    if not comparison.models:
        return create_small_dataframe(spark, [], _SCHEMA)
    test_df = test_df.select(*(F.col(name).cast("double") for name in MODEL_FEATURES))
    row_count = comparison.scores[DECISION_TREE].rows
    deciles = _compute_deciles(test_df, row_count)
    grid = sorted({(feature, value) for (feature, _), value in deciles.items()})

    grid_array = F.arrays_zip(*(F.lit(list(column)) for column in zip(*grid)))
    cell_means_df = _compute_cell_means(
        test_df, comparison.models[DECISION_TREE].stages[0]
    )
    scored_df = cell_means_df.select(
        "*", F.inline(grid_array).alias("feature", "value")
    ).withColumns(
        {
            name: F.when(F.col("feature") == name, F.col("value")).otherwise(
                F.col(name)
            )
            for name in MODEL_FEATURES
        }
    )
    for name, model in comparison.models.items():
        scored_df = predict(model, scored_df).withColumnRenamed("prediction", name)
    weighted_means = (
        _clamp_to_column_range(F.sum(F.col(name) * F.col("weight")) / row_count, name)
        for name in comparison.models
    )
    mean_predictions = {
        row[:2]: row
        for row in scored_df.groupBy("feature", "value").agg(*weighted_means).collect()
    }
    points = (
        (
            name,
            feature,
            decile,
            value,
            row_count,
            mean_predictions[feature, value][name],
        )
        for name in comparison.models
        for (feature, decile), value in deciles.items()
    )
    return create_small_dataframe(spark, points, _SCHEMA)


def _compute_deciles(
    test_df: DataFrame, row_count: int
) -> dict[tuple[str, int], float]:
    """Compute the exact deciles of each feature using the nearest-rank method."""
    ranks = {decile: -(-decile * row_count // 10) for decile in range(1, 10)}
    ranked_df = number_rows(
        test_df.unpivot([], list(MODEL_FEATURES), "feature", "value"),
        ["feature"],
        ["value"],
    )
    decile_rows = ranked_df.filter(F.col("position").isin(*ranks.values())).collect()
    values = {(row.feature, row.position): row.value for row in decile_rows}
    return {
        (name, decile): values[name, rank]
        for name in MODEL_FEATURES
        for decile, rank in ranks.items()
    }


def _compute_cell_means(test_df: DataFrame, binning: Transformer) -> DataFrame:
    means = (_clamp_to_column_range(F.avg(name), name) for name in MODEL_FEATURES)
    return (
        binning.transform(test_df)
        .groupBy(*binning.getOutputCols())
        .agg(F.count("*").alias("weight"), *means)
        .select("weight", *MODEL_FEATURES)
    )


def _clamp_to_column_range(mean: Column, col_name: str) -> Column:
    """Clamp ``mean`` to the min and max of ``col_name``, since rounding error can push it out of range."""
    return F.least(F.greatest(mean, F.min(col_name)), F.max(col_name)).alias(col_name)
