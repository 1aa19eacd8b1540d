"""Residual analysis and regression metrics. Inputs must have ``label`` and ``prediction`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.numbers import is_finite, has_multiple_values
from wattshed.operators.joins import prefilter_by_keys, with_group_summary
from wattshed.operators.ranking import top_distinct_per_group
from wattshed.schema import COUNTRY_YEAR
from wattshed.sources.scratch import materialize

RESIDUAL_BINS = 40

# Cell width in the actual vs. predicted chart, in grams per kWh.
GRID_CELL_WIDTH = 25


def is_scored() -> Column:
    """Return whether the row has a finite label and a finite prediction."""
    return is_finite("label") & is_finite("prediction")


def with_residuals(predictions_df: DataFrame) -> DataFrame:
    """Filter to scored rows and add ``residual``, the label minus the prediction."""
    return predictions_df.filter(is_scored()).withColumn(
        "residual", F.col("label") - F.col("prediction")
    )


def metric_columns() -> list[Column]:
    """Return aggregates for scored and skipped row counts, RMSE, MAE and R2. R2 is null for a constant label."""
    label = F.when(is_scored(), F.col("label"))
    error = label - F.col("prediction")
    mse = F.avg(error * error)
    mae = F.avg(F.abs(error))
    return [
        F.count(label).alias("scored_rows"),
        F.count_if(label.isNull()).alias("skipped_rows"),
        # When all errors have the same magnitude, rounding could put RMSE slightly below MAE.
        F.greatest(F.sqrt(mse), mae).alias("rmse"),
        mae.alias("mae"),
        F.when(
            has_multiple_values(label), 1 - F.try_divide(mse, F.var_pop(label))
        ).alias("r2"),
    ]


def prediction_grid(
    predictions_df: DataFrame, cell_width: float = GRID_CELL_WIDTH
) -> DataFrame:
    """Build a 2D histogram of actual vs. predicted values for each model, along with its label range."""
    counts_df = (
        predictions_df.filter(is_scored())
        .groupBy(
            "model_name",
            F.floor(F.col("label") / cell_width).alias("label_cell"),
            F.floor(F.col("prediction") / cell_width).alias("prediction_cell"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("label").alias("lowest"),
            F.max("label").alias("highest"),
        )
    )
    cells_df = materialize(counts_df, "grid")
    label_ranges_df = cells_df.groupBy("model_name").agg(
        F.count("*").alias("group_rows"),
        F.min("lowest").alias("label_min"),
        F.max("highest").alias("label_max"),
    )
    return with_group_summary(cells_df, label_ranges_df, ["model_name"]).drop(
        "lowest", "highest", "group_rows"
    )


def errors_by_country(predictions_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Compute error metrics per model and country. Predictions with no matching reading get a null country.

    Errors are pre-aggregated per reading, so a frequently scored reading cannot skew the join.
    """
    residual = F.col("residual")
    reading_totals_df = (
        with_residuals(predictions_df)
        .groupBy("reading_id", "model_name")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("label") == 0).alias("zero_labels"),
            F.sum(residual * residual).alias("squares"),
            F.sum(F.abs(residual)).alias("distances"),
            F.sum("label").alias("labels"),
            F.sum("prediction").alias("predictions"),
        )
    )
    row_count = F.sum("rows")
    return (
        reading_totals_df.join(
            readings_df.select("reading_id", "country"), "reading_id", "left"
        )
        .groupBy("model_name", "country")
        .agg(
            row_count.alias("scored_rows"),
            F.sum("zero_labels").alias("zero_label_rows"),
            F.sqrt(F.sum("squares") / row_count).alias("rmse"),
            (F.sum("distances") / row_count).alias("mae"),
            (F.sum("labels") / row_count).alias("mean_label"),
            (F.sum("predictions") / row_count).alias("mean_prediction"),
        )
    )


def top_residuals(
    predictions_df: DataFrame, readings_df: DataFrame, count: int
) -> DataFrame:
    """Return each model's top ``count`` distinct predictions by absolute residual, with their country and year."""
    order_by = [F.abs("residual").desc(), "reading_id", "label", "prediction"]
    ranked_df = top_distinct_per_group(
        with_residuals(predictions_df), ["model_name"], order_by, count
    )
    residuals_df = materialize(ranked_df, "misses")
    lookup_df = prefilter_by_keys(
        readings_df.select("reading_id", *COUNTRY_YEAR), residuals_df, ["reading_id"]
    )
    return residuals_df.join(lookup_df, "reading_id", "left").select(
        "model_name",
        "position",
        "reading_id",
        *COUNTRY_YEAR,
        "label",
        "prediction",
        "residual"
    )
