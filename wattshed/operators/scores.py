"""Model score tables: long format, leaderboards, best runs and history. Inputs have one row per run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.numbers import finite_or_null, is_finite
from wattshed.operators.ranking import number_rows, top_per_group

METRICS = ("rmse", "mae", "r2")

# R2 is unitless and cannot share an axis with the error metrics.
ERROR_METRICS = ("rmse", "mae")


def unpivot_metrics(
    runs_df: DataFrame, id_columns: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot to one row per run and uppercase ``metric`` name. Failed runs are retained with null scores."""
    return runs_df.unpivot(
        list(id_columns),
        [F.col(name).alias(name.upper()) for name in metrics],
        "metric",
        "score",
    )


def build_leaderboard(
    runs_df: DataFrame, group_by: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Assign each run a ``position`` by descending R2. An undefined R2 becomes null and ranks last."""
    ranked_df = number_rows(
        runs_df.withColumn("r2", finite_or_null("r2")),
        group_by,
        [F.desc_nulls_last("r2"), tiebreaker],
    )
    return ranked_df.withColumn("position", F.col("position").cast("int"))


def rank_comparison(runs_df: DataFrame, tiebreaker: str) -> DataFrame:
    """Rank the runs of a single comparison by R2. The window is unpartitioned, so the input should be small."""
    position = F.row_number().over(Window.orderBy(F.desc_nulls_last("r2"), tiebreaker))
    return runs_df.withColumn("r2", finite_or_null("r2")).withColumn(
        "position", position
    )


def get_best_runs(runs_df: DataFrame) -> DataFrame:
    """Return each comparison's best run by finite R2 and its margin over the next. Ties go to the earlier run."""
    order_by = [F.desc("r2"), "run_id"]
    top_two_df = top_per_group(
        runs_df.filter(is_finite("r2")), ["comparison_id"], order_by, 2
    )
    next_r2 = F.lead("r2").over(Window.partitionBy("comparison_id").orderBy(*order_by))
    return (
        top_two_df.withColumn("r2_lead", F.col("r2") - next_r2)
        .filter("position = 1")
        .drop("position")
    )


def get_latest_comparison(runs_df: DataFrame) -> DataFrame:
    """Return the runs with the highest comparison id, deduplicated by run id."""
    latest_id = runs_df.agg(F.max("comparison_id")).scalar()
    return runs_df.filter(F.col("comparison_id") == latest_id).dropDuplicates(
        ["run_id"]
    )


def history(runs_df: DataFrame) -> DataFrame:
    """Return run and failure counts, best R2, mean RMSE and the latest run for each experiment and model."""
    latest_run = F.max(F.struct("started_at", "run_id"))
    return runs_df.groupBy("experiment", "model_name").agg(
        F.count("*").alias("runs"),
        F.count_if(F.coalesce(*METRICS).isNull()).alias("failed_runs"),
        F.max(finite_or_null("r2")).alias("best_r2"),
        F.avg(finite_or_null("rmse")).alias("mean_rmse"),
        latest_run["run_id"].alias("latest_run_id"),
        latest_run["started_at"].alias("latest_started_at"),
    )
