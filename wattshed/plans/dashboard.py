"""Queries for the dashboard's filters and charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.jobs.dashboard import (
    export_extracts,
    refresh_dashboard,
    renewable_histograms,
)
from wattshed.operators.joins import with_totals
from wattshed.operators.scores import get_latest_comparison
from wattshed.operators.selection import (
    BUBBLE_AXES,
    Selection,
    filter_options,
    income_points,
    intensity_series,
    sample_per_group,
    selection_sizes,
)
from wattshed.plans import inputs
from wattshed.schema import COUNTRY_YEAR, GOLD_FEATURES, TARGET
from wattshed.sources.dataset import load
from wattshed.sources.extracts import Extracts, profile_extract
from wattshed.sources.scratch import create_scratch_folder


def export_dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold and the latest model scores as CSV, then read back and return the gold extract."""
    return _export_extracts(spark, data_dir).read_gold()


def extracts_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both extracts twice to the same paths, then profile each column using a plain CSV reader."""
    root = create_scratch_folder(spark, "extracts")
    _export_extracts(spark, data_dir, root)
    extracts = _export_extracts(spark, data_dir, root)
    gold_profile_df, scores_profile_df = (
        profile_extract(spark, extracts.path(name)).select(
            F.lit(name).alias("extract_name"), "*"
        )
        for name in ("gold", "scores")
    )
    return gold_profile_df.union(scores_profile_df)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard tables using the default filters and return the selected rows with selection totals."""
    tables = refresh_dashboard(
        _export_extracts(spark, data_dir),
        Selection(),
        create_scratch_folder(spark, "dashboard"),
    )
    selected_df = tables["rows"].select(
        "reading_id", *COUNTRY_YEAR, "population", TARGET, *GOLD_FEATURES
    )
    return with_totals(selected_df, tables["selection"])


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available filter options: the sorted countries and the year range."""
    return filter_options(inputs.silver(spark, data_dir))


def selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and countries matching each saved filter selection."""
    return selection_sizes(
        inputs.silver(spark, data_dir), load(spark, data_dir, "dashboard_selections")
    )


def country_intensity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's carbon intensity series from 1990 to 2020, with one numbered point per reading."""
    return intensity_series(
        Selection(1990, 2020, countries=()).apply(inputs.gold(spark, data_dir)),
        "reading_id",
    )


def bubble_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bubble chart points for the default countries from 2000 to 2020."""
    return income_points(
        Selection(2000, 2020).apply(inputs.gold(spark, data_dir)), "reading_id"
    )


def bubble_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bubble chart points for a uniform sample of up to 50 readings per country."""
    points_df = income_points(inputs.gold(spark, data_dir), "reading_id")
    sampled_df = sample_per_group(points_df, "country", "reading_id", size=50)
    return sampled_df.withColumnRenamed("group_rows", "country_rows").select(
        "country",
        "sample_no",
        "reading_id",
        "country_rows",
        "weight",
        "population",
        *BUBBLE_AXES
    )


def country_renewable_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a renewable ratio histogram for each default country, using shared bins."""
    return renewable_histograms(Selection().apply(inputs.gold(spark, data_dir)))


def _export_extracts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Extracts:
    extracts = Extracts(spark, root or create_scratch_folder(spark, "extracts"))
    latest_runs_df = get_latest_comparison(load(spark, data_dir, "model_scores"))
    export_extracts(inputs.gold(spark, data_dir), latest_runs_df, extracts)
    return extracts
