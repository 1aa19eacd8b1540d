"""Export the dashboard's two extracts and build the tables for its filters and charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.jobs.outputs import replace_tables
from wattshed.jobs.report import RATIO_BINS
from wattshed.operators.distributions import Distribution
from wattshed.operators.joins import with_totals
from wattshed.operators.keyed import ensure_id_column
from wattshed.operators.scores import ERROR_METRICS, unpivot_metrics, rank_comparison
from wattshed.operators.selection import (
    Selection,
    filter_options,
    income_points,
    intensity_series,
)
from wattshed.runtime import run_concurrently
from wattshed.sources.extracts import Extracts

# Country is never null in gold, so a null in the extract represents an empty string.
_EMPTY_NAME = {"country": ""}


def export_extracts(gold_df: DataFrame, runs_df: DataFrame, extracts: Extracts) -> None:
    """Overwrite both extracts with the full gold table and the run scores from one model comparison."""
    writers = {
        "gold": lambda: extracts.write_gold(gold_df),
        "scores": lambda: extracts.write_scores(runs_df),
    }
    run_concurrently(extracts.spark, writers)


def refresh_dashboard(
    extracts: Extracts, selection: Selection, output_root: str
) -> dict[str, DataFrame]:
    """Overwrite and return all dashboard tables for ``selection``.

    The gold extract is parsed twice: once for the filter options and once for the selected rows. Chart
    tables are built from the stored copy of those rows.
    """
    gold_df, id_column = ensure_id_column(extracts.read_gold())
    scores_df = extracts.read_scores().withColumn(
        "line", F.monotonically_increasing_id()
    )
    extract_builders = {
        "filter_options": lambda: filter_options(gold_df.fillna(_EMPTY_NAME)),
        "rows": lambda: selection.apply(gold_df).fillna(_EMPTY_NAME),
        "error_metrics": lambda: unpivot_metrics(
            scores_df, ["model_name"], ERROR_METRICS
        ),
        "leaderboard": lambda: rank_comparison(
            scores_df.select("model_name", "r2", "line"), "line"
        ).drop("line"),
    }
    tables = replace_tables(extracts.spark, output_root, extract_builders)
    selected_df = tables["rows"]
    selection_builders = {
        "selection": lambda: _summarize_selection(
            selection, tables["filter_options"], selected_df
        ),
        "intensity_series": lambda: intensity_series(selected_df, id_column),
        "income_points": lambda: income_points(selected_df, id_column),
        "renewable_histogram": lambda: renewable_histograms(selected_df),
    }
    return tables | replace_tables(extracts.spark, output_root, selection_builders)


def renewable_histograms(gold_df: DataFrame) -> DataFrame:
    """Compute a renewable ratio histogram per country, using shared bins so they can be overlaid."""
    return Distribution.of(gold_df, "renewable_ratio").histogram(
        RATIO_BINS, series=["country"]
    )


def _summarize_selection(
    selection: Selection, options_df: DataFrame, selected_df: DataFrame
) -> DataFrame:
    """Return one row with the applied year range (the extract's full range by default) and selected row count."""
    year_range_df = options_df.agg(
        F.coalesce(F.lit(selection.year_from), F.min("min_year")).alias("year_from"),
        F.coalesce(F.lit(selection.year_to), F.max("max_year")).alias("year_to"),
    )
    return with_totals(
        year_range_df, selected_df.agg(F.count("*").alias("selected_rows"))
    )
