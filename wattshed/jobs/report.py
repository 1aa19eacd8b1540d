"""Build the exploratory data analysis report for the medallion layers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.jobs.outputs import replace_tables
from wattshed.operators.distributions import Distribution
from wattshed.operators.statistics import (
    correlation_pairs,
    count_rows,
    covariance_aggregates,
    summary_aggregates,
    trend,
)
from wattshed.schema import MODEL_COLUMNS, TARGET
from wattshed.sources.layers import Layers

DESCRIBED_COLUMNS = ("gdp_per_capita", "renewable_ratio", TARGET)
RATIO_BINS = 30

# The ID column and value columns used to unpivot each report section.
_SECTION_METRICS = {
    "layer": ("layer", ["row_count"]),
    "describe": (
        "column_name",
        ["row_count", "mean", "stddev", "min_value", "max_value"],
    ),
    "trend": ("year", ["mean_intensity"]),
    "histogram": ("bin", ["row_count"]),
    "density": ("point", ["scaled_count"]),
}


def intensity_trend(gold_df: DataFrame) -> DataFrame:
    """Compute the mean carbon intensity per year."""
    return trend(gold_df, "year", {"mean_intensity": TARGET})


def write_report(layers: Layers, report_dir: str) -> dict[str, DataFrame]:
    """Overwrite the report with one table per section and return the tables. Only the gold layer is required.

    Gold contains only finite numbers and is scanned four times: once for the global aggregates and once per chart.
    """
    gold_df = layers.gold.read(required=MODEL_COLUMNS)
    totals_df = gold_df.agg(
        F.count("*").alias("row_count"),
        summary_aggregates(DESCRIBED_COLUMNS),
        *covariance_aggregates(MODEL_COLUMNS)
    )
    totals_df = layers.spark.createDataFrame(totals_df.toArrow())
    summary_df = totals_df.select(F.inline("summaries"))
    ratio_distribution = Distribution.described(gold_df, "renewable_ratio", summary_df)

    def count_layer_rows() -> DataFrame:
        upstream_counts = (
            count_rows({name: df}, "layer")
            for name, df in layers.snapshots().items()
            if name != "gold"
        )
        return reduce(
            DataFrame.union,
            [
                *upstream_counts,
                totals_df.select(F.lit("gold").alias("layer"), "row_count"),
            ],
        )

    section_builders = {
        "layer": count_layer_rows,
        "describe": lambda: summary_df,
        "trend": lambda: intensity_trend(gold_df),
        "histogram": lambda: ratio_distribution.histogram(RATIO_BINS),
        "density": lambda: ratio_distribution.density(RATIO_BINS),
        "correlation": lambda: correlation_pairs(totals_df),
    }
    return replace_tables(layers.spark, report_dir, section_builders)


def unpivot_report(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the report into one long-format table with columns ``section``, ``item``, ``measure`` and ``figure``."""
    unpivoted_sections = {
        name: sections[name].unpivot(id_column, value_columns, "measure", "figure")
        for name, (id_column, value_columns) in _SECTION_METRICS.items()
    }
    unpivoted_sections["correlation"] = sections["correlation"]
    section_dfs = (
        df.toDF("item", "measure", "figure").select(
            F.lit(name).alias("section"),
            F.col("item").cast("string"),
            "measure",
            F.col("figure").cast("double"),
        )
        for name, df in unpivoted_sections.items()
    )
    return reduce(DataFrame.unionByName, section_dfs)
