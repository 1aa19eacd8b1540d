"""Exploratory statistics of the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.jobs.report import (
    DESCRIBED_COLUMNS,
    RATIO_BINS,
    intensity_trend,
    unpivot_report,
    write_report,
)
from wattshed.operators import panel
from wattshed.operators.distributions import ROUGH_TERMS, Distribution
from wattshed.operators.drift import population_stability
from wattshed.operators.statistics import (
    correlations,
    describe,
    estimate_key_growth,
    approx_quantiles,
)
from wattshed.plans import inputs
from wattshed.schema import COUNTRY_YEAR, EVENT_KEY, MODEL_COLUMNS
from wattshed.sources.dataset import table_path
from wattshed.sources.layers import Layers
from wattshed.sources.scratch import create_scratch_folder


def gold_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold to a scratch folder, build the exploratory report on silver and gold, and return all its metrics."""
    silver_path = table_path(data_dir, "silver_readings")
    layers = Layers(
        spark, create_scratch_folder(spark, "layers"), elsewhere={"silver": silver_path}
    )
    layers.gold.replace(inputs.gold(spark, data_dir))
    return unpivot_report(write_report(layers, create_scratch_folder(spark, "report")))


def describe_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of GDP per capita, renewable ratio and carbon intensity."""
    return describe(inputs.gold(spark, data_dir), DESCRIBED_COLUMNS)


def yearly_mean_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean carbon intensity per year, including duplicates and zero-filled values."""
    return intensity_trend(inputs.gold(spark, data_dir))


def renewable_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the renewable ratio across all readings, with 30 equal-width bins."""
    return _renewable_ratio_distribution(spark, data_dir).histogram(RATIO_BINS)


def renewable_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve of the renewable ratio, including values scaled to overlay its histogram."""
    return _renewable_ratio_distribution(spark, data_dir).density(RATIO_BINS)


def renewable_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``renewable_density`` to within 0.1 percent of its peak, using 3 terms per cell instead of 16."""
    return (
        _renewable_ratio_distribution(spark, data_dir)
        .density(RATIO_BINS, terms=ROUGH_TERMS)
        .drop("scaled_count")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among the five model features and carbon intensity."""
    return correlations(inputs.gold(spark, data_dir), MODEL_COLUMNS)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quantiles that split each model feature and carbon intensity into 32 equal-frequency bins."""
    return approx_quantiles(inputs.gold(spark, data_dir), MODEL_COLUMNS, bins=32)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each model feature and the label between the stored readings and the topic's new events."""
    incoming_df = inputs.topic_gold(spark, data_dir, MODEL_COLUMNS)
    return population_stability(
        inputs.gold(spark, data_dir), incoming_df, MODEL_COLUMNS
    )


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct key counts by month, for sizing the deduplication state."""
    keys = {"event_keys": EVENT_KEY, "country_years": COUNTRY_YEAR}
    growth_df = estimate_key_growth(
        inputs.silver(spark, data_dir), "ingestion_time", keys
    )
    return growth_df.withColumnRenamed("row_count", "readings")


def yearly_weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly power mix and carbon intensity, weighted by each country's generation."""
    return panel.weighted_mix(inputs.gold(spark, data_dir))


def intensity_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year change in carbon intensity into within-country and mix effects."""
    return panel.decompose_intensity_change(inputs.gold(spark, data_dir))


def carbon_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the highest carbon risk score in each year."""
    return panel.top_risk_countries(inputs.gold(spark, data_dir), count=10)


def intensity_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's reported carbon intensities with their yearly change and five-year rolling mean."""
    return panel.yearly_changes(
        panel.reported_intensities(inputs.silver(spark, data_dir))
    )


def country_intensity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each country's carbon intensity to compare decarbonisation rates."""
    return panel.fit_linear_trends(
        panel.reported_intensities(inputs.silver(spark, data_dir))
    )


def _renewable_ratio_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    return Distribution.of(inputs.gold(spark, data_dir), "renewable_ratio")
