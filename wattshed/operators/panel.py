"""Panel analyses on data deduplicated to one row per country and year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.numbers import (
    finite_or_null,
    pearson,
    reported_or_null,
    sample_stddev,
    has_multiple_values,
)
from wattshed.operators.events import decode_events
from wattshed.operators.keyed import last_per_key, get_latest_readings
from wattshed.operators.ranking import top_per_group
from wattshed.schema import COUNTRY_YEAR, FUEL_COLUMNS, TARGET

PANEL_MEASURES = (
    "population",
    "gdp",
    "electricity_generation",
    "carbon_intensity_elec",
)


def deduplicate_panel(
    source_df: DataFrame, measures: Sequence[str] = PANEL_MEASURES
) -> DataFrame:
    """Deduplicate the source by country and year, keeping the maximum finite value of each measure."""
    max_exprs = (F.max(finite_or_null(name)).alias(name) for name in measures)
    return source_df.dropna(subset=COUNTRY_YEAR).groupBy(*COUNTRY_YEAR).agg(*max_exprs)


def interpolate_gaps(source_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One ``figure`` per country, year and measure, with its ``origin``: reported, interpolated or missing.

    A gap is bridged by a straight line between the nearest years that report the measure, if there is one on
    each side. The windows run over one row per year, however often a country was sent.
    """
    long_df = deduplicate_panel(source_df, measures).unpivot(
        list(COUNTRY_YEAR), list(measures), "measure", "figure"
    )
    known_point = F.when(F.col("figure").isNotNull(), F.struct("year", "figure"))
    series_window = Window.partitionBy("country", "measure")
    neighbours = {
        "before": F.last(known_point, ignorenulls=True).over(
            series_window.orderBy("year")
        ),
        "after": F.last(known_point, ignorenulls=True).over(
            series_window.orderBy(F.desc("year"))
        ),
    }
    prev_year, next_year, prev_value, next_value = (
        F.col(f"{side}.{field}") for field in ("year", "figure") for side in neighbours
    )
    is_interpolated = prev_year < next_year
    fraction = F.try_divide(
        F.col("year") - prev_year.cast("bigint"), next_year - prev_year.cast("bigint")
    )
    origin = (
        F.when(is_interpolated, "interpolated")
        .when(F.col("figure").isNull(), "missing")
        .otherwise("reported")
    )
    return long_df.withColumns(neighbours).select(
        *COUNTRY_YEAR,
        "measure",
        F.coalesce("figure", prev_value + (next_value - prev_value) * fraction).alias(
            "figure"
        ),
        origin.alias("origin"),
        F.when(is_interpolated, prev_year).alias("year_before"),
        F.when(is_interpolated, next_year).alias("year_after"),
    )


def find_revisions(
    previous_df: DataFrame, current_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return the values that differ between two source snapshots, for country-years present in both."""

    def prepare_snapshot(df: DataFrame, output_column: str) -> DataFrame:
        return deduplicate_panel(df, measures).select(
            *COUNTRY_YEAR, F.array(*measures).alias(output_column)
        )

    old, new = F.col("old_value"), F.col("new_value")
    value_pairs = F.arrays_zip(F.lit(list(measures)).alias("measure"), old, new)
    return (
        prepare_snapshot(previous_df, "old_value")
        .join(prepare_snapshot(current_df, "new_value"), list(COUNTRY_YEAR))
        .select(*COUNTRY_YEAR, F.inline(value_pairs))
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "change",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "withdrawn")
            .otherwise("restated"),
        )
    )


def upsert_readings(panel_df: DataFrame, silver: DataFrame) -> DataFrame:
    """Upsert the latest reading for each key into the panel. Zero-filled values never overwrite existing ones.

    ``action`` records the merge outcome, and ``reading_id`` identifies the reading that was applied.
    """
    existing_df = panel_df.select(*COUNTRY_YEAR, F.struct(*PANEL_MEASURES).alias("old"))
    action = (
        F.when(F.isnull("reading_id"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
    )
    return existing_df.join(
        get_latest_readings(silver, PANEL_MEASURES), list(COUNTRY_YEAR), "full"
    ).select(
        *COUNTRY_YEAR,
        *(
            F.coalesce(reported_or_null(name), f"old.{name}").alias(name)
            for name in PANEL_MEASURES
        ),
        action.alias("action"),
        "reading_id",
    )


def fuel_mix(bronze: DataFrame) -> DataFrame:
    """Aggregate electricity by year and fuel, using the latest message for each country and year."""
    columns = tuple(FUEL_COLUMNS.values())
    events_df = decode_events(bronze, columns).select(
        "message_id", *COUNTRY_YEAR, *columns
    )
    latest_df = last_per_key(
        events_df.dropna(subset=COUNTRY_YEAR), COUNTRY_YEAR, ["message_id"]
    )
    fuel_exprs = [F.col(column).alias(fuel) for fuel, column in FUEL_COLUMNS.items()]
    return (
        latest_df.unpivot("year", fuel_exprs, "fuel", "electricity")
        .groupBy("year", "fuel")
        .agg(
            F.count("electricity").alias("reporting_countries"),
            F.sum("electricity").alias("total_electricity"),
        )
    )


def weighted_mix(gold: DataFrame) -> DataFrame:
    """Compute the yearly generation-weighted power mix and carbon intensity across all generating countries."""
    generation = F.col("electricity_generation")
    latest_df = get_latest_readings(
        gold,
        [
            "electricity_generation",
            "renewables_electricity",
            "fossil_electricity",
            TARGET,
        ],
    )
    intensity_weight = F.when(F.col(TARGET) != 0, generation)
    return (
        latest_df.filter(generation > 0)
        .groupBy("year")
        .agg(
            F.count("*").alias("countries"),
            F.sum(generation).alias("total_generation"),
            (F.sum("renewables_electricity") / F.sum(generation)).alias(
                "renewable_share"
            ),
            (F.sum("fossil_electricity") / F.sum(generation)).alias("fossil_share"),
            (F.sum(F.col(TARGET) * intensity_weight) / F.sum(intensity_weight)).alias(
                "weighted_intensity"
            ),
        )
    )


def decompose_intensity_change(gold: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in generation-weighted carbon intensity into two additive effects.

    ``country_effect`` measures intensity changes within countries, and ``mix_effect`` measures shifts in
    generation share between countries. Each holds the other factor at its mean over both years.
    Only countries that report both years are included, so missing data is not mistaken for a change.
    """
    country_window = Window.partitionBy("country").orderBy("year")
    latest_df = get_latest_readings(gold, ["electricity_generation", TARGET]).select(
        *COUNTRY_YEAR,
        F.col("electricity_generation").alias("power"),
        F.col(TARGET).alias("rate"),
    )
    year_pairs_df = (
        latest_df.filter("power > 0 AND rate != 0")
        .withColumn(
            "before", F.lag(F.struct("year", "power", "rate")).over(country_window)
        )
        .filter("before.year + 1 = year")
    )

    def weighted_mean(value_column: str, weight_column: str) -> Column:
        return F.sum(F.col(value_column) * F.col(weight_column)) / F.sum(weight_column)

    old_mean = weighted_mean("before.rate", "before.power")
    new_mean = weighted_mean("rate", "power")
    country_effect = (
        weighted_mean("rate", "before.power")
        - old_mean
        + new_mean
        - weighted_mean("before.rate", "power")
    ) / 2
    return year_pairs_df.groupBy("year").agg(
        F.count("*").alias("countries"),
        old_mean.alias("previous_intensity"),
        new_mean.alias("intensity"),
        country_effect.alias("country_effect"),
        (new_mean - old_mean - country_effect).alias("mix_effect"),
    )


def top_risk_countries(gold: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` countries per year by positive carbon risk score, breaking ties by name."""
    at_risk_df = get_latest_readings(gold, ["carbon_risk_score"]).filter(
        F.col("carbon_risk_score") > 0
    )
    ranked_df = top_per_group(
        at_risk_df, ["year"], [F.desc("carbon_risk_score"), "country"], count
    )
    return ranked_df.select(
        "year", "position", "country", "reading_id", "carbon_risk_score"
    )


def reported_intensities(silver: DataFrame) -> DataFrame:
    """Return the ``intensity`` for each country and year whose latest reading reports one."""
    return (
        get_latest_readings(silver, [TARGET])
        .select(*COUNTRY_YEAR, reported_or_null(TARGET).alias("intensity"))
        .dropna()
    )


def yearly_changes(intensities_df: DataFrame) -> DataFrame:
    """Add the change per year since the country's previous report and the five-calendar-year rolling mean intensity.

    Window partitions hold one row per year, so they stay small even for the country with the most readings.
    """
    year = F.col("year").cast("bigint")
    country_window = Window.partitionBy("country").orderBy(year)
    previous_year = F.lag("year").over(country_window)
    change = F.col("intensity") - F.lag("intensity").over(country_window)
    return intensities_df.withColumns(
        {
            "previous_year": previous_year,
            "change_per_year": change / (year - previous_year),
            "five_year_mean": F.avg("intensity").over(
                country_window.rangeBetween(-4, 0)
            ),
        }
    )


def fit_linear_trends(intensities_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of intensity on year per country, excluding the placeholder year 0."""
    covariance = F.covar_samp("year", "intensity")
    slope = F.when(
        has_multiple_values("intensity"), F.try_divide(covariance, F.var_samp("year"))
    ).when(has_multiple_values("year"), 0.0)
    return (
        intensities_df.filter(F.col("year") != 0)
        .groupBy("country")
        .agg(
            F.count("*").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.avg("intensity").alias("mean_intensity"),
            slope.alias("slope"),
            pearson(
                covariance, sample_stddev("year"), sample_stddev("intensity")
            ).alias("correlation"),
        )
    )
