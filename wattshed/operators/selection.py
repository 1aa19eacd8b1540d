"""Dashboard filters and chart datasets built from the readings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.operators.joins import null_safe_join, prefilter_by_keys, with_totals
from wattshed.operators.ranking import number_rows, top_per_group
from wattshed.schema import COUNTRY_YEAR, SEED, TARGET
from wattshed.sources.scratch import materialize

# Countries selected by default when the dashboard opens.
DEFAULT_COUNTRIES = ("Turkey", "Germany", "United States")

BUBBLE_AXES = ("gdp_per_capita", "energy_efficiency_score")


@dataclass(frozen=True)
class Selection:
    """A filter on an inclusive year range and exact country names. Unset bounds and empty ``countries`` match all."""

    year_from: int | None = None
    year_to: int | None = None
    countries: tuple[str, ...] = DEFAULT_COUNTRIES

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter to the selected rows, using conditions simple enough for predicate pushdown.

        A null country matches the empty string, because empty names are read back from CSV extracts as null.
        """
        if self.year_from is not None:
            df = df.filter(F.col("year") >= self.year_from)
        if self.year_to is not None:
            df = df.filter(F.col("year") <= self.year_to)
        if not self.countries:
            return df
        is_selected = F.col("country").isin(*self.countries)
        return df.filter(
            (is_selected | F.isnull("country")) if "" in self.countries else is_selected
        )


def filter_options(readings_df: DataFrame) -> DataFrame:
    """List the countries in code point order, each with the global minimum and maximum year."""
    year_bounds = (
        F.min("min_year").alias("min_year"),
        F.max("max_year").alias("max_year"),
    )
    years_df = readings_df.select(
        "country", F.col("year").alias("min_year"), F.col("year").alias("max_year")
    )
    countries_df = materialize(
        years_df.groupBy("country").agg(*year_bounds), "countries"
    )
    numbered_df = number_rows(countries_df.select("country"), [], ["country"])
    options_df = numbered_df.withColumn(
        "is_default", F.col("country").isin(*DEFAULT_COUNTRIES)
    )
    return with_totals(options_df, countries_df.agg(*year_bounds))


def selection_sizes(readings_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Compute the row count, distinct country count and year range of each saved selection in a single scan.

    Readings are pre-aggregated by country and year. Each country is counted only at its first year in the
    range, which turns the distinct count into a sum. Selections with no country filter can then use
    totals per (year, previous year) pair instead of joining to every country.
    """
    previous_year = F.lag("year").over(Window.partitionBy("country").orderBy("year"))
    wildcard_scope = F.lit(None).cast("string")
    selected_countries = F.array_distinct(F.array_compact("countries"))
    scopes = F.when(F.size("countries") > 0, selected_countries).otherwise(
        F.array(wildcard_scope)
    )
    selection_scopes_df = selections_df.withColumn("scope", F.explode(scopes))
    country_years_df = (
        readings_df.groupBy(*COUNTRY_YEAR)
        .count()
        .withColumn("previous_year", previous_year)
        .withColumn("scope", F.explode(F.array("country", wildcard_scope)))
    )
    year_pair_totals_df = (
        prefilter_by_keys(country_years_df, selection_scopes_df, ["scope"])
        .groupBy("scope", "year", "previous_year")
        .agg(F.sum("count").alias("span_rows"), F.count("*").alias("span_countries"))
    )
    year = F.col("year")
    year_from = F.col("year_from")
    in_range = year.between(F.coalesce(year_from, year), F.coalesce("year_to", year))
    matched_df = null_safe_join(
        year_pair_totals_df, selection_scopes_df, ["scope"]
    ).filter(in_range)
    is_first_in_range = F.isnull("previous_year") | (F.col("previous_year") < year_from)
    return (
        matched_df.unionByName(
            selections_df.select("selection_id"), allowMissingColumns=True
        )
        .groupBy("selection_id")
        .agg(
            F.zeroifnull(F.sum("span_rows")).alias("selected_rows"),
            F.zeroifnull(
                F.sum(F.when(is_first_in_range, F.col("span_countries")))
            ).alias("selected_countries"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
        )
    )


def intensity_series(gold: DataFrame, id_column: str) -> DataFrame:
    """Return each reading's carbon intensity, numbered within its country in plot order (year, then id)."""
    points_df = gold.select(*COUNTRY_YEAR, id_column, TARGET)
    numbered_df = number_rows(points_df, ["country"], ["year", id_column], "point_no")
    return numbered_df.select("country", "point_no", "year", id_column, TARGET)


def income_points(gold: DataFrame, id_column: str) -> DataFrame:
    """Return one bubble chart point per reading: GDP per capita vs. energy efficiency, sized by population."""
    return gold.select(id_column, *COUNTRY_YEAR, *BUBBLE_AXES, "population")


def sample_per_group(
    df: DataFrame, group_column: str, id_column: str, size: int, seed: int = SEED
) -> DataFrame:
    """Take a uniform, deterministic sample of up to ``size`` rows per group by keeping the lowest id hashes.

    ``sample_no`` is assigned in id order, and ``weight`` is ``group_rows`` divided by the group's sample size.
    """
    sample_df = top_per_group(
        df,
        [group_column],
        [F.xxhash64(F.lit(seed), id_column), id_column],
        size,
        "sample_no",
    )
    counts_df = df.groupBy(group_column).agg(F.count("*").alias("group_rows"))
    sample_no = F.row_number().over(Window.partitionBy(group_column).orderBy(id_column))
    weight = F.col("group_rows") / F.least("group_rows", F.lit(size))
    return null_safe_join(
        sample_df.withColumn("sample_no", sample_no), counts_df, [group_column]
    ).withColumn("weight", weight)
