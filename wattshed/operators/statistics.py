"""Summary statistics as DataFrames, each computed in one pass with partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.hashing import key_hash
from wattshed.functions.numbers import pearson, sample_stddev

# A HyperLogLog sketch with 2**15 registers has a standard error of about 0.6 percent.
_SKETCH_BITS = 15

_MAX_TASKS = 10_000


def count_rows(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return the ``row_count`` of each table, with the table name in ``name_column``."""
    count_dfs = (
        df.agg(F.lit(name).alias(name_column), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min and max as numbers rather than strings."""
    return df.agg(summary_aggregates(columns)).select(F.inline("summaries"))


def summary_aggregates(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that produces the rows of ``describe`` as an array of structs."""

    def describe_column(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("row_count"),
            F.avg(value).alias("mean"),
            sample_stddev(value).alias("stddev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return F.array(*map(describe_column, columns)).alias("summaries")


def trend(
    df: DataFrame,
    period_column: str,
    mean_columns: Mapping[str, str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``row_count``, unweighted means of ``mean_columns`` (alias to column) and ``extra_aggs`` per period."""
    mean_exprs = (F.avg(column).alias(name) for name, column in mean_columns.items())
    return df.groupBy(period_column).agg(
        F.count("*").alias("row_count"), *mean_exprs, *extra_aggs
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns, dropping rows where any is missing.

    The result is null for a constant column, where Spark's built-in ``corr`` fails under ANSI mode.
    """
    return correlation_pairs(
        df.dropna(subset=list(columns)).agg(*covariance_aggregates(columns))
    )


def covariance_aggregates(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return covariance and standard deviation aggregates for ``correlation_pairs``. Inputs must be non-null."""
    # The diagonal needs no separate aggregate. Skipping it keeps six columns within Spark's 100-field limit
    # for whole-stage code generation.
    covariances = (
        F.struct(
            F.lit([a, b]).alias("pair"),
            (F.lit(None) if a == b else F.covar_samp(a, b)).alias("covariance"),
        )
        for a, b in combinations_with_replacement(columns, 2)
    )
    stddevs = F.array(*(sample_stddev(name, F.count("*")) for name in columns))
    stddev_by_column = F.map_from_arrays(F.lit(list(columns)), stddevs)
    return F.array(*covariances).alias("triangle"), stddev_by_column.alias("deviations")


def correlation_pairs(summary_df: DataFrame) -> DataFrame:
    """Expand a single row of ``covariance_aggregates`` results into the output rows of ``correlations``."""
    a = F.get("pair", 0)
    b = F.get("pair", 1)
    stddevs = F.col("deviations")
    covariance = F.when(a == b, stddevs[a] * stddevs[b]).otherwise(F.col("covariance"))
    return (
        summary_df.select("deviations", F.inline("triangle"))
        .withColumn(
            "pair", F.explode(F.array_distinct(F.array("pair", F.reverse("pair"))))
        )
        .select(
            a.alias("column_a"),
            b.alias("column_b"),
            pearson(covariance, stddevs[a], stddevs[b]).alias("correlation"),
        )
    )


def limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count of a very large scan, for aggregations where each task emits a large partial result."""
    return df.coalesce(_MAX_TASKS)


def quantile_sketch(column: str, bins: int, rank_error: float) -> Column:
    """Return an aggregate for a column's equal-frequency bin boundaries, within the relative ``rank_error``."""
    probabilities = ", ".join(f"{i} / {bins}" for i in range(1, bins))
    return F.expr(
        f"percentile_approx(double(`{column}`), array({probabilities}), {round(1 / rank_error)})"
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], bins: int, rank_error: float = 0.0005
) -> DataFrame:
    """Return each column's approximate quantiles, numbered from 1, with its exact non-null count."""
    sketches = (
        F.struct(
            F.lit(name).alias("column_name"),
            quantile_sketch(name, bins, rank_error).alias("cuts"),
            F.count(name).alias("row_count"),
        )
        for name in columns
    )
    return (
        limit_partitions(df)
        .agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select("*", F.posexplode("cuts").alias("index", "cut_value"))
        .select(
            "column_name",
            (F.col("index") + 1).alias("cut_no"),
            "cut_value",
            "row_count",
        )
    )


def estimate_key_growth(
    df: DataFrame, time_column: str, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return cumulative totals by month: the exact ``row_count`` and an approximate distinct count for each key.

    Each task shuffles a fixed-size HyperLogLog sketch per month instead of raw keys. The running totals
    use a window over one row per month.
    """
    month = F.trunc(F.col(time_column).cast("date"), "month").alias("month_start")
    monthly_df = (
        limit_partitions(df)
        .groupBy(month)
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(key_hash(columns), _SKETCH_BITS).alias(name)
                for name, columns in keys.items()
            ),
        )
    )
    cumulative_window = Window.orderBy("month_start")
    return monthly_df.select(
        "month_start",
        F.sum("row_count").over(cumulative_window).alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                name
            )
            for name in keys
        ),
    )
