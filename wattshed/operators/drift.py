"""Data drift detection: compare the distribution of new data with the training baseline."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.operators.statistics import limit_partitions, quantile_sketch

_RELATIVE_ERROR = 0.002

# Added to every count so that a bin that is empty on one side does not make the index infinite.
_SMOOTHING = 0.5


def population_stability(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    num_bins: int = 10,
) -> DataFrame:
    """Count both inputs in the baseline's quantile bins and compute each column's population stability index (PSI).

    A bin spans from the previous ``bin_end`` (exclusive) to its own (inclusive). ``stability_index`` is the sum of
    ``(q - p) * ln(q / p)`` over the bin proportions ``p`` and ``q``, or null if either input is empty. A PSI below
    0.1 is commonly considered stable, and above 0.25 indicates drift. The columns must be free of nulls and NaNs,
    as they are in the gold layer.
    """
    quantiles = (
        limit_partitions(baseline_df)
        .agg(*(quantile_sketch(name, num_bins, _RELATIVE_ERROR) for name in columns))
        .first()
    )
    bin_ends = [
        _bin_upper_bound(name, edges or []).alias(name)
        for name, edges in zip(columns, quantiles, strict=True)
    ]
    is_baseline = F.col("is_baseline")
    counts_df = (
        baseline_df.select(*bin_ends, F.lit(True).alias("is_baseline"))
        .unionByName(current_df.select(*bin_ends, F.lit(False).alias("is_baseline")))
        .unpivot("is_baseline", list(columns), "column_name", "bin_end")
        .groupBy("column_name", "bin_end")
        .agg(
            F.count_if(is_baseline).alias("baseline_rows"),
            F.count_if(~is_baseline).alias("current_rows"),
        )
    )
    column_window = Window.partitionBy("column_name")

    def compute_proportion(count_col: str) -> Column:
        smoothed = F.col(count_col) + _SMOOTHING
        return F.when(
            F.sum(count_col).over(column_window) > 0,
            smoothed / F.sum(smoothed).over(column_window),
        )

    expected = compute_proportion("baseline_rows")
    actual = compute_proportion("current_rows")
    return counts_df.withColumn(
        "stability_index",
        F.sum((actual - expected) * F.log(actual / expected)).over(column_window),
    )


def _bin_upper_bound(col_name: str, edges: Sequence[float]) -> Column:
    """Return the first of the ascending ``edges`` at or above the column value, or infinity if there is none."""
    return F.coalesce(
        *(F.when(F.col(col_name) <= edge, edge) for edge in dict.fromkeys(edges)),
        F.lit(math.inf)
    )
