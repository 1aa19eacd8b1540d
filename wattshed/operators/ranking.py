"""Top-N and row numbering operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.operators.joins import with_group_summary
from wattshed.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    output_column: str = "position",
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``output_column``.

    Spark pushes rank limits of up to 1,000 below the shuffle, so each task emits at most ``count``
    rows per group. For larger limits, filter the result of ``number_rows``.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_column, position).filter(F.col(output_column) <= count)


def top_distinct_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Apply ``top_per_group`` to distinct rows. ``order_by`` must break all ties between non-identical rows.

    Each partition first selects its local top rows, so only those are shuffled for deduplication. The window
    key includes the partition id, so copies of a heavily duplicated row stay distributed and add no skew.
    """
    partition_window = Window.partitionBy(*group_by, "_partition").orderBy(*order_by)
    candidates_df = (
        df.withColumn("_partition", F.spark_partition_id())
        .withColumn("_rank", F.dense_rank().over(partition_window))
        .filter(F.col("_rank") <= count)
    )
    return top_per_group(
        candidates_df.select(*df.columns).distinct(), group_by, order_by, count
    )


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str = "position",
) -> DataFrame:
    """Number rows from 1 within each group, or across the whole table if ``group_by`` is empty.

    Range partitioning splits the sorted table evenly, so a large group spans many tasks. A row's number
    is its position within its partition plus the group's row count in earlier partitions. That offset is a
    running sum over per-partition counts rather than rows, and is joined to large groups without another shuffle.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    # Range boundaries are sampled. Materialize so that the counts and the join see the same partitions.
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        ),
        "numbering",
    )
    partition_stats_df = indexed_df.groupBy("_slice", *group_by).agg(
        F.count("*").alias("group_rows"), F.max("_place").alias("_last")
    )
    cumulative_count = F.sum("group_rows").over(
        Window.partitionBy(*group_by).orderBy("_slice")
    )
    offsets_df = partition_stats_df.withColumn(
        "_offset", cumulative_count - F.col("_last")
    )
    return with_group_summary(indexed_df, offsets_df, ["_slice", *group_by]).select(
        *df.columns, (F.col("_place") + F.col("_offset")).alias(output_column)
    )
