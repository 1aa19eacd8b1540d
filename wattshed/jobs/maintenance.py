"""Batch table maintenance. All jobs in this module are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.errors import TableWriteError
from wattshed.operators.keyed import ensure_id_column, filter_new_rows
from wattshed.operators.panel import PANEL_MEASURES, upsert_readings
from wattshed.operators.refine import to_bronze, to_gold, to_silver
from wattshed.schema import COUNTRY_YEAR, EVENT_KEY, TARGET
from wattshed.sources.layers import Layers
from wattshed.sources.scratch import materialized
from wattshed.sources.tables import Table


def rebuild_layers(messages_df: DataFrame, layers: Layers) -> None:
    """Rebuild all three layers from the full topic, using the broker timestamps."""
    bronze_df = layers.bronze.replace(to_bronze(messages_df))
    silver_df = layers.silver.replace(to_silver(bronze_df))
    layers.gold.replace(to_gold(silver_df))


def insert_new_events(silver: Table, incoming_df: DataFrame) -> None:
    """Append incoming events that are not already in silver, without modifying or rewriting existing files."""
    existing_df = silver.read(required=incoming_df.columns)
    with materialized(incoming_df.to(existing_df.schema), "incoming") as events_df:
        silver.append(filter_new_rows(events_df, existing_df, EVENT_KEY))


def append_to_layers(layers: Layers, incoming_df: DataFrame) -> None:
    """Append new events to silver, then append any silver rows missing from gold.

    Gold is compared with all of silver rather than just the incoming batch, so it catches up after a failed run.
    """
    insert_new_events(layers.silver, incoming_df)
    gold_df = to_gold(layers.silver.read())
    if layers.gold.exists():
        gold_df = gold_df.join(
            layers.gold.read(required=["message_id"]).select("message_id"),
            "message_id",
            "left_anti",
        )
    layers.gold.append(gold_df)


def upsert_panel(panel: Table, silver_df: DataFrame) -> DataFrame:
    """Upsert the latest readings into the panel. The previous version stays readable until the merge completes."""
    return panel.replace(
        upsert_readings(
            panel.read(required=(*COUNTRY_YEAR, *PANEL_MEASURES)), silver_df
        )
    )


def compact(
    source: Table, target: Table, partition_by: str = "year", sort_by: str = "country"
) -> DataFrame:
    """Compact small files into a few large files per partition. ``target`` may be the same table as ``source``.

    Rebalancing lets Spark coalesce small partitions and split large ones, so a skewed year is written by
    multiple tasks. Each file is sorted to enable data skipping for filters on ``sort_by``. The new files
    are committed only if their row count matches the source.
    """
    source_df = source.read(required=[partition_by, sort_by])

    def check_row_count(written_df: DataFrame) -> None:
        source_count = source_df.count()
        written_count = written_df.count()
        if source_count != written_count:
            raise TableWriteError(
                f"Compacting {source.path} turned {source_count} rows into {written_count}."
            )

    rebalanced_df = source_df.hint("rebalance", partition_by).sortWithinPartitions(
        partition_by, sort_by
    )
    return target.replace(rebalanced_df, [partition_by], check_row_count)


def summarize_by_year(stored_gold_df: DataFrame) -> DataFrame:
    """Return summary statistics and the file count for each year of a stored gold table."""
    gold_df, id_column = ensure_id_column(stored_gold_df)
    summary_df = gold_df.groupBy("year").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("country").alias("countries"),
        F.min(id_column).alias(f"first_{id_column}"),
        F.max(id_column).alias(f"last_{id_column}"),
        F.sum(TARGET).alias("total_intensity"),
    )
    file_counts_df = stored_gold_df.groupBy("year").agg(
        F.count_distinct("_metadata.file_path").alias("files")
    )
    return summary_df.join(file_counts_df, "year")
