"""Queries that build, maintain and audit the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.jobs.maintenance import (
    compact,
    summarize_by_year,
    insert_new_events,
    rebuild_layers,
    upsert_panel,
)
from wattshed.operators.panel import deduplicate_panel
from wattshed.operators.quality import (
    find_rule_violations,
    find_country_name_variants,
    count_duplicates_by_country,
)
from wattshed.operators.refine import to_gold, to_silver
from wattshed.operators.statistics import count_rows
from wattshed.plans import inputs
from wattshed.sources.dataset import TABLE_SCHEMAS, load, table_path
from wattshed.sources.layers import Layers
from wattshed.sources.scratch import create_scratch_folder, create_scratch_table
from wattshed.sources.tables import Table
from wattshed.streaming.control import finish, start

# Limit file sizes when replaying history to simulate the small files written by a live topic stream.
_MIN_STREAM_FILES = 50
_ROWS_PER_STREAM_FILE = 500_000


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the silver table from the full topic, keeping the first message per event key."""
    return create_scratch_table(spark, "silver").replace(
        to_silver(inputs.bronze(spark, data_dir))
    )


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold table: every silver reading with its five derived features."""
    return create_scratch_table(spark, "gold").replace(inputs.gold(spark, data_dir))


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three layers from the full topic and return the row count of each."""
    layers = Layers(spark, create_scratch_folder(spark, "layers"))
    rebuild_layers(inputs.read_messages(spark, data_dir), layers)
    return count_rows(layers.snapshots(), "layer")


def silver_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new topic events to a copy of silver and return all rows tagged with their origin."""

    def with_origin(df: DataFrame, id_column: str, origin: str) -> DataFrame:
        return df.withColumnRenamed(id_column, "source_id").withColumn(
            "origin", F.lit(origin)
        )

    silver_table = create_scratch_table(spark, "silver")
    existing_df = silver_table.replace(
        with_origin(inputs.silver(spark, data_dir), "reading_id", "stored")
    )
    insert_new_events(
        silver_table,
        with_origin(to_silver(inputs.bronze(spark, data_dir)), "message_id", "topic"),
    )
    return silver_table.read(existing_df.schema).select(
        "origin",
        "source_id",
        "country",
        "year",
        "event_type",
        "related_id",
        "ingestion_time",
    )


def panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source panel deduplicated by country and year, then upsert the latest silver readings."""
    panel_table = create_scratch_table(spark, "panel")
    panel_table.replace(deduplicate_panel(load(spark, data_dir, "energy_panel")))
    return upsert_panel(panel_table, inputs.silver(spark, data_dir))


def gold_compact_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream gold into small files, compact them into a table partitioned by year, and return partition stats."""
    silver_table = Table(spark, table_path(data_dir, "silver_readings"))
    rows_per_file = min(
        inputs.silver(spark, data_dir).count() // _MIN_STREAM_FILES + 1,
        _ROWS_PER_STREAM_FILE,
    )
    staging = Table(
        spark,
        create_scratch_folder(spark, "streamed"),
        options={"maxRecordsPerFile": str(rows_per_file)},
    )
    gold_stream = to_gold(silver_table.stream(TABLE_SCHEMAS["silver_readings"]))
    finish(
        "gold",
        start(staging.sink(gold_stream), create_scratch_folder(spark, "checkpoint")),
    )
    return summarize_by_year(compact(staging, create_scratch_table(spark, "gold")))


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's duplicate readings and the years in which they have conflicting values."""
    return count_duplicates_by_country(inputs.silver(spark, data_dir))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country name variants that a filter on the most common spelling would miss."""
    return find_country_name_variants(inputs.silver(spark, data_dir))


def reading_plausibility_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return data quality violations that zero-filling in gold would mask."""
    violations_df = find_rule_violations(inputs.silver(spark, data_dir), "reading_id")
    return create_scratch_table(spark, "findings").replace(violations_df)
