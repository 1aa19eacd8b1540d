"""Input tables for the named queries, each stored as a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattshed.schema import MEASURES, RUN_SCHEMA, SOURCE_SCHEMA
from wattshed.sources import files
from wattshed.sources.topics import MESSAGE_SCHEMA, FolderTopic

TABLE_SCHEMAS = {
    "source_lines": "line_id bigint, line_text string",
    "energy_panel": SOURCE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "silver_readings": (
        "reading_id bigint, event_timestamp string, user_id int, event_type string, related_id int, "
        f"country string, year int, {', '.join(f'{name} double' for name in MEASURES)}, "
        "ingestion_time timestamp_ntz"
    ),
    "holdout_predictions": "reading_id bigint, model_name string, label double, prediction double",
    "model_scores": RUN_SCHEMA,
    "dashboard_selections": "selection_id bigint, year_from int, year_to int, countries array<string>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return files.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def open_stored_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the stored messages as a file-backed topic that can be streamed in place."""
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))
