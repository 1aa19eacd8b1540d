"""Queries that run a streaming job over stored input to completion and return its output table."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.jobs.training import DEFAULT_EXPERIMENT, train_baseline
from wattshed.models.run_log import RunLog
from wattshed.operators.quality import count_rows_by_layer
from wattshed.operators.refine import clean_readings, to_bronze, to_gold, to_silver
from wattshed.plans import inputs
from wattshed.schema import COUNTRY_YEAR, EVENT_KEY
from wattshed.sources.dataset import open_stored_topic, table_path
from wattshed.sources.layers import Layers
from wattshed.sources.scratch import create_scratch_folder, create_scratch_table
from wattshed.sources.tables import Table
from wattshed.sources.topics import MESSAGE_SCHEMA
from wattshed.streaming import summaries
from wattshed.streaming.control import (
    AVAILABLE_NOW,
    ONE_BATCH,
    finish,
    start,
    state_settings,
)
from wattshed.streaming.deduplication import (
    append_deduplicated,
    append_deduplicated_within_window,
)
from wattshed.streaming.medallion import ingest_bronze, run_layers
from wattshed.streaming.preview import build_preview_writer
from wattshed.streaming.refresh import LiveModel
from wattshed.streaming.replay import in_batches, replay_in_time_order
from wattshed.streaming.scoring import append_predictions, score_messages
from wattshed.streaming.upserts import KeyedTable

# Number of micro-batches used to replay stored input. The job stops after the first and resumes for the rest.
NUM_BATCHES = 3
STOP_AND_RESUME = (ONE_BATCH, AVAILABLE_NOW)

_DEDUPLICATED_SCHEMA = (
    "message_id bigint, ingestion_time timestamp_ntz, event_timestamp string, country string, year int, "
    "event_type string, related_id int, carbon_intensity_elec double"
)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every message into bronze as raw text with an ingestion timestamp."""
    layers = _create_scratch_layers(spark)
    ingest_bronze(open_stored_topic(spark, data_dir).stream(), layers)
    return layers.bronze.read().select("message_id", "raw_message", "ingestion_time")


def stream_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into bronze, silver and gold, and return gold."""
    layers = _create_scratch_layers(spark)
    run_layers(open_stored_topic(spark, data_dir).stream(), layers)
    return layers.gold.read()


def stream_medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the medallion streams halfway, resume them, restart with no new data, and count rows per layer."""
    layers = _create_scratch_layers(spark)
    with _replay_topic(spark, data_dir, batches=2) as messages:
        for trigger in (*STOP_AND_RESUME, AVAILABLE_NOW):
            run_layers(messages, layers, trigger)
    return count_rows_by_layer(**layers.snapshots())


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored readings and deduplicate by event key, regardless of how late a duplicate arrives."""
    table, checkpoint = _create_scratch_sink(spark, "events")
    with _replay_readings(
        spark, data_dir, [*EVENT_KEY, "reading_id", "event_timestamp", "user_id"]
    ) as readings:
        for trigger in STOP_AND_RESUME:
            append_deduplicated(readings, table, checkpoint, trigger)
    return table.read()


def stream_dedup_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's cleaned readings within a one-hour window of broker time."""
    (table, checkpoint), late_table = _create_scratch_sink(
        spark, "events"
    ), create_scratch_table(spark, "late")
    for messages in replay_in_time_order(
        _topic_table(spark, data_dir), MESSAGE_SCHEMA, "broker_time", NUM_BATCHES
    ):
        readings = clean_readings(to_bronze(messages)).select(
            StructType.fromDDL(_DEDUPLICATED_SCHEMA).names
        )
        append_deduplicated_within_window(readings, table, late_table, checkpoint)
    return (
        table.read_or_empty(_DEDUPLICATED_SCHEMA)
        .drop("batch_no")
        .withColumnRenamed("ingestion_time", "broker_time")
    )


def stream_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print an untruncated preview of each micro-batch's new gold rows, and return every row with its printed line."""
    preview_table, checkpoint = _create_scratch_sink(spark, "preview")
    with _replay_topic(spark, data_dir) as messages:
        with state_settings(spark):
            query = start(
                build_preview_writer(
                    to_gold(to_silver(to_bronze(messages))), preview_table
                ),
                checkpoint,
            )
        finish("preview", query)
    return preview_table.read().select(
        F.col("batch_no").cast("bigint"), "message_id", *EVENT_KEY, "printed_line"
    )


def stream_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings and maintain the running mean carbon intensity and renewable ratio per year."""
    table, checkpoint = _create_scratch_sink(spark, "trend")
    with _replay_readings(
        spark, data_dir, ["year", "ingestion_time", *summaries.REQUIRED_MEASURES]
    ) as readings:
        for trigger in STOP_AND_RESUME:
            summaries.keep_whole(
                summaries.aggregate_yearly_trend(readings), table, checkpoint, trigger
            )
    return table.read()


def stream_latest_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings and upsert the latest metrics, by event time, for each country and year."""
    table = KeyedTable(spark, create_scratch_folder(spark, "latest"), COUNTRY_YEAR)
    checkpoint = create_scratch_folder(spark, "checkpoint")
    columns = [
        *COUNTRY_YEAR,
        "reading_id",
        "event_timestamp",
        *summaries.REQUIRED_MEASURES,
    ]
    with _replay_readings(spark, data_dir, columns) as readings:
        for trigger in STOP_AND_RESUME:
            summaries.keep_upserted(
                summaries.get_latest_metrics(readings), table, checkpoint, trigger
            )
    return table.read()


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and maintain an hourly traffic monitoring table."""
    table, checkpoint = _create_scratch_sink(spark, "traffic")
    with _replay_topic(spark, data_dir) as messages:
        for trigger in STOP_AND_RESUME:
            summaries.keep_whole(
                summaries.aggregate_hourly_traffic(messages), table, checkpoint, trigger
            )
    return table.read()


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the linear model on the stored readings, then reload it and score the topic."""
    table, checkpoint = _create_scratch_sink(spark, "predictions")
    model = train_baseline(
        inputs.gold(spark, data_dir), _create_scratch_run_log(spark), DEFAULT_EXPERIMENT
    )
    append_predictions(
        score_messages(open_stored_topic(spark, data_dir).stream(), model),
        table,
        checkpoint,
    )
    return table.read()


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the stored readings and each half of the topic, promoting a better model to live scoring.

    Returns one row per refresh and model, with its logged metrics, the promotion decision, and the number of
    gold rows that the live model scored before the next refresh.
    """
    run_log = _create_scratch_run_log(spark)
    live_model = LiveModel(
        _create_scratch_layers(spark),
        run_log,
        DEFAULT_EXPERIMENT,
        history=inputs.gold(spark, data_dir),
    )
    with _replay_topic(spark, data_dir, batches=2) as messages:
        for trigger in STOP_AND_RESUME:
            live_model.catch_up(messages, trigger)
    return live_model.track_record()


def _replay_topic(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> AbstractContextManager[DataFrame]:
    return in_batches(_topic_table(spark, data_dir), MESSAGE_SCHEMA, batches)


def _topic_table(spark: SparkSession, data_dir: str) -> Table:
    return Table(spark, table_path(data_dir, "topic_messages"))


def _replay_readings(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> AbstractContextManager[DataFrame]:
    schema = inputs.silver(spark, data_dir).select(*columns).schema
    return in_batches(
        Table(spark, table_path(data_dir, "silver_readings")), schema, NUM_BATCHES
    )


def _create_scratch_sink(spark: SparkSession, name: str) -> tuple[Table, str]:
    return create_scratch_table(spark, name), create_scratch_folder(spark, "checkpoint")


def _create_scratch_layers(spark: SparkSession) -> Layers:
    return Layers(spark, create_scratch_folder(spark, "layers"))


def _create_scratch_run_log(spark: SparkSession) -> RunLog:
    return RunLog(spark, create_scratch_folder(spark, "runs"))
