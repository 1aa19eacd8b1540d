"""Summary tables maintained by streaming aggregations.

Spark's state store holds the running aggregates, and each micro-batch emits their full current values.
Writing those is idempotent, so a batch replayed after a failure is not double-counted. No watermark is
set, so late rows are always included.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.text import parse_time
from wattshed.operators.events import decode_events
from wattshed.operators.keyed import ensure_id_column
from wattshed.operators.refine import to_bronze, with_features
from wattshed.operators.statistics import trend
from wattshed.schema import COUNTRY_YEAR, TARGET, YEARLY_MEANS
from wattshed.sources.tables import Table
from wattshed.streaming.control import (
    AVAILABLE_NOW,
    Trigger,
    finish,
    start,
    state_settings,
)
from wattshed.streaming.upserts import KeyedTable

# Gold columns tracked by the reading summaries, and the silver measures they are derived from.
_METRIC_COLUMNS = (TARGET, "renewable_ratio")
REQUIRED_MEASURES = (TARGET, "renewables_electricity", "electricity_generation")

# A message is late if its broker time exceeds its event time by more than this threshold.
LATE_THRESHOLD_SECONDS = 600

# Retain old snapshots so readers that opened a summary table this many batches ago can still finish.
_RETAINED_SNAPSHOTS = 10


def aggregate_yearly_trend(silver_df: DataFrame) -> DataFrame:
    """Return the mean carbon intensity, mean renewable ratio and latest ingestion time per year."""
    gold_df = with_features(silver_df, _METRIC_COLUMNS)
    return trend(
        gold_df,
        "year",
        YEARLY_MEANS,
        F.max("ingestion_time").alias("last_ingestion_time"),
    )


def get_latest_metrics(silver_df: DataFrame) -> DataFrame:
    """Return the latest reading by event time per country and year. Missing or invalid timestamps rank lowest."""
    silver_df, id_column = ensure_id_column(silver_df)
    event_time = parse_time(F.col("event_timestamp")).alias("event_time")
    reading = F.struct(event_time, id_column, *_METRIC_COLUMNS)
    return (
        with_features(silver_df, _METRIC_COLUMNS)
        .groupBy(*COUNTRY_YEAR)
        .agg(F.max(reading).alias("newest"), F.count("*").alias("readings"))
        .select(*COUNTRY_YEAR, "newest.*", "readings")
        .select(*COUNTRY_YEAR, id_column, "event_time", *_METRIC_COLUMNS, "readings")
    )


def aggregate_hourly_traffic(messages_df: DataFrame) -> DataFrame:
    """Count messages and bytes per hour of broker time, plus messages that lack a key or event time or are late."""
    with_size_df = messages_df.withColumn(
        "size", F.zeroifnull(F.octet_length("message_bytes"))
    )
    events_df = decode_events(to_bronze(with_size_df), measures=())
    event_time = parse_time(F.col("event_timestamp"))
    return events_df.groupBy(
        F.window("ingestion_time", "1 hour").start.alias("hour_start")
    ).agg(
        F.count("*").alias("messages"),
        F.sum("size").alias("total_bytes"),
        F.count_if(F.isnull("country") | F.isnull("year")).alias("rejected"),
        F.count_if(event_time.isNull()).alias("untimed"),
        F.count_if(
            F.col("ingestion_time")
            > event_time + F.make_dt_interval(secs=F.lit(LATE_THRESHOLD_SECONDS))
        ).alias("late"),
    )


def keep_whole(
    summary: DataFrame, table: Table, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> None:
    """Write a small streaming aggregate in complete mode, replacing the table after each micro-batch."""
    table = replace(table, keep_snapshots=_RETAINED_SNAPSHOTS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df)

    with state_settings(table.spark, on_disk=False):
        query = start(
            summary.writeStream.outputMode("complete").foreachBatch(write_batch),
            checkpoint,
            trigger,
        )
    finish("summary", query)


def keep_upserted(
    summary: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> None:
    """Write a large streaming aggregate in update mode, upserting the rows changed by each micro-batch."""
    with state_settings(table.spark):
        query = start(
            summary.writeStream.outputMode("update").foreachBatch(table.upsert),
            checkpoint,
            trigger,
        )
    finish("upsert", query)
