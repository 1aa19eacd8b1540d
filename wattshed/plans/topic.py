"""Batch queries over the topic's raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.events import decode_events
from wattshed.operators.panel import fuel_mix
from wattshed.operators.quality import (
    find_dropped_messages,
    profile_payload_fields,
    count_duplicates_by_ttl,
)
from wattshed.operators.refine import clean_readings
from wattshed.operators.statistics import trend
from wattshed.plans import inputs
from wattshed.schema import EVENT_METADATA, PAYLOAD_FIELDS, YEARLY_MEANS
from wattshed.sources.scratch import create_scratch_table

# Candidate TTLs for deduplication state, in minutes: from one minute to one week.
DEDUP_TTL_MINUTES = (1, 10, 60, 6 * 60, 24 * 60, 7 * 24 * 60)


def envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event metadata of every message. Missing or malformed values are null."""
    return decode_events(inputs.bronze(spark, data_dir), measures=()).select(
        "message_id", *EVENT_METADATA
    )


def payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country, year and measures of every message, null where they are absent or malformed."""
    return decode_events(inputs.bronze(spark, data_dir)).select(
        "message_id", *PAYLOAD_FIELDS
    )


def topic_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw messages through all three layers and return the mean intensity and renewable ratio per year."""
    gold = inputs.topic_gold(spark, data_dir, YEARLY_MEANS.values())
    yearly_stats = trend(
        gold, "year", YEARLY_MEANS, F.count_distinct("country").alias("countries")
    )
    return yearly_stats.select(
        "year", F.col("row_count").alias("gold_rows"), "countries", *YEARLY_MEANS
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every message dropped by the silver layer, with its rejection reason."""
    return create_scratch_table(spark, "quarantine").replace(
        find_dropped_messages(inputs.bronze(spark, data_dir))
    )


def redelivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates that each candidate TTL would catch or miss, to help tune the deduplication window."""
    return count_duplicates_by_ttl(
        clean_readings(inputs.bronze(spark, data_dir)), DEDUP_TTL_MINUTES
    )


def bronze_replay_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate electricity by year and fuel from bronze payload fields that silver does not retain."""
    return fuel_mix(inputs.bronze(spark, data_dir))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every payload field sent by producers to detect schema drift, such as new or renamed fields."""
    return profile_payload_fields(inputs.bronze(spark, data_dir))
