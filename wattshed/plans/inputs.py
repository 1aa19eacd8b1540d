"""Input DataFrames shared across queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wattshed.models.examples import split_examples
from wattshed.operators.refine import (
    clean_readings,
    deduplicate_events,
    to_bronze,
    to_gold,
    with_features,
)
from wattshed.runtime import repartition_to_cores
from wattshed.schema import EVENT_KEY
from wattshed.sources.dataset import load


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic messages, repartitioned so that parsing uses all cores."""
    return repartition_to_cores(load(spark, data_dir, "topic_messages"))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic messages as text with their broker timestamps."""
    return to_bronze(read_messages(spark, data_dir))


def topic_gold(spark: SparkSession, data_dir: str, columns: Iterable[str]) -> DataFrame:
    """Return deduplicated topic events, pruned to the keys and requested gold columns before the shuffle."""
    readings_df = with_features(clean_readings(bronze(spark, data_dir)))
    return deduplicate_events(
        readings_df.select(*dict.fromkeys(("message_id", *EVENT_KEY, *columns)))
    )


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored silver readings."""
    return load(spark, data_dir, "silver_readings")


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver readings with derived features. Spark computes only the columns that a query uses."""
    return to_gold(silver(spark, data_dir))


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled gold rows with an 80/20 train/test split by reading ID."""
    return split_examples(gold(spark, data_dir), "reading_id")
