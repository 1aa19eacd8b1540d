"""Publish source records to the topic as JSON events."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.events import encode_events, fill_with_zero
from wattshed.sources.source_csv import read_inferred_csv, read_source
from wattshed.sources.tables import Table
from wattshed.sources.topics import Topic

_log = logging.getLogger(__name__)


def load_source(
    spark: SparkSession, source_path: str, rejects: Table | None = None
) -> DataFrame:
    """Load typed records from the source CSV. Log the number of rejected lines and save them to ``rejects``, if set."""
    source = read_source(spark, source_path)
    rejected_df = (
        source.rejected() if rejects is None else rejects.replace(source.rejected())
    )
    if count := rejected_df.count():
        _log.warning(
            "Rejected %d lines of %s with more than %d cells.",
            count,
            source_path,
            len(source.schema),
        )
    return source.records()


def publish_source(
    spark: SparkSession,
    source_path: str,
    topic: Topic,
    rejects: Table | None = None,
    infer_schema: bool = False,
    keep_missing: bool = False,
) -> int:
    """Publish one event per source CSV record and return the number sent.

    Missing values are sent as 0, or as null with ``keep_missing``. With ``infer_schema``, the CSV may have
    any columns in any order, and all of them are included in the events.
    """
    records_df = (
        read_inferred_csv(spark, source_path)
        if infer_schema
        else load_source(spark, source_path, rejects)
    )
    return publish_records(
        records_df if keep_missing else fill_with_zero(records_df), topic
    )


def publish_records(records_df: DataFrame, topic: Topic) -> int:
    """Publish one event per record directly from the executors and return the number sent."""
    observation = Observation()
    topic.send(
        encode_events(records_df).observe(observation, F.count("*").alias("messages"))
    )
    _log.info("Published %d messages.", observation.get["messages"])
    return observation.get["messages"]
