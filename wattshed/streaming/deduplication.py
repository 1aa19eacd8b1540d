"""Streaming event deduplication with unbounded or time-bounded state."""

from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.operators.joins import with_group_summary, with_totals
from wattshed.operators.keyed import deduplicate_stream, last_per_key
from wattshed.operators.ranking import top_per_group
from wattshed.schema import EVENT_KEY
from wattshed.sources import files
from wattshed.sources.scratch import materialized
from wattshed.sources.tables import Table
from wattshed.streaming.control import (
    AVAILABLE_NOW,
    Trigger,
    finish,
    start,
    state_settings,
)

# Readings processed per event key in each pass. Spark applies limits of up to 1,000 before the shuffle.
_MAX_READINGS_PER_PASS = 1000


@dataclass(frozen=True)
class DeduplicationWindow:
    """How long a retained reading suppresses duplicates (``memory``) and the allowed lateness (``disorder``)."""

    memory: timedelta = timedelta(hours=1)
    disorder: timedelta = timedelta(minutes=10)


def append_deduplicated(
    readings_df: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> None:
    """Append the first reading for each event key. State never expires and no row is treated as late."""
    with state_settings(table.spark):
        query = start(
            table.sink(deduplicate_stream(readings_df, EVENT_KEY)), checkpoint, trigger
        )
    finish("deduplication", query)


def append_deduplicated_within_window(
    readings_df: DataFrame,
    table: Table,
    late_table: Table,
    checkpoint: str,
    window: DeduplicationWindow = DeduplicationWindow(),
    trigger: Trigger = AVAILABLE_NOW,
) -> None:
    """Append each reading that arrives more than ``window.memory`` after the last retained one for its event key.

    Readings are ordered by ``ingestion_time`` and then by ID, regardless of the time range a batch covers.
    ``ingestion_time`` should be broker time: with producer time, one future-dated message would expire every key.
    The watermark trails the latest reading retained by earlier batches by ``window.disorder``. Older readings
    go to ``late_table`` without deduplication. State is a table in the checkpoint that holds only unexpired keys.
    """
    state_table = Table(
        table.spark, files.join(checkpoint, "remembered"), keep_snapshots=2
    )
    ingestion_time = F.col("ingestion_time")
    state_columns = [*EVENT_KEY, "ingestion_time"]
    watermark = (F.max(ingestion_time) - window.disorder).alias("_reach")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            state_df = state_table.read_or_empty(
                batch_df.select(state_columns).schema.toDDL()
            )
            incoming_df = with_totals(
                stack.enter_context(materialized(batch_df, "arrived")),
                state_df.agg(watermark),
            )
            is_late = F.coalesce(
                ingestion_time < F.col("_reach"), ingestion_time.isNull()
            )
            late_table.append_batch(
                incoming_df.filter(is_late).drop("_reach"), batch_id
            )
            deduped_df = _deduplicate_within_window(
                incoming_df.filter(~is_late).drop("_reach"),
                state_df,
                window.memory,
                stack,
            )
            table.append_batch(deduped_df, batch_id)
            # Update state last, so a batch replayed after a failure is deduplicated against the same state.
            latest_df = last_per_key(
                state_df.union(deduped_df.select(state_columns)),
                EVENT_KEY,
                ["ingestion_time"],
            )
            unexpired_df = with_totals(latest_df, latest_df.agg(watermark)).filter(
                ingestion_time + window.memory >= F.col("_reach")
            )
            state_table.replace(unexpired_df.select(state_columns))

    finish(
        "deduplication",
        start(readings_df.writeStream.foreachBatch(process_batch), checkpoint, trigger),
    )


def _deduplicate_within_window(
    readings_df: DataFrame, state_df: DataFrame, ttl: timedelta, stack: ExitStack
) -> DataFrame:
    """Deduplicate readings, given the last retained timestamp for each event key in ``state_df``.

    Whether a reading is retained depends on the previous retained one, so each pass scans the earliest readings
    per key in order. The few keys that hit the limit get another pass, starting ``ttl`` after their last retained reading.
    """

    def append_if_outside_window(acc: Column, reading: Column) -> Column:
        is_outside_window = (
            reading["ingestion_time"] > F.element_at(acc, -1)["ingestion_time"] + ttl
        )
        return F.when(is_outside_window, F.array_append(acc, reading)).otherwise(acc)

    new_df = readings_df.withColumn("_is_new", F.lit(True))
    order_by = ["_is_new", "ingestion_time", "message_id"]
    sorted_readings = F.sort_array(
        F.collect_list(F.struct("position", *new_df.columns))
    )
    pending_df = new_df.unionByName(state_df, allowMissingColumns=True)
    pass_results = []
    while True:
        event_groups = top_per_group(
            pending_df, EVENT_KEY, order_by, _MAX_READINGS_PER_PASS
        ).groupBy(*EVENT_KEY)
        deduped_df = event_groups.agg(
            F.aggregate(
                sorted_readings,
                F.slice(sorted_readings, 1, 1),
                append_if_outside_window,
            ).alias("kept"),
            F.count("*").alias("group_rows"),
        )
        pass_results.append(stack.enter_context(materialized(deduped_df, "judged")))
        unfinished_df = pass_results[-1].filter(
            F.col("group_rows") == _MAX_READINGS_PER_PASS
        )
        if unfinished_df.isEmpty():
            return (
                reduce(DataFrame.union, pass_results)
                .select(F.inline("kept"))
                .filter("_is_new")
                .select(readings_df.columns)
            )
        window_end = (F.element_at("kept", -1)["ingestion_time"] + ttl).alias("_until")
        pending_df = with_group_summary(
            new_df,
            unfinished_df.select(*EVENT_KEY, "group_rows", window_end),
            EVENT_KEY,
        )
        pending_df = pending_df.filter(F.col("ingestion_time") > F.col("_until"))
