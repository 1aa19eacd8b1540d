"""Helpers for starting streaming queries and awaiting their termination."""

import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattshed.errors import StreamFailedError
from wattshed.runtime import estimate_cores

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class Trigger:
    """Micro-batch trigger settings. With an ``interval`` such as ``"1 minute"``, the query runs until stopped."""

    interval: str | None = None
    one_batch: bool = False


# Process all available data, then stop. Suitable for scheduled jobs.
AVAILABLE_NOW = Trigger()

# Commit one micro-batch within the source's rate limit, then stop, leaving the rest for the next run.
ONE_BATCH = Trigger(one_batch=True)


def start(
    writer: DataStreamWriter, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger.one_batch:
        return _run_one_batch(writer)
    if trigger.interval:
        return writer.trigger(processingTime=trigger.interval).start()
    return writer.trigger(availableNow=True).start()


def finish(name: str, query: StreamingQuery) -> None:
    """Wait for a query to terminate, raising ``StreamFailedError`` with its name if it fails."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        raise StreamFailedError(
            f"The {name} stream failed: {error.getMessage()}"
        ) from error
    finally:
        query.stop()


def await_any_termination(queries: Mapping[str, StreamingQuery]) -> None:
    """Wait for any of the given queries to terminate, ignoring other queries in the session."""
    while all(query.isActive for query in queries.values()):
        time.sleep(_POLL_SECONDS)
    for name, query in queries.items():
        if not query.isActive:
            finish(name, query)


@contextmanager
def state_settings(spark: SparkSession, on_disk: bool = True) -> Iterator[None]:
    """Apply defaults for stateful queries started in this block, restoring the session config on exit.

    ``on_disk`` selects the RocksDB state store, so state can exceed the heap. Spark never repartitions
    state, so the default is one partition per core. Explicit session settings take precedence.
    """
    defaults = {
        "spark.sql.shuffle.partitions": str(estimate_cores(spark)),
        **(_ROCKSDB_STATE_STORE_CONF if on_disk else {}),
    }
    applied_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in applied_defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied_defaults:
            spark.conf.unset(key)


def _run_one_batch(writer: DataStreamWriter) -> StreamingQuery:
    """Run one micro-batch using a very long trigger interval, since ``Trigger.Once`` ignores source rate limits."""
    query = writer.trigger(processingTime="100000 days").start()
    try:
        while query.isActive and query.lastProgress is None:
            time.sleep(_POLL_SECONDS)
    finally:
        query.stop()
    return query
