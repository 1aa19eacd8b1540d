"""Streaming queries that maintain the bronze, silver and gold layers."""

from collections.abc import Iterator
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wattshed.errors import TableWriteError
from wattshed.operators.refine import to_bronze, to_gold, to_silver
from wattshed.sources import files
from wattshed.sources.layers import Layers
from wattshed.streaming.control import (
    AVAILABLE_NOW,
    Trigger,
    await_any_termination,
    finish,
    start,
    state_settings,
)
from wattshed.streaming.preview import build_preview_writer


def run_layers(
    messages: DataFrame,
    layers: Layers,
    trigger: Trigger = AVAILABLE_NOW,
    preview: bool = False,
) -> None:
    """Append a stream of messages to the three layers, resuming from their checkpoints.

    Each layer reads its upstream table, so the topic is read, parsed and deduplicated only once, and
    gold contains exactly the rows in silver. ``preview`` also prints new gold rows, untruncated.

    If the trigger has an interval, the queries run concurrently until one terminates; the others are
    then stopped and any failure is raised. Otherwise they run sequentially.
    """
    queries = {}
    with ExitStack() as stack:
        for name, writer in _iter_layer_writers(messages, layers, preview):
            with state_settings(layers.spark):
                queries[name] = start(writer, layers.checkpoint(name), trigger)
            stack.callback(queries[name].stop)
            if trigger.interval is None:
                finish(name, queries[name])
        await_any_termination(queries)


def ingest_bronze(
    messages: DataFrame, layers: Layers, trigger: Trigger = AVAILABLE_NOW
) -> None:
    """Run only the bronze stream. Downstream layers can catch up from the bronze table later."""
    name, writer = next(_iter_layer_writers(messages, layers, preview=False))
    finish(name, start(writer, layers.checkpoint(name), trigger))


def _iter_layer_writers(
    messages: DataFrame, layers: Layers, preview: bool
) -> Iterator[tuple[str, DataStreamWriter]]:
    """Yield writers lazily in dependency order, since a table can only be streamed once its writer has started."""
    bronze_df = to_bronze(messages, F.current_timestamp())
    yield _build_layer_writer(layers, "bronze", bronze_df)
    silver_df = to_silver(layers.bronze.stream(bronze_df.schema))
    yield _build_layer_writer(layers, "silver", silver_df)
    gold_df = to_gold(layers.silver.stream(silver_df.schema))
    yield _build_layer_writer(layers, "gold", gold_df)
    if preview:
        yield "preview", build_preview_writer(layers.gold.stream(gold_df.schema))


def _build_layer_writer(
    layers: Layers, name: str, df: DataFrame
) -> tuple[str, DataStreamWriter]:
    """Return a layer's name and stream writer, raising if its table exists without a checkpoint.

    Without the checkpoint, the stream would restart from the beginning and silently skip or duplicate rows.
    """
    table = layers.table(name)
    if table.exists() and not files.exists(layers.spark, layers.checkpoint(name)):
        raise TableWriteError(
            f"{table.path} has no checkpoint at {layers.checkpoint(name)}. Stream into a new root."
        )
    return name, table.sink(df)
