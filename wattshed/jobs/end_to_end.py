"""End-to-end pipeline from the source CSV to the dashboard extracts."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wattshed.jobs.dashboard import export_extracts
from wattshed.jobs.publish import publish_source
from wattshed.jobs.report import write_report
from wattshed.jobs.training import (
    DEFAULT_EXPERIMENT,
    train_models,
    write_residual_charts,
)
from wattshed.sources import files
from wattshed.sources.extracts import Extracts
from wattshed.sources.layers import Layers
from wattshed.sources.tables import Table
from wattshed.sources.topics import FolderTopic, Topic
from wattshed.streaming.medallion import run_layers

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """Locations of the layers and extracts written by a pipeline run."""

    layers: Layers
    extracts: Extracts


def run_all(
    spark: SparkSession,
    source_path: str,
    output_root: str,
    experiment: str = DEFAULT_EXPERIMENT,
    topic: Topic | None = None,
    infer_schema: bool = False,
) -> Outputs:
    """Run every stage in order, stopping at the first failure.

    Writes ``rejected_lines``, ``layers``, ``report``, ``training`` and ``extracts`` under ``output_root``,
    plus a ``topic`` directory if no topic is provided.
    """
    topic = topic or FolderTopic(spark, files.join(output_root, "topic"))
    layers = Layers(spark, files.join(output_root, "layers"))
    extracts = Extracts(spark, files.join(output_root, "extracts"))

    publish_source(
        spark,
        source_path,
        topic,
        Table(spark, files.join(output_root, "rejected_lines")),
        infer_schema,
    )

    run_layers(topic.stream(), layers)
    _log.info("The layers are up to date.")

    write_report(layers, files.join(output_root, "report"))
    _log.info("Wrote the report.")

    gold_df = layers.gold.read()
    training_tables = train_models(
        gold_df, experiment, files.join(output_root, "training")
    )
    write_residual_charts(
        training_tables["best_predictions"], files.join(output_root, "training")
    )
    _log.info("Trained and logged the models.")

    export_extracts(gold_df, training_tables["scores"], extracts)
    _log.info("Exported the extracts.")
    return Outputs(layers, extracts)
