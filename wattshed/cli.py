"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wattshed.errors import WattshedError
from wattshed.jobs import maintenance, training
from wattshed.jobs.dashboard import export_extracts, refresh_dashboard
from wattshed.jobs.end_to_end import run_all
from wattshed.jobs.publish import publish_source
from wattshed.jobs.report import write_report
from wattshed.models.run_log import RunLog
from wattshed.operators.quality import find_dropped_messages
from wattshed.operators.refine import clean_readings, to_bronze, to_silver
from wattshed.operators.selection import DEFAULT_COUNTRIES, Selection
from wattshed.plans.catalog import get_named_queries
from wattshed.schema import COUNTRY_YEAR, MODEL_COLUMNS, PAYLOAD_FIELDS
from wattshed.sources import files
from wattshed.sources.extracts import Extracts
from wattshed.sources.layers import Layers
from wattshed.sources.tables import Table
from wattshed.sources.topics import open_topic
from wattshed.streaming import summaries
from wattshed.streaming.control import Trigger
from wattshed.streaming.deduplication import (
    DeduplicationWindow,
    append_deduplicated_within_window,
)
from wattshed.streaming.medallion import run_layers
from wattshed.streaming.refresh import LiveModel
from wattshed.streaming.scoring import append_predictions, score_messages
from wattshed.streaming.upserts import KeyedTable

Command = Callable[[SparkSession, Namespace], None]

_ARGUMENTS = {
    "source": {"help": "CSV file, folder or pattern"},
    "topic": {"help": "folder, or kafka://host:port/name"},
    "layers": {"help": "root of the bronze, silver and gold tables"},
    "table": {"help": "folder of a stored table"},
    "runs": {"help": "root of the run log and the saved models"},
    "extracts": {"help": "root of the two CSV extracts"},
    "output": {"help": "folder to write to"},
    "name": {
        "choices": get_named_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of the input tables"},
    "--format": {"default": "parquet", "choices": ("parquet", "orc", "delta")},
    "--infer-schema": {
        "action": "store_true",
        "help": "take any columns that the header names",
    },
    "--keep-missing": {
        "action": "store_true",
        "help": "send missing cells as null instead of 0",
    },
    "--rejects": {
        "help": "table for the lines with more cells than the declared schema"
    },
    "--interval": {"help": 'keep running with this trigger, such as "30 seconds"'},
    "--batch-size": {
        "type": int,
        "help": "most Kafka messages, or files of a folder, per batch",
    },
    "--preview": {"action": "store_true", "help": "print new gold rows"},
    "--memory": {
        "type": float,
        "default": 60,
        "help": "minutes of broker time for which an event is remembered",
    },
    "--disorder": {
        "type": float,
        "default": 10,
        "help": "minutes by which a message may be out of broker order",
    },
    "--late": {
        "help": "table for messages that are further out of order; by default <output>_late"
    },
    "--experiment": {"default": training.DEFAULT_EXPERIMENT},
    "--model": {
        "help": "name of a logged run; by default the winner of the experiment's latest comparison"
    },
    "--year-from": {"type": int},
    "--year-to": {"type": int},
    "--countries": {
        "nargs": "*",
        "default": DEFAULT_COUNTRIES,
        "help": "exact names; give none for all",
    },
    "--output": {
        "help": "store the whole result there instead of showing its first rows"
    },
}
_STREAM_OPTIONS = ("--interval", "--batch-size")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. Spark configuration comes from ``spark-submit`` or ``spark-defaults.conf``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wattshed").setLevel(logging.INFO)
    try:
        options.run(_get_spark_session(), options)
    except WattshedError as error:
        print(f"wattshed: {error}", file=sys.stderr)
        return 1
    return 0


def _get_spark_session() -> SparkSession:
    """Return a session with DataFrame debugging disabled, since capturing call sites doubles plan build time."""
    builder = SparkSession.builder.appName("wattshed").config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return builder.getOrCreate()


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish each record of the source CSV to the topic as a JSON event."""
    rejects = Table(spark, options.rejects) if options.rejects else None
    destination = open_topic(spark, options.topic)
    publish_source(
        spark,
        options.source,
        destination,
        rejects,
        options.infer_schema,
        options.keep_missing,
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream the topic into the bronze, silver and gold tables."""
    run_layers(
        _read_message_stream(spark, options),
        _open_layers(spark, options),
        Trigger(options.interval),
        options.preview,
    )


def _deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Stream cleaned readings from the topic to a table, deduplicating events within a time window."""
    readings = clean_readings(to_bronze(_read_message_stream(spark, options)))
    table = Table(spark, options.output)
    late_table = Table(spark, options.late or f"{options.output.rstrip('/')}_late")
    window = DeduplicationWindow(
        timedelta(minutes=options.memory), timedelta(minutes=options.disorder)
    )
    append_deduplicated_within_window(
        readings,
        table,
        late_table,
        _checkpoint(options),
        window,
        Trigger(options.interval),
    )


def _monitor(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of hourly topic volume, including rejected and late message counts."""
    traffic = summaries.aggregate_hourly_traffic(_read_message_stream(spark, options))
    summaries.keep_whole(
        traffic,
        Table(spark, options.output),
        _checkpoint(options),
        Trigger(options.interval),
    )


def _trend(spark: SparkSession, options: Namespace) -> None:
    """Maintain yearly means of carbon intensity and renewable ratio from the silver stream."""
    trend = summaries.aggregate_yearly_trend(
        _open_layers(spark, options).silver.stream()
    )
    summaries.keep_whole(
        trend,
        Table(spark, options.output),
        _checkpoint(options),
        Trigger(options.interval),
    )


def _latest(spark: SparkSession, options: Namespace) -> None:
    """Upsert the most recently sent metrics for each country and year from the silver stream."""
    latest_metrics = summaries.get_latest_metrics(
        _open_layers(spark, options).silver.stream()
    )
    table = KeyedTable(spark, options.output, COUNTRY_YEAR)
    summaries.keep_upserted(
        latest_metrics, table, _checkpoint(options), Trigger(options.interval)
    )


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild bronze, silver and gold from a full batch read of the topic."""
    maintenance.rebuild_layers(
        open_topic(spark, options.topic).read(), _open_layers(spark, options)
    )


def _append(spark: SparkSession, options: Namespace) -> None:
    """Append new events from the topic to silver and gold tables that are not streaming sinks."""
    incoming = to_silver(to_bronze(open_topic(spark, options.topic).read()))
    maintenance.append_to_layers(_open_layers(spark, options), incoming)


def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert the latest silver readings into a panel table keyed by country and year."""
    merged = maintenance.upsert_panel(
        _table(spark, options), _open_layers(spark, options).silver.read()
    )
    merged.groupBy("action").count().orderBy("action").show()


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Write every bronze message excluded from silver to a quarantine table, with the reason."""
    dropped = Table(spark, options.output).replace(
        find_dropped_messages(_open_layers(spark, options).bronze.read())
    )
    dropped.groupBy("reason").count().orderBy("reason").show()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's small files into larger files organized by year."""
    maintenance.compact(
        _table(spark, options), Table(spark, options.output, options.format)
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write the exploratory report on the layers."""
    sections = write_report(_open_layers(spark, options), options.output)
    sections["layer"].show()
    sections["describe"].show(truncate=False)


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train, evaluate, log and save the five models on a gold table."""
    gold = _table(spark, options).read(required=MODEL_COLUMNS)
    tables = training.train_models(gold, options.experiment, options.runs)
    training.write_residual_charts(tables["best_predictions"], options.runs)
    tables["scores"].orderBy("position").show(truncate=False)


def _score(spark: SparkSession, options: Namespace) -> None:
    """Predict carbon intensity for a table of source records with a saved model."""
    records = _table(spark, options).read(required=PAYLOAD_FIELDS)
    Table(spark, options.output).replace(
        training.score_panel(records, _load_model(spark, options))
    )


def _score_stream(spark: SparkSession, options: Namespace) -> None:
    """Predict carbon intensity for incoming messages with a saved model."""
    predictions = score_messages(
        _read_message_stream(spark, options), _load_model(spark, options)
    )
    append_predictions(
        predictions,
        Table(spark, options.output),
        _checkpoint(options),
        Trigger(options.interval),
    )


def _live(spark: SparkSession, options: Namespace) -> None:
    """Ingest new messages, retrain if gold has new rows, and score the messages with the current best model."""
    live_model = LiveModel(
        _open_layers(spark, options), RunLog(spark, options.runs), options.experiment
    )
    live_model.catch_up(open_topic(spark, options.topic).stream())
    live_model.decisions().orderBy("refresh_no", ascending=False).show(truncate=False)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export gold and an experiment's latest scores as the dashboard's CSV extracts."""
    runs = RunLog(spark, options.runs).latest_runs(options.experiment)
    export_extracts(
        _open_layers(spark, options).gold.read(),
        runs,
        Extracts(spark, options.extracts),
    )


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Write the dashboard tables for a range of years and a list of countries."""
    selection = Selection(options.year_from, options.year_to, tuple(options.countries))
    refresh_dashboard(Extracts(spark, options.extracts), selection, options.output)[
        "selection"
    ].show()


def _run_all(spark: SparkSession, options: Namespace) -> None:
    """Run the end-to-end pipeline from the source CSV to the extracts."""
    run_all(
        spark,
        options.source,
        options.output,
        options.experiment,
        infer_schema=options.infer_schema,
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    result = get_named_queries()[options.name](spark, options.data_dir)
    if options.output:
        Table(spark, options.output).replace(result)
    else:
        result.show()


def _open_layers(spark: SparkSession, options: Namespace) -> Layers:
    return Layers(spark, options.layers, options.format)


def _table(spark: SparkSession, options: Namespace) -> Table:
    return Table(spark, options.table, options.format)


def _read_message_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return open_topic(spark, options.topic, options.batch_size).stream()


def _checkpoint(options: Namespace) -> str:
    """Return a checkpoint path inside the output table, so that both are moved or dropped together."""
    return files.join(options.output, "_checkpoint")


def _load_model(spark: SparkSession, options: Namespace) -> PipelineModel:
    log = RunLog(spark, options.runs)
    return (
        log.load_model(options.experiment, options.model)
        if options.model
        else log.load_winner(options.experiment)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattshed", description="Yearly energy and carbon figures on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command, *arg_names: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    add_command(
        "publish",
        _publish,
        "source",
        "topic",
        "--infer-schema",
        "--keep-missing",
        "--rejects",
    )
    add_command(
        "stream", _stream, "topic", "layers", "--format", *_STREAM_OPTIONS, "--preview"
    )
    add_command(
        "deduplicate",
        _deduplicate,
        "topic",
        "output",
        "--memory",
        "--disorder",
        "--late",
        *_STREAM_OPTIONS,
    )
    add_command("monitor", _monitor, "topic", "output", *_STREAM_OPTIONS)
    add_command("trend", _trend, "layers", "output", "--format", "--interval")
    add_command("latest", _latest, "layers", "output", "--format", "--interval")
    add_command("rebuild", _rebuild, "topic", "layers", "--format")
    add_command("append", _append, "topic", "layers", "--format")
    add_command("upsert", _upsert, "layers", "table", "--format")
    add_command("quarantine", _quarantine, "layers", "output", "--format")
    add_command("compact", _compact, "table", "output", "--format")
    add_command("report", _report, "layers", "output", "--format")
    add_command("train", _train, "table", "runs", "--format", "--experiment")
    add_command(
        "score",
        _score,
        "table",
        "runs",
        "output",
        "--format",
        "--experiment",
        "--model",
    )
    add_command(
        "score-stream",
        _score_stream,
        "topic",
        "runs",
        "output",
        "--experiment",
        "--model",
        *_STREAM_OPTIONS,
    )
    add_command("live", _live, "topic", "layers", "runs", "--format", "--experiment")
    add_command(
        "export", _export, "layers", "runs", "extracts", "--format", "--experiment"
    )
    add_command(
        "dashboard",
        _dashboard,
        "extracts",
        "output",
        "--year-from",
        "--year-to",
        "--countries",
    )
    add_command(
        "run-all", _run_all, "source", "output", "--infer-schema", "--experiment"
    )
    add_command("query", _query, "name", "data_dir", "--output")
    return parser
