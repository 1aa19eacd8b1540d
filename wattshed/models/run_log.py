"""Experiment tracking: a table of metrics for every run, stored alongside the fitted models."""

import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.errors import MissingInputError
from wattshed.models.validation import Scores
from wattshed.operators.keyed import filter_new_rows
from wattshed.operators.scores import get_latest_comparison, get_best_runs
from wattshed.runtime import create_small_dataframe
from wattshed.schema import RUN_SCHEMA
from wattshed.sources import files
from wattshed.sources.tables import Table


@dataclass(frozen=True)
class RunLog:
    """Stores runs in ``<root>/runs`` and models in ``<root>/models/<experiment>/<model name>/<comparison id>``."""

    spark: SparkSession
    root: str

    @property
    def _table(self) -> Table:
        return Table(self.spark, files.join(self.root, "runs"))

    def runs(self) -> DataFrame:
        """Return all logged runs."""
        return self._table.read_or_empty(RUN_SCHEMA)

    def record(self, runs_df: DataFrame) -> None:
        """Append runs that are not already logged, deduplicated by ``run_id``."""
        new_runs_df = (
            filter_new_rows(runs_df, self.runs(), ["run_id"])
            if self._table.exists()
            else runs_df
        )
        self._table.append(new_runs_df.dropDuplicates(["run_id"]))

    def begin(self, experiment: str) -> "LogEntry":
        """Create a log entry for one training job execution. Its id is the start time in epoch microseconds."""
        return LogEntry(self, experiment, time.time_ns() // 1000)

    def load_model(
        self, experiment: str, model_name: str, comparison_id: int | None = None
    ) -> PipelineModel:
        """Load a run's model, defaulting to the latest run of ``model_name``."""
        if comparison_id is None:
            runs_df = self.runs().filter(
                (F.col("experiment") == experiment)
                & (F.col("model_name") == model_name)
            )
            comparison_id = runs_df.agg(F.max("comparison_id")).first()[0]
        if comparison_id is None or not files.exists(
            self.spark, self.model_path(experiment, model_name, comparison_id)
        ):
            raise MissingInputError(
                f"No model {model_name!r} of experiment {experiment!r} is saved under {self.root}."
            )
        return PipelineModel.load(
            self.model_path(experiment, model_name, comparison_id)
        )

    def latest_runs(self, experiment: str) -> DataFrame:
        """Return the runs from the experiment's latest comparison."""
        runs_df = self.runs().filter(F.col("experiment") == experiment)
        if runs_df.isEmpty():
            raise MissingInputError(
                f"No run of experiment {experiment!r} is logged under {self.root}."
            )
        return get_latest_comparison(runs_df)

    def load_winner(self, experiment: str) -> PipelineModel:
        """Load the model with the highest R2 in the experiment's latest comparison."""
        best_run = get_best_runs(self.latest_runs(experiment)).first()
        if best_run is None:
            raise MissingInputError(
                f"The latest comparison of experiment {experiment!r} has no winner."
            )
        return self.load_model(experiment, best_run.model_name, best_run.comparison_id)

    def model_path(self, experiment: str, model_name: str, comparison_id: int) -> str:
        """Return the storage path of a run's model."""
        return files.join(
            self.root,
            "models",
            sanitize_folder_name(experiment),
            sanitize_folder_name(model_name),
            str(comparison_id),
        )


@dataclass(frozen=True)
class LogEntry:
    """Logs the runs of one job execution. Models are saved first so that a logged run can always be loaded."""

    log: RunLog
    experiment: str
    comparison_id: int

    def save_model(self, model_name: str, model: PipelineModel) -> None:
        """Save a fitted model under ``model_name``."""
        model.save(self.log.model_path(self.experiment, model_name, self.comparison_id))

    def finish(self, scores_by_model: Mapping[str, Scores]) -> None:
        """Log metrics for up to 99 runs, assigning increasing run ids in input order."""
        common_fields = (self.comparison_id, self.experiment)
        started_at = datetime(1970, 1, 1) + timedelta(microseconds=self.comparison_id)
        rows = (
            (
                self.comparison_id * 100 + position,
                *common_fields,
                name,
                started_at,
                scores.rmse,
                scores.mae,
                scores.r2,
            )
            for position, (name, scores) in enumerate(scores_by_model.items(), start=1)
        )
        self.log.record(create_small_dataframe(self.log.spark, rows, RUN_SCHEMA))

    def log_model(self, model_name: str, model: PipelineModel, scores: Scores) -> None:
        """Save the model and log its metrics for an execution with a single run."""
        self.save_model(model_name, model)
        self.finish({model_name: scores})


def sanitize_folder_name(text: str) -> str:
    """Escape free text as a single path segment, preventing path traversal and glob expansion."""
    return quote(text, safe="").replace(".", "%2E").replace("%", "+") or "+"
