"""Retraining and promotion of the live model as the gold layer grows."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wattshed.models.comparison import compare_models
from wattshed.models.examples import get_test_rows, split_examples
from wattshed.models.run_log import RunLog, sanitize_folder_name
from wattshed.models.validation import evaluate
from wattshed.operators.scores import METRICS
from wattshed.runtime import create_small_dataframe
from wattshed.schema import MODEL_FEATURES
from wattshed.sources import files
from wattshed.sources.layers import Layers
from wattshed.sources.scratch import materialize, materialized
from wattshed.sources.tables import Table
from wattshed.streaming.control import AVAILABLE_NOW, Trigger
from wattshed.streaming.medallion import run_layers
from wattshed.streaming.scoring import append_predictions, score_readings

# One row per comparison: the best candidate, the incumbent's RMSE on the same test set, and the resulting live model.
DECISION_SCHEMA = (
    "refresh_no int, comparison_id bigint, gold_rows bigint, best_model string, best_rmse double, "
    "incumbent_rmse double, is_switched boolean, live_model string, live_comparison_id bigint"
)


@dataclass(frozen=True)
class LiveModel:
    """An experiment's live model, trained on the gold layer and any historical gold data in ``history``.

    Models are retrained and compared once the training data has grown by more than the fraction ``min_growth``.
    ``history`` is read once, and its examples are materialized in the shared scratch directory for later refreshes.
    """

    layers: Layers
    log: RunLog
    experiment: str
    history: DataFrame | None = None
    min_growth: float = 0.05

    @property
    def predictions(self) -> Table:
        """The table of scored gold rows, each tagged with the model that scored it."""
        return Table(self.log.spark, self._path("predictions"))

    def decisions(self) -> DataFrame:
        """Return the promotion decisions from all comparisons so far."""
        return self._decision_table.read_or_empty(DECISION_SCHEMA)

    def track_record(self) -> DataFrame:
        """Return each refresh's runs with its promotion decision and the row count scored before the next refresh."""
        predictions_df = self.predictions.read_or_empty("refresh_no int")
        counts_df = predictions_df.groupBy("refresh_no").agg(
            F.count("*").alias("scored_rows")
        )
        return (
            self.log.runs()
            .select("comparison_id", "model_name", *METRICS)
            .join(self.decisions(), "comparison_id")
            .join(counts_df, "refresh_no", "left")
            .fillna(0, subset="scored_rows")
            .drop("comparison_id", "live_comparison_id")
        )

    def catch_up(
        self, messages_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> None:
        """Ingest new messages into the layers, retrain if needed, and score the new gold rows.

        Every step resumes from persisted state, so this is safe to schedule and to retry after a failure.
        Rows that arrive before a model exists are scored as soon as one is available.
        """
        if trigger.interval:
            raise ValueError(
                "Catching up has to end. Call it again instead of giving an interval."
            )
        run_layers(messages_df, self.layers, trigger)
        self.refresh()
        decision = self._last_decision()
        if decision is not None:
            predictions_df = score_readings(
                self.layers.gold.stream(), self._live_model(decision)
            ).withColumns(
                {
                    "model_name": F.lit(decision["live_model"]),
                    "refresh_no": F.lit(decision["refresh_no"]),
                }
            )
            append_predictions(
                predictions_df, self.predictions, self._path("checkpoint")
            )

    def refresh(self) -> None:
        """Compare the five models if gold has grown enough, and promote the best if it outperforms the live model.

        Both are evaluated on the same test set. The train/test split is stable, so neither was trained on it.
        Examples are materialized first to avoid recomputing and splitting them on each pass of the comparison.
        """
        gold_df = self.layers.gold.read()
        history_df = self._history_examples
        last_decision = self._last_decision()
        gold_row_count = gold_df.count() + (
            0 if history_df is None else history_df.count()
        )
        if last_decision is not None and gold_row_count <= last_decision[
            "gold_rows"
        ] * (1 + self.min_growth):
            return
        with materialized(
            _prepare_training_data(gold_df, "message_id"), "examples"
        ) as recent_df:
            self._compare(
                recent_df if history_df is None else recent_df.unionByName(history_df),
                gold_row_count,
                last_decision,
            )

    def _compare(
        self, examples_df: DataFrame, gold_row_count: int, last_decision: Row | None
    ) -> None:
        log_entry = self.log.begin(self.experiment)
        comparison = compare_models(examples_df, on_fitted=log_entry.save_model)
        log_entry.finish(comparison.scores)
        if comparison.best is None:
            return
        best_rmse = comparison.scores[comparison.best].rmse
        incumbent_rmse = (
            evaluate(self._live_model(last_decision), get_test_rows(examples_df)).rmse
            if last_decision
            else None
        )
        should_promote = incumbent_rmse is None or best_rmse < incumbent_rmse
        decision = (
            last_decision["refresh_no"] + 1 if last_decision else 1,
            log_entry.comparison_id,
            gold_row_count,
            comparison.best,
            best_rmse,
            incumbent_rmse,
            should_promote,
            comparison.best if should_promote else last_decision["live_model"],
            (
                log_entry.comparison_id
                if should_promote
                else last_decision["live_comparison_id"]
            ),
        )
        self._decision_table.append(
            create_small_dataframe(self.log.spark, [decision], DECISION_SCHEMA)
        )

    @cached_property
    def _history_examples(self) -> DataFrame | None:
        return (
            None
            if self.history is None
            else materialize(
                _prepare_training_data(self.history, "reading_id"), "examples"
            )
        )

    def _last_decision(self) -> Row | None:
        return self.decisions().orderBy(F.desc("refresh_no")).first()

    def _live_model(self, decision: Row) -> PipelineModel:
        return self.log.load_model(
            self.experiment, decision["live_model"], decision["live_comparison_id"]
        )

    @property
    def _decision_table(self) -> Table:
        return Table(self.log.spark, self._path("decisions"))

    def _path(self, name: str) -> str:
        return files.join(
            self.log.root, "live", sanitize_folder_name(self.experiment), name
        )


def _prepare_training_data(gold_df: DataFrame, id_column: str) -> DataFrame:
    """Assign gold rows to the train or test split and select the columns needed for model comparison."""
    keyed_df = gold_df.withColumn("key", F.concat_ws(":", F.lit(id_column), id_column))
    return split_examples(keyed_df, "key").select(
        "draw", "is_train", *MODEL_FEATURES, "label"
    )
