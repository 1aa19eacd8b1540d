"""Streaming model inference on incoming messages."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from wattshed.models.examples import with_label
from wattshed.models.regressors import predict
from wattshed.operators.refine import clean_readings, to_bronze, with_features
from wattshed.schema import COUNTRY_YEAR
from wattshed.sources.tables import Table
from wattshed.streaming.control import AVAILABLE_NOW, Trigger, finish, start


def score_readings(gold_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return the label and prediction for each gold row ingested from the topic."""
    return predict(model, with_label(gold_df)).select(
        "message_id", *COUNTRY_YEAR, "label", "prediction"
    )


def score_messages(messages_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return the label and prediction for each message with a country and a year, including duplicates."""
    return score_readings(with_features(clean_readings(to_bronze(messages_df))), model)


def append_predictions(
    predictions_df: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> None:
    """Append each prediction exactly once. The query is stateless, so it can resume with a different model."""
    finish("scoring", start(table.sink(predictions_df), checkpoint, trigger))
