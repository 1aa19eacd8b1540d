"""Labelling and train/test splitting of the gold table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.hashing import draw_limit, stable_hash
from wattshed.schema import MODEL_FEATURES, SEED, TARGET

TRAIN_FRACTION = 0.8


def with_label(gold: DataFrame) -> DataFrame:
    """Add the ``label`` column. Missing carbon intensities were filled with 0 upstream and are treated as 0."""
    return gold.withColumn("label", F.col(TARGET))


def split_examples(
    gold: DataFrame, key: str, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add the columns ``label``, ``draw`` (a stable hash of the key) and ``is_train``.

    Unlike with ``randomSplit``, a row's assignment depends only on its key. It is stable across file layouts
    and as the table grows, so a test row was never used to train an earlier model either.
    """
    hashed = with_label(gold).withColumn("draw", stable_hash(key, seed))
    return hashed.withColumn("is_train", F.col("draw") < draw_limit(train_fraction))


def get_train_rows(examples: DataFrame) -> DataFrame:
    """Return the training set with only the columns needed for fitting."""
    return examples.filter("is_train").select("draw", *MODEL_FEATURES, "label")


def get_test_rows(examples: DataFrame) -> DataFrame:
    """Return the test set."""
    return examples.filter(~F.col("is_train"))
