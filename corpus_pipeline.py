"""Preprocessing pipeline that turns raw documents into training-ready token ids.

Each stage consumes the output of the previous one. All but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm import bpe
from wattshed.llm.decontamination import drop_contaminated
from wattshed.llm.near_duplicates import drop_near_duplicates
from wattshed.llm.queries import read_table
from wattshed.llm.secret_scan import SecretScanner, redact_secrets
from wattshed.llm.shuffles import materialize
from wattshed.llm.toxicity import drop_toxic, fit_toxicity, is_test_doc


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on ``labels.toxic``."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~is_test_doc())),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute ``n_chars`` if the column is present."""
    redacted_df = redact_secrets(docs, SecretScanner.fit(docs))
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    encoded_df = bpe.encode(docs, bpe.Vocabulary.read())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", hide_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
