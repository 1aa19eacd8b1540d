"""Named queries that run each operator on a full table and summarise the result per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm import bpe
from wattshed.llm.chat import rotate_perspectives
from wattshed.llm.columns import text_bytes
from wattshed.llm.decontamination import find_contamination
from wattshed.llm.html_extraction import (
    MAX_TRAINING_PAGES,
    extract_main_text,
    fit_block_model,
)
from wattshed.llm.near_duplicates import near_duplicate_groups
from wattshed.llm.page_layouts import generate_synthetic_pages
from wattshed.llm.quality import assess_quality, fit_line_model
from wattshed.llm.repeats import remove_repeats
from wattshed.llm.secret_scan import SecretScanner, find_secrets
from wattshed.llm.toxicity import fit_toxicity, is_test_doc, score_toxicity
from wattshed.sources.dataset import table_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read()
    decoded = bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per conversation and participant, with the spans of that participant's turns."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    model = fit_block_model(generate_synthetic_pages(spark, MAX_TRAINING_PAGES))
    extracted = extract_main_text(read_table(spark, data_dir, "pages"), model)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier 100-byte substring, with a digest of the remainder."""
    n_bytes = F.length(text_bytes("text")).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the full pattern matches."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_secrets(kind: str) -> Column:
        return _array_size(F.filter("secrets", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    documents = read_table(spark, data_dir, "documents")
    return find_secrets(
        documents, SecretScanner.fit(documents), whole_assignments=True
    ).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "novel")), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("novel"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out third."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_test_doc())
    )
    return score_toxicity(documents, model).select(
        "doc_id", is_test_doc().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its content share and whether it passes the quality filter."""
    documents = read_table(spark, data_dir, "documents")
    assessed = assess_quality(
        documents, fit_line_model(documents, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assessed.select(
        "doc_id", *count_columns, "base_failed", "kept", "content_share"
    )


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")
