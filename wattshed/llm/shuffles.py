"""Helpers for materializing intermediate results, joining on skewed keys and bounded sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.operators.joins import MAX_BROADCAST_HASHES
from wattshed.sources.scratch import create_scratch_folder

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_SALT_BUCKETS = 64


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so the result survives executor loss.

    Shuffle file cleanup is enabled for the write, since those files are no longer needed once it finishes.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, purpose)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        df.write.mode("append").parquet(folder, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting by a hash of ``salt_by`` to spread skewed keys across partitions.

    Each ``lookup`` row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    num_salts = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_SALT_BUCKETS
    )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of a few fixed-width columns if it has at most a million rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_HASHES else df


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_column: str, max_ids: int
) -> DataFrame:
    """Return ``text`` and a boolean ``label`` for up to ``max_ids`` IDs from ``labels``, sampled by ID hash.

    Null IDs and labels are dropped. An ID with several labels takes the maximum.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_column).cast("boolean").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
