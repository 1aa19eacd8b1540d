"""Key-based deduplication, anti joins and upserts. All key comparisons are null-safe."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.operators.joins import null_safe_join, prefilter_by_keys
from wattshed.schema import COUNTRY_YEAR, ROW_IDS


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the lowest ``order_by`` value for each key."""
    return _select_row_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``order_by`` value for each key."""
    return _select_row_per_key(df, keys, order_by, F.max)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key. There is no watermark, so state never expires and no row is dropped as late."""
    return drop_local_duplicates(stream_df, keys).dropDuplicates(keys)


def drop_local_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` does no map-side aggregation, so all rows of a hot key would be shuffled to one
    task. No built-in streaming operator avoids this, hence the Arrow step. Duplicated keys are tracked for as
    long as they appear in consecutive batches, so each task emits only one row per burst of duplicates.
    """
    key_cols = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_keys = []
        for batch in batches:
            indexed_keys = (
                pa.table(batch)
                .select(key_cols)
                .append_column("_row", pa.array(np.arange(len(batch))))
            )
            grouped = pa.concat_tables([*hot_keys, indexed_keys]).group_by(
                key_cols, use_threads=False
            )
            key_stats = grouped.aggregate([("_row", "min"), ("_row", "count")])
            first_indices = key_stats["_row_min"].to_numpy()
            yield batch.take(first_indices[first_indices >= 0])
            duplicate_keys = key_stats.filter(
                key_stats["_row_count"].to_numpy() > 1
            ).select(key_cols)
            hot_keys = [
                duplicate_keys.append_column(
                    "_row", pa.array(np.full(len(duplicate_keys), -1))
                )
            ]

    return df.mapInArrow(deduplicate_batches, df.schema)


def ensure_id_column(readings_df: DataFrame) -> tuple[DataFrame, str]:
    """Return the readings and their id column name: ``reading_id`` for stored history, ``message_id`` for topic data.

    If neither column exists, a hash of each row is added as ``reading_id``.
    """
    for name in ROW_IDS:
        if name in readings_df.columns:
            return readings_df, name
    return readings_df.withColumn("reading_id", F.xxhash64("*")), "reading_id"


def get_latest_readings(readings_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest ingested reading per country and year, with ``columns`` and its id as ``reading_id``."""
    readings_df, id_col = ensure_id_column(readings_df)
    projected_df = readings_df.select(
        *COUNTRY_YEAR, "ingestion_time", F.col(id_col).alias("reading_id"), *columns
    )
    return last_per_key(projected_df, COUNTRY_YEAR, ["ingestion_time", "reading_id"])


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing_df``. Key types must match on both sides.

    Only the key columns of ``existing_df`` are read. For a small increment they are prefiltered at the
    scan, and each task deduplicates its keys before the shuffle.
    """
    # Struct equality is null-safe and, unlike ``eqNullSafe``, lets the join reuse the shuffle from ``distinct``.
    # Structs are slow to sort, so their hash is the leading join key.
    key_struct = F.struct(*keys)
    digest = F.xxhash64(*keys)
    existing_keys_df = (
        prefilter_by_keys(existing_df, incoming_df, keys)
        .select(digest.alias("_digest"), key_struct.alias("_key"))
        .distinct()
    )
    return incoming_df.join(
        existing_keys_df,
        [digest == F.col("_digest"), key_struct == F.col("_key")],
        "left_anti",
    )


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace existing rows with matching updates and add rows with new keys. Keys must be unique on each side."""
    return null_safe_join(
        existing_df, updates_df.select(*keys), keys, "left_anti"
    ).unionByName(updates_df)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Select one row per key with ``agg_func``.

    Unlike a window, an aggregate shuffles only one row per key from each task, which avoids skew from hot keys.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    # Spark uses sort-based aggregation for structs. Leading with the hash reduces most comparisons to one number.
    grouped = df.groupBy(F.xxhash64(*keys), *keys)
    selected_df = grouped.agg(
        agg_func(F.struct(*order_by, *value_cols)).alias("_picked")
    )
    return selected_df.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns)
    )
