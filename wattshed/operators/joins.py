"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.hashing import key_hash

# Broadcast limits: summary row count, summary size in bytes (keys can be long) and number of 8-byte key hashes.
MAX_BROADCAST_GROUPS = 10_000
BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_HASHES = 1_000_000


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left key columns. Supports inner and left join types."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def with_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the values of a single-row aggregate to every row as literal columns."""
    totals = totals_df.first()
    return df.withColumns(
        {name: F.lit(totals[name]).cast(dtype) for name, dtype in totals_df.dtypes}
    )


def with_group_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    broadcast_groups: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Join each row to its group's summary. ``summary_df`` must hold each group's row count in ``group_rows``.

    Summaries of the largest groups, up to ``broadcast_groups``, are broadcast to avoid shuffling their rows.
    The remaining groups use a shuffle join and are too small to cause skew.
    """
    if not keys:
        return with_totals(df, summary_df)
    top_groups = (
        summary_df.orderBy(F.desc("group_rows")).limit(broadcast_groups).toArrow()
    )
    can_broadcast_all = (
        top_groups.num_rows < broadcast_groups and top_groups.nbytes <= BROADCAST_BYTES
    )
    while top_groups.nbytes > BROADCAST_BYTES:
        top_groups = top_groups.slice(0, top_groups.num_rows // 2)
    lookup_df = F.broadcast(
        df.sparkSession.createDataFrame(top_groups, summary_df.schema)
    )
    joined_df = null_safe_join(df, lookup_df, keys)
    if can_broadcast_all:
        return joined_df
    return joined_df.unionByName(
        null_safe_join(
            null_safe_join(df, lookup_df, keys, "left_anti"), summary_df, keys
        )
    )


def prefilter_by_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Prefilter a large table with a broadcast semi join on key hashes, before joining it to ``lookup_df``.

    Key types must match on both sides. All matching rows are kept, but false positives are possible. Filtering is
    skipped if ``lookup_df`` is too large to broadcast. That check counts its rows, so it should be cheap to compute.
    """
    if lookup_df.count() > broadcast_hashes:
        return df
    hashes_df = lookup_df.select(key_hash(keys).alias("_wanted_hash"))
    return df.join(
        F.broadcast(hashes_df), key_hash(keys) == F.col("_wanted_hash"), "left_semi"
    )
