"""A table with one row per key that supports streaming upserts without a full rewrite per batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.keyed import last_per_key, upsert
from wattshed.sources import files
from wattshed.sources.tables import Table

# Retain the previous snapshot so readers that opened the table before the last compaction can still finish.
_RETAINED_SNAPSHOTS = 2


class KeyedTable:
    """A merge-on-read table made of a Parquet snapshot and a change log in its ``_changes`` subdirectory.

    Each batch writes only its own rows. The table is compacted once the change log outgrows the snapshot, so
    total work scales with the volume of changes rather than with table size times the number of batches.

    The snapshot alone may be stale, so it is stored under ``_keyed``, which makes direct reads of the table
    path fail. To serve other readers, write out the result of ``read``.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.keys = keys
        self._snapshot = Table(
            spark, files.join(path, "_keyed"), keep_snapshots=_RETAINED_SNAPSHOTS
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot, change_log = self._parts()
        snapshot_df = snapshot.read()
        if not change_log.exists():
            return snapshot_df
        return upsert(
            snapshot_df,
            last_per_key(change_log.read(), self.keys, ["_version"]).drop("_version"),
            self.keys,
        )

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Upsert rows with unique keys. Versions must increase; replaying the latest version is idempotent."""
        if not self._snapshot.exists():
            self._snapshot.replace(updates_df)
            return
        snapshot, change_log = self._parts()
        change_log.append(
            updates_df.withColumn("_version", F.lit(version).cast("bigint"))
        )
        if 2 * files.total_bytes(self.spark, change_log.path) > files.total_bytes(
            self.spark, snapshot.path
        ):
            self.compact()

    def compact(self) -> None:
        """Merge the change log into a new snapshot."""
        self._snapshot.replace(self.read())

    def _parts(self) -> tuple[Table, Table]:
        location = self._snapshot.location() or self._snapshot.path
        return Table(self.spark, location), Table(
            self.spark, files.join(location, "_changes", "rows")
        )
