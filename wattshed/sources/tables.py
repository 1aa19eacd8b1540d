"""File-based tables that can be replaced without disrupting concurrent readers."""

import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wattshed.errors import MissingInputError, TableWriteError
from wattshed.runtime import estimate_cores, create_small_dataframe
from wattshed.sources import files

_SNAPSHOTS_DIR = "_snapshots"
_COMMIT_MARKER = "_COMMITTED"
_STREAM_METADATA_DIR = "_spark_metadata"
_DELTA_LOG_DIR = "_delta_log"

_BATCH_BYTES_PER_CORE = 256 * 2**20


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch, in bytes on disk."""
    return estimate_cores(spark) * _BATCH_BYTES_PER_CORE


@dataclass
class Table:
    """A directory of files in one format, stored as plain files, a streaming sink or versioned snapshots.

    ``replace`` never overwrites in place. It writes ``_snapshots/<number>`` and adds a commit marker last,
    and ``read`` loads the latest committed snapshot. A failed write therefore leaves the table unchanged,
    and a job can read the table it is replacing. Delta tables use their own versioning instead.

    ``keep_snapshots`` bounds the storage used by a long-running writer by limiting how many of this instance's
    snapshots are retained. Snapshots from other writers are left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    keep_snapshots: int | None = None
    _own_snapshots: list[files.ManagedFolder] = field(
        default_factory=list, init=False, repr=False
    )

    def location(self) -> str | None:
        """Return the directory containing the current data, or None if the table has not been written."""
        for version in sorted(self._snapshot_numbers(), reverse=True):
            if files.exists(
                self.spark, files.join(self._snapshot_path(version), _COMMIT_MARKER)
            ):
                return self._snapshot_path(version)
        has_log = self._is_stream_sink() or files.exists(
            self.spark, files.join(self.path, _DELTA_LOG_DIR)
        )
        return self.path if has_log or files.has_data(self.spark, self.path) else None

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self.location() is not None

    def read(
        self, schema: StructType | str | None = None, required: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table, raising ``MissingInputError`` if it or a ``required`` column is missing."""
        location = self.location()
        if location is None:
            raise MissingInputError(
                f"There is no table at {self.path}. Run the job that writes it first."
            )
        df = self._load(location, schema)
        missing_columns = [name for name in required if name not in df.columns]
        if missing_columns:
            raise MissingInputError(
                f"The table at {self.path} lacks these columns: {', '.join(missing_columns)}."
            )
        return df

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        location = self.location()
        return (
            create_small_dataframe(self.spark, [], schema)
            if location is None
            else self._load(location, schema)
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the data read back from storage.

        ``check`` validates the new data before it is visible to readers, and can raise to abort the commit.
        """
        if self.format == "delta":
            return self._replace_version(df, partition_by, check)
        if self._is_stream_sink():
            raise TableWriteError(
                f"A stream appends to {self.path}; a snapshot would hide its later rows."
            )
        snapshot = files.ManagedFolder(
            self.spark,
            self._snapshot_path(max(self._snapshot_numbers(), default=0) + 1),
        )
        self._writer(df, partition_by).save(snapshot.path, mode="append")
        written_df = self._load(snapshot.path, df.schema)
        if check:
            check(written_df)
        files.create_marker(self.spark, files.join(snapshot.path, _COMMIT_MARKER))
        self._own_snapshots.append(snapshot)
        if self.keep_snapshots and len(self._own_snapshots) > self.keep_snapshots:
            self._own_snapshots.pop(0).remove()
        return written_df

    def append(self, df: DataFrame) -> None:
        """Append ``df`` using the table's partition layout, without rewriting existing files."""
        if self._is_stream_sink():
            raise TableWriteError(
                f"A stream appends to {self.path}; readers would not see other files."
            )
        location = self.location() or self.path
        writer = self._writer(df, files.partition_columns(self.spark, location))
        # Jobs share a staging directory by default. A random attempt ID avoids committing a killed job's files.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).save(location, mode="append")

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its ``batch_no`` partition atomically, skipping it if the partition exists."""
        partition_path = files.join(self.path, f"batch_no={batch_id}")
        if not files.exists(self.spark, partition_path):
            with files.staging_folder(self.spark, self.path) as staging_dir:
                self._writer(df, ()).save(files.join(staging_dir, "rows"))
                files.move(self.spark, files.join(staging_dir, "rows"), partition_path)

    def stream(
        self, schema: StructType | str | None = None, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read an append-only table as a stream, starting from the beginning.

        Micro-batches are limited by ``files_per_batch`` if given, and by size in bytes otherwise. A large
        backlog is therefore committed incrementally, and a failure only requires reprocessing one batch.
        """
        reader = self.spark.readStream.format(self.format).options(**self.options)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", batch_bytes(self.spark))
        if self.format == "delta":
            return reader.load(self.path)
        reader = reader.schema(schema or self.read().schema)
        return reader.load(
            files.as_stream_path(self.spark, self.location() or self.path)
        )

    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends ``df`` to the table with exactly-once semantics."""
        if self.format != "delta" and self.exists() and not self._is_stream_sink():
            raise TableWriteError(
                f"A batch job wrote {self.path}; a stream cannot continue its files."
            )
        return df.writeStream.format(self.format).options(
            **self.options, path=self.path
        )

    def _replace_version(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        check: Callable[[DataFrame], None] | None,
    ) -> DataFrame:
        """Overwrite a Delta table. Delta commits on write, so data that needs validation is staged first."""
        with files.staging_folder(self.spark, self.path) as staging_dir:
            if check:
                df = Table(self.spark, staging_dir).replace(df, partition_by, check)
            self._writer(df, partition_by).option("overwriteSchema", "true").save(
                self.path, mode="overwrite"
            )
        return self.read()

    def _load(self, location: str, schema: StructType | str | None) -> DataFrame:
        read_schema = None if self.format == "delta" else schema
        return self.spark.read.load(location, self.format, read_schema, **self.options)

    def _writer(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
        writer = df.write.format(self.format).options(**self.options)
        return writer.partitionBy(*partition_by) if partition_by else writer

    def _is_stream_sink(self) -> bool:
        return files.exists(self.spark, files.join(self.path, _STREAM_METADATA_DIR))

    def _snapshot_numbers(self) -> list[int]:
        names = files.list_names(self.spark, files.join(self.path, _SNAPSHOTS_DIR))
        return [int(name) for name in names if name.isdigit()]

    def _snapshot_path(self, version: int) -> str:
        return files.join(self.path, _SNAPSHOTS_DIR, f"{version:08d}")
