"""Scratch storage in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wattshed.errors import MissingInputError
from wattshed.runtime import is_local
from wattshed.sources import files
from wattshed.sources.tables import Table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder accessible to all executors. It is deleted when the application ends."""
    return _create_managed_folder(spark, purpose).path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch folder that is deleted when the context exits."""
    folder = _create_managed_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def create_scratch_table(spark: SparkSession, name: str) -> Table:
    """Return a handle to a new, unwritten table in its own scratch folder."""
    return Table(spark, files.join(create_scratch_folder(spark, name), name))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to scratch storage and truncate their lineage. The result survives executor loss."""
    return _materialize(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch data when the context exits."""
    with temporary_folder(rows.sparkSession, purpose) as folder:
        yield _materialize(rows, folder)


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _create_managed_folder(spark: SparkSession, purpose: str) -> files.ManagedFolder:
    folder = files.ManagedFolder(
        spark,
        files.join(_get_shared_root(spark), f"wattshed-{purpose}-{uuid.uuid4().hex}"),
    )
    folder.remove_at_exit()
    return folder


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise MissingInputError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return tempfile.gettempdir()
