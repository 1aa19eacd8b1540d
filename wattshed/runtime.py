"""Spark session helpers for caching, parallelism and small DataFrames."""

import re
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")

_MIN_CLUSTER_CORES = 200


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def estimate_cores(spark: SparkSession) -> int:
    """Estimate the core count for sizing a stream. A cluster may not have all its executors when the stream starts."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, _MIN_CLUSTER_CORES)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition across all cores if at least half would otherwise be idle. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def run_concurrently(
    spark: SparkSession,
    tasks: Mapping[Name, Callable[[], Result]],
    max_workers: int | None = None,
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently, so that short stages do not leave the cluster idle.

    Tasks inherit the caller's job group. All tasks finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max_workers or len(tasks)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of coefficients) via Arrow, so that reading it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
