"""Write a job's output tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattshed.runtime import run_concurrently
from wattshed.sources import files
from wattshed.sources.tables import Table


def replace_tables(
    spark: SparkSession,
    output_dir: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build the tables concurrently, overwrite each ``<output_dir>/<name>``, and return the stored tables."""

    def write_table(name: str) -> DataFrame:
        return Table(spark, files.join(output_dir, name)).replace(builders[name]())

    return run_concurrently(
        spark, {name: partial(write_table, name) for name in builders}
    )
