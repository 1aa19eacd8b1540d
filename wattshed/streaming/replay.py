"""Replay of historical tables as streaming sources."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.sources import files
from wattshed.sources.scratch import temporary_folder
from wattshed.sources.tables import Table, batch_bytes

# Do not split files below this row count just to increase parallelism.
_SMALL_FILE_ROWS = 5000


@contextmanager
def in_batches(
    table: Table, schema: StructType | str, batches: int
) -> Iterator[DataFrame]:
    """Yield a table as an unordered stream of about ``batches`` micro-batches, or more if they would be too large.

    Files are read in place, unless there are fewer files than batches, in which case they are split first.
    """
    spark, df = table.spark, table.read(schema)
    batches = _compute_batch_count(table, batches)
    file_count = len(df.inputFiles())
    if file_count >= batches:
        yield table.stream(schema, file_count // batches)
        return
    rows_per_batch = math.ceil(df.count() / batches)
    rows_per_file = max(
        math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism),
        min(rows_per_batch, _SMALL_FILE_ROWS),
    )
    with temporary_folder(spark, "replay") as staging_dir:
        staging_table = Table(
            spark, staging_dir, options={"maxRecordsPerFile": str(rows_per_file)}
        )
        staging_table.append(df)
        yield staging_table.stream(
            schema, math.ceil(len(staging_table.read(schema).inputFiles()) / batches)
        )


def replay_in_time_order(
    table: Table, schema: StructType | str, time_column: str, deliveries: int
) -> Iterator[DataFrame]:
    """Replay a table in evenly sized, time-ordered batches, yielding the stream after each batch is added.

    Jobs that expire state need this, since reading files in storage order would make older rows appear late. One
    range shuffle produces all batches; there are more than ``deliveries`` if they would exceed the batch size limit.
    The caller must process each batch before requesting the next. Rows with a null timestamp come first.
    """
    spark = table.spark
    deliveries = _compute_batch_count(table, deliveries)
    files_per_batch = spark.sparkContext.defaultParallelism
    with temporary_folder(spark, "replay") as staging_dir, temporary_folder(
        spark, "inbox"
    ) as input_dir:
        partitioned_df = table.read(schema).repartitionByRange(
            deliveries * files_per_batch, time_column
        )
        batched_df = partitioned_df.withColumn(
            "delivery", F.floor(F.spark_partition_id() / files_per_batch)
        )
        batched_df.write.parquet(staging_dir, mode="append", partitionBy="delivery")
        for batch_index in range(deliveries):
            if files.exists(
                spark,
                partition_path := files.join(staging_dir, f"delivery={batch_index}"),
            ):
                files.move(
                    spark, partition_path, files.join(input_dir, str(batch_index))
                )
                yield spark.readStream.schema(schema).option(
                    "recursiveFileLookup", "true"
                ).parquet(input_dir)


def _compute_batch_count(table: Table, batches: int) -> int:
    return max(
        batches,
        math.ceil(
            files.total_bytes(table.spark, table.location()) / batch_bytes(table.spark)
        ),
    )
