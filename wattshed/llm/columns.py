"""Helpers for running batched Python UDFs on text columns and adding the results to a DataFrame."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def sanitize_text(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def text_bytes(column_name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit("")).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to about 4 MB, unless the session already sets a limit.

    Spark's default of 10,000 rows suits small records, but uses hundreds of megabytes per worker for documents.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def batched_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create a UDF that receives its arguments in Arrow batches and calls ``func`` on each row."""
    limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return F.arrow_udf(apply, data_type)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    temp_column = unique_column_name(df, "_record")
    struct_df = df.withColumn(temp_column, struct_column)
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)
