"""Source CSV reader: one record per line, tolerating malformed values, ragged rows and repeated headers.

Files are split by line across the cluster and each line is parsed with the declared schema. Keeping
the raw line text makes it possible to skip repeated headers and reject lines with too many fields.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wattshed.errors import MissingInputError
from wattshed.functions.text import parse_decimal, parse_integer
from wattshed.runtime import create_small_dataframe
from wattshed.schema import SOURCE_SCHEMA
from wattshed.sources import files

# Quotes inside a quoted field are escaped by doubling. There is no other escape character.
CSV_QUOTING = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# ``from_csv`` treats this character as a line terminator, and then misparses the next row as well. It is
# temporarily replaced with a line feed, which cannot occur within a line.
_RESERVED_CHAR = "\uffff"


@dataclass(frozen=True)
class SourceCsv:
    """Raw CSV lines, in the ``line_text`` column, and the schema used to parse them."""

    lines: DataFrame
    schema: StructType = SOURCE_SCHEMA

    def records(self) -> DataFrame:
        """Parse valid lines into typed rows. An empty, missing or malformed field is null and affects no others."""
        return self.cells().select(
            *(_cast_field(field).alias(field.name) for field in self.schema)
        )

    def cells(self) -> DataFrame:
        """Parse each valid line into a row of unquoted string fields."""
        string_schema = StructType(
            [StructField(name, StringType()) for name in self.schema.names]
        )
        valid_lines = self._data_lines().filter(~self._is_overlong())
        reserved = F.lit(_RESERVED_CHAR)
        placeholder = F.lit("\n")
        parsed = F.from_csv(
            F.replace("line_text", reserved, placeholder),
            string_schema.toDDL(),
            CSV_QUOTING,
        )
        restored_columns = (
            F.replace(name, placeholder, reserved).alias(name)
            for name in string_schema.names
        )
        return valid_lines.select(F.inline(F.array(parsed))).select(*restored_columns)

    def rejected(self) -> DataFrame:
        """Return the lines with more fields than the schema, whose values cannot be reliably mapped to columns."""
        return self._data_lines().filter(self._is_overlong())

    def column_types(self) -> DataFrame:
        """Count each column's values by type and infer the narrowest type that fits them all."""
        value_types = ("empty", "integer", "decimal", "text")
        raw_value = F.col("cell")
        value_type = (
            F.when(raw_value.isNull(), "empty")
            .when(parse_integer(raw_value).isNotNull(), "integer")
            .when(parse_decimal(raw_value).isNotNull(), "decimal")
            .otherwise("text")
        )
        type_counts = (
            self.cells()
            .select(F.posexplode(F.array("*")).alias("index", "cell"))
            .groupBy((F.col("index") + 1).alias("position"), value_type.alias("kind"))
            .count()
        )
        columns = create_small_dataframe(
            self.lines.sparkSession,
            enumerate(self.schema.names, start=1),
            "position int, column_name string",
        )
        totals = {
            name: F.sum(F.when(F.col("kind") == name, F.col("count")).otherwise(0))
            for name in value_types
        }
        inferred_type = (
            F.when(totals["text"] > 0, "string")
            .when(totals["decimal"] > 0, "double")
            .when(totals["integer"] > 0, "bigint")
            .otherwise("string")
        )
        return (
            columns.unionByName(type_counts, allowMissingColumns=True)
            .groupBy("position")
            .agg(
                F.max("column_name").alias("column_name"),
                *(total.alias(f"{name}_cells") for name, total in totals.items()),
                inferred_type.alias("inferred_type"),
            )
        )

    def _data_lines(self) -> DataFrame:
        line = F.col("line_text")
        header_prefix = ",".join(self.schema.names[:2]) + ","
        return self.lines.filter((F.trim(line) != "") & ~line.startswith(header_prefix))

    def _is_overlong(self) -> Column:
        delimited_field_pattern = r'(?:"[^"]*+")*+[^,]*+,'
        return F.col("line_text").rlike(
            f"^(?:{delimited_field_pattern}){{{len(self.schema)}}}"
        )


def read_source(
    spark: SparkSession, path: str, schema: StructType = SOURCE_SCHEMA
) -> SourceCsv:
    """Read the CSV file, folder or glob at ``path`` as raw lines to be parsed with ``schema``."""
    _require_source(spark, path)
    return SourceCsv(spark.read.text(path).toDF("line_text"), schema)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read any well-formed CSV, taking column names from its header and inferring their types."""
    _require_source(spark, path)
    return spark.read.options(**CSV_QUOTING).csv(
        path, header=True, inferSchema=True, enforceSchema=False
    )


def _require_source(spark: SparkSession, path: str) -> None:
    if not files.glob_exists(spark, path):
        raise MissingInputError(f"There is no source CSV at {path}.")


@cache
def _cast_field(field: StructField) -> Column:
    """Cast to the field's declared type. Integer types truncate decimals toward zero, so ``2000.0`` is a valid year."""
    raw_value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value
    numeric_value = parse_decimal(raw_value).try_cast(field.dataType)
    return (
        F.coalesce(parse_integer(raw_value), numeric_value)
        if isinstance(field.dataType, LongType)
        else numeric_value
    )
