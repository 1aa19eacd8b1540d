"""The two CSV extracts that the dashboard loads."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.errors import MissingInputError
from wattshed.functions.clock import as_utc
from wattshed.functions.numbers import finite_or_null
from wattshed.schema import ROW_IDS
from wattshed.sources import files
from wattshed.sources.source_csv import CSV_QUOTING
from wattshed.sources.tables import Table

EXTRACT_NAMES = {"gold": "gold_dashboard.csv", "scores": "model_results.csv"}

# Maps run log column names to the headers of the scores extract.
SCORE_HEADER = {"model_name": "Model", "rmse": "RMSE", "mae": "MAE", "r2": "R2"}

# Extract column types. Unlisted columns default to double.
_COLUMN_TYPES = {
    **dict.fromkeys(ROW_IDS, "bigint"),
    **dict.fromkeys(("user_id", "related_id", "year"), "int"),
    **dict.fromkeys(("event_timestamp", "event_type", "country", "Model"), "string"),
    "ingestion_time": "timestamp_ntz",
}

# Options that let strings and timestamps round-trip losslessly. Values may contain line breaks,
# so files are not splittable; limiting the rows per file keeps reads parallel.
_LOSSLESS_CSV_OPTIONS = {
    **CSV_QUOTING,
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "maxRecordsPerFile": "500000",
}


@dataclass(frozen=True)
class Extracts:
    """Gold in ``<root>/gold_dashboard.csv`` and the model scores in ``<root>/model_results.csv``.

    Each is a folder of ordinary CSV files with a header, ``part-00000.csv`` and so on. An export gives the same
    files new content, so no old copies pile up; files that it does not need keep only the header. Everything
    comes back as it was written, except that empty text comes back as null. Times are UTC.
    """

    spark: SparkSession
    root: str

    def write_gold(self, gold: DataFrame) -> None:
        """Overwrite the gold extract."""
        if dict(gold.dtypes)["ingestion_time"] == "timestamp":
            gold = gold.withColumn("ingestion_time", as_utc(F.col("ingestion_time")))
        self._publish("gold", gold)

    def write_scores(self, runs: DataFrame) -> None:
        """Overwrite the scores extract with the small set of runs from one comparison, in execution order."""
        sort_columns = [
            name
            for name in ("run_id", "position", "model_name")
            if name in runs.columns
        ]
        sorted_runs = runs.repartition(1).sortWithinPartitions(sort_columns)
        self._publish(
            "scores", sorted_runs.select(*SCORE_HEADER).toDF(*SCORE_HEADER.values())
        )

    def read_gold(self) -> DataFrame:
        """Read the gold extract with its declared column types."""
        return self._read("gold")

    def read_scores(self) -> DataFrame:
        """Read the scores extract in file order, using the run log's column names."""
        return self._read("scores").toDF(*SCORE_HEADER)

    def path(self, name: str) -> str:
        """Return the path of the ``gold`` or ``scores`` extract."""
        return files.join(self.root, EXTRACT_NAMES[name])

    def _publish(self, name: str, df: DataFrame) -> None:
        """Write to a staging folder first, so that a failed job changes nothing, then move the files into place."""
        folder = self.path(name)
        with files.staging_folder(self.spark, self.root) as staging:
            df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(staging, mode="append")
            staged_files = _list_part_files(self.spark, staging)
            files.write_text(
                self.spark, self._notice(name), f"{folder} is being replaced.\n"
            )
            files.make_folder(self.spark, folder)
            for index in range(
                max(len(staged_files), len(_list_part_files(self.spark, folder)))
            ):
                part_path = files.join(folder, f"part-{index:05d}.csv")
                if index < len(staged_files):
                    files.move(
                        self.spark, files.join(staging, staged_files[index]), part_path
                    )
                else:
                    files.write_text(self.spark, part_path, ",".join(df.columns) + "\n")
            files.write_text(self.spark, self._notice(name), "")

    def _notice(self, name: str) -> str:
        """Return the path of the in-progress marker file, which is empty when the extract is complete."""
        return files.join(self.root, f"_{name}.notice")

    def _read(self, name: str) -> DataFrame:
        """Read with types looked up by header. Schema inference would add a scan and parse country "0" as a number."""
        marker_path = self._notice(name)
        if files.exists(self.spark, marker_path) and files.total_bytes(
            self.spark, marker_path
        ):
            raise MissingInputError(
                f"The last export of {self.path(name)} has not finished. Export it again."
            )
        table = Table(self.spark, self.path(name), "csv", _LOSSLESS_CSV_OPTIONS)
        return table.read(
            ", ".join(
                f"`{column}` {_COLUMN_TYPES.get(column, 'double')}"
                for column in table.read().columns
            )
        )


def profile_extract(spark: SparkSession, path: str) -> DataFrame:
    """Profile each column of an extract in a single scan, reading it as plain CSV without a schema."""
    raw_df = spark.read.csv(path, header=True, multiLine=True, escape='"', lineSep="\n")

    def profile_column(position: int, name: str) -> Column:
        dtype = _COLUMN_TYPES.get(name, "double")
        is_numeric = dtype in ("int", "bigint", "double")
        numeric_value = (
            finite_or_null(F.col(name).try_cast("double"))
            if is_numeric
            else F.lit(None).cast("double")
        )
        text_length = (
            F.zeroifnull(F.sum(F.length(name))) if dtype == "string" else F.lit(None)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.count("*").alias("row_count"),
            (
                F.count(numeric_value) if is_numeric else F.count_if(F.col(name) != "")
            ).alias("filled_cells"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            text_length.cast("bigint").alias("text_length"),
        )

    profiles = F.array(
        *(
            profile_column(position, name)
            for position, name in enumerate(raw_df.columns, start=1)
        )
    )
    return raw_df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        name for name in files.list_names(spark, folder) if name.startswith("part-")
    )
