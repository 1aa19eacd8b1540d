"""Queries that read the source CSV or the typed panel from its previous release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.jobs.end_to_end import run_all
from wattshed.jobs.publish import load_source, publish_records, publish_source
from wattshed.operators.events import decode_events
from wattshed.operators.panel import interpolate_gaps, find_revisions
from wattshed.operators.quality import profile_missing_values
from wattshed.runtime import repartition_to_cores
from wattshed.schema import COUNTRY_YEAR, MEASURES, TARGET
from wattshed.sources.dataset import load
from wattshed.sources.scratch import create_scratch_folder, create_scratch_table
from wattshed.sources.source_csv import SourceCsv
from wattshed.sources.topics import FolderTopic, Topic


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source CSV into typed records, quarantining lines with too many fields in a separate table."""
    return load_source(
        spark,
        _unpack_csv_files(spark, data_dir),
        create_scratch_table(spark, "rejected_lines"),
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source column's type from all of its values and count the values of each type."""
    return SourceCsv(
        repartition_to_cores(load(spark, data_dir, "source_lines"))
    ).column_types()


def source_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing source values by year and measure, including how much zero-filling lowers the mean."""
    return profile_missing_values(
        load(spark, data_dir, "energy_panel"), "year", MEASURES
    )


def panel_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the source panel with gaps flagged and interpolated from each country's neighbouring years."""
    interpolated_df = interpolate_gaps(load(spark, data_dir, "energy_panel"), MEASURES)
    return create_scratch_table(spark, "repaired_panel").replace(interpolated_df)


def source_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values added, withdrawn or restated in the new source release, for review before publishing."""
    current_df = SourceCsv(
        repartition_to_cores(load(spark, data_dir, "source_lines"))
    ).records()
    return find_revisions(load(spark, data_dir, "energy_panel"), current_df, MEASURES)


def publish_source_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source CSV with missing values filled with 0, then read the events back from the topic."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "topic"))
    publish_source(spark, _unpack_csv_files(spark, data_dir), topic)
    return _read_published_events(topic)


def publish_panel_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed panel with missing values as null, then read the events back from the topic."""
    topic = FolderTopic(spark, create_scratch_folder(spark, "topic"))
    publish_records(repartition_to_cores(load(spark, data_dir, "energy_panel")), topic)
    return _read_published_events(topic)


def source_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from empty storage and trace each country-year from bronze to the gold extract.

    Metrics are populated only for country-years with exactly one bronze row, where the result does not
    depend on which record deduplication keeps.
    """
    outputs = run_all(
        spark, _unpack_csv_files(spark, data_dir), create_scratch_folder(spark, "chain")
    )
    metric_columns = (TARGET, "renewable_ratio", "carbon_risk_score")
    events_df = decode_events(outputs.layers.bronze.read(), measures=())
    bronze_counts_df = events_df.groupBy(*COUNTRY_YEAR).agg(
        F.count("*").alias("bronze_rows")
    )
    gold_summary_df = (
        outputs.extracts.read_gold()
        .groupBy(*COUNTRY_YEAR)
        .agg(
            F.count("*").alias("gold_rows"),
            *(F.max(name).alias(name) for name in metric_columns),
        )
    )
    is_unique_key = F.col("bronze_rows") == 1
    return bronze_counts_df.join(gold_summary_df, list(COUNTRY_YEAR)).withColumns(
        {name: F.when(is_unique_key, F.col(name)) for name in metric_columns}
    )


def _unpack_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived CSV lines unchanged to a scratch directory and return its path."""
    csv_dir = create_scratch_folder(spark, "source")
    load(spark, data_dir, "source_lines").select("line_text").write.mode("append").text(
        csv_dir
    )
    return csv_dir


def _read_published_events(topic: Topic) -> DataFrame:
    """Return each raw message with its metadata and selected payload fields, exactly as published."""
    event_schema = (
        "timestamp string, user_id int, event_type string, related_id int, "
        f"data struct<country: string, year: int, gdp: double, {TARGET}: double, remark: string>"
    )
    return (
        topic.read()
        .select(F.col("message_bytes").cast("string").alias("message"))
        .select("message", F.inline(F.array(F.from_json("message", event_schema))))
        .select("*", "data.*")
        .drop("data")
        .withColumnRenamed("timestamp", "event_timestamp")
    )
