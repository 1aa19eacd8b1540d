"""Tests for tables, topics and scratch storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows
from wattshed.errors import MissingInputError, TableWriteError
from wattshed.runtime import create_small_dataframe
from wattshed.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from wattshed.sources.tables import Table
from wattshed.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from wattshed.streaming.control import finish, start


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def test_replace_publishes_new_rows_and_keeps_old_snapshot_readable(spark, table):
    table.append(spark.range(3))
    original_df = table.read()
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    table.replace(table.read().filter("id > 10"))
    assert_rows_equal(table.read(), [(11,), (12,)])
    assert_rows_equal(original_df, [(0,), (1,), (2,)])


def test_failed_replace_leaves_table_unchanged(spark, table):
    failing_df = spark.range(8).filter(
        F.assert_true(F.col("id") < 7, "made to fail").isNull()
    )
    for expected in (None, [(0,)]):
        with pytest.raises(Exception, match="made to fail"):
            table.replace(failing_df)
        assert table.exists() == (expected is not None)
        assert_rows_equal(table.read_or_empty("id bigint"), expected or [])
        table.replace(spark.range(1))


def test_failed_validation_aborts_replace(spark, table):
    def fail_validation(written_df):
        raise TableWriteError(f"{written_df.count()} rows")

    table.replace(spark.range(1))
    with pytest.raises(TableWriteError, match="5 rows"):
        table.replace(spark.range(5), check=fail_validation)
    assert_rows_equal(table.read(), [(0,)])


def test_delta_table_validates_written_files_and_checks_existence_by_log(spark, table):
    def fail_validation(written_df):
        raise TableWriteError(
            f"{written_df.count()} rows in {len(written_df.inputFiles())} file"
        )

    delta_table = Table(spark, table.path, "delta")
    with pytest.raises(TableWriteError, match="5 rows in 1 file"):
        delta_table.replace(spark.range(0, 5, numPartitions=1), check=fail_validation)
    assert not delta_table.exists()
    Path(table.path, "_delta_log").mkdir()
    assert delta_table.exists()


def test_writer_expires_only_its_own_snapshots(spark, table):
    table.replace(spark.range(1))
    short_retention_table = Table(spark, table.path, keep_snapshots=2)
    for row_count in (2, 3, 4):
        short_retention_table.replace(spark.range(row_count))
    assert sorted(
        int(folder.name) for folder in Path(table.path, "_snapshots").iterdir()
    ) == [1, 3, 4]
    assert table.read().count() == 4


def test_append_preserves_partition_layout(spark, table):
    table.replace(
        create_small_dataframe(spark, [(1, 2000)], "id int, year int"),
        partition_by=["year"],
    )
    table.append(
        create_small_dataframe(spark, [(2, 2000), (3, 2001)], "id int, year int")
    )
    assert_rows_equal(table.read(), [(1, 2000), (2, 2000), (3, 2001)])


def test_append_does_not_commit_orphaned_files_from_killed_write(spark, table):
    table.append(spark.range(1))
    spark.range(7, 9).write.parquet(
        f"{table.path}/_temporary/0/task_202403100000_0001_m_000000"
    )
    table.append(spark.range(1, 2))
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_read_errors_name_missing_table_and_columns(spark, table):
    with pytest.raises(MissingInputError, match=table.path):
        table.read()
    table.replace(spark.range(1))
    with pytest.raises(MissingInputError, match="columns: year, gdp"):
        table.read(required=["id", "year", "gdp"])


def test_table_rejects_mixed_streaming_and_batch_writes(spark, table, tmp_path):
    table.append(spark.range(2))
    sink = Table(spark, str(tmp_path / "sink"))
    finish(
        "copy",
        start(sink.sink(table.stream("id bigint")), str(tmp_path / "checkpoint")),
    )
    for write in (sink.replace, sink.append):
        with pytest.raises(TableWriteError, match="A stream appends"):
            write(spark.range(9))
    with pytest.raises(TableWriteError, match="A batch job wrote"):
        table.sink(sink.stream("id bigint"))
    assert sink.read().count() == 2


def test_folder_topic_assigns_increasing_message_ids(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topic"))
    assert isinstance(topic, FolderTopic)
    with pytest.raises(MissingInputError):
        topic.stream()
    for text in ("first\n\u00e9", "second"):
        topic.send(
            spark.range(0, 5, numPartitions=3).select(F.lit(text).alias("message"))
        )
    messages = collect_rows(topic.read().orderBy("message_id"))
    assert len({row["message_id"] for row in messages}) == 10
    assert [row["message_bytes"].decode() for row in messages] == [
        "first\n\u00e9"
    ] * 5 + ["second"] * 5


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = open_topic(
        spark, "kafka://one.invalid:9092,two.invalid:9092/energy", batch_size=500
    )
    assert isinstance(topic, KafkaTopic)
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "energy",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_records_get_unique_ids_and_utc_timestamps(spark):
    schema = "partition int, offset bigint, value binary"
    records_df = create_small_dataframe(
        spark, [(0, 7, b"a"), (1, 7, None), (0, 8, b"")], schema
    )
    actual = collect_rows(
        from_kafka_records(
            records_df.withColumn("timestamp", F.timestamp_seconds(F.lit(60)))
        )
    )
    assert [
        row["message_bytes"]
        for row in sorted(actual, key=lambda row: row["message_id"])
    ] == [b"a", None, b""]
    assert len({row["message_id"] for row in actual}) == 3
    assert {row["broker_time"] for row in actual} == {datetime(1970, 1, 1, 0, 1)}


def mock_cluster_session(spark, settings: dict):
    """Return a mock cluster session backed by the real file system."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=settings, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_temporary_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    with temporary_folder(
        mock_cluster_session(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}), "test"
    ) as folder:
        assert list(tmp_path.iterdir()) == [Path(folder)]
    assert not list(tmp_path.iterdir())


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark):
    with pytest.raises(MissingInputError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(mock_cluster_session(spark, {}), "test")


def test_materialized_rows_are_not_recomputed(spark):
    materialized_df = materialize(
        spark.range(1).select(F.unix_micros(F.current_timestamp())), "test"
    )
    assert materialized_df.first() == materialized_df.select("*").first()
