"""The streaming jobs across batches, restarts and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_rows_equal, collect_rows, collect_sql_rows
from tests.learning import random_readings
from tests.made_up import START, make_event_json
from wattshed.errors import MissingInputError, StreamFailedError, TableWriteError
from wattshed.models.run_log import RunLog
from wattshed.operators.refine import clean_readings, to_bronze, to_gold
from wattshed.plans import inputs, streams, topic_sql
from wattshed.runtime import create_small_dataframe
from wattshed.schema import COUNTRY_YEAR, EVENT_KEY, MODEL_COLUMNS, PAYLOAD_FIELDS
from wattshed.sources.dataset import TABLE_SCHEMAS
from wattshed.sources.layers import Layers
from wattshed.sources.tables import Table
from wattshed.sources.topics import MESSAGE_SCHEMA, FolderTopic
from wattshed.streaming import summaries
from wattshed.streaming.control import AVAILABLE_NOW, ONE_BATCH, Trigger, finish, start
from wattshed.streaming.deduplication import append_deduplicated_within_window
from wattshed.streaming.medallion import ingest_bronze, run_layers
from wattshed.streaming.refresh import LiveModel
from wattshed.streaming.replay import in_batches, replay_in_time_order
from wattshed.streaming.upserts import KeyedTable


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def layers(spark, tmp_path):
    return Layers(spark, str(tmp_path / "layers"))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def append_messages(topic, texts, first_id, hours=0.0):
    rows = made_up.make_messages(
        texts, first_id, START + timedelta(hours=hours), minutes_apart=1
    )
    Table(topic.spark, topic.path).append(
        create_small_dataframe(topic.spark, rows, MESSAGE_SCHEMA).coalesce(1)
    )


def event_key(row):
    return tuple(row[name] for name in EVENT_KEY)


def wait_until(condition):
    deadline = time.monotonic() + 90
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_bronze_holds_every_message_as_it_was_sent(spark, data_dir):
    bronze = streams.stream_bronze_ingest(spark, data_dir)
    sent = collect_sql_rows(
        "SELECT message_id, decode(message_bytes) FROM topic_messages", data_dir
    )
    assert_rows_equal(
        bronze.dropna(subset="ingestion_time").drop("ingestion_time"),
        [tuple(row.values()) for row in sent],
    )


def test_gold_holds_one_whole_message_of_every_event(spark, data_dir):
    candidates = collect_rows(
        to_gold(clean_readings(inputs.bronze(spark, data_dir))).drop("ingestion_time")
    )
    decoded = collect_sql_rows(
        f"FROM ({topic_sql.ENVELOPES}) JOIN ({topic_sql.PAYLOADS}) USING (message_id)",
        data_dir,
    )
    keys = {
        row["message_id"]: event_key(row)
        for row in decoded
        if None not in (row["country"], row["year"])
    }
    by_id = {row["message_id"]: row for row in candidates}
    gold = collect_rows(streams.stream_medallion(spark, data_dir))
    assert (
        len(gold)
        == len({keys[row["message_id"]] for row in gold})
        == len(set(keys.values()))
    )
    for row in gold:
        assert row.pop("ingestion_time") is not None
        assert row == by_id[row["message_id"]]


def test_deduplication_keeps_one_whole_reading_of_every_event(spark, data_dir):
    kept = streams.stream_dedup(spark, data_dir)
    stored = {
        row["reading_id"]: row
        for row in collect_rows(inputs.silver(spark, data_dir).select(*kept.columns))
    }
    found = collect_rows(kept)
    assert (
        len(found)
        == len(set(map(event_key, found)))
        == len(set(map(event_key, stored.values())))
    )
    assert all(row == stored[row["reading_id"]] for row in found)


@pytest.mark.parametrize("stored_files", [1, 6])
def test_a_stored_table_is_streamed_whole_and_can_be_stopped_after_a_batch(
    spark, tmp_path, table, stored_files
):
    table.append(spark.range(0, 600, numPartitions=stored_files))
    copy = Table(spark, str(tmp_path / "copy"))
    with in_batches(table, "id bigint", batches=3) as stream:
        traced = stream.select(
            "id", F.col("_metadata.file_path").contains(table.path).alias("in_place")
        )
        for trigger, copied in (
            (ONE_BATCH, 200),
            (ONE_BATCH, 400),
            (AVAILABLE_NOW, 600),
            (ONE_BATCH, 600),
        ):
            finish(
                "copy", start(copy.sink(traced), str(tmp_path / "checkpoint"), trigger)
            )
            assert copy.read().count() == copied
    assert_rows_equal(
        copy.read(), [(number, stored_files > 1) for number in range(600)]
    )


def test_a_backlog_is_committed_in_steps_of_bounded_size(
    spark, tmp_path, table, checkpoint, monkeypatch
):
    monkeypatch.setattr("wattshed.sources.tables._BATCH_BYTES_PER_CORE", 1)
    table.append(spark.range(0, 600, numPartitions=3))
    query = start(Table(spark, str(tmp_path / "copy")).sink(table.stream()), checkpoint)
    finish("copy", query)
    assert [batch.numInputRows for batch in query.recentProgress] == [200, 200, 200]


def test_a_restart_remembers_events_and_an_idle_one_writes_nothing(
    spark, topic, layers, capsys
):
    def data_files():
        return {
            path
            for name in layers.snapshots()
            for path in Path(layers.root, name).glob("*.parquet")
        }

    settings = spark.conf.getAll
    append_messages(topic, [make_event_json(1), "cut off"], first_id=1)
    run_layers(topic.stream(), layers)
    append_messages(
        topic, [make_event_json(1, gdp=9.0), make_event_json(2)], first_id=3, hours=9999
    )
    run_layers(topic.stream(), layers)
    written = data_files()
    run_layers(topic.stream(), layers, preview=True)

    assert data_files() == written
    assert layers.bronze.read().count() == 4
    assert_rows_equal(
        layers.gold.read().select("message_id", "gdp"), [(1, 1000.0), (4, 1000.0)]
    )
    assert capsys.readouterr().out.count("| Turkey |") == 2
    assert spark.conf.getAll == settings


def test_a_layer_whose_checkpoint_is_lost_is_not_continued(
    spark, tmp_path, topic, layers
):
    append_messages(topic, [make_event_json(1)], first_id=1)
    ingest_bronze(topic.stream(), layers)
    without_checkpoint = Layers(
        spark, str(tmp_path / "other"), elsewhere={"bronze": layers.bronze.path}
    )
    with pytest.raises(TableWriteError, match="has no checkpoint"):
        run_layers(topic.stream(), without_checkpoint)


def test_running_layers_follow_the_topic_and_all_end_when_one_fails(
    spark, topic, layers
):
    append_messages(topic, [make_event_json(1)], first_id=1)
    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            run_layers, topic.stream(), layers, Trigger("200 milliseconds")
        )
        try:
            append_messages(topic, [make_event_json(1), make_event_json(2)], first_id=2)
            wait_until(
                lambda: layers.gold.read_or_empty("message_id bigint").count() == 2
            )
        finally:
            # A deliberately corrupt file makes the bronze stream fail.
            Path(topic.path, "corrupt.parquet").write_text("not Parquet")
        with pytest.raises(
            StreamFailedError, match="bronze stream failed.*corrupt.parquet"
        ):
            running.result(timeout=90)
    assert not spark.streams.active


def test_expiring_keys_are_forgotten_and_only_disorder_at_the_broker_makes_a_row_late(
    topic, table, checkpoint
):
    late = Table(topic.spark, f"{table.path}_late")
    deliveries = {
        0: [
            make_event_json(1),
            make_event_json(1),
            make_event_json(2, sent="2099-01-01 00:00:00"),
        ],
        0.9: [
            make_event_json(1),
            make_event_json(3, sent="1999-01-01 00:00:00"),
            make_event_json(4, sent=None),
        ],
        6: [make_event_json(1)],
        5.9: [make_event_json(1), make_event_json(5)],
        2: [make_event_json(6)],
    }
    for number, (hours, texts) in enumerate(deliveries.items()):
        append_messages(topic, texts, 10 * number, hours)
        append_deduplicated_within_window(
            clean_readings(to_bronze(topic.stream())), table, late, checkpoint
        )
    assert_rows_equal(
        table.read().select("message_id"), [(0,), (2,), (11,), (12,), (20,), (31,)]
    )
    assert_rows_equal(late.read().select("message_id"), [(40,)])
    assert_rows_equal(
        Table(topic.spark, f"{checkpoint}/remembered").read().select("related_id"),
        [(1,), (5,)],
    )


@pytest.mark.parametrize("step", ["append_batch", "replace"])
def test_an_expiring_batch_that_fails_midway_is_written_once(
    topic, table, checkpoint, monkeypatch, step
):
    def run():
        late = Table(topic.spark, f"{table.path}_late")
        append_deduplicated_within_window(
            clean_readings(to_bronze(topic.stream())), table, late, checkpoint
        )

    def fail_after_writing(target, *arguments, write=getattr(Table, step)):
        write(target, *arguments)
        if not target.path.endswith("_late"):
            raise OSError("made to fail")

    append_messages(
        topic, [make_event_json(1), make_event_json(1), make_event_json(2)], first_id=1
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamFailedError, match="made to fail"
    ):
        patched.setattr(Table, step, fail_after_writing)
        run()
    append_messages(
        topic, [make_event_json(2), make_event_json(3)], first_id=4, hours=0.5
    )
    run()
    assert_rows_equal(table.read().select("message_id"), [(1,), (3,), (5,)])


@pytest.mark.parametrize("order", [1, -1])
def test_the_hour_counts_from_the_last_kept_message_in_any_row_order(
    spark, tmp_path, order
):
    seconds = [0, 1800, 3600, 3600.000001, 7200, 3 * 86400, 3 * 86400]
    rows = [
        (9 - number, make_event_json(1).encode(), START + timedelta(seconds=at))
        for number, at in enumerate(seconds)
    ]
    kept = streams.stream_dedup_expiring(
        spark, made_up.write_tables(tmp_path, topic_messages=rows[::order])
    )
    assert_rows_equal(kept.select("message_id"), [(9,), (6,), (3,)])


def test_a_flood_of_one_event_is_judged_in_several_passes(spark, tmp_path):
    flood = made_up.make_messages(
        [make_event_json(1)] * 6600, first_id=0, minutes_apart=0.1
    )
    kept = streams.stream_dedup_expiring(
        spark, made_up.write_tables(tmp_path, topic_messages=flood)
    )
    assert_rows_equal(kept.select("message_id"), list(zip(range(0, 6600, 601))))


def test_expiring_deduplication_equals_a_walk_through_the_whole_topic(spark, data_dir):
    last_kept, expected = {}, []
    for row in collect_rows(
        clean_readings(inputs.bronze(spark, data_dir)).orderBy(
            "ingestion_time", "message_id"
        )
    ):
        key = event_key(row)
        arrived = row["ingestion_time"]
        if key not in last_kept or arrived - last_kept[key] > timedelta(hours=1):
            last_kept[key] = arrived
            expected.append(
                (
                    row["message_id"],
                    arrived,
                    row["event_timestamp"],
                    *key,
                    row["carbon_intensity_elec"],
                )
            )
    assert_rows_equal(streams.stream_dedup_expiring(spark, data_dir), expected)


def test_replayed_batches_follow_the_byte_bound(spark, table, monkeypatch):
    table.append(spark.range(0, 6000, numPartitions=6))
    size = sum(path.stat().st_size for path in Path(table.path).glob("*.parquet"))
    monkeypatch.setattr(
        "wattshed.streaming.replay.batch_bytes", lambda spark: size / 4.5
    )
    assert len(list(replay_in_time_order(table, "id bigint", "id", deliveries=2))) == 5
    with in_batches(table, "id bigint", batches=2) as stream:
        query = start(stream.writeStream.format("noop"), f"{table.path}_checkpoint")
        finish("copy", query)
    assert [batch.numInputRows for batch in query.recentProgress] == [1000] * 6


def test_the_preview_prints_twenty_whole_rows_of_each_batch(spark, tmp_path, capsys):
    name = " Tr\u00e8s " + "Long" * 200
    texts = [
        make_event_json(number % 80, country=f"{name}\n{number % 80}")
        for number in range(90)
    ]
    data_dir = made_up.write_tables(
        tmp_path, topic_messages=made_up.make_messages(texts)
    )
    found = streams.stream_console_preview(spark, data_dir).toPandas()
    printed = capsys.readouterr().out.splitlines()
    assert sorted(found["related_id"]) == list(range(80))
    assert found.groupby("batch_no")["printed_line"].count().to_dict() == {
        0: 20,
        1: 20,
        2: 20,
    }
    assert (
        printed[0] == "Batch: 0"
        and printed[1].endswith("carbon_risk_score")
        and len(printed) == 3 * 22
    )
    for row in found.dropna().itertuples():
        assert (
            row.printed_line in printed
            and f"| {name}\\n{row.related_id} |" in row.printed_line
        )
        assert row.printed_line.count(" | ") == printed[1].count(" | ")


def test_the_preview_of_an_empty_topic(spark, empty_dir):
    assert streams.stream_console_preview(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("kept", ["whole", "upserted"])
def test_a_batch_that_is_replayed_after_a_failure_counts_once(
    spark, tmp_path, table, checkpoint, monkeypatch, kept
):
    keep, write = summaries.keep_whole, Table.replace
    if kept == "upserted":
        table, keep, write = (
            KeyedTable(spark, table.path, COUNTRY_YEAR),
            summaries.keep_upserted,
            KeyedTable.upsert,
        )

    def run():
        keep(
            summaries.get_latest_metrics(
                to_gold(inbox.stream(TABLE_SCHEMAS["silver_readings"]))
            ),
            table,
            checkpoint,
        )

    def send(*readings):
        inbox.append(
            create_small_dataframe(
                spark,
                (row.values() for row in readings),
                TABLE_SCHEMAS["silver_readings"],
            )
        )

    def fail_after_writing(*arguments):
        write(*arguments)
        raise OSError("made to fail")

    inbox = Table(spark, str(tmp_path / "inbox"))
    send(made_up.make_reading(1), made_up.make_reading(2, year=2001))
    run()
    send(made_up.make_reading(3, event_timestamp="2020-01-01 00:00:00"))
    with monkeypatch.context() as patched:
        patched.setattr(type(table), write.__name__, fail_after_writing)
        with pytest.raises(StreamFailedError, match="made to fail"):
            run()
    run()
    assert_rows_equal(
        table.read().select("year", "reading_id", "readings"),
        [(2000, 1, 2), (2001, 2, 1)],
    )


def test_small_upserts_leave_the_snapshot_alone_and_large_ones_replace_it(spark, table):
    def upsert(version, keys):
        rows = [(key, f"{key} as of {version}") for key in keys]
        keyed.upsert(
            create_small_dataframe(spark, rows, "key int, note string").coalesce(1),
            version,
        )
        expected.update(rows)
        assert_rows_equal(keyed.read(), list(expected.items()))

    keyed = KeyedTable(spark, table.path, ["key"])
    expected = {}
    upsert(0, [None, *range(3000)])
    snapshot = Table(spark, f"{table.path}/_keyed")
    first_snapshot = snapshot.location()
    for version, keys in ((1, [None, 1, -1]), (2, []), (3, [1, -2]), (3, [1, -2])):
        upsert(version, keys)
    assert snapshot.location() == first_snapshot
    with pytest.raises(MissingInputError):
        table.read()
    upsert(4, range(2000, 9000))
    assert_rows_equal(snapshot.read(), list(expected.items()))


def test_the_live_model_waits_for_data_and_retrains_only_once_gold_has_grown(
    spark, tmp_path, topic, layers
):
    live = LiveModel(layers, RunLog(spark, str(tmp_path / "runs")), "trial")
    texts = [
        make_event_json(
            row["reading_id"], **{name: row[name] for name in PAYLOAD_FIELDS}
        )
        for row in random_readings(101)
    ]
    for first, last, refreshes, scored in (
        (0, 1, 0, 0),
        (1, 100, 1, 100),
        (100, 101, 1, 101),
    ):
        append_messages(topic, texts[first:last], first_id=first)
        live.catch_up(topic.stream())
        assert live.decisions().count() == refreshes
        assert_rows_equal(
            live.predictions.read_or_empty("message_id bigint"),
            list(zip(range(scored))),
        )


def test_the_history_is_read_once_for_all_passes_of_all_refreshes(
    spark, tmp_path, topic, layers
):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(reading_id):
        reads.add(1)
        return reading_id

    figures = (
        F.pmod(F.hash("id", F.lit(name)), F.lit(50.0)).alias(name)
        for name in MODEL_COLUMNS
    )
    history = spark.range(60, numPartitions=1).select(
        counted("id").alias("reading_id"), *figures
    )
    live = LiveModel(layers, RunLog(spark, str(tmp_path / "runs")), "trial", history)
    texts = [
        make_event_json(
            row["reading_id"], **{name: row[name] for name in PAYLOAD_FIELDS}
        )
        for row in random_readings(40)
    ]
    for first in (0, 20):
        append_messages(topic, texts[first : first + 20], first_id=first)
        live.catch_up(topic.stream())
    assert_rows_equal(
        live.decisions().select("refresh_no", "gold_rows"), [(1, 80), (2, 100)]
    )
    assert reads.value == 60


def test_without_data_there_is_no_refresh(spark, empty_dir):
    assert streams.stream_model_refresh(spark, empty_dir).isEmpty()
