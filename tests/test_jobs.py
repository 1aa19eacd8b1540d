"""Tests for batch job outputs and idempotency."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from wattshed.errors import MissingInputError, TableWriteError
from wattshed.jobs.dashboard import export_extracts, refresh_dashboard
from wattshed.jobs.end_to_end import run_all
from wattshed.jobs.maintenance import (
    compact,
    summarize_by_year,
    append_to_layers,
    insert_new_events,
    rebuild_layers,
    upsert_panel,
)
from wattshed.jobs.report import write_report
from wattshed.operators.panel import deduplicate_panel
from wattshed.operators.refine import to_bronze, to_gold, to_silver
from wattshed.operators.scores import get_latest_comparison
from wattshed.operators.selection import Selection
from wattshed.plans import dashboard, inputs, layers, layers_sql, source, source_sql
from wattshed.runtime import create_small_dataframe
from wattshed.sources import files
from wattshed.sources.dataset import load
from wattshed.sources.extracts import Extracts
from wattshed.sources.layers import Layers
from wattshed.sources.tables import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def test_rerunning_rebuild_and_report_overwrites_output(spark, awkward_dir, tmp_path):
    layer_tables = Layers(spark, str(tmp_path / "layers"))
    messages = inputs.read_messages(spark, awkward_dir)
    for batch in (messages.filter("message_id < 20"), messages):
        rebuild_layers(batch, layer_tables)
        write_report(layer_tables, str(tmp_path / "report"))
    assert_matches_sql(
        layer_tables.silver.read(), layers_sql.REBUILT_SILVER, awkward_dir
    )
    assert_matches_sql(
        Table(spark, str(tmp_path / "report" / "layer")).read(),
        layers_sql.LAYER_COUNTS,
        awkward_dir,
    )
    sections = {section_dir.name for section_dir in (tmp_path / "report").iterdir()}
    assert sections == {
        "layer",
        "describe",
        "trend",
        "histogram",
        "density",
        "correlation",
    }


def test_report_raises_on_missing_gold_table_or_column(spark, awkward_dir, tmp_path):
    layer_tables = Layers(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="no table at .*gold"):
        write_report(layer_tables, str(tmp_path / "report"))
    layer_tables.gold.replace(inputs.gold(spark, awkward_dir).drop("fossil_ratio"))
    with pytest.raises(MissingInputError, match="fossil_ratio"):
        write_report(layer_tables, str(tmp_path / "report"))


def test_incremental_inserts_and_replay_match_full_rebuild(spark, awkward_dir, table):
    bronze = inputs.bronze(spark, awkward_dir)
    initial_files = set(
        table.replace(to_silver(bronze.filter("message_id < 2"))).inputFiles()
    )
    for predicate in ("message_id BETWEEN 2 AND 23", "message_id > 23", "true"):
        insert_new_events(table, to_silver(bronze.filter(predicate)))
    assert_matches_sql(table.read(), layers_sql.REBUILT_SILVER, awkward_dir)
    assert initial_files < set(table.read().inputFiles())


def test_insert_skips_existing_events_with_wider_key_types(spark, awkward_dir, table):
    silver = to_silver(inputs.bronze(spark, awkward_dir))
    table.replace(silver.withColumn("year", silver["year"].cast("bigint")))
    insert_new_events(table, silver)
    assert_matches_sql(table.read(), layers_sql.REBUILT_SILVER, awkward_dir)


def test_upsert_is_idempotent(spark, awkward_dir, table):
    table.replace(deduplicate_panel(load(spark, awkward_dir, "energy_panel")))
    first, second = (
        upsert_panel(table, inputs.silver(spark, awkward_dir)).drop("action")
        for _ in range(2)
    )
    assert_rows_equal(second, first.collect())


def test_compaction_preserves_rows_in_each_year_partition(spark, data_dir):
    partition_stats = layers.gold_compact_by_year(spark, data_dir)
    assert_matches_sql(
        partition_stats.filter("files = 1").drop("files"),
        layers_sql.YEAR_PARTITION_STATS,
        data_dir,
    )


def test_compaction_merges_streaming_output_into_one_file_per_year(
    spark, sample_dir, monkeypatch
):
    def compact_spy(stream_table, target):
        assert Path(stream_table.path, "_spark_metadata").exists()
        file_counts_before.update(
            summarize_by_year(stream_table.read()).select("year", "files").collect()
        )
        return compact(stream_table, target)

    file_counts_before = {}
    monkeypatch.setattr(layers, "compact", compact_spy)
    file_counts_after = dict(
        layers.gold_compact_by_year(spark, sample_dir).select("year", "files").collect()
    )
    assert (
        file_counts_after == dict.fromkeys(file_counts_before, 1)
        and file_counts_before[2020] >= 40
    )


def test_append_updates_gold_and_recovers_from_partial_failure(
    spark, awkward_dir, tmp_path
):
    layer_tables = Layers(spark, str(tmp_path))
    messages = inputs.read_messages(spark, awkward_dir)
    rebuild_layers(messages.filter("message_id < 2"), layer_tables)
    insert_new_events(
        layer_tables.silver, to_silver(to_bronze(messages.filter("message_id < 24")))
    )
    for _ in range(2):
        append_to_layers(layer_tables, to_silver(to_bronze(messages)))
    assert_rows_equal(
        layer_tables.gold.read(),
        [
            tuple(row.values())
            for row in collect_rows(to_gold(to_silver(to_bronze(messages))))
        ],
    )


def test_repeated_compaction_preserves_columns_and_partitions_by_year(
    spark, awkward_dir, table
):
    gold = inputs.gold(spark, awkward_dir)
    table.append(gold.repartition(20))
    for _ in range(2):
        compact(table, table)
    assert_matches_sql(
        table.read().select(*gold.columns), layers_sql.GOLD_ROWS, awkward_dir
    )
    assert len(list(Path(table.location(), "year=2002").glob("*.parquet"))) == 1


def test_compaction_that_loses_rows_is_not_committed(spark, awkward_dir, table):
    class LossyTable(Table):
        def replace(self, df: DataFrame, *args):
            return super().replace(df.filter("year > 0"), *args)

    table.append(inputs.gold(spark, awkward_dir))
    with pytest.raises(TableWriteError, match="turned"):
        compact(table, LossyTable(spark, table.path))
    assert_matches_sql(table.read(), layers_sql.GOLD_ROWS, awkward_dir)


def test_dashboard_writes_all_tables_for_selection(spark, awkward_dir, tmp_path):
    extracts = Extracts(spark, str(tmp_path / "extracts"))
    gold = inputs.gold(spark, awkward_dir)
    selection = Selection(2004, None, countries=())
    extracts.write_gold(gold.filter("year = 0"))
    with pytest.raises(MissingInputError, match="model_results"):
        refresh_dashboard(extracts, selection, str(tmp_path))

    runs = load(spark, awkward_dir, "model_scores").replace(
        1, 9, subset="comparison_id"
    )
    export_extracts(gold, get_latest_comparison(runs), extracts)
    tables = refresh_dashboard(extracts, selection, str(tmp_path))
    selected_rows = collect_rows(gold.filter("year >= 2004"))
    assert_rows_equal(tables["selection"], [(2004, 2021, len(selected_rows))])
    assert_rows_equal(
        tables["filter_options"].select("country"),
        gold.select("country").distinct().collect(),
    )
    for name in ("rows", "intensity_series", "income_points"):
        assert_rows_equal(
            tables[name].select("reading_id"),
            [(row["reading_id"],) for row in selected_rows],
        )
    assert tables["renewable_histogram"].count() == 30 * len(
        {row["country"] for row in selected_rows}
    )
    assert_rows_equal(
        tables["error_metrics"].groupBy("metric").count(), [("RMSE", 5), ("MAE", 5)]
    )
    assert_rows_equal(
        tables["leaderboard"].filter("position <= 3"),
        [("m1", 0.5, 1), ("m2", 0.5, 2), ("m0", None, 3)],
    )


def test_latest_export_is_readable_at_fixed_path_without_stale_copies(
    spark, awkward_dir, tmp_path
):
    gold = inputs.gold(spark, awkward_dir)
    export_dir = tmp_path / "gold_dashboard.csv"
    for df in (
        gold.repartition(4),
        gold.filter("year = 0"),
        gold.filter("false"),
        gold.repartition(2),
    ):
        Extracts(spark, str(tmp_path)).write_gold(df)
        assert (
            spark.read.csv(
                str(export_dir), header=True, multiLine=True, escape='"'
            ).count()
            == df.count()
        )
    part_files = sorted(tmp_path.rglob("part-*"))
    assert part_files == [export_dir / f"part-0000{index}.csv" for index in range(4)]
    countries = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as file:
            countries += [record["country"] for record in csv.DictReader(file)]
    assert sorted(countries) == sorted(row.country for row in gold.collect())


def test_reading_interrupted_export_raises(spark, awkward_dir, tmp_path, monkeypatch):
    def raise_os_error(*args):
        raise OSError("made to fail")

    extracts = Extracts(spark, str(tmp_path))
    gold = inputs.gold(spark, awkward_dir)
    extracts.write_gold(gold)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", raise_os_error)
        extracts.write_gold(gold)
    with pytest.raises(MissingInputError, match="has not finished"):
        extracts.read_gold()
    extracts.write_gold(gold)
    assert extracts.read_gold().count() == gold.count()


def test_extracts_handover_profiles_exported_columns(spark, data_dir):
    gold = inputs.gold(spark, data_dir)
    rows = collect_rows(gold)
    profiles = {
        row[:2]: row[2:]
        for row in dashboard.extracts_handover(spark, data_dir).collect()
    }
    countries = [row["country"] for row in rows]
    years = [row["year"] for row in rows]
    assert [profiles["gold", name][:2] for name in gold.columns] == [
        (position, len(rows)) for position in range(1, 22)
    ]
    assert profiles["gold", "country"][2:] == (
        sum(map(bool, countries)),
        None,
        None,
        sum(map(len, countries)),
    )
    assert profiles["gold", "year"][2:] == (
        len(rows),
        min(years, default=None),
        max(years, default=None),
        None,
    )
    assert profiles["gold", "ingestion_time"][2:] == (len(rows), None, None, None)
    assert [profiles["scores", name][0] for name in ("Model", "RMSE", "MAE", "R2")] == [
        1,
        2,
        3,
        4,
    ]


def test_dashboard_leaderboard_breaks_ties_by_run_id(spark, awkward_dir, tmp_path):
    extracts = Extracts(spark, str(tmp_path / "extracts"))
    schema = "run_id int, model_name string, r2 double"
    runs = create_small_dataframe(
        spark, [(5, "A", 0.5), (1, "Z", 0.5), (3, "M", 0.9)], schema
    )
    export_extracts(
        inputs.gold(spark, awkward_dir),
        runs.selectExpr("*", "1D AS rmse", "1D AS mae"),
        extracts,
    )
    leaderboard = refresh_dashboard(extracts, Selection(), str(tmp_path))["leaderboard"]
    assert_rows_equal(leaderboard, [("M", 0.9, 1), ("Z", 0.5, 2), ("A", 0.5, 3)])


def test_dashboard_accepts_extract_without_id_column(spark, awkward_dir, tmp_path):
    extracts = Extracts(spark, str(tmp_path / "extracts"))
    gold = inputs.gold(spark, awkward_dir)
    export_extracts(
        gold.drop("reading_id"), load(spark, awkward_dir, "model_scores"), extracts
    )
    series = refresh_dashboard(
        extracts, Selection(countries=("Turkey",)), str(tmp_path)
    )["intensity_series"]
    assert_rows_equal(
        series.select("point_no"),
        list(zip(range(1, gold.filter("country = 'Turkey'").count() + 1))),
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_end_to_end_lineage_covers_every_source_record(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lineage = source.source_to_dashboard(spark, data_dir).filter(
        "gold_rows BETWEEN 1 AND bronze_rows"
    )
    assert_matches_sql(lineage.drop("gold_rows"), source_sql.RECORD_LINEAGE, data_dir)


def test_pipeline_stops_at_first_failure(spark, tmp_path):
    with pytest.raises(MissingInputError):
        run_all(spark, str(tmp_path / "absent.csv"), str(tmp_path))
    assert not list(tmp_path.iterdir())
