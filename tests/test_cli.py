"""CLI tests that run each pipeline stage as a user would."""

import csv

import pytest

from tests.compare import assert_rows_equal
from tests.learning import random_readings
from wattshed.cli import main
from wattshed.operators.panel import deduplicate_panel
from wattshed.schema import COUNTRY_YEAR, SOURCE_SCHEMA
from wattshed.sources.dataset import load
from wattshed.sources.tables import Table
from wattshed.streaming.upserts import KeyedTable


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to a path under ``tmp_path`` and returns the captured output."""
    with open(tmp_path / "source.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, SOURCE_SCHEMA.names, extrasaction="ignore")
        writer.writeheader()
        writer.writerows([*random_readings(60), {"year": 2000}])

    def run_command(command: str, status: int = 0) -> str:
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def count(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name)).read().count()


def test_batch_maintenance_without_zero_fill(spark, tmp_path, awkward_dir, run, count):
    run("publish @source.csv @topic --keep-missing --infer-schema")
    run("rebuild @topic @layers")
    assert "no_country" in run("quarantine @layers @dropped")
    run("append @topic @layers")
    assert [count(name) for name in ("layers/bronze", "layers/silver", "dropped")] == [
        61,
        60,
        1,
    ]
    Table(spark, str(tmp_path / "panel")).replace(
        deduplicate_panel(load(spark, awkward_dir, "energy_panel"))
    )
    output = run("upsert @layers @panel")
    assert all(action in output for action in ("inserted", "kept", "updated"))


def test_topic_and_silver_consumers_resume_from_checkpoints(
    spark, tmp_path, run, count
):
    for source in ("source.csv", "source.csv --keep-missing"):
        run(f"publish @{source} @topic")
        run("stream @topic @layers")
        for command in (
            "monitor @topic @traffic",
            "trend @layers @trend",
            "latest @layers @latest",
        ):
            run(command)
    run("deduplicate @topic @events")
    silver = Table(spark, str(tmp_path / "layers/silver")).read()
    assert_rows_equal(
        Table(spark, str(tmp_path / "traffic"))
        .read()
        .selectExpr("sum(messages)", "sum(rejected)"),
        [(122, 1)],
    )
    trend = Table(spark, str(tmp_path / "trend")).read()
    assert_rows_equal(
        trend.select("year", "row_count"), silver.groupBy("year").count().collect()
    )
    latest = KeyedTable(spark, str(tmp_path / "latest"), COUNTRY_YEAR).read()
    assert_rows_equal(
        latest.select(*COUNTRY_YEAR, "readings"),
        silver.groupBy(*COUNTRY_YEAR).count().collect(),
    )
    assert [count("events"), count("events_late")] == [silver.count(), 0]


def test_named_query_prints_or_writes_result(run, count, small_dir):
    assert "renewable_ratio" in run(f"query describe_stats {small_dir}")
    run(f"query renewable_histogram {small_dir} --output @result")
    assert count("result") == 30


def test_missing_input_prints_error_and_exits_nonzero(run):
    assert run("publish @absent.csv @topic", status=1).startswith(
        "wattshed: There is no source CSV at"
    )
