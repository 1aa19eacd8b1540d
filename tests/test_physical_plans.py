"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from wattshed.models.cells import aggregate_cells
from wattshed.models.examples import get_train_rows
from wattshed.operators.keyed import filter_new_rows
from wattshed.plans import analysis, dashboard, inputs, layers, source, topic
from wattshed.schema import EVENT_KEY


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so small test tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_dashboard_filters_are_pushed_down(spark, small_dir):
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema",
        get_physical_plan(dashboard.bubble_points(spark, small_dir)),
    )[1]
    assert (
        "GreaterThanOrEqual(year,2000)" in pushed_filters
        and "In(country" in pushed_filters
    )


def test_gold_query_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(analysis.yearly_mean_intensity(spark, small_dir))
    assert "ReadSchema: struct<year:int,carbon_intensity_elec:double>" in plan


def test_filters_do_not_reparse_messages(spark, small_dir):
    plan_lines = get_physical_plan(
        topic.topic_yearly_summary(spark, small_dir)
    ).splitlines()
    parse_counts = [
        (re.search("[A-Z][a-z]+", line)[0], line.count("from_json"))
        for line in plan_lines
        if "from_json" in line
    ]
    # Project parses every message once. Only irregular messages reach the two from_json calls in Generate.
    assert parse_counts == [("Generate", 2), ("Project", 1)]


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_dir):
    plan = get_physical_plan(analysis.yearly_weighted_mix(spark, small_dir))
    assert "partial_max" in plan and "Window" not in plan


def test_row_number_offsets_are_applied_without_shuffle(spark, small_dir):
    assert "hashpartitioning" not in get_physical_plan(
        dashboard.country_intensity_series(spark, small_dir)
    )


def test_filter_new_rows_shuffles_each_side_once(spark, small_dir):
    silver_df = inputs.silver(spark, small_dir)
    assert (
        get_physical_plan(
            filter_new_rows(silver_df.filter("year > 2000"), silver_df, EVENT_KEY)
        ).count("hashpartitioning")
        == 2
    )


def test_codegen_for_twenty_bootstraps_stays_within_jit_method_size_limit(
    spark, small_dir, monkeypatch, capsys
):
    def run_and_explain(cells_df, purpose):
        cells_df.collect()
        cells_df.explain("codegen")
        return cells_df

    monkeypatch.setattr("wattshed.models.cells.materialize", run_and_explain)
    aggregate_cells(get_train_rows(inputs.examples(spark, small_dir)), bootstraps=20)
    # The JVM interprets methods above this bytecode size instead of JIT-compiling them.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
