"""Tests for the generic operators on skewed data, where one group holds most of the rows."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows, collect_sql_rows
from wattshed.operators.joins import prefilter_by_keys, with_group_summary
from wattshed.operators.keyed import (
    drop_local_duplicates,
    first_per_key,
    last_per_key,
    filter_new_rows,
    upsert,
)
from wattshed.operators.ranking import number_rows
from wattshed.operators.selection import Selection
from wattshed.plans import dashboard, layers_sql
from wattshed.runtime import create_small_dataframe


@pytest.fixture
def skewed(spark):
    group = F.when(F.col("id") % 3 > 0, "hot").when(
        F.col("id") % 30 > 0, (F.col("id") % 100).cast("string")
    )
    return spark.range(0, 6000, numPartitions=5).select(
        "id", group.alias("group"), F.hash("id").alias("score")
    )


@pytest.fixture
def many_slices(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("by", [["group"], []], ids=["per group", "whole table"])
def test_number_rows_matches_window_row_number_across_partitions(
    skewed, many_slices, by
):
    order_by = [F.desc("score"), "id"]
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    assert_rows_equal(number_rows(skewed, by, order_by), expected_df.collect())


def test_number_rows_distributes_hot_key_across_tasks(spark, skewed, many_slices):
    partition_files = number_rows(skewed, ["group"], ["id"]).inputFiles()
    assert (
        max(spark.read.parquet(path).count() for path in partition_files)
        < skewed.count() / 5
    )


@pytest.mark.parametrize("broadcast_groups", [1, 3, 1000])
def test_group_summary_joins_every_row_regardless_of_broadcast_limit(
    skewed, broadcast_groups
):
    summary_df = skewed.groupBy("group").agg(F.count("*").alias("group_rows"))
    expected_df = skewed.withColumn(
        "group_rows", F.count("*").over(Window.partitionBy("group"))
    )
    assert_rows_equal(
        with_group_summary(skewed, summary_df, ["group"], broadcast_groups),
        expected_df.collect(),
    )


def test_group_summary_broadcast_respects_byte_limit_with_long_keys(
    skewed, monkeypatch
):
    broadcasts = []
    monkeypatch.setattr("wattshed.operators.joins.BROADCAST_BYTES", 20_000)
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda small_df: broadcasts.append(small_df.toArrow()) or small_df,
    )
    df = skewed.withColumn("group", F.repeat("group", 1000))
    summary_df = df.groupBy("group").agg(F.count("*").alias("group_rows"))
    expected_df = df.select("id", F.count("*").over(Window.partitionBy("group")))
    assert_rows_equal(
        with_group_summary(df, summary_df, ["group"]).select("id", "group_rows"),
        expected_df.collect(),
    )
    assert (
        broadcasts[0].nbytes <= 20_000
        and "hot" * 1000 in broadcasts[0]["group"].to_pylist()
    )


def test_prefilter_keeps_matching_keys_and_is_skipped_above_broadcast_limit(
    spark, skewed
):
    keys_df = create_small_dataframe(spark, [("3",), (None,)], "group string")
    assert_rows_equal(
        prefilter_by_keys(skewed, keys_df, ["group"]),
        skewed.filter("group = '3' OR group IS NULL").collect(),
    )
    assert prefilter_by_keys(skewed, keys_df, ["group"], broadcast_hashes=1) is skewed


def test_first_and_last_per_key_return_intact_rows_and_keep_null_keys(spark):
    df = create_small_dataframe(
        spark,
        [("x", None, 2), (None, None, 1), ("y", 0, 3)],
        "note string, key int, turn int",
    )
    assert_rows_equal(
        first_per_key(df, ["key"], ["turn"]), [(None, None, 1), ("y", 0, 3)]
    )
    assert_rows_equal(
        last_per_key(df, ["key"], ["turn"]), [("x", None, 2), ("y", 0, 3)]
    )


def test_drop_local_duplicates_keeps_first_row_per_key_in_each_partition(skewed):
    first_ids_df = skewed.groupBy(F.spark_partition_id(), "group").agg(
        F.min("id").alias("id")
    )
    expected = first_ids_df.select("id", "group", F.hash("id")).collect()
    assert_rows_equal(drop_local_duplicates(skewed, ["group"]), expected)


def test_drop_local_duplicates_tracks_hot_key_across_batches_within_task(spark):
    df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "if(id % 2 = 0, null, id) AS key"
    )
    assert drop_local_duplicates(df, ["key"]).count() == 25_001


def test_filter_new_rows_and_upsert_distinguish_null_from_zero(spark):
    schema = "a int, b int, note string"
    existing_df = create_small_dataframe(
        spark, [(1, None, "old"), (2, 2, "old")], schema
    )
    incoming_df = create_small_dataframe(
        spark, [(1, None, "new"), (None, 1, "new"), (1, 0, "new")], schema
    )
    assert_rows_equal(
        filter_new_rows(incoming_df, existing_df, ["a", "b"]),
        [(None, 1, "new"), (1, 0, "new")],
    )
    assert_rows_equal(
        upsert(existing_df, incoming_df, ["a", "b"]),
        [*incoming_df.collect(), (2, 2, "old")],
    )


def test_selection_bounds_are_inclusive_and_empty_countries_match_all(spark):
    df = create_small_dataframe(
        spark, [("A", 0), ("B", 1), ("a", 2), ("A", 3)], "country string, year int"
    )
    assert_rows_equal(Selection(1, 2, countries=()).apply(df), [("B", 1), ("a", 2)])
    assert_rows_equal(Selection(year_to=0, countries=("A",)).apply(df), [("A", 0)])
    assert Selection(2, 1, countries=()).apply(df).isEmpty()


def test_only_empty_string_selects_null_country(spark):
    df = create_small_dataframe(
        spark, [("A", 0), ("", 1), (None, 2)], "country string, year int"
    )
    assert_rows_equal(Selection(countries=("",)).apply(df), [("", 1), (None, 2)])
    assert_rows_equal(Selection(countries=("A",)).apply(df), [("A", 0)])


def test_bubble_sample_is_deterministic_weighted_and_stratified_by_country(
    spark, data_dir
):
    gold_by_id = {
        row["reading_id"]: row
        for row in collect_sql_rows(layers_sql.GOLD_ROWS, data_dir)
    }
    sample = collect_rows(
        dashboard.bubble_sample(spark, data_dir).orderBy("reading_id")
    )
    assert sample == collect_rows(
        dashboard.bubble_sample(spark, data_dir).orderBy("reading_id")
    )
    assert len({row["reading_id"] for row in sample}) == len(sample)
    for country, row_count in Counter(
        row["country"] for row in gold_by_id.values()
    ).items():
        stratum = [row for row in sample if row["country"] == country]
        assert [row["sample_no"] for row in stratum] == list(
            range(1, min(row_count, 50) + 1)
        )
        assert {(row["country_rows"], row["weight"]) for row in stratum} == {
            (row_count, row_count / len(stratum))
        }
        median_id = sorted(
            key for key, row in gold_by_id.items() if row["country"] == country
        )[row_count // 2]
        assert (
            row_count < 500
            or 10 <= sum(row["reading_id"] < median_id for row in stratum) <= 40
        )
    for row in sample:
        columns = ("country", "population", "gdp_per_capita", "energy_efficiency_score")
        assert all(row[name] == gold_by_id[row["reading_id"]][name] for name in columns)
