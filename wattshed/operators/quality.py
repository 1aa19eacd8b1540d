"""Data quality checks on the records that the cleaning rules drop, fill or retain."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import epoch_micros
from wattshed.functions.event_json import MISSING_TOKENS, parse_payload_fields
from wattshed.functions.numbers import (
    finite_or_null,
    finite_or_zero,
    is_finite,
    reported_or_null,
)
from wattshed.operators.events import decode_events, valid_utf8_text
from wattshed.operators.joins import with_group_summary
from wattshed.runtime import create_small_dataframe
from wattshed.schema import COUNTRY_YEAR, EVENT_KEY, MEASURES, PAYLOAD_FIELDS, TARGET
from wattshed.sources.scratch import materialize, materialized

_MICROS_PER_MINUTE = 60_000_000


def count_rows_by_layer(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Count rows per country and year in each layer. Rows missing either are grouped under an all-null key."""
    layers = {
        "bronze": decode_events(bronze, measures=()),
        "silver": silver,
        "gold": gold,
    }
    has_key = F.isnotnull("country") & F.isnotnull("year")
    key_exprs = [F.when(has_key, F.col(name)).alias(name) for name in COUNTRY_YEAR]
    tagged_dfs = (
        df.select(*key_exprs, F.lit(name).alias("layer")) for name, df in layers.items()
    )
    count_exprs = (
        F.count_if(F.col("layer") == name).alias(f"{name}_rows") for name in layers
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*COUNTRY_YEAR)
        .agg(*count_exprs)
    )


def find_dropped_messages(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows excluded from silver, each with the first ``reason`` that applies.

    Duplicates include the id of the retained message. Only ids and keys are used to find them; the raw
    text is joined back at the end, for the dropped messages only.
    """
    drop_reason = (
        F.when(~F.col("is_readable"), "unreadable")
        .when(~F.col("has_data"), "no_data")
        .when(F.isnull("country"), "no_country")
        .when(F.isnull("year"), "no_year")
    )
    classified_df = decode_events(bronze, measures=()).select(
        "message_id", drop_reason.alias("reason"), *EVENT_KEY
    )
    with materialized(classified_df, "events") as events_df:
        invalid_df = events_df.filter(F.isnotnull("reason")).select(
            "message_id", "reason"
        )
        duplicates_df = _find_duplicate_messages(
            events_df.filter(F.isnull("reason"))
        ).withColumn("reason", F.lit("repeat"))
        # Materialize so that Spark has size statistics when deciding whether to use a broadcast join.
        dropped_df = materialize(
            invalid_df.unionByName(duplicates_df, allowMissingColumns=True), "dropped"
        )
    return dropped_df.join(bronze.select("message_id", "raw_message"), "message_id")


def count_duplicates_by_ttl(
    readings_df: DataFrame, ttl_minutes: Sequence[int]
) -> DataFrame:
    """Count duplicates arriving within and after each TTL (``memory_minutes``), measured from the event's first arrival.

    Use this to choose the TTL for deduplication state.
    """
    arrivals_df = readings_df.select(
        *EVENT_KEY, epoch_micros(F.col("ingestion_time")).alias("at")
    )
    with materialized(arrivals_df, "events") as events_df:
        delay = F.col("at") - F.col("first")
        late_counts_expr = F.array(
            *(
                F.count_if(delay > minutes * _MICROS_PER_MINUTE)
                for minutes in ttl_minutes
            )
        )
        duplicate_keys_df = _find_duplicate_events(events_df, "at")
        duplicate_count = duplicate_keys_df.agg(
            F.zeroifnull(F.sum(F.col("group_rows") - 1))
        ).first()[0]
        late_counts = (
            with_group_summary(events_df, duplicate_keys_df, EVENT_KEY)
            .agg(late_counts_expr)
            .first()[0]
        )
    rows = (
        (minutes, duplicate_count - count, count)
        for minutes, count in zip(ttl_minutes, late_counts, strict=True)
    )
    return create_small_dataframe(
        readings_df.sparkSession,
        rows,
        "memory_minutes int, repeats_within bigint, repeats_later bigint",
    )


def _find_duplicate_messages(events_df: DataFrame) -> DataFrame:
    """Return all but the first message of each event, along with the id of the first."""
    return (
        with_group_summary(
            events_df, _find_duplicate_events(events_df, "message_id"), EVENT_KEY
        )
        .filter(F.col("message_id") > F.col("first"))
        .select("message_id", F.col("first").alias("kept_message_id"))
    )


def _find_duplicate_events(events_df: DataFrame, order_by: str) -> DataFrame:
    """Return each duplicated event key with its row count and its minimum ``order_by`` value as ``first``."""
    key_stats_df = events_df.groupBy(*EVENT_KEY).agg(
        F.count("*").alias("group_rows"), F.min(order_by).alias("first")
    )
    return materialize(key_stats_df.filter("group_rows > 1"), "repeated")


def profile_payload_fields(bronze: DataFrame) -> DataFrame:
    """Profile each field of the schemaless payload: message count, missing values, and first and last seen times."""
    value = F.col("field_value")
    fields = F.explode(parse_payload_fields(valid_utf8_text())).alias(
        "field_name", "field_value"
    )
    return (
        bronze.select("ingestion_time", fields)
        .groupBy("field_name")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(value.isNull() | value.isin(*MISSING_TOKENS)).alias(
                "missing_values"
            ),
            F.min("ingestion_time").alias("first_seen"),
            F.max("ingestion_time").alias("last_seen"),
        )
        .withColumn("in_silver", F.col("field_name").isin(*PAYLOAD_FIELDS))
    )


def count_duplicates_by_country(silver: DataFrame) -> DataFrame:
    """Break down each country's reading count into distinct years, event replays and resends under new ids.

    Rows are pre-aggregated by event, then by year, so even a skewed country reaches its task as one row per year.
    """
    intensity = reported_or_null(TARGET)
    event_stats_df = silver.groupBy(*EVENT_KEY).agg(
        F.count("*").alias("readings"),
        F.min(intensity).alias("lowest"),
        F.max(intensity).alias("highest"),
    )
    year_stats_df = event_stats_df.groupBy(*COUNTRY_YEAR).agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("event_keys"),
        (F.min("lowest") < F.max("highest")).alias("conflicts"),
    )
    return year_stats_df.groupBy("country").agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("years"),
        F.sum("event_keys").alias("event_keys"),
        (F.sum("readings") - F.sum("event_keys")).alias("replayed_rows"),
        (F.sum("event_keys") - F.count("*")).alias("resent_rows"),
        F.count_if("conflicts").alias("conflicting_years"),
    )


def find_country_name_variants(readings_df: DataFrame) -> DataFrame:
    """Find country names that differ from a more frequent one only in case, accents or surrounding whitespace.

    Jobs compare names exactly, so each variant is treated as a separate country and missed by the filters.
    Ties in frequency are broken by code point order when choosing the ``usual_name``.
    """
    spellings_df = materialize(
        readings_df.groupBy("country").agg(F.count("*").alias("readings")), "spellings"
    )
    trimmed_name = F.regexp_replace("country", r"(?U)\A\s+|\s+\z", "")
    normalized_df = spellings_df.withColumn(
        "folded", F.collate(trimmed_name, "UNICODE_CI_AI")
    )
    canonical_df = normalized_df.groupBy("folded").agg(
        F.min_by("country", F.struct(-F.col("readings"), "country")).alias(
            "usual_name"
        ),
        F.max("readings").alias("usual_readings"),
        F.count("*").alias("spellings"),
    )
    return (
        normalized_df.join(canonical_df.filter("spellings > 1"), "folded")
        .filter("country != usual_name")
        .select("country", "readings", "usual_name", "usual_readings")
    )


def profile_missing_values(
    df: DataFrame, group_column: str, measures: Sequence[str]
) -> DataFrame:
    """Count missing and zero values per group and measure, and compute the mean before and after zero-filling."""

    def profile_measure(name: str) -> Column:
        value = finite_or_null(name)
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("known_cells"),
            F.count_if(value == 0).alias("zero_cells"),
            F.sum(value).alias("total"),
        )

    profiles = F.array(*map(profile_measure, measures)).alias("profiles")
    return (
        df.groupBy(group_column)
        .agg(F.count("*").alias("row_count"), profiles)
        .select(group_column, "row_count", F.inline("profiles"))
        .select(
            group_column,
            "measure",
            "row_count",
            (F.col("row_count") - F.col("known_cells")).alias("missing_cells"),
            "zero_cells",
            F.try_divide("total", "known_cells").alias("mean_reported"),
            (F.coalesce("total", F.lit(0.0)) / F.col("row_count")).alias("mean_filled"),
        )
    )


def find_rule_violations(silver: DataFrame, id_column: str) -> DataFrame:
    """Return one row per reading and violated ``rule``."""
    values = {name: finite_or_zero(name) for name in MEASURES}
    generation = values["electricity_generation"]
    renewables = values["renewables_electricity"]
    fossil = values["fossil_electricity"]
    rules = {
        "filled_key": F.col("country").isin("0", "") | (F.col("year") == 0),
        "non_finite": reduce(or_, (~is_finite(name) for name in MEASURES)),
        "negative": F.least(*values.values()) < 0,
        "share_above_one": (generation > 0)
        & (F.greatest(renewables, fossil) > generation),
        "zero_divisor": ((generation == 0) & ((renewables != 0) | (fossil != 0)))
        | (
            (values["gdp"] != 0)
            & ((values["population"] == 0) | (values["energy_per_capita"] == 0))
        ),
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return silver.select(
        id_column, F.explode(violations).alias("rule"), *COUNTRY_YEAR
    ).dropna(subset="rule")
