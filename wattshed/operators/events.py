"""Encode and decode JSON events. All transformations support both batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.clock import utc_now
from wattshed.functions.event_json import MISSING_TOKENS, with_parsed_event
from wattshed.functions.numbers import finite_or_null
from wattshed.schema import EVENT_TYPES, MEASURES, RELATED_IDS, USER_IDS


def fill_with_zero(df: DataFrame) -> DataFrame:
    """Fill missing numbers with 0 and missing strings with ``"0"``. A missing country then passes as ``"0"``."""
    return df.fillna(0).fillna("0")


def encode_events(df: DataFrame) -> DataFrame:
    """Encode each record as a JSON event in the ``message`` column. Non-finite numbers become null.

    The ids and event type are derived from a hash of the record. A task retried after a partial send
    therefore produces the same event keys, which the silver layer deduplicates.
    """
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    cleaned_df = df.withColumns(
        {name: finite_or_null(f"`{name}`") for name in float_cols}
    )
    payloads_df = cleaned_df.select(
        F.struct("*").alias("data"), F.xxhash64("*").alias("fingerprint")
    )

    def hash_to_bucket(field: str, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("fingerprint", F.lit(field)), F.lit(num_buckets)).cast(
            "int"
        )

    event = F.struct(
        utc_now().cast("string").alias("timestamp"),
        (hash_to_bucket("user_id", len(USER_IDS)) + USER_IDS.start).alias("user_id"),
        F.lit(list(EVENT_TYPES))[hash_to_bucket("event_type", len(EVENT_TYPES))].alias(
            "event_type"
        ),
        (hash_to_bucket("related_id", len(RELATED_IDS)) + RELATED_IDS.start).alias(
            "related_id"
        ),
        "data",
    )
    return payloads_df.select(
        F.to_json(event, {"ignoreNullFields": "false"}).alias("message")
    )


def valid_utf8_text() -> Column:
    """Return a bronze row's ``raw_message``, or null if its bytes were not valid UTF-8."""
    return F.when(F.col("is_utf8"), F.col("raw_message"))


def decode_events(
    bronze_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Parse each bronze row and add the event metadata, ``country``, ``year`` and ``measures`` columns.

    No rows are dropped. Missing, malformed and non-finite values become null. ``is_readable`` and ``has_data``
    indicate whether the message and its payload, respectively, were JSON objects.
    """
    events_df = with_parsed_event(bronze_df, valid_utf8_text(), ("year", *measures))
    return events_df.select(*bronze_df.columns, *_event_fields(tuple(measures)))


@cache
def _event_fields(measures: tuple[str, ...]) -> tuple[Column, ...]:
    """Return the columns extracted from the parsed event. Cached because they are slow to build and never change."""
    country = F.col("event.data.country")
    return (
        F.isnotnull("event").alias("is_readable"),
        F.isnotnull("event.data").alias("has_data"),
        F.col("event.timestamp").alias("event_timestamp"),
        F.col("event.user_id"),
        F.col("event.event_type"),
        F.col("event.related_id"),
        F.when(~country.isin(*MISSING_TOKENS), country).alias("country"),
        finite_or_null("event.data.year").try_cast("int").alias("year"),
        *(finite_or_null(f"event.data.{name}").alias(name) for name in measures),
    )
