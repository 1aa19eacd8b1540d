"""Bronze, silver and gold transformations, shared by streaming and batch jobs so both build the same tables."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.numbers import finite_or_zero, safe_divide
from wattshed.operators.events import decode_events
from wattshed.operators.keyed import first_per_key, deduplicate_stream
from wattshed.schema import (
    COUNTRY_YEAR,
    EVENT_KEY,
    EVENT_METADATA,
    GOLD_FEATURES,
    MEASURES,
    PAYLOAD_FIELDS,
)

# Silver leaves energy_per_gdp null; only gold fills it.
_FILLED_IN_SILVER = [name for name in MEASURES if name != "energy_per_gdp"]

# Maps each gold ratio column to its (numerator, denominator).
_RATIOS = {
    "renewable_ratio": ("renewables_electricity", "electricity_generation"),
    "fossil_ratio": ("fossil_electricity", "electricity_generation"),
    "gdp_per_capita": ("gdp", "population"),
    "energy_efficiency_score": ("gdp", "energy_per_capita"),
}


def to_bronze(
    messages_df: DataFrame, ingestion_time: Column | None = None
) -> DataFrame:
    """Convert every message to text and add ``ingestion_time``, which defaults to the broker timestamp.

    Invalid bytes are replaced with U+FFFD. ``is_utf8`` is false for those rows, so repaired text is never
    mistaken for a valid event.
    """
    text = F.col("message_bytes").cast("string")
    is_utf8 = F.is_valid_utf8(text)
    return messages_df.withColumns(
        {
            "raw_message": F.when(is_utf8, text).otherwise(F.make_valid_utf8(text)),
            "ingestion_time": (
                F.col("broker_time") if ingestion_time is None else ingestion_time
            ),
            "is_utf8": is_utf8,
        }
    ).drop("message_bytes", "broker_time")


def clean_readings(bronze: DataFrame) -> DataFrame:
    """Decode bronze, drop rows without a country or year and zero-fill the measures. Does not deduplicate."""
    return (
        decode_events(bronze)
        .select("message_id", *EVENT_METADATA, *PAYLOAD_FIELDS, "ingestion_time")
        .dropna(subset=COUNTRY_YEAR)
        .fillna(0.0, subset=_FILLED_IN_SILVER)
    )


def deduplicate_events(readings_df: DataFrame) -> DataFrame:
    """Deduplicate by event key, keeping the first arrival in a stream or the lowest message id in a batch."""
    if readings_df.isStreaming:
        return deduplicate_stream(readings_df, EVENT_KEY)
    return first_per_key(readings_df, EVENT_KEY, ["message_id"])


def to_silver(bronze: DataFrame) -> DataFrame:
    """Clean and deduplicate bronze to one reading per event."""
    return deduplicate_events(clean_readings(bronze))


@cache
def gold_column(name: str) -> Column:
    """Return the expression that derives a gold measure or feature from the silver measures."""
    if name in _RATIOS:
        return safe_divide(*_RATIOS[name])
    if name == "carbon_risk_score":
        return finite_or_zero(
            F.col("carbon_intensity_elec") * gold_column("fossil_ratio")
        )
    return finite_or_zero(name)


def with_features(
    measures_df: DataFrame, columns: Sequence[str] = (*MEASURES, *GOLD_FEATURES)
) -> DataFrame:
    """Add the given gold columns (all by default) to a DataFrame of measures. Missing values become 0."""
    return measures_df.withColumns({name: gold_column(name) for name in columns})


def to_gold(silver: DataFrame) -> DataFrame:
    """Add features to every silver row. All numeric columns, including the ids, are non-null and finite."""
    return with_features(silver).fillna(0, subset=["user_id", "related_id"])
