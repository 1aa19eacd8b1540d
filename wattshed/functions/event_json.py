"""Event JSON parsing.

A message is valid if it is exactly one JSON object. Python producers serialize missing values as unquoted
``NaN`` or ``Infinity``, which JSON does not allow; these are parsed as null. A type mismatch in one
field does not affect the others.

Nearly every message matches the schema, so the fast path parses each once, directly into its final types.
Only messages with a failed or ambiguous result fall back to field-by-field parsing.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.text import parse_decimal

# Tokens that producers use for missing values, quoted or unquoted.
MISSING_TOKENS = ("NaN", "Infinity", "-Infinity")

# Group 1 captures everything from the previous match up to the next token outside a string.
_UP_TO_BARE_TOKEN = r'\G((?:[^"NI-]++|"(?:[^"\\]++|\\.)*+"|-(?!I))*+)(?:NaN|-?Infinity)'

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}


def with_parsed_event(
    messages: DataFrame, text: Column, number_fields: Sequence[str]
) -> DataFrame:
    """Add the ``event`` struct column, which is null if the message is malformed.

    Its fields are ``timestamp``, ``user_id``, ``event_type``, ``related_id`` and ``data``. The ``data`` struct is
    null unless the payload is an object; it holds ``country`` and the ``number_fields`` as doubles.
    """
    parsed_df = messages.select("*", text.alias("_text"))
    for step in _build_parsing_steps(tuple(number_fields)):
        parsed_df = parsed_df.select("*", step)
    return parsed_df.select(*messages.columns, "event")


def parse_payload_fields(text: Column) -> Column:
    """Parse the payload into a map of field names to string values; null unless the payload is an object."""

    def deduplicate_keys(fields: Column) -> Column:
        keys = F.array_distinct(F.map_keys(fields))
        first_values = F.transform(keys, lambda key: fields[key])
        return F.when(
            F.size(keys) < F.size(fields), F.map_from_arrays(keys, first_values)
        ).otherwise(fields)

    event = _parse_json_strict(
        _bare_tokens_to_null(text), "struct<data: map<string, string>>"
    )
    return _evaluate_once(event["data"], deduplicate_keys)


@cache
def _build_parsing_steps(number_fields: tuple[str, ...]) -> tuple[Column, ...]:
    """Build the parsing steps as chained columns so Spark evaluates each once. They are immutable and safe to cache."""
    text, json, digest, wrapper, fast_event = map(
        F.col, ("_text", "_json", "_digest", "_frame", "_regular")
    )
    # A literal replace is far cheaper than a regex scan. Replacements inside string fields are detected below.
    replaced = F.when(
        text.contains("NaN"), F.replace(text, F.lit("NaN"), F.lit(" null"))
    ).otherwise(text)
    string_fields = F.concat_ws(
        ",",
        fast_event["timestamp"],
        fast_event["event_type"],
        fast_event["data"]["country"],
    )
    needs_fallback = fast_event.isNull() | string_fields.contains(" null")
    event = F.when(
        needs_fallback, _parse_event_fallback(text, number_fields)
    ).otherwise(fast_event)
    return (
        replaced.alias("_json"),
        _digest(json).alias("_digest"),
        _parse_with_sentinels(
            json, digest, _build_event_schema(number_fields, "double")
        ).alias("_frame"),
        _unwrap_sentinels(wrapper, digest, _get_country).alias("_regular"),
        # Predicate pushdown through a projection inlines the referenced expressions, which would
        # parse each message again. The generator acts as a pushdown barrier.
        F.explode(F.array(event)).alias("event"),
    )


def _parse_event_fallback(text: Column, number_fields: Sequence[str]) -> Column:
    """Validate the JSON syntax separately, then read numeric fields as strings to support quoted numbers."""

    def with_typed_payload(event: Column) -> Column:
        data = event["data"]
        numeric_columns = (
            parse_decimal(data[name]).alias(name) for name in number_fields
        )
        typed_payload = F.struct(data["country"].alias("country"), *numeric_columns)
        return event.withField("data", F.when(data.isNotNull(), typed_payload))

    def parse(json: Column) -> Column:
        is_valid = _parse_json_strict(
            json, "map<string, string>", lambda fields: fields["data"]
        ).isNotNull()
        event = F.from_json(
            json, _build_event_schema(number_fields, "string"), _STRICT_JSON
        )
        return F.when(is_valid, _evaluate_once(event, with_typed_payload))

    return _evaluate_once(_bare_tokens_to_null(text), parse)


def _get_country(event: Column) -> Column:
    return event["data"]["country"]


def _parse_json_strict(
    text: Column,
    value_type: str,
    get_sentinel: Callable[[Column], Column] = _get_country,
) -> Column:
    """Parse the text as a single ``value_type`` value; null on any schema mismatch or trailing content."""

    def parse(digest: Column) -> Column:
        return _evaluate_once(
            _parse_with_sentinels(text, digest, value_type),
            lambda wrapper: _unwrap_sentinels(wrapper, digest, get_sentinel),
        )

    return _evaluate_once(_digest(text), parse)


def _digest(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _parse_with_sentinels(text: Column, digest: Column, value_type: str) -> Column:
    """Parse the text in an array between two sentinels, since ``from_json`` ignores content after the first value.

    Each sentinel contains the digest of the text, so input that closes the array early cannot forge one.
    """
    sentinel = F.lit('{"data":{"country":"'), digest, F.lit('"}}')
    wrapped_json = F.concat(
        F.lit('{"values":['),
        *sentinel,
        F.lit(","),
        text,
        F.lit(","),
        *sentinel,
        F.lit("]}"),
    )
    return F.from_json(
        wrapped_json, f"values array<{value_type}>, _fault string", _STRICT_JSON
    )


def _unwrap_sentinels(
    wrapper: Column, digest: Column, get_sentinel: Callable[[Column], Column]
) -> Column:
    """Return the wrapped value; null unless parsing succeeded with exactly one value between valid sentinels."""
    values = wrapper["values"]
    first_valid, last_valid = (
        get_sentinel(F.get(values, index)).contains(digest) for index in (0, 2)
    )
    return F.when(
        wrapper["_fault"].isNull() & (F.size(values) == 3) & first_valid & last_valid,
        F.get(values, 1),
    )


def _build_event_schema(number_fields: Sequence[str], number_type: str) -> str:
    number_fields_ddl = "".join(f", `{name}`: {number_type}" for name in number_fields)
    return (
        "struct<timestamp: string, user_id: int, event_type: string, related_id: int, "
        f"data: struct<country: string{number_fields_ddl}>>"
    )


def _bare_tokens_to_null(text: Column) -> Column:
    has_token = text.contains("NaN") | text.contains("Infinity")
    return F.when(
        has_token, F.regexp_replace(text, _UP_TO_BARE_TOKEN, "$1null")
    ).otherwise(text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
