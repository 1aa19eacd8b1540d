"""Shared common table expressions (CTEs) and helpers for the DuckDB reference SQL."""

from wattshed.schema import FUEL_COLUMNS, MEASURES


def finite_or_zero(expr: str) -> str:
    """Build SQL that replaces null and non-finite values with 0."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} ELSE 0 END"


def decimal(text: str) -> str:
    """Build SQL that parses a decimal string as a double, returning null if invalid or non-finite."""
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    cast_expr = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) AND isfinite({cast_expr}) THEN {cast_expr} END"


def whole_year(text: str) -> str:
    """Build SQL that parses a year, truncating toward zero and returning null on invalid input or 32-bit overflow."""
    return f"TRY_CAST(trunc({decimal(text)}) AS INTEGER)"


def parse_event_time(text: str) -> str:
    """Build SQL that parses a timestamp in the producer format, returning null if invalid."""
    pattern = r"'\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN TRY_CAST({text} AS TIMESTAMP) END"


def _metadata_text(field: str) -> str:
    return f"CASE WHEN (event->'{field}')::VARCHAR NOT IN {MISSING_TOKENS} THEN event->>'{field}' END"


def _metadata_id(field: str) -> str:
    is_integer = f"json_type(event, '{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(event->>'{field}' AS INTEGER) END"


def _payload_field(field: str) -> str:
    return f"(data->>'{field}')"


MISSING_TOKENS = "('NaN', 'Infinity', '-Infinity')"

# Defines the `events` CTE: all topic messages, decoded.
EVENTS = f"""
texts AS (
    SELECT *, try(decode(message_bytes)) AS raw_message FROM topic_messages
), documents AS (
    SELECT *, TRY_CAST(raw_message AS JSON) AS document FROM texts
), objects AS (
    SELECT *,
        CASE WHEN json_type(document) = 'OBJECT' THEN document END AS event,
        CASE WHEN json_type(document, '$.data') = 'OBJECT' THEN document->'$.data' END AS data
    FROM documents
), events AS (
    SELECT *,
        {_metadata_text("timestamp")} AS event_timestamp,
        {_metadata_id("user_id")} AS user_id,
        {_metadata_text("event_type")} AS event_type,
        {_metadata_id("related_id")} AS related_id,
        CASE WHEN {_payload_field("country")} NOT IN {MISSING_TOKENS} THEN {_payload_field("country")} END AS country,
        {whole_year(_payload_field("year"))} AS year,
        {", ".join(f"{decimal(_payload_field(name))} AS {name}" for name in (*MEASURES, *FUEL_COLUMNS.values()))}
    FROM objects
)"""

# Defines the `topic_silver` CTE: cleaned events, deduplicated to the first message per event key.
TOPIC_SILVER = f"""{EVENTS}, topic_silver AS (
    SELECT message_id, event_timestamp, user_id, event_type, related_id, country, year,
        {", ".join(name if name == "energy_per_gdp" else f"coalesce({name}, 0) AS {name}" for name in MEASURES)},
        broker_time AS ingestion_time
    FROM events
    WHERE country IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, year, event_type, related_id ORDER BY message_id) = 1
)"""

# Defines the `gold` CTE: silver readings with derived features.
GOLD = f"""
filled AS (
    SELECT * REPLACE (
        coalesce(user_id, 0) AS user_id,
        coalesce(related_id, 0) AS related_id,
        {", ".join(f"{finite_or_zero(name)} AS {name}" for name in MEASURES)}
    )
    FROM silver_readings
), gold AS (
    SELECT *,
        {finite_or_zero("renewables_electricity / nullif(electricity_generation, 0)")} AS renewable_ratio,
        {finite_or_zero("fossil_electricity / nullif(electricity_generation, 0)")} AS fossil_ratio,
        {finite_or_zero("gdp / nullif(population, 0)")} AS gdp_per_capita,
        {finite_or_zero("gdp / nullif(energy_per_capita, 0)")} AS energy_efficiency_score,
        {finite_or_zero("carbon_intensity_elec * fossil_ratio")} AS carbon_risk_score
    FROM filled
)"""

# Defines the `latest` CTE: the most recently ingested gold row per country and year.
LATEST = f"""{GOLD}, latest AS (
    SELECT * FROM gold
    QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY ingestion_time DESC, reading_id DESC) = 1
)"""


def histogram(bins: int, shared_bins: bool = False) -> str:
    """Build the `histogram` CTE from `sample (chart, v)`, using equal-width bins."""
    partition_clause = "" if shared_bins else "PARTITION BY chart"
    return f"""
ranged AS (
    SELECT chart, v,
        CASE WHEN min(v) OVER scope = max(v) OVER scope THEN 0.5 ELSE 0 END AS margin,
        min(v) OVER scope - margin AS lo,
        max(v) OVER scope + margin AS hi
    FROM sample WINDOW scope AS ({partition_clause})
), counted AS (
    SELECT chart, least(floor((v - lo) / (hi - lo) * {bins}), {bins - 1}) AS bin, count(*) AS n
    FROM ranged GROUP BY ALL
), histogram AS (
    SELECT chart, slots.bin::INTEGER AS bin,
        lo + slots.bin * (hi - lo) / {bins} AS bin_start,
        lo + (slots.bin + 1) * (hi - lo) / {bins} AS bin_end,
        coalesce(n, 0) AS row_count
    FROM (SELECT *, unnest(range({bins})) AS bin FROM (SELECT DISTINCT chart, lo, hi FROM ranged)) slots
    LEFT JOIN counted USING (chart, bin)
)"""


def density(overlay_bins: int) -> str:
    """Build the kernel density CTE `curve` from `sample (chart, v)`, evaluating one kernel per value and grid point."""
    return f"""
grid AS (
    SELECT *, lo + point * (hi - lo) / 199 AS x
    FROM (
        SELECT chart, count(*) AS n, min(v) AS lo, max(v) AS hi,
            stddev_samp(v) * pow(count(*), -0.2) AS h, unnest(range(200))::INTEGER AS point
        FROM sample GROUP BY chart HAVING min(v) < max(v)
    )
), curve AS (
    SELECT chart, point, x,
        avg(exp(-pow((x - v) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density,
        density * n * (hi - lo) / {overlay_bins} AS scaled_count
    FROM grid JOIN sample USING (chart)
    GROUP BY chart, point, x, n, lo, hi, h
)"""
