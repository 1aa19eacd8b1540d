"""DuckDB SQL equivalents of the topic queries."""

from wattshed.plans.inputs_sql import (
    EVENTS,
    MISSING_TOKENS,
    TOPIC_SILVER,
    finite_or_zero,
)
from wattshed.plans.topic import DEDUP_TTL_MINUTES
from wattshed.schema import FUEL_COLUMNS, PAYLOAD_FIELDS

ENVELOPES = f"WITH {EVENTS} SELECT message_id, event_timestamp, user_id, event_type, related_id FROM events"

PAYLOADS = f"WITH {EVENTS} SELECT message_id, {', '.join(PAYLOAD_FIELDS)} FROM events"

YEARLY_SUMMARY = f"""
WITH {TOPIC_SILVER}
SELECT year, count(*) AS gold_rows, count(DISTINCT country) AS countries,
    avg(carbon_intensity_elec) AS mean_intensity,
    avg({finite_or_zero("renewables_electricity / nullif(electricity_generation, 0)")}) AS mean_renewable_ratio
FROM topic_silver GROUP BY year
"""

DROPPED_MESSAGES = f"""
WITH {EVENTS}, judged AS (
    SELECT message_id, raw_message,
        min(message_id) OVER (PARTITION BY country, year, event_type, related_id) AS first_id,
        CASE WHEN event IS NULL THEN 'unreadable'
             WHEN data IS NULL THEN 'no_data'
             WHEN country IS NULL THEN 'no_country'
             WHEN year IS NULL THEN 'no_year'
             WHEN message_id > first_id THEN 'repeat' END AS reason
    FROM events
)
SELECT message_id, reason, CASE WHEN reason = 'repeat' THEN first_id END AS kept_message_id, raw_message
FROM judged WHERE reason IS NOT NULL
"""

DUPLICATE_DELAYS = f"""
WITH {EVENTS}, repeats AS (
    SELECT broker_time - first_value(broker_time) OVER arrivals AS delay
    FROM events WHERE country IS NOT NULL AND year IS NOT NULL
    WINDOW arrivals AS (PARTITION BY country, year, event_type, related_id ORDER BY broker_time)
    QUALIFY row_number() OVER arrivals > 1
)
SELECT memory_minutes,
    (SELECT count(*) FROM repeats WHERE delay <= to_minutes(memory_minutes)) AS repeats_within,
    (SELECT count(*) FROM repeats WHERE delay > to_minutes(memory_minutes)) AS repeats_later
FROM (SELECT unnest({list(DEDUP_TTL_MINUTES)}) AS memory_minutes)
"""

FUEL_MIX = f"""
WITH {EVENTS}, latest AS (
    SELECT * FROM events WHERE country IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY message_id DESC) = 1
), fuels AS (
    SELECT year, unnest({list(FUEL_COLUMNS)}) AS fuel, unnest([{", ".join(FUEL_COLUMNS.values())}]) AS v
    FROM latest
)
SELECT year, fuel, count(v) AS reporting_countries, sum(v) AS total_electricity FROM fuels GROUP BY ALL
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH {EVENTS}, fields AS (
    SELECT broker_time, data, unnest(list_distinct(json_keys(data))) AS field_name FROM objects
)
SELECT field_name, count(*) AS messages,
    count(*) FILTER (coalesce(data->>('/' || field_name), 'NaN') IN {MISSING_TOKENS}) AS missing_values,
    min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    field_name IN {PAYLOAD_FIELDS} AS in_silver
FROM fields GROUP BY field_name
"""
