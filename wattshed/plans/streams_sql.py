"""DuckDB batch SQL equivalents of the streaming queries' final output tables."""

from wattshed.plans.inputs_sql import EVENTS, GOLD, parse_event_time

ROWS_BY_LAYER = f"""
WITH {EVENTS}
SELECT country, year, count(*) AS bronze_rows,
    count(DISTINCT (event_type, related_id, 0)) AS silver_rows, silver_rows AS gold_rows
FROM events WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY country, year
UNION ALL
SELECT NULL, NULL, count(*), 0, 0 FROM events WHERE country IS NULL OR year IS NULL HAVING count(*) > 0
"""

YEARLY_TREND = f"""
WITH {GOLD}
SELECT year, count(*) AS row_count, avg(carbon_intensity_elec) AS mean_intensity,
    avg(renewable_ratio) AS mean_renewable_ratio, max(ingestion_time) AS last_ingestion_time
FROM gold GROUP BY year
"""

LATEST_VALUES = f"""
WITH {GOLD}
SELECT country, year, reading_id, {parse_event_time("event_timestamp")} AS event_time,
    carbon_intensity_elec, renewable_ratio, count(*) OVER (PARTITION BY country, year) AS readings
FROM gold
QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY event_time DESC NULLS LAST, reading_id DESC) = 1
"""

HOURLY_TRAFFIC = f"""
WITH {EVENTS}
SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS messages,
    sum(coalesce(octet_length(message_bytes), 0))::BIGINT AS total_bytes,
    count(*) FILTER (country IS NULL OR year IS NULL) AS rejected,
    count(*) FILTER (sent IS NULL) AS untimed,
    count(*) FILTER (broker_time > sent + INTERVAL 600 SECONDS) AS late
FROM (SELECT *, {parse_event_time("event_timestamp")} AS sent FROM events) GROUP BY hour_start
"""
