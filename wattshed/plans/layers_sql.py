"""DuckDB reference SQL for the layer queries."""

from wattshed.operators.panel import PANEL_MEASURES
from wattshed.plans.inputs_sql import GOLD, LATEST, TOPIC_SILVER
from wattshed.schema import MEASURES

REBUILT_SILVER = f"WITH {TOPIC_SILVER} SELECT * FROM topic_silver"

GOLD_ROWS = f"WITH {GOLD} SELECT * FROM gold"

LAYER_COUNTS = f"""
WITH {TOPIC_SILVER}
SELECT 'bronze' AS layer, count(*) AS row_count FROM topic_messages
UNION ALL SELECT 'silver', count(*) FROM topic_silver
UNION ALL SELECT 'gold', count(*) FROM topic_silver
"""

MERGED_SILVER = f"""
WITH {TOPIC_SILVER}
SELECT 'stored' AS origin, reading_id AS source_id, country, year, event_type, related_id, ingestion_time
FROM silver_readings
UNION ALL
SELECT 'topic', message_id, country, year, event_type, related_id, ingestion_time
FROM topic_silver t
WHERE NOT EXISTS (
    SELECT 1 FROM silver_readings s
    WHERE s.country = t.country AND s.year = t.year
        AND s.event_type IS NOT DISTINCT FROM t.event_type AND s.related_id IS NOT DISTINCT FROM t.related_id
)
"""

UPSERTED_PANEL = f"""
WITH {LATEST}, panel AS (
    SELECT country, year,
        {", ".join(f"max({name}) FILTER (isfinite({name})) AS {name}" for name in PANEL_MEASURES)}
    FROM energy_panel WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY country, year
)
SELECT country, year,
    {", ".join(f"coalesce(nullif(latest.{name}, 0), panel.{name}) AS {name}" for name in PANEL_MEASURES)},
    CASE WHEN latest.year IS NULL THEN 'kept' WHEN panel.year IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    reading_id
FROM panel FULL JOIN latest USING (country, year)
"""

# Statistics for each compacted year partition, excluding the file count.
YEAR_PARTITION_STATS = f"""
WITH {GOLD}
SELECT year, count(*) AS row_count, count(DISTINCT country) AS countries,
    min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id,
    sum(carbon_intensity_elec) AS total_intensity
FROM gold GROUP BY year
"""

DUPLICATES_BY_COUNTRY = """
WITH by_year AS (
    SELECT country, count(*) AS n, count(DISTINCT (event_type, related_id, 0)) AS events,
        count(DISTINCT nullif(carbon_intensity_elec, 0)) FILTER (isfinite(carbon_intensity_elec)) AS versions
    FROM silver_readings GROUP BY country, year
)
SELECT country, sum(n)::BIGINT AS readings, count(*) AS years, sum(events)::BIGINT AS event_keys,
    readings - event_keys AS replayed_rows, event_keys - count(*) AS resent_rows,
    count(*) FILTER (versions > 1) AS conflicting_years
FROM by_year GROUP BY country
"""

RULE_VIOLATIONS = f"""
WITH {GOLD}
SELECT reading_id, 'filled_key' AS rule, country, year FROM filled WHERE country IN ('0', '') OR year = 0
UNION ALL
SELECT reading_id, 'non_finite', country, year FROM silver_readings
WHERE {" OR ".join(f"NOT isfinite({name})" for name in MEASURES)}
UNION ALL
SELECT reading_id, 'negative', country, year FROM filled WHERE least({", ".join(MEASURES)}) < 0
UNION ALL
SELECT reading_id, 'share_above_one', country, year FROM filled
WHERE electricity_generation > 0
    AND (renewables_electricity > electricity_generation OR fossil_electricity > electricity_generation)
UNION ALL
SELECT reading_id, 'zero_divisor', country, year FROM filled
WHERE electricity_generation = 0 AND (renewables_electricity <> 0 OR fossil_electricity <> 0)
    OR gdp <> 0 AND (population = 0 OR energy_per_capita = 0)
"""

COUNTRY_NAME_VARIANTS = """
SELECT country, count(*) AS readings,
    first_value(country) OVER alike AS usual_name, first_value(count(*)) OVER alike AS usual_readings
FROM silver_readings GROUP BY country
WINDOW alike AS (
    PARTITION BY lower(strip_accents(regexp_replace(country, '^[[:space:]\\pZ]+|[[:space:]\\pZ]+$', '', 'g')))
    ORDER BY count(*) DESC, country)
QUALIFY country <> usual_name
"""
