"""DuckDB reference SQL for the dashboard queries."""

from wattshed.operators.selection import DEFAULT_COUNTRIES
from wattshed.plans.inputs_sql import GOLD, histogram

GOLD_EXTRACT = f"""
WITH {GOLD}
SELECT * REPLACE (
    nullif(event_timestamp, '') AS event_timestamp,
    nullif(event_type, '') AS event_type,
    nullif(country, '') AS country
)
FROM gold
"""

DEFAULT_LISTING = f"""
WITH {GOLD}
SELECT reading_id, country, year, population, carbon_intensity_elec,
    renewable_ratio, fossil_ratio, gdp_per_capita, energy_efficiency_score, carbon_risk_score,
    (SELECT min(year) FROM gold) AS year_from, (SELECT max(year) FROM gold) AS year_to,
    count(*) OVER () AS selected_rows
FROM gold WHERE country IN {DEFAULT_COUNTRIES}
"""

FILTER_OPTIONS = f"""
SELECT country, row_number() OVER (ORDER BY country) AS position, country IN {DEFAULT_COUNTRIES} AS is_default,
    min(min(year)) OVER () AS min_year, max(max(year)) OVER () AS max_year
FROM silver_readings GROUP BY country
"""

SELECTION_SIZES = """
SELECT selection_id, count(reading_id) AS selected_rows, count(DISTINCT country) AS selected_countries,
    min(year) AS first_year, max(year) AS last_year
FROM dashboard_selections LEFT JOIN silver_readings
    ON (year_from IS NULL OR year >= year_from) AND (year_to IS NULL OR year <= year_to)
    AND (countries IS NULL OR len(countries) = 0 OR list_contains(countries, country))
GROUP BY selection_id
"""

INTENSITY_SERIES = f"""
WITH {GOLD}
SELECT country, row_number() OVER (PARTITION BY country ORDER BY year, reading_id) AS point_no,
    year, reading_id, carbon_intensity_elec
FROM gold WHERE year BETWEEN 1990 AND 2020
"""

BUBBLES = f"""
WITH {GOLD}
SELECT reading_id, country, year, gdp_per_capita, energy_efficiency_score, population
FROM gold WHERE country IN {DEFAULT_COUNTRIES} AND year BETWEEN 2000 AND 2020
"""

COUNTRY_HISTOGRAMS = f"""
WITH {GOLD}, sample AS (
    SELECT country AS chart, renewable_ratio AS v FROM gold WHERE country IN {DEFAULT_COUNTRIES}
), {histogram(30, shared_bins=True)}
SELECT * RENAME (chart AS country) FROM histogram
"""
