"""DuckDB reference SQL for the exploratory analysis queries."""

from itertools import product

from wattshed.jobs.report import DESCRIBED_COLUMNS
from wattshed.plans.inputs_sql import GOLD, LATEST, density, histogram
from wattshed.schema import MODEL_COLUMNS

_RATIOS = f"{GOLD}, sample AS (SELECT 0 AS chart, renewable_ratio AS v FROM gold)"

SUMMARY_STATISTICS = f"WITH {GOLD} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, avg({name}) AS mean, stddev_samp({name}) AS stddev,
        min({name}) AS min_value, max({name}) AS max_value
    FROM gold""" for name in DESCRIBED_COLUMNS)

YEARLY_INTENSITY = f"""
WITH {GOLD} SELECT year, count(*) AS row_count, avg(carbon_intensity_elec) AS mean_intensity FROM gold GROUP BY year
"""

RATIO_HISTOGRAM = (
    f"WITH {_RATIOS}, {histogram(30)} SELECT * EXCLUDE (chart) FROM histogram"
)

RATIO_DENSITY = f"WITH {_RATIOS}, {density(30)} SELECT * EXCLUDE (chart) FROM curve"

CORRELATIONS = f"WITH {GOLD} " + " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM gold""" for a, b in product(MODEL_COLUMNS, repeat=2))

REPORT_METRICS = f"""
SELECT 'layer' AS section, unnest(['silver', 'gold']) AS item, 'row_count' AS measure, count(*)::DOUBLE AS figure
FROM silver_readings
UNION ALL
SELECT 'describe', column_name,
    unnest(['row_count', 'mean', 'stddev', 'min_value', 'max_value']),
    unnest([row_count, mean, stddev, min_value, max_value])
FROM ({SUMMARY_STATISTICS})
UNION ALL SELECT 'trend', year::VARCHAR, 'mean_intensity', mean_intensity FROM ({YEARLY_INTENSITY})
UNION ALL SELECT 'histogram', bin::VARCHAR, 'row_count', row_count FROM ({RATIO_HISTOGRAM})
UNION ALL SELECT 'density', point::VARCHAR, 'scaled_count', scaled_count FROM ({RATIO_DENSITY})
UNION ALL SELECT 'correlation', column_a, column_b, correlation FROM ({CORRELATIONS})
"""

# The exact counts that the monthly sketches estimate.
EXACT_KEY_GROWTH = """
WITH firsts AS (
    SELECT date_trunc('month', ingestion_time)::DATE AS month_start,
        row_number() OVER (PARTITION BY country, year, event_type, related_id ORDER BY ingestion_time) AS of_event,
        row_number() OVER (PARTITION BY country, year ORDER BY ingestion_time) AS of_year
    FROM silver_readings
)
SELECT month_start,
    (sum(count(*)) OVER so_far)::BIGINT AS readings,
    (sum(count(*) FILTER (of_event = 1)) OVER so_far)::BIGINT AS event_keys,
    (sum(count(*) FILTER (of_year = 1)) OVER so_far)::BIGINT AS country_years
FROM firsts GROUP BY month_start WINDOW so_far AS (ORDER BY month_start)
"""

WEIGHTED_MIX = f"""
WITH {LATEST}
SELECT year, count(*) AS countries, sum(electricity_generation) AS total_generation,
    sum(renewables_electricity) / total_generation AS renewable_share,
    sum(fossil_electricity) / total_generation AS fossil_share,
    sum(carbon_intensity_elec * electricity_generation)
        / sum(electricity_generation) FILTER (carbon_intensity_elec <> 0) AS weighted_intensity
FROM latest WHERE electricity_generation > 0 GROUP BY year
"""

INTENSITY_EFFECTS = f"""
WITH {LATEST}, reports AS (
    SELECT country, year, electricity_generation AS power, carbon_intensity_elec AS rate
    FROM latest WHERE power > 0 AND rate <> 0
), pairs AS (
    SELECT now.year, was.rate AS old_rate, now.rate AS new_rate,
        was.power / sum(was.power) OVER same_year AS old_share,
        now.power / sum(now.power) OVER same_year AS new_share
    FROM reports now JOIN reports was ON now.country = was.country AND now.year = was.year + 1::BIGINT
    WINDOW same_year AS (PARTITION BY now.year)
)
SELECT year, count(*) AS countries,
    sum(old_share * old_rate) AS previous_intensity, sum(new_share * new_rate) AS intensity,
    sum((old_share + new_share) / 2 * (new_rate - old_rate)) AS country_effect,
    sum((old_rate + new_rate) / 2 * (new_share - old_share)) AS mix_effect
FROM pairs GROUP BY year
"""

TOP_RISK_COUNTRIES = f"""
WITH {LATEST}
SELECT year, row_number() OVER (PARTITION BY year ORDER BY carbon_risk_score DESC, country)::INTEGER AS position,
    country, reading_id, carbon_risk_score
FROM latest WHERE carbon_risk_score > 0 QUALIFY position <= 10
"""

YEARLY_CHANGES = f"""
WITH {LATEST}, reported AS (
    SELECT country, year, carbon_intensity_elec AS intensity FROM latest WHERE carbon_intensity_elec <> 0
)
SELECT *, lag(year) OVER series AS previous_year,
    (intensity - lag(intensity) OVER series) / (year::BIGINT - previous_year) AS change_per_year,
    avg(intensity) OVER (series RANGE 4 PRECEDING) AS five_year_mean
FROM reported WINDOW series AS (PARTITION BY country ORDER BY year::BIGINT)
"""

COUNTRY_TRENDS = f"""
WITH {LATEST}, reported AS (
    SELECT country, year, carbon_intensity_elec AS v FROM latest WHERE carbon_intensity_elec <> 0 AND year <> 0
)
SELECT country, count(*) AS years, min(year) AS first_year, max(year) AS last_year, avg(v) AS mean_intensity,
    CASE WHEN min(v) < max(v) THEN regr_slope(v, year - 2000.0) WHEN count(*) > 1 THEN 0 END AS slope,
    CASE WHEN min(v) < max(v) THEN corr(v, year) END AS correlation
FROM reported GROUP BY country
"""
