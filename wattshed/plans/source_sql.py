"""DuckDB reference SQL for the source queries."""

from wattshed.plans.inputs_sql import (
    MISSING_TOKENS,
    decimal,
    whole_year,
    finite_or_zero,
)
from wattshed.schema import MEASURES, SOURCE_SCHEMA

_CELLS = """
split AS (
    SELECT regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS quoted
    FROM source_lines
    WHERE trim(line_text, ' ') <> '' AND NOT starts_with(line_text, 'country,year,')
), kept AS (
    SELECT [
        nullif(CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN quoted
    ] AS cells
    FROM split WHERE len(quoted) <= 16
)"""

_CELL_PARSERS = {"string": str, "int": whole_year, "double": decimal}
_TYPED_CELLS = ", ".join(
    f"{_CELL_PARSERS[field.dataType.simpleString()](f'cells[{position}]')} AS {field.name}"
    for position, field in enumerate(SOURCE_SCHEMA, start=1)
)

SOURCE_RECORDS = f"WITH {_CELLS} SELECT {_TYPED_CELLS} FROM kept"

COLUMN_TYPES = f"""
WITH {_CELLS}, source_columns AS (
    SELECT unnest(range(1, 17))::INTEGER AS position, unnest({SOURCE_SCHEMA.names}) AS column_name
), kinds AS (
    SELECT position, CASE
        WHEN cell IS NULL THEN 'empty'
        WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') AND TRY_CAST(cell AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN {decimal("cell")} IS NOT NULL THEN 'decimal'
        ELSE 'text' END AS kind
    FROM (SELECT unnest(range(1, 17)) AS position, unnest(list_resize(cells, 16)) AS cell FROM kept)
)
SELECT source_columns.position, column_name,
    count(*) FILTER (kind = 'empty') AS empty_cells,
    count(*) FILTER (kind = 'integer') AS integer_cells,
    count(*) FILTER (kind = 'decimal') AS decimal_cells,
    count(*) FILTER (kind = 'text') AS text_cells,
    CASE WHEN text_cells > 0 OR integer_cells + decimal_cells = 0 THEN 'string'
         WHEN decimal_cells > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
FROM source_columns LEFT JOIN kinds USING (position)
GROUP BY source_columns.position, column_name
"""

MISSING_PROFILE = f"""
SELECT year, measure, count(*) AS row_count,
    count(*) FILTER (v IS NULL OR NOT isfinite(v)) AS missing_cells,
    count(*) FILTER (v = 0) AS zero_cells,
    avg(v) FILTER (isfinite(v)) AS mean_reported,
    avg({finite_or_zero("v")}) AS mean_filled
FROM (SELECT year, unnest({list(MEASURES)}) AS measure, unnest([{", ".join(MEASURES)}]) AS v FROM energy_panel)
GROUP BY ALL
"""

_UNPIVOTED_MEASURES = f"country, year, unnest({list(MEASURES)}) AS measure, unnest([{', '.join(MEASURES)}]) AS v"

REVISED_VALUES = f"""
WITH figures AS (
    SELECT false AS is_new, {_UNPIVOTED_MEASURES} FROM energy_panel
    UNION ALL SELECT true, {_UNPIVOTED_MEASURES} FROM ({SOURCE_RECORDS})
)
SELECT country, year, measure,
    max(v) FILTER (isfinite(v) AND NOT is_new) AS old_value,
    max(v) FILTER (isfinite(v) AND is_new) AS new_value,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'withdrawn' ELSE 'restated' END AS change
FROM figures WHERE country IS NOT NULL AND year IS NOT NULL
GROUP BY country, year, measure
HAVING count(DISTINCT is_new) = 2 AND old_value IS DISTINCT FROM new_value
"""

# The next three queries cover only the columns that do not depend on generated event metadata.

FILLED_EVENT_CELLS = f"""
SELECT coalesce(country, '0') AS country, coalesce(year, 0) AS year, coalesce(gdp, 0) AS gdp,
    coalesce(carbon_intensity_elec, 0) AS carbon_intensity_elec, coalesce(remark, '0') AS remark
FROM ({SOURCE_RECORDS})
"""

UNFILLED_EVENT_CELLS = """
SELECT country, year, CASE WHEN isfinite(gdp) THEN gdp END AS gdp,
    CASE WHEN isfinite(carbon_intensity_elec) THEN carbon_intensity_elec END AS carbon_intensity_elec, remark
FROM energy_panel
"""

RECORD_LINEAGE = f"""
WITH records AS (
    SELECT coalesce(country, '0') AS country, coalesce(year, 0) AS year,
        coalesce(carbon_intensity_elec, 0) AS intensity,
        {finite_or_zero("renewables_electricity / nullif(electricity_generation, 0)")} AS renewable,
        {finite_or_zero("fossil_electricity / nullif(electricity_generation, 0)")} AS fossil
    FROM ({SOURCE_RECORDS})
)
SELECT country, year, count(*) AS bronze_rows,
    CASE WHEN count(*) = 1 THEN max(intensity) END AS carbon_intensity_elec,
    CASE WHEN count(*) = 1 THEN max(renewable) END AS renewable_ratio,
    CASE WHEN count(*) = 1 THEN max({finite_or_zero("intensity * fossil")}) END AS carbon_risk_score
FROM records WHERE country NOT IN {MISSING_TOKENS}
GROUP BY country, year
"""
