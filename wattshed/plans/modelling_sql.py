"""DuckDB reference SQL for the model input. Model fitting itself cannot be reproduced in DuckDB."""

from wattshed.plans.inputs_sql import GOLD

TRAINING_SET = f"""
WITH {GOLD}
SELECT reading_id,
    [year, gdp_per_capita, renewable_ratio, fossil_ratio, energy_efficiency_score] AS features,
    carbon_intensity_elec AS label,
    ('0x' || md5('42:' || reading_id)[:8])::BIGINT < 3435973837 AS is_train
FROM gold
"""
