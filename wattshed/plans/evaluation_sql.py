"""DuckDB reference SQL for the model evaluation queries."""

from wattshed.plans.inputs_sql import density, histogram

_RUNS = """runs AS (
    SELECT DISTINCT *, CASE WHEN isfinite(r2) THEN r2 END AS finite_r2 FROM model_scores
)"""

_SCORED = """scored AS (
    SELECT *, label - prediction AS residual FROM holdout_predictions WHERE isfinite(label) AND isfinite(prediction)
)"""

_RESIDUALS = (
    f"{_SCORED}, sample AS (SELECT model_name AS chart, residual AS v FROM scored)"
)

LONG_ERROR_METRICS = f"""
WITH {_RUNS}
SELECT run_id, unnest(['RMSE', 'MAE']) AS metric, comparison_id, model_name, unnest([rmse, mae]) AS score FROM runs
"""

LEADERBOARDS = f"""
WITH {_RUNS}
SELECT comparison_id,
    row_number() OVER (PARTITION BY comparison_id ORDER BY finite_r2 DESC NULLS LAST, run_id)::INTEGER AS position,
    run_id, model_name, finite_r2 AS r2
FROM runs
"""

BEST_RUNS = f"""
WITH {_RUNS}
SELECT comparison_id, run_id, model_name, rmse, mae, r2, r2 - lead(r2) OVER best_first AS r2_lead
FROM runs WHERE isfinite(r2)
WINDOW best_first AS (PARTITION BY comparison_id ORDER BY r2 DESC, run_id)
QUALIFY row_number() OVER best_first = 1
"""

RUN_HISTORY = f"""
WITH {_RUNS}
SELECT experiment, model_name, count(*) AS runs,
    count(*) FILTER (rmse IS NULL AND mae IS NULL AND r2 IS NULL) AS failed_runs,
    max(finite_r2) AS best_r2, avg(rmse) FILTER (isfinite(rmse)) AS mean_rmse,
    last(run_id ORDER BY started_at, run_id) AS latest_run_id, max(started_at) AS latest_started_at
FROM runs GROUP BY experiment, model_name
"""

MODEL_METRICS = f"""
WITH {_SCORED}, metrics AS (
    SELECT model_name, count(*) AS n, sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae,
        CASE WHEN min(label) < max(label) THEN 1 - avg(residual * residual) / var_pop(label) END AS r2
    FROM scored GROUP BY model_name
)
SELECT model_name, coalesce(n, 0) AS scored_rows, total - scored_rows AS skipped_rows, rmse, mae, r2
FROM (SELECT model_name, count(*) AS total FROM holdout_predictions GROUP BY model_name)
LEFT JOIN metrics USING (model_name)
"""

RESIDUAL_HISTOGRAMS = f"WITH {_RESIDUALS}, {histogram(40)} SELECT * RENAME (chart AS model_name) FROM histogram"

RESIDUAL_DENSITIES = (
    f"WITH {_RESIDUALS}, {density(40)} SELECT * RENAME (chart AS model_name) FROM curve"
)

PREDICTION_GRID = f"""
WITH {_SCORED}
SELECT model_name, floor(label / 25)::BIGINT AS label_cell, floor(prediction / 25)::BIGINT AS prediction_cell,
    count(*) AS row_count, min(min(label)) OVER model AS label_min, max(max(label)) OVER model AS label_max
FROM scored GROUP BY model_name, label_cell, prediction_cell WINDOW model AS (PARTITION BY model_name)
"""

COUNTRY_ERRORS = f"""
WITH {_SCORED}
SELECT model_name, country, count(*) AS scored_rows, count(*) FILTER (label = 0) AS zero_label_rows,
    sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae,
    avg(label) AS mean_label, avg(prediction) AS mean_prediction
FROM scored LEFT JOIN silver_readings USING (reading_id) GROUP BY model_name, country
"""

TOP_RESIDUALS = f"""
WITH {_SCORED}
SELECT model_name,
    row_number() OVER (
        PARTITION BY model_name ORDER BY abs(residual) DESC, reading_id, label, prediction
    )::INTEGER AS position,
    reading_id, country, year, label, prediction, residual
FROM (SELECT DISTINCT * FROM scored) LEFT JOIN silver_readings USING (reading_id)
QUALIFY position <= 20
"""
