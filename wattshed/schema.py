"""Column names and types of the energy data, shared by every stage."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Measure columns retained in silver for each country and year.
MEASURES = (
    "population",
    "gdp",
    "energy_per_capita",
    "energy_per_gdp",
    "electricity_generation",
    "renewables_electricity",
    "fossil_electricity",
    "carbon_intensity_elec",
)

# Electricity by fuel is included in every event payload, but only retained in bronze.
FUEL_COLUMNS = {
    fuel: f"{fuel}_electricity" for fuel in ("coal", "gas", "solar", "wind")
}

# Source CSV columns, in file order.
SOURCE_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("year", IntegerType()),
        StructField("area_code", StringType()),
        *(
            StructField(name, DoubleType())
            for name in (*MEASURES, *FUEL_COLUMNS.values())
        ),
        StructField("remark", StringType()),
    ]
)

# Event metadata fields and the values that a producer may assign to them.
EVENT_METADATA = ("event_timestamp", "user_id", "event_type", "related_id")
EVENT_TYPES = ("consumption_update", "production_report", "emissions_log")
USER_IDS = range(1000, 10000)
RELATED_IDS = range(100, 1000)

COUNTRY_YEAR = ("country", "year")
PAYLOAD_FIELDS = (*COUNTRY_YEAR, *MEASURES)

# Deduplication key: messages that match on these columns are the same event.
EVENT_KEY = (*COUNTRY_YEAR, "event_type", "related_id")

# Candidate row ID columns for silver and gold.
ROW_IDS = ("reading_id", "message_id")

# Derived feature columns added in gold.
GOLD_FEATURES = (
    "renewable_ratio",
    "fossil_ratio",
    "gdp_per_capita",
    "energy_efficiency_score",
    "carbon_risk_score",
)

# Model target and features. The carbon risk score is derived from the target, so it is excluded to avoid leakage.
TARGET = "carbon_intensity_elec"
MODEL_FEATURES = (
    "year",
    "gdp_per_capita",
    "renewable_ratio",
    "fossil_ratio",
    "energy_efficiency_score",
)
MODEL_COLUMNS = (*MODEL_FEATURES, TARGET)

# Maps each yearly summary metric to the gold column that it averages.
YEARLY_MEANS = {"mean_intensity": TARGET, "mean_renewable_ratio": "renewable_ratio"}

# Run log schema: one row per model fit.
RUN_SCHEMA = (
    "run_id bigint, comparison_id bigint, experiment string, model_name string, "
    "started_at timestamp_ntz, rmse double, mae double, r2 double"
)

# Random seed for every split, sample and model, so that runs are reproducible.
SEED = 42
