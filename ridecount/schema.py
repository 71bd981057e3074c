"""Column presets of the bus stop-visit tables and table loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KEY = "trip_id_unique_station"
LABEL = "passengers_up"

# The 19 columns of a stop visit, in export order, with their Spark types.
STOP_VISIT_SCHEMA: list[tuple[str, str]] = [
    ("trip_id", "bigint"),
    ("part", "string"),
    ("trip_id_unique", "string"),
    ("trip_id_unique_station", "string"),
    ("line_id", "bigint"),
    ("direction", "bigint"),
    ("alternative", "string"),
    ("cluster", "string"),
    ("station_index", "bigint"),
    ("station_id", "bigint"),
    ("station_name", "string"),
    ("arrival_time", "string"),
    ("door_closing_time", "string"),
    ("arrival_is_estimated", "boolean"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("mekadem_nipuach_luz", "double"),
    ("passengers_continue_menupach", "double"),
    ("passengers_up", "bigint"),
]
STOP_VISIT_COLUMNS = [name for name, _ in STOP_VISIT_SCHEMA]

# The six fixed features of the baseline forecast, in model order.
BASELINE_FEATURES = [
    "latitude",
    "longitude",
    "direction",
    "arrival_is_estimated",
    "mekadem_nipuach_luz",
    "passengers_continue_menupach",
]

# Identifier columns removed before encoding.
ID_COLUMNS = ["trip_id_unique_station", "trip_id_unique", "station_name", "trip_id"]

# Categorical columns expanded into one indicator per value.
ONE_HOT_COLUMNS = ["part", "line_id", "alternative", "station_id", "station_index", "cluster"]

# Columns kept as text when the rest is made numeric.
TEXT_COLUMNS = [
    "part",
    "trip_id_unique",
    "cluster",
    "station_name",
    "arrival_time",
    "door_closing_time",
    "trip_id_unique_station",
]

# Continuous baseline features, binned for histogram boosting.
CONTINUOUS_FEATURES = ["latitude", "longitude", "mekadem_nipuach_luz", "passengers_continue_menupach"]

# The two products added by the engineered forecasts: name -> (left, right).
PRODUCT_FEATURES = {
    "latitude_longitude": ("latitude", "longitude"),
    "arrival_station_product": ("arrival_is_estimated", "station_index"),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
