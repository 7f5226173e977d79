"""Fixed schemas of the gauge-network tables and a by-name reader.

Tables are read from ``<data_dir>/<name>.parquet``.  Columns are bound by
name and cast to the declared type, never inferred, so an extra or reordered
column in a file cannot shift values, and Catalyst prunes what a query does
not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of each table, in the order they are documented.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "gauge_stations": [
        ("station_id", "string"), ("label", "string"), ("lat", "double"),
        ("lon", "double"), ("basin", "string"), ("opened", "date"),
        ("status", "string"),
    ],
    "gauge_measures": [
        ("measure_id", "string"), ("station_id", "string"), ("parameter", "string"),
        ("qualifier", "string"), ("value_type", "string"), ("period_s", "int"),
        ("unit", "string"),
    ],
    "gauge_pulls": [
        ("pull_id", "bigint"), ("run_id", "bigint"), ("station_id", "string"),
        ("measure_id", "string"), ("mode", "string"), ("days", "int"),
        ("start_date", "string"), ("end_date", "string"), ("as_of", "date"),
        ("pulled_at", "timestamp_ntz"), ("landed_at", "timestamp_ntz"),
        ("http_status", "int"), ("item_limit", "int"),
    ],
    "gauge_readings": [
        ("pull_id", "bigint"), ("measure_id", "string"), ("date_time", "string"),
        ("value", "string"), ("reading_uri", "string"),
    ],
    "api_responses": [
        ("response_id", "bigint"), ("pull_id", "bigint"), ("station_id", "string"),
        ("kind", "string"), ("url", "string"), ("fetched_at", "timestamp_ntz"),
        ("http_status", "int"), ("body", "string"),
    ],
    "daily_history": [
        ("station_id", "string"), ("date", "string"), ("rainfall_mm", "double"),
        ("rain_7d", "double"), ("written_at", "timestamp_ntz"),
    ],
    "track_observations": [
        ("obs_id", "bigint"), ("station_id", "string"), ("observed", "string"),
        ("state", "string"), ("observer", "string"), ("note", "string"),
    ],
    "service_pages": [
        ("url", "string"), ("http_status", "int"), ("body", "string"),
    ],
    "condition_weights": [
        ("model_id", "string"), ("class_code", "int"), ("term", "string"),
        ("weight", "double"),
    ],
}


def ddl(name: str) -> str:
    """The table's schema as a DDL string."""
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the table's declared columns by name and cast them."""
    present = set(df.columns)
    cols = []
    for col, typ in SCHEMAS[name]:
        if col in present:
            cols.append(F.col(f"`{col}`").cast(typ).alias(col))
        else:
            cols.append(F.lit(None).cast(typ).alias(col))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder with its fixed schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).gauge_pulls``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
