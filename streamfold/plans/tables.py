"""Readers of the landed tables, each with its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import ENVELOPE_DDL, PARTIALS_DDL, RESPONSES_DDL, RESULTS_DDL, USERS_DDL

WEATHER_TOPIC = "weather_messages"
USERS_TOPIC = "user_messages"
RESPONSES = "profile_responses"
USERS_TABLE = "user_profiles"
RESULTS_TABLE = "weather_averages"
PARTIALS = "window_partials"

_SCHEMAS = {
    WEATHER_TOPIC: ENVELOPE_DDL,
    USERS_TOPIC: ENVELOPE_DDL,
    RESPONSES: RESPONSES_DDL,
    USERS_TABLE: USERS_DDL,
    RESULTS_TABLE: RESULTS_DDL,
    PARTIALS: PARTIALS_DDL,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a landed table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))
