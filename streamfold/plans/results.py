"""Queries over the append-only results table ``(id, city, average_temperature)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import RESULTS_TABLE, read_table


def results_table_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, mean) pairs stored under several serial ids."""
    results = read_table(spark, data_dir, RESULTS_TABLE)
    grouped = results.groupBy("city", "average_temperature").agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )
    return grouped.where(F.col("rows") > 1)


def results_table_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: stored rows, range and plain mean of stored means, latest id."""
    results = read_table(spark, data_dir, RESULTS_TABLE)
    return results.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("average_temperature").alias("min_average"),
        F.max("average_temperature").alias("max_average"),
        F.avg("average_temperature").alias("mean_of_averages"),
        F.max("id").alias("last_id"),
    )


# The same queries in SQL: the results-table queries.
RESULTS_TABLE_DUPLICATES_SQL = """
SELECT city, average_temperature, count(*) AS rows, min(id) AS min_id, max(id) AS max_id
FROM weather_averages GROUP BY city, average_temperature HAVING count(*) > 1
"""

RESULTS_TABLE_CITY_SUMMARY_SQL = """
SELECT city, count(*) AS rows, min(average_temperature) AS min_average,
       max(average_temperature) AS max_average, avg(average_temperature) AS mean_of_averages,
       max(id) AS last_id
FROM weather_averages GROUP BY city
"""
