"""Queries over stored per-micro-batch partial states of windowed means.

A partial state is ``(batch_id, window_start, window_end, city, count,
sum)``. A replayed batch may have stored its states twice; rows equal in
``(batch_id, window_start, city)`` are one state. Merging adds counts and
sums and divides once, so the result does not depend on batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import utc_day
from ..operators.averages import with_mean
from ..operators.dedup import one_per_key
from .tables import PARTIALS, read_table

STATE_KEY = ["batch_id", "window_start", "city"]


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_per_key(read_table(spark, data_dir, PARTIALS), STATE_KEY)


def merge_partials(states: DataFrame) -> DataFrame:
    """One weighted mean per (window_start, city) from deduplicated states."""
    merged = states.groupBy("window_start", "city").agg(
        F.max("window_end").alias("window_end"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("count").alias("reading_count"),
        F.sum("sum").alias("temperature_sum"),
    )
    return with_mean(merged).select(
        "window_start",
        "window_end",
        "city",
        "batches",
        "reading_count",
        "temperature_sum",
        "average_temperature",
    )


def merge_window_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored partial states merged into one weighted mean per window and city."""
    return merge_partials(_states(spark, data_dir))


def daily_rollup_from_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute partial states rolled up to one weighted mean per city per UTC day."""
    states = _states(spark, data_dir)
    per_window = states.groupBy(
        utc_day(F.col("window_start")).alias("day"), "city", "window_start"
    ).agg(F.sum("count").alias("n"), F.sum("sum").alias("s"))
    daily = per_window.groupBy("day", "city").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("n").alias("reading_count"),
        F.sum("s").alias("temperature_sum"),
    )
    return with_mean(daily)


def partial_state_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: states, newest window, states of older windows and the greatest lag."""
    states = _states(spark, data_dir)
    per_window = states.groupBy("batch_id", "window_start").agg(F.count(F.lit(1)).alias("n"))
    per_batch = per_window.groupBy("batch_id").agg(
        F.sum("n").alias("states"),
        F.max("window_start").alias("newest_window"),
        F.min("window_start").alias("_oldest"),
        F.max_by("n", "window_start").alias("_at_newest"),
    )
    lag_minutes = F.floor(
        (F.unix_micros("newest_window") - F.unix_micros("_oldest")) / F.lit(60_000_000)
    ).cast("long")
    return per_batch.select(
        "batch_id",
        "states",
        "newest_window",
        (F.col("states") - F.col("_at_newest")).alias("late_states"),
        lag_minutes.alias("max_lag_minutes"),
    )


def replayed_partial_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-batches that stored some state more than once: states, stored rows, extra rows."""
    raw = read_table(spark, data_dir, PARTIALS)
    per_state = raw.groupBy(*STATE_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_batch = per_state.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("states"), F.sum("n").alias("stored_rows")
    )
    return per_batch.where(F.col("stored_rows") > F.col("states")).select(
        "batch_id",
        "states",
        "stored_rows",
        (F.col("stored_rows") - F.col("states")).alias("extra_rows"),
    )


# The same queries in SQL: the partial-state queries, over tables registered under
# their own names; timestamps are bucketed from epoch seconds, so the
# answer does not depend on the engine's time zone.
MERGE_WINDOW_PARTIALS_SQL = """
WITH states AS (SELECT DISTINCT * FROM window_partials)
SELECT window_start, max(window_end) AS window_end, city,
       count(*) AS batches, sum("count") AS reading_count, sum("sum") AS temperature_sum,
       sum("sum") / sum("count") AS average_temperature
FROM states GROUP BY window_start, city
"""

DAILY_ROLLUP_FROM_PARTIALS_SQL = """
WITH states AS (SELECT DISTINCT * FROM window_partials)
SELECT CAST(to_timestamp(floor(epoch(window_start) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       city, count(DISTINCT window_start) AS windows, sum("count") AS reading_count,
       sum("sum") AS temperature_sum, sum("sum") / sum("count") AS average_temperature
FROM states GROUP BY 1, 2
"""

PARTIAL_STATE_LATENESS_SQL = """
WITH states AS (SELECT DISTINCT batch_id, window_start, city FROM window_partials),
b AS (SELECT batch_id, count(*) AS states, max(window_start) AS newest_window,
             min(window_start) AS oldest FROM states GROUP BY batch_id)
SELECT b.batch_id, b.states, b.newest_window,
       (SELECT count(*) FROM states s WHERE s.batch_id = b.batch_id AND s.window_start < b.newest_window) AS late_states,
       CAST(floor((epoch(b.newest_window) - epoch(b.oldest)) / 60) AS BIGINT) AS max_lag_minutes
FROM b
"""

REPLAYED_PARTIAL_BATCHES_SQL = """
WITH per_state AS (SELECT batch_id, window_start, city, count(*) AS n FROM window_partials GROUP BY ALL)
SELECT batch_id, count(*) AS states, sum(n) AS stored_rows, sum(n) - count(*) AS extra_rows
FROM per_state GROUP BY batch_id HAVING sum(n) > count(*)
"""
