"""Keyed and windowed means built from (count, sum) states.

A mean is always carried as a count and a sum and divided once at the
end, so partial states from any split of the input (map-side partial
aggregates, micro-batches, days) merge exactly. Aggregations run as a
partial aggregate before the shuffle and a final one after it, so a hot
key costs one row per map task in the exchange, not one row per reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import floor_to_seconds


def mean_state(value: str | Column) -> list[Column]:
    """Aggregates giving ``reading_count`` and ``temperature_sum`` of a value."""
    v = F.col(value) if isinstance(value, str) else value
    return [F.count(F.lit(1)).alias("reading_count"), F.sum(v).alias("temperature_sum")]


def with_mean(df: DataFrame) -> DataFrame:
    """Add ``average_temperature = temperature_sum / reading_count``, unrounded."""
    return df.withColumn(
        "average_temperature", F.col("temperature_sum") / F.col("reading_count")
    )


def keyed_average(df: DataFrame, keys: list[str], value: str = "temperature") -> DataFrame:
    """Count, sum and mean of ``value`` per key."""
    return with_mean(df.groupBy(*keys).agg(*mean_state(value)))


def window_bounds(ts: Column, seconds: int) -> list[Column]:
    """``window_start`` and ``window_end`` of the tumbling window holding ``ts``.

    Windows are epoch-aligned and half-open, like ``window(ts, ...)``.
    """
    start = floor_to_seconds(ts, seconds)
    return [
        start.alias("window_start"),
        F.timestamp_micros(F.unix_micros(start) + F.lit(seconds * 1_000_000)).alias("window_end"),
    ]


def tumbling_average(
    df: DataFrame,
    seconds: int,
    keys: list[str] | None = None,
    time: str = "timestamp",
    value: str = "temperature",
) -> DataFrame:
    """Mean of ``value`` per key in each tumbling window of ``seconds``.

    Every row counts in the window of its own time, however late it came;
    empty windows give no row.
    """
    keys = keys or ["city"]
    windowed = df.select(*window_bounds(F.col(time), seconds), *keys, value)
    return keyed_average(windowed, ["window_start", "window_end", *keys], value)


def merge_states(
    states: DataFrame,
    keys: list[str],
    count: str = "count",
    total: str = "sum",
) -> DataFrame:
    """Merge stored (count, sum) states per key into one weighted mean.

    Sums of counts and sums of sums, divided once: never a mean of means.
    """
    merged = states.groupBy(*keys).agg(
        F.sum(count).alias("reading_count"), F.sum(total).alias("temperature_sum")
    )
    return with_mean(merged)
