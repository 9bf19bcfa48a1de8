"""Continuous weather modes: wall-clock windows and bounded-lateness windows.

``processing_time_means`` is the windowing of a record-at-a-time stream
processor on the wall clock: each reading counts in the 60-second window
of its arrival, and a window's means are emitted once it ends, even if
no more input arrives. Spark's event-time machinery is used with the
arrival time as event time and a zero watermark; since only new rows
move a watermark, a ``rate`` source adds heartbeat rows (no city, no
temperature) that keep time moving through idle periods, and groups of
heartbeats alone are dropped after the aggregate.

``watermarked_means`` keeps message time but bounds lateness: window
state is freed once the watermark passes it, and readings later than the
bound are dropped.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.payloads import is_null_literal, with_strict_reading
from ..schemas import POSITION


def accepted_stream(messages: DataFrame) -> DataFrame:
    """Accepted readings (position, timestamp, city, temperature) of a message stream."""
    real = messages.where(~F.coalesce(is_null_literal(F.col("value")), F.lit(False)))
    decoded = with_strict_reading(real.select(*POSITION, "timestamp", "value"), out="r")
    return decoded.where(F.col("r.reason").isNull()).select(
        *POSITION, "timestamp", "r.city", "r.temperature"
    )


def processing_time_means(
    spark: SparkSession, messages: DataFrame, window: str = "60 seconds", heartbeat_per_second: int = 1
) -> DataFrame:
    """Streaming mean per city per wall-clock window, emitted at window end (append mode).

    A position landed twice is read once (stateful ``dropDuplicates``).
    """
    readings = accepted_stream(messages.dropDuplicates(POSITION)).select("city", "temperature")
    heartbeat = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", str(heartbeat_per_second))
        .load()
        .select(F.lit(None).cast("string").alias("city"), F.lit(None).cast("double").alias("temperature"))
    )
    stamped = (
        readings.unionByName(heartbeat)
        .withColumn("arrival", F.current_timestamp())
        .withWatermark("arrival", "0 seconds")
    )
    agg = stamped.groupBy(F.window("arrival", window), "city").agg(
        F.count("temperature").alias("reading_count"), F.sum("temperature").alias("temperature_sum")
    )
    return agg.where(F.col("reading_count") > 0).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "city",
        "reading_count",
        (F.col("temperature_sum") / F.col("reading_count")).alias("average_temperature"),
    )


def watermarked_means(
    messages: DataFrame, window: str = "1 minute", lateness: str = "10 minutes"
) -> DataFrame:
    """Streaming mean per city per message-time window, dropping readings beyond ``lateness``.

    Copies of a position are dropped with state bounded by the same watermark.
    """
    readings = accepted_stream(
        messages.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(POSITION)
    )
    agg = readings.groupBy(F.window("timestamp", window), "city").agg(
        F.count(F.lit(1)).alias("reading_count"), F.sum("temperature").alias("temperature_sum")
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "city",
        "reading_count",
        "temperature_sum",
        (F.col("temperature_sum") / F.col("reading_count")).alias("average_temperature"),
    )


def drain_then_flush(
    query: StreamingQuery,
    flush_seconds: float,
    idle_batches: int = 3,
    timeout_seconds: float | None = None,
    poll_seconds: float = 0.5,
) -> None:
    """Wait until the file input is drained, keep running ``flush_seconds`` more, then stop.

    The input counts as drained after ``idle_batches`` consecutive
    micro-batches that read no file rows (heartbeats do not count), and an input
    that has given no row at all after three times as many. If that takes longer
    than ``timeout_seconds``, the query is stopped and an error raised, so partial
    output is never taken for the whole.
    """
    deadline = time.monotonic() + timeout_seconds if timeout_seconds else float("inf")
    seen_input = False
    while True:
        if time.monotonic() > deadline:
            query.stop()
            raise TimeoutError(f"input not drained within {timeout_seconds} seconds")
        if query.exception() is not None:
            raise query.exception()
        progress = query.recentProgress
        file_rows = [
            sum(s.get("numInputRows", 0) for s in p["sources"] if "FileStreamSource" in s["description"])
            for p in progress
        ]
        seen_input = seen_input or any(file_rows)
        idle = idle_batches if seen_input else 3 * idle_batches
        if len(file_rows) >= idle and not any(file_rows[-idle:]):
            break
        time.sleep(poll_seconds)
    time.sleep(flush_seconds)
    query.stop()
    if query.exception() is not None:
        raise query.exception()
