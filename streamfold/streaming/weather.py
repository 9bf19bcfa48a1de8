"""The weather job: readings topic to per-minute mean temperature per city.

Each micro-batch is decoded once (strictly), deduplicated by topic
position, and split, all written idempotently under its batch id:
rejected messages to a quarantine with their reason, one partial state
``(count, sum)`` per window and city, and, with ``keep_readings``, the
accepted readings to a readings table partitioned by day. The batch's partial means are also
printed (the console fan-out reuses the cached batch).

No reading is ever dropped for being late: a late reading simply adds
to its window's partial state in the batch that carries it. When a run
has drained its input, :meth:`WeatherWindowJob.finalize` merges the
partial states of the run's batches (adding counts and sums, never
averaging means), sets aside rows that break the results table's
constraints, and appends the rest to the results table with serial ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payloads import is_null_literal, with_strict_reading
from ..functions.timecols import utc_day
from ..operators.averages import window_bounds, with_mean
from ..schemas import PARTIALS_DDL, POSITION, READING_FIELDS
from ..session import cut_lineage
from ..sources.results_table import AppendOnlyResults
from .progress import ReadProgress
from .runner import run_until_drained
from .sinks import console_sink, fan_out, print_rows, read_batches, write_batch

READINGS_DDL = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "city STRING, temperature DOUBLE, batch_id BIGINT, day DATE"
)
QUARANTINE_DDL = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY, "
    "reason STRING, batch_id BIGINT"
)
RECOVERED_DDL = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "city STRING, temperature DOUBLE, batch_id BIGINT, replay INT"
)
RESULT_ROWS_DDL = (
    "window_start TIMESTAMP, window_end TIMESTAMP, city STRING, "
    "reading_count BIGINT, average_temperature DOUBLE, id BIGINT"
)


def decode_messages(messages: DataFrame, known: list[str] = READING_FIELDS) -> DataFrame:
    """Strict decode of envelope rows (batch or stream), narrowed for the job.

    Keeps the position, time, city, temperature and reason, and the raw
    value only for rejected messages (for the quarantine), so whatever
    shuffles next moves a few columns rather than every payload. A payload
    that is the JSON literal ``null`` is no message and gives no row. ``known``
    lists the names that a payload may have.
    """
    real = messages.where(~F.coalesce(is_null_literal(F.col("value")), F.lit(False)))
    decoded = with_strict_reading(real.select(*POSITION, "timestamp", "value"), out="r", known=known)
    return decoded.select(
        *POSITION,
        "timestamp",
        F.when(F.col("r.reason").isNotNull(), F.col("value")).alias("value"),
        "r.city",
        "r.temperature",
        "r.reason",
    )


def batch_states(accepted: DataFrame, window_seconds: int, by: list[str] | None = None) -> DataFrame:
    """Partial state per (window, city), and per columns ``by``, of accepted readings."""
    by = by or []
    windowed = accepted.select(*by, *window_bounds(F.col("timestamp"), window_seconds), "city", "temperature")
    return windowed.groupBy(*by, "window_start", "window_end", "city").agg(
        F.count(F.lit(1)).alias("count"), F.sum("temperature").alias("sum")
    )


class WeatherWindowJob:
    """Streaming weather job with state kept under ``work_dir``.

    Layout: ``checkpoint/`` (query progress), ``partials/`` (per-batch
    window states), ``readings/`` (accepted readings, by batch and day),
    ``quarantine/`` (rejected messages), ``recovered/`` (readings that a replay
    of the quarantine accepted), ``progress/`` (offset ranges read),
    ``refused/`` (results breaking table constraints), ``planned/`` and
    ``finalized/`` (the highest batch whose append was begun, and ended).

    A landing folder may deliver a message again in a later batch; it counts
    once. A broker never does, and ``dedupe_across_batches=False`` saves the look.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        window_seconds: int = 60,
        print_batches: bool = False,
        print_results: bool = False,
        keep_readings: bool = False,
        dedupe_across_batches: bool = True,
    ):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.window_seconds = window_seconds
        self.print_batches = print_batches
        self.print_results = print_results
        self.keep_readings = keep_readings
        self.dedupe_across_batches = dedupe_across_batches
        self.progress = ReadProgress(spark, self.path("progress"))

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    # -- per micro-batch -------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of decoded rows (see :meth:`prepare`)."""
        again = self.dedupe_across_batches
        marked = self.progress.mark(batch, batch_id) if again else batch.distinct().withColumn("fresh", F.lit(True))
        marked = marked.persist()
        decoded = marked.where("fresh").drop("fresh")
        try:
            rejected = decoded.where(F.col("reason").isNotNull()).select(
                *POSITION, "timestamp", "value", "reason"
            )
            write_batch(rejected, self.path("quarantine"), batch_id)
            accepted = decoded.where(F.col("reason").isNull()).select(
                *POSITION, "timestamp", "city", "temperature"
            )
            if self.keep_readings:
                write_batch(
                    accepted.withColumn("day", utc_day(F.col("timestamp"))),
                    self.path("readings"),
                    batch_id,
                    partition_by=["day"],
                )
            states = batch_states(accepted, self.window_seconds)
            fan_out(self._show_means, self._write_states)(states, batch_id)
            if again:
                self.progress.note(marked, batch_id)
        finally:
            marked.unpersist()

    def _show_means(self, states: DataFrame, batch_id: int) -> None:
        if self.print_batches:
            means = states.select(
                "window_start", "city", (F.col("sum") / F.col("count")).alias("average_temperature")
            )
            console_sink("weather means, batch")(means, batch_id)

    def _write_states(self, states: DataFrame, batch_id: int) -> None:
        write_batch(states, self.path("partials"), batch_id)

    # -- runs ------------------------------------------------------------
    def prepare(self, stream: DataFrame) -> DataFrame:
        """The stream as the job consumes it: decoded, a narrow step before any shuffle."""
        return decode_messages(stream)

    def run(self, stream: DataFrame) -> list[int]:
        """Drain the stream's available input; returns the batch ids processed."""
        return run_until_drained(self.prepare(stream), self.process_batch, self.path("checkpoint"))

    def partial_states(self) -> DataFrame:
        """Window states by batch; readings recovered from the quarantine belong to the batch that refused them."""
        states = read_batches(self.spark, self.path("partials"), PARTIALS_DDL)
        if states is None:
            return self.spark.createDataFrame([], PARTIALS_DDL)
        recovered = self._recovered()
        if recovered is None:
            return states
        return states.unionByName(batch_states(recovered, self.window_seconds, ["batch_id"]))

    def _recovered(self) -> DataFrame | None:
        """Readings recovered by earlier replays of the quarantine; None before the first."""
        return read_batches(self.spark, self.path("recovered"), RECOVERED_DDL)

    def readings(self) -> DataFrame:
        """Accepted readings written so far (topic position, time, day, city, temperature)."""
        rows = read_batches(self.spark, self.path("readings"), READINGS_DDL)
        return rows if rows is not None else self.spark.createDataFrame([], READINGS_DDL)

    def quarantine(self) -> DataFrame:
        """Messages that are still rejected, with their reason."""
        rows = read_batches(self.spark, self.path("quarantine"), QUARANTINE_DDL)
        if rows is None:
            return self.spark.createDataFrame([], QUARANTINE_DDL)
        recovered = self._recovered()
        return rows if recovered is None else rows.join(recovered.select(*POSITION), POSITION, "left_anti")

    def replay_quarantine(self, known: list[str]) -> DataFrame:
        """Decode the quarantine again with ``known`` as the names a payload may have.

        Messages accepted this time leave the quarantine and count in their
        windows from now on, so another replay does not recover them again.
        Returns the windows that gained readings, with their means before and
        after: window_start, city, recovered_count, old_count, old_average,
        reading_count, average_temperature.
        """
        before = cut_lineage(self.merged().select("window_start", "city", "reading_count", "temperature_sum"))
        done = self._recovered()
        replay = 0 if done is None else (done.agg(F.max("replay")).first()[0] or 0) + 1
        quarantine = self.quarantine()
        accepted = (
            decode_messages(quarantine, known)
            .where(F.col("reason").isNull())
            .join(quarantine.select(*POSITION, "batch_id"), POSITION)
            .select(*POSITION, "timestamp", "city", "temperature", "batch_id")
        )
        accepted.write.mode("overwrite").parquet(f"{self.path('recovered')}/replay={replay}")
        gained = self._recovered()
        if gained is None:
            gained = self.spark.createDataFrame([], RECOVERED_DDL)
        states = batch_states(gained.where(F.col("replay") == replay), self.window_seconds)
        old_count = F.coalesce("reading_count", F.lit(0))
        total = old_count + F.col("count")
        return states.join(before, ["window_start", "city"], "left").select(
            "window_start",
            "city",
            F.col("count").alias("recovered_count"),
            old_count.alias("old_count"),
            (F.col("temperature_sum") / F.col("reading_count")).alias("old_average"),
            total.alias("reading_count"),
            ((F.coalesce("temperature_sum", F.lit(0.0)) + F.col("sum")) / total).alias("average_temperature"),
        )

    def merged(self, after_batch: int = -1, through: int | None = None) -> DataFrame:
        """Means of the windows that batches after ``after_batch`` touched.

        A window counts all its states up to batch ``through``, those of
        earlier runs too, so late readings give the full mean anew.

        Columns: window_start, window_end, city, batches, reading_count,
        temperature_sum, average_temperature.
        """
        states = self.partial_states()
        if through is not None:
            states = states.where(F.col("batch_id") <= through)
        if after_batch >= 0:
            touched = states.where(F.col("batch_id") > after_batch).select("window_start", "city").distinct()
            states = states.join(touched, ["window_start", "city"], "left_semi")
        merged = states.groupBy("window_start", "city").agg(
            F.max("window_end").alias("window_end"),
            F.count(F.lit(1)).alias("batches"),
            F.sum("count").alias("reading_count"),
            F.sum("sum").alias("temperature_sum"),
        )
        return with_mean(merged)

    def _marked(self, marker: str) -> int:
        """The highest batch noted under ``marker``, or -1."""
        done = read_batches(self.spark, self.path(marker), "through BIGINT, batch_id BIGINT")
        if done is None:
            return -1
        top = done.agg(F.max("through")).first()[0]
        return -1 if top is None else int(top)

    def finalize(self, results: AppendOnlyResults) -> DataFrame:
        """Append the merged means of batches not yet finalized to ``results``.

        Returns the rows written: window_start, window_end, city,
        reading_count, average_temperature, id. Refused rows go to
        ``refused/``. Safe to stop and repeat: the last batch to cover is
        noted in ``planned/`` before anything is appended. A run that finds
        such a note without its end finishes exactly that append first, and
        then goes on with the batches that came after it.
        """
        written = self.spark.createDataFrame([], RESULT_ROWS_DDL)
        after, planned = self._marked("finalized"), self._marked("planned")
        if planned > after:
            written = written.union(self._append_through(results, after, planned))
            after = planned
        newest = self.partial_states().agg(F.max("batch_id")).first()[0]
        if newest is not None and int(newest) > after:
            written = written.union(self._append_through(results, after, int(newest)))
        return written

    def _append_through(self, results: AppendOnlyResults, after: int, last: int) -> DataFrame:
        """Append the means of the windows that batches after ``after`` up to ``last`` touched."""
        marker = self.spark.createDataFrame([(last,)], "through BIGINT")
        write_batch(marker, self.path("planned"), last)
        merged = self.merged(after_batch=after, through=last)
        written, refused = results.append(merged, tag=f"through-{last}")
        write_batch(refused, self.path("refused"), last)
        if self.print_results:
            print_rows(written.select("window_start", "city", "average_temperature", "id"))
        write_batch(marker, self.path("finalized"), last)
        return written.select(
            "window_start", "window_end", "city", "reading_count", "average_temperature", "id"
        )
