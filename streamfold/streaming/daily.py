"""The weather job as one bounded run per day of arrival.

A message arrives on the day of the latest time that its topic partition has seen up to
its offset. Each run reads the messages behind the last offset of the run before it and
appends the mean of every window they touch, over all readings so far, to the results
table. Stored results never change: of several rows for one window, the last one counts.

:meth:`DailyWeatherRuns.run` takes all days that have arrived since it last ran. The rows
are those of one run after another, but one pass over the messages gives them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payloads import is_null_literal
from ..functions.timecols import utc_day
from ..operators.ordering import with_earlier_max
from ..schemas import POSITION
from ..session import cut_lineage
from ..sources.results_table import AppendOnlyResults
from .sinks import print_rows, read_batches, write_batch
from .weather import batch_states, decode_messages

MARKS_DDL = "topic STRING, partition INT, last_offset BIGINT, latest TIMESTAMP, batch_id BIGINT"
STATES_DDL = (
    "run_day DATE, window_start TIMESTAMP, window_end TIMESTAMP, city STRING, "
    "count BIGINT, sum DOUBLE, batch_id BIGINT"
)
ROWS_DDL = (
    "run_day DATE, window_start TIMESTAMP, city STRING, reading_count BIGINT, average_temperature DOUBLE, id BIGINT"
)
_PLACE = ["topic", "partition"]


class DailyWeatherRuns:
    """Daily runs with state under ``work_dir`` and results in ``results``.

    Layout: ``marks/`` (per topic partition, how far it was read and the latest time
    seen), ``states/`` (counts and sums by run day), ``quarantine/`` and ``refused/``.
    Each is written under the number of the call, the marks last, so a call that was
    stopped is done again in full and adds nothing twice.
    """

    def __init__(self, spark: SparkSession, work_dir: str, results: AppendOnlyResults, window_seconds: int = 60):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.results = results
        self.window_seconds = window_seconds

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def _marks(self) -> tuple[DataFrame, int]:
        """The newest marks, and the number of the call that comes next."""
        marks = read_batches(self.spark, self.path("marks"), MARKS_DDL)
        last = None if marks is None else marks.agg(F.max("batch_id")).first()[0]
        if last is None:
            return self.spark.createDataFrame([], MARKS_DDL), 0
        return marks.where(F.col("batch_id") == last), int(last) + 1

    def _arrivals(self, messages: DataFrame, marks: DataFrame) -> DataFrame:
        """New messages, decoded, each once, with the day they arrived on."""
        known = marks.select(*_PLACE, "last_offset", "latest")
        new = messages.join(known, _PLACE, "left").where("last_offset IS NULL OR offset > last_offset")
        decoded = decode_messages(new).withColumn("message", F.lit(True))
        # A payload that is the literal null gives no reading, but its time counts like any other.
        silent = new.where(is_null_literal(F.col("value"))).select(*POSITION, "timestamp")
        rows = decoded.unionByName(silent, allowMissingColumns=True).distinct()
        timed = with_earlier_max(rows, _PLACE, "offset", "timestamp").join(known.drop("last_offset"), _PLACE, "left")
        seen = F.greatest("timestamp", "earlier_max", "latest")
        return timed.withColumn("seen", seen).withColumn("run_day", utc_day(F.col("seen")))

    def run(self, messages: DataFrame) -> DataFrame:
        """Run every day that has arrived since the last call; returns the rows appended.

        Columns: run_day, window_start, city, reading_count, average_temperature, id.
        """
        marks, number = self._marks()
        arrivals = cut_lineage(self._arrivals(messages, marks))
        if arrivals.isEmpty():
            return self.spark.createDataFrame([], ROWS_DDL)
        rejected = arrivals.where(F.col("message") & F.col("reason").isNotNull())
        write_batch(rejected.select(*POSITION, "timestamp", "value", "reason"), self.path("quarantine"), number)
        accepted = arrivals.where(F.col("message") & F.col("reason").isNull())
        write_batch(batch_states(accepted, self.window_seconds, ["run_day"]), self.path("states"), number)

        appended, refused = self.results.append(self._means(number), tag=f"days-{number}")
        write_batch(refused, self.path("refused"), number)
        print_rows(appended.select("run_day", "window_start", "city", "average_temperature", "id"))
        reached = arrivals.groupBy(*_PLACE).agg(F.max("offset").alias("last_offset"), F.max("seen").alias("latest"))
        both = reached.unionByName(marks.drop("batch_id")).groupBy(*_PLACE)
        write_batch(both.agg(F.max("last_offset").alias("last_offset"), F.max("latest").alias("latest")), self.path("marks"), number)
        return appended.select("run_day", "window_start", "city", "reading_count", "average_temperature", "id")

    def _means(self, number: int) -> DataFrame:
        """For each run day of this call, the means of the windows it touched, in the order of the days."""
        states = read_batches(self.spark, self.path("states"), STATES_DDL)
        if states is None:
            return self.spark.createDataFrame([], ROWS_DDL).drop("id")
        states = states.where(F.col("batch_id") <= number).withColumn("new", F.col("batch_id") == number)
        # A window and city have one state for each day that brought readings for it.
        so_far = Window.partitionBy("window_start", "city").orderBy("batch_id", "run_day")
        so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
        count, total = F.sum("count").over(so_far), F.sum("sum").over(so_far)
        means = states.select(
            "run_day", "window_start", "city", "new", count.alias("reading_count"), (total / count).alias("average_temperature")
        )
        return means.where("new").drop("new").orderBy("run_day")
