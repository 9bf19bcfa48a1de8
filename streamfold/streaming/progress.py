"""What has been read of a topic, as ranges of offsets.

A landing folder may deliver a message again: files are landed twice, or old ones
among new ones. The record of what was read tells such copies from new messages. It
holds one row per longest run of consecutive offsets, so it grows with the holes in a
topic and not with its messages, and nothing has to be remembered per message.

The record is written anew with every micro-batch, under the batch's id. A batch that is
replayed after a stop reads the record of the batch before it and decides the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordering import DEFAULT_RANGE
from ..schemas import POSITION
from .runner import run_until_drained
from .sinks import read_batches, write_batch

RECORD_DDL = (
    "topic STRING, partition INT, first_offset BIGINT, last_offset BIGINT, skipped BIGINT, batch_id BIGINT"
)
RECORD_COLUMNS = ["topic", "partition", "first_offset", "last_offset", "skipped"]
_PLACE = ["topic", "partition"]


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that overlap or follow each other without a hole, as one; their ``skipped`` counts add up."""
    before = Window.partitionBy(*_PLACE).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    runs = ranges.withColumn("_apart", apart).withColumn("_run", F.sum("_apart").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.groupBy(*_PLACE, "_run")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("skipped").alias("skipped"),
        )
        .select(*RECORD_COLUMNS)
    )


class ReadProgress:
    """The record of one reader, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str, range_size: int = DEFAULT_RANGE):
        self.spark = spark
        self.path = path
        self.range_size = range_size

    def ranges(self, before_batch: int | None = None) -> DataFrame:
        """The record after the last batch, or after the last one before ``before_batch``."""
        record = read_batches(self.spark, self.path, RECORD_DDL)
        last = None
        if record is not None:
            if before_batch is not None:
                record = record.where(F.col("batch_id") < before_batch)
            last = record.agg(F.max("batch_id")).first()[0]
        if last is None:
            return self.spark.createDataFrame([], RECORD_DDL).select(*RECORD_COLUMNS)
        return record.where(F.col("batch_id") == last).select(*RECORD_COLUMNS)

    def mark(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """``batch`` with ``fresh``: true for one row of each message that no earlier batch passed on.

        Rows are compared with the record within fixed ranges of offsets, so a large
        topic partition is spread over many tasks.
        """
        size = self.range_size
        known = self.ranges(before_batch=batch_id)
        cut = F.sequence(F.expr(f"first_offset div {size}"), F.expr(f"last_offset div {size}"))
        marks = known.withColumn("_range", F.explode(cut)).select(
            *_PLACE,
            F.greatest("first_offset", F.col("_range") * size).alias("offset"),
            "_range",
            F.col("last_offset").alias("_until"),
        )
        rows = batch.withColumn("_range", F.expr(f"offset div {size}"))
        along = Window.partitionBy(*_PLACE, "_range").orderBy("offset", F.desc("_until"))
        read_to = F.max("_until").over(along.rowsBetween(Window.unboundedPreceding, 0))
        copy = (F.lag("offset").over(along) == F.col("offset")) & F.lag("_until").over(along).isNull()
        return (
            rows.unionByName(marks, allowMissingColumns=True)
            .withColumn("_read", F.coalesce(read_to >= F.col("offset"), F.lit(False)))
            .withColumn("fresh", ~F.col("_read") & ~F.coalesce(copy, F.lit(False)))
            .where(F.col("_until").isNull())
            .select(*batch.columns, "fresh")
        )

    def note(self, marked: DataFrame, batch_id: int) -> None:
        """Add the rows that :meth:`mark` returned for a batch to the record."""
        positions = marked.groupBy(*POSITION).agg(F.count_if(~F.col("fresh")).alias("skipped"))
        ranged = positions.withColumn("_range", F.expr(f"offset div {self.range_size}"))
        within = Window.partitionBy(*_PLACE, "_range").orderBy("offset")
        runs = (
            ranged.withColumn("_run", F.col("offset") - F.row_number().over(within))
            .groupBy(*_PLACE, "_range", "_run")
            .agg(
                F.min("offset").alias("first_offset"),
                F.max("offset").alias("last_offset"),
                F.sum("skipped").alias("skipped"),
            )
        )
        known = self.ranges(before_batch=batch_id)
        write_batch(merge_ranges(known.unionByName(runs.select(*RECORD_COLUMNS))), self.path, batch_id)


class TopicReader:
    """Passes each message of a topic on once, whatever is delivered again; state under ``work_dir``.

    Layout: ``checkpoint/``, ``messages/`` (what was passed on, by batch) and
    ``progress/`` (the ranges read). A stop at any point neither loses nor repeats
    a message: a batch's messages and its record are written under its id, and both
    are written anew when the batch is replayed.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.progress = ReadProgress(spark, f"{self.work_dir}/progress")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        marked = self.progress.mark(batch, batch_id).persist()
        try:
            write_batch(marked.where("fresh").drop("fresh"), f"{self.work_dir}/messages", batch_id)
            self.progress.note(marked, batch_id)
        finally:
            marked.unpersist()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def run(self, stream: DataFrame) -> list[int]:
        """Drain the stream's available input; returns the batch ids processed."""
        return run_until_drained(stream, self.process_batch, f"{self.work_dir}/checkpoint")

    def messages(self) -> DataFrame:
        """Every message passed on so far."""
        return self.spark.read.parquet(f"{self.work_dir}/messages").drop("batch_id")
