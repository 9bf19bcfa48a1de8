"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BatchFn = Callable[[DataFrame, int], None]

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SPARK_DEFAULT = "200"


@contextmanager
def _shuffle_partitions(stream: DataFrame, partitions: int | None) -> Iterator[None]:
    """Start a query with its own shuffle and state partition count.

    A streaming query takes a copy of the session configuration when it
    starts, and the number of state partitions of its stateful operators
    is then fixed in the checkpoint. The session value is restored at
    once, so the choice does not leak into other work.
    """
    session = stream.sparkSession
    before = session.conf.get(_SHUFFLE_PARTITIONS)
    if partitions is None:
        chosen = before != _SPARK_DEFAULT or session.sparkContext.getConf().contains(_SHUFFLE_PARTITIONS)
        partitions = int(before) if chosen else session.sparkContext.defaultParallelism
    session.conf.set(_SHUFFLE_PARTITIONS, str(partitions))
    try:
        yield
    finally:
        session.conf.set(_SHUFFLE_PARTITIONS, before)


def start_writer(writer: DataStreamWriter, stream: DataFrame, partitions: int | None = None, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` (built on ``stream``) with ``partitions`` shuffle and state partitions.

    Without ``partitions`` the session's own setting counts. Where nobody has
    changed Spark's default, the cluster's default parallelism (its total task
    slots) sizes per-batch shuffles and state stores instead.
    """
    with _shuffle_partitions(stream, partitions):
        return writer.start(path) if path else writer.start()


def run_until_drained(
    stream: DataFrame,
    process_batch: BatchFn,
    checkpoint: str,
    name: str | None = None,
    partitions: int | None = None,
) -> list[int]:
    """Process everything available now, then stop; returns the batch ids run.

    The trigger plans one or more micro-batches over the data present at
    the start (respecting rate limits such as ``maxFilesPerTrigger``).
    A failure in any batch raises here, so the caller's run fails.
    """
    done: list[int] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id)
        done.append(int(batch_id))

    writer = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = start_writer(writer, stream, partitions)
    query.awaitTermination()
    return sorted(set(done))


def start_continuous(
    stream: DataFrame,
    process_batch: BatchFn,
    checkpoint: str,
    interval: str = "1 second",
    name: str | None = None,
    output_mode: str = "append",
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that runs a micro-batch every ``interval`` until stopped."""
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
    )
    if name:
        writer = writer.queryName(name)
    return start_writer(writer, stream, partitions)
