"""Micro-batch sinks: idempotent batch folders, console, JDBC and fan-out.

A micro-batch replayed after a failure carries the same batch id and
the same input, so writing each batch to its own ``batch_id=N`` folder in
overwrite mode makes the write idempotent. Readers see the folders as one
table with a ``batch_id`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

Sink = Callable[[DataFrame, int], None]


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``table/batch_id=N``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """All batch folders of ``table`` as one DataFrame (with ``batch_id``); None if none exist."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    try:
        return reader.parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _print_rows(rows: Iterator[Row]) -> None:
    for row in rows:
        print(row[0], flush=True)


def print_rows(df: DataFrame) -> None:
    """Print every row as JSON, each on the executor that holds it."""
    df.select(F.to_json(F.struct("*"))).foreachPartition(_print_rows)


def console_sink(title: str = "batch") -> Sink:
    """Print all rows of each micro-batch; the rows appear in the executors' output."""

    def show(df: DataFrame, batch_id: int) -> None:
        print(f"-------- {title} {batch_id} --------")
        print_rows(df)

    return show


def jdbc_append_sink(
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    connections: int | None = None,
) -> Sink:
    """Insert each micro-batch into a JDBC table in batches of ``batch_size`` rows.

    Rows are only appended, never updated. A failed insert fails the task;
    Spark retries the task (``spark.task.maxFailures``) and then fails the
    micro-batch, which the checkpoint replays on restart. ``connections``
    caps the concurrent connections by coalescing the batch.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))

    def append(df: DataFrame, batch_id: int) -> None:
        out = df.coalesce(connections) if connections else df
        out.write.mode("append").jdbc(url, table, properties=props)

    return append


def fan_out(*sinks: Sink) -> Sink:
    """Send each micro-batch to every sink, computing it once (cached for the fan-out)."""

    def send(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for sink in sinks:
                sink(df, batch_id)
        finally:
            df.unpersist()

    return send
