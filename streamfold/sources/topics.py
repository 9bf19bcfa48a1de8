"""Topics as DataFrames, in the broker's message envelope.

A topic is either a live Kafka topic (needs the Kafka connector on the
classpath) or a landing folder of Parquet files holding the envelope
columns ``key, value, topic, partition, offset, timestamp``. Both read the
same way, as a batch or as an unbounded stream from the earliest offset,
and both write keyless messages.

The file stream source lists the landing folder on every micro-batch, so
files of topic partitions created after the reader started are picked up
without a restart, and its offsets (the files of each batch) are stored
in the query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators.serial import numbered
from ..schemas import ENVELOPE
from ..session import cut_lineage


def landed_table_glob(folder: str, name: str) -> str:
    """Path matching the landed table ``name`` in ``folder``, file or folder alike.

    A single landed Parquet file cannot be a stream source by its own path
    (the file source wants a directory); a glob naming it can.
    """
    return f"{folder}/{name}.parque[t]"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed topic with the fixed envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(path)


def stream_topic(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Unbounded read of a landed topic from the earliest file.

    Files are found in any subfolder, so files of new topic partitions
    (``<path>/<partition>/...``) are read as they land.
    """
    reader = (
        spark.readStream.schema(ENVELOPE)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_options(servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options of the Kafka source: one topic from the earliest offset.

    New partitions are discovered on every micro-batch.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    opts.update(extra)
    return opts


def stream_kafka(spark: SparkSession, servers: str, topic: str, **extra: str) -> DataFrame:
    """Unbounded read of a Kafka topic in the envelope columns."""
    raw = spark.readStream.format("kafka").options(**kafka_options(servers, topic, **extra)).load()
    return raw.select(*[F.col(f.name) for f in ENVELOPE.fields])


def _next_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Per topic partition of a landing folder, one more than its last offset."""
    try:
        landed = spark.read.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "partition INT, _next BIGINT")
    return landed.groupBy("partition").agg((F.max("offset") + 1).alias("_next"))


def publish_to_folder(messages: DataFrame, path: str, batch_label: str | None = None, partitions: int = 1) -> None:
    """Append keyless messages to a landing folder.

    ``messages`` needs ``value`` and ``topic`` and may carry the other envelope
    columns. As a broker would, this spreads messages without a position over
    ``partitions`` topic partitions, gives them the next offsets there, without
    gaps, and the present time. One job at a time may publish to a folder. A
    failed write raises, so the caller's run fails, and leaves nothing behind.
    """
    cols = {f.name: f for f in ENVELOPE.fields}
    filled = messages
    if "offset" not in messages.columns:
        # At most one row for each topic partition.
        taken = cut_lineage(_next_offsets(messages.sparkSession, path))
        lanes = numbered(messages, partitions).withColumnRenamed("_lane", "partition")
        offset = F.col("_number") + F.coalesce("_next", F.lit(0))
        filled = lanes.join(F.broadcast(taken), "partition", "left").withColumn("offset", offset)
    if "timestamp" not in messages.columns:
        filled = filled.withColumn("timestamp", F.current_timestamp())
    for name, field in cols.items():
        if name not in filled.columns:
            filled = filled.withColumn(name, F.lit(None).cast(field.dataType))
    filled = filled.withColumn("key", F.lit(None).cast("binary"))
    writer = filled.select(*cols).write.mode("append")
    target = path if batch_label is None else f"{path}/{batch_label}"
    writer.parquet(target)


def publish_to_kafka(
    messages: DataFrame, servers: str, topic: str, max_block_ms: int = 5000
) -> None:
    """Send keyless messages to a Kafka topic; a failed send fails the write."""
    (
        messages.select(F.lit(None).cast("binary").alias("key"), F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.max.block.ms", str(max_block_ms))
        .option("topic", topic)
        .save()
    )
