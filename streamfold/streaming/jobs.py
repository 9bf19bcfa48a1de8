"""The streaming jobs as queries over landed tables: each runs and returns its output.

Each function runs a job over the tables in ``data_dir`` with its state in
a fresh folder under the shared checkpoint folder, and returns what the
job wrote, read back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.tables import (
    RESPONSES,
    RESULTS_TABLE,
    USERS_TABLE,
    USERS_TOPIC,
    WEATHER_TOPIC,
    read_table,
    table_path,
)
from ..schemas import POSITION, READING_FIELDS, USER_FIELDS
from ..session import new_run_dir
from ..sources.results_table import AppendOnlyResults
from ..sources.topics import landed_table_glob, publish_to_folder, read_topic, stream_topic
from ..functions.payloads import encode_json
from .daily import DailyWeatherRuns
from .ingest import USERS_TOPIC_NAME, UserIngestJob, stream_responses
from .live import drain_then_flush, processing_time_means, watermarked_means
from .progress import TopicReader
from .runner import start_continuous, start_writer
from .sinks import read_batches, write_batch
from .users import UserStoreJob
from .weather import WeatherWindowJob

#: Catalog names of the users table and of the results table.
USERS_TABLE_NAME = "spark_streams.users"
RESULTS_TABLE_NAME = "spark_streams.weather"
#: Topic partitions that a rebuild spreads the users over.
REBUILD_PARTITIONS = 16


def results_table(spark: SparkSession, data_dir: str, work_dir: str) -> AppendOnlyResults:
    """The stored results table of ``data_dir`` with appends kept under ``work_dir``."""
    table = AppendOnlyResults(spark, [table_path(data_dir, RESULTS_TABLE)], f"{work_dir}/results")
    table.create_table(RESULTS_TABLE_NAME)
    return table


def _weather_run(spark: SparkSession, data_dir: str, job_name: str, **job_args) -> WeatherWindowJob:
    job = WeatherWindowJob(spark, new_run_dir(spark, job_name), **job_args)
    job.run(stream_topic(spark, landed_table_glob(data_dir, WEATHER_TOPIC)))
    return job


def weather_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather topic into per-minute means appended to the results table."""
    job = _weather_run(spark, data_dir, "weather_window_stream", print_results=True)
    return job.finalize(results_table(spark, data_dir, job.work_dir))


def weather_results_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole results table after the weather job appended this run's means."""
    job = _weather_run(spark, data_dir, "weather_results_append")
    table = results_table(spark, data_dir, job.work_dir)
    job.finalize(table)
    return spark.table(RESULTS_TABLE_NAME)


def readings_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings landed by the weather job, partitioned by day, one row per message."""
    job = _weather_run(spark, data_dir, "readings_to_table", keep_readings=True)
    return job.readings().select(*POSITION, "timestamp", "day", "city", "temperature")


def console_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch window means, printed and stored from one computation of each batch."""
    job = _weather_run(spark, data_dir, "console_fanout", print_batches=True)
    states = job.partial_states()
    return states.select(
        "batch_id",
        "window_start",
        "window_end",
        "city",
        F.col("count").alias("reading_count"),
        (F.col("sum") / F.col("count")).alias("average_temperature"),
    )


def weather_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather job run day by day as messages arrived; late readings restate their windows."""
    work = new_run_dir(spark, "weather_daily_runs")
    runs = DailyWeatherRuns(spark, work, results_table(spark, data_dir, work))
    return runs.run(read_topic(spark, table_path(data_dir, WEATHER_TOPIC)))


def weather_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute means corrected by quarantined messages that a newer schema, with two more names, accepts."""
    return _weather_run(spark, data_dir, "weather_quarantine_replay").replay_quarantine(
        [*READING_FIELDS, "humidity", "station"]
    )


# -- users -----------------------------------------------------------------


def _user_store_run(spark: SparkSession, data_dir: str, job_name: str) -> UserStoreJob:
    job = UserStoreJob(
        spark, new_run_dir(spark, job_name), base=read_table(spark, data_dir, USERS_TABLE)
    )
    job.create_table(USERS_TABLE_NAME)
    job.run(stream_topic(spark, landed_table_glob(data_dir, USERS_TOPIC)))
    return job


def user_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the users topic into the keyed users table (on top of user_profiles), and read it by name."""
    return spark.table(_user_store_run(spark, data_dir, "user_store_stream").name)


def user_messages_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted user messages landed with position and day; refused ones quarantined."""
    job = _user_store_run(spark, data_dir, "user_messages_to_table")
    return job.writes().select(*POSITION, "timestamp", "day", *USER_FIELDS)


def _ingest_run(spark: SparkSession, data_dir: str, work_dir: str) -> UserIngestJob:
    job = UserIngestJob(spark, f"{work_dir}/ingest", f"{work_dir}/users_topic")
    job.run(stream_responses(spark, landed_table_glob(data_dir, RESPONSES)))
    return job


def user_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bounded ingest run: landed responses to published user records."""
    job = _ingest_run(spark, data_dir, new_run_dir(spark, "user_ingest_run"))
    return job.published().drop("batch_id")


def users_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses to the users topic, then the topic into the users table on user_profiles."""
    work = new_run_dir(spark, "users_end_to_end")
    ingest = _ingest_run(spark, data_dir, work)
    store = UserStoreJob(spark, f"{work}/store", base=read_table(spark, data_dir, USERS_TABLE))
    store.run(stream_topic(spark, ingest.topic_dir))
    return store.table()


def users_topic_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the whole users table to a new topic and rebuild the table from that topic alone.

    Returns the rebuilt rows with the partition and offset of the message that wrote each.
    """
    store = _user_store_run(spark, data_dir, "users_topic_rebuild")
    topic = store.path("rebuild_topic")
    rows = spark.table(store.name).select(encode_json(*USER_FIELDS).alias("value"), F.lit(USERS_TOPIC_NAME).alias("topic"))
    publish_to_folder(rows, topic, partitions=REBUILD_PARTITIONS)
    rebuilt = UserStoreJob(spark, store.path("rebuilt"))
    rebuilt.create_table(f"{USERS_TABLE_NAME}_rebuilt")
    rebuilt.run(stream_topic(spark, topic))
    return rebuilt.table_with_positions()


# -- topics ----------------------------------------------------------------


def topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather topic read as a stream from the earliest offset, each message once."""
    reader = TopicReader(spark, new_run_dir(spark, "topic_read"))
    reader.run(stream_topic(spark, landed_table_glob(data_dir, WEATHER_TOPIC)))
    return reader.messages().select(*POSITION, "key", "value", "timestamp")


# -- continuous modes ------------------------------------------------------


def weather_processing_time_stream(
    spark: SparkSession, data_dir: str, window_seconds: int = 5
) -> DataFrame:
    """Mean per city per wall-clock window, emitted at window end even after input stops.

    Runs until the landed topic is drained and two more windows have
    closed, then stops and returns every emitted row.
    """
    work = new_run_dir(spark, "weather_processing_time_stream")
    source = stream_topic(spark, landed_table_glob(data_dir, WEATHER_TOPIC))
    means = processing_time_means(spark, source, window=f"{window_seconds} seconds")
    out = f"{work}/means"
    query = start_continuous(
        means,
        lambda df, batch_id: write_batch(df, out, batch_id),
        f"{work}/checkpoint",
        interval="1 second",
    )
    drain_then_flush(query, flush_seconds=2 * window_seconds + 2)
    rows = read_batches(spark, out)
    return rows if rows is not None else spark.createDataFrame(
        [], "window_start TIMESTAMP, window_end TIMESTAMP, city STRING, reading_count BIGINT, average_temperature DOUBLE"
    )


def watermarked_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message-time minute means with ten minutes of allowed lateness; returns emitted rows."""
    work = new_run_dir(spark, "watermarked_window_average")
    source = stream_topic(spark, landed_table_glob(data_dir, WEATHER_TOPIC))
    out = f"{work}/means"
    means = watermarked_means(source)
    writer = (
        means.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
    )
    start_writer(writer, means, path=out).awaitTermination()
    return spark.read.parquet(out)


def start_topic_reader(spark: SparkSession, source: str, work_dir: str, interval: str = "1 second") -> StreamingQuery:
    """Start a continuous reader of a landed topic writing each message once to ``work_dir/messages``.

    Every micro-batch lists the landing folder again, so partitions that
    appear after the start are read without a restart.
    """
    stream = stream_topic(spark, source).dropDuplicates(POSITION)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(processingTime=interval)
    )
    return start_writer(writer, stream, path=f"{work_dir}/messages")


def messages_per_partition(messages: DataFrame) -> DataFrame:
    """Distinct messages read per topic partition."""
    return (
        messages.select(*POSITION)
        .distinct()
        .groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def encode_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users table rows as keyless JSON messages, published to a users topic folder.

    Returns the published messages read back: id, key (NULL) and value.
    """
    work = new_run_dir(spark, "encode_user_messages")
    rows = read_table(spark, data_dir, USERS_TABLE)
    messages = rows.select(encode_json(*USER_FIELDS).alias("value"), F.lit(USERS_TOPIC_NAME).alias("topic"))
    publish_to_folder(messages, f"{work}/users_topic")
    sent = spark.read.parquet(f"{work}/users_topic")
    return sent.select(F.get_json_object(F.col("value").cast("string"), "$.id").alias("id"), "key", "value")
