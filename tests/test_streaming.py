import datetime as dt
import json
import os

from streamfold.schemas import ENVELOPE, USER_FIELDS
from streamfold.sources.results_table import AppendOnlyResults
from streamfold.sources.topics import stream_topic
from streamfold.streaming.weather import WeatherWindowJob, decode_messages

UTC = dt.timezone.utc


def ts(m, s):
    return dt.datetime(2024, 1, 1, 0, m, s, tzinfo=UTC)


def reading(city, temp):
    return json.dumps({"city": city, "temperature": temp}).encode()


def land(spark, rows, folder):
    data = [(None, bytearray(v) if v is not None else None, t, p, o, when) for v, t, p, o, when in rows]
    spark.createDataFrame(data, ENVELOPE).write.mode("overwrite").parquet(folder)


# Made-up weather messages: (payload, topic, partition, offset, time).
BATCH_1 = [
    (reading("A", 10.0), "weather", 0, 0, ts(0, 0)),
    (reading("A", 20.0), "weather", 0, 1, ts(0, 59)),
    (reading("a", 5.0), "weather", 1, 0, ts(0, 30)),
    (b"oops", "weather", 1, 1, ts(0, 31)),
]
BATCH_2 = [
    (reading("A", 40.0), "weather", 0, 2, ts(1, 0)),
    (reading("B", 7.0), "weather", 0, 3, ts(3, 10)),
    (reading("A", 60.0), "weather", 1, 2, ts(0, 45)),  # late: belongs to minute 00:00
    (reading("A", 60.0), "weather", 1, 2, ts(0, 45)),  # landed twice
    (reading("x" * 256, 1.0), "weather", 1, 3, ts(0, 1)),
]


def _expected(rows):
    return {(r.window_start.strftime("%H:%M"), r.city): (r.reading_count, r.average_temperature) for r in rows}


def test_weather_job_batches_restart_and_finalize(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    job = WeatherWindowJob(spark, os.path.join(scratch_dir, "job"), keep_readings=True)
    land(spark, BATCH_1, f"{landing}/b1")
    assert job.run(stream_topic(spark, landing)) == [0]
    land(spark, BATCH_2, f"{landing}/b2")
    assert job.run(stream_topic(spark, landing)) == [1]
    merged = job.merged()
    assert _expected(merged.collect()) == {
        ("00:00", "A"): (3, 30.0),
        ("00:00", "a"): (1, 5.0),
        ("00:01", "A"): (1, 40.0),
        ("00:03", "B"): (1, 7.0),
        ("00:00", "x" * 256): (1, 1.0),
    }
    batches = {(r.window_start.strftime("%H:%M"), r.city): r.batches for r in merged.collect()}
    assert batches[("00:00", "A")] == 2
    assert [r.reason for r in job.quarantine().collect()] == ["not_json"]
    assert job.readings().count() == 7

    # Replaying a batch (same id, same input) rewrites rather than adds.
    batch = spark.createDataFrame(
        [(None, bytearray(v), t, p, o, w) for v, t, p, o, w in BATCH_2], ENVELOPE
    )
    job.process_batch(decode_messages(batch), 1)
    assert _expected(job.merged().collect()) == _expected(merged.collect())

    stored = spark.createDataFrame([(7, "Old", 1.5)], "id bigint, city string, average_temperature double")
    stored_dir = os.path.join(scratch_dir, "stored")
    stored.write.parquet(stored_dir)
    table = AppendOnlyResults(spark, [stored_dir], os.path.join(scratch_dir, "results"))
    written = job.finalize(table)
    rows = written.collect()
    assert len(rows) == 4 and all(r.id > 7 for r in rows)
    assert len({r.id for r in rows}) == 4
    assert job.finalize(table).count() == 0  # nothing new to finalize
    assert table.read().count() == 5
    refused = spark.read.parquet(os.path.join(scratch_dir, "job", "refused"))
    assert [tuple(r.violations) for r in refused.collect()] == [("long_city",)]


def user(id_, email, phone="1"):
    return json.dumps({"id": id_, "email": email, "phone": phone}).encode()


def test_wall_clock_windows_flush_after_input_stops(spark, scratch_dir):
    from streamfold.streaming.live import drain_then_flush, processing_time_means
    from streamfold.streaming.runner import start_continuous
    from streamfold.streaming.sinks import read_batches, write_batch

    landing = os.path.join(scratch_dir, "landing")
    # Made-up readings; one is landed twice and one is not JSON.
    land(
        spark,
        [
            (reading("A", 10.0), "weather", 0, 0, ts(0, 0)),
            (reading("A", 20.0), "weather", 0, 1, ts(0, 1)),
            (reading("A", 20.0), "weather", 0, 1, ts(0, 1)),
            (reading("B", 5.0), "weather", 1, 0, ts(0, 2)),
            (b"oops", "weather", 1, 1, ts(0, 3)),
        ],
        f"{landing}/b1",
    )
    means = processing_time_means(spark, stream_topic(spark, landing), window="2 seconds")
    out = os.path.join(scratch_dir, "means")
    query = start_continuous(
        means, lambda df, batch_id: write_batch(df, out, batch_id), os.path.join(scratch_dir, "ck"), "500 milliseconds"
    )
    drain_then_flush(query, flush_seconds=6)
    rows = read_batches(spark, out).collect()
    totals = {}
    for r in rows:
        n, s = totals.get(r.city, (0, 0.0))
        totals[r.city] = (n + r.reading_count, s + r.average_temperature * r.reading_count)
    assert totals == {"A": (2, 30.0), "B": (1, 5.0)}


def test_results_table_by_name_and_a_stop_inside_an_append(spark, scratch_dir, monkeypatch):
    landing = os.path.join(scratch_dir, "landing")
    job = WeatherWindowJob(spark, os.path.join(scratch_dir, "job"))
    table = AppendOnlyResults(spark, [], os.path.join(scratch_dir, "results"))
    name = table.create_table("named_results_test.weather")
    assert spark.table(name).count() == 0
    land(spark, BATCH_1[:1], f"{landing}/b1")
    job.run(stream_topic(spark, landing))
    with monkeypatch.context() as patch:
        patch.setattr(table, "append", lambda rows, tag: 1 / 0)  # the stop comes after the append was planned
        try:
            job.finalize(table)
        except ZeroDivisionError:
            pass
    # Made-up readings: a new city, and the first message landed again.
    land(spark, [BATCH_1[0], (reading("B", 7.0), "weather", 0, 3, ts(3, 10))], f"{landing}/b2")
    job.run(stream_topic(spark, landing))
    written = job.finalize(table)
    assert sorted((r.city, r.reading_count) for r in written.collect()) == [("A", 1), ("B", 1)]
    stored = spark.table(name).collect()
    assert sorted((r.id, r.city, r.average_temperature) for r in stored) == [(1, "A", 10.0), (2, "B", 7.0)]
    assert job.finalize(table).count() == 0
