"""Queries that follow users and readings over time, against plain Python over all rows."""

import datetime as dt
import os
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from streamfold.plans import users, weather
from streamfold.plans.tables import USERS_TABLE, USERS_TOPIC, WEATHER_TOPIC, read_table
from streamfold.schemas import ENVELOPE, USER_FIELDS, USER_VALUE_FIELDS
from streamfold.sources.results_table import AppendOnlyResults
from streamfold.streaming import jobs
from streamfold.streaming.daily import DailyWeatherRuns
from streamfold.streaming.weather import WeatherWindowJob

from . import models
from .conftest import sf_dir

SF = "sf0.001"
MINUTE = dt.timedelta(minutes=1)


def _messages(spark, name):
    """Every message of a topic once, in the order of its positions."""
    rows = {(r.topic, r.partition, r.offset): r for r in read_table(spark, sf_dir(SF), name).collect()}
    return [rows[k] for k in sorted(rows)]


def _readings(spark):
    """Accepted readings: message, city, temperature."""
    found = [(m, models.strict_reading(None if m.value is None else bytes(m.value))) for m in _messages(spark, WEATHER_TOPIC)]
    return [(m, r[0], r[1]) for m, r in found if r is not None and r[2] is None]


def _window(when):
    return when.replace(second=0, microsecond=0)


def _means(groups):
    return {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in groups.items()}


@pytest.fixture(scope="module")
def versions(spark):
    rows = users.user_history_table(spark, sf_dir(SF)).collect()
    return sorted(rows, key=lambda r: (r.id, r.version))


def test_history_holds_every_change(spark, versions):
    expected = []
    stored = {r.id: tuple(r)[1:] for r in read_table(spark, sf_dir(SF), USERS_TABLE).collect()}
    sent = defaultdict(dict)
    for m in sorted(_messages(spark, USERS_TOPIC), key=lambda m: (m.timestamp, m.partition, m.offset)):
        record, reason = models.user_record(None if m.value is None else bytes(m.value))
        if reason is None:
            sent[record["id"]][m.timestamp] = tuple(record[f] for f in USER_VALUE_FIELDS)
    for id_ in sorted({*stored, *sent}):
        own = [(None, stored[id_])] if id_ in stored else []
        for when, row in sorted(sent[id_].items()):
            if not own or own[-1][1] != row:
                own.append((when, row))
        ends = [when for when, _ in own[1:]] + [None]
        expected += [(id_, k + 1, w, end, end is None, *row) for k, ((w, row), end) in enumerate(zip(own, ends))]
    assert [tuple(r) for r in versions] == expected


def test_history_gives_the_table_of_any_time(spark, versions):
    def table(rows):
        return sorted((tuple(r[f] for f in USER_FIELDS) for r in rows), key=str)

    assert table(v for v in versions if v.is_current) == table(users.user_store_final(spark, sf_dir(SF)).collect())
    at = dt.datetime.fromisoformat(users.SNAPSHOT_AS_OF)
    then = [v for v in versions if (v.valid_from is None or v.valid_from <= at) and (v.valid_to is None or v.valid_to > at)]
    assert table(then) == table(users.user_snapshot_as_of(spark, sf_dir(SF)).collect())


def test_history_of_an_id_written_many_times(spark):
    # Made-up writes: one id, several times a minute, with repeats and equal times.
    start = dt.datetime(2024, 1, 1)
    rows = [("u", start + dt.timedelta(seconds=20 * (k // 2)), 0, k, str(k // 6 if k % 5 else None)) for k in range(120)]
    blank = [f"cast(null as string) {f}" for f in USER_VALUE_FIELDS[1:]]
    sent = spark.createDataFrame(rows, "id string, timestamp timestamp, partition int, offset long, first_name string")
    none = read_table(spark, sf_dir(SF), USERS_TABLE).limit(0)
    found = users.user_versions(none, sent.selectExpr("*", *blank)).orderBy("version").collect()
    expected = []
    for _, when, _, k, name in rows[1::2]:
        if not expected or expected[-1][1] != name:
            expected.append((when, name))
    assert [(r.valid_from, r.first_name) for r in found] == expected
    assert [r.valid_to for r in found] == [w for w, _ in expected[1:]] + [None]


def test_local_weather_is_the_newest_of_the_users_city(spark):
    groups = defaultdict(list)
    for m, city, temperature in _readings(spark):
        groups[city, _window(m.timestamp)].append(temperature)
    newest = {city: window for city, window in sorted(groups)}
    means = _means(groups)
    rows = users.users_local_weather(spark, sf_dir(SF)).collect()
    addresses = {r.id: r.address for r in users.user_store_final(spark, sf_dir(SF)).collect()}
    assert {r.id for r in rows} == set(addresses) and len(rows) == len(addresses)
    for r in rows:
        parts = (addresses[r.id] or "").split(", ")
        city = parts[2] if len(parts) == 5 else None
        window = newest.get(city)
        assert (r.city, r.window_start) == (city, window)
        assert (r.reading_count, r.average_temperature) == means.get((city, window), (None, None))
    assert any(r.window_start for r in rows)


def test_clean_averages_leave_out_resends_and_defaults(spark):
    last, expected = {}, defaultdict(lambda: [0, 0, 0, []])
    for m, city, temperature in sorted(_readings(spark), key=lambda r: (r[0].timestamp, r[0].offset)):
        value = bytes(m.value)
        row = expected[_window(m.timestamp), unicodedata.normalize("NFC", city.strip()).casefold()]
        before = last.get((m.topic, m.partition, value))
        last[m.topic, m.partition, value] = m.timestamp
        if before is not None and m.timestamp - before <= dt.timedelta(seconds=10):
            row[1] += 1
        elif models.temperature_defaulted(value):
            row[2] += 1
        else:
            row[0] += 1
            row[3].append(temperature)
    found = weather.clean_city_averages(spark, sf_dir(SF)).collect()
    assert len(found) == len(expected) and sum(r.resent for r in found) > 0
    for r in found:
        n, resent, defaulted, values = expected[r.window_start, r.city_key]
        assert (r.readings, r.resent, r.defaulted) == (n, resent, defaulted)
        assert r.average_temperature == (pytest.approx(sum(values) / n) if n else None)


def test_resends_are_found_up_to_ten_seconds_back(spark):
    # Made-up readings with the same bytes, seconds apart: 0, 10, 20.5, 20.5 and 31.
    start = dt.datetime(2024, 1, 1)
    seconds = [0, 10, 20.5, 20.5, 31]
    rows = [(None, b'{"city": "A ", "temperature": 1}', "w", 0, k, start + dt.timedelta(seconds=s)) for k, s in enumerate(seconds)]
    found = weather.clean_averages(spark.createDataFrame([(k, bytearray(v), *r) for k, v, *r in rows], ENVELOPE)).collect()
    assert [(r.city_key, r.readings, r.resent, r.average_temperature) for r in found] == [("a", 3, 2, 1.0)]


def _runs_expected(spark):
    latest, groups, expected = {}, defaultdict(list), {}
    readings = {(m.topic, m.partition, m.offset): (c, t) for m, c, t in _readings(spark)}
    days = defaultdict(list)
    for m in _messages(spark, WEATHER_TOPIC):
        place = (m.topic, m.partition)
        latest[place] = max(latest.get(place, m.timestamp), m.timestamp)
        if (*place, m.offset) in readings:
            days[latest[place].date()].append((_window(m.timestamp), *readings[*place, m.offset]))
    for day in sorted(days):
        for window, city, temperature in days[day]:
            groups[window, city].append(temperature)
        for window, city, _ in days[day]:
            if len(city) <= 255:
                own = groups[window, city]
                expected[day, window, city] = (len(own), pytest.approx(sum(own) / len(own)))
    return expected


def test_daily_runs_restate_windows_with_late_readings(spark, scratch_dir):
    expected = _runs_expected(spark)
    messages = read_table(spark, sf_dir(SF), WEATHER_TOPIC)
    table = AppendOnlyResults(spark, [os.path.join(sf_dir(SF), "weather_averages.parquet")], os.path.join(scratch_dir, "results"))
    before = table.read()
    stored, top = before.count(), before.agg(F.max("id")).first()[0]
    runs = DailyWeatherRuns(spark, os.path.join(scratch_dir, "runs"), table)
    # A first call with the lower half of each partition's offsets, then the rest, gives what one call does.
    half = messages.agg(F.percentile_approx("offset", 0.5)).first()[0]
    lower = runs.run(messages.where(F.col("offset") <= half)).collect()
    rows = lower + runs.run(messages).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r.id):
        last[r.run_day, r.window_start, r.city] = (r.reading_count, r.average_temperature)
    assert set(last) == set(expected)
    whole = {}
    for key in sorted(last):
        whole[key[1:]] = last[key]
    assert whole == {key[1:]: expected[key] for key in sorted(expected)}
    assert len({r.id for r in rows}) == len(rows) and min(r.id for r in rows) > top
    assert runs.run(messages).count() == 0
    assert table.read().count() == stored + len(rows)


def test_one_call_gives_every_days_rows(spark):
    expected = _runs_expected(spark)
    rows = jobs.weather_daily_runs(spark, sf_dir(SF)).collect()
    assert {(r.run_day, r.window_start, r.city): (r.reading_count, r.average_temperature) for r in rows} == expected
    assert len(rows) == len(expected)
    ids = [r.id for r in sorted(rows, key=lambda r: (r.run_day, r.id))]
    assert ids == sorted(ids)


def test_quarantine_is_replayed_once(spark, scratch_dir):
    job = WeatherWindowJob(spark, os.path.join(scratch_dir, "job"))
    from streamfold.sources.topics import landed_table_glob, stream_topic

    job.run(stream_topic(spark, landed_table_glob(sf_dir(SF), WEATHER_TOPIC)))
    known = ["city", "temperature", "humidity", "station"]
    old, new, recovered = defaultdict(list), defaultdict(list), 0
    for m, city, temperature in _readings(spark):
        old[_window(m.timestamp), city].append(temperature)
    accepted = {(m.topic, m.partition, m.offset) for m, _, _ in _readings(spark)}
    names, models.READING_NAMES = models.READING_NAMES, set(known)
    try:
        for m, city, temperature in _readings(spark):
            if (m.topic, m.partition, m.offset) not in accepted:
                new[_window(m.timestamp), city].append(temperature)
                recovered += 1
    finally:
        models.READING_NAMES = names
    rejected = job.quarantine().count()
    rows = job.replay_quarantine(known).collect()
    assert recovered and len(rows) == len(new)
    for r in rows:
        before, gained = old[r.window_start, r.city], new[r.window_start, r.city]
        assert (r.recovered_count, r.old_count, r.reading_count) == (len(gained), len(before), len(before + gained))
        assert r.old_average == (pytest.approx(sum(before) / len(before)) if before else None)
        assert r.average_temperature == pytest.approx(sum(before + gained) / r.reading_count)
    assert job.quarantine().count() == rejected - recovered
    assert job.quarantine().where("reason IS NULL").count() == 0
    assert job.replay_quarantine(known).count() == 0
    assert job.merged().agg(F.sum("reading_count")).first()[0] == len(accepted) + recovered


def test_users_are_rebuilt_from_a_new_topic(spark):
    rows = jobs.users_topic_rebuild(spark, sf_dir(SF)).collect()
    table = users.user_store_final(spark, sf_dir(SF)).collect()
    assert sorted((tuple(r)[:12] for r in rows), key=str) == sorted(map(tuple, table), key=str)
    offsets = defaultdict(list)
    for r in rows:
        offsets[r.partition].append(r.offset)
    assert all(sorted(found) == list(range(len(found))) for found in offsets.values())
    named = spark.table(f"{jobs.USERS_TABLE_NAME}_rebuilt").collect()
    assert sorted(map(tuple, named), key=str) == sorted(map(tuple, table), key=str)
