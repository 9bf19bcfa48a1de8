import json

import pytest
from pyspark.sql import functions as F

from streamfold.functions import payloads as P
from streamfold.plans import readings, tables

from . import models
from .conftest import sf_dir

# Golden weather payloads: (payload, strict city, strict temperature, strict reason,
# lenient city, lenient temperature). Made up for the test.
READING_CASES = [
    ('{"city":"A","temperature":20}', "A", 20.0, None, "A", 20.0),
    ('{"city":"A"}', "A", 0.0, None, "A", None),
    ('{"city":"A","temperature":null}', "A", 0.0, None, "A", None),
    ('{"city":"A","temperature":""}', "A", 0.0, None, "A", None),
    ('{"city":"A","temperature":"21.5"}', "A", 21.5, None, "A", None),
    ('{"city":"A","temperature":"warm"}', None, None, "bad_temperature", "A", None),
    ('{"city":"A","temperature":true}', None, None, "bad_temperature", "A", None),
    ('{"city":"A","temperature":NaN}', None, None, "not_json", "A", float("nan")),
    ('{"city":7.50,"temperature":1}', "7.50", 1.0, None, "7.50", 1.0),
    ('{"city":1,"temperature":2,"city":1e3}', "1e3", 2.0, None, "1e3", 2.0),
    ('{"city":"7.5","temperature":7.50}', "7.5", 7.5, None, "7.5", 7.5),
    ('{"city":"A","temperature":1,"x":2}', None, None, "unknown_field", "A", 1.0),
    ('{"City":"A","temperature":1}', None, None, "unknown_field", None, 1.0),
    ('{"city":7,"temperature":1}', "7", 1.0, None, "7", 1.0),
    ('{"city":{"a":1},"temperature":1}', None, None, "bad_city", '{"a":1}', 1.0),
    ('{"temperature":1}', None, None, "bad_city", None, 1.0),
    ('{"city":"A","temperature":1,"temperature":2}', "A", 2.0, None, "A", 2.0),
    ('{"city":"A","temperature":1} junk', "A", 1.0, None, "A", 1.0),
    ("{'city':'A','temperature':1}", None, None, "not_json", "A", 1.0),
    ('{"city":"A","temperature":20.0,}', None, None, "not_json", None, None),
    ('[{"city":"A","temperature":1}]', None, None, "not_json", None, None),
    ("oops", None, None, "not_json", None, None),
    ("", None, None, "not_json", None, None),
    ("{}", None, None, "bad_city", None, None),
    ('{"city":"Z\\u00fcrich ","temperature":2.5e+01}', "Zürich ", 25.0, None, "Zürich ", 25.0),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and a != a and b != b:
        return True
    return a == b


def test_reading_golden_cases(spark):
    rows = [(i, bytearray(c[0].encode())) for i, c in enumerate(READING_CASES)]
    df = spark.createDataFrame(rows, "i int, value binary")
    strict = P.with_strict_reading(df, out="s")
    both = P.with_lenient_reading(strict, out="l")
    got = {r["i"]: r for r in both.select("i", "s", "l").collect()}
    for i, (payload, city, temp, reason, lcity, ltemp) in enumerate(READING_CASES):
        s, lenient = got[i]["s"], got[i]["l"]
        assert (s.city, s.temperature, s.reason) == (city, temp, reason), payload
        assert _same(lenient.city, lcity) and _same(lenient.temperature, ltemp), payload
        assert models.strict_reading(payload.encode())[2] == reason, payload


def test_null_payload_and_bad_utf8(spark):
    rows = [(0, None), (1, bytearray(b'{"city": "S\xfc", "temperature": 1}')), (2, bytearray(b" null "))]
    df = spark.createDataFrame(rows, "i int, value binary")
    out = P.with_strict_reading(df, out="s").select(
        "i", "s.reason", P.is_null_literal(F.col("value")).alias("nl")
    )
    got = {r["i"]: (r["reason"], r["nl"]) for r in out.collect()}
    assert got[0][0] == "null_value"
    assert got[1][0] == "not_utf8"
    assert got[2][1] is True


def test_strict_decode_matches_model_on_topic(spark):
    data = sf_dir("sf0.01")
    messages = tables.read_table(spark, data, tables.WEATHER_TOPIC)
    decoded = readings.decode_strict(messages)
    got = {
        (r["partition"], r["offset"]): (r["city"], r["temperature"], r["reason"])
        for r in decoded.collect()
    }
    expected = {}
    for r in messages.select("partition", "offset", "value").collect():
        value = None if r["value"] is None else bytes(r["value"])
        out = models.strict_reading(value)
        if out is not None:
            expected[(r["partition"], r["offset"])] = out
    assert set(got) == set(expected)
    bad = [k for k in expected if got[k] != expected[k]]
    assert not bad, [(k, got[k], expected[k]) for k in bad[:5]]


def test_user_decode_matches_model_on_topic(spark):
    data = sf_dir("sf0.01")
    messages = tables.read_table(spark, data, tables.USERS_TOPIC)
    decoded = P.with_user_record(messages, out="u").select("partition", "offset", "u.*").distinct()
    got = {(r["partition"], r["offset"]): r.asDict() for r in decoded.collect()}
    for r in messages.select("partition", "offset", "value").collect():
        value = None if r["value"] is None else bytes(r["value"])
        record, reason = models.user_record(value)
        row = got[(r["partition"], r["offset"])]
        assert row["reason"] == reason, (value, row)
        assert {k: row[k] for k in models.USER_FIELDS} == record, value


def test_encode_then_decode_round_trip(spark):
    # Made-up user rows, with NULLs, quotes and non-ASCII text.
    rows = [
        ("u1", "Zoë", None, "f", "1, A St, B, None, C", "40210", None, "z", "d", "r", None, "p"),
        ("u2", 'q"uote', "x\\y", None, None, None, "e@x", None, None, None, "555", None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in models.USER_FIELDS))
    encoded = df.select("id", P.encode_json(*models.USER_FIELDS).alias("value"))
    for r in encoded.collect():
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        assert list(obj) == models.USER_FIELDS
    back = P.with_user_record(encoded, out="u").select("u.*").drop("reason")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


@pytest.mark.parametrize(
    "payload,reason",
    [
        (None, "null_value"),
        (b'{"id": "a", "x": 1}', None),
        (b'{"first_name": "a"}', "no_id"),
        (b'{"id": null}', "no_id"),
        (b'{"id": "a"', "not_json"),
        (b"[]", "not_json"),
        (b"\xc3(", "not_utf8"),
    ],
)
def test_user_reasons(spark, payload, reason):
    df = spark.createDataFrame([(None if payload is None else bytearray(payload),)], "value binary")
    got = P.with_user_record(df, out="u").select("u.reason").first()[0]
    assert got == reason


def test_user_numbers_keep_their_text(spark):
    value = b'{"id": 1e3, "postcode": 7.50, "phone": "7.50", "gender": 12, "email": "a.b@x", "dob": -0.10}'
    u = P.with_user_record(spark.createDataFrame([(bytearray(value),)], "value binary"), out="u").select("u.*").first()
    assert (u.id, u.postcode, u.phone, u.gender, u.email, u.dob) == ("1e3", "7.50", "7.50", "12", "a.b@x", "-0.10")


def test_reading_names_lists_unknown_fields(spark):
    # Made-up payloads: one drifted producer field, one single-quoted, one invalid.
    rows = [(bytearray(b'{"city": "A", "temperature": 1, "station": "s1"}'),),
            (bytearray(b"{'city': 'A', 'x': 1}"),),
            (bytearray(b'{"city": "A", "temperature": NaN, "x": 1}'),),
            (bytearray(b"oops"),)]
    df = spark.createDataFrame(rows, "value binary")
    got = [r.n for r in df.select(P.reading_names(F.col("value")).alias("n")).collect()]
    assert got == [["city", "temperature", "station"], None, None, None]


def test_minute_means_match_model_on_topic(spark):
    from collections import defaultdict

    from streamfold.plans import weather

    data = sf_dir("sf0.01")
    rows = tables.read_table(spark, data, tables.WEATHER_TOPIC).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    seen = {}
    for r in rows.collect():
        seen[(r["topic"], r["partition"], r["offset"])] = r
    sums = defaultdict(lambda: [0, 0.0])
    for r in seen.values():
        out = models.strict_reading(None if r["value"] is None else bytes(r["value"]))
        if out is None or out[2] is not None:
            continue
        minute = r["timestamp"].replace(second=0, microsecond=0)
        state = sums[(minute, out[0])]
        state[0] += 1
        state[1] += out[1]
    got = {
        (r["window_start"], r["city"]): (r["reading_count"], r["temperature_sum"])
        for r in weather.tumbling_average_minute(spark, data).collect()
    }
    assert set(got) == set(sums)
    for key, (n, total) in sums.items():
        assert got[key][0] == n
        assert abs(got[key][1] - total) <= 1e-9 * max(1.0, abs(total))


def test_late_reading_windows_match_model_on_topic(spark):
    from collections import defaultdict

    from streamfold.plans import weather

    data = sf_dir("sf0.01")
    rows = tables.read_table(spark, data, tables.WEATHER_TOPIC).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    messages = {}
    for r in rows.collect():
        messages[(r["topic"], r["partition"], r["offset"])] = r
    by_partition = defaultdict(list)
    for (topic, part, offset), r in messages.items():
        by_partition[(topic, part)].append((offset, r))
    groups = defaultdict(lambda: [0, 0, None])
    for items in by_partition.values():
        items.sort(key=lambda x: x[0])
        earlier = None
        for _, r in items:
            out = models.strict_reading(None if r["value"] is None else bytes(r["value"]))
            if out is not None and out[2] is None:
                start = r["timestamp"].replace(second=0, microsecond=0)
                g = groups[(start, out[0])]
                g[0] += 1
                if earlier is not None and (earlier - start).total_seconds() >= 60:
                    g[1] += 1
                    lag = (earlier - r["timestamp"]).total_seconds()
                    g[2] = lag if g[2] is None else max(g[2], lag)
            earlier = r["timestamp"] if earlier is None else max(earlier, r["timestamp"])
    got = {
        (r["window_start"], r["city"]): (r["reading_count"], r["late_count"], r["max_lateness_seconds"])
        for r in weather.late_reading_windows(spark, data).collect()
    }
    assert set(got) == set(groups)
    for key, (n, late, lag) in groups.items():
        g = got[key]
        assert (g[0], g[1]) == (n, late), key
        assert (g[2] is None) == (lag is None) and (lag is None or abs(g[2] - lag) < 1e-6), key


def test_user_write_queries_match_model_on_topic(spark):
    from collections import defaultdict

    from streamfold.plans import users

    data = sf_dir("sf0.01")
    rows = tables.read_table(spark, data, tables.USERS_TOPIC).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    messages = {}
    for r in rows.collect():
        messages[(r["topic"], r["partition"], r["offset"])] = r
    accepted = []
    for (topic, part, offset), r in messages.items():
        record, reason = models.user_record(None if r["value"] is None else bytes(r["value"]))
        if reason is None:
            accepted.append((r["timestamp"], part, offset, record["id"]))
    accepted.sort()
    stored = {r["id"] for r in tables.read_table(spark, data, tables.USERS_TABLE).select("id").collect()}

    seen = set(stored)
    daily = defaultdict(lambda: [0, 0, set()])
    for ts, part, offset, uid in accepted:
        d = daily[ts.date()]
        if uid in seen:
            d[1] += 1
        else:
            d[0] += 1
            seen.add(uid)
        d[2].add(uid)
    got = {r["day"]: (r["creates"], r["rewrites"], r["ids"]) for r in users.user_writes_daily(spark, data).collect()}
    assert got == {day: (c, w, len(ids)) for day, (c, w, ids) in daily.items()}

    per_id = defaultdict(list)
    for ts, part, offset, uid in accepted:
        per_id[uid].append((ts, part, offset))
    expected = {}
    for uid, writes in per_id.items():
        parts = {p for _, p, _ in writes}
        if len(parts) < 2:
            continue
        ties = sum(1 for ts, p, _ in writes if any(ts2 == ts and p2 != p for ts2, p2, _ in writes))
        win = max(writes)
        expected[uid] = (len(parts), len(writes), ties, win[1], win[2])
    spread = {
        r["id"]: (r["partitions"], r["versions"], r["timestamp_ties"], r["winner_partition"], r["winner_offset"])
        for r in users.user_id_partition_spread(spark, data).collect()
    }
    assert spread == expected


def test_users_table_and_audit_match_model_on_topic(spark):
    from streamfold.plans import users

    data = sf_dir("sf0.01")
    rows = tables.read_table(spark, data, tables.USERS_TOPIC).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    messages = {}
    for r in rows.collect():
        messages[(r["topic"], r["partition"], r["offset"])] = r
    winners = {}
    for (topic, part, offset), r in messages.items():
        record, reason = models.user_record(None if r["value"] is None else bytes(r["value"]))
        if reason is None:
            order = (r["timestamp"], part, offset)
            if record["id"] not in winners or winners[record["id"]][0] < order:
                winners[record["id"]] = (order, record)
    stored = {r["id"]: r.asDict() for r in tables.read_table(spark, data, tables.USERS_TABLE).collect()}
    final = dict(stored)
    for uid, (_, record) in winners.items():
        final[uid] = record
    got = {r["id"]: r.asDict() for r in users.user_store_final(spark, data).collect()}
    assert got == final

    fields = models.USER_FIELDS[1:]
    audit = {r["id"]: (r["action"], r["changed_fields"]) for r in users.user_merge_audit(spark, data).collect()}
    assert set(audit) == set(final)
    for uid in final:
        if uid not in stored:
            expected = ("inserted", None)
        elif uid not in winners:
            expected = ("untouched", [])
        else:
            changed = [f for f in fields if winners[uid][1][f] != stored[uid][f]]
            expected = ("updated" if changed else "unchanged", changed)
        assert audit[uid] == expected, uid


def test_weather_profiles_match_model_on_topic(spark):
    import math
    from collections import defaultdict

    from streamfold.plans import weather

    data = sf_dir("sf0.01")
    rows = tables.read_table(spark, data, tables.WEATHER_TOPIC).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    messages = {}
    for r in rows.collect():
        messages[(r["topic"], r["partition"], r["offset"])] = r
    outcomes = defaultdict(int)
    daily = defaultdict(list)
    bins = defaultdict(int)
    defaulted = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for r in messages.values():
        value = None if r["value"] is None else bytes(r["value"])
        out = models.strict_reading(value)
        if out is None:
            continue
        city, temp, reason = out
        outcomes[(r["timestamp"].date(), reason or "accepted")] += 1
        if reason is not None:
            continue
        daily[(r["timestamp"].date(), city)].append((temp, r["timestamp"].replace(second=0, microsecond=0)))
        bins[(city, 10.0 * math.floor(temp / 10.0))] += 1
        d = defaulted[city]
        d[0] += 1
        d[2] += temp
        if models.temperature_defaulted(value):
            d[1] += 1
        else:
            d[3] += temp

    per_day = defaultdict(int)
    for (day, _), n in outcomes.items():
        per_day[day] += n
    got = {(r["day"], r["outcome"]): (r["messages"], r["share"]) for r in weather.decode_error_rates_daily(spark, data).collect()}
    assert set(got) == set(outcomes)
    for key, n in outcomes.items():
        assert got[key][0] == n and abs(got[key][1] - n / per_day[key[0]]) < 1e-12

    stats = {(r["day"], r["city"]): r for r in weather.city_daily_stats(spark, data).collect()}
    assert set(stats) == set(daily)
    for key, readings in daily.items():
        temps = [t for t, _ in readings]
        row = stats[key]
        assert row["readings"] == len(temps)
        assert row["min_temperature"] == min(temps) and row["max_temperature"] == max(temps)
        assert abs(row["average_temperature"] - sum(temps) / len(temps)) < 1e-9
        assert row["active_minutes"] == len({m for _, m in readings})

    hist = {(r["city"], r["bin_start"]): r["readings"] for r in weather.temperature_histogram(spark, data).collect()}
    assert hist == dict(bins)

    counts = {r["city"]: r for r in weather.defaulted_temperature_counts(spark, data).collect()}
    assert set(counts) == set(defaulted)
    for city, (n, nd, total, kept_total) in defaulted.items():
        row = counts[city]
        assert (row["readings"], row["defaulted"]) == (n, nd)
        assert abs(row["mean_with_defaults"] - total / n) < 1e-9
        if n == nd:
            assert row["mean_without_defaults"] is None
        else:
            assert abs(row["mean_without_defaults"] - kept_total / (n - nd)) < 1e-9


def test_lenient_decode_matches_model_on_topic(spark):
    data = sf_dir("sf0.01")
    messages = tables.read_table(spark, data, tables.WEATHER_TOPIC)
    got = {(r["partition"], r["offset"]): (r["city"], r["temperature"]) for r in readings.decode_lenient(messages).collect()}
    for r in messages.select("partition", "offset", "value").collect():
        want = models.lenient_reading(None if r["value"] is None else bytes(r["value"]))
        have = got[(r["partition"], r["offset"])]
        assert have[0] == want[0] and _same(have[1], want[1]), (bytes(r["value"] or b"")[:80], have, want)


def test_city_rollups_match_model_on_topic(spark):
    from collections import defaultdict

    from streamfold.plans import weather

    data = sf_dir("sf0.01")
    rows = tables.read_table(spark, data, tables.WEATHER_TOPIC).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    messages = {}
    for r in rows.collect():
        messages[(r["topic"], r["partition"], r["offset"])] = r
    minute_cities = defaultdict(lambda: defaultdict(int))
    spans = {}
    months = defaultdict(lambda: [0, 0.0])
    for r in messages.values():
        out = models.strict_reading(None if r["value"] is None else bytes(r["value"]))
        if out is None or out[2] is not None:
            continue
        city, temp, ts = out[0], out[1], r["timestamp"]
        minute = ts.replace(second=0, microsecond=0)
        minute_cities[minute][city] += 1
        lo, hi, mins, n = spans.get(city, (ts, ts, set(), 0))
        mins.add(minute)
        spans[city] = (min(lo, ts), max(hi, ts), mins, n + 1)
        m = months[(ts.date().replace(day=1), city)]
        m[0] += 1
        m[1] += temp
    for s in tables.read_table(spark, data, tables.PARTIALS).distinct().collect():
        m = months[(s["window_start"].date().replace(day=1), s["city"])]
        m[0] += s["count"]
        m[1] += s["sum"]

    active = {r["window_start"]: (r["cities"], r["readings"]) for r in weather.active_cities_per_minute(spark, data).collect()}
    assert active == {m: (len(c), sum(c.values())) for m, c in minute_cities.items()}

    span = {r["city"]: (r["first_seen"], r["last_seen"], r["active_minutes"], r["readings"]) for r in weather.city_activity_span(spark, data).collect()}
    assert span == {c: (lo, hi, len(mins), n) for c, (lo, hi, mins, n) in spans.items()}

    totals = defaultdict(int)
    for c in minute_cities.values():
        for city, n in c.items():
            totals[city] += n
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    top = [(r["rank"], r["city"], r["readings"]) for r in weather.top_cities_by_readings(spark, data).orderBy("rank").collect()]
    every = weather.top_cities_by_readings(spark, data, k=10**6).collect()
    assert abs(sum(r["share"] for r in every) - 1) < 1e-9
    assert top == [(i + 1, c, n) for i, (c, n) in enumerate(ranked)]

    monthly = {(r["month"], r["city"]): (r["reading_count"], r["temperature_sum"]) for r in weather.monthly_city_mean_from_states(spark, data).collect()}
    assert set(monthly) == set(months)
    for key, (n, s) in months.items():
        assert monthly[key][0] == n and abs(monthly[key][1] - s) <= 1e-9 * max(1.0, abs(s))

    long_cities = {(m, c) for m, cs in minute_cities.items() for c in cs if len(c) > 255}
    refused = {(r["window_start"], r["city"]) for r in weather.result_constraint_violations(spark, data).collect()}
    assert refused == long_cities


def test_latest_user_and_refusals_match_model_on_topic(spark):
    from collections import defaultdict

    from streamfold.plans import users

    data = sf_dir("sf0.01")
    messages = {}
    for r in tables.read_table(spark, data, tables.USERS_TOPIC).collect():
        messages[(r["topic"], r["partition"], r["offset"])] = r
    winners, versions, refused = {}, defaultdict(int), {}
    for key, r in messages.items():
        record, reason = models.user_record(None if r["value"] is None else bytes(r["value"]))
        if reason is not None:
            refused[key] = reason
            continue
        order = (r["timestamp"], key[1], key[2])
        versions[record["id"]] += 1
        if record["id"] not in winners or winners[record["id"]][0] < order:
            winners[record["id"]] = (order, record)
    got = {r["id"]: r.asDict() for r in users.latest_user_by_id(spark, data).collect()}
    assert set(got) == set(winners)
    for uid, (order, record) in winners.items():
        row = got[uid]
        assert {k: row[k] for k in record} == record
        assert (row["versions"], row["last_timestamp"]) == (versions[uid], order[0])
    violations = {(r["topic"], r["partition"], r["offset"]): r["reason"] for r in users.user_key_violations(spark, data).collect()}
    assert violations == refused
