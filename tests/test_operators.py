import datetime as dt
import json
import random
import uuid

from pyspark.sql import functions as F
from streamfold.functions import text as TX
from streamfold.operators import averages, constraints, ordering, upsert
from streamfold.plans import users
from streamfold.schemas import USER_FIELDS

UTC = dt.timezone.utc


def t(h, m, s, ms=0):
    return dt.datetime(2024, 1, 1, h, m, s, ms * 1000, tzinfo=UTC)


# Made-up readings: boundaries, case-sensitive keys and one late reading.
READINGS = [
    (t(0, 0, 0), "A", 10.0),
    (t(0, 0, 59, 999), "A", 20.0),
    (t(0, 0, 30), "a", 5.0),
    (t(0, 1, 0), "A", 40.0),
    (t(0, 3, 10), "B", 7.0),
    (t(0, 0, 45), "A", 60.0),
]


def _readings(spark):
    return spark.createDataFrame(READINGS, "timestamp timestamp, city string, temperature double")


def test_tumbling_windows_golden(spark):
    out = averages.tumbling_average(_readings(spark), 60)
    got = {
        (r.window_start.strftime("%H:%M"), r.city): (r.reading_count, r.average_temperature)
        for r in out.collect()
    }
    assert got == {
        ("00:00", "A"): (3, 30.0),
        ("00:00", "a"): (1, 5.0),
        ("00:01", "A"): (1, 40.0),
        ("00:03", "B"): (1, 7.0),
    }
    ends = {r.window_end - r.window_start for r in out.collect()}
    assert ends == {dt.timedelta(seconds=60)}


def test_merging_states_is_weighted(spark):
    per_minute = averages.tumbling_average(_readings(spark), 60).where("city = 'A'")
    states = per_minute.select(
        "city", F.col("reading_count").alias("count"), F.col("temperature_sum").alias("sum")
    )
    merged = averages.merge_states(states, ["city"]).first()
    assert merged.reading_count == 4
    assert merged.average_temperature == 32.5


def test_any_split_gives_same_states(spark):
    rows = _readings(spark)
    whole = averages.tumbling_average(rows, 60)
    parts = [rows.where(F.hour("timestamp") * 0 + F.second("timestamp") % 2 == k) for k in (0, 1)]
    states = None
    for p in parts:
        s = averages.tumbling_average(p, 60).select(
            "window_start", "city", F.col("reading_count").alias("count"), F.col("temperature_sum").alias("sum")
        )
        states = s if states is None else states.unionByName(s)
    merged = averages.merge_states(states, ["window_start", "city"])
    a = sorted((r.window_start, r.city, r.reading_count, r.temperature_sum) for r in whole.collect())
    b = sorted((r.window_start, r.city, r.reading_count, r.temperature_sum) for r in merged.collect())
    assert a == b


def test_upserts_last_write_wins_whole_row(spark):
    base = spark.createDataFrame([("u1", "old@x", "555"), ("u2", "b@x", None)], "id string, email string, phone string")
    # Made-up writes: u1 twice (second wins, phone becomes NULL), u3 new.
    writes = spark.createDataFrame(
        [
            ("u1", "first@x", "1", t(1, 0, 0), 0, 5),
            ("u1", "second@x", None, t(2, 0, 0), 0, 6),
            ("u3", "c@x", "3", t(1, 0, 0), 1, 1),
        ],
        "id string, email string, phone string, timestamp timestamp, partition int, offset bigint",
    )
    order = ["timestamp", "partition", "offset"]
    out = upsert.apply_upserts(base, writes, "id", order, ["email", "phone"])
    got = {r.id: (r.email, r.phone) for r in out.collect()}
    assert got == {"u1": ("second@x", None), "u2": ("b@x", None), "u3": ("c@x", "3")}
    twice = upsert.apply_upserts(base, writes.unionByName(writes), "id", order, ["email", "phone"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, out.collect()))


def test_equal_timestamps_fall_back_to_position(spark):
    writes = spark.createDataFrame(
        [("u", "p0", t(1, 0, 0), 0, 9), ("u", "p1", t(1, 0, 0), 1, 2)],
        "id string, email string, timestamp timestamp, partition int, offset bigint",
    )
    base = spark.createDataFrame([], "id string, email string")
    out = upsert.apply_upserts(base, writes, "id", ["timestamp", "partition", "offset"], ["email"])
    assert out.first().email == "p1"


def test_result_constraints(spark):
    rows = [
        (t(0, 0, 0), "x" * 255, 1.0),
        (t(0, 0, 0), "y" * 256, 1.0),
        (t(0, 0, 0), None, None),
        (t(0, 0, 0), "é" * 255, 2.0),
    ]
    df = spark.createDataFrame(rows, "window_start timestamp, city string, average_temperature double")
    out = {(r.city_length, tuple(r.violations)) for r in constraints.result_violations(df).collect()}
    assert out == {(256, ("long_city",)), (None, ("null_city", "null_average"))}


def _brute_earlier_max(rows):
    out = {}
    for g, o, v in rows:
        prior = [v2 for g2, o2, v2 in rows if g2 == g and o2 < o]
        out[(g, o)] = max(prior) if prior else None
    return out


def test_earlier_max_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(g, o, rnd.randint(0, 50)) for g in range(3) for o in rnd.sample(range(200), 40)]
    df = spark.createDataFrame(rows, "g int, o long, v int")
    for size in (1 << 20, 16, 1):
        got = {
            (r.g, r.o): r.earlier_max
            for r in ordering.with_earlier_max(df, ["g"], "o", "v", range_size=size).collect()
        }
        assert got == _brute_earlier_max(rows)


def test_offset_gaps_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(g, o) for g in range(3) for o in rnd.sample(range(100), 60)]
    rows += rows[:10]  # repeats are ignored
    df = spark.createDataFrame(rows, "g int, o long")
    expected = set()
    for g in range(3):
        present = sorted({o for g2, o in rows if g2 == g})
        for a, b in zip(present, present[1:]):
            if b > a + 1:
                expected.add((g, a + 1, b - 1, b - a - 1))
    for size in (1 << 20, 7):
        got = {
            (r.g, r.gap_start, r.gap_end, r.missing)
            for r in ordering.offset_gaps(df, ["g"], "o", range_size=size).collect()
        }
        assert got == expected


def test_name_uuid_is_rfc4122_v3(spark):
    df = spark.createDataFrame([("1",), ("42",), ("ünïcode",)], "name string")
    got = [r.u for r in df.select(TX.name_uuid(F.col("name")).alias("u")).collect()]
    assert got == [str(uuid.uuid3(TX.RESPONSE_ID_NAMESPACE, n)) for n in ("1", "42", "ünïcode")]


def test_fold_key(spark):
    # Made-up city spellings: padding, case, decomposed and composed forms.
    names = [" Zürich", "ZÜRICH ", "Zürich", "Strasse", "STRASSE", "Straße"]
    df = spark.createDataFrame([(n,) for n in names], "city string")
    got = [r.f for r in df.select(TX.fold_key(F.col("city")).alias("f")).collect()]
    assert got == ["zürich", "zürich", "zürich", "strasse", "strasse", "strasse"]


def test_iso_instant(spark):
    df = spark.createDataFrame(
        [("2015-01-02T03:04:05.000Z",), ("2015-01-02",), ("garbage",), (None,), ("2015-01-31T23:30:00-02:00",)],
        "d string",
    )
    got = [r.c for r in df.select(F.trunc(F.to_date(TX.iso_instant(F.col("d"))), "month").alias("c")).collect()]
    assert got[:4] == [dt.date(2015, 1, 1), None, None, None]
    assert got[4] == dt.date(2015, 2, 1)


# Made-up API response, as a random-profile service would return it.
PROFILE = (
    '{"results": [{"gender": "female", "name": {"title": "Dr", "first": "Zoë", "last": "Marsh"},'
    ' "location": {"street": {"number": 12, "name": "Elm Road"}, "city": "Northby",'
    ' "state": "Westshire", "country": "Examplia", "postcode": 40210},'
    ' "email": "zoe@example.com", "login": {"username": "zmarsh"},'
    ' "dob": {"date": "1990-04-05T06:07:08.000Z"}, "registered": {"date": "2015-01-02T03:04:05.000Z"},'
    ' "phone": "555-0100", "picture": {"medium": "https://example.com/m/1.jpg"}}]}'
)


def test_bulk_upsert_fills_missing_and_ignores_extra(spark):
    table = spark.createDataFrame([("u1", "a@x", "555")], "id string, email string, phone string")
    # Made-up write without a phone and with a field the table lacks.
    rows = spark.createDataFrame(
        [("u1", "b@x", "extra", t(1, 0, 0), 0, 1)],
        "id string, email string, nat string, timestamp timestamp, partition int, offset bigint",
    )
    out = upsert.upsert_rows(table, rows, "id", ["timestamp", "partition", "offset"], ["email", "phone"])
    assert [tuple(r) for r in out.collect()] == [("u1", "b@x", None)]


def test_blank_values_include_unicode_white_space(spark, tmp_path):
    blanks = ["", " \t", "\u3000", "\u00a0\u2003", "\u200b", "x ", None]
    rows = [tuple([str(k)] + [value] * (len(USER_FIELDS) - 1)) for k, value in enumerate(blanks)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in USER_FIELDS))
    table.write.parquet(f"{tmp_path}/user_profiles.parquet")
    found = {r["column_name"]: (r["nulls"], r["empties"]) for r in users.profile_field_completeness(spark, str(tmp_path)).collect()}
    assert found == {c: (1, 4) if k else (0, 0) for k, c in enumerate(USER_FIELDS)}
