"""Properties checked on generated inputs: round trips and split invariance."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamfold.functions import payloads as P
from streamfold.operators import averages

from .models import USER_FIELDS

SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

text = st.one_of(st.none(), st.text(max_size=12))
record = st.tuples(st.text(min_size=1, max_size=12), *[text for _ in USER_FIELDS[1:]])


@SETTINGS
@given(rows=st.lists(record, min_size=1, max_size=6))
def test_user_records_survive_encode_then_decode(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in USER_FIELDS))
    encoded = df.select(P.encode_json(*USER_FIELDS).alias("value"))
    decoded = P.with_user_record(encoded, out="u").select("u.*")
    assert {r.reason for r in decoded.collect()} == {None}
    assert sorted(map(tuple, decoded.drop("reason").collect())) == sorted(map(tuple, rows))


reading = st.tuples(
    st.integers(min_value=0, max_value=3 * 3600),
    st.sampled_from(["A", "a", "B", " B"]),
    st.integers(min_value=-500, max_value=10_000),
    st.integers(min_value=0, max_value=3),
)


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=40))
def test_merging_any_split_equals_direct_aggregate(spark, rows):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(start + dt.timedelta(seconds=s), c, t / 100.0, part) for s, c, t, part in rows]
    df = spark.createDataFrame(data, "timestamp timestamp, city string, temperature double, part int")
    direct = averages.tumbling_average(df, 60)
    states = None
    for k in range(4):
        per_part = averages.tumbling_average(df.where(F.col("part") == k), 60).select(
            "window_start", "city", F.col("reading_count").alias("count"), F.col("temperature_sum").alias("sum")
        )
        states = per_part if states is None else states.unionByName(per_part)
    merged = averages.merge_states(states, ["window_start", "city"])

    def key(r):
        return (r.window_start, r.city)

    a = {key(r): (r.reading_count, round(r.temperature_sum, 6)) for r in direct.collect()}
    b = {key(r): (r.reading_count, round(r.temperature_sum, 6)) for r in merged.collect()}
    assert a == b
