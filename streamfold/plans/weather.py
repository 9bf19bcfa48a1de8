"""Queries over the weather topic: decoding, windowed means and city profiles.

Every query starts from the landed ``weather_messages`` topic, decodes
each payload once in the JVM (:mod:`streamfold.functions.payloads`), keeps
one row per topic position, and aggregates with partial aggregates before
each shuffle. Cities are exact text keys: case, blanks and Unicode form
all distinguish them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payloads import with_strict_reading
from ..functions.text import fold_key
from ..functions.timecols import hour_of, minute_of, seconds_between, utc_day, utc_month
from ..operators.averages import keyed_average, tumbling_average, with_mean
from ..operators.constraints import result_violations
from ..operators.dedup import one_per_key, one_per_message
from ..operators.ordering import with_earlier_max
from ..schemas import POSITION
from .readings import accepted_readings, decode_lenient, decode_strict, strict_rows
from .tables import PARTIALS, WEATHER_TOPIC, read_table

MINUTE = 60
HOUR = 3600
# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
APPROX_DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_TOPIC)


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_readings(_messages(spark, data_dir))


def decode_readings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weather message decoded into a typed reading or a rejection reason."""
    return decode_strict(_messages(spark, data_dir)).select(
        *POSITION, "timestamp", "city", "temperature", "reason"
    )


def decode_readings_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weather payload parsed leniently; misfits become NULL, no row is dropped."""
    return decode_lenient(_messages(spark, data_dir))


def tumbling_average_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per city per one-minute window of message time, late readings included."""
    return tumbling_average(_accepted(spark, data_dir), MINUTE)


def tumbling_average_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per city per one-hour window of message time."""
    return tumbling_average(_accepted(spark, data_dir), HOUR)


def city_average_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean temperature per exact city text, over all readings."""
    return keyed_average(_accepted(spark, data_dir), ["city"])


def result_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute results the results table would refuse, with the broken rules."""
    return result_violations(tumbling_average_minute(spark, data_dir))


def decode_error_rates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per UTC day and decode outcome, with the outcome's share of the day."""
    decoded = decode_strict(_messages(spark, data_dir))
    counts = decoded.groupBy(
        utc_day(F.col("timestamp")).alias("day"),
        F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"),
    ).agg(F.count(F.lit(1)).alias("messages"))
    # One window partition per day holds at most one row per outcome.
    day_total = F.sum("messages").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("messages") / day_total)


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City texts that fold to the same name (case, padding, Unicode form), with readings."""
    per_city = _accepted(spark, data_dir).groupBy("city").agg(F.count(F.lit(1)).alias("readings"))
    folded = per_city.withColumn("folded", fold_key(F.col("city")))
    # Variants of one folded name are few; the window sees one row per city text.
    variants = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (
        folded.withColumn("_variants", variants)
        .where(F.col("_variants") > 1)
        .select("folded", "city", "readings")
    )


def city_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count, mean, minimum, maximum and active minutes per city."""
    readings = _accepted(spark, data_dir).select(
        utc_day(F.col("timestamp")).alias("day"),
        "city",
        minute_of(F.col("timestamp")).alias("minute"),
        "temperature",
    )
    # Two-level aggregate: per minute first, so distinct minutes need no
    # separate distinct-aggregate plan and a hot city is spread by minute.
    per_minute = readings.groupBy("day", "city", "minute").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("temperature").alias("s"),
        F.min("temperature").alias("lo"),
        F.max("temperature").alias("hi"),
    )
    daily = per_minute.groupBy("day", "city").agg(
        F.sum("n").alias("readings"),
        F.sum("s").alias("_sum"),
        F.min("lo").alias("min_temperature"),
        F.max("hi").alias("max_temperature"),
        F.count(F.lit(1)).alias("active_minutes"),
    )
    return daily.select(
        "day",
        "city",
        "readings",
        (F.col("_sum") / F.col("readings")).alias("average_temperature"),
        "min_temperature",
        "max_temperature",
        "active_minutes",
    )


def top_cities_by_readings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most readings, their rank and share of all readings."""
    per_city = _accepted(spark, data_dir).groupBy("city").agg(F.count(F.lit(1)).alias("readings"))
    # Each bucket of cities passes on its best ones, and its sum with the first, so
    # the last step sees a bounded number of rows however many cities there are.
    bucketed = per_city.withColumn("_bucket", F.pmod(F.xxhash64("city"), F.lit(1024)))
    bucket = Window.partitionBy("_bucket")
    best = (
        bucketed.withColumn("_place", F.row_number().over(bucket.orderBy(F.desc("readings"), F.asc("city"))))
        .withColumn("_sum", F.when(F.col("_place") == 1, F.sum("readings").over(bucket)))
        .where(F.col("_place") <= k)
    )
    with_total = best.withColumn("_total", F.sum("_sum").over(Window.partitionBy()))
    top = with_total.orderBy(F.desc("readings"), F.asc("city")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("readings"), F.asc("city")))
    return top.select(
        rank.cast("int").alias("rank"),
        "city",
        "readings",
        (F.col("readings") / F.col("_total")).alias("share"),
    )


def temperature_histogram(spark: SparkSession, data_dir: str, width: float = 10.0) -> DataFrame:
    """Readings per city in bins of ``width`` degrees, bin_start = width * floor(t / width)."""
    ratio = F.col("temperature") / width
    # From 2^53 on, a double has no fraction, and may be too large for floor's long.
    low = F.when(F.abs(ratio) < float(1 << 53), F.floor(ratio).cast("double")).otherwise(ratio)
    binned = _accepted(spark, data_dir).select("city", (low * F.lit(float(width))).alias("bin_start"))
    return binned.groupBy("city", "bin_start").agg(F.count(F.lit(1)).alias("readings"))


def active_cities_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cities and readings in each minute window with a reading."""
    per_city = (
        _accepted(spark, data_dir)
        .groupBy(minute_of(F.col("timestamp")).alias("window_start"), "city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_city.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("cities"), F.sum("n").alias("readings")
    )


def city_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reading time per city and its number of active minutes."""
    per_minute = (
        _accepted(spark, data_dir)
        .groupBy("city", minute_of(F.col("timestamp")).alias("minute"))
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    return per_minute.groupBy("city").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.count(F.lit(1)).alias("active_minutes"),
        F.sum("n").alias("readings"),
    )


def late_reading_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute window and city, readings that arrived after a later minute was seen.

    A reading is late when a message at a lower offset of its topic
    partition (of any content) has a timestamp at or after the reading's
    window end; its lateness is that greatest earlier timestamp minus its
    own.
    """
    every = one_per_message(strict_rows(_messages(spark, data_dir), drop_null_literal=False))
    scanned = with_earlier_max(every, ["topic", "partition"], "offset", "timestamp")
    readings = scanned.where(F.col("reason").isNull()).select(
        minute_of(F.col("timestamp")).alias("window_start"), "city", "timestamp", "earlier_max"
    )
    window_end = F.col("window_start") + F.expr("INTERVAL 60 SECONDS")
    late = F.col("earlier_max") >= window_end
    lateness = seconds_between(F.col("earlier_max"), F.col("timestamp"))
    return readings.groupBy("window_start", "city").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count(F.when(late, F.lit(1))).alias("late_count"),
        F.max(F.when(late, lateness)).alias("max_lateness_seconds"),
    )


def approx_distinct_cities_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct city texts per UTC hour (HyperLogLog++), with the exact reading count."""
    readings = _accepted(spark, data_dir)
    return readings.groupBy(hour_of(F.col("timestamp")).alias("hour")).agg(
        F.approx_count_distinct("city", APPROX_DISTINCT_RSD).alias("approx_cities"),
        F.count(F.lit(1)).alias("readings"),
    )


def approx_temperature_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of temperature per city per UTC day."""
    readings = _accepted(spark, data_dir)
    q = F.percentile_approx("temperature", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = readings.groupBy(utc_day(F.col("timestamp")).alias("day"), "city").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    )
    return agg.select(
        "day", "city", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def defaulted_temperature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, readings whose temperature defaulted to 0.0, and the mean with and without them."""
    readings = _accepted(spark, data_dir)
    kept = ~F.col("defaulted")
    agg = readings.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("defaulted"), F.lit(1))).alias("defaulted"),
        F.sum("temperature").alias("_sum"),
        F.sum(F.when(kept, F.col("temperature"))).alias("_kept_sum"),
        F.count(F.when(kept, F.lit(1))).alias("_kept"),
    )
    return agg.select(
        "city",
        "readings",
        "defaulted",
        (F.col("_sum") / F.col("readings")).alias("mean_with_defaults"),
        F.try_divide(F.col("_kept_sum"), F.col("_kept")).alias("mean_without_defaults"),
    )


def monthly_city_mean_from_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean per city per UTC month from stored partial states plus fresh readings."""
    states = one_per_key(read_table(spark, data_dir, PARTIALS), ["batch_id", "window_start", "city"])
    from_states = states.select(
        utc_month(F.col("window_start")).alias("month"),
        "city",
        F.col("count").alias("n"),
        F.col("sum").alias("s"),
    )
    from_readings = _accepted(spark, data_dir).select(
        utc_month(F.col("timestamp")).alias("month"),
        "city",
        F.lit(1).cast("long").alias("n"),
        F.col("temperature").alias("s"),
    )
    merged = from_states.unionByName(from_readings).groupBy("month", "city").agg(
        F.sum("n").alias("reading_count"), F.sum("s").alias("temperature_sum")
    )
    return with_mean(merged)



#: A producer repeats a message within this time, if at all.
RESEND_SECONDS = 10


def clean_city_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute means fit for reports: one row per city however it is spelled, without re-sends and defaults."""
    return clean_averages(_messages(spark, data_dir))


def clean_averages(messages: DataFrame, resend_seconds: int = RESEND_SECONDS) -> DataFrame:
    """Per minute window and folded city: ``readings``, ``resent`` and ``defaulted`` counts and the mean of ``readings``.

    A reading is resent when the same bytes came on the same topic partition up to
    ``resend_seconds`` before. Equal payloads are compared within spans of that length
    only, each message in its own span and as a witness in the next one, so a payload
    sent all the time does not gather in one task.
    """
    digest = F.sha2(F.col("value"), 256).alias("digest")
    decoded = with_strict_reading(messages.select(*POSITION, "timestamp", "value"), out="r")
    rows = one_per_message(
        decoded.where(F.col("r.reason").isNull()).select(*POSITION, "timestamp", digest, "r.city", "r.temperature", "r.defaulted")
    )
    width = resend_seconds * 1_000_000
    span = F.floor(F.unix_micros("timestamp") / width)
    spans = F.array(F.struct(span.alias("span"), F.lit(True).alias("own")), F.struct((span + 1).alias("span"), F.lit(False).alias("own")))
    same = Window.partitionBy("topic", "partition", "digest", "at.span").orderBy("timestamp", "offset")
    before = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(same))
    resent = F.coalesce(before <= width, F.lit(False))
    marked = rows.withColumn("at", F.explode(spans)).withColumn("resent", resent).where("at.own")

    counted = ~F.col("resent") & ~F.col("defaulted")
    per_city = marked.groupBy(minute_of(F.col("timestamp")).alias("window_start"), "city").agg(
        F.count_if(counted).alias("readings"),
        F.count_if("resent").alias("resent"),
        F.count_if(~F.col("resent") & F.col("defaulted")).alias("defaulted"),
        F.sum(F.when(counted, F.col("temperature"))).alias("total"),
    )
    sums = [F.sum(c).alias(c) for c in ("readings", "resent", "defaulted", "total")]
    folded = per_city.groupBy("window_start", fold_key(F.col("city")).alias("city_key")).agg(*sums)
    mean = F.when(F.col("readings") > 0, F.col("total") / F.col("readings"))
    return folded.withColumn("average_temperature", mean).drop("total")
