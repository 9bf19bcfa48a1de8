"""Queries over the users topic and the keyed users table.

Messages are decoded into the 12 text fields of a user record; a message
whose value is NULL, not UTF-8, not a JSON object, or has no id is
refused. Accepted messages are full-row writes keyed on ``id`` and
ordered by ``(timestamp, partition, offset)``: messages carry no key, so
one id can land on several partitions and the order falls back from the
timestamp to the position.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payloads import with_user_record
from ..functions.text import iso_instant, lower_key
from ..functions.timecols import minute_of, utc_day, utc_month
from ..operators.averages import tumbling_average
from ..operators.dedup import one_per_message
from ..operators.latest import latest_by_key
from ..operators.upsert import apply_upserts
from ..schemas import POSITION, USER_FIELDS, USER_VALUE_FIELDS
from .readings import accepted_readings
from .tables import USERS_TABLE, USERS_TOPIC, WEATHER_TOPIC, read_table

WRITE_ORDER = ["timestamp", "partition", "offset"]
APPROX_DISTINCT_RSD = 0.01
# The instant of the table snapshot query.
SNAPSHOT_AS_OF = "2026-03-16 00:00:00"


def user_rows(messages: DataFrame) -> DataFrame:
    """Decoded user messages, copies included: position, timestamp, 12 fields, reason."""
    decoded = with_user_record(messages.select(*POSITION, "timestamp", "value"), out="u")
    return decoded.select(*POSITION, "timestamp", "u.*")


def decoded_users(messages: DataFrame) -> DataFrame:
    """Every user message once, decoded, with its refusal reason (NULL if accepted)."""
    return one_per_message(user_rows(messages))


def accepted_users(messages: DataFrame) -> DataFrame:
    """Accepted user messages, each once; refused rows are dropped before the dedup shuffle."""
    return one_per_message(user_rows(messages).where(F.col("reason").isNull()).drop("reason"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USERS_TOPIC)


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USERS_TABLE)


def decode_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user message with its topic position, timestamp and 12 decoded fields."""
    return decoded_users(_messages(spark, data_dir)).drop("reason")


def user_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """User messages the keyed table would refuse, with the reason."""
    decoded = decoded_users(_messages(spark, data_dir))
    return decoded.where(F.col("reason").isNotNull()).select(*POSITION, "timestamp", "reason")


def latest_user_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id, the last accepted message's fields, its version count and timestamp."""
    return latest_by_key(
        accepted_users(_messages(spark, data_dir)),
        ["id"],
        WRITE_ORDER,
        USER_VALUE_FIELDS,
        extra_aggs=[
            F.count(F.lit(1)).alias("versions"),
            F.max("timestamp").alias("last_timestamp"),
        ],
    )


def users_after(profiles: DataFrame, accepted: DataFrame) -> DataFrame:
    """The users table after upserting accepted messages onto ``profiles``."""
    table = apply_upserts(profiles, accepted, "id", WRITE_ORDER, USER_VALUE_FIELDS)
    return table.select(*USER_FIELDS)


def user_store_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final users table: user_profiles with every accepted message upserted."""
    return users_after(_profiles(spark, data_dir), accepted_users(_messages(spark, data_dir)))


def user_snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF
) -> DataFrame:
    """The users table as it stood at ``as_of`` (UTC): only messages sent by then apply."""
    cut = F.lit(datetime.fromisoformat(as_of).replace(tzinfo=timezone.utc))
    messages = _messages(spark, data_dir).where(F.col("timestamp") <= cut)
    return users_after(_profiles(spark, data_dir), accepted_users(messages))


def user_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id of the final table: inserted, updated (with changed fields), unchanged or untouched."""
    winners = latest_by_key(
        accepted_users(_messages(spark, data_dir)), ["id"], WRITE_ORDER, USER_VALUE_FIELDS
    )
    m = winners.select("id", *[F.col(c).alias(f"m_{c}") for c in USER_VALUE_FIELDS], F.lit(True).alias("_m"))
    p = _profiles(spark, data_dir).select(
        "id", *[F.col(c).alias(f"p_{c}") for c in USER_VALUE_FIELDS], F.lit(True).alias("_p")
    )
    joined = m.join(p, "id", "full")
    differs = F.filter(
        F.array(
            *[F.when(~F.col(f"m_{c}").eqNullSafe(F.col(f"p_{c}")), F.lit(c)) for c in USER_VALUE_FIELDS]
        ),
        lambda x: x.isNotNull(),
    )
    in_messages = F.coalesce(F.col("_m"), F.lit(False))
    in_profiles = F.coalesce(F.col("_p"), F.lit(False))
    action = (
        F.when(~in_profiles, F.lit("inserted"))
        .when(~in_messages, F.lit("untouched"))
        .when(F.size(differs) == 0, F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    changed = (
        F.when(~in_profiles, F.lit(None).cast("array<string>"))
        .when(~in_messages, F.array().cast("array<string>"))
        .otherwise(differs)
    )
    return joined.select("id", action.alias("action"), changed.alias("changed_fields"))


def user_writes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: accepted messages that created a new id, that rewrote one, and distinct ids."""
    accepted = accepted_users(_messages(spark, data_dir)).select(
        "id", *WRITE_ORDER, utc_day(F.col("timestamp")).alias("day")
    )
    per_day = accepted.groupBy("day").agg(F.count(F.lit(1)).alias("_messages"))
    ids = accepted.select("day", "id").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("ids"))
    # The first write of an id not in the table is its one create.
    firsts = accepted.groupBy("id").agg(F.min(F.struct(*WRITE_ORDER)).alias("_first"))
    new_ids = firsts.join(_profiles(spark, data_dir).select("id"), "id", "left_anti")
    creates = new_ids.groupBy(utc_day(F.col("_first.timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("creates")
    )
    joined = per_day.join(ids, "day").join(creates, "day", "left")
    created = F.coalesce(F.col("creates"), F.lit(0)).cast("long")
    return joined.select(
        "day",
        created.alias("creates"),
        (F.col("_messages") - created).alias("rewrites"),
        "ids",
    )


def user_id_partition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids written on several partitions: versions, timestamp ties across partitions, winner."""
    accepted = accepted_users(_messages(spark, data_dir)).select("id", *WRITE_ORDER)
    # Level 1: per (id, timestamp, partition); level 2: per (id, timestamp).
    per_part = accepted.groupBy("id", "timestamp", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.max("offset").alias("top_offset")
    )
    per_ts = per_part.groupBy("id", "timestamp").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("parts"),
        F.max(F.struct("partition", "top_offset")).alias("top"),
    )
    per_id = per_ts.groupBy("id").agg(
        F.sum("n").alias("versions"),
        F.sum(F.when(F.col("parts") > 1, F.col("n")).otherwise(F.lit(0))).alias("timestamp_ties"),
        F.max(F.struct("timestamp", "top")).alias("_winner"),
    )
    partitions = (
        accepted.select("id", "partition").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("partitions"))
    )
    spread = partitions.where(F.col("partitions") > 1).join(per_id, "id")
    return spread.select(
        "id",
        "partitions",
        "versions",
        F.col("timestamp_ties").cast("long").alias("timestamp_ties"),
        F.col("_winner.top.partition").alias("winner_partition"),
        F.col("_winner.top.top_offset").alias("winner_offset"),
    )


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: accepted writes, first and last write time, distinct e-mails and phones."""
    accepted = accepted_users(_messages(spark, data_dir))
    return accepted.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_distinct("email").alias("distinct_emails"),
        F.count_distinct("phone").alias("distinct_phones"),
    )


def approx_distinct_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages and estimated distinct ids per UTC day."""
    accepted = accepted_users(_messages(spark, data_dir))
    return accepted.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("id", APPROX_DISTINCT_RSD).alias("approx_ids"),
    )


def users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored users per country, the text after the last ', ' of the address."""
    profiles = _profiles(spark, data_dir)
    country = F.substring_index(F.col("address"), ", ", -1)
    return profiles.groupBy(country.alias("country")).agg(F.count(F.lit(1)).alias("users"))


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per UTC month of their ISO registration instant; unreadable dates under NULL."""
    profiles = _profiles(spark, data_dir)
    cohort = utc_month(iso_instant(F.col("registered_date")))
    return profiles.groupBy(cohort.alias("cohort")).agg(F.count(F.lit(1)).alias("users"))


def profile_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the users table: rows, NULLs, blank values and the NULL share."""
    profiles = _profiles(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in USER_FIELDS:
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_{c}"))
        aggs.append(F.count(F.when(F.col(c).rlike(r"(?U)^\s*$"), F.lit(1))).alias(f"e_{c}"))
    wide = profiles.agg(*aggs)
    stacked = ", ".join(f"'{c}', n_{c}, e_{c}" for c in USER_FIELDS)
    long = wide.selectExpr("rows", f"stack({len(USER_FIELDS)}, {stacked}) AS (column_name, nulls, empties)")
    return long.select(
        "column_name",
        "rows",
        "nulls",
        "empties",
        F.try_divide(F.col("nulls"), F.col("rows")).alias("null_share"),
    )


def user_duplicate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail keys (trimmed, NFC, lower-cased) held by several user ids, with the ids."""
    profiles = _profiles(spark, data_dir).select("id", lower_key(F.col("email")).alias("email_key"))
    keyed = profiles.where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    grouped = keyed.groupBy("email_key").agg(
        F.count_distinct("id").alias("ids"), F.sort_array(F.collect_set("id")).alias("id_list")
    )
    return grouped.where(F.col("ids") > 1)


# The same queries in SQL: the users-table queries.
USERS_BY_COUNTRY_SQL = """
SELECT CASE WHEN address IS NULL THEN NULL
            WHEN position(', ' IN address) = 0 THEN address
            ELSE split_part(address, ', ', -1) END AS country,
       count(*) AS users
FROM user_profiles GROUP BY 1
"""

PROFILE_FIELD_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match({c}, '[\\s\\x0B\\x{{85}}\\p{{Z}}]*')) AS empties,
       count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share
FROM user_profiles"""
    for c in USER_FIELDS
)

REGISTRATION_COHORTS_SQL = r"""
SELECT CASE WHEN regexp_full_match(registered_date,
                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)')
            THEN CAST(date_trunc('month', CAST(registered_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS DATE)
       END AS cohort,
       count(*) AS users
FROM user_profiles GROUP BY 1
"""

USER_DUPLICATE_IDENTITIES_SQL = r"""
WITH keyed AS (
  SELECT id, lower(nfc_normalize(trim(email))) AS email_key FROM user_profiles)
SELECT email_key, count(DISTINCT id) AS ids, list_sort(list(DISTINCT id)) AS id_list
FROM keyed WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key HAVING count(DISTINCT id) > 1
"""


def user_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every user with the time span in which it was valid; a NULL start is the stored table."""
    return user_versions(_profiles(spark, data_dir), accepted_users(_messages(spark, data_dir)))


def user_versions(profiles: DataFrame, accepted: DataFrame) -> DataFrame:
    """All versions per id: ``version``, ``valid_from``, ``valid_to``, ``is_current`` and the 12 fields.

    A message opens a version only if it changes a field; of messages with equal
    id and time the one with the greatest (partition, offset) counts. Versions are
    ordered within each minute of an id first, and one summary row per minute
    carries the order across minutes, so an id with very many messages is spread
    over many tasks.
    """
    fields = F.struct(*USER_VALUE_FIELDS)
    stored = profiles.select("id", F.lit(None).cast("timestamp").alias("valid_from"), fields.alias("row"))
    sent = accepted.groupBy("id", F.col("timestamp").alias("valid_from")).agg(
        F.max_by(fields, F.struct("partition", "offset")).alias("row")
    )
    # Minute 0 holds the stored row, which comes before every message.
    minute = F.coalesce(F.unix_micros(minute_of(F.col("valid_from"))), F.lit(-(1 << 62)))
    rows = stored.unionByName(sent).withColumn("minute", minute)
    inside = Window.partitionBy("id", "minute").orderBy("valid_from")
    across = Window.partitionBy("id").orderBy("minute")

    last = rows.groupBy("id", "minute").agg(F.max_by("row", F.coalesce(F.unix_micros("valid_from"), F.lit(0))).alias("last"))
    carried = last.select("id", "minute", F.lag("last").over(across).alias("carried"))
    before = F.coalesce(F.lag("row").over(inside), F.col("carried"))
    changed = (
        rows.join(carried, ["id", "minute"])
        .withColumn("before", before)
        .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("row")))
        .select("id", "minute", "valid_from", "row")
    )
    summary = changed.groupBy("id", "minute").agg(F.count("*").alias("n"), F.min("valid_from").alias("first"))
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "id", "minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("versions"), F.lead("first").over(across).alias("next")
    )
    valid_to = F.coalesce(F.lead("valid_from").over(inside), F.col("next"))
    return (
        changed.join(summary, ["id", "minute"])
        .withColumn("version", (F.col("versions") + F.row_number().over(inside)).cast("int"))
        .withColumn("valid_to", valid_to)
        .select("id", "version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "row.*")
    )


def address_city(address: Column) -> Column:
    """The city of a one-line address of exactly five parts; NULL for any other address."""
    parts = F.split(address, ", ", -1)
    return F.when(F.size(parts) == 5, parts[2])


def users_local_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored user with the newest minute mean of the city they live in, if there is one."""
    readings = accepted_readings(read_table(spark, data_dir, WEATHER_TOPIC))
    newest = latest_by_key(
        tumbling_average(readings, 60), ["city"], ["window_start"], ["window_start", "reading_count", "average_temperature"]
    )
    users = user_store_final(spark, data_dir).select("id", address_city(F.col("address")).alias("city"))
    # One row for each city on the right: a city with very many users can be split over tasks.
    return users.join(newest, "city", "left").select("id", "city", "window_start", "reading_count", "average_temperature")
