"""Decoded weather readings: the shared input of every weather query."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import is_null_literal, with_lenient_reading, with_strict_reading
from ..operators.dedup import one_per_message
from ..schemas import POSITION


def strict_rows(messages: DataFrame, drop_null_literal: bool = True) -> DataFrame:
    """Strict decode of every landed row, copies included.

    Columns: topic, partition, offset, timestamp, city, temperature,
    defaulted, reason. A payload that is the JSON literal ``null`` yields
    no reading and, unless ``drop_null_literal`` is false, no row.
    """
    real = messages
    if drop_null_literal:
        real = messages.where(~F.coalesce(is_null_literal(F.col("value")), F.lit(False)))
    decoded = with_strict_reading(real.select(*POSITION, "timestamp", "value"), out="r")
    return decoded.select(*POSITION, "timestamp", "r.city", "r.temperature", "r.defaulted", "r.reason")


def decode_strict(messages: DataFrame) -> DataFrame:
    """Every message, each position once, with its strict decode."""
    return one_per_message(strict_rows(messages))


def accepted_readings(messages: DataFrame) -> DataFrame:
    """Accepted readings, each message once.

    Rejected rows are dropped before the deduplication shuffle; copies of
    a message decode alike, so the order does not change the result.
    """
    kept = strict_rows(messages).where(F.col("reason").isNull()).drop("reason")
    return one_per_message(kept)


def decode_lenient(messages: DataFrame) -> DataFrame:
    """Every message (each position once) with its lenient decode."""
    decoded = with_lenient_reading(messages.select(*POSITION, "value"), out="r")
    return one_per_message(decoded.select(*POSITION, "r.city", "r.temperature"))
