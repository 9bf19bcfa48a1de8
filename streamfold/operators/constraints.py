"""Validation against the target tables' constraints, before any write.

A database would refuse the row at insert time and fail the batch; here
each row gets the list of rules it breaks, so the writer can set the
refused rows aside and write the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import RESULT_CITY_MAX_CHARS


def _rules(*checks: tuple[str, Column]) -> Column:
    listed = F.array(*[F.when(broken, F.lit(name)) for name, broken in checks])
    return F.filter(listed, lambda x: x.isNotNull())


def result_rule_violations(
    city: str = "city", average: str = "average_temperature", max_chars: int = RESULT_CITY_MAX_CHARS
) -> Column:
    """Rules of the results table a row breaks, in order: null_city, long_city, null_average."""
    return _rules(
        ("null_city", F.col(city).isNull()),
        ("long_city", F.char_length(F.col(city)) > max_chars),
        ("null_average", F.col(average).isNull()),
    )


def result_violations(results: DataFrame) -> DataFrame:
    """Result rows that break a results-table rule, with the rules and the city length.

    City length counts Unicode code points, so 255 passes and 256 fails.
    """
    checked = results.select(
        "window_start",
        "city",
        F.char_length("city").cast("int").alias("city_length"),
        result_rule_violations().alias("violations"),
    )
    return checked.where(F.size("violations") > 0)


def split_valid_results(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows the results table accepts, refused rows with their ``violations``)."""
    checked = results.withColumn("violations", result_rule_violations())
    ok = checked.where(F.size("violations") == 0).drop("violations")
    refused = checked.where(F.size("violations") > 0)
    return ok, refused
