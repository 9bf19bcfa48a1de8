"""Order-dependent measures along each topic partition, without hot tasks.

"The greatest timestamp seen at a lower offset" and "the next present
offset" are prefix scans along a topic partition. A plain window over
``partitionBy(topic, partition)`` would put a whole partition, which can
hold a third of a topic, into one task. Instead offsets are cut into
fixed-size ranges: the scan runs per range (bounded size, spread over the
cluster), and a small per-range summary carries what earlier or later
ranges contribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per range; bounds the rows one window task sorts.
DEFAULT_RANGE = 1 << 20


def _with_range(df: DataFrame, order: str, range_size: int) -> DataFrame:
    return df.withColumn("_range", F.floor(F.col(order) / F.lit(range_size)))


def with_earlier_max(
    df: DataFrame,
    group: list[str],
    order: str,
    value: str,
    out: str = "earlier_max",
    range_size: int = DEFAULT_RANGE,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``group``
    with a strictly lower ``order`` (NULL for the first row).

    ``order`` must be unique within a group (deduplicate first).
    """
    ranged = _with_range(df, order, range_size)
    per_range = ranged.groupBy(*group, "_range").agg(F.max(value).alias("_range_max"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(*group, "_range", F.max("_range_max").over(before).alias("_carried"))
    inside = Window.partitionBy(*group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_inside", F.max(value).over(inside))
    joined = scanned.join(carried, [*group, "_range"], "left")
    return joined.withColumn(out, F.greatest("_inside", "_carried")).drop("_range", "_inside", "_carried")


def offset_gaps(
    positions: DataFrame,
    group: list[str],
    order: str = "offset",
    range_size: int = DEFAULT_RANGE,
) -> DataFrame:
    """Maximal runs of missing ``order`` values strictly inside each group.

    ``positions`` holds ``group`` columns and ``order``; repeats are
    ignored. Returns ``group``, ``gap_start``, ``gap_end``, ``missing``.
    """
    distinct = _with_range(positions.select(*group, order).distinct(), order, range_size)
    per_range = distinct.groupBy(*group, "_range").agg(F.min(order).alias("_first"))
    after = Window.partitionBy(*group).orderBy("_range")
    next_first = per_range.select(
        *group, "_range", F.lead("_first").over(after).alias("_next_range_first")
    )
    inside = Window.partitionBy(*group, "_range").orderBy(order)
    scanned = distinct.withColumn("_next", F.lead(order).over(inside))
    joined = scanned.join(next_first, [*group, "_range"], "left")
    nxt = F.coalesce(F.col("_next"), F.col("_next_range_first"))
    gaps = joined.where(nxt > F.col(order) + 1).select(
        *group,
        (F.col(order) + 1).alias("gap_start"),
        (nxt - 1).alias("gap_end"),
    )
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)
