"""Keyed upsert as a query: a base table plus newer full-row writes.

Each accepted write replaces the whole row of its key, NULLs included;
writes apply after the base table, and among writes to one key the
greatest order wins. The result is one ``max_by`` aggregation over the
union of base and writes, so it does not depend on how writes were
batched and a hot key costs one candidate per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .latest import latest_by_key


def apply_upserts(
    base: DataFrame, writes: DataFrame, key: str, order: list[str], values: list[str]
) -> DataFrame:
    """The keyed table after ``writes`` are applied on top of ``base``."""
    order_types = {f.name: f.dataType for f in writes.schema.fields if f.name in order}
    base_rows = base.select(
        key,
        *values,
        F.lit(0).alias("_source"),
        *[F.lit(None).cast(order_types[o]).alias(o) for o in order],
    )
    write_rows = writes.select(key, *values, F.lit(1).alias("_source"), *order)
    return latest_by_key(base_rows.unionByName(write_rows), [key], ["_source", *order], values)


def conform(rows: DataFrame, columns: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """``rows`` with exactly ``columns``: missing ones become NULL, extra ones are dropped.

    This is the shape of a full-row write: a field the writer did not send
    overwrites the stored value with NULL.
    """
    types = types or {}
    present = set(rows.columns)
    return rows.select(
        *[
            F.col(c) if c in present else F.lit(None).cast(types.get(c, "string")).alias(c)
            for c in columns
        ]
    )


def upsert_rows(
    table: DataFrame, rows: DataFrame, key: str, order: list[str], values: list[str]
) -> DataFrame:
    """Bulk full-row upsert of ``rows`` (any columns) into ``table`` by ``key``.

    Columns of the table missing from ``rows`` are written as NULL; columns
    the table lacks are ignored; the greatest ``order`` wins among rows of
    one key.
    """
    order_types = {f.name: f.dataType.simpleString() for f in rows.schema.fields if f.name in order}
    writes = conform(rows, [key, *values, *order], order_types)
    return apply_upserts(table, writes, key, order, values)
