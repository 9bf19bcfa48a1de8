"""One row per message.

A topic landed twice at the same position holds exact copies; every
count must see such a message once. Deduplication keys on the position,
which spreads evenly over the cluster (no position is ever hot), and is
done after projecting to the columns a query needs so the shuffle stays
narrow.
"""

from pyspark.sql import DataFrame

from ..schemas import POSITION


def one_per_message(df: DataFrame) -> DataFrame:
    """Keep one row per topic position.

    Rows landed at the same position are exact copies, so a whole-row
    ``distinct`` is the same as keeping one row per position. It plans as a
    hash aggregate on the row (partial before the shuffle), whereas
    keeping the first row per position needs a sort-based aggregate.
    ``df`` must carry the position columns.
    """
    missing = [c for c in POSITION if c not in df.columns]
    if missing:
        raise ValueError(f"one_per_message needs the position columns, missing {missing}")
    return df.distinct()


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key where rows with equal keys are exact copies."""
    missing = [c for c in keys if c not in df.columns]
    if missing:
        raise ValueError(f"one_per_key needs the key columns, missing {missing}")
    return df.distinct()
