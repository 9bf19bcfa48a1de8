"""Shards of equal size that keep linked documents together, by balanced label propagation.

Linked documents start next to each other, in shards of equal numbers. In each
round, they move towards the shard where most of their neighbours are, as long as
that shard has room or as many want to leave it for theirs; a group too large for
one shard fills the next. Documents
without links cost nothing wherever they are, so they fill the shards up in the
end, and the numbers of documents differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.session import cut_lineage

#: Rows that are numbered together.
BUCKET_ROWS = 500


def _numbered(df: DataFrame, within: str, order: Column, buckets: int) -> DataFrame:
    """``df`` with ``number``: 0, 1, 2 and so on within each value of ``within``.

    Buckets of rows are numbered apart and put one after another, so that no
    task needs all rows of a value.
    """
    df = df.withColumn("bucket", F.pmod(order, F.lit(buckets)))
    before = Window.partitionBy(within).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(within, "bucket").count().withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    ).drop("count")
    own = F.row_number().over(Window.partitionBy(within, "bucket").orderBy(order, "row")) - 1
    return (
        df.withColumn("own", own)
        .join(starts, [within, "bucket"])
        .withColumn("number", F.col("start") + F.col("own"))
        .drop("bucket", "start", "own")
    )


def propagate(links: DataFrame, capacity: list[int], rounds: int | None = None) -> DataFrame:
    """Move linked documents together: ``row`` and its ``shard`` for every row of ``links``.

    ``links`` holds ``row`` (unique id), ``hub`` (what a document shares with its
    neighbours; it may have several) and ``shard`` (where it starts). ``capacity``
    says how many documents each shard takes. By default there are enough rounds
    for one group to fill all shards. Full shards trade equal numbers.
    """
    shards, idle = len(capacity), 0
    links = cut_lineage(links)
    for turn in range(rounds or 2 * shards + 2):
        held = links.select("row", "shard").distinct().groupBy("shard").count()
        held = {r["shard"]: r["count"] for r in held.collect()}
        room = [max(0, c - held.get(s, 0)) for s, c in enumerate(capacity)]
        full = [s for s in range(shards) if held.get(s, 0) >= 0.98 * capacity[s]]
        members = links.groupBy("hub", "shard").count()
        # Groups with as many members here as there decide anew in each round, so trades come up both ways.
        choice = F.struct("count", F.xxhash64(F.lit(turn), "hub", "shard").alias("tie"), "shard")
        large = F.col("size") > min(capacity) / 8
        wanted = (
            members.groupBy("hub")
            .agg(
                F.max(choice).alias("first"),
                F.max(F.when(~F.col("shard").isin(full), choice)).alias("open"),
                F.sum("count").alias("size"),
            )
            .withColumn("best", F.when(large, F.col("open")).otherwise(F.col("first")))
            .select("hub", F.col("best.shard").alias("to"), F.col("best.count").alias("weight"), "size")
        )
        wishes = links.join(cut_lineage(wanted), "hub")
        wishes = wishes.groupBy("row", "shard").agg(
            F.max(F.struct("weight", "to", "size", "hub")).alias("wish")
        ).select("row", "shard", "wish.to", "wish.size", "wish.hub")
        moving = cut_lineage(wishes.where((F.col("to") != F.col("shard")) & ~(large & F.col("shard").isin(full))))
        flow = {(r["shard"], r["to"]): r["count"] for r in moving.groupBy("shard", "to").count().collect()}
        if not flow:
            break
        # Two shards trade as many as want to go both ways; the others share the room that is left.
        over = {(s, t): n - min(n, flow.get((t, s), 0)) for (s, t), n in flow.items()}
        asked = [sum(n for (_, t), n in over.items() if t == shard) for shard in range(shards)]
        share = [0.0] * shards**2
        for (s, t), n in flow.items():
            share[s * shards + t] = (n - over[s, t] + over[s, t] * min(1.0, room[t] / max(asked[t], 1))) / n
        idle = 0 if any(share) else idle + 1
        if idle == 2:
            break
        together = F.when(large, F.xxhash64(F.lit(turn), "row")).otherwise(F.xxhash64(F.lit(turn), "hub"))
        drawn = F.pmod(together, F.lit(1 << 20)) / float(1 << 20)
        allowed = F.element_at(F.lit(share), F.col("shard") * shards + F.col("to") + 1)
        moved = moving.where(drawn < allowed).select("row", "to")
        links = cut_lineage(
            links.join(moved, "row", "left").select("row", "hub", F.coalesce("to", "shard").alias("shard"))
        )
    return links.select("row", "shard").distinct()


def _side_by_side(hubs: DataFrame, shards: int, buckets: int) -> DataFrame:
    """``hubs`` with a ``shard`` to start in: groups stand in a row that is cut into equal parts.

    Only groups are numbered, not their rows, so a large one is no more work. A
    row with several hubs stands with the smallest.
    """
    homes = cut_lineage(hubs.groupBy("row").agg(F.min("hub").alias("home")))
    groups = homes.groupBy("home").count().withColumn("bucket", F.pmod(F.xxhash64("home"), F.lit(buckets)))
    groups = cut_lineage(groups)
    sizes = groups.groupBy("bucket").agg(F.sum("count").alias("held"), F.lit(0).alias("all"))
    before = Window.partitionBy("all").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("bucket").orderBy("home").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("start") + F.coalesce(F.sum("count").over(inside), F.lit(0))
    placed = groups.join(starts, "bucket").select("home", "count", first.alias("first"))
    total = groups.agg(F.sum("count")).first()[0] or 1
    drawn = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) / float(1 << 30)
    shard = F.floor((F.col("first") + F.floor(drawn * F.col("count"))) * shards / total).cast("int")
    return hubs.join(homes.join(placed, "home").select("row", shard.alias("shard")), "row")


def balanced_shards(docs: DataFrame, hubs: DataFrame, shards: int) -> DataFrame:
    """``row``, ``shard`` and ``slot`` of every row of ``docs``; shard sizes differ by one at most.

    ``docs`` holds the unique ids ``row``. ``hubs`` links them: rows with the same
    ``hub`` belong together. Slots count the rows of a shard from 0 without gaps.
    """
    total = docs.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    buckets = total // BUCKET_ROWS // shards + 1
    placed = propagate(_side_by_side(hubs.select("row", "hub"), shards, buckets * shards), capacity)
    ranked = cut_lineage(_numbered(placed, "shard", F.xxhash64("row"), buckets))
    fits = F.col("number") < F.element_at(F.lit(capacity), F.col("shard") + 1)
    settled = ranked.where(fits).select("row", "shard", F.col("number").alias("slot"))
    held = {r["shard"]: r["count"] for r in settled.groupBy("shard").count().collect()}
    rest = docs.select("row").join(settled.select("row"), "row", "left_anti").withColumn("all", F.lit(0))
    rest = _numbered(rest, "all", F.xxhash64("row"), buckets * shards)
    first, ranges = 0, []
    for s, size in enumerate(capacity):
        free = size - held.get(s, 0)
        ranges.append((first, first + free, s, held.get(s, 0)))
        first += free
    place = F.filter(
        F.array(*[F.struct(*[F.lit(v).cast("long").alias(n) for v, n in zip(r, "abst", strict=True)]) for r in ranges]),
        lambda r: (r.a <= F.col("number")) & (F.col("number") < r.b),
    )[0]
    filled = rest.select("row", "number", place.alias("p")).select(
        "row", F.col("p.s").cast("int").alias("shard"), (F.col("p.t") + F.col("number") - F.col("p.a")).alias("slot")
    )
    return settled.unionByName(filled)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """All documents in ``shards`` shards with equal numbers of rows, equal texts together where they fit.

    ``size`` is the number of bytes of the text plus one; null counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = cut_lineage(
        spark.read.parquet(f"{data_dir}/documents.parquet").select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.substring(F.sha2(text, 256), 1, 32).alias("hub"),
        )
    )
    shared = cut_lineage(docs.groupBy("hub").count().where("count > 1").select("hub"))
    placed = balanced_shards(docs.select("row"), docs.select("row", "hub").join(shared, "hub"), shards)
    return docs.join(placed, "row").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
