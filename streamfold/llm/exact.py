"""Exact duplicates by naming blocks of text until each text has one number.

White space is removed and the rest is cut into blocks of a fixed size. Equal
blocks get the same whole number: within each hash bucket the blocks are sorted
and counted. Adjacent names are then paired and the pairs named in the same way,
until one name is left for each text. Two texts have the same name after the
same number of steps exactly when all their blocks are equal; no two texts can
collide, as they could under a fingerprint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.session import cut_lineage

#: Bytes of a block.
BLOCK = 8192
#: A block that makes up more than this share of all blocks is named apart, from a broadcast table.
FREQUENT = 1 / 2048
#: Blocks or pairs sorted together, on average.
BUCKET_ROWS = 128


def _ranked(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df`` with ``name``: a whole number that equal keys share and others do not."""
    buckets = rows // BUCKET_ROWS + 1
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy(*keys)).cast("long")
    return df.withColumn("bucket", bucket).withColumn("name", rank * buckets + F.col("bucket")).drop("bucket")


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """Replace ``block`` by ``name``; blocks that very many texts share do not meet in one task."""
    counts = blocks.groupBy(F.xxhash64("block").alias("h")).count()
    total = blocks.count()
    frequent = [r["h"] for r in counts.where(F.col("count") > max(100, total * FREQUENT)).collect()]
    if not frequent:
        return _ranked(blocks, ["block"], total).drop("block")
    is_frequent = F.xxhash64("block").isin(frequent)
    table = blocks.where(is_frequent).select("block").distinct()  # 1 / FREQUENT blocks at most, but for hash collisions
    names = table.withColumn("name", -F.row_number().over(Window.orderBy("block")).cast("long"))
    return (
        _ranked(blocks.where(~is_frequent), ["block"], total)
        .drop("block")
        .unionByName(blocks.where(is_frequent).join(F.broadcast(names), "block").drop("block"))
    )


def _name_pairs(names: DataFrame) -> DataFrame:
    """One step up: names 2k and 2k+1 of each text become the name k of their pair."""
    side = F.col("pos") % 2
    pairs = names.groupBy("row", F.floor(F.col("pos") / 2).alias("pos")).agg(
        F.max(F.when(side == 0, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(0)).alias("right"),
    )
    pairs = cut_lineage(pairs)
    known = pairs.select("left", "right").distinct()
    known = cut_lineage(_ranked(known, ["left", "right"], pairs.count()))
    return pairs.join(known, ["left", "right"]).select("row", "pos", "name")


def exact_groups(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``) with its group of equal texts.

    Texts are compared without spaces, tabs, line breaks, vertical tabs and form
    feeds; null counts as empty, and all empty texts are equal. ``keep_id`` is the
    ``doc_id`` of the row to keep: the longest text as written, then the smallest
    id; of rows repeated with the same id, ``kept`` is true for one. A column
    ``row`` with unique numbers may tell the rows apart, and is returned then.
    """
    own_rows = "row" in docs.columns
    stripped = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", "")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("row") if own_rows else F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("points"),
        stripped.cast("binary").alias("bytes"),
    )
    count = F.greatest(F.ceil(F.octet_length("bytes") / block), F.lit(1)).cast("int")
    cut = F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: F.substring(F.col("bytes"), i * block + 1, F.lit(block))
    )
    sha = F.sha2("bytes", 256).alias("sha")
    blocks = texts.select("row", "doc_id", "points", sha, count.alias("n"), F.posexplode(cut).alias("pos", "block"))
    first = F.col("pos") == 0
    named = cut_lineage(
        _name_blocks(
            blocks.select(
                "row", "pos", "n", "block", F.when(first, F.struct("doc_id", "points", "sha")).alias("facts")
            )
        )
    )
    done = named.where(F.col("n") == 1).select("row", F.lit(0).alias("step"), "name")
    rest, step = named.where(F.col("n") > 1).select("row", "pos", "n", "name"), 0
    size = rest.agg(F.max("n")).first()[0] or 1
    sizes = rest.where(F.col("pos") == 0).select("row", "n")
    names = rest.select("row", "pos", "name")
    while size > 1:
        names, step, size = cut_lineage(_name_pairs(names)), step + 1, (size + 1) // 2
        ended = sizes.where((F.col("n") <= 2**step) & (F.col("n") > 2 ** (step - 1)))
        done = done.unionByName(names.join(ended, "row").select("row", F.lit(step).alias("step"), "name"))
        names = names.join(sizes.where(F.col("n") > 2**step), "row", "left_semi")
    facts = named.where(first).select("row", "facts.*")
    groups = _with_keepers(facts.join(done, "row"))
    return groups if own_rows else groups.drop("row")


def _with_keepers(named: DataFrame) -> DataFrame:
    named = cut_lineage(named)
    best = F.max(F.struct("points", (-F.col("doc_id")).alias("least"), (-F.col("row")).alias("row")))
    groups = named.groupBy("step", "name").agg(F.count("*").alias("group_size"), best.alias("best"))
    groups = cut_lineage(groups)  # a join of two stored tables lets Spark split a group that is far larger than others
    return named.join(groups, ["step", "name"]).select(
        "doc_id",
        (-F.col("best.least")).alias("keep_id"),
        "group_size",
        (F.col("row") == -F.col("best.row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
        "row",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of texts that are equal but for white space."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))


#: The same in SQL, with the text itself as the key of a group.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS points,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS body
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY body ORDER BY points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER (PARTITION BY body ORDER BY points DESC, doc_id) = 1 AS kept,
       sha256(body) AS text_sha256
FROM d
"""
