"""Near duplicates: every pair of texts whose sets of word n-grams are similar enough.

Texts are compared as sets of n-grams, with equal sets taken together first. Sets
are then joined in two ways. A small set is looked up under the keys of its
subsets that lack one n-gram: a similar smaller set equals one of them. A large
set is cut into parts by the hash of each n-gram, more parts than there are
n-grams in which similar sets of its size can differ, so that they share at least
one whole part; the inverted lists of parts say which sets do. Similar sets share
many parts, so each set leaves out those that most others have: a passage that many
texts quote does not bring them together. Which sizes count as small depends on the cost of both ways in the data. Sets that meet in
some list form a family. A large family is split first: short bit vectors give a
lower bound of how many n-grams two sets differ in, and only sets that may be
similar stay together. Within a family the exact similarity of all pairs is worked
out from inverted lists in memory, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.llm.batches import SLICE_BYTES, map_slices, text_slices, utf8
from streamfold.llm.components import components
from streamfold.session import cut_lineage

#: Largest sets that may be looked up by their subsets, however similar they have to be; each n-gram makes a key.
SMALL = 12
#: Set sizes from one band to the next grow by a quarter and more; sets of 80 percent in common are at most one band apart.
BANDS = np.unique(np.append(np.arange(1, 6), np.ceil(5 * 1.26 ** np.arange(1, 110)))).astype(np.int64)
#: Bits of a part's key that tell the band it was cut for.
BAND_BITS = 7
#: N-grams that a part should have to be worth a list entry.
STRONG = 4
#: List entries that one task takes together, on average.
BUCKET_ENTRIES = 100_000
#: Texts compared with each other at once, and the n-grams they may have in all.
BLOCK, BLOCK_GRAMS = 2048, 2_000_000
#: The same for bit vectors, which take a thirtieth of the room.
BLOCK_VECTORS, BLOCK_VECTOR_GRAMS = 8192, 30_000_000

_U = np.uint64
_P = 0x9E3779B97F4A7C15
_STEP = pow(_P, -1, 1 << 64)
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=2)
def _table(base: int) -> np.ndarray:
    return _powers(base, SLICE_BYTES)


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to ``n - 1`` of ``base``, modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _first_powers(base: int, n: int) -> np.ndarray:
    return _table(base)[:n] if n <= SLICE_BYTES else _powers(base, n)


def ngram_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each text as 64-bit hashes: the texts' numbers and the hashes, sorted by text.

    Words are what stands between white space, with A to Z in lower case. A text
    with fewer than ``words`` words has them all as its only n-gram.
    """
    raw, ends = utf8(column)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    cut = np.zeros(len(raw) + 1, bool)
    cut[ends] = True
    opens, closes = ~blank, ~blank
    opens[1:] &= blank[:-1] | cut[1:-1]
    closes[:-1] &= blank[1:] | cut[1:-1]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(_VALUES[raw] * _first_powers(_P, len(raw)), dtype=np.uint64)])
    word = _mixed((sums[last] - sums[first]) * _first_powers(_STEP, len(raw))[first])
    text = np.searchsorted(ends, first, side="right") - 1
    count = np.bincount(text, minlength=len(ends) - 1)
    start = np.cumsum(count) - count
    at = np.flatnonzero(np.arange(len(word)) - start[text] <= count[text] - words) if len(word) else first
    grams = np.zeros(len(at), _U)
    for k in range(words):
        grams = grams * _U(_P) + word[at + k]
    few = np.flatnonzero((count > 0) & (count < words))
    short = np.full(len(few), 77, _U) + count[few].astype(_U)
    for k in range(words - 1):
        more = count[few] > k
        short[more] = short[more] * _U(_P) + word[start[few[more]] + k]
    owner, grams = np.concatenate([text[at], few]), _mixed(np.concatenate([grams, short]))
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1])
    return owner[new], grams[new]


def parity_vectors(owner: np.ndarray, grams: np.ndarray, size: np.ndarray) -> list[bytes]:
    """For each set, which of its hash slots hold an odd number of n-grams, as bits.

    An n-gram that only one of two sets has changes one bit, so two vectors differ
    in no more bits than the sets do in n-grams. There are at least 1.5 slots for
    each n-gram, and their number is a power of two, so a vector can be folded.
    """
    width = 1 << np.ceil(np.log2(np.maximum(size * 1.5 / 64, 1))).astype(np.int64)
    ends = np.cumsum(width)
    bits = np.zeros(int(width.sum()), _U)
    slot = grams % (width[owner] * 64).astype(_U)
    np.bitwise_xor.at(bits, (ends - width)[owner] + (slot >> _U(6)).astype(np.int64), _U(1) << (slot & _U(63)))
    return [v.tobytes() for v in np.split(bits, ends[:-1])] if len(size) else []


def _folded(vectors: list[bytes]) -> np.ndarray:
    """Vectors as rows of one array, all folded to the length of the shortest."""
    length = np.array([len(v) for v in vectors]) // 8
    least = int(length.min())
    rows = np.empty((len(vectors), least), _U)
    for n in np.unique(length):
        at = np.flatnonzero(length == n)
        longer = np.frombuffer(b"".join(vectors[k] for k in at), _U).reshape(len(at), -1, least)
        rows[at] = np.bitwise_xor.reduce(longer, axis=1)
    return rows


def _described(docs: DataFrame, words: int, most: int) -> DataFrame:
    """For each text: size, 128-bit hash and bit vector of its set, and the keys of its subsets for up to ``most`` n-grams."""

    def start():
        def apply(part):
            owner, grams, size, one = _sets(part, words)
            two = np.zeros(len(size), _U)
            np.bitwise_xor.at(two, owner, _mixed(grams + _U(1)))
            small = (size <= most)[owner]
            ends = np.concatenate([[0], np.cumsum(np.where(size <= most, size, 0))])
            subsets = (one[owner] ^ grams)[small].view(np.int64)
            return {
                "doc_id": part.column("doc_id"),
                "size": size,
                "one": one.view(np.int64),
                "two": two.view(np.int64),
                "subsets": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(subsets)),
                "bits": pa.array(parity_vectors(owner, grams, size), pa.binary()),
            }

        return apply

    return map_slices(docs, "text", start, "doc_id long, size long, one long, two long, subsets array<long>, bits binary")


def _sets(part: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owners and hashes of the n-grams of a batch, and for each text the size and the hash of its set."""
    owner, grams = ngram_sets(part.column("text"), words)
    one = np.zeros(part.num_rows, _U)
    np.bitwise_xor.at(one, owner, grams)
    return owner, grams, np.bincount(owner, minlength=part.num_rows), one


def _most_small(percent: int) -> int:
    """The largest size up to which similar sets differ in one n-gram at most, but no more than ``SMALL``."""
    return max(size for size in range(SMALL + 1) if _parts(np.array([size]), percent)[1][0] <= 1)


def _boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest set size to look up by subsets, so that both ways together cost least; ``sizes`` counts the sets.

    A subset costs one look-up, and so does the set itself; a list entry costs
    one, too, and each set that it finds has to be compared n-gram by n-gram.
    Sets just below the boundary may be similar to larger ones and go both ways.
    """
    most = _most_small(percent)
    size = np.arange(1, most + 1)
    count = np.array([sizes.get(int(k), 0) for k in size])
    looked_up = count * np.where((size - 1) * 100 >= size * percent, size + 1, 0)
    listed = count * (np.bincount(part_keys(*_one_of_each(size), percent)[1], minlength=most) + size)
    cost = [looked_up[:k].sum() + listed[size >= _least_listed(k, percent)].sum() for k in range(most + 1)]
    return most - int(np.argmin(cost[::-1]))


def _one_of_each(size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owners, n-grams and sizes of one example set of each size."""
    return np.repeat(np.arange(len(size)), size), _mixed(np.arange(1, size.sum() + 1).astype(_U)), size


def _least_listed(small: int, percent: int) -> int:
    """The size of the smallest sets that can be similar to one of more than ``small`` n-grams."""
    return -(-percent * (small + 1) // 100)


def _parts(largest: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of parts for sets up to the given size, and how many n-grams similar ones can differ in."""
    differ = 2 * largest * (100 - percent) // (100 + percent)
    return differ + differ // 2 + 3, differ


def _common_parts(largest: np.ndarray, percent: int) -> np.ndarray:
    """How many of its commonest parts a set may leave out, of those that similar sets share at least."""
    parts, differ = _parts(largest, percent)
    return (parts - differ) * 7 // 10


def part_keys(
    owner: np.ndarray, grams: np.ndarray, size: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of each set, and which set each belongs to; similar sets share a key at least.

    Of two similar sets the larger one's band decides how both are cut, so a set
    near the end of its band is also cut as the next band needs it. Parts with few
    n-grams say little, and have no key as long as enough others are left: similar
    sets share more parts than either leaves out, here and as too common later on, so
    also one that both keep. The last bits of a key are the band.
    """
    keys, sets = [], []
    own = np.searchsorted(BANDS, size, side="right") - 1
    for band, able in ((own, size > 0), (own + 1, (size > 0) & (100 * size >= percent * BANDS[own + 1]))):
        parts, differ = _parts(BANDS[band + 1] - 1, percent)
        weak = parts - differ - _common_parts(BANDS[band + 1] - 1, percent)
        parts = np.where(able, parts, 0)
        first = np.cumsum(parts) - parts
        mine = able[owner]
        at = first[owner[mine]] + (grams[mine] % parts[owner[mine]].astype(_U)).astype(np.int64)
        total = int(parts.sum())
        value, held = np.zeros(total, _U), np.bincount(at, minlength=total)
        np.bitwise_xor.at(value, at, grams[mine])
        of = np.repeat(np.arange(len(size)), parts)
        least = np.zeros(len(size), np.int64)
        for grams_held in range(1, STRONG + 1):
            weaker = np.bincount(of[held < grams_held], minlength=len(size))
            least[weaker < weak] = grams_held
        sent = held >= least[of]
        place = (np.arange(total) - first[of]).astype(_U) + band[of].astype(_U) * _U(1 << 32)
        keys.append((_mixed(value + _mixed(place)) << _U(BAND_BITS) | band[of].astype(_U))[sent])
        sets.append(of[sent])
    return np.concatenate(keys), np.concatenate(sets)


def _shared(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries whose key several sets have, each once, and how many have it."""
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
    keys, sets = keys[new], sets[new]
    _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    several = count[at] > 1
    return keys[several], sets[several], count[at][several]


def _meetings(docs: DataFrame, words: int, percent: int, least: int, total: int) -> DataFrame:
    """Links ``a``, ``b`` between the hashes of sets that have a part in common, but for each set's commonest parts.

    List entries travel packed, one row for each batch and range of keys, until it is
    known which parts several sets have.
    """
    bits = max(1, int(np.log2(total * 0.4 / BUCKET_ENTRIES + 1)) + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                owner, grams, size, one = _sets(part, words)
                first = np.zeros(len(size), bool)
                first[np.unique(one, return_index=True)[1]] = True
                listed = first & (size >= least)
                mine = listed[owner]
                keys, sets = part_keys(owner[mine], grams[mine], np.where(listed, size, 0), percent)
                order = np.argsort(keys)
                keys, sets = keys[order], one[sets[order]]
                ends = np.searchsorted(keys >> _U(64 - bits), np.arange(1, 1 << bits).astype(_U))
                rows = [
                    {"bucket": k, "x": x.tobytes(), "y": y.tobytes()}
                    for k, (x, y) in enumerate(zip(np.split(keys, ends), np.split(sets, ends), strict=True))
                    if len(x)
                ]
                yield pa.RecordBatch.from_pylist(
                    rows, schema=pa.schema([("bucket", pa.int64()), ("x", pa.binary()), ("y", pa.binary())])
                )

    def meet(bucket: pa.Table) -> pa.Table:
        x, y = (np.frombuffer(b"".join(bucket.column(c).to_pylist()), np.int64) for c in ("x", "y"))
        return pa.table(dict(zip(("key", "node", "sets"), _shared(x, y), strict=True)))

    dealt = docs.select("text").mapInArrow(deal, "bucket long, x binary, y binary")
    shared = dealt.groupBy("bucket").applyInArrow(meet, "key long, node long, sets long")
    shared = shared.withColumn("band", F.col("key").bitwiseAND((1 << BAND_BITS) - 1).cast("int"))
    common = F.lit(_common_parts(BANDS[1:] - 1, percent).tolist())
    by_sets = Window.partitionBy("node", "band").orderBy(F.desc("sets"), "key")
    rare = shared.withColumn("place", F.row_number().over(by_sets)).where(F.col("place") > F.element_at(common, F.col("band") + 1))
    main = F.max(F.struct("sets", "key")).over(Window.partitionBy("node", "band"))
    # Sets with the same main part are linked by it, so of those that also share another part, one is linked there.
    by_main = Window.partitionBy("key").orderBy("main", "node")
    return (
        rare.withColumn("main", main["key"])
        .select(
            F.col("node").alias("a"),
            F.first("node").over(by_main).alias("b"),
            ((F.col("key") == F.col("main")) | (F.lag("main").over(by_main) != F.col("main"))).alias("needed"),
        )
        .where("needed AND a <> b")
        .select("a", "b")
    )


def _compare(percent: int):
    """A function that finds the similar sets among those of one block, and names each after the first it reaches."""

    def run(block: pa.Table) -> pa.Table:
        ids = block.column("doc_id").to_numpy()
        ids, rows = np.unique(ids, return_index=True)
        sets = [np.frombuffer(b, _U) for b in block.column("grams").take(pa.array(rows)).to_pylist()]
        size = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), size)
        gram = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        lists, count = owner[np.argsort(gram, kind="stable")], np.bincount(gram).astype(np.int32)
        first, ends = np.cumsum(count, dtype=np.int32) - count, np.cumsum(size)
        label = np.arange(len(sets))
        for k in range(len(sets)):
            own = gram[ends[k] - size[k] : ends[k]]
            own = own[count[own] > 1]
            if not len(own):
                continue
            n = count[own]
            starts = first[own] - np.cumsum(n, dtype=np.int32) + n
            scan = lists[np.repeat(starts, n) + np.arange(n.sum(), dtype=np.int32)]
            shared = np.bincount(scan, minlength=len(sets))
            alike = np.flatnonzero(100 * shared >= percent * (size[k] + size - shared))
            near = np.unique(label[np.append(alike, k)])
            if len(near) > 1:
                label[np.isin(label, near)] = near[0]
        linked = label != np.arange(len(sets))
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})

    return run


def _maybe_similar(percent: int):
    """A function that links the sets of one block whose bit vectors are near enough for similar sets."""

    def run(block: pa.Table) -> pa.Table:
        size = block.column("size").to_numpy()
        order = np.argsort(size, kind="stable")
        size, ids, top = size[order], block.column("node").to_numpy()[order], block.column("top").to_numpy()[order]
        bits = _folded(block.column("bits").take(pa.array(order)).to_pylist())
        label = np.arange(len(ids))
        least = np.searchsorted(size, -(-percent * size // 100))
        for k in np.flatnonzero(top & (least < label)):
            apart = np.bitwise_count(bits[least[k] : k] ^ bits[k]).sum(axis=1, dtype=np.int64)
            near = apart * (100 + percent) <= (size[least[k] : k] + size[k]) * (100 - percent)
            joined = np.unique(np.append(label[least[k] : k][near], label[k]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
        linked = label != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})

    return run


def _block_pairs(column: str, parts: Column) -> Column:
    """The pairs of parts, out of ``parts``, that the row's own part belongs to; each two parts have one pair."""
    own = F.pmod(F.xxhash64(column), parts).cast("int")
    return F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")),
    )


def _with_roots(named: DataFrame) -> DataFrame:
    """Nodes and their ``family``, with the smallest node of each component, which names it."""
    return named.select("node", F.col("component").alias("family")).union(named.select("component", "component").distinct())


def _split_large(families: DataFrame, vectors: DataFrame, percent: int) -> DataFrame:
    """``families`` (``node``, ``family``, ``size``) with each large one cut into those whose sets may be similar.

    Sets are compared by their bit vectors within a band of sizes and the band
    below it, as similar sets are at most one band apart.
    """
    share = F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_GRAMS)
    large = cut_lineage(families.groupBy("family").agg(share.alias("share")).where("share > 0.5").select("family"))
    if large.isEmpty():
        return families
    members = cut_lineage(families.join(large, "family"))
    band = F.floor(F.log("size") / math.log(100.01 / percent))
    banded = members.withColumn(
        "at",
        F.explode(
            F.array(
                F.struct(band.alias("band"), F.lit(True).alias("top")),
                F.struct((band + 1).alias("band"), F.lit(False).alias("top")),
            )
        ),
    ).select("node", "size", "at.top", F.xxhash64("family", "at.band").alias("group"))
    load = F.greatest(F.count("*") / BLOCK_VECTORS, F.sum("size") / BLOCK_VECTOR_GRAMS)
    parts = banded.groupBy("group").agg(F.ceil(load * 2).cast("int").alias("parts"))
    dealt = (
        banded.join(parts, "group")
        .join(vectors, "node")
        .withColumn("pair", F.explode(_block_pairs("node", F.col("parts"))))
    )
    links = dealt.groupBy("group", "pair").applyInArrow(_maybe_similar(percent), "a long, b long")
    finer = _with_roots(components(links)).join(members.select("node", "size"), "node")
    return cut_lineage(families.join(large, "family", "left_anti").select("node", "family", "size").union(finer))


def _family_links(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all similar texts of each family (``node``, ``family``, ``size``)."""
    share = F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_GRAMS)  # of what may be compared at once
    sizes = cut_lineage(families.groupBy("family").agg(share.alias("share")))
    members = families.join(sizes, "family").select(F.col("node").alias("doc_id"), "family", "share")
    total = sizes.agg(F.sum("share")).first()[0] or 0

    def start():
        def apply(part):
            owner, grams = ngram_sets(part.column("text"), words)
            ends = np.cumsum(np.bincount(owner, minlength=part.num_rows))
            return {
                "doc_id": part.column("doc_id"),
                "family": part.column("family"),
                "share": part.column("share"),
                "grams": [g.tobytes() for g in np.split(grams, ends[:-1])],
            }

        return apply

    sets = map_slices(
        docs.join(members, "doc_id").select("doc_id", "text", "family", "share"),
        "text",
        start,
        "doc_id long, family long, share double, grams binary",
    )
    # Small families share a block; a large one is cut into parts, and each two parts meet in a block.
    parts = F.ceil(F.col("share") * 2).cast("int")
    pairs = _block_pairs("doc_id", parts)
    packs = F.pmod(F.xxhash64("family"), F.lit(int(total * 16) + 1))
    whole = F.col("share") <= 0.5
    key = F.when(whole, F.array(F.struct(F.lit(-1).alias("i"), F.lit(-1).alias("j")))).otherwise(pairs)
    dealt = sets.select(
        "doc_id", "grams", F.when(whole, packs).otherwise(F.col("family")).alias("group"), F.explode(key).alias("pair")
    )
    return dealt.groupBy("group", "pair").applyInArrow(_compare(percent), "a long, b long")


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs`` with the group of near duplicates that its text is in.

    Two texts (``doc_id``, ``text``) are linked when the n-grams of ``words`` words
    that both have make up ``percent`` of those that either has. ``component_id``
    is the smallest ``doc_id`` that links reach, ``n_shingles`` the number of
    distinct n-grams. A text without words is linked with nothing; nor is null.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    most = _most_small(percent)
    sets = cut_lineage(_described(docs, words, most))
    filled = sets.where("size > 0")
    classes = cut_lineage(filled.groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.min("size").alias("size")))
    sizes = {r["size"]: r["count"] for r in classes.where(F.col("size") <= most).groupBy("size").count().collect()}
    small = _boundary(sizes, percent)
    by_subset = (
        sets.where(F.col("size").between(2, small) & ((F.col("size") - 1) * 100 >= F.col("size") * percent))
        .select("one", "two", "size", F.explode("subsets").alias("key"))
        .distinct()
        .join(classes.select("one", "two", "first"), ["one", "two"])
        .select(F.col("first").alias("a"), "size", "key")
        .join(classes.select(F.col("first").alias("b"), F.col("one").alias("key"), F.col("size").alias("less")), "key")
        .where("less = size - 1")
        .select("a", "b")
    )
    least = _least_listed(small, percent)
    total = classes.agg(F.sum("size")).first()[0] or 0
    met = _with_roots(components(_meetings(docs, words, percent, least, total)))
    families = cut_lineage(
        met.join(classes, F.col("node") == F.col("one")).select(F.col("first").alias("node"), "family", "size")
    )
    families = _split_large(families, sets.select(F.col("doc_id").alias("node"), "bits"), percent)
    links = _family_links(docs, families, words, percent).union(by_subset)
    named = components(links).select(F.col("node").alias("first"), "component")
    groups = cut_lineage(
        classes.join(named, "first", "left").select("one", "two", F.coalesce("component", "first").alias("component_id"))
    )
    return (
        filled.select("doc_id", "size", "one", "two")
        .join(groups, ["one", "two"])
        .select("doc_id", F.col("size").alias("n_shingles"), "component_id")
        .union(sets.where("size = 0").select("doc_id", "size", "doc_id"))
    )


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates: 85 percent of all four-word sequences in common."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return similar_texts(docs, words=4, percent=85)
