"""How the sources of a language differ in their words.

Each task points at the start of every word in the bytes of its texts and sorts the
pointers, eight bytes of the words at a time and only as far as words are still equal.
Runs of equal words then give, for every language and source, how often a word occurs
and in how many documents. Sums over all tasks decide which words a language keeps,
and smoothed shares of the kept words are compared between sources and with the
language as a whole. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.llm.batches import text_slices, utf8
from streamfold.session import cut_lineage

#: Depth in bytes to which words are sorted by eight bytes at a time; longer equal beginnings are compared whole.
DEEP = 64
#: Text bytes whose words are sorted together; more of them repeat each other and travel as one.
SORTED_BYTES = 4 << 20
#: Shares (words times sources) that one task compares at once.
CELLS = 250_000

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] = _PLAIN[97:123]
_LETTER = (_PLAIN >= 128) | ((_PLAIN >= 97) & (_PLAIN <= 122))


def word_pointers(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of every word in texts that stand one after another, and the text it is in."""
    letter = np.zeros(len(raw) + 2, bool)
    letter[1:-1] = _LETTER[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[ends] = True
    start = np.flatnonzero(letter[1:-1] & (~letter[:-2] | cut[:-1]))
    stop = np.flatnonzero(letter[1:-1] & (~letter[2:] | cut[1:])) + 1
    return start, stop - start, np.searchsorted(ends, start, side="right") - 1


def _symbols(padded: np.ndarray, start: np.ndarray, length: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes of each word from ``depth`` on as one number, with zeros after its end."""
    at = np.zeros(len(start), np.uint64)
    for k in range(depth, depth + 8):
        byte = np.where(k < length, padded[np.minimum(start + k, len(padded) - 1)], 0)
        at = (at << np.uint64(8)) | byte.astype(np.uint64)
    return at


def sorted_runs(plain: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers in the order of their words, and the number of the run of equal words that each is in.

    Pointers to equal words keep their order.
    """
    order = np.arange(len(start))
    run = np.zeros(len(start), np.int64)
    open_ = np.ones(len(start), bool)  # may still fall apart at a greater depth
    padded = np.append(plain, np.uint8(0))
    for depth in range(0, DEEP, 8):
        at = np.flatnonzero(open_)
        if not len(at):
            break
        key = _symbols(padded, start[order[at]], length[order[at]], depth)
        by = np.lexsort((key, run[at]))
        order[at], key = order[at[by]], key[by]
        split = np.zeros(len(start), bool)
        split[at[1:]] = (key[1:] != key[:-1]) & (run[at[1:]] == run[at[:-1]])
        split[1:] |= run[1:] != run[:-1]
        run = np.cumsum(split)
        longer = np.bincount(run, length[order] > depth + 8)  # a run may hold a word and longer ones that begin with it
        open_ = (longer[run] > 0) & (np.bincount(run)[run] > 1)
    at = np.flatnonzero(open_)
    if len(at):
        rest = [plain[start[i] + DEEP : start[i] + length[i]].tobytes() for i in order[at]]
        by = sorted(range(len(at)), key=lambda k: (run[at[k]], rest[k]))
        order[at] = order[at[by]]
        split = np.concatenate([[False], run[1:] != run[:-1]])
        for k in range(1, len(at)):
            split[at[k]] |= rest[by[k]] != rest[by[k - 1]]
        run = np.cumsum(split)
    return order, run


def _word_texts(plain: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(length)])
    at = np.repeat(start - ends[:-1], length) + np.arange(ends[-1])
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(plain[at]))


def _slice_counts(part: pa.RecordBatch) -> dict[str, pa.Array]:
    """Occurrences and documents of every word in each group of the slice; the empty word stands for the group."""
    raw, ends = utf8(part.column("text"))
    plain = _PLAIN[raw]
    start, length, text = word_pointers(plain, ends)
    order, run = sorted_runs(plain, start, length)
    groups = part.column("about").dictionary_encode()
    group, n_groups = groups.indices.to_numpy().astype(np.int64), len(groups.dictionary)
    own = text[order]
    first = np.ones(len(run), bool)  # first pointer of its text in the run
    first[1:] = (run[1:] != run[:-1]) | (own[1:] != own[:-1])
    cell, at, found, n = np.unique(run * n_groups + group[own], return_index=True, return_inverse=True, return_counts=True)
    docs = np.bincount(found[first], minlength=len(cell))
    words = _word_texts(plain, start[order[at]], length[order[at]])
    none = np.zeros(n_groups, np.int64)
    return {
        "about": groups.dictionary.take(pa.array(np.concatenate([cell % n_groups, np.arange(n_groups)]))),
        "term": pa.concat_arrays([words, pa.array([""] * n_groups, pa.large_string())]).cast(pa.string()),
        "n": pa.array(np.concatenate([n, none])),
        "docs": pa.array(np.concatenate([docs, none])),
    }


def word_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences and ``docs`` documents of every word by ``lang`` and ``source``.

    Each group also has a row for the empty word with zeros, so one without words is there, too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SORTED_BYTES):
                yield pa.RecordBatch.from_pydict(_slice_counts(part))

    texts = docs.select("text", F.to_json(F.struct("lang", "source")).alias("about"))
    about = F.from_json("about", "lang string, source string")
    return (
        texts.mapInArrow(count, "about string, term string, n long, docs long")
        .groupBy("about", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .select(about.alias("of"), "term", "n", "docs")
        .select("of.lang", "of.source", "term", "n", "docs")
    )


def _share(n: str, total: str, kept: str) -> Column:
    """Smoothed share of a word in billionths; wider numbers keep counts of any size exact."""
    above = (F.col(n) + 5).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    below = F.col(total).cast("decimal(19,0)") + 5 * F.col(kept)
    return 1 + F.call_function("div", above, below.cast("decimal(19,0)"))


def _distances(cells: pa.Table) -> pa.Table:
    """Sums of share differences between all sources in one block of a language's words.

    Rows with an empty ``term`` hold the share of words that a source lacks.
    """
    term, source, share = (cells.column(c).combine_chunks() for c in ("term", "source", "p"))
    marks = term.to_numpy(zero_copy_only=False) == ""
    names = source.filter(pa.array(marks))
    column = pa.compute.index_in(source, value_set=names).to_numpy()
    _, row = np.unique(term.dictionary_encode().indices.to_numpy()[~marks], return_inverse=True)
    p = share.to_numpy()
    shares = np.tile(p[marks], (row.max() + 1 if len(row) else 0, 1))
    shares[row, column[~marks]] = p[~marks]
    near = [np.abs(shares - shares[:, [k]]).sum(axis=0) for k in range(len(names))]
    one, two = np.divmod(np.arange(len(names) ** 2), max(len(names), 1))
    apart = one != two
    return pa.table({
        "lang": pa.repeat(cells.column("lang")[0], int(apart.sum())),
        "source": names.take(pa.array(one[apart])),
        "item": names.take(pa.array(two[apart])),
        "value": pa.array(np.concatenate(near)[apart] if near else np.empty(0, np.int64)).cast(pa.int64()),
    })


def divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Differences between the sources of each language, largest first.

    ``docs`` holds ``text``, ``lang`` and ``source``, with null read as ''. Words are
    runs of letters A to Z, in lower case, and of any non-ASCII characters; a
    language keeps those in ``least_docs`` of its documents. Part ``pair`` compares a
    source with each other one, summed over all kept words. Part ``term`` lists the
    ``top`` words that a source uses more than its language does. Ties are ordered by
    ``item``. Equal rows count one by one; no documents give no rows.
    """
    read = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    word = Window.partitionBy("lang", "term")
    counts = cut_lineage(
        word_counts(read)
        .withColumn("in_docs", F.sum("docs").over(word))
        .withColumn("of_lang", F.sum("n").over(word))
        .where((F.col("in_docs") >= least_docs) | (F.col("term") == ""))
        .select("lang", "source", "term", "n", "of_lang")
    )
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = (
        counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.count("*").alias("sources"))
        .groupBy("lang")
        .agg(
            F.count_if(F.col("term") != "").alias("kept"),
            F.sum("n").alias("lang_total"),
            F.max(F.when(F.col("term") == "", F.col("sources"))).alias("sources"),
        )
    )
    facts = cut_lineage(sources.join(langs, "lang"))
    shares = counts.join(facts, ["lang", "source"]).withColumn("p", F.when(F.col("kept") > 0, _share("n", "total", "kept")))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (
        shares.where("n > 0")
        .withColumn("value", F.col("p") - _share("of_lang", "lang_total", "kept"))
        .where("value > 0")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
    )
    blocks = F.ceil(F.col("kept") * F.col("sources") / CELLS + 0.5).cast("int")
    own = F.array(F.pmod(F.xxhash64("term"), blocks).cast("int"))
    every = F.sequence(F.lit(0), blocks - 1)
    blocked = shares.where("n > 0 or term = ''").select(
        "lang", "source", "term", F.coalesce("p", F.lit(0)).alias("p"),
        F.explode(F.when(F.col("term") == "", every).otherwise(own)).alias("block"),
    )
    pairs = (
        blocked.groupBy("lang", "block")
        .applyInArrow(_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
        .withColumn("rank", F.row_number().over(best))
    )
    return pairs.union(terms)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the words of each source differ from those of other sources and of its language."""
    return divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
