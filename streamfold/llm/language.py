"""Language of a text by cross-parsing it against a sample of each language.

A suffix automaton holds every substring of a language's sample. A text is read
as the longest phrases that occur in the sample, one after another; the language
whose sample needs the fewest phrases, normalised by the sample's size, wins. All texts of
a batch are read side by side as columns of one array, in stretches of a fixed
length, so no phrase goes beyond a stretch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.batches import map_slices, utf8
from streamfold.llm.training import fold

UNDETERMINED = "und"
#: Bytes of one stretch.
STRETCH = 256


def _byte_classes(samples: list[bytes]) -> np.ndarray:
    """Class of each byte: one per letter regardless of case, one for all other ASCII, one per high byte seen.

    Class 0 is the padding after a text's end, class 1 anything unseen.
    """
    classes = np.full(256, 1, np.uint8)
    classes[:128] = 2
    for k, b in enumerate(range(ord("a"), ord("z") + 1)):
        classes[b] = classes[b - 32] = 3 + k
    for k, b in enumerate(sorted({b for s in samples for b in s if b >= 0x80})):
        classes[b] = 29 + k
    return classes


def _steps(sample: np.ndarray, width: int) -> np.ndarray:
    """The suffix automaton of ``sample`` as a table: state and class give the next state.

    Where a phrase cannot go on, the entry is the bitwise complement of the
    state that a new phrase starts with.
    """
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in sample.tolist():
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p != -1:
            q = edges[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and edges[p].get(c) == q:
                    edges[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    first = np.zeros(width, np.int32)
    for c, state in edges[0].items():
        first[c] = state
    table = np.repeat(~first[None, :], len(edges), axis=0)
    for state, out in enumerate(edges):
        for c, to in out.items():
            table[state, c] = to
    table[:, 0] = np.arange(len(edges))  # padding changes nothing
    return table.reshape(-1)


@dataclass
class LanguageModel:
    """Languages, byte classes, and for each language its automaton and weight of a phrase."""

    names: list[str]
    classes: np.ndarray
    width: int
    tables: list[np.ndarray]
    weights: np.ndarray

    def phrases(self, raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Weighted number of phrases of each text (rows) in each language (columns)."""
        sizes = np.diff(ends)
        lanes = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(sizes)), lanes)
        first = np.cumsum(lanes) - lanes
        start = ends[owner] + (np.arange(len(owner)) - first[owner]) * STRETCH
        stop = np.minimum(start + STRETCH, ends[owner + 1])
        out = np.zeros((len(sizes), len(self.tables)))
        coded = np.append(self.classes[raw], 0).astype(np.int32)
        for k in range(0, len(owner), 8192):
            at = start[k : k + 8192, None] + np.arange(STRETCH)
            grid = np.where(at < stop[k : k + 8192, None], coded[np.minimum(at, len(raw))], 0).T.copy()
            for j, table in enumerate(self.tables):
                state = np.zeros(grid.shape[1], np.int32)
                breaks = np.zeros(grid.shape[1], np.int32)
                for column in grid:
                    state = table[state * self.width + column]
                    broken = state >> 31
                    breaks -= broken
                    state ^= broken
                out[:, j] += np.bincount(owner[k : k + 8192], breaks + 1, len(sizes)) * self.weights[j]
        return out


def fit_language(
    docs: DataFrame, pieces: int = 64, piece_chars: int = 200, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Learn every non-null value of ``lang`` from at most ``pieces`` passages of ``piece_chars`` characters.

    One document is taken for each hash bucket of a language, the one with the
    smallest hash, so neither a large language nor a large source weighs more.
    The number of languages is taken to be small.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    order = F.xxhash64("doc_id")
    chosen = (
        known.groupBy(F.col(lang).cast("string").alias("language"), F.pmod(order, F.lit(pieces)).alias("bucket"))
        .agg(F.min(F.struct(order.alias("order"), F.col("doc_id"))).alias("pick"))
        .select("language", F.col("pick.doc_id").alias("doc_id"))
    )
    middle = F.floor(F.char_length(text) / 2).cast("int") + 1
    rows = (
        known.select("doc_id", F.substring(text, middle, F.lit(piece_chars)).alias("passage"))
        .join(F.broadcast(chosen), "doc_id")
        .collect()
    )
    samples: dict[str, dict[str, None]] = {}
    for row in sorted(rows, key=lambda r: (r["language"], r["doc_id"])):
        samples.setdefault(row["language"], {})[row["passage"]] = None
    names = sorted(samples)
    raw = [" ".join(samples[n]).encode() for n in names]
    classes = _byte_classes(raw)
    width = int(classes.max()) + 1
    tables = [_steps(classes[np.frombuffer(r, np.uint8)], width) for r in raw]
    return LanguageModel(names, classes, width, tables, np.array([np.log2(len(r) + 2) for r in raw]))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row.

    The score is the runner-up's share of the phrases of the best two: 0.5 when
    they tie, towards 1 the clearer the choice. Null texts and texts without a
    letter give ``und`` and 0; so does every text when no language was learned.
    """

    def start():
        names = np.array([*model.names, UNDETERMINED], dtype=object)

        def apply(part):
            raw, ends = utf8(part.column("text"))
            known = part.column("readable").to_numpy(zero_copy_only=False) & bool(model.names)
            best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
            if known.any():
                cost = model.phrases(raw, ends)
                two = np.sort(np.column_stack([cost, np.full(len(cost), np.inf)]), axis=1)[:, :2]
                with np.errstate(invalid="ignore", divide="ignore"):
                    share = np.where(np.isinf(two[:, 1]), 1.0, two[:, 1] / (two[:, 0] + two[:, 1]))
                best, score = np.where(known, cost.argmin(1), best), np.where(known, share, 0.0)
            return {"doc_id": part.column("doc_id"), "lang_pred": names[best], "score": score}

        return apply

    kept = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable"),
    )
    return map_slices(kept, "text", start, "doc_id long, lang_pred string, score double")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that state one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_language(docs.where(fold("doc_id", 3) != 1))
    return predict_language(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"
    )
