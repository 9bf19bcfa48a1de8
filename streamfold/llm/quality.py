"""Text quality from how well good and bad examples help to compress a text.

A zstandard dictionary is built from texts labelled good and another from
texts labelled bad. A text that the good dictionary shortens more than the bad
one reads like the good texts. Each text is measured twice: as it is, and as its
shape (letters, capitals and digits each written as one character), which
carries over to words and languages that no example holds. The normalised size
differences, the compression ratios and the length give a calibrated score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.batches import map_slices, text_slices
from streamfold.llm.training import Logistic, fold, labelled_texts

_SHAPE = bytes(
    0x61 if 0x61 <= b <= 0x7A or b >= 0x80 else 0x41 if 0x41 <= b <= 0x5A else 0x30 if 0x30 <= b <= 0x39 else b
    for b in range(256)
)


@dataclass
class QualityModel:
    """Dictionaries (bad and good, for text and for shape) and the calibration."""

    dictionaries: list[bytes]
    calibrate: Logistic | None
    default: float
    level: int = 3
    block: int = 4096

    def scorer(self):
        """A function from texts to scores, with its own compressors."""
        if self.calibrate is None:
            return lambda texts: np.full(len(texts), self.default)
        sizes = _measure(self.dictionaries, self.level, self.block)
        return lambda texts: self.calibrate(np.array([sizes(t) for t in texts]).reshape(-1, 5))


def _measure(dictionaries: list[bytes], level: int, block: int):
    raw_bad, raw_good, shape_bad, shape_good = (
        zstandard.ZstdCompressor(
            level=level,
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        for d in dictionaries
    )

    def sizes(text: str) -> tuple[float, ...]:
        raw = text.encode()
        shape, n = raw.translate(_SHAPE), len(raw)
        a = b = c = d = 0
        for k in range(0, max(n, 1), block):  # blocks keep the dictionary in reach all through a long text
            part, form = raw[k : k + block], shape[k : k + block]
            a += len(raw_bad(part))
            b += len(raw_good(part))
            c += len(shape_bad(form))
            d += len(shape_good(form))
        return (a - b) / (a + b), (c - d) / (c + d), min(a, b) / (n + 8), min(c, d) / (n + 8), float(np.log1p(n))

    return sizes


def _dictionary(texts: list[bytes], size: int, piece: int) -> bytes:
    pieces = dict.fromkeys(t[len(t) // 2 :][:piece] for t in texts)
    return b"\n".join(pieces)[:size].ljust(8, b"\n")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    per_class: int = 1500,
    max_chars: int = 20_000,
    dictionary_bytes: int = 32_768,
) -> QualityModel:
    """Calibrate on at most ``per_class`` labelled texts of each class.

    The dictionaries hold pieces of 300 bytes from as many of these texts as fit into
    ``dictionary_bytes``, by default about 109 of each class, chosen by the hash of the id.

    With no text of one class, every score is the share of the good class (0.5
    without any label).
    """
    texts, shares = labelled_texts(docs, labels, label, per_class, max_chars)
    bad, good = texts[0], texts[1]
    if not bad or not good:
        return QualityModel([], None, shares[1] if bad or good else 0.5)
    dictionaries = [
        _dictionary([form(t.encode()) for t in part], dictionary_bytes, 300)
        for form in (lambda t: t, lambda t: t.translate(_SHAPE))
        for part in (bad, good)
    ]
    model = QualityModel(dictionaries, None, 0.5)
    sizes = _measure(dictionaries, model.level, model.block)
    x = np.array([sizes(t) for t in bad + good])
    model.calibrate = Logistic(x, np.repeat([0, 1], [len(bad), len(good)]), shares)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row; null counts as an empty text."""

    def start():
        score = model.scorer()
        return lambda part: {
            "doc_id": part.column("doc_id"),
            "score": score(part.column("text").fill_null("").to_pylist()),
        }

    kept = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_slices(kept, "text", start, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks documents whose labels took no part; ``predicted`` is 1
    from a score of 0.5 on.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores ``threshold`` or more."""

    def run(batches):
        score = model.scorer()
        for batch in batches:
            for part in text_slices(batch, "text"):
                scores = score(part.column("text").cast(pa.string()).fill_null("").to_pylist())
                yield part.filter(pa.array(scores >= threshold, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
