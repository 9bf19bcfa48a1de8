"""Vector codes: each vector as a few one-byte indexes into learned codebooks, in exact whole numbers.

Vectors become whole numbers and are cut into equal parts. Each part has a codebook,
fitted by rounds of assigning every part to its nearest entry and moving the entries
to the means. Distances come from matrix products. These run as float64 BLAS calls
that cannot round: numbers are split into limbs so short that a sum of products stays
below 2^53, and the products of limbs are put together as 64-bit integers. So the
result is the same to the last bit however the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.session import cut_lineage

#: Largest whole number that a component may become, so that distances of 512 components fit 64 bits.
LARGEST = 1 << 26
#: Components that a task handles at once.
SLICE_COMPONENTS = 1 << 21


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Whole numbers as float64 limbs of ``bits`` bits with the sign of the number, the lowest limb first."""
    sign, rest, limbs = np.sign(x), np.abs(x), []
    while not limbs or rest.any():
        limbs.append((sign * (rest & ((1 << bits) - 1))).astype(np.float64))
        rest = rest >> bits
    return limbs


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``x`` and ``y`` (int64), exact as long as they fit 64 bits."""
    bits = (53 - int(np.ceil(np.log2(max(x.shape[1], 2))))) // 2
    out = np.zeros((len(x), len(y)), np.int64)
    right = _limbs(y, bits)
    for i, a in enumerate(_limbs(x, bits)):
        for j, b in enumerate(right):
            out += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return out


def nearest_entries(vectors: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector its nearest codebook entry, the first one of several, and the squared distance."""
    far = (codebook * codebook).sum(axis=1) - 2 * exact_products(vectors, codebook)
    entry = far.argmin(axis=1)
    return entry, far[np.arange(len(vectors)), entry] + (vectors * vectors).sum(axis=1)


def _usable(column: str):
    return F.col(column).isNotNull() & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )


def _whole_numbers(column: pa.Array, width: int, scale: float) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    scaled = np.floor(flat * scale)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"components must be within {LARGEST / scale:g} of 0")
    return scaled.astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, SLICE_COMPONENTS // width)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _moved(vectors: DataFrame, books: np.ndarray, scale: float) -> np.ndarray:
    """``books`` (part, entry, component) with each entry at the mean of the parts nearest to it, rounded down."""
    parts, entries, width = books.shape
    sent = vectors.sparkSession.sparkContext.broadcast(books)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in _slices(batches, parts * width):
            x = _whole_numbers(batch.column("embedding"), parts * width, scale)
            for p, book in enumerate(sent.value):
                own = x[:, p * width : (p + 1) * width]
                entry, _ = nearest_entries(own, book)
                order = np.argsort(entry, kind="stable")
                held, first = np.unique(entry[order], return_index=True)
                total[p, held] += np.add.reduceat(own[order], first) if len(first) else 0
                count[p] += np.bincount(entry, minlength=entries)
        cells = np.arange(parts * entries * width)
        columns = [pa.array(cells), pa.array(np.repeat(count.ravel(), width)), pa.array(total.ravel())]
        yield pa.RecordBatch.from_arrays(columns, names=["cell", "n", "total"])

    sums = (
        vectors.select("embedding")
        .mapInArrow(add_up, "cell long, n long, total long")
        .where("n > 0")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .toArrow()  # one row for each codebook component
    )
    moved = books.copy().ravel()
    cell, n, total = (sums.column(c).to_numpy() for c in ("cell", "n", "total"))
    moved[cell] = total // n
    return moved.reshape(books.shape)


def fit_codebooks(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: float = 4096.0
) -> np.ndarray | None:
    """Codebooks (part, entry, component) for ``vectors`` (``vec_id``, ``embedding``); None without vectors.

    The vectors with the ``entries`` smallest ids are the first entries; with fewer
    vectors there are fewer entries. An entry that no part is nearest to stays.
    """
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toArrow()
    if not first.num_rows:
        return None
    column = first.column("embedding").combine_chunks()
    length = len(column[0])
    if length == 0 or length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = _whole_numbers(column, length, scale)
    books = start.reshape(len(start), parts, length // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        books = _moved(vectors, books, scale)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: float = 4096.0) -> DataFrame:
    """``vec_id`` and ``label`` of every vector with its ``code``, two hex digits a part, and squared ``error``."""
    parts, _, width = books.shape
    sent = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, parts * width):
            x = _whole_numbers(batch.column("embedding"), parts * width, scale)
            found = [nearest_entries(x[:, p * width : (p + 1) * width], b) for p, b in enumerate(sent.value)]
            code = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in code]),
                 pa.array(sum(error for _, error in found))],
                names=["vec_id", "label", "code", "error"],
            )

    kind = vectors.schema["label"].dataType.simpleString()
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    return rows.mapInArrow(encode, f"vec_id long, label {kind}, code string, error long")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all codebook numbers in order, in decimal with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame) -> DataFrame:
    """Codes of all ``vectors`` (``vec_id``, ``embedding``, ``label``) with codebooks fitted to all of them.

    ``label_error`` is the error summed over the vectors of the same label, those
    without one together. Vectors that are null or hold a null, a NaN or an infinite
    component get no row; the others must have one length. Rows with equal ids
    count one by one, and other columns are not read.
    """
    kept = vectors.where(_usable("embedding")).select("vec_id", "embedding", "label")
    books = fit_codebooks(kept)
    if books is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        )
    codes = cut_lineage(encode_vectors(kept, books))
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of eight bytes for every embedding, with their errors."""
    return compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
