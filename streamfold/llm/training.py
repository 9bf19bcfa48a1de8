"""Bounded labelled samples and small logistic models for the text classifiers."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def spread_passages(text: Column, chars: int, passages: int = 4) -> Column:
    """A text of up to ``chars`` characters as it is; of a longer one, passages at even distances from start to end."""
    size = chars // passages
    gap = (F.char_length(text) - size) / (passages - 1)
    parts = [F.substring(text, F.floor(gap * k).cast("int") + 1, F.lit(size)) for k in range(passages)]
    return F.when(F.char_length(text) <= chars, text).otherwise(F.concat_ws("\n", *parts))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int
) -> tuple[dict[int, list[str]], dict[int, float]]:
    """Up to ``per_class`` distinct texts of each class 0 and 1, and the classes' shares in ``labels``.

    The rows with the smallest hash of ``doc_id`` are taken, so the choice is
    the same in every run, and texts come in the order of that hash, so the first
    ones are a fair choice, too. For fitting only, passages from all over a text stand
    for one of more than ``max_chars`` characters.
    Null labels, null texts and ids without a document take no part.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    rows = (
        docs.where(F.col("text").isNotNull())
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select(order.alias("order"), "doc_id", "label", spread_passages(F.col("text"), max_chars).alias("text"))
        .collect()
    )
    texts: dict[int, dict[str, None]] = defaultdict(dict)
    for row in sorted(rows, key=lambda r: (r["order"], r["doc_id"])):
        texts[row["label"]][row["text"]] = None
    total = sum(counts.values()) or 1
    return {c: list(texts[c]) for c in (0, 1)}, {c: counts.get(c, 0) / total for c in (0, 1)}


class Logistic:
    """Logistic regression on a few features, with their squares and products.

    Both classes are weighted to the given shares, so a balanced sample gives
    probabilities for the whole table.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, shares: dict[int, float], ridge: float = 1.0):
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-9
        a = self._terms(x)
        weight = np.where(y == 1, shares[1] / max((y == 1).mean(), 1e-9), shares[0] / max((y == 0).mean(), 1e-9))
        self.w = np.zeros(a.shape[1])
        for _ in range(50):
            p = self._sigmoid(a @ self.w)
            slope = a.T @ (weight * (y - p)) - ridge * self.w
            bend = (a * (weight * p * (1 - p))[:, None]).T @ a + ridge * np.eye(len(self.w))
            step = np.linalg.solve(bend, slope)
            self.w += step * min(1.0, 3.0 / (np.abs(step).max() + 1e-12))
            if np.abs(step).max() < 1e-8:
                break

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self._sigmoid(self._terms(x) @ self.w)

    def _terms(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -4, 4)
        pairs = [z[:, i] * z[:, j] for i in range(z.shape[1]) for j in range(i + 1)]
        return np.column_stack([np.ones(len(z)), z, *pairs])

    @staticmethod
    def _sigmoid(v: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(v, -30, 30)))
