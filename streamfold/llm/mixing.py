"""Mix documents so that each domain gets a wanted share of the tokens.

Documents rarely belong to one domain alone, so a classifier learned from a
labelled table says with what probability a document belongs to each. Every
document then gets a rate, the number of times it is to be used on average. The
rates are the non-negative numbers that bring the expected tokens of each domain
to its target by least squares. They start at one and follow the projected gradient:
each step lowers the rate of a document by the price of its domains, and no further
than to zero. A step needs only the sum of each domain over all documents.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.batches import map_slices, utf8
from streamfold.llm.token_counts import TokenCounter, read_model
from streamfold.llm.training import spread_passages
from streamfold.session import cut_lineage


@dataclass
class DomainModel:
    """Domains and, for each, the log-probability of every pair of bytes."""

    names: list[str]
    pairs: np.ndarray
    sharpness: float = 6.0

    def posteriors(self, raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability of each domain (columns) for each text (rows); even for texts without two bytes."""
        codes = raw[:-1].astype(np.int32) * 256 + raw[1:] if len(raw) > 1 else np.empty(0, np.int32)
        sizes = np.diff(ends)
        mean = np.zeros((len(sizes), len(self.names)))
        able = np.flatnonzero(sizes > 1)
        # Sums over the pairs within a text take turns with those over the pairs between two texts.
        cuts = np.column_stack([ends[able], ends[able + 1] - 1]).ravel()
        cuts = cuts[cuts < len(codes)]
        for k, table in enumerate(self.pairs if len(able) else []):
            mean[able, k] = np.add.reduceat(table.take(codes), cuts, dtype=np.float64)[::2] / (sizes[able] - 1)
        odds = np.exp(self.sharpness * (mean - mean.max(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_domains(labelled: DataFrame, label: str, per_domain: int = 256, chars: int = 500) -> DomainModel:
    """Learn the values of ``label`` from at most ``per_domain`` texts, of each ``chars`` characters from all over it.

    ``labelled`` holds ``doc_id``, ``text`` and the label; rows without a text or
    a label take no part. The number of domains is taken to be small.
    """
    known = labelled.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    order = F.xxhash64("doc_id")
    picks = (
        known.groupBy(F.col(label).cast("string").alias("domain"), F.pmod(order, F.lit(per_domain)).alias("bucket"))
        .agg(F.min(F.struct(order.alias("order"), F.col("doc_id"))).alias("pick"))
        .select("domain", F.col("pick.doc_id").alias("doc_id"))
    )
    rows = known.join(F.broadcast(picks), "doc_id").select("domain", spread_passages(F.col("text"), chars).alias("part"))
    parts: dict[str, set[str]] = {}
    for row in rows.collect():
        parts.setdefault(row["domain"], set()).add(row["part"])
    names = sorted(parts)
    pairs = np.ones((len(names), 65_536)) * 0.05
    for k, name in enumerate(names):
        raw = np.frombuffer("\n".join(sorted(parts[name])).encode(), np.uint8).astype(np.int64)
        pairs[k] += np.bincount(raw[:-1] * 256 + raw[1:], minlength=65_536)
    return DomainModel(names, np.log(pairs / pairs.sum(axis=1, keepdims=True)).astype(np.float32))


def memberships(docs: DataFrame, model: DomainModel, tokenizer: bytes | None = None) -> DataFrame:
    """``doc_id``, ``tokens`` of the text and ``posteriors`` (one for each domain) of every row.

    ``tokenizer`` holds the bytes of a SentencePiece model, by default of the one
    that token counts use. A null text has no tokens.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer or read_model())

    def start():
        counter = TokenCounter(sent.value)

        def apply(part):
            return {
                "doc_id": part.column("doc_id"),
                "tokens": counter.count(part.column("text").fill_null("").to_pylist()),
                "posteriors": list(model.posteriors(*utf8(part.column("text")))),
            }

        return apply

    kept = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_slices(kept, "text", start, "doc_id long, tokens long, posteriors array<double>")


def _rate(steps: list[np.ndarray]) -> Column:
    """One, lowered in each step by the prices of the row's domains, and never below zero."""

    def after(rate: Column, prices: Column) -> Column:
        paid = F.zip_with("posteriors", prices, lambda share, price: share * price)
        return F.greatest(F.lit(0.0), F.aggregate(paid, rate, lambda left, price: left - price))

    if not steps:
        return F.lit(1.0)
    return F.aggregate(F.array(*[F.lit(prices.tolist()) for prices in steps]), F.lit(1.0), after)


def fit_rates(
    members: DataFrame,
    targets: list[float] | None = None,
    flatness: float = 0.7,
    tolerance: float = 0.002,
    names: list[str] | None = None,
) -> Column:
    """The rate of a row of ``members`` as a column of its ``posteriors``.

    ``targets`` are the wanted shares of all tokens, one for each domain. By default
    they are the present shares to the power ``flatness``, which lifts small
    domains. Steps go on until every domain is within ``tolerance`` of its target,
    relative to the target, or until a step brings the least squares down by less
    than a hundredth; a warning then tells which targets are missed. A domain
    without any tokens is left out of the fit.
    """
    domains = len(members.select("posteriors").first()[0]) if not members.isEmpty() else 0
    part = [F.col("posteriors")[k] for k in range(domains)]
    pairs = [(i, j) for i in range(domains) for j in range(i + 1)]
    sums = [F.sum(F.col("tokens") * p) for p in part] + [F.sum(F.col("tokens") * part[i] * part[j]) for i, j in pairs]
    found = np.array(members.agg(*sums).first(), dtype=float) if domains else np.zeros(0)
    present = found[:domains]
    total = present.sum()
    if not total:
        return F.lit(1.0)
    wanted = np.array(targets) if targets else (present / total) ** flatness
    wanted = np.where(present > 0, wanted, 0)
    wanted = np.maximum(wanted / wanted.sum(), 1e-9) * total
    # Errors count by how domains overlap. So a step is as long for a rare domain as for a
    # large one, and meets all targets at once where no rate falls to zero.
    overlap = np.zeros((domains, domains))
    for (i, j), value in zip(pairs, found[domains:], strict=True):
        overlap[i, j] = overlap[j, i] = value
    scale = np.sqrt(np.where(present > 0, present, 1))
    weight = np.linalg.pinv(overlap / np.outer(scale, scale), hermitian=True) / np.outer(scale, scale)
    steps: list[np.ndarray] = []
    error, before = np.where(present > 0, present - wanted, 0), np.inf
    while np.abs(error / wanted).max() > tolerance:
        squares = error @ weight @ error
        if squares > 0.99 * before:
            gaps = zip(names or range(domains), error / wanted, strict=True)
            missed = [f"{name}: {gap:+.1%}" for name, gap in gaps if abs(gap) > tolerance]
            warnings.warn(f"the rates miss the targets of these domains: {', '.join(missed)}", stacklevel=2)
            break
        steps.append(weight @ error)
        rated = members.select((F.col("tokens") * _rate(steps)).alias("used"), "posteriors")
        now = np.array(rated.agg(*[F.sum(F.col("used") * p) for p in part]).first(), dtype=float)
        error, before = np.where(present > 0, now - wanted, 0), squares
    return _rate(steps)


def copies(rate: Column, doc_id: Column) -> Column:
    """A whole number of uses whose mean is the rate, drawn from the document's id."""
    drawn = F.pmod(F.xxhash64(F.lit("copies"), doc_id), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + drawn).cast("int")


def mix(docs: DataFrame, model: DomainModel, targets: list[float] | None = None) -> DataFrame:
    """``doc_id``, ``tokens``, ``posteriors``, ``rate`` and ``copies`` of every row of ``docs``.

    A null or empty text has no tokens and even posteriors; its rate follows from these.
    """
    members = cut_lineage(memberships(docs, model))
    rate = fit_rates(members, targets, names=model.names)
    return members.withColumn("rate", rate).withColumn("copies", copies(F.col("rate"), F.col("doc_id")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that smaller languages get a larger share of the tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_domains(docs, "lang")
    domain = F.element_at(F.lit(model.names or [""]), F.array_position("posteriors", F.array_max("posteriors")).cast("int"))
    return mix(docs, model).select("doc_id", domain.alias("domain"), "tokens", "posteriors", "rate", "copies")
