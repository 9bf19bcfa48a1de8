"""Toxicity of a text from a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: letters of other scripts that look like Latin ones and
digits that stand for letters are written as those letters, and everything else
that is not a letter becomes a space. The lexicon is learned from labelled
texts: whole words and beginnings of words that many toxic texts and hardly any
clean ones hold. Two-word phrases that hold such a word but occur in clean texts
only are exceptions; hits inside them do not count. The weight of all hits,
normalised by the length of the text, is calibrated to a probability.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.batches import map_slices
from streamfold.llm.training import Logistic, fold, labelled_texts

#: Digits and signs written in place of letters.
DIGITS = dict(zip("013457@", "oieasta", strict=True))
#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("асеорхуіјѕԁһкмтвнαορυνικτ", "aceopxyijsdhkmtbhaopuvikt", strict=True))


class _Fold(dict):
    """Code point to its folded character, worked out when first met."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKC", chr(code)).lower()
        char = DIGITS.get(char) or HOMOGLYPHS.get(char) or char
        self[code] = char if char.isalpha() else "" if unicodedata.combining(chr(code)) else " "
        return self[code]


_FOLD = _Fold()


def folded(text: str) -> str:
    """The text with folded letters, spaces for everything else, and a space at both ends."""
    return f" {text.translate(_FOLD)} "


@dataclass
class ToxicityModel:
    """Weights of words (`` word ``) and word beginnings (`` begin``), exceptions and the calibration."""

    lexicon: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    calibrate: Logistic | None = None
    default: float = 0.0

    def measure(self):
        """A function from a text to its features: weight per length, and total weight."""
        if not self.lexicon:
            return lambda text: (0.0, 0.0)
        automaton = ahocorasick.Automaton()
        for entry, weight in self.lexicon.items():
            automaton.add_word(entry, (weight, 0))
        for phrase in self.exceptions:
            automaton.add_word(phrase, (self.lexicon.get(phrase, 0.0), len(phrase)))
        automaton.make_automaton()

        def features(text: str) -> tuple[float, float]:
            text = folded(text)
            hits = list(automaton.iter(text))
            # Phrases come in the order of their ends. What ends at the space before a phrase is no part of it.
            ends = [end for end, (_, size) in hits if size]
            starts = [end - size + 1 for end, (_, size) in hits if size]
            earliest = list(accumulate(reversed(starts), min))[::-1] + [len(text)]
            total = sum(w for end, (w, _) in hits if earliest[bisect_left(ends, end)] >= end)
            return math.log1p(600 * total / (8 + len(text))), math.log1p(total)

        return features


def learn_lexicon(toxic: list[str], clean: list[str], least: float = 2.0) -> dict[str, float]:
    """Entries that tell toxic texts from clean ones, with their log-odds as weights.

    Entries are taken one by one, each time the one found in most toxic texts,
    where a text counts less the more entries it already has; words that only
    copies of one toxic text share therefore stay out.
    """
    found = [_entries(t) for t in toxic]
    in_toxic, in_clean = Counter(e for s in found for e in s), Counter(e for t in clean for e in _entries(t))
    odds = {
        e: math.log((n + 0.5) / (len(toxic) + 1)) - math.log((in_clean[e] + 0.5) / (len(clean) + 1))
        for e, n in in_toxic.items()
        if n >= 3
    }
    odds = {e: w for e, w in odds.items() if w >= 2.5 and in_toxic[e] >= 20 * in_clean[e]}
    texts_of: dict[str, list[int]] = {e: [] for e in odds}
    for k, entries in enumerate(found):
        for e in entries & odds.keys():
            texts_of[e].append(k)
    covered, lexicon = np.zeros(len(toxic)), {}
    least = max(least, 0.004 * len(toxic))
    gains = {e: float(len(k)) for e, k in texts_of.items()}
    while gains:
        best = max(gains, key=lambda e: (gains[e], odds[e], e))
        gain = float((1 / (1 + covered[texts_of[best]])).sum())
        if gain < gains[best] - 1e-9:  # gains only shrink: put it back with its present one
            gains[best] = gain
        elif gain < least:
            break
        else:
            lexicon[best] = odds[best]
            covered[texts_of[best]] += 1
            del gains[best]
    return lexicon


def _entries(text: str) -> set[str]:
    words = set(folded(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in (4, 5) if len(w) > n}


def _exceptions(lexicon: dict[str, float], toxic: list[str], clean: list[str]) -> list[str]:
    def phrases(texts: list[str]) -> Counter:
        seen: Counter = Counter()
        for words in (folded(t).split() for t in texts):
            hit = [f" {w} " in lexicon or f" {w[:4]}" in lexicon or f" {w[:5]}" in lexicon for w in words]
            seen.update({f" {a} {b} " for a, b, x, y in zip(words, words[1:], hit, hit[1:], strict=False) if x or y})
        return seen

    bad = phrases(toxic)
    return sorted(p for p, n in phrases(clean).items() if n >= 3 and not bad[p])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 3000, max_chars: int = 20_000
) -> ToxicityModel:
    """Learn lexicon, exceptions and calibration from at most ``per_class`` labelled texts of each class.

    With no text of one class there is nothing to learn from, and every score is
    the share of the toxic class (0 without any label).
    """
    texts, shares = labelled_texts(docs, labels, label, per_class, max_chars)
    clean, toxic = texts[0], texts[1]
    if not clean or not toxic:
        return ToxicityModel({}, default=shares[1])
    model = ToxicityModel(learn_lexicon(toxic, clean))
    model.exceptions = _exceptions(model.lexicon, toxic, clean)
    measure = model.measure()
    x = np.array([measure(t) for t in clean + toxic])
    model.calibrate = Logistic(x, np.repeat([0, 1], [len(clean), len(toxic)]), shares, ridge=0.1)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row; null counts as an empty text."""

    def start():
        measure = model.measure()

        def apply(part):
            x = np.array([measure(t) for t in part.column("text").fill_null("").to_pylist()]).reshape(-1, 2)
            score = model.calibrate(x) if model.calibrate else np.full(len(x), model.default)
            return {"doc_id": part.column("doc_id"), "score": score}

        return apply

    kept = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_slices(kept, "text", start, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks documents whose labels took no part; ``predicted`` is 1
    from a score of 0.3 on.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 4) != 2)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
