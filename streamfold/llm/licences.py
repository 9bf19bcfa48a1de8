"""Licence mentions: exact phrases, and passages that contain most of a licence sentence.

A passage is a window of words, a little longer than the template, wherever lines
break. It matches the template when it holds at least a given share of its distinct
words. Only few windows need that test: words are put in one order, the rarest in
all documents first, and a window that reaches the share must hold one of a
template's first few words in that order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases whose words must stand next to each other, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Well-known sentences of licences, with their labels.
TEMPLATES = [
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "This library is distributed under the terms of the GNU Lesser General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]
#: Share of a template's distinct words that a passage must hold.
CONTAINMENT = 0.8

_IN_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _phrase_pattern(words: list[str]) -> str:
    """Matches the words next to each other, whatever signs stand between them and in either case."""
    return rf"(?i)(?<!{_IN_WORD}){f'{_BREAK}+'.join(words)}(?!{_IN_WORD})"


def _words(text: Column) -> Column:
    """The words of a short text, with A to Z in lower case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.array_remove(F.split(F.translate(text, upper, lower), rf"{_BREAK}+"), "")


def _number_of_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{_IN_WORD}+")).cast("long")


def _any_word(words: list[str]) -> str:
    return rf"(?i)(?<!{_IN_WORD})(?:{'|'.join(sorted(words))})(?!{_IN_WORD})"


def template_matches(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT
) -> DataFrame:
    """Every passage of ``docs`` (``doc_id``, ``text``) that holds ``containment`` of a template's words.

    Returns ``doc_id``, ``first`` and ``last`` (numbers of the passage's words, from
    0), ``template`` (its place in the list), ``label``, ``size`` (distinct words of
    the template) and ``share``. Passages may overlap, also those of one template.
    """
    spark = docs.sparkSession
    texts = ["".join(c if c.isalnum() else " " for c in t.lower()).split() for _, t in templates]
    sets = [sorted(set(t)) for t in texts]
    windows = [math.ceil(len(t) / containment) for t in texts]
    reach = max(windows, default=1)
    vocabulary = sorted({w for s in sets for w in s})
    held = F.array_intersect(F.split(F.lower("text"), rf"{_BREAK}+"), F.lit(vocabulary))
    counts = {r["word"]: r["count"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    place = {w: k for k, w in enumerate(order)}
    rows = []
    for k, ((label, _), words) in enumerate(zip(templates, sets, strict=True)):
        words = sorted(words, key=place.__getitem__)
        need = math.ceil(containment * len(words) - 1e-9)
        rows += [(w, k, label, words, need, windows[k]) for w in words[: len(words) - need + 1]]
    prefixes = spark.createDataFrame(
        rows, "word string, template int, label string, template_words array<string>, need int, window int"
    )
    rare = sorted({r[0] for r in rows})

    def around(number: Column) -> Column:
        """A rare word's number, and the words that a window around it can reach."""
        start = F.greatest(number - (reach - 1), F.lit(0))
        return F.struct(
            number.alias("number"), start.alias("start"), F.slice("words", start + 1, number - start + reach).alias("near")
        )

    numbers = F.filter(
        F.transform("words", lambda word, k: F.when(word.isin(rare), k)), lambda number: number.isNotNull()
    )
    places = (
        docs.where(F.col("text").rlike(_any_word(rare)))
        .select("doc_id", _words(F.col("text")).alias("words"))
        .select("doc_id", F.explode(F.transform(numbers, around)).alias("at"))
        .select("doc_id", "at.*", F.element_at("at.near", F.col("at.number") - F.col("at.start") + 1).alias("word"))
    )
    at, window = F.col("number") - F.col("start"), F.col("window")
    starts = F.sequence(F.greatest(at - window + 1, F.lit(0)), at)
    # Of windows with equally many of the words, the last one starts with one of them.
    best = F.array_max(
        F.transform(
            starts,
            lambda k: F.struct(
                F.size(F.array_intersect(F.slice("near", k + 1, window), "template_words")).alias("shared"), k.alias("k")
            ),
        )
    )
    return (
        places.join(F.broadcast(prefixes), "word")
        .where(F.size(F.array_intersect("near", "template_words")) >= F.col("need"))
        .withColumn("best", best)
        .where(F.col("best.shared") >= F.col("need"))
        .withColumn("passage", F.slice("near", F.col("best.k") + 1, window))
        .withColumn("ends", F.transform("passage", lambda w, k: F.when(F.array_contains("template_words", w), k)))
        .select(
            "doc_id",
            (F.col("start") + F.col("best.k")).alias("first"),
            (F.col("start") + F.col("best.k") + F.array_max("ends")).alias("last"),
            "template",
            "label",
            F.size("template_words").alias("size"),
            (F.col("best.shared") / F.size("template_words")).alias("share"),
        )
        .distinct()
    )


def best_matches(matches: DataFrame) -> DataFrame:
    """``doc_id``, ``share`` and ``label`` of all matches but those with most of their words in a better one.

    Better is the larger share, then the template with more words. Only matches
    that overlap, directly or through others, are compared.
    """
    by_place = Window.partitionBy("doc_id").orderBy("first", "last", "template")
    before = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    rank = F.struct(
        (-F.col("share")).alias("share"), (-F.col("size")).alias("size"), "template", "first", "last", "label"
    )

    def covered(match: Column, better: Column) -> Column:
        common = F.least(match["last"], better["last"]) - F.greatest(match["first"], better["first"]) + 1
        return common * 2 > match["last"] - match["first"] + 1

    def keep(kept: Column, match: Column) -> Column:
        return F.when(F.exists(kept, lambda better: covered(match, better)), kept).otherwise(
            F.concat(kept, F.array(match))
        )

    ranked = F.array_sort(F.collect_list(rank))
    return (
        matches.withColumn("new", F.coalesce((F.col("first") > before).cast("int"), F.lit(1)))
        .withColumn("cluster", F.sum("new").over(by_place))
        .groupBy("doc_id", "cluster")
        .agg(ranked.alias("ranked"))
        .select("doc_id", F.explode(F.aggregate("ranked", F.slice("ranked", 1, 0), keep)).alias("match"))
        .select("doc_id", (-F.col("match.share")).alias("share"), "match.label")
    )


def licence_scan(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` with its words, licence phrases and labels.

    ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word``
    are the number of the word at which the first and the last of them start.
    ``labels`` adds those of all matching templates, but of those that match the
    same words only the best. ``score`` is 1 where a phrase stands, else the best share of a template's words, else 0. Null
    texts count as empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = (
        best_matches(template_matches(docs))
        .groupBy("doc_id")
        .agg(F.max("share").alias("share"), F.collect_set("label").alias("found"))
    )
    patterns = {p: _phrase_pattern(p.split()) for p in PHRASES}
    either = "(?i)" + "|".join(f"(?:{p.removeprefix('(?i)')})" for p in patterns.values())
    text, has = F.col("text"), F.col("has")
    counts = F.array(*[F.regexp_count(text, F.lit(p)) for p in patterns.values()])
    before_first = F.regexp_extract(text, f"(?s)^(.*?)(?:{either})", 1)
    before_last = F.regexp_extract(text, f"(?s)^(.*)(?:{either})", 1)
    scanned = docs.select(
        "doc_id", _number_of_words(text).alias("n_words"), "text", text.rlike(either).alias("has")
    ).select(
        "doc_id",
        "n_words",
        F.when(has, counts).alias("counts"),
        F.when(has, _number_of_words(before_first)).alias("first_word"),
        F.when(has, _number_of_words(before_last)).alias("last_word"),
    )
    named = F.filter(
        F.transform(F.lit(list(PHRASES.values())), lambda x, i: F.when(F.col("counts")[i] > 0, x)),
        lambda x: x.isNotNull(),
    )
    base = F.when(F.col("counts").isNull(), F.array().cast("array<string>")).otherwise(named)
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    return (
        scanned.withColumn("base", base)
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce(total, F.lit(0)).alias("n_base"),
            "first_word",
            "last_word",
            F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
            F.array_join(
                F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))), ","
            ).alias("labels"),
            F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        )
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return licence_scan(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
