"""Text operators against brute force and exact round trips, on small rows with odd ones among them."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamfold.llm import exact, jaccard, language, licences, mixing, quality, shards, tokens, toxicity
from streamfold.llm.batches import utf8
from streamfold.llm.components import joined
from streamfold.llm.training import spread_passages

from ..conftest import sf_dir

SCHEMA = "doc_id long, text string, lang string, source string, kept int"
ODD = [None, "", " \n\t", "a", "A", "a  b", "ab", "x" * 30_000, "the end " * 3_000, "é😀中", "a", None]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, repeats, and a column named like one of a result."""
    return spark.createDataFrame([(k, t, None, "s", 1) for k, t in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_exact_groups_match_plain_comparison(odd, none):
    bare = [re.sub("[\x20\x09-\x0d]+", "", t or "") for t in ODD]
    found = _rows(exact.exact_groups(odd.drop("row"), block=64), "keep_id", "group_size", "kept", "text_sha256")
    for k, text in enumerate(bare):
        same = [j for j, other in enumerate(bare) if other == text]
        keep = min(same, key=lambda j: (-len(ODD[j] or ""), j))
        assert found[k] == (keep, len(same), keep == k, hashlib.sha256(text.encode()).hexdigest())
    assert exact.exact_groups(none).count() == 0


def test_blocks_that_many_texts_share_are_named_alike(spark):
    texts = ["same" * 40] * 300 + ["same" * 39 + "last"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = exact.exact_groups(docs, block=16).groupBy("keep_id", "group_size").count().collect()
    assert sorted(tuple(r) for r in sizes) == [(0, 300, 300), (300, 2, 2)]


def _ngrams(text, words):
    found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


@pytest.mark.parametrize(("words", "percent", "block"), [(4, 85, 2048), (5, 80, 2048), (5, 80, 2)])
def test_similar_texts_match_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)  # with 2, every family counts as large and is split
    monkeypatch.setattr(jaccard, "BLOCK_VECTORS", 4 * block)
    draw = random.Random(words)
    texts = list(ODD)
    for _ in range(30):  # made-up word lists and copies with a few changes
        base = [f"w{draw.randrange(40)}" for _ in range(draw.randint(1, 60))]
        for _ in range(5):
            copy = list(base)
            for _ in range(draw.randint(0, 2)):
                copy[draw.choice([-1, draw.randrange(len(copy))])] = f"w{draw.randrange(40)}"
            texts.append(" ".join(copy))
    sets = [_ngrams(t, words) for t in texts]
    least = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                one, two = sorted((least[a], least[b]))
                least = [one if x == two else x for x in least]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _rows(jaccard.similar_texts(docs, words, percent), "n_shingles", "component_id")
    assert found == {k: (len(s), least[k]) for k, s in enumerate(sets)}


def test_short_texts_that_differ_in_the_last_word_are_similar(spark):
    texts = []
    for n in range(5, 20):
        base = [f"t{n}w{k}" for k in range(n)]
        texts += [" ".join(base), " ".join([*base[:-1], "other"]), " ".join([*base, "two", "more"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _rows(jaccard.similar_texts(docs, 5, 80), "component_id")
    for k, n in enumerate(range(5, 20)):
        grams = n - 4  # the second text lacks one of them and has one of its own, the third has two more
        assert (found[3 * k + 1] == found[3 * k]) == (100 * (grams - 1) >= 80 * (grams + 1)), n
        assert (found[3 * k + 2] == found[3 * k]) == (100 * grams >= 80 * (grams + 2)), n


def test_the_way_to_join_small_sets_depends_on_their_sizes():
    assert [jaccard._most_small(percent) for percent in (80, 85, 100)] == [8, 12, 12]
    assert jaccard._boundary({7: 1, 8: 1000}, 80) < jaccard._boundary({6: 1000, 7: 1000, 8: 1}, 80) == 8


def test_links_within_batches_are_spread_over_tasks(spark):
    texts = [" ".join(f"g{k // 10}w{j}" for j in range(40)) + f" last{k}" for k in range(320)]
    rows = spark.sparkContext.parallelize(list(enumerate(texts)), 16)  # 20 each, so similar ones are in one batch
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        met = jaccard._meetings(docs, 5, 80, 1, 320 * 37).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    held = [r["count"] for r in met]
    assert len(held) > 3 and max(held) < sum(held) / 2


def test_a_passage_that_many_texts_quote_does_not_bring_them_together(spark):
    quoted = " ".join(f"q{k}" for k in range(60))
    own = [" ".join(f"t{n}w{k}" for k in range(240)) for n in range(200)]  # made-up words, no two texts share one
    texts = [f"{t} {quoted}" for t in own] + [f"{own[0]} {quoted} more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    met = jaccard._meetings(docs, 5, 80, 1, 201 * 296).select("a", "b").distinct().collect()
    assert len(met) == 1
    assert _rows(jaccard.similar_texts(docs), "component_id") == {k: (k % 200,) for k in range(201)}


def test_near_copies_are_not_linked_once_for_every_part_they_share(spark):
    draw = random.Random(9)
    texts = []
    for k in range(300):  # made-up near copies of one text, each with a word of its own
        copy = [f"w{j}" for j in range(300)]
        copy[draw.randrange(300)] = f"own{k}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    met = jaccard._meetings(docs, 5, 80, 1, 300 * 296).select("a", "b").collect()
    assert len(met) < 10 * len(texts)
    nodes, _ = joined(*np.array(met).T)
    assert len(nodes) == len(texts) - 1  # all but the one that names the group


def test_bit_vectors_differ_in_no_more_bits_than_sets_in_ngrams():
    draw = np.random.default_rng(3)
    grams = draw.integers(0, 1 << 63, 700, dtype=np.uint64)
    sets = [grams[:n] for n in (1, 40, 300, 330, 700)] + [grams[200:650]]
    size = np.array([len(s) for s in sets])
    rows = jaccard._folded(jaccard.parity_vectors(np.repeat(np.arange(len(sets)), size), np.concatenate(sets), size))
    for a, one in enumerate(sets):
        for b, two in enumerate(sets):
            assert np.bitwise_count(rows[a] ^ rows[b]).sum() <= len(set(one.tolist()) ^ set(two.tolist()))


def test_similar_texts_of_an_empty_table(none):
    assert jaccard.similar_texts(none).count() == 0


def test_joined_halves_equal_one_encoding():
    codec, draw = tokens.Codec(tokens.read_tokenizer(), leaf=32), random.Random(5)
    for alphabet in ("ab", "thenandioforc", "the,and.'re12", "aé😀", "中文字", "İıſßÅ", "<|endoftext|>"):
        for _ in range(60):
            word = "".join(draw.choice(alphabet) for _ in range(draw.randint(1, 400)))
            assert codec.ids(word) == codec.whole.encode(word, add_special_tokens=False).ids


def test_posteriors_count_the_pairs_of_each_text_alone():
    texts = ["", "ab", "x", "abab", None, "b", "bca", ""]
    table = np.random.default_rng(4).normal(size=(3, 65_536)).astype(np.float32)
    found = mixing.DomainModel(["p", "q", "r"], table, 1.0).posteriors(*utf8(pa.array(texts)))
    for text, got in zip(texts, found, strict=True):
        pairs = [256 * a + b for a, b in itertools.pairwise((text or "").encode())]
        odds = np.exp(table[:, pairs].astype(float).mean(axis=1)) if pairs else np.ones(3)
        assert np.allclose(got, odds / odds.sum())


def test_words_of_a_varied_text_are_encoded_once(monkeypatch):
    codec = tokens.Codec(tokens.read_tokenizer())
    text = " ".join(f"w{k}" for k in range(100_000)) + "  \n w1"
    first = codec.encode(text)
    monkeypatch.setattr(codec, "ids", None)
    assert codec.encode(text) == first


def test_tokens_and_decoded_text_equal_the_tokenizer(odd, none):
    spec = tokens.read_tokenizer()
    whole = tokens.Tokenizer.from_str(spec)
    found = _rows(tokens.encode_texts(odd, spec, keep_ids=True), "n_tokens", "ids_sha256", "decoded_sha256", "token_ids")
    for k, text in enumerate(ODD):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        decoded = whole.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)]
        assert found[k] == (len(ids), *digests, b"".join(i.to_bytes(4, "little") for i in ids))
    assert tokens.encode_texts(none, spec).count() == 0


def test_licence_phrases_match_a_word_scan(spark, odd):
    texts = [
        "MIT license mit-License; cc BY cc by. Émit license mit licenseé apache\n\nLICENSE",
        "Licensed under CC BY-SA 4.0.",
        "This Source Code Form is subject to terms of the Mozilla Public License",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _rows(licences.licence_scan(docs), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert found[0] == (14, 5, 0, 12, "apache,cc-by,mit", "apache,cc-by,mit")
    assert found[1] == (7, 1, 2, 2, "cc-by", "cc-by,cc-by-sa")
    assert found[2] == (13, 0, None, None, "", "mpl")
    assert licences.licence_scan(odd).where("n_base > 0 or score > 0").count() == 0


def test_licence_sentences_are_found_across_and_within_lines(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted"
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License"
    texts = [
        f"/* {bsd} provided that the following conditions are met */",
        f"{bsd} {mpl}".replace("\n *", ""),
        "Released under the Apache License, Version 2.0",
        "word " * 5_000 + bsd + " word" * 5_000 + mpl,
        "Released by the city. " + "word " * 50 + "under the MIT roof",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _rows(licences.licence_scan(docs), "labels")
    assert [found[k][0] for k in range(5)] == ["bsd", "bsd,mpl", "apache", "bsd,mpl", ""]


def test_shards_are_even_and_keep_copies_together(spark):
    hubs = [(k, k % 7 if k < 70 else 100 if k < 200 else None) for k in range(400)]
    docs = spark.createDataFrame(hubs, "row long, hub long")
    placed = shards.balanced_shards(docs.select("row"), docs.where("hub is not null"), 8).join(docs, "row")
    sizes = placed.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("top"), F.count_distinct("slot").alias("d"))
    assert [tuple(r)[1:] for r in sizes.collect()] == [(50, 49, 50)] * 8
    held = {}
    for row in placed.where("hub is not null").groupBy("hub", "shard").count().collect():
        held.setdefault(row["hub"], []).append(row["count"])
    assert sum(len(held[h]) for h in range(7)) <= 9
    assert sum(sorted(held[100])[-3:]) >= 0.8 * 130  # a group of 130 needs three shards of 50


def test_groups_stay_together_when_all_rows_are_linked(spark):
    docs = spark.createDataFrame([(k, k // 4) for k in range(800)], "row long, hub long")
    placed = shards.balanced_shards(docs.select("row"), docs, 8).join(docs, "row")
    assert [r["count"] for r in placed.groupBy("shard").count().collect()] == [100] * 8
    assert placed.select("hub", "shard").distinct().count() <= 200 + 8


def test_full_shards_trade_rows(spark):
    links = spark.createDataFrame([(k, k // 2, k * 7 % 11 % 4) for k in range(880)], "row long, hub long, shard int")
    held = [r["count"] for r in links.groupBy("shard").count().orderBy("shard").collect()]
    cut = links.select("hub", "shard").distinct().count() - 440
    moved = shards.propagate(links, held).join(links.select("row", "hub"), "row")
    assert moved.select("hub", "shard").distinct().count() - 440 < cut / 4


def test_classifiers_on_held_out_documents(spark):
    data = sf_dir("sf0.1")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    for query, label, least in (
        (quality.document_quality, "quality", 0.95),
        (toxicity.document_toxicity, "toxic", 0.97),
    ):
        told = query(spark, data).where("held_out").join(labels, "doc_id")
        assert told.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    told = language.document_language(spark, data).where("held_out").join(docs, "doc_id")
    assert told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_quality_dictionaries_hold_texts_from_all_ids(spark):
    docs = spark.createDataFrame([(k, f"{k:04d} " * 200) for k in range(1000)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    for words in quality.fit_quality(docs, labels).dictionaries[:2]:
        held = {int(w) for w in words.split() if len(w) == 4}
        assert min(held) < 200 and max(held) > 800


def test_classifiers_without_labels(odd, none):
    labels = none.select("doc_id", F.col("kept").alias("quality"), F.col("kept").alias("toxic"))
    scored = quality.score_quality(odd, quality.fit_quality(odd, labels))
    assert {r["score"] for r in scored.collect()} == {0.5}
    scored = toxicity.score_toxicity(odd, toxicity.fit_toxicity(odd, labels))
    assert {r["score"] for r in scored.collect()} == {0.0}
    told = language.predict_language(odd, language.fit_language(odd))
    assert {r["lang_pred"] for r in told.collect()} == {"und"}


def test_digits_and_foreign_letters_are_folded():
    assert toxicity.folded("5tup1d, ѕtυpid") == " stupid  stupid "


def test_a_rare_domain_does_not_keep_others_from_their_targets(spark):
    tokens = [600_000, 300_000, 100_000, 1]
    rows = [(k, n, [float(k == j) for j in range(4)]) for k, n in enumerate(tokens)]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, posteriors array<double>")
    rates = [r["rate"] for r in members.select("doc_id", mixing.fit_rates(members).alias("rate")).orderBy("doc_id").collect()]
    got, wanted = np.array(tokens) * rates, np.array(tokens) ** 0.7
    assert np.allclose(got / got.sum(), wanted / wanted.sum(), rtol=0.005)


def test_rates_that_fall_to_zero_leave_the_targets_met(spark):
    shares = [[0.5, 0.5], [0.9, 0.1], [0.1, 0.9]]
    rows = [(k, 10 + k % 7, shares[k % 3]) for k in range(300)]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, posteriors array<double>")
    rates = np.array([r[0] for r in members.orderBy("doc_id").select(mixing.fit_rates(members, [0.85, 0.15])).collect()])
    used = (rates * [r[1] for r in rows]) @ np.array([r[2] for r in rows])
    assert rates.min() == 0 and used / used.sum() == pytest.approx([0.85, 0.15], rel=0.005)


def test_the_mix_counts_tokens_not_spaces(spark):
    docs = spark.createDataFrame([(1, "今天天气很好，我们去公园散步。"), (2, None), (None, "a b")], "doc_id long, text string")
    model = mixing.DomainModel(["a"], np.zeros((1, 65_536), np.float32))
    counted = {r.doc_id: r.tokens for r in mixing.memberships(docs, model).collect()}
    assert counted[1] > 5 and counted[2] == 0 and counted[None] > 0


def test_passages_come_from_the_whole_text(spark):
    texts = ["a" * 40, "b" * 100 + "é" * 99 + "😀" * 101, None]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    parts = [r[0] for r in df.orderBy("k").select(spread_passages(F.col("text"), 40)).collect()]
    assert parts[0] == texts[0] and parts[2] in (None, "")
    assert parts[1].split("\n") == ["b" * 10, "b" * 4 + "é" * 6, "é" * 6 + "😀" * 4, "😀" * 10]


def test_targets_out_of_reach_are_reported(spark):
    members = spark.createDataFrame([(1, 10, [0.6, 0.4]), (2, 10, [0.5, 0.5])], "doc_id long, tokens long, posteriors array<double>")
    with pytest.warns(UserWarning, match="b: "):
        mixing.fit_rates(members, [0.1, 0.9], names=["a", "b"])


def test_documents_without_an_id_stay_in_the_mix(spark):
    rows = [(k if k % 2 else None, f"text number {k}", "en") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = corpus_pipeline.mix_languages(spark, docs, "")
    assert sorted(r["text"] for r in mixed.collect()) == sorted(r[1] for r in rows)


def test_rates_reach_the_targets(spark, none):
    rows = [(k, 100, [0.9, 0.1] if k % 4 else [0.2, 0.8]) for k in range(400)]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, posteriors array<double>")
    rate = mixing.fit_rates(members, [0.5, 0.5])
    got = members.agg(*[F.sum(F.col("tokens") * F.col("posteriors")[k] * rate) for k in (0, 1)]).first()
    assert got[0] == pytest.approx(20_000, rel=0.01) and got[1] == pytest.approx(20_000, rel=0.01)
    assert mixing.mix(none, mixing.fit_domains(none, "lang")).count() == 0
