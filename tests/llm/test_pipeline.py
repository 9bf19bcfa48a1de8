import pytest

import corpus_pipeline
from streamfold.llm import tokens

from ..conftest import sf_dir

SCHEMA = "doc_id long, text string, lang string, source string, row_number string, uses int, key int"


def _docs(spark, texts, ids=None):
    rows = [(k if ids is None else ids[k], t, "en", "s", "x", 7, 8) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_text_stays_once_however_files_are_split(spark, scratch_dir):
    texts = [f"text number {k} " + "word " * (k % 50) for k in range(3000)]
    _docs(spark, texts + texts[:500]).repartition(3).write.option("parquet.block.size", 16_384).parquet(f"{scratch_dir}/docs")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "2")
        stage = corpus_pipeline.drop_exact_copies(spark, spark.read.parquet(f"{scratch_dir}/docs"), "")
        spark.conf.set("spark.sql.files.minPartitionNum", "40")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        assert sorted(r.text for r in stage.collect()) == sorted(texts)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("ids", [[None] * 6, [4] * 6])
def test_copies_go_whatever_their_ids(spark, ids):
    words = " ".join(f"w{k}" for k in range(60))
    texts = [words, words + " more", " ".join(f"v{k}" for k in range(60)), None, "", words]
    docs = _docs(spark, texts, ids)
    near = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert near.columns == docs.columns
    left = [r.text for r in near.collect()]
    assert len(left) == 4 and texts[2] in left and None in left and "" in left
    exact = [r.text for r in corpus_pipeline.drop_exact_copies(spark, docs, "").collect()]
    assert sorted(t or "" for t in exact) == sorted([words, texts[1], texts[2], ""])


def test_mix_keeps_columns_and_whole_rows(spark):
    docs = _docs(spark, [f"the text of {k} and the rest" for k in range(40)], [None] * 40)
    mixed = corpus_pipeline.mix_languages(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}


def test_run_encodes_what_the_stages_keep(spark):
    docs = {r.doc_id: r for r in spark.read.parquet(sf_dir("sf0.001") + "/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, sf_dir("sf0.001")).collect()
    assert rows and {r.doc_id for r in rows} <= set(docs)
    codec = tokens.Codec(tokens.read_tokenizer())
    texts = {}
    for r in rows:
        text = docs[r.doc_id].text or ""
        assert (r.n_tokens, len(r.token_ids)) == (codec.encode(text)[0], 4 * r.n_tokens)
        texts.setdefault("".join(text.split()), set()).add(r.doc_id)
    assert all(len(ids) == 1 for ids in texts.values())  # a document may come several times, a copy of it not
