import numpy as np

from streamfold.llm import nearest


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 16)
    monkeypatch.setattr(nearest, "SEED_VECTORS", 20)
    draw = np.random.default_rng(3)
    x = draw.integers(-40, 40, (600, 48)).astype(float)
    x[100:110] = x[0]  # ties
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, vector array<double>")
    found = nearest.top_k(df.where("vec_id % 10 = 0"), df, 5).orderBy("query_id", "rank").collect()
    score = x @ x.T
    np.fill_diagonal(score, -np.inf)
    expected = [
        (q, r + 1, int(v), int(score[q, v]))
        for q in range(0, 600, 10)
        for r, v in enumerate(np.lexsort((np.arange(600), -score[q]))[:5])
    ]
    assert [tuple(r) for r in found] == expected


def test_unusable_vectors_take_no_part(spark, tmp_path):
    rows = [(0, [0.5, 0.5]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, []), (5, [0.25, -0.001])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert [tuple(r) for r in nearest.nearest_embeddings(spark, str(tmp_path)).collect()] == [(0, 1, 5, 8064)]
