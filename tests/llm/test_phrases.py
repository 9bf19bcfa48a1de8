import time

from streamfold.llm import licences, toxicity


def test_phrases_after_characters_beyond_the_basic_plane(spark):
    # Made-up texts with licence names.
    texts = ["😀" * 12 + " mit license", "a 😀 b 😀 apache license and mit license", "mit license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.first_word, r.last_word) for r in licences.licence_scan(docs).collect()}
    assert found == {0: (1, 1), 1: (4, 7), 2: (0, 0)}


def test_exceptions_spare_only_what_they_hold():
    # Made-up lexicon: "kill" is bad but for "kill time".
    model = toxicity.ToxicityModel({" kill ": 1.0, " fool ": 2.0}, [" kill time "])
    total = {t: round(2.718281828459045 ** model.measure()(t)[1] - 1, 6) for t in (
        "kill", "kill time", "fool kill time", "kill time fool", "fool kill time kill", "kill time kill time"
    )}
    assert list(total.values()) == [1, 0, 2, 2, 3, 0]


def test_time_grows_with_the_number_of_exceptions_only():
    measure = toxicity.ToxicityModel({" kill ": 1.0}, [" kill time "]).measure()
    before = time.perf_counter()
    assert measure("kill time " * 100_000)[1] == 0
    assert time.perf_counter() - before < 10
