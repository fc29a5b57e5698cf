"""The corpus pipeline on documents without labels, without ids and with repeated ids.

All texts here are made up for the tests.
"""

import base64
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def texts():
    pick = random.Random(3)
    return [" ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(40)) for _ in range(12)]


def corpus(spark, folder, rows, items=()):
    """Write the tables that the pipeline reads and return their folder."""
    spark.createDataFrame([(i, t, lang, "x", 0) for i, t, lang in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items), "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_documents_without_labels_are_packed(spark, tmp_path, texts):
    rows = [(k, text, None) for k, text in enumerate(texts)] + [(100, None, None), (101, "", None), (102, "12 !!", None)]
    packed = corpus_pipeline.run(spark, corpus(spark, tmp_path, rows)).collect()
    assert {r["doc_id"] for r in packed} == set(range(len(texts)))


def test_missing_languages_are_named(spark, tmp_path):
    pick = random.Random(4)
    say = lambda syllables: " ".join("".join(pick.choices(syllables, k=2)) for _ in range(60))
    tongues = {"aa": ["the", "ing", "wh", "er"], "bb": ["sch", "ung", "ei", "zu"]}
    rows = [(k, say(tongues[lang]), lang if k < 160 else None) for k in range(200) for lang in [("aa", "bb")[k % 2]]]
    docs = spark.read.parquet(corpus(spark, tmp_path, rows) + "/documents.parquet")
    found = corpus_pipeline.keep_languages(spark, docs, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["lang"]) for r in found) == [(k, ("aa", "bb")[k % 2]) for k in range(200)]


def test_wrong_languages_are_corrected_and_encoded_data_goes(spark, tmp_path):
    pick = random.Random(5)
    say = lambda syllables: " ".join("".join(pick.choices(syllables, k=2)) for _ in range(60))
    tongues = {"aa": ["the", "ing", "wh", "er"], "bb": ["sch", "ung", "ei", "zu"]}
    right = {k: ("aa", "bb")[k % 2] for k in range(300)}
    rows = [(k, say(tongues[lang]), "aabb".replace(lang, "") if k % 25 == 0 else lang) for k, lang in right.items()]
    junk = [base64.b64encode(pick.randbytes(600)).decode(), pick.randbytes(300).hex()]
    docs = spark.read.parquet(corpus(spark, tmp_path, rows + [(1000 + k, text, "aa") for k, text in enumerate(junk)]) + "/documents.parquet")
    found = corpus_pipeline.keep_languages(spark, docs, str(tmp_path)).collect()
    assert {r["doc_id"]: r["lang"] for r in found} == right


def test_rows_without_an_id_of_their_own(spark, tmp_path, texts):
    a, b, c, d, e, f, leak, g, near = texts[:9]
    edited = near + " more"
    rows = [(1, a), (1, a),  # loaded twice
            (None, b), (5, b), (None, c), (None, c), (None, "12 !!"), (None, d + " " + leak), (None, near), (9, edited),
            (7, e), (7, f), (8, e),  # one id on two texts, of which one has a newer copy
            (None, g)]
    folder = corpus(spark, tmp_path, [(k, text, "en") for k, text in rows], [(1, leak)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in docs.collect())) == sorted(
        [(1, a), (5, b), (0, c), (9, edited), (7, f), (8, e), (0, g)])
