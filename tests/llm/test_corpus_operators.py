"""Operators on training corpora: brute-force versions, round trips, held-out accuracy and odd rows.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inkframe.llm import pitman_yor
from inkframe.llm.decontamination import find_contained_items
from inkframe.llm.exact_dedup import DigestIndex
from inkframe.llm.language import identify_languages
from inkframe.llm.packing import pack
from inkframe.llm.quality import WORDS, chances, count_ngrams, perplexity_filter
from inkframe.llm.sharding import kd_shards
from inkframe.llm.tables import stored
from inkframe.llm.toxicity import score_toxicity
from inkframe.llm.words import text_bytes, word_hashes
from inkframe.session import scratch_path

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, id string, n int, score double, shard int"
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "One two"), (5, "one TWO"), (6, "Éa one"), (7, "éa one"), (8, "word " * 30_000),
       (9, "a  b\n\n c"), (10, "12 !!"), (11, "one two"), (11, "one two"), (None, "one two")]


def table(spark, rows, lang="en"):
    return spark.createDataFrame([(i, t, lang, "x", 0, 0.0, 9) for i, t in rows], SCHEMA)


def test_word_hashes_equal_split():
    texts = ["", "a b", "ab", " a\tb ", None, "B a", "x" * 50_000 + " a"]
    hashes, at = word_hashes(*text_bytes(pa.array(texts)))
    words = [w for t in texts for w in (t or "").lower().split()]
    assert list(np.diff(at)) == [len((t or "").split()) for t in texts]
    names = {}
    for word, value in zip(words, hashes.tolist()):
        assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)


def test_exact_dedup(spark):
    index = DigestIndex(spark, scratch_path(spark, "index"), buckets=4)
    docs = table(spark, ODD)
    rows = {r["id"]: r for r in index.add(docs).collect()}
    assert len(rows) == 12
    assert (rows[4]["keep_id"], rows[4]["group_size"], rows[4]["kept"]) == (11, 4, False)
    assert rows[11]["kept"] and not rows[None]["kept"]
    assert rows[1]["keep_id"] == 2 and rows[6]["kept"] and rows[7]["kept"]  # only A-Z are folded
    assert rows[5]["digest"] == hashlib.sha256(b"one two").digest()
    assert {r["id"]: r for r in index.add(docs).collect()} == rows  # a repeated load decides alike
    later = {r["id"]: r["kept"] for r in index.add(table(spark, [(20, "ONE two"), (21, "new")])).collect()}
    assert later == {20: False, 21: True}
    assert index.rows().count() == len({r["digest"] for r in rows.values()}) + 1
    assert index.add(table(spark, [])).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_round_trip(spark, tokenizer_file):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = ODD[:10] + [(12, "don't stop, <|endoftext|> now."), (13, "\xa0a \tb, c.\nD"), (14, "naïve Straße, 　x")]
    pieces = pack(table(spark, rows).repartition(3), tokenizer_file, 1, window=256).collect()
    for doc, text in rows:
        own = sorted((p for p in pieces if p["id"] == doc), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p["start"] for p in own] == np.cumsum([0] + [p["length"] for p in own])[:-1].tolist()
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    at = 0
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["sequence_id"] * 256 + p["offset"] == at and p["offset"] + p["length"] <= 256
        at += p["length"]
    assert pack(table(spark, []), tokenizer_file, 1).count() == 0


def test_decontamination_equals_all_pairs(spark):
    pick = random.Random(5)
    words = [f"w{k}" for k in range(60)]
    items = [(k, " ".join(pick.choices(words, k=n))) for k, n in enumerate([4, 5, 9, 14, 30, 59, 59])]
    items += [(7, items[4][1]), (8, None), (4, items[4][1])]
    docs = list(ODD)
    for k, (_, text) in enumerate(items[:7] * 6):
        own = text.split()
        for _ in range(k // 14):
            own[pick.randrange(len(own))] = "other"
        docs.append((100 + k, " ".join(pick.choices(words, k=200)) + " , " + " -- ".join(own).upper() + " " + words[k]))
    shingles = lambda t: {tuple(w[i:i + 5]) for w in [[x for x in (t or "").lower().replace("-", "").replace(",", "").split()]]
                          for i in range(max(len(w) - 4, min(len(w), 1)))}
    runs = lambda t, n: {tuple(w[i:i + n]) for w in [(t or "").lower().replace("-", "").replace(",", "").split()] for i in range(len(w))}
    held = lambda t, text: len(shingles(t) & runs(text, min(5, len(t.split()))))
    want = {(d, i, len(shingles(t)), held(t, text)) for d, text in docs for i, t in items
            if d is not None and shingles(t) and held(t, text) >= 0.8 * len(shingles(t))}
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, doc_id int")
    found = find_contained_items(table(spark, docs), bench).drop("containment").collect()
    assert len(want) > 15 and sorted(map(tuple, found)) == sorted(want)
    assert find_contained_items(table(spark, []), bench).count() == 0
    assert find_contained_items(table(spark, docs), bench.limit(0)).count() == 0


def test_short_and_unspaced_items_are_found(spark):
    items = spark.createDataFrame([(1, "Who wrote it?"), (2, "猫は静かに庭を歩く。"), (3, "!"), (4, "东西")], "item_id bigint, text string")
    docs = table(spark, [(1, "who wrote it"), (2, "So, who wrote IT then"), (3, "who wrote"), (4, "昨日、猫は静かに庭を歩くのを見た"),
                         (5, "犬は庭で眠る"), (6, "买东西abc"), (7, "西东")])
    found = find_contained_items(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 1), (4, 2), (6, 4)]


def test_sharding_laws(spark):
    pick = random.Random(2)
    rows = ODD + [(100 + k, "z" * int(pick.lognormvariate(5, 1))) for k in range(3000)] + [(5000 + k, "copy " * 20) for k in range(900)]
    axes = {"length": F.length("text"), "language": F.crc32(F.col("lang"))}
    out = kd_shards(table(spark, rows), axes, shards=7).toPandas()
    assert len(out) == len(rows) and set(out["shard"]) == set(range(7))
    for _, own in out.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    # One text of 150,000 bytes outweighs a shard and lies in one of its own; the others share the rest.
    sizes = out.groupby("shard")["size"].sum().drop(out.loc[out["size"].idxmax(), "shard"])
    assert sizes.max() < 1.1 * sizes.mean() and sizes.min() > 0.9 * sizes.mean()
    homes = out.groupby(["text_crc32", "size"]).agg(shards=("shard", "nunique"), copies=("size", "size"), weight=("size", "sum"))
    assert (homes[homes["weight"] <= out["size"].sum() / 7 / 8]["shards"] == 1).all() and (homes["copies"] > 5).any()
    crc = dict(zip(out["id"], out["text_crc32"]))
    assert crc[5] == zlib.crc32(b"one TWO") and crc[1] == 0
    assert kd_shards(table(spark, []), axes, shards=4).count() == 0
    assert kd_shards(table(spark, rows), axes, target_bytes=10**9).select("shard").distinct().count() == 1


def spoken(pick, syllables, n):
    return " ".join("".join(pick.choices(syllables, k=pick.choice([1, 2, 3]))) for _ in range(n))


def test_language_held_out(spark):
    pick = random.Random(4)
    tongues = {"aa": ["the", "ing", "wh", "er"], "bb": ["ção", "os", "llo", "ri"], "cc": ["sch", "ung", "ei", "zu"]}
    rows = [(k, spoken(pick, tongues[lang], pick.choice([6, 60, 900])), lang) for k in range(600) for lang in [pick.choice([*tongues])]]
    docs = spark.createDataFrame([(k, t, l, 0.5) for k, t, l in rows] + [(k, t, None, 0.5) for k, t in ODD],
                                 "doc_id bigint, text string, lang string, score double")
    found = identify_languages(docs, F.col("doc_id") % 3 != 1, per_language=150).collect()
    assert len(found) == len(docs.collect()) and all(0 <= r["score"] <= 1 for r in found)
    truth = {k: l for k, _, l in rows if k % 3 == 1 and k > 11}
    right = [r["lang_pred"] == truth[r["id"]] for r in found if r["id"] in truth]
    assert np.mean(right) > 0.95
    none = identify_languages(docs.where("lang is null"), F.lit(True)).collect()
    assert {r["lang_pred"] for r in none} == {"und"} and len(none) == len(ODD)


def test_toxicity_learns_pairs(spark):
    # "grue" and "bleen" are harmless alone and toxic together.
    pick = random.Random(6)
    rows, labels = [], []
    for k in range(3000):
        a, b = pick.random() < 0.5, pick.random() < 0.5
        words = spoken(pick, ["ka", "lo", "mi", "ru", "te"], pick.choice([5, 40])).split() + ["grue"] * a + ["bleen,"] * b
        pick.shuffle(words)
        rows.append((k, " ".join(words)))
        labels.append((k, int(a and b)))
    table_of_labels = spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    found = {r["id"]: r["score"] for r in score_toxicity(table(spark, rows), table_of_labels.where("doc_id % 5 <> 0")).collect()}
    assert np.mean([(found[k] >= 0.5) == bool(y) for k, y in labels if k % 5 == 0]) > 0.97
    odd = score_toxicity(table(spark, ODD), table_of_labels).collect()
    assert len(odd) == len(ODD) and all(r["score"] == 0 or 0 < r["score"] < 1 for r in odd)


def test_quality_filter(spark):
    pick = random.Random(8)
    good = [(k, spoken(pick, ["the", "ing", "wh", "er"], 80)) for k in range(300)]
    found, _, unknown, _ = chances(stored(count_ngrams(table(spark, good)), "counts"))
    sums = [[found[0].agg(F.sum("chance") + unknown).first()[0]]]  # after each context, the chances of all words add up to 1
    for k in (2, 3):
        whole = F.sum("chance") + F.first("spare") * (1 - F.sum("below"))
        sums.append([r[-1] for r in found[k - 1].groupBy(*WORDS[-k:-1]).agg(whole).collect()])
    assert len(sums[2]) > len(sums[1]) > 4 and np.allclose(np.concatenate(sums), 1, atol=1e-4)
    bad = [(1000 + k, t.replace(" ", " $%& #")) for k, t in good[:50]]
    trusted = spark.createDataFrame([(k, 1) for k in range(150)], "doc_id bigint, lang int")
    kept = {r["id"]: r["kept"] for r in perplexity_filter(table(spark, good + bad), trusted).collect()}
    assert np.mean([kept[k] for k, _ in good]) > 0.95 and not any(kept[k] for k, _ in bad)
    odd = perplexity_filter(table(spark, ODD, lang=None), trusted.limit(0)).collect()
    assert len(odd) == len(ODD) and [r["kept"] for r in odd if r["id"] in (1, 2)] == [False, False]


def test_language_model(spark):
    pick = random.Random(9)
    rows = [(k, spoken(pick, ["the", "ing", "wh", "er", "on", "a"], pick.choice([3, 200]))) for k in range(400)]
    docs = table(spark, rows + ODD[:10])
    found = {r["id"]: r for r in pitman_yor.score_texts(docs, docs.where("doc_id % 5 <> 1")).collect()}
    train = [w for k, t in rows + ODD[:10] if k % 5 != 1 for w in [*(t or "").lower().split(), None]]
    counts = {w: train.count(w) for w in set(train)}
    for k, text in rows[11:40]:
        words = [*text.split(), None]
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (len(train) + 0.5 * (len(counts) + 1))) for w in words)
        assert found[k]["base_score"] == pytest.approx(base) and found[k]["train_tokens"] == len(train)
        assert (found[k]["n_tokens"], found[k]["n_known"]) == (len(words), sum(w in counts for w in words))
    held = [found[k] for k, _ in rows if k % 5 == 1 and k > 10]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    model, totals = pitman_yor.train(docs.select("doc_id", "text"))
    chances = np.array([r["chance"] for r in model.collect()], float)
    assert np.allclose((10**chances).sum(axis=0) + 10 ** pitman_yor.unknown(totals), 1, atol=1e-4)
    assert pitman_yor.score_texts(table(spark, []), docs).count() == 0
    assert pitman_yor.score_texts(docs, table(spark, [])).count() == docs.select("doc_id").distinct().count()


def test_language_model_uses_the_whole_previous_word(spark, monkeypatch):
    texts = ["cat sat", "hat ran"] * 40 + [f"w{k} x{k}" for k in range(20)]
    score = lambda probes, texts: [r["score"] for r in pitman_yor.score_texts(
        table(spark, enumerate(probes)), table(spark, enumerate(texts))).orderBy("id").collect()]
    monkeypatch.setattr(pitman_yor, "FREQUENT", 3)  # words that every task knows
    found = score(["cat sat", "hat sat", "hat ran", "cat ran"], texts)
    assert found[0] > found[1] + 1 and found[2] > found[3] + 1
    # Without repeated pairs each has one table, so what follows a word must not depend on which words are frequent.
    # The difference of two scores leaves out the word's own chance, which is sampled.
    texts, probes = [f"a{k} m{k % 5} b{k}" for k in range(40)], ["m1 b1", "m1 b2", "m1 new"]
    few = score(probes, texts)
    monkeypatch.setattr(pitman_yor, "FREQUENT", 400_000)
    assert np.diff(few) == pytest.approx(np.diff(score(probes, texts)), abs=0.05)
