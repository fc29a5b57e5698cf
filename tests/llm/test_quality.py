"""The quality filter against a plain Kneser-Ney model, and on junk in several scripts; all texts are made up."""

import os
import random
from collections import Counter
from zlib import crc32

import pytest

from inkframe.llm.quality import perplexity_filter
from inkframe.session import checkpoint_root

SCHEMA = "doc_id bigint, text string, lang string"


def grams(text):
    words = ["<s>", "<s>", *text.lower().split(), "</s>"]
    return [tuple(words[i : i + 3]) for i in range(len(words) - 2)]


def plain_model(texts):
    """A function that gives the chance of a gram's last sign, with counts held in dictionaries."""
    levels = [Counter(g for t in texts for g in grams(t))]
    while len(levels) < 3:
        levels.append(Counter(g[1:] for g in levels[-1]))
    off, total, spare = [], [], []
    for level in levels:
        n = [max(sum(v == k for v in level.values()), 1) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        cut = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), most) for k, most in ((1, 0.95), (2, 1.9), (3, 2.9))]
        off.append(lambda v, cut=cut: min(cut[min(v, 3) - 1], v) if v else 0)
        sums, rest = Counter(), Counter()
        for g, v in level.items():
            sums[g[:-1]] += v
            rest[g[:-1]] += off[-1](v)
        total.append(sums)
        spare.append(rest)

    def chance(gram, k=0):
        below = chance(gram[1:], k + 1) if len(gram) > 1 else 1 / (len(levels[-1]) + 1)
        n = total[k][gram[:-1]]
        return (levels[k][gram] - off[k](levels[k][gram]) + spare[k][gram[:-1]] * below) / n if n else below

    return chance


def test_perplexity_equals_plain_model(spark):
    rng = random.Random(2)
    texts = {k: " ".join("".join(rng.choices(["the", "Ing", "é", "мы", "7", "."], k=rng.choice([1, 1, 1, 3]))) for _ in range(20)) for k in range(40)}
    chance = plain_model([t for k, t in texts.items() if k < 25 and crc32(str(k).encode()) % 10])
    docs = spark.createDataFrame([(k, t, "en") for k, t in texts.items()], SCHEMA)
    trusted = spark.range(25).withColumnRenamed("id", "doc_id")
    for r in perplexity_filter(docs, trusted).collect():
        found, product = grams(texts[r["id"]]), 1.0
        for g in found:
            product *= chance(g) ** (-1 / len(found))
        assert r["perplexity"] == pytest.approx(product, rel=1e-4)


@pytest.mark.parametrize("syllables", [["the", "ing", "wh", "er"], ["при", "ста", "ово", "ешь"], ["天气", "很好", "我们", "学习"]])
def test_shuffled_letters_are_junk(spark, syllables):
    rng = random.Random(8)
    good = [" ".join("".join(rng.choices(syllables, k=2)) for _ in range(80)) for _ in range(300)]
    letters = sorted(set("".join(syllables)))
    junk = [" ".join("".join(rng.choices(letters, k=6)) for _ in range(80)) for _ in range(50)]
    docs = spark.createDataFrame([(k, t, "xx") for k, t in enumerate(good + junk)], SCHEMA)
    kept = {r["id"]: r["kept"] for r in perplexity_filter(docs, spark.range(150).withColumnRenamed("id", "doc_id")).collect()}
    assert sum(kept[k] for k in range(300)) > 285 and not any(kept[k] for k in range(300, 350))


def test_only_the_scores_stay_on_disk(spark):
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    docs = spark.createDataFrame([(k % 30, f"one two w{k}", "en") for k in range(40)] + [(None, "one", None)], SCHEMA)
    assert perplexity_filter(docs, spark.range(20).withColumnRenamed("id", "doc_id")).count() == 41
    assert {name.split("-")[0] for name in set(os.listdir(folder)) - before} == {"trusted", "perplexity"}
