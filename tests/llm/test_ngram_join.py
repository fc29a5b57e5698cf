"""The n-gram join against a comparison of all pairs in plain Python."""

import random

import pytest

from inkframe.llm.ngram_join import ngram_components

SCHEMA = "doc_id bigint, text string, n int, gram string"


def brute_force(rows, length, percent):
    sets = {}
    for doc, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        runs = range(max(len(words) - length + 1, 1)) if words else []
        sets[doc] = {tuple(words[i:i + length]) for i in runs}
    parent = {doc: doc for doc in sets}

    def root(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((root(a), root(b)))
                    parent[high] = low
    return sorted((doc, len(sets[doc]), root(doc)) for doc in sets)


def made_up_texts(seed):
    """Texts made up for the test: copies with a few words changed, stars and chains of them, shared passages."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    passage = [word() for _ in range(40)]
    texts = [None, "", "  \n", "one", "One", "one two", "one two", "ONE two three", "x " * 300]
    for _ in range(12):
        base = [word() for _ in range(pick.choice([8, 30, 70, 200]))]
        copy = list(base)
        for _ in range(pick.choice([1, 6, 14])):
            source = copy if pick.random() < 0.5 else base
            copy = list(source)
            copy[pick.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts += [" ".join(base)] * pick.choice([1, 5])
        texts.append(" ".join(base[:20] + passage + [word() for _ in range(pick.choice([2, 30]))]))
    pick.shuffle(texts)
    return list(enumerate(texts, start=3))


@pytest.mark.parametrize("length,percent,seed", [(3, 90, 1), (5, 80, 2)])
def test_equals_all_pairs(spark, length, percent, seed):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, 0, "clash") for i, t in rows + rows[:5]] + [(None, "one", 0, "")], SCHEMA)
    found = sorted(tuple(r) for r in ngram_components(docs, length, percent).collect())
    assert found == brute_force(rows, length, percent)


def test_no_rows(spark):
    assert ngram_components(spark.createDataFrame([], SCHEMA)).count() == 0
