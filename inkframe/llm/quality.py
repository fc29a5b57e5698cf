"""Quality filter: perplexity under an interpolated modified Kneser-Ney model of the words of trusted text.

Counts and chances of n-grams lie in tables spread over the cluster.  A word's log
probability is that of the longest n-gram seen in trusted text, else a factor for each
context that fails to predict it and the chance of a shorter one.  These parts are
added up, so each n-gram has one weight, and a text's score is the sum of the weights of
all its n-grams: a single join.  N-grams without a weight add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkframe.llm.tables import broadcast_if_small, discard, limit_batches, stored
from inkframe.llm.words import pieces, text_bytes, word_hashes
from inkframe.session import short_lived_shuffles

ORDER = 3
WORDS = [f"w{i}" for i in range(ORDER)]
START, END = np.uint64(0x8A5CD789635D2DFF), np.uint64(0x121FD2155C472F96)  # stand for words before and after a text
TURN = 21  # bits by which each further word of an n-gram is rotated in its key
OFTEN = 50_000  # an n-gram that makes up one in so many is weighed without a join; there can't be many
PARTS = 4  # texts are scored in so many parts, one after another, so that their n-grams need less disk


def padded(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts, each after ORDER - 1 start signs and before an end sign; their texts; words per text."""
    words, at = word_hashes(*text_bytes(column))
    sizes = np.diff(at)
    room = np.where(sizes > 0, sizes + ORDER, 0)
    ends = np.cumsum(room)
    out = np.full(room.sum(), START)
    out[np.arange(len(words)) + np.repeat(ends - room + ORDER - 1 - at[:-1], sizes)] = words
    out[ends[sizes > 0] - 1] = END
    return out, np.repeat(np.arange(len(sizes)), room), sizes


def keys(words: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of every n-gram of this length and its text; shorter ones leave out needless start signs."""
    runs = max(len(words) - length + 1, 0)
    out = words[:runs].copy()
    for i in range(1, length):
        word = words[i : i + runs]
        out ^= word << np.uint64(TURN * i) | word >> np.uint64(64 - TURN * i)
    first = np.searchsorted(text, text[:runs])
    whole = (text[:runs] == text[length - 1 :]) & (np.arange(runs) - first >= ORDER - 1 - length)
    return out[whole].view(np.int64), text[:runs][whole]


def key(names: list[str]) -> Column:
    """The same key from columns of words."""
    turned = [F.shiftleft(name, TURN * i).bitwiseOR(F.shiftrightunsigned(name, 64 - TURN * i)) if i else F.col(name)
              for i, name in enumerate(names)]
    return reduce(Column.bitwiseXOR, turned)


def discounts(of: list[float]) -> list[float]:
    """What to take off n-grams seen once, twice and more often, from how many were seen one to four times."""
    one, two, three, four = (max(n, 1.0) for n in of)
    ratio = one / (one + 2 * two)
    some = [1 - 2 * ratio * two / one, 2 - 3 * ratio * three / two, 3 - 4 * ratio * four / three]
    return np.clip(some, 0.05, [0.95, 1.9, 2.9]).tolist()


def count_ngrams(texts: DataFrame) -> DataFrame:
    """How often each n-gram of the largest order occurs: ``(w0, w1, ..., n)``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words, text, _ = padded(piece.column(0))
            whole = text[: 1 - ORDER] == text[ORDER - 1 :]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[i : len(words) - ORDER + 1 + i][whole].view(np.int64)) for i in range(ORDER)], WORDS)

    return texts.select("text").mapInArrow(cut, ", ".join(f"{w} bigint" for w in WORDS)) \
        .groupBy(*WORDS).agg(F.count(F.lit(1)).alias("n"))


def chances(counts: DataFrame) -> tuple[list[DataFrame], list[DataFrame], float, int]:
    """For 1 to ORDER words, the chance of each n-gram's last word and what each context leaves to shorter ones.

    ``counts`` is a stored table.  Also returns the chance of an unknown word and how many words were counted.
    """
    levels = [counts]
    for k in range(1, ORDER):  # lower orders count after how many words an n-gram was seen
        levels.append(stored(levels[-1].groupBy(*WORDS[k:]).agg(F.count(F.lit(1)).alias("n")), "ngrams"))
    found, contexts, unknown, total = [], [], 1.0, 0
    for k in reversed(range(ORDER)):
        names, level = WORDS[k:], levels[k]
        seen = level.agg(F.sum("n"), F.count(F.lit(1)), *[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first()
        total, off = seen[0] or 0, discounts(seen[2:])
        cut = F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2])
        if not found:
            if total:
                spare = seen[2] * off[0] + seen[3] * off[1] + (seen[1] - seen[2] - seen[3]) * off[2]
                unknown = spare / total / (seen[1] + 1)
            found.append(stored(level.withColumn("chance", (F.col("n") - cut) / F.lit(float(total)) + F.lit(unknown)), "chances"))
            discard(level)
        else:
            contexts.append(level.groupBy(*names[:-1]).agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("spare")))
            below = found[-1].select(*names[1:], F.col("chance").alias("below"))
            found.append(stored(level.join(contexts[-1], names[:-1]).join(below, names[1:]).withColumn(
                "chance", (F.col("n") - cut) / F.col("total") + F.col("spare") * F.col("below")), "chances"))
    return found, contexts, unknown, total


def kneser_ney(counts: DataFrame) -> tuple[DataFrame, float, int]:
    """The weight of each n-gram ``(gram, weight, n)``, the chance of an unknown word, and how many words were counted."""
    counts = stored(counts, "ngrams")
    found, contexts, unknown, total = chances(counts)
    weights = [found[0].select(key(WORDS[-1:]).alias("gram"), F.log10(F.col("chance") / unknown).alias("weight"), "n")]
    for k, (grams, before) in enumerate(zip(found[1:], contexts), 2):
        names = WORDS[-k:]
        weights += [grams.select(key(names), F.log10(F.col("chance") / F.col("spare") / F.col("below")), "n"),
                    before.select(key(names[:-1]), F.log10("spare"), "total")]
    out = stored(reduce(DataFrame.union, weights).groupBy("gram").agg(F.sum("weight").alias("weight"), F.max("n").alias("n")), "weights")
    for table in (*found, *contexts):
        discard(table)
    return out, unknown, total


def perplexities(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """``(id, lang, perplexity)`` of every row of ``texts`` under a model of the ``trusted`` ones."""
    weights, unknown, total = kneser_ney(count_ngrams(trusted))
    common = weights.where(F.col("n") * OFTEN >= total).orderBy("gram").toArrow()
    model = texts.sparkSession.sparkContext.broadcast((common["gram"].to_numpy(), common["weight"].to_numpy()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, weight = model.value
        for piece in pieces(batches):
            words, text, sizes = padded(piece.column("text"))
            found, of = (np.concatenate(part) for part in zip(*(keys(words, text, k) for k in range(1, ORDER + 1))))
            at = np.minimum(np.searchsorted(grams, found), max(len(grams) - 1, 0))
            known = grams[at] == found if len(grams) else np.zeros(len(found), bool)
            sums = np.bincount(of[known], weight[at[known]], len(sizes)).astype(float)  # whole numbers if nothing is known
            order = np.argsort(of[~known], kind="stable")
            offsets = np.searchsorted(of[~known][order], np.arange(len(sizes) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), piece.column("id"), piece.column("lang"), pa.array(sizes), pa.array(sums),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(found[~known][order]))],
                ["row", "id", "lang", "words", "common", "grams"])

    def score(part: int) -> DataFrame:
        chosen = texts.where(F.pmod(F.xxhash64("id"), F.lit(PARTS)) == part).withColumn("row", F.monotonically_increasing_id())
        weighed = chosen.mapInArrow(weigh, f"row bigint, id {dict(texts.dtypes)['id']}, lang string, words bigint, "
                                           "common double, grams array<bigint>")
        rare = weighed.select("row", F.explode("grams").alias("gram")).join(weights.where(F.col("n") * OFTEN < total), "gram") \
            .groupBy("row").agg(F.sum("weight").alias("rare"))
        steps = F.col("words") + 1
        mean = (F.col("common") + F.coalesce("rare", F.lit(0.0))) / steps + F.log10(F.lit(unknown))
        return weighed.drop("grams").join(rare, "row", "left").select(
            "id", "lang", F.when(F.col("words") > 0, F.pow(F.lit(10.0), -mean)).alias("perplexity"))

    scores = reduce(DataFrame.union, [stored(score(part), "perplexity") for part in range(PARTS)])
    discard(weights)
    return scores


def perplexity_filter(docs: DataFrame, trusted: DataFrame, keep: float = 0.99, margin: float = 1.02, id_col: str = "doc_id",
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Keep documents that are no more surprising than trusted text of their language.

    ``trusted`` holds the ids of trusted documents.  The model learns from nine in ten of
    them; the others, which it has not seen, set the limits.  A language's limit is the
    ``keep`` quantile of their perplexity, times ``margin``; a language without any, or a
    null one, gets the limit over all of them; if there are none at all, the trusted
    documents that the model has seen set it.  Returns id, lang, perplexity, threshold and
    kept, one row for each row.  Texts without words have no perplexity and are not kept;
    without trusted text all others are.  Other columns are not read.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    unseen = F.crc32(F.col("id").cast("string")) % 10 == 0
    trusted = broadcast_if_small(stored(trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct(), "trusted"))
    with short_lived_shuffles(docs.sparkSession):
        scores = perplexities(texts, texts.join(trusted, "id", "left_semi").where(~unseen))
    limit = F.percentile_approx("perplexity", keep, 10_000) * margin
    learned = scores.join(trusted, "id", "left_semi")
    known = learned.where(unseen)
    limits = F.broadcast(known.where("lang is not null").groupBy("lang").agg(limit.alias("own")))  # a row for each language
    overall = known.agg(limit).first()[0] or learned.agg(limit).first()[0]
    threshold = F.coalesce("own", F.lit(overall).cast("double"), F.lit(float("inf")))
    return scores.join(limits, "lang", "left").select(
        "id", "lang", "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"))
