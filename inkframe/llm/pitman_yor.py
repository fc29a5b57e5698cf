"""Hierarchical Pitman-Yor language model over words.

There is a restaurant for each context, which is the word before, and all of them share
a parent.  A customer is a word that was seen in a context, a table serves one word, and
each table of a context is a customer of the parent; the parent's own tables draw from
all words alike.

The pairs of context and word are counted in each task and dealt to buckets.  All pairs
of a context share a bucket, but for frequent contexts, which are spread over all of them
and whose totals every task knows.  Tables are seated by Gibbs steps within each bucket,
and the totals are added up between the rounds.  Texts are scored by dealing their pairs
to the same buckets; what the parent says of words that are not frequent is joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkframe.llm.tables import discard, limit_batches, stored
from inkframe.llm.words import pieces, text_bytes, word_hashes

END = np.uint64(0x5DEECE66D)  # the end of a text counts as a word, and as the context of the first word
FREQUENT = 400_000  # words known in every task, 32 bytes each
BUCKET_WORDS = 3_000_000
CHUNK_BYTES, CHUNK_TEXTS = 16_000_000, 200_000
STRENGTH = 1.0
ROUNDS, SWEEPS, SAMPLES = 2, 3, 4
UNSEEN, LAST = np.uint64(2**32 - 1), np.uint64(2**64 - 1)
PAIRS = "bucket int, scored boolean, size int, rare binary, context binary, word binary, n binary, more binary, ids array<bigint>"


def tokens(held: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Words with an end after each text, and where each text starts."""
    found, sizes = [], [np.zeros(1, np.int64)]
    for piece in held:
        hashes, at = word_hashes(*text_bytes(piece.column(1)))
        size = np.diff(at) + 1
        words = np.full(len(hashes) + len(size), END, np.uint64)
        inner = np.ones(len(words), bool)
        inner[np.cumsum(size) - 1] = False
        words[inner] = hashes
        found.append(words)
        sizes.append(size)
    return np.concatenate(found), np.cumsum(np.concatenate(sizes))


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The batches gathered in chunks, as larger ones repeat fewer pairs."""
    held, size, texts = [], 0, 0
    for piece in pieces(batches):
        if held and (size + piece.nbytes > CHUNK_BYTES or texts + len(piece) > CHUNK_TEXTS):
            yield held
            held, size, texts = [], 0, 0
        held.append(piece)
        size, texts = size + piece.nbytes, texts + len(piece)
    if held:
        yield held


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed byte by byte."""
    return pa.compress(numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    flat = np.frombuffer(pa.decompress(data, decompressed_size=4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(4, size).T).view(np.uint32).ravel().astype(np.uint64)


def _row(bucket: int, frequent: int, rare: np.ndarray, context: np.ndarray, word: np.ndarray, n: np.ndarray,
         more: np.ndarray, ids: pa.Array | None = None) -> dict:
    """Pairs in order of context; words are numbered, first the frequent ones and then the ``rare`` ones, given as hashes."""
    used = np.unique(np.concatenate([context[context >= frequent], word[word >= frequent]]))

    def lower(codes: np.ndarray) -> np.ndarray:
        out, far = codes.copy(), codes >= frequent
        out[far] = frequent + np.searchsorted(used, codes[far])
        return out

    return {"bucket": bucket, "scored": ids is not None, "size": len(word), "rare": rare[used - np.uint64(frequent)].tobytes(),
            "context": _packed(np.diff(lower(context), prepend=np.uint64(0))), "word": _packed(lower(word)), "n": _packed(n),
            "more": _packed(more), "ids": ids}


def _batch(row: dict) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.bool_(), pa.int32(), *[pa.binary()] * 5, pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array([v.to_pylist() if isinstance(v, pa.Array) else v], kind)
                                       for v, kind in zip(row.values(), kinds)], list(row))


def _pairs(row: dict) -> tuple[np.ndarray, ...]:
    """The rare words' hashes, and of each pair the numbers of context and word, its count, and ``more``."""
    context, *others = (_unpacked(row[c], row["size"]) for c in ("context", "word", "n", "more"))
    return np.frombuffer(row["rare"], np.uint64), np.cumsum(context, dtype=np.uint64), *others


def _renumbered(codes: np.ndarray, rare: np.ndarray, names: np.ndarray, frequent: int) -> np.ndarray:
    """Numbers by the list ``names`` of rare words instead of ``rare``; words that it lacks are UNSEEN."""
    if not len(rare):
        return codes
    at = np.searchsorted(names, rare)
    hit = np.append(names, np.uint64(0))[at] == rare
    hit &= at < len(names)
    number = np.where(hit, (at + frequent).astype(np.uint64), UNSEEN)
    out, far = codes.copy(), codes >= frequent
    out[far] = number[codes[far] - np.uint64(frequent)]
    return out


def deal(texts: DataFrame, known: Broadcast, buckets: int, scored: bool) -> DataFrame:
    """The pairs of ids and texts, counted by chunk, or by text if it is to be ``scored``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = known.value["word"]
        frequent = len(names)
        for chunk in chunks(batches):
            words, starts = tokens(chunk)
            id_column = pa.chunked_array([piece.column(0) for piece in chunk])
            at = np.searchsorted(names, words)
            far = np.append(names, np.uint64(0))[at] != words
            far |= at == frequent
            rare, place = np.unique(words[far], return_inverse=True)
            at[far] = frequent + place
            del words, far, place
            at = at.view(np.uint64)
            bits = np.uint64((frequent + len(rare)).bit_length())
            low = np.uint64(len(id_column).bit_length() if scored else 0)
            key = np.roll(at, 1)  # steps in place, as these are the largest arrays of a task
            key <<= bits
            key |= at
            key <<= low
            del at
            if scored:
                key |= np.repeat(np.arange(len(id_column), dtype=np.uint64), np.diff(starts))
            key.sort()
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            key, n = key[first], np.diff(np.append(first, len(key)))
            one = np.uint64(1)
            text, word, context = key & ((one << low) - one), (key >> low) & ((one << bits) - one), key >> (low + bits)
            # Hashes are spread evenly; a frequent context's pairs are dealt by both words.
            hashes = np.concatenate([names, rare])
            spot = hashes[context]
            often = context < frequent
            spot[often] ^= hashes[word[often]] >> one
            spot = (spot % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(spot, kind="stable")
            cuts = np.searchsorted(spot[order], np.arange(buckets + 1))
            for bucket in np.flatnonzero(np.diff(cuts)):
                rows = order[cuts[bucket] : cuts[bucket + 1]]
                here, ids = text[rows], None
                if scored:
                    there, here = np.unique(here, return_inverse=True)
                    ids = id_column.take(pa.array(there.astype(np.int64))).combine_chunks()
                yield _batch(_row(int(bucket), frequent, rare, context[rows], word[rows], n[rows], here, ids))

    return texts.mapInArrow(count, PAIRS)


def _together(dealt: DataFrame, buckets: int) -> DataFrame:
    return dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket", "scored")


def merge(dealt: DataFrame, known: Broadcast, buckets: int) -> DataFrame:
    """One row for each bucket, with one table for each pair."""

    def merged(rows: list[dict], frequent: int) -> pa.RecordBatch:
        names = np.unique(np.concatenate([np.frombuffer(row["rare"], np.uint64) for row in rows]))
        keys, counts = [], []
        for row in rows:
            rare, context, word, n, _ = _pairs(row)
            keys.append((_renumbered(context, rare, names, frequent) << np.uint64(32)) | _renumbered(word, rare, names, frequent))
            counts.append(n.astype(np.uint32))
        key, n = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(key)
        key, n = key[order], n[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        key, n = key[first], np.add.reduceat(n, first, dtype=np.int64)
        return _batch(_row(rows[0]["bucket"], frequent, names, key >> np.uint64(32), key & UNSEEN, n, np.full(len(n), SAMPLES)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, held = len(known.value["word"]), []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["bucket"] != row["bucket"]:
                    yield merged(held, frequent)
                    held = []
                held.append(row)
        if held:
            yield merged(held, frequent)

    return stored(_together(dealt, buckets).mapInArrow(run, PAIRS), "restaurants")


def seat(counts: np.ndarray, base: np.ndarray, tables: np.ndarray, others: np.ndarray, discount: float,
         rng: np.random.Generator) -> np.ndarray:
    """Seat all customers of some words anew and return how many tables each word takes.

    ``base`` is the parent's probability of the word and ``others`` the tables of other
    words in the restaurant.  Customers sit down one after another; from the ninth on, an
    eighth of those already seated comes at a time.
    """
    taken, seated = np.minimum(counts, 1), np.minimum(counts, 1)
    while True:
        left = np.flatnonzero(seated < counts)
        if not len(left):
            return taken
        come = np.minimum(np.maximum(seated[left] // 8, 1), counts[left] - seated[left])
        new = (STRENGTH + discount * (others[left] + taken[left])) * base[left]
        old = seated[left] - discount * taken[left]
        taken[left] += rng.binomial(come, new / (new + old))
        seated[left] += come


def _of_contexts(context: np.ndarray, values: np.ndarray, shared: np.ndarray, rare: int) -> np.ndarray:
    """Totals by context number: those of frequent contexts are ``shared``, the others are added up here."""
    far = context >= len(shared)
    own = np.bincount((context[far] - np.uint64(len(shared))).astype(np.int64), values[far], minlength=rare)
    return np.concatenate([shared, own])


def reseat(restaurants: DataFrame, known: Broadcast) -> DataFrame:
    """Seat the customers of all pairs anew; ``more`` is then the sum of tables over the samples.

    Here a word that is not frequent has the mean probability of such words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        frequent = len(model["word"])
        for batch in batches:
            for row in batch.to_pylist():
                rare, context, word, n, _ = _pairs(row)
                n, rng = n.astype(np.int64), np.random.default_rng(row["bucket"])
                many = np.flatnonzero(n > 1)  # a single customer has a table of its own
                base = np.append(model["chance"], model["rare_chance"])[np.minimum(word[many], np.uint64(frequent)).astype(np.int64)]
                single = _of_contexts(context, n == 1, model["tables"], len(rare))
                at, counts = context[many], n[many]
                tables, total = np.ones(len(many), np.int64), np.full(len(n), SAMPLES)
                total[many] = 0
                for sweep in range(SWEEPS + SAMPLES):
                    others = _of_contexts(at, tables, np.zeros(frequent), len(rare))[at] + single[at] - tables
                    tables = seat(counts, base, tables, np.maximum(others, 0), model["discount"], rng)
                    if sweep >= SWEEPS:
                        total[many] += tables
                yield _batch(row | {"more": _packed(total)})

    return stored(restaurants.mapInArrow(run, PAIRS), "restaurants")


def parent(restaurants: DataFrame, known: Broadcast) -> tuple[DataFrame, dict]:
    """A table of words with their count n, their tables as a context, and their log10 chance in the parent; and totals."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = known.value["word"]
        sums, once, twice = np.zeros((3, len(names))), 0, 0

        def rows(words: np.ndarray, parts: np.ndarray, singles: tuple[int, int] = (0, 0)) -> pa.RecordBatch:
            ones = np.zeros((2, len(words)), np.int64)
            if len(words):
                ones[:, 0] = singles
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *map(pa.array, parts), *map(pa.array, ones)],
                                              ["word", "n", "tables", "served", "once", "twice"])

        for batch in batches:
            for row in batch.to_pylist():
                rare, context, word, n, tables = _pairs(row)
                size = len(names) + len(rare)
                part = np.stack([np.bincount(of.astype(np.int64), values, minlength=size) for of, values in
                                 ((word, n), (context, tables / SAMPLES), (word, tables / SAMPLES))])
                sums += part[:, : len(names)]
                seen = np.flatnonzero(part[0, len(names) :])
                yield rows(rare[seen], part[:, len(names) + seen])
                once, twice = once + int((n == 1).sum()), twice + int((n == 2).sum())
        seen = np.flatnonzero(sums.any(axis=0))
        yield rows(names[seen], sums[:, seen], (once, twice))

    columns = ("n", "tables", "served", "once", "twice")
    words = stored(restaurants.mapInArrow(add, "word bigint, n double, tables double, served double, once bigint, twice bigint")
                   .groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]), "words")
    whole = F.floor("served")
    row = words.agg(F.count(F.lit(1)).alias("words"), *[F.sum(c).alias(c) for c in columns],
                    F.count_if(whole == 1).alias("one"), F.count_if(whole == 2).alias("two")).first()
    share = lambda one, two: min(max((one or 0) / max((one or 0) + 2 * (two or 0), 1), 0.05), 0.95)
    totals = {"words": row["words"], "customers": row["n"] or 0.0, "served": row["served"] or 0.0,
              "discount": share(row["once"], row["twice"]), "parent_discount": share(row["one"], row["two"])}
    uniform, top, guess = 1 / (row["words"] + 1), totals["parent_discount"], float(row["words"])

    def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            served = np.floor(batch.column(3).to_numpy()).astype(np.int64)
            rng = np.random.default_rng(int(np.bitwise_xor.reduce(batch.column(0).to_numpy().view(np.uint64), initial=np.uint64(1))))
            own = sum(seat(served, np.full(len(served), uniform), served, np.full(len(served), guess), top, rng)
                      for _ in range(SAMPLES)) / SAMPLES
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(own, pa.float64())], ["word", "n", "tables", "served", "own"])

    counts = words
    words = stored(counts.mapInArrow(seated, "word bigint, n double, tables double, served double, own double"), "words")
    discard(counts)
    totals["spare"] = (STRENGTH + top * (words.agg(F.sum("own")).first()[0] or 0.0)) * uniform / (STRENGTH + totals["served"])
    chance = (F.col("served") - top * F.col("own")) / (STRENGTH + totals["served"]) + totals["spare"]
    return words.select("word", F.col("n").cast("bigint").alias("n"), "tables", F.log10(chance).alias("chance")), totals


def unknown(totals: dict) -> float:
    """Log10 probability in the parent of any word that was never seen."""
    return math.log10(totals["spare"])


def _frequent(words: DataFrame) -> DataFrame:
    """The most frequent words: as many whole classes of equal magnitude as there is room for."""
    size = F.floor(F.log2("n") * 8)
    room, least = FREQUENT, math.inf
    for row in words.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("size")).collect():
        room -= row["words"]
        if room < 0:
            break
        least = row["size"]
    return words.where(size >= least)


def _frequent_words(texts: DataFrame) -> tuple[np.ndarray, int]:
    """The hashes of the most frequent words in order, and how many words all texts have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words, n = np.unique(tokens(chunk)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    words = stored(texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "counts")
    found = _frequent(words).select("word").toArrow()["word"].to_numpy()
    size = words.agg(F.sum("n")).first()[0] or 0
    discard(words)
    return np.sort(found.view(np.uint64)), size


def _shared(words: DataFrame, totals: dict, names: np.ndarray) -> Broadcast:
    """What every task knows: of frequent words the count, the tables as a context, and the chance in the parent."""
    table = words.join(F.broadcast(words.sparkSession.createDataFrame(pa.table({"word": names.view(np.int64)}))), "word").toArrow()
    order = np.argsort(table["word"].to_numpy().view(np.uint64))
    n, tables, chance = (table[c].to_numpy()[order] for c in ("n", "tables", "chance"))
    chance = 10.0**chance
    others = max(totals["words"] - len(names), 1)
    return words.sparkSession.sparkContext.broadcast(totals | {
        "word": names, "n": n, "tables": tables, "chance": chance, "rare_chance": max(1 - chance.sum(), totals["spare"]) / others})


def _model(texts: DataFrame) -> tuple[DataFrame, DataFrame, dict, Broadcast, int]:
    names, size = _frequent_words(texts)
    buckets = size // BUCKET_WORDS + 8
    known = texts.sparkSession.sparkContext.broadcast({"word": names})
    restaurants = merge(deal(texts, known, buckets, scored=False), known, buckets)
    words, totals = parent(restaurants, known)
    known = _shared(words, totals, names)
    for _ in range(ROUNDS):
        before = restaurants, words
        restaurants = reseat(restaurants, known)
        words, totals = parent(restaurants, known)
        for table in before:
            discard(table)
        known = _shared(words, totals, names)
    return restaurants, words, totals, known, buckets


def train(texts: DataFrame) -> tuple[DataFrame, dict]:
    """The parent's table of words with their count and log10 chance, and the model's totals."""
    return _model(texts)[1:3]


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each text under a model of the ``training`` texts.

    Returns id, n_tokens (words and one end), n_known (seen in training), train_tokens,
    base_score (a unigram model with half a count added to each word) and score; the
    perplexity is 10 ** (-score / n_tokens).  Null and empty texts are an end alone.
    Rows that repeat an id are one longer text; rows without an id are scored together.
    Other columns are not read.
    """
    limit_batches(docs.sparkSession)
    select = lambda df: df.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    restaurants, words, totals, known, buckets = _model(select(training))
    n_train, room = totals["customers"], totals["customers"] + 0.5 * (totals["words"] + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        frequent, discount = len(model["word"]), model["discount"]
        bases = np.log10((model["n"] + 0.5) / room)
        bucket = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != bucket:
                    bucket, names, keys = row["bucket"], np.zeros(0, np.uint64), np.array([LAST])
                    held, weight, spare = np.zeros(1), 1 / (STRENGTH + model["n"]), STRENGTH + discount * model["tables"]
                    weight, spare = np.append(weight, 1 / STRENGTH), np.append(spare, STRENGTH)
                rare, context, word, n, more = _pairs(row)
                if not row["scored"]:
                    names, keys = rare, np.append((context << np.uint64(32)) | word, LAST)
                    held = np.append(n - discount * more / SAMPLES, 0)
                    # The last place is for contexts that were never seen.
                    weight = np.append(1 / (STRENGTH + _of_contexts(context, n, model["n"], len(rare))), 1 / STRENGTH)
                    spare = np.append(STRENGTH + discount * _of_contexts(context, more / SAMPLES, model["tables"], len(rare)), STRENGTH)
                    continue
                context = _renumbered(context, rare, names, frequent)
                key = (context << np.uint64(32)) | _renumbered(word, rare, names, frequent)
                at = np.searchsorted(keys, key)
                at[keys[at] != key] = len(keys) - 1
                place = np.minimum(context, np.uint64(len(weight) - 1)).astype(np.int64)
                own, rest = held[at] * weight[place], spare[place] * weight[place]
                near = word < frequent
                of, code = more[near].astype(np.int64), word[near].astype(np.int64)
                times, size = n[near].astype(float), len(row["ids"])
                sums = [np.bincount(of, values, minlength=size) for values in
                        (times, times * bases[code], times * np.log10(own[near] + rest[near] * model["chance"][code]))]
                ids, some = pa.array(row["ids"], pa.int64()), np.flatnonzero(sums[0])
                far = np.flatnonzero(~near)
                none = np.zeros(len(far))
                both = lambda a, b: pa.array(np.concatenate([a, b]))
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(np.concatenate([some, more[far].astype(np.int64)]))),
                    both(sums[0][some].astype(np.int64), n[far].astype(np.int64)), both(sums[1][some], none), both(sums[2][some], none),
                    pa.array(np.concatenate([np.zeros(len(some), np.int64), rare[word[far] - np.uint64(frequent)].view(np.int64)]),
                             mask=np.arange(len(some) + len(far)) < len(some)),
                    both(np.zeros(len(some)), own[far]), both(np.zeros(len(some)), rest[far])],
                    ["id", "n_tokens", "base_score", "score", "word", "own", "rest"])

    dealt = restaurants.unionByName(deal(select(docs), known, buckets, scored=True))
    rows = stored(_together(dealt, buckets).mapInArrow(
        score, "id bigint, n_tokens bigint, base_score double, score double, word bigint, own double, rest double"), "scored")
    discard(restaurants)
    count: Column = F.coalesce("n", F.lit(0))
    chance = F.coalesce(F.pow(F.lit(10.0), "chance"), F.lit(totals["spare"]))
    rare = rows.where("word is not null").join(words, "word", "left").select(
        "id", "n_tokens", F.when(count > 0, F.col("n_tokens")).otherwise(0).alias("n_known"),
        (F.col("n_tokens") * F.log10((count + 0.5) / F.lit(room))).alias("base_score"),
        (F.col("n_tokens") * F.log10(F.col("own") + F.col("rest") * chance)).alias("score"))
    sums = ("n_tokens", "n_known", "base_score", "score")
    return rows.where("word is null").withColumn("n_known", F.col("n_tokens")).select("id", *sums).unionByName(rare) \
        .groupBy("id").agg(*[F.sum(c).alias(c) for c in sums]) \
        .select("id", "n_tokens", "n_known", F.lit(int(n_train)).cast("bigint").alias("train_tokens"), "base_score", "score")
