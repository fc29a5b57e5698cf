"""Similarity self-join of documents on word n-grams, by T-occurrence search.

Two documents of n and m distinct n-grams reach the Jaccard threshold only if they
share T of them.  As in DivideSkip, each document's inverted lists are divided into
long and short ones, split so that a partner missing from all short lists cannot
reach T.

* The short lists are merged: documents that share a rare n-gram meet in the shuffle
  by n-gram, which sorts them together like the heap of a single-machine merge.
* The long lists are never read in full.  A candidate is looked up in them by binary
  search, in the sorted n-grams of its text.

A list of copies would give all pairs among them.  So each list first links its
members to one of them only; these links are checked and joined into groups, and
only members that are still in different groups are compared with each other.
Pairs inside a group cannot change the groups, so none are lost.

Very many edited copies of one text share a list without being similar to each other.
Two bounds inside the join keep such pairs from leaving it: how many n-grams lie
before the first shared one, and how far the sketches of the two sets differ.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkframe.llm.components import connected_components
from inkframe.llm.tables import broadcast_if_small, limit_batches, stored
from inkframe.llm.words import pieces, shingle_hashes, text_bytes, word_hashes

COMMON_LISTS = 400_000  # n-grams known to be common: 12 bytes each on the driver and in a task
SKETCH_LONGS = 8


def short_lists(n: int, percent: int) -> int:
    """How many of n inverted lists must be merged so that no partner can be missed."""
    return n - -(-n * percent // 100) + 1


def _sets(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text of the batch's second column, sorted."""
    hashes, at = word_hashes(*text_bytes(batch.column(1)))
    for start, end in zip(at[:-1], at[1:]):
        yield np.unique(shingle_hashes(hashes[start:end], length))


def _common(texts: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams with the longest lists and how long these are, counted over all texts.

    They only decide which lists count as long, so an n-gram that is left out costs
    time but no link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = [s for s in _sets(batch, length) if len(s)]
            grams, counts = np.unique(np.concatenate(sets), return_counts=True) if sets else ([], [])
            often = np.asarray(counts) > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.asarray(grams, np.uint64)[often].view(np.int64)),
                 pa.array(np.asarray(counts, np.int64)[often])], ["gram", "texts"])

    found = texts.mapInArrow(count, "gram bigint, texts bigint").groupBy("gram").agg(F.sum("texts").alias("texts")) \
        .where("texts > 20").orderBy(F.desc("texts"), "gram").limit(COMMON_LISTS).toArrow()
    grams = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], found["texts"].to_numpy()[order]


def _rarest(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Each text's number of n-grams, a key and a sketch of its whole set, and its rarest n-grams."""
    grams, counts = _common(texts, length)
    known = texts.sparkSession.sparkContext.broadcast((grams, counts))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = known.value
        for batch in pieces(batches):
            sizes, keys, sketches, tokens, rare = [], [], [], [], []
            for s in _sets(batch, length):
                sizes.append(len(s))
                keys.append(hash_set(s))
                sketches.append(parity_sketch(s))
                if len(grams) and len(s):
                    at = np.minimum(np.searchsorted(grams, s), len(grams) - 1)
                    often = np.where(grams[at] == s, counts[at], 0)
                    s = s[np.argsort(often, kind="stable")]
                    rare.append(int((often == 0).sum()))
                else:
                    rare.append(len(s))
                tokens.append(s[: short_lists(len(s), percent) if len(s) else 0].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(keys, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(rare, pa.int32()), pa.array(tokens, pa.list_(pa.int64()))],
                ["id", "n", "set_key", "sketch", "rare", "grams"])

    return texts.mapInArrow(pick, "id bigint, n int, set_key binary, sketch array<bigint>, rare int, grams array<bigint>")


def hash_set(grams: np.ndarray) -> bytes:
    """A 128-bit key that only equal sets share."""
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """Bits that tell of each class of n-grams whether the set holds an odd number of it.

    An n-gram that only one of two sets holds changes one bit, so the sketches differ in
    no more bits than the sets differ in n-grams.
    """
    bits = 64 * SKETCH_LONGS
    odd = np.bincount((grams >> np.uint64(8)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _shared(x: np.ndarray, y: np.ndarray) -> int:
    """How many n-grams of the smaller set are found in the larger one, by binary search."""
    x, y = (x, y) if len(x) <= len(y) else (y, x)
    return int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())


def _similar(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold.

    Whole sets are large, so each pair is first compared by how many n-grams fall into
    each of 256 classes: two sets share at most the smaller number of every class.
    """
    pairs = stored(pairs, "pairs")

    def described(pairs: DataFrame, describe) -> DataFrame:
        """What ``describe`` makes of the sets of all documents in the pairs."""
        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                found = pa.array([describe(s).tobytes() for s in _sets(batch, length)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "held"])

        needed = broadcast_if_small(stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ids"))
        return stored(texts.join(needed, "id", "left_semi").mapInArrow(sets, "id bigint, held binary"), "sets")

    def classes(grams: np.ndarray) -> np.ndarray:
        return np.bincount((grams & np.uint64(255)).astype(np.int64), minlength=256).astype(np.uint32)

    def reaching(kind: type, count, size):
        def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = []
                for x, y in zip(batch.column(2), batch.column(3)):
                    x, y = (np.frombuffer(s.as_buffer(), kind) for s in (x, y))
                    shared = count(x, y)
                    keep.append(100 * shared >= percent * (size(x) + size(y) - shared))
                yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
        return check

    def compared(pairs: DataFrame, describe, check) -> DataFrame:
        held = described(pairs, describe)
        return pairs.join(held.toDF("a", "a_held"), "a").join(held.toDF("b", "b_held"), "b") \
            .select("a", "b", "a_held", "b_held").mapInArrow(check, "a bigint, b bigint")

    likely = compared(pairs, classes, reaching(np.uint32, lambda x, y: int(np.minimum(x, y).sum()), lambda x: int(x.sum())))
    return compared(stored(likely, "likely"), lambda grams: grams, reaching(np.uint64, _shared, len))


def _wanted(percent: int) -> Column:
    """How many n-grams x and y must share to reach the threshold."""
    return F.ceil((F.col("x.n") + F.col("y.n")) * percent / F.lit(100 + percent))


def _can_reach(percent: int) -> Column:
    """Whether x and y can reach the threshold if the list they meet in is the first they share.

    Neither then shares anything that it holds before that list.
    """
    return F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) >= _wanted(percent)


def _sketches_allow(percent: int) -> Column:
    """Whether x and y differ in few enough bits to reach the threshold."""
    bits = (F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_LONGS))
    return sum(bits, F.lit(0)) <= F.col("x.n") + F.col("y.n") - 2 * _wanted(percent)


def _pairs(met: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) of the documents x and y."""
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def ngram_components(docs: DataFrame, length: int = 3, percent: int = 90,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose n-gram sets are linked by a Jaccard similarity of ``percent``.

    Returns id, n_shingles (distinct n-grams) and component_id, the smallest id that can
    be reached over links.  A text with fewer words than ``length`` is one n-gram; null
    and empty texts have none and stay alone.  Rows that repeat an id and its text are
    one document; rows without an id are left out.  Other columns are not read.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    rows = stored(_rarest(texts, length, percent), "rarest")
    # Equal sets are one node, so copies never meet each other below.
    nodes = stored(rows.where("n > 0").groupBy("set_key", "n", "rare")
                   .agg(F.min("id").alias("node")), "nodes")
    entries = stored(rows.join(nodes.select(F.col("node").alias("id"), "set_key"), ["id", "set_key"], "left_semi")
                     .select("id", "n", "rare", F.posexplode("grams").alias("at", "gram")), "entries")
    listed = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    entries = stored(entries.join(listed, "gram", "left_semi"), "lists")

    # A set shares most n-grams with its list's member that has fewest of its own.
    step = -math.log(percent / 100)
    entries = entries.withColumn("band", F.floor(F.log("n") / F.lit(step)))
    centre = entries.groupBy("gram", "band").agg(F.min(F.struct("rare", "id", "n", "at")).alias("centre"))
    star = _pairs(
        entries.join(centre, ["gram", "band"]).where("id <> centre.id")
        .select(F.struct("id", "n", "at").alias("x"), F.col("centre").alias("y")).where(_can_reach(percent)))
    links = stored(_similar(star, texts, length, percent), "links")
    groups = stored(connected_components(links, "a", "b"), "groups")

    # What is left: members of one list in different groups, and near enough in size.
    entries = entries.join(groups.withColumnRenamed("node", "id"), "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    mixed = entries.groupBy("gram").agg(F.min("component").alias("first"), F.max("component").alias("last")) \
        .where("first <> last")
    largest = entries.join(mixed.select("gram"), "gram", "left_semi").groupBy("gram", "component") \
        .agg(F.count(F.lit(1)).alias("members")).groupBy("gram") \
        .agg(F.max(F.struct("members", "component")).alias("most")) \
        .select("gram", F.col("most.component").alias("main"))
    entries = stored(entries.join(largest, "gram"), "mixed")
    sketches = rows.join(entries.select("id"), "id", "left_semi").select("id", "sketch").distinct()
    entries = stored(entries.join(sketches, "id"), "sketched")
    x, y = (entries.select("gram", F.struct("id", "n", "at", "sketch").alias(side), F.col("component").alias(f"{side}_component"),
                           (F.col("component") == F.col("main")).alias(f"{side}_main")) for side in "xy")
    once = F.col("y_main") | (F.col("x.id") < F.col("y.id"))
    rest = _pairs(
        x.where("not x_main").join(y, "gram").where((F.col("x_component") != F.col("y_component")) & once)
        .where(_can_reach(percent)).where(_sketches_allow(percent)))
    links = links.unionByName(_similar(rest, texts, length, percent))
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "set_node")

    members = nodes.select("set_key", F.col("node").alias("set_node")).join(groups, "set_node", "left") \
        .select("set_key", F.coalesce("component", "set_node").alias("component"))
    return rows.select("id", "n", "set_key").distinct().join(members, "set_key", "left").select(
        "id", F.col("n").cast("bigint").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
