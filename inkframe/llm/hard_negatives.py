"""Hard negatives: rows of another label that score close to, but clearly below, a positive.

Each positive of an anchor opens a window of scores.  The windows overlap, so their upper limits
cut the scores into slots that don't: tasks keep the best rows of each slot for each anchor, and
these few rows are combined between tasks.  The slots from a window's upper limit downward, one
after another, then hold the best rows of that window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkframe.llm.tables import limit_batches, stored
from inkframe.llm.vectors import matrix, parts, same_width

BLOCK_ROWS = 4096
ANCHOR_ROWS = 512
HELD_BLOCKS = 64  # blocks of anchors whose best rows a task holds at once
_BLOCK = "ids binary, labels binary, vectors binary, edges binary"
_FOUND = "anchor_id bigint, slot int, score bigint, id bigint"
_NONE = np.iinfo(np.int64).min


def _pack(scale: float, rows: int):
    """Blocks of rows in order of their ids, with vectors in whole numbers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, rows):
            part = part.sort_by("id")
            vectors, whole = matrix(part["vector"])
            kept = part.filter(pa.array(whole))
            if len(kept):
                yield pa.RecordBatch.from_pydict({
                    "ids": [kept["id"].to_numpy().tobytes()], "labels": [kept["label"].to_numpy().tobytes()],
                    "vectors": [np.floor(scale * vectors[whole]).tobytes()],
                    "edges": [kept["edges"].flatten().to_numpy().tobytes()]},
                    pa.schema([(name, pa.binary()) for name in ("ids", "labels", "vectors", "edges")]))
    return pack


def _unpack(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = (np.frombuffer(row[side + name], np.int64) for name in ("ids", "labels"))
    return ids, labels, np.frombuffer(row[side + "vectors"]).reshape(len(ids), -1)


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores along the last axis, ties by the smaller id."""
    order = np.lexsort((ids, -scores), axis=-1)[..., :most]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def _search(same_label: bool, most: int):
    """For each anchor and slot the best rows that a task sees."""
    def compare(row: dict) -> tuple[np.ndarray, np.ndarray]:
        anchors, anchor_labels, a = _unpack(row, "anchor_")
        ids, labels, b = _unpack(row, "")
        a, b = same_width(a, b)
        scores = (a @ b.T).astype(np.int64)
        if np.abs(scores).max() >= 1 << 50:
            raise ValueError("inner products of 2**50 or more can't be told apart; choose a smaller scale")
        fits = ((anchor_labels[:, None] == labels) == same_label) & (anchors[:, None] != ids)
        order = scores * len(ids) + np.arange(len(ids))[::-1]  # ties by the smaller id
        edges = np.frombuffer(row["anchor_edges"], np.int64).reshape(len(anchors), -1)
        found = []
        for slot in range(edges.shape[1] - 1):
            inside = fits & (scores <= edges[:, slot, None]) & (scores > edges[:, slot + 1, None])
            order_inside = np.where(inside, order, _NONE)
            n = min(most, len(ids))
            top = np.argpartition(order_inside, len(ids) - n, axis=1)[:, len(ids) - n :]
            held = np.take_along_axis(inside, top, 1)
            found.append((np.where(held, np.take_along_axis(scores, top, 1), -(1 << 60)), ids[top]))
        return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def rows(anchors: bytes, scores: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        at = np.nonzero(scores > -(1 << 60))
        return pa.RecordBatch.from_pydict({"anchor_id": np.frombuffer(anchors, np.int64)[at[0]], "slot": at[1].astype(np.int32),
                                           "score": scores[at], "id": ids[at]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                found, anchors = compare(row), row["anchor_ids"]
                if anchors in held:
                    found = tuple(np.concatenate(both, -1) for both in zip(held[anchors], found))
                held[anchors] = _best(*found, most)
                if len(held) > HELD_BLOCKS:
                    first = next(iter(held))
                    yield rows(first, *held.pop(first))
        for anchors, found in held.items():
            yield rows(anchors, *found)
    return search


def _ranked(anchors: DataFrame, blocks: DataFrame, scale: float, same_label: bool, most: int) -> DataFrame:
    """Per anchor, its best rows in each slot between its edges, highest first, as an array of score and id.

    The anchors are a stated query set, and each block of them meets each block of rows.
    """
    few = max(1, -(-anchors.count() // ANCHOR_ROWS))
    packed = stored(anchors.repartition(few).mapInArrow(_pack(scale, ANCHOR_ROWS), _BLOCK), "anchors")
    pairs = packed.select([F.col(name).alias(f"anchor_{name}") for name in packed.columns]).crossJoin(blocks.drop("edges"))
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return pairs.mapInArrow(_search(same_label, most), _FOUND) \
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= most) \
        .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("found")) \
        .select("anchor_id", F.transform("found", lambda f: F.struct((-f.below).alias("score"), f.id.alias("id"))).alias("found"))


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90, scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window of scores.

    ``vectors`` has vec_id, label (a whole number) and embedding; ``anchor`` says which rows are anchors.
    Each component x becomes floor(scale * x), so that scores, the inner products, are exact.  An
    anchor's positives are the rows of its label that score highest; the window of a positive goes from
    ``lowest`` to ``highest`` percent of its score.  Higher scores come first, ties by the smaller vec_id.

    Rows whose vec_id, label or vector is null, or whose vector has a null, infinite or undefined
    component, take no part; missing components at a vector's end count as zero.  Rows with the
    anchor's vec_id are never its partners; other repeated rows count each, and of several anchors with
    one vec_id the smallest by label and vector serves.  Other columns are ignored.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score; an anchor
    without positives, or a window without rows, gives none.
    """
    limit_batches(vectors.sparkSession)
    no_edges = F.array().cast("array<bigint>").alias("edges")
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
    named = [F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"), F.col("embedding").alias("vector")]
    blocks = stored(rows.select(*named, no_edges).mapInArrow(_pack(scale, BLOCK_ROWS), _BLOCK), "vectors")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    anchors = stored(rows.where(anchor).select(*named).where(finite).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                     .select("id", "row.*"), "anchors")

    everything = F.array(F.lit(1 << 60), F.lit(-(1 << 60))).alias("edges")
    close = stored(_ranked(anchors.select("*", everything), blocks, scale, True, positives), "positives")

    def upper(p: Column) -> Column:
        return F.floor(p.score * highest / F.lit(100).cast("decimal(3,0)")).cast("bigint")

    # The upper limits, then the end of the last window; an anchor with fewer positives repeats that end.
    limits = F.transform("found", upper)
    end = F.array_min(F.transform("found", lambda p: F.ceil(p.score * lowest / F.lit(100).cast("decimal(3,0)")).cast("bigint"))) - 1
    edges = F.concat(limits, F.array_repeat(end, F.lit(positives + 1) - F.size("found"))).alias("edges")
    windows = anchors.join(close.withColumnRenamed("anchor_id", "id"), "id").select("id", "label", "vector", edges)
    below = _ranked(windows, blocks, scale, False, negatives).withColumnRenamed("found", "below")

    fits = F.filter(F.slice(F.filter("below", lambda n: 100 * n.score <= highest * F.col("positive.score")), 1, negatives),
                    lambda n: 100 * n.score >= lowest * F.col("positive.score"))
    return close.join(below, "anchor_id").select("anchor_id", "below", F.explode("found").alias("positive")) \
        .select("anchor_id", "positive", F.posexplode(fits).alias("place", "negative")) \
        .select("anchor_id", F.col("positive.id").alias("positive_id"), (F.col("place") + 1).alias("rank"),
                F.col("negative.id").alias("negative_id"), F.col("positive.score").alias("positive_score"),
                F.col("negative.score").alias("negative_score"))
