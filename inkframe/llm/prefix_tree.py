"""Tree of the beginnings that conversations share.

The conversations are sorted by their turns and cut into blocks.  Neighbours in that order
share a number of first turns; a beginning of d turns covers the run of neighbours around it
that share at least d.  Each block keeps a sparse table of minima over these numbers, and every
beginning looks up both ends of its run there by binary search.  Runs that cross the border of
a block come out in pieces, at most one for each turn of a block's first and last conversation,
and are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkframe.llm.tables import stored
from inkframe.llm.words import text_bytes

MARK_BYTES = 16  # of the digest that stands for a turn
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PIECE = ("block int, node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, ends_sha256 string")


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: the digests of its turns in a row, and the code points of each turn's text."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    mark = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    steps = turns.select("conv_id", F.struct("turn", mark.alias("mark"), F.length(text).alias("size")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return steps.where("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")) \
        .agg(F.sort_array(F.collect_list("step")).alias("steps")) \
        .select("conv_id", F.unhex(F.array_join(F.col("steps.mark"), "")).alias("marks"), F.col("steps.size").alias("sizes"))


def shared_turns(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many first turns each sequence has in common with the one before it; the first has none."""
    length = np.diff(bounds)
    owner = np.repeat(np.arange(len(length)), length)
    depth = np.arange(len(owner)) - bounds[owner]
    length_before = np.concatenate([[0], length[:-1]])
    both = np.flatnonzero(depth < length_before[owner])
    differs = np.ones(len(owner), bool)
    differs[both] = (marks[both] != marks[bounds[owner[both] - 1] + depth[both]]).any(axis=1)
    shared = length.copy()
    np.minimum.at(shared, owner[differs], depth[differs])
    return shared


def minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: level k holds the minimum of each 2**k values in a row."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def _least(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum from ``first`` to ``last``, both included."""
    out = np.empty(len(first), levels[0].dtype)
    level = np.frexp(last - first + 1)[1] - 1
    for k in np.unique(level):
        at = level == k
        out[at] = np.minimum(levels[k][first[at]], levels[k][last[at] - (1 << k) + 1])
    return out


def _furthest(levels: list[np.ndarray], start: np.ndarray, depth: np.ndarray, way: int) -> np.ndarray:
    """How far one can go from ``start``, down (-1) or up (1), while neighbours share ``depth`` turns."""
    at = start.copy()
    for k in reversed(range(len(levels))):
        to = at + way * (1 << k)
        from_pair = to + 1 if way < 0 else at + 1  # pair j is that of j - 1 and j
        may = np.flatnonzero((to >= 0) & (to < len(levels[0])))
        may = may[levels[k][from_pair[may]] >= depth[may]]
        at[may] = to[may]
    return at


def _names(marks: bytes) -> list[bytes]:
    """A name for each beginning of a sequence, the empty one first."""
    running = hashlib.md5()
    names = [running.digest()]
    for at in range(0, len(marks), MARK_BYTES):
        running.update(marks[at : at + MARK_BYTES])
        names.append(running.digest())
    return names


def _block_nodes(block: pa.Table, border: pa.Table) -> pa.Table:
    """The nodes of one block of sorted conversations; those that reach over its border as named pieces."""
    block = block.sort_by([("marks", "ascending"), ("conv_id", "ascending")])
    before, after = border["before"][0].as_py(), border["after"][0].as_py()
    n, ids = len(block), block["conv_id"].to_numpy()
    data, bounds = text_bytes(pa.chunked_array([pa.array([before], pa.binary()), *block["marks"].chunks,
                                                pa.array([after], pa.binary())]))
    bounds = bounds // MARK_BYTES
    shared = shared_turns(data.reshape(-1, MARK_BYTES), bounds)[1:]  # the last one: with the next block
    shared[[0, n]] = [-1 if before is None else shared[0], -1 if after is None else shared[n]]
    length = np.diff(bounds)[1:-1]

    points = np.concatenate([[0], np.cumsum(block["sizes"].combine_chunks().flatten().to_numpy(), dtype=np.int64)])
    begins = np.concatenate([[0], np.cumsum(length)])  # of each conversation in ``points``
    inside = shared[:n].copy()
    inside[0] = -1
    table = minima(inside)

    # Every beginning of every conversation; one whose run starts at its own conversation stands for the node.
    offset = begins[:-1] + np.arange(n)
    place = np.repeat(np.arange(n), length + 1)
    depth = np.arange(len(place)) - offset[place]
    first = _furthest(table, place, depth, -1)
    node = np.flatnonzero(first == place)
    start, d = place[node], depth[node]
    end = _furthest(table, start, d, 1)
    least = np.zeros(len(place), np.int64)
    least[node] = _least(minima(ids), start, end)
    goes_on = (start == 0) & (shared[0] >= d)  # begun in an earlier block
    crosses = np.zeros(len(place), bool)
    crosses[node] = goes_on | ((end == n - 1) & (shared[n] >= d))

    parent = np.where(d > 0, offset[first[node - 1]] + d - 1, -1)
    children = np.bincount(parent[(d > 0) & ~goes_on], minlength=len(place))[node]
    leaf = np.concatenate([[0], np.cumsum(shared[1:] < length)])
    common = np.concatenate([[0], np.cumsum(points[begins[:-1] + np.maximum(shared[:n], 0)] - points[begins[:-1]])])
    pairs = end - start + goes_on
    above = points[begins[start] + np.maximum(d - 1, 0)] - points[begins[start]]
    saved = common[end + 1] - common[start + 1 - goes_on] - pairs * above

    names = [_names(block["marks"][int(at)].as_py()) for at in (0, n - 1)]

    def name(at: int) -> bytes | None:
        return names[0 if place[at] == 0 else 1][depth[at]] if at >= 0 and crosses[at] else None

    run = np.flatnonzero(np.concatenate([[True], ~((inside[1:] == length[1:]) & (length[1:] == length[:-1]))]))
    ends = np.full(len(place), "", object)
    words = ids.astype(str)
    ends[offset[run] + length[run]] = [",".join(words[a:b]) for a, b in zip(run, [*run[1:], n])]
    none = hashlib.sha256(b"").hexdigest()
    known = (d > 0) & ~crosses[parent]
    return pa.table({
        "block": pa.array(np.full(len(node), border["block"][0].as_py(), np.int32)),
        "node": pa.array([name(at) for at in node], pa.binary()),
        "parent": pa.array([name(at) for at in parent], pa.binary()),
        "conv_id": least[node], "depth": d,
        "parent_conv_id": pa.array(least[parent], mask=~known),
        "n_convs": end - start + 1, "n_children": children, "n_leaves": leaf[end + 1] - leaf[start],
        "saved_tokens": saved,
        "ends": pa.array([text if crossed else None for text, crossed in zip(ends[node], crosses[node])], pa.string()),
        "ends_sha256": pa.array([None if crossed else hashlib.sha256(text.encode()).hexdigest() if text else none
                                 for text, crossed in zip(ends[node], crosses[node])], pa.string()),
    })


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the pieces of each node together; they come sorted by node and block, and only one is held at a time."""
    whole, digest, done = None, None, []
    for batch in batches:
        for piece in batch.to_pylist():
            if whole is None or piece["node"] != whole["node"]:
                if whole:
                    done.append(whole | {"ends_sha256": digest.hexdigest()})
                whole, digest, some = piece, hashlib.sha256(), False
            else:
                whole |= {name: whole[name] + piece[name] for name in COUNTS}
                whole["conv_id"] = min(whole["conv_id"], piece["conv_id"])
            if piece["ends"]:
                digest.update((("," if some else "") + piece["ends"]).encode())
                some = True
        if done:
            yield pa.RecordBatch.from_pylist([row | {"ends": None} for row in done], batch.schema)
            done = []
    if whole:
        yield pa.RecordBatch.from_pylist([whole | {"ends": None, "ends_sha256": digest.hexdigest()}], batch.schema)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, turns_per_block: int = 500_000) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one on, with what it would save to keep it once.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further conv_ids, which
    then count as conversations without turns.  Turns go by ``turn``, null first, those with the same
    number by their content.  Null role or text count as empty, rows without conv_id are left out, a
    repeated row is a turn of its own, other columns are ignored, and no conversation gives no row.

    Returns conv_id (the smallest that begins this way), depth, parent_conv_id (null for the empty
    beginning), n_convs, n_children, n_leaves, saved_tokens (code points that conversations below
    repeat), and ends_sha256 (of the ascending conv_ids that end here, joined by commas).

    A conversation takes 20 bytes per turn in a task, however long its texts are.  The ids that end in
    one place are hashed in order as they stream by, so equal conversations may be of any number.
    """
    spark = turns.sparkSession
    sequences = stored(_sequences(turns, conversations), "sequences")
    total = sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // turns_per_block + 1)
    ordered = stored(sequences.repartitionByRange(blocks, "marks", "conv_id")
                     .withColumn("block", F.spark_partition_id()), "ordered")
    in_order = Window.orderBy("block")  # one row for each block
    borders = ordered.groupBy("block").agg(F.min("marks").alias("first"), F.max("marks").alias("last")) \
        .select("block", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    pieces = stored(ordered.groupBy("block").cogroup(borders.groupBy("block")).applyInArrow(_block_nodes, _PIECE), "nodes")

    crossing = pieces.where("node is not null")
    joined = stored(crossing.repartition("node").sortWithinPartitions("node", "block")
                    .mapInArrow(_join_pieces, _PIECE), "crossing-nodes")
    smallest = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    by_block = crossing.select("block", F.col("node").alias("parent")).join(smallest, "parent")
    return pieces.where("node is null").join(by_block, ["block", "parent"], "left") \
        .unionByName(joined.join(smallest, "parent", "left")) \
        .select("conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), *COUNTS, "ends_sha256")
