"""Sharding of documents by a K-d tree over their metadata, with nearly equal bytes in each shard.

Each node of the tree is split across its widest dimension at the weighted median, so
that its halves hold the bytes their shards need.  Medians are found by counting
weights in ever finer bins, for all nodes of a level at once: a pass returns one row
for each node, however many documents there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkframe.session import materialize

GROUP_SHARE = 8  # copies that weigh more than such a part of a shard are divided
TIE_BITS = 32  # below a dimension's own bits, so that equal values can be split too
BIN_BITS = 12
CHUNK_ROWS = 200_000


def _bounds(rows: DataFrame, names: list[str]) -> dict[str, tuple[float, float]]:
    row = rows.agg(*[f(c).alias(f"{c}_{k}") for c in names for k, f in (("low", F.min), ("high", F.max))]).first()
    return {c: (row[f"{c}_low"] or 0.0, row[f"{c}_high"] or 0.0) for c in names}


def _medians(rows: DataFrame, nodes: list[dict], exact_to: float) -> list[dict]:
    """Set each node's ``cut``: the key below which about ``want`` of its weight lies."""
    spark, open_nodes = rows.sparkSession, nodes
    for node in nodes:
        node |= {"low": 0, "below": 0, "bits": 64 - 1}
    while open_nodes:
        for node in open_nodes:
            node["shift"] = max(node["bits"] - BIN_BITS, 0)
        table = spark.createDataFrame(
            [(n["node"], n["axis"], n["low"], n["low"] + ((1 << n["bits"]) - 1), n["shift"], n["want"] - n["below"])
             for n in open_nodes], "node int, axis int, low bigint, high bigint, shift int, want double")
        binned = rows.join(F.broadcast(table), "node").withColumn("key", F.get("keys", "axis")) \
            .where("key between low and high") \
            .groupBy("node", "want", F.expr("shiftright(key - low, shift)").alias("bin")).agg(F.sum("size").alias("weight"))
        running = binned.withColumn("upto", F.sum("weight").over(Window.partitionBy("node").orderBy("bin")))
        found = {r["node"]: r["hit"] for r in running.where("upto >= want").groupBy("node")
                 .agg(F.min(F.struct("bin", "upto", "weight")).alias("hit")).collect()}
        for node in open_nodes:
            hit = found[node["node"]]
            start = node["low"] + (hit["bin"] << node["shift"])
            before = node["below"] + hit["upto"] - hit["weight"]
            nearer = node["want"] - before < hit["weight"] / 2
            node["cut"] = start if nearer else start + (1 << node["shift"])
            node |= {"low": start, "below": before, "bits": node["shift"], "rest": hit["weight"]}
        open_nodes = [n for n in open_nodes if n["bits"] and n["rest"] > exact_to]
    return nodes


def _groups(rows: DataFrame, names: list[str], most: float) -> tuple[DataFrame, DataFrame]:
    """Rows with the ``part`` of their group of equal texts, and one row for each part with its weight.

    Only groups heavier than ``most`` have several parts; there are at most total / most of them.
    """
    same = ["text_crc32", "size"]
    heavy = rows.groupBy(*same).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") * F.col("size") > most) \
        .withColumn("parts", F.least("copies", F.ceil(F.col("copies") * F.col("size") / most)))
    rows = materialize(rows.join(F.broadcast(heavy), same, "left").select(
        "id", *same, F.pmod("row", F.coalesce("parts", F.lit(1))).alias("part"), *names))
    return rows, materialize(rows.groupBy(*same, "part").agg(F.sum("size").alias("weight"), *[F.min(c).alias(c) for c in names]))


def kd_shards(docs: DataFrame, dimensions: dict[str, Column], target_bytes: int | None = None, shards: int | None = None,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Split documents into shards of about ``target_bytes``, or into ``shards`` of equal bytes.

    ``dimensions`` are numeric expressions over the documents; null counts as the
    lowest value.  A document weighs the UTF-8 bytes of its text plus one.  Returns id,
    size, text_crc32, shard and slot (gapless from 0 in each shard), one row for each
    row.  Equal texts go to one shard together, placed by the lowest value of each dimension
    among them, unless they weigh more than an eighth of a shard; then they are divided into
    parts of that size.  Repeated rows and null ids are placed like any other, other columns
    are not read, and no rows give no shards.
    """
    text = F.coalesce(text_col, F.lit(""))
    names = [f"axis_{k}" for k in range(len(dimensions))]
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *[column.cast("double").alias(name) for column, name in zip(dimensions.values(), names)]))
    total, count = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    shards = shards or max(1, math.ceil((total or 0) / target_bytes))
    bounds = _bounds(rows, names)
    documents, groups = _groups(rows, names, max((total or 0) / shards / GROUP_SHARE, 1.0))
    # Equal values of a dimension are told apart by the text's checksum and the part.
    tie = F.col("text_crc32").bitwiseAND(0xFFFFF000) + F.pmod(F.xxhash64("size", "part"), F.lit(1 << 12))

    def key(name: str) -> Column:
        low, high = bounds[name]
        place = (F.coalesce(name, F.lit(low)) - low) / ((high - low) or 1.0)
        return F.floor(place * ((1 << 30) - 1)).cast("bigint") * (1 << TIE_BITS) + tie

    rows = groups.select("text_crc32", F.col("size").alias("each"), "part", F.col("weight").alias("size"),
                         F.array(*map(key, names)).alias("keys"), F.lit(0).alias("node"))
    leaves = {0: shards}  # a node is named by its first shard
    while total and max(leaves.values()) > 1:
        spread = rows.groupBy("node").agg(F.sum("size").alias("size"), F.array(*[
            F.max(F.get("keys", F.lit(k))) - F.min(F.get("keys", F.lit(k))) for k in range(len(names))]).alias("widths"))
        nodes = [{"node": r["node"], "axis": r["widths"].index(max(r["widths"])), "left": leaves[r["node"]] // 2,
                  "want": r["size"] * (leaves[r["node"]] // 2) / leaves[r["node"]]}
                 for r in spread.collect() if leaves[r["node"]] > 1]
        cuts = rows.sparkSession.createDataFrame(
            [(n["node"], n["axis"], n["cut"], n["left"]) for n in _medians(rows, nodes, total / shards / 2000)],
            "node int, axis int, cut bigint, left int") if nodes else None
        if not cuts:
            break
        rows = materialize(rows.join(F.broadcast(cuts), "node", "left").select(  # at most a row for each shard
            "text_crc32", "each", "part", "size", "keys",
            (F.col("node") + F.when(F.get("keys", "axis") >= F.col("cut"), F.col("left")).otherwise(0)).alias("node")))
        leaves = {first: size for node, held in leaves.items()
                  for first, size in ([(node, held // 2), (node + held // 2, held - held // 2)] if held > 1 else [(node, held)])}

    # Number the rows of bounded chunks, then shift each chunk by what lies before it.
    chunks = max(1, math.ceil((count or 0) / shards / CHUNK_ROWS))
    place = rows.select("text_crc32", F.col("each").alias("size"), "part", "node")
    rows = documents.join(place, ["text_crc32", "size", "part"]).withColumn("chunk", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(chunks)))
    sizes = rows.groupBy("node", "chunk").agg(F.count(F.lit(1)).alias("held"))
    before = sizes.select("node", "chunk", (F.sum("held").over(Window.partitionBy("node").orderBy("chunk")) - F.col("held")).alias("before"))
    place = F.row_number().over(Window.partitionBy("node", "chunk").orderBy("id", "text_crc32"))
    return rows.withColumn("place", place).join(before, ["node", "chunk"]).select(
        "id", "size", "text_crc32", F.col("node").alias("shard"), (F.col("before") + F.col("place") - 1).alias("slot"))
