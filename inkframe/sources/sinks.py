"""Writers for point tables, stroke documents and candidate lists.

Every writer returns what reading its output back gives, so callers (and
tests) see the stored result rather than the in-memory plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.functions.geometry import COORD_TYPE
from inkframe.session import materialize

# Number of hash buckets the stored point table is partitioned into, so an
# upsert rewrites only the buckets its strokes fall in.
POINT_BUCKETS = 64


def bucket_of(key) -> "F.Column":
    return F.pmod(F.xxhash64(key), F.lit(POINT_BUCKETS)).cast("int")


def write_points(points: DataFrame, path: str, key: str = "stroke_id") -> DataFrame:
    """Replace the stored point table at ``path`` and return it read back.

    The table is partitioned by a hash bucket of the stroke key; a full write
    replaces every bucket, so no row of an earlier write survives.  Rows are
    dealt by bucket first, so that a bucket gets few files, large ones split.
    """
    spark = points.sparkSession
    (points.select(key, "pos", F.col("x").cast(COORD_TYPE).alias("x"),
                   F.col("y").cast(COORD_TYPE).alias("y"))
     .withColumn("bucket", bucket_of(F.col(key))).hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))
    return read_points(spark, path, key, points.schema[key].dataType.simpleString())


def _stored_points(spark: SparkSession, path: str, key: str, key_type: str) -> DataFrame:
    return spark.read.schema(f"`{key}` {key_type}, pos int, x {COORD_TYPE}, y {COORD_TYPE}, bucket int").parquet(path)


def read_points(spark: SparkSession, path: str, key: str = "stroke_id",
                key_type: str = "bigint") -> DataFrame:
    """The stored point table ``(key, pos, x, y)``, which may be empty."""
    return _stored_points(spark, path, key, key_type).select(key, "pos", "x", "y")


def upsert_points(batch: DataFrame, path: str, key: str = "stroke_id") -> DataFrame:
    """Merge re-sent strokes into the stored table at ``path``, whole strokes at a time.

    A stroke in the batch keeps exactly its batch rows; every other stroke is
    untouched.  Only the hash buckets that hold a re-sent stroke are read and
    rewritten (dynamic partition overwrite); the merged buckets are first
    checkpointed to the shared checkpoint folder, because a table cannot be
    overwritten by a plan that is still reading it.  Merging the same batch
    twice gives the same table.
    """
    spark = batch.sparkSession
    staged = batch.select(key, "pos", F.col("x").cast(COORD_TYPE).alias("x"),
                          F.col("y").cast(COORD_TYPE).alias("y")).withColumn(
        "bucket", bucket_of(F.col(key)))
    touched = staged.select("bucket").distinct()
    key_type = batch.schema[key].dataType.simpleString()
    stored = _stored_points(spark, path, key, key_type)
    in_touched = stored.join(touched, "bucket", "left_semi")
    kept = in_touched.join(staged.select(key).distinct(), key, "left_anti")
    merged = materialize(kept.select(key, "pos", "x", "y", "bucket").unionByName(staged))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
    return read_points(spark, path, key, key_type)


def write_stroke_documents(packed: DataFrame, path: str, key: str = "stroke_id",
                           col: str = "pts") -> DataFrame:
    """Write one JSON line per stroke holding its ordered point array.

    Returns ``(key, n_points, json)`` read back from the written lines, where
    ``json`` is the text of the array of ``{"x", "y"}`` objects in pos order.
    """
    spark = packed.sparkSession
    doc = F.transform(F.col(col), lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))
    packed.select(key, F.size(col).cast("int").alias("n_points"), doc.alias("points")) \
        .write.mode("overwrite").json(path)
    schema = f"{key} bigint, n_points int, points array<struct<x:{COORD_TYPE},y:{COORD_TYPE}>>"
    back = spark.read.schema(schema).json(path)
    return back.select(key, "n_points", F.to_json("points").alias("json"))


def write_candidates_csv(candidates: DataFrame, path: str, key: str = "stroke_id",
                         key_type: str = "bigint") -> DataFrame:
    """Write ``(key, char)`` rows as headerless UTF-8 CSV and return them read back.

    White space and line breaks in a value are kept.
    """
    spark = candidates.sparkSession
    options = {"header": "false", "encoding": "UTF-8", "escape": '"', "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    candidates.select(key, "char").write.mode("overwrite").options(**options).csv(path)
    return spark.read.schema(f"{key} {key_type}, char string").options(**options, multiLine="true").csv(path)
