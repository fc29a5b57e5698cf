"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A new batch is
grouped by digest first, so a text with any number of copies reaches the index as
one row; rows that the index lacks are found by a merge join on its buckets and
appended.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from inkframe.session import materialize


@F.pandas_udf(BinaryType())
def folded_digest(text: pd.Series) -> pd.Series:
    """SHA-256 of UTF-8 bytes whose A-Z are lower-cased; other letters stay as they are."""
    return text.map(lambda raw: hashlib.sha256(raw.lower()).digest())


class DigestIndex:
    """Digests of all texts seen so far, with the id of the document that was kept.

    ``path`` lies on shared storage and outlives the session.  Reopen an index with
    the number of buckets it was made with; another number is another index.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark, self.buckets = spark, buckets
        place = f"{path.rstrip('/')}/buckets-{buckets}"
        self.table = "digests_" + hashlib.md5(place.encode()).hexdigest()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, group_size BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Index a batch and return id, digest, keep_id, group_size and kept for each document.

        Of equal texts the largest id stays, unless an earlier batch held the text:
        then nothing of this batch stays.  Adding a batch twice gives the same answer
        twice.  Null texts count as empty.  Rows that repeat an id and its text are one
        document.  Rows without an id are never kept, but are counted.  Other columns
        are not read.
        """
        digests = materialize(
            docs.select(F.col(id_col).cast("bigint").alias("id"),
                        folded_digest(F.coalesce(text_col, F.lit("")).cast("binary")).alias("digest"))
            .groupBy("id", "digest").agg(F.count(F.lit(1)).alias("copies")))
        groups = digests.groupBy("digest").agg(
            F.max("id").alias("keep_id"),
            F.sum(F.when(F.col("id").isNull(), F.col("copies")).otherwise(1)).alias("group_size"))
        fresh = groups.hint("merge").join(self.rows().select("digest"), "digest", "left_anti")
        materialize(fresh).repartition(self.buckets, "digest").write.insertInto(self.table)
        return digests.join(self.rows(), "digest").select(
            "id", "digest", "keep_id", "group_size",
            F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"))
