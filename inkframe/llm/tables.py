"""Readers for the tables of a training corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.session import limit_batches as limit_batches, scratch_path

_written: set[str] = set()  # names of the folders that this run has made, each unique

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "web_responses": "response_id bigint, url string, fetched_at timestamp, status int, "
                     "headers array<struct<name:string,value:string>>, payload binary, payload_digest string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Unlike a checkpoint, the written table has a known size, so joins with it can be
    planned by size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    _written.add(os.path.basename(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Remove the tables behind ``df``, written by :func:`stored` in this run, when nothing reads them any more."""
    context = df.sparkSession.sparkContext
    for folder in {file.rsplit("/", 1)[0] for file in df.inputFiles()}:
        name = folder.rsplit("/", 1)[1]
        if name in _written:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            _written.remove(name)


def broadcast_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Mark a stored table of keys for broadcast if it has few rows; else the planner joins by shuffle."""
    return F.broadcast(df) if df.count() <= most_rows else df
