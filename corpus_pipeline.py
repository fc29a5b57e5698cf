"""Pipeline from raw documents to packed training sequences.

Each stage reads what the one before kept and returns documents, but for the last,
which returns the pieces of packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.llm.decontamination import find_contained_items
from inkframe.llm.exact_dedup import DigestIndex
from inkframe.llm.jobs import END_ID, TOKENIZER
from inkframe.llm.language import UNKNOWN, identify_languages
from inkframe.llm.ngram_join import ngram_components
from inkframe.llm.packing import pack
from inkframe.llm.tables import broadcast_if_small, read_corpus, stored
from inkframe.session import scratch_path


KEY = "row_key"
SURE = 0.9  # a language with such a score replaces the given one


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a stored key for each row, as ids can be missing, shared or repeated."""
    if KEY in docs.columns:
        return docs
    return stored(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose key is not among the rejected ones."""
    rejected = broadcast_if_small(stored(rejected.select(KEY).distinct(), "rejected"))
    return docs.join(rejected, KEY, "left_anti").select(docs.columns)


def _without_others(docs: DataFrame, groups: DataFrame, chosen: Column) -> DataFrame:
    """Keep one row of each group: the one whose key ``chosen`` picks. ``groups`` has key and group of rows."""
    groups = stored(groups.join(docs.select(KEY, "doc_id"), KEY), "groups")
    return _without(docs, groups.join(groups.groupBy("group").agg(chosen.alias(KEY)), KEY, "left_anti"))


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are in a language, and name that language.

    Null and empty texts and texts without a letter go, and so does what is surely encoded data.
    ``lang`` becomes the identified language where that is sure or none was given.  Without any
    labelled document there is nothing to learn from, and all texts with letters stay as they are.
    """
    docs = keyed(docs).where(F.col("text").rlike(r"\p{L}"))
    found = stored(identify_languages(docs, F.lit(True), id_col=KEY, encoded=True).withColumnRenamed("id", KEY), "languages")
    sure, known = F.col("score") >= SURE, F.col("lang_pred") != UNKNOWN
    named = found.join(docs.select(KEY, "lang"), KEY).where((sure | F.col("lang").isNull()) & ~F.col("lang_pred").eqNullSafe(F.col("lang"))) \
        .select(KEY, F.when(known, F.col("lang_pred")).alias("named"), (sure & ~known).alias("rejected"))
    return docs.join(broadcast_if_small(stored(named, "named")), KEY, "left").where(~F.coalesce("rejected", F.lit(False))) \
        .withColumn("lang", F.coalesce("named", "lang")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest of each group of equal texts; one without an id only if none has an id."""
    docs = keyed(docs)
    found = DigestIndex(spark, scratch_path(spark, "digests")).add(docs, id_col=KEY).where("group_size > 1")
    newest = F.max(F.struct("doc_id", KEY))[KEY]
    return _without_others(docs, found.select(F.col("id").alias(KEY), F.col("keep_id").alias("group")), newest)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80% of their five-word shingles: the oldest that has an id."""
    docs = keyed(docs)
    found = ngram_components(docs, length=5, percent=80, id_col=KEY)
    oldest = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", KEY))[KEY]
    return _without_others(docs, found.select(F.col("id").alias(KEY), F.col("component_id").alias("group")), oldest)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    docs = keyed(docs)
    found = find_contained_items(docs, read_corpus(spark, sf_dir, "benchmark"), doc_col=KEY)
    return _without(docs, found.withColumnRenamed("doc_id", KEY))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into windows of 2048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", keep_languages),
    ("exact deduplication", drop_copies),
    ("n-gram similarity join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the stored result of the one before."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
