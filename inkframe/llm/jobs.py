"""Jobs over the stored corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.llm.decontamination import find_contained_items
from inkframe.llm.embedding_join import embedding_components
from inkframe.llm.exact_dedup import DigestIndex
from inkframe.llm.language import identify_languages
from inkframe.llm.ngram_join import ngram_components
from inkframe.llm.packing import pack
from inkframe.llm.pitman_yor import score_texts
from inkframe.llm.quality import perplexity_filter
from inkframe.llm.sharding import kd_shards
from inkframe.llm.tables import read_corpus
from inkframe.llm.toxicity import score_toxicity
from inkframe.llm.web_archive import derive_records
from inkframe.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"  # below the folder that TOKENIZER_DIR names
END_ID = 1


def fold(folds: int, doc_id: str = "doc_id") -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, after loading the corpus into a new index."""
    index = DigestIndex(spark, scratch_path(spark, "digests"))
    return index.add(read_corpus(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in windows of 2048 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(read_corpus(spark, data_dir, "documents"), tokenizer, END_ID).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item they hold."""
    return find_contained_items(read_corpus(spark, data_dir, "documents"),
                                read_corpus(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return ngram_components(read_corpus(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    docs = read_corpus(spark, data_dir, "documents")
    return identify_languages(docs, fold(3) != 1).select(
        F.col("id").alias("doc_id"), (fold(3, "id") == 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four of five folds."""
    docs, labels = (read_corpus(spark, data_dir, name) for name in ("documents", "labels"))
    return score_toxicity(docs, labels.where(fold(5) != 0)).select(
        F.col("id").alias("doc_id"), (fold(5, "id") == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, split by text length, language and source."""
    axes = {"length": F.log2(F.octet_length(F.coalesce("text", F.lit(""))) + 1),
            "language": F.crc32(F.col("lang")), "source": F.crc32(F.col("source"))}
    return kd_shards(read_corpus(spark, data_dir, "documents"), axes, shards=16).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of four of five folds."""
    docs = read_corpus(spark, data_dir, "documents")
    return score_texts(docs, docs.where(fold(5) != 1)).withColumnRenamed("id", "doc_id") \
        .withColumn("held_out", fold(5) == 1) \
        .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like those labelled as good, by language."""
    docs, labels = (read_corpus(spark, data_dir, name) for name in ("documents", "labels"))
    return perplexity_filter(docs, labels.where("quality = 1")).withColumnRenamed("id", "doc_id")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label that are linked by a cosine of 0.93 or more."""
    return embedding_components(read_corpus(spark, data_dir, "embeddings"), cosine=0.93)


def derived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain text of every archived web response."""
    return derive_records(read_corpus(spark, data_dir, "web_responses"))
