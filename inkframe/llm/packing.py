"""Packing of tokenized documents into fixed windows, by concatenating and cutting.

The first pass encodes each document and notes where it starts within its
partition.  Prefix sums over the partitions' totals turn that into a place in one
endless run of tokens, which is then cut into windows.  A document that crosses a
boundary gives one record for each window it touches, so only the last window has
padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkframe.llm.tables import limit_batches
from inkframe.session import scratch_path

ID_BYTES = 4
# How byte-level BPE files split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENCODED = ("part int, id bigint, doc_tokens bigint, before bigint, ids binary")


def _byte_signs() -> list[str]:
    """The printable sign that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte) if byte in plain else chr(next(others)) for byte in range(256)]


class _Pieces(dict):
    """Ids of `` word`` by word.  Words not asked for lately are forgotten, so memory is bounded."""

    def __init__(self, encode, most: int):
        super().__init__()
        self.encode, self.most, self.older = encode, most, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            stem = word.rstrip(".,")
            if stem != word and stem and stem[-1].isalpha():
                ids = self[stem] + self.encode(word[len(stem):])
            else:
                ids = self.encode(" " + word)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class Encoder:
    """Encodes whole texts with a byte-level BPE file, reusing the ids of words.

    ``path`` is a file of the tokenizers library whose ids follow the order of its
    merges.  Such an encoding never joins bytes across the border before a space that
    follows another character, nor between a letter and a full stop or comma, so a
    text may be cut there.  Texts with runs of white space, which are split by other
    rules, or with an added token are encoded in one go.
    """

    def __init__(self, path: str, end_id: int, cached_words: int = 400_000):
        from tiktoken import Encoding
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        added = {token.content for token in self._tokenizer.get_added_tokens_decoder().values()}
        byte_of = {sign: byte for byte, sign in enumerate(_byte_signs())}
        # The same merges by rank, which this library applies several times faster.
        ranks = {bytes(byte_of[sign] for sign in token): rank
                 for token, rank in self._tokenizer.get_vocab().items() if token not in added}
        self._ranked = Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._end = np.array([end_id], "<u4").tobytes()
        self._pieces = _Pieces(self._ordinary, cached_words)
        self._runs = re.compile(r"\s\s|" + "|".join(map(re.escape, sorted(added))))

    def _ordinary(self, text: str) -> bytes:
        return array("I", self._ranked.encode_ordinary(text)).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of the text, then the end id; a null text gives the end id alone."""
        if not text:
            return self._end
        if self._runs.search(text):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return array("I", ids).tobytes() + self._end
        first, *rest = text.split(" ")
        return b"".join([self._ordinary(first), *map(self._pieces.__getitem__, rest), self._end])


@lru_cache(maxsize=2)
def _encoder(path: str, end_id: int) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    return Encoder(path, end_id)


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each document and the number of tokens before it in its partition."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = _encoder(tokenizer_file, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encoder.encode(text.as_py()) for text in batch.column(1)]
            counts = np.array([len(x) // ID_BYTES for x in ids], np.int64)
            before = total + np.cumsum(counts) - counts
            total += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), batch.column(0), pa.array(counts),
                 pa.array(before), pa.array(ids, pa.binary())],
                ["part", "id", "doc_tokens", "before", "ids"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(encode, _ENCODED)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 2048,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the concatenated documents into windows of ``window`` tokens.

    Returns one row per document and window: id, start (tokens of the document before
    the piece), length, ids (little-endian 32-bit), doc_tokens, sequence_id and
    offset (place in the window).  Null and empty texts give their end id alone;
    repeated rows and null ids are packed like any other; no rows give no windows.
    Other columns are not read.
    """
    limit_batches(docs.sparkSession)
    spark = docs.sparkSession
    place = scratch_path(spark, "encoded")
    encode_documents(docs, tokenizer_file, end_id, id_col, text_col) \
        .write.option("compression", "zstd").parquet(place)
    encoded = spark.read.schema(_ENCODED).parquet(place)
    # One row for each partition, however many documents it holds: small enough to broadcast.
    offsets = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total")).select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))
    at = F.col("at")
    end = at + F.col("doc_tokens")

    def piece(sequence):
        start = F.greatest(sequence * window, at)
        length = F.least((sequence + 1) * window, end) - start
        return F.struct(
            (start - at).alias("start"), length.alias("length"),
            F.substr("ids", ((start - at) * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")).alias("ids"),
            F.col("doc_tokens"), sequence.alias("sequence_id"), (start - sequence * window).alias("offset"))

    windows = F.sequence(F.floor(at / window), F.floor((end - 1) / window))
    return encoded.join(F.broadcast(offsets), "part").withColumn("at", F.col("base") + F.col("before")) \
        .select("id", F.inline(F.transform(windows, piece)))
