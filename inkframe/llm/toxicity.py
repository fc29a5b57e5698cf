"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each term, and
the product of two vectors is the weight of that pair.  So a term can be harmless
alone and toxic next to another.  Terms are whole words and the beginnings of words,
which carry over to forms that were never labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkframe.llm.tables import limit_batches
from inkframe.llm.words import NO_LETTER, slices, text_bytes, word_hashes

BEGINNINGS = (None, 4, 5)  # whole words, and their first bytes
FACTORS = 6


def _terms(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All terms of the texts in the second column, and the text each belongs to."""
    data, bounds = text_bytes(piece.column(1))
    terms, texts = [], []
    for kind, longest in enumerate(BEGINNINGS):
        hashes, at = word_hashes(data, bounds, NO_LETTER, longest)
        terms.append(hashes ^ np.uint64(kind))
        texts.append(np.repeat(np.arange(len(bounds) - 1), np.diff(at)))
    return np.concatenate(terms), np.concatenate(texts)


@dataclass
class FactorizationMachine:
    terms: np.ndarray  # sorted hashes
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def features(self, terms: np.ndarray, texts: np.ndarray, rows: int, marked: np.ndarray) -> np.ndarray:
        """Which of the machine's terms each text holds; ``marked`` has the low bits of these terms."""
        out = np.zeros((rows, len(self.terms)), np.float32)
        near = np.flatnonzero(marked[(terms & np.uint64(len(marked) - 1)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.terms, terms[near]), max(len(self.terms) - 1, 0))
        hit = self.terms[at] == terms[near] if len(self.terms) else np.zeros(0, bool)
        out[texts[near][hit], at[hit]] = 1
        return out

    def marks(self) -> np.ndarray:
        out = np.zeros(1 << 22, bool)
        out[(self.terms & np.uint64(len(out) - 1)).astype(np.int64)] = True
        return out

    def logits(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.vectors) ** 2 - x @ self.vectors**2).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs


def telling_terms(terms: np.ndarray, texts: np.ndarray, toxic: np.ndarray, most: int) -> np.ndarray:
    """The terms whose presence says most about the label, for or against, by the log-likelihood ratio."""
    found, place = np.unique(terms, return_inverse=True)
    pair = np.unique(place.astype(np.int64) * len(toxic) + texts)  # once for each text
    place, label = pair // len(toxic), toxic[pair % len(toxic)]
    total = np.bincount(place, minlength=len(found)).astype(float)
    bad = np.bincount(place, weights=label, minlength=len(found))
    share = toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nan_to_num(bad * np.log(bad / (total * share))) \
            + np.nan_to_num((total - bad) * np.log((total - bad) / (total * (1 - share))))
    gain[total < 4] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    return np.sort(found[best[gain[best] > 3]])


def train(terms: np.ndarray, texts: np.ndarray, toxic: np.ndarray, prior: float, most_terms: int = 2000,
          steps: int = 600, seed: int = 3) -> FactorizationMachine:
    """Fit the machine with Adam; ``prior`` is the share of toxic texts outside the sample."""
    rng = np.random.default_rng(seed)
    known = telling_terms(terms, texts, toxic, most_terms)
    net = FactorizationMachine(known, 0.0, np.zeros(len(known)), rng.normal(0, 0.01, (len(known), FACTORS)))
    x = net.features(terms, texts, len(toxic), net.marks())
    parts = [np.array([float(np.log(toxic.mean() / (1 - toxic.mean())))]), net.weights, net.vectors]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(toxic), 512)
        net.bias, seen = parts[0][0], x[rows]
        error = (1 / (1 + np.exp(-np.clip(net.logits(seen), -30, 30))) - toxic[rows]) / len(rows)
        inner = seen @ net.vectors
        slopes = [np.array([error.sum()]), seen.T @ error + 1e-5 * net.weights,
                  seen.T @ (error[:, None] * inner) - (seen.T @ error)[:, None] * net.vectors + 1e-4 * net.vectors]
        for part, slope, (first, second) in zip(parts, slopes, moments):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope * slope - second)
            part -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    share = toxic.mean()
    net.bias = float(parts[0][0] + np.log(prior / (1 - prior)) - np.log(share / (1 - share)))
    return net


def _labelled_terms(docs: DataFrame, labels: DataFrame, rows: int, size: int) -> tuple[np.ndarray, ...]:
    """Terms, texts and labels of at most about ``rows`` toxic and twice as many other documents, and ``size`` bytes."""
    labels = labels.where("id is not null and toxic is not null").groupBy("id").agg(F.max("toxic").alias("toxic"))
    held = docs.select("id", F.octet_length("text").alias("size")).join(labels, "id").groupBy("toxic") \
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).collect()
    counts = {r["toxic"]: r["n"] for r in held}
    if not counts.get(0) or not counts.get(1):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0), 0.0
    part = {r["toxic"]: min((2 - r["toxic"]) * rows / r["n"], size / 2 / max(r["size"], 1)) for r in held if r["toxic"] in (0, 1)}
    share = F.when(F.col("toxic") == 1, part[1]).otherwise(part[0])
    drawn = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                found, texts = _terms(piece)
                order = np.argsort(texts, kind="stable")
                parts = np.split(found[order], np.cumsum(np.bincount(texts, minlength=len(piece)))[:-1])
                yield pa.RecordBatch.from_arrays(
                    [piece.column(2), pa.array([np.unique(part).tobytes() for part in parts], pa.binary())],
                    ["toxic", "terms"])

    # The sample's ids are bounded by ``rows``.
    sample = docs.join(F.broadcast(drawn), "id").select("id", "text", "toxic") \
        .mapInArrow(terms, "toxic int, terms binary").toArrow()
    each = [np.frombuffer(t.as_buffer(), np.uint64) for t in sample["terms"].combine_chunks()] if len(sample) else []
    return (np.concatenate(each) if each else np.zeros(0, np.uint64),
            np.repeat(np.arange(len(each)), [len(t) for t in each]), sample["toxic"].to_numpy().astype(float),
            counts[1] / (counts[0] + counts[1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000, sample_bytes: int = 100_000_000,
                   most_terms: int = 2000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Probability that each text is toxic, learned from ``labels`` (id and 0 or 1).

    The machine is fitted on about ``sample_rows`` toxic documents and twice as many
    others, less if they hold over ``sample_bytes``, and knows the ``most_terms`` terms that
    say most for or against toxicity; every term of every text is scored.  Returns id and score, one row for each
    row.  Null and empty texts get the score of a text without known terms; without
    labels of both kinds every score is 0.  Labels without an id or a value do not
    count, and a document labelled twice is toxic if one label says so.  Other columns
    are not read.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    terms, owners, toxic, prior = _labelled_terms(
        texts, labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")), sample_rows, sample_bytes)
    if not 0 < toxic.sum() < len(toxic):
        return texts.select("id", F.lit(0.0).alias("score"))
    net = texts.sparkSession.sparkContext.broadcast(train(terms, owners, toxic, prior, most_terms))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = net.value.marks()
        for batch in batches:
            for piece in slices(batch, "text", 8_000_000):
                logits = net.value.logits(net.value.features(*_terms(piece), len(piece), marked))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))).astype(float))],
                    ["id", "score"])

    return texts.mapInArrow(score, f"id {dict(texts.dtypes)['id']}, score double")
