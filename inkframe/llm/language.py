"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over a window of bytes; the best response of each
filter feeds a softmax over the languages.  The network is trained with numpy on a
bounded sample of labelled windows and applied to every window of every text.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkframe.llm.tables import limit_batches
from inkframe.llm.words import slices, text_bytes

UNKNOWN = "und"
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
WINDOW = 256  # bytes


@dataclass
class ByteConvolution:
    """``filters[w][i, b]`` is what byte b at place i adds to each filter of width w."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best response of each filter in each window, and the place where it starts."""
        best, places = [], []
        for width, table in self.filters.items():
            size = windows.shape[1] - width + 1
            total = table[0][windows[:, :size]]
            for i in range(1, width):
                total += table[i][windows[:, i : i + size]]
            place = total.argmax(axis=1)
            places.append(place)
            best.append(np.take_along_axis(total, place[:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1), np.concatenate(places, axis=1)

    def log_probabilities(self, best: np.ndarray) -> np.ndarray:
        logits = np.maximum(best, 0) @ self.weights + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def paired(self) -> list[tuple[int, list[np.ndarray]]]:
        """The filters as tables over two bytes at a time, which halves the look-ups."""
        out = []
        for width, table in self.filters.items():
            steps = [(table[i][:, None] + table[i + 1][None]).reshape(1 << 16, -1) if i + 1 < width else table[i]
                     for i in range(0, width, 2)]
            out.append((width, [np.ascontiguousarray(step, np.float32) for step in steps]))
        return out


def train(windows: np.ndarray, labels: list[str], epochs: int = 12, rate: float = 0.004, seed: int = 7) -> ByteConvolution:
    """Fit the network on windows of bytes (zero after a text's end) with Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(label) for label in labels])
    net = ByteConvolution(
        languages, {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32))
    parts = [*net.filters.values(), net.weights, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), 64):
            rows = order[start : start + 64]
            batch = windows[rows].copy()
            # Short texts occur too: hide the end of half of the windows.
            for k in np.flatnonzero(rng.random(len(rows)) < 0.5):
                batch[k, int(np.exp(rng.uniform(np.log(8), np.log(WINDOW)))):] = 0
            best, places = net.responses(batch)
            error = np.exp(net.log_probabilities(best))
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (best > 0)
            slopes = [np.zeros_like(p) for p in parts[:-2]]
            column = np.arange(FILTERS)[None, :]
            for k, width in enumerate(WIDTHS):
                here = slice(k * FILTERS, (k + 1) * FILTERS)
                for i in range(width):  # only the winning place of each filter learns
                    seen = np.take_along_axis(batch, places[:, here] + i, axis=1)
                    np.add.at(slopes[k][i], (seen, column), back[:, here])
            slopes += [np.maximum(best, 0).T @ error, error.sum(axis=0)]
            step += 1
            for part, slope, (first, second) in zip(parts, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                part -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-7)
    return net


def training_windows(docs: DataFrame, usable: Column, per_language: int, id_col: str, text_col: str,
                     lang_col: str) -> tuple[np.ndarray, list[str]]:
    """About ``per_language`` windows of each language, at random places of random documents."""
    rows = docs.where(usable & F.col(lang_col).isNotNull() & (F.length(text_col) > 0)) \
        .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    draw = F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    place = F.pmod(F.xxhash64("id", F.lit("place")), F.greatest(F.length("text") - WINDOW // 2, F.lit(1)))
    drawn = rows.join(F.broadcast(counts), "lang").where(draw * F.col("rows") < per_language)  # a row a language
    found = drawn.select("lang", F.substr("text", (place + 1).cast("int"), F.lit(WINDOW)).alias("text")) \
        .orderBy("lang", "text").toArrow()
    data, bounds = text_bytes(found["text"])
    windows = np.zeros((len(found), WINDOW), np.uint8)
    for k, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        end = min(end, start + WINDOW)
        windows[k, : end - start] = data[start:end]
    return windows, found["lang"].to_pylist()


def encoded_windows(windows: np.ndarray) -> np.ndarray:
    """What the windows look like as encoded data, which has letters but is in no language."""
    ways = (base64.b64encode, base64.b16encode, base64.b32encode, base64.b85encode, lambda text: text.hex().encode(),
            lambda text: base64.b64encode(zlib.compress(text)))
    out = np.zeros_like(windows)
    for k, window in enumerate(windows):
        text = ways[k % len(ways)](bytes(window[window > 0]))[:WINDOW]
        out[k, : len(text)] = np.frombuffer(text, np.uint8)
    return out


def _window_scores(net: ByteConvolution, tables, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean log probability of each language over all windows of each text, by bytes."""
    sizes = np.diff(bounds)
    windows = -(-sizes // WINDOW)
    first = np.cumsum(windows) - windows
    places = np.arange(int(sizes.sum())) - np.repeat(bounds[:-1], sizes)
    held = np.zeros((int(windows.sum()), WINDOW), np.uint8)
    held.reshape(-1)[np.repeat(first * WINDOW, sizes) + places] = data[bounds[0] : bounds[-1]]
    scores = np.empty((len(held), len(net.languages)), np.float32)
    for start in range(0, len(held), 512):
        block = held[start : start + 512]
        pairs = block[:, :-1].astype(np.int32) * 256 + block[:, 1:]
        best = []
        for width, steps in tables:
            size = WINDOW - width + 1
            total = np.zeros((len(block), size, FILTERS), np.float32)
            for i, step in enumerate(steps):
                seen = pairs if len(step) > 256 else block
                total += step.take(seen[:, 2 * i : 2 * i + size], axis=0)
            best.append(total.max(axis=1))
        scores[start : start + 512] = net.log_probabilities(np.concatenate(best, axis=1))
    weight = np.full(len(held), WINDOW, np.float32)
    weight[first + windows - 1] = sizes - (windows - 1) * WINDOW
    return np.add.reduceat(scores * weight[:, None], first, axis=0) / sizes[:, None]


def identify_languages(docs: DataFrame, usable: Column, per_language: int = 1500, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang", encoded: bool = False) -> DataFrame:
    """Learn from the labelled rows that are ``usable`` and predict every row's language.

    The network is fitted on about ``per_language`` windows of each language; every
    window of every text is scored.  Returns id, lang_pred and score (0 to 1), one row
    for each row.  Null texts and texts without a letter get ``und`` and 0, and so do
    all rows when nothing is labelled.  With ``encoded``, the network also learns to tell
    encoded data, such as base64, from languages and names it ``und`` too, with a score.
    Other columns are not read.  A text takes about 20 times its size in a task.
    """
    limit_batches(docs.sparkSession)
    windows, labels = training_windows(docs, usable, per_language, id_col, text_col, lang_col)
    rows = docs.select(F.col(id_col).alias("id"),
                       F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias("text"))
    if not labels:
        return rows.select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if encoded:
        some = windows[:: len(set(labels))]
        windows, labels = np.concatenate([windows, encoded_windows(some)]), [*labels, *[UNKNOWN] * len(some)]
    net = rows.sparkSession.sparkContext.broadcast(train(windows, labels))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = net.value.paired()
        names = np.array([*net.value.languages, UNKNOWN], object)
        for batch in batches:
            for piece in slices(batch, "text", 4_000_000):
                data, bounds = text_bytes(piece.column(1))
                held = np.diff(bounds) > 0
                winner, score = np.full(len(held), -1), np.zeros(len(held))
                if held.any():
                    full = np.concatenate([bounds[:-1][held], bounds[-1:]])
                    chance = np.exp(_window_scores(net.value, tables, data, full))
                    winner[held] = chance.argmax(axis=1)
                    score[held] = chance.max(axis=1) / chance.sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(names[winner], pa.string()), pa.array(np.minimum(score, 1.0))],
                    ["id", "lang_pred", "score"])

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double")
