"""Search for benchmark items inside long documents, by MinHash containment.

Each item is kept as a bottom sketch: its shingles with the smallest hashes.  Items
are partitioned by size, and the size class sets how many hashes are kept: one more
than an item of that class may miss and still count as contained.  A document that
contains the item therefore holds at least one sketched shingle, whatever its own
length, and no item is missed.  Candidates are then checked on all shingles.

Everything is a DataFrame expression.  Only sketches meet the corpus' shingles, and
shingles without a match are dropped inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkframe.llm.tables import broadcast_if_small, stored


#: Thai to Lao, Myanmar, Khmer, kana, Chinese characters: scripts that put no spaces between words.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits; white space, punctuation and markup only separate.

    In scripts without spaces each character is a word.
    """
    return F.array_remove(F.split(F.lower(text), rf"[^\p{{L}}\p{{N}}]+|(?={UNSPACED})|(?<={UNSPACED})"), "")


def _shingles(df: DataFrame, spans: list[int], *keys: str) -> DataFrame:
    """A row for each run of as many words as one of ``spans``: keys, the text's size, span, hash and words."""
    size, step = F.size("words"), max(spans) + 1
    # Place and span travel as one number, which Spark can list without a function call for each.
    places = [F.when(size >= n, F.sequence(F.lit(n), (size - n) * step + n, F.lit(step))).otherwise(F.array().cast("array<int>"))
              for n in spans]
    runs = df.select(*keys, _words("text").alias("words")).select(*keys, "words", F.explode(F.concat(*places)).alias("place"))
    at, span = F.floor(F.col("place") / step).cast("int"), F.col("place") % step
    run = [F.get("words", at + k) if k < min(spans) else F.when(span > k, F.get("words", at + k)) for k in range(max(spans))]
    return runs.select(*keys, F.size("words").alias("size"), span.alias("span"), F.xxhash64(*run).alias("shingle"),
                       F.concat_ws(" ", *run).alias("run"))


def find_contained_items(docs: DataFrame, items: DataFrame, length: int = 5, threshold: float = 0.8,
                         doc_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``threshold``.

    Returns doc_id, item_id, item_shingles, shared_shingles and containment, one row
    per pair.  An item of fewer than ``length`` words is one shingle, which a document
    must hold in full; texts without a word match nothing.  Rows that repeat a document's id are one document; items that
    repeat a text are reported under each id, and repeated rows of one item once.
    Documents without an id are not searched.  Other columns are not read.
    """
    texts = docs.select(F.col(doc_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    wanted = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).distinct() \
        .withColumn("key", F.xxhash64("item", "text"))
    runs = _shingles(wanted, [*range(1, length + 1)], "key", "item").where(F.col("span") == F.least("size", F.lit(length))) \
        .select("key", "item", "span", "shingle", "run").distinct()
    sizes = runs.groupBy("key").agg(F.count(F.lit(1)).alias("item_shingles"))
    runs = stored(runs.join(sizes, "key"), "items")
    spans = sorted(row["span"] for row in runs.select("span").distinct().collect()) or [length]

    largest = F.pow(2, F.ceil(F.log2("item_shingles")))  # of the item's size class
    kept = F.floor(largest * (1 - threshold) + 1e-9) + 1
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("shingle"), "run"))
    sketch = runs.withColumn("rank", rank).where(F.col("rank") <= kept).select("key", "shingle")

    candidates = stored(
        _shingles(texts, spans, "doc").select("doc", "shingle")
        .join(sketch, "shingle").select("doc", "key").distinct(), "candidates")
    found = broadcast_if_small(stored(candidates.select("doc").distinct(), "found"))
    held = _shingles(texts.join(found, "doc", "left_semi"), spans, "doc") \
        .select("doc", "run").join(runs.drop("span", "shingle"), "run") \
        .join(candidates, ["doc", "key"], "left_semi")
    return held.groupBy("doc", "key", "item", "item_shingles") \
        .agg(F.count_distinct("run").alias("shared_shingles")) \
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles")) \
        .where(F.col("containment") >= threshold) \
        .select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"),
                "item_shingles", "shared_shingles", "containment")
