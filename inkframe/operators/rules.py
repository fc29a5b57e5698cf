"""Character rules and prefix matching.

A rule names a character and a prefix of direction words; a stroke is a
candidate for every character with a rule whose prefix starts the stroke's
direction sequence.  Matching is an equi-join: each stroke emits its own
prefixes up to the longest rule's length (a handful), and those are joined to
the rules on ``(length, prefix)``.  The planner broadcasts the rule
side when its measured size is under the broadcast threshold and falls back to
a shuffled hash join otherwise, so neither a large corpus nor a large rule book
produces an all-pairs comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkframe.functions.geometry import DIRECTION_WORDS

# The default character rules: each character with the direction words its
# strokes start with (U/D/L/R spelled out as stored).
DEFAULT_RULES = [
    ("2", ["up", "right", "down", "right"]),
    ("5", ["left", "down", "right", "down"]),
    ("A", ["up", "down", "up", "left"]),
    ("B", ["up", "right", "down", "left"]),
    ("C", ["left", "down", "right"]),
    ("D", ["up", "right", "down", "left"]),
    ("E", ["left", "down", "right", "left"]),
    ("F", ["left", "down", "right", "left"]),
    ("G", ["left", "down", "right", "up", "left"]),
    ("H", ["down", "up", "right", "up", "down"]),
    ("I", ["down"]),
    ("K", ["down", "up", "right", "up"]),
    ("L", ["down", "right"]),
    ("M", ["up", "down", "up", "down"]),
    ("N", ["up", "down", "up"]),
    ("O", ["left", "down", "right", "up"]),
    ("P", ["up", "right", "down", "left"]),
    ("Z", ["right", "down", "right"]),
]

_SEP = ","


def default_rules(spark: SparkSession) -> DataFrame:
    """The 18 default rules as ``(char string, prefix array<string>)``."""
    return spark.createDataFrame(DEFAULT_RULES, "char string, prefix array<string>")


def normalized_prefix(prefix):
    """Rule words trimmed and lower-cased."""
    return F.transform(prefix, lambda w: F.lower(F.trim(w)))


def usable_prefix(prefix):
    """True when a normalized prefix is non-empty and only holds direction words."""
    allowed = F.array(*[F.lit(w) for w in DIRECTION_WORDS])
    return (F.size(prefix) > 0) & F.forall(prefix, lambda w: F.array_contains(allowed, w))


def normalize_rules(rules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rules as ``(char, prefix, *keep)`` with normalized, usable prefixes.

    Words are trimmed and lower-cased; rules with an empty prefix or any other
    word are left out.  ``char`` is kept exactly as stored.  Without ``keep``
    the result is distinct on ``(char, prefix)``.
    """
    out = (rules.select("char", normalized_prefix(F.col("prefix")).alias("prefix"), *keep)
           .where(usable_prefix(F.col("prefix"))))
    return out if keep else out.dropDuplicates(["char", "prefix"])


def direction_rules(spark: SparkSession, rules: DataFrame | None = None) -> DataFrame:
    """The default rules, or a user rule table normalized into the same form."""
    return default_rules(spark) if rules is None else normalize_rules(rules)


def _rule_keys(rules: DataFrame) -> DataFrame:
    return rules.withColumn("_plen", F.size("prefix")).withColumn(
        "_pkey", F.concat_ws(_SEP, "prefix"))


def stroke_prefixes(sequences: DataFrame, rules: DataFrame, key: str = "stroke_id",
                    dirs: str = "dirs") -> DataFrame:
    """Each stroke's prefixes up to the longest rule length, as join keys.

    The longest rule length is a scalar subquery over the rule table, so a
    stroke emits at most that many rows and no all-pairs comparison is made.
    """
    longest = rules.select(F.max(F.size("prefix"))).scalar()
    n = F.least(F.size(dirs), F.coalesce(longest, F.lit(0)))
    lengths = sequences.select(key, F.explode_outer(
        F.when(n > 0, F.sequence(F.lit(1), n))).alias("_plen"), dirs)
    return lengths.where(F.col("_plen").isNotNull()).select(
        key, "_plen", F.concat_ws(_SEP, F.slice(F.col(dirs), 1, F.col("_plen"))).alias("_pkey"))


def match_prefix(sequences: DataFrame, rules: DataFrame, key: str = "stroke_id",
                 dirs: str = "dirs", extra: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct ``(key, char)`` whose rule prefix starts the sequence.

    ``rules`` must already be normalized (see :func:`normalize_rules`).  With
    ``extra`` rule columns, one row per matching rule is returned instead.
    """
    keyed = _rule_keys(rules)
    prefixes = stroke_prefixes(sequences, rules, key, dirs)
    matched = prefixes.join(keyed, ["_plen", "_pkey"])
    if extra:
        return matched.select(key, "char", *extra)
    return matched.select(key, "char").distinct()


def rule_matches(sequences: DataFrame, rules: DataFrame, key: str = "stroke_id",
                 dirs: str = "dirs", extra: tuple[str, ...] = ()) -> DataFrame:
    """Every sequence with its matching rules, in one pass over the sequences.

    One row per (sequence, matching rule) plus one row with null rule columns
    for a sequence that matches nothing, so callers can count matches and
    misses without reading the sequences twice.
    """
    keyed = _rule_keys(rules)
    longest = rules.select(F.max(F.size("prefix"))).scalar()
    n = F.least(F.size(dirs), F.coalesce(longest, F.lit(0)))
    lengths = sequences.select(key, dirs, F.explode_outer(
        F.when(n > 0, F.sequence(F.lit(1), n))).alias("_plen"))
    with_keys = lengths.withColumn("_pkey", F.when(
        F.col("_plen").isNotNull(),
        F.concat_ws(_SEP, F.slice(F.col(dirs), 1, F.coalesce(F.col("_plen"), F.lit(1))))))
    joined = with_keys.join(keyed, ["_plen", "_pkey"], "left")
    matched_any = F.max(F.col("char").isNotNull().cast("int")).over(Window.partitionBy(key))
    rows = joined.withColumn("_any", matched_any)
    return rows.where(F.col("char").isNotNull() | (F.col("_any") == 0)).select(
        key, dirs, "char", *extra).dropDuplicates([key, "char", *extra])


def rule_conflicts(rules: DataFrame) -> DataFrame:
    """Ordered pairs of different characters whose rules cannot be told apart.

    ``kind`` is 'same' when two rules share an equal prefix, else 'shadows':
    some rule of ``char_a`` is a proper prefix of a rule of ``char_b``, so
    ``char_a`` is a candidate whenever that rule of ``char_b`` matches.  Each
    rule of b is expanded into its own prefixes and equi-joined to a's rules.
    """
    norm = _rule_keys(normalize_rules(rules))
    b = norm.select(F.col("char").alias("char_b"), F.col("prefix").alias("_bp"))
    b_prefixes = b.select("char_b", F.size("_bp").alias("_blen"),
                          F.explode(F.sequence(F.lit(1), F.size("_bp"))).alias("_plen"),
                          "_bp").select(
        "char_b", "_plen", "_blen",
        F.concat_ws(_SEP, F.slice("_bp", 1, F.col("_plen"))).alias("_pkey"))
    a = norm.select(F.col("char").alias("char_a"), "_plen", "_pkey")
    pairs = (a.join(b_prefixes, ["_plen", "_pkey"])
             .where(F.col("char_a") != F.col("char_b"))
             .select("char_a", "char_b", (F.col("_plen") == F.col("_blen")).alias("_same")))
    return (pairs.groupBy("char_a", "char_b")
            .agg(F.max("_same").alias("_same"))
            .select("char_a", "char_b",
                    F.when(F.col("_same"), F.lit("same")).otherwise(F.lit("shadows")).alias("kind")))
