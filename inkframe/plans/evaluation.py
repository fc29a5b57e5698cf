"""Corpus evaluation and label analytics over the stored, labelled strokes.

Everything here is an aggregation over per-stroke results: candidate lists,
features and labels are joined on ``stroke_id`` and reduced with partial
(map-side) aggregation, so a hot label or device never lands whole in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkframe.operators import directions as D
from inkframe.operators.features import classify, feature_table
from inkframe.operators.points import check_strokes, keep_rows
from inkframe.operators.rules import match_prefix, normalize_rules, normalized_prefix, rule_matches
from inkframe.operators.scans import DEFAULT_ALPHA, DEFAULT_TAU, thin_with_arrow
from inkframe.operators.segmentation import Running, chunked_running
from inkframe.plans import recognition as R
from inkframe.session import materialize
from inkframe.sources.tables import read_table

KEY = "stroke_id"
# Labelled strokes captured before are for learning, later ones for testing.
SPLIT = "2026-03-01 00:00:00+00:00"


def clean_label(label: Column) -> Column:
    """A label with surrounding white space removed, case kept."""
    return F.regexp_replace(label, r"^\s+|\s+$", "")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null labels ``(stroke_id, annotator, label, labeled_at)``, trimmed."""
    return (read_table(spark, data_dir, "stroke_labels")
            .where(F.col("label").isNotNull())
            .select(KEY, "annotator", clean_label(F.col("label")).alias("label"), "labeled_at"))


def stroke_labels_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stroke once under each distinct trimmed label it has."""
    return labels(spark, data_dir).select(KEY, "label").distinct()


def checked_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_strokes(read_table(spark, data_dir, "stroke_points").select(KEY, "pos", "x", "y"))


def candidate_table(spark: SparkSession, data_dir: str, alpha=DEFAULT_ALPHA,
                    tau=DEFAULT_TAU) -> DataFrame:
    """``(stroke_id, actual, n_candidates)`` for every stored stroke."""
    checked = checked_points(spark, data_dir)
    packed = checked.where(F.col("valid")).select(KEY, "pts")
    cands = R.candidates(packed, R.rules_table(spark, data_dir), alpha, tau)
    return R.candidate_strings(checked.select(KEY), cands)


def evaluate_with(labelled: DataFrame, cand_table: DataFrame) -> DataFrame:
    out = labelled.join(cand_table.select(KEY, "actual"), KEY, "left")
    actual = F.coalesce(F.col("actual"), F.lit(""))
    return out.select(KEY, "annotator", F.col("label").alias("expected"),
                      actual.alias("actual"), (actual == F.col("label")).alias("passed"))


def evaluate_strokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row against its stroke's candidate list: sole candidate passes."""
    return evaluate_with(labels(spark, data_dir).select(KEY, "annotator", "label"),
                         candidate_table(spark, data_dir))


def summarize(evaluated: DataFrame) -> DataFrame:
    """``(passed, failed, total, all_passed)``; an empty input passes."""
    agg = evaluated.agg(F.count_if(F.col("passed")).alias("passed"),
                        F.count_if(~F.col("passed")).alias("failed"))
    return agg.select(F.col("passed").cast("long").alias("passed"),
                      F.col("failed").cast("long").alias("failed"),
                      (F.col("passed") + F.col("failed")).cast("long").alias("total"),
                      (F.col("failed") == 0).alias("all_passed"))


def accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(evaluate_strokes(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (expected, actual) pairs; ambiguity is its own actual value."""
    return evaluate_strokes(spark, data_dir).groupBy("expected", "actual").agg(
        F.count(F.lit(1)).alias("n"))


def per_char_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the sole-candidate result per character."""
    ev = evaluate_strokes(spark, data_dir)
    sole = (F.col("actual") != "") & ~F.col("actual").contains(",")
    votes = F.array(
        F.struct(F.col("expected").alias("char"), F.lit(1).alias("s"), F.lit(0).alias("p"),
                 F.col("passed").cast("int").alias("h")),
        F.when(sole, F.struct(F.col("actual").alias("char"), F.lit(0).alias("s"),
                              F.lit(1).alias("p"), F.lit(0).alias("h"))))
    per = ev.select(F.explode(votes).alias("v")).where(F.col("v").isNotNull()).select("v.*")
    agg = per.groupBy("char").agg(F.sum("s").cast("long").alias("support"),
                                  F.sum("p").cast("long").alias("predicted"),
                                  F.sum("h").cast("long").alias("hits"))
    return agg.select("char", "support", "predicted", "hits",
                      F.when(F.col("predicted") > 0, F.col("hits") / F.col("predicted")).alias("precision"),
                      F.when(F.col("support") > 0, F.col("hits") / F.col("support")).alias("recall"))


def candidate_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strokes with none, one or several candidates, per capturing device."""
    cands = candidate_table(spark, data_dir)
    strokes = read_table(spark, data_dir, "strokes").select(KEY, "device_id")
    bucket = (F.when(F.col("n_candidates") == 0, F.lit("none"))
              .when(F.col("n_candidates") == 1, F.lit("one")).otherwise(F.lit("several")))
    return (cands.join(strokes, KEY, "left").select("device_id", bucket.alias("bucket"))
            .groupBy("device_id", "bucket").agg(F.count(F.lit(1)).alias("strokes")))


def device_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points kept by thinning per device, over its valid strokes."""
    counts = R.stage_counts(spark, data_dir)
    strokes = read_table(spark, data_dir, "strokes").select(KEY, "device_id")
    agg = (counts.join(strokes, KEY).groupBy("device_id")
           .agg(F.count(F.lit(1)).alias("strokes"), F.sum("n_raw").alias("raw_points"),
                F.sum("n_thinned").alias("thinned_points")))
    return agg.select("device_id", "strokes", "raw_points", "thinned_points",
                      (F.col("thinned_points") / F.col("raw_points")).alias("kept_ratio"))


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: strokes it matches, and how many of those it matches alone.

    One pass over the strokes: each stroke's matching rules are found by the
    prefix join, the stroke's distinct characters are counted over its own
    rows, and the rows are then counted per rule.
    """
    raw_rules = read_table(spark, data_dir, "char_rules")
    usable = normalize_rules(raw_rules, keep=("rule_id",))
    seqs = R.sequences_of(R.analyze(R.valid_strokes(spark, data_dir)))
    per_rule = rule_matches(seqs, usable, extra=("rule_id",)).where(F.col("rule_id").isNotNull())
    n_chars = F.size(F.collect_set("char").over(Window.partitionBy(KEY)))
    hits = (per_rule.withColumn("_n", n_chars).groupBy("rule_id")
            .agg(F.count(F.lit(1)).alias("matched"), F.count_if(F.col("_n") == 1).alias("sole")))
    return (raw_rules.select("rule_id", "char").join(hits, "rule_id", "left")
            .select("rule_id", "char", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
                    F.coalesce("sole", F.lit(0)).cast("long").alias("sole")))


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule, the share of the labelled strokes it matches whose label is its character.

    Each stroke counts once, under its resolved label.  A rule that matches nothing, or
    whose prefix holds other words than directions, has counts of 0 and no precision.
    """
    seqs = training_sequences(spark, data_dir).select(F.struct(KEY, "label").alias("_k"), "dirs")
    hits = (match_prefix(seqs, R.rules_table(spark, data_dir), key="_k", extra=("prefix",))
            .groupBy("char", "prefix")
            .agg(F.count(F.lit(1)).alias("matched"), F.count_if(F.col("_k.label") == F.col("char")).alias("correct")))
    rules = read_table(spark, data_dir, "char_rules").select(
        "rule_id", "char", normalized_prefix(F.col("prefix")).alias("prefix")).alias("r")
    same = F.col("r.char").eqNullSafe(F.col("h.char")) & (F.col("r.prefix") == F.col("h.prefix"))
    counts = rules.join(hits.alias("h"), same, "left").select(
        "rule_id", "r.char", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("matched", "correct")])
    return counts.withColumn("precision", F.when(F.col("matched") > 0, F.col("correct") / F.col("matched")))


def unmatched_sequences(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent direction sequences that no rule matches."""
    seqs = R.sequences_of(R.analyze(R.valid_strokes(spark, data_dir)))
    misses = rule_matches(seqs, R.rules_table(spark, data_dir)).where(F.col("char").isNull())
    groups = (misses.groupBy(F.array_join("dirs", ",").alias("dirs"))
              .agg(F.count(F.lit(1)).alias("strokes")))
    top = groups.orderBy(F.col("strokes").desc(), F.col("dirs")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("strokes").desc(), F.col("dirs")))
                      .alias("rank"), "dirs", "strokes")


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                  salt_buckets: int = 16) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, skew-safe.

    Rows are first ranked within (group, salt) slices, so one huge group is
    spread over many tasks; only the k best of each slice meet in the final
    per-group ranking.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets)))
    first = salted.withColumn("_r", F.row_number().over(
        Window.partitionBy(group, "_salt").orderBy(*order))).where(F.col("_r") <= k)
    ranked = first.withColumn("rank", F.row_number().over(
        Window.partitionBy(group).orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).drop("_salt", "_r")


def top_sequences_per_label(spark: SparkSession, data_dir: str, k: int = 5,
                            length: int = 6) -> DataFrame:
    """Each label's most frequent opening direction sequences."""
    seqs = R.sequences_of(R.analyze(R.valid_strokes(spark, data_dir)))
    lab = stroke_labels_distinct(spark, data_dir)
    groups = (lab.join(seqs, KEY)
              .groupBy("label", F.array_join(F.slice("dirs", 1, length), ",").alias("dirs"))
              .agg(F.count(F.lit(1)).alias("strokes")))
    top = top_per_group(groups, "label", [F.col("strokes").desc(), F.col("dirs")], k)
    return top.select("label", "rank", "dirs", "strokes")


def resolved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed label per labelled stroke.

    The most frequent trimmed label; ties go to the label given most recently,
    then to the lowest by code point.
    """
    per = (labels(spark, data_dir).groupBy(KEY, "label")
           .agg(F.count(F.lit(1)).alias("_n"), F.max("labeled_at").alias("_last")))
    best = per.groupBy(KEY).agg(
        F.min(F.struct((-F.col("_n")).alias("n"), (-F.unix_micros("_last")).alias("t"),
                       F.col("label"))).alias("_b"),
        F.sum("_n").cast("int").alias("n_labels"),
        F.count(F.lit(1)).alias("_distinct"))
    return best.select(KEY, F.col("_b.label").alias("label"), "n_labels",
                       (F.col("_distinct") == 1).alias("agreed"))


def label_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator: shared strokes and how often another annotator disagreed."""
    lab = labels(spark, data_dir).dropDuplicates(["annotator", KEY])
    per_stroke = lab.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    per_label = lab.groupBy(KEY, "label").agg(F.count(F.lit(1)).alias("_k"))
    rows = lab.join(per_stroke, KEY).join(per_label, [KEY, "label"])
    agg = rows.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("shared"),
        F.count_if(F.col("_n") > F.col("_k")).alias("disagreed"))
    return agg.select("annotator", "shared", "disagreed",
                      (F.col("disagreed") / F.col("shared")).alias("rate"))


def corner_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of corner counts per labelled character (valid strokes)."""
    corners = R.corner_features(spark, data_dir).select(KEY, "n_corners")
    groups = (stroke_labels_distinct(spark, data_dir).join(corners, KEY)
              .groupBy("label", "n_corners").agg(F.count(F.lit(1)).alias("strokes")))
    total = F.sum("strokes").over(Window.partitionBy("label"))
    return groups.select("label", "n_corners", "strokes", (F.col("strokes") / total).alias("share"))


def corner_cells_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which grid cells each labelled character has its corners.

    ``share`` is the part of the label's valid strokes with a corner in the cell: what a
    rule's ``corner_cell`` bound on that cell would let through.
    """
    corners = R.corner_features(spark, data_dir).select(KEY, "corner_cells")
    # One more entry per stroke, for cell -1, counts the label's strokes.
    cells = F.concat(F.array(F.lit(-1)), F.array_distinct("corner_cells"))
    groups = (stroke_labels_distinct(spark, data_dir).join(corners, KEY)
              .select("label", "corner_cells", F.explode(cells).alias("cell"))
              .groupBy("label", "cell")
              .agg(F.sum(F.size(F.filter("corner_cells", lambda c: c == F.col("cell")))).alias("corners"),
                   F.count(F.lit(1)).alias("strokes")))
    total = F.max(F.when(F.col("cell") == -1, F.col("strokes"))).over(Window.partitionBy("label"))
    return groups.withColumn("share", F.col("strokes") / total).where(F.col("cell") >= 0)


def classify_vs_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often feature-based classification beats the sole-candidate rule."""
    feats = materialize(R.features(spark, data_dir))
    cands = R.candidate_strings(feats.select(KEY), match_prefix(feats, R.rules_table(spark, data_dir)))
    ev = evaluate_with(labels(spark, data_dir).select(KEY, "annotator", "label"), cands)
    chosen = classify(feats, read_table(spark, data_dir, "char_rules")).select(KEY, F.col("char").alias("_char"))
    both = ev.join(chosen, KEY, "left")
    cls_ok = F.coalesce(F.col("_char") == F.col("expected"), F.lit(False))
    return both.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("passed")).alias("sole_correct"),
        F.count_if(cls_ok).alias("classified_correct"),
        F.count_if(~F.col("passed") & ~cls_ok).alias("both_wrong"))


# ------------------------------------------------------------ parameter search

ALPHA_GRID = ("0.5", "0.6", "0.7", "0.8", "0.9")
TAU_GRID = (1, 2, 3, 4, 6)


def alpha_type(alphas) -> str:
    """The decimal type that holds every alpha in full; one decimal at least."""
    digits = max(1, *(-Decimal(a).as_tuple().exponent for a in alphas))
    return f"decimal({digits + 1},{digits})"


def parameter_sweep(spark: SparkSession, data_dir: str,
                    alphas=ALPHA_GRID, taus=TAU_GRID) -> DataFrame:
    """Accuracy for every (alpha, tau) pair of the grid, in one job.

    Each packed stroke is expanded into one row per parameter pair by a
    generator (no join), and the scan kernel reads alpha and tau from the row,
    so the points are scanned and shuffled once for the whole grid.
    """
    grid = F.array(*[F.struct(F.lit(Decimal(a)).cast(alpha_type(alphas)).alias("alpha"),
                              F.lit(t).cast("int").alias("tau"))
                     for a in alphas for t in taus])
    checked = checked_points(spark, data_dir)
    packed = checked.where(F.col("valid")).select(KEY, "pts")
    expanded = packed.select(KEY, "pts", F.explode(grid).alias("_g")).select(
        KEY, "pts", "_g.alpha", "_g.tau")
    kept = thin_with_arrow(expanded, alpha_col="alpha", tau_col="tau")
    seqs = keep_rows(D.with_directions(kept).select(KEY, "alpha", "tau", "dirs"),
                     F.size("dirs") > 0)
    cands = match_prefix(seqs.select(F.struct(KEY, "alpha", "tau").alias("_k"), "dirs"),
                         R.rules_table(spark, data_dir), key="_k")
    per = cands.groupBy("_k").agg(F.array_join(F.array_sort(F.collect_set("char")), ",").alias("actual"))
    lab = labels(spark, data_dir).select(KEY, "label")
    pairs = spark.createDataFrame([(Decimal(a), t) for a in alphas for t in taus],
                                  f"alpha {alpha_type(alphas)}, tau int")
    evaluated = (lab.select(KEY, "label", F.explode(grid).alias("_g"))
                 .select(F.struct(KEY, F.col("_g.alpha").alias("alpha"), F.col("_g.tau").alias("tau"))
                         .alias("_k"), "label", "_g.alpha", "_g.tau")
                 .join(per, "_k", "left")
                 .select("alpha", "tau", (F.coalesce("actual", F.lit("")) == F.col("label")).alias("ok")))
    agg = evaluated.groupBy("alpha", "tau").agg(F.count_if("ok").alias("passed"),
                                                F.count(F.lit(1)).alias("total"))
    full = pairs.join(agg, ["alpha", "tau"], "left").select(
        "alpha", "tau", F.coalesce("passed", F.lit(0)).cast("long").alias("passed"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"))
    return full.select("alpha", "tau", "passed", "total",
                       F.when(F.col("total") > 0, F.col("passed") / F.col("total")).alias("accuracy"))


def tune_parameters(spark: SparkSession, data_dir: str, alphas=ALPHA_GRID,
                    taus=TAU_GRID, start=("0.8", 2)) -> DataFrame:
    """Greedy search over the sweep grid from the defaults.

    The sweep (one row per grid pair) is computed by Spark; the walk over at
    most ``len(alphas) * len(taus)`` summary rows is then done on the driver.
    """
    sweep = {(r["alpha"], r["tau"]): r for r in parameter_sweep(spark, data_dir, alphas, taus).collect()}
    a_list, t_list = [Decimal(a) for a in alphas], list(taus)

    def acc(pair):
        v = sweep[pair]["accuracy"]
        return -1.0 if v is None else v

    cur = (Decimal(start[0]), start[1])
    path = [cur]
    while True:
        ai, ti = a_list.index(cur[0]), t_list.index(cur[1])
        neigh = [(a_list[i], cur[1]) for i in (ai - 1, ai + 1) if 0 <= i < len(a_list)]
        neigh += [(cur[0], t_list[i]) for i in (ti - 1, ti + 1) if 0 <= i < len(t_list)]
        best = sorted(neigh, key=lambda p: (-acc(p), p[0], p[1]))[0]
        if acc(best) > acc(cur):
            cur = best
            path.append(cur)
        else:
            break
    rows = [(i, p[0], p[1], sweep[p]["passed"], sweep[p]["total"], sweep[p]["accuracy"])
            for i, p in enumerate(path)]
    return spark.createDataFrame(
        rows, f"step int, alpha {alpha_type(alphas)}, tau int, passed bigint, total bigint, accuracy double")


# ------------------------------------------------------------ learning from labels

def approx_distinct_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct direction sequences per resolved label."""
    seqs = R.sequences_of(R.analyze(R.valid_strokes(spark, data_dir)))
    joined = resolved_labels(spark, data_dir).select(KEY, "label").join(seqs, KEY)
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("strokes"),
        F.approx_count_distinct(F.array_join("dirs", ","), 0.02).cast("double").alias("est_sequences"))


def sample_strokes_per_label(spark: SparkSession, data_dir: str, m: int = 50,
                             seed: int = 7) -> DataFrame:
    """min(m, n) distinct valid strokes per resolved label, uniformly, reproducibly.

    Each stroke gets a seeded hash as its random key; the m smallest keys per
    label are taken with the skew-safe two-level ranking.
    """
    valid = R.valid_strokes(spark, data_dir).select(KEY)
    lab = resolved_labels(spark, data_dir).select(KEY, "label").join(valid, KEY)
    keyed = lab.withColumn("_h", F.xxhash64(F.col(KEY), F.lit(seed)))
    top = top_per_group(keyed, "label", [F.col("_h"), F.col(KEY)], m)
    return top.select(KEY, "label")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid strokes with a resolved label and a direction sequence."""
    seqs = R.sequences_of(R.analyze(R.valid_strokes(spark, data_dir)))
    return resolved_labels(spark, data_dir).select(KEY, "label").join(seqs, KEY)


def induce_from(train: DataFrame, max_len: int = 6) -> DataFrame:
    """One learned rule per label from ``(stroke_id, label, dirs)`` rows."""
    lengths = train.select(KEY, "label", F.explode_outer(F.sequence(
        F.lit(1), F.least(F.size("dirs"), F.lit(max_len)))).alias("_len"), "dirs")
    prefixes = lengths.where(F.col("_len").isNotNull()).select(
        KEY, "label", F.slice("dirs", 1, F.col("_len")).alias("prefix"))
    label_n = train.groupBy("label").agg(F.count(F.lit(1)).alias("strokes"))
    total = train.select(F.count(F.lit(1))).scalar()
    per = prefixes.groupBy("label", "prefix").agg(F.count(F.lit(1)).alias("_k"))
    overall = prefixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("_any"))
    scored = (per.join(label_n, "label").join(overall, "prefix")
              .withColumn("_all", total)
              .withColumn("support", F.col("_k") / F.col("strokes"))
              .where(F.col("support") >= 0.5))
    best = scored.groupBy("label").agg(F.min(F.struct(
        (-F.size("prefix")).alias("l"), (-F.col("support")).alias("s"),
        F.array_join("prefix", ",").alias("j"), F.col("prefix"), F.col("support"),
        F.col("_any"), F.col("_k"), F.col("strokes"), F.col("_all"))).alias("_b"))
    others = F.col("_b._all") - F.col("_b.strokes")
    return best.select(
        "label", F.col("_b.prefix").alias("prefix"), F.col("_b.support").alias("support"),
        F.when(others > 0, (F.col("_b._any") - F.col("_b._k")) / others).alias("confusion"),
        F.col("_b.strokes").alias("strokes"))


def induce_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest prefix that at least half of each label's strokes share."""
    return induce_from(materialize(training_sequences(spark, data_dir)))


RANGE_FEATURES = {"dirs": "n_dirs", "corners": "n_corners", "aspect": "aspect", "end_col": "_end_col", "end_row": "_end_row"}


def value_ranks(values: DataFrame, group: list[str]) -> DataFrame:
    """Each distinct ``value`` of a group, with how many of the group's values are at most that, and how many it has.

    Values are counted first.  The running count is taken within buckets of close values,
    so that a group with any number of values is spread over many tasks.
    """
    close = F.when(F.col("value") > 0, F.floor(F.log2("value") * 64)).otherwise(F.lit(-(1 << 20)))
    counts = values.where("value is not null").groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("bucket", close)
    totals = counts.groupBy(*group).agg(F.sum("n").alias("total"))
    return chunked_running(counts, group, "bucket", [F.col("value")], [Running("at_most", F.col("n"), "sum", inclusive=True)]) \
        .join(totals, group)


def ranges_from(feats: DataFrame, min_strokes: int = 5) -> DataFrame:
    """5th/95th nearest-rank percentiles of the rule features, per label."""
    f = feats.withColumn("_end_col", F.floor(F.col("end_cell") / 4)).withColumn("_end_row", F.col("end_cell") % 4)
    values = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(col).cast("double").alias("value"))
                       for name, col in RANGE_FEATURES.items()])
    ranks = value_ranks(f.select("label", F.inline(values)), ["label", "feature"])

    def percentile(name: str, percent: int) -> Column:
        reached = (F.col("feature") == name) & (F.col("at_most") * 100 >= F.col("total") * percent)
        return F.min(F.when(reached, F.col("value"))).cast("double" if name == "aspect" else "int")

    bounds = ranks.groupBy("label").agg(*[percentile(name, p).alias(f"{side}_{name}") for name in RANGE_FEATURES
                                          for side, p in (("min", 5), ("max", 95))])
    strokes = f.groupBy("label").agg(F.count(F.lit(1)).alias("strokes")).where(F.col("strokes") >= min_strokes)
    return strokes.join(bounds, "label", "left").select(
        "label", "strokes", *[f"{side}_{name}" for name in RANGE_FEATURES for side in ("min", "max")])


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = feature_table(R.analyze(R.valid_strokes(spark, data_dir)))
    return resolved_labels(spark, data_dir).select(KEY, "label").join(feats, KEY)


def learn_char_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label feature ranges usable as classification bounds."""
    return ranges_from(materialize(labelled_features(spark, data_dir)))


def holdout_classify(spark: SparkSession, data_dir: str,
                     split: str = SPLIT) -> DataFrame:
    """Learn rules and ranges on earlier strokes, classify later ones."""
    feats = labelled_features(spark, data_dir)
    when = read_table(spark, data_dir, "strokes").select(KEY, "captured_at")
    cut = F.to_timestamp(F.lit(split))
    dated = materialize(feats.join(when, KEY).where(F.col("captured_at").isNotNull()))
    train = dated.where(F.col("captured_at") < cut)
    test = dated.where(F.col("captured_at") >= cut)
    learned = induce_from(keep_rows(train.select(KEY, "label", "dirs"), F.size("dirs") > 0))
    bounds = ranges_from(train)
    rules = learned.join(bounds, "label").select(
        F.col("label").alias("char"), "prefix", F.xxhash64("label").alias("rule_id"),
        "min_dirs", "max_dirs", "min_end_col", "max_end_col", "min_end_row", "max_end_row",
        "min_corners", "max_corners", "min_aspect", "max_aspect",
        F.lit(None).cast("int").alias("corner_cell"))
    chosen = classify(test, rules)
    scored = test.select(KEY, "label").join(chosen, KEY, "left")
    counts = scored.agg(F.count(F.lit(1)).alias("test_strokes"),
                        F.count_if(F.coalesce(F.col("char") == F.col("label"), F.lit(False))).alias("correct"))
    n_train = train.select(F.count(F.lit(1))).scalar()
    return counts.select(
        n_train.alias("train_strokes"), "test_strokes", "correct",
        F.when(F.col("test_strokes") > 0, F.col("correct") / F.col("test_strokes")).alias("accuracy"))
