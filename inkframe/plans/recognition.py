"""Recognition jobs over the stored point table.

Each job reads the tables it needs from a data folder and returns a lazy
DataFrame.  The shared shape is: scan ``stroke_points`` (only the four
columns), shuffle once by ``stroke_id`` to validate and pack each stroke, then
run the smoothing/thinning fold and the array features as narrow projections
on the packed rows.  Rules are tiny and joined by the planner's size check.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.functions.geometry import register_sql
from inkframe.operators import directions as D
from inkframe.operators.features import (classify, corner_columns, endpoint_columns,
                                         feature_table, grid_cells, with_box)
from inkframe.operators.points import (center_strokes as center_packed, check_strokes,
                                       pack_valid, unnest, unpack, validation_report)
from inkframe.operators.rules import match_prefix, normalize_rules, rule_conflicts as conflicts
from inkframe.operators.scans import (DEFAULT_ALPHA, DEFAULT_TAU, smoothed_array, thin_with_arrow,
                                     thinned_array)
from inkframe.sources.tables import read_table

KEY = "stroke_id"


# ---------------------------------------------------------------- building blocks

def valid_strokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed valid strokes ``(stroke_id, pts)`` of the stored point table."""
    return pack_valid(read_table(spark, data_dir, "stroke_points").select(KEY, "pos", "x", "y"))


def rules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalized ``char_rules`` table ``(char, prefix)``."""
    return normalize_rules(read_table(spark, data_dir, "char_rules"))


def analyze(packed: DataFrame, alpha=DEFAULT_ALPHA, tau=DEFAULT_TAU,
            metric: str = "euclid", method: str = "arrow") -> DataFrame:
    """Add ``kept``: the smoothed and thinned points of each packed stroke.

    ``method="arrow"`` runs the fold as an Arrow-batch kernel (linear, a few
    microseconds per point); ``method="jvm"`` runs it as a blocked
    ``aggregate`` expression.  Both give identical rows.
    """
    if method == "arrow":
        return thin_with_arrow(packed, alpha, tau, metric)
    return packed.withColumn("kept", thinned_array(F.col("pts"), alpha, tau, metric))


def sequences_of(analyzed: DataFrame, key: str = KEY) -> DataFrame:
    return D.direction_sequences(analyzed, key)


def candidates(packed: DataFrame, rules: DataFrame, alpha=DEFAULT_ALPHA,
               tau=DEFAULT_TAU, key: str = KEY) -> DataFrame:
    """``(key, char)``: every candidate character of each packed valid stroke."""
    return match_prefix(sequences_of(analyze(packed, alpha, tau), key), rules, key)


def candidate_strings(all_keys: DataFrame, cands: DataFrame, key: str = KEY) -> DataFrame:
    """``(key, actual, n_candidates)`` for every key, '' when there is none."""
    per = cands.groupBy(key).agg(F.array_sort(F.collect_set("char")).alias("_c"))
    return (all_keys.join(per, key, "left")
            .select(key,
                    F.coalesce(F.array_join("_c", ","), F.lit("")).alias("actual"),
                    F.coalesce(F.size("_c"), F.lit(0)).cast("int").alias("n_candidates")))


# ---------------------------------------------------------------- jobs

def recognize_points(spark: SparkSession, data_dir: str, alpha=DEFAULT_ALPHA,
                     tau=DEFAULT_TAU) -> DataFrame:
    """Every candidate character of each stored stroke under ``char_rules``."""
    return candidates(valid_strokes(spark, data_dir), rules_table(spark, data_dir), alpha, tau)


def validate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per stored stroke: ``(stroke_id, n_points, valid, reason)``."""
    return validation_report(read_table(spark, data_dir, "stroke_points").select(KEY, "pos", "x", "y"))


def smooth_points(spark: SparkSession, data_dir: str, alpha=DEFAULT_ALPHA,
                  method: str = "arrow") -> DataFrame:
    """Smoothed coordinates of every valid point, rounded at every step."""
    packed = valid_strokes(spark, data_dir)
    if method == "arrow":
        smoothed = thin_with_arrow(packed, alpha, col="pts", out="smoothed", smooth_only=True)
        return unpack(smoothed.select(KEY, "smoothed"), col="smoothed")
    return unpack(packed.select(KEY, smoothed_array(F.col("pts"), alpha).alias("pts")))


def thin_points(spark: SparkSession, data_dir: str, alpha=DEFAULT_ALPHA,
                tau=DEFAULT_TAU, metric: str = "euclid") -> DataFrame:
    """The kept points of each smoothed stroke, with their original positions."""
    return unpack(analyze(valid_strokes(spark, data_dir), alpha, tau, metric)
                  .select(KEY, "kept"), col="kept")


def thin_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinning with the square test (either axis moved by at least tau)."""
    return thin_points(spark, data_dir, metric="square")


def cardinal_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.cardinal_direction_rows(analyze(valid_strokes(spark, data_dir)))


def direction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.direction_change_rows(analyze(valid_strokes(spark, data_dir)))


def direction_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences_of(analyze(valid_strokes(spark, data_dir)))


def match_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction sequences matched against the normalized ``char_rules``."""
    return recognize_points(spark, data_dir)


def direction_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalized ``char_rules``: one row per distinct (char, prefix)."""
    return rules_table(spark, data_dir)


def sector_directions(spark: SparkSession, data_dir: str, mode: str = "round") -> DataFrame:
    return D.sector_rows(analyze(valid_strokes(spark, data_dir)), mode)


def sector_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    return sector_directions(spark, data_dir, mode="floor")


def find_corners(spark: SparkSession, data_dir: str, mode: str = "round") -> DataFrame:
    return D.corner_rows(analyze(valid_strokes(spark, data_dir)), mode)


def sector_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.sector_histogram(analyze(valid_strokes(spark, data_dir)))


def grid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell 0..15 of every valid point in its stroke's 4x4 grid."""
    return grid_cells(with_box(valid_strokes(spark, data_dir)))


def sql_grid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same cells through the SQL-registered ``grid_cell`` function."""
    register_sql(spark)
    view = f"valid_points_boxed_{abs(hash(data_dir)) % 10**8}"
    boxed = with_box(valid_strokes(spark, data_dir))
    unnest(boxed, [KEY, "min_x", "min_y", "width", "height"], F.col("pts")) \
        .createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT stroke_id, pos,
               grid_cell(x, y, min_x, min_y, width, height) AS cell
        FROM {view}""")


def center_strokes(spark: SparkSession, data_dir: str) -> DataFrame:
    return center_packed(valid_strokes(spark, data_dir))


def stroke_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_box(valid_strokes(spark, data_dir)).select(
        KEY, "min_x", "min_y", "width", "height", "aspect")


def endpoint_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = endpoint_columns()
    return with_box(valid_strokes(spark, data_dir)).select(
        KEY, *[c.alias(n) for n, c in cols.items()])


def corner_features(spark: SparkSession, data_dir: str) -> DataFrame:
    analyzed = D.with_sectors(with_box(analyze(valid_strokes(spark, data_dir))))
    return analyzed.select(KEY, *[c.alias(n) for n, c in corner_columns().items()])


def stage_counts(spark: SparkSession, data_dir: str, alpha=DEFAULT_ALPHA,
                 tau=DEFAULT_TAU) -> DataFrame:
    """Points left after each stage: raw, smoothed, thinned, direction changes."""
    analyzed = D.with_directions(analyze(valid_strokes(spark, data_dir), alpha, tau))
    n_changes = F.size("_changes")
    return analyzed.select(
        KEY, F.size("pts").cast("long").alias("n_raw"),
        F.size("pts").cast("long").alias("n_smoothed"),
        F.size("kept").cast("long").alias("n_thinned"),
        n_changes.cast("long").alias("n_changes"))


def features(spark: SparkSession, data_dir: str, alpha=DEFAULT_ALPHA,
             tau=DEFAULT_TAU) -> DataFrame:
    """Full feature rows (with array ``dirs``) of the valid stored strokes."""
    return feature_table(analyze(valid_strokes(spark, data_dir), alpha, tau))


def stroke_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per valid stroke, ``dirs`` joined with ','."""
    return features(spark, data_dir).select(
        KEY, "n_raw", "n_thinned", "width", "height", "aspect", "start_cell", "end_cell",
        "n_corners", "n_dirs", F.array_join("dirs", ",").alias("dirs"))


def classify_strokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One character per valid stroke, chosen by prefix and feature ranges."""
    return classify(features(spark, data_dir), read_table(spark, data_dir, "char_rules"))


def candidate_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted, comma-joined candidates of every stored stroke, valid or not."""
    checked = check_strokes(read_table(spark, data_dir, "stroke_points").select(KEY, "pos", "x", "y"))
    packed = checked.where(F.col("valid")).select(KEY, "pts")
    cands = candidates(packed, rules_table(spark, data_dir))
    return candidate_strings(checked.select(KEY), cands)


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicts(read_table(spark, data_dir, "char_rules"))
