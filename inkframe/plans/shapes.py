"""Reports on how labelled strokes look: labels that their ink contradicts, and the styles of each character."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkframe.operators.features import classify
from inkframe.operators.shapes import POINTS, find_styles, nearest_strokes, nearest_styles, with_shapes
from inkframe.plans import recognition as R
from inkframe.plans.evaluation import resolved_labels
from inkframe.session import store
from inkframe.sources.tables import read_table

KEY = "stroke_id"


def labelled_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(stroke_id, label, shape)`` of every valid stroke that has a label and a shape."""
    labels = resolved_labels(spark, data_dir).select(KEY, "label")
    return store(with_shapes(R.valid_strokes(spark, data_dir)).join(labels, KEY).select(KEY, "label", "shape"), "labelled-shapes")


def audit_labels(spark: SparkSession, data_dir: str, neighbours: int = 10, agreeing: int = 6) -> DataFrame:
    """Strokes that are probably mislabelled: of the strokes most like each, ``agreeing`` share another label."""
    nearest = nearest_strokes(shapes := labelled_shapes(spark, data_dir), neighbours)
    votes = nearest.groupBy(KEY, "other_label").agg(F.count(F.lit(1)).cast("int").alias("votes")).where(F.col("votes") >= agreeing)
    return shapes.select(KEY, "label").join(votes, KEY).where("label <> other_label").select(
        KEY, "label", F.col("other_label").alias("suggested"), "votes")


def writing_styles(spark: SparkSession, data_dir: str, styles: int = 3) -> DataFrame:
    """The ways in which people draw each character, and how many strokes of each the rules read as that character.

    ``shape`` is the style's mean, ``example`` the stroke nearest to it.  Styles are numbered from
    the most frequent one on.
    """
    shapes = labelled_shapes(spark, data_dir)
    centres = find_styles(shapes, styles)
    read = classify(R.features(spark, data_dir), read_table(spark, data_dir, "char_rules")).select(KEY, "char")

    def assign(batches):
        for batch in batches:
            style, away = nearest_styles(batch)
            yield batch.drop_columns(["shape", "centres"]).append_column("nearest", style).append_column("away", away)

    placed = shapes.join(centres, "label").select(KEY, "label", "shape", "centres") \
        .mapInArrow(assign, "stroke_id bigint, label string, nearest bigint, away double").join(read, KEY, "left")
    groups = placed.groupBy("label", "nearest").agg(
        F.count(F.lit(1)).alias("strokes"), F.count_if(F.col("char") == F.col("label")).alias("read"),
        F.min(F.struct("away", KEY))[KEY].alias("example"))
    centre = F.get("centres", F.col("nearest").cast("int"))
    shape = F.transform(F.sequence(F.lit(0), F.lit(POINTS - 1)), lambda i: F.struct(
        F.get(centre, 2 * i).alias("x"), F.get(centre, 2 * i + 1).alias("y")))
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.desc("strokes"), "nearest"))
    return groups.join(centres, "label").select("label", place.alias("style"), shape.alias("shape"), "strokes", "read", "example")
