"""A character classifier learned from labelled strokes, beside the hand-written rules.

A stroke's shape is its smoothed and thinned path read off at equal steps, moved and scaled
into a unit square, with the sides of its box.  Thinning leaves points at nearly equal
distances, so equal steps through them follow the ink at an even pace.  A random forest
learns the label of a shape; Spark trains it without gathering the strokes anywhere.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.operators.features import classify, feature_table
from inkframe.plans import recognition as R
from inkframe.plans.evaluation import SPLIT, resolved_labels
from inkframe.session import scratch_path, store
from inkframe.sources.tables import read_table

STEPS = 16


def with_shape(analyzed: DataFrame) -> DataFrame:
    """Add ``shape``, the feature vector of each stroke's ``kept`` points."""
    xs, ys = F.transform("kept", lambda p: p["x"].cast("double")), F.transform("kept", lambda p: p["y"].cast("double"))
    boxed = analyzed.withColumn("_xs", xs).withColumn("_ys", ys).withColumn(
        "_side", F.greatest(F.array_max("_xs") - F.array_min("_xs"), F.array_max("_ys") - F.array_min("_ys"), F.lit(1.0)))

    def path(axis: str) -> list[Column]:
        start = F.array_min(axis)
        at = [F.floor((F.size(axis) - 1) * k / F.lit(STEPS - 1)).cast("int") for k in range(STEPS)]
        return [(F.get(axis, i) - start) / F.col("_side") for i in at] + [(F.array_max(axis) - start) / F.col("_side")]

    return boxed.withColumn("shape", array_to_vector(F.array(*path("_xs"), *path("_ys")))).drop("_xs", "_ys", "_side")


def train(strokes: DataFrame, trees: int = 40, depth: int = 12) -> PipelineModel | None:
    """Learn from strokes with ``shape`` and ``label``; None when there are none."""
    if strokes.isEmpty():
        return None
    names = StringIndexer(inputCol="label", outputCol="_label").fit(strokes)
    forest = RandomForestClassifier(featuresCol="shape", labelCol="_label", predictionCol="_predicted", rawPredictionCol="_votes",
                                    probabilityCol="_shares", numTrees=trees, maxDepth=depth, seed=1)
    return PipelineModel([forest.fit(names.transform(strokes)),
                          IndexToString(inputCol="_predicted", outputCol="predicted", labels=names.labels)])


def predict(strokes: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted``, the learned label that fits each ``shape`` best; null without a model."""
    if model is None:
        return strokes.withColumn("predicted", F.lit(None).cast("string"))
    return model.transform(strokes).drop("_votes", "_shares", "_predicted")


def train_char_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None, split: str = SPLIT) -> DataFrame:
    """Learn from strokes captured before ``split`` and read the later ones, as the rules do too.

    Returns one row per later stroke: its label, what the classifier and what the rules say.
    Below ``out_dir``, ``model`` holds the classifier (a ``PipelineModel``), ``predictions`` these
    rows, and ``accuracy`` the share of them that the classifier and the rules get right.
    """
    out = out_dir or scratch_path(spark, "char-classifier")
    when = read_table(spark, data_dir, "strokes").where("captured_at is not null").select(
        R.KEY, (F.col("captured_at") < F.to_timestamp(F.lit(split))).alias("early"))
    strokes = store(R.analyze(R.valid_strokes(spark, data_dir)).join(resolved_labels(spark, data_dir).select(R.KEY, "label"), R.KEY)
                    .join(when, R.KEY), "dated-strokes")
    model = train(with_shape(strokes.where("early")))
    if model:
        model.write().overwrite().save(f"{out}/model")
    later = strokes.where("not early")
    rules = classify(feature_table(later), read_table(spark, data_dir, "char_rules")).select(R.KEY, F.col("char").alias("rule_char"))
    predict(with_shape(later), model).join(rules, R.KEY, "left").select(R.KEY, "label", "predicted", "rule_char") \
        .write.mode("overwrite").parquet(f"{out}/predictions")
    result = spark.read.schema("stroke_id bigint, label string, predicted string, rule_char string").parquet(f"{out}/predictions")
    right = [F.try_divide(F.count_if(F.col(name) == F.col("label")), F.count(F.lit(1))).alias(who)
             for who, name in (("classifier", "predicted"), ("rules", "rule_char"))]
    result.agg(F.count(F.lit(1)).alias("strokes"), *right).write.mode("overwrite").json(f"{out}/accuracy")
    return result
