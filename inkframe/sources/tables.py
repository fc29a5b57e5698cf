"""Readers for the stored tables, always with an explicit schema.

Reading with a declared schema means a drifted file fails loudly instead of
silently changing column types, and lets Spark prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

PEN_EVENTS = StructType([
    StructField("device_id", LongType()),
    StructField("seq", LongType()),
    StructField("ts", TimestampType()),
    StructField("kind", StringType()),
    StructField("x", DoubleType()),
    StructField("y", DoubleType()),
    StructField("pointer", StringType()),
    StructField("received_at", TimestampType()),
])

DEVICES = StructType([
    StructField("device_id", LongType()),
    StructField("client_width", IntegerType()),
    StructField("platform", StringType()),
    StructField("first_seen", TimestampType()),
])

STROKES = StructType([
    StructField("stroke_id", LongType()),
    StructField("device_id", LongType()),
    StructField("captured_at", TimestampType()),
    StructField("source", StringType()),
])

STROKE_POINTS = StructType([
    StructField("stroke_id", LongType()),
    StructField("pos", IntegerType()),
    StructField("x", DoubleType()),
    StructField("y", DoubleType()),
])

STROKE_LABELS = StructType([
    StructField("stroke_id", LongType()),
    StructField("label", StringType()),
    StructField("annotator", StringType()),
    StructField("labeled_at", TimestampType()),
])

STROKE_FILES = StructType([
    StructField("path", StringType()),
    StructField("body", StringType()),
    StructField("uploaded_at", TimestampType()),
])

CHAR_RULES = StructType([
    StructField("rule_id", LongType()),
    StructField("char", StringType()),
    StructField("prefix", ArrayType(StringType())),
    StructField("min_dirs", IntegerType()),
    StructField("max_dirs", IntegerType()),
    StructField("min_end_col", IntegerType()),
    StructField("max_end_col", IntegerType()),
    StructField("min_end_row", IntegerType()),
    StructField("max_end_row", IntegerType()),
    StructField("min_corners", IntegerType()),
    StructField("max_corners", IntegerType()),
    StructField("min_aspect", DoubleType()),
    StructField("max_aspect", DoubleType()),
    StructField("corner_cell", IntegerType()),
])

SCHEMAS = {
    "pen_events": PEN_EVENTS,
    "devices": DEVICES,
    "strokes": STROKES,
    "stroke_points": STROKE_POINTS,
    "stroke_labels": STROKE_LABELS,
    "stroke_files": STROKE_FILES,
    "char_rules": CHAR_RULES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)
