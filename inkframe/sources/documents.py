"""Stroke documents: JSON arrays of ``{"x": .., "y": ..}`` in drawing order.

Documents come either from a table of ``(path, body)`` rows or from a folder
of ``.json`` files.  Bodies are read with explicit types (never inferred), so
one malformed file costs one null row, not a failed job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.functions.geometry import COORD_TYPE, label_from_path

# Quarantine reasons for documents, in the order they are tested.
DOCUMENT_REASONS = ("unreadable", "empty", "null_coordinate", "out_of_range")


def file_path() -> Column:
    """Path of the file a row was read from, with spaces and the like as they are on disk."""
    encoded = F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B")
    return F.url_decode(encoded)


def path_below(folder: str) -> Column:
    """Path of the file a row was read from, relative to ``folder``."""
    plain = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    at = F.instr(file_path(), plain)
    return F.when(at > 0, F.substr(file_path(), at + F.lit(len(plain)))).otherwise(file_path())


def read_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, body)``: one row per file below ``folder`` (recursively)."""
    return (spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.json").text(folder, wholetext=True)
            .select(file_path().alias("path"), F.col("value").alias("body")))


def _elements(body: Column) -> Column:
    """The elements of a JSON array, or null when the body is anything else.

    The parser stops after the first complete value.  Inside an object with a
    field after it, text that follows the array is a syntax error or shows up
    as a missing or additional field.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')))
    complete = (F.size(whole.cast("map<string,variant>")) == 2) \
        & F.try_variant_get(whole, "$.end", "int").isNotNull()
    return F.when(complete, F.try_variant_get(whole, "$.body", "array<variant>"))


def _coordinates(element: Column) -> Column:
    """Struct of x and y as decimal(8,4), and whether each was a number at all."""
    fields = []
    for name in ("x", "y"):
        kind = F.schema_of_variant(F.try_variant_get(element, f"$.{name}", "variant"))
        number = F.coalesce(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.lit(False))
        fields += [F.when(number, F.try_variant_get(element, f"$.{name}", COORD_TYPE)).alias(name),
                   number.alias(f"{name}_number")]
    return F.struct(*fields, F.schema_of_variant(element).startswith("OBJECT").alias("object"))


def _parsed(docs: DataFrame) -> DataFrame:
    return docs.select("path", F.transform(_elements(F.col("body")), _coordinates).alias("_p"))


def parse_documents(docs: DataFrame) -> DataFrame:
    """``(path, points)``: each body parsed as a decimal(8,4) point array.

    A body that is not a complete JSON array gives null points; a missing,
    null, non-numeric or too large value gives a null field in its element.
    """
    return _parsed(docs).select("path", F.transform(
        "_p", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))).alias("points"))


def check_documents(docs: DataFrame) -> DataFrame:
    """``(path, label, reason, pts)`` for each document.

    ``reason`` is the first of unreadable (not a complete JSON array of
    objects, or an object that repeats a field), empty, null_coordinate (x or
    y missing, null or not a number), out_of_range (magnitude of 10,000 or
    more once rounded to four decimals); null when the document is valid.
    ``pts`` holds the numbered points ``struct(pos, x, y)`` as decimal(8,4).
    """
    p = F.col("_p")
    reason = (
        F.when(p.isNull() | F.exists(p, lambda e: ~e["object"]), F.lit("unreadable"))
        .when(F.size(p) == 0, F.lit("empty"))
        .when(F.exists(p, lambda e: ~e["x_number"] | ~e["y_number"]), F.lit("null_coordinate"))
        .when(F.exists(p, lambda e: e["x"].isNull() | e["y"].isNull()), F.lit("out_of_range")))
    pts = F.transform(p, lambda e, i: F.struct(
        (i + 1).cast("int").alias("pos"), e["x"].alias("x"), e["y"].alias("y")))
    return _parsed(docs).select("path", label_from_path(F.col("path")).alias("label"),
                                reason.alias("reason"), pts.alias("pts"))
