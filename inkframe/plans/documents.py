"""Jobs over uploaded stroke documents and the stored point table's storage.

Document jobs treat each ``stroke_files`` row (or each file of a folder) as one
stroke whose key is its path.  Storage jobs write to an output folder passed
in by the caller, or to a fresh folder under the session's shared
``spark.checkpoint.dir`` when none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.functions.geometry import label_from_path as path_label
from inkframe.operators.points import check_strokes, number_points as explode_points
from inkframe.operators.rules import default_rules
from inkframe.operators.scans import DEFAULT_ALPHA, DEFAULT_TAU
from inkframe.plans import recognition as R
from inkframe.session import materialize, scratch_path
from inkframe.sources import sinks
from inkframe.sources.documents import check_documents, parse_documents
from inkframe.sources.tables import read_table

PATH = "path"


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stroke_files").select(PATH, "body")


def read_strokes_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One packed row per document: ``(path, points)`` parsed with an explicit schema."""
    return parse_documents(documents(spark, data_dir))


def number_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in long form ``(path, pos, x, y)``, pos 1..n in array order."""
    return explode_points(read_strokes_json(spark, data_dir), PATH, "points")


def label_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(spark, data_dir).select(PATH, path_label(F.col(PATH)).alias("label"))


def checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_documents(documents(spark, data_dir))


def ingest_documents(checked: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store valid documents as points and quarantine the rest.

    Writes ``<out_dir>/points`` (path, label, pos, x, y) and
    ``<out_dir>/quarantine`` (path, reason); returns both read back.
    """
    spark = checked.sparkSession
    valid = (checked.where(F.col("reason").isNull())
             .select(PATH, "label", F.explode("pts").alias("_p"))
             .select(PATH, "label", "_p.pos", "_p.x", "_p.y"))
    valid.write.mode("overwrite").parquet(f"{out_dir}/points")
    rejected = checked.where(F.col("reason").isNotNull()).select(PATH, "reason")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return (spark.read.schema(valid.schema).parquet(f"{out_dir}/points"),
            spark.read.schema(rejected.schema).parquet(f"{out_dir}/quarantine"))


def ingest_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load documents into a points table keyed by path, quarantining bad ones."""
    points, _ = ingest_documents(checked_documents(spark, data_dir), _out(spark, out_dir, "ingest-files"))
    return points


def document_candidates(checked: DataFrame, rules: DataFrame, alpha=DEFAULT_ALPHA,
                        tau=DEFAULT_TAU) -> DataFrame:
    """``(path, char)`` for every candidate of every valid document."""
    packed = checked.where(F.col("reason").isNull()).select(PATH, "pts")
    return R.candidates(packed, rules, alpha, tau, key=PATH)


def recognize_documents(spark: SparkSession, docs: DataFrame, out_dir: str,
                        alpha=DEFAULT_ALPHA, tau=DEFAULT_TAU) -> DataFrame:
    """Validate, store and recognize documents; candidates go to headerless CSV.

    Returns the ``(path, char)`` rows read back from the CSV output.
    """
    checked = materialize(check_documents(docs))
    ingest_documents(checked, out_dir)
    cands = document_candidates(checked, default_rules(spark), alpha, tau)
    return sinks.write_candidates_csv(cands, f"{out_dir}/candidates", key=PATH, key_type="string")


def recognize_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    alpha=DEFAULT_ALPHA, tau=DEFAULT_TAU) -> DataFrame:
    """Every candidate of each valid uploaded document, under the default rules."""
    return recognize_documents(spark, documents(spark, data_dir),
                               _out(spark, out_dir, "recognize-files"), alpha, tau)


def score_documents(checked: DataFrame, rules: DataFrame, alpha=DEFAULT_ALPHA,
                    tau=DEFAULT_TAU) -> DataFrame:
    """``(path, expected, actual, passed)`` for every document, rejected ones too."""
    cands = document_candidates(checked, rules, alpha, tau)
    per = cands.groupBy(PATH).agg(F.array_sort(F.collect_set("char")).alias("_c"))
    actual = F.coalesce(F.array_join("_c", ","), F.lit(""))
    return (checked.select(PATH, "label").join(per, PATH, "left")
            .select(PATH, F.col("label").alias("expected"), actual.alias("actual"),
                    (actual == F.col("label")).alias("passed")))


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label from the file name against the sorted candidate list, per document."""
    return score_documents(materialize(checked_documents(spark, data_dir)), default_rules(spark))


def score_summary(scored: DataFrame) -> DataFrame:
    """``(passed, failed, total, all_passed)`` of a scored corpus."""
    from inkframe.plans.evaluation import summarize
    return summarize(scored)


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejections by source and reason, with their share of that source."""
    strokes = (check_strokes(read_table(spark, data_dir, "stroke_points")
                             .select("stroke_id", "pos", "x", "y"))
               .select(F.lit("stroke_points").alias("source"), "reason"))
    docs = materialize(checked_documents(spark, data_dir).select("reason")).select(F.lit("stroke_files").alias("source"), "reason")
    both = strokes.unionByName(docs)
    per = both.groupBy("source").agg(F.count(F.lit(1)).alias("_all"))
    counts = both.where(F.col("reason").isNotNull()).groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.join(per.select("source", "_all"), "source").select(
        "source", "reason", "n", (F.col("n") / F.col("_all")).alias("share"))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accepted documents holding the same ink under different paths."""
    checked = materialize(checked_documents(spark, data_dir)).where(F.col("reason").isNull())
    ink = F.transform("pts", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))
    keyed = checked.select(PATH, "label", ink.alias("_ink"))
    groups = keyed.groupBy("_ink").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.array_sort(F.collect_list(PATH)).alias("paths"),
        F.array_sort(F.collect_set("label")).alias("labels")).where(F.col("n_files") >= 2)
    return groups.select(F.element_at("paths", 1).alias("first_path"), "n_files", "paths", "labels",
                         (F.size("labels") > 1).alias("conflicting"))


# ------------------------------------------------------------ stored point table

def ingest_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate ``stroke_points``, store valid strokes and quarantine the rest.

    Writes ``<out_dir>/points`` (replacing it) and ``<out_dir>/quarantine``
    (stroke_id, reason) and returns the stored points read back.
    """
    out = _out(spark, out_dir, "ingest-points")
    checked = materialize(check_strokes(read_table(spark, data_dir, "stroke_points")
                                        .select("stroke_id", "pos", "x", "y")))
    checked.where(~F.col("valid")).select("stroke_id", "reason") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    valid = (checked.where(F.col("valid")).select("stroke_id", F.explode("pts").alias("_p"))
             .select("stroke_id", "_p.*"))
    return sinks.write_points(valid, f"{out}/points")


def write_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the valid points to a table, replacing what it held."""
    out = _out(spark, out_dir, "write-points")
    valid = R.valid_strokes(spark, data_dir).select("stroke_id", F.explode("pts").alias("_p")) \
        .select("stroke_id", "_p.*")
    return sinks.write_points(valid, f"{out}/points")


def replay_batch(spark: SparkSession, data_dir: str, stored: DataFrame) -> DataFrame:
    """Corrected re-sends: the first half (rounded up) of each replayed stroke, y + 1."""
    replay = read_table(spark, data_dir, "strokes").where(F.col("source") == "replay").select("stroke_id")
    sized = stored.join(replay, "stroke_id", "left_semi")
    n = sized.groupBy("stroke_id").agg(F.count(F.lit(1)).alias("_n"))
    return (sized.join(n, "stroke_id").where(F.col("pos") <= F.ceil(F.col("_n") / 2))
            .select("stroke_id", "pos", "x", (F.col("y") + 1).alias("y")))


def upsert_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the valid points, then merge the replay batch into them."""
    out = _out(spark, out_dir, "upsert-points")
    stored = ingest_points(spark, data_dir, out)
    batch = materialize(replay_batch(spark, data_dir, stored))
    return sinks.upsert_points(batch, f"{out}/points")


def write_strokes_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One keyed JSON line per valid stroke, returned as read back."""
    out = _out(spark, out_dir, "strokes-json")
    return sinks.write_stroke_documents(R.valid_strokes(spark, data_dir), f"{out}/strokes")


def write_candidates_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The candidates of the stored strokes as headerless CSV, returned as read back."""
    out = _out(spark, out_dir, "candidates-csv")
    return sinks.write_candidates_csv(R.recognize_points(spark, data_dir), f"{out}/candidates")
