"""Submission files: one CSV with header ID,Distance, one line per test image in id order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.ordinal import with_ordinal
from sightline.session import fresh_table_path
from sightline.sources.tables import load


def submission_rows(predictions: DataFrame, positional: bool = False) -> DataFrame:
    """(ID, Distance): the mean prediction per id, sorted by id as text.

    With ``positional`` the ID is the 0-based position in id order, zero-padded to at least three
    digits (7 gives '007', 1000 gives '1000').
    """
    per_id = predictions.groupBy("id").agg(F.avg("prediction").alias("Distance"))
    if not positional:
        return per_id.select(F.col("id").alias("ID"), "Distance")
    placed = with_ordinal(per_id, [F.col("id")], name="_pos")
    return placed.select(F.format_string("%03d", F.col("_pos")).alias("ID"), "Distance")


def write_submission(rows: DataFrame, path: str) -> DataFrame:
    """Write one CSV file (header ID,Distance) in ID order under ``path``; return the rows read back."""
    rows.orderBy("ID").coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
    spark = rows.sparkSession
    return spark.read.option("header", True).schema("ID string, Distance double").csv(path)


def test_predictions(scored: DataFrame, run_id: int) -> DataFrame:
    """Test-image predictions of one run: originals with no label and a usable prediction."""
    return scored.where(
        (F.col("run_id") == run_id) & (F.col("copy") == 0) & F.col("label").isNull()
        & F.col("prediction").isNotNull() & ~F.isnan("prediction")
    ).select("id", "prediction")


def write_predictions_job(spark, data_dir, run_id: int | None = None, positional: bool = False):
    """Submission for one run's stored test predictions (default: the lowest run id with any)."""
    scored = load(spark, data_dir, "scored_images")
    if run_id is None:
        first = scored.where((F.col("copy") == 0) & F.col("label").isNull()).agg(F.min("run_id")).first()[0]
        run_id = int(first) if first is not None else -1
    rows = submission_rows(test_predictions(scored, run_id), positional)
    return write_submission(rows, fresh_table_path(spark, "submission"))
