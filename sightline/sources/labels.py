"""Label rows (``{split}_labels.csv``): parse, reject and resolve conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import fresh_table_path
from sightline.sources.tables import load, write_table

DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def strip_space(col):
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def checked_labels(raw: DataFrame) -> DataFrame:
    """Each distinct raw row with its trimmed id, parsed distance and rejection reason (or null)."""
    return judged_labels(raw.select("split", "id", "distance").distinct())


def judged_labels(rows: DataFrame) -> DataFrame:
    """Each raw row, repeats included, with its trimmed id, parsed distance and rejection reason (or null)."""
    text = strip_space(F.col("distance"))
    value = F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))
    reason = (
        F.when(F.col("distance").isNull() | (text == ""), "missing")
        .when(F.lower(text) == "nan", "nan")
        .when(text.contains(","), "comma")
        .when(value.isNull(), "unparseable")
        .when(F.isnan(value) | (F.abs(value) == float("inf")), "not finite")
        .when(value <= 0, "not positive")
    )
    return rows.select(
        "split", strip_space(F.col("id")).alias("id"), F.col("distance").alias("raw_distance"),
        value.alias("label"), reason.alias("reason"),
    )


def resolve_labels(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labels, rejects): one distance per (split, id); unparseable and conflicting rows rejected."""
    checked = checked_labels(raw)
    valid = checked.where(F.col("reason").isNull())
    per_key = valid.groupBy("split", "id").agg(
        F.countDistinct("label").alias("_values"), F.min("label").alias("label")
    )
    labels = per_key.where(F.col("_values") == 1).select("split", "id", "label")
    conflicts = (
        valid.join(per_key.where(F.col("_values") > 1).select("split", "id"), ["split", "id"])
        .select("split", "id", "raw_distance", F.lit("conflicting").alias("reason"))
    )
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "split", "id", "raw_distance", "reason"
    ).unionByName(conflicts)
    return labels, rejects


def ingest_labels(raw: DataFrame, labels_path: str, rejects_path: str) -> DataFrame:
    labels, rejects = resolve_labels(raw)
    write_table(rejects, rejects_path)
    return write_table(labels, labels_path)


def ingest_labels_job(spark, data_dir):
    raw = load(spark, data_dir, "distance_labels")
    return ingest_labels(raw, fresh_table_path(spark, "labels"), fresh_table_path(spark, "label_rejects"))


def clean_labels(spark, data_dir) -> DataFrame:
    return resolve_labels(load(spark, data_dir, "distance_labels"))[0]
