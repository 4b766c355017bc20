"""Importing label CSV files, with counts of what was accepted, rejected or left without a partner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.session import materialize
from sightline.sources.labels import judged_labels, resolve_labels
from sightline.sources.tables import write_table

FILE_SUFFIX = "_labels.csv"
COUNTS = ["n_rows", "n_rejected", "n_conflicting", "n_labels", "n_missing", "n_unlabelled"]


def read_label_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all ``{split}_labels.csv`` files in ``folder``: (split, id, distance, malformed), all as text.

    Files have the header ID,distance. ``malformed`` holds the whole line where it has too many or too few fields.
    """
    rows = (
        spark.read.schema("ID string, distance string, malformed string")
        .option("header", True).option("columnNameOfCorruptRecord", "malformed")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(f"{folder.rstrip('/')}/*{FILE_SUFFIX}")
    )
    split = F.regexp_extract("_metadata.file_name", f"^(.*){FILE_SUFFIX}$", 1)
    return rows.select(split.alias("split"), F.col("ID").alias("id"), "distance", "malformed")


def import_label_files(spark: SparkSession, folder: str, images: DataFrame, labels_path: str, rejects_path: str) -> DataFrame:
    """Write the accepted labels and the rejected rows as tables; return one row of counts per split with a file.

    ``images`` has the split and id of every usable image. Labels without an image are counted as missing, images
    without an accepted label as unlabelled.
    """
    rows = materialize(read_label_files(spark, folder))
    well_formed = rows.where(F.col("malformed").isNull())
    labels, rejects = resolve_labels(well_formed)
    broken = rows.where(F.col("malformed").isNotNull()).select("split", "id", F.col("malformed").alias("raw_distance"), F.lit("malformed").alias("reason"))
    labels, rejects = write_table(labels, labels_path), write_table(rejects.unionByName(broken), rejects_path)

    judged = judged_labels(well_formed).groupBy("split").agg(F.count("*").alias("n_rows"), F.count("reason").alias("n_rejected"))
    parts = [
        judged,
        broken.groupBy("split").agg(F.count("*").alias("n_rows"), F.count("*").alias("n_rejected")),
        rejects.where("reason = 'conflicting'").groupBy("split").agg(F.count_distinct(F.struct("id")).alias("n_conflicting")),
        labels.groupBy("split").agg(F.count("*").alias("n_labels")),
        labels.join(images, ["split", "id"], "left_anti").groupBy("split").agg(F.count("*").alias("n_missing")),
        images.join(labels, ["split", "id"], "left_anti").groupBy("split").agg(F.count("*").alias("n_unlabelled")),
    ]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part, allowMissingColumns=True)
    report = counts.groupBy("split").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
    return report.where("n_rows > 0")
