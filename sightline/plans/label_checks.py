"""Checks of a labelled image set: images stored more than once, and labels that the runs contradict."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

from sightline.functions.ordinal import with_ordinal
from sightline.session import ship_package
from sightline.sources.labels import clean_labels
from sightline.sources.photos import file_checks
from sightline.sources.tables import load


@pandas_udf(BinaryType())
def colour_digest(data: pd.Series, channels: pd.Series) -> pd.Series:
    """SHA-256 of an encoded image's gray or colour values; a fourth channel does not count."""
    return pd.Series([
        hashlib.sha256(np.frombuffer(d, np.uint8).reshape(-1, c)[:, :3].tobytes()).digest() for d, c in zip(data, channels)
    ])


def identical_images(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Usable images that have the size, channels and pixels of another: one row each, with its group's figures.

    Groups are counted before their images are looked up, and only digests move between tasks.
    """
    ship_package(files.sparkSession)
    usable = file_checks(files).where(F.col("reason").isNull())
    content = F.struct("height", "width", F.least("n_channels", F.lit(3)).alias("channels"), colour_digest("data", "n_channels").alias("digest"))
    images = usable.select("split", "id", content.alias("content")).join(labels.select("split", "id", "label"), ["split", "id"], "left")
    groups = images.groupBy("content").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("split", "id")).alias("first"),
        (F.bool_or(F.col("split") == "train") & F.bool_or(F.col("split") != "train")).alias("leaks"),
        (F.max("label") - F.min("label")).alias("label_gap"),
    ).where("copies > 1")
    return images.join(groups, "content").select(
        "split", "id", "copies", F.col("first.split").alias("first_split"), F.col("first.id").alias("first_id"), "leaks", "label", "label_gap"
    )


def run_values(scored: DataFrame) -> DataFrame:
    """(id, run_id, prediction, label): each run's mean finite prediction of an original image; repeated rows count once."""
    usable = scored.where((F.col("copy") == 0) & F.col("prediction").isNotNull() & ~F.isnan("prediction") & (F.abs("prediction") < float("inf")))
    return usable.distinct().groupBy("id", "run_id").agg(F.avg("prediction").alias("prediction"), F.max("label").alias("label"))


def suspect_labels(labels: DataFrame, scored: DataFrame) -> DataFrame:
    """Labels ranked by how far they lie from the median of what the runs predict for their image."""
    guesses = run_values(scored).groupBy("id").agg(F.count("*").alias("n_runs"), F.median("prediction").alias("median_prediction"))
    found = labels.join(guesses, "id").withColumn("deviation", F.abs(F.col("label") - F.col("median_prediction")))
    order = [F.desc("deviation"), F.col("split"), F.col("id")]
    ranked = with_ordinal(found, order, name="place", bucket_value=-F.col("deviation"))
    return ranked.select((F.col("place") + 1).alias("rank"), "split", "id", "label", "n_runs", "median_prediction", "deviation")


def identical_images_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all usable images, with the labels they carry."""
    return identical_images(load(spark, data_dir, "photo_files"), clean_labels(spark, data_dir))


def suspect_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All labels with a stored prediction, the most doubtful first."""
    return suspect_labels(clean_labels(spark, data_dir), load(spark, data_dir, "scored_images"))
