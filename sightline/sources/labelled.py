"""Attach clean labels to clean images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import fresh_table_path
from sightline.sources.labels import clean_labels
from sightline.sources.photos import clean_images, file_checks
from sightline.sources.tables import load, write_table

LABELLED_COLUMNS = ["split", "id", "height", "width", "channels", "pixels", "label"]


def attach_labels(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Equi-join on (split, id) as exact text; unlabelled images are left out."""
    return labels.join(images, on=["split", "id"], how="inner").select(*LABELLED_COLUMNS)


def missing_images(files: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels whose image is not among the usable image files."""
    usable = file_checks(files).where(F.col("reason").isNull()).select("split", "id")
    return labels.join(usable, on=["split", "id"], how="left_anti")


def labelled_images(spark, data_dir) -> DataFrame:
    """Clean labelled images of the train and public_test splits (no tables written).

    Labels are joined before decoding (see ``clean_images``).
    """
    files = load(spark, data_dir, "photo_files")
    return clean_images(files, clean_labels(spark, data_dir)).select(*LABELLED_COLUMNS)


def labelled_images_job(spark, data_dir):
    """Labelled images; labels with no image are written to a report table."""
    files = load(spark, data_dir, "photo_files")
    labels = clean_labels(spark, data_dir)
    write_table(missing_images(files, labels), fresh_table_path(spark, "labels_without_image"))
    return clean_images(files, labels).select(*LABELLED_COLUMNS)
