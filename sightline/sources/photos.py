"""Image files: decode, validate and quarantine.

The input has the layout of Spark's ``image`` data source (origin, height, width, n_channels,
mode, data with blue-green-red(-alpha) bytes). Only the byte-to-double decoding runs in Python,
as an Arrow-batched pandas UDF; every test and the split into clean and rejected rows are
Spark expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from sightline.session import fresh_table_path, ship_package, spread_over_slots
from sightline.sources.tables import load, write_table

IMAGE_SUFFIX = ".png"
IMAGE_COLUMNS = ["split", "id", "height", "width", "channels", "pixels"]


def split_of(origin: Column) -> Column:
    """Folder name before '_images': train, public_test or test."""
    return F.regexp_extract(origin, r"/([^/]+)_images/[^/]*$", 1)


def id_of(origin: Column) -> Column:
    """File name without its '.png' ending; leading zeros are kept."""
    name = F.regexp_extract(origin, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.png$", "")


@pandas_udf(ArrayType(DoubleType()))
def decode_pixels(data: pd.Series, channels: pd.Series) -> pd.Series:
    """Bytes (BGR or BGRA interleaved) to 0-255 doubles in RGB order; alpha is dropped."""
    out = []
    for raw, c in zip(data, channels):
        px = np.frombuffer(raw, dtype=np.uint8)
        if c in (3, 4):
            px = px.reshape(-1, c)[:, [2, 1, 0]].ravel()
        out.append(px.astype(np.float64))
    return pd.Series(out)


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """Find and decode image files under ``path`` with Spark's image source, in the photo-file layout."""
    raw = spark.read.format("image").option("dropInvalid", False).load(path)
    return raw.select(
        F.col("image.origin").alias("origin"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
        F.col("image.mode").alias("mode"),
        F.col("image.data").alias("data"),
    )


def file_checks(files: DataFrame) -> DataFrame:
    """Tag each file with split, id and the first reason it is unusable (null if usable)."""
    expected = F.col("height") * F.col("width") * F.col("n_channels")
    reason = (
        F.when(~F.col("origin").endswith(IMAGE_SUFFIX), F.lit("not png"))
        .when(
            (F.col("height") <= 0) | (F.col("width") <= 0) | ~F.col("n_channels").isin(1, 3, 4)
            | F.col("data").isNull() | (F.length("data") == 0),
            F.lit("undecodable"),
        )
        .when(F.length("data") != expected, F.lit("wrong length"))
    )
    return files.select(
        "*", split_of(F.col("origin")).alias("split"), id_of(F.col("origin")).alias("id"),
        reason.alias("reason"),
    )


def clean_images(files: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Usable image files as rows of split, id, height, width, channels (1 or 3) and RGB pixels.

    With ``labels`` (split, id, label), only labelled images are returned, with their label. The
    join runs on the still-encoded rows, so the shuffle moves one byte per pixel value instead of
    eight, and unlabelled files are never decoded.
    """
    ship_package(files.sparkSession)
    checked = spread_over_slots(file_checks(files).where(F.col("reason").isNull()), "origin")
    extra = []
    if labels is not None:
        checked = checked.join(labels.select("split", "id", "label"), ["split", "id"], "inner")
        extra = ["label"]
    return checked.select(
        "split", "id", "height", "width",
        F.when(F.col("n_channels") == 1, F.lit(1)).otherwise(F.lit(3)).alias("channels"),
        decode_pixels(F.col("data"), F.col("n_channels")).alias("pixels"),
        *extra,
    )


def quarantined_files(files: DataFrame) -> DataFrame:
    """Files that are not usable images, with the reason."""
    checked = file_checks(files).where(F.col("reason").isNotNull())
    return checked.select("origin", "split", "id", "height", "width", "n_channels", "reason")


def ingest_images(files: DataFrame, images_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean image table and the quarantine of rejected files; return the stored images."""
    write_table(quarantined_files(files), quarantine_path)
    return write_table(clean_images(files), images_path)


def ingest_images_job(spark, data_dir):
    files = load(spark, data_dir, "photo_files")
    return ingest_images(
        files, fresh_table_path(spark, "images"), fresh_table_path(spark, "image_quarantine")
    ).select(*IMAGE_COLUMNS)


def validate_rows(files: DataFrame) -> DataFrame:
    """Status of every file: not_image, failed, bad_length, wrong_width or ok.

    The expected width is the most frequent height*width*channels among decodable '.png' files
    (ties: the larger).
    """
    product = (F.col("height") * F.col("width") * F.col("n_channels")).cast("bigint")
    png = F.col("origin").endswith(IMAGE_SUFFIX)
    failed = (F.col("height") <= 0) | F.col("data").isNull() | (F.length("data") == 0)
    staged = files.select("origin", "height", "width", "n_channels", "data", product.alias("_product"),
                          png.alias("_png"), failed.alias("_failed"))
    mode = (
        staged.where(F.col("_png") & ~F.col("_failed"))
        .groupBy("_product").agg(F.count(F.lit(1)).alias("_c"))
        .orderBy(F.col("_c").desc(), F.col("_product").desc()).limit(1)
        .select(F.col("_product").alias("_expected"), F.lit(1).alias("_k"))
    )
    joined = staged.withColumn("_k", F.lit(1)).join(F.broadcast(mode), "_k", "left")
    status = (
        F.when(~F.col("_png"), "not_image")
        .when(F.col("_failed"), "failed")
        .when(F.length("data") != F.col("_product"), "bad_length")
        .when(F.col("_product") != F.col("_expected"), "wrong_width")
        .otherwise("ok")
    )
    return joined.select(
        "origin", split_of(F.col("origin")).alias("split"), id_of(F.col("origin")).alias("id"),
        F.coalesce(F.length("data"), F.lit(0)).cast("bigint").alias("n_values"),
        status.alias("status"),
    )


def validate_feature_rows_job(spark, data_dir):
    """Status per file; accepted and rejected rows are also written to two separate tables."""
    checked = validate_rows(load(spark, data_dir, "photo_files"))
    accepted = write_table(checked.where(F.col("status") == "ok"), fresh_table_path(spark, "rows_accepted"))
    rejected = write_table(checked.where(F.col("status") != "ok"), fresh_table_path(spark, "rows_rejected"))
    return accepted.unionByName(rejected)


def most_frequent(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row holding the most frequent combination of ``cols`` (ties: the larger values)."""
    order = [F.col("_c").desc()] + [F.col(c).desc() for c in cols]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).orderBy(*order).limit(1).drop("_c")


def keep_most_frequent(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose ``cols`` equal the most frequent combination (a one-row broadcast join)."""
    return df.join(F.broadcast(most_frequent(df, cols)), on=cols, how="inner")
