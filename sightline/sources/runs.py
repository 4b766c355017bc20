"""Run log: one record per finished training run, in either of the two key spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.sources.tables import load

# Zone-less log timestamp, with a space or an ISO 'T' between date and time.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def parse_log_time(col: Column) -> Column:
    """Parse log time text to ``timestamp_ntz``; empty, null or malformed text and impossible dates give null."""
    text = F.trim(col)
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"),
    )


def normalize_runs(run_log: DataFrame) -> DataFrame:
    """One flat row per distinct ``run_id``.

    ``params`` takes ``parameters`` or else the older ``model_params`` spelling; the training time
    takes ``training_time_seconds`` or else ``training_time`` (0 if neither). NaN MAE stays NaN.
    """
    info = F.col("additional_info")
    empty = F.create_map().cast("map<string,string>")
    runs = run_log.dropDuplicates(["run_id"])
    return runs.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        parse_log_time(F.col("timestamp")).alias("logged_at"),
        F.col("model_name"),
        F.coalesce(info.getField("model_type"), F.lit("Unknown")).alias("model_type"),
        F.coalesce(F.col("parameters"), F.col("model_params"), empty).alias("params"),
        F.col("metrics.mae").alias("mae"),
        (F.col("metrics.r2") / 100.0).alias("r2"),
        F.col("metrics.r2").alias("r2_pct"),
        F.coalesce(F.col("training_time_seconds"), F.col("training_time"), F.lit(0.0)).alias(
            "training_time"
        ),
        info.getField("config_rgb").alias("rgb"),
        info.getField("config_downsample").cast("bigint").alias("downsample"),
        info.getField("feature_count").cast("bigint").alias("feature_count"),
    )


def read_runs(spark, data_dir: str) -> DataFrame:
    """Normalised run table from the ``run_log`` table."""
    return normalize_runs(load(spark, data_dir, "run_log"))
