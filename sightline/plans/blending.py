"""Blending the stored predictions of the best runs into one submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.plans.experiments import leaderboard
from sightline.plans.label_checks import run_values
from sightline.session import fresh_table_path
from sightline.sources.predictions import submission_rows, write_submission
from sightline.sources.runs import read_runs
from sightline.sources.tables import load, write_table


def blend(values: DataFrame) -> DataFrame:
    """Unweighted mean over the runs that predicted each image; ``values`` has id, run_id, prediction and label."""
    return values.groupBy("id").agg(
        F.avg("prediction").alias("prediction"), F.count("*").alias("n_runs"), F.max("label").isNull().alias("is_test"), F.max("label").alias("label"),
    )


def blend_errors(values: DataFrame, blended: DataFrame) -> DataFrame:
    """(run_id, mae, n) on labelled images for every run and, with a null run_id, for the blend."""
    rows = values.select("run_id", "prediction", "label").unionByName(blended.select("prediction", "label"), allowMissingColumns=True)
    error = F.abs(F.col("prediction") - F.col("label"))
    return rows.where(F.col("label").isNotNull()).groupBy("run_id").agg(F.avg(error).alias("mae"), F.count("*").alias("n"))


def blend_runs_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Blend the ``n`` runs with the lowest error; writes the submission and a table of the errors."""
    best = leaderboard(read_runs(spark, data_dir), n).select("run_id")
    values = write_table(run_values(load(spark, data_dir, "scored_images").join(F.broadcast(best), "run_id")), fresh_table_path(spark, "run_values"))
    blended = write_table(blend(values), fresh_table_path(spark, "blend"))
    write_table(blend_errors(values, blended), fresh_table_path(spark, "blend_errors"))
    write_submission(submission_rows(blended.where("is_test")), fresh_table_path(spark, "blend_submission"))
    return blended.drop("label")
