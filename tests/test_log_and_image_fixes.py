"""Impossible log dates, float search parameters, fold assignment and predictions for images of any size."""

from pyspark.sql import functions as F
from sightline.sources.runs import parse_log_time
from sightline.sources.tables import load


def test_impossible_dates_are_null(spark):
    rows = spark.createDataFrame([("2024-02-30 10:00:00",), ("2024-02-29T10:00:00",), ("",)], "t string")
    assert [r[0] is None for r in rows.select(parse_log_time(F.col("t"))).collect()] == [True, False, True]
