"""Scores of arriving images, learning curves, saved user functions and run comparisons on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from sightline.plans import diagnostics

FILES = "origin string, height int, width int, n_channels int, mode int, data binary"


def test_runs_are_compared_on_common_images(spark):
    log = spark.createDataFrame([(i, f"m{i}", mae) for i, mae in ((1, 0.3), (2, 0.1), (9, 0.01))], "run_id long, model_name string, mae double")
    runs = log.withColumns({"logged_at": F.lit(None).cast("timestamp_ntz"), "model_type": F.lit("x"), "r2_pct": F.lit(0.0), "training_time": F.lit(0.0)})
    scored = spark.createDataFrame([
        (2, "a", 0, 0, 1.0, 1.1), (2, "b", 0, 0, 1.0, 1.2), (2, "c", 0, 0, 1.0, 1.0),
        (1, "a", 0, 0, 1.0, 1.2), (1, "a", 0, 1, 1.0, 1.4), (1, "b", 0, 0, 1.0, 1.6), (1, "d", 0, 0, 1.0, 9.0), (5, "d", 0, 0, 1.0, 2.0), (6, "c", 0, 0, 1.0, 2.0), (6, "c", 1, 0, 1.0, 7.0),
    ], "run_id long, id string, copy int, fold int, label double, prediction double")
    found = {r.run_id: tuple(r)[1:] for r in diagnostics.compare_runs(runs, scored).collect()}
    assert found[1] == pytest.approx((2, 2, 0.45, 0.15, 0.3, 0.1, 3.0))
    assert found[5] == (2, 0, None, None, None, None, None)
    assert found[6][:2] == (2, 1) and found[6][2:5] == pytest.approx((1.0, 0.0, 1.0)) and found[6][5:] == (None, None)
