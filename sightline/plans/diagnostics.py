"""Error diagnostics over stored predictions (``scored_images``).

All of these start from one residual table and aggregate it by run, so one job audits every run
at once. Aggregates are partial (map-side) and order statistics use bucketed ordinals, so a run
holding a large share of all rows is still spread over many tasks. Thresholds that the audit
states in centimetres are applied to metres times 100.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.keyed import keyed_uniform
from sightline.functions.stats import ols_intercept, ols_slope, pearson
from sightline.functions.ordinal import exact_percentiles, with_ordinal
from sightline.plans.experiments import leaderboard
from sightline.session import materialize, ship_package
from sightline.sources.runs import read_runs
from sightline.sources.tables import load

CM_PER_M = 100.0
RANGE_EDGES_CM = [0, 100, 200, 300, 400, 500]
HIST_BINS = 30


# ---------------------------------------------------------------- residual table

def residuals(scored: DataFrame) -> DataFrame:
    """Signed and absolute error of every distinct stored prediction with a label.

    Exact repeated rows count once; rows with a null label or a null or NaN prediction are dropped.
    """
    rows = (
        scored.select("run_id", "id", "copy", "fold", "label", "prediction")
        .distinct()
        .where(F.col("label").isNotNull() & F.col("prediction").isNotNull() & ~F.isnan("prediction"))
    )
    error = F.col("prediction") - F.col("label")
    return rows.withColumn("error", error).withColumn("abs_error", F.abs(error))


def originals(res: DataFrame) -> DataFrame:
    return res.where(F.col("copy") == 0)


def _r2(mse, label_var):
    return F.when(label_var > 0, F.lit(1.0) - mse / label_var)


def regression_metrics(res: DataFrame, group: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Per group: n, MAE, MSE, R² (1 - MSE / population variance of the label) and R² in percent."""
    agg = originals(res).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("abs_error").alias("mae"),
        F.avg(F.col("error") * F.col("error")).alias("mse"),
        F.var_pop("label").alias("_var"),
    )
    return agg.select(
        *group, "n", "mae", "mse",
        _r2(F.col("mse"), F.col("_var")).alias("r2"),
        (_r2(F.col("mse"), F.col("_var")) * 100.0).alias("r2_pct"),
    )


def error_stats(res: DataFrame) -> DataFrame:
    """Per run: mean, median and population std of e; mean, median, max and P90 of |e|."""
    orig = originals(res)
    moments = orig.groupBy("run_id").agg(
        F.avg("error").alias("mean_error"),
        F.stddev_pop("error").alias("std_error"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.max("abs_error").alias("max_abs_error"),
    )
    signed = exact_percentiles(orig, ["run_id"], "error", {"median_error": 0.5})
    absolute = exact_percentiles(
        orig, ["run_id"], "abs_error", {"median_abs_error": 0.5, "p90_abs_error": 0.9}
    )
    return moments.join(signed, "run_id", "left").join(absolute, "run_id", "left").select(
        "run_id", "mean_error", "median_error", "std_error", "mean_abs_error",
        "median_abs_error", "max_abs_error", "p90_abs_error",
    )


def error_by_range(res: DataFrame) -> DataFrame:
    """MAE and count per run in half-open one-metre label ranges [0,100) .. [400,500) cm."""
    cm = F.col("label") * CM_PER_M
    low, high = RANGE_EDGES_CM[0], RANGE_EDGES_CM[-1]
    ranged = originals(res).where((cm >= low) & (cm < high)).withColumn(
        "range_low", (F.floor(cm / 100.0) * 100).cast("int")
    )
    return ranged.groupBy("run_id", "range_low").agg(
        F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae")
    )


def histograms(res: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histograms of error, label and prediction per run over each series' own range.

    The last bin is closed; a constant series gets the range [v - 0.5, v + 0.5]. All bins are
    returned, empty ones with count 0.
    """
    long = originals(res).select(
        "run_id",
        F.explode(
            F.array(
                F.struct(F.lit("error").alias("series"), F.col("error").alias("v")),
                F.struct(F.lit("label").alias("series"), F.col("label").alias("v")),
                F.struct(F.lit("prediction").alias("series"), F.col("prediction").alias("v")),
            )
        ).alias("s"),
    ).select("run_id", "s.series", "s.v")
    ranges = long.groupBy("run_id", "series").agg(F.min("v").alias("_min"), F.max("v").alias("_max"))
    ranges = ranges.select(
        "run_id", "series",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = long.join(ranges, ["run_id", "series"]).withColumn(
        "bin", F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int"), F.lit(bins - 1))
    )
    counts = binned.groupBy("run_id", "series", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return (
        grid.join(counts, ["run_id", "series", "bin"], "left")
        .select(
            "run_id", "series", "bin",
            (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def error_trend(res: DataFrame) -> DataFrame:
    """Least-squares line |e| = intercept + slope * label per run (null if n < 2 or labels equal)."""
    agg = originals(res).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        ols_slope(F.col("abs_error"), F.col("label")).alias("slope"),
        ols_intercept(F.col("abs_error"), F.col("label")).alias("intercept"),
        F.var_pop("label").alias("_var"),
    )
    ok = (F.col("n") >= 2) & (F.col("_var") > 0)
    return agg.select(
        "run_id", "n",
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
    )


def fold_stability(res: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Spread of each run's MAE and R² over keyed folds of its original-image predictions.

    The fold is floor(folds * u) of a keyed number of the image id, so every run is cut the same
    way without refitting. Flagged unstable when the MAE std exceeds 1.5 cm.
    """
    keyed = originals(res).withColumn(
        "kfold", F.floor(keyed_uniform(seed, F.col("id"), 0, "fold") * folds).cast("int")
    )
    per_fold = regression_metrics(keyed, group=("run_id", "kfold"))
    agg = per_fold.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.avg("mae").alias("mae_mean"),
        F.stddev_pop("mae").alias("mae_std"),
        F.avg("r2").alias("r2_mean"),
        F.stddev_pop("r2").alias("r2_std"),
    )
    return agg.withColumn("unstable", F.coalesce(F.col("mae_std") * CM_PER_M > 1.5, F.lit(False)))


def augmentation_gap(res: DataFrame, seed: int = 42) -> DataFrame:
    """MAE and R² on originals of half A against altered copies of the other half, per run."""
    half_a = keyed_uniform(seed, F.col("id"), 0, "half") < 0.5
    tagged = res.withColumn("_a", half_a)
    orig = (F.col("copy") == 0) & F.col("_a")
    aug = (F.col("copy") > 0) & ~F.col("_a")

    def side(cond, prefix):
        e = F.when(cond, F.col("error"))
        return [
            F.avg(F.abs(e)).alias(f"{prefix}_mae"),
            F.avg(e * e).alias(f"_{prefix}_mse"),
            F.var_pop(F.when(cond, F.col("label"))).alias(f"_{prefix}_var"),
        ]

    agg = tagged.groupBy("run_id").agg(*side(orig, "original"), *side(aug, "augmented"))
    gap = F.col("original_mae") - F.col("augmented_mae")
    return agg.select(
        "run_id",
        "original_mae",
        _r2(F.col("_original_mse"), F.col("_original_var")).alias("original_r2"),
        "augmented_mae",
        _r2(F.col("_augmented_mse"), F.col("_augmented_var")).alias("augmented_r2"),
        gap.alias("gap"),
        F.coalesce(F.abs(gap) * CM_PER_M > 2.0, F.lit(False)).alias("flagged"),
    )


def bias_flags(res: DataFrame, min_rows: int = 10) -> DataFrame:
    """Flag runs whose mean error leans beyond 1 cm, or whose range MAEs differ over twofold."""
    mean = originals(res).groupBy("run_id").agg(F.avg("error").alias("mean_error"))
    ranges = error_by_range(res).where(F.col("n") > min_rows).groupBy("run_id").agg(
        F.max("mae").alias("max_range_mae"), F.min("mae").alias("min_range_mae")
    )
    return mean.join(ranges, "run_id", "left").select(
        "run_id",
        "mean_error",
        (F.abs(F.col("mean_error")) * CM_PER_M > 1.0).alias("biased"),
        "max_range_mae",
        "min_range_mae",
        F.coalesce(F.col("max_range_mae") > 2 * F.col("min_range_mae"), F.lit(False)).alias("uneven"),
    )


def _points(value, steps):
    expr = None
    for bound, pts in steps:
        cond = value > bound
        expr = F.when(cond, F.lit(pts)) if expr is None else expr.when(cond, F.lit(pts))
    return F.coalesce(expr.otherwise(F.lit(0)), F.lit(0))


def overfit_risk(res: DataFrame) -> DataFrame:
    """Risk score 0-9 per run from fold spread, augmentation gap and error level (in cm)."""
    stab = fold_stability(res).select("run_id", (F.col("mae_std") * CM_PER_M).alias("s"))
    gap = augmentation_gap(res).select("run_id", (F.abs(F.col("gap")) * CM_PER_M).alias("g"))
    level = regression_metrics(res).select("run_id", (F.col("mae") * CM_PER_M).alias("m"))
    joined = gap.join(stab, "run_id", "left").join(level, "run_id", "left")
    fold_points = _points(F.col("s"), [(2.0, 3), (1.0, 2), (0.5, 1)])
    gap_points = _points(F.col("g"), [(3.0, 3), (1.5, 2), (0.5, 1)])
    mae_points = F.coalesce(
        F.when(F.col("m") < 6.0, F.lit(3)).when(F.col("m") < 8.0, F.lit(1)).otherwise(F.lit(0)),
        F.lit(0),
    )
    scored = joined.select(
        "run_id",
        fold_points.cast("int").alias("fold_points"),
        gap_points.cast("int").alias("gap_points"),
        mae_points.cast("int").alias("mae_points"),
    ).withColumn("score", (F.col("fold_points") + F.col("gap_points") + F.col("mae_points")).cast("int"))
    level_name = (
        F.when(F.col("score") >= 6, "VERY HIGH")
        .when(F.col("score") >= 4, "HIGH")
        .when(F.col("score") >= 2, "MODERATE")
        .otherwise("LOW")
    )
    return scored.withColumn("level", level_name)


# ---------------------------------------------------------------- smoothed error curve

def _gaussian_weights(sigma: float, radius: int) -> np.ndarray:
    k = np.arange(-radius, radius + 1, dtype=np.float64)
    w = np.exp(-(k * k) / (2.0 * sigma * sigma))
    return w / w.sum()


def _smooth_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """Smooth one block of ranks of one run from the rows (and mirror images) around it."""
    n = int(pdf["_n"].iloc[0])
    block = int(pdf["_block"].iloc[0])
    size = int(pdf["_size"].iloc[0])
    sigma = float(max(10, n // 50))
    radius = int(math.floor(4.0 * sigma + 0.5))
    start = block * size
    stop = min(n, start + size)
    ext = np.zeros(stop - start + 2 * radius, dtype=np.float64)
    pos = pdf["_pos"].to_numpy() - (start - radius)
    ext[pos] = pdf["abs_error"].to_numpy()
    weights = _gaussian_weights(sigma, radius)
    if ext.size * weights.size <= 50_000_000:
        smoothed = np.convolve(ext, weights, mode="valid")
    else:
        m = ext.size + weights.size - 1
        nfft = 1 << (m - 1).bit_length()
        full = np.fft.irfft(np.fft.rfft(ext, nfft) * np.fft.rfft(weights, nfft), nfft)[:m]
        smoothed = full[weights.size - 1: ext.size]
    own = pdf[pdf["_own"]].sort_values("_pos")
    return pd.DataFrame(
        {
            "run_id": own["run_id"].to_numpy(),
            "rank": own["_pos"].to_numpy().astype("int64"),
            "label": own["label"].to_numpy(),
            "abs_error": own["abs_error"].to_numpy(),
            "smoothed": smoothed[own["_pos"].to_numpy() - start],
        }
    )


def smoothed_error(res: DataFrame, min_block: int = 65536) -> DataFrame:
    """|e| per run ordered by label (ties by id, fold with nulls first, then |e|), Gaussian-smoothed over rank.

    sigma = max(10, N div 50) and radius = floor(4 sigma + 0.5); ends mirror including the end
    value. Ranks are cut into blocks of at least the kernel radius; each block is smoothed in one
    task from its own rows plus the rows (and mirror images) within one radius of it, so no run is
    ever gathered into a single task.
    """
    orig = originals(res).select("run_id", "id", "fold", "label", "abs_error")
    ranked = with_ordinal(
        orig, [F.col("label"), F.col("id"), F.col("fold").asc_nulls_first(), F.col("abs_error")],
        ["run_id"], name="rank",
        bucket_value=F.col("label"),
    )
    sizes = orig.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    sigma = F.greatest(F.lit(10), F.floor(n / 50))
    radius = F.floor(sigma * 4.0 + 0.5)
    sizes = sizes.withColumn("_r", radius.cast("bigint")).withColumn(
        "_size", F.greatest(F.col("_r"), F.lit(min_block)).cast("bigint")
    )
    rows = ranked.join(sizes, "run_id")
    # Every position p in [-r, n-1+r] that reads this row under mirroring: p = i + 2nt or -1-i + 2nt.
    periods = F.sequence(
        F.floor((-F.col("_r") - F.col("rank")) / (2 * n)).cast("bigint") - 1,
        F.floor((n - 1 + F.col("_r") + F.col("rank")) / (2 * n)).cast("bigint") + 1,
    )
    images = F.flatten(
        F.transform(
            periods,
            lambda t: F.array(F.col("rank") + 2 * n * t, -1 - F.col("rank") + 2 * n * t),
        )
    )
    placed = rows.withColumn(
        "_pos", F.explode(F.array_distinct(F.filter(images, lambda p: (p >= -F.col("_r")) & (p <= n - 1 + F.col("_r")))))
    )
    nblocks = F.ceil(n / F.col("_size"))
    first_block = F.greatest(F.floor((F.col("_pos") - F.col("_r")) / F.col("_size")), F.lit(0))
    last_block = F.least(F.floor((F.col("_pos") + F.col("_r")) / F.col("_size")), nblocks - 1)
    placed = placed.withColumn(
        "_block", F.explode(F.sequence(first_block.cast("bigint"), last_block.cast("bigint")))
    ).withColumn("_own", (F.col("_pos") == F.col("rank")) & (F.floor(F.col("_pos") / F.col("_size")) == F.col("_block")))
    ship_package(res.sparkSession)
    out_schema = "run_id bigint, rank bigint, label double, abs_error double, smoothed double"
    return placed.select(
        "run_id", "_block", "_pos", "_own", "_n", "_size", "label", "abs_error"
    ).groupBy("run_id", "_block").applyInPandas(_smooth_block, out_schema)


# ---------------------------------------------------------------- jobs over the stored table

def scored_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return residuals(load(spark, data_dir, "scored_images"))


def residuals_job(spark, data_dir):
    return scored_residuals(spark, data_dir)


def regression_metrics_job(spark, data_dir):
    return regression_metrics(scored_residuals(spark, data_dir))


def error_stats_job(spark, data_dir):
    return error_stats(scored_residuals(spark, data_dir))


def error_by_range_job(spark, data_dir):
    return error_by_range(scored_residuals(spark, data_dir))


def histograms_job(spark, data_dir):
    return histograms(scored_residuals(spark, data_dir))


def error_trend_job(spark, data_dir):
    return error_trend(scored_residuals(spark, data_dir))


def fold_stability_job(spark, data_dir):
    return fold_stability(scored_residuals(spark, data_dir))


def augmentation_gap_job(spark, data_dir):
    return augmentation_gap(scored_residuals(spark, data_dir))


def bias_flags_job(spark, data_dir):
    return bias_flags(scored_residuals(spark, data_dir))


def overfit_risk_job(spark, data_dir):
    return overfit_risk(scored_residuals(spark, data_dir))


def smoothed_error_job(spark, data_dir):
    return smoothed_error(scored_residuals(spark, data_dir))


def compare_runs(runs: DataFrame, scored: DataFrame) -> DataFrame:
    """Every run against the best one, by their mean errors on the images that both scored.

    The best run is the leaderboard's first that has stored predictions. ``t`` is the gap in standard errors.
    """
    errors = originals(residuals(scored)).groupBy("run_id", "id").agg(F.avg("abs_error").alias("error"))
    errors = materialize(errors)
    best = leaderboard(runs.join(errors.select("run_id").distinct(), "run_id", "left_semi"), 1).select(F.col("run_id").alias("best_run_id"))
    best = F.broadcast(best)
    best_errors = errors.join(best, F.col("run_id") == F.col("best_run_id")).select("id", F.col("error").alias("best_error"))
    others = errors.join(best, F.col("run_id") != F.col("best_run_id")).join(best_errors, "id", "left")
    common = F.col("best_error").isNotNull()
    compared = others.groupBy("run_id", "best_run_id").agg(
        F.count("best_error").alias("n_common"), F.avg(F.when(common, F.col("error"))).alias("mae"), F.avg("best_error").alias("best_mae"),
        F.stddev_samp(F.col("error") - F.col("best_error")).alias("spread"),
    )
    gap, std_error = F.col("mae") - F.col("best_mae"), F.col("spread") / F.sqrt("n_common")
    named = compared.withColumns({"gap": gap, "std_error": F.when(F.col("n_common") > 1, std_error)})
    t = F.when(F.col("std_error") > 0, F.col("gap") / F.col("std_error"))
    return named.select("run_id", "best_run_id", "n_common", "mae", "best_mae", "gap", "std_error", t.alias("t"))


def compare_runs_job(spark, data_dir):
    return compare_runs(read_runs(spark, data_dir), load(spark, data_dir, "scored_images"))
