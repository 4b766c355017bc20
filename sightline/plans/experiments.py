"""Analysis of the run log and the search trial logs.

These tables are small next to the image tables, but every job is still written as grouped
aggregates (``min_by``, least squares, correlation) that combine partially before any shuffle, and windows
only ever partition by a single search or a single iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.stats import ols_intercept, ols_slope, pearson
from sightline.functions.ordinal import exact_percentiles, with_ordinal
from sightline.sources.runs import read_runs
from sightline.sources.tables import load
from sightline.sources.trials import FAILED_MAE, distinct_trials, read_trials

# Key parameters listed per model family, tried in this order by substring of the model type.
FAMILY_KEYS = [
    ("XGBoost", ["n_estimators", "max_depth", "learning_rate", "subsample", "colsample_bytree"]),
    ("LightGBM", ["n_estimators", "num_leaves", "learning_rate", "max_depth", "feature_fraction"]),
    ("RandomForest", ["n_estimators", "max_depth", "min_samples_split", "min_samples_leaf"]),
    ("SVR", ["C", "gamma", "epsilon", "kernel"]),
    ("HistGradient", ["max_iter", "learning_rate", "max_leaf_nodes", "l2_regularization"]),
]
GENERIC_KEYS = ["n_estimators", "max_depth", "learning_rate"]
PARAM_PREFIX = "regressor__"


def numeric_value(col: Column, booleans: bool = False) -> Column:
    """Parameter text as a number; null if it does not parse ('true'/'false' as 1/0 on request)."""
    text = F.trim(col)
    parsed = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.cast("double"))
    if booleans:
        parsed = (
            F.when(F.lower(text) == "true", F.lit(1.0))
            .when(F.lower(text) == "false", F.lit(0.0))
            .otherwise(parsed)
        )
    return parsed


# ---------------------------------------------------------------- runs

def valid_mae(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col)


def leaderboard(runs: DataFrame, n: int = 10) -> DataFrame:
    """The n runs with the lowest MAE, ties by time (nulls last), model name, then run id."""
    order = [F.col("mae"), F.col("logged_at").asc_nulls_last(), F.col("model_name"), F.col("run_id")]
    top = runs.where(valid_mae(F.col("mae"))).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "run_id", "model_name", "model_type", "mae", "r2_pct", "training_time", "logged_at"
    )


def mae_progress(runs: DataFrame) -> DataFrame:
    """Runs in time order with a least-squares trend of MAE over their 0-based position."""
    kept = runs.where(F.col("logged_at").isNotNull() & valid_mae(F.col("mae")))
    placed = with_ordinal(kept, [F.col("logged_at"), F.col("run_id")], name="position",
                          bucket_value=F.unix_micros(F.col("logged_at").cast("timestamp")).cast("double"))
    trend = placed.agg(
        ols_slope(F.col("mae"), F.col("position")).alias("slope"),
        ols_intercept(F.col("mae"), F.col("position")).alias("intercept"),
        F.count(F.lit(1)).alias("_n"),
    ).select(
        F.when(F.col("_n") >= 2, F.col("slope")).alias("slope"),
        F.when(F.col("_n") >= 2, F.col("intercept")).alias("intercept"),
        F.lit(1).alias("_k"),
    )
    return placed.withColumn("_k", F.lit(1)).join(F.broadcast(trend), "_k").select(
        F.col("position").cast("bigint"), "run_id", "logged_at", "model_type", "mae", "slope", "intercept"
    )


def param_correlation(runs: DataFrame, bound: float = 5.0, min_runs: int = 5, lines: int = 6) -> DataFrame:
    """Pearson r of each numeric run parameter and ingest setting with MAE across kept runs.

    A candidate must be numeric in every kept run; more than ``min_runs`` runs are needed. Ranked by
    r descending (nulls last, ties by name); the first ``lines`` also get a fitted line.
    """
    kept = runs.where(valid_mae(F.col("mae")) & (F.col("mae") <= bound))
    total = kept.agg(F.count(F.lit(1)).alias("_total"), F.lit(1).alias("_k"))
    params = kept.select("run_id", "mae", F.explode("params").alias("param", "value")).select(
        "run_id", "mae", "param", numeric_value(F.col("value"), booleans=True).alias("x")
    )
    settings = kept.select(
        "run_id", "mae",
        F.explode(
            F.array(
                F.struct(F.lit("rgb").alias("param"), F.col("rgb").cast("double").alias("x")),
                F.struct(F.lit("downsample").alias("param"), F.col("downsample").cast("double").alias("x")),
            )
        ).alias("s"),
    ).select("run_id", "mae", "s.param", "s.x")
    values = params.unionByName(settings)
    stats = values.groupBy("param").agg(
        F.count("x").alias("n"),
        F.count(F.lit(1)).alias("_rows"),
        pearson(F.col("mae"), F.col("x")).alias("_r"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("mae").alias("_vy"),
        ols_slope(F.col("mae"), F.col("x")).alias("_slope"),
        ols_intercept(F.col("mae"), F.col("x")).alias("_intercept"),
    ).withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    stats = stats.where((F.col("n") == F.col("_total")) & (F.col("_rows") == F.col("_total")) & (F.col("_total") > min_runs))
    stats = stats.withColumn("r", F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r")))
    ranked = stats.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("r").desc_nulls_last(), F.col("param"))).cast("int")
    )
    fitted = (F.col("rank") <= lines) & (F.col("_vx") > 0)
    return ranked.select(
        "param", F.col("n").cast("bigint"), "r", "rank",
        F.when(fitted, F.col("_slope")).alias("slope"),
        F.when(fitted, F.col("_intercept")).alias("intercept"),
    )


def key_params(runs: DataFrame) -> DataFrame:
    """Each run's key parameters for its model family, and its other parameters where few matched."""
    family = F.lit("Generic")
    keys = F.array(*[F.lit(k) for k in GENERIC_KEYS])
    for name, names in reversed(FAMILY_KEYS):
        hit = F.col("model_type").contains(name)
        family = F.when(hit, F.lit(name)).otherwise(family)
        keys = F.when(hit, F.array(*[F.lit(k) for k in names])).otherwise(keys)
    tagged = runs.select("run_id", "params", family.alias("family"), keys.alias("_keys"))
    listed = tagged.select("run_id", "params", "family", F.explode("_keys").alias("param"))
    bare = F.try_element_at(F.col("params"), F.col("param"))
    prefixed = F.try_element_at(F.col("params"), F.concat(F.lit(PARAM_PREFIX), F.col("param")))
    key_rows = listed.select(
        "run_id", "family", "param",
        F.coalesce(bare, prefixed).alias("value"),
        F.when(bare.isNotNull(), F.col("param")).otherwise(F.concat(F.lit(PARAM_PREFIX), F.col("param"))).alias("_used"),
        F.lit(True).alias("is_key"),
    ).where(F.col("value").isNotNull())
    used = key_rows.groupBy("run_id").agg(F.collect_set("_used").alias("_used_keys"))
    others = (
        tagged.join(used, "run_id", "left")
        .where((F.size("params") <= 5) | F.col("_used_keys").isNull())
        .select("run_id", "family", F.coalesce("_used_keys", F.array().cast("array<string>")).alias("_used_keys"),
                F.explode("params").alias("param", "value"))
        .where(~F.array_contains(F.col("_used_keys"), F.col("param")))
        .select("run_id", "family", "param", "value", F.lit(False).alias("is_key"))
    )
    return key_rows.drop("_used").unionByName(others)


# ---------------------------------------------------------------- trials

def succeeded(col: Column | None = None) -> Column:
    return (F.col("mae") if col is None else col) < FAILED_MAE


def best_per_trainer(trials: DataFrame, bound: float = 10.0) -> DataFrame:
    """The lowest valid MAE per trainer, ties by iteration then search id, with that trial's setup."""
    kept = trials.where(succeeded() & (F.col("mae") <= bound))
    best = kept.groupBy("trainer").agg(
        F.min_by(
            F.struct("mae", "search_id", "iteration", "phase", "load_rgb", "downsample_factor", "model_params"),
            F.struct("mae", "iteration", "search_id"),
        ).alias("b")
    )
    return best.select(
        "trainer", "b.mae", "b.search_id", "b.iteration", "b.phase", "b.load_rgb",
        "b.downsample_factor", "b.model_params",
    )


def running_best(trials: DataFrame) -> DataFrame:
    """For each trial: the best MAE of earlier successful trials of its search, and the gain."""
    firsts = distinct_trials(trials)
    earlier = Window.partitionBy("search_id").orderBy("iteration").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.min(F.when(succeeded(), F.col("mae"))).over(earlier)
    staged = firsts.withColumn("prior_best", prior)
    improved = succeeded() & (F.col("prior_best").isNull() | (F.col("mae") < F.col("prior_best")))
    staged = staged.withColumn("improved", improved)
    gain = F.when(F.col("improved") & F.col("prior_best").isNotNull(), F.col("prior_best") - F.col("mae")).otherwise(F.lit(0.0))
    staged = staged.withColumn("gain", gain)
    return staged.select(
        "search_id", "iteration", "mae", "prior_best", "improved", "gain",
        F.when(F.col("gain") == 0, F.lit(0.0)).otherwise(100.0 * F.col("gain") / F.col("prior_best")).alias("gain_pct"),
    )


def search_progress(trials: DataFrame, bound: float = 10.0) -> DataFrame:
    """Per trainer and phase: count, best and mean valid MAE; per trainer: MAE trend over iteration and time."""
    kept = distinct_trials(trials).where(succeeded() & (F.col("mae") <= bound))
    phases = kept.groupBy("trainer", "phase").agg(
        F.count(F.lit(1)).alias("n"), F.min("mae").alias("min_mae"), F.avg("mae").alias("avg_mae")
    )
    slopes = kept.groupBy("trainer").agg(
        F.when(F.var_pop("iteration") > 0, ols_slope(F.col("mae"), F.col("iteration"))).alias("slope_iteration"),
        F.when(F.var_pop("training_time") > 0, ols_slope(F.col("mae"), F.col("training_time"))).alias("slope_time"),
    )
    return phases.join(slopes, "trainer").select(
        "trainer", "phase", "n", "min_mae", "avg_mae", "slope_iteration", "slope_time"
    )


def _param_values(trials: DataFrame) -> DataFrame:
    return trials.select(
        "trainer", "search_id", "iteration", "mae", F.explode("model_params").alias("param", "value")
    )


def param_trend(trials: DataFrame, bound: float = 10.0, min_trials: int = 5) -> DataFrame:
    """Least-squares line of trial MAE against each numeric search parameter, per trainer.

    Boosting trainers skip a parameter that any kept trial lacks or sets to 'None' or -1; the forest
    trainer drops those trials instead and needs more than two left.
    """
    kept = distinct_trials(trials).where(succeeded() & (F.col("mae") <= bound))
    counts = kept.groupBy("trainer").agg(F.count(F.lit(1)).alias("_trials")).where(F.col("_trials") >= min_trials)
    values = _param_values(kept).withColumn("x", numeric_value(F.col("value")))
    missing = (F.trim(F.col("value")) == "None") | (F.col("x") == -1)
    per_key = values.groupBy("trainer", "param").agg(
        F.count(F.when(F.col("x").isNull() & ~(F.trim(F.col("value")) == "None"), 1)).alias("_text"),
        F.count(F.when(F.col("x").isNotNull(), 1)).alias("_numeric"),
        F.count(F.when(F.col("x").isNotNull() & ~missing, 1)).alias("_usable"),
    )
    usable = values.where(F.col("x").isNotNull() & ~missing)
    fits = usable.groupBy("trainer", "param").agg(
        F.count(F.lit(1)).alias("n"),
        ols_slope(F.col("mae"), F.col("x")).alias("_slope"),
        ols_intercept(F.col("mae"), F.col("x")).alias("_intercept"),
        F.var_pop("x").alias("_vx"),
    )
    joined = fits.join(per_key, ["trainer", "param"]).join(counts, "trainer")
    forest = F.col("trainer") == "rf"
    ok = (F.col("_text") == 0) & (F.col("_numeric") > 0) & F.when(
        forest, F.col("n") > 2
    ).otherwise(F.col("_usable") == F.col("_trials"))
    return joined.where(ok).select(
        "trainer", "param", F.col("n").cast("bigint"),
        F.when(F.col("_vx") > 0, F.col("_slope")).alias("slope"),
        F.when(F.col("_vx") > 0, F.col("_intercept")).alias("intercept"),
    )


def param_box_stats(trials: DataFrame) -> DataFrame:
    """Box-plot figures of trial MAE per value of each categorical search parameter, per trainer."""
    kept = distinct_trials(trials).where(succeeded())
    values = _param_values(kept).where(F.col("value").isNotNull())
    values = values.withColumn("_num", numeric_value(F.col("value")).isNotNull())
    categorical = values.groupBy("trainer", "param").agg(
        F.count(F.when(~F.col("_num"), 1)).alias("_text")
    ).where(F.col("_text") > 0).drop("_text")
    cats = values.join(categorical, ["trainer", "param"])
    groups = ["trainer", "param", "value"]
    quart = exact_percentiles(cats, groups, "mae", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    sizes = cats.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    fences = quart.join(sizes, groups).withColumn("_iqr", F.col("q3") - F.col("q1"))
    whiskers = cats.join(fences.select(*groups, "q1", "q3", "_iqr"), groups).groupBy(*groups).agg(
        F.min(F.when(F.col("mae") >= F.col("q1") - 1.5 * F.col("_iqr"), F.col("mae"))).alias("low_whisker"),
        F.max(F.when(F.col("mae") <= F.col("q3") + 1.5 * F.col("_iqr"), F.col("mae"))).alias("high_whisker"),
    )
    return fences.join(whiskers, groups).select(
        *groups, "n", "q1", "median", "q3", "low_whisker", "high_whisker"
    )


def config_key(load_rgb: Column, downsample: Column, params: Column) -> Column:
    """Canonical JSON of a configuration: keys sorted at every level, no spaces."""
    sorted_params = F.to_json(F.map_from_entries(F.array_sort(F.map_entries(params))))
    return F.concat(
        F.lit('{"downsample_factor":'), F.coalesce(downsample.cast("string"), F.lit("null")),
        F.lit(',"load_rgb":'), F.coalesce(F.lower(load_rgb.cast("string")), F.lit("null")),
        F.lit(',"model_params":'), F.coalesce(sorted_params, F.lit("null")),
        F.lit("}"),
    )


def tried_configs(trials: DataFrame) -> DataFrame:
    """How often each distinct configuration was tried per trainer, and how well it did."""
    firsts = distinct_trials(trials).withColumn(
        "config_key", config_key(F.col("load_rgb"), F.col("downsample_factor"), F.col("model_params"))
    )
    return firsts.groupBy("trainer", "config_key").agg(
        F.count(F.lit(1)).alias("tries"),
        F.count(F.when(succeeded(), 1)).alias("successes"),
        F.min(F.when(succeeded(), F.col("mae"))).alias("best_mae"),
    )


def search_checkpoint(trials: DataFrame) -> DataFrame:
    """State a stopped search resumes from: last iteration, phase, counts and best trial."""
    firsts = distinct_trials(trials)
    ok = succeeded()
    agg = firsts.groupBy("search_id").agg(
        F.min("trainer").alias("trainer"),
        F.max("iteration").alias("last_iteration"),
        F.max_by("phase", "iteration").alias("phase"),
        F.count(F.lit(1)).alias("trials"),
        F.count(F.when(F.col("mae") == FAILED_MAE, 1)).alias("failures"),
        F.min_by(
            F.when(ok, F.struct("mae", "iteration", "load_rgb", "downsample_factor", "model_params")),
            F.when(ok, F.struct("mae", "iteration")),
        ).alias("b"),
    )
    return agg.select(
        "search_id", "trainer", "last_iteration", "phase", "trials", "failures",
        F.col("b.mae").alias("best_mae"),
        F.col("b.iteration").alias("best_iteration"),
        F.col("b.load_rgb").alias("best_load_rgb"),
        F.col("b.downsample_factor").alias("best_downsample"),
        F.col("b.model_params").alias("best_params"),
    )


def valid_runs(runs: DataFrame, trials: DataFrame, bound: float = 10.0, strict: bool = True) -> DataFrame:
    """Runs and trials that succeeded with a plausible MAE (a missing or NaN MAE counts as 999)."""
    def fill(col):
        return F.when(col.isNull() | F.isnan(col), F.lit(FAILED_MAE)).otherwise(col)

    run_rows = runs.select(
        F.lit("run").alias("source"), F.col("run_id"), F.lit(None).cast("bigint").alias("search_id"),
        F.lit(None).cast("bigint").alias("iteration"), fill(F.col("mae")).alias("mae"),
    )
    trial_rows = trials.select(
        F.lit("trial").alias("source"), F.lit(None).cast("bigint").alias("run_id"), "search_id",
        "iteration", fill(F.col("mae")).alias("mae"),
    ).where(F.col("mae") < FAILED_MAE)
    rows = run_rows.unionByName(trial_rows)
    keep = F.col("mae") < bound if strict else F.col("mae") <= bound
    return rows.where(keep).distinct()


# ---------------------------------------------------------------- jobs

def read_runs_job(spark, data_dir):
    return read_runs(spark, data_dir)


def union_trials_job(spark, data_dir):
    return read_trials(spark, data_dir)


def leaderboard_job(spark, data_dir, n: int = 10):
    return leaderboard(read_runs(spark, data_dir), n)


def mae_progress_job(spark, data_dir):
    return mae_progress(read_runs(spark, data_dir))


def param_correlation_job(spark, data_dir):
    return param_correlation(read_runs(spark, data_dir))


def key_params_job(spark, data_dir):
    return key_params(read_runs(spark, data_dir))


def best_per_trainer_job(spark, data_dir):
    return best_per_trainer(read_trials(spark, data_dir))


def running_best_job(spark, data_dir):
    return running_best(read_trials(spark, data_dir))


def search_progress_job(spark, data_dir):
    return search_progress(read_trials(spark, data_dir))


def param_trend_job(spark, data_dir):
    return param_trend(read_trials(spark, data_dir))


def param_box_stats_job(spark, data_dir):
    return param_box_stats(read_trials(spark, data_dir))


def tried_configs_job(spark, data_dir):
    return tried_configs(read_trials(spark, data_dir))


def valid_runs_job(spark, data_dir):
    return valid_runs(read_runs(spark, data_dir), read_trials(spark, data_dir))


def search_checkpoint_job(spark, data_dir, table_path: str | None = None):
    """Derive every search's resume state and write it as a table (returned as stored)."""
    from sightline.session import fresh_table_path
    from sightline.sources.tables import write_table

    state = search_checkpoint(read_trials(spark, data_dir))
    return write_table(state, table_path or fresh_table_path(spark, "search_checkpoint"))


def append_trials_job(spark, data_dir, table_path: str | None = None):
    """Append the trial log to a trial table partitioned by trainer (idempotent)."""
    from sightline.session import fresh_table_path
    from sightline.sources.trials import append_trials

    return append_trials(load(spark, data_dir, "trial_log"), table_path or fresh_table_path(spark, "trials"))


def untried(candidates: DataFrame, trials: DataFrame) -> DataFrame:
    """Candidates (trainer, load_rgb, downsample_factor, model_params) whose configuration was never tried.

    Configurations compare as canonical JSON, so map order does not matter; duplicates among the
    candidates are removed.
    """
    def keyed(df):
        return df.withColumn("config_key", config_key(F.col("load_rgb"), F.col("downsample_factor"), F.col("model_params")))

    seen = keyed(trials).select("trainer", "config_key").distinct()
    return keyed(candidates).dropDuplicates(["trainer", "config_key"]).join(seen, ["trainer", "config_key"], "left_anti")
