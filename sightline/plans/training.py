"""Feature vectors, scaling, projection, splits and nearest-neighbour evaluation jobs.

Vectors are the ingest gray planes of labelled images of the most frequent length, pooled by
4 x 4 block means. Scalers and projections are fitted on the 'train' split and applied to every
labelled row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.keyed import keyed_uniform
from sightline.operators import images as im
from sightline.operators.neighbors import knn_join, knn_predict, knn_regress
from sightline.operators.projection import PCA, TruncatedSVD, variance_curve
from sightline.operators.scaling import QuantileNormalize, RobustScale, StandardScale, l2_normalize
from sightline.operators.splits import assign_folds, holdout_split
from sightline.session import fresh_table_path, materialize, output_root
from sightline.sources.labelled import labelled_images
from sightline.sources.photos import clean_images, keep_most_frequent
from sightline.sources.tables import load, write_table

POOL_FACTOR = 4


def pooled(images: DataFrame, factor: int = POOL_FACTOR, most_frequent: bool = True) -> DataFrame:
    """Gray planes pooled by factor x factor block means, as ``features``."""
    if most_frequent:
        # The length of the gray plane, known without decoding the image.
        images = keep_most_frequent(images.withColumn("_len", F.col("height") * F.col("width")), ["_len"]).drop("_len")
    gray = im.gray_plane(images, unit=False, out="plane")
    return im.block_pool(gray, factor, out="features").drop("plane")


def pooled_vectors(spark, data_dir, factor: int = POOL_FACTOR) -> DataFrame:
    """(split, id, label, features) for labelled images of the most frequent length.

    Scalers, projections and neighbour joins read the vectors several times, so they are computed once and kept.
    """
    return materialize(pooled(labelled_images(spark, data_dir), factor).select("split", "id", "label", "features"))


def train_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def standard_scaled(spark, data_dir) -> DataFrame:
    vectors = pooled_vectors(spark, data_dir)
    return StandardScale.fit(train_rows(vectors)).transform(vectors)


def standard_scale_job(spark, data_dir):
    return standard_scaled(spark, data_dir).select("split", "id", "features")


def robust_scale_job(spark, data_dir):
    vectors = pooled_vectors(spark, data_dir)
    return RobustScale.fit(train_rows(vectors)).transform(vectors).select("split", "id", "features")


def quantile_normalize_job(spark, data_dir):
    vectors = pooled_vectors(spark, data_dir)
    return QuantileNormalize.fit(train_rows(vectors)).transform(vectors).select("split", "id", "features")


def l2_normalize_job(spark, data_dir):
    vectors = pooled(clean_images(load(spark, data_dir, "photo_files")), most_frequent=False)
    return l2_normalize(vectors).select("split", "id", "features")


def pca_project_job(spark, data_dir, n: int = 50):
    scaled = standard_scaled(spark, data_dir)
    return PCA.fit(train_rows(scaled), n).transform(scaled).select("split", "id", "components")


def truncated_svd_job(spark, data_dir, n: int = 50):
    vectors = pooled_vectors(spark, data_dir)
    return TruncatedSVD.fit(train_rows(vectors), n).transform(vectors).select("split", "id", "components")


def variance_curve_job(spark, data_dir):
    train = train_rows(pooled_vectors(spark, data_dir))
    return variance_curve(RobustScale.fit(train).transform(train))


def labelled_train_ids(spark, data_dir) -> DataFrame:
    return labelled_images(spark, data_dir).where(F.col("split") == "train").select("id")


def holdout_split_job(spark, data_dir, size: float = 0.2, seed: int = 42):
    return holdout_split(labelled_train_ids(spark, data_dir), size, seed)


def assign_folds_job(spark, data_dir, k: int = 5, seed: int = 42, shuffle: bool = True):
    return assign_folds(labelled_train_ids(spark, data_dir), k, seed, shuffle)


def knn_join_job(spark, data_dir, k: int = 4, p: int = 2):
    scaled = standard_scaled(spark, data_dir)
    queries = scaled.where(F.col("split") == "public_test")
    return knn_join(queries, train_rows(scaled), k, p)


def knn_regress_job(spark, data_dir, k: int = 4, p: int = 2, weights: str = "distance"):
    scaled = standard_scaled(spark, data_dir)
    queries = scaled.where(F.col("split") == "public_test")
    return knn_regress(queries, train_rows(scaled), k, p, weights).select("id", "label", "prediction")


def regression_summary(predictions: DataFrame) -> DataFrame:
    """One row: mae, r2 (1 - mse / population label variance), r2_pct and n."""
    e = F.col("prediction") - F.col("label")
    agg = predictions.agg(
        F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("_mse"), F.var_pop("label").alias("_var"),
        F.count(F.lit(1)).alias("n"),
    )
    r2 = F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var"))
    return agg.select("mae", r2.alias("r2"), (r2 * 100).alias("r2_pct"), "n")


def holdout_vectors(spark, data_dir, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """(id, label, features, side) of train-split images of the most frequent shape.

    Colour becomes gray by 0.299/0.587/0.114; values are divided by 255 if an image's maximum exceeds 1; the
    test side is a keyed 20% by hash threshold.
    """
    images = keep_most_frequent(labelled_images(spark, data_dir).where(F.col("split") == "train"),
                                ["height", "width"])
    gray = im.gray_expr(F.col("pixels"), F.col("height"), F.col("width"), F.col("channels"), "luma601")
    vectors = images.select("id", "label", gray.alias("g")).select(
        "id", "label",
        F.when(F.array_max("g") > 1, F.transform("g", lambda v: v / 255.0)).otherwise(F.col("g")).alias("features"),
    )
    side = F.when(keyed_uniform(seed, F.col("id"), 0, "split") < test_share, "test").otherwise("train")
    return materialize(vectors.withColumn("side", side))


def knn_holdout_eval(spark, data_dir, k: int = 4, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """How well the k nearest training images, distance-weighted, predict distance on a keyed holdout.

    Features are standardised on the training side (see ``holdout_vectors``).
    """
    vectors = holdout_vectors(spark, data_dir, seed, test_share)
    train = vectors.where(F.col("side") == "train")
    test = vectors.where(F.col("side") == "test")
    scaler = StandardScale.fit(train)
    preds = knn_regress(scaler.transform(test), scaler.transform(train), k=k, p=2, weights="distance")
    summary = regression_summary(preds)
    counts = vectors.agg(
        F.count(F.when(F.col("side") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("side") == "test", 1)).alias("n_test"),
    )
    return summary.drop("n").withColumn("_k", F.lit(1)).join(counts.withColumn("_k", F.lit(1)), "_k").drop("_k")


def fold_vectors(spark, data_dir, k: int = 5, seed: int = 42) -> DataFrame:
    """Train vectors with their folds, which are dealt over all labelled train images, whatever their size."""
    vectors = train_rows(pooled_vectors(spark, data_dir))
    folds = assign_folds(train_rows(labelled_images(spark, data_dir)).select("id"), k, seed)
    return materialize(vectors.join(folds, "id"))


def out_of_fold(vectors: DataFrame, k_folds: int, neighbors: int = 4, p: int = 2, weights: str = "distance") -> DataFrame:
    """Each row predicted by a scaler and kNN model fitted on the other folds."""
    parts = []
    for f in range(k_folds):
        fit_rows = vectors.where(F.col("fold") != f)
        held = vectors.where(F.col("fold") == f)
        scaler = StandardScale.fit(fit_rows)
        pred = knn_regress(scaler.transform(held), scaler.transform(fit_rows), neighbors, p, weights)
        parts.append(pred.withColumn("fold", F.lit(f)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("id", "fold", "label", "prediction")


def cross_val_scores_job(spark, data_dir, k: int = 5):
    vectors = fold_vectors(spark, data_dir, k)
    preds = out_of_fold(vectors, k)
    e = F.col("prediction") - F.col("label")
    per_fold = preds.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
        F.when(F.var_pop("label") > 0, 1 - F.avg(e * e) / F.var_pop("label")).alias("r2"),
    )
    overall = per_fold.agg(F.avg("r2").alias("r2_mean"), F.stddev_pop("r2").alias("r2_std"))
    return per_fold.withColumn("_k", F.lit(1)).join(overall.withColumn("_k", F.lit(1)), "_k").select(
        F.col("fold").cast("int"), "n", "mae", "r2", "r2_mean", "r2_std"
    )


def prediction_cache_key(inputs: DataFrame, params: dict) -> str:
    """Key of a cached prediction table: every input file's name, size and time of change, and the parameters."""
    import hashlib
    import json

    sc = inputs.sparkSession.sparkContext
    files = []
    for name in sorted(inputs.inputFiles()):
        path = sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(name))
        status = path.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(path)
        files.append([name, status.getLen(), status.getModificationTime()])
    text = json.dumps({"files": files, "params": params}, sort_keys=True)
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def finished_table(spark, folder: str) -> str | None:
    """A table under ``folder`` whose writing ended, or None; folders of broken-off runs are passed over."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return min((str(status.getPath().getParent()) for status in found), default=None)


def out_of_fold_predict_job(spark, data_dir, k: int = 5, neighbors: int = 4, p: int = 2, weights: str = "distance",
                            cache_root: str | None = None):
    """Out-of-fold prediction of every labelled train image, cached by input and parameters."""
    params = {"folds": k, "neighbors": neighbors, "p": p, "weights": weights, "pool": POOL_FACTOR, "seed": 42, "folds_over": "all sizes"}
    key = prediction_cache_key(labelled_images(spark, data_dir), params)
    root = f"{(cache_root or output_root(spark)).rstrip('/')}/oof_cache"
    cached = finished_table(spark, f"{root}/{key}")
    if cached:
        return spark.read.parquet(cached)
    return write_table(out_of_fold(fold_vectors(spark, data_dir, k), k, neighbors, p, weights), fresh_table_path(spark, key, root))


GRID_K = [3, 4, 5, 7, 9]
GRID_WEIGHTS = ["uniform", "distance"]
GRID_P = [1, 2]


def grid_search(vectors: DataFrame, k_folds: int = 5, ks=GRID_K, weights=GRID_WEIGHTS, ps=GRID_P) -> DataFrame:
    """Mean fold MAE of every (k, weights, p) kNN candidate, scaling refitted per fold.

    Neighbours are found once per fold and p at the largest k; every smaller k and both weightings
    are read off that one neighbour table.
    """
    kmax = max(ks)
    parts = []
    for f in range(k_folds):
        fit_rows = vectors.where(F.col("fold") != f)
        held = vectors.where(F.col("fold") == f)
        scaler = StandardScale.fit(fit_rows)
        for p in ps:
            nb = knn_join(scaler.transform(held), scaler.transform(fit_rows), kmax, p)
            parts.append(nb.withColumn("fold", F.lit(f)).withColumn("p", F.lit(p)))
    neighbors = parts[0]
    for part in parts[1:]:
        neighbors = neighbors.unionByName(part)
    neighbors = materialize(neighbors)
    per_k = neighbors.withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks]))).where(F.col("rank") <= F.col("k"))
    zero = F.col("distance") == 0
    preds = per_k.groupBy("fold", "p", "k", "query_id").agg(
        F.avg("train_label").alias("uniform"),
        F.coalesce(
            F.avg(F.when(zero, F.col("train_label"))),
            F.sum(F.when(~zero, F.col("train_label") / F.col("distance"))) / F.sum(F.when(~zero, 1.0 / F.col("distance"))),
        ).alias("distance"),
    )
    labels = vectors.select(F.col("id").alias("query_id"), "label")
    long = preds.join(labels, "query_id").select(
        "fold", "p", "k", "label",
        F.explode(F.array(*[F.struct(F.lit(w).alias("weights"), F.col(w).alias("prediction")) for w in weights])).alias("c"),
    ).select("fold", "p", "k", "label", "c.weights", "c.prediction")
    fold_mae = long.groupBy("k", "weights", "p", "fold").agg(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"))
    scores = fold_mae.groupBy("k", "weights", "p").agg(F.avg("mae").alias("mean_mae"))
    from pyspark.sql import Window

    order = Window.orderBy("mean_mae", "k", "weights", "p")
    return scores.select(
        F.col("k").cast("int"), "weights", F.col("p").cast("int"), "mean_mae",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def grid_search_job(spark, data_dir, k_folds: int = 5, model_path: str | None = None):
    """Score the kNN grid by mean fold MAE; refit the best candidate on all rows and save it."""
    from sightline.operators.knn_model import KNNModel
    from sightline.session import fresh_table_path

    vectors = fold_vectors(spark, data_dir, k_folds)
    scores = materialize(grid_search(vectors, k_folds))
    best = scores.where(F.col("rank") == 1).first()
    model = KNNModel.fit(vectors, k=best["k"], p=best["p"], weights=best["weights"])
    model.save(model_path or fresh_table_path(spark, "knn_grid_best"))
    return scores


def augmented_training_set(spark, data_dir, factor: float = 3.2, seed: int = 42) -> DataFrame:
    from sightline.operators.augment import augment

    images = labelled_images(spark, data_dir)
    return augment(images, factor, seed)


def augment_training_set_job(spark, data_dir, factor: float = 3.2, seed: int = 42):
    from sightline.operators.augment import AUGMENTED_COLUMNS

    return augmented_training_set(spark, data_dir, factor, seed).select(*AUGMENTED_COLUMNS)


def augment_images_job(spark, data_dir, seed: int = 42):
    """One altered copy of every labelled image, with the alterations that were applied."""
    from sightline.operators.augment import altered_copies

    images = labelled_images(spark, data_dir).select(
        F.col("id").alias("source_id"), "label", "height", "width", "channels", "pixels"
    ).withColumn("copy", F.lit(1))
    return altered_copies(images, seed).select(
        "source_id", "copy", "label", "height", "width", "channels", "angle", "gamma", "flip", "noise_var", "pixels"
    )
