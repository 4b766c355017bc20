"""Fitted per-position transforms of feature vectors (``array<double>`` columns).

Fitting aggregates the training rows (Summarizer, approximate or exact quantiles) into at most a
few values per position on the driver; applying them is a vectorised pandas UDF per Arrow batch
(or an MLlib stage), so no data passes through the driver.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from sightline.functions.ordinal import exact_percentiles
from sightline.session import ship_package


def column_stats(df: DataFrame, col: str = "features") -> tuple[np.ndarray, np.ndarray, int]:
    """Per-position mean and population std, and the row count."""
    row = df.select(
        Summarizer.metrics("mean", "variance", "count").summary(array_to_vector(col)).alias("s")
    ).first()["s"]
    n = int(row["count"])
    mean = row["mean"].toArray()
    var = row["variance"].toArray() * ((n - 1) / n if n > 0 else 0.0)
    return mean, np.sqrt(np.maximum(var, 0.0)), n


def affine_udf(shift: np.ndarray, scale: np.ndarray):
    """pandas UDF computing (x - shift) / scale on each vector of a batch."""
    shift = np.asarray(shift, dtype=np.float64)
    scale = np.asarray(scale, dtype=np.float64)

    @pandas_udf(ArrayType(DoubleType()))
    def run(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return x
        m = np.stack([np.asarray(v, dtype=np.float64) for v in x])
        return pd.Series(list((m - shift) / scale))

    return run


class StandardScale:
    """(x - mean) / std per position, with population std learnt on the fit rows (0 counts as 1)."""

    def __init__(self, mean: np.ndarray, std: np.ndarray):
        self.mean = mean
        self.std = np.where(std == 0, 1.0, std)

    @classmethod
    def fit(cls, df: DataFrame, col: str = "features") -> "StandardScale":
        mean, std, _ = column_stats(df, col)
        return cls(mean, std)

    def transform(self, df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
        ship_package(df.sparkSession)
        return df.withColumn(out or col, affine_udf(self.mean, self.std)(F.col(col)))


def long_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.posexplode(col).alias("pos", "v"))


class RobustScale:
    """(x - median) / IQR per position; exact interpolated quartiles of the fit rows, IQR 0 counts as 1."""

    def __init__(self, median: np.ndarray, iqr: np.ndarray):
        self.median = median
        self.iqr = np.where(iqr == 0, 1.0, iqr)

    @classmethod
    def fit(cls, df: DataFrame, col: str = "features") -> "RobustScale":
        q = exact_percentiles(long_values(df, col), ["pos"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75})
        rows = sorted(q.collect(), key=lambda r: r["pos"])
        med = np.array([r["med"] for r in rows])
        iqr = np.array([r["q3"] - r["q1"] for r in rows])
        return cls(med, iqr)

    def transform(self, df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
        ship_package(df.sparkSession)
        return df.withColumn(out or col, affine_udf(self.median, self.iqr)(F.col(col)))


_normal = NormalDist()
PROB_CLIP = 1e-7


def _inverse_normal(q: np.ndarray) -> np.ndarray:
    flat = np.clip(q.ravel(), PROB_CLIP, 1 - PROB_CLIP)
    return np.array([_normal.inv_cdf(float(v)) for v in flat]).reshape(q.shape)


class QuantileNormalize:
    """Empirical CDF per position from up to 1,000 quantiles of the fit rows, then the inverse normal.

    Quantiles come from ``percentile_approx`` (bounded memory per position); equal values share
    the mid CDF, as the average of the forward and backward interpolations.
    """

    def __init__(self, quantiles: np.ndarray, references: np.ndarray):
        self.quantiles = quantiles
        self.references = references

    @classmethod
    def fit(cls, df: DataFrame, col: str = "features", n_quantiles: int = 1000,
            accuracy: int = 100_000) -> "QuantileNormalize":
        n = df.count()
        nq = max(2, min(n_quantiles, n))
        refs = np.linspace(0.0, 1.0, nq)
        q = long_values(df, col).groupBy("pos").agg(
            F.percentile_approx("v", [float(r) for r in refs], accuracy).alias("q")
        )
        rows = sorted(q.collect(), key=lambda r: r["pos"])
        return cls(np.array([np.maximum.accumulate(np.array(r["q"])) for r in rows]), refs)

    def transform(self, df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
        ship_package(df.sparkSession)
        quantiles, refs = self.quantiles, self.references

        @pandas_udf(ArrayType(DoubleType()))
        def run(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return x
            m = np.stack([np.asarray(v, dtype=np.float64) for v in x])
            q = np.empty_like(m)
            for j in range(m.shape[1]):
                qs = quantiles[j]
                fwd = np.interp(m[:, j], qs, refs)
                bwd = -np.interp(-m[:, j], -qs[::-1], -refs[::-1])
                q[:, j] = 0.5 * (fwd + bwd)
            return pd.Series(list(_inverse_normal(q)))

        return df.withColumn(out or col, run(F.col(col)))


def l2_normalize(df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
    """Divide each vector by its Euclidean norm (MLlib Normalizer); zero vectors are unchanged."""
    vec = df.withColumn("_vec", array_to_vector(col))
    normed = Normalizer(p=2.0, inputCol="_vec", outputCol="_normed").transform(vec)
    return normed.withColumn(out or col, vector_to_array("_normed")).drop("_vec", "_normed")
