"""Principal axes and singular vectors from Gram matrices summed over partitions.

Each partition reduces its rows to a d x d partial Gram matrix (plus sums and a count) in one
NumPy product; Spark adds the partials; the small symmetric eigenproblem is solved on the driver;
projection is a batch matrix product in a pandas UDF. The driver holds O(d²) numbers, never rows.
Beyond ``EXACT_MAX_WIDTH`` columns the full Gram matrix is replaced by randomised subspace
iteration, whose partial products are d x (k + 10).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from sightline.operators.scaling import column_stats
from sightline.session import ship_package


EXACT_MAX_WIDTH = 1024
OVERSAMPLE = 10
POWER_ITERATIONS = 6


def _partial_products(df: DataFrame, col: str, shift, right, mode: str) -> tuple[np.ndarray, int]:
    """Sum over partitions of X^T X (mode 'gram'), X^T (X R) ('left') or (X R)^T (X R) ('small').

    X is the row matrix of ``col`` minus ``shift``. Each partition emits its partial result as rows
    keyed by row index; the rows are summed per key, so no single task or record holds them all.
    """
    ship_package(df.sparkSession)

    def partial(batches):
        acc = None
        n = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            m = np.stack([np.asarray(v, dtype=np.float64) for v in pdf[col]])
            if shift is not None:
                m = m - shift
            if mode == "gram":
                g = m.T @ m
            elif mode == "left":
                g = m.T @ (m @ right)
            else:
                y = m @ right
                g = y.T @ y
            acc = g if acc is None else acc + g
            n += m.shape[0]
        if acc is not None:
            yield pd.DataFrame({"r": np.arange(acc.shape[0], dtype=np.int64), "n": n, "v": list(acc)})

    parts = df.select(col).mapInPandas(partial, "r long, n long, v array<double>")
    summed = parts.groupBy("r").agg(F.sum("n").alias("n"), Summarizer.sum(array_to_vector("v")).alias("v"))
    rows = sorted(summed.collect(), key=lambda r: r["r"])
    if not rows:
        raise ValueError("no rows to fit on")
    return np.stack([r["v"].toArray() for r in rows]), int(rows[0]["n"])


def gram(df: DataFrame, col: str = "features", center: np.ndarray | None = None) -> tuple[np.ndarray, int]:
    """Sum over rows of (x - center)(x - center)^T, and the row count."""
    shift = None if center is None else np.asarray(center, dtype=np.float64)
    return _partial_products(df, col, shift, None, "gram")


def randomized_top_eigen(df: DataFrame, col: str, k: int, d: int, center: np.ndarray | None,
                         seed: int = 42, iterations: int = POWER_ITERATIONS) -> tuple[np.ndarray, np.ndarray, int]:
    """Leading eigenpairs of X^T X by subspace iteration (Halko, Martinsson and Tropp 2011).

    Every pass over the rows moves only d x (k + oversampling) partial products.
    """
    from sightline.session import materialize

    rows = materialize(df.select(col))
    shift = None if center is None else np.asarray(center, dtype=np.float64)
    width = min(d, k + OVERSAMPLE)
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(d, width)))
    for _ in range(iterations):
        z, _ = _partial_products(rows, col, shift, q, "left")
        q, _ = np.linalg.qr(z)
    small, n = _partial_products(rows, col, shift, q, "small")
    values, vectors = np.linalg.eigh(small)
    order = np.argsort(values)[::-1][:k]
    return values[order], fix_signs(q @ vectors[:, order]), n


def fix_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude entry is positive."""
    idx = np.argmax(np.abs(vectors), axis=0)
    signs = np.sign(vectors[idx, np.arange(vectors.shape[1])])
    signs[signs == 0] = 1.0
    return vectors * signs


def _top_eigen(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(values)[::-1][:k]
    return values[order], fix_signs(vectors[:, order])


def project_udf(axes: np.ndarray, center: np.ndarray | None):
    axes = np.asarray(axes, dtype=np.float64)
    shift = None if center is None else np.asarray(center, dtype=np.float64)

    @pandas_udf(ArrayType(DoubleType()))
    def run(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return x
        m = np.stack([np.asarray(v, dtype=np.float64) for v in x])
        if shift is not None:
            m = m - shift
        return pd.Series(list(m @ axes))

    return run


class PCA:
    """Centred projection on the leading eigenvectors of the population covariance (no whitening)."""

    def __init__(self, mean: np.ndarray, components: np.ndarray, variances: np.ndarray, total: float):
        self.mean = mean
        self.components = components
        self.variances = variances
        self.total_variance = total

    @classmethod
    def fit(cls, df: DataFrame, k: int, col: str = "features") -> "PCA":
        mean, std, _ = column_stats(df, col)
        d = mean.size
        k = min(k, d)
        if d > EXACT_MAX_WIDTH and k < d:
            values, vectors, n = randomized_top_eigen(df, col, k, d, mean)
            return cls(mean, vectors, values / n, float(np.sum(std ** 2)))
        g, n = gram(df, col, center=mean)
        cov = g / n
        values, vectors = _top_eigen(cov, k)
        return cls(mean, vectors, values, float(np.trace(cov)))

    def explained_ratio(self) -> np.ndarray:
        return self.variances / self.total_variance if self.total_variance > 0 else np.zeros_like(self.variances)

    def transform(self, df: DataFrame, col: str = "features", out: str = "components") -> DataFrame:
        ship_package(df.sparkSession)
        return df.withColumn(out, project_udf(self.components, self.mean)(F.col(col)))


class TruncatedSVD:
    """Uncentred projection on the leading right singular vectors (eigenvectors of X^T X)."""

    def __init__(self, components: np.ndarray, singular_values: np.ndarray):
        self.components = components
        self.singular_values = singular_values

    @classmethod
    def fit(cls, df: DataFrame, k: int, col: str = "features") -> "TruncatedSVD":
        first = df.select(F.size(col).alias("d")).head()
        d = int(first["d"]) if first else 0
        k = min(k, d)
        if d > EXACT_MAX_WIDTH and k < d:
            values, vectors, _ = randomized_top_eigen(df, col, k, d, None)
            return cls(vectors, np.sqrt(np.maximum(values, 0.0)))
        g, _ = gram(df, col)
        values, vectors = _top_eigen(g, k)
        return cls(vectors, np.sqrt(np.maximum(values, 0.0)))

    def transform(self, df: DataFrame, col: str = "features", out: str = "components") -> DataFrame:
        ship_package(df.sparkSession)
        return df.withColumn(out, project_udf(self.components, None)(F.col(col)))


def variance_curve(df: DataFrame, col: str = "features", target: float = 0.95) -> DataFrame:
    """Explained and cumulative variance share of every principal component, and the first to reach ``target``."""
    pca = PCA.fit(df, k=10**9, col=col)
    ratios = pca.explained_ratio()
    cumulative = np.cumsum(ratios)
    reach = int(np.argmax(cumulative >= target)) if (cumulative >= target).any() else -1
    rows = [(i + 1, float(r), float(c), i == reach) for i, (r, c) in enumerate(zip(ratios, cumulative))]
    return df.sparkSession.createDataFrame(
        rows, "component int, explained double, cumulative double, reaches_95 boolean"
    )
