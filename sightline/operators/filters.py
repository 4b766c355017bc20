"""Neighbourhood filters and image descriptors as DataFrame operators.

Stencils with many taps run as NumPy kernels (``operators.kernels``) inside Arrow-batched pandas
UDFs: Spark higher-order lambdas are interpreted per element, while a batch kernel handles every
same-shape image of an Arrow batch in one array operation. Cheap per-element maps (vector edges,
colour planes) stay Spark expressions. No operator here shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from sightline.operators import kernels as K
from sightline.session import ship_package



def stack_udf(kernel: Callable[[np.ndarray], np.ndarray]):
    """pandas UDF (plane, height, width) -> array, applying ``kernel`` to stacks of same-shape planes."""

    @pandas_udf(ArrayType(DoubleType()))
    def run(plane: pd.Series, h: pd.Series, w: pd.Series) -> pd.Series:
        out: list = [None] * len(plane)
        shapes: dict[tuple[int, int], list[int]] = {}
        for i, key in enumerate(zip(h.to_numpy(), w.to_numpy())):
            shapes.setdefault((int(key[0]), int(key[1])), []).append(i)
        for (hh, ww), rows in shapes.items():
            stack = np.stack([np.asarray(plane.iloc[i], dtype=np.float64).reshape(hh, ww) for i in rows])
            result = np.asarray(kernel(stack)).reshape(len(rows), -1)
            for j, i in enumerate(rows):
                out[i] = result[j]
        return pd.Series(out)

    return run


def per_image(fn: Callable[[np.ndarray], np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """Lift a one-image function to a stack kernel."""
    def kernel(stack: np.ndarray) -> np.ndarray:
        return np.stack([np.asarray(fn(img), dtype=np.float64).ravel() for img in stack])

    return kernel


def apply_kernel(df: DataFrame, kernel, src: str, out: str) -> DataFrame:
    """Add column ``out`` = kernel applied to plane ``src`` of each row."""
    ship_package(df.sparkSession)
    return df.withColumn(out, stack_udf(kernel)(F.col(src), F.col("height"), F.col("width")))


def gaussian_blur(df, src, out, sigma: float):
    """Separable Gaussian blur (rows, then columns), radius floor(4 sigma + 0.5), edge pixels repeat."""
    return apply_kernel(df, partial(K.blur, sigma=sigma), src, out)


def sobel(df, src, out, sigma: float = 0.0):
    """Normalised Sobel magnitude with a mirror border, after an optional Gaussian blur."""
    return apply_kernel(df, lambda s: K.sobel(K.blur(s, sigma)), src, out)


def prewitt(df, src, out):
    return apply_kernel(df, K.prewitt, src, out)


def roberts(df, src, out):
    return apply_kernel(df, K.roberts, src, out)


def laplacian(df, src, out):
    return apply_kernel(df, K.laplacian, src, out)


def gradient_magnitude(df, src, out):
    return apply_kernel(df, K.gradient_magnitude, src, out)


def rescale_intensity(df, src, out):
    return apply_kernel(df, K.rescale, src, out)


def equalize(df, src, out):
    return apply_kernel(df, K.equalize, src, out)


def lbp(df, src, out, radius: int = 1):
    return apply_kernel(df, partial(K.lbp, radius=radius), src, out)


def clahe(df, src, out, clip_limit: float = 0.03):
    return apply_kernel(df, per_image(partial(K.clahe, clip_limit=clip_limit)), src, out)


def canny(df, src, out, sigma: float = 1.0):
    return apply_kernel(df, per_image(partial(K.canny, sigma=sigma)), src, out)


def frangi(df, src, out):
    return apply_kernel(df, per_image(K.frangi), src, out)


def gabor(df, src, out, frequencies=(0.1, 0.4), sigma: float | None = None, border: str = "zero"):
    fn = partial(K.gabor_bank, frequencies=tuple(frequencies), sigma=sigma, border=border)
    return apply_kernel(df, fn, src, out)


def glcm_texture(df, src, out):
    return apply_kernel(df, per_image(K.glcm_features), src, out)


def region_stats(df, src, out):
    return apply_kernel(df, per_image(K.region_stats), src, out)


def hog(df, src, out, orientations: int, cell: int):
    return apply_kernel(df, per_image(partial(K.hog, orientations=orientations, cell=cell)), src, out)


MORPHOLOGY_OPS = K.MORPHOLOGY_OPS


def morphology(df: DataFrame, src: str, radius: int, prefix: str = "m_") -> DataFrame:
    """Add columns ``prefix + op`` for erosion, dilation, opening, closing and both gradients."""
    out = df
    for op in MORPHOLOGY_OPS:
        out = apply_kernel(out, partial(K.MORPHOLOGY[op], radius=radius), src, prefix + op)
    return out


def vector_edges_expr(values: Column) -> Column:
    """|v[i+1] - v[i-1]| along the flat vector; at the ends the missing neighbour is the end value."""
    n = F.size(values)

    def value(i):
        nxt = F.element_at(values, F.least(i + 1, n - 1) + 1)
        prv = F.element_at(values, F.greatest(i - 1, F.lit(0)) + 1)
        return F.abs(nxt - prv)

    return F.transform(F.sequence(F.lit(0), n - 1), value)


def hsv_yuv_planes(pixels: Column) -> dict[str, Column]:
    """Hue, saturation, value and the colour differences U, Vd of unit-range RGB pixels."""
    h, w = F.col("height"), F.col("width")
    def ch(i, c):
        return F.element_at(pixels, i * 3 + c + 1)

    def pixel_map(fn):
        return F.transform(F.sequence(F.lit(0), h * w - 1), lambda i: fn(ch(i, 0), ch(i, 1), ch(i, 2)))

    def hue(r, g, b):
        mx, mn = F.greatest(r, g, b), F.least(r, g, b)
        delta = mx - mn
        h6 = (
            F.when(delta == 0, F.lit(0.0))
            .when(mx == r, F.pmod((g - b) / delta, F.lit(6.0)))
            .when(mx == g, (b - r) / delta + 2.0)
            .otherwise((r - g) / delta + 4.0)
        )
        return h6 / 6.0

    def sat(r, g, b):
        mx, mn = F.greatest(r, g, b), F.least(r, g, b)
        return F.when(mx == 0, F.lit(0.0)).otherwise((mx - mn) / mx)

    def luma(r, g, b):
        return r * 0.299 + g * 0.587 + b * 0.114

    return {
        "H": pixel_map(hue),
        "S": pixel_map(sat),
        "V": pixel_map(lambda r, g, b: F.greatest(r, g, b)),
        "U": pixel_map(lambda r, g, b: (b - luma(r, g, b)) * 0.492),
        "Vd": pixel_map(lambda r, g, b: (r - luma(r, g, b)) * 0.877),
    }


def long_planes(df: DataFrame, planes: dict[str, Column], name_col: str, value_col: str) -> DataFrame:
    """One row per (image, named plane) from a dict of plane columns."""
    entries = F.array(*[F.struct(F.lit(k).alias("n"), v.alias("v")) for k, v in planes.items()])
    return df.select("split", "id", F.explode(entries).alias("_e")).select(
        "split", "id", F.col("_e.n").alias(name_col), F.col("_e.v").alias(value_col)
    )
