"""Shape, colour and size operators on image tables.

Input rows carry ``height``, ``width``, ``channels`` and a flat ``pixels`` array (row-major,
channels interleaved, RGB). Every operator adds or replaces array columns with Spark expressions;
none of them shuffles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from sightline.functions.keyed import keyed_uniform
from sightline.session import ship_package

# Integer luma weights of the ingest conversion: 0.299, 0.587, 0.114 scaled by 2^16, with rounding.
INGEST_WEIGHTS = (19595, 38470, 7471)
INGEST_ROUND = 32768
INGEST_SCALE = 65536
# Floating weights of the two other gray conversions.
LUMA709_WEIGHTS = (0.2125, 0.7154, 0.0721)
LUMA601_WEIGHTS = (0.299, 0.587, 0.114)


def gray_expr(pixels: Column, h: Column, w: Column, channels: Column, method: str = "ingest") -> Column:
    """One gray plane from RGB pixels; a one-channel image is returned unchanged."""
    def channel(i, c):
        return F.element_at(pixels, i * 3 + c + 1)

    if method == "ingest":
        a, b, c = INGEST_WEIGHTS
        conv = lambda i: F.floor(
            (channel(i, 0) * a + channel(i, 1) * b + channel(i, 2) * c + INGEST_ROUND) / INGEST_SCALE
        ).cast("double")
    elif method in ("luma709", "luma601"):
        a, b, c = LUMA709_WEIGHTS if method == "luma709" else LUMA601_WEIGHTS
        conv = lambda i: channel(i, 0) * a + channel(i, 1) * b + channel(i, 2) * c
    elif method == "mean":
        conv = lambda i: (channel(i, 0) + channel(i, 1) + channel(i, 2)) / 3.0
    else:
        raise ValueError(f"unknown gray method {method!r}")
    colour = F.transform(F.sequence(F.lit(0), h * w - 1), conv)
    return F.when(channels == 1, pixels).otherwise(colour)


def to_gray(images: DataFrame, method: str = "ingest", out: str = "gray") -> DataFrame:
    """Add a gray plane ``out`` (height*width values) by the chosen weighting."""
    return images.withColumn(
        out, gray_expr(F.col("pixels"), F.col("height"), F.col("width"), F.col("channels"), method)
    )


def unit_range_expr(values: Column) -> Column:
    """Divide by 255 only if the largest value exceeds 1, then clip to [0, 1]."""
    scaled = F.when(F.array_max(values) > 1, F.transform(values, lambda v: v / 255.0)).otherwise(values)
    return F.transform(scaled, lambda v: F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0)))


def unit_range(images: DataFrame, col: str = "pixels", out: str | None = None) -> DataFrame:
    return images.withColumn(out or col, unit_range_expr(F.col(col)))


def gray_plane(images: DataFrame, unit: bool = True, out: str = "plane") -> DataFrame:
    """The ingest gray plane, optionally brought to the unit range."""
    gray = gray_expr(F.col("pixels"), F.col("height"), F.col("width"), F.col("channels"), "ingest")
    return images.withColumn(out, unit_range_expr(gray) if unit else gray)


def infer_shape(images: DataFrame, force_grayscale: bool = False) -> DataFrame:
    """Side and colour mode from the flat length alone; lengths that are no square are rejected."""
    n = F.size("pixels")
    colour_side = F.floor(F.sqrt(n / 3.0)).cast("int")
    is_colour = (n > 0) & (n == 3 * colour_side * colour_side) & F.lit(not force_grayscale)
    gray_side = F.floor(F.sqrt(n.cast("double"))).cast("int")
    accepted = is_colour | (gray_side * gray_side == n)
    return images.select(
        "split", "id", n.cast("int").alias("n_values"),
        F.when(is_colour, colour_side).when(accepted, gray_side).alias("side"),
        F.when(is_colour, F.lit(3)).when(accepted, F.lit(1)).alias("channels"),
        accepted.alias("accepted"),
    )


def truncate_square(images: DataFrame, col: str = "pixels") -> DataFrame:
    """Keep the first floor(sqrt(L))^2 values of a flat vector."""
    side = F.floor(F.sqrt(F.size(col).cast("double"))).cast("int")
    return images.select("split", "id", side.alias("side"), F.slice(col, 1, side * side).alias("values"))


def snapped_factor(side: Column, factor: int) -> Column:
    """Divisor of ``side`` nearest to ``factor`` among divisors below 2*factor (ties: the smaller)."""
    divisors = F.filter(F.sequence(F.lit(1), side), lambda d: (F.pmod(side, d) == 0) & (d < 2 * factor))
    scale = 1 << 20
    keyed = F.transform(divisors, lambda d: F.abs(d - factor) * scale + d)
    return F.coalesce(F.pmod(F.array_min(keyed), F.lit(scale)), F.lit(factor)).cast("int")


def _pool_plane(plane: np.ndarray, side: int, f: int) -> np.ndarray:
    t = side // f
    if side <= t:
        return plane
    img = plane.reshape(side, side)[: t * f, : t * f]
    return img.reshape(t, f, t, f).mean(axis=(1, 3)).ravel()


@pandas_udf(ArrayType(DoubleType()))
def _pool_udf(plane: pd.Series, side: pd.Series, factor: pd.Series) -> pd.Series:
    return pd.Series([
        _pool_plane(np.asarray(p, dtype=np.float64), int(s), int(f)) for p, s, f in zip(plane, side, factor)
    ])


def block_pool(images: DataFrame, factor: int, snap: bool = False, plane: str = "plane",
               out: str = "pooled") -> DataFrame:
    """Shrink square planes by averaging f x f blocks after cropping to the top-left t*f square.

    t = side // f; a plane with side <= t is returned unchanged. With ``snap``, f becomes the
    divisor of the side nearest to f among divisors below 2f (ties: the smaller). Non-square
    images are left out.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")
    ship_package(images.sparkSession)
    square = images.where(F.col("height") == F.col("width"))
    side = F.col("height")
    staged = square.withColumn("_f", snapped_factor(side, factor) if snap else F.lit(factor))
    t = F.floor(side / F.col("_f")).cast("int")
    return (
        staged.withColumn("side", F.when(side <= t, side).otherwise(t))
        .withColumn(out, _pool_udf(F.col(plane), side, F.col("_f")))
        .drop("_f")
    )


def pixel_positions(n: Column, count: int, seed: int) -> Column:
    """The ``count`` offsets in [0, n) with the smallest keyed numbers, in increasing order of them."""
    keyed = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda o: F.struct(keyed_uniform(seed, o.cast("string"), 0, "pixel").alias("u"), o.alias("o")),
    )
    return F.slice(F.transform(F.array_sort(keyed), lambda s: s["o"]), 1, count)


def sample_pixels(planes: DataFrame, count: int = 200, seed: int = 42, plane: str = "gray") -> DataFrame:
    """The same seeded pixel positions from every plane of the most frequent length."""
    n = F.size(plane)
    lengths = planes.groupBy(n.alias("_n")).agg(F.count(F.lit(1)).alias("_c"))
    mode = lengths.orderBy(F.col("_c").desc(), F.col("_n").desc()).limit(1)
    positions = mode.select("_n", pixel_positions(F.col("_n"), count, seed).alias("_pos"))
    kept = planes.withColumn("_n", n).join(F.broadcast(positions), "_n")
    return kept.select(
        "split", "id", F.transform("_pos", lambda o: F.element_at(F.col(plane), o + 1)).alias("sampled")
    )


def _triangle_weights(size_in: int, size_out: int) -> list[tuple[int, np.ndarray]]:
    scale = size_in / size_out
    support = max(scale, 1.0)
    rows = []
    for x in range(size_out):
        centre = (x + 0.5) * scale
        lo = max(int(centre - support + 0.5), 0)
        hi = min(int(centre + support + 0.5), size_in)
        i = np.arange(lo, hi, dtype=np.float64)
        wt = np.clip(1.0 - np.abs((i + 0.5 - centre) / support), 0.0, None)
        rows.append((lo, wt / wt.sum()))
    return rows


def resize_plane(plane: np.ndarray, h: int, w: int, out_h: int, out_w: int) -> np.ndarray:
    """One flat 0-255 plane brought to ``out_h`` x ``out_w``, rounded to whole values after each pass."""
    img = plane.reshape(h, w)
    horizontal = np.empty((h, out_w))
    for x, (lo, wt) in enumerate(_triangle_weights(w, out_w)):
        horizontal[:, x] = img[:, lo:lo + wt.size] @ wt
    horizontal = np.clip(np.floor(horizontal + 0.5), 0, 255)
    out = np.empty((out_h, out_w))
    for y, (lo, wt) in enumerate(_triangle_weights(h, out_h)):
        out[y, :] = wt @ horizontal[lo:lo + wt.size, :]
    return np.clip(np.floor(out + 0.5), 0, 255).ravel()


@pandas_udf(ArrayType(DoubleType()))
def _resize_udf(plane: pd.Series, h: pd.Series, w: pd.Series, factor: pd.Series) -> pd.Series:
    return pd.Series([
        resize_plane(np.asarray(p, dtype=np.float64), int(a), int(b), max(int(a) // int(f), 1), max(int(b) // int(f), 1))
        for p, a, b, f in zip(plane, h, w, factor)
    ])


@pandas_udf(ArrayType(DoubleType()))
def _fit_udf(plane: pd.Series, h: pd.Series, w: pd.Series, out_h: pd.Series, out_w: pd.Series) -> pd.Series:
    return pd.Series([
        p if (a, b) == (c, d) else resize_plane(np.asarray(p, dtype=np.float64), int(a), int(b), int(c), int(d))
        for p, a, b, c, d in zip(plane, h, w, out_h, out_w)
    ])


def fit_to_shape(images: DataFrame, shape: DataFrame, plane: str = "pixels") -> DataFrame:
    """Bring 0-255 planes to the one height and width in ``shape``; planes of that size are unchanged."""
    ship_package(images.sparkSession)
    target = F.broadcast(shape.select(F.col("height").alias("_h"), F.col("width").alias("_w")))
    fitted = images.crossJoin(target).withColumn(plane, _fit_udf(F.col(plane).cast("array<double>"), "height", "width", "_h", "_w"))
    return fitted.withColumns({"height": F.col("_h"), "width": F.col("_w")}).drop("_h", "_w")


def resize_bilinear(images: DataFrame, factor: int, plane: str = "gray", out: str = "resized") -> DataFrame:
    """Resize 0-255 planes to side // factor with a triangle filter widened by the scale.

    Rows are resampled horizontally then vertically, rounding to whole values after each pass.
    """
    ship_package(images.sparkSession)
    return images.withColumn(
        out, _resize_udf(F.col(plane), F.col("height"), F.col("width"), F.lit(factor))
    ).withColumn("side", F.greatest(F.floor(F.col("height") / factor), F.lit(1)).cast("int"))
