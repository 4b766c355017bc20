"""Image-table jobs: each reads the photo files, cleans them and adds one feature plane or vector.

The gray plane is the ingest conversion (integer luma weights); "unit" planes are then brought
to [0, 1]. Outputs are keyed by (split, id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators import filters as fl
from sightline.operators import images as im
from sightline.sources.photos import clean_images
from sightline.sources.tables import load

KEY = ["split", "id"]


def images_of(spark, data_dir) -> DataFrame:
    return clean_images(load(spark, data_dir, "photo_files"))


def gray_planes(spark, data_dir, unit: bool = True) -> DataFrame:
    return im.gray_plane(images_of(spark, data_dir), unit=unit, out="plane")


def infer_shape_job(spark, data_dir):
    return im.infer_shape(images_of(spark, data_dir))


def unit_range_job(spark, data_dir):
    return im.unit_range(images_of(spark, data_dir)).select("split", "id", "pixels")


def to_gray_job(spark, data_dir, method: str = "ingest"):
    return im.to_gray(images_of(spark, data_dir), method).select("split", "id", "height", "width", "gray")


def truncate_square_job(spark, data_dir):
    return im.truncate_square(images_of(spark, data_dir))


def block_pool_job(spark, data_dir, factor: int = 4, snap: bool = False):
    planes = gray_planes(spark, data_dir, unit=False)
    return im.block_pool(planes, factor, snap).select("split", "id", "side", "pooled")


def sample_pixels_job(spark, data_dir, count: int = 200, seed: int = 42):
    return im.sample_pixels(im.to_gray(images_of(spark, data_dir)), count, seed)


def resize_bilinear_job(spark, data_dir, factor: int = 2):
    gray = im.to_gray(images_of(spark, data_dir))
    return im.resize_bilinear(gray, factor).select("split", "id", "side", "resized")


def rescale_intensity_job(spark, data_dir):
    return fl.rescale_intensity(gray_planes(spark, data_dir), "plane", "out").select(*KEY, F.col("out").alias("plane"))


def gaussian_blur_job(spark, data_dir, sigma: float = 1.0):
    return fl.gaussian_blur(gray_planes(spark, data_dir), "plane", "out", sigma).select(
        *KEY, F.col("out").alias("plane")
    )


def sobel_edges(df: DataFrame, sigma: float = 1.0, per_channel: bool = False) -> DataFrame:
    """Normalised Sobel edges after a Gaussian blur; per channel (R, G, B concatenated) on request."""
    if not per_channel:
        staged = fl.sobel(im.gray_plane(df, unit=True, out="_p"), "_p", "edges", sigma)
        return staged.drop("_p")
    staged = im.unit_range(df, "pixels", "_u")
    parts = []
    for c in range(3):
        plane = F.when(F.col("channels") == 1, F.col("_u")).otherwise(
            F.transform(F.sequence(F.lit(0), F.col("height") * F.col("width") - 1),
                        lambda i, c=c: F.element_at(F.col("_u"), i * 3 + c + 1))
        )
        staged = fl.sobel(staged.withColumn(f"_c{c}", plane), f"_c{c}", f"_e{c}", sigma)
        parts.append(F.col(f"_e{c}"))
    out = F.when(F.col("channels") == 1, parts[0]).otherwise(F.concat(*parts))
    return staged.withColumn("edges", out).drop("_u", *[f"_{k}{c}" for k in "ce" for c in range(3)])


def sobel_edges_job(spark, data_dir, sigma: float = 1.0, per_channel: bool = False):
    return sobel_edges(images_of(spark, data_dir), sigma, per_channel).select(*KEY, F.col("edges").alias("plane"))


def _plane_job(spark, data_dir, op, unit=True, name="plane", **kw):
    return op(gray_planes(spark, data_dir, unit=unit), "plane", "out", **kw).select(*KEY, F.col("out").alias(name))


def prewitt_edges_job(spark, data_dir):
    return _plane_job(spark, data_dir, fl.prewitt)


def roberts_edges_job(spark, data_dir):
    return _plane_job(spark, data_dir, fl.roberts)


def laplacian_job(spark, data_dir):
    return _plane_job(spark, data_dir, fl.laplacian)


def gradient_magnitude_job(spark, data_dir):
    return _plane_job(spark, data_dir, fl.gradient_magnitude, unit=False)


def equalize_job(spark, data_dir):
    return _plane_job(spark, data_dir, fl.equalize)


def lbp_job(spark, data_dir, radius: int = 1):
    return _plane_job(spark, data_dir, fl.lbp, unit=False, name="codes", radius=radius)


def clahe_job(spark, data_dir, clip_limit: float = 0.03):
    return _plane_job(spark, data_dir, fl.clahe, clip_limit=clip_limit)


def canny_edges_job(spark, data_dir, sigma: float = 1.5):
    return _plane_job(spark, data_dir, fl.canny, name="mask", sigma=sigma)


def frangi_ridges_job(spark, data_dir):
    return _plane_job(spark, data_dir, fl.frangi)


def gabor_bank_job(spark, data_dir):
    return _plane_job(spark, data_dir, fl.gabor, name="responses")


def glcm_texture_job(spark, data_dir):
    return _plane_job(spark, data_dir, fl.glcm_texture, unit=False, name="features")


def region_stats_job(spark, data_dir):
    return _plane_job(spark, data_dir, fl.region_stats, unit=False, name="features")


def hog_job(spark, data_dir, orientations: int = 8, cell: int = 8):
    return _plane_job(spark, data_dir, fl.hog, name="features", orientations=orientations, cell=cell)


def vector_edges_job(spark, data_dir):
    gray = im.to_gray(images_of(spark, data_dir))
    return gray.select(*KEY, fl.vector_edges_expr(F.col("gray")).alias("values"))


def morphology_job(spark, data_dir, radius: int = 1):
    staged = fl.morphology(gray_planes(spark, data_dir), "plane", radius)
    planes = {op: F.col("m_" + op) for op in fl.MORPHOLOGY_OPS}
    return fl.long_planes(staged, planes, "op", "plane")


def color_planes_job(spark, data_dir):
    colour = im.unit_range(images_of(spark, data_dir).where(F.col("channels") == 3), "pixels", "_u")
    planes = fl.hsv_yuv_planes(F.col("_u"))
    return fl.long_planes(colour.select("split", "id", "height", "width", "_u"), planes, "plane_name", "plane")


def extract_features_job(spark, data_dir, recipe: str = "final", lbp: bool = False):
    from sightline.operators.features import extract_features

    return extract_features(images_of(spark, data_dir), recipe, lbp).select(*KEY, "features")


def multiscale_features_job(spark, data_dir):
    from sightline.operators.features import multiscale_features

    planes = gray_planes(spark, data_dir, unit=False).where(F.col("height") == F.col("width"))
    return multiscale_features(planes).select(*KEY, "features")


def superpixel_means_job(spark, data_dir):
    from sightline.operators.features import superpixel_features

    return superpixel_features(images_of(spark, data_dir)).select(*KEY, "features")
