"""Operators on small hand-built rows, checked against hand-computed values and NumPy brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.functions.ordinal import exact_percentiles, with_ordinal
from sightline.operators import filters as fl
from sightline.operators import images as im
from sightline.operators import kernels as K
from sightline.operators.projection import PCA, TruncatedSVD
from sightline.operators.scaling import RobustScale, StandardScale, l2_normalize
from sightline.plans import diagnostics as dg
from sightline.plans import experiments as ex
from sightline.sources.predictions import submission_rows

IMG = "split string, id string, height int, width int, channels int, pixels array<double>"


def images(spark, rows):
    return spark.createDataFrame(rows, IMG)


def test_infer_shape_lengths(spark):
    rows = [("t", "a", 30, 30, 1, [1.0] * 900), ("t", "b", 30, 30, 3, [1.0] * 2700), ("t", "c", 1, 901, 1, [1.0] * 901)]
    got = {r["id"]: r for r in im.infer_shape(images(spark, rows)).collect()}
    assert (got["a"]["side"], got["a"]["channels"], got["a"]["accepted"]) == (30, 1, True)
    assert (got["b"]["side"], got["b"]["channels"], got["b"]["accepted"]) == (30, 3, True)
    assert (got["c"]["side"], got["c"]["accepted"]) == (None, False)


def test_unit_range_keeps_unit_images(spark):
    rows = [("t", "one", 1, 2, 1, [0.5, 1.0]), ("t", "byte", 1, 2, 1, [0.0, 255.0]), ("t", "neg", 1, 2, 1, [-0.5, 0.5])]
    got = {r["id"]: r["pixels"] for r in im.unit_range(images(spark, rows)).collect()}
    assert got == {"one": [0.5, 1.0], "byte": [0.0, 1.0], "neg": [0.0, 0.5]}


def test_to_gray_ingest_rounding(spark):
    rgb = [10.0, 200.0, 30.0, 255.0, 255.0, 255.0]
    got = im.to_gray(images(spark, [("t", "x", 1, 2, 3, rgb)])).first()["gray"]
    expect = [math.floor((19595 * r + 38470 * g + 7471 * b + 32768) / 65536) for r, g, b in [rgb[:3], rgb[3:]]]
    assert got == expect


def test_truncate_square_colour(spark):
    got = im.truncate_square(images(spark, [("t", "x", 32, 32, 3, [float(i) for i in range(3072)])])).first()
    assert got["side"] == 55 and got["values"] == [float(i) for i in range(3025)]


@pytest.mark.parametrize("factor,snap,side_out", [(2, False, 5), (3, False, 3), (4, True, 2), (1, False, 10)])
def test_block_pool_matches_numpy(spark, factor, snap, side_out):
    plane = np.arange(100, dtype=float)
    df = spark.createDataFrame([("t", "x", 10, 10, 1, plane.tolist(), plane.tolist())], IMG + ", plane array<double>")
    got = im.block_pool(df, factor, snap).first()
    f = {4: 5}.get(factor, factor) if snap else factor
    t = 10 // f
    expect = plane.reshape(10, 10)[: t * f, : t * f].reshape(t, f, t, f).mean(axis=(1, 3)).ravel() if t < 10 else plane
    assert got["side"] == side_out
    np.testing.assert_allclose(got["pooled"], expect)


def test_constant_image_filters_are_zero():
    x = np.full((1, 6, 6), 0.4)
    for kernel in (K.sobel, K.prewitt, K.roberts, K.laplacian):
        np.testing.assert_allclose(kernel(x), 0.0, atol=1e-12)
    np.testing.assert_allclose(K.blur(x, 2.0), x)
    np.testing.assert_allclose(K.equalize(x), 1.0)
    np.testing.assert_allclose(K.rescale(x), 0.0)
    assert np.isfinite(K.glcm_features(x[0])).all()


def test_laplacian_of_ramp_is_zero_inside():
    ramp = np.tile(np.arange(8, dtype=float), (8, 1))[None]
    assert np.allclose(K.laplacian(ramp)[0, 1:-1, 1:-1], 0.0)


def test_morphology_order_laws():
    rng = np.random.default_rng(3)
    x = rng.random((2, 9, 9))
    m = K.morphology(x, 1)
    assert (m["erode"] <= x).all() and (x <= m["dilate"]).all()
    assert (m["open"] <= x + 1e-12).all() and (x <= m["close"] + 1e-12).all()


def test_sobel_against_direct_formula():
    rng = np.random.default_rng(1)
    img = rng.random((5, 7))
    h, w = img.shape

    def p(y, x):
        return img[min(max(y, -1 - y if y < 0 else y), h - 1) if y >= 0 else -1 - y, (x if 0 <= x < w else (-1 - x if x < 0 else 2 * w - 1 - x))]

    out = np.zeros_like(img)
    for y in range(h):
        for x in range(w):
            yy = lambda v: v if 0 <= v < h else (-1 - v if v < 0 else 2 * h - 1 - v)
            xx = lambda v: v if 0 <= v < w else (-1 - v if v < 0 else 2 * w - 1 - v)
            s = (0.25, 0.5, 0.25)
            gx = sum(s[d + 1] * (img[yy(y + d), xx(x + 1)] - img[yy(y + d), xx(x - 1)]) for d in (-1, 0, 1))
            gy = sum(s[d + 1] * (img[yy(y + 1), xx(x + d)] - img[yy(y - 1), xx(x + d)]) for d in (-1, 0, 1))
            out[y, x] = math.sqrt((gx * gx + gy * gy) / 2)
    np.testing.assert_allclose(K.sobel(img[None])[0], out)


def test_filter_udf_runs_per_shape(spark):
    rows = [("t", "a", 4, 4, 1, [float(i) for i in range(16)]), ("t", "b", 3, 5, 1, [float(i % 4) for i in range(15)])]
    df = images(spark, rows).withColumn("plane", F.col("pixels"))
    got = {r["id"]: r["out"] for r in fl.laplacian(df, "plane", "out").collect()}
    for rid, h, w, px in [(r[1], r[2], r[3], r[5]) for r in rows]:
        np.testing.assert_allclose(got[rid], K.laplacian(np.array(px).reshape(1, h, w)).ravel())


def test_lbp_codes_are_in_range():
    rng = np.random.default_rng(5)
    codes = K.lbp(rng.integers(0, 255, (2, 8, 8)).astype(float), 1)
    assert set(np.unique(codes)) <= set(range(10))
    assert (K.lbp(np.full((1, 5, 5), 7.0), 1)[0, 1:-1, 1:-1] == 8).all()


def test_color_planes_match_colorsys(spark):
    import colorsys

    px = [0.2, 0.4, 0.6, 0.9, 0.1, 0.1, 0.5, 0.5, 0.5]
    df = spark.createDataFrame([("t", "x", 1, 3, 3, px)], IMG)
    planes = fl.hsv_yuv_planes(F.col("pixels"))
    row = df.select(*[v.alias(k) for k, v in planes.items()]).first()
    for i in range(3):
        h, s, v = colorsys.rgb_to_hsv(*px[3 * i: 3 * i + 3])
        assert row["H"][i] == pytest.approx(h) and row["S"][i] == pytest.approx(s) and row["V"][i] == pytest.approx(v)


def test_vector_edges_ends(spark):
    df = spark.createDataFrame([([1.0, 4.0, 2.0, 8.0],)], "v array<double>")
    assert df.select(fl.vector_edges_expr(F.col("v")).alias("e")).first()["e"] == [3.0, 1.0, 4.0, 6.0]


def vectors(spark, rows):
    return spark.createDataFrame(rows, "id string, label double, features array<double>")


def test_standard_scale_population_std(spark):
    df = vectors(spark, [("a", 0.0, [1.0, 5.0]), ("b", 0.0, [3.0, 5.0])])
    out = {r["id"]: r["features"] for r in StandardScale.fit(df).transform(df).collect()}
    assert out == {"a": [-1.0, 0.0], "b": [1.0, 0.0]}


def test_robust_scale_quartiles(spark):
    vals = [1.0, 2.0, 4.0, 8.0, 16.0]
    df = vectors(spark, [(str(i), 0.0, [v]) for i, v in enumerate(vals)])
    scaler = RobustScale.fit(df)
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    assert scaler.median[0] == pytest.approx(med) and scaler.iqr[0] == pytest.approx(q3 - q1)


def test_l2_normalize_keeps_zero(spark):
    df = vectors(spark, [("a", 0.0, [3.0, 4.0]), ("z", 0.0, [0.0, 0.0])])
    out = {r["id"]: r["features"] for r in l2_normalize(df).collect()}
    assert out["a"] == pytest.approx([0.6, 0.8]) and out["z"] == [0.0, 0.0]


def test_pca_and_svd_match_numpy(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(60, 5)) * np.array([5, 3, 2, 1, 0.5])
    df = vectors(spark, [(str(i), 0.0, x[i].tolist()) for i in range(60)]).repartition(3)
    pca = PCA.fit(df, 3)
    xc = x - x.mean(0)
    w, v = np.linalg.eigh(xc.T @ xc / 60)
    v = v[:, ::-1][:, :3]
    v = v * np.sign(v[np.argmax(np.abs(v), axis=0), range(3)])
    np.testing.assert_allclose(pca.components, v, atol=1e-8)
    np.testing.assert_allclose(pca.variances, w[::-1][:3])
    svd = TruncatedSVD.fit(df, 2)
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    np.testing.assert_allclose(svd.singular_values, s[:2])


def test_ordinal_with_a_hot_group(spark):
    rows = [("hot", float(i % 97), i) for i in range(3000)] + [("cold", float(i), i) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, v double, k int").repartition(6)
    got = with_ordinal(df, [F.col("v"), F.col("k")], ["g"], buckets=16).collect()
    for g in ("hot", "cold"):
        mine = sorted(((r["v"], r["k"]), r["ordinal"]) for r in got if r["g"] == g)
        assert [o for _, o in mine] == list(range(len(mine)))


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    vals = rng.normal(size=1001).round(3)
    df = spark.createDataFrame([("a", float(v)) for v in vals] + [("b", 1.0), ("b", 2.0)], "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"med": 0.5, "p90": 0.9}, buckets=8).collect()}
    assert got["a"]["med"] == pytest.approx(np.percentile(vals, 50)) and got["a"]["p90"] == pytest.approx(np.percentile(vals, 90))
    assert got["b"]["med"] == pytest.approx(1.5)


SCORED = "run_id bigint, id string, copy int, fold int, label double, prediction double"


def test_regression_metrics_hand_case(spark):
    df = spark.createDataFrame([(1, "a", 0, None, 1.0, 1.0), (1, "b", 0, None, 2.0, 2.0), (1, "c", 0, None, 3.0, 4.0),
                                (1, "c", 0, None, 3.0, 4.0), (1, "d", 0, None, None, 2.0), (1, "e", 0, None, 2.0, float("nan"))], SCORED)
    row = dg.regression_metrics(dg.residuals(df)).first()
    assert row["n"] == 3 and row["mae"] == pytest.approx(1 / 3) and row["r2"] == pytest.approx(0.5) and row["r2_pct"] == pytest.approx(50)


def test_error_by_range_edges(spark):
    df = spark.createDataFrame([(1, "a", 0, None, 1.0, 1.1), (1, "b", 0, None, 5.0, 5.0)], SCORED)
    rows = dg.error_by_range(dg.residuals(df)).collect()
    assert [(r["range_low"], r["n"]) for r in rows] == [(100, 1)]


def test_smoothed_error_brute_force(spark):
    rng = np.random.default_rng(9)
    n = 37
    labels = rng.integers(0, 5, n).astype(float)
    preds = labels + rng.normal(size=n)
    df = spark.createDataFrame([(1, f"{i:03d}", 0, None, float(labels[i]), float(preds[i])) for i in range(n)], SCORED)
    got = sorted(dg.smoothed_error(dg.residuals(df), min_block=8).collect(), key=lambda r: r["rank"])
    order = sorted(range(n), key=lambda i: (labels[i], f"{i:03d}"))
    a = np.abs(preds - labels)[order]
    sigma = max(10, n // 50)
    r = int(math.floor(4 * sigma + 0.5))
    w = np.exp(-np.arange(-r, r + 1) ** 2 / (2 * sigma ** 2))
    w /= w.sum()
    ext = np.pad(a, r, mode="symmetric")
    expect = np.convolve(ext, w, mode="valid")
    np.testing.assert_allclose([g["smoothed"] for g in got], expect)


def test_overfit_points_hand_case(spark):
    from sightline.plans.diagnostics import _points

    df = spark.createDataFrame([(1.0, 1.5)], "s double, g double")
    row = df.select(_points(F.col("s"), [(2.0, 3), (1.0, 2), (0.5, 1)]).alias("f"),
                    _points(F.col("g"), [(3.0, 3), (1.5, 2), (0.5, 1)]).alias("g")).first()
    assert (row["f"], row["g"]) == (1, 1)


TRIALS = ("trainer string, search_id bigint, iteration bigint, timestamp string, load_rgb boolean, "
          "downsample_factor bigint, model_params map<string,string>, mae double, r2 double, training_time double, phase string")


def test_running_best_hand_case(spark):
    rows = [("xgb", 1, i + 1, f"2024-01-01 00:00:0{i}", False, 2, {}, m, 0.0, 1.0, "exploration")
            for i, m in enumerate([0.3, 0.2, 0.25])]
    got = sorted(ex.running_best(spark.createDataFrame(rows, TRIALS)).collect(), key=lambda r: r["iteration"])
    assert [r["prior_best"] for r in got] == [None, 0.3, 0.2]
    assert [r["improved"] for r in got] == [True, True, False]


def test_submission_positions(spark):
    preds = spark.createDataFrame([(f"{i:05d}", float(i)) for i in range(1001)], "id string, prediction double")
    got = {r["Distance"]: r["ID"] for r in submission_rows(preds, positional=True).collect()}
    assert got[7.0] == "007" and got[1000.0] == "1000"


def test_ordinal_sizes_buckets_from_data(spark):
    rows = [("hot", float(i % 13), i) for i in range(500)] + [("cold", 1.0, 0)]
    df = spark.createDataFrame(rows, "g string, v double, k int")
    got = with_ordinal(df, [F.col("v"), F.col("k")], ["g"], rows_per_bucket=60).collect()
    mine = sorted(((r["v"], r["k"]), r["ordinal"]) for r in got if r["g"] == "hot")
    assert [o for _, o in mine] == list(range(500))


def test_untried_candidates(spark):
    trials = spark.createDataFrame([("rf", False, 2, {"a": "1", "b": "2"})],
                                   "trainer string, load_rgb boolean, downsample_factor bigint, model_params map<string,string>")
    cands = spark.createDataFrame([("rf", False, 2, {"b": "2", "a": "1"}), ("rf", False, 2, {"a": "1.0", "b": "2"})],
                                  "trainer string, load_rgb boolean, downsample_factor bigint, model_params map<string,string>")
    left = ex.untried(cands, trials).collect()
    assert [r["model_params"]["a"] for r in left] == ["1.0"]
