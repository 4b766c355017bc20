"""Label imports, copies of images, doubtful labels and blends on small made-up rows worked out by hand."""

import pytest

from sightline.plans import blending, label_checks
from sightline.sources.label_files import import_label_files

SCORED = "run_id long, id string, copy int, fold int, label double, prediction double"


def test_label_files_are_counted_and_rejects_have_reasons(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    # Deliberately broken lines: a bad number, a conflict, a missing value and one field too many.
    train = ["ID,distance", "00001,2.5", "00001,2.5", " 00002 ,3", "00003,\"1,5\"", "00004,1", "00004,2", "00005,", "00006,1,2", "1,7"]
    (folder / "train_labels.csv").write_text("\n".join(train) + "\n")
    (folder / "public_test_labels.csv").write_text("ID,distance\n00001,nan\n")
    (folder / "notes.csv").write_text("ID,distance\n9,9\n")
    images = spark.createDataFrame([("train", "00001"), ("train", "00002"), ("train", "00009"), ("test", "00001")], "split string, id string")
    report = import_label_files(spark, str(folder), images, str(tmp_path / "labels"), str(tmp_path / "rejects"))
    assert {r.split: tuple(r)[1:] for r in report.collect()} == {"train": (9, 3, 1, 3, 1, 1), "public_test": (1, 1, 0, 0, 0, 0)}
    labels = {(r.split, r.id): r.label for r in spark.read.parquet(str(tmp_path / "labels")).collect()}
    assert labels == {("train", "00001"): 2.5, ("train", "00002"): 3.0, ("train", "1"): 7.0}
    reasons = {(r.id, r.reason) for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert reasons == {("00001", "nan"), ("00003", "comma"), ("00004", "conflicting"), ("00005", "missing"), ("00006", "malformed")}


def test_identical_images_show_leaks_and_label_gaps(spark):
    gray, colour = bytes([1, 2, 3, 4]), bytes(range(12))
    with_alpha = b"".join(colour[i : i + 3] + b"\xff" for i in range(0, 12, 3))
    files = [
        ("train", "00001", 2, 2, 1, gray), ("train", "00002", 2, 2, 1, gray), ("test", "00001", 2, 2, 1, gray), ("train", "00003", 4, 1, 1, gray),
        ("train", "00004", 2, 2, 3, colour), ("train", "00005", 2, 2, 4, with_alpha), ("train", "00006", 2, 2, 1, b"\x01\x02\x03\x05"), ("train", "00007", -1, -1, -1, b""),
    ]
    rows = [(f"file:/data/{split}_images/{i}.png", h, w, c, 0, data) for split, i, h, w, c, data in files]
    files = spark.createDataFrame(rows, "origin string, height int, width int, n_channels int, mode int, data binary")
    labels = spark.createDataFrame([("train", "00001", 2.0), ("train", "00002", 5.0), ("train", "00004", 1.0)], "split string, id string, label double")
    found = {(r.split, r.id): tuple(r)[2:] for r in label_checks.identical_images(files, labels).collect()}
    assert found == {
        ("test", "00001"): (3, "test", "00001", True, None, 3.0),
        ("train", "00001"): (3, "test", "00001", True, 2.0, 3.0),
        ("train", "00002"): (3, "test", "00001", True, 5.0, 3.0),
        ("train", "00004"): (2, "train", "00004", False, 1.0, 0.0),
        ("train", "00005"): (2, "train", "00004", False, None, 0.0),
    }


@pytest.fixture(scope="module")
def scored(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, "a", 0, 0, 2.0, 2.0), (1, "a", 0, 0, 2.0, 2.0), (1, "a", 0, 1, 2.0, 4.0), (2, "a", 0, None, 2.0, 5.0), (3, "a", 0, None, 2.0, 9.0), (3, "a", 1, None, 2.0, 99.0),
        (1, "b", 0, None, 300.0, 3.0), (2, "b", 0, None, 300.0, 4.0), (2, "c", 0, None, None, 1.0), (1, "c", 0, None, None, nan), (2, "d", 0, None, None, inf), (2, "0a", 0, None, 2.0, None),
    ]
    return spark.createDataFrame(rows, SCORED)


def test_suspect_labels_rank_by_distance_from_the_median_run(spark, scored):
    labels = spark.createDataFrame([("train", "a", 2.0), ("public_test", "a", 2.0), ("train", "b", 300.0), ("train", "0a", 1.0)], "split string, id string, label double")
    found = [tuple(r) for r in label_checks.suspect_labels(labels, scored).orderBy("rank").collect()]
    assert found == [(1, "train", "b", 300.0, 2, 3.5, 296.5), (2, "public_test", "a", 2.0, 3, 5.0, 3.0), (3, "train", "a", 2.0, 3, 5.0, 3.0)]


def test_blend_weighs_runs_equally(spark, scored):
    values = label_checks.run_values(scored.where("run_id < 3"))
    blended = blending.blend(values)
    assert {r.id: (r.prediction, r.n_runs, r.is_test) for r in blended.collect()} == {"a": (4.0, 2, False), "b": (3.5, 2, False), "c": (1.0, 1, True)}
    errors = {r.run_id: (r.mae, r.n) for r in blending.blend_errors(values, blended).collect()}
    assert errors == {1: (149.0, 2), 2: (149.5, 2), None: (149.25, 2)}
