"""The JSON log import on small made-up log files, and the cache of out-of-fold predictions."""

import json
import os


from sightline.plans import training
from sightline.sources.json_logs import import_json_logs, read_json_logs

# Made-up log records: a repeated one with its keys in another order, a NaN, both key spellings and values of every kind.
RUNS = """[
    {"timestamp": "2024-01-02 03:04:05", "model_name": "a.pkl", "parameters": {"p": 1.0, "q": null, "r": true, "s": "sqrt"},
     "metrics": {"mae": 0.25, "r2": 50.0}, "training_time_seconds": 1.5, "additional_info": {"config_rgb": false, "config_downsample": 2, "error_stats": {"x": 1, "y": 2}}},
    {"model_name": "a.pkl", "timestamp": "2024-01-02 03:04:05", "parameters": {"s": "sqrt", "r": true, "q": null, "p": 1.0},
     "metrics": {"r2": 50.0, "mae": 0.25}, "additional_info": {"error_stats": {"y": 2, "x": 1}, "config_downsample": 2, "config_rgb": false}, "training_time_seconds": 1.5},
    {"timestamp": "", "model_name": "b.pkl", "model_params": {"p": 1e-05}, "metrics": {"mae": NaN}, "training_time": 7}
]"""
TRIALS = """[
    {"timestamp": "2024-01-02T03:04:05", "iteration": 1, "config": {"load_rgb": true, "downsample_factor": 4, "model_params": {"depth": 10}}, "mae": 0.5, "r2": 1.0, "phase": "exploration"},
    {"timestamp": "2024-01-02T03:04:05", "iteration": 2, "config": {"load_rgb": true, "downsample_factor": 4, "model_params": {"depth": 10}}, "mae": 0.5, "r2": 1.0, "phase": "exploration"}
]"""


def test_logs_are_imported_once_and_unreadable_files_reported(spark, tmp_path):
    for name, text in {"runs.json": RUNS, "12_rf_trainer_log.json": TRIALS, "torn.json": TRIALS[:90], "empty.json": "[]"}.items():
        (tmp_path / name).write_text(text)
    found = import_json_logs(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "unreadable")).collect()
    assert len(found) == 4
    a, b = (next(r for r in found if r.model_name == name) for name in ("a.pkl", "b.pkl"))
    assert a.params == {"p": "1.0", "q": "None", "r": "true", "s": "sqrt"} and (a.mae, a.r2_pct, a.training_time, a.rgb, a.downsample) == (0.25, 50.0, 1.5, False, 2)
    assert b.params == {"p": "1e-05"} and b.mae != b.mae and (b.logged_at, b.r2_pct, b.training_time, b.rgb) == (None, None, 7.0, None)
    trials = sorted((r.search_id, r.iteration, r.phase, r.params["depth"], r.rgb, r.downsample, r.mae) for r in found if r.search_id)
    assert trials == [(12, i, "exploration", "10", True, 4, 0.5) for i in (1, 2)]
    assert [r.file for r in spark.read.parquet(str(tmp_path / "unreadable")).collect()] == ["torn.json"]


def test_a_large_log_is_read_by_many_tasks(spark, tmp_path):
    # Made-up runs; every third ends in a list, whose bracket does not end the log.
    runs = [{"model_name": f"m{i}", "parameters": {"p": i / 8}, "metrics": {"mae": i / 4}} | ({"additional_info": {"steps": [i]}} if i % 3 else {}) for i in range(3000)]
    (tmp_path / "runs.json").write_text(json.dumps(runs, indent=4))
    (tmp_path / "broken.json").write_text(json.dumps(runs[:50], indent=4).replace('"m7",', '"m7"'))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        records = read_json_logs(spark, str(tmp_path))
        good = records.where("unreadable is null")
        assert good.rdd.getNumPartitions() > 10
        found = {(r.file, r.model_name, r.parameters["p"], r.metrics.mae) for r in good.collect()}
        assert good.count() == 3000 and found == {("runs.json", f"m{i}", str(i / 8), i / 4) for i in range(3000)}
        assert [r.file for r in records.where("unreadable is not null").collect()] == ["broken.json"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_cached_predictions_follow_their_input(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).coalesce(1).write.parquet(path)
    key = lambda params: training.prediction_cache_key(spark.read.parquet(path), params)
    first = key({"k": 4})
    assert first == key({"k": 4}) != key({"k": 5})
    file = next(p for p in (tmp_path / "table").iterdir() if p.name.endswith(".parquet") and not p.name.startswith("."))
    os.utime(file, (1, 1))
    assert key({"k": 4}) != first


def test_unfinished_tables_are_passed_over(spark, tmp_path):
    (tmp_path / "run=1").mkdir()
    assert training.finished_table(spark, str(tmp_path)) is None
    spark.range(3).write.parquet(str(tmp_path / "run=2"))
    assert training.finished_table(spark, str(tmp_path)).endswith("run=2")
