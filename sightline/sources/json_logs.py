"""Importing the JSON logs that training scripts and searches write, as one table of experiments.

A log is one JSON array. ``{search_id}_{trainer}_trainer_log.json`` holds a search's trials, any other file runs.
Logs indented by four spaces, as the scripts write them, are cut between records, so many tasks read a large one.
A file of any other layout is read as a whole by one task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.session import fresh_table_path, materialize
from sightline.sources.runs import parse_log_time
from sightline.sources.tables import write_table

SEARCH_FILE = r"^(\d+)_.*_trainer_log\.json$"
# What stands between two records of an indented array, and what separates the records once they are cut.
BETWEEN_RECORDS = "\n    },\n"
SEPARATOR = "\x1e"
_FIELDS = (
    "timestamp string, model_name string, parameters map<string,string>, model_params map<string,string>, metrics struct<mae double, r2 double>, "
    "training_time_seconds double, training_time double, training_time_formatted string, additional_info map<string,string>, "
    "iteration long, pipeline string, config struct<load_rgb boolean, downsample_factor long, model_params map<string,string>>, "
    "mae double, r2 double, phase string, trainer string"
)


def _sorted_text(entries: Column) -> Column:
    """A map as text that does not depend on the order of its keys."""
    return F.to_json(F.array_sort(F.map_entries(entries)))


def _comparable(name: str, entries: Column) -> Column:
    """Field ``name`` so that equal records agree: maps, and objects within them, in key order."""
    if name != "additional_info":
        return _sorted_text(entries)
    inner = lambda _, v: F.when(v.startswith("{"), _sorted_text(F.from_json(v, "map<string,string>"))).otherwise(v)
    return _sorted_text(F.transform_values(entries, inner))


def _cut_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Texts between the record ends of every log, with their place and whether they open or close the array."""
    texts = spark.read.option("lineSep", BETWEEN_RECORDS).text(f"{folder}/*.json")
    return texts.select(
        F.col("_metadata.file_name").alias("file"), F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
        F.col("value").rlike(r"^\s*\[").alias("opens"), F.col("value").rlike(r"\n\]\s*$").alias("closes"), "value",
    )


def _stored_records(cut: DataFrame) -> DataFrame:
    """The cut texts stored as JSON objects of their own and read back: (file, records, unreadable)."""
    spark = cut.sparkSession
    begun = F.when(F.col("opens"), F.regexp_replace("value", r"^\s*\[", "")).otherwise(F.col("value"))
    records = F.when(F.col("closes"), F.regexp_replace(begun, r"\]\s*$", "")).otherwise(F.concat(begun, F.lit("}")))
    file = F.regexp_replace(F.to_json(F.struct("file")), r"\}$", "")
    path = fresh_table_path(spark, "log_records")
    cut.select(F.concat(file, F.lit(',"records":['), records, F.lit("]}"))).write.option("lineSep", SEPARATOR).text(path)
    reader = spark.read.schema(f"file string, records array<struct<{_FIELDS}>>, unreadable string")
    return reader.option("lineSep", SEPARATOR).option("columnNameOfCorruptRecord", "unreadable").json(path)


def read_json_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of all ``*.json`` files in ``folder`` with their file; an unreadable file is one row holding its text."""
    folder = folder.rstrip("/")
    cut = _cut_logs(spark, folder)
    stored = _stored_records(cut)
    cuts = cut.groupBy("file").agg(
        F.count("*").alias("texts"), (F.count_if("opens") + F.count_if("closes")).alias("ends"),
        (F.min_by("opens", "place") & F.max_by("closes", "place")).alias("whole"),
    )
    read = stored.where(F.col("unreadable").isNull()).groupBy("file").agg(F.count(F.size("records")).alias("read"))
    in_order = F.col("whole") & (F.col("ends") == 2) & (F.col("read") == F.col("texts"))
    others = [r.file for r in cuts.join(read, "file", "left").where(~F.coalesce(in_order, F.lit(False))).select("file").collect()]
    records = stored.where(F.col("unreadable").isNull() & ~F.col("file").isin(others)).select("file", F.inline("records"))
    records = records.withColumn("unreadable", F.lit(None).cast("string"))
    if not others:
        return records
    reader = spark.read.schema(f"{_FIELDS}, unreadable string").option("multiLine", True).option("columnNameOfCorruptRecord", "unreadable")
    paths = [f"{folder}/" + re.sub(r"([\[\]{}*?\\])", r"\\\1", name) for name in others]
    return records.unionByName(materialize(reader.json(paths).select(F.col("_metadata.file_name").alias("file"), "*")))


def experiments_of(records: DataFrame) -> DataFrame:
    """One flat row per distinct record of a file; what only runs or only trials have is null for the others."""
    maps = {"parameters": F.col("parameters"), "model_params": F.col("model_params"), "additional_info": F.col("additional_info"), "tried": F.col("config.model_params")}
    plain = [c for c in records.columns if c not in (*maps, "config", "unreadable")]
    keyed = records.withColumns({f"{name}_key": _comparable(name, column) for name, column in maps.items()})
    distinct = keyed.withColumns({"rgb": F.col("config.load_rgb"), "downsample": F.col("config.downsample_factor")}).dropDuplicates([*plain, "rgb", "downsample", *[f"{m}_key" for m in maps]])
    search = F.regexp_extract("file", SEARCH_FILE, 1).try_cast("long")
    trial, info = search.isNotNull(), F.col("additional_info")
    params = F.when(trial, F.col("config.model_params")).otherwise(F.coalesce("parameters", "model_params"))
    # A setting of None is written as null.
    texts = F.transform_values(F.coalesce(params, F.create_map().cast("map<string,string>")), lambda _, v: F.coalesce(v, F.lit("None")))
    return distinct.select(
        "file", parse_log_time(F.col("timestamp")).alias("logged_at"), F.when(~trial, F.col("model_name")).alias("model_name"),
        search.alias("search_id"), F.when(trial, F.col("iteration")).alias("iteration"), F.when(trial, F.col("phase")).alias("phase"), texts.alias("params"),
        F.when(trial, F.col("rgb")).otherwise(info["config_rgb"].try_cast("boolean")).alias("rgb"),
        F.when(trial, F.col("downsample")).otherwise(info["config_downsample"].try_cast("long")).alias("downsample"),
        F.when(trial, F.col("mae")).otherwise(F.col("metrics.mae")).alias("mae"),
        F.when(trial, F.col("r2")).otherwise(F.col("metrics.r2")).alias("r2_pct"),
        F.coalesce("training_time_seconds", "training_time", F.lit(0.0)).alias("training_time"),
    )


def import_json_logs(spark: SparkSession, folder: str, target: str, unreadable: str) -> DataFrame:
    """Write the experiments of all logs in ``folder`` to ``target`` and the names of unreadable files to ``unreadable``."""
    records = read_json_logs(spark, folder)
    broken = records.where(F.col("unreadable").isNotNull())
    write_table(broken.select("file", F.lit("not a JSON array of records").alias("reason")).distinct(), unreadable)
    return write_table(experiments_of(records.where(F.col("unreadable").isNull())), target)
