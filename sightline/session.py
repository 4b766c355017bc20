"""Session-level helpers: where jobs write their tables and how they cut lineage."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "sightline.output.dir"


def output_root(spark: SparkSession) -> str:
    """Shared folder that jobs write their tables under.

    Taken from ``sightline.output.dir`` if set, else the session's checkpoint folder, else the
    SQL warehouse folder. On a cluster all three name shared storage.
    """
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    raise ValueError("no output folder configured; set sightline.output.dir")


def fresh_table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unused folder for one run's copy of table ``name``.

    Each run writes to its own folder, so a job never overwrites or deletes earlier output.
    """
    base = (root or output_root(spark)).rstrip("/")
    return f"{base}/{name}/run={uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a DataFrame that later stages read several times.

    Uses a reliable checkpoint when the session names a checkpoint folder, else caches in
    memory and on disk (a lost executor then recomputes its blocks from lineage).
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread_over_slots(df: DataFrame, key: str, sort: bool = False) -> DataFrame:
    """Rows over at least as many partitions as the session has task slots.

    CPU-heavy stages (pixel kernels, tree and boosting passes) are only as parallel as their input's
    partitions. Small tables often arrive as one partition (a single Parquet row group, or a shuffle
    that adaptive execution coalesced), which would run all of that work on one core. Inputs that
    already have enough partitions, as every large table does, and streams are returned unchanged,
    so no shuffle is added at scale. Rows are hashed by ``key``; with ``sort`` they are also sorted
    by it within each partition, which keeps per-partition sampling reproducible. Counting the
    input's partitions plans it (and, under adaptive execution, runs its shuffle stages), so call
    this on scans or materialised tables.
    """
    if df.isStreaming or key not in df.columns:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    spread = df.repartition(slots, key)
    return spread.sortWithinPartitions(key) if sort else spread


_SHIPPED_FLAG = "sightline.package.shipped"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024 * 1024


def cap_arrow_batches(spark: SparkSession) -> None:
    """Bound each Arrow batch sent to Python workers by bytes as well as by record count.

    Image rows range from 8 KB (32x32 gray as doubles) to over 2 MB (300x300 colour), so the default
    10,000-record batch would hold up to 20 GB of pixels in one worker. Kernels hold up to a hundred
    temporary copies of their batch, in every task at once, so a batch is a few megabytes only. A value
    the user set is kept.
    """
    if not spark.conf.get(ARROW_BATCH_BYTES_CONF, None):
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES))


def ship_package(spark: SparkSession) -> None:
    """Prepare the session for this package's Arrow and pandas stages.

    Caps Arrow batches by bytes (see ``cap_arrow_batches``) and makes the package importable by
    Python workers. An installed package (under site-packages) is left alone. A source checkout is
    zipped in memory once per application, written under the session's shared output folder (see
    ``output_root``) through Hadoop's file system API, and added with ``addPyFile``, which is how
    Spark copies code to every executor.
    """
    import io
    import os
    import zipfile

    import sightline

    if spark.conf.get(_SHIPPED_FLAG, "") == "true":
        return
    cap_arrow_batches(spark)
    pkg_dir = os.path.dirname(os.path.abspath(sightline.__file__))
    if "site-packages" in pkg_dir:
        spark.conf.set(_SHIPPED_FLAG, "true")
        return
    buffer = io.BytesIO()
    root = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    target = f"{fresh_table_path(spark, '_code')}/sightline.zip"
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    spark.conf.set(_SHIPPED_FLAG, "true")
