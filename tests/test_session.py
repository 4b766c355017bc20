"""Session helpers: spreading small inputs over task slots, tree memory sizing, Arrow batch caps."""

import numpy as np
from pyspark.sql import functions as F

from sightline.operators.filters import apply_kernel
from sightline.session import ARROW_BATCH_BYTES_CONF, cap_arrow_batches, spread_over_slots


def test_small_input_is_spread_and_large_input_kept(spark):
    slots = spark.sparkContext.defaultParallelism
    small = spark.range(100).coalesce(1).withColumn("id", F.col("id").cast("string"))
    spread = spread_over_slots(small, "id", sort=True)
    assert spread.rdd.getNumPartitions() == slots
    assert sorted(r["id"] for r in spread.collect()) == sorted(r["id"] for r in small.collect())
    wide = spark.range(0, 100, numPartitions=slots + 2).withColumn("id", F.col("id").cast("string"))
    assert spread_over_slots(wide, "id") is wide


def test_spread_rows_are_sorted_within_partitions(spark):
    small = spark.range(50).coalesce(1).withColumn("id", F.col("id").cast("string"))
    parts = spread_over_slots(small, "id", sort=True).rdd.glom().collect()
    for part in parts:
        ids = [r["id"] for r in part]
        assert ids == sorted(ids)


def test_arrow_cap_keeps_a_user_value(spark):
    previous = spark.conf.get(ARROW_BATCH_BYTES_CONF, None)
    try:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "1234567")
        cap_arrow_batches(spark)
        assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "1234567"
    finally:
        if previous is None:
            spark.conf.unset(ARROW_BATCH_BYTES_CONF)
        else:
            spark.conf.set(ARROW_BATCH_BYTES_CONF, previous)


def test_kernels_get_small_batches(spark):
    planes = spark.range(2000).coalesce(1).select(
        F.col("id").cast("string").alias("id"), F.lit(32).alias("height"), F.lit(32).alias("width"),
        F.array_repeat(F.col("id").cast("double"), 1024).alias("plane"),
    )
    sizes = apply_kernel(planes, lambda stack: np.full((len(stack), 1), len(stack)), "plane", "size").select(F.max(F.col("size")[0]))
    assert sizes.first()[0] * 1024 * 8 <= 5_000_000
