"""Exact positions and order statistics without sending a whole group to one task.

A plain ``row_number().over(Window.partitionBy(g).orderBy(k))`` sorts each group inside a single
task, so one hot group (a third of all rows) would become one task. Here each group is cut into
value buckets at approximate quantile boundaries, buckets are counted, their counts are turned into
offsets, and ``row_number`` runs only inside a (group, bucket) slice. The boundaries only balance the
work; the positions are exact because the offsets come from exact counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from sightline.session import materialize

DEFAULT_BUCKETS = 256
ROWS_PER_BUCKET = 1_000_000


def text_order_code(col: Column) -> Column:
    """A bigint that orders like the first 7 bytes of a string (byte-wise, as Spark compares)."""
    prefix = F.substring(F.encode(col, "UTF-8"), 1, 7)
    padded = F.rpad(prefix, 7, F.unhex(F.lit("00")))
    return F.conv(F.hex(padded), 16, 10).cast("bigint")


def _bucket_value(df: DataFrame, first: str | Column) -> Column:
    if isinstance(first, Column):
        return first.cast("double")
    dtype = df.schema[first].dataType
    if isinstance(dtype, StringType):
        return text_order_code(F.col(first)).cast("double")
    if isinstance(dtype, NumericType):
        return F.col(first).cast("double")
    return F.lit(0.0)


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "ordinal",
    bucket_value: Column | None = None,
    buckets: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within ``partition_by`` in ``order_by`` order.

    ``order_by`` must break ties fully if positions are to be reproducible. ``bucket_value`` is a
    numeric column that never decreases along ``order_by`` (default: the first order column, or a
    code of its leading bytes for text). Nulls of that value sort first. Without ``buckets``, the
    number of buckets is sized from the largest group (about ``rows_per_bucket`` rows each, at
    most DEFAULT_BUCKETS); groups that all fit in one bucket skip the boundary pass.
    """
    groups = list(partition_by)
    first = order_by[0]
    value = bucket_value if bucket_value is not None else _bucket_value(df, first)
    staged = df.withColumn("_bv", value)
    whole = not groups
    if whole:
        staged = staged.withColumn("_all", F.lit(0))
        groups = ["_all"]
    if buckets is None:
        largest = staged.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0
        buckets = int(min(DEFAULT_BUCKETS, max(1, -(-largest // rows_per_bucket))))
    if buckets <= 1:
        staged = staged.withColumn("_bucket", F.when(F.col("_bv").isNull(), F.lit(-1)).otherwise(F.lit(0)))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        # Materialised once (groups x buckets values) so that the bucket counts and the row
        # numbering below read the same boundaries, whatever order partial sketches merge in.
        bounds = materialize(staged.groupBy(*groups).agg(
            F.percentile_approx(F.col("_bv"), probs, 10 * buckets).alias("_bounds")
        ))
        staged = staged.join(bounds, on=groups, how="left")
        staged = staged.withColumn(
            "_bucket",
            F.when(F.col("_bv").isNull() | F.col("_bounds").isNull(), F.lit(-1)).otherwise(
                F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("_bv")))
            ),
        ).drop("_bounds")
    counts = staged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offset_window = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(offset_window), F.lit(0))
    ).drop("_n")
    slice_window = Window.partitionBy(*groups, "_bucket").orderBy(*order_by)
    out = (
        staged.join(offsets, on=[*groups, "_bucket"], how="inner")
        .withColumn(name, F.col("_offset") + F.row_number().over(slice_window) - 1)
        .drop("_bv", "_bucket", "_offset")
    )
    return out.drop("_all") if whole else out


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    probs: dict[str, float],
    buckets: int | None = None,
) -> DataFrame:
    """Percentiles of ``value`` per group, interpolated linearly between order statistics.

    Equals ``percentile(value, p)``; rows with a null value are ignored. The median of an even
    count is the mean of the two middle values.
    """
    groups = list(group_by)
    rows = df.select(*groups, value).where(F.col(value).isNotNull())
    ranked = with_ordinal(rows, [F.col(value)], groups, name="_r", bucket_value=F.col(value),
                          buckets=buckets)
    sizes = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    targets = []
    for label, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        targets.append(
            sizes.select(
                *groups,
                F.lit(label).alias("_stat"),
                pos.alias("_pos"),
                F.floor(pos).cast("bigint").alias("_lo"),
                F.ceil(pos).cast("bigint").alias("_hi"),
            )
        )
    wanted = targets[0]
    for extra in targets[1:]:
        wanted = wanted.unionByName(extra)
    picks = wanted.select(*groups, "_stat", "_pos", "_lo", F.col("_lo").alias("_r")).unionByName(
        wanted.select(*groups, "_stat", "_pos", "_lo", F.col("_hi").alias("_r"))
    ).distinct()
    hits = picks.join(ranked, on=[*groups, "_r"], how="inner")
    per_stat = hits.groupBy(*groups, "_stat", "_pos", "_lo").agg(
        F.min(F.when(F.col("_r") == F.col("_lo"), F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_r") != F.col("_lo"), F.col(value))).alias("_vhi"),
    )
    per_stat = per_stat.withColumn(
        "_v",
        F.when(F.col("_vhi").isNull(), F.col("_vlo")).otherwise(
            F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
        ),
    )
    return (
        per_stat.groupBy(*groups)
        .pivot("_stat", list(probs))
        .agg(F.first("_v"))
    )
