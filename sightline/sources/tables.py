"""Reading the raw input tables: one Parquet file (or folder) per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``{data_dir}/{name}.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the stored table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
