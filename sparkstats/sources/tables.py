"""Loading the raw Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``.

    Filters and projections written after this call reach the Parquet scan,
    so only the needed columns and row groups are read.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
