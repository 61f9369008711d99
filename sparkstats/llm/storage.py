"""Intermediate results kept as Parquet in the cluster's shared folder."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from sparkstats.session import run_dir


#: folders written by ``stored`` in this process
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    The copy outlives lost executors, cuts the lineage and has a known size,
    by which Spark chooses its joins.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    found = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[found] = path
    return found


def discard(table: DataFrame) -> None:
    """Remove the folder that ``stored`` wrote for ``table``, once nothing reads it any more."""
    jvm, path = table.sparkSession._jvm, _folders.pop(table)
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def stored_by(df: DataFrame, key: str, n: int, name: str) -> DataFrame:
    """Like ``stored``, in ``n`` buckets of ``key``: grouping or joining the copy by ``key`` does not move its rows.

    Rows go into buckets as they lie in their tasks; repartition them by
    ``key`` first where a task holds many keys.
    """
    spark, table = df.sparkSession, f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    df.write.bucketBy(n, key).option("compression", "zstd").option("path", run_dir(spark, name)).saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the files stay, and so does what was read from the catalog
    return found
