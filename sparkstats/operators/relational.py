"""Grouping, ranking, top-k and first-row operators.

All of them are built-in aggregates or windows, so Spark combines partial
results map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def frequency(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Row count per key combination; combinations with no rows are absent."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Global 1-based rank of an already aggregated, small table.

    The single-partition window is only used after a grouping has reduced the
    rows to one per key (carriers, symbols), never on raw rows.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank", salt_buckets: int = 16) -> DataFrame:
    """The first k rows of every group under ``order``, ranked 1..k.

    A hot group is spread over ``salt_buckets`` tasks: each salted slice keeps
    its own first k, then the at most k * salt_buckets survivors of a group are
    ranked together.  The result equals a plain per-group row_number.
    """
    if salt_buckets <= 1:
        plain = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, F.row_number().over(plain).cast("int")).filter(F.col(name) <= k)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*keys, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k)
    final = Window.partitionBy(*keys).orderBy(*order)
    return (survivors.withColumn(name, F.row_number().over(final).cast("int"))
            .filter(F.col(name) <= k).drop("_salt", "_r"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple per key, as one partial aggregate.

    ``min(struct(order..., carry...))`` orders structs field by field, so the
    earliest row wins and later fields only break exact ties.
    """
    packed = F.min(F.struct(*[F.col(c) for c in list(order) + list(carry)])).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col("_first").getField(c).alias(c) for c in list(order) + list(carry)])


def top_entities(fact: DataFrame, dim: DataFrame, key: str, value: str, k: int = 3,
                 total_name: str = "total", dim_cols: Sequence[str] = ()) -> DataFrame:
    """Top k keys by summed value, ties by key, left-joined to their dimension columns.

    The limit runs before the join, so the join side is k rows.
    """
    totals = fact.groupBy(key).agg(F.sum(value).alias(total_name))
    top = totals.orderBy(F.col(total_name).desc(), F.col(key).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col(total_name).desc(), F.col(key).asc())).cast("int"))
    names = dim.select(key, *dim_cols)
    return ranked.join(names, key, "left")


def secondary_sort(df: DataFrame, partition_keys: Sequence[str], order: Sequence[str],
                   partitions: int | None = None) -> DataFrame:
    """Co-locate rows by a key prefix and sort each partition by the whole key."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *partition_keys).sortWithinPartitions(*partition_keys, *order)


def beside_each_task(table: DataFrame, most: int = 100_000) -> DataFrame:
    """A stored table marked for a broadcast join if it has at most ``most`` rows, else as it is, for a shuffle join."""
    return F.broadcast(table) if table.limit(most + 1).count() <= most else table
