"""Exact hash-ranked samples and splits.

Picking the n smallest hashes of a group with a per-group window would sort
a whole hot group in one task.  Instead the 32-bit hash is cut into 2^16
buckets: counts per (group, bucket) are a small partial aggregate, and their
running totals give one boundary per group, the bucket holding the n-th row.
Rows are held against that small table where they are; only the rows of the
boundary buckets (about N / 65536) are shuffled and ranked.  The result is
exactly the n smallest (hash, key) rows of every group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.operators.relational import beside_each_task
from sparkstats.session import cut_lineage

BUCKET_SHIFT = 16


def _with_boundaries(df: DataFrame, groups: Sequence[str], hash_col: str, quota: Column, how: str) -> DataFrame:
    """Each row with its ``_bucket``, its group's boundary bucket ``_edge`` and the rows ``_need``ed from that one."""
    staged = df.withColumn("_bucket", F.shiftright(F.col(hash_col), BUCKET_SHIFT))
    counts = staged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    placed = (counts.withColumn("_before", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
              .withColumn("_group_n", F.sum("_bn").over(Window.partitionBy(*groups)))
              .withColumn("_need", quota.cast("bigint") - F.col("_before")).where("_need > 0"))
    last = placed.groupBy(*groups).agg(F.max(F.struct(F.col("_bucket").alias("_edge"), "_need", "_group_n")).alias("_last"))
    return staged.join(beside_each_task(cut_lineage(last.select(*groups, "_last.*"))), list(groups), how)


def _ranked_edge(placed: DataFrame, groups: Sequence[str], hash_col: str, tie_col: str) -> DataFrame:
    """The rows of the boundary buckets with ``_in``: whether they are among those needed."""
    order = Window.partitionBy(*groups).orderBy(hash_col, tie_col)
    edge = placed.where("_bucket = _edge").withColumn("_r", F.row_number().over(order))
    return edge.withColumn("_in", F.col("_r") <= F.col("_need")).drop("_r")


def smallest_per_group(df: DataFrame, groups: Sequence[str], hash_col: str, tie_col: str,
                       quota: Column) -> DataFrame:
    """Keep, per group, the ``quota`` rows with the smallest (hash, tie) values.

    ``quota`` is an expression over the group's row count ``_group_n``, such as
    ``least(_group_n, 500)`` or ``round(0.1 * _group_n)``.
    """
    placed = _with_boundaries(df, groups, hash_col, quota, "inner")
    edge = _ranked_edge(placed, groups, hash_col, tie_col).where("_in").drop("_in")
    return placed.where("_bucket < _edge").unionByName(edge).drop("_bucket", "_edge", "_need")


def rank_split(df: DataFrame, groups: Sequence[str], hash_col: str, tie_col: str, quota: Column,
               name: str = "split", first: str = "train", rest: str = "test") -> DataFrame:
    """Label the ``quota`` smallest-hash rows of each group ``first`` and the others ``rest``."""
    placed = _with_boundaries(df, groups, hash_col, quota, "left")
    clear = placed.where("_edge is null or _bucket <> _edge").withColumn("_in", F.col("_bucket") < F.col("_edge"))
    out = clear.unionByName(_ranked_edge(placed, groups, hash_col, tie_col))
    return out.withColumn(name, F.when(F.col("_in"), F.lit(first)).otherwise(F.lit(rest))).drop(
        "_in", "_bucket", "_edge", "_need", "_group_n")


def round_half_up(x: Column) -> Column:
    """Round a non-negative double half up to a whole number."""
    return F.floor(x + F.lit(0.5))
