"""Distributed running totals over a numeric order.

Running totals are the core of ranks, cumulative shares and curve areas.  A
window over the whole table would run in one task, so the order column is
cut into ranges at approximate quantiles (fixed literals, hence
deterministic on recomputation); each range sums locally and adds the total
of the ranges before it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_sums(df: DataFrame, order_col: str, value_cols: Sequence[str], descending: bool = False,
                ranges: int | None = None) -> DataFrame:
    """Add ``<c>_cum``: the sum of c over rows whose order value comes at or before this row's.

    Rows must be unique in ``order_col`` (aggregate them first); ties would
    be summed in an arbitrary order.
    """
    spark = df.sparkSession
    n_ranges = ranges or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    key = F.col(order_col).cast("double")
    key = -key if descending else key
    staged = df.withColumn("_k", key)
    bounds = staged.approxQuantile("_k", [i / n_ranges for i in range(1, n_ranges)], 0.001)
    bounds = sorted({b for b in bounds if b is not None and math.isfinite(b)})
    splits = [-math.inf, *bounds, math.inf]
    if bounds:
        staged = Bucketizer(splits=splits, inputCol="_k", outputCol="_bucket", handleInvalid="keep").transform(staged.where("_k is not null"))
    else:
        staged = staged.withColumn("_bucket", F.lit(0))
    totals = staged.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                         for c in value_cols])
    local = Window.partitionBy("_bucket").orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = staged.join(F.broadcast(offsets), "_bucket")
    return joined.select(*df.columns, *[(F.sum(c).over(local) + F.col(f"_o_{c}")).alias(f"{c}_cum")
                                        for c in value_cols])
