"""Small tables behind charts, computed in Spark; drawing is left to the caller."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_shares(df: DataFrame, key: str, value: str) -> DataFrame:
    """Total and share of the grand total per category, for bars and pies."""
    per = df.groupBy(key).agg(F.sum(value).alias("total"))
    grand = df.agg(F.sum(value).alias("_grand"))
    return per.crossJoin(F.broadcast(grand)).select(key, "total", (F.col("total") / F.col("_grand")).alias("share"))


def trend(df: DataFrame, time_col: str, value: str, unit: str = "month") -> DataFrame:
    """Mean and standard error per truncated period, for lines and areas."""
    out = df.filter(F.col(value).isNotNull()).groupBy(F.date_trunc(unit, F.col(time_col)).alias("period")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("_sd"))
    return out.select("period", "n", "mean", F.when(F.col("n") >= 2, F.col("_sd") / F.sqrt("n")).alias("std_error"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 12) -> DataFrame:
    """Equal-width bins over the range shared by all columns, the last bin closed; (column, bin, n)."""
    st = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)], *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    los = [st[f"lo{i}"] for i in range(len(cols)) if st[f"lo{i}"] is not None]
    his = [st[f"hi{i}"] for i in range(len(cols)) if st[f"hi{i}"] is not None]
    lo, hi = (min(los), max(his)) if los else (None, None)
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols]))
                     .alias("p")).select("p.*").filter(F.col("v").isNotNull())
    w = (hi - lo) / bins if hi is not None and hi > lo else None
    b = F.least(F.floor((F.col("v") - lo) / w) + 1, F.lit(bins)) if w else F.lit(bins)
    return long.groupBy("column", b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def pivot_grid(df: DataFrame, row: str, col: str, value: str, values: Sequence | None = None, agg: str = "avg") -> DataFrame:
    """Long to wide for a heat map; listing the column values avoids a discovery pass."""
    g = df.groupBy(row).pivot(col, list(values) if values is not None else None)
    return getattr(g, agg)(value)
