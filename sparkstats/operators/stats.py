"""Descriptive statistics: moments, exact percentiles, correlation matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.operators.prefix import prefix_sums
from sparkstats.session import cut_lineage


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample sd, min, exact median and max of every column, one row per column.

    All statistics come from one aggregate.  The exact median uses Spark's
    ``percentile``, which keeps a value-to-count map per column, so its memory
    grows with the number of distinct values rather than rows.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.percentile(x, F.lit(0.5)).alias(f"{c}__median"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__count`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__median`, `{c}__max`"
        for c in cols)
    long = wide.selectExpr(f"stack({len(cols)}, {stack}) as (column, count, mean, stddev, min, median, max)")
    return long.select(
        "column", F.col("count").cast("bigint").alias("count"),
        *[F.col(c).cast("double").alias(c) for c in ("mean", "stddev", "min", "median", "max")])


def pair_association(df: DataFrame, x: str, y: str) -> DataFrame:
    """n, sample covariance and Pearson correlation over rows where both are present.

    The correlation is null when either standard deviation is zero (Spark's
    ``corr`` would raise on a constant column under ANSI mode).
    """
    both = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return both.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("covariance"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("correlation"),
    )


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, in one aggregate pass."""
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            corr = F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
            aggs.append(corr.alias(f"{a}__{b}"))
    wide = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = (a, b) if i <= j else (b, a)
            pairs.append(f"'{a}', '{b}', `{lo}__{hi}`")
    return wide.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) as (col_a, col_b, correlation)"
    ).select("col_a", "col_b", F.col("correlation").cast("double"))


def average_ranks(df: DataFrame, col: str, rank_name: str) -> DataFrame:
    """Table (value, rank) with ties sharing the mean of their 1-based ranks.

    rank(v) = #values below v + (count(v) + 1) / 2, from the prefix sums of the
    distinct values' counts, which are computed without a single-task window.
    """
    counts = df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    sums = prefix_sums(counts, "_v", ["_c"])
    return sums.select(F.col("_v").alias(col),
                       ((F.col("_c_cum") - F.col("_c")) + (F.col("_c") + 1) / 2.0).alias(rank_name))


def spearman_matrix(df: DataFrame, cols: Sequence[str], few: int = 100_000) -> DataFrame:
    """Spearman correlation: Pearson correlation of average ranks, per ordered pair.

    The distinct values of all columns are counted in one pass.  Columns with
    at most ``few`` of them get their ranks from a small table beside every
    task, so rows are not shuffled; others are joined with a ranked table.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols]))
    counts = cut_lineage(df.select(pairs.alias("p")).select("p.*").where("v is not null").groupBy("column", "v").agg(F.count(F.lit(1)).alias("n")))
    distinct = {r["column"]: r["count"] for r in counts.groupBy("column").count().collect()}
    order = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    for c in cols:
        if distinct.get(c, 0) <= few:
            upto = counts.where(F.col("column") == c).select(F.col("v").alias(c), (F.sum("n").over(order) - (F.col("n") - 1) / 2).alias(f"_rank_{c}"))
            ranked = ranked.join(F.broadcast(upto), c, "left")
        else:
            ranked = ranked.join(average_ranks(df, c, f"_rank_{c}"), c, "left")
    return pearson_matrix(ranked.select(*[F.col(f"_rank_{c}").alias(c) for c in cols]), cols)


def weighted_moments(df: DataFrame, cols: Sequence[str], weight: str) -> DataFrame:
    """Per-column weighted mean and unbiased weighted variance, sum w (x - m)^2 / (W - sum w^2 / W)."""
    w = F.col(weight).cast("double")
    aggs = [F.sum(w).alias("_W"), F.sum(w * w).alias("_W2")]
    for c in cols:
        aggs += [F.sum(w * F.col(c)).alias(f"{c}__s1"), F.sum(w * F.col(c) * F.col(c)).alias(f"{c}__s2")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__s1`, `{c}__s2`" for c in cols)
    long = wide.selectExpr("_W", "_W2", f"stack({len(cols)}, {stack}) as (column, s1, s2)")
    mean = F.col("s1") / F.col("_W")
    var = (F.col("s2") - F.col("_W") * mean * mean) / (F.col("_W") - F.col("_W2") / F.col("_W"))
    return long.select("column", mean.alias("mean"), var.alias("variance"), F.col("_W").alias("weight_sum"))


def vector_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per-dimension count, mean, variance (n - 1), min, max and non-zero count."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.var_samp(c).alias(f"{c}__var"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.count_if(F.col(c) != 0).alias(f"{c}__nz")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__mean`, `{c}__var`, `{c}__min`, `{c}__max`, `{c}__nz`" for c in cols)
    long = wide.selectExpr("_n", f"stack({len(cols)}, {stack}) as (column, mean, variance, min, max, num_nonzeros)")
    return long.select("column", F.col("_n").cast("bigint").alias("count"),
                       *[F.col(c).cast("double").alias(c) for c in ("mean", "variance", "min", "max")],
                       F.col("num_nonzeros").cast("bigint"))


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact percentiles with linear interpolation at position p (n - 1), per group."""
    qs = F.percentile(F.col(col).cast("double"), F.array(*[F.lit(p) for p in probs]))
    return df.groupBy(*by).agg(qs.alias("_q"), F.count(col).alias("n"))


def group_moments(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Count, mean and sample variance of each column per group."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.var_samp(c).alias(f"var_{c}")]
    return df.groupBy(*keys).agg(*aggs)
