"""Airline on-time jobs: counts, descriptive statistics, encodings and plot statistics.

Every job takes the session and the folder holding ``flights.parquet`` and
returns a DataFrame.  Only the columns a job uses are read from Parquet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.functions.keys import flight_row_key, key_hash, key_uniform
from sparkstats.operators import cleaning, features, linalg, metrics, relational, sampling, stats, udfs
from sparkstats.session import run_dir
from sparkstats.sources import tables
from sparkstats.sources.catalog import snapshot
from sparkstats.sources.text_formats import write_sparse_lines

# The six delay-and-time columns of the correlation and vector-summary jobs.
DELAY_VECTOR = ["depdelay", "arrdelay", "taxiout", "taxiin", "distance", "airtime"]


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "flights")


def numeric_columns(df: DataFrame) -> list[str]:
    """The int and double columns, in table order."""
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in ("int", "double")]


def _complete(df: DataFrame, cols) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


# ---- counts -------------------------------------------------------------------------------------

def carrier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records per carrier, ranked largest first, ties by code."""
    counts = relational.frequency(flights(spark, data_dir), ["uniquecarrier"], "n_flights")
    return relational.rank_small(counts, [F.col("n_flights").desc(), F.col("uniquecarrier").asc()])


def carrier_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records per carrier and day of week (1 = Monday)."""
    return relational.frequency(flights(spark, data_dir), ["uniquecarrier", "dayofweek"], "n")


def airport_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances of every airport code as origin and as destination, pooled.

    One scan: each row emits its two codes, then a single partial aggregate.
    """
    df = flights(spark, data_dir)
    codes = df.select(F.explode(F.array(
        F.struct(F.col("origin").alias("code"), F.lit(1).alias("o"), F.lit(0).alias("d")),
        F.struct(F.col("dest").alias("code"), F.lit(0).alias("o"), F.lit(1).alias("d")))).alias("c")).select("c.*")
    out = codes.groupBy("code").agg(F.sum("o").cast("bigint").alias("n_origin"), F.sum("d").cast("bigint").alias("n_dest"))
    return out.withColumn("n", F.col("n_origin") + F.col("n_dest"))


def weekday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay, air time and distance per day of week, each over its own non-null values."""
    df = flights(spark, data_dir)
    return df.groupBy("dayofweek").agg(F.avg("arrdelay").alias("mean_arrdelay"), F.avg("airtime").alias("mean_airtime"),
                                       F.avg("distance").alias("mean_distance"))


def flights_missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-case filter: rows in, rows kept (no null in any column), rows dropped.

    The complete rows are saved as a Parquet table for reuse; the kept count
    is read from that table.
    """
    df = flights(spark, data_dir)
    path = run_dir(spark, "flights_complete")
    df.na.drop(how="any").write.mode("overwrite").parquet(path)
    kept = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_kept"))
    total = df.agg(F.count(F.lit(1)).alias("rows_in"))
    return total.crossJoin(kept).select("rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"))


def flights_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows over all columns, nulls equal to nulls."""
    return flights(spark, data_dir).distinct()


# ---- descriptive statistics ------------------------------------------------------------------

def flights_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sd, min, exact median and max of every numeric column."""
    df = flights(spark, data_dir)
    return stats.describe(df, numeric_columns(df))


def flights_pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the six delay-and-time columns over complete rows."""
    df = _complete(flights(spark, data_dir), DELAY_VECTOR).select(*DELAY_VECTOR)
    return stats.pearson_matrix(df, DELAY_VECTOR)


def flights_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlations of the six delay-and-time columns over complete rows."""
    df = _complete(flights(spark, data_dir), DELAY_VECTOR).select(*DELAY_VECTOR)
    return stats.spearman_matrix(df, DELAY_VECTOR)


def flights_vector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dimension summary of the complete delay-and-time vectors."""
    df = _complete(flights(spark, data_dir), DELAY_VECTOR).select(*DELAY_VECTOR)
    return stats.vector_summary(df, DELAY_VECTOR)


def delay_distance_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance and Pearson correlation of distance and arrival delay."""
    return stats.pair_association(flights(spark, data_dir), "distance", "arrdelay")


def flights_feature_roles(spark: SparkSession, data_dir: str, max_categories: int = 4) -> DataFrame:
    """Which numeric columns have few enough distinct values to be categorical."""
    df = flights(spark, data_dir)
    return features.feature_roles(df, numeric_columns(df), max_categories)


# ---- classification of delays from delays ------------------------------------------------------

def _delays(spark, data_dir):
    return _complete(flights(spark, data_dir), ["arrdelay", "depdelay"]).select("arrdelay", "depdelay")


def delay_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late departure as a predictor of late arrival: counts and rates."""
    df = _delays(spark, data_dir)
    return metrics.binary_metrics(df, F.col("arrdelay") > 0, F.col("depdelay") > 0)


def delay_band(v: Column) -> Column:
    """'early' below 0, 'ontime' from 0 to under 15, 'late' from 15."""
    return F.when(v < 0, "early").when(v < 15, "ontime").otherwise("late")


def delay_band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (arrival band, departure band)."""
    df = _delays(spark, data_dir)
    return metrics.confusion_matrix(df, delay_band(F.col("arrdelay")), delay_band(F.col("depdelay")))


def delay_band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiclass metrics of the departure band predicting the arrival band."""
    return metrics.multiclass_metrics(delay_band_confusion(spark, data_dir))


def delay_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR areas of departure delay scoring late arrival."""
    df = _delays(spark, data_dir)
    return metrics.curve_areas(df, (F.col("arrdelay") > 0).cast("int"), F.col("depdelay"))


# ---- encodings -------------------------------------------------------------------------------------

DUMMY_COLUMNS = ["uniquecarrier", "origin", "dest"]


def flights_dummy_levels(spark: SparkSession, data_dir: str, keep_top: float = 0.8) -> DataFrame:
    """Kept and pooled levels of carrier, origin and destination with frozen positions."""
    return features.fit_dummies(flights(spark, data_dir), DUMMY_COLUMNS, keep_top)


def flights_dummy_encode(spark: SparkSession, data_dir: str, keep_top: float = 0.8) -> DataFrame:
    """Encode every flight by the saved level positions.

    The levels are saved before use, so the positions applied are exactly the
    ones fitted, whatever data they later meet.
    """
    df = flights(spark, data_dir)
    path = run_dir(spark, "dummy_levels")
    features.save_levels(features.fit_dummies(df, DUMMY_COLUMNS, keep_top), path)
    coded = features.apply_dummies(df.select(*DUMMY_COLUMNS), path, DUMMY_COLUMNS)
    return coded.select("origin", "dest", F.col("uniquecarrier_index").alias("carrier_index"), "origin_index", "dest_index")


def carrier_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier codes indexed from 0 by frequency, ties by code."""
    return features.label_index(flights(spark, data_dir), "uniquecarrier").select("uniquecarrier", "n", "index")


def indexed_flights(spark: SparkSession, data_dir: str, keep_unseen: bool = False) -> DataFrame:
    """Every flight with its carrier index attached."""
    df = flights(spark, data_dir)
    return features.attach_index(df, carrier_label_index(spark, data_dir), "uniquecarrier", keep_unseen)


DESIGN_COLUMNS = (["carrierdelay"] + [f"dow_{d}" for d in range(1, 8)] + [f"m_{m}" for m in range(1, 13)])


def delay_design(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Delay flag, carrier-delay minutes and weekday and month dummies, saved as sparse label-index lines."""
    df = flights(spark, data_dir).filter(F.col("arrdelay").isNotNull())
    cols = [(F.col("arrdelay") > 0).cast("int").alias("y"), F.coalesce(F.col("carrierdelay"), F.lit(0.0)).alias("carrierdelay")]
    cols += [(F.col("dayofweek") == d).cast("int").alias(f"dow_{d}") for d in range(1, 8)]
    cols += [(F.col("month") == m).cast("int").alias(f"m_{m}") for m in range(1, 13)]
    out = df.select(*cols)
    write_sparse_lines(out, "y", DESIGN_COLUMNS, path or run_dir(spark, "delay_design"))
    return out


# ---- samples and splits ------------------------------------------------------------------------

def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("row_key", flight_row_key())


def stratified_delay_mean(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Stratified (by carrier) and simple hash samples of arrival delay beside the true mean."""
    # The keyed rows feed both samples, the stratum sizes and the true mean.
    df = _keyed(flights(spark, data_dir).filter(F.col("arrdelay").isNotNull())).select("uniquecarrier", "row_key", "arrdelay").cache()
    strat = df.withColumn("_h", key_hash(42, F.col("row_key")))
    quota = F.greatest(F.lit(1), sampling.round_half_up(F.lit(fraction) * F.col("_group_n")))
    sample = sampling.smallest_per_group(strat, ["uniquecarrier"], "_h", "row_key", quota)
    per = sample.groupBy("uniquecarrier").agg(F.avg("arrdelay").alias("sample_mean"), F.count(F.lit(1)).alias("sample_n"))
    sizes = df.groupBy("uniquecarrier").agg(F.count(F.lit(1)).alias("stratum_n"))
    strata = per.join(sizes, "uniquecarrier")
    strat_row = strata.agg(F.sum("sample_n").alias("n_sample"), F.sum(F.col("stratum_n") * F.col("sample_mean")).alias("_wm"),
                           F.sum("stratum_n").alias("_N"))
    n_sample = strat_row.first()["n_sample"]
    simple = df.withColumn("_h", key_hash(7, F.col("row_key"))).withColumn("_all", F.lit(0))
    simple_sample = sampling.smallest_per_group(simple, ["_all"], "_h", "row_key", F.lit(n_sample))
    simple_row = simple_sample.agg(F.avg("arrdelay").alias("simple_mean"))
    true_row = df.agg(F.avg("arrdelay").alias("true_mean"))
    return (strat_row.crossJoin(simple_row).crossJoin(true_row)
            .select(F.col("n_sample").cast("bigint"), (F.col("_wm") / F.col("_N")).alias("stratified_mean"),
                    "simple_mean", "true_mean"))


def delay_scatter_sample(spark: SparkSession, data_dir: str, per_carrier: int = 500) -> DataFrame:
    """At most ``per_carrier`` hash-chosen rows of (departure, arrival) delay per carrier."""
    df = _keyed(_complete(flights(spark, data_dir), ["depdelay", "arrdelay"])).select(
        "uniquecarrier", "row_key", "depdelay", "arrdelay")
    hashed = df.withColumn("_h", key_hash(11, F.col("row_key")))
    quota = F.least(F.col("_group_n"), F.lit(per_carrier))
    return sampling.smallest_per_group(hashed, ["uniquecarrier"], "_h", "row_key", quota).select(
        "uniquecarrier", "row_key", "depdelay", "arrdelay")


def flights_holdout_split(spark: SparkSession, data_dir: str, train_share: float = 0.7, test_year: int = 2007) -> DataFrame:
    """Random 70/30 split by row-key hash and a time split holding out the latest year.

    The four sets are written as separate Parquet tables; the returned frame
    labels every row with both splits.
    """
    df = _keyed(flights(spark, data_dir))
    u = key_uniform(42, F.col("row_key"))
    labelled = df.withColumn("random_split", F.when(u < train_share, "train").otherwise("test")).withColumn(
        "time_split", F.when(F.col("year") == test_year, "test").otherwise("train"))
    root = run_dir(spark, "flights_split")
    labelled = labelled.cache()
    for kind in ("random_split", "time_split"):
        for part in ("train", "test"):
            labelled.filter(F.col(kind) == part).drop("random_split", "time_split").write.mode("overwrite").parquet(
                f"{root}/{kind.replace('_split', '')}_{part}")
    return labelled.select("row_key", "year", "random_split", "time_split")


# ---- plot statistics ------------------------------------------------------------------------------

def delay_histogram(spark: SparkSession, data_dir: str, bins: int = 12) -> DataFrame:
    """Equal-width bins over [min, max] of arrival delay, the last bin closed, empty bins kept."""
    df = flights(spark, data_dir).select(F.col("arrdelay").alias("v")).filter(F.col("v").isNotNull())
    lo, hi = df.agg(F.min("v"), F.max("v")).first()
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return spine.select("bin", F.lit(None).cast("double").alias("bin_start"),
                            F.lit(None).cast("double").alias("bin_end"), F.lit(0).cast("bigint").alias("n"))
    w = (hi - lo) / bins
    edges = [lo + b * w for b in range(1, bins)]
    bin_of = F.lit(1) + sum(((F.col("v") >= F.lit(e)).cast("int") for e in edges), F.lit(0)) if w > 0 else F.lit(bins)
    counts = df.select(bin_of.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return spine.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_start"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_end"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def carrier_delay_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of arrival delay per carrier."""
    df = flights(spark, data_dir).select("uniquecarrier", "arrdelay").filter(F.col("arrdelay").isNotNull())
    q = stats.exact_quantiles(df, "arrdelay", [0.25, 0.5, 0.75], ["uniquecarrier"]).select(
        "uniquecarrier", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn(
        "_hi", F.col("q3") + 1.5 * F.col("iqr"))
    # One row per carrier: a bounded broadcast side.
    joined = df.join(F.broadcast(q.select("uniquecarrier", "_lo", "_hi")), "uniquecarrier")
    v = F.col("arrdelay")
    w = joined.groupBy("uniquecarrier").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"), F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"))
    return q.join(w, "uniquecarrier").select("uniquecarrier", F.col("n").cast("bigint"), "q1", "median", "q3",
                                             "lower_whisker", "upper_whisker", F.col("n_outliers").cast("bigint"))


def monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay and its standard error per (year, month)."""
    df = flights(spark, data_dir).filter(F.col("arrdelay").isNotNull())
    out = df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"), F.avg("arrdelay").alias("mean_arrdelay"),
                                          F.stddev_samp("arrdelay").alias("_sd"))
    return out.select("year", "month", "n", "mean_arrdelay",
                      F.when(F.col("n") >= 2, F.col("_sd") / F.sqrt(F.col("n"))).alias("std_error"))


def carrier_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay by carrier (rows) and calendar month (columns m01..m12)."""
    df = flights(spark, data_dir).filter(F.col("arrdelay").isNotNull())
    wide = df.groupBy("uniquecarrier").pivot("month", list(range(1, 13))).agg(F.avg("arrdelay"))
    return wide.select("uniquecarrier", *[F.col(str(m)).cast("double").alias(f"m{m:02d}") for m in range(1, 13)])


def worst_delays_per_origin(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most delayed arrivals of flights leaving each airport."""
    cols = ["origin", "arrdelay", "year", "month", "dayofmonth", "crsdeptime", "uniquecarrier", "flightnum", "dest"]
    df = flights(spark, data_dir).select(*cols).filter(F.col("arrdelay").isNotNull())
    order = [F.col("arrdelay").desc(), F.col("year"), F.col("month"), F.col("dayofmonth"), F.col("crsdeptime"),
             F.col("uniquecarrier"), F.col("flightnum")]
    top = relational.top_k_per_group(df, ["origin"], order, k)
    return top.select("origin", "rank", *cols[1:])


def delay_regression_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-carrier least-squares line of arrival on departure delay with a 95% band at the mean."""
    df = _complete(flights(spark, data_dir), ["arrdelay", "depdelay"])
    y, x = F.col("arrdelay"), F.col("depdelay")
    g = df.groupBy("uniquecarrier").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"))
    g = g.filter((F.col("n") >= 3) & (F.col("sxx") > 0))
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    resid_sd = F.sqrt(sse / (F.col("n") - 2))
    return g.select("uniquecarrier", "n", "slope", "intercept", resid_sd.alias("resid_sd"),
                    (resid_sd / F.sqrt("sxx")).alias("se_slope"),
                    (F.lit(1.96) * resid_sd / F.sqrt("n")).alias("band_half_width_at_mean"))


SQRT_2PI = math.sqrt(2.0 * math.pi)


def _phi(z: Column) -> Column:
    return F.exp(-0.5 * z * z) / F.lit(SQRT_2PI)


def delay_density(spark: SparkSession, data_dir: str, points: int = 101) -> DataFrame:
    """Gaussian kernel density of arrival delay per carrier on an even grid.

    Rows are first reduced to (carrier, value, count), so the kernel is
    evaluated once per distinct value and grid point, not per row.
    """
    df = flights(spark, data_dir).select("uniquecarrier", F.col("arrdelay").alias("v")).filter(F.col("v").isNotNull())
    values = df.groupBy("uniquecarrier", "v").agg(F.count(F.lit(1)).alias("c"))
    per = df.groupBy("uniquecarrier").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                                          F.min("v").alias("lo"), F.max("v").alias("hi"))
    per = per.filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn("h", F.col("s") * F.pow(F.col("n"), -0.2))
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index")
    g = per.select("*", grid).withColumn("x", F.col("lo") + F.col("grid_index") * (F.col("hi") - F.col("lo")) / (points - 1))
    joined = values.join(g, "uniquecarrier")
    dens = joined.groupBy("uniquecarrier", "grid_index").agg(
        F.first("x").alias("x"), F.first("h").alias("bandwidth"),
        (F.sum(F.col("c") * _phi((F.col("x") - F.col("v")) / F.col("h"))) / (F.first("n") * F.first("h"))).alias("density"))
    return dens.select("uniquecarrier", F.col("grid_index").cast("int"), "x", "bandwidth", "density")


def delay_density_2d(spark: SparkSession, data_dir: str, points: int = 40) -> DataFrame:
    """Product-kernel density of (departure delay, taxi-out) on a points x points grid.

    Rows are reduced to distinct (x, y) pairs with counts; each pair then
    contributes to one grid row per x point, with all y points summed as
    columns of the same aggregate.
    """
    df = _complete(flights(spark, data_dir), ["depdelay", "taxiout"]).select(
        F.col("depdelay").alias("a"), F.col("taxiout").alias("b"))
    st = df.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("a").alias("sa"), F.stddev_samp("b").alias("sb"),
                F.min("a").alias("loa"), F.max("a").alias("hia"), F.min("b").alias("lob"), F.max("b").alias("hib")).first()
    n = st["n"]
    ha, hb = st["sa"] * n ** (-1 / 6), st["sb"] * n ** (-1 / 6)
    xs = [st["loa"] + i * (st["hia"] - st["loa"]) / (points - 1) for i in range(points)]
    ys = [st["lob"] + j * (st["hib"] - st["lob"]) / (points - 1) for j in range(points)]
    pairs = df.groupBy("a", "b").agg(F.count(F.lit(1)).alias("c"))
    grid_x = F.explode(F.array(*[F.struct(F.lit(i).alias("ix"), F.lit(x).alias("x")) for i, x in enumerate(xs)]))
    rows = pairs.select("a", "b", "c", grid_x.alias("g")).select("a", "b", "c", "g.ix", "g.x")
    kx = F.col("c") * _phi((F.col("x") - F.col("a")) / F.lit(ha))
    sums = rows.groupBy("ix").agg(F.first("x").alias("x"),
                                  *[F.sum(kx * _phi((F.lit(y) - F.col("b")) / F.lit(hb))).alias(f"y{j}") for j, y in enumerate(ys)])
    stack = ", ".join(f"{j}, CAST('{ys[j]!r}' AS DOUBLE), y{j}" for j in range(points))
    long = sums.selectExpr("ix", "x", f"stack({points}, {stack}) as (iy, y, s)")
    return long.select(F.col("ix").cast("int"), F.col("iy").cast("int"), "x", F.col("y").cast("double"),
                       (F.col("s") / F.lit(n * ha * hb)).alias("density"))


# ---- cleaning and airports ----------------------------------------------------------------------

CANCELLATION_REASONS = {"A": "carrier", "B": "weather", "C": "nas", "D": "security"}
DELAY_MINUTES = ["carrierdelay", "weatherdelay", "nasdelay", "securitydelay", "lateaircraftdelay"]


def flights_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with usable tail number, named cancellation reason and complete delay minutes, saved as a table.

    The number of values that each rule changes is printed.
    """
    df = flights(spark, data_dir)
    tail = F.trim("tailnum")
    junk = tail.isNull() | tail.rlike("\\A0*\\z") | (F.length(tail) > 6)
    rules = {"tailnum": F.when(junk, "unknown").otherwise(tail)}
    for c in DELAY_MINUTES:
        missing = F.col(c).isNull() & F.col("arrdelay").isNotNull()
        rules[c] = F.when(missing | (F.col(c) < 0), F.lit(0.0)).otherwise(F.col(c))
    changed = df.agg(*[F.count_if(~rule.eqNullSafe(F.col(c))).alias(c) for c, rule in rules.items()],
                     F.count_if(F.col("cancelled") == 1).alias("cancellation_reason")).first().asDict()
    df = cleaning.recode(df.withColumns(rules), "cancellationcode", CANCELLATION_REASONS)
    reason = F.when(F.col("cancelled") == 1, F.coalesce("cancellationcode", F.lit("unknown")))
    table = snapshot(df.withColumn("cancellationcode", reason).withColumnRenamed("cancellationcode", "cancellation_reason"),
                                    run_dir(spark, "flights_clean"))
    print(f"flights_clean: values changed {changed}")
    return table


def airport_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights between every two airports in both directions, as one sparse row per airport.

    The route matrix plus its transpose is saved as (i, j, v) entries first.
    """
    routes = flights(spark, data_dir).where("origin is not null and dest is not null").groupBy(
        F.col("origin").alias("i"), F.col("dest").alias("j")).agg(F.count(F.lit(1)).alias("v"))
    both = snapshot(linalg.matrix_add(routes, linalg.matrix_transpose(routes)), run_dir(spark, "airport_traffic"))
    if not cleaning.set_difference(both, linalg.matrix_transpose(both)).isEmpty():
        raise ValueError("the traffic matrix is not symmetric")
    rows = both.groupBy(F.col("i").alias("airport")).agg(F.sort_array(F.collect_list(F.struct("j", "v"))).alias("cells"), F.sum("v").alias("total"))
    return rows.select("airport", F.col("cells.j").alias("partners"), F.col("cells.v").alias("n_flights"), "total")


def airport_busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour with the most scheduled departures and arrivals of each airport, ties to the earliest."""
    ends = F.array(F.struct(F.col("origin").alias("airport"), F.col("crsdeptime").alias("at")),
                   F.struct(F.col("dest").alias("airport"), F.col("crsarrtime").alias("at")))
    moves = flights(spark, data_dir).select(F.explode(ends).alias("m")).select("m.*").where("airport is not null and at between 0 and 2400")
    hours = moves.groupBy("airport", (F.floor(F.col("at") / 100) % 24).cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct("n", (-F.col("hour")).alias("earlier"), "hour"))
    return hours.groupBy("airport").agg(best.alias("b"), F.sum("n").alias("n_total")).select(
        "airport", F.col("b.hour").alias("busiest_hour"), F.col("b.n").alias("n_busiest"), "n_total")


SMOOTHING = np.arange(1, 10) / 10


def weekly_smoothing(y: np.ndarray) -> tuple[float, np.ndarray]:
    """The smoothing factor of least squared error and the final levels of seven daily patterns, the first for y[0], y[7], ...

    A level starts at the first value of its weekday and moves by the factor
    times each later error.  All factors are tried together.
    """
    level, errors = np.full((len(SMOOTHING), 7), np.nan), np.zeros(len(SMOOTHING))
    level[:, :min(7, len(y))] = y[:7]
    for start in range(7, len(y), 7):
        days = y[start:start + 7]
        e = days - level[:, :len(days)]
        errors += (e ** 2).sum(1)
        level[:, :len(days)] += SMOOTHING[:, None] * e
    best = int(np.round(errors, 6).argmin())
    return float(SMOOTHING[best]), level[best]


def airport_departure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures of each airport on the seven days after the table's last day, from weekday levels tuned airport by airport."""
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", "year", "month", "dayofmonth"), "yyyy-MM-dd")
    daily = (flights(spark, data_dir).select("origin", F.unix_date(date).alias("day")).where("origin is not null and day is not null")
             .groupBy("origin", "day").agg(F.count(F.lit(1)).alias("n")))
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def forecast(key: tuple, pieces: Iterator[pd.DataFrame]) -> pd.DataFrame:
        counts = np.zeros(last - first + 1)
        for piece in pieces:
            counts[piece.day - first] += piece.n
        y = counts[np.flatnonzero(counts)[0]:]
        alpha, levels = weekly_smoothing(y)
        ahead = np.arange(7)
        return pd.DataFrame({"origin": key[0], "day": last + 1 + ahead, "alpha": alpha, "forecast": levels[(len(y) + ahead) % 7]})

    found = udfs.grouped_apply(daily, ["origin"], forecast, "origin string, day int, alpha double, forecast double")
    return found.select("origin", F.date_from_unix_date("day").alias("day"), "alpha", F.nanvl("forecast", F.lit(None).cast("double")).alias("forecast"))


DELAY_CAUSES = {"carrier_minutes": "carrierdelay", "weather_minutes": "weatherdelay", "nas_minutes": "nasdelay",
                "security_minutes": "securitydelay", "late_aircraft_minutes": "lateaircraftdelay"}


def carrier_on_time_report(spark: SparkSession, data_dir: str, late_from: int = 15) -> DataFrame:
    """Monthly punctuality of every carrier with its yearly, carrier and overall totals.

    Exact repeats of a flight count once.  Totals leave the columns they sum
    over null; they add up the monthly rows, so flights are grouped once.
    """
    counts = {"n_flights": F.count(F.lit(1)), "cancelled": F.count_if(F.col("cancelled") == 1),
              "diverted": F.count_if(F.col("diverted") == 1), "on_time": F.count_if(F.col("arrdelay") < late_from)}
    minutes = {name: F.coalesce(F.sum(cause), F.lit(0.0)) for name, cause in DELAY_CAUSES.items()}
    months = flights(spark, data_dir).distinct().groupBy("uniquecarrier", "year", "month").agg(
        *[value.alias(name) for name, value in (counts | minutes).items()])
    totals = months.rollup("uniquecarrier", "year", "month").agg(*[F.sum(c).alias(c) for c in (*counts, *minutes)])
    shares = [(F.col(c) / F.col("n_flights")).alias(f"{c}_share") for c in ("cancelled", "diverted", "on_time")]
    return totals.select("uniquecarrier", "year", "month", "n_flights", *shares, *minutes)
