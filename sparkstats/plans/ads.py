"""Sponsored-search log jobs over raw tab-separated lines.

Lines are split once with a built-in ``split``; fields are read by position
with ``get``, which gives null past the end of a short line instead of
failing.  Side lists (keywords, image ids) are small and joined by semi join.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.functions import adlog
from sparkstats.operators import metrics, relational, udfs
from sparkstats.session import cut_lineage, run_dir
from sparkstats.sources import tables

GOOD_COLUMNS = ["source_file", "log_time", "click", "price", "query", "channel", "rank", "images", "tags"]


def ad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tables.load(spark, data_dir, "ad_lines")
    return df.select("source_file", "line", adlog.fields(F.col("line")).alias("f"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Typed columns plus a ``reason`` that is null for good lines: 'short', 'bad_time' or 'bad_number'."""
    f = F.col("f")
    t0 = adlog.field(f, 0)
    log_time = F.when(t0.rlike("^[0-9]{14}$"), F.try_to_timestamp(t0, F.lit("yyyyMMddHHmmss"))).cast("timestamp_ntz")
    click = adlog.integer_or_null(adlog.field(f, 1), "int")
    price = adlog.integer_or_null(adlog.field(f, 2), "bigint")
    rank = adlog.integer_or_null(adlog.field(f, 12), "int")
    reason = (F.when(F.size(f) < 56, "short").when(log_time.isNull(), "bad_time")
              .when(click.isNull() | price.isNull() | rank.isNull(), "bad_number"))
    return lines.select(
        "source_file", "line", reason.alias("reason"), log_time.alias("log_time"), click.alias("click"),
        price.alias("price"), adlog.field(f, 3).alias("query"), adlog.field(f, 9).alias("channel"), rank.alias("rank"),
        adlog.field(f, 53).alias("images"), adlog.field(f, 55).alias("tags"))


def good_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_lines(ad_lines(spark, data_dir)).filter(F.col("reason").isNull()).select(*GOOD_COLUMNS)


def ad_lines_parse(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed good lines; bad lines are written aside with their reason and both counts are reported."""
    classified = classify_lines(ad_lines(spark, data_dir))
    path = quarantine_path or run_dir(spark, "ad_lines_quarantine")
    classified.filter(F.col("reason").isNotNull()).select("source_file", "line", "reason").write.mode("overwrite").parquet(path)
    counts = classified.agg(F.count_if(F.col("reason").isNull()).alias("good"),
                            F.count_if(F.col("reason").isNotNull()).alias("bad")).first()
    print(f"ad_lines_parse: {counts['good']} good lines, {counts['bad']} set aside in {path}")
    return classified.filter(F.col("reason").isNull()).select(*GOOD_COLUMNS)


def _strip(c):
    return F.regexp_replace(c, "^\\s+|\\s+$", "")


def keyword_spend(spark: SparkSession, data_dir: str, channel: str = "346") -> DataFrame:
    """Summed integer price and line count per watched query on one channel."""
    lines = ad_lines(spark, data_dir)
    f = F.col("f")
    price = adlog.integer_or_null(adlog.field(f, 2), "bigint")
    picked = lines.filter((F.size(f) >= 51) & (adlog.field(f, 9) == channel)).select(
        adlog.field(f, 3).alias("query"), price.alias("price")).filter(F.col("price").isNotNull())
    # The side list is about 2,600 words, fixed whatever the log size: a bounded broadcast.
    keywords = tables.load(spark, data_dir, "ad_keywords").select(_strip(F.col("keyword")).alias("query")).distinct()
    matched = picked.join(F.broadcast(keywords), "query", "left_semi")
    return matched.groupBy("query").agg(F.sum("price").cast("bigint").alias("total_price"),
                                        F.count(F.lit(1)).alias("n_lines"))


def click_through_rate(spark: SparkSession, data_dir: str, channel: str = "367", experiment: str = "3106-1") -> DataFrame:
    """Shows, clicks and click-through rate per (query, image url, rank) for one channel and experiment."""
    lines = ad_lines(spark, data_dir)
    f = F.col("f")
    tags = F.trim(adlog.field(f, 55))
    picked = lines.filter((F.size(f) >= 56) & (adlog.field(f, 9) == channel) & tags.contains(experiment))
    cs = adlog.first_image_id(adlog.field(f, 53))
    url = F.coalesce(adlog.encode_image_url(cs), F.lit("-"))
    rows = picked.select(adlog.field(f, 3).alias("query"), url.alias("image_url"), adlog.field(f, 12).alias("rank"),
                         adlog.integer_or_null(adlog.field(f, 1), "bigint").alias("click"))
    out = rows.groupBy("query", "image_url", "rank").agg(F.count(F.lit(1)).alias("shows"),
                                                          F.coalesce(F.sum("click"), F.lit(0)).cast("bigint").alias("clicks"))
    return out.withColumn("ctr", F.col("clicks") / F.col("shows"))


def image_url_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource url of every catalogue image id, its decoding, and whether any catalogue url decodes."""
    images = tables.load(spark, data_dir, "ad_images").select("cs", "url")
    per = images.groupBy("cs").agg(F.max(adlog.decode_image_url(F.col("url")).isNotNull()).alias("catalog_decodable"))
    enc = per.withColumn("encoded_url", adlog.encode_image_url(F.col("cs")))
    return enc.select("cs", "encoded_url", adlog.decode_image_url(F.col("encoded_url")).alias("decoded"), "catalog_decodable")


def first_image_per_listed_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest catalogue row (ties by url) of every image id the log references."""
    lines = ad_lines(spark, data_dir)
    f = F.col("f")
    listed = (lines.filter(F.size(f) >= 56).select(F.explode(adlog.image_list(adlog.field(f, 53))).alias("img"))
              .select(F.col("img.cs").alias("cs")).filter(F.col("cs").isNotNull()).distinct())
    images = tables.load(spark, data_dir, "ad_images").join(listed, "cs", "left_semi")
    first = relational.first_per_key(images, ["cs"], ["seen_at", "url"], ["width", "height"])
    return first.select("cs", "url", "width", "height", "seen_at")


def channel_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and click counts per channel code."""
    lines = ad_lines(spark, data_dir)
    f = F.col("f")
    rows = lines.filter(F.size(f) >= 10).select(adlog.field(f, 9).alias("channel"),
                                                adlog.integer_or_null(adlog.field(f, 1), "bigint").alias("click"))
    return rows.groupBy("channel").agg(F.count(F.lit(1)).alias("n_lines"),
                                       F.coalesce(F.sum("click"), F.lit(0)).cast("bigint").alias("n_clicks"))


def ad_lines_secondary_sort(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Good lines co-located by query and sorted by time inside each partition (a composite key).

    The ``partition`` column shows where each row landed; within a partition
    rows are ordered by (query, log_time).
    """
    good = good_lines(spark, data_dir).select("query", "log_time", "channel", "click", "price", "rank")
    return relational.secondary_sort(good, ["query"], ["log_time"], partitions).withColumn(
        "partition", F.spark_partition_id())


def hourly_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows, clicks, spend and click-through rate per hour and channel."""
    good = good_lines(spark, data_dir)
    out = good.groupBy(F.date_trunc("hour", F.col("log_time")).cast("timestamp_ntz").alias("hour"), "channel").agg(
        F.count(F.lit(1)).alias("shows"), F.sum("click").cast("bigint").alias("clicks"),
        F.sum("price").cast("bigint").alias("spend"))
    return out.withColumn("ctr", F.col("clicks") / F.col("shows"))


def _tag_counts(lines: pd.DataFrame) -> pd.DataFrame:
    """Shows and clicks of every experiment tag that a line carries, once for each line."""
    tags = [sorted({t.strip(" ") for t in (text or "").split(",")} - {"", "-"}) for text in lines.tags]
    rows = pd.DataFrame({"tag": tags, "clicks": (lines.click == 1).astype("int64").to_numpy()}).explode("tag").dropna(subset=["tag"])
    return rows.assign(shows=1)[["tag", "shows", "clicks"]]


def ad_experiment_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every experiment tag, a two-sided test of its click-through rate against that of all other good lines."""
    lines = good_lines(spark, data_dir).select("tags", "click")
    add = lambda rows: rows.groupby("tag", as_index=False)[["shows", "clicks"]].sum()
    tags = udfs.map_group_reduce(lines, _tag_counts, ["tag"], add, "tag string, shows long, clicks long")
    shows, clicks = lines.agg(F.count(F.lit(1)), F.count_if(F.col("click") == 1)).first()
    tags = (tags.withColumn("ctr", F.col("clicks") / F.col("shows")).withColumn("rest_shows", F.lit(shows) - F.col("shows"))
            .withColumn("rest_clicks", F.lit(clicks) - F.col("clicks")).withColumn("rest_ctr", F.try_divide("rest_clicks", "rest_shows")))
    p = clicks / max(1, shows)
    spread = F.sqrt(F.lit(p * (1 - p)) * (1 / F.col("shows") + F.try_divide(F.lit(1), F.col("rest_shows"))))
    tags = tags.withColumn("z", F.try_divide(F.col("ctr") - F.col("rest_ctr"), spread))
    tail = lambda z: z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)))
    tags = udfs.map_column(tags, "z", tail, "double", "p_value")
    value = F.when(F.col("z").isNotNull(), F.when(F.col("p_value") < 1e-9, 0.0).otherwise(F.col("p_value")))
    return tags.select("tag", "shows", "clicks", "ctr", "rest_shows", "rest_clicks", "rest_ctr", "z", value.alias("p_value"))


def ad_click_model(spark: SparkSession, data_dir: str, test_from: str = "2016-07-16", penalty: float = 0.01) -> DataFrame:
    """Expected and actual clicks per channel on the last days, from a logistic model of the days before.

    The model knows an ad's rank, image size and channel.  Its accuracy and
    the areas under its ROC and precision-recall curves are printed.
    """
    f = F.col("f")
    when = F.when(adlog.field(f, 0).rlike("^[0-9]{14}$"), F.try_to_timestamp(adlog.field(f, 0), F.lit("yyyyMMddHHmmss")))
    rows = ad_lines(spark, data_dir).where((F.size(f) >= 56) & when.isNotNull() & adlog.field(f, 1).isin("0", "1")).select(
        (when < F.lit(test_from).cast("timestamp")).alias("train"), adlog.field(f, 1).cast("double").alias("label"),
        adlog.field(f, 9).alias("channel"), F.concat(F.lit("channel "), adlog.field(f, 9)).alias("level"),
        adlog.digits_or_zero(adlog.field(f, 12)).alias("rank"), *[adlog.first_image_size(adlog.field(f, 53), s).alias(s) for s in "wh"])
    rows = cut_lineage(rows)
    train = rows.where("train")
    if train.select("label").distinct().count() < 2:
        raise ValueError("the training lines need both clicked and unclicked ads")
    # A channel that training did not see has no indicator of its own.
    stages = [StringIndexer(inputCol="level", outputCol="place", handleInvalid="keep"), OneHotEncoder(inputCol="place", outputCol="channels"),
              VectorAssembler(inputCols=["rank", "w", "h", "channels"], outputCol="features"),
              LogisticRegression(regParam=penalty, maxIter=500, tol=1e-14)]
    scored = cut_lineage(Pipeline(stages=stages).fit(train).transform(rows.where("not train")).select(
        "channel", "label", "prediction", vector_to_array("probability")[1].alias("p")))
    right = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    areas = metrics.curve_areas(scored, F.col("label"), F.col("p")).first()
    print(f"ad_click_model: accuracy {right}, ROC area {areas['roc_area']}, precision-recall area {areas['pr_area']}")
    return scored.groupBy("channel").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("label").cast("bigint").alias("n_clicks"),
                                         F.sum("p").alias("expected_clicks"))
