"""Legal but rare values, with results written by hand."""

import base64
import datetime
import random

from pyspark.sql import functions as F

from sparkstats.functions.adlog import IMAGE_URL_PREFIX, decode_image_url, encode_image_url
from sparkstats.functions.text import space_tokens
from sparkstats.operators.metrics import curve_areas
from sparkstats.operators.neighbors import nearest_neighbors
from sparkstats.operators.prefix import prefix_sums
from sparkstats.plans.articles import article_stratified_split


def test_url_whose_payload_is_not_text_gives_null(spark):
    bad = IMAGE_URL_PREFIX + base64.b64encode(b"\xff\xfe\xfd").decode()
    df = spark.createDataFrame([("7",)], "cs string").select(encode_image_url(F.col("cs")).alias("u")).union(spark.createDataFrame([(bad,)], "u string"))
    assert [r[0] for r in df.select(decode_image_url(F.col("u"))).collect()] == ["7", None]


def test_simple_lower_case(spark):
    assert spark.createDataFrame([("İSTANBUL ΟΔΟΣ",)], "t string").select(space_tokens(F.col("t"))).first()[0] == ["istanbul", "οδοσ"]


def test_class_of_45_gives_32_training_rows(spark, tmp_path):
    spark.createDataFrame([(k, 1) for k in range(45)], "article_id long, label int").write.parquet(str(tmp_path / "articles.parquet"))
    assert article_stratified_split(spark, str(tmp_path)).where("split = 'train'").count() == 32


def test_three_thousand_ranges(spark):
    df = spark.range(6000).select(F.col("id").cast("double").alias("x"), F.lit(1).alias("n"))
    assert prefix_sums(df, "x", ["n"], ranges=3000).where("n_cum != x + 1").count() == 0


def test_neighbours_over_three_thousand_cells(spark):
    points = spark.range(3000).select("id", F.col("id").cast("double").alias("x"))
    found = nearest_neighbors(points.where("id = 1500"), points, "id", ["x"], 2, exclude_self=True, per_cell=1).collect()
    assert sorted(r[2] for r in found) == [1499, 1501]


def test_curve_areas_without_positives(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4)], "label int, score double")
    assert curve_areas(df, F.col("label"), F.col("score")).first()["roc_area"] is None
