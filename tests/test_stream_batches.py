"""Many small files waiting in a folder are taken in few batches where the result does not depend on batches."""

import os

from pyspark.sql import functions as F

from sparkstats.session import run_dir
from sparkstats.streaming import images


def small_files(spark, rows, name):
    folder = run_dir(spark, name)
    rows.repartition(12, "id").drop("id").write.json(folder)
    return folder.removeprefix("file:")


def feed(spark, name="feed"):
    minute = F.col("id") * 60_000_000
    return small_files(spark, spark.range(60).select("id", F.col("id").alias("line_id"), F.format_string("f%02d", F.col("id") % 12).alias("file_name"),
                                                     minute.alias("written_at"), minute.alias("arrived_at"), F.lit(" Two  Words ").alias("value")), name)


def folders(spark):
    return [run_dir(spark, x).removeprefix("file:") for x in ("batches_sink", "batches_checkpoint")]


def n_batches(checkpoint):
    return len([x for x in os.listdir(f"{checkpoint}/commits") if x.isdigit()])


def shows_and_images(spark):
    minute = (F.col("id") + 1) * 60_000_000
    ids = spark.range(24).select("id", F.col("id").cast("string").alias("cs"), minute.alias("at"))
    return (small_files(spark, ids.select("id", "cs", F.col("at").alias("log_time"), F.lit("q").alias("query")), "shows"),
            small_files(spark, ids.select("id", "cs", F.col("at").alias("seen_at"), F.lit("u").alias("url")), "images"))


def test_image_join_takes_waiting_files_together(spark):
    sink, checkpoint = folders(spark)
    images.run_image_join(spark, *shows_and_images(spark), sink, checkpoint)
    assert sorted(int(r[0]) for r in spark.read.parquet(sink).select("cs").collect()) == list(range(24))
    assert n_batches(checkpoint) <= 2  # the last one only moves the watermark


def state_partitions(spark, run, *sources):
    """Partitions of the state that a job keeps in a session with 64 shuffle partitions."""
    sink, checkpoint = folders(spark)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        run(spark, *sources, sink, checkpoint)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    return len([x for x in os.listdir(f"{checkpoint}/state/0") if x.isdigit()]), sink
