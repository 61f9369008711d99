"""Two-stream jobs over ad-log shows and image catalogue rows: an event-time
join within the same hour and a cogroup of both sides per hour and image.

Both inputs are folders of JSON-lines files read as file streams; event
times are epoch microseconds.  Watermarks bound the join and group state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.streaming.lines import _per_batch, _run, file_stream

SHOW_SCHEMA = "cs string, log_time long, query string"
IMAGE_SCHEMA = "cs string, seen_at long, url string"


def _stream(spark, folder, schema, time_col, lateness=None):
    s = file_stream(spark, folder, schema).withColumn(time_col, F.timestamp_micros(time_col))
    return s.withWatermark(time_col, lateness) if lateness else s


def run_image_join(spark: SparkSession, shows: str, images: str, sink: str, checkpoint: str,
                   lateness: str = "30 days") -> None:
    """Pairs of a show and a catalogue row with equal image id and the same tumbling hour.

    The hour is an equality key; the time-range condition (both times within
    an hour of each other) lets Spark drop join state behind the watermarks.
    """
    a = _stream(spark, shows, SHOW_SCHEMA, "log_time", lateness).withColumn("hour", F.date_trunc("hour", "log_time"))
    b = _stream(spark, images, IMAGE_SCHEMA, "seen_at", lateness).withColumn("hour", F.date_trunc("hour", "seen_at"))
    b = b.withColumnRenamed("cs", "b_cs").withColumnRenamed("hour", "b_hour")
    cond = ((F.col("cs") == F.col("b_cs")) & (F.col("hour") == F.col("b_hour"))
            & (F.col("log_time") >= F.col("seen_at") - F.expr("INTERVAL 1 HOUR"))
            & (F.col("log_time") <= F.col("seen_at") + F.expr("INTERVAL 1 HOUR")))
    joined = a.join(b, cond)
    out = joined.select("cs", F.col("hour").cast("timestamp_ntz").alias("hour"),
                        F.col("log_time").cast("timestamp_ntz").alias("log_time"), "query", "url",
                        F.col("seen_at").cast("timestamp_ntz").alias("seen_at"))
    _run(out.writeStream.format("parquet").option("path", sink), checkpoint)


def run_image_cogroup(spark: SparkSession, shows: str, images: str, sink: str, checkpoint: str,
                      lateness: str = "30 days") -> None:
    """Per (hour, image id): the show times and the catalogue urls; either list may be empty."""
    a = _stream(spark, shows, SHOW_SCHEMA, "log_time").select(
        "cs", F.col("log_time").alias("t"), F.col("log_time").alias("show"), F.lit(None).cast("string").alias("url"))
    b = _stream(spark, images, IMAGE_SCHEMA, "seen_at").select(
        "cs", F.col("seen_at").alias("t"), F.lit(None).cast("timestamp").alias("show"), "url")
    tagged = a.unionByName(b).withWatermark("t", lateness)
    grouped = tagged.groupBy(F.window("t", "1 hour").alias("win"), "cs").agg(
        F.collect_list("show").alias("show_times"), F.collect_list("url").alias("urls"))
    out = grouped.select(F.col("win.start").cast("timestamp_ntz").alias("hour"), "cs",
                         F.array_sort(F.transform("show_times", lambda x: x.cast("timestamp_ntz"))).alias("show_times"),
                         F.array_sort("urls").alias("urls"))
    _run(out.writeStream.outputMode("update").foreachBatch(_per_batch(sink, lambda b: b)), checkpoint)


def socket_word_count(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Word counts over lines read from a socket (a streaming frame to start with ``writeStream``)."""
    from sparkstats.functions.text import space_words

    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return lines.select(F.explode(space_words(F.col("value"))).alias("word")).groupBy("word").count()


def topic_word_count(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Word counts over a message-broker topic; needs the Kafka connector on the classpath."""
    from sparkstats.functions.text import space_words

    lines = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
             .load().select(F.col("value").cast("string").alias("value")))
    return lines.select(F.explode(space_words(F.col("value"))).alias("word")).groupBy("word").count()
