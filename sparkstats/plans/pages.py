"""Stored web page jobs: links and repeated records pulled out of saved HTML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.sources import html, tables


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor href of every stored page in page order, flagged internal when site-relative."""
    pages = tables.load(spark, data_dir, "pages").select("page_id", "html")
    links = html.extract_links(pages)
    return links.select("page_id", F.col("position").cast("int"), "href",
                        F.col("href").startswith("/").alias("internal"))
