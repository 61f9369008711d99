"""Records and links from stored HTML or RSS pages; nothing is fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_links(pages: DataFrame, id_col: str = "page_id", html: str = "html") -> DataFrame:
    """One row per href of every anchor, in page order."""
    links = F.regexp_extract_all(F.col(html), F.lit("(?i)<a\\s[^>]*href\\s*=\\s*[\"']([^\"']*)[\"']"), 1)
    return pages.select(id_col, F.posexplode(links).alias("position", "href"))


def extract_records(pages: DataFrame, item_tag: str, fields: list[str], id_col: str = "page_id", html: str = "html") -> DataFrame:
    """One row per repeated <item_tag> element with the text of each listed child tag (null when absent)."""
    items = F.regexp_extract_all(F.col(html), F.lit(f"(?is)<{item_tag}\\b[^>]*>(.*?)</{item_tag}>"), 1)
    rows = pages.select(id_col, F.posexplode(items).alias("position", "_item"))
    out = rows.select(id_col, "position", *[
        F.nullif(F.trim(F.regexp_extract("_item", f"(?is)<{f}\\b[^>]*>(.*?)</{f}>", 1)), F.lit("")).alias(f) for f in fields])
    return out
