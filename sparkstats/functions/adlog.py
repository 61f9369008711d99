"""Field access and the image url codec for raw sponsored-search log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The resource url of an image id is PREFIX + base64(PATTERN + id).
IMAGE_URL_PREFIX = "http://img.adcdn.invalid/get?p="
IMAGE_URL_PATTERN = "type=image/jpeg&n=vis&t=adimg&c=tb:ig&r="

INTEGER_TEXT = "^-?[0-9]+$"


def fields(line: Column) -> Column:
    """The line split on every tab, empty trailing fields kept."""
    return F.split(line, "\t", -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` counted from 0; null past the end of the line."""
    return F.get(parts, F.lit(index))


def integer_or_null(text: Column, type_name: str = "bigint") -> Column:
    """The value of integer text, null for anything else (including overflow)."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def image_list(text: Column) -> Column:
    """A list literal such as [{'cs': '1', 'w': 120}] read as array<struct<cs>>; null if unreadable."""
    return F.from_json(text, "array<struct<cs:string>>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})


def first_image_id(text: Column) -> Column:
    """The 'cs' of the first element of the image list, or null."""
    return F.get(image_list(text), F.lit(0)).getField("cs")


def encode_image_url(cs: Column) -> Column:
    """PREFIX + standard padded base64 of PATTERN + id, without line breaks."""
    payload = F.base64(F.encode(F.concat(F.lit(IMAGE_URL_PATTERN), cs), "UTF-8"))
    return F.concat(F.lit(IMAGE_URL_PREFIX), F.regexp_replace(payload, "[\\r\\n]", ""))


def decode_image_url(url: Column) -> Column:
    """The id inside a resource url; null when the url does not decode."""
    rest = F.when(url.startswith(IMAGE_URL_PREFIX), F.substring(url, len(IMAGE_URL_PREFIX) + 1, 1 << 30))
    raw = F.when(rest.rlike("^[A-Za-z0-9+/]*={0,2}$") & (F.length(rest) % 4 == 0),
                 F.try_to_binary(rest, F.lit("base64")))
    decoded = F.try_validate_utf8(raw.cast("string"))
    return F.when(decoded.startswith(IMAGE_URL_PATTERN),
                  F.substring(decoded, len(IMAGE_URL_PATTERN) + 1, 1 << 30))


def digits_or_zero(text: Column) -> Column:
    """The value of a text of digits, quotes and spaces around it ignored; 0 for anything else."""
    bare = F.regexp_replace(text, "^[\\s\"']+|[\\s\"']+$", "")
    return F.when(bare.rlike("^[0-9]+$"), bare.try_cast("double")).otherwise(F.lit(0.0))


def first_image_size(text: Column, side: str) -> Column:
    """``side`` ('w' or 'h') of the first element of the image list; 0 where it is missing or unreadable."""
    images = F.from_json(text, "array<struct<w:string,h:string>>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    return digits_or_zero(F.get(images, F.lit(0)).getField(side))
