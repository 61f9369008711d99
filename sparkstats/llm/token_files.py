"""Document lengths in flat token files that have no index.

A file is a row of unsigned little-endian token ids with an end id after
each document.  Blocks of every file are searched on their own; a running
total over the blocks then numbers the documents and joins those that cross
block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkstats.llm.storage import stored

BLOCK_BYTES = 8 << 20


def file_blocks(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, start, size) of all blocks of the files in a folder, in bytes."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length").where("length > 0")
    starts = files.select(F.col("path").alias("file"), "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))).alias("start"))
    return starts.select("file", "start", F.least(F.lit(block_bytes), F.col("length") - F.col("start")).alias("size"))


def _ends(end_id: int, token_bytes: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        for batch in batches:
            for file, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                uri = file.replace("file:/", "file:///", 1) if file.startswith("file:/") and not file.startswith("file://") else file
                system, path = FileSystem.from_uri(uri)
                with system.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(size, start), f"<u{token_bytes}", count=size // token_bytes)
                found = np.flatnonzero(ids == end_id) + start // token_bytes
                yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "stop": start // token_bytes + len(ids), "ends": found}], schema=pa.schema(
                    [("file", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    return search


def document_lengths(spark: SparkSession, path: str, end_id: int, token_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, document, start, n_tokens, ended) for every document in the token files under ``path``.

    document counts from 0 in each file; start is the place of its first
    token; n_tokens leaves out the end id.  Tokens after the last end id of a
    file form a document that has not ended.  Empty files have none.
    ``block_bytes`` is a multiple of ``token_bytes``.
    """
    blocks = file_blocks(spark, path, block_bytes).repartition("file", "start")
    found = stored(blocks.mapInArrow(_ends(end_id, token_bytes), "file string, start long, stop long, ends array<long>"), "document-ends")
    order = Window.partitionBy("file").orderBy("start")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    totals = (found.select("file", "start", "stop", F.size("ends").alias("n"), F.get("ends", F.size("ends") - 1).alias("last"))
              .select("file", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                      F.coalesce(F.max("last").over(before), F.lit(-1)).alias("carried"), F.lead("start").over(order).isNull().alias("final")))
    # The last block of a file closes with its last token, unless that is an end id.
    joined = found.join(totals, ["file", "start"])
    tail = F.coalesce(F.get("ends", F.size("ends") - 1), F.col("carried")) + 1 < F.col("stop")
    stops = F.when(F.col("final") & tail, F.concat("ends", F.array("stop"))).otherwise(F.col("ends"))
    rows = joined.select("file", "earlier", "carried", stops.alias("stops"), F.size("ends").alias("n"))
    spans = F.transform("stops", lambda stop, k: F.struct(k.alias("k"), (F.when(k > 0, F.get("stops", k - 1)).otherwise(F.col("carried")) + 1).alias("start"), stop.alias("stop")))
    return rows.select("file", "earlier", "n", F.explode(spans).alias("d")).select(
        "file", (F.col("earlier") + F.col("d.k")).alias("document"), "d.start", (F.col("d.stop") - F.col("d.start")).alias("n_tokens"), (F.col("d.k") < F.col("n")).alias("ended"))
