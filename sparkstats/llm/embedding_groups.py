"""Groups of near-equal embeddings of one label, found without comparing all pairs.

Spherical k-means centres cut the space into cells.  A vector is compared
with its own cell and takes part in every other cell so near that a linked
vector could lie there, which the distance to the border between two cells
decides exactly.  Cells are compared in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.components import connected_components
from sparkstats.llm.storage import stored

SIMILARITY = 0.98
FIT_ROWS = 20_000
BLOCK_ROWS = 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of highest cosine to their vectors; an empty cell keeps its centre."""
    points = _unit(vectors)
    centres = points[np.random.default_rng(3).choice(len(points), min(cells, len(points)), replace=False)]
    for _ in range(rounds):
        own = (points @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def near_cells(vectors: np.ndarray, centres: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and for all cells whether a vector linked with it may lie there.

    Linked unit vectors are at most r = sqrt(2 - 2 * similarity) apart, so
    their distances to the border between two cells differ by r at most.
    """
    closeness = _unit(vectors) @ centres.T
    own = closeness.argmax(1)
    between = np.stack([np.linalg.norm(centres - c, axis=1) for c in centres])[own]
    reach = (2 - 2 * similarity) ** 0.5 + 1e-7
    return own, closeness.max(1, keepdims=True) - closeness <= reach * between + 1e-7


def _compare(similarity: float):
    """Links between the two sides of a block: counts for the own side, and links that join what is connected."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own, other = rows[rows.side == 0], rows[rows.side == 1]
        if not len(own) or not len(other):
            return pd.DataFrame({"vec": [], "root": [], "n": []}).astype("int64")
        linked = _unit(np.stack(own.embedding)) @ _unit(np.stack(other.embedding)).T >= similarity
        counts = linked @ other.copies.to_numpy()
        a, b = own.vec.to_numpy(), other.vec.to_numpy()
        rows_on, columns_on = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        part = linked[np.ix_(rows_on, columns_on)]
        left, right, top = a[rows_on].copy(), b[columns_on].copy(), np.iinfo(np.int64).max
        while len(left):
            new_left = np.minimum(left, np.where(part, right, top).min(1))
            new_right = np.minimum(right, np.where(part, new_left[:, None], top).min(0))
            if (new_left == left).all() and (new_right == right).all():
                break
            left, right = new_left, new_right
        return pd.DataFrame({"vec": np.concatenate([a, a[rows_on], b[columns_on]]), "root": np.concatenate([a, left, right]),
                             "n": np.concatenate([counts, np.zeros(len(left) + len(right), np.int64)])}).astype("int64")

    return compare


def embedding_groups(table: DataFrame, similarity: float = SIMILARITY, fit_rows: int = FIT_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``table`` (vec_id, embedding, label).

    Vectors of one label link at a cosine of ``similarity`` or more.  Rows
    without label or vec_id, and vectors that are null, empty, zero or hold
    null or non-finite components, link with nothing.  Repeated rows count
    once.  The centres are fitted to at most ``fit_rows`` vectors, those of
    the smallest id hash; all vectors are compared.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    marks = [F.xxhash64(F.lit(k), "label", F.size("embedding"), "embedding").alias(f"mark_{k}") for k in (1, 2)]
    rows = table.select(F.col("vec_id").cast("long"), "label", "embedding",
                        F.coalesce(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False)).alias("sound"), *marks)
    distinct = stored(rows.where("sound").groupBy("mark_1", "mark_2", "vec_id").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"))
                      .groupBy("mark_1", "mark_2").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"), F.first("label").alias("label"),
                                                       F.first(F.col("embedding").cast("array<double>")).alias("embedding"))
                      .withColumn("label", F.struct("label", F.size("embedding"))), "vectors")
    n = distinct.count()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = distinct.orderBy(F.xxhash64("vec"), "vec").limit(fit_rows).select("embedding").toPandas().embedding
    cells = max(1, round(n ** 0.5 / 16))
    centres = {size: spherical_kmeans(np.stack(own), cells) for size, own in sample.groupby(sample.map(len))}
    shared = table.sparkSession.sparkContext.broadcast(centres)

    def place(vectors: pa.Array) -> pa.Array:
        found = [None] * len(vectors)
        sizes = np.array([len(v) for v in vectors])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            middle = shared.value.get(int(size))
            if middle is None:
                middle = np.eye(1, int(size))
            own, near = near_cells(np.stack([np.array(vectors[int(k)].as_py()) for k in at]), middle, similarity)
            for k, home, others in zip(at, own, near):
                found[k] = [int(home), *np.flatnonzero(others).tolist()]
        return pa.array(found, pa.list_(pa.int32()))

    placed = distinct.withColumn("cells", F.arrow_udf(place, "array<int>")("embedding"))
    # The first entry is the vector's own cell (side 0); the others are all cells it takes part in (side 1).
    sides = stored(placed.select("vec", "copies", "label", "embedding", F.posexplode("cells").alias("side", "cell"))
                   .withColumn("side", F.least("side", F.lit(1))), "cells")
    size = lambda side: F.ceil(F.count_if(F.col("side") == side) / BLOCK_ROWS).cast("int")
    blocks = stored(sides.groupBy("label", "cell").agg(size(0).alias("own"), size(1).alias("other")).where("own > 0"), "blocks")
    spread = sides.join(blocks, ["label", "cell"])
    block = lambda count: F.pmod(F.xxhash64("vec"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["label", "cell", "side", "vec", "copies", "embedding"]
    pairs = (spread.where("side = 0").select(*columns, block("own").alias("i"), every("other").alias("j"))
             .unionByName(spread.where("side = 1").select(*columns, every("own").alias("i"), block("other").alias("j"))))
    found = stored(pairs.groupBy("label", "cell", "i", "j").applyInPandas(_compare(similarity), "vec long, root long, n long"), "links")
    groups = connected_components(found.where("vec != root").select(F.col("vec").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec")
    counts = found.groupBy("vec").agg(F.sum("n").alias("n"))
    result = stored(distinct.select("mark_1", "mark_2", "vec").join(counts, "vec").join(groups, "vec", "left")
                    .select("mark_1", "mark_2", "n", F.coalesce("component", "vec").alias("component")).withColumn("sound", F.lit(True)), "groups")
    return rows.drop("embedding", "label").join(result, ["mark_1", "mark_2", "sound"], "left").select(
        "vec_id", F.coalesce(F.col("n") - 1, F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
