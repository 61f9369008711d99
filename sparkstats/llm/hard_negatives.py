"""Hard negatives of embedding anchors: other labels' rows that score somewhat below a positive.

Rows are dealt to shards, and each shard keeps an inverted multi-index: one
codebook for either half of the vector, whose pairs of codes form cells.  For
an anchor, each code bounds the score its half can reach from the code's
centre and radius.  A heap visits the cells by the sum of both bounds, and
the search stops once no unvisited cell can change the result, so it is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.llm.storage import stored

CODES = 16
FIT_ROWS = 20_000
SHARD_ROWS = 1 << 15
ANCHOR_ROWS = 1 << 13
FIRST_LOOK = 2048


def codebook(points: np.ndarray, codes: int = CODES, rounds: int = 10) -> np.ndarray:
    """k-means centres of the points; an empty cell keeps its centre."""
    centres = points[np.random.default_rng(11).choice(len(points), min(codes, len(points)), replace=False)]
    for _ in range(rounds):
        own = _nearest(points, centres)
        size = np.bincount(own, minlength=len(centres))[:, None]
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


def descending_sums(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(sum, i, j) of every pair left[i] + right[j], the highest first, taken from a heap."""
    by_left, by_right = np.argsort(-left), np.argsort(-right)
    a, b = left[by_left].tolist(), right[by_right].tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        least, i, j = heapq.heappop(heap)
        yield -least, int(by_left[i]), int(by_right[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


@dataclass
class MultiIndex:
    """The rows of one shard, sorted by cell."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: list[np.ndarray]
    radii: list[np.ndarray]
    starts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, centres: list[np.ndarray]) -> MultiIndex:
        halves = np.split(vectors, [centres[0].shape[1]], axis=1)
        codes = [_nearest(half, own) for half, own in zip(halves, centres)]
        radii = [np.zeros(len(own)) for own in centres]
        for half, own, code, radius in zip(halves, centres, codes, radii):
            np.maximum.at(radius, code, np.linalg.norm(half - own[code], axis=1))
        cell = codes[0] * len(centres[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        starts = np.searchsorted(cell[order], np.arange(len(centres[0]) * len(centres[1]) + 1))
        return cls(ids[order], labels[order], vectors[order], centres, radii, starts)

    def visits(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Row places and their scores, a larger part each time, with a bound on all scores that are still to come."""
        halves = np.split(anchor, [self.centres[0].shape[1]])
        bounds = [own @ half + np.linalg.norm(half) * radius for half, own, radius in zip(halves, self.centres, self.radii)]
        slack = 1e-9 * (np.abs(bounds[0]).max() + np.abs(bounds[1]).max()) + 1e-6
        parts, rows, most = [], 0, FIRST_LOOK
        for bound, i, j in descending_sums(*bounds):
            if rows >= most:
                at = np.concatenate(parts)
                yield at, self.vectors[at] @ anchor, bound + slack
                parts, rows, most = [], 0, 2 * most
            cell = i * len(self.centres[1]) + j
            if self.starts[cell] < self.starts[cell + 1]:
                parts.append(np.arange(self.starts[cell], self.starts[cell + 1]))
                rows += len(parts[-1])
        if parts:
            at = np.concatenate(parts)
            yield at, self.vectors[at] @ anchor, -np.inf

    def best(self, anchor: np.ndarray, usable: np.ndarray, windows: list[tuple[float, float]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (low, high) the ids and scores of its ``count`` best usable rows, ties by smaller id."""
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(windows)
        for at, scores, bound in self.visits(anchor):
            at, scores = at[usable[at]], scores[usable[at]]
            needed = np.inf
            for k, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                ids, own = np.concatenate([found[k][0], self.ids[at[inside]]]), np.concatenate([found[k][1], scores[inside]])
                first = np.lexsort((ids, -own))[:count]
                found[k] = ids[first], own[first]
                needed = min(needed, own[first[-1]] if len(first) == count else low)
            if bound < needed:
                break
        return found


def _matrix(lists: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes, flat = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), lists.flatten().to_numpy(zero_copy_only=False)
    found = np.zeros((len(lists), width))
    found[np.repeat(np.arange(len(lists)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return found


def _in_shards(rows: DataFrame, anchors: DataFrame, n_shards: int, n_blocks: int, search, schema: str) -> DataFrame:
    """``search`` on every shard of the rows with every block of the anchors."""
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("shard", deal(n_shards)).withColumn("block", every(n_blocks))
    right = anchors.toDF(*anchors.columns).withColumn("block", deal(n_blocks)).withColumn("shard", every(n_shards))
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, schema)


def hard_negatives(table: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
                   scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from ``table`` (vec_id, embedding, label).

    Components become floor(scale * x), and a score is the inner product of
    two such vectors.  ``anchors`` tells which rows are anchors.  The
    positives of an anchor are the other rows of its label with the highest
    scores; the negatives of a positive are the rows of other labels with the
    highest scores from ``low_percent`` to ``high_percent`` of the positive's.
    Equal scores go by vec_id.  Where there are fewer rows, fewer are returned.

    Rows take no part if vec_id, label or vector is null or a component is
    null or not finite.  Of several rows with one vec_id the one of smallest
    label and vector counts.  Shorter vectors count as ending in zeros.
    Scores are exact up to 2**53.  Only the codebooks are fitted to a sample,
    of ``FIT_ROWS`` rows; it affects the time of a search, not its result.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
    rows = (table.where(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector")).alias("row"), anchors.alias("anchor"))
            .groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("vec_id", "row.*", "anchor"))
    rows = stored(rows, "vectors")
    n, n_anchors, width = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    n_shards, n_blocks, width = max(1, -(-n // SHARD_ROWS)), max(1, -(-n_anchors // ANCHOR_ROWS)), max(2, width or 0)
    sample = _matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("vector").toArrow()["vector"], width)
    centres = [codebook(half) for half in np.split(sample, [width // 2], axis=1)] if len(sample) else []

    def search(windows_of, count: int, same_label: bool, schema: pa.Schema):
        """The best rows of one shard for every anchor, in the windows that the anchor's row asks for."""
        def run(own: pa.Table, asked: pa.Table) -> pa.Table:
            found = []
            if len(own) and len(asked):
                index = MultiIndex.build(own["vec_id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"], width), centres)
                for row, anchor in zip(asked.drop_columns("vector").to_pylist(), _matrix(asked["vector"], width)):
                    usable = (index.labels == row["label"]) & (index.ids != row["vec_id"]) if same_label else index.labels != row["label"]
                    keys, windows = windows_of(row)
                    for key, (ids, scores) in zip(keys, index.best(anchor, usable, windows, count)):
                        found += [(row["vec_id"], *key, *x) for x in zip(ids.tolist(), scores.astype(np.int64).tolist())]
            return pa.table([pa.array(x, f.type) for x, f in zip(zip(*found), schema)], schema=schema) if found else schema.empty_table()

        return run

    long = lambda *names: (pa.schema([(x, pa.int64()) for x in names]), ", ".join(f"{x} long" for x in names))
    chosen = rows.where("anchor").drop("anchor")
    arrow, sql = long("anchor_id", "positive_id", "positive_score")
    near = _in_shards(rows.drop("anchor"), chosen, n_shards, n_blocks, search(lambda row: ([()], [(-np.inf, np.inf)]), positives, True, arrow), sql)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = stored(near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives")

    def windows(row: dict) -> tuple[list, list]:
        asked = [(p["positive_id"], p["positive_score"]) for p in row["positives"]]
        return asked, [(low_percent * s / 100, high_percent * s / 100) for _, s in asked]

    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    arrow, sql = long("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    far = _in_shards(rows.drop("anchor"), chosen.join(lists, "vec_id"), n_shards, n_blocks, search(windows, negatives, False, arrow), sql)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
