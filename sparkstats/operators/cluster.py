"""Clustering with the centres kept on the driver (k x d numbers) and the
points on the executors: each round is one aggregate with the centres
passed in as literals."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstats.session import cut_lineage


def _sq_dist(features: Sequence[str], centre) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(features, centre)), F.lit(0.0))


def _nearest(features, centres) -> Column:
    """Index of the nearest centre, ties to the lowest index."""
    d = [_sq_dist(features, c) for c in centres]
    best = F.lit(len(centres) - 1)
    for i in range(len(centres) - 2, -1, -1):
        cond = None
        for j in range(i + 1, len(centres)):
            term = d[i] <= d[j]
            cond = term if cond is None else cond & term
        for j in range(i):
            cond = cond & (d[i] < d[j])
        best = F.when(cond, F.lit(i)).otherwise(best)
    return best


def kmeans(df: DataFrame, features: Sequence[str], init: np.ndarray, max_iter: int = 100):
    """Lloyd iterations until no assignment changes (or max_iter); empty clusters keep their centre.

    Returns (centres, rounds).
    """
    centres = np.array(init, dtype=float)
    rounds = 0
    for rounds in range(1, max_iter + 1):
        assigned = df.withColumn("_c", _nearest(features, centres))
        rows = assigned.groupBy("_c").agg(*[F.avg(c).alias(c) for c in features]).collect()
        new = centres.copy()
        for r in rows:
            new[r["_c"]] = [r[c] for c in features]
        moved = np.max(np.abs(new - centres)) > 1e-12 * (1.0 + np.max(np.abs(centres)))
        # Centres that still move mean some assignment changed; once they stand
        # still, one exact pass confirms that no assignment changes.
        changed = 1 if moved else df.filter(_nearest(features, centres) != _nearest(features, new)).limit(1).count()
        centres = new
        if changed == 0:
            break
    return centres, rounds


def assign(df: DataFrame, features: Sequence[str], centres, cluster: str = "cluster") -> DataFrame:
    c = _nearest(features, centres)
    d = F.element_at(F.array(*[_sq_dist(features, x) for x in centres]), c + 1)
    return df.withColumn(cluster, c.cast("int")).withColumn("sq_distance", d)


def _memberships(features, centres, m: float) -> list[Column]:
    d = [F.sqrt(_sq_dist(features, c)) for c in centres]
    zero = [x == 0 for x in d]
    n_zero = sum((z.cast("int") for z in zero), F.lit(0))
    p = -2.0 / (m - 1.0)
    powd = [F.pow(x, F.lit(p)) for x in d]
    total = sum(powd, F.lit(0.0))
    return [F.when(n_zero > 0, F.when(zero[i], F.lit(1.0) / n_zero).otherwise(F.lit(0.0))).otherwise(powd[i] / total)
            for i in range(len(centres))]


def fuzzy_cmeans(df: DataFrame, features: Sequence[str], init: np.ndarray, m: float = 2.0, rounds: int = 20):
    """Fixed number of fuzzy c-means rounds; returns the final centres."""
    centres = np.array(init, dtype=float)
    for _ in range(rounds):
        u = _memberships(features, centres, m)
        aggs = []
        for i in range(len(centres)):
            w = F.pow(u[i], F.lit(m))
            aggs.append(F.sum(w).alias(f"w{i}"))
            aggs += [F.sum(w * F.col(c)).alias(f"s{i}_{c}") for c in features]
        row = df.agg(*aggs).first()
        centres = np.array([[row[f"s{i}_{c}"] / row[f"w{i}"] for c in features] for i in range(len(centres))])
    return centres


def memberships(df: DataFrame, id_col: str, features: Sequence[str], centres, m: float = 2.0) -> DataFrame:
    u = _memberships(features, centres, m)
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("cluster"), u[i].alias("membership")) for i in range(len(centres))]))
    return df.select(id_col, pairs.alias("p")).select(id_col, F.col("p.cluster").cast("int").alias("cluster"), "p.membership")


def silhouette(df: DataFrame, features: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """Mean silhouette under squared Euclidean distance, from per-cluster sums only.

    The mean squared distance from x to the points of cluster c is
    (n_c |x|^2 - 2 x . S_c + Q_c) / n_c with S_c the sum and Q_c the sum of
    squared norms of its points, so no pair of points is ever formed.
    """
    norm2 = sum((F.col(c) * F.col(c) for c in features), F.lit(0.0))
    per = df.groupBy(cluster).agg(F.count(F.lit(1)).alias("n"), F.sum(norm2).alias("q"),
                                  *[F.sum(c).alias(f"s_{c}") for c in features]).collect()
    per = sorted(per, key=lambda r: r[cluster])
    x2 = norm2
    parts = {}
    for r in per:
        dot = sum((F.col(c) * F.lit(float(r[f"s_{c}"])) for c in features), F.lit(0.0))
        parts[r[cluster]] = (int(r["n"]), F.lit(float(r["n"])) * x2 - 2 * dot + F.lit(float(r["q"])))
    own_n = F.element_at(F.create_map(*[x for c, (n, _) in parts.items() for x in (F.lit(c), F.lit(n))]), F.col(cluster))
    own_sum = F.lit(0.0)
    for c, (n, s) in parts.items():
        own_sum = F.when(F.col(cluster) == c, s).otherwise(own_sum)
    a = own_sum / (own_n - 1)
    others = [F.when(F.col(cluster) != c, s / n) for c, (n, s) in parts.items()]
    b = F.least(*others) if len(others) > 1 else F.lit(None).cast("double")
    s = F.when(own_n <= 1, F.lit(0.0)).otherwise(
        F.when(F.greatest(a, b) > 0, (b - a) / F.greatest(a, b)).otherwise(F.lit(0.0)))
    return df.agg(F.count(F.lit(1)).alias("n_films"), F.avg(s).alias("silhouette")).withColumn("k", F.lit(len(parts)))


def _cells(df: DataFrame, features: Sequence[str], edge: float) -> DataFrame:
    return df.withColumn("cell", F.array(*[F.floor(F.col(c) / edge) for c in features]))


def _around(df: DataFrame, n: int, reach: int) -> DataFrame:
    """A row for each of the cells up to ``reach`` steps away in every one of ``n`` directions."""
    for k in range(n):
        moved = F.array(*[F.get("cell", F.lit(i)) + (F.col("step") if i == k else 0) for i in range(n)])
        df = df.withColumn("step", F.explode(F.sequence(F.lit(-reach), F.lit(reach)))).withColumn("cell", moved).drop("step")
    return df


def canopy(df: DataFrame, id_col: str, features: Sequence[str], t1: float, t2: float) -> DataFrame:
    """Overlapping canopies: (id, canopy_id, distance) for every point within ``t1`` of a canopy's centre.

    Centres are points at least ``t2`` apart, and every point lies within
    ``t2`` of one.  Cells are so small that two points of one are closer than
    ``t2``, so each round takes one candidate a cell, makes those without a
    smaller candidate nearby centres, and drops the points around them.
    """
    if not t2 < t1:
        raise ValueError("t2 must be smaller than t1")
    edge = 0.999 * t2 / len(features) ** 0.5
    points = cut_lineage(_cells(df.select(F.col(id_col).alias("id"), *features), features, edge))

    def near(centres: DataFrame, others: DataFrame, radius: float) -> DataFrame:
        """Pairs (canopy, row of others) closer than the radius."""
        named = centres.select(F.col("id").alias("canopy"), "cell", *[F.col(c).alias(f"c_{c}") for c in features])
        apart = F.sqrt(sum(((F.col(c) - F.col(f"c_{c}")) ** 2 for c in features), F.lit(0.0)))
        return _around(named, len(features), int(radius / edge) + 1).join(others, "cell").withColumn("distance", apart).where(F.col("distance") < radius)

    left, centres = points, None
    while not left.isEmpty():
        chance = F.struct(F.xxhash64("id").alias("chance"), "id")
        candidates = cut_lineage(left.groupBy("cell").agg(F.min_by(F.struct("id", *features), chance).alias("c")).select("cell", "c.*"))
        met = near(candidates, candidates, t2).where(F.struct(F.xxhash64("canopy"), "canopy") < F.struct(F.xxhash64("id"), "id"))
        new = cut_lineage(candidates.join(met.select("id"), "id", "left_anti"))
        centres = new if centres is None else centres.unionByName(new)
        left = cut_lineage(left.join(near(new, left, t2).select("id"), "id", "left_anti"))
    return near(points if centres is None else centres, points, t1).select(F.col("id").alias(id_col), F.col("canopy").alias("canopy_id"), "distance")
