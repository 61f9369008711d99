"""Exact k nearest neighbours without comparing all pairs.

Base points are placed in a grid over their first two features, with cell
edges at approximate quantiles so dense regions get small cells.  Each query
looks at the cells within ``r`` rings of its own; its k-th distance is final
once it is below the distance from the query to the edge of that block of
cells (further points are at least that far, as the first two features
already give a lower bound of the full Euclidean distance).  Unsettled
queries retry with twice the rings, so the result is exact and the work per
query stays proportional to the points in its neighbourhood.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.operators.relational import top_k_per_group
from sparkstats.session import cut_lineage

INF = float("inf")


def _edges(df: DataFrame, col: str, bins: int) -> list[float]:
    if bins <= 1:
        return []
    qs = df.approxQuantile(col, [i / bins for i in range(1, bins)], 0.0001)
    return sorted(set(q for q in qs if q is not None))


def _cell(col: Column, edges: list[float]) -> Column:
    if not edges:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= col))


def nearest_neighbors(query: DataFrame, base: DataFrame, id_col: str, features: Sequence[str], k: int,
                      exclude_self: bool = False, per_cell: int = 8, start_ring: int = 2) -> DataFrame:
    """(query id, rank, neighbor id, distance) of the k nearest base rows, ties by neighbor id.

    Rows at one point are searched for and searched once: a point keeps its
    smallest ids, one more than asked for where a row may find itself.
    """
    want = k + 1 if exclude_self else k
    place = F.array(*[F.col(c).cast("double") for c in features])
    first = top_k_per_group(base.select(F.col(id_col).alias("nid"), *features), features, [F.col("nid")], want)
    points = cut_lineage(first.groupBy(*features).agg(F.collect_list("nid").alias("nids")))
    found = _nearest_ids(query.select(*features).distinct().withColumn("qid", place), points, features, want, per_cell, start_ring)
    rows = query.select(id_col, place.alias("qid")).join(found, "qid")
    if exclude_self:
        rows = rows.where(F.col(id_col) != F.col("nid"))
    order = Window.partitionBy(id_col).orderBy("rank")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        id_col, "rank", F.col("nid").alias("neighbor_id"), "distance")


def _nearest_ids(query: DataFrame, base: DataFrame, features: Sequence[str], k: int, per_cell: int, start_ring: int) -> DataFrame:
    """(qid, rank, nid, distance) of the k nearest ids of the base points (features, nids)."""
    fx = features[0]
    fy = features[1] if len(features) > 1 else None
    n_base = base.count()
    bins = max(1, int((n_base / per_cell) ** (0.5 if fy else 1.0)))
    ex, ey = _edges(base, fx, bins), (_edges(base, fy, bins) if fy else [])
    nx, ny = len(ex) + 1, len(ey) + 1
    b = base.select("nids", *[F.col(c).alias(f"b_{c}") for c in features],
                    _cell(F.col(fx), ex).alias("cx"), (_cell(F.col(fy), ey) if fy else F.lit(0)).alias("cy"))
    q = query.select("qid", *[F.col(c).alias(f"q_{c}") for c in features],
                     _cell(F.col(fx), ex).alias("qcx"), (_cell(F.col(fy), ey) if fy else F.lit(0)).alias("qcy"))
    lo_x = F.array(F.lit(-INF), *[F.lit(e) for e in ex])
    hi_x = F.array(*[F.lit(e) for e in ex], F.lit(INF))
    lo_y = F.array(F.lit(-INF), *[F.lit(e) for e in ey])
    hi_y = F.array(*[F.lit(e) for e in ey], F.lit(INF))
    dist = F.sqrt(sum(((F.col(f"q_{c}") - F.col(f"b_{c}")) ** 2 for c in features), F.lit(0.0)))
    settled = []
    pending = q
    r = start_ring
    while True:
        covers_all = r >= max(nx, ny)
        offsets = F.sequence(F.lit(-r), F.lit(r))
        cand_cells = pending.select("*", F.explode(offsets).alias("dx")).select(
            "*", F.explode(offsets if fy else F.array(F.lit(0))).alias("dy"))
        cand_cells = cand_cells.withColumn("cx", F.col("qcx") + F.col("dx")).withColumn("cy", F.col("qcy") + F.col("dy"))
        cand_cells = cand_cells.filter((F.col("cx") >= 0) & (F.col("cx") < nx) & (F.col("cy") >= 0) & (F.col("cy") < ny))
        pairs = cand_cells.join(b, ["cx", "cy"]).withColumn("distance", dist).withColumn("nid", F.explode("nids"))
        # Distances equal up to rounding (points placed symmetrically about the
        # query) must tie, so ranking uses the distance rounded to 12 places.
        order = Window.partitionBy("qid").orderBy(F.round(F.col("distance"), 12), F.col("nid"))
        top = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        # Distance from the query to the edge of the searched block of cells.
        x = F.col(f"q_{fx}")
        bx_lo = F.get(lo_x, F.greatest(F.col("qcx") - r, F.lit(0)))
        bx_hi = F.get(hi_x, F.least(F.col("qcx") + r, F.lit(nx - 1)))
        bound = F.least(x - bx_lo, bx_hi - x)
        if fy:
            y = F.col(f"q_{fy}")
            by_lo = F.get(lo_y, F.greatest(F.col("qcy") - r, F.lit(0)))
            by_hi = F.get(hi_y, F.least(F.col("qcy") + r, F.lit(ny - 1)))
            bound = F.least(bound, y - by_lo, by_hi - y)
        stats = top.groupBy("qid").agg(F.max("distance").alias("kth"), F.count(F.lit(1)).alias("found"),
                                       F.first(bound).alias("bound"))
        ok = stats.filter(F.lit(covers_all) | ((F.col("found") >= k) & (F.col("kth") + F.lit(1e-9) < F.col("bound")))).select("qid")
        # Each ring's results are checkpointed so the plan of the next ring
        # does not carry the whole history of earlier rings.
        done = cut_lineage(top.select("qid", "rank", "nid", "distance").join(ok, "qid", "left_semi"))
        settled.append(done)
        if covers_all:
            break
        pending = cut_lineage(pending.join(done.select("qid").distinct(), "qid", "left_anti"))
        if pending.count() == 0:
            break
        r *= 2
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out
