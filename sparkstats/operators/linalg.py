"""Distributed linear algebra: Gram matrices, tall-skinny QR, SVD, sparse products.

Rows stay on the executors; only p x p summaries reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1_000
BLOCK_ENTRIES = 2_000_000
BLOCK_COLUMNS = 256


def design(df: DataFrame, terms: Sequence[tuple[str, Column]], y: Column | None = None) -> DataFrame:
    """Project rows to the named term columns (and y), dropping rows with any null."""
    cols = [c.cast("double").alias(name) for name, c in terms]
    if y is not None:
        cols.append(y.cast("double").alias("y"))
    out = df.select(*cols)
    return out.na.drop()


def gram(df: DataFrame, names: Sequence[str], y: str | None = "y"):
    """X'X, X'y, y'y and n of a design frame in one aggregate pass."""
    p = len(names)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(F.col(names[i]) * F.col(names[j])).alias(f"xx_{i}_{j}"))
        if y:
            aggs.append(F.sum(F.col(names[i]) * F.col(y)).alias(f"xy_{i}"))
    if y:
        aggs.append(F.sum(F.col(y) * F.col(y)).alias("yy"))
    row = df.agg(*aggs).first()
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(p)]) if y else None
    yty = float(row["yy"] or 0.0) if y else None
    return xtx, xty, yty, int(row["n"])


def solve_spd(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solve a symmetric system, raising on a singular matrix."""
    if np.linalg.matrix_rank(a) < a.shape[0]:
        raise np.linalg.LinAlgError("singular cross-product matrix")
    return np.linalg.solve(a, b)


def tsqr_r(df: DataFrame, names: Sequence[str]) -> np.ndarray:
    """R factor of X = QR with a positive diagonal, by tall-skinny QR.

    Each task folds its rows into one p x p factor, batch by batch.  The
    factors are merged in a tree: first in as many tasks as their size asks
    for, then in one, so the driver receives a single p x p matrix.
    """
    p = len(names)
    schema = ", ".join(f"`{c}` double" for c in names)

    def fold(batches):
        r = np.zeros((0, p))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, batch.to_numpy(dtype=float)]), mode="r")
        if len(r):
            yield pd.DataFrame(r, columns=list(names))

    parts = df.select(*names).mapInPandas(fold, schema)
    merged = parts.hint("rebalance").mapInPandas(fold, schema).repartition(1).mapInPandas(fold, schema)
    r = np.array(merged.collect(), dtype=float)
    signs = np.sign(np.diag(r))
    signs[signs == 0] = 1.0
    return (r.T * signs).T


def svd_from_r(r: np.ndarray):
    """Singular values (descending) and right singular vectors of X from its R factor."""
    _, s, vt = np.linalg.svd(r)
    v = vt.T
    for k in range(v.shape[1]):
        if v[np.argmax(np.abs(v[:, k])), k] < 0:
            v[:, k] = -v[:, k]
    return s, v


def entries_product(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sparse product of entry tables (i, k, v) and (k, j, v): one row per (i, j) with value and match count.

    The single products are many times the entries and the result, so they are
    never rows of a table.  Rows of ``a`` and columns of ``b`` are cut into
    groups, and a task adds up the products of one pair of groups; groups with
    very many entries are also cut along k.
    """
    def side(df: DataFrame, key: str) -> tuple[DataFrame, int, int]:
        cells = df.where("k is not null").groupBy(key, "k").agg(
            F.coalesce(F.sum("v").cast("double"), F.lit(0.0)).alias("v"), F.count(F.lit(1)).alias("n"), F.count("v").alias("known"))
        n_keys, n_cells = (df.select(key).distinct().count(), df.count())
        groups = max(1, -(-n_keys // BLOCK_ROWS))
        return cells, groups, -(-n_cells // (groups * BLOCK_ENTRIES))

    (left, n_left, cuts_left), (right, n_right, cuts_right) = side(a, "i"), side(b, "j")
    cuts = max(1, cuts_left, cuts_right)
    group = lambda col, n: F.pmod(F.xxhash64(col), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = left.withColumn("cut", group("k", cuts)).withColumn("gi", group("i", n_left)).withColumn("gj", every(n_right))
    right = right.withColumn("cut", group("k", cuts)).withColumn("gj", group("j", n_right)).withColumn("gi", every(n_left))

    def add_up(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells[cells["k"].isin(cells["k"][cells["left"]]) & cells["k"].isin(cells["k"][~cells["left"]])]
        k = pd.factorize(cells["k"])[0]
        own = cells["left"].to_numpy(bool)
        i, row_names = pd.factorize(cells["i"][own], use_na_sentinel=False)
        j, col_names = pd.factorize(cells["j"][~own], use_na_sentinel=False)
        finite = np.isfinite(cells["v"].to_numpy())
        columns = {"value": np.where(finite, cells["v"], 0.0), "n": cells["n"].to_numpy(float), "known": cells["known"].to_numpy(float)}
        sums = {name: np.zeros((len(row_names), len(col_names))) for name in columns}
        order = np.argsort(k, kind="stable")
        ends = np.searchsorted(k[order], np.arange(0, k.max(initial=-1) + 1 + BLOCK_COLUMNS, BLOCK_COLUMNS))
        place = np.empty(len(k), int)
        place[own], place[~own] = i, j
        for n, (start, stop) in enumerate(zip(ends, ends[1:])):
            part = order[start:stop]
            a_part, b_part = part[own[part]], part[~own[part]]
            for name, x in columns.items():
                one, two = np.zeros((len(row_names), BLOCK_COLUMNS)), np.zeros((len(col_names), BLOCK_COLUMNS))
                one[place[a_part], k[a_part] - n * BLOCK_COLUMNS] = x[a_part]
                two[place[b_part], k[b_part] - n * BLOCK_COLUMNS] = x[b_part]
                sums[name] += one @ two.T
        # Infinite values meet only the entries they match, not the zeros between them.
        v = cells["v"].to_numpy()
        for at in np.flatnonzero(~finite):
            to = np.flatnonzero((k == k[at]) & (own != own[at]) & (finite | own[at]))
            sums["value"][(place[at], place[to]) if own[at] else (place[to], place[at])] += v[at] * v[to]
        at, to = sums["n"].nonzero()
        found = {name: x[at, to] for name, x in sums.items()}
        return pd.DataFrame({"i": row_names[at], "j": col_names[to], "value": found["value"],
                             "n": found["n"].astype(int), "known": found["known"].astype(int)})

    kinds = f"i {dict(a.dtypes)['i']}, j {dict(b.dtypes)['j']}, value double, n long, known long"
    both = left.withColumn("left", F.lit(True)).unionByName(right.withColumn("left", F.lit(False)), allowMissingColumns=True)
    out = both.groupBy("gi", "gj", "cut").applyInPandas(add_up, kinds)
    # Not-a-number comes back from pandas as null.
    out = out.withColumn("value", F.when(F.col("known") > 0, F.coalesce("value", F.lit(float("nan")))))
    if cuts > 1:
        out = out.groupBy("i", "j").agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
    return out.select("i", "j", "value", "n")


def matrix_frame(spark, m: np.ndarray, names: Sequence[str], row_name: str = "term_i", col_name: str = "term_j",
                 value_name: str = "value") -> DataFrame:
    rows = [(names[i], names[j], float(m[i, j])) for i in range(len(names)) for j in range(len(names))]
    return spark.createDataFrame(rows, f"{row_name} string, {col_name} string, {value_name} double")


def rows_to_entries(rows: DataFrame, index: str = "i", vector: str = "v") -> DataFrame:
    """Indexed rows (i, array v) to entries (i, j, v), zeros dropped."""
    out = rows.select(index, F.posexplode(vector).alias("j", "value"))
    return out.filter(F.col("value") != 0).select(F.col(index).alias("i"), F.col("j").cast("long"), F.col("value").cast("double").alias("v"))


def entries_to_rows(entries: DataFrame, n_cols: int) -> DataFrame:
    """Entries (i, j, v) to dense indexed rows (i, array v of length n_cols)."""
    packed = entries.groupBy("i").agg(F.map_from_entries(F.collect_list(F.struct(F.col("j").cast("int"), "v"))).alias("m"))
    return packed.select("i", F.transform(F.sequence(F.lit(0), F.lit(n_cols - 1)),
                                          lambda j: F.coalesce(F.element_at(F.col("m"), j), F.lit(0.0))).alias("v"))


def entries_to_blocks(entries: DataFrame, rows_per_block: int, cols_per_block: int) -> DataFrame:
    """Entries grouped into (block_i, block_j) sub-matrices of local entries."""
    staged = entries.select(F.floor(F.col("i") / rows_per_block).alias("bi"), F.floor(F.col("j") / cols_per_block).alias("bj"),
                            F.struct(F.pmod("i", F.lit(rows_per_block)).alias("i"), F.pmod("j", F.lit(cols_per_block)).alias("j"),
                                     "v").alias("e"))
    return staged.groupBy("bi", "bj").agg(F.collect_list("e").alias("entries"))


def matrix_shape(entries: DataFrame) -> tuple[int, int, int]:
    """(rows, columns, non-zeros) from the largest indices; negative indices raise."""
    r = entries.agg(F.max("i"), F.max("j"), F.min("i"), F.min("j"), F.count(F.lit(1))).first()
    if r[0] is None:
        return 0, 0, 0
    if r[2] < 0 or r[3] < 0:
        raise ValueError("negative matrix index")
    return int(r[0]) + 1, int(r[1]) + 1, int(r[4])


def matrix_transpose(entries: DataFrame) -> DataFrame:
    return entries.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def matrix_add(a: DataFrame, b: DataFrame) -> DataFrame:
    """Element-wise sum of two entry tables."""
    return a.unionByName(b).groupBy("i", "j").agg(F.sum("v").alias("v"))


def matrix_multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """Entries of A B from entry tables (i, j, v): join on the inner index, then sum."""
    left = a.select("i", F.col("j").alias("k"), "v")
    right = b.select(F.col("i").alias("k"), "j", "v")
    out = entries_product(left, right)
    return out.select("i", "j", F.col("value").alias("v"))
