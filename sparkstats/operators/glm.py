"""Logistic and Poisson maximum likelihood by distributed Newton steps.

Every Newton step is one built-in aggregate: the executors sum the score
X'(y - mu) and the information X'WX for the current coefficients, which are
passed in as literals, so the step stays inside whole-stage code generation.
Several independent fits (one per block) run in the same pass by grouping
on the block column; each block looks its coefficients up in a literal map.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Fit:
    """One block's fit: estimate, information matrix at the estimate and status."""

    beta: np.ndarray
    information: np.ndarray
    loglik: float
    n: int
    iterations: int
    converged: bool
    status: str = "ok"
    extra: dict = field(default_factory=dict)

    def std_errors(self) -> np.ndarray:
        try:
            return np.sqrt(np.diag(np.linalg.inv(self.information)))
        except np.linalg.LinAlgError:
            return np.full(len(self.beta), np.nan)


def _eta(names: Sequence[str], betas: dict, block: str | None) -> Column:
    p = len(names)
    if block is None:
        (beta,) = betas.values()
        coef = [F.lit(float(beta[j])) for j in range(p)]
    else:
        lookup = F.create_map(*[x for b, beta in betas.items()
                                for x in (F.lit(b), F.array(*[F.lit(float(v)) for v in beta]))])
        arr = F.element_at(lookup, F.col(block))
        coef = [F.get(arr, F.lit(j)) for j in range(p)]
    return sum((F.col(names[j]) * coef[j] for j in range(p)), F.lit(0.0))


def _pass(df: DataFrame, names: Sequence[str], y: str, family: str, betas: dict, block: str | None):
    p = len(names)
    eta = _eta(names, betas, block)
    staged = df.withColumn("_eta", eta)
    if family == "binomial":
        mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_eta")))
        w = F.col("_mu") * (F.lit(1.0) - F.col("_mu"))
        ll = F.col(y) * F.col("_eta") - (F.greatest(F.col("_eta"), F.lit(0.0)) + F.log1p(F.exp(-F.abs(F.col("_eta")))))
    elif family == "poisson":
        mu = F.exp(F.col("_eta"))
        w = F.col("_mu")
        ll = F.col(y) * F.col("_eta") - F.col("_mu")
    else:
        raise ValueError(family)
    staged = staged.withColumn("_mu", mu)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(ll).alias("ll")]
    for i in range(p):
        aggs.append(F.sum(F.col(names[i]) * (F.col(y) - F.col("_mu"))).alias(f"g{i}"))
        for j in range(i, p):
            aggs.append(F.sum(w * F.col(names[i]) * F.col(names[j])).alias(f"h{i}_{j}"))
    grouped = staged.groupBy(block) if block else staged.groupBy()
    out = {}
    for row in grouped.agg(*aggs).collect():
        key = row[block] if block else None
        g = np.array([row[f"g{i}"] for i in range(p)], dtype=float)
        h = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                h[i, j] = h[j, i] = row[f"h{i}_{j}"]
        out[key] = (g, h, float(row["ll"]), int(row["n"]))
    return out


def fit_glm(df: DataFrame, names: Sequence[str], y: str, family: str, block: str | None = None,
            start: dict | None = None, max_iter: int = 60, tol: float = 1e-10, final_pass: bool = True) -> dict:
    """Unpenalized maximum likelihood per block (or for all rows when ``block`` is None).

    Returns {block: Fit}.  A block whose coefficients run away (separation)
    or that does not converge is marked in ``status`` instead of being
    silently kept.  ``start`` gives warm starts per block; without
    ``final_pass`` the information and log-likelihood are those of the last
    Newton pass, one step (below ``tol``) before the estimate.
    """
    p = len(names)
    keys = [None] if block is None else sorted(r[0] for r in df.select(block).distinct().collect())
    if start is None:
        start = {k: np.zeros(p) for k in keys}
        if family == "poisson":
            means = {None: df.agg(F.avg(y)).first()[0]} if block is None else {
                r[0]: r[1] for r in df.groupBy(block).agg(F.avg(y)).collect()}
            for k in keys:
                start[k][0] = math.log(max(means[k] or 0.0, 1e-8))
    beta = {k: np.array(start[k], dtype=float) for k in keys}
    prev_ll = {k: -math.inf for k in keys}
    prev_beta = {k: beta[k].copy() for k in keys}
    active = set(keys)
    fits: dict = {}
    for it in range(1, max_iter + 1):
        stats = _pass(df, names, y, family, {k: beta[k] for k in keys} if block else {None: beta[None]}, block)
        for k in list(active):
            g, h, ll, n = stats[k]
            if ll < prev_ll[k] - 1e-9 * abs(prev_ll[k]) and it > 1:
                beta[k] = (beta[k] + prev_beta[k]) / 2.0
                continue
            try:
                step = np.linalg.solve(h, g)
            except np.linalg.LinAlgError:
                fits[k] = Fit(beta[k], h, ll, n, it, False, "singular")
                active.discard(k)
                continue
            flat = it > 3 and abs(ll - prev_ll[k]) <= 1e-10 * (1.0 + abs(ll))
            prev_ll[k], prev_beta[k] = ll, beta[k].copy()
            beta[k] = beta[k] + step
            small = np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(beta[k])))
            if not np.all(np.isfinite(beta[k])) or np.max(np.abs(beta[k])) > 1e6 or (flat and not small
                                                                                     and np.max(np.abs(step)) > 1e-3):
                # The likelihood no longer improves while a coefficient keeps
                # moving: the maximum lies at infinity (separation).
                fits[k] = Fit(beta[k], h, ll, n, it, False, "separated")
                active.discard(k)
            elif small:
                fits[k] = Fit(beta[k], h, ll, n, it, True)
                active.discard(k)
        if not active:
            break
    for k in active:
        g, h, ll, n = stats[k]
        fits[k] = Fit(beta[k], h, ll, n, max_iter, False, "not_converged")
    if not final_pass:
        return fits
    # Information and log-likelihood at the final estimates.
    final = _pass(df, names, y, family, {k: fits[k].beta for k in keys} if block else {None: fits[None].beta}, block)
    for k in keys:
        g, h, ll, n = final[k]
        fits[k].information, fits[k].loglik, fits[k].n = h, ll, n
    return fits


def normal_two_sided_p(z: float) -> float:
    """2 (1 - Phi(|z|)) through the complementary error function."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def combine_dlsa(fits: dict):
    """theta = (sum H_k)^-1 sum H_k theta_k and its covariance (sum H_k)^-1, from per-block fits."""
    h = sum(f.information for f in fits.values())
    ht = sum(f.information @ f.beta for f in fits.values())
    cov = np.linalg.inv(h)
    return cov @ ht, cov


def gaussian_block_fits(df: DataFrame, names: Sequence[str], y: str, block: str) -> dict:
    """Least-squares fit per block from one grouped Gram aggregate; H_k = X_k'X_k / sigma^2 is taken with sigma^2 = 1,
    which cancels in the combination, so Gaussian DLSA reproduces the full least-squares estimate."""
    p = len(names)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p):
        aggs.append(F.sum(F.col(names[i]) * F.col(y)).alias(f"g{i}"))
        for j in range(i, p):
            aggs.append(F.sum(F.col(names[i]) * F.col(names[j])).alias(f"h{i}_{j}"))
    fits = {}
    for row in df.groupBy(block).agg(*aggs).collect():
        h = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                h[i, j] = h[j, i] = row[f"h{i}_{j}"]
        g = np.array([row[f"g{i}"] for i in range(p)])
        fits[row[block]] = Fit(np.linalg.solve(h, g), h, float("nan"), int(row["n"]), 1, True)
    return fits
