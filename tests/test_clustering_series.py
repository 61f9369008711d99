"""Clustering, forecasting and density jobs checked against NumPy loops on the same rows."""

import math

import numpy as np
import pytest

from sparkstats.plans import films, flights
from sparkstats.plans.expected_sql import expected_sql
from tests.oracle import data_dir, duck

SF = "sf0.01"


def points():
    p = duck(expected_sql()["film_score_minmax"], data_dir(SF)).sort_values("film_id")
    return p.film_id.to_numpy(), p[["x_rate", "x_number"]].to_numpy(dtype=float)


def lloyd(x, k=3, max_iter=100):
    c = x[:k].copy()
    assign = None
    for _ in range(max_iter):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = c.copy()
        for j in range(k):
            if (a == j).any():
                new[j] = x[a == j].mean(axis=0)
        d2 = ((x[:, None, :] - new[None, :, :]) ** 2).sum(axis=2)
        c = new
        if (d2.argmin(axis=1) == a).all():
            assign = a
            break
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def test_kmeans_matches_lloyd(spark):
    ids, x = points()
    a, dist = lloyd(x)
    got = {r["film_id"]: (r["cluster"], r["sq_distance"]) for r in films.film_score_kmeans(spark, data_dir(SF)).collect()}
    assert len(got) == len(ids)
    for i, fid in enumerate(ids):
        assert got[fid][0] == a[i]
        assert got[fid][1] == pytest.approx(dist[i], rel=1e-9, abs=1e-12)


def test_fuzzy_cmeans_matches_numpy(spark):
    ids, x = points()
    c = x[:4].copy()

    def memberships(c):
        d = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
        u = np.zeros_like(d)
        zero = d == 0
        has_zero = zero.any(axis=1)
        u[has_zero] = zero[has_zero] / zero[has_zero].sum(axis=1, keepdims=True)
        inv = d[~has_zero] ** -2.0
        u[~has_zero] = inv / inv.sum(axis=1, keepdims=True)
        return u

    for _ in range(20):
        w = memberships(c) ** 2
        c = (w.T @ x) / w.sum(axis=0)[:, None]
    u = memberships(c)
    got = {(r["film_id"], r["cluster"]): r["membership"] for r in films.film_score_fuzzy_cmeans(spark, data_dir(SF)).collect()}
    for i, fid in enumerate(ids):
        for j in range(4):
            assert got[(fid, j)] == pytest.approx(u[i, j], rel=1e-7, abs=1e-10)


def test_silhouette_matches_brute_force(spark):
    ids, x = points()
    a, _ = lloyd(x)
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    s = []
    for i in range(len(x)):
        own = a == a[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        ai = d[i, own].sum() / (own.sum() - 1)
        bi = min(d[i, a == c].mean() for c in set(a.tolist()) if c != a[i])
        s.append((bi - ai) / max(ai, bi) if max(ai, bi) > 0 else 0.0)
    row = films.film_silhouette(spark, data_dir(SF)).first()
    assert row["n_films"] == len(x) and row["k"] == 3
    assert row["silhouette"] == pytest.approx(np.mean(s), rel=1e-7)


def test_canopies_cover_every_point(spark):
    ids, x = points()
    got = films.film_canopy(spark, data_dir(SF), t1=0.2, t2=0.1).collect()
    covered = {r["film_id"] for r in got}
    assert covered == set(ids.tolist())
    centres = sorted({r["canopy_id"] for r in got})
    place = dict(zip(ids.tolist(), x))
    apart = lambda a, others: np.sqrt(((place[a] - np.array([place[b] for b in others])) ** 2).sum(axis=1))
    assert all((apart(c, [o for o in centres if o != c]) >= 0.1 - 1e-12).all() for c in centres)
    assert all(apart(i, centres).min() < 0.1 for i in ids.tolist())
    assert {(r["film_id"], r["canopy_id"]) for r in got} == {(i, c) for i in ids.tolist() for c, d in zip(centres, apart(i, centres)) if d < 0.2}


def test_density_2d_matches_numpy(spark):
    d = duck("SELECT depdelay, taxiout FROM flights WHERE depdelay IS NOT NULL AND taxiout IS NOT NULL", data_dir(SF))
    a, b = d.depdelay.to_numpy(dtype=float), d.taxiout.to_numpy(dtype=float)
    n = len(a)
    ha, hb = a.std(ddof=1) * n ** (-1 / 6), b.std(ddof=1) * n ** (-1 / 6)
    xs, ys = np.linspace(a.min(), a.max(), 40), np.linspace(b.min(), b.max(), 40)
    def phi(z):
        return np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)

    kx, ky = phi((xs[:, None] - a[None, :]) / ha), phi((ys[:, None] - b[None, :]) / hb)
    dens = kx @ ky.T / (n * ha * hb)
    got = flights.delay_density_2d(spark, data_dir(SF)).collect()
    assert len(got) == 1600
    for r in got:
        assert r["density"] == pytest.approx(dens[r["ix"], r["iy"]], rel=1e-6, abs=1e-15)
