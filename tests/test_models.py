"""Estimators checked against NumPy on the same rows (sf0.01)."""

import hashlib
import math

import numpy as np
import pytest

from sparkstats.plans import flight_models as fm
from tests.oracle import data_dir, duck

SF = "sf0.01"


def frame(sql):
    return duck(sql, data_dir(SF))


def delay_matrix():
    d = frame("SELECT depdelay, taxiout, distance, arrdelay FROM flights WHERE arrdelay IS NOT NULL AND depdelay IS NOT NULL "
              "AND taxiout IS NOT NULL AND distance IS NOT NULL")
    x = np.column_stack([np.ones(len(d)), d.depdelay, d.taxiout, d.distance])
    return x, d.arrdelay.to_numpy()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_ols_matches_lstsq(spark):
    x, y = delay_matrix()
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    resid = y - x @ beta
    se = np.sqrt(resid @ resid / (len(y) - 4) * np.diag(np.linalg.inv(x.T @ x)))
    got = fm.delay_ols(spark, data_dir(SF)).collect()
    for r, b, s in zip(got, beta, se):
        assert r["estimate"] == pytest.approx(b, rel=1e-7, abs=1e-9)
        assert r["std_error"] == pytest.approx(s, rel=1e-6)
        assert r["n"] == len(y)


def test_gram_inverse_and_qr(spark):
    x, _ = delay_matrix()
    inv = np.linalg.inv(x.T @ x)
    got = {(r["term_i"], r["term_j"]): r["value"] for r in fm.delay_gram_inverse(spark, data_dir(SF)).collect()}
    for i, a in enumerate(fm.DELAY_TERMS):
        for j, b in enumerate(fm.DELAY_TERMS):
            assert got[(a, b)] == pytest.approx(inv[i, j], rel=1e-6, abs=1e-12)
    r = np.linalg.qr(x, mode="r")
    r = (r.T * np.sign(np.diag(r))).T
    got_r = {(row["i"], row["j"]): row["value"] for row in fm.delay_qr(spark, data_dir(SF)).collect()}
    assert len(got_r) == 10
    for (i, j), v in got_r.items():
        assert v == pytest.approx(r[i, j], rel=1e-8, abs=1e-6)


def test_svd_matches_numpy(spark):
    d = frame("SELECT depdelay, taxiout, distance FROM flights WHERE depdelay IS NOT NULL AND taxiout IS NOT NULL AND distance IS NOT NULL")
    _, s, vt = np.linalg.svd(d.to_numpy(dtype=float), full_matrices=False)
    rows = sorted(fm.delay_svd(spark, data_dir(SF)).collect(), key=lambda r: r["index"])
    for k, row in enumerate(rows):
        v = vt[k] * (1 if vt[k][np.argmax(np.abs(vt[k]))] > 0 else -1)
        assert row["singular_value"] == pytest.approx(s[k], rel=1e-9)
        assert [row["v_depdelay"], row["v_taxiout"], row["v_distance"]] == pytest.approx(list(v), abs=1e-7)


def test_ridge_search_matches_brute_force(spark):
    d = frame("SELECT year, depdelay, taxiout, distance, arrdelay FROM flights WHERE arrdelay IS NOT NULL AND depdelay IS NOT NULL "
              "AND taxiout IS NOT NULL AND distance IS NOT NULL")
    x = np.column_stack([np.ones(len(d)), d.depdelay, d.taxiout, d.distance])
    y = d.arrdelay.to_numpy()
    tr, va = (d.year < 2007).to_numpy(), (d.year == 2007).to_numpy()
    a, b = x[tr].T @ x[tr], x[tr].T @ y[tr]

    def mse(lam):
        beta = np.linalg.solve(a + lam * np.eye(4), b)
        return float(np.mean((y[va] - x[va] @ beta) ** 2)), beta

    coarse = min((mse(l)[0], l) for l in range(0, 10001, 10))[1]
    best = min((mse(l)[0], l) for l in (range(1, coarse + 1) if coarse else [0]))[1]
    rows = fm.delay_ridge_search(spark, data_dir(SF)).collect()
    assert {r["lambda"] for r in rows} == {best}
    assert [r["estimate"] for r in rows] == pytest.approx(list(mse(best)[1]), rel=1e-6, abs=1e-9)


def newton(x, y, family, iters=100):
    beta = np.zeros(x.shape[1])
    if family == "poisson":
        beta[0] = math.log(y.mean())
    for _ in range(iters):
        eta = x @ beta
        mu = 1 / (1 + np.exp(-eta)) if family == "binomial" else np.exp(eta)
        w = mu * (1 - mu) if family == "binomial" else mu
        h = (x * w[:, None]).T @ x
        step = np.linalg.solve(h, x.T @ (y - mu))
        beta = beta + step
        if np.max(np.abs(step)) < 1e-12:
            break
    eta = x @ beta
    mu = 1 / (1 + np.exp(-eta)) if family == "binomial" else np.exp(eta)
    w = mu * (1 - mu) if family == "binomial" else mu
    return beta, (x * w[:, None]).T @ x


def logit_rows(with_key=False):
    d = frame("SELECT year, month, dayofmonth, uniquecarrier, flightnum, origin, dest, crsdeptime, depdelay, taxiout, distance, "
              "arrdelay FROM flights WHERE arrdelay IS NOT NULL AND depdelay IS NOT NULL AND taxiout IS NOT NULL AND distance IS NOT NULL")
    x = np.column_stack([np.ones(len(d)), d.depdelay, d.taxiout, d.distance / 1000.0])
    y = (d.arrdelay > 0).to_numpy(dtype=float)
    keys = ["|".join([str(r.year), str(r.month), str(r.dayofmonth), r.uniquecarrier, r.flightnum, r.origin, r.dest,
                      str(int(r.crsdeptime))]) for r in d.itertuples()]
    return x, y, keys


def h(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def test_logistic_matches_newton(spark):
    x, y, _ = logit_rows()
    beta, info = newton(x, y, "binomial")
    se = np.sqrt(np.diag(np.linalg.inv(info)))
    got = fm.delay_logistic(spark, data_dir(SF)).collect()
    assert [r["estimate"] for r in got] == pytest.approx(list(beta), rel=1e-6, abs=1e-9)
    assert [r["std_error"] for r in got] == pytest.approx(list(se), rel=1e-5)


def test_block_logistic_and_dlsa(spark):
    x, y, keys = logit_rows()
    for k, job in ((3, fm.block_logistic_delay), (8, fm.delay_dlsa)):
        blocks = np.array([h(42, key) % k for key in keys])
        fits = [newton(x[blocks == b], y[blocks == b], "binomial") for b in range(k)]
        got = job(spark, data_dir(SF)).collect()
        if k == 3:
            mean = np.mean([f[0] for f in fits], axis=0)
            assert [r["mean_estimate"] for r in got] == pytest.approx(list(mean), rel=1e-6, abs=1e-9)
        else:
            hs = sum(f[1] for f in fits)
            theta = np.linalg.solve(hs, sum(f[1] @ f[0] for f in fits))
            assert [r["estimate"] for r in got] == pytest.approx(list(theta), rel=1e-6, abs=1e-9)
            assert [r["std_error"] for r in got] == pytest.approx(list(np.sqrt(np.diag(np.linalg.inv(hs)))), rel=1e-5)


def test_cancellation_poisson_matches_newton(spark):
    d = frame("SELECT origin, year, month, count(*) FILTER (WHERE cancelled = 1) AS y, ln(count(*)) AS lf, "
              "(month IN (12, 1, 2))::DOUBLE AS winter FROM flights GROUP BY ALL")
    x = np.column_stack([np.ones(len(d)), d.lf, d.winter])
    beta, info = newton(x, d.y.to_numpy(dtype=float), "poisson")
    got = fm.cancellation_poisson(spark, data_dir(SF)).collect()
    assert [r["estimate"] for r in got] == pytest.approx(list(beta), rel=1e-6)
    se = np.sqrt(np.diag(np.linalg.inv(info)))
    assert [r["std_error"] for r in got] == pytest.approx(list(se), rel=1e-5)
    assert all(r["n_groups"] == len(d) for r in got)


def check_loss(x, y, beta, tau):
    r = y - x @ beta
    return float(np.sum(r * (tau - (r < 0))))


def test_quantile_regression_is_a_minimum(spark):
    d = frame("SELECT depdelay, taxiout, arrdelay FROM flights WHERE arrdelay IS NOT NULL AND depdelay IS NOT NULL AND taxiout IS NOT NULL")
    x = np.column_stack([np.ones(len(d)), d.depdelay, d.taxiout])
    y = d.arrdelay.to_numpy()
    beta = np.array([r["estimate"] for r in fm.delay_quantile_regression(spark, data_dir(SF)).collect()])
    base = check_loss(x, y, beta, 0.9)
    rng = np.random.default_rng(0)
    for _ in range(200):
        step = rng.normal(size=3) * np.array([0.05, 0.002, 0.005])
        assert check_loss(x, y, beta + step, 0.9) >= base - 1e-6 * abs(base)


def test_hashing_buckets_are_murmur3(spark):
    from sparkstats.plans.articles import article_hashing_tf

    def murmur3(data: bytes, seed: int = 42) -> int:
        c1, c2, h1 = 0xCC9E2D51, 0x1B873593, seed
        n = len(data) // 4
        for i in range(n):
            k = int.from_bytes(data[4 * i:4 * i + 4], "little")
            k = (k * c1) & 0xFFFFFFFF
            k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
            k = (k * c2) & 0xFFFFFFFF
            h1 ^= k
            h1 = ((h1 << 13) | (h1 >> 19)) & 0xFFFFFFFF
            h1 = (h1 * 5 + 0xE6546B64) & 0xFFFFFFFF
        tail, k = data[4 * n:], 0
        for i, b in enumerate(tail):
            k |= b << (8 * i)
        if tail:
            k = (k * c1) & 0xFFFFFFFF
            k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
            k = (k * c2) & 0xFFFFFFFF
            h1 ^= k
        h1 ^= len(data)
        h1 ^= h1 >> 16
        h1 = (h1 * 0x85EBCA6B) & 0xFFFFFFFF
        h1 ^= h1 >> 13
        h1 = (h1 * 0xC2B2AE35) & 0xFFFFFFFF
        h1 ^= h1 >> 16
        return h1 - (1 << 32) if h1 >= 1 << 31 else h1

    toks = frame("WITH t AS (SELECT article_id, unnest(list_filter(regexp_split_to_array(lower(body), '[ \\t\\n\\r\\f\\v]+'), "
                 "lambda x: x <> '')) AS t FROM articles) SELECT article_id, t FROM t")
    expected = {}
    for a, t in zip(toks.article_id, toks.t):
        b = murmur3(t.encode("utf-8")) % 20
        expected[(a, b)] = expected.get((a, b), 0) + 1
    got = {(r["article_id"], r["bucket"]): r["count"] for r in article_hashing_tf(spark, data_dir(SF)).collect()}
    assert got == expected


def test_tree_features_are_the_filled_places(spark):
    from pyspark.ml.linalg import Vectors

    from sparkstats.plans.articles import _filled_places

    train = spark.createDataFrame([(Vectors.sparse(1 << 18, {7: 1.0, 90_000: 2.0}),), (Vectors.sparse(1 << 18, {7: 3.0}),)], ["features"])
    test = spark.createDataFrame([(Vectors.sparse(1 << 18, {8: 5.0, 90_000: 4.0}),)], ["features"])
    filled, held = _filled_places(train, test)
    assert [r.filled.toArray().tolist() for r in filled.collect()] == [[1, 2], [3, 0]]
    assert held.first().filled.toArray().tolist() == [0, 4]


def test_forest_tasks_are_bounded_in_rows(spark, monkeypatch):
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    from sparkstats.plans import flight_models

    rows = spark.range(600).selectExpr(*[f"cast(id * {k + 3} % 17 as double) {c}" for k, c in enumerate(flight_models.TREE_FEATURES)],
                                       "2006 + id % 2 year", "cast(id % 3 = 0 as double) label")
    frame = VectorAssembler(inputCols=flight_models.TREE_FEATURES, outputCol="features").transform(rows).coalesce(1)
    seen, fit = [], RandomForestClassifier.fit
    monkeypatch.setattr(flight_models, "_tree_frame", lambda *_: frame)
    monkeypatch.setattr(flight_models, "FOREST_ROWS_PER_TASK", 50)
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, df: seen.append(df.rdd.getNumPartitions()) or fit(self, df))
    flight_models.delay_random_forest(spark, "", trees=3).collect()
    assert seen == [6]
