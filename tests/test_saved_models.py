"""Models that are saved, reloaded and applied, against fits in NumPy."""

import numpy as np

from sparkstats.plans import flight_models
from tests.oracle import data_dir, duck


def _flights(columns, where):
    return duck(f"SELECT {columns} FROM flights WHERE {where}", data_dir())


def test_scoring_matches_least_squares(spark):
    d = _flights("year, month, depdelay, taxiout, distance, arrdelay", "arrdelay + depdelay + taxiout + distance IS NOT NULL")
    x = np.column_stack([np.ones(len(d)), d[["depdelay", "taxiout", "distance"]]])
    past = (d.year <= 2006).to_numpy()
    beta = np.linalg.lstsq(x[past], d.arrdelay[past], rcond=None)[0]
    d["error"] = d.arrdelay - x @ beta
    got = flight_models.delay_model_scoring(spark, data_dir()).toPandas().set_index("month").sort_index()
    late = d[d.year == 2007].groupby("month").error
    np.testing.assert_allclose(got.n, late.count())
    np.testing.assert_allclose(got.mse, late.agg(lambda e: (e ** 2).mean()), rtol=1e-7)
    np.testing.assert_allclose(got.mae, late.agg(lambda e: e.abs().mean()), rtol=1e-7)


def test_forecast_solves_the_poisson_equations(spark):
    obs = duck("""SELECT origin, year, month, count(*) AS n, count(*) FILTER (WHERE cancelled = 1) AS y
                  FROM flights GROUP BY ALL""", data_dir())
    x = np.column_stack([np.ones(len(obs)), np.log(obs.n), obs.month.isin([12, 1, 2])]).astype(float)
    past, y = (obs.year <= 2006).to_numpy(), obs.y.to_numpy(float)
    beta = np.array([np.log(y[past].mean()), 0.0, 0.0])
    for _ in range(50):
        mean = np.exp(x[past] @ beta)
        beta += np.linalg.solve((x[past].T * mean) @ x[past], x[past].T @ (y[past] - mean))
    obs["expected"] = np.exp(x @ beta)
    want = obs[obs.year == 2007].sort_values(["origin", "month"])
    got = flight_models.cancellation_forecast(spark, data_dir()).toPandas().sort_values(["origin", "month"])
    assert (got.n_flights.to_numpy() == want.n.to_numpy()).all() and (got.n_cancelled.to_numpy() == want.y.to_numpy()).all()
    np.testing.assert_allclose(got.expected, want.expected, rtol=1e-6)


def test_refit_is_the_penalized_minimum(spark):
    """The gradient of the penalized loss vanishes at the fitted coefficients."""
    d = _flights("dayofweek, month, coalesce(carrierdelay, 0) AS c, arrdelay > 0 AS y", "arrdelay IS NOT NULL")
    x = np.column_stack([d.c, *[d.dayofweek == k for k in range(1, 8)], *[d.month == k for k in range(1, 13)]]).astype(float)
    got = flight_models.delay_design_refit(spark, data_dir()).toPandas()
    beta = got.estimate.to_numpy()
    spread = x.std(0, ddof=1)
    error = 1 / (1 + np.exp(-(beta[0] + x @ beta[1:]))) - d.y.to_numpy(float)
    slope = x.T @ error / len(d) + 0.01 * spread ** 2 * beta[1:]
    assert abs(error.mean()) < 1e-6
    np.testing.assert_allclose(slope / spread, 0, atol=1e-6)


def test_wald_tests_belong_to_the_estimates(spark):
    plain = {r["term"]: r for r in flight_models.delay_logistic(spark, data_dir()).collect()}
    for r in flight_models.delay_logistic_pvalues(spark, data_dir()).collect():
        assert np.isclose(r["estimate"], plain[r["term"]]["estimate"]) and np.isclose(r["z"], r["estimate"] / r["std_error"])
        assert 0 <= r["p_value"] <= 1 and (r["p_value"] == 0) == (abs(r["z"]) > 6.11)
