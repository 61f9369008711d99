"""Airline delay and cancellation models.

Linear models reduce the rows to a Gram matrix in one pass; generalized
linear models take one aggregate pass per Newton step, with all blocks of a
block-wise fit advancing in the same pass.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.functions.keys import flight_row_key, key_hash
from sparkstats.operators import cleaning, glm, linalg, metrics
from sparkstats.plans.flights import DESIGN_COLUMNS, delay_design, flights
from sparkstats.session import cut_lineage, run_dir
from sparkstats.sources.catalog import snapshot
from sparkstats.sources.text_formats import read_sparse_lines

DELAY_TERMS = ["intercept", "depdelay", "taxiout", "distance"]


def _delay_design(spark, data_dir, extra=()):
    df = flights(spark, data_dir).select("arrdelay", "depdelay", "taxiout", "distance", *extra)
    df = df.na.drop(subset=["arrdelay", "depdelay", "taxiout", "distance"])
    return df.select(F.lit(1.0).alias("intercept"), F.col("depdelay").cast("double"), F.col("taxiout").cast("double"),
                     F.col("distance").cast("double"), F.col("arrdelay").cast("double").alias("y"), *extra)


def delay_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """X'X, X'y and y'y of the arrival-delay regression, one aggregate pass."""
    d = _delay_design(spark, data_dir)
    names = DELAY_TERMS + ["y"]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    pairs = []
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"{a}__{b}"))
    for i, a in enumerate(DELAY_TERMS):
        for j, b in enumerate(DELAY_TERMS):
            lo, hi = (a, b) if i <= j else (b, a)
            pairs.append(f"'{a}', '{b}', `{lo}__{hi}`")
        pairs.append(f"'{a}', 'y', `{a}__y`")
    pairs.append("'y', 'y', `y__y`")
    wide = d.agg(*aggs)
    return wide.selectExpr("n_rows", f"stack({len(pairs)}, {', '.join(pairs)}) as (term_i, term_j, value)").select(
        "term_i", "term_j", F.col("value").cast("double"), F.col("n_rows").cast("bigint"))


def delay_ols(spark: SparkSession, data_dir: str, intercept: bool = True) -> DataFrame:
    """Least squares of arrival delay on departure delay, taxi-out and distance from the normal equations."""
    d = _delay_design(spark, data_dir)
    names = DELAY_TERMS if intercept else DELAY_TERMS[1:]
    xtx, xty, _, n = linalg.gram(d, names)
    beta = linalg.solve_spd(xtx, xty)
    fitted = sum((F.col(c) * F.lit(float(b)) for c, b in zip(names, beta)), F.lit(0.0))
    sse = d.agg(F.sum((F.col("y") - fitted) * (F.col("y") - fitted))).first()[0]
    sigma2 = sse / (n - len(names))
    se = np.sqrt(sigma2 * np.diag(np.linalg.inv(xtx)))
    rows = [(t, float(b), float(s), n) for t, b, s in zip(names, beta, se)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, n bigint")


def delay_gram_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """(X'X)^-1 of the delay regression terms."""
    xtx, _, _, _ = linalg.gram(_delay_design(spark, data_dir), DELAY_TERMS)
    if np.linalg.matrix_rank(xtx) < len(DELAY_TERMS):
        raise np.linalg.LinAlgError("singular cross-product matrix")
    inv = np.linalg.inv(xtx)
    inv = (inv + inv.T) / 2
    return linalg.matrix_frame(spark, inv, DELAY_TERMS)


def delay_qr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper triangle of R in X = QR (positive diagonal), by tall-skinny QR."""
    r = linalg.tsqr_r(_delay_design(spark, data_dir), DELAY_TERMS)
    rows = [(i, j, float(r[i, j])) for i in range(4) for j in range(i, 4)]
    return spark.createDataFrame(rows, "i int, j int, value double")


def delay_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Singular values and right singular vectors of [depdelay, taxiout, distance]."""
    cols = ["depdelay", "taxiout", "distance"]
    m = flights(spark, data_dir).select(*[F.col(c).cast("double") for c in cols]).na.drop()
    s, v = linalg.svd_from_r(linalg.tsqr_r(m, cols))
    rows = [(k + 1, float(s[k]), float(v[0, k]), float(v[1, k]), float(v[2, k])) for k in range(3)]
    return spark.createDataFrame(rows, "index int, singular_value double, v_depdelay double, v_taxiout double, v_distance double")


def delay_ridge_search(spark: SparkSession, data_dir: str, valid_year: int = 2007, coarse_step: int = 10,
                       coarse_max: int = 10_000) -> DataFrame:
    """Ridge penalty chosen by validation MSE over a coarse grid, then 1..L by 1.

    Training and validation Gram matrices are computed once; every penalty is
    then a 4 x 4 solve, and validation MSE = (y'y - 2 b'X'y + b'X'X b) / n.
    """
    d = _delay_design(spark, data_dir, extra=["year"])
    tr = linalg.gram(d.filter(F.col("year") < valid_year), DELAY_TERMS)
    va = linalg.gram(d.filter(F.col("year") == valid_year), DELAY_TERMS)
    eye = np.eye(len(DELAY_TERMS))

    def fit(lam):
        return np.linalg.solve(tr[0] + lam * eye, tr[1])

    def mse(beta):
        xtx, xty, yty, n = va
        return float((yty - 2 * beta @ xty + beta @ xtx @ beta) / n)

    coarse = [(mse(fit(l)), l) for l in range(0, coarse_max + 1, coarse_step)]
    best_l = min(coarse)[1]
    fine = [(mse(fit(l)), l) for l in (range(1, best_l + 1) if best_l > 0 else [0])]
    best_mse, lam = min(fine)
    beta = fit(lam)
    rows = [(t, int(lam), float(b), best_mse) for t, b in zip(DELAY_TERMS, beta)]
    return spark.createDataFrame(rows, "term string, lambda bigint, estimate double, valid_mse double")


# ---- logistic models -----------------------------------------------------------------------------

LOGIT_TERMS = ["intercept", "depdelay", "taxiout", "distance_k"]


def _logit_design(spark, data_dir, with_key=False):
    df = flights(spark, data_dir).na.drop(subset=["arrdelay", "depdelay", "taxiout", "distance"])
    cols = [F.lit(1.0).alias("intercept"), F.col("depdelay").cast("double"), F.col("taxiout").cast("double"),
            (F.col("distance") / 1000.0).alias("distance_k"), (F.col("arrdelay") > 0).cast("double").alias("y")]
    if with_key:
        cols.append(flight_row_key().alias("row_key"))
    return df.select(*cols)


def delay_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalized full-data logistic regression of late arrival."""
    d = _logit_design(spark, data_dir).cache()
    fit = glm.fit_glm(d, LOGIT_TERMS, "y", "binomial")[None]
    d.unpersist()
    se = fit.std_errors()
    return spark.createDataFrame([(t, float(b), float(s)) for t, b, s in zip(LOGIT_TERMS, fit.beta, se)],
                                 "term string, estimate double, std_error double")


def _blocked_fits(spark, data_dir, k):
    d = _logit_design(spark, data_dir, with_key=True)
    d = d.withColumn("block", F.pmod(key_hash(42, F.col("row_key")), F.lit(k)).cast("int")).drop("row_key").cache()
    fits = glm.fit_glm(d, LOGIT_TERMS, "y", "binomial", block="block")
    d.unpersist()
    return fits


def block_logistic_delay(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Logistic fits on k hash blocks combined by the plain mean; failed blocks are reported, not averaged."""
    fits = _blocked_fits(spark, data_dir, k)
    good = [f for f in fits.values() if f.converged]
    bad = {b: f.status for b, f in fits.items() if not f.converged}
    if bad:
        print(f"block_logistic_delay: blocks left out of the mean: {bad}")
    if not good:
        raise RuntimeError(f"no block converged: {bad}")
    est = np.array([f.beta for f in good])
    rows = [(t, float(est[:, j].mean()), float(est[:, j].min()), float(est[:, j].max())) for j, t in enumerate(LOGIT_TERMS)]
    return spark.createDataFrame(rows, "term string, mean_estimate double, min_estimate double, max_estimate double")


def delay_dlsa(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Distributed least-squares approximation: theta = (sum H_k)^-1 sum H_k theta_k."""
    fits = _blocked_fits(spark, data_dir, k)
    theta, cov = glm.combine_dlsa(fits)
    se = np.sqrt(np.diag(cov))
    return spark.createDataFrame([(t, float(b), float(s)) for t, b, s in zip(LOGIT_TERMS, theta, se)],
                                 "term string, estimate double, std_error double")


def _sgd_step(batch: DataFrame, w: np.ndarray) -> np.ndarray | None:
    """The mini-batch gradient of the log loss at ``w``, scaled by the curvature of the same rows; None without rows."""
    p = len(w)
    z = sum((F.col(c) * float(v) for c, v in zip(LOGIT_TERMS, w)), F.lit(0.0))
    d = batch.select(*LOGIT_TERMS, "y", (1.0 / (1.0 + F.exp(-z))).alias("p"))
    aggs = [F.avg((F.col("p") - F.col("y")) * F.col(c)).alias(f"g{i}") for i, c in enumerate(LOGIT_TERMS)]
    aggs += [F.avg(F.col("p") * (1.0 - F.col("p")) * F.col(LOGIT_TERMS[i]) * F.col(LOGIT_TERMS[j])).alias(f"h{i}_{j}")
             for i in range(p) for j in range(i, p)]
    row = d.agg(*aggs).first()
    if row["g0"] is None:
        return None
    h = np.array([[row[f"h{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)])
    return np.linalg.solve(h + 1e-3 * np.eye(p), np.array([row[f"g{i}"] for i in range(p)]))


def sgd_logistic_delay(spark: SparkSession, data_dir: str, epochs: int = 5, batches: int = 10,
                       learning_rate: float = 1.0, state_path: str | None = None) -> DataFrame:
    """Averaged stochastic gradient descent on log loss, resumable from saved weights.

    The rows fall into a fixed number of mini-batches by key hash, whatever
    the table's size.  Each step is one aggregate over a mini-batch; scaling
    the gradient by the curvature brings few steps as far as one step per row
    would.  Steps are at most 2 long, so that mini-batches of a few rows stay
    in bounds.  The mean of an epoch's weights is saved and starts the next
    one, so a rerun with the same ``state_path`` resumes after the last
    finished epoch.  Features are standardized with statistics from one
    aggregate pass.
    """
    d = _logit_design(spark, data_dir, with_key=True)
    feats = LOGIT_TERMS[1:]
    st = d.agg(*[F.avg(c).alias(f"m_{c}") for c in feats], *[F.stddev_samp(c).alias(f"s_{c}") for c in feats]).first()
    # Sorted by mini-batch, the cached table lets a step skip the other mini-batches' rows.
    scaled = d.select(F.lit(1.0).alias("intercept"),
                      *[((F.col(c) - st[f"m_{c}"]) / (st[f"s_{c}"] or 1.0)).alias(c) for c in feats], "y",
                      F.pmod(key_hash(42, F.col("row_key")), F.lit(batches)).cast("int").alias("batch")) \
        .sortWithinPartitions("batch").cache()
    path = state_path or run_dir(spark, "sgd_logistic")
    w = np.zeros(len(LOGIT_TERMS))
    start_epoch = 1
    try:
        saved = json.loads(spark.read.text(path).first()[0])
        w, start_epoch = np.array(saved["weights"]), saved["epoch"] + 1
    except Exception:
        pass
    history = []
    for epoch in range(start_epoch, epochs + 1):
        at, passed = w.copy(), []
        for k in range(batches):
            step = _sgd_step(scaled.where(F.col("batch") == k), at)
            if step is not None:
                step *= learning_rate / math.sqrt(epoch)
                at = at - step * min(1.0, 2.0 / max(float(np.linalg.norm(step)), 1e-12))
                passed.append(at)
        w = np.mean(passed, axis=0)
        z = sum((F.col(c) * float(w[j]) for j, c in enumerate(LOGIT_TERMS)), F.lit(0.0))
        loss = scaled.agg(F.avg(F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - F.col("y") * z)).first()[0]
        history.append((epoch, w.copy(), float(loss)))
        spark.createDataFrame([(json.dumps({"epoch": epoch, "weights": w.tolist()}),)], "v string") \
            .coalesce(1).write.mode("overwrite").text(path)
    scaled.unpersist()
    rows = [(e, t, float(ws[j]), loss) for e, ws, loss in history for j, t in enumerate(LOGIT_TERMS)]
    return spark.createDataFrame(rows, "epoch int, term string, weight double, log_loss double")


# ---- quantile regression -----------------------------------------------------------------------

def quantile_regression(d: DataFrame, names, tau: float, iterations: int = 60):
    """Linear tau-quantile regression on all rows.

    Equal rows are counted once and stand in every later pass with their count.
    Iteratively reweighted least squares (each step one Gram pass with weights
    tau / |r| or (1 - tau) / |r|) reaches the neighbourhood of the minimizer;
    then kernel-smoothed Newton corrections, beta + (X'X)^-1 sum x (tau - 1[r < 0]) / f(0),
    refine it.  The candidate with the least check loss is kept, checked by a
    distributed evaluation of the objective.
    """
    d = cut_lineage(d.groupBy(*names, "y").agg(F.count(F.lit(1)).cast("double").alias("times")))
    times = F.col("times")
    n = d.agg(F.sum(times)).first()[0]

    def solve(weight):
        aggs = [F.sum(weight * F.col(a) * F.col(b)).alias(f"h{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names) if j >= i]
        row = d.agg(*aggs, *[F.sum(weight * F.col(a) * F.col("y")).alias(f"g{i}") for i, a in enumerate(names)]).first()
        h = np.array([[row[f"h{min(i, j)}_{max(i, j)}"] for j in range(len(names))] for i in range(len(names))])
        return h, np.linalg.solve(h, [row[f"g{i}"] for i in range(len(names))])

    xtx, beta = solve(times)

    def resid(b):
        return F.col("y") - sum((F.col(c) * float(v) for c, v in zip(names, b)), F.lit(0.0))

    def loss(b):
        r = resid(b)
        return d.agg(F.sum(times * r * (F.lit(tau) - (r < 0).cast("double")))).first()[0]

    eps = 1.0
    for it in range(iterations):
        r = resid(beta)
        w = F.when(r >= 0, F.lit(tau)).otherwise(F.lit(1 - tau)) / F.greatest(F.abs(r), F.lit(eps))
        _, new = solve(times * w)
        if np.max(np.abs(new - beta)) < 1e-9 * (1 + np.max(np.abs(beta))):
            beta = new
            break
        beta = new
        eps = max(eps * 0.7, 1e-6)
    best, best_loss = beta, loss(beta)
    inv = np.linalg.inv(xtx)
    for _ in range(8):
        r = resid(best)
        total, squares = d.agg(F.sum(times * r), F.sum(times * r * r)).first()
        sd = math.sqrt(max(squares - total * total / n, 0.0) / max(n - 1, 1)) or 1.0
        bw = 1.06 * sd * n ** (-0.2)
        row = d.agg((F.sum(times * F.exp(-0.5 * (r / bw) * (r / bw))) / (n * bw * math.sqrt(2 * math.pi))).alias("f0"),
                    *[F.sum(times * F.col(c) * (F.lit(tau) - (r < 0).cast("double"))).alias(f"s{i}") for i, c in enumerate(names)]).first()
        score = np.array([row[f"s{i}"] for i in range(len(names))])
        cand = best + inv @ score / max(row["f0"], 1e-12)
        cand_loss = loss(cand)
        if cand_loss < best_loss:
            best, best_loss = cand, cand_loss
        else:
            break
    return best, best_loss


def delay_quantile_regression(spark: SparkSession, data_dir: str, tau: float = 0.9) -> DataFrame:
    """90th-percentile regression of arrival delay on departure delay and taxi-out."""
    names = ["intercept", "depdelay", "taxiout"]
    df = flights(spark, data_dir).na.drop(subset=["arrdelay", "depdelay", "taxiout"])
    d = df.select(F.lit(1.0).alias("intercept"), F.col("depdelay").cast("double"), F.col("taxiout").cast("double"),
                  F.col("arrdelay").cast("double").alias("y"))
    beta, _ = quantile_regression(d, names, tau)
    return spark.createDataFrame([(t, float(b)) for t, b in zip(names, beta)], "term string, estimate double")


# ---- cancellation counts -----------------------------------------------------------------------

CANCEL_TERMS = ["intercept", "log_flights", "winter"]


def airport_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation per (origin, year, month): cancellations, log traffic and the winter flag.

    Extra candidate terms for model selection come from the same aggregate.
    """
    return _counted_months(spark, data_dir).drop("n_flights")


def _counted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    df = flights(spark, data_dir)
    g = df.groupBy("origin", "year", "month").agg(
        F.count_if(F.col("cancelled") == 1).cast("double").alias("y"), F.count(F.lit(1)).alias("n_flights"),
        F.avg("distance").alias("_dist"), F.avg(F.when(F.col("dayofweek") >= 6, 1.0).otherwise(0.0)).alias("weekend_share"))
    return g.select("origin", "year", "month", "y", F.lit(1.0).alias("intercept"),
                    F.log(F.col("n_flights").cast("double")).alias("log_flights"),
                    F.col("month").isin(12, 1, 2).cast("double").alias("winter"),
                    F.col("month").isin(6, 7, 8).cast("double").alias("summer"),
                    F.log(F.coalesce(F.col("_dist"), F.lit(1.0)) + 1.0).alias("log_distance"), "weekend_share", "n_flights")


def _coef_rows(fit, terms, n_groups):
    se = fit.std_errors()
    rows = []
    for t, b, s in zip(terms, fit.beta, se):
        z = float(b / s)
        rows.append((t, float(b), float(s), z, glm.normal_two_sided_p(z), n_groups))
    return rows


def cancellation_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-link Poisson fit of monthly cancellations per airport, with Wald tests."""
    obs = airport_months(spark, data_dir).cache()
    fit = glm.fit_glm(obs, CANCEL_TERMS, "y", "poisson")[None]
    obs.unpersist()
    return spark.createDataFrame(_coef_rows(fit, CANCEL_TERMS, fit.n),
                                 "term string, estimate double, std_error double, z double, p_value double, n_groups bigint")


def block_poisson_cancellations(spark: SparkSession, data_dir: str, block_size: int = 200, min_last: int = 20) -> DataFrame:
    """Poisson fits on consecutive runs of ``block_size`` hash-ordered airport-months, averaged.

    The observations are already one row per airport-month, so the ordering
    window runs over that aggregated table.
    """
    from pyspark.sql import Window

    obs = airport_months(spark, data_dir)
    key = F.concat_ws("|", "origin", F.col("year").cast("string"), F.col("month").cast("string"))
    obs = obs.withColumn("_key", key).withColumn("_h", key_hash(42, key))
    obs = obs.withColumn("_r", F.row_number().over(Window.orderBy("_h", "_key")) - 1)
    n = obs.count()
    n_full = n // block_size
    last = n - n_full * block_size
    n_blocks = max(1, n_full + (1 if last >= min_last or n_full == 0 else 0))
    obs = obs.withColumn("block", F.least(F.floor(F.col("_r") / block_size), F.lit(n_blocks - 1)).cast("int")).cache()
    fits = glm.fit_glm(obs, CANCEL_TERMS, "y", "poisson", block="block")
    bad = {b: f.status for b, f in fits.items() if not f.converged}
    if bad:
        print(f"block_poisson_cancellations: blocks left out of the means: {bad}")
    good = {b: f for b, f in fits.items() if f.converged}
    if not good:
        raise RuntimeError(f"no block converged: {bad}")
    lookup = F.create_map(*[x for b, f in good.items() for x in (F.lit(b), F.array(*[F.lit(float(v)) for v in f.beta]))])
    eta = sum((F.col(t) * F.get(F.element_at(lookup, F.col("block")), F.lit(j)) for j, t in enumerate(CANCEL_TERMS)), F.lit(0.0))
    rel = (obs.filter(F.col("block").isin(list(good))).withColumn("_mu", F.exp(eta)).groupBy("block")
           .agg(F.avg(F.abs(F.col("y") - F.col("_mu")) / (1 + F.col("_mu"))).alias("e")))
    mean_rel = rel.agg(F.avg("e")).first()[0]
    obs.unpersist()
    est = np.array([good[b].beta for b in sorted(good)])
    pvals = []
    for b in sorted(good):
        se = good[b].std_errors()
        pvals.append([glm.normal_two_sided_p(float(x / s)) for x, s in zip(good[b].beta, se)])
    pvals = np.array(pvals)
    rows = [(t, float(est[:, j].mean()), float(pvals[:, j].mean()), float(mean_rel), len(good))
            for j, t in enumerate(CANCEL_TERMS)]
    return spark.createDataFrame(rows, "term string, mean_estimate double, mean_p_value double, mean_relative_error double, n_blocks int")


def _log_factorial_total(obs: DataFrame) -> float:
    """Sum of log(y!) over the observations, from a pandas function (Spark has no lgamma)."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def log_factorial(y: pd.Series) -> pd.Series:
        return y.map(lambda v: math.lgamma(v + 1.0))

    return obs.agg(F.sum(log_factorial(F.col("y")))).first()[0]


def _poisson_aic(fit, n_terms: int, const: float) -> float:
    """AIC = -2 log L + 2 p."""
    return -2.0 * (fit.loglik - const) + 2.0 * n_terms


def stepwise_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward selection by AIC over the cancellation terms, dropping while AIC falls.

    Each candidate model is a distributed Poisson fit over the cached
    airport-month table.  One row per step: the term dropped (null at the
    start), the AIC reached and the terms still in the model.
    """
    obs = airport_months(spark, data_dir).cache()
    terms = ["intercept", "log_flights", "winter", "summer", "log_distance", "weekend_share"]
    const = _log_factorial_total(obs)
    fit = glm.fit_glm(obs, terms, "y", "poisson", final_pass=False)[None]
    aic = _poisson_aic(fit, len(terms), const)
    steps = [(0, None, aic, list(terms))]
    while len(terms) > 1:
        trials = []
        for t in terms[1:]:
            sub = [x for x in terms if x != t]
            # Warm start from the current model without the dropped term.
            warm = {None: np.array([fit.beta[terms.index(x)] for x in sub])}
            f = glm.fit_glm(obs, sub, "y", "poisson", start=warm, final_pass=False)[None]
            trials.append((_poisson_aic(f, len(sub), const), t, sub, f))
        best = min(trials, key=lambda x: x[0])
        if best[0] >= aic:
            break
        aic, dropped, terms, fit = best
        steps.append((len(steps), dropped, aic, list(terms)))
    obs.unpersist()
    return spark.createDataFrame(steps, "step int, dropped string, aic double, terms array<string>")


# ---- trees ---------------------------------------------------------------------------------------

TREE_FEATURES = ["crsdeptime", "crsarrtime", "distance", "carrier_index", "month", "dayofweek"]
FOREST_ROWS_PER_TASK = 200_000


def _tree_frame(spark, data_dir):
    from sparkstats.plans.flights import indexed_flights

    df = indexed_flights(spark, data_dir).filter(F.col("arrdelay").isNotNull() & F.col("distance").isNotNull())
    df = df.withColumnRenamed("index", "carrier_index")
    from pyspark.ml.feature import VectorAssembler

    out = df.select(*[F.col(c).cast("double") for c in TREE_FEATURES], "year",
                    (F.col("arrdelay") > 0).cast("double").alias("label"))
    return VectorAssembler(inputCols=TREE_FEATURES, outputCol="features").transform(out)


def delay_decision_tree(spark: SparkSession, data_dir: str, impurity: str = "gini", max_depth: int = 5,
                        max_bins: int = 32, test_year: int = 2007) -> DataFrame:
    """Decision tree for late arrival, trained before ``test_year``, with its printable rules.

    Output rows: held-out metrics ('metric') and the tree's rules, one line each ('rule').
    """
    from pyspark.ml.classification import DecisionTreeClassifier

    data = _tree_frame(spark, data_dir)
    train, test = data.filter(F.col("year") < test_year), data.filter(F.col("year") >= test_year)
    model = DecisionTreeClassifier(impurity=impurity, maxDepth=max_depth, maxBins=max_bins, seed=42).fit(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    text = model.toDebugString
    for i, name in enumerate(TREE_FEATURES):
        text = text.replace(f"feature {i} ", f"{name} ")
    rows = [("metric", 0, "test_accuracy", float(acc) if acc is not None else None),
            ("metric", 1, "test_error", 1.0 - acc if acc is not None else None),
            ("metric", 2, "depth", float(model.depth)), ("metric", 3, "nodes", float(model.numNodes))]
    rows += [("rule", i, line.rstrip(), None) for i, line in enumerate(text.splitlines()) if line.strip()]
    return spark.createDataFrame(rows, "section string, line_no int, text string, value double")


def delay_random_forest(spark: SparkSession, data_dir: str, trees: int = 100, max_depth: int = 5,
                        test_year: int = 2007) -> DataFrame:
    """Random forest of late arrival trained on earlier years and scored on the held-out year."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = _tree_frame(spark, data_dir)
    train, test = data.filter(F.col("year") < test_year), data.filter(F.col("year") >= test_year)
    # Training keeps a weight per row and tree, so a task's share is bounded in rows.
    train = train.repartition(max(train.rdd.getNumPartitions(), -(-train.count() // FOREST_ROWS_PER_TASK)))
    model = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="sqrt", seed=42).fit(train)
    scored = model.transform(test).cache()
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    roc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    n_test = scored.count()
    scored.unpersist()
    importances = model.featureImportances.toArray()
    rows = [("test_accuracy", float(acc)), ("test_error", 1.0 - float(acc)), ("roc_area", float(roc)),
            ("n_trees", float(trees)), ("n_test", float(n_test))]
    rows += [(f"importance_{name}", float(v)) for name, v in zip(TREE_FEATURES, importances)]
    return spark.createDataFrame(rows, "measure string, value double")


# ---- saved models and designs ------------------------------------------------------------------

def _converged(fit: glm.Fit, what: str) -> glm.Fit:
    if not fit.converged:
        raise ValueError(f"{what}: no unique finite maximum ({fit.status})")
    return fit


def delay_model_scoring(spark: SparkSession, data_dir: str, test_year: int = 2007) -> DataFrame:
    """Errors by month of the arrival-delay regression in ``test_year``, fitted on the years before.

    The coefficients are saved and read back before they score, and the scored flights are kept as a table.
    """
    d = _delay_design(spark, data_dir, ["year", "month"])
    xtx, xty, _, _ = linalg.gram(d.where(F.col("year") < test_year), DELAY_TERMS)
    fitted = [(t, float(b)) for t, b in zip(DELAY_TERMS, linalg.solve_spd(xtx, xty))]
    saved = snapshot(spark.createDataFrame(fitted, "term string, estimate double"), run_dir(spark, "delay_model"))
    model = {r["term"]: r["estimate"] for r in saved.collect()}
    scored = snapshot(cleaning.linear_score(d.where(F.col("year") == test_year), list(model), list(model.values())),
                      run_dir(spark, "delay_scores"))
    return metrics.regression_errors(scored, F.col("y"), F.col("score"), ["month"]).select("month", "n", "mse", "mae")


def cancellation_forecast(spark: SparkSession, data_dir: str, test_year: int = 2007) -> DataFrame:
    """Expected cancellations per airport and month of ``test_year``, from a Poisson fit on the years before."""
    obs = snapshot(_counted_months(spark, data_dir), run_dir(spark, "airport_months"))
    fit = _converged(glm.fit_glm(obs.where(F.col("year") < test_year), CANCEL_TERMS, "y", "poisson")[None], "cancellation_forecast")
    scored = cleaning.linear_score(obs.where(F.col("year") == test_year), CANCEL_TERMS, fit.beta, link="exp", name="expected")
    error = metrics.regression_errors(scored, F.col("y"), F.col("expected")).first()["mean_relative_error"]
    print(f"cancellation_forecast: mean relative error {error}")
    return scored.select("origin", "month", "n_flights", F.col("y").cast("bigint").alias("n_cancelled"), "expected",
                         (F.abs(F.col("y") - F.col("expected")) / (1 + F.col("expected"))).alias("relative_error"))


def delay_logistic_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wald test of every coefficient of the full-data logistic regression of late arrival."""
    d = _logit_design(spark, data_dir).cache()
    fit = _converged(glm.fit_glm(d, LOGIT_TERMS, "y", "binomial")[None], "delay_logistic_pvalues")
    d.unpersist()
    rows = [(*row[:4], row[4] if row[4] >= 1e-9 else 0.0) for row in _coef_rows(fit, LOGIT_TERMS, fit.n)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z double, p_value double")


def delay_design_refit(spark: SparkSession, data_dir: str, penalty: float = 0.01) -> DataFrame:
    """Ridge-penalized logistic model of late arrival, fitted on the sparse lines that ``delay_design`` saves.

    Counts of rows, labels and features are compared with the design before the fit.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.stat import Summarizer

    path = run_dir(spark, "delay_design")
    design = delay_design(spark, data_dir, path)
    lines = read_sparse_lines(spark, path, len(DESIGN_COLUMNS)).cache()
    read = lines.agg(F.count(F.lit(1)), F.sum("label"), Summarizer.numNonZeros(F.col("features"))).first()
    written = design.agg(F.count(F.lit(1)), F.sum("y"), F.array(*[F.count_if(F.col(c) != 0) for c in DESIGN_COLUMNS])).first()
    if (read[0], read[1], list(read[2])) != (written[0], written[1], written[2]):
        raise ValueError("the saved design differs from the flights it was made of")
    # Standardization makes the penalty weigh each coefficient by its feature's deviation.
    fit = LogisticRegression(regParam=penalty, elasticNetParam=0.0, standardization=True, tol=1e-12, maxIter=1000).fit(lines)
    lines.unpersist()
    rows = [(i, t, float(b)) for i, (t, b) in enumerate(zip(["intercept", *DESIGN_COLUMNS], [fit.intercept, *fit.coefficients]))]
    return spark.createDataFrame(rows, "index int, term string, estimate double")
