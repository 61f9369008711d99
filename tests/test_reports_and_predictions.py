"""Click model, rating prediction, price files and the learning stream against plain versions."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkstats.functions import adlog
from sparkstats.operators import linalg, recommend, sampling
from sparkstats.plans import ads, articles, films
from sparkstats.streaming import delays
from tests.oracle import data_dir, duck


def test_click_model_is_the_penalized_maximum(spark):
    rows = duck("""SELECT f[1] < '20160716' AS train, f[2]::INT AS y, f[10] AS channel, f[13]::DOUBLE AS rank,
                          coalesce(nullif(regexp_extract(f[54], '^[^}]*''w'': ([0-9]+), ''h'': ([0-9]+)}', 1), '')::DOUBLE, 0) AS w,
                          coalesce(nullif(regexp_extract(f[54], '^[^}]*''w'': ([0-9]+), ''h'': ([0-9]+)}', 2), '')::DOUBLE, 0) AS h
                   FROM (SELECT split(line, chr(9)) AS f FROM ad_lines)
                   WHERE len(f) >= 56 AND try_strptime(f[1], '%Y%m%d%H%M%S') IS NOT NULL AND length(f[1]) = 14 AND f[2] IN ('0', '1')""", data_dir())
    channels = sorted(rows[rows.train].channel.unique())
    x = np.column_stack([rows[["rank", "w", "h"]], *[(rows.channel == c).astype(float) for c in channels]])
    train, y = rows.train.to_numpy(), rows.y.to_numpy()
    scale = x[train].std(axis=0, ddof=1)
    z = np.column_stack([np.ones(len(x)), x / scale])
    beta, ridge = np.zeros(z.shape[1]), 0.01 * np.diag([0.0] + [1.0] * len(scale))
    for _ in range(50):
        p = 1 / (1 + np.exp(-z[train] @ beta))
        slope = z[train].T @ (p - y[train]) / train.sum() + ridge @ beta
        beta -= np.linalg.solve((z[train].T * (p * (1 - p))) @ z[train] / train.sum() + ridge, slope)
    rows["p"] = 1 / (1 + np.exp(-z @ beta))
    want = rows[~rows.train].groupby("channel").agg(n=("y", "size"), clicks=("y", "sum"), p=("p", "sum"))
    got = {r["channel"]: r for r in ads.ad_click_model(spark, data_dir()).collect()}
    assert set(got) == set(want.index)
    for channel, w in want.iterrows():
        assert (got[channel]["n_lines"], got[channel]["n_clicks"]) == (w.n, w.clicks)
        assert got[channel]["expected_clicks"] == pytest.approx(w.p, rel=1e-5)


def test_numbers_in_log_fields(spark):
    # Made-up fields: quoted, spaced, negative, decimal, empty and missing numbers.
    df = spark.createDataFrame([("'12'",), (" 7 ",), ("-3",), ("1.5",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(adlog.digits_or_zero(F.col("t"))).collect()] == [12.0, 7.0, 0.0, 0.0, 0.0, 0.0]


def test_predictions_beat_the_title_mean(spark):
    rows = films.film_rating_prediction(spark, data_dir("sf0.1")).toPandas()
    assert not rows.duplicated(["user_id", "title"]).any() and rows.predicted.notna().all()
    known = duck("""SELECT user_id, title, max_by(rating, rated_at) AS rating FROM film_ratings WHERE rating IS NOT NULL GROUP BY 1, 2""", data_dir("sf0.1"))
    both = known.merge(rows[["user_id", "title", "predicted"]], how="left")
    train, test = both[both.predicted.isna()], both[both.predicted.notna()]
    assert len(test) == len(rows)
    guess = test.title.map(train.groupby("title").rating.mean()).fillna(train.rating.mean())
    assert ((test.rating - test.predicted) ** 2).mean() < 0.9 * ((test.rating - guess) ** 2).mean()


def test_prediction_for_strangers_and_without_ratings(spark):
    train = spark.createDataFrame([(1, "a", 4.0), (1, "b", 2.0), (2, "a", 5.0)], "u long, t string, r double")
    wanted = spark.createDataFrame([(9, "z"), (1, "a"), (2, "z")], "u long, t string")
    got = {(r["u"], r["t"]): r["predicted"] for r in recommend.predict_ratings(train, wanted, "u", "t", "r", rank=2).collect()}
    assert got[(9, "z")] == pytest.approx(11 / 3) and got[(2, "z")] > got[(9, "z")]
    assert [r["predicted"] for r in recommend.predict_ratings(train.limit(0), wanted, "u", "t", "r").collect()] == [0.0] * 3


def test_numbering_has_no_gaps(spark):
    df = spark.range(500).select(F.concat(F.lit("title "), F.col("id") % 321).alias("t"))
    assert sorted(r["n"] for r in recommend.numbered(df, "t", "n", buckets=7).collect()) == list(range(321))


def test_learning_stream_predicts_each_month_from_earlier_ones(spark, tmp_path):
    rng = np.random.default_rng(5)
    source, sink, state = (str(tmp_path / name) for name in ("months", "sink", "state"))
    os.mkdir(source)
    seen, want = np.zeros((0, 5)), {}

    def arrive(month):
        # The first month has two flights only, too few to fix four weights.
        nonlocal seen
        n = 2 if month == 1 else 30
        x = np.column_stack([np.ones(n), rng.integers(-10, 90, n), rng.integers(5, 40, n), rng.integers(100, 2500, n)])
        y = np.round(x @ [1.0, 0.9, 0.4, -0.002] + rng.normal(0, 8, n))
        if len(seen) and np.linalg.matrix_rank(seen[:, :4]) == 4:
            error = y - x @ np.linalg.lstsq(seen[:, :4], seen[:, 4], rcond=None)[0]
            want[month] = (n, pytest.approx((error ** 2).mean()), pytest.approx(np.abs(error).mean()))
        else:
            want[month] = (n, None, None)
        seen = np.vstack([seen, np.column_stack([x, y])])
        path = f"{source}/{month:02}.json"
        with open(path, "w") as out:
            for row, late in zip(x, y):
                values = dict(zip(("depdelay", "taxiout", "distance", "arrdelay"), map(float, (*row[1:], late))))
                out.write(json.dumps({"year": 2006, "month": month, **values}) + "\n")
        os.utime(path, (1_700_000_000 + month,) * 2)

    for months in (range(1, 5), range(5, 8)):  # stopped in between and started again
        for month in months:
            arrive(month)
        delays.run_delay_learning(spark, source, sink, state, files_per_trigger=2)
    assert {r["month"]: (r["n"], r["mse"], r["mae"]) for r in delays.read_month_errors(spark, sink).collect()} == want


def test_split_keeps_repeated_keys_once_each(spark):
    df = spark.createDataFrame([("g", 5, "k")] * 4 + [("g", 1 << 20, "a"), ("h", 7, "b")], "g string, h long, k string")
    split = sampling.rank_split(df, ["g"], "h", "k", F.floor(F.col("_group_n") / 2)).collect()
    assert len(split) == 6 and sum(r["split"] == "train" for r in split) == 2


def test_one_factor_from_many_tasks(spark):
    x = np.random.default_rng(1).normal(size=(700, 3))
    df = spark.createDataFrame(x.tolist(), "a double, b double, c double").repartition(40)
    r = linalg.tsqr_r(df, ["a", "b", "c"])
    assert np.allclose(r.T @ r, x.T @ x) and (np.diag(r) > 0).all()


def test_recommendations_in_groups(spark, monkeypatch):
    """Cutting users and candidates into many groups changes neither recommendations nor withheld ranks."""
    rng = np.random.default_rng(3)
    rows = [(u, f"t{i:02d}", float(rng.integers(1, 6))) for u in range(30) for i in rng.permutation(14)[:6 + u % 4]]
    ratings = spark.createDataFrame(rows, "u long, i string, rating double").cache()
    withheld = ratings.groupBy("u").agg({"i": "min"}).toDF("u", "i")
    rest = ratings.join(withheld, ["u", "i"], "left_anti").cache()

    def results():
        similarity = recommend.item_similarity(recommend.item_pairs(ratings, "u", "i", "rating"))
        return [sorted(tuple(r) for r in df.collect()) for df in (recommend.recommend(ratings, similarity, "u", "i"),
                                                                 recommend.withheld_ranks(rest, withheld, "u", "i"))]

    whole = results()
    monkeypatch.setattr(recommend, "TABLE_CELLS", 50)
    monkeypatch.setattr(recommend, "RATINGS_PER_TASK", 60)
    assert results() == whole and len(whole[0]) > 100


def test_similarity_does_not_shuffle_pairs(spark, monkeypatch):
    """Blocks of items give the correlations of all pairs, and no pair is moved between tasks."""
    rng = np.random.default_rng(5)
    rows = [(u if u else None, f"t{i:02d}", float(rng.integers(1, 6))) for u in range(40) for i in rng.permutation(25)[:9]]
    ratings = spark.createDataFrame(rows, "u long, i string, rating double").cache()
    monkeypatch.setattr(recommend, "ITEMS_PER_BLOCK", 2)
    got = recommend.rated_similarity(ratings, "u", "i", "rating")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "Exchange hashpartitioning(" in x and "title_a" in x]
    values = lambda df: sorted((r[0], r[1], r[2], None if r[3] is None else round(r[3], 9)) for r in df.collect())
    expected = values(recommend.item_similarity(recommend.item_pairs(ratings, "u", "i", "rating")))
    assert values(got) == expected and len(expected) > 100


def test_topic_model_spreads_articles_of_one_row_group(spark, tmp_path, monkeypatch):
    """Articles that lie in one row group are worked on by several tasks, and both bounds come from one likelihood."""
    rows = [(i, f"market prices {'rise' if i % 2 else 'fall'} again") for i in range(60)]
    spark.createDataFrame(rows, "article_id long, body string").coalesce(1).write.parquet(str(tmp_path / "articles.parquet"))
    monkeypatch.setattr(articles, "TEXT_PER_TASK", 400)
    assert articles._spread(articles.articles(spark, str(tmp_path))).rdd.getNumPartitions() == 60 * 24 // 400 + 1
    topics = articles.article_lda_topics(spark, str(tmp_path), k=2, max_iter=2)
    bounds = {r["term"]: r["weight"] for r in topics.where("section = 'bound'").collect()}
    assert bounds["log_perplexity"] * 240 == pytest.approx(-bounds["log_likelihood"])
    assert topics.where("section = 'article_topic'").count() == 120
