"""Jobs without a fixed output: held-out accuracy against a baseline, invariants and exact resumption."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkstats.plans import ads, articles, flight_models, flights
from tests.oracle import data_dir, duck

SF = "sf0.01"


def majority_share(sql):
    d = duck(sql, data_dir(SF))
    share = d.y.mean()
    return max(share, 1 - share)


def test_tree_and_forest_beat_majority(spark):
    base = majority_share("SELECT (arrdelay > 0)::INT AS y FROM flights WHERE arrdelay IS NOT NULL AND distance IS NOT NULL AND year >= 2007")
    tree = {r["text"]: r["value"] for r in flight_models.delay_decision_tree(spark, data_dir(SF)).collect() if r["section"] == "metric"}
    assert tree["test_accuracy"] >= base - 0.01
    assert tree["depth"] <= 5
    forest = {r["measure"]: r["value"] for r in flight_models.delay_random_forest(spark, data_dir(SF), trees=20).collect()}
    assert forest["roc_area"] > 0.5 and forest["n_trees"] == 20
    imp = [v for k, v in forest.items() if k.startswith("importance_")]
    assert sum(imp) == pytest.approx(1.0)


def test_text_classifiers_beat_majority(spark):
    base = majority_share("SELECT label AS y FROM articles WHERE label IS NOT NULL AND published_at >= TIMESTAMP '2016-01-01'")
    rows = articles.article_classifier_comparison(spark, data_dir(SF)).collect()
    assert {r["model"] for r in rows} == {"logistic", "linear_svm", "naive_bayes", "decision_tree"}
    assert max(r["accuracy"] for r in rows) > base
    assert all(0 <= r["roc_area"] <= 1 and 0 <= r["pr_area"] <= 1 for r in rows)


def test_cross_validation_grid(spark):
    rows = articles.article_logistic_cv(spark, data_dir(SF)).collect()
    assert len(rows) == 6 and sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["mean_roc_area"] == max(r["mean_roc_area"] for r in rows)


def test_pipeline_scores_held_out_articles(spark):
    out = articles.article_text_stages(spark, data_dir(SF)).collect()
    n_test = len(duck("SELECT 1 FROM articles WHERE label IS NOT NULL AND published_at >= TIMESTAMP '2016-01-01'", data_dir(SF)))
    assert len(out) == n_test and all(0 <= r["probability_1"] <= 1 for r in out)


def test_word_vectors_and_topics(spark):
    vec = articles.article_word2vec(spark, data_dir(SF)).collect()
    n = len(duck("SELECT 1 FROM articles", data_dir(SF)))
    assert len(vec) == n and all(math.isfinite(r["v0"]) for r in vec)
    lda = articles.article_lda_topics(spark, data_dir(SF)).cache()
    terms = lda.filter("section = 'topic_term'")
    assert terms.select("topic").distinct().count() == 10 and terms.count() == 100
    sums = lda.filter("section = 'article_topic'").groupBy("term").agg(F.sum("weight").alias("s")).collect()
    mixed = [r["s"] for r in sums if r["s"] is not None]  # articles without terms have no mix
    assert mixed == pytest.approx([1.0] * len(mixed), abs=1e-6) and len(mixed) > 0.9 * n
    bounds = {r["term"]: r["weight"] for r in lda.filter("section = 'bound'").collect()}
    assert bounds["log_likelihood"] < 0 and bounds["log_perplexity"] > 0


def test_models_apply_after_the_cleaning_job(spark):
    """The job must leave nothing in the session that fitted models cannot be shipped with."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors

    flights.flights_clean(spark, data_dir(SF)).count()
    rows = spark.createDataFrame([(Vectors.dense([float(k)]), float(k > 3)) for k in range(8)], ["features", "label"])
    scored = LogisticRegression(regParam=0.01).fit(rows).transform(rows)
    assert scored.where("prediction = label").count() == 8


def test_sgd_resumes_to_the_same_weights(spark):
    path = tempfile.mkdtemp(prefix="sgd-state-") + "/state"
    first = flight_models.sgd_logistic_delay(spark, data_dir(SF), epochs=3, state_path=path).collect()
    assert [r["epoch"] for r in first][-1] == 3
    resumed = flight_models.sgd_logistic_delay(spark, data_dir(SF), epochs=5, state_path=path).collect()
    assert sorted({r["epoch"] for r in resumed}) == [4, 5]
    fresh = flight_models.sgd_logistic_delay(spark, data_dir(SF), epochs=5).collect()
    w_resumed = {r["term"]: r["weight"] for r in resumed if r["epoch"] == 5}
    w_fresh = {r["term"]: r["weight"] for r in fresh if r["epoch"] == 5}
    assert w_resumed == pytest.approx(w_fresh, rel=1e-9)
    losses = [r["log_loss"] for r in fresh if r["term"] == "intercept"]
    assert losses[-1] < math.log(2)


def test_sgd_weights_do_not_depend_on_the_row_count(spark):
    twice = tempfile.mkdtemp(prefix="sgd-twice-")
    flights = spark.read.parquet(f"{data_dir(SF)}/flights.parquet")
    flights.unionByName(flights).write.parquet(f"{twice}/flights.parquet")
    once, double = ({(r["epoch"], r["term"]): r["weight"] for r in flight_models.sgd_logistic_delay(spark, folder, epochs=2).collect()}
                    for folder in (data_dir(SF), twice))
    assert double == pytest.approx(once, rel=1e-3, abs=1e-4)


def test_sgd_comes_close_to_the_least_loss(spark):
    last = {r["term"]: r["weight"] for r in flight_models.sgd_logistic_delay(spark, data_dir(SF)).where("epoch = 5").collect()}
    rows = duck("SELECT depdelay, taxiout, distance / 1000.0 AS distance_k, arrdelay > 0 AS y FROM flights "
                "WHERE arrdelay IS NOT NULL AND depdelay IS NOT NULL AND taxiout IS NOT NULL AND distance IS NOT NULL", data_dir(SF)).astype(float)
    terms = ["depdelay", "taxiout", "distance_k"]
    exact = {r["term"]: r["estimate"] for r in flight_models.delay_logistic(spark, data_dir(SF)).collect()}

    def loss(z):
        return (z.clip(lower=0) + (-z.abs()).map(math.exp).map(math.log1p) - rows["y"] * z).mean()

    scaled = (rows[terms] - rows[terms].mean()) / rows[terms].std()
    least = loss(exact["intercept"] + sum(rows[t] * exact[t] for t in terms))
    assert loss(last["intercept"] + sum(scaled[t] * last[t] for t in terms)) < least + 2e-4


def test_stepwise_aic_falls(spark):
    steps = flight_models.stepwise_poisson(spark, data_dir(SF)).orderBy("step").collect()
    aics = [r["aic"] for r in steps]
    assert all(b < a for a, b in zip(aics, aics[1:]))
    assert all("intercept" in r["terms"] for r in steps)


def test_secondary_sort_layout(spark):
    df = ads.ad_lines_secondary_sort(spark, data_dir(SF), partitions=4)
    rows = df.collect()
    seen = {}
    for r in rows:
        seen.setdefault(r["query"], set()).add(r["partition"])
    assert all(len(p) == 1 for p in seen.values())
    per_part = {}
    for r in df.rdd.mapPartitions(lambda it: [[(x["query"], x["log_time"]) for x in it]]).collect():
        assert r == sorted(r)
