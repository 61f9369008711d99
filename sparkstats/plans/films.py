"""Film rating jobs: resolved ratings, item similarity and recommendations,
score features, clustering, nearest neighbours and genre classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.functions.keys import key_hash
from sparkstats.operators import cluster, neighbors, recommend
from sparkstats.session import cut_lineage
from sparkstats.sources import tables

SCORE_FEATURES = ["x_rate", "x_number"]
CLASSES_PER_LIST = 10_000


def resolved_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-null rating per (user, title)."""
    ratings = tables.load(spark, data_dir, "film_ratings")
    return recommend.latest_ratings(ratings, "user_id", "title", "rating", "rated_at")


def ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's rated titles with ratings, sorted by title."""
    r = resolved_ratings(spark, data_dir)
    out = r.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("title", "rating"))).alias("items"))
    return out.select("user_id", F.size("items").cast("int").alias("n_items"), "items")


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of titles rated by the same user, with both ratings; no per-user cap."""
    return recommend.item_pairs(resolved_ratings(spark, data_dir), "user_id", "title", "rating")


def item_similarity(spark: SparkSession, data_dir: str, min_raters: int = 3) -> DataFrame:
    """Pearson correlation of ratings per title pair with at least ``min_raters`` shared raters."""
    return recommend.rated_similarity(resolved_ratings(spark, data_dir), "user_id", "title", "rating", min_raters)


def recommend_items(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n unseen titles most correlated with each user's rated titles."""
    # The resolved ratings feed the pair join, the seen titles and the unseen
    # filter; they are cached once rather than re-aggregated for each use.
    r = resolved_ratings(spark, data_dir).cache()
    sim = recommend.rated_similarity(r, "user_id", "title", "rating")
    return recommend.recommend(r, sim, "user_id", "title", n)


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How high each user's latest-rated title ranks among the unseen ones when it is withheld; prints the share in the first five."""
    ratings = tables.load(spark, data_dir, "film_ratings").where("rating is not null")
    resolved = ratings.groupBy("user_id", "title").agg(F.max_by("rating", "rated_at").alias("rating"), F.max("rated_at").alias("rated_at"))
    latest = F.min(F.struct((-F.unix_micros(F.col("rated_at").cast("timestamp"))).alias("order"), "title"))["title"]
    withheld = resolved.groupBy("user_id").agg(latest.alias("title"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rest = cut_lineage(resolved.join(withheld, ["user_id", "title"], "left_anti").select("user_id", "title", "rating"))
    ranks = cut_lineage(recommend.withheld_ranks(rest, withheld, "user_id", "title"))
    share = ranks.agg(F.avg(F.coalesce(F.col("rank") <= 5, F.lit(False)).cast("double"))).first()[0]
    print(f"recommendation_backtest: {share or 0:.1%} of the withheld titles rank in the first five")
    return ranks


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters and mean rating per catalogue film (0 and null when unrated)."""
    films = tables.load(spark, data_dir, "films")
    per = resolved_ratings(spark, data_dir).groupBy("title").agg(F.count(F.lit(1)).alias("n_raters"),
                                                                  F.avg("rating").alias("mean_rating"))
    out = films.join(per, "title", "left")
    return out.select("film_id", "title", "release_year", F.coalesce("n_raters", F.lit(0)).cast("bigint").alias("n_raters"),
                      "mean_rating")


def film_score_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and rater count of rated films, each min-max scaled to [0, 1]."""
    s = film_rating_summary(spark, data_dir).filter(F.col("n_raters") >= 1)
    st = s.agg(F.min("mean_rating").alias("a0"), F.max("mean_rating").alias("a1"),
               F.min("n_raters").alias("b0"), F.max("n_raters").alias("b1"))

    def scale(x, lo, hi):
        return F.when(F.col(hi) > F.col(lo), (F.col(x) - F.col(lo)) / (F.col(hi) - F.col(lo))).otherwise(F.lit(0.0))

    return s.crossJoin(F.broadcast(st)).select("film_id", "mean_rating", "n_raters",
                                               scale("mean_rating", "a0", "a1").alias("x_rate"),
                                               scale("n_raters", "b0", "b1").cast("double").alias("x_number"))


def _points(spark, data_dir):
    return film_score_minmax(spark, data_dir).select("film_id", *SCORE_FEATURES).cache()


def _first_points(points, k):
    rows = points.orderBy("film_id").limit(k).collect()
    return np.array([[r[c] for c in SCORE_FEATURES] for r in rows], dtype=float)


def film_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 3):
    pts = _points(spark, data_dir)
    centres, _ = cluster.kmeans(pts, SCORE_FEATURES, _first_points(pts, k))
    return pts, centres


def film_score_kmeans(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """k-means on the scaled scores from the first k films' points, run until assignments settle."""
    pts, centres = film_kmeans_clusters(spark, data_dir, k)
    return cluster.assign(pts, SCORE_FEATURES, centres).select("film_id", "cluster", "sq_distance")


def film_score_fuzzy_cmeans(spark: SparkSession, data_dir: str, c: int = 4, m: float = 2.0, rounds: int = 20) -> DataFrame:
    """Fuzzy c-means memberships after a fixed number of rounds."""
    pts = _points(spark, data_dir)
    centres = cluster.fuzzy_cmeans(pts, SCORE_FEATURES, _first_points(pts, c), m, rounds)
    return cluster.memberships(pts, "film_id", SCORE_FEATURES, centres, m)


def film_silhouette(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Mean silhouette of the film k-means clustering."""
    pts, centres = film_kmeans_clusters(spark, data_dir, k)
    out = cluster.silhouette(cluster.assign(pts, SCORE_FEATURES, centres), SCORE_FEATURES)
    return out.select(F.col("n_films").cast("bigint"), F.col("k").cast("int"), "silhouette")


def film_canopy(spark: SparkSession, data_dir: str, t1: float = 0.2, t2: float = 0.1) -> DataFrame:
    """Overlapping canopies of films on scaled scores: (film_id, canopy_id, distance)."""
    return cluster.canopy(_points(spark, data_dir), "film_id", SCORE_FEATURES, t1, t2)


def nearest_films(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact k nearest other films by Euclidean distance on scaled scores."""
    pts = _points(spark, data_dir)
    return neighbors.nearest_neighbors(pts, pts, "film_id", SCORE_FEATURES, k, exclude_self=True)


def _genre_sets(spark, data_dir):
    films = tables.load(spark, data_dir, "films").filter(F.size("genres") > 0).select(
        "film_id", F.col("genres")[0].alias("label"))
    s = film_rating_summary(spark, data_dir).filter(F.col("n_raters") >= 1).select(
        "film_id", "mean_rating", F.col("n_raters").cast("double").alias("n_raters"))
    data = films.join(s, "film_id").cache()
    return data.filter(F.col("film_id") % 2 == 1), data.filter(F.col("film_id") % 2 == 0)


def film_genre_knn(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """First genre of each test film by majority vote of its k nearest training films (standardized features)."""
    train, test = _genre_sets(spark, data_dir)
    st = train.agg(F.avg("mean_rating").alias("m1"), F.stddev_samp("mean_rating").alias("s1"),
                   F.avg("n_raters").alias("m2"), F.stddev_samp("n_raters").alias("s2")).first()

    def std(df):
        return df.select("film_id", "label", ((F.col("mean_rating") - st["m1"]) / st["s1"]).alias("z1"),
                         ((F.col("n_raters") - st["m2"]) / st["s2"]).alias("z2"))

    tr, te = std(train), std(test)
    nn = neighbors.nearest_neighbors(te, tr, "film_id", ["z1", "z2"], k)
    votes = nn.join(tr.select(F.col("film_id").alias("neighbor_id"), F.col("label").alias("vote")), "neighbor_id")
    counts = votes.groupBy("film_id", "vote").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("film_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("vote"))).alias("b"))
    return te.select("film_id", "label").join(best.select("film_id", F.col("b.vote").alias("predicted")), "film_id", "left")


def film_genre_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagonal discriminant without priors: least sum of (x - mean)^2 / variance over features.

    The moments of the classes, one entry per label, are kept in lists of
    bounded length; each test film is compared with every list.
    """
    train, test = _genre_sets(spark, data_dir)
    moments = cut_lineage(train.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.avg("mean_rating").alias("m1"), F.var_samp("mean_rating").alias("v1"),
                                                     F.avg("n_raters").alias("m2"), F.var_samp("n_raters").alias("v2"))
                          .filter((F.col("n") >= 2) & (F.col("v1") > 0) & (F.col("v2") > 0)))
    n_lists = max(1, -(-moments.count() // CLASSES_PER_LIST))
    lists = (moments.withColumn("list", F.pmod(F.xxhash64("label"), F.lit(n_lists)))
             .groupBy("list").agg(F.collect_list(F.struct("label", "m1", "v1", "m2", "v2")).alias("classes")))
    score = lambda c: (F.col("mean_rating") - c["m1"]) ** 2 / c["v1"] + (F.col("n_raters") - c["m2"]) ** 2 / c["v2"]
    scores = F.transform("classes", lambda c: F.struct(score(c).alias("score"), c["label"].alias("label")))
    spread = test.withColumn("list", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_lists - 1).cast("long"))))
    best = spread.join(lists, "list").groupBy("film_id").agg(F.min(F.array_min(scores)).alias("b"))
    return test.select("film_id", "label").join(best.select("film_id", F.col("b.label").alias("predicted")), "film_id", "left")


def film_rating_prediction(spark: SparkSession, data_dir: str, rank: int = 8, penalty: float = 0.2) -> DataFrame:
    """Predict the withheld fifth of all ratings from factors learned on the others.

    Prints the mean squared error beside that of guessing each title's mean.
    """
    pair = F.concat_ws("|", F.col("user_id").cast("string"), "title")
    ratings = cut_lineage(resolved_ratings(spark, data_dir).withColumn("withheld", key_hash(42, pair) % 5 == 0))
    train, test = ratings.where("not withheld").drop("withheld"), ratings.where("withheld").drop("withheld")
    predicted = cut_lineage(recommend.predict_ratings(train, test, "user_id", "title", "rating", rank, penalty))
    overall = train.agg(F.avg("rating").alias("overall"))
    guess = F.coalesce("mean", "overall")
    errors = (predicted.join(train.groupBy("title").agg(F.avg("rating").alias("mean")), "title", "left").crossJoin(overall)
              .agg(F.avg((F.col("rating") - F.col("predicted")) ** 2), F.avg((F.col("rating") - guess) ** 2)).first())
    print(f"film_rating_prediction: mean squared error {errors[0]}, {errors[1]} when guessing the title's mean")
    return predicted.select("user_id", "title", "rating", "predicted")
