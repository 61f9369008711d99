"""Item-to-item recommendation from user ratings.

Pairs of items come from a self join on the user; their correlations are
built-in aggregates combined map-side before the shuffle on the pair.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.operators.relational import top_k_per_group
from sparkstats.session import cut_lineage, run_dir, shared_root
from sparkstats.sources.catalog import snapshot

TABLE_CELLS = 1_000_000
RATINGS_PER_TASK = 2_000_000
LEAST_BLOCKS = 8
ITEMS_PER_BLOCK = 1_000


def latest_ratings(ratings: DataFrame, user: str, item: str, rating: str, at: str) -> DataFrame:
    """Each user's rating of each item from their latest row; exact repeats collapse."""
    valid = ratings.filter(F.col(rating).isNotNull())
    return valid.groupBy(user, item).agg(F.max_by(rating, at).alias(rating))


def item_pairs(resolved: DataFrame, user: str, item: str, rating: str) -> DataFrame:
    """Every unordered pair of distinct items rated by one user, written with a < b."""
    a = resolved.select(F.col(user), F.col(item).alias("title_a"), F.col(rating).alias("rating_a"))
    b = resolved.select(F.col(user), F.col(item).alias("title_b"), F.col(rating).alias("rating_b"))
    return a.join(b, user).filter(F.col("title_a") < F.col("title_b")).select(
        user, "title_a", "title_b", "rating_a", "rating_b")


def item_similarity(pairs: DataFrame, min_raters: int = 3, within: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation and shared-rater count per pair; null when a side has zero variance.

    ``within`` names columns that are the same in all rows of a pair; pairs
    that already lie together by them are not moved again.
    """
    ra, rb = F.col("rating_a"), F.col("rating_b")
    out = pairs.groupBy(*within, "title_a", "title_b").agg(
        F.count(F.lit(1)).alias("n_raters"),
        F.try_divide(F.covar_samp(ra, rb), F.stddev_samp(ra) * F.stddev_samp(rb)).alias("correlation"))
    return out.filter(F.col("n_raters") >= min_raters).drop(*within)


def _numbers(resolved: DataFrame, item: str) -> DataFrame:
    """The items with their numbers, stored so that Spark knows how small the table is."""
    return snapshot(numbered(resolved.where(F.col(item).isNotNull()), item, "_id"), run_dir(resolved.sparkSession, "item-numbers"))


def _numbered_similarity(resolved: DataFrame, ids: DataFrame, user: str, item: str, rating: str, min_raters: int = 3) -> DataFrame:
    """``item_similarity`` of the items' numbers; its pairs are never moved between tasks.

    Items are cut into blocks, and every two blocks get the ratings of their
    items.  So ratings are copied once for each block, where a shuffle of
    pairs would move half as many rows for a rating as its user has ratings.
    """
    n_blocks = max(LEAST_BLOCKS, -(-ids.count() // ITEMS_PER_BLOCK))
    own = F.pmod("_id", F.lit(n_blocks))
    rated = resolved.where(F.col(user).isNotNull()).join(ids, item).select(
        user, F.struct("_id", F.col(rating).alias("rating")).alias("rated"), own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other"))
    rated = rated.select(user, "rated", (F.col("own") <= F.col("other")).alias("first"),
                         F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).repartition("low", "high")
    people = rated.groupBy("low", "high", user).agg(F.collect_list(F.when(F.col("first"), F.col("rated"))).alias("a"),
                                                    F.collect_list(F.when(~F.col("first"), F.col("rated"))).alias("b"))
    same = F.col("low") == F.col("high")
    pairs = people.select("low", "high", F.explode("a").alias("a"), F.when(same, F.col("a")).otherwise(F.col("b")).alias("b"))
    pairs = pairs.select("low", "high", "a", F.explode("b").alias("b")).where(~same | (F.col("a._id") < F.col("b._id")))
    pairs = pairs.select("low", "high", F.col("a._id").alias("title_a"), F.col("b._id").alias("title_b"),
                         F.col("a.rating").alias("rating_a"), F.col("b.rating").alias("rating_b"))
    return item_similarity(pairs, min_raters, ["low", "high"])


def rated_similarity(resolved: DataFrame, user: str, item: str, rating: str, min_raters: int = 3) -> DataFrame:
    """``item_similarity`` of all ``item_pairs`` of the ratings, without a shuffle of the pairs."""
    ids = _numbers(resolved, item)
    found = _numbered_similarity(resolved, ids, user, item, rating, min_raters)
    for side in ("title_a", "title_b"):
        found = found.join(ids.select(F.col("_id").alias(side), F.col(item).alias(f"_{side}")), side)
    return found.select(F.least("_title_a", "_title_b").alias("title_a"), F.greatest("_title_a", "_title_b").alias("title_b"), "n_raters", "correlation")


def similar_items(similarity: DataFrame) -> DataFrame:
    """(seen, cand, correlation): every similarity in both directions."""
    sim = similarity.filter(F.col("correlation").isNotNull())
    # Both directions come from one pass over the similarity rows (a union
    # of two selections would compute the pair aggregate twice).
    return sim.select(F.explode(F.array(
        F.struct(F.col("title_a").alias("seen"), F.col("title_b").alias("cand"), "correlation"),
        F.struct(F.col("title_b").alias("seen"), F.col("title_a").alias("cand"), "correlation"))).alias("d")).select("d.*")


def _each_user(resolved: DataFrame, similar: DataFrame, ids: DataFrame, user: str, item: str, pick: Callable, schema: str,
               withheld: DataFrame | None = None) -> DataFrame:
    """What ``pick`` makes of each user's scores of unseen items; an item's score is its highest correlation with one the user rated.

    ``similar`` has (seen, cand, correlation) by the items' numbers in ``ids``.
    Scores of all users and items together are many times the ratings, so they
    are never rows of a table.  Users and candidate items are cut into groups,
    and a task fills a small table of correlations for its group of candidates
    and takes the maxima from it, user by user.  ``pick`` gets the user's row,
    the candidates in ascending order and their scores, -inf for seen ones and
    those without any; it is called once for each group of candidates.
    """
    n_items = ids.count()
    n_blocks = max(1, -(-n_items * n_items // TABLE_CELLS))
    n_parts = max(1, -(-resolved.count() // RATINGS_PER_TASK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    users = resolved.join(ids, item).groupBy(user).agg(F.collect_list("_id").alias("seen"))
    users = users.join(withheld, user, "left") if withheld is not None else users
    users = users.withColumn("part", F.pmod(F.xxhash64(user), F.lit(n_parts)).cast("int")).withColumn("block", every(n_blocks))
    # Each candidate's name comes once, in a row of its own, not with every correlation.
    named = ids.select(F.col("_id").alias("cand"), F.lit(-1).alias("seen"), F.lit(0.0).alias("correlation"), F.col(item).alias("name"))
    cells = similar.select("cand", "seen", "correlation", F.lit(None).cast("string").alias("name")).unionByName(named)
    cells = cells.withColumn("block", F.pmod("cand", F.lit(n_blocks))).withColumn("part", every(n_parts))

    def score(people: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        cands, cells = cells[cells["seen"] < 0].sort_values("name"), cells[cells["seen"] >= 0]
        table, place = np.full((n_items, len(cands)), -np.inf), np.full(n_items, -1)
        place[cands["cand"].to_numpy(int)] = np.arange(len(cands))
        table[cells["seen"].to_numpy(int), place[cells["cand"].to_numpy(int)]] = cells["correlation"]
        names, found = cands["name"].to_numpy(object), []
        for person in people.to_dict("records") if len(cands) else ():
            scores, own = table[person["seen"]].max(0), place[person["seen"]]
            scores[own[own >= 0]] = -np.inf
            found += pick(person, names, scores)
        return pd.DataFrame(found, columns=[x.split()[0] for x in schema.split(", ")])

    return users.groupBy("block", "part").cogroup(cells.groupBy("block", "part")).applyInPandas(score, schema)


def recommend(resolved: DataFrame, similarity: DataFrame, user: str, item: str, n: int = 5) -> DataFrame:
    """Top n unseen items per user, each scored by its highest correlation with an item the user rated."""
    # Scores equal up to rounding (correlations of 1 computed along different
    # paths) must tie, so ranking uses the score rounded to 12 places.
    def first(person: dict, names: np.ndarray, scores: np.ndarray) -> list[tuple]:
        best = np.argsort(-np.round(scores, 12), kind="stable")[:n]
        return [(person[user], names[k], scores[k]) for k in best if scores[k] > -np.inf]

    ids = _numbers(resolved, item)
    number = lambda side: ids.select(F.col(item).alias(side), F.col("_id").alias(f"_{side}"))
    similar = similar_items(similarity).join(number("seen"), "seen").join(number("cand"), "cand").select(
        F.col("_seen").alias("seen"), F.col("_cand").alias("cand"), "correlation")
    firsts = _each_user(resolved, similar, ids, user, item, first, f"{user} {dict(resolved.dtypes)[user]}, cand string, score double")
    top = top_k_per_group(firsts, [user], [F.round(F.col("score"), 12).desc(), F.col("cand").asc()], n, salt_buckets=1)
    return top.select(user, "rank", F.col("cand").alias(item), "score")


def withheld_ranks(resolved: DataFrame, withheld: DataFrame, user: str, item: str) -> DataFrame:
    """(user, item, n_candidates, rank) of each user's withheld item among all unseen ones.

    ``resolved`` has the ratings without the withheld ones.  Scores are
    compared to 9 places, ties go to the first item; an item without a score
    has no rank.  The rank is counted, so no user's candidates are sorted.
    """
    ids = _numbers(resolved, item)
    similarity = _numbered_similarity(resolved, ids, user, item, "rating").where("correlation is not null")
    similarity = snapshot(similarity.select("title_a", "title_b", "correlation"), run_dir(resolved.sparkSession, "item-similarity"))
    own = withheld.join(ids, item).select(user, F.col(item).alias("own"), F.col("_id").alias("cand"))
    own = own.join(resolved.join(ids, item).select(user, F.col("_id").alias("seen")), user)
    # The pair is stored once, in either order.
    either = [F.least("title_a", "title_b").alias("low"), F.greatest("title_a", "title_b").alias("high")]
    own = own.select(user, "own", F.least("cand", "seen").alias("low"), F.greatest("cand", "seen").alias("high"))
    own = cut_lineage(own.join(similarity.select(*either, "correlation"), ["low", "high"]).groupBy(user, "own").agg(F.max("correlation").alias("own_score")))

    def count(person: dict, names: np.ndarray, scores: np.ndarray) -> list[tuple]:
        known, before = scores > -np.inf, 0
        if isinstance(person["own"], str):
            scores, score = np.round(scores, 9), np.round(person["own_score"], 9)
            before = (scores > score).sum() + (scores[:np.searchsorted(names, person["own"])] == score).sum()
        return [(person[user], int(known.sum()), int(before))]

    counts = _each_user(resolved, similar_items(similarity), ids, user, item, count, f"{user} {dict(resolved.dtypes)[user]}, n long, before long", own)
    counts = counts.groupBy(user).agg(F.sum("n").alias("n_candidates"), F.sum("before").alias("before")).join(own.select(user, "own"), user, "left")
    rank = F.when(F.col("own").isNotNull(), F.col("before") + 1).cast("int").alias("rank")
    return withheld.join(counts, user, "left").select(user, item, F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"), rank)


def numbered(df: DataFrame, col: str, name: str, buckets: int = 4096) -> DataFrame:
    """Distinct values of ``col`` numbered from 0 without gaps, in hash order.

    Values are numbered inside hash buckets, and only the buckets' sizes are
    added up in one window.
    """
    values = df.select(col).distinct().withColumn("_bucket", F.pmod(F.xxhash64(col), F.lit(buckets)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = values.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(col)) - 1
    return values.withColumn("_place", place).join(F.broadcast(starts), "_bucket").select(
        col, (F.col("_start") + F.col("_place")).cast("int").alias(name))


def predict_ratings(train: DataFrame, wanted: DataFrame, user: str, item: str, rating: str, rank: int = 8,
                    penalty: float = 0.2, shrink: float = 5.0) -> DataFrame:
    """Add ``predicted`` to the (user, item) rows of ``wanted``.

    A prediction is the mean rating, plus how far the item and the user lie
    from it, plus the product of their hidden factors, which alternating
    least squares learns from what the first three leave over.  Deviations of
    items and users with few ratings are shrunk towards 0, and unknown ones
    add nothing.  Without any training rating the prediction is 0.
    """
    shared_root(train.sparkSession)
    mean = train.agg(F.avg(rating)).first()[0] or 0.0
    rest = F.col(rating) - F.lit(mean)
    items = cut_lineage(train.groupBy(item).agg((F.sum(rest) / (F.count(F.lit(1)) + shrink)).alias("_item_off"))
                        .join(numbered(train, item, "_item"), item))
    rest = rest - F.col("_item_off")
    users = cut_lineage(train.join(items, item).groupBy(user).agg((F.sum(rest) / (F.count(F.lit(1)) + shrink)).alias("_user_off"))
                        .join(numbered(train, user, "_user"), user))
    left = cut_lineage(train.join(items, item).join(users, user).select("_user", "_item", (rest - F.col("_user_off")).alias("_left")))
    known = wanted.join(items, item, "left").join(users, user, "left")
    offsets = F.lit(mean) + F.coalesce("_item_off", F.lit(0.0)) + F.coalesce("_user_off", F.lit(0.0))
    if left.isEmpty():
        return known.select(*wanted.columns, offsets.alias("predicted"))
    model = ALS(rank=rank, maxIter=15, regParam=penalty, userCol="_user", itemCol="_item", ratingCol="_left", seed=1).fit(left)
    side = {"_user": model.userFactors, "_item": model.itemFactors}
    for name, factors in side.items():
        known = known.join(factors.select(F.col("id").alias(name), F.col("features").alias(f"{name}_factors")), name, "left")
    product = F.aggregate(F.zip_with("_user_factors", "_item_factors", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, x: s + x)
    return known.select(*wanted.columns, (offsets + F.coalesce(product, F.lit(0.0))).alias("predicted"))
