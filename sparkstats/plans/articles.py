"""News article jobs: corpus counts, tokenizing, vocabularies, term weights,
naive Bayes with a saved model, and MLlib text pipelines."""

from __future__ import annotations

from decimal import Decimal

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.functions.keys import key_hash
from sparkstats.functions.text import space_tokens, space_words, word_tokens
from sparkstats.operators import metrics, sampling, text
from sparkstats.session import run_dir
from sparkstats.sources import tables
from sparkstats.sources.catalog import snapshot

TRAIN_BEFORE = "2016-01-01"
TREE_CELLS_PER_TASK = 25_000_000
TEXT_PER_TASK = 4_000_000


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "articles")


def article_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every white-space-separated word, case and punctuation kept."""
    return text.word_count(articles(spark, data_dir), space_words(F.col("body")))


def article_text_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, lines, words and code points of the corpus, and the most words in one line."""
    a = articles(spark, data_dir).select("body")
    lines = a.select(F.explode(F.split(F.col("body"), "\n", -1)).alias("line"))
    per_line = lines.select(F.size(space_words(F.col("line"))).alias("w"))
    line_totals = per_line.agg(F.count(F.lit(1)).alias("n_lines"), F.sum("w").cast("bigint").alias("n_words"),
                               F.max("w").cast("int").alias("max_words_per_line"))
    doc_totals = a.agg(F.count(F.lit(1)).alias("n_articles"), F.sum(F.length("body")).cast("bigint").alias("n_chars"))
    return doc_totals.crossJoin(line_totals).select("n_articles", "n_lines", "n_words", "n_chars", "max_words_per_line")


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-mode tokens (lower-cased, split on non-word runs, length > 2) with positions."""
    return text.token_rows(articles(spark, data_dir), "article_id", word_tokens(F.col("body")))


def default_stop_words(spark: SparkSession, data_dir: str, n: int = 30) -> list[str]:
    counts = text.word_count(articles(spark, data_dir), space_tokens(F.col("body")), "token")
    return text.most_frequent(counts, "token", n)


def article_stop_words(spark: SparkSession, data_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    """Space-mode tokens less the stop words (default: the 30 most frequent), renumbered from 0."""
    words = stop_words if stop_words is not None else default_stop_words(spark, data_dir)
    kept = text.remove_words(space_tokens(F.col("body")), words)
    return text.token_rows(articles(spark, data_dir), "article_id", kept)


def article_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every pair of consecutive space-mode tokens within an article."""
    a = articles(spark, data_dir)
    grams = a.select(F.explode(text.ngrams(space_tokens(F.col("body")), 2)).alias("bigram"))
    return grams.groupBy("bigram").agg(F.count(F.lit(1)).alias("n"))


def _spread(a: DataFrame) -> DataFrame:
    """The articles' texts, dealt so that a task gets about TEXT_PER_TASK characters, however few row groups the files have."""
    a = a.select("article_id", "body")
    parts = (a.agg(F.sum(F.length("body"))).first()[0] or 0) // TEXT_PER_TASK + 1
    return a.repartition(parts, "article_id") if parts > 1 else a


def _word_rows(spark, data_dir):
    """Word-mode token rows; a task holds the counts of all its articles, so their text is bounded."""
    return text.token_rows(_spread(articles(spark, data_dir)), "article_id", word_tokens(F.col("body")))


def article_vocabulary(spark: SparkSession, data_dir: str, drop_top: int = 30) -> DataFrame:
    """Word-mode terms with occurrence and document counts, less the ``drop_top`` most frequent."""
    counts = text.term_document_counts(_word_rows(spark, data_dir), "article_id", "token")
    top = counts.orderBy(F.col("n").desc(), F.col("token").asc()).limit(drop_top).select("token")
    return counts.join(F.broadcast(top), "token", "left_anti").select("token", "n", "n_docs")


def article_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and relative frequencies of in-vocabulary tokens per article."""
    vocab = article_vocabulary(spark, data_dir)
    return text.relative_frequencies(_word_rows(spark, data_dir), "article_id", "token", vocab).select("article_id", "token", "count", "relative")


def _space_rows(spark, data_dir):
    return text.token_rows(articles(spark, data_dir), "article_id", space_tokens(F.col("body")), "term")


def article_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf x ln((N + 1) / (df + 1)) per article and space-mode term; N counts every article."""
    n = articles(spark, data_dir).agg(F.count(F.lit(1)).alias("N_docs"))
    return text.tf_idf(_space_rows(spark, data_dir), "article_id", "term", n)


def article_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each term, the articles and positions where it occurs."""
    return text.inverted_index(_space_rows(spark, data_dir), "article_id", "term").select("term", "article_id", "n", "positions")


def article_hashing_tf(spark: SparkSession, data_dir: str, n_features: int = 20) -> DataFrame:
    """Space-mode token counts folded into hashed buckets (MurmurHash3 x86 32-bit, seed 42)."""
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array

    a = articles(spark, data_dir).select("article_id", space_tokens(F.col("body")).alias("tokens"))
    hashed = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=n_features).transform(a)
    cells = hashed.select("article_id", F.posexplode(vector_to_array("tf")).alias("bucket", "count"))
    return cells.filter(F.col("count") > 0).select("article_id", F.col("bucket").cast("int"), F.col("count").cast("bigint"))


def article_search(spark: SparkSession, data_dir: str, pattern: str = "marpor") -> DataFrame:
    """Articles and articles containing ``pattern`` per source (null source its own group)."""
    a = articles(spark, data_dir)
    return a.groupBy("source").agg(F.count(F.lit(1)).alias("n_articles"),
                                   F.count_if(F.col("body").contains(pattern)).alias("n_matching"))


# ---- naive Bayes -------------------------------------------------------------------------------

class TextNaiveBayes:
    """Multinomial naive Bayes over word-mode tokens with P(w|c) = (count + 1) / (total_c + 2).

    The model is a table (token, lp0, lp1) kept as a DataFrame, plus the two
    log priors; scoring is a join of token rows with that table and a sum.
    """

    def __init__(self, model: DataFrame, log_prior: tuple[float, float], default: tuple[float, float]):
        self.model, self.log_prior, self.default = model, log_prior, default

    @classmethod
    def fit(cls, train: DataFrame, drop_top: int = 30) -> TextNaiveBayes:
        rows = text.token_rows(train, "article_id", word_tokens(F.col("body"))).join(
            train.select("article_id", "label"), "article_id")
        counts = rows.groupBy("token").agg(F.count(F.lit(1)).alias("n"),
                                           F.count_if(F.col("label") == 0).alias("c0"),
                                           F.count_if(F.col("label") == 1).alias("c1"))
        top = counts.orderBy(F.col("n").desc(), F.col("token").asc()).limit(drop_top).select("token")
        vocab = counts.join(F.broadcast(top), "token", "left_anti")
        tot = vocab.agg(F.sum("c0").alias("t0"), F.sum("c1").alias("t1")).first()
        t0, t1 = float(tot["t0"] or 0), float(tot["t1"] or 0)
        model = vocab.select("token", F.log((F.col("c0") + 1.0) / (t0 + 2.0)).alias("lp0"),
                             F.log((F.col("c1") + 1.0) / (t1 + 2.0)).alias("lp1"))
        pri = train.agg(F.avg(F.col("label").cast("double"))).first()[0]
        import math

        return cls(model, (math.log(1.0 - pri), math.log(pri)), (math.log(1.0 / (t0 + 2.0)), math.log(1.0 / (t1 + 2.0))))

    def save(self, path: str) -> None:
        self.model.write.mode("overwrite").parquet(f"{path}/terms")
        spark = self.model.sparkSession
        spark.createDataFrame([(json.dumps({"log_prior": self.log_prior, "default": self.default}),)], "v string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/priors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextNaiveBayes:
        meta = json.loads(spark.read.text(f"{path}/priors").first()[0])
        return cls(spark.read.parquet(f"{path}/terms"), tuple(meta["log_prior"]), tuple(meta["default"]))

    def score(self, docs: DataFrame) -> DataFrame:
        """score_0, score_1 and predicted (1 when score_1 > score_0) for every document."""
        rows = text.token_rows(docs, "article_id", word_tokens(F.col("body")))
        joined = rows.join(self.model, "token")
        sums = joined.groupBy("article_id").agg(F.sum("lp0").alias("s0"), F.sum("lp1").alias("s1"))
        out = docs.select("article_id").join(sums, "article_id", "left")
        s0 = F.coalesce(F.col("s0"), F.lit(0.0)) + F.lit(self.log_prior[0])
        s1 = F.coalesce(F.col("s1"), F.lit(0.0)) + F.lit(self.log_prior[1])
        return out.select("article_id", s0.alias("score_0"), s1.alias("score_1"),
                          F.when(s1 > s0, 1).otherwise(0).alias("predicted"))


def _labelled(spark, data_dir):
    a = articles(spark, data_dir).filter(F.col("label").isNotNull())
    cut = F.lit(TRAIN_BEFORE).cast("timestamp_ntz")
    return a.filter(F.col("published_at") < cut), a.filter(F.col("published_at") >= cut)


def article_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes trained on 2015 labelled articles, applied to the 2016 ones."""
    train, test = _labelled(spark, data_dir)
    nb = TextNaiveBayes.fit(train)
    scored = nb.score(test)
    return test.select("article_id", "label").join(scored, "article_id").select(
        "article_id", "label", "score_0", "score_1", "predicted")


def article_nb_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates of the naive Bayes classifier on its test set."""
    scored = article_naive_bayes(spark, data_dir)
    return metrics.binary_metrics(scored, F.col("label"), F.col("predicted"))


def article_nb_model_reuse(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the fitted classifier, reload it in a new session and score every non-empty article."""
    train, _ = _labelled(spark, data_dir)
    path = model_path or run_dir(spark, "article_nb_model")
    TextNaiveBayes.fit(train).save(path)
    fresh = spark.newSession()
    model = TextNaiveBayes.load(fresh, path)
    docs = tables.load(fresh, data_dir, "articles").filter(F.length("body") > 0)
    return model.score(docs)


def article_stratified_split(spark: SparkSession, data_dir: str, share: float = 0.7) -> DataFrame:
    """70% of each label class to 'train' by key-hash rank, the rest to 'test'; both written as tables."""
    a = articles(spark, data_dir).filter(F.col("label").isNotNull()).select("article_id", "label")
    hashed = a.withColumn("_h", key_hash(42, F.col("article_id")))
    quota = sampling.round_half_up(F.lit(Decimal(str(share))) * F.col("_group_n"))
    out = sampling.rank_split(hashed, ["label"], "_h", "article_id", quota).select("article_id", "label", "split")
    out = out.cache()
    root = run_dir(spark, "article_split")
    for part in ("train", "test"):
        out.filter(F.col("split") == part).write.mode("overwrite").parquet(f"{root}/{part}")
    return out


# ---- MLlib text pipelines ------------------------------------------------------------------

def _ml_frame(spark, data_dir):
    """Labelled articles with word-mode tokens, a 2015/2016 split and a hash fold id."""
    a = articles(spark, data_dir).filter(F.col("label").isNotNull())
    return a.select("article_id", F.col("label").cast("double").alias("label"), "published_at",
                    word_tokens(F.col("body")).alias("tokens"),
                    F.pmod(key_hash(3, F.col("article_id")), F.lit(2)).cast("int").alias("fold"))


def _split(df):
    cut = F.lit(TRAIN_BEFORE).cast("timestamp_ntz")
    return df.filter(F.col("published_at") < cut), df.filter(F.col("published_at") >= cut)


def article_logistic_cv(spark: SparkSession, data_dir: str, hash_sizes=(100, 1000, 10000), penalties=(0.1, 0.01),
                        folds: int = 2) -> DataFrame:
    """Two-fold cross-validated ROC area of hashed-term logistic models over a 3 x 2 grid.

    Folds come from a key hash of the article id, so they do not depend on
    partitioning.  One row per grid point, the best one flagged.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    data = _ml_frame(spark, data_dir).cache()
    tf = HashingTF(inputCol="tokens", outputCol="features")
    lr = LogisticRegression(maxIter=20)
    grid = ParamGridBuilder().addGrid(tf.numFeatures, list(hash_sizes)).addGrid(lr.regParam, list(penalties)).build()
    cv = CrossValidator(estimator=Pipeline(stages=[tf, lr]), estimatorParamMaps=grid,
                        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"), numFolds=folds,
                        foldCol="fold", parallelism=2)
    model = cv.fit(data)
    best = max(range(len(grid)), key=lambda i: model.avgMetrics[i])
    rows = [(int(p[tf.numFeatures]), float(p[lr.regParam]), float(m), i == best)
            for i, (p, m) in enumerate(zip(grid, model.avgMetrics))]
    data.unpersist()
    return spark.createDataFrame(rows, "num_features int, reg_param double, mean_roc_area double, best boolean")


def article_text_stages(spark: SparkSession, data_dir: str, overrides: dict | None = None) -> DataFrame:
    """Fit tokenizer, term hashing and logistic stages with parameter overrides; score the 2016 articles."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, RegexTokenizer
    from pyspark.ml.functions import vector_to_array

    a = articles(spark, data_dir).filter(F.col("label").isNotNull()).select(
        "article_id", F.col("label").cast("double").alias("label"), "published_at", "body")
    train, test = _split(a)
    tok = RegexTokenizer(inputCol="body", outputCol="tokens", pattern="[^\\p{L}\\p{Nd}_]+", minTokenLength=3)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1000)
    lr = LogisticRegression(maxIter=10, regParam=0.001)
    params = {tf.numFeatures: 2000, lr.maxIter: 20, lr.regParam: 0.01}
    if overrides:
        params.update(overrides)
    model = Pipeline(stages=[tok, tf, lr]).fit(train, params)
    scored = model.transform(test)
    return scored.select("article_id", F.col("label").cast("int"), F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("probability_1"))


def _count_features(train, test):
    """Counts of all terms, hashed, so that no term is left out."""
    from pyspark.ml.feature import HashingTF

    tf = HashingTF(inputCol="tokens", outputCol="features")
    return tf.transform(train), tf.transform(test)


def _filled_places(train, test):
    """Column ``filled``: the counts without the places that no training article fills.

    A tree keeps a number for every article and place, filled or not, and can
    only split at filled ones.
    """
    from pyspark.ml.feature import VectorSlicer
    from pyspark.ml.stat import Summarizer

    counts = train.select(Summarizer.numNonZeros(F.col("features"))).first()[0].toArray()
    slicer = VectorSlicer(inputCol="features", outputCol="filled", indices=[int(i) for i in counts.nonzero()[0]])
    return slicer.transform(train).drop("features"), slicer.transform(test).drop("features")


def _eval(scored, name):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    col = "rawPrediction"
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    roc = BinaryClassificationEvaluator(rawPredictionCol=col, metricName="areaUnderROC").evaluate(scored)
    pr = BinaryClassificationEvaluator(rawPredictionCol=col, metricName="areaUnderPR").evaluate(scored)
    return (name, float(acc), float(roc), float(pr))


def article_linear_svm(spark: SparkSession, data_dir: str, max_iter: int = 50) -> DataFrame:
    """Hinge-loss linear classifier on term counts, trained on 2015 and evaluated on 2016 articles."""
    from pyspark.ml.classification import LinearSVC

    train, test = _split(_ml_frame(spark, data_dir))
    tr, te = _count_features(train, test)
    model = LinearSVC(maxIter=max_iter, regParam=0.01).fit(tr)
    return spark.createDataFrame([_eval(model.transform(te), "linear_svm")],
                                 "model string, accuracy double, roc_area double, pr_area double")


def article_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, ROC area and PR area of logistic, linear SVM, naive Bayes and tree models on the same features."""
    from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, NaiveBayes

    train, test = _split(_ml_frame(spark, data_dir))
    tr, te = _count_features(train, test)
    tr, te = tr.cache(), te.cache()
    models = [("logistic", LogisticRegression(maxIter=50, regParam=0.01)), ("linear_svm", LinearSVC(maxIter=50, regParam=0.01)),
              ("naive_bayes", NaiveBayes(smoothing=1.0))]
    rows = [_eval(m.fit(tr).transform(te), name) for name, m in models]
    filled, held = _filled_places(tr, te)
    parts = tr.count() * len(filled.first()["filled"]) // TREE_CELLS_PER_TASK
    filled = filled.repartition(parts) if parts > filled.rdd.getNumPartitions() else filled
    rows.append(_eval(DecisionTreeClassifier(featuresCol="filled", maxDepth=10, seed=42).fit(filled).transform(held), "decision_tree"))
    tr.unpersist()
    te.unpersist()
    return spark.createDataFrame(rows, "model string, accuracy double, roc_area double, pr_area double")


def article_word2vec(spark: SparkSession, data_dir: str, size: int = 3, min_count: int = 0) -> DataFrame:
    """Word vectors of the given size; each article is the mean of its word vectors.

    Every partition of the input trains in a task of its own; the vectors of
    all tasks are averaged after each of at most ten rounds.
    """
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array

    a = articles(spark, data_dir).select("article_id", word_tokens(F.col("body")).alias("tokens"))
    parts = a.rdd.getNumPartitions()
    model = Word2Vec(vectorSize=size, minCount=min_count, inputCol="tokens", outputCol="vec", seed=42,
                     numPartitions=parts, maxIter=min(parts, 10)).fit(a)
    out = model.transform(a).select("article_id", vector_to_array("vec").alias("v"))
    return out.select("article_id", *[F.col("v")[i].alias(f"v{i}") for i in range(size)])


def article_lda_topics(spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 10, top_terms: int = 10) -> DataFrame:
    """LDA topics: top terms per topic, topic mix per article, and likelihood and perplexity bounds.

    One long table: section 'topic_term' (topic, rank, term, weight),
    'article_topic' (article id in ``term``, topic, weight) and 'bound'.
    """
    from pyspark.ml.clustering import LDA
    from pyspark.ml.feature import CountVectorizer
    from pyspark.ml.functions import vector_to_array

    a = _spread(articles(spark, data_dir)).select("article_id", word_tokens(F.col("body")).alias("tokens"))
    terms = a.select(F.explode("tokens").alias("t")).distinct().count()
    cv = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=max(1, terms), minDF=1).fit(a)
    data = cv.transform(a).cache()
    model = LDA(k=k, maxIter=max_iter, seed=42, optimizer="online", subsamplingRate=1.0).fit(data)
    vocab = cv.vocabulary
    topics = model.describeTopics(top_terms).collect()
    rows = [("topic_term", int(t["topic"]), r + 1, vocab[i], float(w))
            for t in topics for r, (i, w) in enumerate(zip(t["termIndices"], t["termWeights"]))]
    # The perplexity bound is the likelihood bound for each token: one pass over the articles gives both.
    likelihood = float(model.logLikelihood(data))
    n_tokens = a.agg(F.sum(F.size("tokens"))).first()[0]
    rows += [("bound", None, None, "log_likelihood", likelihood), ("bound", None, None, "log_perplexity", -likelihood / n_tokens)]
    head = spark.createDataFrame(rows, "section string, topic int, rank int, term string, weight double")
    # Articles without terms have no topic mix (LDA returns zeros): their weights are null.
    mixes = model.transform(data).select("article_id", vector_to_array("topicDistribution").alias("d"))
    known = F.aggregate("d", F.lit(0.0), lambda acc, x: acc + x) > 0
    mix = mixes.select("article_id", known.alias("known"), F.posexplode("d").alias("topic", "w")).withColumn("w", F.when(F.col("known"), F.col("w")))
    mix = mix.select(F.lit("article_topic").alias("section"), F.col("topic").cast("int"), F.lit(None).cast("int").alias("rank"),
                     F.col("article_id").cast("string").alias("term"), F.col("w").alias("weight"))
    return head.unionByName(mix)


def article_sparse_scores(spark: SparkSession, data_dir: str, drop_top: int = 30) -> DataFrame:
    """2016 articles classified by saved term weights: the sum of weight times relative frequency above 0 is class 1.

    A term's weight is its mean relative frequency over the 2015 articles of
    class 1 less that over class 0; the ``drop_top`` commonest have none.
    """
    train, test = _labelled(spark, data_dir)
    shares = lambda df: text.relative_frequencies(text.token_rows(df, "article_id", word_tokens(F.col("body"))), "article_id", "token")
    sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    signed = F.when(F.col("label") == 1, F.col("relative") / F.lit(sizes.get(1))).otherwise(-F.col("relative") / F.lit(sizes.get(0)))
    terms = shares(train).join(train.select("article_id", "label"), "article_id").groupBy("token").agg(
        F.sum("count").alias("n"), F.sum(signed).alias("weight"))
    terms = snapshot(terms, run_dir(spark, "article_terms"))
    top = terms.orderBy(F.desc("n"), "token").limit(drop_top)
    weights = snapshot(terms.join(top, "token", "left_anti").select("token", "weight"), run_dir(spark, "article_weights"))
    scored = text.sparse_classify(shares(test), weights, "article_id", "token", "relative")
    return test.select("article_id", "label").join(scored, "article_id", "left").select(
        "article_id", "label", F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("predicted", F.lit(0)).alias("predicted"))
