"""Classifier and regression evaluation from counts and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstats.operators.prefix import prefix_sums


def binary_metrics(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    """tp, fp, fn, tn, accuracy, error rate, precision, recall and F1; zero denominators give null."""
    a, p = actual.cast("int"), predicted.cast("int")
    counts = df.agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"), F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"), F.count_if((a == 0) & (p == 0)).alias("tn"))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    precision = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    accuracy = F.try_divide((F.col("tp") + F.col("tn")).cast("double"), n)
    return counts.select(
        "tp", "fp", "fn", "tn", accuracy.alias("accuracy"), (F.lit(1.0) - accuracy).alias("error_rate"),
        precision.alias("precision"), recall.alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"))


def confusion_matrix(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    """Row count per (actual, predicted) pair that occurs."""
    return df.groupBy(actual.alias("actual"), predicted.alias("predicted")).agg(F.count(F.lit(1)).alias("n"))


def multiclass_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy, kappa, mean recall and actual-share weighted precision, recall and F1.

    Works on the (small) confusion table; classes are those that occur as actual.
    """
    total = confusion.agg(F.sum("n").alias("total"),
                          F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("correct"))
    by_actual = confusion.groupBy(F.col("actual").alias("c")).agg(F.sum("n").alias("n_actual"))
    by_pred = confusion.groupBy(F.col("predicted").alias("c")).agg(F.sum("n").alias("n_pred"))
    diag = confusion.filter(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("c"), F.col("n").alias("n_ok"))
    per = (by_actual.join(by_pred, "c", "left").join(diag, "c", "left")
           .fillna(0, ["n_pred", "n_ok"]).crossJoin(F.broadcast(total)))
    recall = F.col("n_ok") / F.col("n_actual")
    precision = F.when(F.col("n_pred") > 0, F.col("n_ok") / F.col("n_pred")).otherwise(0.0)
    per = per.withColumn("recall", recall).withColumn("precision", precision)
    per = per.withColumn("f1", F.when((F.col("recall") + F.col("precision")) > 0,
                                      2 * F.col("recall") * F.col("precision") / (F.col("recall") + F.col("precision"))).otherwise(0.0))
    share = F.col("n_actual") / F.col("total")
    pred_share = F.col("n_pred") / F.col("total")
    out = per.agg(
        F.first(F.col("correct") / F.col("total")).alias("accuracy"),
        F.sum(share * pred_share).alias("p_e"),
        F.avg("recall").alias("mean_recall"),
        F.sum(share * F.col("precision")).alias("weighted_precision"),
        F.sum(share * F.col("recall")).alias("weighted_recall"),
        F.sum(share * F.col("f1")).alias("weighted_f1"))
    return out.select("accuracy", F.try_divide(F.col("accuracy") - F.col("p_e"), 1 - F.col("p_e")).alias("kappa"),
                      "mean_recall", "weighted_precision", "weighted_recall", "weighted_f1")


def curve_areas(df: DataFrame, label: Column, score: Column) -> DataFrame:
    """Areas under the ROC curve (ties count one half) and the precision-recall curve.

    Rows are first reduced to positive and negative counts per distinct score;
    the running totals over scores are distributed (see ``prefix_sums``).
    Each PR trapezoid needs only its own point and the point just above it,
    which is its own running total less its own counts.
    """
    per_score = df.groupBy(score.cast("double").alias("s")).agg(
        F.count_if(label.cast("int") == 1).alias("pos"), F.count_if(label.cast("int") == 0).alias("neg"))
    cum = prefix_sums(per_score, "s", ["pos", "neg"], descending=True)
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    rows = cum.crossJoin(F.broadcast(totals))
    tp, fp = F.col("pos_cum").cast("double"), F.col("neg_cum").cast("double")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    recall, recall0 = F.try_divide(tp, F.col("P")), F.try_divide(tp0, F.col("P"))
    precision = tp / (tp + fp)
    precision0 = F.when(tp0 + fp0 > 0, tp0 / (tp0 + fp0)).otherwise(precision)
    neg_below = F.col("N") - F.col("neg_cum")
    roc_term = F.col("pos") * (neg_below + 0.5 * F.col("neg"))
    pr_term = (recall - recall0) * (precision + precision0) / 2
    return rows.agg(
        F.first("P").cast("bigint").alias("n_pos"), F.first("N").cast("bigint").alias("n_neg"),
        F.try_divide(F.sum(roc_term), F.first("P").cast("double") * F.first("N")).alias("roc_area"),
        F.sum(pr_term).alias("pr_area"))


def regression_errors(df: DataFrame, y: Column, pred: Column, by: Sequence[str] = ()) -> DataFrame:
    """Row count, mean squared and absolute error and the mean of |y - pred| / (1 + pred), for each group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg((y - pred) * (y - pred)).alias("mse"), F.avg(F.abs(y - pred)).alias("mae"),
        F.avg(F.abs(y - pred) / (1 + pred)).alias("mean_relative_error"))
