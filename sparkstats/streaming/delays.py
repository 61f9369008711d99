"""A delay regression that learns from a stream of monthly flight files.

Least squares needs only X'X and X'y, so what was learned from a month is a
few sums.  They are written to the sink beside the month's errors, keyed by
batch id: a restarted run reads them back, and a batch replayed after a
failure replaces its own rows and learns from the batches before it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.streaming.lines import _run

TERMS = ["intercept", "depdelay", "taxiout", "distance"]
FLIGHT_SCHEMA = "year int, month int, depdelay double, taxiout double, distance double, arrdelay double"
SUMS = [f"{a}_{b}" for i, a in enumerate(TERMS) for b in [*TERMS[i:], "arrdelay"]]


def _month_sums(rows: DataFrame) -> DataFrame:
    """X'X and X'y of every month, one column per product."""
    pairs = [(a, b) for i, a in enumerate(TERMS) for b in [*TERMS[i:], "arrdelay"]]
    return rows.groupBy("year", "month").agg(*[F.sum(F.col(a) * F.col(b)).alias(name) for name, (a, b) in zip(SUMS, pairs)])


def _fit(sums: np.ndarray) -> list[float] | None:
    """Least-squares weights from the products of SUMS; None where they do not fix one fit."""
    p, at = len(TERMS), 0
    xtx, xty = np.zeros((p, p)), np.zeros(p)
    for i in range(p):
        xtx[i, i:] = xtx[i:, i] = sums[at:at + p - i]
        xty[i] = sums[at + p - i]
        at += p - i + 1
    scale = np.sqrt(np.diag(xtx))
    if not scale.all() or np.linalg.matrix_rank(xtx / np.outer(scale, scale), tol=1e-12, hermitian=True) < p:
        return None
    return (np.linalg.solve(xtx / np.outer(scale, scale), xty / scale) / scale).tolist()


def run_delay_learning(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_trigger: int = 12) -> None:
    """Predict every month by the fit of all months before it, then learn from it.

    ``source`` receives one JSON-lines file per month, in time order.  A batch
    may hold several months: each is still predicted by the earlier ones only.
    """
    def learn(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.na.drop().withColumn("intercept", F.lit(1.0)).persist()
        months = sorted(_month_sums(rows).collect(), key=lambda r: (r["year"], r["month"]))
        learned = np.zeros(len(SUMS))
        if batch_id > 0:
            earlier = session.read.schema(", ".join(f"{s} double" for s in SUMS) + ", batch_id int").parquet(sink)
            past = earlier.where(F.col("batch_id") < batch_id).agg(*[F.sum(s) for s in SUMS]).first()
            learned += [v or 0.0 for v in past]
        table = []
        for month in months:
            own = [month[s] for s in SUMS]
            table.append((month["year"], month["month"], _fit(learned), *own))
            learned += own
        fits = session.createDataFrame(table, "year int, month int, weights array<double>, " + ", ".join(f"{s} double" for s in SUMS))
        guess = sum((F.get("weights", F.lit(i)) * F.col(f"rows.{t}") for i, t in enumerate(TERMS)), F.lit(0.0))
        error = F.col("rows.arrdelay") - guess
        joined = rows.alias("rows").join(F.broadcast(fits), ["year", "month"])
        out = joined.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"),
                                                  *[F.first(s).alias(s) for s in SUMS])
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        rows.unpersist()

    stream = spark.readStream.schema(FLIGHT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).json(source)
    _run(stream.writeStream.foreachBatch(learn), checkpoint)


def read_month_errors(spark: SparkSession, sink: str) -> DataFrame:
    """Rows, mean squared and mean absolute error of every month learned so far."""
    return spark.read.parquet(sink).select("year", "month", "n", "mse", "mae")
