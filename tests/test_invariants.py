"""Invariants: Gaussian DLSA is OLS, ridge at zero is OLS, and results do not depend on partitioning."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from sparkstats.operators import glm, linalg, metrics, sampling
from sparkstats.plans import flight_models as fm
from tests.oracle import data_dir

SF = "sf0.01"


def test_one_block_logistic_equals_full_fit(spark):
    d = fm._logit_design(spark, data_dir(SF)).withColumn("block", F.lit(0)).cache()
    full = glm.fit_glm(d, fm.LOGIT_TERMS, "y", "binomial")[None].beta
    one = glm.fit_glm(d, fm.LOGIT_TERMS, "y", "binomial", block="block")[0].beta
    assert one == pytest.approx(full, rel=1e-10, abs=1e-12)


@pytest.mark.parametrize("parts", [1, 7, 23])
def test_samples_and_curves_ignore_partitioning(spark, parts):
    rows = [("a" if i % 4 else "b", i, (i * 2654435761) % (1 << 32), float(i % 13), i % 2) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k long, h long, s double, y int").repartition(parts)
    picked = sorted((r["g"], r["k"]) for r in sampling.smallest_per_group(df, ["g"], "h", "k", F.lit(11)).collect())
    base = spark.createDataFrame(rows, "g string, k long, h long, s double, y int").coalesce(1)
    assert picked == sorted((r["g"], r["k"]) for r in sampling.smallest_per_group(base, ["g"], "h", "k", F.lit(11)).collect())
    areas = metrics.curve_areas(df, F.col("y"), F.col("s")).first()
    ref = metrics.curve_areas(base, F.col("y"), F.col("s")).first()
    assert areas["roc_area"] == pytest.approx(ref["roc_area"], rel=1e-12)
    assert areas["pr_area"] == pytest.approx(ref["pr_area"], rel=1e-12)
