"""Generic operators on small rows built here, including nulls, repeats and ties."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkstats.operators import  linalg, metrics, plotdata, relational, sampling, stats, udfs
from sparkstats.operators.prefix import prefix_sums
from sparkstats.sources import html


def test_top_k_salted_equals_plain(spark):
    rows = [(g, i, float((i * 37) % 11)) for g in ("hot", "cold") for i in range(200 if g == "hot" else 5)]
    df = spark.createDataFrame(rows, "g string, i int, v double")
    order = [F.col("v").desc(), F.col("i").asc()]
    salted = {(r["g"], r["rank"]): r["i"] for r in relational.top_k_per_group(df, ["g"], order, 3).collect()}
    plain = {(r["g"], r["rank"]): r["i"] for r in relational.top_k_per_group(df, ["g"], order, 3, salt_buckets=1).collect()}
    assert salted == plain and len(salted) == 6


def test_first_per_key_breaks_ties(spark):
    df = spark.createDataFrame([("a", 2, "y"), ("a", 1, "z"), ("a", 1, "b"), ("b", 5, None)], "k string, t int, u string")
    got = {r["k"]: (r["t"], r["u"]) for r in relational.first_per_key(df, ["k"], ["t", "u"], []).collect()}
    assert got == {"a": (1, "b"), "b": (5, None)}


def test_prefix_sums_match_cumsum(spark):
    vals = np.arange(500)
    df = spark.createDataFrame([(float(v), int(v % 7)) for v in vals], "s double, c long")
    got = {r["s"]: r["c_cum"] for r in prefix_sums(df, "s", ["c"], ranges=5).collect()}
    exp = np.cumsum(vals % 7)
    assert all(got[float(v)] == exp[i] for i, v in enumerate(vals))
    down = {r["s"]: r["c_cum"] for r in prefix_sums(df, "s", ["c"], descending=True, ranges=4).collect()}
    assert down[0.0] == exp[-1]


def test_smallest_per_group_is_exact(spark):
    rows = [("a" if i % 3 else "b", i, (i * 2654435761) % (1 << 32)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k long, h long")
    got = sampling.smallest_per_group(df, ["g"], "h", "k", F.lit(17)).collect()
    for g in ("a", "b"):
        exp = sorted((h, k) for gg, k, h in rows if gg == g)[:17]
        assert sorted((r["h"], r["k"]) for r in got if r["g"] == g) == exp


def test_metrics_known_answers(spark):
    # Counts from a published confusion table: TP 295, FP 15, FN 5, TN 285.
    rows = [(1, 1)] * 295 + [(0, 1)] * 15 + [(1, 0)] * 5 + [(0, 0)] * 285
    df = spark.createDataFrame(rows, "a int, p int")
    m = metrics.binary_metrics(df, F.col("a"), F.col("p")).first()
    assert (round(m["accuracy"], 4), round(m["precision"], 4), round(m["recall"], 4), round(m["f1"], 4)) == (0.9667, 0.9516, 0.9833, 0.9672)
    conf = spark.createDataFrame([("0", "0", 8994), ("0", "1", 717), ("1", "0", 4665), ("1", "1", 8168)], "actual string, predicted string, n long")
    mc = metrics.multiclass_metrics(conf).first()
    assert mc["accuracy"] == pytest.approx(0.761267, abs=1e-6)
    assert mc["kappa"] == pytest.approx(0.536, abs=1e-3)
    assert mc["weighted_precision"] == pytest.approx(0.8069, abs=1e-4)


def test_curve_areas_brute_force(spark):
    rng = np.random.default_rng(3)
    s = rng.integers(0, 20, 300).astype(float)
    y = (rng.random(300) < s / 25).astype(int)
    df = spark.createDataFrame(list(zip(y.tolist(), s.tolist())), "y int, s double")
    got = metrics.curve_areas(df, F.col("y"), F.col("s")).first()
    pos, neg = s[y == 1], s[y == 0]
    roc = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    pts, area, prev = [], 0.0, None
    for t in sorted(set(s), reverse=True):
        tp, fp = ((s >= t) & (y == 1)).sum(), ((s >= t) & (y == 0)).sum()
        r, p = tp / len(pos), tp / (tp + fp)
        r0, p0 = (0.0, p) if prev is None else prev
        area += (r - r0) * (p + p0) / 2
        prev = (r, p)
    assert got["roc_area"] == pytest.approx(roc, rel=1e-12)
    assert got["pr_area"] == pytest.approx(area, rel=1e-12)


def test_group_max_and_describe(spark):
    # Readings by year: 1950 gives 0, 22, -11; 1949 gives 111, 78.
    df = spark.createDataFrame([(1950, 0), (1950, 22), (1950, -11), (1949, 111), (1949, 78)], "year int, t int")
    assert {r[0]: r[1] for r in df.groupBy("year").max("t").collect()} == {1950: 22, 1949: 111}
    d = {r["column"]: r for r in stats.describe(df.withColumn("e", F.lit(None).cast("double")), ["t", "e"]).collect()}
    assert d["t"]["median"] == 22.0 and d["t"]["count"] == 5
    assert d["e"]["count"] == 0 and d["e"]["mean"] is None


def test_spearman_ties_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, 1.0), (2.0, 7.0, 1.0), (3.0, 9.0, 1.0)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["correlation"] for r in stats.spearman_matrix(df, ["a", "b", "c"]).collect()}
    ra, rb = np.array([1, 2.5, 2.5, 4]), np.array([1.5, 1.5, 3, 4])
    assert got[("a", "b")] == pytest.approx(np.corrcoef(ra, rb)[0, 1])
    assert got[("a", "c")] is None


def test_vector_summary_and_gram_known(spark):
    # Gram of the rows (1,20,3), (40,5,6), (7,8,90), (10,110,12), (13,14,150).
    df = spark.createDataFrame([(1.0, 20.0, 3.0), (40.0, 5.0, 6.0), (7.0, 8.0, 90.0), (10.0, 110.0, 12.0), (13.0, 14.0, 150.0)],
                               "a double, b double, c double")
    xtx, _, _, n = linalg.gram(df, ["a", "b", "c"], y=None)
    assert xtx.tolist() == [[1919, 1558, 2943], [1558, 12785, 4230], [2943, 4230, 30789]] and n == 5
    vs = {r["column"]: r for r in stats.vector_summary(df, ["a"]).collect()}
    assert vs["a"]["mean"] == pytest.approx(14.2) and vs["a"]["num_nonzeros"] == 5


def test_matrix_conversions_round_trip(spark):
    m = np.array([[1.0, 0.0, 2.0], [0.0, 0.0, 3.0]])
    rows = spark.createDataFrame([(i, m[i].tolist()) for i in range(2)], "i long, v array<double>")
    e = linalg.rows_to_entries(rows)
    assert linalg.matrix_shape(e) == (2, 3, 3)
    back = {r["i"]: r["v"] for r in linalg.entries_to_rows(e, 3).collect()}
    assert back == {0: [1.0, 0.0, 2.0], 1: [0.0, 0.0, 3.0]}
    prod = {(r["i"], r["j"]): r["v"] for r in linalg.matrix_multiply(e, linalg.matrix_transpose(e)).collect()}
    mmt = m @ m.T
    assert all(prod[(i, j)] == mmt[i, j] for i in range(2) for j in range(2))
    s = {(r["i"], r["j"]): r["v"] for r in linalg.matrix_add(e, e).collect()}
    assert s[(1, 2)] == 6.0
    blocks = linalg.entries_to_blocks(e, 1, 2).collect()
    assert sum(len(b["entries"]) for b in blocks) == 3


def test_matrix_product_in_groups(spark, monkeypatch):
    rng = np.random.default_rng(3)
    m = rng.integers(1, 9, (7, 30)) * (rng.random((7, 30)) < 0.4)
    cells = [(f"r{i}", f"d{k}", float(m[i, k])) for i, k in zip(*m.nonzero())]
    e = spark.createDataFrame([*cells, ("x", None, 1.0), ("y", "only", None)], "i string, k string, v double")
    want = {(f"r{i}", f"r{j}"): (float(m[i] @ m[j]), int(((m[i] > 0) & (m[j] > 0)).sum())) for i in range(7) for j in range(7)}
    want = {pair: found for pair, found in want.items() if found[1]} | {("y", "y"): (None, 1)}
    for rows, entries in ((1_000, 2_000_000), (3, 10)):
        monkeypatch.setattr(linalg, "BLOCK_ROWS", rows)
        monkeypatch.setattr(linalg, "BLOCK_ENTRIES", entries)
        out = linalg.entries_product(e, e.withColumnRenamed("i", "j"))
        assert {(r["i"], r["j"]): (r["value"], r["n"]) for r in out.collect()} == want
        assert "Join" not in out._jdf.queryExecution().executedPlan().toString()  # no row for a single product


def test_matrix_product_keeps_infinite_values_apart(spark):
    e = spark.createDataFrame([("a", 1, float("inf")), ("a", 2, 1.0), ("b", 2, 3.0), ("c", 1, 2.0)], "i string, k int, v double")
    got = {(r["i"], r["j"]): r["value"] for r in linalg.entries_product(e, e.withColumnRenamed("i", "j")).collect()}
    inf = float("inf")
    assert got == {("a", "a"): inf, ("a", "b"): 3.0, ("b", "a"): 3.0, ("a", "c"): inf, ("c", "a"): inf, ("b", "b"): 9.0, ("c", "c"): 4.0}


def test_term_counts_are_made_from_bounded_parts_of_the_text(spark, tmp_path, monkeypatch):
    from sparkstats.plans import articles

    monkeypatch.setattr(articles, "TEXT_PER_TASK", 100)
    spark.range(40).selectExpr("id AS article_id", "'alpha beta alpha' AS body").coalesce(1).write.parquet(f"{tmp_path}/articles.parquet")
    assert articles._word_rows(spark, str(tmp_path)).rdd.getNumPartitions() == 7
    monkeypatch.setattr(articles, "article_vocabulary", lambda *_: spark.createDataFrame([("alpha", 80, 40)], "token string, n long, n_docs long"))
    got = articles.article_term_frequencies(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [(k, "alpha", 2, 1.0) for k in range(40)]


def test_udf_surfaces(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "g string, v double")
    doubled = udfs.map_column(df, "v", lambda s: s * 2, "double", "v2")
    assert sorted(r["v2"] for r in doubled.collect()) == [2.0, 6.0, 10.0]
    mean = lambda key, pieces: pd.DataFrame({"g": [key[0]], "m": [pd.concat(pieces).v.mean()]})
    means = udfs.grouped_apply(df, ["g"], mean, "g string, m double")
    assert {r["g"]: r["m"] for r in means.collect()} == {"a": 2.0, "b": 5.0}
    piped = udfs.script_transform(df, ["g", "v"], "cat", "g string, v string")
    assert piped.count() == 3


def test_large_groups_come_in_pieces(spark):
    df = spark.range(25_000).selectExpr("id % 2 as g", "id as v").coalesce(2)
    sizes = lambda key, pieces: pd.DataFrame({"g": [key[0]], "sizes": [[len(p) for p in pieces]]})
    rows = udfs.grouped_apply(df, ["g"], sizes, "g long, sizes array<long>").collect()
    assert [sum(r["sizes"]) for r in rows] == [12_500, 12_500] and all(len(r["sizes"]) > 1 for r in rows)


@pytest.mark.parametrize("most_rows", [1, 1000])
def test_mapped_rows_are_merged_before_the_shuffle(spark, most_rows):
    words = spark.createDataFrame([("x y x",)] * 40 + [("y z",), ("",)], "line string").repartition(3)
    sent = spark.sparkContext.accumulator(0)

    def merge(rows):
        sent.add(len(rows))
        return rows.groupby("w", as_index=False).n.sum()

    split = lambda batch: pd.DataFrame({"w": [w for line in batch.line for w in line.split()]}, dtype=object).assign(n=1)
    out = udfs.map_group_reduce(words, split, ["w"], merge, "w string, n long", most_rows)
    assert {r["w"]: r["n"] for r in out.collect()} == {"x": 80, "y": 41, "z": 1}
    assert sent.value <= 122 + 3 * 3  # every mapped word once, then one row a task and word


def test_plot_tables(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 4.0)], "k string, v double")
    shares = {r["k"]: r["share"] for r in plotdata.category_shares(df, "k", "v").collect()}
    assert shares == {"a": 0.5, "b": 0.5}
    h = {r["bin"]: r["n"] for r in plotdata.histogram(df, ["v"], 3).collect()}
    assert h == {1: 1, 3: 2}
    wide = plotdata.pivot_grid(df, "k", "k", "v", ["a", "b"]).collect()
    assert len(wide) == 2


def test_html_records(spark):
    # Made-up stored pages.
    pages = spark.createDataFrame([(1, "<html><a href='x.html'>x</a><item><title>T1</title><link>u1</link></item>"
                                      "<item><title> T2 </title></item><A HREF=\"y\">y</A></html>"), (2, "")], "page_id long, html string")
    links = [r["href"] for r in html.extract_links(pages).orderBy("position").collect()]
    assert links == ["x.html", "y"]
    recs = html.extract_records(pages, "item", ["title", "link"]).orderBy("position").collect()
    assert [(r["title"], r["link"]) for r in recs] == [("T1", "u1"), ("T2", None)]


def test_weighted_summary_known_answer(spark):
    # (1, 1, 1) at weight 1 and (1, 2, 3) at weight 0: the weighted mean is (1, 1, 1).
    df = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0), (1.0, 2.0, 3.0, 0.0)], "a double, b double, c double, w double")
    got = {r["column"]: r["mean"] for r in stats.weighted_moments(df.union(df.filter("w > 0")), ["a", "b", "c"], "w").collect()}
    assert got == {"a": 1.0, "b": 1.0, "c": 1.0}
    plain = {r["column"]: r["mean"] for r in stats.vector_summary(df, ["a", "b", "c"]).collect()}
    assert plain == {"a": 1.0, "b": 1.5, "c": 2.0}
