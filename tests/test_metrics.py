"""Drift, AUC and split operators against hand computations (made-up inputs)."""

import datetime as dt
import itertools
import math
import random

from pyspark.sql import functions as F

from riskloom.operators import drift, evaluate, models, split


def _labels(spark, zeros, ones):
    return spark.createDataFrame([(0,)] * zeros + [(1,)] * ones, "label int")


def test_label_psi_goldens(spark):
    cases = [((3532, 1374), (343, 155), 0.004671748507219763),
             ((3544, 1395), (371, 142), 0.00015807171137458158)]
    for (b0, b1), (c0, c1), want in cases:
        r = drift.psi_by_column(_labels(spark, b0, b1), _labels(spark, c0, c1), ["label"], 0.1).first()
        assert math.isclose(r["psi"], want, rel_tol=1e-12)
        assert r["base_rows"] == b0 + b1 and not r["drifted"]


def test_psi_of_frame_against_itself_is_zero(spark):
    df = spark.range(500).select((F.col("id") * 1.37 % 97).alias("x"))
    r = drift.psi_by_column(df, df, ["x"], 0.3).first()
    assert r["method"] == "binned" and abs(r["psi"]) < 1e-12
    assert r["buckets"] == math.ceil(math.log2(1000)) + 1


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def test_exact_auc_matches_brute_force_with_ties(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b"]), round(rnd.random(), 2), int(rnd.random() < 0.3)) for _ in range(600)]
    df = spark.createDataFrame(rows, "g string, score double, label int").repartition(5)
    got = {r["g"]: r for r in evaluate.auc(df, ["g"]).collect()}
    for g in ("a", "b"):
        want = _brute_auc([(s, y) for gg, s, y in rows if gg == g])
        assert math.isclose(got[g]["auc"], want, rel_tol=1e-12)
        approx = evaluate.approximate_auc(df.filter(F.col("g") == g), ["g"]).first()["auc"]
        assert abs(approx - want) < 0.005


def test_auc_null_for_single_class(spark):
    df = spark.createDataFrame([("a", 0.1, 0), ("a", 0.2, 0)], "g string, score double, label int")
    assert evaluate.auc(df, ["g"]).first()["auc"] is None


def test_split_calendar():
    cal = split.split_calendar("2024-07-01")
    assert (cal.train_start, cal.train_end) == (dt.date(2023, 5, 1), dt.date(2024, 2, 1))
    assert (cal.test_start, cal.test_end) == (dt.date(2024, 3, 1), dt.date(2024, 4, 1))
    assert (cal.oot_start, cal.oot_end) == (dt.date(2024, 5, 1), dt.date(2024, 6, 1))


def test_stratified_split_counts_and_determinism(spark):
    rows = [(f"C{i}", dt.date(2023, 1 + i % 12, 1), int(i % 7 == 0)) for i in range(1000)]
    df = spark.createDataFrame(rows, "Customer_ID string, snapshot_date date, label int")
    a = split.stratified_split(df, "label", 0.2, 88)
    b = split.stratified_split(df.repartition(7).orderBy(F.rand(3)), "label", 0.2, 88)
    ta = {(r[0], r[1]) for r in a.filter(F.col("split") == "test").select("Customer_ID", "snapshot_date").collect()}
    tb = {(r[0], r[1]) for r in b.filter(F.col("split") == "test").select("Customer_ID", "snapshot_date").collect()}
    assert ta == tb
    for lab, n in ((1, sum(1 for r in rows if r[2] == 1)), (0, sum(1 for r in rows if r[2] == 0))):
        k = a.filter((F.col("label") == lab) & (F.col("split") == "test")).count()
        assert k in (math.floor(0.2 * n), math.ceil(0.2 * n))


def test_stratified_folds_balance(spark):
    rows = [(f"C{i}", dt.date(2023, 1, 1), int(i % 3 == 0)) for i in range(301)]
    df = spark.createDataFrame(rows, "Customer_ID string, snapshot_date date, label int")
    f = models.stratified_folds(df, 3, 88).groupBy("fold", "label").count().collect()
    by = {}
    for r in f:
        by.setdefault(r["label"], []).append(r["count"])
    for counts in by.values():
        assert max(counts) - min(counts) <= 1


def test_grid_and_draws():
    g = models.grid(models.FOREST_GRID)
    assert len(g) == 32
    d = models.draw_candidates(models.FOREST_GRID, 2, 42)
    assert len(d) == 2 and d[0] != d[1] and all(c in g for c in d)
    assert d == models.draw_candidates(models.FOREST_GRID, 2, 42)
    assert list(itertools.islice(iter(g), 1))[0]["trees"] == 100


def test_side_profiles_duplicates_and_constants(spark):
    from riskloom.operators import checks
    # made-up frame: b repeats a (NULLs equal), d repeats c, e differs; the last row repeats the first
    rows = [("x", 1.0, 1.0, 0.0, 0.0, 1.0), ("x", 2.0, 2.0, 0.0, 0.0, 2.0), ("x", None, None, 0.0, 0.0, 3.0),
            ("x", 1.0, 1.0, 0.0, 0.0, 1.0), ("y", 5.0, 6.0, 1.0, 1.0, 5.0)]
    df = spark.createDataFrame(rows, "_side string, a double, b double, c double, d double, e double")
    prof = checks.profile_sides(df, ["a", "b", "c", "d", "e"], ["x", "y", "z"])
    x = prof["x"]
    assert x["rows"] == 4 and x["dup_rows"] == 1 and x["dup_cols"] == 2
    assert x["distinct"] == [2, 2, 1, 1, 3] and x["missing"] == [1, 1, 0, 0, 0]
    assert x["top_rows"][0] == 2 and x["rows_missing"] == 1 and x["cells"] == 2
    assert prof["y"]["dup_cols"] == 2 and prof["y"]["dup_rows"] == 0
    assert prof["z"]["rows"] == 0 and prof["z"]["dup_cols"] == 0
