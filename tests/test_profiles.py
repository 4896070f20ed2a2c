"""Collinearity, triage and sketches against known matrices, their parts and exact counts."""

import itertools

import pytest
from pyspark.sql import functions as F

from riskloom.operators import correlation, drift
from riskloom.plans import profiling
from riskloom.plans.gold import Tables
from riskloom.sources.tables import read_table


def test_inflation_of_known_columns(spark):
    """``a`` and ``b`` correlate at 0.6, ``c`` with neither; ``d`` repeats ``c`` and ``e`` never varies."""
    rows = [(x, 0.6 * x + 0.8 * y, z, w) for x, y, z, w in itertools.product((-1.0, 1.0), repeat=4)]
    df = spark.createDataFrame([(a, b, c, d, 5.0) for a, b, c, d in rows], "a double, b double, c double, d double, e double")
    found = {r.column: r for r in correlation.vif(df, ["a", "b", "c", "e"]).collect()}
    assert found.keys() == {"a", "b", "c"}
    assert found["a"].vif == pytest.approx(1 / 0.64) and found["b"].vif == pytest.approx(1 / 0.64)
    assert found["c"].vif == pytest.approx(1.0) and not found["c"].high
    same = {r.column: r for r in correlation.vif(df.withColumn("d", 2 * F.col("c") + 1), ["a", "c", "d"]).collect()}
    assert same["c"].vif == same["d"].vif == float("inf") and same["c"].high


def test_groups_join_columns_over_chains(spark):
    pairs = spark.createDataFrame([("c", "d"), ("x", "y"), ("b", "c")], "col_a string, col_b string")
    found = {r.column: tuple(r)[1:] for r in correlation.feature_groups(pairs).collect()}
    assert found == {"b": ("b", 3, 1), "c": ("b", 3, 2), "d": ("b", 3, 1), "x": ("x", 2, 1), "y": ("x", 2, 1)}


def test_summary_counts_its_parts(spark, sf001):
    summary = profiling.collinearity_summary(spark, sf001).first()
    pairs = profiling.correlated_pairs(spark, sf001).collect()
    assert summary.pairs_flagged == len(pairs) and all(p.col_a < p.col_b and abs(p.r) >= 0.8 for p in pairs)
    high = profiling.vif(spark, sf001).where("high").orderBy(F.desc("vif"), "column").collect()
    assert summary.candidates == [r.column for r in high] and summary.high_vif == len(high)
    grouped = {r.column for r in profiling.correlated_feature_groups(spark, sf001).collect()}
    assert grouped == {c for p in pairs for c in (p.col_a, p.col_b)} and summary.features_flagged == len(grouped)


def test_triage_follows_the_outlier_profiles(spark, sf001):
    found = {r.column: r for r in profiling.outlier_triage(spark, sf001).collect()}
    assert len(found) == 38
    for r in profiling.outliers_iqr(spark, sf001).collect():
        action = "treat" if r.share > 0.05 else "investigate" if r.share > 0.01 else "fine"
        assert found[r.column].action == action and found[r.column].pct == pytest.approx(100 * r.share)
    odd = {r.column for r in profiling.rare_values(spark, sf001).collect()}
    odd |= {r.column for r in profiling.outliers_mad(spark, sf001).where("outliers > 0").collect()}
    odd |= {r.column for r in profiling.rule_violations(spark, sf001).where("violations > 0").collect()}
    assert all((r.action == "review") == (c in odd) for c, r in found.items() if r.kind == "discrete")


def test_sketches_stay_within_their_error(spark, sf001):
    table = Tables(spark, sf001).training.toPandas()
    for r in profiling.approx_feature_quantiles(spark, sf001).collect():
        values = table[r.column].dropna().astype(float)
        assert r.n == len(values) and (values == r.value).any()
        assert (values < r.value).sum() <= (r.quantile + 0.01) * r.n and (values <= r.value).sum() >= (r.quantile - 0.01) * r.n
    clicks = read_table(spark, sf001, "clickstream").select("snapshot_date", "Customer_ID").toPandas()
    for r in profiling.approx_customers_by_month(spark, sf001).collect():
        month = clicks if r.snapshot_date is None else clicks[clicks.snapshot_date == r.snapshot_date]
        assert r.rows == len(month) and abs(r.customers - month.Customer_ID.nunique()) <= 0.05 * month.Customer_ID.nunique()


def test_many_new_categories_are_numbered_in_value_order(spark):
    frame = lambda values: spark.createDataFrame([(float(v),) for v in values], "x double").repartition(6)
    found = drift.distribution(frame([1, 1, 2]), frame([*range(500), 1e300]), "x").collect()
    current = [r for r in found if r.side == drift.CUR]
    assert [(r.bucket, r.lower, r.rows) for r in current] == [(i + 1, float(v), 1) for i, v in enumerate([*range(500), 1e300])]
    assert sum(r.rows for r in found if r.side == drift.BASE) == 3 and sum(r.share for r in current) == pytest.approx(1)
