"""Stores, shared tables and drift on rows that the tests build or change."""

import os

import pytest
from pyspark.sql import functions as F

from riskloom.functions import columns
from riskloom.operators import drift, models
from riskloom.plans.gold import Tables
from riskloom.sources import store


@pytest.fixture
def own_tables(spark, sf0001, tmp_path):
    """A folder whose tables a test may replace."""
    for name in ("loan_ledger", "customer_attributes", "customer_financials", "clickstream"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")

    def replace(name, df):
        df.write.parquet(str(tmp_path / "new" / name))
        os.replace(tmp_path / "new" / name, tmp_path / "ready")
        os.remove(tmp_path / f"{name}.parquet")
        os.rename(tmp_path / "ready", tmp_path / f"{name}.parquet")

    return str(tmp_path), replace


@pytest.mark.parametrize("base,cur", [([], [1.0, 2.0]), ([1.0, 2.0], []), ([None, None], [1.0]), ([1.0], [None]), ([], [])])
def test_index_without_values_on_a_side_is_null(spark, base, cur):
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "x double")
    row = drift.psi_by_column(frame(base), frame(cur), ["x"], 0.2).first()
    assert row.psi is None and row.drifted is False


def test_list_items_lose_all_white_space_around_them(spark):
    df = spark.createDataFrame([("Auto Loan,\tPayday Loan\n and\r\n Student Loan ,, ",)], "x string")
    assert df.select(columns.parse_list("x")).first()[0] == ["auto loan", "payday loan", "student loan"]


def test_one_partition_is_replaced_and_others_stay(spark, tmp_path):
    path = str(tmp_path / "store")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, kind string")
    store.write_partition(rows, path, ["kind"], run=1)
    store.write_partition(rows, path, ["kind"], run=2)
    store.write_partition(rows.where("x = 1"), path, ["kind"], run=1)
    assert sorted(map(tuple, spark.read.parquet(path).select("run", "x", "kind").collect())) == [(1, 1, "a"), (2, 1, "a"), (2, 2, "b")]


def test_the_second_session_keeps_the_published_table(spark, tmp_path):
    for name in ("first", "second"):
        spark.createDataFrame([(name,)], "x string").write.parquet(str(tmp_path / name))
        store.publish(spark, str(tmp_path / name), str(tmp_path / "target"))
    assert [r.x for r in spark.read.parquet(str(tmp_path / "target")).collect()] == ["first"]
    assert not os.path.exists(tmp_path / "second")


def test_changed_rules_get_a_new_table(spark, sf0001, monkeypatch):
    source = [os.path.join(sf0001, "load_runs.parquet")]
    build = lambda n: lambda: spark.range(n)
    assert store.materialized(spark, "rule_test", source, build(3)).count() == 3
    assert store.materialized(spark, "rule_test", source, build(5)).count() == 3
    monkeypatch.setattr(store, "rules_version", lambda: "other")
    assert store.materialized(spark, "rule_test", source, build(5)).count() == 5


def test_fit_layout_does_not_follow_the_row_count(spark):
    frame = lambda n: spark.range(n).select(F.col("id").cast("string").alias("Customer_ID"), F.current_date().alias("snapshot_date"))
    assert models.layout(frame(10)).rdd.getNumPartitions() == models.layout(frame(250_000)).rdd.getNumPartitions() == models.FIT_PARTITIONS


def test_clicks_are_shuffled_by_customer_only(spark, sf0001):
    """Dealing whole click rows by all their columns and then by customer moves them three times."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with many customers
    try:
        tables = Tables(spark, sf0001)
        plan = tables.click_means._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "Exchange" in line and "fe_1#" in line]
        found = {r.Customer_ID: (r.click_rows, r.avg_fe_1) for r in tables.click_means.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    first = {r.Customer_ID: r.anchor_date for r in tables.anchors.collect()}
    clicks = {}
    for r in {tuple(r) for r in tables.raw("clickstream").collect()}:
        if r[0] in first and r[-2] < first[r[0]]:
            clicks.setdefault(r[0], []).append(r[1])
    means = {c: (len(x), [v for v in x if v is not None]) for c, x in clicks.items()}
    assert found == {c: (n, sum(x) / len(x) if x else None) for c, (n, x) in means.items()}
