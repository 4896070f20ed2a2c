"""Refreshed stores against full builds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.plans.gold import Tables
from riskloom.plans.refresh import STORES, build_stores, refresh_stores
from riskloom.schema import SOURCES


class Landed(Tables):
    """The rows that have landed so far, as a test hands them in."""

    def __init__(self, spark, folder, rows):
        super().__init__(spark, folder, materialize=False)
        self.rows = rows

    def raw(self, name):
        return self.rows[name]


def content(spark, root, like=None):
    found = {name: sorted(map(repr, spark.read.parquet(f"{root}/{name}").collect())) for name in STORES}
    assert like is None or found == like
    return found


def test_changes_are_listed(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    tables, root = Tables(spark, folder, materialize=False), str(tmp_path)
    build_stores(root, tables)
    someone = tables.training.where("label = 0").select("Customer_ID", "snapshot_date").orderBy("Customer_ID").first()
    rows = {name: tables.raw(name) for name in SOURCES.values()}
    outcome = (rows["loan_ledger"].where((F.col("Customer_ID") == someone[0]) & (F.col("installment_num") == 6))
               .withColumn("overdue_amt", F.col("due_amt") * 4).withColumn("ingested_at", F.lit("2030-01-01").cast("timestamp")))
    grown = {**rows, "loan_ledger": rows["loan_ledger"].unionByName(outcome)}
    changed = refresh_stores(root, Landed(spark, folder, grown), {"loan_ledger": outcome}).collect()
    assert [tuple(r) for r in changed if r.snapshot_date == someone[1]] == [(*someone, "changed", 0, 1, [])]
    gone = {name: grown[name].where(F.col("Customer_ID") != someone[0]) if name == "customer_attributes" else grown[name] for name in grown}
    left = refresh_stores(root, Landed(spark, folder, gone), {"loan_ledger": outcome}).collect()
    assert {(r.Customer_ID, r.change, r.label_after) for r in left} == {(someone[0], "removed", None)}
