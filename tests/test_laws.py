"""Properties of the incremental jobs: merges, streams and reruns equal full rebuilds."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import clean
from riskloom.sources.tables import read_table
from riskloom.streaming import ledger as streams


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_new_delinquencies_match_batch_definition(spark, sf001):
    led = clean.clean_ledger(read_table(spark, sf001, "loan_ledger"))
    bad = led.filter(F.col("dpd") >= 30).groupBy("loan_id").agg(F.min("snapshot_date").alias("d"))
    got = {r["loan_id"]: r["first_bad_date"] for r in streams.stream_new_delinquencies(spark, sf001).collect()}
    assert got == {r["loan_id"]: r["d"] for r in bad.collect()}


def test_stream_click_means_match_batch(spark, sf001):
    cs = clean.clean_clickstream(read_table(spark, sf001, "clickstream"))
    want = cs.groupBy("Customer_ID", "snapshot_date").agg(F.count(F.lit(1)).alias("rows"),
                                                         F.avg("fe_1").alias("avg_fe_1"))
    got = streams.stream_click_monthly_means(spark, sf001).select("Customer_ID", "snapshot_date", "rows",
                                                                 "avg_fe_1")
    cols = ["Customer_ID", "snapshot_date", "rows", "avg_fe_1"]
    assert _rows(got, cols) == _rows(want, cols)
