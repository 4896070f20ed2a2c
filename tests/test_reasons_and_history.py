"""Score reasons, the audit of cleaning and past training tables."""

import datetime as dt
import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import clean, preprocess
from riskloom.plans import audit
from riskloom.plans.explain import contributions
from riskloom.plans.gold import Tables


def test_contributions_add_up_and_are_ranked(spark):
    names, chance = preprocess.OUTPUT_COLUMNS, np.random.default_rng(3)
    weights = chance.normal(size=len(names)) * (chance.random(len(names)) < 0.8)  # some inputs tie at nothing
    rows, means = chance.normal(size=(5, len(names))), chance.normal(size=len(names))
    table = spark.createDataFrame([(f"c{i}", dt.date(2024, 7, 1), *map(float, r)) for i, r in enumerate(rows)],
                                  ["Customer_ID", "snapshot_date", *names])
    model = SimpleNamespace(coefficients=SimpleNamespace(toArray=lambda: weights), intercept=-0.7)
    found = contributions(table, model, dict(zip(names, means.tolist()))).collect()
    for i, row in enumerate(rows):
        own = sorted((r for r in found if r.Customer_ID == f"c{i}"), key=lambda r: r.reason_rank)
        assert [r.reason_rank for r in own] == list(range(1, len(names) + 1))
        moved = dict(zip(names, (weights * (row - means)).tolist()))
        assert [r.feature for r in own] == sorted(names, key=lambda n: (-moved[n], n))
        assert all(math.isclose(r.contribution, moved[r.feature], abs_tol=1e-12) for r in own)
        p = own[0].probability
        assert math.isclose(own[0].base + sum(r.contribution for r in own), math.log(p / (1 - p)), abs_tol=1e-9)
        assert math.isclose(math.log(p / (1 - p)), -0.7 + float(weights @ row), abs_tol=1e-9)


def test_cells_are_compared_by_value_or_letter(spark):
    # customers made up for the test
    rows = [("a", "Ann Lee", "33.0", "123-45-6789", "Teacher"), ("b", " Bo ", " 28 ", "#F%$D@*&8", "teacher"),
            ("c", None, "28_", None, "_______"), ("d", "O'Neil", "5437", "123-45-6789", None)]
    raw = spark.createDataFrame(rows * 2, "Customer_ID string, Name string, Age string, SSN string, Occupation string").withColumn(
        "snapshot_date", F.lit("2024-01-01").cast("date"))
    cells = audit.compare_cells("attributes", audit.snapshot_pairs(raw, clean.clean_attributes)).collect()
    outcome = {column: "".join(c.outcome[0] for c in sorted(cells, key=lambda c: c.Customer_ID) if c.column == column) for column in ("Name", "Age", "SSN", "Occupation")}
    # k(ept), c(hanged), l(ost), m(issing)
    assert outcome == {"Name": "kcmc", "Age": "kkcl", "SSN": "klmk", "Occupation": "cklm"}
    assert {(c.Customer_ID, c.raw_value) for c in cells if c.outcome == "lost"} == {("d", "5437"), ("b", "#F%$D@*&8"), ("c", "_______")}


def test_outcomes_add_up_and_lost_values_are_stored(spark, data_root):
    folder = f"{data_root}/odd"
    found = audit.audit_cleaning(spark, folder).collect()
    assert all(r["missing"] + r["lost"] + r["changed"] + r["kept"] == r["rows"] and r["filled"] <= r["missing"] for r in found)
    assert {r["source"]: r["rows"] for r in found}["lms"] == clean.clean_ledger(Tables(spark, folder).raw("loan_ledger")).count()
    stored = spark.read.parquet(audit.lost_values_dir(spark, folder)).groupBy("source", "column").count().collect()
    assert {(r["source"], r["column"]): r["count"] for r in stored} == {(r["source"], r["column"]): r["lost"] for r in found if r["lost"]}
