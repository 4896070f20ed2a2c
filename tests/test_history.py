"""Customer periods against a plain walk over every month."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.operators.clean import FINANCIAL_NUMBER_COLUMNS as NUMBERS
from riskloom.operators.split import add_months
from riskloom.plans.gold import Tables
from riskloom.plans.history import PERSON, customer_periods, merge_silver_history


def walked(tables: Tables) -> dict:
    """(customer, first month) -> the rest of the period, one month after the other."""
    person, numbers, loans, missed, active = {}, {}, defaultdict(set), defaultdict(list), set()
    for r in tables.attributes.collect():
        person[r.Customer_ID, r.snapshot_date] = tuple(r[c] for c in PERSON)
    for r in tables.financials.collect():
        numbers[r.Customer_ID, r.snapshot_date] = {c: None if r[c] is None else float(r[c]) for c in NUMBERS}
    for r in tables.ledger.collect():
        loans[r.Customer_ID, r.snapshot_date].add(r.loan_id)
        missed[r.Customer_ID, r.snapshot_date] += [] if r.installments_missed is None else [r.installments_missed]
    for r in tables.clickstream.select("Customer_ID", "snapshot_date").collect():
        active.add((r.Customer_ID, r.snapshot_date))
    months = defaultdict(list)
    for customer, month in {*person, *numbers, *loans, *active}:
        months[customer].append(month)
    periods = {}
    for customer, own in months.items():
        month, who, what, before = min(own), (None,) * 4, None, None
        while month <= max(own):
            at = customer, month
            who, what = person.get(at, who), numbers.get(at, what)
            state = (*who, what, len(loans.get(at, ())), max(missed.get(at, []), default=None), at in active)
            if state != before:
                start, before = month, state
            month = add_months(month, 1)
            periods[customer, start] = (month, *state)
    return periods


def as_periods(rows) -> dict:
    return {(r.Customer_ID, r.valid_from): tuple(r)[2:] for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_periods_equal_a_walk_over_all_months(spark, data_root, folder):
    found = merge_silver_history(spark, f"{data_root}/{folder}").collect()
    assert len(as_periods(found)) == len(found) > 1000
    assert as_periods(found) == walked(Tables(spark, f"{data_root}/{folder}"))


def test_quiet_months_and_later_rows(spark):
    # a customer made up for the test: attributes in January and June, one loan month in March
    day = lambda m: dt.date(2024, m, 1)
    attributes = spark.createDataFrame([("a", day(1), "Ann", None, 30, None), ("a", day(6), "Ann", None, 31, None)],
                                       "Customer_ID string, snapshot_date date, Name string, SSN string, Age int, Occupation string")
    none = attributes.limit(0).select("Customer_ID", "snapshot_date", *(F.lit(None).cast("double").alias(c) for c in NUMBERS))
    ledger = spark.createDataFrame([("a", day(3), "l1", 2)], "Customer_ID string, snapshot_date date, loan_id string, installments_missed int")
    clicks = attributes.limit(0).select("Customer_ID", "snapshot_date")
    found = customer_periods(attributes, none, ledger, clicks).orderBy("valid_from").collect()
    assert [(r.valid_from.month, r.valid_to.month, r.Age, r.loans, r.installments_missed) for r in found] == [
        (1, 3, 30, 0, None), (3, 4, 30, 1, 2), (4, 6, 30, 0, None), (6, 7, 31, 0, None)]
    assert all(r.financials is None and not r.web_active for r in found)
    assert customer_periods(attributes.limit(0), none, ledger.limit(0), clicks).count() == 0
