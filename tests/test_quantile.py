"""Exact quantiles against the built-in percentile, which holds all values at once."""

import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import quantile
from riskloom.operators.quantile import exact_quantiles

QS = [0.0, 0.01, 0.25, 0.5, 0.95, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(3)
    columns = {
        "spread": [rng.gauss(0, 1e6) for _ in range(5000)],
        "mostly one value": [7.0] * 4000 + [rng.random() * 20 for _ in range(1000)],
        "two values": [1.0, 2.0],
        "one value": [-3.5],
        "with gaps": [None, float("nan"), *map(float, range(10)), None],
        "nothing": [None, float("nan")],
    }
    rows = [(name, v) for name, own in columns.items() for v in own]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "column string, value double").repartition(7)


def expected(values):
    known = values.where("value is not null and not isnan(value)")
    return {r[0]: r[1] for r in known.groupBy("column").agg(F.percentile("value", F.array(*map(F.lit, QS)))).collect()}


def test_equals_percentile(values):
    assert {r[0]: r[1] for r in exact_quantiles(values, ["column"], QS).collect()} == expected(values)


def test_poor_cuts_change_nothing(values, monkeypatch):
    monkeypatch.setattr(quantile, "ACCURACY", 3)
    assert {r[0]: r[1] for r in exact_quantiles(values, ["column"], QS).collect()} == expected(values)


def test_no_rows(values):
    assert exact_quantiles(values.limit(0), ["column"], [0.5]).collect() == []
