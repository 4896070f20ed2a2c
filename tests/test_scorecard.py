"""Monotone bins and curves, scorecards, calibrated scores and encoded categories against plain versions."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.operators.monotone import monotone_bins, on_curve, rising_curves
from riskloom.operators.split import add_months
from riskloom.plans import scorecard
from riskloom.plans.encoding import encode_by_outcome
from riskloom.plans.gold import Tables
from riskloom.plans.modelling import NUMERIC_INPUTS


def best_binning(rows, bad):
    """Every binning is tried; rising ones come first."""
    found = []
    for cuts in itertools.product([0, 1], repeat=len(rows) - 1):
        bins = list(itertools.accumulate([1, *cuts]))
        total = [[sum(x for x, b in zip(own, bins) if b == i) for i in range(1, bins[-1] + 1)] for own in (rows, bad)]
        shares = [b / n for n, b in zip(*total)]
        error = sum(b - b * b / n for n, b in zip(*total))
        for falls, order in enumerate((shares, shares[::-1])):
            if all(x < y - 1e-12 for x, y in zip(order, order[1:])):
                found.append((round(error, 9), falls, bins))
    return min(found)[2]


def test_bins_are_the_best_of_all():
    chance = random.Random(5)
    for _ in range(300):
        rows = [chance.randint(1, 6) for _ in range(chance.randint(1, 8))]
        bad = [chance.randint(0, n) for n in rows]
        assert monotone_bins(rows, bad) == best_binning(rows, bad)
    assert monotone_bins([], []) == []


def test_curve_equals_the_max_min_formula(spark):
    chance = random.Random(8)
    rows = [(name, chance.randint(0, size) / 8, int(chance.random() < 0.4)) for name, size in (("a", 40), ("b", 400)) for _ in range(150)]
    curves = rising_curves(spark.createDataFrame(rows, "name string, score double, label int").repartition(5), "name", "score").checkpoint()
    asked = [-1.0, 0.0, *(x / 16 for x in range(0, 900, 7))]
    found = curves.crossJoin(spark.createDataFrame([(x,) for x in asked], "asked double")).select("name", "asked", on_curve(F.col("asked"))).collect()
    for name, x, share in found:
        own = sorted((s, label) for n, s, label in rows if n == name)
        scores = sorted({s for s, _ in own})
        at = max((s for s in scores if s <= x), default=scores[0])

        def mean(low, high):
            labels = [label for s, label in own if low <= s <= high]
            return sum(labels) / len(labels)
        expected = max(min(mean(low, high) for high in scores if high >= at) for low in scores if low <= at)
        assert math.isclose(share, expected, abs_tol=1e-12)
    assert {r.name: r.rows for r in curves.collect()} == {"a": 150, "b": 150}


def test_bins_of_columns(spark):
    chance = random.Random(2)
    rows = [(float(chance.randint(0, 30)) if chance.random() < 0.9 else None, chance.gauss(0, 1), None, int(chance.random() < 0.3)) for _ in range(260)]
    found = scorecard.weigh_bins(spark.createDataFrame(rows, "whole double, real double, nothing double, label int"), ["whole", "real", "nothing"]).collect()
    bads = sum(r[3] for r in rows)
    goods = len(rows) - bads
    for i, column in enumerate(["whole", "real", "nothing"]):
        known = sorted(r[i] for r in rows if r[i] is not None)
        cuts = [known[-(-len(known) * k // 20) - 1] for k in range(1, 20)] if known else []
        groups = defaultdict(list)
        for r in rows:
            if r[i] is not None:
                groups[sum(c < r[i] for c in cuts)].append((r[i], r[3]))
        order = [groups[g] for g in sorted(groups)]
        bins = defaultdict(list)
        for number, own in zip(monotone_bins([len(g) for g in order], [sum(y for _, y in g) for g in order]), order):
            bins[number] += own
        if missing := [(None, r[3]) for r in rows if r[i] is None]:
            bins[0] = missing
        expected, iv = {}, 0
        for number, own in bins.items():
            bad, values = sum(y for _, y in own), [v for v, _ in own if v is not None]
            woe = math.log((len(own) - bad + 0.5) * bads / ((bad + 0.5) * goods))
            iv += ((len(own) - bad) / goods - bad / bads) * woe
            expected[number] = (min(values, default=None), max(values, default=None), len(own) - bad, bad, woe)
        got = {r.bin: r for r in found if r["column"] == column}
        assert got.keys() == expected.keys()
        for number, r in got.items():
            assert (r.lower, r.upper, r.good, r.bad) == expected[number][:4]
            assert math.isclose(r.woe, expected[number][4], abs_tol=1e-12) and math.isclose(r.iv, iv, abs_tol=1e-12)


def test_scorecard_matches_the_default_rate_and_its_stored_scores(spark, sf001):
    card = scorecard.build_scorecard(spark, sf001).collect()
    assert {r["column"] for r in card} == set(NUMERIC_INPUTS) and len({r.base for r in card}) == 1
    stored = spark.read.parquet(scorecard.scorecard_dir(spark, sf001, "scores") + "/run_date=2024-07-01")
    rows = stored.join(Tables(spark, sf001).training.select("Customer_ID", "snapshot_date", "label", *NUMERIC_INPUTS), ["Customer_ID", "snapshot_date"]).collect()
    train = [r for r in rows if r.split == "train"]
    assert {r.split for r in rows} == {"train", "test", "oot"}
    assert abs(sum(r.probability for r in train) / len(train) - sum(r.label for r in train) / len(train)) < 1e-4
    for r in rows:
        total = card[0].base
        for column in NUMERIC_INPUTS:
            bins, value = {b.bin: b for b in card if b["column"] == column}, r[column]
            if value is None:
                total += bins[0].points if 0 in bins else 0
            else:
                total += bins[min((n for n, b in bins.items() if n and b.upper >= value), default=max(bins))].points
        assert math.isclose(total, r.log_odds, abs_tol=1e-9)


def test_own_outcome_never_counts(spark):
    # applicants made up for the test
    chance = random.Random(4)
    rows = [(f"c{i}", dt.date(2023, chance.randint(1, 6), 1), chance.choice([None, "x", "X", "y ", "z"]) if i else "alone", chance.choice("pq")) for i in range(120)]
    rows = [(*r, "train" if r[1].month < 5 else "test" if r[1].month == 5 else "oot", int(chance.random() < 0.4)) for r in rows]
    table = spark.createDataFrame(rows, "Customer_ID string, snapshot_date date, first string, second string, split string, label int")
    found = {(r.Customer_ID, r["column"]): r for r in encode_by_outcome(table, ["first", "second"]).collect()}
    assert len(found) == 240
    for r in rows:
        others = [o for o in rows if o[4] == "train" and (r[4] != "train" or o[1] != r[1])]
        rate = sum(o[5] for o in others) / len(others)
        for i, column in ((2, "first"), (3, "second")):
            same = [o[5] for o in others if o[i] == r[i]]
            got = found[r[0], column]
            assert (got.value, got.seen, got.split) == (r[i], len(same), r[4])
            assert math.isclose(got.encoded, (sum(same) + 20 * rate) / (len(same) + 20), abs_tol=1e-12)
    alone = encode_by_outcome(table.where("month(snapshot_date) in (1, 5)").where("split <> 'train' or snapshot_date = '2023-01-01'"), ["second"])
    assert {r.encoded is None for r in alone.where("split = 'train'").collect()} == {True}
    assert {(r.seen, r.encoded) for r in encode_by_outcome(table.where("split = 'oot'"), ["first"]).collect()} == {(0, None)}
