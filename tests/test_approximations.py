"""Approximate results on values that fixed bins would not tell apart, and names of stores."""

import random

from riskloom.operators import evaluate
from riskloom.plans import profiling
from riskloom.plans.gold import Tables
from riskloom.sources import store


def test_approximate_auc_of_crowded_scores(spark):
    chance = random.Random(2)
    rows = [(group, y, base + spread * (chance.gauss(0.6 if y else 0.4, 0.1)))
            for group, base, spread in ((None, 0.0, 1.0), ("tiny", 0.0, 1e-9), ("high", 1 - 1e-7, 1e-8)) for y in (int(chance.random() < 0.2) for _ in range(4000))]
    rows += [("ties", i % 2, 0.5) for i in range(50)]
    scored = spark.createDataFrame(rows, "model string, label int, score double")
    exact = {r.model: r.auc for r in evaluate.auc(scored, ["model"]).collect()}
    found = {r.model: r.auc for r in evaluate.approximate_auc(scored, ["model"]).collect()}
    assert found.keys() == exact.keys() and all(abs(found[m] - exact[m]) < 0.005 for m in exact)


def test_a_column_without_values_has_its_quantiles(spark, sf0001, monkeypatch):
    rows = Tables(spark, sf0001).training
    monkeypatch.setattr(Tables, "training", rows.withColumn("DTI", rows["DTI"] * None))
    found = [r for r in profiling.approx_feature_quantiles(spark, sf0001).collect() if r["column"] == "DTI"]
    assert found and all(r["value"] is None and r["n"] == 0 for r in found)


def test_stores_do_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    (tmp_path / "data").mkdir()
    whole = store.source_key(spark, f"file:{tmp_path}/data")
    before = store.source_key(spark, str(tmp_path / "data"))
    monkeypatch.chdir(tmp_path)
    assert store.source_key(spark, str(tmp_path / "data")) == before == whole == store.source_key(spark, f"file:{tmp_path}/data")
