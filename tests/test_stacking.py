"""The stacked model: whose outcomes a row's probabilities depend on, and what is saved."""

from pyspark.sql import functions as F

from riskloom.plans import stacking
from riskloom.plans.modelling import Training

SMALL = {"boosted": {"trees": 3, "depth": 2, "rate": 0.1}, "logistic": {"C": 1.0}, "forest": {"trees": 5, "depth": 3}}


def test_rows_are_scored_by_models_that_have_not_seen_them(spark, sf001):
    found = {(r.Customer_ID, r.snapshot_date): r for r in stacking.train_stacked_model(spark, sf001, parts=SMALL).collect()}
    assert {r.fold for r in found.values()} == {None, 1, 2, 3, 4, 5}
    assert all((r.fold is None) == (r.split != "train") for r in found.values())
    assert all(0 <= p <= 1 for r in found.values() for p in (r.boosted, r.logistic, r.forest, r.probability))

    report = spark.read.parquet(stacking.stacked_dir(spark, sf001, "2024-07-01") + "/report").collect()
    assert {r.model for r in report} == {"boosted", "logistic", "forest", "stacked"}

    # other outcomes in the second fold and after training leave the second fold's own probabilities as they are
    training = Training(spark, sf001)
    again = stacking.score_stacked(spark, sf001, training.split.where("split <> 'train'")).collect()
    assert len(again) == sum(r.fold is None for r in found.values())
    assert all(abs(r.probability - found[r.Customer_ID, r.snapshot_date].probability) < 1e-9 for r in again)
    second = F.col("snapshot_date").isin({r.snapshot_date for r in found.values() if r.fold == 2})
    training.prepared = training.prepared.withColumn("label", F.when(second | (F.col("split") != "train"), 1 - F.col("label")).otherwise(F.col("label")))
    changed = stacking.base_probabilities(training, SMALL)[1].collect()
    moved = {fold: max(abs(r[p] - found[r.Customer_ID, r.snapshot_date][p]) for r in changed if r.fold == fold for p in SMALL) for fold in range(1, 6)}
    assert moved.pop(2) < 1e-9 and min(moved.values()) > 1e-6
