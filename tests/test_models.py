"""Model jobs: importance, saved models and scores, by laws that hold for any data."""

import os

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskloom.operators import models
from riskloom.operators.preprocess import OUTPUT_COLUMNS, PreprocessModel
from riskloom.plans import modelling
from riskloom.plans.gold import Tables


@pytest.fixture(scope="module")
def one_split_tree(spark):
    """Rows whose label follows from ``a`` alone, and a tree that has learned it."""
    rows = [(f"c{i}", i % 7, float(i % 2), float(i % 5), 3.0, i % 2) for i in range(600)]
    df = spark.createDataFrame(rows, "Customer_ID string, snapshot_date int, a double, b double, c double, label int")
    return df, DecisionTreeClassifier(maxDepth=1).fit(VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df))


def test_only_used_inputs_lose_accuracy_when_permuted(one_split_tree):
    df, tree = one_split_tree
    found = models.permutation_drop(tree, df, ["a", "b", "c"], repeats=8).collect()
    assert [r.feature for r in found] == ["a", "b", "c"]
    assert found[0].importance_mean == pytest.approx(0.5, abs=0.05) and 0 < found[0].importance_std < 0.1
    assert [(r.importance_mean, r.importance_std) for r in found[1:]] == [(0.0, 0.0)] * 2
    again = models.permutation_drop(tree, df.repartition(5), ["a", "b", "c"], repeats=8).collect()
    assert again == found


def test_permutation_without_rows_is_zero(one_split_tree):
    df, tree = one_split_tree
    found = models.permutation_drop(tree, df.where("false"), ["a", "b", "c"], repeats=2).collect()
    assert [(r.feature, r.importance_mean, r.importance_std) for r in found] == [(c, 0.0, 0.0) for c in "abc"]


def test_a_saved_model_scores_stores_alike(spark, sf001, tmp_path):
    first = modelling.register_model(spark, sf001, kind="logistic").first()
    assert modelling.register_model(spark, sf001, kind="logistic").first() == first  # a saved model is kept
    built = {(r.Customer_ID, r.snapshot_date): r for r in modelling.score_month(spark, sf001, kind="logistic").collect()}
    assert {r.data_type for r in built.values()} <= {"training", "current"}
    assert all(0 <= r.model_predictions <= 1 and r.model_name == first.model_version for r in built.values())
    # without a feature store the training table is read; a score depends on its row and the model only
    Tables(spark, sf001).training.repartition(3).write.parquet(os.path.join(tmp_path, "training_table"))
    read = modelling.score_month(spark, sf001, kind="logistic", stores=str(tmp_path)).collect()
    assert read and all(built[r.Customer_ID, r.snapshot_date].model_predictions == pytest.approx(r.model_predictions, abs=1e-12) for r in read)


def test_importance_names_every_input_once(spark, sf001):
    found = modelling.coefficient_importance(spark, sf001)
    rows = found.collect()
    assert [r.importance_rank for r in rows] == list(range(1, 81)) and len({r.feature for r in rows}) == 80
    assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)
    assert found.where(F.col("importance") < 0).count() == 0


def test_backfill_stops_six_months_before_the_last_label(spark, sf001):
    found = modelling.score_backfill(spark, sf001, kind="logistic").collect()
    tables = Tables(spark, sf001)
    last = tables.labels.agg(F.add_months(F.max("snapshot_date"), -6)).first()[0]
    expected = tables.feature_store.where(F.col("snapshot_date").between("2023-01-01", F.lit(last))).select(*models.KEYS)
    assert {(r.Customer_ID, r.snapshot_date) for r in found} == {tuple(r) for r in expected.collect()}
    assert all(r.data_type == "training" and 0 <= r.model_predictions <= 1 for r in found)


def test_importance_groups_cover_all_inputs(spark, sf001):
    tree = {r.feature: r for r in modelling.tree_importance(spark, sf001).collect()}
    assert sum(r.importance for r in tree.values()) == pytest.approx(1)
    groups = modelling.importance_by_group(spark, sf001).collect()
    assert sum(g.features for g in groups) == 80
    for g in groups:
        own = [r.importance for r in tree.values() if r.grp == g.grp]
        assert len(own) == g.features and g.mean_importance == pytest.approx(sum(own) / len(own))
        assert tree[g.top_feature].importance == max(own)


@pytest.fixture(scope="module")
def prepared_rows(spark):
    """Rows with every model input; the label leans on the first two."""
    inputs = [((F.hash("id", F.lit(c)) % 100) / 100).alias(c) for c in OUTPUT_COLUMNS]
    rows = spark.range(300).select(F.concat(F.lit("c"), "id").alias("Customer_ID"), F.lit("2024-01-01").cast("date").alias("snapshot_date"), *inputs)
    return rows.withColumn("label", (F.col(OUTPUT_COLUMNS[0]) + F.col(OUTPUT_COLUMNS[1]) > 0).cast("int")).checkpoint()


def test_candidates_that_differ_in_trees_only_share_a_fit(prepared_rows, monkeypatch):
    fitted, fit = [], models.fit_pipeline

    def counted(rows, prep, kind, params, *more):
        fitted.append(params)
        return fit(rows, prep, kind, params, *more)

    monkeypatch.setattr(models, "fit_pipeline", counted)
    few, many, deep = ({"trees": t, "depth": d, "rate": 0.1, "sampling": 0.8} for t, d in ((2, 2), (5, 2), (2, 3)))
    prep = PreprocessModel()
    together = models.cross_validate(prepared_rows, prep, "boosted", [few, many, deep], 2)
    assert sorted(map(models.params_text, fitted)) == sorted(map(models.params_text, [many, many, deep, deep]))
    alone = [models.cross_validate(prepared_rows, prep, "boosted", [p], 2)[0] for p in (few, many, deep)]
    assert [(r["params"], r["mean_auc"], r["std_auc"]) for r in together] == [(r["params"], r["mean_auc"], r["std_auc"]) for r in alone]
    assert together[0]["mean_auc"] != together[1]["mean_auc"]


def test_forests_remember_the_node_of_each_row(spark):
    assert models.estimator("forest", models.FOREST_DEFAULT, 1).getCacheNodeIds()
