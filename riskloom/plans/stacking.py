"""One default model from three, which learns from rows they had not seen how far to trust each."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import evaluate as E
from riskloom.operators import models as M
from riskloom.operators.split import split_calendar
from riskloom.plans.modelling import DEFAULT_RUN, KEYS, Training, registry_dir, version_name
from riskloom.sources import store

PARTS = {"boosted": M.BOOSTED_DEFAULT, "logistic": M.LOGISTIC_DEFAULT, "forest": M.FOREST_DEFAULT}
FOLD_MONTHS = 2


def _with_probabilities(models: dict[str, PipelineModel], prepared: DataFrame) -> DataFrame:
    """``prepared`` with each model's probability of default under the model's name."""
    for name, model in models.items():
        scored = M.score_prepared(model, prepared)
        prepared = scored.select(*prepared.columns, F.col("probability").alias(name))
    return prepared


def base_probabilities(training: Training, parts: dict[str, dict] = PARTS) -> tuple[dict[str, PipelineModel], DataFrame]:
    """The base models fitted on all training rows, and every row's probability from models that have not seen it.

    Training rows are scored fold by fold: a fold is two successive months, and
    its models learn from the other folds alone. The fits run at the same time.
    """
    start = F.lit(split_calendar(training.run_date).train_start)
    fold = F.when(F.col("split") == "train", (F.floor(F.months_between("snapshot_date", start) / FOLD_MONTHS) + 1).cast("int"))
    rows = training.prepared.withColumn("fold", fold)
    train = rows.where("fold is not null")
    folds = [None, *sorted(r.fold for r in train.select("fold").distinct().collect())]
    sizes = {r.fold: r["count"] for r in train.groupBy("fold").count().collect()}
    tasks = [(held, name) for held in folds for name in parts]

    def fitted(held: int | None, name: str):
        seen = train if held is None else train.where(F.col("fold") != held)
        count = sum(n for other, n in sizes.items() if other != held)
        return lambda: M.fit_pipeline(seen.drop("split", "fold"), training.prep, name, parts[name], n_train=count)

    models = dict(zip(tasks, M.run_parallel([fitted(*task) for task in tasks])))
    scored = None
    for held in folds:
        own = rows.where(F.col("fold").eqNullSafe(F.lit(held)))
        part = (_with_probabilities({name: models[held, name] for name in parts}, own)
                .select(*KEYS, "split", "fold", "label", *parts))
        scored = part if scored is None else scored.unionByName(part)
    return {name: models[None, name] for name in parts}, scored.checkpoint()


def stacked_dir(spark: SparkSession, data_dir: str, run_date: str) -> str:
    """Folder of a stacked model: one folder per part, the ``combiner``, and the ``report`` of their AUC."""
    return os.path.join(registry_dir(spark, data_dir), version_name("stacked", run_date))


def train_stacked_model(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN, parts: dict[str, dict] = PARTS) -> DataFrame:
    """Fit and save the stacked model and its parts; every row of the three splits with all their probabilities.

    The AUC of the stacked model and of its parts on the out-of-time rows is
    stored as ``report`` beside the models.
    """
    training = Training(spark, data_dir, run_date)
    models, rows = base_probabilities(training, parts)
    inputs = VectorAssembler(inputCols=list(parts), outputCol="features")
    known = inputs.transform(M.layout(rows.where("split = 'train'")))
    models["combiner"] = PipelineModel(stages=[inputs, M.estimator("logistic", M.LOGISTIC_DEFAULT, training.n_train).fit(known)])
    folder = stacked_dir(spark, data_dir, run_date)
    for name, model in models.items():
        model.write().overwrite().save(os.path.join(folder, name))

    scored = M.score(models["combiner"], rows).select(*KEYS, "split", "fold", "label", *parts, "probability").checkpoint()
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("model"), F.col(column).alias("score"))
                               for name, column in [*((p, p) for p in parts), ("stacked", "probability")])))
    judged = scored.where("split = 'oot'").select("label", each.alias("_s")).select("label", "_s.*")
    store.write_store(E.auc(judged, ["model"]), os.path.join(folder, "report"))
    return scored.drop("label")


def score_stacked(spark: SparkSession, data_dir: str, rows: DataFrame, run_date: str = DEFAULT_RUN, parts: tuple[str, ...] = tuple(PARTS)) -> DataFrame:
    """Feature rows with the probabilities of a saved stacked model and its parts."""
    folder = stacked_dir(spark, data_dir, run_date)
    models = {name: PipelineModel.load(os.path.join(folder, name)) for name in parts}
    prepared = models[parts[0]].stages[0].transform(rows)
    combined = M.score(PipelineModel.load(os.path.join(folder, "combiner")), _with_probabilities(models, prepared))
    return combined.select(*KEYS, *parts, "probability")
