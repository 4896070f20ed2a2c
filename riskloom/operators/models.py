"""MLlib classifiers of default, cross-validation folds, importance and persistence.

Training data is laid out deterministically (hash-partitioned on the row
keys, sorted inside partitions) before every fit, so a fixed seed gives the
same model whatever order or partitioning the input arrived in.
"""

from __future__ import annotations

import itertools
import random

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators import evaluate as E
from riskloom.operators import preprocess as PP

KEYS = ["Customer_ID", "snapshot_date"]
FIT_PARTITIONS = 4

BOOSTED_DEFAULT = {"trees": 100, "depth": 4, "rate": 0.1, "sampling": 0.8}
LOGISTIC_DEFAULT = {"C": 1.0}
FOREST_DEFAULT = {"trees": 100, "depth": 10, "leaf": 1, "features": "sqrt", "bootstrap": True}

BOOSTED_GRID = {"trees": [50, 100], "depth": [3, 4], "rate": [0.1, 0.2], "sampling": [0.8]}
LOGISTIC_GRID = {"C": [0.01, 0.1, 1, 10, 100]}
FOREST_GRID = {"trees": [100, 200], "depth": [10, 20], "leaf": [1, 2], "split": [2, 5],
               "features": ["sqrt", "log2"]}


def layout(df: DataFrame, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """Content-determined partitioning and order for reproducible seeded fits.

    Rows are hashed to ``partitions`` and sorted by their keys, so the same
    rows always give the same layout whatever order or partitioning they
    arrived in. The count never follows the data, as another layout means
    other seeded trees; pass a larger one for a larger cluster.
    """
    return df.repartition(partitions, *KEYS).sortWithinPartitions(*KEYS)


def grid(spec: dict) -> list[dict]:
    """All parameter combinations in grid order (last key varies fastest)."""
    keys = list(spec)
    return [dict(zip(keys, vals)) for vals in itertools.product(*[spec[k] for k in keys])]


def params_text(p: dict) -> str:
    return ";".join(f"{k}={p[k]}" for k in sorted(p))


def estimator(kind: str, params: dict, n_train: int, seed: int = 88):
    """MLlib classifier for ``kind`` in {boosted, logistic, forest}."""
    if kind == "boosted":
        return GBTClassifier(featuresCol="features", labelCol="label", maxIter=int(params["trees"]),
                             maxDepth=int(params["depth"]), stepSize=float(params["rate"]),
                             subsamplingRate=float(params.get("sampling", 0.8)),
                             featureSubsetStrategy=str(params.get("sampling", 0.8)), seed=seed,
                             lossType="logistic")
    if kind == "logistic":
        # Penalised log-loss summed over rows plus |w|^2 / (2C) equals MLlib's mean loss
        # plus regParam/2 |w|^2 with regParam = 1 / (C n).
        return LogisticRegression(featuresCol="features", labelCol="label",
                                  regParam=1.0 / (float(params["C"]) * max(n_train, 1)),
                                  elasticNetParam=0.0, standardization=False, maxIter=1000,
                                  tol=1e-8, fitIntercept=True)
    if kind == "forest":
        leaf = int(params.get("leaf", 1))
        split = int(params.get("split", 2))
        # A node needs ``split`` rows to be divided; MLlib bounds children instead, so the
        # nearest equivalent is at least ceil(split / 2) rows per child.
        min_rows = max(leaf, (split + 1) // 2)
        return RandomForestClassifier(featuresCol="features", labelCol="label",
                                      numTrees=int(params["trees"]), maxDepth=int(params["depth"]),
                                      minInstancesPerNode=min_rows,
                                      featureSubsetStrategy=str(params.get("features", "sqrt")),
                                      bootstrap=bool(params.get("bootstrap", True)), seed=seed,
                                      cacheNodeIds=True,  # else every level walks each tree from its root
                                      checkpointInterval=30)
    raise ValueError(f"unknown model kind {kind!r}")


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=PP.OUTPUT_COLUMNS, outputCol="features")


def fit_pipeline(prepared_train: DataFrame, prep: PP.PreprocessModel, kind: str, params: dict,
                 seed: int = 88, n_train: int | None = None, partitions: int = FIT_PARTITIONS) -> PipelineModel:
    """Fit the classifier on already-preprocessed training rows; return prep + assembler + model."""
    n = n_train if n_train is not None else prepared_train.count()
    est = estimator(kind, params, n, seed)
    data = assembler().transform(layout(prepared_train, partitions))
    model = est.fit(data)
    return PipelineModel(stages=[prep, assembler(), model])




def score_prepared(pm: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Probability of label 1 for preprocessed rows (skips the preprocessing stage)."""
    out = pm.stages[-1].transform(assembler().transform(prepared))
    return out.withColumn("probability", vector_to_array("probability")[1])


def score(pm: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability of label 1 for raw feature rows through the whole pipeline."""
    return pm.transform(rows).withColumn("probability", vector_to_array("probability")[1])


def label_rank(df: DataFrame, label: str = "label", seed: int = 88, keys=KEYS) -> DataFrame:
    """Exact 1-based rank of each row within its label by a seeded key hash.

    The hash range is cut into 65,536 buckets; per-bucket counts give each
    bucket's offset, so rows are only sorted within a bucket.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", 48) + 32768)
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    rank_w = Window.partitionBy(label, "_b").orderBy("_h", *keys)
    return (hashed.join(offsets, [label, "_b"])
            .withColumn("_rank", F.col("_before") + F.row_number().over(rank_w))
            .drop("_h", "_b", "_before"))


def stratified_folds(df: DataFrame, folds: int, seed: int = 88, label: str = "label") -> DataFrame:
    """Fold number per row; each fold's label share is within one row of the whole."""
    return label_rank(df, label, seed).withColumn("fold", ((F.col("_rank") - 1) % folds).cast("int")).drop("_rank")


FIT_PARALLELISM = 8


def run_parallel(tasks, parallelism: int = FIT_PARALLELISM) -> list:
    """Run independent Spark fits concurrently (each submits its own jobs); results keep task order."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda f: f(), tasks))


def holdout_auc(pm: PipelineModel, rows: DataFrame) -> float:
    scored = score_prepared(pm, rows).select(F.lit(1).alias("_g"), F.col("probability").alias("score"), "label")
    a = E.auc(scored, ["_g"]).first()
    return a["auc"] if a is not None and a["auc"] is not None else 0.5


def first_trees(pm: PipelineModel, count: int) -> PipelineModel:
    """The boosted model as it was after its first ``count`` trees: what a fit of ``count`` trees gives."""
    whole = pm.stages[-1]
    if whole.getNumTrees <= count:
        return pm
    jvm, java = SparkContext.getOrCreate()._jvm, whole._java_obj
    ml, array = jvm.org.apache.spark.ml, JavaWrapper._new_java_array
    part = ml.classification.GBTClassificationModel(f"{whole.uid}_{count}", array(java.trees()[:count], ml.regression.DecisionTreeRegressionModel),
                                                    array(java.treeWeights()[:count], jvm.double))
    return PipelineModel(stages=[*pm.stages[:-1], GBTClassificationModel(part)])


def _fits(kind: str, candidates: list[dict]) -> list[tuple[dict, list[int]]]:
    """Parameters to fit, each with the numbers of the candidates that the fit serves.

    Boosted trees are added one after the other, so candidates that differ in
    their number of trees only are stages of the same fit.
    """
    if kind != "boosted":
        return [(p, [i]) for i, p in enumerate(candidates)]
    alike: dict[str, list[int]] = {}
    for i, p in enumerate(candidates):
        alike.setdefault(params_text({k: v for k, v in p.items() if k != "trees"}), []).append(i)
    return [(max((candidates[i] for i in same), key=lambda p: p["trees"]), same) for same in alike.values()]


def search(prepared_train: DataFrame, prep: PP.PreprocessModel, searches: list[tuple[str, list[dict], int]], seed: int = 88,
           fold_seed: int = 88, parallelism: int = FIT_PARALLELISM) -> list[list[dict]]:
    """Mean and population deviation of held-out AUC per candidate of each (kind, candidates, folds).

    Every fit on all folds but one is independent, so those of all searches run
    concurrently.
    """
    dealt = {folds: stratified_folds(prepared_train, folds, fold_seed).checkpoint(eager=True) for folds in {f for _, _, f in searches}}

    def task(kind, params, served, rows, k):
        def run():
            pm = fit_pipeline(rows.filter(F.col("fold") != k).drop("fold"), prep, kind, params, seed)
            held_out = rows.filter(F.col("fold") == k).drop("fold")
            return [holdout_auc(pm if kind != "boosted" else first_trees(pm, int(p["trees"])), held_out) for p in served]
        return run

    plan = [(s, same, k, task(kind, params, [candidates[i] for i in same], dealt[folds], k))
            for s, (kind, candidates, folds) in enumerate(searches) for params, same in _fits(kind, candidates) for k in range(folds)]
    aucs = {(s, i, k): auc for (s, same, k, _), found in zip(plan, run_parallel([run for *_, run in plan], parallelism))
            for i, auc in zip(same, found)}
    results = []
    for s, (_, candidates, folds) in enumerate(searches):
        rows = []
        for i, p in enumerate(candidates):
            xs = [aucs[s, i, k] for k in range(folds)]
            mean = sum(xs) / len(xs)
            std = (sum((x - mean) ** 2 for x in xs) / len(xs)) ** 0.5
            rows.append({"params": p, "mean_auc": mean, "std_auc": std})
        best = max(range(len(rows)), key=lambda i: (rows[i]["mean_auc"], -i))
        for i, r in enumerate(rows):
            r["best"] = i == best
        results.append(rows)
    return results


def cross_validate(prepared_train: DataFrame, prep: PP.PreprocessModel, kind: str,
                   candidates: list[dict], folds: int, seed: int = 88, fold_seed: int = 88,
                   parallelism: int = FIT_PARALLELISM) -> list[dict]:
    """Mean and population deviation of held-out AUC per candidate of one kind of model."""
    return search(prepared_train, prep, [(kind, candidates, folds)], seed, fold_seed, parallelism)[0]


def draw_candidates(spec: dict, draws: int, seed: int = 42) -> list[dict]:
    """``draws`` distinct candidates of the grid, fixed by the seed."""
    full = grid(spec)
    idx = random.Random(seed).sample(range(len(full)), min(draws, len(full)))
    return [full[i] for i in idx]


def importances(pm: PipelineModel) -> list[float]:
    m = pm.stages[-1]
    if hasattr(m, "featureImportances"):
        return [float(x) for x in m.featureImportances.toArray()]
    return [abs(float(x)) for x in m.coefficients.toArray()]


def permutation_drop(model, rows: DataFrame, inputs: list[str], repeats: int = 10, seed: int = 42,
                     keys=KEYS) -> DataFrame:
    """Accuracy at threshold 0.5 that ``model`` loses when one input takes values of other rows.

    Each repeat pairs every row with a random row, and that pairing serves all
    inputs. Values are swapped and scored in the stage that pairs the rows, and
    only where they differ, as nothing else can change a prediction. Returns
    (feature, importance_mean, importance_std) in the order of ``inputs``;
    without rows every value is 0.
    """
    def right(df: DataFrame) -> DataFrame:
        hit = (vector_to_array("probability")[1] > 0.5).cast("int") == F.col("label")
        return model.transform(df).withColumn("_hit", F.coalesce(hit, F.lit(False)).cast("int"))

    own = F.array(*[F.col(c).cast("double") for c in inputs])
    base = (right(rows.select(*keys, "label", own.alias("_own"), array_to_vector(own).alias("features")))
            .select(*keys, "label", "_own", F.col("_hit").alias("_before_hit")).checkpoint())
    n, each = base.count(), F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("_repeat")
    givers = (label_rank(base.select(each, *keys, "_own"), "_repeat", seed, ["_repeat", *keys])
              .select("_repeat", "_rank", F.col("_own").alias("_other")))
    takers = (label_rank(base.withColumn("_all", F.lit(0)), "_all", seed, keys)
              .select(each, "_rank", "label", "_own", "_before_hit"))
    differs = F.filter(F.sequence(F.lit(0), F.lit(len(inputs) - 1)), lambda i: F.get("_own", i) != F.get("_other", i))
    swapped = F.transform("_own", lambda x, i: F.when(i == F.col("_input"), F.get("_other", i)).otherwise(x))
    moved = (takers.join(givers, ["_repeat", "_rank"]).select("*", F.explode(differs).alias("_input"))
             .select("_repeat", "_input", "label", "_before_hit", array_to_vector(swapped).alias("features")))
    lost = right(moved).groupBy("_input", "_repeat").agg((F.sum(F.col("_before_hit") - F.col("_hit")) / n).alias("_lost"))
    names = rows.sparkSession.createDataFrame(list(enumerate(inputs)), "_input int, feature string")
    drop = F.coalesce("_lost", F.lit(0.0))
    return (names.select("*", each).join(lost, ["_input", "_repeat"], "left").groupBy("_input", "feature")
            .agg(F.avg(drop).alias("importance_mean"), F.stddev_pop(drop).alias("importance_std"))
            .orderBy("_input").drop("_input"))
