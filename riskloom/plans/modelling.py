"""Model jobs: preprocessing fits, classifiers, tuning, importance, registry and scoring.

For a run date D the training table is split in time (train, test, oot);
preprocessing is fitted on train only and applied to every split. The split
and preprocessed tables are checkpointed to the shared folder once per job,
since fitting scans them many times.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import evaluate as E
from riskloom.operators import models as M
from riskloom.operators import preprocess as PP
from riskloom.operators import profile as PR
from riskloom.operators.split import add_months, assign_time_split, split_calendar
from riskloom.plans.gold import Tables
from riskloom.schema import FEATURES
from riskloom.sources import store

DEFAULT_RUN = "2024-07-01"
KEYS = ["Customer_ID", "snapshot_date"]
NUMERIC_INPUTS = [name for _, grp, name in PP.lineage() if grp != "passthrough"]


def _d(x) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


class Training:
    """Split, fitted preprocessing and preprocessed rows for one run date."""

    def __init__(self, spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN,
                 tables: Tables | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.run_date = _d(run_date)
        self.t = tables or Tables(spark, data_dir)
        store.shared_dir(spark)
        split = assign_time_split(self.t.training, self.run_date)
        self.split = split.select(*KEYS, "split", "label", *FEATURES).checkpoint(eager=True)
        self.train = self.split.filter(F.col("split") == "train")
        self.stats = PP.fit(self.train)
        self.prep = PP.PreprocessModel.from_stats(self.stats)
        self.prepared = (self.prep.transform(self.split)
                         .select(*KEYS, "split", "label", *PP.OUTPUT_COLUMNS).checkpoint(eager=True))
        self.prepared_train = self.prepared.filter(F.col("split") == "train")
        self.n_train = self.prepared_train.count()

    def fit(self, kind: str, params: dict, seed: int = 88) -> PipelineModel:
        return M.fit_pipeline(self.prepared_train.drop("split"), self.prep, kind, params, seed, self.n_train)

    def scored(self, pm: PipelineModel) -> DataFrame:
        return M.score_prepared(pm, self.prepared).select(*KEYS, "split", "label", "probability")


# ---------------------------------------------------------------- preprocessing

def preprocessing_statistics(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Fill value, clip bounds, log decision and scaling moments of each numeric input."""
    tr = Training(spark, data_dir, run_date)
    rows = [(s.column, s.grp, s.fill, s.lower, s.upper, s.skewness, s.log_applied, s.shift, s.mean, s.std)
            for s in tr.stats]
    return spark.createDataFrame(rows, "column string, grp string, fill double, lower double, upper double, "
                                       "skewness double, log_applied boolean, shift double, mean double, "
                                       "std double")


def fit_preprocessing(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """The 80 model inputs of every split row, preprocessed with statistics fitted on train."""
    return Training(spark, data_dir, run_date).prepared


def preprocessing_lineage(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Position, recipe group and name of each model input."""
    return spark.createDataFrame(PP.lineage(), "position int, grp string, feature string")


def invert_log_transform(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Log-transformed values of skewed inputs and their exact inverse, per train row."""
    tr = Training(spark, data_dir, run_date)
    logged = [s for s in tr.stats if s.log_applied]
    if not logged:
        return spark.createDataFrame([], "Customer_ID string, snapshot_date date, column string, x double, "
                                         "t double, restored double")
    arr = F.array(*[F.struct(F.lit(s.column).alias("column"),
                             PP.clipped(s, PP.filled(s)).alias("x"),
                             PP.logged(s, PP.clipped(s, PP.filled(s))).alias("t"),
                             PP.unlogged(s, PP.logged(s, PP.clipped(s, PP.filled(s)))).alias("restored"))
                    for s in logged])
    return (tr.train.select(*KEYS, F.explode(arr).alias("_r"))
            .select(*KEYS, "_r.column", "_r.x", "_r.t", "_r.restored")
            .filter(F.col("x").isNotNull()))


def skew_change(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Population skewness of each numeric input before and after preprocessing, graded."""
    tr = Training(spark, data_dir, run_date)
    before = PR.moments(PR.long_form(tr.train, NUMERIC_INPUTS)).select("column", F.col("skewness").alias("b"))
    after = PR.moments(PR.long_form(tr.prepared_train, NUMERIC_INPUTS)).select("column", F.col("skewness").alias("a"))
    order = spark.createDataFrame(list(enumerate(NUMERIC_INPUTS)), "_o int, column string")
    j = before.join(after, "column").join(order, "column")
    sb, sa = F.coalesce("b", F.lit(0.0)), F.coalesce("a", F.lit(0.0))
    imp = F.abs(sb) - F.abs(sa)
    grade = (F.when(F.abs(sa) < 0.5, "much better").when(imp > 0.2, "better")
             .when(imp > -0.1, "similar").otherwise("worse"))
    band = F.when(F.abs(sa) > 1, "high").when(F.abs(sa) > 0.5, "moderate").otherwise("low")
    return j.orderBy("_o").select("column", sb.alias("skew_before"), sa.alias("skew_after"),
                                  imp.alias("improvement"), grade.alias("grade"), band.alias("band"))


def outlier_change(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN, k: float = 1.5) -> DataFrame:
    """Share of IQR outliers of each numeric input before and after preprocessing."""
    tr = Training(spark, data_dir, run_date)
    n = tr.n_train
    b = PR.outliers_iqr(tr.train, NUMERIC_INPUTS, k).select("column", F.col("outliers").alias("ob"))
    a = PR.outliers_iqr(tr.prepared_train, NUMERIC_INPUTS, k).select("column", F.col("outliers").alias("oa"))
    order = spark.createDataFrame(list(enumerate(NUMERIC_INPUTS)), "_o int, column string")
    sb = F.col("ob") / F.lit(n) if n else F.lit(None).cast("double")
    sa = F.col("oa") / F.lit(n) if n else F.lit(None).cast("double")
    return (b.join(a, "column").join(order, "column").orderBy("_o")
            .select("column", sb.alias("share_before"), sa.alias("share_after"), (sb - sa).alias("reduction")))


# ---------------------------------------------------------------- classifiers

def _train_and_score(spark, data_dir, run_date, kind, params) -> DataFrame:
    tr = Training(spark, data_dir, run_date)
    pm = tr.fit(kind, params)
    return tr.scored(pm).select(*KEYS, "split", "probability")


def train_boosted_trees(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Gradient-boosted trees (100 trees, depth 4, rate 0.1, sampling 0.8) scored on every split."""
    return _train_and_score(spark, data_dir, run_date, "boosted", M.BOOSTED_DEFAULT)


def train_logistic(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """L2-penalised logistic regression (C = 1) scored on every split."""
    return _train_and_score(spark, data_dir, run_date, "logistic", M.LOGISTIC_DEFAULT)


def train_random_forest(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Random forest (100 trees, depth 10, sqrt features, bootstrap) scored on every split."""
    return _train_and_score(spark, data_dir, run_date, "forest", M.FOREST_DEFAULT)


_CV_SCHEMA = "model string, params string, mean_auc double, std_auc double, best boolean"


def _best(results: list[dict]) -> dict:
    return next(r["params"] for r in results if r["best"])


def _cv_rows(model: str, results: list[dict]) -> list[tuple]:
    return [(model, M.params_text(r["params"]), r["mean_auc"], r["std_auc"], r["best"]) for r in results]


def grid_search_cv(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN, folds: int = 3,
                   seed: int = 88) -> DataFrame:
    """Stratified cross-validated AUC over full grids for logistic regression and boosted trees."""
    tr = Training(spark, data_dir, run_date)
    grids = {"logistic": M.grid(M.LOGISTIC_GRID), "boosted": M.grid(M.BOOSTED_GRID)}
    found = M.search(tr.prepared_train.drop("split"), tr.prep, [(kind, candidates, folds) for kind, candidates in grids.items()], seed, seed)
    M.run_parallel([partial(tr.fit, kind, _best(res), seed) for kind, res in zip(grids, found)])
    return spark.createDataFrame([row for kind, res in zip(grids, found) for row in _cv_rows(kind, res)], _CV_SCHEMA)


def random_search_cv(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN, draws: int = 2,
                     folds: int = 2, seed: int = 42) -> DataFrame:
    """Cross-validated AUC of a seeded random sample of the forest grid; refits the best."""
    tr = Training(spark, data_dir, run_date)
    cands = M.draw_candidates(M.FOREST_GRID, draws, seed)
    res = M.cross_validate(tr.prepared_train.drop("split"), tr.prep, "forest", cands, folds, seed, seed)
    tr.fit("forest", _best(res), seed)
    return spark.createDataFrame(_cv_rows("forest", res), _CV_SCHEMA)


def learning_curve(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN, folds: int = 5,
                   seed: int = 88) -> DataFrame:
    """Train and validation AUC of a 100-tree forest on nested 10%..100% samples of each fold."""
    tr = Training(spark, data_dir, run_date)
    data = M.stratified_folds(tr.prepared_train.drop("split"), folds, seed)
    data = data.withColumn("_u", (F.xxhash64(F.lit(seed + 1), *KEYS).bitwiseAND(F.lit((1 << 53) - 1))
                                  .cast("double") / float(1 << 53))).checkpoint(eager=True)
    fracs = [round(0.1 * i, 1) for i in range(1, 11)]

    def task(k, f):
        def run():
            held_out = F.col("fold") == k
            used = data.filter(held_out | (F.col("_u") < f)) if f < 1.0 else data
            sample = used.filter(~held_out)
            n = sample.count()
            if n == 0:
                return None
            pm = M.fit_pipeline(sample.drop("fold", "_u"), tr.prep, "forest", M.FOREST_DEFAULT, seed, n)
            scored = M.score_prepared(pm, used).select(held_out.alias("held_out"), F.col("probability").alias("score"), "label")
            auc = {r["held_out"]: r["auc"] for r in E.auc(scored, ["held_out"]).collect()}
            return n, *(0.5 if auc.get(side) is None else auc[side] for side in (False, True))
        return run

    largest_first = [(k, f) for f in reversed(fracs) for k in range(folds)]  # so that none of them runs last and alone
    results = M.run_parallel([task(k, f) for k, f in largest_first])
    per = {f: {"n": [], "tr": [], "va": []} for f in fracs}
    for (_, f), res in zip(largest_first, results):
        if res is not None:
            per[f]["n"].append(res[0])
            per[f]["tr"].append(res[1])
            per[f]["va"].append(res[2])

    def ms(xs):
        if not xs:
            return None, None
        m = sum(xs) / len(xs)
        return m, (sum((x - m) ** 2 for x in xs) / len(xs)) ** 0.5

    rows = []
    for f in fracs:
        n_m, _ = ms(per[f]["n"])
        tm, ts = ms(per[f]["tr"])
        vm, vs = ms(per[f]["va"])
        rows.append([f, n_m, tm, ts, vm, vs])
    last = rows[-1]
    verdict = ("overfit" if last[2] is not None and last[4] is not None and last[2] - last[4] > 0.05
               else "underfit" if last[4] is not None and last[4] < 0.65 else "good")
    return spark.createDataFrame([tuple(r) + (verdict,) for r in rows],
                                 "fraction double, train_rows double, train_auc_mean double, train_auc_std double, "
                                 "val_auc_mean double, val_auc_std double, verdict string")


# ---------------------------------------------------------------- importance

def _importance_frame(spark, values: list[float]) -> DataFrame:
    rows = [(name, grp, float(v)) for (_, grp, name), v in zip(PP.lineage(), values)]
    df = spark.createDataFrame(rows, "feature string, grp string, importance double")
    w = Window.orderBy(F.desc("importance"), "feature")
    return df.withColumn("importance_rank", F.row_number().over(w)).orderBy("importance_rank")


def tree_importance(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Impurity importance of each model input from a 100-tree forest, named by lineage."""
    tr = Training(spark, data_dir, run_date)
    return _importance_frame(spark, M.importances(tr.fit("forest", M.FOREST_DEFAULT)))


def coefficient_importance(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Absolute logistic regression coefficient of each model input, named by lineage."""
    tr = Training(spark, data_dir, run_date)
    return _importance_frame(spark, M.importances(tr.fit("logistic", M.LOGISTIC_DEFAULT)))


def _permutation(tr: Training, pm: PipelineModel, repeats: int, seed: int) -> DataFrame:
    """Mean and deviation of test accuracy lost when one input is permuted among test rows."""
    test = tr.prepared.filter(F.col("split") == "test")
    return M.permutation_drop(pm.stages[-1], test, PP.OUTPUT_COLUMNS, repeats, seed)


def permutation_importance(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                           repeats: int = 10, seed: int = 42) -> DataFrame:
    """Test accuracy lost when each input is shuffled, for the 100-tree forest."""
    tr = Training(spark, data_dir, run_date)
    return _permutation(tr, tr.fit("forest", M.FOREST_DEFAULT), repeats, seed)


def importance_comparison(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                          n: int = 15) -> DataFrame:
    """Tree, coefficient and permutation importance of the forest's top inputs, side by side."""
    tr = Training(spark, data_dir, run_date)
    forest = tr.fit("forest", M.FOREST_DEFAULT)
    tree = _importance_frame(spark, M.importances(forest))
    coef = _importance_frame(spark, M.importances(tr.fit("logistic", M.LOGISTIC_DEFAULT)))
    perm = _permutation(tr, forest, 10, 42)
    top = tree.filter(F.col("importance_rank") <= n).select("feature", F.col("importance_rank").alias("tree_rank"))
    parts = [tree.select("feature", F.lit("tree").alias("method"), "importance"),
             coef.select("feature", F.lit("coefficient").alias("method"), "importance"),
             perm.select("feature", F.lit("permutation").alias("method"),
                         F.col("importance_mean").alias("importance"))]
    allm = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (allm.join(top, "feature").select("feature", "method", "importance", "tree_rank")
            .orderBy("tree_rank", "method"))


def importance_by_group(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Mean importance, size and top input of each recipe group (groups from lineage)."""
    imp = tree_importance(spark, data_dir, run_date)
    return (imp.groupBy("grp")
            .agg(F.count(F.lit(1)).cast("int").alias("features"), F.avg("importance").alias("mean_importance"),
                 F.min_by("feature", F.struct(-F.col("importance"), F.col("feature"))).alias("top_feature"))
            .orderBy("grp"))


# ---------------------------------------------------------------- registry and runs

def registry_dir(spark: SparkSession, data_dir: str) -> str:
    """Model registry folder for one source folder under the shared folder."""
    return store.source_dir(spark, data_dir, "models")


def version_name(kind: str, run_date) -> str:
    return f"{kind}_model_{_d(run_date).strftime('%Y_%m_%d')}"


_META_SCHEMA = ("model_version string, train_start date, train_end date, test_start date, test_end date, "
                "oot_start date, oot_end date, train_rows bigint, test_rows bigint, oot_rows bigint, "
                "train_default_rate double, test_default_rate double, oot_default_rate double, "
                "train_auc double, test_auc double, oot_auc double, gini_oot double, "
                "params map<string,string>, created_at timestamp")


def save_model(spark: SparkSession, data_dir: str, tr: Training, kind: str, pm: PipelineModel,
               params: dict) -> DataFrame:
    """Save the pipeline and a metadata row under the dated version name."""
    name = version_name(kind, tr.run_date)
    root = registry_dir(spark, data_dir)
    pm.write().overwrite().save(os.path.join(root, name))
    cal = split_calendar(tr.run_date)
    scored = tr.scored(pm)
    a = {r["split"]: r["auc"] for r in E.auc(scored.withColumnRenamed("probability", "score"), ["split"]).collect()}
    summ = {r["split"]: r for r in tr.prepared.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.bround(F.avg("label"), 2).alias("rate")).collect()}

    def g(s, k):
        return summ[s][k] if s in summ else (0 if k == "rows" else None)
    row = (name, cal.train_start, cal.train_end, cal.test_start, cal.test_end, cal.oot_start, cal.oot_end,
           g("train", "rows"), g("test", "rows"), g("oot", "rows"),
           g("train", "rate"), g("test", "rate"), g("oot", "rate"),
           a.get("train"), a.get("test"), a.get("oot"),
           None if a.get("oot") is None else 2 * a["oot"] - 1,
           {k: str(v) for k, v in params.items()}, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    meta = spark.createDataFrame([row], _META_SCHEMA)
    meta.write.mode("overwrite").parquet(os.path.join(root, name + "_meta"))
    return spark.read.schema(meta.schema).parquet(os.path.join(root, name + "_meta"))


def load_model(spark: SparkSession, data_dir: str, version: str) -> PipelineModel:
    return PipelineModel.load(os.path.join(registry_dir(spark, data_dir), version))


def _check_reloaded(spark: SparkSession, data_dir: str, tr: Training, kind: str, oot_auc: float | None) -> None:
    """Raise unless the saved model's OOT scores reach the recorded AUC again."""
    scored = M.score(load_model(spark, data_dir, version_name(kind, tr.run_date)), tr.split.filter(F.col("split") == "oot"))
    again = E.auc(scored.withColumnRenamed("probability", "score"), ["split"]).first()
    again = None if again is None else again["auc"]
    if (again is None) != (oot_auc is None) or again is not None and abs(again - oot_auc) > 1e-9:
        raise RuntimeError(f"the reloaded {kind} model has OOT AUC {again}, recorded is {oot_auc}")


def register_model(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                   kind: str = "boosted") -> DataFrame:
    """Save a trained model with preprocessing and metadata; reload it and check the OOT scores.

    A model that the monthly training has saved for the run date is kept: it
    is only reloaded and must reach its recorded OOT AUC again.
    """
    tr = Training(spark, data_dir, run_date)
    path = os.path.join(registry_dir(spark, data_dir), version_name(kind, tr.run_date))
    if store.exists(spark, path + "_meta/_SUCCESS"):
        meta = spark.read.schema(_META_SCHEMA).parquet(path + "_meta")
        _check_reloaded(spark, data_dir, tr, kind, meta.first()["oot_auc"])
        return meta
    params = {"boosted": M.BOOSTED_DEFAULT, "logistic": M.LOGISTIC_DEFAULT, "forest": M.FOREST_DEFAULT}[kind]
    pm = tr.fit(kind, params)
    meta = save_model(spark, data_dir, tr, kind, pm, params)
    reloaded = load_model(spark, data_dir, version_name(kind, tr.run_date))
    oot = tr.split.filter(F.col("split") == "oot")
    before = M.score(pm, oot).select(*KEYS, F.col("probability").alias("_a"))
    after = M.score(reloaded, oot).select(*KEYS, F.col("probability").alias("_b"))
    diff = before.join(after, KEYS).agg(F.max(F.abs(F.col("_a") - F.col("_b"))).alias("d")).first()["d"]
    if diff is not None and diff > 1e-12:
        raise RuntimeError(f"reloaded model scores differ by {diff}")
    return meta


def ensure_model(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN, kind: str = "boosted") -> PipelineModel:
    """Load the saved version for the run date, training and registering it when absent."""
    path = os.path.join(registry_dir(spark, data_dir), version_name(kind, run_date))
    if not store.exists(spark, path + "_meta/_SUCCESS"):  # metadata is saved last
        register_model(spark, data_dir, str(_d(run_date)), kind)
    return load_model(spark, data_dir, version_name(kind, run_date))


def train_monthly_models(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                         folds: int = 3) -> DataFrame:
    """Tune and fit boosted trees, logistic regression and a forest; AUC and Gini per split.

    Also writes the monitoring frames for the run date and saves every model
    under its version name; the boosted model is reloaded and must reproduce
    its OOT scores.
    """
    tr = Training(spark, data_dir, run_date)
    from riskloom.plans.monitoring import FRAME_COLUMNS
    mon = store.source_dir(spark, data_dir, "monitoring", "frames")
    frames = tr.split.filter(F.col("split") == "train").select(*FRAME_COLUMNS).withColumn("side", F.lit("baseline"))
    cur = tr.t.training.filter((F.col("snapshot_date") >= F.lit(tr.run_date))
                               & (F.col("snapshot_date") < F.lit(add_months(tr.run_date, 1))))
    frames = frames.unionByName(cur.select(*FRAME_COLUMNS).withColumn("side", F.lit("current")))
    store.write_partition(frames, mon, run_date=tr.run_date)
    searches = [("boosted", M.grid(M.BOOSTED_GRID), folds), ("logistic", M.grid(M.LOGISTIC_GRID), folds),
                ("forest", M.draw_candidates(M.FOREST_GRID, 2, 42), 2)]
    found = M.search(tr.prepared_train.drop("split"), tr.prep, searches, 88, 88)

    def fitted(kind: str, best: dict) -> DataFrame:
        pm = tr.fit(kind, best)
        save_model(spark, data_dir, tr, kind, pm, best)
        scored = tr.scored(pm).withColumnRenamed("probability", "score")
        return E.auc(scored, ["split"]).select(F.lit(kind).alias("model_name"), "split", "rows", "auc", (2 * F.col("auc") - 1).alias("gini"))

    res = reduce(DataFrame.unionByName, M.run_parallel([partial(fitted, kind, _best(r)) for (kind, _, _), r in zip(searches, found)])).checkpoint()
    for r in res.filter("model_name = 'boosted' and split = 'oot'").collect():
        _check_reloaded(spark, data_dir, tr, "boosted", r["auc"])
    return res.orderBy("model_name", "split")


def _scores_frame(pm: PipelineModel, rows: DataFrame, version: str, data_type) -> DataFrame:
    s = M.score(pm, rows)
    return s.select(*KEYS, F.lit(version).alias("model_name"), F.col("probability").alias("model_predictions"),
                    data_type.alias("data_type"))


def _write_scores(spark: SparkSession, data_dir: str, scores: DataFrame, version: str, run_date,
                  store_name: str = "predictions") -> DataFrame:
    path = os.path.join(registry_dir(spark, data_dir), store_name)
    out = scores.withColumn("run_date", F.lit(_d(run_date)))
    store.write_partition(out, path, ["data_type"], model_name=version, run_date=_d(run_date))
    back = spark.read.schema(out.schema).parquet(path)
    return back.filter((F.col("run_date") == F.lit(_d(run_date))) & (F.col("model_name") == version))


def score_month(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN, kind: str = "boosted",
                model_run_date: str | None = None, stores: str | None = None) -> DataFrame:
    """Score the training window and the run month with a saved model and store the scores.

    Features are built from the source tables. With ``stores``, a folder that
    the monthly data run has written, they are read from its feature store or,
    if that is absent, from its training table.
    """
    d = _d(run_date)
    pm = ensure_model(spark, data_dir, model_run_date or run_date, kind)
    version = version_name(kind, model_run_date or run_date)
    rows = (Tables(spark, data_dir).feature_store if stores is None else
            store.scan_first_available(spark, [os.path.join(stores, name) for name in ("feature_store", "training_table")]))
    dcol = F.col("snapshot_date")
    data_type = (F.when((dcol >= F.lit(add_months(d, -14))) & (dcol < F.lit(add_months(d, -2))), "training")
                 .when(dcol == F.lit(d), "current"))
    picked = rows.withColumn("_dt", data_type).filter(F.col("_dt").isNotNull())
    scores = _scores_frame(pm, picked, version, F.col("_dt"))
    stored = _write_scores(spark, data_dir, scores, version, d)
    return stored.select(*KEYS, "model_name", "model_predictions", "data_type")


def score_backfill(spark: SparkSession, data_dir: str, start: str = "2023-01-01", kind: str = "boosted",
                   model_run_date: str = DEFAULT_RUN) -> DataFrame:
    """Score every feature month from START to six months before the last label month."""
    t = Tables(spark, data_dir)
    last = t.labels.agg(F.max("snapshot_date").alias("m")).first()["m"]
    if last is None:
        return spark.createDataFrame([], "Customer_ID string, snapshot_date date, model_name string, "
                                         "model_predictions double, data_type string")
    pm = ensure_model(spark, data_dir, model_run_date, kind)
    version = version_name(kind, model_run_date)
    rows = t.feature_store.filter((F.col("snapshot_date") >= F.lit(_d(start)))
                                  & (F.col("snapshot_date") <= F.lit(add_months(last, -6))))
    scores = _scores_frame(pm, rows, version, F.lit("training"))
    stored = _write_scores(spark, data_dir, scores, version, _d(model_run_date), "backfill_predictions")
    return stored.filter(F.col("data_type") == "training").select(*KEYS, "model_name", "model_predictions",
                                                                  "data_type")


# Reference SQL (DuckDB dialect, raw tables as views) for the preprocessing fit of run date 2024-07-01.
def _fit_chain(c: str, r: PP.Recipe) -> str:
    """CTEs f0 (raw), f1 (filled), f2 (clipped), f3 (logged) and the fitted values of one column."""
    fill = ("(SELECT quantile_cont(x, 0.5) FROM f0)" if r.fill == "median" else
            "(SELECT x FROM f0 WHERE x IS NOT NULL GROUP BY x ORDER BY count(*) DESC, x LIMIT 1)")
    if r.clip[0] == "pct":
        bounds = f"SELECT quantile_cont(x, {r.clip[1]}) AS lo, quantile_cont(x, {r.clip[2]}) AS hi FROM f1"
    else:
        k = r.clip[1]
        bounds = (f"SELECT quantile_cont(x, 0.25) - {k} * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS lo, "
                  f"quantile_cont(x, 0.75) + {k} * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS hi FROM f1")
    thr = "NULL" if r.log_threshold is None else str(r.log_threshold)
    return f"""f0 AS (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS x FROM tr),
fv AS (SELECT {fill} AS fv),
f1 AS (SELECT coalesce(x, fv.fv) AS x FROM f0, fv),
b AS ({bounds}),
f2 AS (SELECT CASE WHEN x < b.lo THEN b.lo WHEN x > b.hi THEN b.hi ELSE x END AS x FROM f1, b),
mu AS (SELECT avg(x) AS mu, max(x) > min(x) AS varies, min(x) AS mn FROM f2),
sk AS (SELECT CASE WHEN mu.varies AND avg(power(x - mu.mu, 2)) > 0
                   THEN avg(power(x - mu.mu, 3)) / power(avg(power(x - mu.mu, 2)), 1.5) ELSE 0 END AS skew
       FROM f2, mu GROUP BY mu.varies),
dec AS (SELECT skew, coalesce({thr} IS NOT NULL AND abs(skew) > {thr}, false) AS log_applied FROM sk),
sh AS (SELECT dec.*, CASE WHEN dec.log_applied AND mu.mn < 0 THEN abs(mu.mn) + 1 ELSE 0.0 END AS shift FROM dec, mu),
f3 AS (SELECT CASE WHEN NOT sh.log_applied THEN x
                   WHEN sh.shift = 0 THEN CASE WHEN x + 1 > 0 THEN ln(x + 1) END
                   ELSE CASE WHEN x + sh.shift > 0 THEN ln(x + sh.shift) END END AS x FROM f2, sh)"""


def _numeric_recipes():
    return [(c, r) for r in PP.RECIPES if r.grp != "passthrough" for c in r.columns]


def _train_rows_sql() -> str:
    from riskloom.plans.profiling import TRAINING_TABLE_SQL
    return f"SELECT * FROM ({TRAINING_TABLE_SQL}) WHERE snapshot_date BETWEEN DATE '2023-05-01' AND DATE '2024-02-01'"


def _preprocessing_statistics_sql() -> str:
    parts = [f"""
SELECT * FROM (
WITH {_fit_chain(c, r)},
m AS (SELECT avg(x) AS mean, CASE WHEN stddev_pop(x) > 0 THEN stddev_pop(x) ELSE 1.0 END AS std FROM f3)
SELECT '{c}' AS "column", '{r.grp}' AS grp, fv.fv AS fill, b.lo AS lower, b.hi AS upper, sh.skew AS skewness,
       sh.log_applied, sh.shift, coalesce(m.mean, 0.0) AS mean, m.std
FROM fv, b, sh, m)""" for c, r in _numeric_recipes()]
    return f"WITH tr AS ({_train_rows_sql()})\n" + " UNION ALL ".join(parts)


def _skew_sql(rel: str) -> str:
    return (f"(SELECT CASE WHEN max(x) > min(x) AND avg(power(x - a, 2)) > 0 "
            f"THEN avg(power(x - a, 3)) / power(avg(power(x - a, 2)), 1.5) ELSE 0 END "
            f"FROM {rel}, (SELECT avg(x) AS a FROM {rel}) WHERE x IS NOT NULL)")


def _iqr_outliers_sql(rel: str) -> str:
    return (f"(SELECT count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) FROM {rel}, "
            f"(SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM {rel}) WHERE x IS NOT NULL)")


def _skew_change_sql() -> str:
    parts = [f"""
SELECT * FROM (
WITH {_fit_chain(c, r)},
v AS (SELECT {_skew_sql("f0")} AS sb, {_skew_sql("f3")} AS sa)
SELECT '{c}' AS "column", sb AS skew_before, sa AS skew_after, abs(sb) - abs(sa) AS improvement,
       CASE WHEN abs(sa) < 0.5 THEN 'much better' WHEN abs(sb) - abs(sa) > 0.2 THEN 'better'
            WHEN abs(sb) - abs(sa) > -0.1 THEN 'similar' ELSE 'worse' END AS grade,
       CASE WHEN abs(sa) > 1 THEN 'high' WHEN abs(sa) > 0.5 THEN 'moderate' ELSE 'low' END AS band
FROM v)""" for c, r in _numeric_recipes()]
    return f"WITH tr AS ({_train_rows_sql()})\n" + " UNION ALL ".join(parts)


def _outlier_change_sql() -> str:
    parts = [f"""
SELECT * FROM (
WITH {_fit_chain(c, r)},
v AS (SELECT {_iqr_outliers_sql("f0")} AS ob, {_iqr_outliers_sql("f3")} AS oa, (SELECT count(*) FROM tr) AS n)
SELECT '{c}' AS "column", ob / n AS share_before, oa / n AS share_after, ob / n - oa / n AS reduction FROM v)"""
             for c, r in _numeric_recipes()]
    return f"WITH tr AS ({_train_rows_sql()})\n" + " UNION ALL ".join(parts)


SKEW_CHANGE_SQL = _skew_change_sql()
OUTLIER_CHANGE_SQL = _outlier_change_sql()

PREPROCESSING_STATISTICS_SQL = _preprocessing_statistics_sql()


def _invert_log_sql() -> str:
    longs = " UNION ALL ".join(
        f"SELECT Customer_ID, snapshot_date, '{c}' AS col, "
        f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v FROM tr"
        for c, _ in _numeric_recipes())
    return f"""
WITH tr AS ({_train_rows_sql()}),
st AS ({PREPROCESSING_STATISTICS_SQL}),
l AS ({longs}),
x AS (SELECT l.Customer_ID, l.snapshot_date, st."column", st.shift,
             CASE WHEN coalesce(l.v, st.fill) < st.lower THEN st.lower
                  WHEN coalesce(l.v, st.fill) > st.upper THEN st.upper ELSE coalesce(l.v, st.fill) END AS x
      FROM l JOIN st ON st."column" = l.col WHERE st.log_applied),
t AS (SELECT *, CASE WHEN shift = 0 THEN CASE WHEN x + 1 > 0 THEN ln(x + 1) END
                     ELSE CASE WHEN x + shift > 0 THEN ln(x + shift) END END AS t FROM x WHERE x IS NOT NULL)
SELECT Customer_ID, snapshot_date, "column", x, t,
       CASE WHEN shift = 0 THEN exp(t) - 1 ELSE exp(t) - shift END AS restored
FROM t
"""


INVERT_LOG_TRANSFORM_SQL = _invert_log_sql()


def _fit_preprocessing_sql() -> str:
    from riskloom.plans.profiling import TRAINING_TABLE_SQL
    numeric = [c for _, grp, c in PP.lineage() if grp != "passthrough"]
    fields = ("fill", "lower", "upper", "log_applied", "shift", "mean", "std")
    pivot = ", ".join(f"max({f}) FILTER (WHERE \"column\" = '{c}') AS {c}__{f}" for c in numeric for f in fields)

    def raw(c):
        return f"(CASE WHEN isnan(CAST(t.{c} AS DOUBLE)) THEN NULL ELSE CAST(t.{c} AS DOUBLE) END)"
    def clip(c):
        x = f"coalesce({raw(c)}, s.{c}__fill)"
        return (f"CASE WHEN {x} < s.{c}__lower THEN s.{c}__lower WHEN {x} > s.{c}__upper THEN s.{c}__upper "
                f"ELSE {x} END AS {c}")
    clipped = ", ".join(clip(c) for c in numeric)
    logged = ", ".join(
        f"CASE WHEN NOT s.{c}__log_applied THEN a.{c} "
        f"WHEN s.{c}__shift = 0 THEN (CASE WHEN a.{c} + 1 > 0 THEN ln(a.{c} + 1) END) "
        f"ELSE (CASE WHEN a.{c} + s.{c}__shift > 0 THEN ln(a.{c} + s.{c}__shift) END) END AS {c}__l"
        for c in numeric)
    outs = []
    for _, grp, c in PP.lineage():
        if grp == "passthrough":
            outs.append(f"coalesce(CASE WHEN isnan(CAST(b.{c} AS DOUBLE)) THEN NULL ELSE CAST(b.{c} AS DOUBLE) END, 0.0) AS {c}")
        else:
            outs.append(f"coalesce((b.{c}__l - s.{c}__mean) / s.{c}__std, 0.0) AS {c}")
    passthrough = [c for _, grp, c in PP.lineage() if grp == "passthrough"]
    return f"""
WITH st AS ({PREPROCESSING_STATISTICS_SQL}),
s AS (SELECT {pivot} FROM st),
t AS (SELECT *, CASE WHEN snapshot_date BETWEEN DATE '2023-05-01' AND DATE '2024-02-01' THEN 'train'
                     WHEN snapshot_date BETWEEN DATE '2024-03-01' AND DATE '2024-04-01' THEN 'test'
                     ELSE 'oot' END AS split
      FROM ({TRAINING_TABLE_SQL}) WHERE snapshot_date BETWEEN DATE '2023-05-01' AND DATE '2024-06-01'),
a AS (SELECT t.Customer_ID, t.snapshot_date, t.split, t.label, {", ".join("t." + c for c in passthrough)}, {clipped}
      FROM t, s),
b AS (SELECT a.Customer_ID, a.snapshot_date, a.split, a.label, {", ".join("a." + c for c in passthrough)},
             {logged}
      FROM a, s)
SELECT b.Customer_ID, b.snapshot_date, b.split, b.label, {", ".join(outs)}
FROM b, s
"""


FIT_PREPROCESSING_SQL = _fit_preprocessing_sql()
