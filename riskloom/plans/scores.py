"""Evaluation jobs over stored model scores joined to realised labels.

A stored score is labelled by the label store row of the same customer
dated ``mob`` months after the scored application month; unlabelled scores
are left out. Model run dates come from the version name suffix
(``{name}_model_YYYY_MM_DD``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import evaluate as E
from riskloom.plans.gold import Tables

GROUP = ["model_name", "data_type"]


def labelled_scores(t: Tables, mob: int = 6) -> DataFrame:
    """Distinct stored scores with their realised label (one per customer and label month)."""
    labels = (t.labels.groupBy("Customer_ID", F.col("snapshot_date").alias("_ld"))
              .agg(F.max("label").alias("label")))
    s = t.scores.withColumn("_ld", F.add_months("snapshot_date", mob))
    return (s.join(labels, ["Customer_ID", "_ld"])
            .select("Customer_ID", "snapshot_date", "model_name", "data_type", "run_date",
                    F.col("model_predictions").alias("score"), "label"))


def model_run_date(model_name: F.Column) -> F.Column:
    """Run date encoded in a model version name's ``YYYY_MM_DD`` suffix."""
    return F.try_to_timestamp(F.regexp_extract(model_name, r"(\d{4}_\d{2}_\d{2})$", 1),
                              F.lit("yyyy_MM_dd")).cast("date")


def with_eval_split(scored: DataFrame) -> DataFrame:
    """Split of each labelled score relative to its model's run date R.

    train: training rows dated R-14 to R-5 months; test: R-4 and R-3 months;
    current: current rows. Other rows get no split and are dropped.
    """
    r = model_run_date(F.col("model_name"))
    d = F.col("snapshot_date")
    split = (F.when((F.col("data_type") == "training") & d.between(F.add_months(r, -14), F.add_months(r, -5)),
                    "train")
             .when((F.col("data_type") == "training") & d.between(F.add_months(r, -4), F.add_months(r, -3)),
                   "test")
             .when(F.col("data_type") == "current", "current"))
    return scored.withColumn("split", split).filter(F.col("split").isNotNull())


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC and Gini of stored scores per model and data type."""
    a = E.auc(labelled_scores(Tables(spark, data_dir)), GROUP)
    return a.select(*GROUP, "rows", "positives", "auc", (2 * F.col("auc") - 1).alias("gini")).orderBy(*GROUP)


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC from 1,024 score buckets of equal size per model and data type."""
    a = E.approximate_auc(labelled_scores(Tables(spark, data_dir)), GROUP)
    return a.select(*GROUP, "rows", "positives", "auc").orderBy(*GROUP)


def f1_accuracy(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, F1 and accuracy at a 0.5 threshold per model and data type."""
    return E.confusion(labelled_scores(Tables(spark, data_dir)), GROUP, threshold=threshold).orderBy(*GROUP)


def precision_lift_at_top(spark: SparkSession, data_dir: str, pct: float = 10.0) -> DataFrame:
    """Default rate in the top-scored tenth and its lift over the base rate."""
    return E.precision_lift(labelled_scores(Tables(spark, data_dir)), GROUP, pct).orderBy(*GROUP)


def _split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = with_eval_split(labelled_scores(Tables(spark, data_dir)))
    by = ["model_name", "split"]
    a = E.auc(s, by)
    c = E.confusion(s, by)
    p = E.precision_lift(s, by)
    return (a.join(c.select(*by, "f1", "accuracy"), by)
            .join(p.select(*by, F.col("precision").alias("precision_at_10"),
                           F.col("lift").alias("lift_at_10")), by))


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, Gini, F1, accuracy, precision and lift at the top tenth per model and split."""
    m = _split_metrics(spark, data_dir)
    order = F.when(F.col("split") == "train", 0).when(F.col("split") == "test", 1).otherwise(2)
    return (m.select("model_name", "split", "rows", F.bround("auc", 4).alias("auc"),
                     F.bround(2 * F.col("auc") - 1, 4).alias("gini"), F.bround("f1", 4).alias("f1"),
                     F.bround("accuracy", 4).alias("accuracy"),
                     F.bround("precision_at_10", 4).alias("precision_at_10"),
                     F.bround("lift_at_10", 2).alias("lift_at_10"), order.alias("_o"))
            .orderBy("model_name", "_o").drop("_o"))


def _auc_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    s = with_eval_split(labelled_scores(Tables(spark, data_dir)))
    return E.auc(s, ["model_name", "split"]).select("model_name", "split", "auc")


def performance_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative AUC drops between splits with overfitting and stability grades."""
    wide = (_auc_by_split(spark, data_dir).groupBy("model_name")
            .pivot("split", ["train", "test", "current"]).agg(F.first("auc")))
    tr, te, cu = F.col("train"), F.col("test"), F.col("current")
    out = wide.filter(tr.isNotNull() & te.isNotNull() & cu.isNotNull()).select(
        "model_name", tr.alias("auc_train"), te.alias("auc_test"), cu.alias("auc_current"),
        (100 * (tr - te) / tr).alias("drop_train_test"),
        (100 * (te - cu) / te).alias("drop_test_current"),
        (100 * (tr - cu) / tr).alias("drop_train_current"))
    return out.select(
        "*",
        F.when(F.col("drop_train_test") > 5, "overfit").when(F.col("drop_train_test") < 1, "good")
        .otherwise("moderate").alias("fit"),
        F.when(F.col("drop_test_current") > 10, "degraded").when(F.col("drop_test_current") < 5, "stable")
        .otherwise("moderate").alias("stability"),
        (F.col("auc_train") - F.col("auc_test") > 0.05).alias("overfit_gap"),
        (F.col("auc_test") - F.col("auc_current") > 0.1).alias("unstable_gap"),
        (F.col("auc_current") < 0.65).alias("weak"),
    ).orderBy("model_name")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and Gini per model and split, a degradation grade and the best current model."""
    a = _auc_by_split(spark, data_dir)
    per_model = a.groupBy("model_name").agg(
        F.first(F.when(F.col("split") == "train", F.col("auc")), ignorenulls=True).alias("_tr"),
        F.first(F.when(F.col("split") == "current", F.col("auc")), ignorenulls=True).alias("_cu"))
    best = (per_model.filter(F.col("_cu").isNotNull())
            .agg(F.min_by("model_name", F.struct(-F.col("_cu"), F.col("model_name"))).alias("_best"))
            .first()["_best"])
    deg = F.col("_tr") - F.col("_cu")
    grade = (F.when(deg.isNull(), F.lit(None)).when(deg < 0.05, "EXCELLENT")
             .when(deg < 0.1, "GOOD").otherwise("POOR"))
    order = F.when(F.col("split") == "train", 0).when(F.col("split") == "test", 1).otherwise(2)
    return (a.join(per_model, "model_name")
            .select("model_name", "split", "auc", (2 * F.col("auc") - 1).alias("gini"),
                    deg.alias("degradation"), grade.alias("grade"),
                    ((F.col("model_name") == F.lit(best)) if best is not None
                     else F.lit(False)).alias("best"),
                    order.alias("_o"))
            .orderBy("model_name", "_o").drop("_o"))


# Reference SQL (DuckDB dialect, raw tables as views) for the stored-score metrics.
def _labelled_scores_sql() -> str:
    from riskloom.plans.loans import LABEL_STORE_SQL
    return f"""
WITH lab AS (SELECT Customer_ID, snapshot_date AS label_date, max(label) AS label
             FROM ({LABEL_STORE_SQL}) GROUP BY Customer_ID, snapshot_date),
s AS (SELECT DISTINCT ON (Customer_ID, snapshot_date, model_name, data_type) * FROM model_scores)
SELECT s.Customer_ID, s.snapshot_date, s.model_name, s.data_type, s.model_predictions AS score, lab.label
FROM s JOIN lab ON lab.Customer_ID = s.Customer_ID
               AND lab.label_date = CAST(s.snapshot_date + INTERVAL 6 MONTH AS DATE)
"""


LABELLED_SCORES_SQL = _labelled_scores_sql()

AUC_GINI_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL}),
r AS (SELECT *, avg(rn) OVER (PARTITION BY model_name, data_type, score) AS rk
      FROM (SELECT *, row_number() OVER (PARTITION BY model_name, data_type ORDER BY score) AS rn FROM t)),
g AS (SELECT model_name, data_type, count(*) AS rows, sum(label) AS p, count(*) - sum(label) AS n,
             sum(CASE WHEN label = 1 THEN rk ELSE 0 END) AS rsum
      FROM r GROUP BY model_name, data_type)
SELECT model_name, data_type, rows, CAST(p AS BIGINT) AS positives,
       CASE WHEN p > 0 AND n > 0 THEN (rsum - p * (p + 1) / 2) / (p * n) END AS auc,
       CASE WHEN p > 0 AND n > 0 THEN 2 * (rsum - p * (p + 1) / 2) / (p * n) - 1 END AS gini
FROM g
"""

F1_ACCURACY_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL}),
c AS (SELECT model_name, data_type,
             count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn,
             count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn
      FROM t GROUP BY model_name, data_type)
SELECT model_name, data_type, tp, fp, fn, tn,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM c
"""

PRECISION_LIFT_AT_TOP_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL}),
q AS (SELECT model_name, data_type, quantile_cont(score, 0.9) AS threshold FROM t GROUP BY 1, 2),
j AS (SELECT t.*, q.threshold FROM t JOIN q USING (model_name, data_type)),
a AS (SELECT model_name, data_type, count(*) AS rows, count(*) FILTER (WHERE score >= threshold) AS top_rows,
             any_value(threshold) AS threshold, avg(label) FILTER (WHERE score >= threshold) AS prec,
             avg(label) AS base_rate
      FROM j GROUP BY 1, 2)
SELECT model_name, data_type, rows, top_rows, threshold, coalesce(prec, 0) AS precision, base_rate,
       CASE WHEN top_rows = 0 THEN 1.0 WHEN base_rate = 0 THEN NULL ELSE coalesce(prec, 0) / base_rate END AS lift
FROM a
"""

_SPLIT_SCORES_SQL = f"""
WITH t AS ({LABELLED_SCORES_SQL}),
d AS (SELECT *, CAST(strptime(regexp_extract(model_name, '(\\d{{4}}_\\d{{2}}_\\d{{2}})$', 1), '%Y_%m_%d') AS DATE) AS rd
      FROM t)
SELECT *, CASE WHEN data_type = 'training' AND snapshot_date BETWEEN CAST(rd - INTERVAL 14 MONTH AS DATE)
                                                               AND CAST(rd - INTERVAL 5 MONTH AS DATE) THEN 'train'
               WHEN data_type = 'training' AND snapshot_date BETWEEN CAST(rd - INTERVAL 4 MONTH AS DATE)
                                                               AND CAST(rd - INTERVAL 3 MONTH AS DATE) THEN 'test'
               WHEN data_type = 'current' THEN 'current' END AS split
FROM d
"""

_SPLIT_AUC_SQL = f"""
WITH t AS (SELECT * FROM ({_SPLIT_SCORES_SQL}) WHERE split IS NOT NULL),
r AS (SELECT *, avg(rn) OVER (PARTITION BY model_name, split, score) AS rk
      FROM (SELECT *, row_number() OVER (PARTITION BY model_name, split ORDER BY score) AS rn FROM t)),
g AS (SELECT model_name, split, count(*) AS rows, sum(label) AS p, count(*) - sum(label) AS n,
             sum(CASE WHEN label = 1 THEN rk ELSE 0 END) AS rsum FROM r GROUP BY model_name, split)
SELECT model_name, split, rows, CASE WHEN p > 0 AND n > 0 THEN (rsum - p * (p + 1) / 2) / (p * n) END AS auc FROM g
"""

EVALUATE_SCORES_SQL = f"""
WITH t AS (SELECT * FROM ({_SPLIT_SCORES_SQL}) WHERE split IS NOT NULL),
a AS ({_SPLIT_AUC_SQL}),
c AS (SELECT model_name, split,
             count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn
      FROM t GROUP BY 1, 2),
q AS (SELECT model_name, split, quantile_cont(score, 0.9) AS thr, avg(label) AS base FROM t GROUP BY 1, 2),
p AS (SELECT t.model_name, t.split, count(*) FILTER (WHERE t.score >= q.thr) AS top,
             coalesce(avg(t.label) FILTER (WHERE t.score >= q.thr), 0) AS prec, any_value(q.base) AS base
      FROM t JOIN q ON t.model_name = q.model_name AND t.split = q.split GROUP BY 1, 2)
SELECT a.model_name, a.split, a.rows, round_even(a.auc, 4) AS auc, round_even(2 * a.auc - 1, 4) AS gini,
       round_even(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END, 4) AS f1,
       round_even((tp + tn) / (tp + fp + fn + tn), 4) AS accuracy, round_even(p.prec, 4) AS precision_at_10,
       round_even(CASE WHEN p.top = 0 THEN 1.0 WHEN p.base = 0 THEN NULL ELSE p.prec / p.base END, 2) AS lift_at_10
FROM a JOIN c ON a.model_name = c.model_name AND a.split = c.split
       JOIN p ON a.model_name = p.model_name AND a.split = p.split
"""

PERFORMANCE_STABILITY_SQL = f"""
WITH a AS ({_SPLIT_AUC_SQL}),
w AS (SELECT model_name, max(auc) FILTER (WHERE split = 'train') AS tr, max(auc) FILTER (WHERE split = 'test') AS te,
             max(auc) FILTER (WHERE split = 'current') AS cu FROM a GROUP BY model_name),
d AS (SELECT model_name, tr, te, cu, 100 * (tr - te) / tr AS dtt, 100 * (te - cu) / te AS dtc, 100 * (tr - cu) / tr AS dtr
      FROM w WHERE tr IS NOT NULL AND te IS NOT NULL AND cu IS NOT NULL)
SELECT model_name, tr AS auc_train, te AS auc_test, cu AS auc_current, dtt AS drop_train_test,
       dtc AS drop_test_current, dtr AS drop_train_current,
       CASE WHEN dtt > 5 THEN 'overfit' WHEN dtt < 1 THEN 'good' ELSE 'moderate' END AS fit,
       CASE WHEN dtc > 10 THEN 'degraded' WHEN dtc < 5 THEN 'stable' ELSE 'moderate' END AS stability,
       tr - te > 0.05 AS overfit_gap, te - cu > 0.1 AS unstable_gap, cu < 0.65 AS weak
FROM d
"""

COMPARE_MODELS_SQL = f"""
WITH a AS ({_SPLIT_AUC_SQL}),
m AS (SELECT model_name, max(auc) FILTER (WHERE split = 'train') AS tr, max(auc) FILTER (WHERE split = 'current') AS cu
      FROM a GROUP BY model_name),
b AS (SELECT model_name FROM m WHERE cu IS NOT NULL ORDER BY cu DESC, model_name LIMIT 1)
SELECT a.model_name, a.split, a.auc, 2 * a.auc - 1 AS gini, m.tr - m.cu AS degradation,
       CASE WHEN m.tr - m.cu IS NULL THEN NULL WHEN m.tr - m.cu < 0.05 THEN 'EXCELLENT'
            WHEN m.tr - m.cu < 0.1 THEN 'GOOD' ELSE 'POOR' END AS grade,
       a.model_name IN (SELECT model_name FROM b) AS best
FROM a JOIN m ON a.model_name = m.model_name
"""
