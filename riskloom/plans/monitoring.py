"""Monthly monitoring jobs: drift reports, data summaries and check suites.

For run date D the baseline frame is the train split of the time split for
D and the current frame is the training table's rows of D's month; both
keep the 81 monitored features, ``label`` and ``snapshot_date``. Prediction
drift compares a stored model's ``training`` scores with its ``current``
scores. Both frames are checkpointed to the shared folder at the start of a
job because every report scans them several times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators import checks as K
from riskloom.operators import drift as Dr
from riskloom.operators.split import add_months, split_calendar
from riskloom.plans.gold import Tables
from riskloom.schema import MONITORED_FEATURES
from riskloom.sources import store

FRAME_COLUMNS = MONITORED_FEATURES + ["label", "snapshot_date"]
DEFAULT_RUN = "2024-06-01"
DEFAULT_SCORE_MODEL = "boosted_model_2024_12_01"
DEFAULT_REPORT_MODEL = "boosted_model_2024_06_01"


def _d(x) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


class Frames:
    """Baseline and current frames for one run date (and a model's score frames)."""

    def __init__(self, spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN,
                 model: str | None = None, tables: Tables | None = None):
        self.spark = spark
        self.run_date = _d(run_date)
        self.t = tables or Tables(spark, data_dir)
        self.model = model
        store.shared_dir(spark)
        d = self.run_date
        cal = split_calendar(d)
        dcol = F.col("snapshot_date")
        side = (F.when(dcol.between(F.lit(cal.train_start), F.lit(cal.train_end)), Dr.BASE)
                .when((dcol >= F.lit(d)) & (dcol < F.lit(add_months(d, 1))), Dr.CUR))
        both = (self.t.training.withColumn("_side", side).filter(F.col("_side").isNotNull())
                .select("_side", *FRAME_COLUMNS).checkpoint(eager=True))
        self.both = both
        self.base = both.filter(F.col("_side") == Dr.BASE).drop("_side")
        self.cur = both.filter(F.col("_side") == Dr.CUR).drop("_side")
        counts = {r["_side"]: r["n"] for r in both.groupBy("_side").agg(F.count(F.lit(1)).alias("n")).collect()}
        self.base_rows = counts.get(Dr.BASE, 0)
        self.cur_rows = counts.get(Dr.CUR, 0)
        self.memo: dict = {}
        self._score_frames: dict = {}

    def checked(self, side: DataFrame) -> DataFrame:
        """Frame with the date as a day number so every column compares as a number."""
        return side.withColumn("snapshot_date", F.unix_date("snapshot_date"))

    def scores(self, model: str | None = None) -> tuple[DataFrame, DataFrame]:
        m = model or self.model or DEFAULT_SCORE_MODEL
        if m not in self._score_frames:
            s = self.t.scores.filter(F.col("model_name") == m).select("data_type", "model_predictions")
            s = s.checkpoint(eager=True)
            self._score_frames[m] = (s.filter(F.col("data_type") == "training").select("model_predictions"),
                                     s.filter(F.col("data_type") == "current").select("model_predictions"))
        return self._score_frames[m]

    def once(self, key, compute):
        """Compute a per-run result once and reuse it across reports and suites."""
        if key not in self.memo:
            self.memo[key] = compute()
        return self.memo[key]


# ---------------------------------------------------------------- drift reports

def _label_psi(fr: Frames, threshold: float = 0.1) -> DataFrame:
    return Dr.psi_by_column(fr.base, fr.cur, ["label"], threshold).select(
        "column", "base_rows", "cur_rows", "psi", "drifted")


def label_psi(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
              threshold: float = 0.1) -> DataFrame:
    """Population stability index of the label between baseline and current month."""
    return _label_psi(Frames(spark, data_dir, run_date), threshold)


def _score_psi(fr: Frames, model: str, threshold: float = 0.3) -> DataFrame:
    b, c = fr.scores(model)
    return Dr.psi_by_column(b, c, ["model_predictions"], threshold).select(
        F.lit(model).alias("model_name"), "buckets", "base_rows", "cur_rows", "psi", "drifted")


def score_psi(spark: SparkSession, data_dir: str, model: str = DEFAULT_SCORE_MODEL,
              threshold: float = 0.3) -> DataFrame:
    """Population stability index of a stored model's scores, training window against run month."""
    t = Tables(spark, data_dir)
    s = t.scores.filter(F.col("model_name") == model)
    b = s.filter(F.col("data_type") == "training").select("model_predictions")
    c = s.filter(F.col("data_type") == "current").select("model_predictions")
    return Dr.psi_by_column(b, c, ["model_predictions"], threshold).select(
        F.lit(model).alias("model_name"), "buckets", "base_rows", "cur_rows", "psi", "drifted")


def _dataset_drift(fr: Frames, threshold: float = 0.3, share: float = 0.5) -> DataFrame:
    cols = MONITORED_FEATURES

    def compute():
        # one row per monitored column: the result is bounded by the schema
        return [(r["column"], r["method"], r["psi"], r["drifted"])
                for r in Dr.psi_by_column(fr.base, fr.cur, cols, threshold).collect()]
    rows = fr.once(("dataset_drift", threshold), compute)
    drifted = sum(1 for r in rows if r[3])
    frac = drifted / len(cols)
    return fr.spark.createDataFrame(
        [r + (drifted, frac, frac >= share) for r in rows],
        "column string, method string, psi double, drifted boolean, drifted_columns int, "
        "drifted_share double, dataset_drifted boolean")


def dataset_drift(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                  threshold: float = 0.3, share: float = 0.5) -> DataFrame:
    """PSI of every monitored feature and the count and share of drifted columns."""
    return _dataset_drift(Frames(spark, data_dir, run_date), threshold, share)


def column_summary(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Per side and column: counts, missing, distinct, moments, quartiles, most common value."""
    fr = Frames(spark, data_dir, run_date)
    return Dr.column_summary(fr.base, fr.cur, MONITORED_FEATURES + ["label"])


def column_distribution(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                        col: str = "label") -> DataFrame:
    """Bucket counts of one monitored column on each side."""
    fr = Frames(spark, data_dir, run_date)
    return Dr.distribution(fr.base, fr.cur, col)


def _column_quantiles(fr: Frames, model: str) -> DataFrame:
    lab = Dr.side_quantiles({Dr.BASE: fr.base, Dr.CUR: fr.cur}, "label", [0.25, 0.5, 0.75])
    b, c = fr.scores(model)
    sc = Dr.side_quantiles({Dr.BASE: b, Dr.CUR: c}, "model_predictions", [0.05, 0.95])
    return lab.unionByName(sc)


def column_quantiles(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                     model: str = DEFAULT_SCORE_MODEL) -> DataFrame:
    """Label quartiles and score tail quantiles on each side."""
    return _column_quantiles(Frames(spark, data_dir, run_date), model)


def _side_profiles(fr: Frames, duplicates: bool = True) -> dict:
    """Both sides' column profiles (with duplicate rows and columns unless not needed)."""
    if not duplicates and "side_profiles" in fr.memo:
        return fr.memo["side_profiles"]
    key = "side_profiles" if duplicates else "side_profiles_plain"
    checked = fr.both.withColumn("snapshot_date", F.unix_date("snapshot_date"))
    return fr.once(key, lambda: K.profile_sides(checked, FRAME_COLUMNS, [Dr.BASE, Dr.CUR],
                                                duplicates=duplicates))


def _dataset_summary(fr: Frames, prof: dict) -> DataFrame:
    rows = []
    for side in (Dr.BASE, Dr.CUR):
        p = prof[side]
        n = p["rows"]
        empty = sum(1 for m in p["missing"] if m == n)
        rows.append((side, n, len(FRAME_COLUMNS), empty, K.constant_columns(p["distinct"], False),
                     p["dup_rows"], p["dup_cols"]))
    return fr.spark.createDataFrame(rows, "side string, rows long, columns int, empty_columns int, "
                                          "constant_columns int, duplicated_rows long, "
                                          "duplicated_columns int")


def dataset_summary(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Rows, columns, and empty, constant and duplicated columns and rows per side."""
    fr = Frames(spark, data_dir, run_date)
    return _dataset_summary(fr, _side_profiles(fr))


def _missing_summary(fr: Frames, prof: dict) -> DataFrame:
    k = len(FRAME_COLUMNS)
    rows = []
    for side in (Dr.BASE, Dr.CUR):
        p = prof[side]
        n = p["rows"]
        cols_missing = sum(1 for m in p["missing"] if m > 0)
        rows.append((side, int(p["cells"]), p["cells"] / (n * k) if n else 0.0, p["rows_missing"],
                     p["rows_missing"] / n if n else 0.0, cols_missing, cols_missing / k if n else 0.0))
    return fr.spark.createDataFrame(rows, "side string, missing_cells long, cell_share double, "
                                          "rows_with_missing long, row_share double, "
                                          "columns_with_missing int, column_share double")


def missing_summary(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Missing cells, rows and columns of each frame as counts and shares."""
    fr = Frames(spark, data_dir, run_date)
    return _missing_summary(fr, _side_profiles(fr, duplicates=False))


def _monthly_drift_report(fr: Frames, model: str) -> DataFrame:
    spark = fr.spark
    schema = "report string, metric string, column string, side string, value double"
    parts = []
    if fr.base_rows and fr.cur_rows:
        dd = _dataset_drift(fr)
        parts.append(dd.select(F.lit("data_drift").alias("report"), F.lit("psi").alias("metric"),
                               "column", F.lit("both").alias("side"), F.col("psi").alias("value")))
        parts.append(dd.limit(1).select(F.lit("data_drift").alias("report"),
                                        F.lit("drifted_share").alias("metric"),
                                        F.lit(None).cast("string").alias("column"),
                                        F.lit("both").alias("side"), F.col("drifted_share").alias("value")))
        lp = _label_psi(fr)
        parts.append(lp.select(F.lit("target_drift").alias("report"), F.lit("psi").alias("metric"),
                               "column", F.lit("both").alias("side"), F.col("psi").alias("value")))
        lq = Dr.side_quantiles({Dr.BASE: fr.base, Dr.CUR: fr.cur}, "label", [0.25, 0.5, 0.75])
        parts.append(lq.select(F.lit("target_drift").alias("report"),
                               F.concat(F.lit("q"), F.col("quantile").cast("string")).alias("metric"),
                               "column", "side", "value"))
        summ = Dr.column_summary(fr.base, fr.cur, ["label"])
        for metric in ("rows", "missing", "mean"):
            parts.append(summ.select(F.lit("performance").alias("report"), F.lit(metric).alias("metric"),
                                     "column", "side", F.col(metric).cast("double").alias("value")))
    b, c = fr.scores(model)
    if b.limit(1).count() and c.limit(1).count():
        sp = Dr.psi_by_column(b, c, ["model_predictions"], 0.3)
        parts.append(sp.select(F.lit("prediction_drift").alias("report"), F.lit("psi").alias("metric"),
                               "column", F.lit("both").alias("side"), F.col("psi").alias("value")))
        sq = Dr.side_quantiles({Dr.BASE: b, Dr.CUR: c}, "model_predictions", [0.05, 0.95])
        parts.append(sq.select(F.lit("prediction_drift").alias("report"),
                               F.concat(F.lit("q"), F.format_string("%.2f", "quantile")).alias("metric"),
                               "column", "side", "value"))
    out = spark.createDataFrame([], schema)
    for p in parts:
        out = out.unionByName(p)
    return out


def monthly_drift_report(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                         model: str = DEFAULT_REPORT_MODEL) -> DataFrame:
    """Data, target and prediction drift and a performance summary as one long table."""
    fr = Frames(spark, data_dir, run_date)
    out = _monthly_drift_report(fr, model)
    return _store_by_run(spark, out, "drift_reports", fr.run_date, data_dir)


def _store_by_run(spark: SparkSession, df: DataFrame, name: str, run_date: dt.date,
                  data_dir: str = "") -> DataFrame:
    """Store rows under their run date (replacing only that date) and read them back."""
    path = store.source_dir(spark, data_dir, "monitoring", name)
    store.write_partition(df, path, run_date=run_date)
    schema = T.StructType(list(df.schema.fields) + [T.StructField("run_date", T.DateType())])
    back = spark.read.schema(schema).parquet(path)
    return back.filter(F.col("run_date") == F.lit(run_date)).select(*df.columns)


# ---------------------------------------------------------------- checks

def _shape_rows(fr: Frames, suite: str = "stability") -> list[tuple]:
    months = fr.base.select("snapshot_date").distinct().count()
    m = fr.base_rows / months if months else None
    return [K.check_row(suite, "columns", None, len(FRAME_COLUMNS), len(FRAME_COLUMNS), len(FRAME_COLUMNS)),
            K.check_row(suite, "rows", None, fr.cur_rows, None if m is None else 0.9 * m,
                        None if m is None else 1.1 * m)]


def _missing_rows(prof: dict, suite: str = "stability") -> list[tuple]:
    k = len(FRAME_COLUMNS)
    b, c = prof[Dr.BASE], prof[Dr.CUR]
    def share(p, key, denom):
        return p[key] / denom(p) if p["rows"] else 0.0
    cells = lambda p: p["rows"] * k
    rows = lambda p: p["rows"]
    return [K.check_row(suite, "missing_cells", None, share(c, "cells", cells), None,
                        1.1 * share(b, "cells", cells)),
            K.check_row(suite, "rows_with_missing", None, share(c, "rows_missing", rows), None,
                        1.1 * share(b, "rows_missing", rows))]


def _constant_rows(prof: dict) -> list[tuple]:
    return [K.check_row("quality", "constant_columns", None,
                        K.constant_columns(prof[Dr.CUR]["distinct"]), None,
                        K.constant_columns(prof[Dr.BASE]["distinct"]))]


def _dup_row_rows(prof: dict) -> list[tuple]:
    def share(p):
        return p["dup_rows"] / p["rows"] if p["rows"] else 0.0
    return [K.check_row("quality", "duplicate_rows", None, share(prof[Dr.CUR]), None,
                        1.1 * share(prof[Dr.BASE]))]


def _dup_col_rows(prof: dict) -> list[tuple]:
    return [K.check_row("quality", "duplicate_columns", None, prof[Dr.CUR]["dup_cols"], None,
                        prof[Dr.BASE]["dup_cols"])]


def _drift_rows(fr: Frames, model: str, threshold: float = 0.2) -> list[tuple]:
    return fr.once(("drift_rows", model, threshold), lambda: _compute_drift_rows(fr, model, threshold))


def _compute_drift_rows(fr: Frames, model: str, threshold: float) -> list[tuple]:
    def row(suite, col, psi):
        ok = psi is not None and psi < threshold
        return (suite, "drift", col, psi, None, float(threshold), "SUCCESS" if ok else "FAIL")
    lp = _label_psi(fr).first()["psi"]
    sp = _score_psi(fr, model).first()["psi"]
    return [row("target_drift", "label", lp), row("prediction_drift", "model_predictions", sp)]


def _drift_share_rows(fr: Frames, threshold: float = 0.3, share: float = 0.3) -> list[tuple]:
    dd = _dataset_drift(fr, threshold).first()
    return [K.check_row("data_drift", "drift_share", None, dd["drifted_share"], None, share)]


def _stat_rows(fr: Frames, model: str) -> list[tuple]:
    return fr.once(("stat_rows", model), lambda: _compute_stat_rows(fr, model))


def _compute_stat_rows(fr: Frames, model: str) -> list[tuple]:
    def stats(df, col):
        v = F.col(col).cast("double")
        r = df.agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("std")).first()
        low, high = Dr.side_quantiles({Dr.CUR: df}, col, [0.05, 0.95]).orderBy("quantile").collect()
        return {"mean": r["mean"], "std": r["std"], "p05": low["value"], "p95": high["value"]}

    def mean_row(suite, col, b, c):
        lo = hi = None
        if b["mean"] is not None and b["std"] is not None:
            lo, hi = b["mean"] - 2 * b["std"], b["mean"] + 2 * b["std"]
        return K.check_row(suite, "mean", col, c["mean"], lo, hi, null_fails=True)

    rows = [mean_row("target_drift", "label", stats(fr.base, "label"), stats(fr.cur, "label"))]
    sb, sc = fr.scores(model)
    b, c = stats(sb, "model_predictions"), stats(sc, "model_predictions")
    rows.append(mean_row("prediction_drift", "model_predictions", b, c))
    for name in ("std", "p05", "p95"):
        lo = None if b[name] is None else 0.9 * b[name]
        hi = None if b[name] is None else 1.1 * b[name]
        rows.append(K.check_row("prediction_drift", name, "model_predictions", c[name], lo, hi, null_fails=True))
    return rows


def _target_corr_rows(fr: Frames) -> list[tuple]:
    return fr.once("target_corr_rows", lambda: _compute_target_corr_rows(fr))


def _compute_target_corr_rows(fr: Frames) -> list[tuple]:
    def corr(df):
        y = F.col("label").cast("double")
        arr = F.array(*[F.struct(F.lit(c).alias("column"),
                                 F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("x"))
                        for c in MONITORED_FEATURES])
        pairs = (df.select(y.alias("y"), F.explode(arr).alias("_p"))
                 .select("_p.column", "_p.x", "y").filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
        stats = pairs.groupBy("column").agg(
            F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("c"), F.var_pop("x").alias("vx"),
            F.var_pop("y").alias("vy"), (F.max("x") > F.min("x")).alias("sx"),
            (F.max("y") > F.min("y")).alias("sy"))
        out = {}
        for r in stats.collect():
            ok = r["n"] >= 2 and r["sx"] and r["sy"] and r["vx"] > 0 and r["vy"] > 0
            out[r["column"]] = max(-1.0, min(1.0, r["c"] / (r["vx"] * r["vy"]) ** 0.5)) if ok else None
        return out
    b, c = corr(fr.base), corr(fr.cur)
    return [K.check_row("target_drift", "target_correlation", col, c[col], b[col] - 0.25, b[col] + 0.25)
            for col in MONITORED_FEATURES if b.get(col) is not None and c.get(col) is not None]


def _quality_rows(fr: Frames, prof: dict) -> list[tuple]:
    def top_share(p):
        return [t / p["rows"] if p["rows"] else 0.0 for t in p["top_rows"]]
    bn, cn = prof[Dr.BASE]["rows"], prof[Dr.CUR]["rows"]
    bt, ct = top_share(prof[Dr.BASE]), top_share(prof[Dr.CUR])
    rows = []
    for i, col in enumerate(FRAME_COLUMNS):
        bm = prof[Dr.BASE]["missing"][i] / bn if bn else 0.0
        cm = prof[Dr.CUR]["missing"][i] / cn if cn else 0.0
        rows.append(K.check_row("quality", "missing_share", col, cm, None, 1.1 * bm))
        rows.append(K.check_row("quality", "most_common_share", col, ct[i], None, 1.1 * bt[i]))
    return rows + _constant_rows(prof) + _dup_row_rows(prof) + _dup_col_rows(prof)


def _stability_rows(fr: Frames, prof: dict, model: str, max_categories: int = 20) -> list[tuple]:
    return fr.once(("stability_rows", model, max_categories),
                   lambda: _compute_stability_rows(fr, prof, model, max_categories))


def _compute_stability_rows(fr: Frames, prof: dict, model: str, max_categories: int = 20) -> list[tuple]:
    rows = [K.check_row("stability", "column_types", None,
                        sum(1 for a, b in zip(fr.base.dtypes, fr.cur.dtypes) if a != b), None, 0)]
    base_distinct = dict(zip(FRAME_COLUMNS, prof[Dr.BASE]["distinct"]))
    ranged = [c for c in MONITORED_FEATURES if base_distinct[c] > max_categories]
    cats = [c for c in MONITORED_FEATURES if base_distinct[c] <= max_categories] + ["label"]
    bounds = fr.base.agg(*[F.min(c).cast("double").alias(f"lo{i}") for i, c in enumerate(ranged)],
                         *[F.max(c).cast("double").alias(f"hi{i}") for i, c in enumerate(ranged)]).first() \
        if ranged else None
    if ranged:
        aggs = []
        for i, c in enumerate(ranged):
            v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
            lo, hi = bounds[f"lo{i}"], bounds[f"hi{i}"]
            out = v.isNotNull() if lo is None else (v < lo) | (v > hi)
            aggs.append(F.count_if(out).alias(f"r{i}"))
        r = fr.cur.agg(*aggs).first()
        rows += [K.check_row("stability", "value_range", c, r[f"r{i}"], None, 0) for i, c in enumerate(ranged)]
    # unseen categories: current values whose (column, value) pair never occurs in the baseline
    lb = Dr.sided_long(fr.base, fr.base.limit(0), cats).filter(F.col("value").isNotNull())
    lc = Dr.sided_long(fr.cur.limit(0), fr.cur, cats).filter(F.col("value").isNotNull())
    seen = lb.select("column", "value").distinct()
    unseen = {r["column"]: r["n"] for r in
              lc.join(seen, ["column", "value"], "left_anti").groupBy("column")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    rows += [K.check_row("stability", "new_categories", c, unseen.get(c, 0), None, 0) for c in cats]
    rows += _shape_rows(fr) + _missing_rows(prof)
    label_mean = [r for r in _stat_rows(fr, model) if r[1] == "mean" and r[2] == "label"]
    rows += [("stability",) + r[1:] for r in label_mean]
    return rows


def _check_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, K.CHECK_SCHEMA)


def check_shape(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Current month has the baseline's columns and a plausible row count."""
    return _check_df(spark, _shape_rows(Frames(spark, data_dir, run_date)))


def check_constant_columns(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """No more constant columns than the baseline."""
    fr = Frames(spark, data_dir, run_date)
    prof = _side_profiles(fr, duplicates=False)
    return _check_df(spark, _constant_rows(prof))


def check_missing(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Missing cells and rows with a missing cell within 1.1 times the baseline share."""
    fr = Frames(spark, data_dir, run_date)
    prof = _side_profiles(fr, duplicates=False)
    return _check_df(spark, _missing_rows(prof))


def check_duplicate_rows(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Share of duplicated rows within 1.1 times the baseline share."""
    fr = Frames(spark, data_dir, run_date)
    return _check_df(spark, _dup_row_rows(_side_profiles(fr)))


def check_duplicate_columns(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """No more identical column pairs than the baseline."""
    fr = Frames(spark, data_dir, run_date)
    return _check_df(spark, _dup_col_rows(_side_profiles(fr)))


def check_drift(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                model: str = DEFAULT_SCORE_MODEL, threshold: float = 0.2) -> DataFrame:
    """PSI gate on the label and on the stored score."""
    return _check_df(spark, _drift_rows(Frames(spark, data_dir, run_date), model, threshold))


def check_drift_share(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """At most 30% of monitored features may drift."""
    return _check_df(spark, _drift_share_rows(Frames(spark, data_dir, run_date)))


def check_statistic(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                    model: str = DEFAULT_SCORE_MODEL) -> DataFrame:
    """Mean of label and score, and score deviation and tail quantiles near the baseline."""
    return _check_df(spark, _stat_rows(Frames(spark, data_dir, run_date), model))


def check_target_correlation(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Each feature's correlation with the label moves by at most 0.25."""
    return _check_df(spark, _target_corr_rows(Frames(spark, data_dir, run_date)))


def check_quality(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Missing and most-common-value shares per column, plus constant and duplicate checks."""
    fr = Frames(spark, data_dir, run_date)
    return _check_df(spark, _quality_rows(fr, _side_profiles(fr)))


def check_stability(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                    model: str = DEFAULT_SCORE_MODEL) -> DataFrame:
    """Types, value ranges and unseen categories, plus shape, missing and label mean checks."""
    fr = Frames(spark, data_dir, run_date)
    prof = _side_profiles(fr, duplicates=False)
    return _check_df(spark, _stability_rows(fr, prof, model))


def _without_labels_rows(fr: Frames, prof: dict, model: str, suite: str = "no_target") -> list[tuple]:
    rows = [r for r in _drift_rows(fr, model) if r[2] == "model_predictions"]
    rows += _drift_share_rows(fr)
    rows += [r for r in _stability_rows(fr, prof, model) if r[2] != "label"]
    return [(suite,) + r[1:] for r in rows]


def check_without_labels(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                         model: str = DEFAULT_SCORE_MODEL) -> DataFrame:
    """Score drift, feature drift share and stability checks that need no label."""
    fr = Frames(spark, data_dir, run_date)
    prof = _side_profiles(fr, duplicates=False)
    return _check_df(spark, _without_labels_rows(fr, prof, model))


def _monthly_check_rows(fr: Frames, model: str) -> list[tuple]:
    prof = _side_profiles(fr)
    both = fr.base_rows > 0 and fr.cur_rows > 0
    sb, sc = fr.scores(model)
    scores_both = bool(sb.limit(1).count()) and bool(sc.limit(1).count())
    rows = []
    if both:
        rows += _drift_share_rows(fr)
    rows += _quality_rows(fr, prof)
    stat = _stat_rows(fr, model) if (both or scores_both) else []
    drift = _drift_rows(fr, model) if (both or scores_both) else []
    if both:
        rows += [r for r in drift if r[2] == "label"]
        rows += [r for r in stat if r[1] == "mean" and r[2] == "label"]
        rows += _target_corr_rows(fr)
    if scores_both:
        rows += [r for r in drift if r[2] == "model_predictions"]
        rows += [r for r in stat if r[2] == "model_predictions"]
    rows += _stability_rows(fr, prof, model)
    if both:
        rows += _without_labels_rows(fr, prof, model, suite="performance")
    return rows


def monthly_check_suites(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                         model: str = DEFAULT_REPORT_MODEL) -> DataFrame:
    """All six check suites for a run date as one table, stored under the run date."""
    fr = Frames(spark, data_dir, run_date)
    out = _check_df(spark, _monthly_check_rows(fr, model))
    return _store_by_run(spark, out, "check_suites", fr.run_date, data_dir)


def summarize_checks(checks: DataFrame) -> DataFrame:
    """Passed, failed and total per suite with the first three failures."""
    failed = F.col("status") != "SUCCESS"
    label = F.concat(F.col("check"), F.lit(":"), F.coalesce(F.col("column"), F.lit("all")))
    return (checks.groupBy("suite")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(~failed).alias("passed"),
                 F.sort_array(F.collect_list(F.when(failed, label))).alias("_f"))
            .select("suite", "total", "passed", (F.col("total") - F.col("passed")).alias("failed"),
                    F.slice("_f", 1, 3).alias("first_failures"),
                    ((F.col("total") - F.col("passed")) == 0).alias("all_passed"))
            .orderBy("suite"))


def check_summary(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                  model: str = DEFAULT_REPORT_MODEL) -> DataFrame:
    """Pass/fail summary of the month's check suites."""
    return summarize_checks(monthly_check_suites(spark, data_dir, run_date, model))


def scheduled_monitoring(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Scheduled drift report: data drift of all features and target drift of the label."""
    fr = Frames(spark, data_dir, run_date)
    schema = "report string, column string, psi double, drifted boolean"
    out = spark.createDataFrame([], schema)
    if fr.base_rows and fr.cur_rows:
        dd = _dataset_drift(fr).select(F.lit("data_drift").alias("report"), "column", "psi", "drifted")
        lp = _label_psi(fr).select(F.lit("target_drift").alias("report"), "column", "psi", "drifted")
        out = dd.unionByName(lp)
    return _store_by_run(spark, out, "scheduled_reports", fr.run_date, data_dir)


def monitor_month(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN,
                  model: str = DEFAULT_REPORT_MODEL) -> DataFrame:
    """Full monthly monitoring: reports and check suites stored by run date; returns the summary."""
    fr = Frames(spark, data_dir, run_date)
    _store_by_run(spark, _monthly_drift_report(fr, model), "drift_reports", fr.run_date, data_dir)
    checks = _store_by_run(spark, _check_df(spark, _monthly_check_rows(fr, model)), "check_suites",
                           fr.run_date, data_dir)
    return summarize_checks(checks)


DEFAULT_RUNS = [(f"2024-0{m}-01", f"boosted_model_2024_0{m}_01") for m in (3, 4, 5, 6)]


def record_monitoring(spark: SparkSession, data_dir: str, runs=None) -> DataFrame:
    """Keep each run's reports and checks as a history partitioned by run date."""
    runs = runs or DEFAULT_RUNS
    t = Tables(spark, data_dir)
    path = store.source_dir(spark, data_dir, "monitoring", "history")
    schema = None
    for run_date, model in runs:
        fr = Frames(spark, data_dir, run_date, tables=t)
        rep = _monthly_drift_report(fr, model)
        chk = _check_df(spark, _monthly_check_rows(fr, model))
        rows = (rep.select(F.lit("report").alias("kind"), F.lit(False).alias("failed"))
                .unionByName(chk.select(F.lit("check").alias("kind"),
                                        (F.col("status") != "SUCCESS").alias("failed"))))
        rows = rows.withColumn("run_date", F.lit(_d(run_date)))
        schema = rows.schema
        store.write_partition(rows, path, run_date=_d(run_date))
    dates = [_d(r) for r, _ in runs]
    hist = spark.read.schema(schema).parquet(path).filter(F.col("run_date").isin(dates))
    return (hist.groupBy("run_date", "kind")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("failed").alias("failed"))
            .orderBy("run_date", "kind"))


# Reference SQL (DuckDB dialect, raw tables as views) for the two stability indexes.
def _psi_sql(values: str, model_name_sql: str = "") -> str:
    """PSI over a (side, value) relation with sides 'b' and 'c', bucketed as in this module."""
    return f"""
WITH v AS ({values}),
st AS (SELECT count(DISTINCT value) FILTER (WHERE side = 'b') AS bd, min(value) AS mn, max(value) AS mx,
              count(*) AS n, count(*) FILTER (WHERE side = 'b') AS br, count(*) FILTER (WHERE side = 'c') AS cr
       FROM v),
b AS (SELECT v.side, CASE WHEN st.bd <= 20 THEN v.value WHEN st.mx = st.mn THEN 0
                          ELSE least(floor((v.value - st.mn) / ((st.mx - st.mn) / (ceil(log2(st.n)) + 1))),
                                     ceil(log2(st.n))) END AS bucket
      FROM v, st),
c AS (SELECT bucket, count(*) FILTER (WHERE side = 'b') AS bc, count(*) FILTER (WHERE side = 'c') AS cc
      FROM b GROUP BY bucket),
sh AS (SELECT CASE WHEN bc = 0 THEN 0.0001 ELSE bc / st.br END AS bs,
              CASE WHEN cc = 0 THEN 0.0001 ELSE cc / st.cr END AS cs FROM c, st),
p AS (SELECT CASE WHEN (SELECT br FROM st) > 0 AND (SELECT cr FROM st) > 0
                  THEN sum((cs - bs) * ln(cs / bs)) END AS psi FROM sh)
SELECT {model_name_sql}
       CAST(CASE WHEN st.bd <= 20 THEN (SELECT count(*) FROM c) WHEN st.mx = st.mn THEN 1
                 ELSE ceil(log2(st.n)) + 1 END AS INTEGER) AS buckets,
       st.br AS base_rows, st.cr AS cur_rows, p.psi
FROM st, p
"""


def _label_psi_sql() -> str:
    from riskloom.plans.profiling import TRAINING_TABLE_SQL
    values = f"""
SELECT CASE WHEN snapshot_date BETWEEN DATE '2023-04-01' AND DATE '2024-01-01' THEN 'b' ELSE 'c' END AS side,
       CAST(label AS DOUBLE) AS value
FROM ({TRAINING_TABLE_SQL})
WHERE (snapshot_date BETWEEN DATE '2023-04-01' AND DATE '2024-01-01' OR snapshot_date = DATE '2024-06-01')
  AND label IS NOT NULL"""
    inner = _psi_sql(values)
    return f"SELECT 'label' AS \"column\", base_rows, cur_rows, psi, coalesce(psi >= 0.1, false) AS drifted FROM ({inner})"


LABEL_PSI_SQL = _label_psi_sql()

SCORE_PSI_SQL = f"""
SELECT model_name, buckets, base_rows, cur_rows, psi, coalesce(psi >= 0.3, false) AS drifted FROM ({_psi_sql(
    "SELECT CASE WHEN data_type = 'training' THEN 'b' ELSE 'c' END AS side, model_predictions AS value "
    "FROM (SELECT DISTINCT ON (Customer_ID, snapshot_date, model_name, data_type) * FROM model_scores) "
    "WHERE model_name = 'boosted_model_2024_12_01' AND data_type IN ('training', 'current') "
    "AND NOT isnan(model_predictions)",
    "'boosted_model_2024_12_01' AS model_name,")})
"""


def _dataset_drift_sql() -> str:
    from riskloom.plans.profiling import TRAINING_TABLE_SQL
    longs = " UNION ALL ".join(
        f"SELECT '{c}' AS col, {i} AS o, side, CAST({c} AS DOUBLE) AS value FROM f" for i, c in enumerate(MONITORED_FEATURES))
    names = " UNION ALL ".join(f"SELECT '{c}' AS col, {i} AS o" for i, c in enumerate(MONITORED_FEATURES))
    k = len(MONITORED_FEATURES)
    return f"""
WITH t AS ({TRAINING_TABLE_SQL}),
f AS (SELECT *, CASE WHEN snapshot_date BETWEEN DATE '2023-04-01' AND DATE '2024-01-01' THEN 'b' ELSE 'c' END AS side
      FROM t WHERE snapshot_date BETWEEN DATE '2023-04-01' AND DATE '2024-01-01' OR snapshot_date = DATE '2024-06-01'),
v AS (SELECT * FROM ({longs}) WHERE value IS NOT NULL AND NOT isnan(value)),
st AS (SELECT col, count(DISTINCT value) FILTER (WHERE side = 'b') AS bd, min(value) AS mn, max(value) AS mx,
              count(*) AS n, count(*) FILTER (WHERE side = 'b') AS br, count(*) FILTER (WHERE side = 'c') AS cr
       FROM v GROUP BY col),
b AS (SELECT v.col, v.side, CASE WHEN st.bd <= 20 THEN v.value WHEN st.mx = st.mn THEN 0
                                 ELSE least(floor((v.value - st.mn) / ((st.mx - st.mn) / (ceil(log2(st.n)) + 1))),
                                            ceil(log2(st.n))) END AS bucket
      FROM v JOIN st ON v.col = st.col),
c AS (SELECT col, bucket, count(*) FILTER (WHERE side = 'b') AS bc, count(*) FILTER (WHERE side = 'c') AS cc
      FROM b GROUP BY col, bucket),
sh AS (SELECT c.col, CASE WHEN bc = 0 THEN 0.0001 ELSE bc / st.br END AS bs,
              CASE WHEN cc = 0 THEN 0.0001 ELSE cc / st.cr END AS cs FROM c JOIN st ON c.col = st.col),
p AS (SELECT col, sum((cs - bs) * ln(cs / bs)) AS psi FROM sh GROUP BY col),
names AS ({names}),
r AS (SELECT names.col, CASE WHEN st.bd > 20 THEN 'binned' ELSE 'categorical' END AS method,
             CASE WHEN st.br > 0 AND st.cr > 0 THEN p.psi END AS psi
      FROM names LEFT JOIN st ON st.col = names.col LEFT JOIN p ON p.col = names.col),
d AS (SELECT *, coalesce(psi >= 0.3, false) AS drifted FROM r)
SELECT col AS "column", method, psi, drifted,
       CAST(sum(CAST(drifted AS INTEGER)) OVER () AS INTEGER) AS drifted_columns,
       sum(CAST(drifted AS INTEGER)) OVER () / {k} AS drifted_share,
       sum(CAST(drifted AS INTEGER)) OVER () / {k} >= 0.5 AS dataset_drifted
FROM d
"""


DATASET_DRIFT_SQL = _dataset_drift_sql()


def _frames_sql() -> str:
    from riskloom.plans.profiling import TRAINING_TABLE_SQL
    return f"""
SELECT *, CASE WHEN snapshot_date BETWEEN DATE '2023-04-01' AND DATE '2024-01-01' THEN 'baseline' ELSE 'current' END AS side
FROM ({TRAINING_TABLE_SQL})
WHERE snapshot_date BETWEEN DATE '2023-04-01' AND DATE '2024-01-01' OR snapshot_date = DATE '2024-06-01'
"""


def _column_quantiles_sql() -> str:
    parts = []
    for col, src, value, qs in (("label", "f", "CAST(label AS DOUBLE)", (0.25, 0.5, 0.75)),
                                ("model_predictions", "s", "model_predictions", (0.05, 0.95))):
        for side in (Dr.BASE, Dr.CUR):
            for q in qs:
                parts.append(f"SELECT '{col}' AS \"column\", '{side}' AS side, {q} AS quantile, "
                             f"(SELECT quantile_cont({value}, {q}) FROM {src} WHERE side = '{side}') AS value")
    return f"""
WITH f AS ({_frames_sql()}),
s AS (SELECT CASE WHEN data_type = 'training' THEN 'baseline' ELSE 'current' END AS side, model_predictions
      FROM (SELECT DISTINCT ON (Customer_ID, snapshot_date, model_name, data_type) * FROM model_scores)
      WHERE model_name = 'boosted_model_2024_12_01' AND data_type IN ('training', 'current'))
{" UNION ALL ".join(parts)}
"""


COLUMN_QUANTILES_SQL = _column_quantiles_sql()


def _missing_summary_sql() -> str:
    cols = FRAME_COLUMNS
    miss = " + ".join(
        f"CAST((CAST({c} AS VARCHAR) IS NULL OR lower(CAST({c} AS VARCHAR)) = 'nan') AS INTEGER)" for c in cols)
    per_col = ", ".join(
        f"max(CAST((CAST({c} AS VARCHAR) IS NULL OR lower(CAST({c} AS VARCHAR)) = 'nan') AS INTEGER)) AS m_{i}"
        for i, c in enumerate(cols))
    k = len(cols)
    cols_with = " + ".join(f"coalesce(m_{i}, 0)" for i in range(k))
    return f"""
WITH f AS ({_frames_sql()}),
r AS (SELECT side, {miss} AS missing, * FROM f),
a AS (SELECT side, count(*) AS n, sum(missing) AS cells, count(*) FILTER (WHERE missing > 0) AS rows_missing,
             {per_col}
      FROM r GROUP BY side)
SELECT side, CAST(cells AS BIGINT) AS missing_cells, cells / (n * {k}) AS cell_share,
       rows_missing AS rows_with_missing, rows_missing / n AS row_share,
       CAST({cols_with} AS INTEGER) AS columns_with_missing, ({cols_with}) / {k} AS column_share
FROM a
"""


MISSING_SUMMARY_SQL = _missing_summary_sql()


def _status(value: str, lower: str, upper: str) -> str:
    return (f"CASE WHEN {value} IS NOT NULL AND ({lower} IS NULL OR {lower} <= {value}) "
            f"AND ({upper} IS NULL OR {value} <= {upper}) THEN 'SUCCESS' ELSE 'FAIL' END")


CHECK_SHAPE_SQL = f"""
WITH f AS ({_frames_sql()}),
b AS (SELECT count(*) AS n, count(DISTINCT snapshot_date) AS months FROM f WHERE side = 'baseline'),
c AS (SELECT count(*) AS n FROM f WHERE side = 'current'),
r AS (SELECT 'columns' AS "check", {len(FRAME_COLUMNS)}.0 AS value, {len(FRAME_COLUMNS)}.0 AS lower,
             {len(FRAME_COLUMNS)}.0 AS upper
      UNION ALL
      SELECT 'rows', CAST(c.n AS DOUBLE), 0.9 * b.n / b.months, 1.1 * b.n / b.months FROM b, c)
SELECT 'stability' AS suite, "check", CAST(NULL AS VARCHAR) AS "column", value, lower, upper,
       {_status("value", "lower", "upper")} AS status
FROM r
"""

CHECK_MISSING_SQL = f"""
WITH m AS ({MISSING_SUMMARY_SQL}),
b AS (SELECT * FROM m WHERE side = 'baseline'), c AS (SELECT * FROM m WHERE side = 'current'),
r AS (SELECT 'missing_cells' AS "check", coalesce((SELECT cell_share FROM c), 0) AS value,
             1.1 * coalesce((SELECT cell_share FROM b), 0) AS upper
      UNION ALL
      SELECT 'rows_with_missing', coalesce((SELECT row_share FROM c), 0), 1.1 * coalesce((SELECT row_share FROM b), 0))
SELECT 'stability' AS suite, "check", CAST(NULL AS VARCHAR) AS "column", value, CAST(NULL AS DOUBLE) AS lower,
       upper, {_status("value", "NULL", "upper")} AS status
FROM r
"""

CHECK_DRIFT_SQL = f"""
SELECT 'target_drift' AS suite, 'drift' AS "check", 'label' AS "column", psi AS value,
       CAST(NULL AS DOUBLE) AS lower, 0.2 AS upper,
       CASE WHEN psi IS NOT NULL AND psi < 0.2 THEN 'SUCCESS' ELSE 'FAIL' END AS status
FROM ({LABEL_PSI_SQL})
UNION ALL
SELECT 'prediction_drift', 'drift', 'model_predictions', psi, NULL, 0.2,
       CASE WHEN psi IS NOT NULL AND psi < 0.2 THEN 'SUCCESS' ELSE 'FAIL' END
FROM ({SCORE_PSI_SQL})
"""

CHECK_DRIFT_SHARE_SQL = f"""
SELECT 'data_drift' AS suite, 'drift_share' AS "check", CAST(NULL AS VARCHAR) AS "column",
       any_value(drifted_share) AS value, CAST(NULL AS DOUBLE) AS lower, 0.3 AS upper,
       CASE WHEN any_value(drifted_share) <= 0.3 THEN 'SUCCESS' ELSE 'FAIL' END AS status
FROM ({DATASET_DRIFT_SQL})
"""

CHECK_STATISTIC_SQL = f"""
WITH f AS ({_frames_sql()}),
s AS (SELECT CASE WHEN data_type = 'training' THEN 'baseline' ELSE 'current' END AS side, model_predictions AS v
      FROM (SELECT DISTINCT ON (Customer_ID, snapshot_date, model_name, data_type) * FROM model_scores)
      WHERE model_name = 'boosted_model_2024_12_01' AND data_type IN ('training', 'current')),
lb AS (SELECT avg(label) AS m, stddev_samp(label) AS sd FROM f WHERE side = 'baseline'),
lc AS (SELECT avg(label) AS m FROM f WHERE side = 'current'),
sb AS (SELECT avg(v) AS m, stddev_samp(v) AS sd, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.95) AS p95
       FROM s WHERE side = 'baseline'),
sc AS (SELECT avg(v) AS m, stddev_samp(v) AS sd, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.95) AS p95
       FROM s WHERE side = 'current'),
r AS (SELECT 'target_drift' AS suite, 'mean' AS "check", 'label' AS "column", lc.m AS value,
             lb.m - 2 * lb.sd AS lower, lb.m + 2 * lb.sd AS upper FROM lb, lc
      UNION ALL SELECT 'prediction_drift', 'mean', 'model_predictions', sc.m, sb.m - 2 * sb.sd, sb.m + 2 * sb.sd
      FROM sb, sc
      UNION ALL SELECT 'prediction_drift', 'std', 'model_predictions', sc.sd, 0.9 * sb.sd, 1.1 * sb.sd FROM sb, sc
      UNION ALL SELECT 'prediction_drift', 'p05', 'model_predictions', sc.p05, 0.9 * sb.p05, 1.1 * sb.p05 FROM sb, sc
      UNION ALL SELECT 'prediction_drift', 'p95', 'model_predictions', sc.p95, 0.9 * sb.p95, 1.1 * sb.p95 FROM sb, sc)
SELECT suite, "check", "column", value, lower, upper,
       CASE WHEN value IS NOT NULL AND lower IS NOT NULL AND upper IS NOT NULL AND lower <= value AND value <= upper
            THEN 'SUCCESS' ELSE 'FAIL' END AS status
FROM r
"""


def _target_correlation_sql() -> str:
    longs = " UNION ALL ".join(
        f"SELECT side, '{c}' AS col, {i} AS o, CAST({c} AS DOUBLE) AS x, CAST(label AS DOUBLE) AS y FROM f"
        for i, c in enumerate(MONITORED_FEATURES))
    return f"""
WITH f AS ({_frames_sql()}),
l AS (SELECT * FROM ({longs}) WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL),
c AS (SELECT side, col, CASE WHEN count(*) >= 2 AND max(x) > min(x) AND max(y) > min(y)
                             THEN greatest(-1.0, least(1.0, corr(x, y))) END AS r
      FROM l GROUP BY side, col),
j AS (SELECT b.col, b.r AS br, c2.r AS cr FROM c b JOIN c c2 ON b.col = c2.col
      WHERE b.side = 'baseline' AND c2.side = 'current' AND b.r IS NOT NULL AND c2.r IS NOT NULL)
SELECT 'target_drift' AS suite, 'target_correlation' AS "check", col AS "column", cr AS value,
       br - 0.25 AS lower, br + 0.25 AS upper, {_status("cr", "br - 0.25", "br + 0.25")} AS status
FROM j
"""


CHECK_TARGET_CORRELATION_SQL = _target_correlation_sql()


def _column_summary_sql() -> str:
    cols = MONITORED_FEATURES + ["label"]
    longs = " UNION ALL ".join(
        f"SELECT side, '{c}' AS col, {i} AS o, "
        f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v FROM f"
        for i, c in enumerate(cols))
    return f"""
WITH f AS ({_frames_sql()}),
l AS ({longs}),
s AS (SELECT side, col, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
             count(DISTINCT v) AS "distinct", avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
             quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
             max(v) AS max
      FROM l GROUP BY side, col),
fr AS (SELECT side, col, v, count(*) AS n FROM l WHERE v IS NOT NULL GROUP BY side, col, v),
top AS (SELECT side, col, v AS most_common, n AS most_common_rows
        FROM (SELECT *, row_number() OVER (PARTITION BY side, col ORDER BY n DESC, v) AS rk FROM fr) WHERE rk = 1)
SELECT s.side, s.col AS "column", s.rows, s.missing, s."distinct", s.mean, s.std, s.min, s.p25, s.p50, s.p75, s.max,
       top.most_common, top.most_common_rows
FROM s LEFT JOIN top ON top.side = s.side AND top.col = s.col
"""


COLUMN_SUMMARY_SQL = _column_summary_sql()

COLUMN_DISTRIBUTION_SQL = f"""
WITH f AS ({_frames_sql()}),
v AS (SELECT side, CAST(label AS DOUBLE) AS value FROM f WHERE label IS NOT NULL),
n AS (SELECT side, count(*) AS total FROM v GROUP BY side),
k AS (SELECT value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS bucket FROM (SELECT DISTINCT value FROM v)),
sides AS (SELECT * FROM (VALUES ('baseline'), ('current')) s(side)),
c AS (SELECT side, value, count(*) AS rows FROM v GROUP BY side, value)
SELECT sides.side, k.bucket, k.value AS lower, k.value AS upper, coalesce(c.rows, 0) AS rows,
       coalesce(c.rows, 0) / n.total AS share
FROM sides CROSS JOIN k LEFT JOIN c ON c.side = sides.side AND c.value = k.value
LEFT JOIN n ON n.side = sides.side
"""


def _frame_long_sql() -> str:
    """Side-tagged frames as (side, rid, i, v) with the date as a day number."""
    longs = " UNION ALL ".join(
        f"SELECT side, rid, {i} AS i, "
        + ("CAST(date_diff('day', DATE '1970-01-01', snapshot_date) AS DOUBLE)" if c == "snapshot_date"
           else f"CAST({c} AS DOUBLE)")
        + " AS v FROM fr" for i, c in enumerate(FRAME_COLUMNS))
    return f"""fr AS (SELECT row_number() OVER () AS rid, * FROM ({_frames_sql()})),
l AS ({longs}),
sides AS (SELECT * FROM (VALUES ('baseline'), ('current')) s(side)),
dist AS (SELECT side, i, count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS d,
                count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS filled
         FROM l GROUP BY side, i),
rows_ AS (SELECT sides.side, (SELECT count(*) FROM fr WHERE fr.side = sides.side) AS n,
                 (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (rid) FROM fr WHERE fr.side = sides.side)) AS dn
          FROM sides),
pairs AS (SELECT a.side, a.i AS i, b.i AS j, count(*) FILTER (WHERE a.v IS DISTINCT FROM b.v) AS diff
          FROM l a JOIN l b ON a.side = b.side AND a.rid = b.rid AND a.i < b.i GROUP BY a.side, a.i, b.i),
dupc AS (SELECT sides.side, (SELECT count(DISTINCT j) FROM pairs WHERE pairs.side = sides.side AND diff = 0) AS dc
         FROM sides),
cons AS (SELECT sides.side,
                (SELECT count(*) FROM dist WHERE dist.side = sides.side AND d <= 1)
                + {len(FRAME_COLUMNS)} - (SELECT count(*) FROM dist WHERE dist.side = sides.side) AS at_most_one,
                (SELECT count(*) FROM dist WHERE dist.side = sides.side AND d = 1) AS exactly_one,
                (SELECT count(*) FROM dist WHERE dist.side = sides.side AND filled = 0)
                + {len(FRAME_COLUMNS)} - (SELECT count(*) FROM dist WHERE dist.side = sides.side) AS empty
         FROM sides)"""


DATASET_SUMMARY_SQL = f"""
WITH {_frame_long_sql()}
SELECT r.side, r.n AS rows, {len(FRAME_COLUMNS)} AS columns, CAST(c.empty AS INTEGER) AS empty_columns,
       CAST(c.exactly_one AS INTEGER) AS constant_columns, r.n - r.dn AS duplicated_rows,
       CAST(d.dc AS INTEGER) AS duplicated_columns
FROM rows_ r JOIN cons c ON c.side = r.side JOIN dupc d ON d.side = r.side
"""

CHECK_CONSTANT_COLUMNS_SQL = f"""
WITH {_frame_long_sql()}
SELECT 'quality' AS suite, 'constant_columns' AS "check", CAST(NULL AS VARCHAR) AS "column",
       CAST(c.at_most_one AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS lower, CAST(b.at_most_one AS DOUBLE) AS upper,
       CASE WHEN c.at_most_one <= b.at_most_one THEN 'SUCCESS' ELSE 'FAIL' END AS status
FROM cons c, cons b WHERE c.side = 'current' AND b.side = 'baseline'
"""

CHECK_DUPLICATE_ROWS_SQL = f"""
WITH {_frame_long_sql()},
s AS (SELECT side, CASE WHEN n > 0 THEN (n - dn) / n ELSE 0 END AS share FROM rows_)
SELECT 'quality' AS suite, 'duplicate_rows' AS "check", CAST(NULL AS VARCHAR) AS "column", c.share AS value,
       CAST(NULL AS DOUBLE) AS lower, 1.1 * b.share AS upper,
       CASE WHEN c.share <= 1.1 * b.share THEN 'SUCCESS' ELSE 'FAIL' END AS status
FROM s c, s b WHERE c.side = 'current' AND b.side = 'baseline'
"""

CHECK_DUPLICATE_COLUMNS_SQL = f"""
WITH {_frame_long_sql()}
SELECT 'quality' AS suite, 'duplicate_columns' AS "check", CAST(NULL AS VARCHAR) AS "column",
       CAST(c.dc AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS lower, CAST(b.dc AS DOUBLE) AS upper,
       CASE WHEN c.dc <= b.dc THEN 'SUCCESS' ELSE 'FAIL' END AS status
FROM dupc c, dupc b WHERE c.side = 'current' AND b.side = 'baseline'
"""

SCHEDULED_MONITORING_SQL = f"""
SELECT 'data_drift' AS report, "column", psi, drifted FROM ({DATASET_DRIFT_SQL})
UNION ALL
SELECT 'target_drift', "column", psi, drifted FROM ({LABEL_PSI_SQL})
"""


_COLNAMES_SQL = " UNION ALL ".join(f"SELECT {i} AS i, '{c}' AS name" for i, c in enumerate(FRAME_COLUMNS))


def _check_quality_sql() -> str:
    return f"""
WITH {_frame_long_sql()},
names AS ({_COLNAMES_SQL}),
miss AS (SELECT side, i, count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS m FROM l GROUP BY side, i),
freq AS (SELECT side, i, v, count(*) AS n FROM l WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY side, i, v),
top AS (SELECT side, i, max(n) AS t FROM freq GROUP BY side, i),
per AS (SELECT names.i, names.name, s.side,
               CASE WHEN r.n > 0 THEN coalesce(miss.m, 0) / r.n ELSE 0 END AS ms,
               CASE WHEN r.n > 0 THEN coalesce(top.t, 0) / r.n ELSE 0 END AS ts
        FROM names CROSS JOIN sides s JOIN rows_ r ON r.side = s.side
        LEFT JOIN miss ON miss.side = s.side AND miss.i = names.i
        LEFT JOIN top ON top.side = s.side AND top.i = names.i),
q AS (SELECT c.i, c.name, c.ms AS cm, b.ms AS bm, c.ts AS ct, b.ts AS bt
      FROM per c JOIN per b ON b.i = c.i AND b.side = 'baseline' WHERE c.side = 'current'),
s AS (SELECT side, CASE WHEN n > 0 THEN (n - dn) / n ELSE 0 END AS share FROM rows_)
SELECT 'quality' AS suite, 'missing_share' AS "check", name AS "column", cm AS value, CAST(NULL AS DOUBLE) AS lower,
       1.1 * bm AS upper, CASE WHEN cm <= 1.1 * bm THEN 'SUCCESS' ELSE 'FAIL' END AS status FROM q
UNION ALL
SELECT 'quality', 'most_common_share', name, ct, NULL, 1.1 * bt, CASE WHEN ct <= 1.1 * bt THEN 'SUCCESS' ELSE 'FAIL' END
FROM q
UNION ALL
SELECT 'quality', 'constant_columns', NULL, c.at_most_one, NULL, b.at_most_one,
       CASE WHEN c.at_most_one <= b.at_most_one THEN 'SUCCESS' ELSE 'FAIL' END
FROM cons c, cons b WHERE c.side = 'current' AND b.side = 'baseline'
UNION ALL
SELECT 'quality', 'duplicate_rows', NULL, c.share, NULL, 1.1 * b.share,
       CASE WHEN c.share <= 1.1 * b.share THEN 'SUCCESS' ELSE 'FAIL' END
FROM s c, s b WHERE c.side = 'current' AND b.side = 'baseline'
UNION ALL
SELECT 'quality', 'duplicate_columns', NULL, c.dc, NULL, b.dc, CASE WHEN c.dc <= b.dc THEN 'SUCCESS' ELSE 'FAIL' END
FROM dupc c, dupc b WHERE c.side = 'current' AND b.side = 'baseline'
"""


CHECK_QUALITY_SQL = _check_quality_sql()


def _check_stability_sql(suite: str = "stability", drop_label: bool = False) -> str:
    feats = " UNION ALL ".join(f"SELECT {i} AS i, '{c}' AS name" for i, c in enumerate(MONITORED_FEATURES))
    label_i = FRAME_COLUMNS.index("label")
    label_rows = "" if drop_label else f"""
UNION ALL
SELECT 'new_categories', 'label',
       (SELECT count(*) FROM l c WHERE c.side = 'current' AND c.i = {label_i} AND c.v IS NOT NULL AND NOT isnan(c.v)
          AND NOT EXISTS (SELECT 1 FROM l b WHERE b.side = 'baseline' AND b.i = {label_i} AND b.v = c.v)), NULL, 0
UNION ALL
SELECT "check", "column", value, lower, upper FROM ({CHECK_STATISTIC_SQL}) WHERE "check" = 'mean' AND "column" = 'label'"""
    return f"""
WITH {_frame_long_sql()},
feats AS ({feats}),
bs AS (SELECT i, count(DISTINCT v) AS d, min(v) AS lo, max(v) AS hi FROM l
       WHERE side = 'baseline' AND v IS NOT NULL AND NOT isnan(v) GROUP BY i),
cv AS (SELECT i, v FROM l WHERE side = 'current' AND v IS NOT NULL AND NOT isnan(v)),
bv AS (SELECT DISTINCT i, v FROM l WHERE side = 'baseline' AND v IS NOT NULL AND NOT isnan(v)),
kind AS (SELECT feats.i, feats.name, coalesce(bs.d, 0) > 20 AS ranged, bs.lo, bs.hi FROM feats LEFT JOIN bs ON bs.i = feats.i),
rng AS (SELECT k.name, (SELECT count(*) FROM cv WHERE cv.i = k.i AND (k.lo IS NULL OR cv.v < k.lo OR cv.v > k.hi)) AS n
        FROM kind k WHERE k.ranged),
cat AS (SELECT k.name, (SELECT count(*) FROM cv WHERE cv.i = k.i
                          AND NOT EXISTS (SELECT 1 FROM bv WHERE bv.i = cv.i AND bv.v = cv.v)) AS n
        FROM kind k WHERE NOT k.ranged),
r AS (SELECT 'column_types' AS "check", CAST(NULL AS VARCHAR) AS "column", 0.0 AS value, CAST(NULL AS DOUBLE) AS lower,
             0.0 AS upper
      UNION ALL SELECT 'value_range', name, n, NULL, 0 FROM rng
      UNION ALL SELECT 'new_categories', name, n, NULL, 0 FROM cat{label_rows}
      UNION ALL SELECT "check", "column", value, lower, upper FROM ({CHECK_SHAPE_SQL})
      UNION ALL SELECT "check", "column", value, lower, upper FROM ({CHECK_MISSING_SQL}))
SELECT '{suite}' AS suite, "check", "column", CAST(value AS DOUBLE) AS value, lower, upper,
       CASE WHEN value IS NOT NULL AND (lower IS NULL OR lower <= value) AND (upper IS NULL OR value <= upper)
            THEN 'SUCCESS' ELSE 'FAIL' END AS status
FROM r
"""


CHECK_STABILITY_SQL = _check_stability_sql()


def _check_without_labels_sql(suite: str = "no_target") -> str:
    return f"""
SELECT '{suite}' AS suite, "check", "column", value, lower, upper, status FROM ({CHECK_DRIFT_SQL})
WHERE "column" = 'model_predictions'
UNION ALL
SELECT '{suite}', "check", "column", value, lower, upper, status FROM ({CHECK_DRIFT_SHARE_SQL})
UNION ALL
SELECT '{suite}', "check", "column", value, lower, upper, status FROM ({_check_stability_sql(suite, True)})
"""


CHECK_WITHOUT_LABELS_SQL = _check_without_labels_sql()


def _score_side_sql(model: str) -> str:
    return ("SELECT CASE WHEN data_type = 'training' THEN 'baseline' ELSE 'current' END AS side, "
            "model_predictions AS v FROM (SELECT DISTINCT ON (Customer_ID, snapshot_date, model_name, data_type) * "
            f"FROM model_scores) WHERE model_name = '{model}' AND data_type IN ('training', 'current')")


def _score_psi_value_sql(model: str) -> str:
    return _psi_sql(
        "SELECT CASE WHEN data_type = 'training' THEN 'b' ELSE 'c' END AS side, model_predictions AS value "
        "FROM (SELECT DISTINCT ON (Customer_ID, snapshot_date, model_name, data_type) * FROM model_scores) "
        f"WHERE model_name = '{model}' AND data_type IN ('training', 'current') AND NOT isnan(model_predictions)")


def _score_check_rows_sql(model: str) -> str:
    """Prediction-drift check rows (drift, mean, std, p05, p95) of one stored model."""
    return f"""
SELECT 'prediction_drift' AS suite, 'drift' AS "check", 'model_predictions' AS "column", psi AS value,
       CAST(NULL AS DOUBLE) AS lower, 0.2 AS upper,
       CASE WHEN psi IS NOT NULL AND psi < 0.2 THEN 'SUCCESS' ELSE 'FAIL' END AS status
FROM ({_score_psi_value_sql(model)})
UNION ALL
SELECT suite, "check", "column", value, lower, upper,
       CASE WHEN value IS NOT NULL AND lower IS NOT NULL AND upper IS NOT NULL AND lower <= value AND value <= upper
            THEN 'SUCCESS' ELSE 'FAIL' END
FROM (
  WITH s AS ({_score_side_sql(model)}),
  sb AS (SELECT avg(v) AS m, stddev_samp(v) AS sd, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.95) AS p95
         FROM s WHERE side = 'baseline'),
  sc AS (SELECT avg(v) AS m, stddev_samp(v) AS sd, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.95) AS p95
         FROM s WHERE side = 'current')
  SELECT 'prediction_drift' AS suite, 'mean' AS "check", 'model_predictions' AS "column", sc.m AS value,
         sb.m - 2 * sb.sd AS lower, sb.m + 2 * sb.sd AS upper FROM sb, sc
  UNION ALL SELECT 'prediction_drift', 'std', 'model_predictions', sc.sd, 0.9 * sb.sd, 1.1 * sb.sd FROM sb, sc
  UNION ALL SELECT 'prediction_drift', 'p05', 'model_predictions', sc.p05, 0.9 * sb.p05, 1.1 * sb.p05 FROM sb, sc
  UNION ALL SELECT 'prediction_drift', 'p95', 'model_predictions', sc.p95, 0.9 * sb.p95, 1.1 * sb.p95 FROM sb, sc)
"""


def _monthly_check_suites_sql(model: str = DEFAULT_REPORT_MODEL) -> str:
    cols = 'suite, "check", "column", value, lower, upper, status'
    return f"""
SELECT {cols} FROM ({CHECK_DRIFT_SHARE_SQL})
UNION ALL SELECT {cols} FROM ({CHECK_QUALITY_SQL})
UNION ALL SELECT {cols} FROM ({CHECK_DRIFT_SQL}) WHERE "column" = 'label'
UNION ALL SELECT {cols} FROM ({CHECK_STATISTIC_SQL}) WHERE "check" = 'mean' AND "column" = 'label'
UNION ALL SELECT {cols} FROM ({CHECK_TARGET_CORRELATION_SQL})
UNION ALL SELECT {cols} FROM ({_score_check_rows_sql(model)})
UNION ALL SELECT {cols} FROM ({CHECK_STABILITY_SQL})
UNION ALL SELECT 'performance', "check", "column", value, lower, upper, status
          FROM ({_score_check_rows_sql(model)}) WHERE "check" = 'drift'
UNION ALL SELECT 'performance', "check", "column", value, lower, upper, status FROM ({CHECK_DRIFT_SHARE_SQL})
UNION ALL SELECT 'performance', "check", "column", value, lower, upper, status
          FROM ({_check_stability_sql("performance", True)})
"""


MONTHLY_CHECK_SUITES_SQL = _monthly_check_suites_sql()

CHECK_SUMMARY_SQL = f"""
WITH c AS ({MONTHLY_CHECK_SUITES_SQL})
SELECT suite, count(*) AS total, count(*) FILTER (WHERE status = 'SUCCESS') AS passed,
       count(*) FILTER (WHERE status <> 'SUCCESS') AS failed,
       coalesce(list_slice(list_sort(list("check" || ':' || coalesce("column", 'all'))
                                     FILTER (WHERE status <> 'SUCCESS')), 1, 3), []) AS first_failures,
       count(*) FILTER (WHERE status <> 'SUCCESS') = 0 AS all_passed
FROM c GROUP BY suite
"""


def _monthly_drift_report_sql(model: str = DEFAULT_REPORT_MODEL) -> str:
    return f"""
SELECT 'data_drift' AS report, 'psi' AS metric, "column", 'both' AS side, psi AS value FROM ({DATASET_DRIFT_SQL})
UNION ALL
SELECT 'data_drift', 'drifted_share', NULL, 'both', any_value(drifted_share) FROM ({DATASET_DRIFT_SQL})
UNION ALL
SELECT 'target_drift', 'psi', 'label', 'both', psi FROM ({LABEL_PSI_SQL})
UNION ALL
SELECT 'target_drift', 'q' || CAST(CAST(quantile AS DOUBLE) AS VARCHAR), "column", side, value
FROM ({COLUMN_QUANTILES_SQL})
WHERE "column" = 'label'
UNION ALL
SELECT 'prediction_drift', 'psi', 'model_predictions', 'both', psi FROM ({_score_psi_value_sql(model)})
UNION ALL
SELECT 'prediction_drift', metric, 'model_predictions', side, value
FROM (SELECT side, 'q0.05' AS metric, quantile_cont(v, 0.05) AS value FROM ({_score_side_sql(model)}) GROUP BY side
      UNION ALL
      SELECT side, 'q0.95', quantile_cont(v, 0.95) FROM ({_score_side_sql(model)}) GROUP BY side)
UNION ALL
SELECT 'performance', m.metric, 'label', side, m.value
FROM ({COLUMN_SUMMARY_SQL}) cs,
     LATERAL (SELECT 'rows' AS metric, CAST(cs.rows AS DOUBLE) AS value
              UNION ALL SELECT 'missing', CAST(cs.missing AS DOUBLE) UNION ALL SELECT 'mean', cs.mean) m
WHERE cs."column" = 'label'
"""


MONTHLY_DRIFT_REPORT_SQL = _monthly_drift_report_sql()
