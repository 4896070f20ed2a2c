"""Replay of the monthly schedule: what each run could have known, and how its scores turned out.

The training rows of all run dates come from one pass. A ledger row holds from
the first run that knows it until a run knows its correction, and click rows
are summed by the first run that knows them, so the raw tables are never read
once per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import clean, features
from riskloom.operators import evaluate as E
from riskloom.operators import models as M
from riskloom.operators import preprocess as PP
from riskloom.plans.gold import Tables
from riskloom.schema import AVG_FE_COLUMNS, FEATURES, LEDGER_COLUMNS

RUNS = tuple(f"2024-{month:02}-01" for month in range(3, 13))
TRAINING_MONTHS = 14
RESULT = ("run_date date, train_start date, train_end date, train_rows bigint, scored_rows bigint, bad bigint, auc double, gini double")


def _runs(runs: list[dt.date], wanted) -> Column:
    """Those run dates for which ``wanted`` holds."""
    return F.filter(F.array(*map(F.lit, runs)).cast("array<date>"), wanted)


def _knows(run: Column, landed: Column) -> Column:
    """Whether a row had landed when the run date began (UTC)."""
    return landed < F.to_timestamp(F.concat(run.cast("string"), F.lit(" 00:00:00+00:00")))


def _of_run(name: str) -> Column:
    """A key that is told apart by run date, so that the usual steps treat every run on its own."""
    return F.struct("run_date", name).alias(name)


def known_ledgers(tables: Tables, runs: list[dt.date]) -> DataFrame:
    """``run_date`` and the silver ledger as known at its start, for all ``runs`` at once; keys are told apart by run date."""
    versions = Window.partitionBy("loan_id", "snapshot_date").orderBy("ingested_at")
    holds = lambda run: _knows(run, F.col("ingested_at")) & ~F.coalesce(_knows(run, F.col("_next")), F.lit(False))
    ledger = (tables.raw("loan_ledger").withColumn("_next", F.lead("ingested_at").over(versions))
              .select(*LEDGER_COLUMNS, F.explode(_runs(runs, holds)).alias("run_date")))
    return clean.ledger_delinquency(ledger, ["run_date"]).withColumns({"loan_id": _of_run("loan_id"), "Customer_ID": _of_run("Customer_ID")})


def training_rows(tables: Tables, runs: list[dt.date], months: int | None = TRAINING_MONTHS) -> DataFrame:
    """``run_date`` and the training table that could have been built at its start, for all ``runs`` at once.

    Only applications of the last ``months`` before the run date count, or all
    of them if it is None.
    """
    silver = known_ledgers(tables, runs).where(F.col("mob").isin(0, tables.mob))
    labels, anchors = features.label_store(silver, tables.dpd, tables.mob), features.anchor_dates(silver)

    clicks = tables.raw("clickstream").distinct()
    first = F.array_min(_runs(runs, lambda run: _knows(run, F.col("ingested_at"))))
    landed = clicks.withColumn("snapshot_date", F.struct("snapshot_date", first.alias("first_run")))
    sums = features.monthly_click_sums(landed).where("snapshot_date.first_run is not null")
    later = F.explode(_runs(runs, lambda run: run >= F.col("snapshot_date.first_run"))).alias("run_date")
    monthly = (sums.select("*", later).withColumn("Customer_ID", _of_run("Customer_ID")).withColumn("snapshot_date", F.col("snapshot_date.snapshot_date")))
    means = features.click_means_before(monthly, anchors).select("Customer_ID", *AVG_FE_COLUMNS)

    silver_features = features.financial_features(tables.financials).drop("loan_types")
    applicants = tables.attributes.join(silver_features, ["Customer_ID", "snapshot_date"])
    known = lambda run: (F.col("snapshot_date") <= run) & (F.lit(months is None) | (F.col("snapshot_date") >= F.add_months(run, -(months or 0))))
    applicants = (applicants.select("*", F.explode(_runs(runs, known)).alias("run_date"))
                  .withColumn("Customer_ID", _of_run("Customer_ID")).join(means, "Customer_ID", "left"))
    rows = features.training_table(applicants, labels, tables.mob)
    return rows.select("Customer_ID.run_date", "Customer_ID.Customer_ID", *(c for c in rows.columns if c != "Customer_ID"))


def backtest_runs(spark: SparkSession, data_dir: str, runs: tuple[str, ...] = RUNS, at_once: int = 4) -> DataFrame:
    """Train at every run date on what was known then, and judge its scores by the later outcomes.

    Returns a row per run date with the span and number of training rows, the
    applicants scored, the ``bad`` ones among them, and ``auc`` and ``gini``,
    which are NULL where either side lacks a class.
    """
    dates, tables = [dt.date.fromisoformat(str(run)) for run in runs], Tables(spark, data_dir)
    training = training_rows(tables, dates).checkpoint()
    scored = (tables.training.where(F.col("snapshot_date").isin(dates)).select("Customer_ID", F.col("snapshot_date").alias("run_date"), "snapshot_date",
                                                                               "label", *FEATURES).checkpoint())
    spans = {r.run_date: r for r in training.groupBy("run_date").agg(
        F.min("snapshot_date").alias("start"), F.max("snapshot_date").alias("end"), F.count("*").alias("rows"),
        F.count_distinct("label").alias("classes")).collect()}
    judged = {r.run_date: r for r in scored.groupBy("run_date").agg(F.count("*").alias("rows"), F.sum("label").alias("bad")).collect()}

    def run_auc(run: dt.date):
        def judge() -> float | None:
            if run not in spans or spans[run].classes < 2 or run not in judged or not 0 < judged[run].bad < judged[run].rows:
                return None
            rows = training.where(F.col("run_date") == F.lit(run)).drop("run_date").checkpoint()
            prepare = PP.PreprocessModel.from_stats(PP.fit(rows))
            prepared = prepare.transform(rows).select("Customer_ID", "snapshot_date", "label", *PP.OUTPUT_COLUMNS)
            model = M.fit_pipeline(prepared, prepare, "boosted", M.BOOSTED_DEFAULT, n_train=spans[run].rows)
            scores = M.score(model, scored.where(F.col("run_date") == F.lit(run))).select("run_date", "label", F.col("probability").alias("score"))
            return E.auc(scores, ["run_date"]).first()["auc"]
        return judge

    found = M.run_parallel([run_auc(run) for run in dates], at_once)
    rows = []
    for run, auc in zip(dates, found):
        span, outcome = spans.get(run), judged.get(run)
        rows.append((run, span and span.start, span and span.end, span.rows if span else 0, outcome.rows if outcome else 0,
                     int(outcome.bad) if outcome else 0, auc, None if auc is None else 2 * auc - 1))
    return spark.createDataFrame(rows, RESULT)
