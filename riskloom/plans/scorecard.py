"""Credit scorecards and calibrated scores: default rates that follow a value in one direction."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import models as M
from riskloom.operators.features import label_store
from riskloom.operators.monotone import monotone_bins, on_curve, rising_curves
from riskloom.operators.profile import long_form
from riskloom.operators.quantile import exact_quantiles
from riskloom.operators.split import assign_time_split
from riskloom.plans.backtest import known_ledgers
from riskloom.plans.gold import Tables
from riskloom.plans.modelling import DEFAULT_RUN, KEYS, NUMERIC_INPUTS
from riskloom.sources import store

CUTS = [k / 20 for k in range(1, 20)]


def weigh_bins(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Bins of each column with a steadily rising or falling default rate, their weight of evidence and its information value.

    ``rows`` holds the columns and a 0/1 ``label``. NULL and NaN values form
    bin 0. Weights are NULL where all rows are good or all are bad. Rows are
    counted between twenty quantiles first; only these counts are joined to bins.
    """
    values = long_form(rows, columns, keep=("label",)).drop("_o")
    cuts = exact_quantiles(values, ["column"], CUTS, interpolate=False)
    group = F.when(F.col("value").isNull(), -1).otherwise(F.size(F.filter("quantiles", lambda cut: cut < F.col("value"))))
    groups = (values.join(F.broadcast(cuts), "column", "left").groupBy("column", group.alias("group"))
              .agg(F.min("value").alias("lower"), F.max("value").alias("upper"), F.count_if(F.col("label") == 0).alias("good"),
                   F.count_if(F.col("label") == 1).alias("bad")))

    def join_groups(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("group")
        known = own["group"] >= 0
        own["bin"] = 0
        own.loc[known, "bin"] = monotone_bins((own["good"] + own["bad"])[known].tolist(), own["bad"][known].tolist())
        return own[["column", "bin", "lower", "upper", "good", "bad"]]

    bins = (groups.groupBy("column").applyInPandas(join_groups, "column string, bin int, lower double, upper double, good long, bad long")
            .groupBy("column", "bin").agg(F.min("lower").alias("lower"), F.max("upper").alias("upper"), F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    column = Window.partitionBy("column")
    good, bad = F.sum("good").over(column), F.sum("bad").over(column)
    woe = F.log((F.col("good") + 0.5) * bad / ((F.col("bad") + 0.5) * good))
    part = (F.try_divide("good", "_good") - F.try_divide("bad", "_bad")) * F.col("woe")
    return (bins.select("*", good.alias("_good"), bad.alias("_bad"), F.when((good > 0) & (bad > 0), woe).alias("woe"))
            .withColumn("iv", F.sum(part).over(column)).drop("_good", "_bad"))


def woe_binning(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Bins of every numeric model feature over the training rows of a run date."""
    rows = assign_time_split(Tables(spark, data_dir).training, run_date).where("split = 'train'")
    return weigh_bins(rows, NUMERIC_INPUTS)


def by_bin(column: str, bins: list[Row], weight: str) -> Column:
    """The ``weight`` of the bin that a value falls in.

    That is the lowest bin whose upper end is not below the value, or the
    highest bin for values above all. A NULL without a bin of its own weighs 0.
    """
    bins = sorted(bins, key=lambda b: b.bin)
    missing, known = [b[weight] for b in bins if b.bin == 0], [b for b in bins if b.bin > 0]
    value = F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double"))
    chosen = F.when(value.isNull(), F.lit(missing[0] if missing else 0.0))
    for b in known[:-1]:
        chosen = chosen.when(value <= b.upper, F.lit(b[weight]))
    return chosen.otherwise(F.lit(known[-1][weight] if known else 0.0))


def scorecard_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of the stored ``cards`` or ``scores``, one partition per run date."""
    return store.source_dir(spark, data_dir, "scorecards", name)


def build_scorecard(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Points of each bin of each numeric feature, in log-odds of default, stored with the scores of all splits.

    The bins' weights of evidence are the inputs of a logistic regression on
    the training rows. An applicant's log-odds are ``base`` and one number of
    points per column. A few hundred bins reach the driver, never rows.
    """
    day = dt.date.fromisoformat(str(run_date))
    rows = assign_time_split(Tables(spark, data_dir).training, day).select(*KEYS, "split", "label", *NUMERIC_INPUTS).checkpoint()
    train = rows.where("split = 'train'")
    bins = weigh_bins(train, NUMERIC_INPUTS).fillna(0.0, ["woe"]).checkpoint()
    own = {c: [] for c in NUMERIC_INPUTS}
    for b in bins.collect():
        own[b["column"]].append(b)
    inputs = VectorAssembler(inputCols=NUMERIC_INPUTS, outputCol="features").transform(
        M.layout(train.select(*KEYS, "label", *(by_bin(c, own[c], "woe").alias(c) for c in NUMERIC_INPUTS))))
    model = M.estimator("logistic", M.LOGISTIC_DEFAULT, train.count()).fit(inputs)

    weights = spark.createDataFrame(list(zip(NUMERIC_INPUTS, model.coefficients.toArray().tolist())), "column string, weight double")
    card = (bins.join(F.broadcast(weights), "column")
            .select("column", "bin", "lower", "upper", (F.col("weight") * F.col("woe")).alias("points"), F.lit(model.intercept).alias("base")))
    store.write_partition(card, scorecard_dir(spark, data_dir, "cards"), run_date=day)
    card = spark.read.schema(card.schema).parquet(f"{scorecard_dir(spark, data_dir, 'cards')}/run_date={day}")
    scored = score_with_card(rows, card.collect()).select(*KEYS, "split", "log_odds", "probability")
    store.write_partition(scored, scorecard_dir(spark, data_dir, "scores"), run_date=day)
    return card


def score_with_card(rows: DataFrame, card: list[Row]) -> DataFrame:
    """``rows`` with the ``log_odds`` and ``probability`` of default that the bins of a scorecard add up to."""
    own = {c: [b for b in card if b["column"] == c] for c in dict.fromkeys(b["column"] for b in card)}
    log_odds = F.lit(card[0].base)
    for column, bins in own.items():
        log_odds = log_odds + by_bin(column, bins, "points")
    return rows.withColumn("log_odds", log_odds).withColumn("probability", 1 / (1 + F.exp(-F.col("log_odds"))))


def recalibrate_scores(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """New scores of each monthly run as default probabilities that match the outcomes known by its run date.

    A run's training scores meet the outcomes ``months`` later, as the ledger
    stood when the run began. Their default rate, made to rise with the score,
    turns each current score into a probability. All runs are worked out at once.
    """
    t = Tables(spark, data_dir)
    runs = [r.run_date for r in t.scores.select("run_date").distinct().collect()]
    outcomes = (label_store(known_ledgers(t, runs), t.dpd, months)
                .groupBy("Customer_ID.run_date", "Customer_ID.Customer_ID", F.add_months("snapshot_date", -months).alias("snapshot_date"))
                .agg(F.max("label").alias("label")))
    reference = t.scores.where("data_type = 'training'").join(outcomes, ["run_date", *KEYS])
    curves = F.broadcast(rising_curves(reference, "model_name", "model_predictions"))  # one row of few steps per model
    return (t.scores.where("data_type = 'current'").join(curves, "model_name", "left")
            .select(*KEYS, "model_name", "model_predictions", on_curve(F.col("model_predictions")).alias("probability"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("reference_rows")))
