"""Reasons behind the scores of new applicants."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import models as M
from riskloom.operators import preprocess as PP
from riskloom.plans.modelling import DEFAULT_RUN, KEYS, Training


def contributions(prepared: DataFrame, model: LogisticRegressionModel, means: dict[str, float]) -> DataFrame:
    """How far each input moved each row's log-odds away from the average training row's.

    ``prepared`` holds the keys and all model inputs. A row's contributions and
    the ``base``, the log-odds at the ``means``, add up to its own log-odds, so
    no other row matters. Everything is worked out inside the row: nothing is
    shuffled, and the rank comes from sorting the row's own inputs.
    """
    weights = dict(zip(PP.OUTPUT_COLUMNS, model.coefficients.toArray().tolist()))
    base = model.intercept + sum(weights[c] * means[c] for c in weights)
    moved = {c: F.lit(weights[c]) * (F.col(c) - F.lit(means[c])) for c in weights}
    # sorted by falling contribution, then name; adding 0 makes -0 equal to 0
    reasons = F.array_sort(F.array(*(F.struct((F.lit(0.0) - moved[c]).alias("order"), F.lit(c).alias("feature"), F.col(c).alias("value")) for c in weights)))
    log_odds = F.lit(base) + F.aggregate("reasons", F.lit(0.0), lambda total, r: total - r["order"])
    return (prepared.select(*KEYS, reasons.alias("reasons")).withColumn("probability", 1 / (1 + F.exp(-log_odds)))
            .select(*KEYS, "probability", F.posexplode("reasons").alias("place", "reason"))
            .select(*KEYS, "reason.feature", "reason.value", (F.lit(0.0) - F.col("reason.order")).alias("contribution"),
                    (F.col("place") + 1).alias("reason_rank"), F.lit(base).alias("base"), "probability"))


def explain_scores(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN) -> DataFrame:
    """Every input's part in the logistic score of each applicant of the run month."""
    training = Training(spark, data_dir, run_date)
    model = training.fit("logistic", M.LOGISTIC_DEFAULT).stages[-1]
    means = training.prepared_train.agg(*(F.avg(c).alias(c) for c in PP.OUTPUT_COLUMNS)).first().asDict()
    applicants = training.t.feature_store.where(F.col("snapshot_date") == F.lit(training.run_date))
    return contributions(training.prep.transform(applicants), model, means)
