"""Text categories as default rates, without leaking a row's own outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.clean import distinct_rows
from riskloom.operators.split import assign_time_split
from riskloom.plans.gold import Tables
from riskloom.plans.modelling import DEFAULT_RUN, KEYS

CATEGORIES = ["Occupation", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour", "Type_of_Loan"]


def _without_month(train: DataFrame, by: list[str]) -> DataFrame:
    """Rows (``seen``) and defaults (``bad``) per ``by`` outside the month ``held``, and of all months where it is NULL."""
    totals = (train.groupBy(*by, "snapshot_date").agg(F.count(F.lit(1)).alias("seen"), F.sum("label").alias("bad"))
              .groupBy(*by).agg(F.collect_list(F.struct("snapshot_date", "seen", "bad")).alias("_months"), F.sum("seen").alias("_seen"), F.sum("bad").alias("_bad")))
    each = F.transform("_months", lambda m: F.struct(m.snapshot_date.alias("held"), (F.col("_seen") - m.seen).alias("seen"), (F.col("_bad") - m.bad).alias("bad")))
    every = F.struct(F.lit(None).cast("date").alias("held"), F.col("_seen").alias("seen"), F.col("_bad").alias("bad"))
    return totals.select(*by, F.inline(F.concat(each, F.array(every))))


def encode_by_outcome(rows: DataFrame, columns: list[str], weight: float = 20.0) -> DataFrame:
    """Each text value as the default rate of the training rows of other months that share it.

    ``rows`` holds the keys, ``split``, a 0/1 ``label`` and the text ``columns``.
    Rows of other splits are compared with all training rows. The rate counts
    like ``weight`` more rows with the overall rate, which therefore stands for
    values never ``seen``. NULL is a value of its own. Without any row to
    compare with, ``encoded`` is NULL.

    Values are counted per month before they meet the rows, and a month is left
    out by subtraction, so no group of rows is ever compared pair by pair.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns)))
    held = F.when(F.col("split") == "train", F.col("snapshot_date")).alias("held")
    values = rows.select(*KEYS, "split", "label", held, pairs.alias("_pair")).select("*", "_pair.*").drop("_pair")
    train = rows.where("split = 'train'")
    rates = _without_month(train, []).select("held", F.try_divide("bad", "seen").alias("rate"))  # one row per month
    counts = _without_month(values.where("split = 'train'"), ["column", "value"])
    v, c, r = values.alias("v"), counts.alias("c"), F.broadcast(rates).alias("r")
    same = (F.col("v.column") == F.col("c.column")) & F.col("v.value").eqNullSafe(F.col("c.value")) & F.col("v.held").eqNullSafe(F.col("c.held"))
    seen, bad = F.coalesce("c.seen", F.lit(0)), F.coalesce("c.bad", F.lit(0))
    return (v.join(c, same, "left").join(r, F.col("v.held").eqNullSafe(F.col("r.held")), "left")
            .select(*(f"v.{k}" for k in KEYS), "v.split", "v.column", "v.value", seen.cast("long").alias("seen"),
                    ((bad + weight * F.col("r.rate")) / (seen + weight)).alias("encoded")))


def target_encode_categories(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN, weight: float = 20.0) -> DataFrame:
    """Occupation and the stored text categories of every row of the three splits, encoded by outcome."""
    t = Tables(spark, data_dir)
    rows = assign_time_split(t.training, run_date).select(*KEYS, "split", "label")
    stored = distinct_rows(t.raw("customer_financials"), KEYS).select(*KEYS, *CATEGORIES[1:])
    return encode_by_outcome(rows.join(t.attributes.select(*KEYS, "Occupation"), KEYS).join(stored, KEYS).checkpoint(), CATEGORIES, weight)
