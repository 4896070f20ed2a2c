"""Time-based and stratified random splits of the training table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def add_months(d: dt.date, n: int) -> dt.date:
    """First-of-month arithmetic on Python dates (run dates are month starts)."""
    m = d.year * 12 + (d.month - 1) + n
    return dt.date(m // 12, m % 12 + 1, 1)


@dataclass(frozen=True)
class SplitCalendar:
    """Month boundaries of the train, test and out-of-time splits for one run date."""

    run_date: dt.date
    train_start: dt.date
    train_end: dt.date
    test_start: dt.date
    test_end: dt.date
    oot_start: dt.date
    oot_end: dt.date


def split_calendar(run_date, months: int = 12, oot: int = 2, ratio: float = 0.8) -> SplitCalendar:
    """Run date D: OOT is [D-oot, D); the pool is the ``months`` before that.

    Train runs from the pool start up to and including ``int(months * ratio)``
    months later (10 months for the defaults); test is the rest of the pool.
    """
    d = _as_date(run_date)
    oot_start = add_months(d, -oot)
    start = add_months(oot_start, -months)
    train_end = add_months(start, int(months * ratio))
    return SplitCalendar(d, start, train_end, add_months(train_end, 1), add_months(oot_start, -1),
                         oot_start, add_months(d, -1))


def assign_time_split(df: DataFrame, run_date, months: int = 12, oot: int = 2,
                      ratio: float = 0.8, date_col: str = "snapshot_date") -> DataFrame:
    """Add a ``split`` column (train, test, oot) and drop rows in no split."""
    cal = split_calendar(run_date, months, oot, ratio)
    d = F.col(date_col)
    split = (F.when(d.between(F.lit(cal.train_start), F.lit(cal.train_end)), "train")
             .when(d.between(F.lit(cal.test_start), F.lit(cal.test_end)), "test")
             .when(d.between(F.lit(cal.oot_start), F.lit(cal.oot_end)), "oot"))
    return (df.filter(d.between(F.lit(cal.train_start), F.lit(cal.oot_end)))
            .withColumn("split", split))


def split_summary(split_df: DataFrame, splits=("train", "test", "oot")) -> DataFrame:
    """Rows and default rate (half-even, 2 decimals) per split; empty splits give 0 rows."""
    spark = split_df.sparkSession
    names = spark.createDataFrame([(s, i) for i, s in enumerate(splits)], "split string, _o int")
    agg = split_df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                        F.avg("label").alias("_rate"))
    return (F.broadcast(names).join(agg, "split", "left")
            .select("split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.bround("_rate", 2).alias("default_rate"), "_o")
            .orderBy("_o").drop("_o"))


def stratified_split(df: DataFrame, label: str = "label", test: float = 0.2, seed: int = 88,
                     keys=("Customer_ID", "snapshot_date")) -> DataFrame:
    """Seeded random train/test split that keeps each label's share.

    Rows are ordered within their label by a seeded hash of their keys, and
    the first round(test * n) rows of each label are test rows. The order is a
    property of the row, so the assignment does not depend on partitioning.
    To avoid sorting a whole label in one task, the hash range is cut into
    65,536 buckets: counts per bucket locate the boundary bucket, and only
    rows inside a bucket are ranked.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", 48) + 32768)
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    totals = Window.partitionBy(label)
    bounds = (counts.withColumn("_cum", F.sum("_n").over(w))
              .withColumn("_k", F.floor(F.sum("_n").over(totals) * test + 0.5))
              .withColumn("_before", F.col("_cum") - F.col("_n"))
              .select(label, "_b", "_k", "_before"))
    rank_w = Window.partitionBy(label, "_b").orderBy("_h", *keys)
    ranked = (hashed.join(bounds, [label, "_b"])
              .withColumn("_r", F.col("_before") + F.row_number().over(rank_w)))
    out = ranked.withColumn("split", F.when(F.col("_r") <= F.col("_k"), "test").otherwise("train"))
    return out.drop("_h", "_b", "_k", "_before", "_r")
