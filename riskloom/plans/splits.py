"""Jobs that split the training table for model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import split as S
from riskloom.plans.gold import Tables


def temporal_split(spark: SparkSession, data_dir: str, run_date: str = "2024-07-01",
                   months: int = 12, oot: int = 2, ratio: float = 0.8) -> DataFrame:
    """Train, test and out-of-time assignment of training rows for a run date."""
    t = Tables(spark, data_dir).training
    return (S.assign_time_split(t, run_date, months, oot, ratio)
            .select("Customer_ID", "snapshot_date", "label", "split"))


def split_summary(spark: SparkSession, data_dir: str, run_date: str = "2024-07-01") -> DataFrame:
    """Rows and default rate of each time split."""
    return S.split_summary(temporal_split(spark, data_dir, run_date))


def stratified_split(spark: SparkSession, data_dir: str, run_date: str = "2024-06-01",
                     test: float = 0.2, seed: int = 88) -> DataFrame:
    """Seeded 80/20 split of the pooled months that keeps each label's share."""
    cal = S.split_calendar(run_date)
    t = Tables(spark, data_dir).training
    pool = t.filter((F.col("snapshot_date") >= F.lit(cal.train_start))
                    & (F.col("snapshot_date") < F.lit(cal.oot_start)))
    return (S.stratified_split(pool.select("Customer_ID", "snapshot_date", "label"),
                               "label", test, seed)
            .select("Customer_ID", "snapshot_date", "label", "split"))


# Reference SQL (DuckDB dialect) for the time split of run date 2024-07-01.
def _temporal_split_sql() -> str:
    from riskloom.plans.profiling import TRAINING_TABLE_SQL
    return f"""
WITH t AS ({TRAINING_TABLE_SQL})
SELECT Customer_ID, snapshot_date, label,
       CASE WHEN snapshot_date BETWEEN DATE '2023-05-01' AND DATE '2024-02-01' THEN 'train'
            WHEN snapshot_date BETWEEN DATE '2024-03-01' AND DATE '2024-04-01' THEN 'test'
            ELSE 'oot' END AS split
FROM t WHERE snapshot_date BETWEEN DATE '2023-05-01' AND DATE '2024-06-01'
"""


TEMPORAL_SPLIT_SQL = _temporal_split_sql()

SPLIT_SUMMARY_SQL = f"""
WITH s AS ({TEMPORAL_SPLIT_SQL}), n AS (SELECT * FROM (VALUES ('train', 0), ('test', 1), ('oot', 2)) v(split, o))
SELECT n.split, count(s.label) AS rows, round_even(avg(s.label), 2) AS default_rate
FROM n LEFT JOIN s ON s.split = n.split GROUP BY n.split, n.o ORDER BY n.o
"""
