"""One history per customer, merged from the four cleaned sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.clean import FINANCIAL_NUMBER_COLUMNS
from riskloom.plans.gold import Tables
from riskloom.sources import store

PERSON = ["Name", "SSN", "Age", "Occupation"]
STATE = ["person", "numbers", "loans", "installments_missed", "web_active"]


def customer_periods(attributes: DataFrame, financials: DataFrame, ledger: DataFrame, clicks: DataFrame) -> DataFrame:
    """Periods of whole months in which nothing known about a customer changes.

    Takes cleaned rows. Attributes and financials hold until the next row of
    their source; loans, missed instalments and web activity belong to their
    month alone. Periods of a customer follow each other from the first to the
    last month with any row. ``valid_to`` is the month after the last one.

    Each source is reduced to a row per customer and month before they meet.
    Months without rows are all alike, so one row stands for each run of them.
    """
    month, by_month = F.trunc("snapshot_date", "month").cast("date").alias("month"), ["Customer_ID", "month"]

    def latest(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
        values = F.struct(*(F.col(c) if c in PERSON else F.col(c).cast("double").alias(c) for c in columns))
        return rows.groupBy("Customer_ID", month).agg(F.max_by(values, "snapshot_date").alias(name))

    found = (latest(attributes, PERSON, "person")
             .unionByName(latest(financials, FINANCIAL_NUMBER_COLUMNS, "numbers"), allowMissingColumns=True)
             .unionByName(ledger.groupBy("Customer_ID", month).agg(F.count_distinct("loan_id").cast("int").alias("loans"),
                                                                   F.max("installments_missed").cast("int").alias("installments_missed")),
                          allowMissingColumns=True)
             .unionByName(clicks.select("Customer_ID", month).distinct().withColumn("web_active", F.lit(True)), allowMissingColumns=True)
             .groupBy(*by_month).agg(*(F.first(c, ignorenulls=True).alias(c) for c in STATE))
             .withColumn("loans", F.coalesce("loans", F.lit(0))).withColumn("web_active", F.coalesce("web_active", F.lit(False))))

    customer = Window.partitionBy("Customer_ID").orderBy("month")
    following, idle = F.lead("month").over(customer), F.add_months("month", 1)
    quiet = F.explode(F.when(F.col("_next") > idle, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("_quiet")
    own = lambda c, otherwise: F.when(F.col("_quiet"), otherwise).otherwise(F.col(c)).alias(c)
    months = (found.withColumn("_next", following).select("*", quiet)
              .select("Customer_ID", own("month", idle), "person", "numbers", own("loans", F.lit(0)),
                      own("installments_missed", F.lit(None)), own("web_active", F.lit(False))))

    known = months.select(*by_month, *(F.last(c, ignorenulls=True).over(customer).alias(c) for c in STATE[:2]), *STATE[2:])
    state = F.struct(*STATE)
    changes = (known.select("*", F.lag(state).over(customer).alias("_before"), F.max("month").over(Window.partitionBy("Customer_ID")).alias("_last"))
               .where(~state.eqNullSafe(F.col("_before"))))
    by_name = F.map_from_arrays(F.array(*map(F.lit, FINANCIAL_NUMBER_COLUMNS)), F.array(*(F.col(f"numbers.{c}") for c in FINANCIAL_NUMBER_COLUMNS)))
    return changes.select("Customer_ID", F.col("month").alias("valid_from"),
                          F.coalesce(F.lead("month").over(customer), F.add_months("_last", 1)).alias("valid_to"),
                          *(F.col(f"person.{c}").alias(c) for c in PERSON),
                          F.when(F.col("numbers").isNotNull(), by_name).alias("financials"), *STATE[2:])


def merge_silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four cleaned sources as one stored table of customer periods."""
    t = Tables(spark, data_dir)
    periods = customer_periods(t.attributes, t.financials, t.ledger, t.clickstream)
    path = store.source_dir(spark, data_dir, "silver", "customer_history")
    store.write_store(periods, path, max_rows=1_000_000)
    return spark.read.schema(periods.schema).parquet(path)
