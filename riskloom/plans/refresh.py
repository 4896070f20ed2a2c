"""Keep the stored label, feature and training tables current after new, late and corrected rows.

Only customers that new rows touch are computed again, and only months in which
one of their rows differs are written again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.gold import Tables
from riskloom.plans.stores import KnownBy
from riskloom.schema import FEATURES, SOURCES
from riskloom.sources import store

KEY = ["Customer_ID", "snapshot_date"]
STORES = {"label_store": ["loan_id"], "feature_store": KEY, "training_table": KEY}


class SomeCustomers(Tables):
    """All layers over the rows of some customers."""

    def __init__(self, tables: Tables, customers: DataFrame):
        super().__init__(tables.spark, tables.data_dir, tables.mob, tables.dpd, materialize=False)
        self.tables, self.customers = tables, customers

    def raw(self, name: str) -> DataFrame:
        return self.tables.raw(name).join(self.customers, "Customer_ID", "left_semi")


def _layers(tables: Tables) -> dict[str, DataFrame]:
    return {"label_store": tables.labels, "feature_store": tables.feature_store, "training_table": tables.training}


def build_stores(root: str, tables: Tables) -> None:
    """Write the three stores under ``root`` from all rows of ``tables``, one folder per month."""
    for name, rows in _layers(tables).items():
        store.finish_replacement(tables.spark, f"{root}/{name}", apply=False)
        store.write_months(rows, f"{root}/{name}")


def _touched(tables: Tables, new: dict[str, DataFrame]) -> DataFrame:
    """Customers with new rows, and those that a loan with new ledger rows ever belonged to."""
    customers = [rows.select("Customer_ID") for rows in new.values()]
    if "loan_ledger" in new:
        customers.append(tables.raw("loan_ledger").join(new["loan_ledger"].select("loan_id").distinct(), "loan_id", "left_semi").select("Customer_ID"))
    return reduce(DataFrame.union, customers).distinct().checkpoint()


def _replace(path: str, stored: DataFrame, before: DataFrame, after: DataFrame, key: list[str], customers: DataFrame) -> None:
    """Write the months again in which a row of the customers has come, gone or changed."""
    whole = F.struct(*(F.col(c) for c in stored.columns))
    both = (before.select(*(F.col(c).alias(f"_{c}") for c in key), whole.alias("old"))
            .join(after.select(*key, whole.alias("new")), [F.col(f"_{c}") == F.col(c) for c in key], "full").where(~F.col("old").eqNullSafe(F.col("new"))))
    # at most one row per month reaches the driver
    months = [r.month for r in both.select(F.explode(F.array("old.snapshot_date", "new.snapshot_date")).alias("month")).distinct().dropna().collect()]
    if not months:
        return
    month = F.col("snapshot_date")
    others = stored.where(month.isin(months)).join(customers, "Customer_ID", "left_anti").select(*stored.columns)
    rows = others.unionByName(after.where(month.isin(months))).checkpoint()
    left = {r.snapshot_date for r in rows.select("snapshot_date").distinct().collect()}
    store.replace_partitions(rows, path)
    for emptied in set(months) - left:
        store.write_partition(rows.limit(0), path, snapshot_date=emptied)


def _differs(a: Column, b: Column) -> Column:
    """Whether two numbers differ by more than rounding; NULL differs from any number."""
    apart = F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(apart, a.isNull() != b.isNull())


def refresh_stores(root: str, tables: Tables, new: dict[str, DataFrame]) -> DataFrame:
    """Bring the stores under ``root`` up to date and return the applicants that changed.

    ``tables`` reads all source rows, ``new`` holds the raw rows, by table, that
    have come since the last refresh. Afterwards the stores equal a full build.
    Returns ``Customer_ID``, ``snapshot_date``, ``change`` (added, removed or
    changed), the training labels ``label_before`` and ``label_after``, and the
    names of ``features_changed``. Without new rows nothing is read or written.
    A refresh that was stopped while it replaced months is completed first.
    """
    spark, pairs = tables.spark, {}
    new = {name: rows for name, rows in new.items() if not rows.isEmpty()}
    if new:
        customers = _touched(tables, new)
        for name, rows in _layers(SomeCustomers(tables, customers)).items():
            path = f"{root}/{name}"
            store.finish_replacement(spark, path)
            stored = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
            before, after = stored.join(customers, "Customer_ID", "left_semi").select(*rows.columns).checkpoint(), rows.checkpoint()
            _replace(path, stored, before, after, STORES[name], customers)
            pairs[name] = before, after
    else:
        nothing = {name: spark.createDataFrame([], rows.schema) for name, rows in _layers(tables).items()}
        pairs = {name: (rows, rows) for name, rows in nothing.items()}

    def side(which: int, name: str) -> DataFrame:
        features, training = pairs["feature_store"][which], pairs["training_table"][which]
        labels = training.select(*KEY, F.col("label").cast("int").alias(f"label_{name}"))
        return features.select(*KEY, F.struct(*FEATURES).alias(name)).join(labels, KEY, "left")

    both = side(0, "before").join(side(1, "after"), KEY, "full")
    names = F.array_compact(F.array(*(F.when(_differs(F.col(f"before.{c}").cast("double"), F.col(f"after.{c}").cast("double")), F.lit(c)) for c in sorted(FEATURES))))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return (both.withColumn("change", change)
            .withColumn("features_changed", F.when(F.col("change") == "changed", names).otherwise(F.array().cast("array<string>")))
            .where((F.col("change") != "changed") | (F.size("features_changed") > 0) | ~F.col("label_before").eqNullSafe(F.col("label_after")))
            .select(*KEY, "change", "label_before", "label_after", "features_changed"))


def refresh_gold_stores(spark: SparkSession, data_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    """Build the stores from what was known at ``as_of``, merge in all other rows and list who changed."""
    known, tables = KnownBy(spark, data_dir, dt.date.fromisoformat(str(as_of))), Tables(spark, data_dir, materialize=False)
    root = store.job_dir(spark, "gold_refresh", uuid4().hex)
    build_stores(root, known)
    return refresh_stores(root, tables, {name: known.later(name) for name in SOURCES.values()})
