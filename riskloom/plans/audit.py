"""What cleaning did to the raw data, cell by cell."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import clean
from riskloom.schema import LEDGER_COLUMNS
from riskloom.sources import store
from riskloom.sources.tables import read_table

KEYS = ["loan_id", "Customer_ID", "snapshot_date"]
EXACT = ["Name", "SSN", "Occupation"]
NUMBER = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
DAY = r"\A\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*\z"
OUTCOMES = ["missing", "filled", "lost", "changed", "kept"]


def _same(name: str, raw: Column, cleaned: Column, kind: str) -> Column:
    """Whether a raw value says the same as its clean one; numbers and dates by value, names and categories letter by letter."""
    if name in EXACT:
        return raw == cleaned
    text = F.regexp_replace(raw.cast("string"), r"\A\s+|\s+\z", "")
    if kind == "date":
        return raw.cast("string").rlike(DAY) & text.try_cast("date").eqNullSafe(cleaned)
    return raw.cast("string").rlike(NUMBER) & text.try_cast("double").eqNullSafe(cleaned.cast("double"))


def compare_cells(source: str, pairs: DataFrame) -> DataFrame:
    """One row per cell with its outcome: ``pairs`` has the keys and the rows ``raw`` and ``clean``.

    ``outcome`` is missing (no raw value), filled (missing, but the clean row
    has one), lost, changed or kept. Columns that both rows have are compared.
    """
    kinds = {f.name: f.dataType.simpleString() for f in pairs.schema["clean"].dataType}
    shared = [f.name for f in pairs.schema["raw"].dataType if f.name in kinds and f.name not in KEYS]

    def cell(name: str) -> Column:
        raw, cleaned = F.col(f"raw.{name}"), F.col(f"clean.{name}")
        outcome = (F.when(raw.isNull(), F.when(cleaned.isNull(), "missing").otherwise("filled")).when(cleaned.isNull(), "lost")
                   .when(_same(name, raw, cleaned, kinds[name]), "kept").otherwise("changed"))
        return F.struct(F.lit(name).alias("column"), raw.cast("string").alias("raw_value"), outcome.alias("outcome"))

    keys = [F.col(k) if k in pairs.columns else F.lit(None).cast("string").alias(k) for k in KEYS]
    return pairs.select(F.lit(source).alias("source"), *keys, F.explode(F.array(*map(cell, shared))).alias("cell")).select("source", *KEYS, "cell.*")


def _whole(df: DataFrame, name: str) -> Column:
    return F.struct(*(F.col(c) for c in df.columns)).alias(name)


def ledger_pairs(raw: DataFrame) -> DataFrame:
    """Latest ledger row of each loan and month beside its clean form."""
    latest = clean.latest_version(raw, ["loan_id", "snapshot_date"], "ingested_at", [c for c in LEDGER_COLUMNS if c not in ("loan_id", "snapshot_date")])
    cleaned = clean.ledger_delinquency(latest.withColumn("raw", _whole(latest, "raw")), ["raw"])
    return cleaned.select(*KEYS, "raw", _whole(cleaned.drop("raw"), "clean"))


def snapshot_pairs(raw: DataFrame, cleaner) -> DataFrame:
    """Raw row of each customer and month, re-sent copies once, beside its clean form."""
    key = ["Customer_ID", "snapshot_date"]
    rows = clean.distinct_rows(raw, key).checkpoint()  # both sides must see the same copy
    cleaned = cleaner(rows)
    return rows.select(*key, _whole(rows, "raw")).join(cleaned.select(*key, _whole(cleaned, "clean")), key)


def audit_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells kept, changed, lost, missing and filled by cleaning, per source and column.

    Every lost value is stored with its source, row key, month, column and raw
    text, where it can be reviewed; a rerun replaces them.
    """
    sources = {"lms": lambda: ledger_pairs(read_table(spark, data_dir, "loan_ledger")),
               "attributes": lambda: snapshot_pairs(read_table(spark, data_dir, "customer_attributes"), clean.clean_attributes),
               "financials": lambda: snapshot_pairs(read_table(spark, data_dir, "customer_financials"), clean.clean_financials)}
    cells = reduce(DataFrame.unionByName, (compare_cells(source, pairs()) for source, pairs in sources.items()))
    lost = cells.where("outcome = 'lost'").drop("outcome")
    lost.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("source").parquet(lost_values_dir(spark, data_dir))
    count = {o: F.count_if(F.col("outcome") == o) for o in OUTCOMES}
    return cells.groupBy("source", "column").agg(
        F.count("*").alias("rows"), (count["missing"] + count["filled"]).alias("missing"), *(count[o].alias(o) for o in OUTCOMES[1:]))


def lost_values_dir(spark: SparkSession, data_dir: str) -> str:
    """Where ``audit_cleaning`` stores the lost values of one source folder."""
    return store.source_dir(spark, data_dir, "audit", "lost_values")
