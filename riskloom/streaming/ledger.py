"""Streaming jobs over landed ledger and clickstream files.

Each stream reads new files of a source folder with Structured Streaming
and applies every micro-batch to a partitioned store with ``foreachBatch``.
Progress is kept in the stream's checkpoint folder, so a stopped job
restarts after the last committed batch; the store updates are idempotent
(latest version wins, exact copies are dropped), so a batch replayed after
a failure changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import clean
from riskloom.plans.monthly import _STORED_LEDGER, lake_root, merge_ledger, stored_ledger_schema
from riskloom.schema import FE_COLUMNS, SILVER_LEDGER_COLUMNS
from riskloom.sources import store
from riskloom.sources.tables import RAW_SCHEMAS, table_path


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file pattern."""
    if os.path.isdir(path):
        return path
    folder, name = os.path.split(path)
    return os.path.join(folder, f"[{name[0]}]{name[1:]}")


def _source_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream of a source table; ``max_files`` bounds the files of a batch, and by default nothing does."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    return ((reader.option("maxFilesPerTrigger", max_files) if max_files else reader)
            .parquet(stream_path(table_path(data_dir, table))))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _empty_ledger_store(spark: SparkSession, path: str) -> None:
    if not store.exists(spark, path):
        raw = spark.createDataFrame([], RAW_SCHEMAS["loan_ledger"])
        clean.clean_ledger(raw, keep_ingested=True).select(*_STORED_LEDGER) \
            .write.mode("overwrite").partitionBy("snapshot_date").parquet(path)


def ledger_to_silver(spark: SparkSession, data_dir: str, root: str) -> str:
    """Keep a silver ledger store current from the ledger stream; returns its path."""
    path = os.path.join(root, "silver_ledger")
    _empty_ledger_store(spark, path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.limit(1).count():
            merge_ledger(batch.sparkSession, path, batch)

    _run(_source_stream(spark, data_dir, "loan_ledger"), apply, os.path.join(root, "_progress_ledger"))
    return path


def stream_ledger_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver ledger maintained from the ledger stream with upserts of corrections and late rows."""
    root = lake_root(spark, data_dir, "stream")
    path = ledger_to_silver(spark, data_dir, root)
    return spark.read.schema(stored_ledger_schema(spark)).parquet(path).select(*SILVER_LEDGER_COLUMNS)


def stream_new_delinquencies(spark: SparkSession, data_dir: str, dpd: int = 30) -> DataFrame:
    """First month each loan reached the DPD cutoff, over the stream-maintained silver ledger.

    Because the silver store applies corrections, a correction that removes a
    delinquency removes it here too.
    """
    root = lake_root(spark, data_dir, "stream")
    path = ledger_to_silver(spark, data_dir, root)
    bad = spark.read.schema(stored_ledger_schema(spark)).parquet(path).filter(F.col("dpd") >= dpd)
    first = bad.groupBy("loan_id").agg(
        F.min_by(F.struct("Customer_ID", "snapshot_date", "mob", "dpd"), F.col("snapshot_date")).alias("_r"))
    return first.select("loan_id", F.col("_r.Customer_ID").alias("Customer_ID"),
                        F.col("_r.snapshot_date").alias("first_bad_date"),
                        F.col("_r.mob").alias("mob"), F.col("_r.dpd").alias("dpd"))


_CLICK_COLUMNS = ["Customer_ID", "snapshot_date", *FE_COLUMNS, "ingested_at"]


def stream_click_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month: distinct row count and mean of each measure, kept current from the stream.

    Each batch appends only rows not yet stored (exact copies are dropped
    against the stored months they touch), then recomputes the aggregates of
    the months it touched. Late rows count under their own month.
    """
    root = lake_root(spark, data_dir, "stream")
    rows_path = os.path.join(root, "click_rows")
    agg_path = os.path.join(root, "click_monthly")
    template = clean.clean_clickstream(spark.createDataFrame([], RAW_SCHEMAS["clickstream"]))
    aggs0 = [F.count(F.lit(1)).alias("rows")] + [F.avg(c).alias(f"avg_{c}") for c in FE_COLUMNS]
    for p, like in ((rows_path, template.select(*_CLICK_COLUMNS)),
                    (agg_path, template.groupBy("Customer_ID", "snapshot_date").agg(*aggs0))):
        if not store.exists(spark, p):
            like.write.mode("overwrite").partitionBy("snapshot_date").parquet(p)

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new = clean.clean_clickstream(batch).select(*_CLICK_COLUMNS)
        months = new.select("snapshot_date").distinct()
        stored = s.read.schema(template.select(*_CLICK_COLUMNS).schema).parquet(rows_path)
        stored = stored.join(F.broadcast(months), "snapshot_date", "left_semi").select(*_CLICK_COLUMNS)
        fresh = _anti_all(new.distinct(), stored).checkpoint(eager=True)
        fresh.write.mode("append").partitionBy("snapshot_date").parquet(rows_path)
        touched = s.read.schema(template.select(*_CLICK_COLUMNS).schema).parquet(rows_path) \
            .join(F.broadcast(months), "snapshot_date", "left_semi")
        aggs = [F.count(F.lit(1)).alias("rows")] + [F.avg(c).alias(f"avg_{c}") for c in FE_COLUMNS]
        monthly = touched.groupBy("Customer_ID", "snapshot_date").agg(*aggs).checkpoint(eager=True)
        monthly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("snapshot_date").parquet(agg_path)

    _run(_source_stream(spark, data_dir, "clickstream"), apply, os.path.join(root, "_progress_clicks"))
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.avg(c).alias(f"avg_{c}") for c in FE_COLUMNS]
    like = template.groupBy("Customer_ID", "snapshot_date").agg(*aggs)
    out = spark.read.schema(like.schema).parquet(agg_path)
    return out.select("Customer_ID", "snapshot_date", "rows", *[f"avg_{c}" for c in FE_COLUMNS])


def _anti_all(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``new`` with no equal row (NULLs equal) in ``stored``."""
    cond = [new[c].eqNullSafe(stored[c]) for c in _CLICK_COLUMNS]
    return new.join(stored, cond, "left_anti")


# Reference SQL (DuckDB dialect, raw tables as views): after the whole stream the
# stream-kept tables equal these batch definitions.
def _reference_sql() -> dict[str, str]:
    from riskloom.plans.loans import CLEAN_CLICKSTREAM_SQL, SILVER_LEDGER_SQL
    delinquencies = f"""
WITH s AS ({SILVER_LEDGER_SQL}),
b AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS rn FROM s WHERE dpd >= 30)
SELECT loan_id, Customer_ID, snapshot_date AS first_bad_date, mob, dpd FROM b WHERE rn = 1
"""
    means = f"""
SELECT Customer_ID, snapshot_date, count(*) AS rows,
       {", ".join(f"avg(fe_{i}) AS avg_fe_{i}" for i in range(1, 21))}
FROM ({CLEAN_CLICKSTREAM_SQL}) GROUP BY Customer_ID, snapshot_date
"""
    return {"ledger": SILVER_LEDGER_SQL, "delinquencies": delinquencies, "means": means}


_REFERENCE = _reference_sql()
STREAM_LEDGER_TO_SILVER_SQL = _REFERENCE["ledger"]
STREAM_NEW_DELINQUENCIES_SQL = _REFERENCE["delinquencies"]
STREAM_CLICK_MONTHLY_MEANS_SQL = _REFERENCE["means"]
