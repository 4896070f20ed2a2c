"""Small helpers that the text operators share."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def saved_folder(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    Only a session on a local master may leave the setting out; it gets a
    temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and context.master != "local" and not context.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="riskloom-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's shared folder and go on from there."""
    saved_folder(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, empty where it is null, for Arrow functions."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary").alias(column)


def map_texts(df: DataFrame, rows: Callable[[dict], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``rows`` to each row of ``df`` inside Arrow batches.

    ``rows`` gets one row as a dict and yields tuples in the order of
    ``schema``. Results leave in bounded batches, so a task never holds more
    than one input batch and a few megabytes of output.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def batch(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[] for _ in target]
        return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, target)], schema=target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            names, found, held = given.schema.names, [], 0
            for values in zip(*(c for c in given.columns)):
                for out in rows({n: v.as_py() for n, v in zip(names, values)}):
                    found.append(out)
                    held += 64 + sum(len(v) for v in out if isinstance(v, (str, bytes)))
                    if held > 8 << 20:
                        yield batch(found)
                        found, held = [], 0
            if found:
                yield batch(found)

    return df.mapInArrow(run, schema)


def running_total(df: DataFrame, group: list[str], slice_of: Column, order: list[str],
                  value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come earlier.

    Rows are ordered by ``slice_of`` first and ``order`` inside a slice.
    ``slice_of`` must never decrease along the wanted order; it cuts each group
    into pieces, so that a group with a third of all rows is still summed by
    many tasks. Only one row per group and slice meets in a second, small sum.
    """
    keys = [*group, "_slice"]
    sliced = df.withColumn("_slice", slice_of)
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = (sliced.groupBy(*keys).agg(F.sum(value).alias("_sum"))
            .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    left = sliced.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0))).alias("rows")
    same = [F.col(f"rows.{k}").eqNullSafe(F.col(f"sums.{k}")) for k in keys]
    joined = left.join(sums.alias("sums"), on=same, how="inner")
    return joined.select(*(F.col(f"rows.{c}") for c in df.columns),
                         (F.col(f"rows.{name}") + F.col("_offset")).alias(name))
